"""Closed-form forecasts: harvest timing from degree days, days to target
biomass and rule-based quality grades."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions.numeric import round_half
from canopy.functions import climate
from canopy.operators.common import DEFAULT_AS_OF, ts_lit
from canopy.operators.timeseries import degree_days

HARVEST_GDD = 550.0
STAGE_GDD = [(150.0, "SEEDLING"), (450.0, "VEGETATIVE"), (550.0, "MATURE")]
LIGHT_HOURS = 16.0


def _light_factor(dli):
    return (F.when(dli < 12, dli / 12)
            .when(dli > 25, F.lit(1.0) - F.lit(0.2) * (dli - 25) / 25)
            .otherwise(F.least(F.lit(1.0), dli / 17)))


def harvest_forecast(wide: DataFrame, as_of=DEFAULT_AS_OF, base: float = 10.0,
                     gdd_days: int = 20) -> DataFrame:
    """Per zone: days to harvest, harvest date, biomass, stage and confidence
    from the last day's climate and the degree days of the last 20 days.

    Both inputs are aggregates per zone, joined on the zone key; the join
    sides are one row per zone.
    """
    end = ts_lit(as_of)
    recent = wide.where((F.col("timestamp") >= end - F.expr("INTERVAL 24 HOURS"))
                        & (F.col("timestamp") < end))
    cond = recent.groupBy("farm_id", "zone_id").agg(
        F.avg("air_temp_internal").alias("t"), F.avg("air_humidity").alias("rh"),
        F.avg("light_intensity_ppfd").alias("ppfd"), F.count(F.lit(1)).alias("n"))
    gdd = degree_days(wide, as_of, base, gdd_days, zero_total=280.0).select("farm_id", "zone_id", F.col("gdd").alias("g"))
    df = cond.join(gdd, ["farm_id", "zone_id"], "left")
    g = F.coalesce(F.col("g"), F.lit(14.0 * gdd_days))
    vpd = climate.vpd(F.col("t"), F.col("rh"))
    dli = F.col("ppfd") * LIGHT_HOURS * 3600 / 1e6
    raw_stress = (F.lit(0.4) * F.exp(F.lit(-0.5) * F.pow((vpd - 1) / 0.5, 2))
                  + F.lit(0.6) * _light_factor(dli))
    stress = F.least(F.lit(1.2), F.greatest(F.lit(0.5), raw_stress))
    daily = F.greatest(F.lit(0.0), F.col("t") - base) * stress
    days = F.when(daily == 0, F.lit(999.0)).otherwise(F.greatest(F.lit(0.0), HARVEST_GDD - g) / daily)
    biomass = F.lit(60.0) * F.exp(-F.exp(F.lit(0.15 * math.e / 60) * (F.lit(50.0) - g) + 1))
    stage = F.lit("HARVEST_READY")
    for limit, name in reversed(STAGE_GDD):
        stage = F.when(g < limit, F.lit(name)).otherwise(stage)
    conf = F.lit(0.5) + F.lit(0.3) * F.least(F.lit(1.0), F.col("n") / 100) + F.lit(0.2) * stress
    days_r = round_half(days, 1)
    return df.select(
        "farm_id", "zone_id", g.alias("gdd"), round_half(stress, 2).alias("stress"),
        days_r.alias("days_to_harvest"),
        F.date_add(F.to_date(end), F.floor(days_r).cast("int")).alias("harvest_date"),
        round_half(biomass, 1).alias("biomass_g"), stage.alias("stage"),
        round_half(conf, 3).alias("confidence"))


def days_to_target(wide: DataFrame, as_of=DEFAULT_AS_OF, target: float = 50.0) -> DataFrame:
    """Per module: days until target biomass at the current growth rate."""
    end = ts_lit(as_of)
    latest = wide.where(F.col("timestamp") <= end).groupBy("farm_id", "module_id").agg(
        F.max(F.struct("timestamp", "lineage_uuid", "fresh_biomass_est",
                       "relative_growth_rate")).alias("r"))
    b, rate = F.col("r.fresh_biomass_est"), F.col("r.relative_growth_rate")
    days = F.greatest(F.lit(0.0), (F.lit(target) - b) / F.greatest(F.lit(0.1), rate))
    days = F.when(b.isNotNull(), days)
    return latest.select(
        "farm_id", "module_id", b.alias("biomass"), rate.alias("rate"), days.alias("days"),
        F.date_add(F.to_date(end), F.floor(days).cast("int")).alias("target_date"),
        F.when(days < 20, "ON_TRACK").when(days.isNotNull(), "DELAYED").alias("status"))


def grade_by_rule(wide: DataFrame) -> DataFrame:
    """PREMIUM above 0.85 health, STANDARD above 0.60, else REJECT; a
    missing score counts as 0.5."""
    h = F.coalesce(F.col("health_score"), F.lit(0.5))
    grade = F.when(h > 0.85, "PREMIUM").when(h > 0.60, "STANDARD").otherwise("REJECT")
    return wide.select("lineage_uuid", "timestamp", grade.alias("grade"))
