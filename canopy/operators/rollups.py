"""Time rollups and statistics over enriched and wide telemetry.

Rollups keep sums and counts next to means so that finer buckets can be
merged into coarser ones without re-reading raw rows.  Exact rank quantiles
are computed from per-value counts: values are first collapsed to
``(group, value, count)`` with a map-side partial aggregate, so a hot group
contributes at most one row per distinct value to the ordering step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.common import DEFAULT_AS_OF, clean, date_lit, pop_corr, safe_div, ts_lit


def _date_range(df: DataFrame, day_col: str, start=None, end=None) -> DataFrame:
    if start is not None:
        df = df.where(F.col(day_col) >= date_lit(start))
    if end is not None:
        df = df.where(F.col(day_col) <= date_lit(end))
    return df


def daily_environment(enriched: DataFrame, start=None, end=None) -> DataFrame:
    """Per day and facility: climate means and extremes, growth score and count.

    ``start``/``end`` are dates, both inclusive; the default is the whole span.
    """
    df = enriched.withColumn("day", F.to_date("event_ts"))
    df = _date_range(df, "day", start, end)
    return df.groupBy("day", "facility_id").agg(
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.avg("humidity_pct").alias("avg_humidity_pct"),
        F.avg("vpd_kpa").alias("avg_vpd_kpa"),
        F.avg("co2_ppm").alias("avg_co2_ppm"),
        F.avg("growth_score").alias("avg_growth_score"),
        F.count(F.lit(1)).alias("readings"))


def daily_growth(enriched: DataFrame, start=None, end=None) -> DataFrame:
    """Per day, facility and zone: growth-score mean and exact p05/p95, mean
    light, dominant cultivar and count."""
    df = enriched.withColumn("day", F.to_date("event_ts"))
    df = _date_range(df, "day", start, end)
    keys = ["day", "facility_id", "zone_id"]
    # The records shrink to counts, and windows over the counts of a group give the rest.  Joining
    # separate aggregates instead would work out all records once for each of them.
    counts = df.groupBy(*keys, "growth_score", "cultivar").agg(
        F.count(F.lit(1)).alias("n"), F.sum("light_ppfd").alias("light"), F.count("light_ppfd").alias("lit"))
    score, scored = F.col("growth_score"), F.when(F.col("growth_score").isNotNull(), F.col("n"))
    group = Window.partitionBy(*keys)
    up_to = group.orderBy("growth_score").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counts = counts.withColumns({"up_to": F.sum(scored).over(up_to), "scored": F.sum(scored).over(group),
                                 "grown": F.sum("n").over(Window.partitionBy(*keys, "cultivar"))})

    def at(share: float) -> Column:
        place = F.least(F.col("scored") - 1, F.floor(F.lit(share) * F.col("scored")))
        return F.min(F.when(F.col("up_to") > place, score))
    most = F.min(F.when(F.col("cultivar").isNotNull(), F.struct((-F.col("grown")).alias("neg"), "cultivar")))
    return counts.groupBy(*keys).agg(
        F.try_divide(F.sum(score * F.col("n")), F.sum(scored)).alias("avg_growth_score"),
        at(0.05).alias("p05_growth_score"), at(0.95).alias("p95_growth_score"),
        F.try_divide(F.sum("light"), F.sum("lit")).alias("avg_light_ppfd"),
        most["cultivar"].alias("dominant_cultivar"), F.sum("n").alias("readings"))


def daily_financials(finance: DataFrame) -> DataFrame:
    """Per sale date: summed revenue, cost, margin, EBITDA and plants; mean
    yield and cost per kg.  Re-posted entries count again, as booked."""
    return finance.groupBy("sale_date").agg(
        F.sum("revenue_usd").alias("revenue_usd"),
        F.sum("cogs_usd").alias("cogs_usd"),
        F.sum("gross_margin_usd").alias("gross_margin_usd"),
        F.sum("ebitda_usd").alias("ebitda_usd"),
        F.sum("plants_harvested").cast("bigint").alias("plants_harvested"),
        F.avg("yield_kg_m2_year").alias("avg_yield_kg_m2_year"),
        F.avg("cost_per_kg_usd").alias("avg_cost_per_kg_usd"))


def downsample(wide: DataFrame, grain: str = "hour") -> DataFrame:
    """Clean wide records per time bucket, farm, rack and variety, with sums
    and counts kept so buckets can be merged."""
    df = clean(wide).withColumn("bucket", F.date_trunc(grain, "timestamp"))
    return df.groupBy("bucket", "farm_id", "rack_id", "species_variety").agg(
        F.avg("air_temp_internal").alias("avg_temp"),
        F.min("air_temp_internal").alias("min_temp"),
        F.max("air_temp_internal").alias("max_temp"),
        F.avg("air_humidity").alias("avg_humidity"),
        F.avg("fresh_biomass_est").alias("avg_biomass"),
        F.sum("light_intensity_ppfd").alias("sum_ppfd"),
        F.sum("air_temp_internal").alias("temp_sum"),
        F.count(F.lit(1)).alias("readings"))


CORRELATION_PAIRS = [
    ("dli~biomass", "light_dli_accumulated", "fresh_biomass_est"),
    ("temperature~oil", "air_temp_internal", "essential_oil_yield"),
    ("co2~growth", "co2_level_ambient", "relative_growth_rate"),
    ("potassium~conductance", "nutrient_k_potassium", "stomatal_conductance"),
]


def link_label(r: Column) -> Column:
    return (F.when(F.abs(r) > 0.8, F.lit("STRONG_LINK"))
            .when(F.abs(r) > 0.5, F.lit("MODERATE_LINK"))
            .otherwise(F.lit("NO_LINK")))


def correlations(wide: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per variety over the last ``days`` of clean rows: Pearson r of four
    agronomic pairs, labelled strong, moderate or none."""
    end = ts_lit(as_of)
    df = clean(wide).where((F.col("timestamp") >= end - F.expr(f"INTERVAL {days} DAYS"))
                           & (F.col("timestamp") < end))
    aggs = []
    for name, x, y in CORRELATION_PAIRS:
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        aggs += [pop_corr(x, y).alias(f"r_{name}"), F.count_if(both).alias(f"n_{name}")]
    wide_stats = df.groupBy("species_variety").agg(*aggs)
    stacked = wide_stats.select("species_variety", F.explode(F.array(*[
        F.struct(F.lit(name).alias("pair"), F.col(f"`r_{name}`").alias("r"),
                 F.col(f"`n_{name}`").alias("n"))
        for name, _, _ in CORRELATION_PAIRS])).alias("s"))
    r = F.when(F.col("s.n") >= 2, F.col("s.r"))
    return stacked.select("species_variety", F.col("s.pair").alias("pair"), r.alias("r"),
                          F.col("s.n").cast("bigint").alias("n"), link_label(r).alias("link"))


def compare_segments(wide: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per rack and variety over clean recent rows: biomass mean, population
    variance and σ, a 95 % interval, and mean biomass × mean oil."""
    end = ts_lit(as_of)
    df = clean(wide).where((F.col("timestamp") >= end - F.expr(f"INTERVAL {days} DAYS"))
                           & (F.col("timestamp") < end))
    g = df.groupBy("rack_id", "species_variety").agg(
        F.count("fresh_biomass_est").alias("n"),
        F.avg("fresh_biomass_est").alias("mean"),
        F.var_pop("fresh_biomass_est").alias("var_pop"),
        F.stddev_pop("fresh_biomass_est").alias("std_pop"),
        F.avg("essential_oil_yield").alias("__oil"))
    half = F.lit(1.96) * F.col("std_pop") / F.sqrt(F.col("n"))
    return g.select("rack_id", "species_variety", "n", "mean", "var_pop", "std_pop",
                    (F.col("mean") - half).alias("ci_low"), (F.col("mean") + half).alias("ci_high"),
                    (F.col("mean") * F.col("__oil")).alias("score"))


def daily_light_integral(wide: DataFrame, interval_s: float = 30.0, hours: float = 16.0) -> DataFrame:
    """Per module and day: Σ PPFD · interval / 1e6, and mean PPFD · hours · 3600 / 1e6."""
    df = wide.withColumn("day", F.to_date("timestamp"))
    return df.groupBy("module_id", "day").agg(
        (F.sum("light_intensity_ppfd") * F.lit(interval_s) / F.lit(1e6)).alias("dli_sum"),
        (F.avg("light_intensity_ppfd") * F.lit(hours * 3600.0) / F.lit(1e6)).alias("dli_mean"),
        F.count(F.lit(1)).alias("readings"))


def zone_features(wide: DataFrame, as_of=DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Per zone over the last ``hours``: climate means, σ of temperature, count
    and time range; zone ids are trimmed and upper-cased first."""
    end = ts_lit(as_of)
    df = wide.where((F.col("timestamp") >= end - F.expr(f"INTERVAL {hours} HOURS"))
                    & (F.col("timestamp") < end))
    df = df.withColumn("zone", F.concat_ws("/", "farm_id", F.upper(F.trim("zone_id"))))
    return df.groupBy("zone").agg(
        F.avg("air_temp_internal").alias("avg_temp"),
        F.avg("light_intensity_ppfd").alias("avg_ppfd"),
        F.avg("air_humidity").alias("avg_humidity"),
        F.avg("co2_level_ambient").alias("avg_co2"),
        F.stddev_pop("air_temp_internal").alias("std_temp"),
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))


def rack_performance(wide: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per farm and rack over ``days``: mean biomass, oil and energy, and
    biomass per unit energy."""
    end = ts_lit(as_of)
    df = wide.where((F.col("timestamp") >= end - F.expr(f"INTERVAL {days} DAYS"))
                    & (F.col("timestamp") < end))
    g = df.groupBy("farm_id", "rack_id").agg(
        F.avg("fresh_biomass_est").alias("avg_biomass"),
        F.avg("essential_oil_yield").alias("avg_oil"),
        F.avg("energy_footprint_hourly").alias("avg_energy"))
    return g.withColumn("biomass_per_energy", safe_div(F.col("avg_biomass"), F.col("avg_energy")))
