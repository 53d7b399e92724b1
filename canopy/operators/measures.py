"""Per-record derived measures over stored wide records.

Every function here is a projection: one output row per input row, no
shuffle, expressions only (whole-stage code generation, no Python).  The
recipe and stage lookups are joins to small dimension tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.functions import climate
from canopy.operators.common import latest_by, lookup_join


def psychrometrics(wide: DataFrame) -> DataFrame:
    """Unrounded VPD and dew point from air temperature and humidity."""
    t, rh = F.col("air_temp_internal"), F.col("air_humidity")
    return wide.select("lineage_uuid", "timestamp",
                       climate.vpd(t, rh).alias("vpd_kpa"),
                       climate.dew_point(t, rh).alias("dew_point_c"))


def growth_score(wide: DataFrame) -> DataFrame:
    """Climate score against the optimal bands, 1 (ideal) to 0."""
    score = climate.growth_score(F.col("air_temp_internal"), F.col("air_humidity"),
                                 F.col("co2_level_ambient").cast("double"),
                                 F.col("vapor_pressure_deficit"))
    return wide.select("lineage_uuid", "timestamp", score.alias("growth_score"))


def plant_physiology(wide: DataFrame) -> DataFrame:
    """Photosynthesis, transpiration and far-red index for measured records."""
    p = F.col("light_intensity_ppfd")
    c = F.col("co2_level_ambient").cast("double")
    return wide.select(
        "lineage_uuid", "timestamp",
        climate.photosynthesis(p, c, F.col("air_temp_internal")).alias("photosynthesis"),
        climate.transpiration(F.col("vapor_pressure_deficit"), p).alias("transpiration"),
        (F.lit(0.7) * F.col("light_far_red_intensity")).alias("far_red_index"))


def current_recipes(targets: DataFrame, active_only: bool = True) -> DataFrame:
    """Per variety and stage, the highest version (ties: larger recipe id)."""
    df = targets.where(F.col("is_active") == 1) if active_only else targets
    cols = [c for c in df.columns if c not in ("species_variety", "growth_stage")]
    return latest_by(df, ["species_variety", "growth_stage"], ["version", "recipe_id"], cols)


def recipe_health(wide: DataFrame, targets: DataFrame) -> DataFrame:
    """Deviations from the current recipe and a 0–100 recipe health (unclamped)."""
    rec = current_recipes(targets).select("species_variety", "growth_stage", "recipe_id",
                                          "target_temp_day", "target_ph")
    df = lookup_join(wide, rec, on=["species_variety", "growth_stage"], how="inner")
    d_temp = F.col("air_temp_internal") - F.col("target_temp_day")
    d_ph = F.col("water_ph") - F.col("target_ph")
    health = (F.lit(100.0) - F.lit(2.0) * F.abs(d_temp) - F.lit(10.0) * F.abs(d_ph)
              - F.lit(5.0) * F.abs(F.col("vapor_pressure_deficit") - F.lit(1.0)))
    return df.select("lineage_uuid", "timestamp", "recipe_id", d_temp.alias("delta_temp"),
                     d_ph.alias("delta_ph"), health.alias("recipe_health"))


def records_without_recipe(wide: DataFrame, targets: DataFrame) -> DataFrame:
    """Wide records whose variety and stage have no active recipe."""
    rec = current_recipes(targets).select("species_variety", "growth_stage")
    return lookup_join(wide, rec, on=["species_variety", "growth_stage"], how="left_anti")
