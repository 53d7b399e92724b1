"""Jobs over the stored wide telemetry, the prediction logs and the finance
postings.  Each takes ``(spark, data_dir)`` and returns a lazy DataFrame over
the whole tables; optional keyword arguments expose the operator parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import (alerts, dashboards, enrich, forecast, maintenance, measures, quality,
                              recipes, rollups, timeseries, views)
from canopy.operators.common import DEFAULT_AS_OF, latest_by
from canopy.sources.tables import read_table

def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry_wide")


# --- rollups and statistics -------------------------------------------------------

def daily_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.daily_financials(read_table(spark, data_dir, "finance_entries"))


def hourly_downsample(spark: SparkSession, data_dir: str, grain: str = "hour") -> DataFrame:
    return rollups.downsample(_wide(spark, data_dir), grain)


def variety_correlations(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rollups.correlations(_wide(spark, data_dir), as_of)


def compare_segments(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rollups.compare_segments(_wide(spark, data_dir), as_of)


def daily_light_integral(spark: SparkSession, data_dir: str, interval_s: float = 30.0) -> DataFrame:
    return rollups.daily_light_integral(_wide(spark, data_dir), interval_s)


def zone_features(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    return rollups.zone_features(_wide(spark, data_dir), as_of, hours)


def rack_performance(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return rollups.rack_performance(_wide(spark, data_dir), as_of)


# --- KPI views ------------------------------------------------------------------------

def operational_cockpit(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: int = 1) -> DataFrame:
    return views.operational_cockpit(_wide(spark, data_dir), as_of, hours)


def rack_grid_health(spark: SparkSession, data_dir: str, farm: str = "FARM00001") -> DataFrame:
    return views.rack_grid_health(_wide(spark, data_dir), farm)


def science_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.science_lab(_wide(spark, data_dir))


def executive_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.executive_finance(_wide(spark, data_dir))


def anomalies_log(spark: SparkSession, data_dir: str, limit: int = 10000) -> DataFrame:
    return views.anomalies_log(_wide(spark, data_dir), limit)


def crop_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.crop_cycles(_wide(spark, data_dir))


def vertical_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.vertical_energy(_wide(spark, data_dir))


def disease_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.disease_warning(_wide(spark, data_dir))


def nutrient_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.nutrient_balance(_wide(spark, data_dir))


def labor_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.labor_efficiency(_wide(spark, data_dir))


def compliance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.compliance_audit(_wide(spark, data_dir))


def live_inventory(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: int = 1) -> DataFrame:
    return views.live_inventory(_wide(spark, data_dir), as_of, hours)


def latest_predictions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return views.latest_predictions(read_table(spark, data_dir, "yield_predictions"), as_of)


def quality_stats(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    return views.quality_stats(read_table(spark, data_dir, "quality_grades"), as_of, hours)


def model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.model_performance(read_table(spark, data_dir, "model_history"))


# --- dashboards ------------------------------------------------------------------------

def kpi_summary(spark: SparkSession, data_dir: str, since="2025-12-01 00:00:00") -> DataFrame:
    return dashboards.kpi_summary(_wide(spark, data_dir), since)


def metric_series(spark: SparkSession, data_dir: str, grain: str = "hour", by=None,
                  start=None, end=None) -> DataFrame:
    return dashboards.metric_series(_wide(spark, data_dir), grain, by, start, end)


def breakdown_top(spark: SparkSession, data_dir: str, dim: str = "species_variety", k: int = 20) -> DataFrame:
    return dashboards.breakdown_top(_wide(spark, data_dir), dim, k)


def source_governance(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.source_governance(_wide(spark, data_dir))


def indoor_vs_outdoor(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: int = 168) -> DataFrame:
    return dashboards.indoor_vs_outdoor(_wide(spark, data_dir), as_of, hours)


def daypart_radiation(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboards.daypart_radiation(_wide(spark, data_dir))


def json_kpis(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: int = 1) -> DataFrame:
    return dashboards.json_kpis(read_table(spark, data_dir, "yield_predictions"), as_of, hours)


def prediction_overview(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return dashboards.prediction_overview(read_table(spark, data_dir, "yield_predictions"),
                                          read_table(spark, data_dir, "quality_grades"), as_of)


# --- per-record measures -------------------------------------------------------------------

def psychrometrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.psychrometrics(_wide(spark, data_dir))


def growth_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.growth_score(_wide(spark, data_dir))


def plant_physiology(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.plant_physiology(_wide(spark, data_dir))


def recipe_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.recipe_health(_wide(spark, data_dir), read_table(spark, data_dir, "recipe_targets"))


def enrich_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrich_weather(_wide(spark, data_dir), read_table(spark, data_dir, "weather_hourly"))


def price_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.price_energy(_wide(spark, data_dir))


def farm_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipes.farm_efficiency(_wide(spark, data_dir), read_table(spark, data_dir, "recipe_targets"))


# --- data quality --------------------------------------------------------------------------

def validate_physical_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_physical_ranges(_wide(spark, data_dir))


def flag_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_zscore(_wide(spark, data_dir))


def flag_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_iqr(_wide(spark, data_dir))


def drop_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.drop_duplicate_readings(_wide(spark, data_dir))


def check_stage_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_stage_sequence(_wide(spark, data_dir))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_scorecard(_wide(spark, data_dir))


def sign_records(spark: SparkSession, data_dir: str, key: bytes) -> DataFrame:
    signed = quality.sign_records(_wide(spark, data_dir), key)
    return signed.select("lineage_uuid", "timestamp", "farm_id", "blockchain_hash",
                         "audit_trail_signature")


def verify_records(spark: SparkSession, data_dir: str, key: bytes) -> DataFrame:
    """Check the stored hash and signature of every wide record."""
    return quality.verify_records(_wide(spark, data_dir), key)


def module_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.module_reliability(_wide(spark, data_dir))


# --- time series -------------------------------------------------------------------------------

def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.moving_average(_wide(spark, data_dir))


def rolling_zscore(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return timeseries.rolling_zscore(_wide(spark, data_dir), n)


def growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.growth_rates(_wide(spark, data_dir))


def degree_days(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timeseries.degree_days(_wide(spark, data_dir), as_of)


def training_sequences(spark: SparkSession, data_dir: str, length: int = 14) -> DataFrame:
    return timeseries.training_sequences(_wide(spark, data_dir), length)


def trend_decline(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return timeseries.trend_decline(_wide(spark, data_dir), as_of)


# --- rules and alerts ------------------------------------------------------------------------

def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.threshold_alerts(_wide(spark, data_dir))


def vital_sign_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.vital_sign_alerts(_wide(spark, data_dir))


def safety_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.safety_commands(_wide(spark, data_dir))


def build_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.build_commands(alerts.safety_commands(_wide(spark, data_dir)))


def classify_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    bands = alerts.recipe_bands(read_table(spark, data_dir, "recipe_documents"))
    return alerts.classify_bands(_wide(spark, data_dir), bands)


def sustained_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.sustained_alerts(_wide(spark, data_dir))


# --- forecasts ----------------------------------------------------------------------------------

def harvest_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return forecast.harvest_forecast(_wide(spark, data_dir), as_of)


def days_to_target(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, target: float = 50.0) -> DataFrame:
    return forecast.days_to_target(_wide(spark, data_dir), as_of, target)


def grade_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.grade_by_rule(_wide(spark, data_dir))


# --- maintenance -----------------------------------------------------------------------------------

COMPACT_REPORT_COLUMNS = ["farm_id", "parcel_id", "rack_id", "level_index", "module_id", "timestamp",
                          "month", "lineage_uuid", "air_temp_internal", "health_score",
                          "fresh_biomass_est"]


def compact_wide_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per replacing key (latest version); the identity, version and
    headline measures of the compacted table (``maintenance.compact_latest``
    keeps every column for the stored table)."""
    return maintenance.compact_latest(_wide(spark, data_dir)).select(*COMPACT_REPORT_COLUMNS)


def apply_retention(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    tables = {name: read_table(spark, data_dir, name)
              for name in ("telemetry_wide", "yield_predictions", "quality_grades")}
    return maintenance.retention_report(tables, as_of)


# --- recipes ------------------------------------------------------------------------------------

def current_recipe_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = recipes.current_recipe_targets(read_table(spark, data_dir, "recipe_targets"))
    return cur.select("recipe_id", "species_variety", "growth_stage", "version", "is_active",
                      "target_temp_day", "target_ph", "target_ec", "validation_date")


def load_recipe_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipes.load_recipe_bands(read_table(spark, data_dir, "recipe_documents"))


def best_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    targets = read_table(spark, data_dir, "recipe_targets")
    return recipes.best_recipe(targets.select("species_variety").distinct())


def upsert_recipe_targets(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          new_recipe: str = "RCP-NEW") -> DataFrame:
    """Current targets patched with the grid optimum for the vegetative stage,
    plus one new recipe key carrying only the optimum."""
    targets = read_table(spark, data_dir, "recipe_targets")
    cols = ["recipe_id", "growth_stage", "target_temp_day", "target_ec", "target_dli",
            "target_ph", "version"]
    current = latest_by(targets, ["recipe_id", "growth_stage"], ["version"], cols[2:])
    best = recipes.best_recipe(targets.select("species_variety").distinct())
    changes = recipes.optimised_targets(targets, best)
    opt = best.orderBy("species_variety").limit(1).select(F.lit(new_recipe).alias("recipe_id"),
                               F.lit("Végétatif").alias("growth_stage"),
                               F.col("opt_temp").alias("target_temp_day"),
                               F.col("opt_ec").alias("target_ec"), F.col("opt_dli").alias("target_dli"))
    return recipes.upsert(current, changes.unionByName(opt), ["recipe_id", "growth_stage"], as_of)


def recipe_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return recipes.recipe_comparison(read_table(spark, data_dir, "recipe_documents"))

