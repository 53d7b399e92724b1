"""Jobs over alert documents, vendor and subsystem messages, and landed
external feeds.  Each takes ``(spark, data_dir)`` and returns a lazy
DataFrame over the whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.operators import alerts, feeds, vendor
from canopy.operators.common import DEFAULT_AS_OF
from canopy.sources.tables import read_table


def _alerts(spark, data_dir):
    return read_table(spark, data_dir, "alert_events")


def _messages(spark, data_dir):
    return read_table(spark, data_dir, "sensor_messages")


def _feeds(spark, data_dir):
    return read_table(spark, data_dir, "feed_payloads")


# --- alert documents -----------------------------------------------------------

def alert_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.alert_stats(_alerts(spark, data_dir))


def top_alert_modules(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return alerts.top_alert_modules(_alerts(spark, data_dir), k)


def list_alerts(spark: SparkSession, data_dir: str, state=None, severity=None, alert_type=None,
                skip: int = 0, limit: int = 50) -> DataFrame:
    return alerts.list_alerts(_alerts(spark, data_dir), state, severity, alert_type, skip, limit)


def alert_series(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: int = 168,
                 severity=None) -> DataFrame:
    return alerts.alert_series(_alerts(spark, data_dir), as_of, hours, severity)


def dimension_values(spark: SparkSession, data_dir: str, column: str = "severity") -> DataFrame:
    return alerts.dimension_values(_alerts(spark, data_dir), column)


def group_and_route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.group_and_route(_alerts(spark, data_dir))


def stale_sensors(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                  max_silence_s: int = 300) -> DataFrame:
    return alerts.stale_sensors(_messages(spark, data_dir), as_of, max_silence_s)


# --- vendor and subsystem messages --------------------------------------------------

def normalise_vendor_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor.normalise_vendor_records(_messages(spark, data_dir))


def conform_wide_record(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        keep_nulls: bool = False) -> DataFrame:
    return vendor.conform_wide_record(_messages(spark, data_dir), as_of, keep_nulls)


def tag_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor.tag_lineage(_messages(spark, data_dir))


def vpd_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor.vpd_status(_messages(spark, data_dir))


def anomaly_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.anomaly_actions(_messages(spark, data_dir))


def load_led_nutrient(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor.load_led_nutrient(_messages(spark, data_dir))


def vendor_record_ingest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return vendor.vendor_record_ingest(_messages(spark, data_dir),
                                       read_table(spark, data_dir, "recipe_targets"), as_of)


# --- external feeds -----------------------------------------------------------------------

def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.flatten_weather(_feeds(spark, data_dir)).drop("fetched_at")


def merge_weather_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.merge_weather(read_table(spark, data_dir, "weather_hourly"),
                               feeds.flatten_weather(_feeds(spark, data_dir)))


def energy_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.energy_mix(_feeds(spark, data_dir))


def carbon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.carbon_summary(_feeds(spark, data_dir))


def air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.air_quality(_feeds(spark, data_dir), feeds.air_quality_bands(spark))


def price_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.price_spreads(_feeds(spark, data_dir))


def export_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.export_strategy(_feeds(spark, data_dir))


def extract_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.extract_market_prices(_feeds(spark, data_dir))


def extract_tariffs(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.extract_tariffs(_feeds(spark, data_dir))


def feed_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.feed_run_summary(_feeds(spark, data_dir))


def merge_with_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carbon intensity per grid zone from the newest fetch, filled from each
    zone's long-term mean where the fetch has none."""
    payloads = _feeds(spark, data_dir)
    return feeds.carbon_with_reference(payloads, feeds.reference_carbon(payloads))
