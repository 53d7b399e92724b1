"""Report jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame over the whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import feeds, reports
from canopy.operators.common import DEFAULT_AS_OF
from canopy.session import new_run_dir, stored
from canopy.sources.store import Store
from canopy.sources.tables import read_table


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily outside temperature extremes per location."""
    return feeds.daily_weather(read_table(spark, data_dir, "feed_payloads"))


def batch_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traceability record of every crop batch."""
    return reports.batch_passport(read_table(spark, data_dir, "telemetry_wide"), read_table(spark, data_dir, "quality_grades"))


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and zero values per column of the stored wide records."""
    return reports.column_completeness(read_table(spark, data_dir, "telemetry_wide"))


def daily_farm_report(spark: SparkSession, data_dir: str, report_path: str | None = None) -> DataFrame:
    """Morning report per farm and day, stored by day; a rerun replaces the days that it reports."""
    report = reports.daily_farm_report(read_table(spark, data_dir, "telemetry_wide"), read_table(spark, data_dir, "alert_events"))
    store = Store(spark, report_path or new_run_dir(spark, "farm-report"), "day")
    store.write(report)
    return store.read()


def harvest_plan(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly harvest plan per farm and variety."""
    tables = (read_table(spark, data_dir, name) for name in ("telemetry_wide", "yield_predictions", "quality_grades"))
    return reports.harvest_plan(*tables, as_of)


def training_snapshot(spark: SparkSession, data_dir: str, snapshot_path: str | None = None) -> DataFrame:
    """Training set of the stored records, kept as a new version with its limits and scales."""
    columns = {*reports.WIDE_KEY, *reports.SNAPSHOT_FEATURES, "lineage_uuid", "data_integrity_flag", "fresh_biomass_est",
               "expected_harvest_date", "quality_grade_prediction"}
    records = reports.clean_records(read_table(spark, data_dir, "telemetry_wide").select(*sorted(columns)))
    rows, stats = reports.training_snapshot(stored(spark, records, "records"))
    store = Store(spark, snapshot_path or new_run_dir(spark, "training-set"), "split")
    return store.read(version=store.write(rows, replace="all", note={"features": stats}))
