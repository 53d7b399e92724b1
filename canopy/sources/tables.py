"""Reading the stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` under one data
folder.  Reads are lazy: Catalyst pushes column pruning and filters into the
Parquet scan, so callers should select and filter before anything else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "sensor_messages", "telemetry_wide", "sensor_registry", "alert_events",
    "recipe_targets", "recipe_documents", "weather_hourly", "yield_predictions",
    "quality_grades", "model_history", "feed_payloads", "finance_entries",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table.

    Every job buckets time in UTC (days, hours, months), so reading a table
    pins the session time zone to UTC.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark.read.parquet(table_path(data_dir, name))


def read_schema(spark: SparkSession, data_dir: str, name: str):
    """Schema of a stored table (a footer read, no data scan)."""
    return read_table(spark, data_dir, name).schema
