"""Jobs that write their outputs: reruns replace, never repeat."""

import os


def test_compaction_is_idempotent_and_rewrites(spark, data_dir, scratch):
    from canopy.operators import maintenance
    from canopy.sources.tables import read_table
    wide = read_table(spark, os.path.join(os.path.dirname(data_dir), "sf0.001"), "telemetry_wide")
    once = maintenance.compact_latest(wide)
    path = os.path.join(scratch, "compacted")
    maintenance.write_compacted(once, path)
    maintenance.write_compacted(once, path)
    stored = spark.read.parquet(path)
    assert stored.count() == once.count()
    twice = maintenance.compact_latest(stored)
    assert twice.count() == once.count()
    key = maintenance.WIDE_KEY
    assert stored.select(*key).distinct().count() == stored.count()


def test_retention_snapshot_keeps_recent_rows(spark, data_dir, scratch):
    import datetime as dt
    from pyspark.sql import functions as F
    from canopy.operators import maintenance
    from canopy.sources.tables import read_table
    preds = read_table(spark, data_dir, "yield_predictions").withColumn(
        "month", F.date_format("timestamp", "yyyyMM"))
    path = os.path.join(scratch, "retained")
    as_of = dt.datetime(2026, 1, 31)
    maintenance.apply_retention(preds, path, "20 DAYS", as_of)
    kept = spark.read.parquet(path)
    cutoff = dt.datetime(2026, 1, 11)
    assert kept.count() == preds.where(F.col("timestamp") >= F.lit(cutoff)).count()
    assert kept.where(F.col("timestamp") < F.lit(cutoff)).count() == 0
