"""Table maintenance: compaction to the latest version per key, retention
and idempotent snapshot writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopy.operators.common import DEFAULT_AS_OF, latest_by, ts_lit
from canopy.sources import sinks

WIDE_KEY = ["farm_id", "parcel_id", "rack_id", "level_index", "module_id", "timestamp"]

# Time-to-live per table, as SQL interval text.
RETENTION = {
    "telemetry_wide": "5 YEARS",
    "yield_predictions": "90 DAYS",
    "quality_grades": "1 YEARS",
    "recipe_optimisations": "2 YEARS",
    "live_state": "7 DAYS",
}


def compact_latest(df: DataFrame, keys: list[str] | None = None,
                   version: list[str] | None = None) -> DataFrame:
    """One row per replacing key: the greatest version (default: the greatest
    lineage id, since corrected rows carry new ids), plus the ``month``
    partition column.  Idempotent on its own output."""
    keys = keys or WIDE_KEY
    version = version or ["lineage_uuid"]
    cols = [c for c in df.columns if c not in keys and c != "month"]
    best = latest_by(df, keys, version, cols)
    return best.withColumn("month", F.date_format("timestamp", "yyyyMM"))


def write_compacted(df: DataFrame, path: str, keys: list[str] | None = None) -> None:
    """Write compacted records partitioned by month, sorted by key within
    files; the whole table is replaced, so a rerun never appends."""
    keys = keys or WIDE_KEY
    # Range partitioning on (month, key) spreads a large month over many
    # tasks and files, each holding a contiguous, sorted key range.
    ranged = df.repartitionByRange("month", *keys)
    sinks.overwrite(ranged, path, partition_by=["month"], sort_within=keys)


def retention_filter(df: DataFrame, ttl: str, as_of=DEFAULT_AS_OF, ts_col: str = "timestamp"):
    """Rows kept under a time-to-live: timestamp ≥ as_of − ttl (later rows kept)."""
    return F.col(ts_col) >= ts_lit(as_of) - F.expr(f"INTERVAL {ttl}")


def retention_report(tables: dict[str, DataFrame], as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows kept and removed per table under its time-to-live."""
    parts = []
    for name, df in tables.items():
        keep = retention_filter(df, RETENTION[name], as_of)
        parts.append(df.agg(F.count_if(keep).alias("rows_kept"),
                            F.count_if(~keep).alias("rows_removed"))
                     .select(F.lit(name).alias("table_name"), "rows_kept", "rows_removed"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_retention(df: DataFrame, out_path: str, ttl: str, as_of=DEFAULT_AS_OF,
                    partition_col: str = "month") -> None:
    """Write the retained rows as a new snapshot partitioned by
    ``partition_col``.  Months whose rows all expired simply do not appear in
    the snapshot; the input table is never modified in place."""
    kept = df.where(retention_filter(df, ttl, as_of))
    sinks.overwrite(kept, out_path, partition_by=[partition_col])
