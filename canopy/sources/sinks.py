"""Writers: idempotent table writes, partition overwrites and message exports.

Writes never append blindly: a rerun of the same job replaces what it wrote
before, either the whole table or only the partitions it computed (dynamic
partition overwrite), so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None,
              sort_within: list[str] | None = None, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str],
                         sort_within: list[str] | None = None) -> None:
    """Replace only the partitions present in ``df``; others are untouched."""
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def write_json_lines(df: DataFrame, path: str) -> None:
    """Export rows as JSON lines (one object per line), replacing ``path``."""
    df.write.mode("overwrite").json(path)


def write_messages(df: DataFrame, path: str) -> None:
    """Write ``(key, value)`` messages as a topic-like table of JSON lines."""
    df.select("key", "value").write.mode("overwrite").json(path)


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("header", True).csv(path)


def to_json_messages(df: DataFrame, key_col: str) -> DataFrame:
    """Serialise every row to ``(key, value)`` with the row as JSON."""
    return df.select(F.col(key_col).cast("string").alias("key"),
                     F.to_json(F.struct(*df.columns)).alias("value"))
