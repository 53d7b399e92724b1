"""Jobs that change stored tables.

Run as queries, they work on a fresh copy of the tables in ``data_dir``, which stay as
they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.operators import rollups, upkeep
from canopy.operators.common import DEFAULT_AS_OF, date_lit
from canopy.plans.ingest import transform_telemetry_batch
from canopy.session import new_run_dir, stored
from canopy.sources.store import Store
from canopy.sources.tables import read_table


def archive_telemetry(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hot_days: int = 30) -> DataFrame:
    """Move wide records older than 30 days to the archive; rows and time span per store and month."""
    records = Store(spark, new_run_dir(spark, "records"), "place")
    place = F.concat(F.lit("hot-"), upkeep.month_of())
    records.write(read_table(spark, data_dir, "telemetry_wide").withColumn("place", place))
    upkeep.archive_old_records(records, as_of, hot_days)
    return upkeep.stored_months(records)


def backfill_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill outside readings that the wide records lack from the weather history."""
    records = Store(spark, new_run_dir(spark, "records"), "month")
    records.write(read_table(spark, data_dir, "telemetry_wide").withColumn("month", upkeep.month_of()))
    upkeep.fill_outside_weather(records, read_table(spark, data_dir, "weather_hourly"))
    return records.read().select("lineage_uuid", "timestamp", "farm_id", *upkeep.OUTSIDE)


def write_daily_rollups(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Rebuild the days from ``start`` to ``end`` (ISO dates, inclusive) of the environment,
    growth and financial rollups; other stored days stay.  Returns rows and source rows
    per rollup and day."""
    out = out_dir or new_run_dir(spark, "rollups")

    def in_span(df: DataFrame) -> DataFrame:
        for bound, met in ((start, lambda b: F.col("day") >= b), (end, lambda b: F.col("day") <= b)):
            df = df.where(met(date_lit(bound))) if bound else df
        return df

    # Two rollups need the enriched records: they are worked out once.
    enriched = stored(spark, in_span(transform_telemetry_batch(spark, data_dir).withColumn("day", F.to_date("event_ts"))), "enriched")
    finance = in_span(read_table(spark, data_dir, "finance_entries").withColumn("day", F.col("sale_date")))
    parts = {"environment": (rollups.daily_environment(enriched), enriched), "growth": (rollups.daily_growth(enriched), enriched),
             "financials": (rollups.daily_financials(finance).withColumn("day", F.col("sale_date")), finance)}
    report = None
    for name, (rollup, sources) in parts.items():
        days = upkeep.replace_days(rollup, sources, Store(spark, f"{out}/{name}", "day"), start, end)
        days = days.select(F.lit(name).alias("rollup"), "day", "rows", "source_rows")
        report = days if report is None else report.unionByName(days)
    return report
