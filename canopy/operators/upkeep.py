"""Changes to stored tables: archiving, filling gaps and rebuilding days.

Each job replaces the partitions that it changes in one step (see
:mod:`canopy.sources.store`).  One that stops early has changed nothing, and one that
runs twice changes nothing more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopy.operators.common import DEFAULT_AS_OF, latest_by, ts_lit
from canopy.sources.store import Store


def month_of(ts: str = "timestamp") -> Column:
    return F.coalesce(F.date_format(ts, "yyyyMM"), F.lit("none"))


# --- archive --------------------------------------------------------------------------

def archive_old_records(records: Store, as_of=DEFAULT_AS_OF, hot_days: int = 30) -> int:
    """Move records older than ``hot_days`` from the hot partitions to the archive.

    ``records`` is a table by ``place``: "hot" or "archive", a dash and the month.  Hot and
    archived rows change in the same version, so no reader finds a row twice or not
    at all.  Only months that hold old rows are written.  Returns the rows moved.
    """
    limit = ts_lit(as_of) - F.make_dt_interval(F.lit(hot_days))
    hot = [p for p in records.values() if p.startswith("hot-")]
    old = F.col("timestamp") < limit
    months = {r["place"]: r["n"] for r in records.read(hot).where(old).groupBy("place").agg(F.count(F.lit(1)).alias("n")).collect()}
    if months:
        place = F.when(old, F.concat(F.lit("archive-"), month_of())).otherwise(F.col("place"))
        records.write(records.read(list(months)).withColumn("place", place), replace=list(months))
    return sum(months.values())


def stored_months(records: Store) -> DataFrame:
    """Rows and time span of each store and month."""
    place = F.split("place", "-")
    return records.read().groupBy(place[0].alias("store"), place[1].alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


# --- outside weather ------------------------------------------------------------------

#: Column of the records -> column of the weather history that fills it.
OUTSIDE = {"ext_temp_nasa": "temp_c", "ext_humidity_nasa": "humidity_pct", "ext_solar_radiation": "solar_radiation_w_m2"}
NO_READING = -999.0


def fill_outside_weather(records: Store, weather: DataFrame) -> list[str]:
    """Replace outside readings stored as 0 by the weather of the record's hour.

    ``records`` is a table by ``month``; only months in which a value changes are written.
    Of several fetches of an hour the latest counts, even if it has no temperature.
    Returns the months written.
    """
    latest = latest_by(weather, ["location_id", "timestamp"], ["ingestion_time"], list(OUTSIDE.values())).select(
        F.col("location_id").alias("farm_id"), F.col("timestamp").alias("hour"),
        F.when(F.col("temp_c") != NO_READING, F.col("temp_c")).alias("temp_c"), "humidity_pct", "solar_radiation_w_m2")

    def filled(rows: DataFrame) -> DataFrame:
        joined = rows.withColumn("hour", F.date_trunc("hour", "timestamp")).join(latest, ["farm_id", "hour"], "left")
        return joined.withColumns({f"new_{c}": F.when(F.col(c) == 0, F.coalesce(w, c)).otherwise(F.col(c)) for c, w in OUTSIDE.items()})

    changed = F.lit(False)
    for c in OUTSIDE:
        changed |= ~F.col(c).eqNullSafe(F.col(f"new_{c}"))
    lacking = records.read().where(" or ".join(f"{c} = 0" for c in OUTSIDE))
    months = [r["month"] for r in filled(lacking).where(changed).select("month").distinct().collect()]
    if months:
        rows = filled(records.read(months))
        records.write(rows.withColumns({c: F.col(f"new_{c}") for c in OUTSIDE}), replace=months)
    return sorted(months)


# --- daily rollups --------------------------------------------------------------------

def replace_days(rollup: DataFrame, sources: DataFrame, table: Store, start: str | None = None, end: str | None = None) -> DataFrame:
    """Store a rollup by ``day`` in place of the stored days from ``start`` to ``end``.

    Returns a row per day written: day, rows now stored and source_rows, from ``sources``
    (a row per record behind the rollup, with its day).
    """
    inside = [d for d in (table.values() if table.current()["version"] else []) if (start or d) <= d <= (end or d)]
    version = table.write(rollup, replace=inside)
    stored_rows = table.read(version=version).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    return stored_rows.join(sources.groupBy("day").agg(F.count(F.lit(1)).alias("source_rows")), "day")
