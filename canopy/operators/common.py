"""Shared DataFrame building blocks: latest-row picks, size-checked lookups, as-of windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.datetime(2026, 1, 31, 0, 0, 0)


def ts_lit(value) -> Column:
    """A timestamp literal from a datetime or ISO text, read in UTC."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if isinstance(value, dt.datetime):
        return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))
    if isinstance(value, dt.date):
        return F.to_timestamp(F.lit(value.isoformat()))
    return value


def date_lit(value) -> Column:
    if isinstance(value, (dt.date, dt.datetime)):
        return F.to_date(F.lit(value.strftime("%Y-%m-%d")))
    return F.to_date(F.lit(value))


def lookup_join(fact: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a fact table to a smaller one.  Spark broadcasts the smaller side
    where its size in bytes allows; otherwise adaptive execution splits skewed keys."""
    return fact.join(dim, on=on, how=how)


def latest_by(df: DataFrame, keys: list[str], order: list[Column | str],
              value_cols: list[str] | None = None) -> DataFrame:
    """One row per key: the row greatest by ``order`` (a total tie-break).

    Implemented as ``max(struct(order..., values...))``: a hash aggregate with
    map-side partial aggregation, so a hot key never gathers its rows into
    one task; only one candidate per key and map task crosses the shuffle.
    """
    value_cols = value_cols or [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    names = [f"__o{i}" for i in range(len(order_cols))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, names)],
                      *[F.col(c).alias(c) for c in value_cols])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in value_cols])


def earliest_by(df: DataFrame, keys: list[str], order: list[Column | str],
                value_cols: list[str] | None = None) -> DataFrame:
    """One row per key: the row smallest by ``order``."""
    value_cols = value_cols or [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    names = [f"__o{i}" for i in range(len(order_cols))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, names)],
                      *[F.col(c).alias(c) for c in value_cols])
    best = df.groupBy(*keys).agg(F.min(packed).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in value_cols])


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str],
                 how: str = "left") -> DataFrame:
    """Join two results of the same grouping on their keys, treating null
    keys as equal (a null facility or zone is a group of its own)."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return left.join(renamed, on=cond, how=how).drop(*[f"__r_{k}" for k in keys])


def with_series_halo(df: DataFrame, keys: list[str], order: list[str], lookback: int,
                     ts_col: str = "timestamp", bucket: str = "day") -> DataFrame:
    """Split each series into time buckets and give every bucket a halo of
    the ``lookback`` rows that precede it in the series.

    Row windows that look back at most ``lookback`` rows can then be
    partitioned by ``keys + ["__b"]`` instead of by the series alone, so a hot
    series is spread over one task per bucket rather than one task in all,
    while the result is exactly that of a window over the whole series.
    Adds ``__b`` (bucket), ``__halo`` (true on borrowed rows, which callers
    drop after windowing) and ``__pos`` (zero-based position in the series,
    in ``order``).  ``order`` must start with ``ts_col``.

    Only the last ``lookback`` rows of each bucket are copied, and only into
    the following buckets that need them; the per-bucket counts table is one
    row per series and bucket.
    """
    from pyspark.sql import Window
    rows = df.withColumn("__b", F.date_trunc(bucket, ts_col))
    counts = rows.groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("__c"))
    by_series = Window.partitionBy(*keys).orderBy("__b")
    counts = counts.withColumn("__start", F.coalesce(F.sum("__c").over(
        by_series.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    counts = counts.withColumn("__next", F.collect_list(F.struct(
        F.col("__b").alias("b"), F.col("__start").alias("start"))).over(by_series.rowsBetween(1, lookback)))
    in_bucket = Window.partitionBy(*keys, "__b").orderBy(*order)
    rows = rows.withColumn("__r", F.row_number().over(in_bucket))
    rows = rows.join(counts, [*keys, "__b"], "inner")
    rows = rows.withColumn("__pos", F.col("__start") + F.col("__r") - 1)
    # A row goes to its own bucket and, near the bucket's end, to those that look back at it.
    later = F.filter("__next", lambda t: (F.col("__c") - F.col("__r") < lookback) & (t["start"] - F.col("__pos") <= lookback))
    places = F.concat(F.array(F.struct(F.col("__b").alias("b"), F.lit(False).alias("halo"))),
                      F.transform(later, lambda t: F.struct(t["b"].alias("b"), F.lit(True).alias("halo"))))
    rows = rows.withColumn("__t", F.explode(places)).withColumn("__b", F.col("__t.b")).withColumn("__halo", F.col("__t.halo"))
    return rows.drop("__r", "__c", "__start", "__next", "__t")


def in_window(ts: Column, start, end, end_inclusive: bool = False) -> Column:
    cond = ts >= ts_lit(start)
    return cond & ((ts <= ts_lit(end)) if end_inclusive else (ts < ts_lit(end)))


def clean(df: DataFrame) -> DataFrame:
    """Rows with ``data_integrity_flag = 0``."""
    return df.where(F.col("data_integrity_flag") == 0)


def safe_div(num: Column, den: Column) -> Column:
    """Division that gives null on a zero or null denominator."""
    return F.try_divide(num, F.when(den != 0, den))


def pop_corr(x: str, y: str) -> Column:
    """Pearson correlation over rows where both values are present, from the
    population covariance; null when a σ is 0 (no error on constant input)."""
    xs = F.when(F.col(y).isNotNull(), F.col(x))
    ys = F.when(F.col(x).isNotNull(), F.col(y))
    return safe_div(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
