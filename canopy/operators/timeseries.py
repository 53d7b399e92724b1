"""Ordered time-series operators: moving statistics, growth rates, degree
days, training windows, trend checks and ingest health.

Row-ordered operators order each series (sensor, module or batch) by
``(timestamp, lineage_uuid)`` so results do not depend on input order or
partitioning.  Their windows run per series and day: each day of a series
carries a halo of the rows it looks back at (``with_series_halo``), so one
very long or hot series is spread over many tasks and the result is still
exactly that of a window over the whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.operators.common import DEFAULT_AS_OF, ts_lit, with_series_halo

SEQUENCE_FEATURES = ["air_temp_internal", "air_humidity", "light_intensity_ppfd",
                     "co2_level_ambient", "vapor_pressure_deficit", "nutrient_solution_ec",
                     "water_ph"]


def moving_average(wide: DataFrame, keys: list[str] | None = None, n: int = 3,
                   value: str = "air_temp_internal", bucket: str = "day") -> DataFrame:
    """Mean of the current and ``n − 1`` preceding rows of each series."""
    keys = keys or ["farm_id", "module_id"]
    order = ["timestamp", "lineage_uuid"]
    framed = with_series_halo(wide.select(*keys, *order, value), keys, order, n - 1, bucket=bucket)
    w = Window.partitionBy(*keys, "__b").orderBy(*order).rowsBetween(-(n - 1), 0)
    return (framed.withColumn(f"ma{n}", F.avg(value).over(w)).where(~F.col("__halo"))
            .select(*keys, "timestamp", "lineage_uuid", value, f"ma{n}"))


def rolling_zscore(wide: DataFrame, n: int = 20, k: float = 3.0,
                   key: str = "sensor_hardware_id", value: str = "air_temp_internal",
                   bucket: str = "day") -> DataFrame:
    """z-score of each value against the mean and population σ of the ``n``
    preceding readings of its sensor."""
    order = ["timestamp", "lineage_uuid"]
    framed = with_series_halo(wide.select(key, *order, value), [key], order, n, bucket=bucket)
    w = Window.partitionBy(key, "__b").orderBy(*order).rowsBetween(-n, -1)
    df = framed.select(key, "timestamp", "lineage_uuid", value, "__halo",
                       F.avg(value).over(w).alias("rolling_mean"),
                       F.stddev_pop(value).over(w).alias("rolling_sd"),
                       F.count(value).over(w).alias("__n")).where(~F.col("__halo"))
    z = F.when((F.col("__n") >= 2) & (F.col("rolling_sd") != 0),
               (F.col(value) - F.col("rolling_mean")) / F.col("rolling_sd"))
    df = df.withColumn("z", z)
    return df.select(key, "timestamp", "lineage_uuid",
                     F.when(F.col("__n") >= 1, F.col("rolling_mean")).alias("rolling_mean"),
                     F.when(F.col("__n") >= 1, F.col("rolling_sd")).alias("rolling_sd"), "z",
                     F.coalesce(F.abs("z") > k, F.lit(False)).alias("outlier"))


def growth_rates(wide: DataFrame, keys: list[str] | None = None, bucket: str = "day") -> DataFrame:
    """Relative growth rate and net assimilation rate between consecutive
    records of a module's batch; 0 when a denominator is not positive."""
    keys = keys or ["farm_id", "module_id", "batch_id"]
    order = ["timestamp", "lineage_uuid"]
    framed = with_series_halo(wide.select(*keys, *order, "fresh_biomass_est", "leaf_area_index_lai"),
                              keys, order, 1, bucket=bucket)
    w = Window.partitionBy(*keys, "__b").orderBy(*order)
    df = framed.select(*keys, "timestamp", "lineage_uuid", "fresh_biomass_est", "leaf_area_index_lai",
                       "__halo", F.lag("fresh_biomass_est").over(w).alias("b0"),
                       F.lag("timestamp").over(w).alias("t0")).where(~F.col("__halo"))
    days = (F.unix_micros("timestamp") - F.unix_micros("t0")) / F.lit(86400e6)
    b0, b1, lai = F.col("b0"), F.col("fresh_biomass_est"), F.col("leaf_area_index_lai")
    first = F.col("t0").isNull()
    rgr = (F.when(first | b0.isNull() | b1.isNull(), F.lit(None))
           .when((b0 <= 0) | (b1 <= 0) | (days <= 0), F.lit(0.0))
           .otherwise((F.log(b1) - F.log(b0)) / days))
    nar = (F.when(first | b0.isNull() | b1.isNull() | lai.isNull(), F.lit(None))
           .when((lai <= 0) | (days <= 0), F.lit(0.0))
           .otherwise((b1 - b0) / (lai * days)))
    return df.select(*keys, "timestamp", "lineage_uuid", rgr.alias("rgr"), nar.alias("nar"))


def degree_days(wide: DataFrame, as_of=DEFAULT_AS_OF, base: float = 10.0, days: int = 20,
                zero_total: float | None = None) -> DataFrame:
    """Growing degree days per zone over the last ``days`` from daily means;
    a zero total falls back to ``zero_total``, or to 14 per covered day."""
    end = ts_lit(as_of)
    df = wide.where((F.col("timestamp") >= end - F.expr(f"INTERVAL {days} DAYS"))
                    & (F.col("timestamp") < end) & F.col("air_temp_internal").isNotNull())
    daily = df.groupBy("farm_id", "zone_id", F.to_date("timestamp").alias("day")).agg(
        F.avg("air_temp_internal").alias("t_mean"))
    daily = daily.withColumn("gdd_day", F.greatest(F.lit(0.0), F.col("t_mean") - base))
    z = daily.groupBy("farm_id", "zone_id").agg(
        F.sum("gdd_day").alias("__gdd"), F.count(F.lit(1)).cast("int").alias("days_covered"))
    gdd = F.when(F.col("__gdd") == 0, F.lit(14.0) * F.col("days_covered") if zero_total is None else F.lit(zero_total)).otherwise(F.col("__gdd"))
    return z.select("farm_id", "zone_id", gdd.alias("gdd"), "days_covered",
                    (gdd / F.col("days_covered")).alias("daily_gdd"))


def training_sequences(wide: DataFrame, length: int = 14,
                       features: list[str] | None = None, bucket: str = "day") -> DataFrame:
    """Per batch, sliding windows of ``length`` standardised feature rows,
    labelled by the biomass of the next row.

    Sample ``i`` of a batch holds rows ``i … i+length−1`` and is labelled by
    row ``i+length``; it is built at its label row from the ``length``
    preceding rows, which the per-day halo supplies.
    """
    features = features or SEQUENCE_FEATURES
    cond = F.col("fresh_biomass_est").isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull()
    order = ["timestamp", "lineage_uuid"]
    rows = wide.where(cond).select("batch_id", *order, "fresh_biomass_est",
                                   *[F.col(c).cast("double").alias(c) for c in features])
    framed = with_series_halo(rows, ["batch_id"], order, length, bucket=bucket)
    sizes = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    framed = framed.join(sizes, "batch_id", "inner")
    # Rows that appear in at least one window: batches longer than the window,
    # all rows but the last of each (each row once, so halo copies are out).
    source = framed.where(~F.col("__halo") & (F.col("n") > length) & (F.col("__pos") <= F.col("n") - 2))
    stats = source.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)],
                       *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(features)])
    # One-row statistics joined on a constant key: a broadcast of a single row.
    stats = stats.withColumn("__k", F.lit(1))
    framed = framed.where(F.col("n") > length).withColumn("__k", F.lit(1)).join(F.broadcast(stats), "__k")
    zs = [F.when(F.col(f"s_{i}") != 0, (F.col(c) - F.col(f"m_{i}")) / F.col(f"s_{i}")).otherwise(0.0)
          for i, c in enumerate(features)]
    framed = framed.withColumn("vec", F.array(*zs))
    w = Window.partitionBy("batch_id", "__b").orderBy(*order).rowsBetween(-length, -1)
    out = framed.select("batch_id", "__pos", "__halo", F.col("fresh_biomass_est").alias("label"),
                        F.collect_list("vec").over(w).alias("window"))
    return out.where(~F.col("__halo") & (F.col("__pos") >= length)).select(
        "batch_id", (F.col("__pos") - length).cast("int").alias("sample_index"), "window", "label")


def trend_decline(wide: DataFrame, as_of=DEFAULT_AS_OF, value: str = "predicted_yield_kg_m2",
                  ratio: float = 0.9) -> DataFrame:
    """Batches whose one-day mean has fallen below ``ratio`` × the seven-day mean."""
    end = ts_lit(as_of)
    ts = F.col("timestamp")
    in_1d = (ts >= end - F.expr("INTERVAL 1 DAYS")) & (ts < end)
    df = wide.where((ts >= end - F.expr("INTERVAL 7 DAYS")) & (ts < end))
    g = df.groupBy("batch_id").agg(
        F.avg(F.when(in_1d, F.col(value))).alias("mean_1d"),
        F.avg(value).alias("mean_7d"),
        F.count_if(in_1d).alias("__n1"))
    return g.where(F.col("__n1") > 0).select(
        "batch_id", "mean_1d", "mean_7d",
        (F.col("mean_1d") < ratio * F.col("mean_7d")).alias("declining"))


def counter_increase(value: Column, before: Column) -> Column:
    """How much a counter rose between two samples.  A lower value than before
    means that its service restarted and counts from 0 again."""
    return F.when(before.isNull(), None).when(value < before, value).otherwise(value - before)


def bucket_quantile(bounds: Column, counts: Column, q: float) -> Column:
    """A quantile from cumulative bucket counts, linear within its bucket.

    ``bounds`` are the buckets' upper limits, ascending; the last count may belong to a
    bucket without a limit, for which the greatest limit stands.  Null without counts.
    """
    total = F.element_at(counts, -1)
    wanted = F.lit(q) * total
    i = F.array_position(F.transform(counts, lambda c: c >= wanted), F.lit(True)).cast("int")
    low, below = (F.when(i > 1, F.try_element_at(a, i - 1)).otherwise(F.lit(0)) for a in (bounds, counts))
    within = F.try_divide(wanted - below, F.element_at(counts, i) - below)
    return F.when(total > 0, F.when(i > F.size(bounds), F.element_at(bounds, -1)).otherwise(
        low + (F.try_element_at(bounds, i) - low) * within))


def ingest_service_health(samples: DataFrame, bucket: str = "5 minutes", error_ratio_max: float = 0.05,
                          p99_latency_max_s: float = 5.0) -> DataFrame:
    """Ingest rates and alarms per service and time bucket, from sampled counters.

    ``samples``: service, sampled_at, records_total, errors_total, latency_bounds (seconds)
    and latency_counts, all counted since the service started.  The first sample of a
    service only sets its counters.  Columns: records, rate_per_s, error_ratio,
    p99_latency_s and an alarm each for errors, no records at all, and latency.
    """
    series = Window.partitionBy("service").orderBy("sampled_at")
    before = {c: F.lag(c).over(series).alias(f"prior_{c}") for c in ("sampled_at", "records_total", "errors_total", "latency_counts")}
    steps = samples.select("*", *before.values()).where(F.col("prior_sampled_at").isNotNull())
    restarted = F.element_at("latency_counts", -1) < F.element_at("prior_latency_counts", -1)
    latency = F.when(restarted, F.col("latency_counts")).otherwise(
        F.zip_with("latency_counts", "prior_latency_counts", lambda now, then: now - then))
    steps = steps.select(
        "service", F.window("sampled_at", bucket)["start"].alias("bucket"), "latency_bounds", latency.alias("latency"),
        ((F.unix_micros("sampled_at") - F.unix_micros("prior_sampled_at")) / 1e6).alias("seconds"),
        *[counter_increase(F.col(f"{c}_total"), F.col(f"prior_{c}_total")).alias(c) for c in ("records", "errors")])
    keys = ["service", "bucket"]
    counts = (steps.select(*keys, F.posexplode("latency").alias("i", "c")).groupBy(*keys, "i").agg(F.sum("c").alias("c"))
              .groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "c"))), lambda p: p["c"]).alias("latency")))
    totals = steps.groupBy(*keys).agg(F.sum("records").alias("records"), F.sum("errors").alias("errors"),
                                      F.sum("seconds").alias("seconds"), F.max("latency_bounds").alias("bounds"))
    ratio = F.coalesce(F.try_divide("errors", "records"), F.lit(0.0))
    p99 = bucket_quantile(F.col("bounds"), F.col("latency"), 0.99)
    return totals.join(counts, keys, "left").select(
        *keys, "records", F.try_divide("records", "seconds").alias("rate_per_s"), ratio.alias("error_ratio"), p99.alias("p99_latency_s"),
        (ratio > error_ratio_max).alias("error_alarm"), (F.col("records") == 0).alias("zero_ingest_alarm"),
        F.coalesce(p99 > p99_latency_max_s, F.lit(False)).alias("latency_alarm"))
