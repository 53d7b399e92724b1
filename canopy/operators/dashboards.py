"""Dashboard panel queries: summaries, series, breakdowns and governance.

Top-k panels sort only the aggregated groups and keep k of them (Spark plans
``TakeOrderedAndProject``, a per-partition top-k followed by a k-row merge).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.functions.numeric import rounded_mean
from canopy.functions import jsonvals as J
from canopy.operators.common import DEFAULT_AS_OF, ts_lit

BREAKDOWN_DIMENSIONS = ("zone_id", "rack_id", "species_variety", "growth_stage")


def kpi_summary(wide: DataFrame, since="2025-12-01 00:00:00") -> DataFrame:
    """One-row summary since a time: counts, rounded means, exact distinct
    zones, racks and batches, first and last time."""
    df = wide.where(F.col("timestamp") >= ts_lit(since))
    g = df.agg(
        F.count(F.lit(1)).alias("readings"),
        rounded_mean("air_temp_internal", 2).alias("avg_temp"),
        rounded_mean("air_humidity", 2).alias("avg_humidity"),
        rounded_mean("health_score", 2).alias("avg_health"),
        F.countDistinct("farm_id", "zone_id").alias("zones"),
        F.countDistinct("farm_id", "rack_id").alias("racks"),
        F.countDistinct("batch_id").alias("batches"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))
    some = F.col("readings") > 0
    return g.select("readings", "avg_temp", "avg_humidity", "avg_health",
                    *[F.when(some, F.col(c)).alias(c) for c in ("zones", "racks", "batches")],
                    "first_ts", "last_ts")


def metric_series(wide: DataFrame, grain: str = "hour", by: str | None = None,
                  start=None, end=None) -> DataFrame:
    """Minute or hour series of metric means and counts, optionally per rack
    or batch, within ``[start, end)``."""
    if grain not in ("minute", "hour"):
        raise ValueError("grain must be 'minute' or 'hour'")
    if by not in (None, "rack_id", "batch_id"):
        raise ValueError("by must be None, 'rack_id' or 'batch_id'")
    df = wide
    if start is not None:
        df = df.where(F.col("timestamp") >= ts_lit(start))
    if end is not None:
        df = df.where(F.col("timestamp") < ts_lit(end))
    series = F.col(by) if by else F.lit(None).cast("string")
    df = df.withColumns({"bucket": F.date_trunc(grain, "timestamp"), "series": series})
    return df.groupBy("bucket", "series").agg(
        F.avg("air_temp_internal").alias("avg_temp"),
        F.avg("air_humidity").alias("avg_humidity"),
        F.avg("light_intensity_ppfd").alias("avg_ppfd"),
        F.avg("co2_level_ambient").alias("avg_co2"),
        F.count(F.lit(1)).alias("readings"))


def breakdown_top(wide: DataFrame, dim: str = "species_variety", k: int = 20) -> DataFrame:
    """Counts and means by one dimension; the k values with most readings."""
    if dim not in BREAKDOWN_DIMENSIONS:
        raise ValueError(f"dim must be one of {BREAKDOWN_DIMENSIONS}")
    g = wide.groupBy(F.col(dim).alias("value")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("air_temp_internal").alias("avg_temp"),
        F.avg("health_score").alias("avg_health"))
    top = g.orderBy(F.col("readings").desc(), F.col("value").asc()).limit(k)
    # k rows at most: ranking them needs no partitioning.
    w = Window.orderBy(F.col("readings").desc(), F.col("value").asc())
    return top.withColumn("rank", F.row_number().over(w))


def source_governance(wide: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source type: rows, mean reliability and integrity flag, approximate
    distinct zones and racks (HyperLogLog, ``rsd`` relative error) and the
    share of rows with outside weather."""
    return wide.groupBy("data_source_type").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("source_reliability_score").alias("avg_reliability"),
        F.avg("data_integrity_flag").alias("avg_integrity_flag"),
        F.approx_count_distinct(F.concat_ws("\u0001", "farm_id", "zone_id"), rsd).alias("zones"),
        F.approx_count_distinct(F.concat_ws("\u0001", "farm_id", "rack_id"), rsd).alias("racks"),
        F.avg(F.when(F.col("ext_temp_nasa") > 0, 1.0).otherwise(0.0)).alias("weather_share"))


def _positive(col: str):
    return F.avg(F.when(F.col(col) > 0, F.col(col)))


def indoor_vs_outdoor(wide: DataFrame, as_of=DEFAULT_AS_OF, hours: int = 168) -> DataFrame:
    """Hourly inside versus outside climate; non-positive values are missing."""
    end = ts_lit(as_of)
    df = wide.where((F.col("timestamp") >= end - F.expr(f"INTERVAL {hours} HOURS"))
                    & (F.col("timestamp") < end))
    g = df.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
        _positive("air_temp_internal").alias("inside_temp"),
        _positive("ext_temp_nasa").alias("outside_temp"),
        _positive("air_humidity").alias("inside_humidity"),
        _positive("ext_humidity_nasa").alias("outside_humidity"),
        _positive("light_intensity_ppfd").alias("inside_light"),
        _positive("ext_solar_radiation").alias("outside_light"))
    return g.withColumn("temp_difference", F.col("inside_temp") - F.col("outside_temp"))


def daypart_radiation(wide: DataFrame) -> DataFrame:
    """Mean positive outside solar radiation by part of the day (UTC hours)."""
    h = F.hour("timestamp")
    part = (F.when(h.between(6, 9), F.lit("morning"))
            .when(h.between(10, 14), F.lit("midday"))
            .when(h.between(15, 18), F.lit("afternoon"))
            .otherwise(F.lit("night")))
    df = wide.where(F.col("ext_solar_radiation") > 0).withColumn("daypart", part)
    return df.groupBy("daypart").agg(F.avg("ext_solar_radiation").alias("avg_radiation"),
                                     F.count(F.lit(1)).alias("readings"))


def json_kpis(predictions: DataFrame, as_of=DEFAULT_AS_OF, hours: int = 1) -> DataFrame:
    """Means of temperature and humidity held in the JSON feature column over
    ``[as_of − hours, as_of]``."""
    end = ts_lit(as_of)
    df = predictions.where((F.col("timestamp") >= end - F.expr(f"INTERVAL {hours} HOURS"))
                           & (F.col("timestamp") <= end))
    doc = J.parse("features_json")
    return df.agg(F.avg(J.number(doc, "temperature_avg")).alias("avg_temperature"),
                  F.avg(J.number(doc, "humidity_avg")).alias("avg_humidity"),
                  F.count(F.lit(1)).alias("rows"))


def prediction_overview(predictions: DataFrame, grades: DataFrame, as_of=DEFAULT_AS_OF,
                        hours: int = 24, recent_batches: int = 10) -> DataFrame:
    """Prediction dashboard as one long table of panels.

    ``panel`` is one of ``grade_share`` (label = grade, value = % of all
    grades), ``hourly_grades`` (hour, label = grade, value = count over the
    last ``hours``), ``runs_per_model`` (label = model version, value = runs),
    ``yield_stability`` (value = 100 − 100·σ/μ over positive yields) and
    ``recent_batches`` (label = batch, hour = its latest prediction time,
    value = that yield; the ten most recently updated).
    """
    end = ts_lit(as_of)
    # One row per grade after the aggregate, so the total is a window over a
    # handful of rows.
    share = (grades.groupBy(F.col("predicted_quality_grade").alias("label"))
             .agg(F.count(F.lit(1)).alias("c"))
             .withColumn("n", F.sum("c").over(Window.partitionBy()))
             .select(F.lit("grade_share").alias("panel"), F.lit(None).cast("timestamp").alias("hour"),
                     "label", (F.lit(100.0) * F.col("c") / F.col("n")).alias("value")))
    hourly = (grades.where((F.col("timestamp") >= end - F.expr(f"INTERVAL {hours} HOURS"))
                           & (F.col("timestamp") <= end))
              .groupBy(F.date_trunc("hour", "timestamp").alias("hour"),
                       F.col("predicted_quality_grade").alias("label"))
              .agg(F.count(F.lit(1)).cast("double").alias("value"))
              .select(F.lit("hourly_grades").alias("panel"), "hour", "label", "value"))
    runs = (predictions.groupBy(F.col("model_version").alias("label"))
            .agg(F.count(F.lit(1)).cast("double").alias("value"))
            .select(F.lit("runs_per_model").alias("panel"), F.lit(None).cast("timestamp").alias("hour"),
                    "label", "value"))
    positive = predictions.where(F.col("predicted_yield_g") > 0)
    stability = positive.agg(
        (F.lit(100.0) - F.lit(100.0) * F.try_divide(F.stddev_pop("predicted_yield_g"),
                                                    F.avg("predicted_yield_g"))).alias("value")
    ).select(F.lit("yield_stability").alias("panel"), F.lit(None).cast("timestamp").alias("hour"),
             F.lit(None).cast("string").alias("label"), "value")
    latest = (predictions.groupBy("batch_id")
              .agg(F.max(F.struct("timestamp", "predicted_yield_g")).alias("b"))
              .orderBy(F.col("b.timestamp").desc(), F.col("batch_id").asc())
              .limit(recent_batches)
              .select(F.lit("recent_batches").alias("panel"), F.col("b.timestamp").alias("hour"),
                      F.col("batch_id").alias("label"), F.col("b.predicted_yield_g").alias("value")))
    return share.unionByName(hourly).unionByName(runs).unionByName(stability).unionByName(latest)
