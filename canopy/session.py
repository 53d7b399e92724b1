"""Spark session settings and shared working folders.

Every job in this library runs on a plain ``SparkSession``.  The helpers here
only add the settings the jobs rely on (UTC session time, adaptive execution)
and find the shared folder that the cluster names in ``spark.checkpoint.dir``
for streaming checkpoints and lineage-cutting tables.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock for date/hour truncation, adaptive
# execution so shuffle partition counts and skewed joins are re-planned at run
# time, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "canopy", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``checkpoint_dir`` is applied only when the cluster has not named one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    if checkpoint_dir and not shared_dir(spark, required=False):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (None when unset)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not value and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; streaming jobs and snapshot writes "
            "need a folder every executor can reach")
    return value


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run, under the shared folder
    named by ``spark.checkpoint.dir``; when the cluster names none, under the
    session's warehouse folder (``spark.sql.warehouse.dir``)."""
    base = shared_dir(spark, required=False)
    if not base:
        base = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_canopy_runs")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh run folder and read back, which cuts its lineage."""
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_by_value(module) -> None:
    """Serialise ``module``'s functions by value when Spark sends them to
    Python workers, so pandas functions run even where the package is not
    installed on the workers."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(module)
