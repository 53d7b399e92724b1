"""Counter rates survive restarts, and quantiles come from cumulative buckets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from canopy.operators import timeseries


def test_restarts_and_quantiles(spark):
    at = lambda m: dt.datetime(2026, 1, 1, 0, m)
    # Made-up samples: the service restarts between minutes 6 and 8.
    rows = [("s", at(1), 100, 1, [90, 95, 100]), ("s", at(4), 160, 1, [90, 95, 160]), ("s", at(6), 260, 21, [180, 190, 260]),
            ("s", at(8), 50, 0, [0, 50, 50]), ("s", at(11), 50, 0, [0, 50, 50])]
    df = spark.createDataFrame(rows, "service string, sampled_at timestamp, records_total long, errors_total long, latency_counts array<long>")
    got = timeseries.ingest_service_health(df.withColumn("latency_bounds", F.array(F.lit(1.0), F.lit(3.0)))).orderBy("bucket").collect()
    assert [r.records for r in got] == [60, 150, 0]
    assert [r.rate_per_s for r in got] == pytest.approx([60 / 180, 150 / 240, 0])
    assert got[1].error_ratio == pytest.approx(20 / 150) and [r.error_alarm for r in got] == [False, True, False]
    assert [r.zero_ingest_alarm for r in got] == [False, False, True]
    assert got[0].p99_latency_s == 3.0 and got[2].p99_latency_s is None


def test_quantile_within_a_bucket(spark):
    q = timeseries.bucket_quantile(F.array(F.lit(1.0), F.lit(2.0), F.lit(4.0)), F.array(*map(F.lit, (10, 50, 100, 100))), 0.75)
    assert spark.range(1).select(q).first()[0] == pytest.approx(3.0)
