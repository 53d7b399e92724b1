"""Small hand-built cases with known answers, including odd rows.

All sensor payloads, registry rows, records and HTML in these tests are made
up for the tests.
"""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from canopy.functions import climate
from canopy.operators import ( forecast, quality, recipes, rollups,
                              timeseries)

UTC = dt.timezone.utc


def _messages(spark, payloads, topic="telemetry.raw"):
    rows = [(topic, 0, i, "SN-1", dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "topic string, partition_id int, offset_id long, message_key string, "
              "received_at timestamp, payload string")


def _registry(spark):
    return spark.createDataFrame(
        [("SN-1 ", "F1", "P1", "R1", "Z9", 1, "t", "v", dt.datetime(2023, 1, 1), "active"),
         ("SN-1", "F2", "P1", "R1", "Z8", 1, "t", "v", dt.datetime(2023, 6, 1), "active")],
        "sensor_hardware_id string, farm_id string, parcel_id string, rack_id string, zone_id string, "
        "level_index int, sensor_type string, firmware_version string, installed_at timestamp, status string")


def test_climate_formulas(spark):
    df = spark.createDataFrame([(25.0, 65.0, 400.0, 1.0), (25.0, 0.0, 900.0, 0.9), (24.0, 65.0, 400.0, 1.0)],
                               "t double, rh double, co2 double, vpd double")
    rows = df.select(climate.vpd(F.col("t"), F.col("rh")).alias("vpd"),
                     climate.dew_point(F.col("t"), F.col("rh")).alias("dew"),
                     climate.growth_score(F.col("t"), F.col("rh"), F.col("co2"), F.col("vpd")).alias("g")
                     ).collect()
    assert rows[0]["vpd"] == pytest.approx(1.109, abs=1e-3)
    assert rows[1]["dew"] == pytest.approx(-5.0)
    assert rows[2]["g"] == pytest.approx(0.2)


def _wide(spark, rows, cols):
    return spark.createDataFrame(rows, cols)


def test_zscore_boundary(spark):
    df = _wide(spark, [("a", dt.datetime(2025, 12, 1), 34.5, 60.0, 1.8, 6.0),
                       ("b", dt.datetime(2025, 12, 1), 34.6, 60.0, 1.8, 6.0),
                       ("c", dt.datetime(2025, 12, 1), None, 200.0, None, None)],
               "lineage_uuid string, timestamp timestamp, air_temp_internal double, air_humidity double, "
               "nutrient_solution_ec double, water_ph double")
    out = {r["lineage_uuid"]: r for r in quality.flag_zscore(df).collect()}
    assert out["a"]["hits"] == 0 and out["a"]["data_integrity_flag"] == 0
    assert out["b"]["hits"] == 1 and out["b"]["anomaly_confidence_score"] == 0.5
    assert out["c"]["hits"] == 1


def test_rank_quantiles_and_dominant(spark):
    rows = [(dt.datetime(2025, 12, 1, 1), "F", "Z", float(v), 1.0, "b" if v % 2 else "a") for v in range(1, 21)]
    df = spark.createDataFrame(rows, "event_ts timestamp, facility_id string, zone_id string, "
                                     "growth_score double, light_ppfd double, cultivar string")
    r = rollups.daily_growth(df).collect()[0]
    assert r["p05_growth_score"] == 2.0 and r["p95_growth_score"] == 20.0
    assert r["dominant_cultivar"] == "a" and r["readings"] == 20


def test_daily_growth_works_out_the_records_once(spark):
    day = dt.datetime(2025, 12, 1, 1)
    rows = [(day, None, None, 0.5, 2.0, "b"), (day, None, None, 0.5, None, "a"), (day, None, None, None, 4.0, None),
            (day, None, None, 0.9, 6.0, None), (day, "F", "Z", None, None, None)]
    df = spark.createDataFrame(rows, "event_ts timestamp, facility_id string, zone_id string, "
                                     "growth_score double, light_ppfd double, cultivar string")
    out = rollups.daily_growth(df)
    got = {r["facility_id"]: tuple(r)[3:] for r in out.collect()}
    assert got[None] == (pytest.approx(1.9 / 3), 0.5, 0.9, 4.0, "a", 4)
    assert got["F"] == (None, None, None, None, None, 1)
    assert out._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def test_dli_example(spark):
    rows = [("M", dt.datetime(2025, 12, 1) + dt.timedelta(seconds=30 * i), 400.0) for i in range(16 * 120)]
    df = spark.createDataFrame(rows, "module_id string, timestamp timestamp, light_intensity_ppfd double")
    r = rollups.daily_light_integral(df).collect()[0]
    assert r["dli_sum"] == pytest.approx(23.04) and r["dli_mean"] == pytest.approx(23.04)


def test_moving_average_example(spark):
    rows = [("F", "M", dt.datetime(2025, 12, 1, 0, i), f"l{i}", v) for i, v in enumerate([23.5, 23.6, 23.4])]
    df = spark.createDataFrame(rows, "farm_id string, module_id string, timestamp timestamp, "
                                     "lineage_uuid string, air_temp_internal double")
    got = [r["ma3"] for r in timeseries.moving_average(df).orderBy("timestamp").collect()]
    assert got == pytest.approx([23.5, 23.55, 23.5])


def test_harvest_forecast_example(spark):
    # 100 readings in the last day at 24 °C, 65 %, PPFD 300, and daily means
    # giving 280 degree days over 20 days (14 per day).
    as_of = dt.datetime(2026, 1, 31)
    rows = [("F", "Z", as_of - dt.timedelta(minutes=10 * (i + 1)), 24.0, 65.0, 300.0) for i in range(100)]
    rows += [("F", "Z", as_of - dt.timedelta(days=d, hours=12), 24.0, 65.0, 300.0) for d in range(1, 20)]
    df = spark.createDataFrame(rows, "farm_id string, zone_id string, timestamp timestamp, "
                                     "air_temp_internal double, air_humidity double, light_intensity_ppfd double")
    r = forecast.harvest_forecast(df, as_of).collect()[0]
    assert r["gdd"] == pytest.approx(280.0)
    assert r["stress"] == 1.0 and r["days_to_harvest"] == 19.3
    assert r["biomass_g"] == 33.9 and r["stage"] == "VEGETATIVE"


def test_best_recipe_default(spark):
    groups = spark.createDataFrame([("A",), ("B",)], "species_variety string")
    rows = recipes.best_recipe(groups).collect()
    for r in rows:
        assert (r["opt_temp"], r["opt_ec"], r["opt_dli"], r["score"]) == (24.0, 1.8, 10.0, 75.0)


def test_best_recipe_matches_brute_force(spark):
    # Per-group centres: the closed form must equal a full grid search.
    groups = spark.createDataFrame([("A", 21.37, 2.05), ("B", 30.0, 1.0), ("C", 23.35, 1.85)],
                                   "species_variety string, c_t double, c_e double")
    got = {r["species_variety"]: r for r in
           recipes.best_recipe(groups, {"c_t": "c_t", "c_e": "c_e"}).collect()}
    for name, ct, ce in [("A", 21.37, 2.05), ("B", 30.0, 1.0), ("C", 23.35, 1.85)]:
        best = None
        for i in range(101):
            t = round(18 + 0.1 * i, 1)
            for j in range(14):
                e = round(1.2 + 0.1 * j, 1)
                for k in range(101):
                    d = round(10 + 0.1 * k, 1)
                    s = 0.6 * (100 - 1.5 * (t - ct) ** 2) + 0.4 * (100 - 5 * (e - ce) ** 2) - 2.5 * d
                    if best is None or s > best[0] + 1e-12:
                        best = (s, t, e, d)
        r = got[name]
        assert (r["opt_temp"], r["opt_ec"], r["opt_dli"]) == best[1:]
        assert r["score"] == pytest.approx(best[0], abs=1e-6)


def test_sign_and_verify_round_trip(spark):
    import hashlib
    import hmac
    df = spark.createDataFrame([("l1", dt.datetime(2026, 1, 1), "F1", 21.5, "", ""),
                                ("l2", dt.datetime(2026, 1, 1), None, None, "", "")],
                               "lineage_uuid string, timestamp timestamp, farm_id string, "
                               "air_temp_internal double, blockchain_hash string, audit_trail_signature string")
    key = b"made-up-key-for-the-test"
    signed = quality.sign_records(df, key)
    assert all(r["valid"] for r in quality.verify_records(signed, key).collect())
    row = signed.where("lineage_uuid = 'l1'").first()
    msg = f"v1.0:{row['blockchain_hash']}:2026-01-01T00:00:00.000000Z:F1".encode()
    assert row["audit_trail_signature"] == hmac.new(key, msg, hashlib.sha256).hexdigest()
    tampered = signed.withColumn("air_temp_internal", F.lit(99.0))
    assert not any(r["hash_ok"] for r in quality.verify_records(tampered, key).collect())
    assert not any(r["signature_ok"] for r in quality.verify_records(signed, b"other").collect())


def test_training_sequences_shape(spark):
    rows = [("B", dt.datetime(2026, 1, 1) + dt.timedelta(hours=i), f"l{i:02d}", float(i),
             *[float(i + k) for k in range(7)]) for i in range(20)]
    cols = ("batch_id string, timestamp timestamp, lineage_uuid string, fresh_biomass_est double, "
            + ", ".join(f"{c} double" for c in timeseries.SEQUENCE_FEATURES))
    out = timeseries.training_sequences(spark.createDataFrame(rows, cols)).orderBy("sample_index").collect()
    assert len(out) == 6
    assert [r["label"] for r in out] == [14.0, 15.0, 16.0, 17.0, 18.0, 19.0]
    assert all(len(r["window"]) == 14 and len(r["window"][0]) == 7 for r in out)
    # Standardised over rows 0..18 (each row once): mean 9, σ = sqrt(30).
    assert out[0]["window"][0][0] == pytest.approx((0 - 9) / math.sqrt(30))


def test_halo_windows_equal_whole_series_windows(spark):
    # A sparse series over many hours: some hours empty, some with one row,
    # some with many, plus an exact repeat.  Hour buckets with halos must give
    # what one bucket per series (a plain window) gives.
    import random
    rnd = random.Random(5)
    rows = []
    t = dt.datetime(2026, 1, 1)
    for i in range(120):
        t = t + dt.timedelta(minutes=rnd.choice([1, 2, 5, 90, 200]))
        for key in ("S1", "S2"):
            rows.append((key, "F", "M" + key, "B" + key, t, f"l{i:03d}{key}", 20 + rnd.random() * 5,
                         rnd.choice([None, 10.0 + i]), 1.0 + rnd.random(),
                         *[rnd.random() for _ in range(7)]))
    rows.append(rows[10])
    cols = ("sensor_hardware_id string, farm_id string, module_id string, batch_id string, "
            "timestamp timestamp, lineage_uuid string, air_temp_internal double, fresh_biomass_est double, "
            "leaf_area_index_lai double, " + ", ".join(f"f{i} double" for i in range(7)))
    df = spark.createDataFrame(rows, cols)
    seq = df.select("batch_id", "timestamp", "lineage_uuid", F.coalesce("fresh_biomass_est", F.lit(1.0)).alias(
        "fresh_biomass_est"), *[F.col(f"f{i}").alias(c) for i, c in enumerate(timeseries.SEQUENCE_FEATURES)])

    def same(a, b, order):
        ra, rb = a.orderBy(*order).collect(), b.orderBy(*order).collect()
        assert len(ra) == len(rb)

        def close(u, v):
            if isinstance(u, list) and isinstance(v, list):
                assert len(u) == len(v)
                for p, q in zip(u, v):
                    close(p, q)
            elif isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, rel=1e-9, abs=1e-12)
            else:
                assert u == v
        for x, y in zip(ra, rb):
            for u, v in zip(x, y):
                close(u, v)

    by_row = ["timestamp", "lineage_uuid"]
    same(timeseries.moving_average(df, bucket="hour"), timeseries.moving_average(df, bucket="year"),
         ["module_id", *by_row])
    same(timeseries.rolling_zscore(df, n=5, bucket="hour"), timeseries.rolling_zscore(df, n=5, bucket="year"),
         ["sensor_hardware_id", *by_row])
    same(timeseries.growth_rates(df, bucket="hour"), timeseries.growth_rates(df, bucket="year"),
         ["module_id", *by_row])
    same(timeseries.training_sequences(seq, length=3, bucket="hour"),
         timeseries.training_sequences(seq, length=3, bucket="year"), ["batch_id", "sample_index"])


def test_validate_contract_rules(spark):
    df = spark.createDataFrame([("a", "12", 5.0, "X1-Y2"), ("b", "", 120.0, "X?-Y2"), ("c", "x7", None, None)],
                               "id string, code string, rh double, cell string")
    rules = [{"name": "code_required", "kind": "required", "column": "code"},
             {"name": "code_int", "kind": "type", "column": "code", "type": "int"},
             {"name": "rh", "kind": "range", "column": "rh", "min": 0, "max": 100},
             {"name": "cell", "kind": "pattern", "column": "cell", "pattern": r"^X[0-9]+-Y[0-9]+$"}]
    out = {r["id"]: r for r in quality.validate_contract(df, rules, ["id"]).collect()}
    assert out["a"]["violations"] == [] and out["a"]["valid"]
    assert out["b"]["violations"] == ["code_required", "code_int", "rh", "cell"]
    assert out["c"]["violations"] == ["code_int"]


def test_read_json_files(spark, scratch):
    import os
    from canopy.sources.jsonfiles import read_json_records, records_as
    d = os.path.join(scratch, "landed")
    os.makedirs(d)
    with open(os.path.join(d, "one.json"), "w") as fh:
        fh.write('{"sensor_id": "A", "v": 1}')
    with open(os.path.join(d, "many.json"), "w") as fh:
        fh.write('[{"sensor_id": "B", "v": 2}, {"sensor_id": "C", "v": 3}]')
    with open(os.path.join(d, "lines.json"), "w") as fh:
        fh.write('{"sensor_id": "D", "v": 4}\n\n{"sensor_id": "E", "v": 5}\n')
    with open(os.path.join(d, "broken.json"), "w") as fh:
        fh.write('{"sensor_id": "F", "v": ')                  # truncated on purpose
    records, bad = read_json_records(spark, d)
    got = sorted(r["sensor_id"] for r in records_as(records, "sensor_id string, v int").collect())
    assert got == ["A", "B", "C", "D", "E"]
    assert [os.path.basename(r["source_file"]) for r in bad.collect()] == ["broken.json"]
