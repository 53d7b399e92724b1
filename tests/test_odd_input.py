"""Made-up messages, files and feeds with missing or odd values."""

import datetime as dt
import json

from canopy.operators import  vendor
from canopy.sources.jsonfiles import landed_records, unreadable_files

MESSAGE = "topic string, partition_id int, offset_id long, message_key string, received_at timestamp, payload string"


def test_files_with_odd_values_do_not_stop_the_job(spark):
    texts = ['{"device_id": "\\ud800", "ppfd": 1}', '{"note": ' + "[" * 200_000 + "]" * 200_000 + "}",
             '{"device_id": "a", "ppfd": ' + "9" * 400 + "}", '{"ppfd": NaN}', '{"device_id": "b", "ppfd": 2.5}']
    files = spark.createDataFrame(list(enumerate(texts)), "file_id long, content string")
    got = {r.file_id: (r.device_id, r.ppfd) for r in landed_records(files).collect()}
    assert got == {0: ("?", 1.0), 2: ("a", None), 4: ("b", 2.5)}
    assert {r.file_id for r in unreadable_files(files).collect()} == {1, 3}


def test_missing_vendor_readings_raise_no_alert(spark):
    at = dt.datetime(2026, 1, 1)
    docs = [{"plant_type": "basil", "ph": 6.0, "vpd": 1.0}, {"plant_type": "Basil ", "ph": 6.0, "temp": 40, "vpd": 1.0}, {"plant_type": "mint"}]
    df = spark.createDataFrame([("telemetry.vendor", 0, i, "k", at, json.dumps(d)) for i, d in enumerate(docs)], MESSAGE)
    targets = spark.createDataFrame([("R", "V", "Végétatif", 1, 1, 22.0, 6.0)], "recipe_id string, species_variety string, "
                                    "growth_stage string, version int, is_active int, target_temp_day double, target_ph double")
    got = {r.offset_id: (r.air_temp_internal, r.recipe_health, r.route) for r in vendor.vendor_record_ingest(df, targets).collect()}
    assert got == {0: (None, None, "store"), 1: (40.0, 64.0, "alert")}
    assert [r.offset_id for r in vendor.vendor_without_recipe(df, targets).collect()] == [2]
