"""Landed files, CSV lines, trials and lab records on small made-up rows."""

import datetime as dt

from canopy.operators import trials
from canopy.sources import jsonfiles


def test_landed_files(spark):
    contents = ['{"device_id": "a", "ppfd": 3, "note": {}}', '[{"ppfd": 1.5}, {"device_id": null}]', "[]",
                '{"device_id": " b "}\r\n\n{"measured_at": "t"}\n', '{"a": 1} x', '{"a": 1}\n{"a"', "", None, "5", "[1]", "<html>"]
    files = spark.createDataFrame(list(enumerate(contents)), "file_id long, content string")
    got = sorted(tuple(r) for r in jsonfiles.landed_records(files).collect())
    assert got == [(0, 0, "a", None, 3.0, None), (1, 0, None, None, 1.5, None), (1, 1, None, None, None, None),
                   (3, 0, " b ", None, None, None), (3, 1, None, "t", None, None)]
    assert sorted(r.file_id for r in jsonfiles.unreadable_files(files).collect()) == [4, 5, 6, 7, 8, 9, 10]


def test_positional_lines(spark):
    lines = ['2026-01-02 03:04:05,F1,Z1, R1 ,2,S1,L1,"Basil, large",21.5,n/a,400,,6.1,1.2,0.9', "bad,F1", None]
    got = trials.read_positional_csv(spark.createDataFrame(
        [(i, "f", x) for i, x in enumerate(lines)], "line_id long, file_name string, line string")).orderBy("line_id").collect()
    assert (got[0].measured_at, got[0].rack_id, got[0].species_variety, got[0].air_temp_internal, got[0].air_humidity,
            got[0].light_intensity_ppfd, got[0].health_score) == (
        dt.datetime(2026, 1, 2, 3, 4, 5), "R1", "Basil, large", 21.5, 0.0, 0.0, 0.9)
    assert got[1].measured_at is None and got[1].farm_id == "F1" and got[1].health_score == 0
    assert (got[1].rack_id, got[2].farm_id, got[2].level_index) == ("UNKNOWN", "UNKNOWN", 0)


def test_sensory_notes(spark):
    columns = ", ".join(f"{a}_aroma double" for a in trials.AROMAS)
    rows = [(1, "sensory", "s", 10.0, 40.0, 40.0, None, 20.0, 0.0, 0.0, 0.0), (2, "sensory", "t", *[None] * 8), (3, "leaf", "u", *[1.0] * 8)]
    got = trials.sensory_profile(spark.createDataFrame(rows, f"record_id long, kind string, sample_name string, {columns}"))
    one, two = got.orderBy("record_id").collect()
    assert (one.top_notes, one.overall, one.intensity) == (["clove", "pepper", "grassy"], 100 / 3, 110 / 7)
    assert (two.top_notes, two.overall, two.intensity) == ([], None, None)


def test_panel_samples_and_leaves_become_wide_records(spark):
    trial = spark.createDataFrame([], "record_id long, kind string, date int, time string, container string, crop string, "
                                  "placement string, temp_c double, humidity_pct double, dew_point_c double")
    names = [*(f"{a}_aroma" for a in trials.AROMAS), "leaf_thickness", "leaf_mass_kg", "root_mass_kg", "leaf_area_dm2",
             "water_use_efficiency", "leaf_nitrogen_pct", "light_compensation", "conductance", "electron_transport"]
    rows = [{"record_id": 1, "kind": "sensory", "sample_name": "Thai Anise-27", "citrus_aroma": 20.0, "mint_aroma": 40.0,
             "leaf_thickness": 29.0}, {"record_id": 2, "kind": "sensory"},
            {"record_id": 3, "kind": "leaf", "sample_name": "LF-1", "treatment": "Dry ", "leaf_mass_kg": 0.5,
             "root_mass_kg": 0.125, "leaf_area_dm2": 13.5, "water_use_efficiency": 5.5, "light_compensation": 28.0},
            {"record_id": 4, "kind": "leaf", "leaf_mass_kg": 0.0, "root_mass_kg": 0.1},
            {"record_id": 5, "kind": "gas_dark", "cultivar": "Thai Anise", "conductance": 0.25}]
    lab = spark.createDataFrame(rows, "record_id long, kind string, sample_name string, treatment string, cultivar string, "
                                + ", ".join(f"{n} double" for n in names))
    got = trials.harmonise_trials(trial, lab).orderBy("record_id").collect()
    assert [r.record_id for r in got] == [1, 2, 3, 4, 5]
    panel, blank, leaf, massless, gas = got
    assert (panel.batch_id, panel.species_variety, panel.aroma_compounds_ratio, panel.leaf_thickness) == (
        "Thai Anise-27", "Thai Anise", 0.3, 29.0)
    assert blank.aroma_compounds_ratio is None and massless.root_shoot_ratio is None
    assert (leaf.batch_id, leaf.treatment, leaf.fresh_biomass_est, leaf.root_shoot_ratio, leaf.leaf_area_dm2,
            leaf.wue_current, leaf.light_compensation_point) == ("LF-1", "dry", 500.0, 0.25, 13.5, 5.5, 28.0)
    assert gas.stomatal_conductance == 0.25
