"""Plan checks: expression-only jobs stay JVM-side, and scans are pruned
and filtered at the Parquet reader."""

import contextlib
import io
from functools import partial

import pytest

from canopy.plans import warehouse


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", [
    warehouse.psychrometrics, warehouse.growth_score, warehouse.plant_physiology,
    warehouse.threshold_alerts, warehouse.validate_physical_ranges, warehouse.operational_cockpit,
    warehouse.executive_finance, partial(warehouse.sign_records, key=b"made up for this test"),
])
def test_no_python_evaluation(spark, data_dir, job):
    plan = _plan(job(spark, data_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_projection_reaches_scan(spark, data_dir):
    plan = _plan(warehouse.psychrometrics(spark, data_dir))
    schema_line = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    for col in ("lineage_uuid", "timestamp", "air_temp_internal", "air_humidity"):
        assert col in schema_line
    assert "fresh_biomass_est" not in schema_line


def test_time_filter_reaches_scan(spark, data_dir):
    plan = _plan(warehouse.operational_cockpit(spark, data_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("GreaterThanOrEqual(timestamp" in line for line in pushed)


@pytest.mark.parametrize("job", [
    warehouse.hourly_downsample, warehouse.moving_average,
    warehouse.rolling_zscore, warehouse.growth_rates, warehouse.check_stage_sequence,
    warehouse.sustained_alerts, warehouse.crop_cycles, warehouse.operational_cockpit,
])
def test_no_single_partition_step(spark, data_dir, job):
    # Row-level and per-group jobs must never funnel all rows through one task.
    plan = _plan(job(spark, data_dir))
    assert "SinglePartition" not in plan


def test_series_windows_are_split_by_day(spark, data_dir):
    plan = _plan(warehouse.moving_average(spark, data_dir))
    window_lines = [line for line in plan.splitlines() if line.lstrip().startswith("Window")
                    or "windowspecdefinition" in line]
    assert window_lines and all("__b" in line for line in window_lines if "windowspecdefinition" in line)
