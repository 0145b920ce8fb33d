"""Physical plans: pruning, pushdown, no Python evaluation, no per-stage Expand in funnels."""

import contextlib
import io
import os

import pytest

from adfunnel.operators.subjects import subject_rows
from adfunnel.plans import  reports
from adfunnel.schema import LOG_COLUMNS
from adfunnel.sources.tables import read_release_log


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def partitioned(spark, odd):
    """The odd log stored as a bdp_day-partitioned folder, as a production log is."""
    import tempfile

    root = tempfile.mkdtemp(prefix="adfunnel-plans-", dir="/tmp")
    read_release_log(spark, odd).write.partitionBy("bdp_day").parquet(os.path.join(root, "release_log.parquet"))
    return root


def test_day_is_a_string_and_prunes_partitions(spark, partitioned):
    log = read_release_log(spark, partitioned, ["2024-03-15"])
    assert dict(log.dtypes)["bdp_day"] == "string"
    plan = plan_of(subject_rows(log, "exposure"))
    assert "PartitionFilters: [isnotnull(bdp_day" in plan and "2024-03-15" in plan
    assert "EqualTo(release_status,03)" in plan


def test_exposure_and_click_never_read_the_payload(spark, partitioned):
    for subject in ("exposure", "click"):
        plan = plan_of(subject_rows(read_release_log(spark, partitioned, ["2024-03-15"]), subject))
        read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
        assert read_schema and all("exts" not in line for line in read_schema)


def test_customer_load_pushes_stage_filter(spark, partitioned):
    plan = plan_of(subject_rows(read_release_log(spark, partitioned, ["2024-03-15"]), "customer", "2024-12-31"))
    assert "EqualTo(release_status,01)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_funnels_avoid_expand(spark, odd):
    for job in (reports.funnel_by_channel, reports.funnel_by_source, reports.daily_funnel_summary):
        assert "Expand" not in plan_of(job(spark, odd))


def test_reports_read_only_needed_columns(spark, partitioned):
    plan = plan_of(reports.daily_stage_counts(spark, partitioned))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("exts" not in line and "channels" not in line for line in read_schema)
    assert set(read_release_log(spark, partitioned).columns) == set(LOG_COLUMNS)
