"""Figures per delivery are counted by hash: no line is sorted or kept for them."""

import re

import pytest
from flight_lines import flight_line, lines_frame

from ontrack.plans import audits


def first_aggregate(df) -> str:
    """The aggregate nearest to the scan."""
    return re.findall(r"(\w*Aggregate)\b", df._jdf.queryExecution().sparkPlan().toString())[-1]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("feed"))
    lines_frame(spark, [flight_line(), "", "short"]).write.parquet(f"{path}/ontime_lines.parquet")
    return path


def test_file_quality_is_counted_by_hash(spark, folder):
    report = audits.file_quality_report(spark, folder)
    assert first_aggregate(report) == "HashAggregate"
    assert [tuple(r)[3:] for r in report.collect()] == [(3, 1, 0, 2, 2)]


def test_late_lines_are_counted_by_hash(spark, folder):
    report = audits.late_lines_report(spark, folder)
    assert first_aggregate(report) == "HashAggregate"
    assert [tuple(r)[2:] for r in report.collect()] == [("2007-01", 1, 0, None)]


def test_landed_lines_are_counted_by_hash(spark, folder):
    manifest = spark.createDataFrame([(0, "t.csv", 3)], "landing_id long, file_name string, declared_lines int")
    report = audits.validate_landed(manifest, audits._lines(spark, folder))
    assert first_aggregate(report) == "HashAggregate"
    assert [tuple(r) for r in report.collect()] == [(0, "t.csv", 3, 3, "ok")]
