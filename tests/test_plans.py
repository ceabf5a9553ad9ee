"""Physical plans: filters reach the scan, folders are pruned, nothing runs in Python."""

import pytest

from ontrack.plans import audits, loads, reports, table_reports
from ontrack.sources import flight_table as ft


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_scan_pushes_both_cell_tests(spark, data_root):
    plan = plan_text(table_reports.scan_flight_table(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(year,2007)" in plan and "EqualTo(cancelled,0.00)" in plan


def test_prefix_scan_is_a_pushed_filter(spark, data_root):
    plan = plan_text(table_reports.flight_table_prefix_scan(spark, f"{data_root}/sf0.001", "AA", "2007", "4"))
    assert "StringStartsWith(row_key,AA_2007_4_)" in plan


def test_partitioned_table_prunes_year_and_key_range(spark, data_root, tmp_path):
    root = str(tmp_path / "table")
    loads.import_flat_table(spark, table_reports.cells_of(spark, f"{data_root}/sf0.001"), root)
    year_plan = plan_text(table_reports.scan_table_year(spark, root, 2007))
    assert "PartitionFilters: [isnotnull(year_part" in year_plan and "year_part#" in year_plan
    prefix = table_reports.prefix_scan_table(spark, root, "AA", "2007", "4")
    prefix_plan = plan_text(prefix)
    assert "key_range#" in prefix_plan.split("PartitionFilters:")[1].split("]")[0]
    flat = table_reports.prefix_scan(table_reports.cells_of(spark, f"{data_root}/sf0.001"), "AA", "2007", "4")
    assert sorted(map(tuple, prefix.collect())) == sorted(map(tuple, flat.collect()))


def test_table_layout_is_sorted_within_folders(spark, data_root, tmp_path):
    root = str(tmp_path / "table")
    loads.import_flat_table(spark, table_reports.cells_of(spark, f"{data_root}/sf0.001"), root)
    snapshot = ft.current_snapshot(spark, root)
    from pyspark.sql import functions as F

    files = spark.read.parquet(snapshot).select("row_key", F.input_file_name().alias("f"))
    for f in {r.f for r in files.select("f").distinct().collect()}:
        keys = [r.row_key for r in spark.read.parquet(f).select("row_key").collect()]
        assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))


@pytest.mark.parametrize("job", [
    reports.monthly_mean, reports.monthly_delay_wide, reports.lossy_key_impact,
    loads.latest_flight_per_key, loads.flight_table_diff, audits.file_quality_report,
    table_reports.monthly_mean_from_table,
])
def test_no_python_in_plans(spark, data_root, job):
    plan = plan_text(job(spark, f"{data_root}/sf0.001"))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_point_lookup_reads_one_key_range(spark, data_root, tmp_path):
    root = str(tmp_path / "table")
    cells = table_reports.cells_of(spark, f"{data_root}/sf0.001")
    loads.import_flat_table(spark, cells, root)
    key = cells.orderBy("row_key").first().row_key
    found = table_reports.point_lookup(spark, root, key)
    assert [r.row_key for r in found.collect()] == [key]
    assert "key_range#" in plan_text(found).split("PartitionFilters:")[1].split("]")[0]
