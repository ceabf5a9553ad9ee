"""Raw CSV folders: order without a sort, the load with its report, and a refused load."""

import datetime as dt

import pytest
from flight_lines import flight_line

from ontrack.plans import csv_folder
from ontrack.sources import flight_table as ft
from ontrack.sources.tables import read_csv_lines


def test_order_key_follows_each_file_over_many_pieces(spark, tmp_path):
    # Made-up lines: one long file, one of blank lines only, and many short files that share a task.
    texts = {"long.csv": [f"{i}," + "x" * (i % 90) for i in range(3000)], "blank.csv": [""] * 9000}
    texts |= {f"short{k}.csv": [f"{k}-{i}" for i in range(k)] for k in range(1, 30)}
    for name, lines in texts.items():
        (tmp_path / name).write_text("".join(f"{t}\n" for t in lines))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        read = read_csv_lines(spark, str(tmp_path))
        plan = read._jdf.queryExecution().toString()
        rows = read.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert "Exchange" not in plan and "Sort" not in plan
    found = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        found.setdefault(r.file_name.rsplit("/", 1)[1], []).append(r.line)
    assert found == texts
    assert len({(r.file_name, r.line_no) for r in rows}) == len(rows)


def test_folder_time_decides_which_line_stays(spark, tmp_path):
    for day, delay in (("2007-03-09 10:00:00", "40.00"), ("2007-03-02 10:00:00", "7.00")):
        folder = tmp_path / "in" / f"landed_at={day.replace(':', '%3A')}"
        folder.mkdir(parents=True)
        (folder / "a.csv").write_text(flight_line(delay=delay) + "\n" + flight_line(date="2007-01-06", delay="1.00") + "\n")
    report = csv_folder.load_and_report(spark, str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "report"))
    zeros = "".join(f", ({m}, 0)" for m in range(2, 13))
    assert [(r.carrier, r.month, r.n, r.text) for r in report.collect()] == [("AA", 1, 2, "(1, 21)" + zeros)]
    rows = ft.read_table(spark, str(tmp_path / "table")).collect()
    assert {r.written_at for r in rows} == {dt.datetime(2007, 3, 9, 10)}
    assert spark.read.text(str(tmp_path / "report")).first().value == "AA\t(1, 21)" + zeros


def test_unloadable_line_leaves_the_table_alone(spark, tmp_path):
    (tmp_path / "a.csv").write_text(flight_line() + "\nshort,line\n")
    with pytest.raises(csv_folder.UnloadableLines) as refused:
        csv_folder.load_and_report(spark, str(tmp_path), str(tmp_path / "table"), str(tmp_path / "report"))
    assert [r.reason for r in refused.value.lines.collect()] == ["short"]
    assert ft.current_snapshot(spark, str(tmp_path / "table")) is None
