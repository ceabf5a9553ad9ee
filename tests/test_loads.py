"""Re-running loads: an upsert twice gives the same table; a resumed load applies nothing twice."""

import pytest

from ontrack.plans import loads
from ontrack.sources import flight_table as ft
from ontrack.sources.tables import read_flight_cells, read_load_log


def table_rows(spark, root):
    return sorted(tuple(r) for r in ft.read_table(spark, root).drop("key_range").collect())


def test_upsert_twice_is_the_same_table(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    root = str(tmp_path / "table")
    loads.upsert_flight_table(spark, folder, root)
    first = table_rows(spark, root)
    loads.upsert_flight_table(spark, folder, root)
    assert table_rows(spark, root) == first
    assert ft.current_snapshot(spark, root) is not None


def test_resume_then_rerun_applies_nothing(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    root = str(tmp_path / "table")
    loads.import_flat_table(spark, loads._cells(spark, folder), root)
    lines = loads._lines(spark, folder)
    log = read_load_log(spark, f"{folder}/load_log.parquet")
    assert loads.pending(lines, log).count() > 0
    loads.resume_load(spark, lines, log, root, str(tmp_path / "log1"), str(tmp_path / "rej1"))
    after_first = table_rows(spark, root)
    new_log = spark.read.parquet(str(tmp_path / "log1"))
    assert loads.pending(lines, new_log).count() == 0
    loads.resume_load(spark, lines, new_log, root, str(tmp_path / "log2"), str(tmp_path / "rej2"))
    assert table_rows(spark, root) == after_first
    assert spark.read.parquet(str(tmp_path / "log2")).count() == new_log.count()


def test_quarantine_and_good_lines_split_the_input(spark, data_root, tmp_path):
    from ontrack.plans import audits

    folder = f"{data_root}/odd"
    lines = loads._lines(spark, folder)
    audits.split_malformed(lines, str(tmp_path / "judged"))
    bad_rows = spark.read.parquet(str(tmp_path / "judged/malformed=true"))
    bad = {r.line_id for r in bad_rows.where("reason is not null").collect()}
    good = spark.read.parquet(str(tmp_path / "judged/malformed=false")).drop("reason")
    assert good.columns == lines.columns
    good_rows = {tuple(r) for r in good.collect()}
    all_rows = {tuple(r) for r in lines.collect()}
    assert good_rows | {r for r in all_rows if r[0] in bad} == all_rows
    assert not any(r[0] in bad for r in good_rows)


def test_second_resume_applies_nothing(spark, data_root, tmp_path):
    root, folder = str(tmp_path / "table"), f"{data_root}/sf0.001"
    first = loads.resume_flight_load(spark, folder, root).count()
    log, number = loads.newest_log(spark, f"{root}/load_log").count(), ft.last_commit_number(spark, root)
    assert loads.resume_flight_load(spark, folder, root).count() == first
    assert loads.newest_log(spark, f"{root}/load_log").count() == log
    assert ft.last_commit_number(spark, root) == number == 1


def test_second_of_two_writers_fails(spark, data_root, tmp_path):
    root = str(tmp_path / "table")
    cells = read_flight_cells(spark, f"{data_root}/sf0.001/flight_cells.parquet")
    seen = ft.last_commit_number(spark, root)
    ft.replace_table(spark, cells, root, base=seen)
    with pytest.raises(Exception, match="exist"):
        ft.replace_table(spark, cells.limit(1), root, base=seen)
    assert ft.read_table(spark, root).count() == cells.count()


def test_old_versions_go_and_kept_ones_read_back_unchanged(spark, data_root, tmp_path):
    root = str(tmp_path / "table")
    cells = read_flight_cells(spark, f"{data_root}/sf0.001/flight_cells.parquet")
    ft.replace_table(spark, cells.limit(1), root)
    writer = ft.TableWriter(spark, root)
    expected = {}
    for size in (2, 3, 4, 5):
        number = writer.replace(cells.orderBy("row_key").limit(size), f"size {size}")
        expected[number] = sorted(r.row_key for r in ft.read_table(spark, root).collect())
    assert writer.remove_old(2) == [2, 3]
    # The first version was written by someone else, so it isn't this writer's to remove.
    kept = {number: path for number, path, _ in ft.versions(spark, root)}
    assert list(kept) == [1, 4, 5]
    for number in (4, 5):
        assert sorted(r.row_key for r in ft.read_snapshot(spark, kept[number]).collect()) == expected[number]
    assert len(list((tmp_path / "table/snapshots").iterdir())) == 3
    assert writer.remove_old(2) == [] and ft.read_table(spark, root).count() == 5
    with pytest.raises(ValueError):
        writer.remove_old(0)
