"""Streams whose deliveries arrive out of landing order or repeat earlier lines."""

import datetime as dt

from flight_lines import flight_line, lines_frame

from ontrack.plans.loads import upsert_table
from ontrack.sources.flight_table import read_table
from ontrack.streaming import jobs


def deliver(spark, folder, number, day, lines):
    """One delivery that landed on a day of February 2007, added to the stream's folder."""
    frame = lines_frame(spark, lines, f"ontime/2007-01/t-b{number:04d}.csv", number, dt.datetime(2007, 2, day))
    frame.coalesce(1).write.mode("append").parquet(folder)


def test_line_that_landed_later_wins_whatever_arrives_last(spark, tmp_path):
    files, root, side, checkpoint = (str(tmp_path / n) for n in ("files", "table", "side", "checkpoint"))
    # Each run ends with a fold, so the second compares with folded rows.
    for number, (day, delay) in enumerate([(5, "50.00"), (1, "10.00"), (7, "70.00"), (6, "60.00")]):
        deliver(spark, files, number, day, [flight_line(delay=delay)])
        jobs.flight_table_stream(jobs.read_line_stream(spark, files), root, side, checkpoint)
        expected = "50.00" if number < 2 else "70.00"
        assert [r.arr_delay_minutes for r in jobs.current_flight_table(spark, root).collect()] == [expected]
    assert [r.written_at for r in read_table(spark, root).collect()] == [dt.datetime(2007, 2, 7)]


def test_text_repeated_in_three_deliveries_is_written_once(spark, tmp_path):
    files, out, checkpoint = (str(tmp_path / n) for n in ("files", "out", "checkpoint"))
    for number in range(3):
        deliver(spark, files, number, 1 + number, ["same", f"only {number}", "same", ""])
        jobs.dedup_stream(jobs.read_line_stream(spark, files), out, checkpoint)
    rows = sorted((r.line, r.line_id, r.file_name[-8:-4]) for r in jobs.all_batches(spark, out).collect())
    assert rows == [("only 0", 1, "0000"), ("only 1", 1, "0001"), ("only 2", 1, "0002"), ("same", 0, "0000")]


def test_batch_load_and_stream_share_a_table(spark, tmp_path):
    files, root, side, checkpoint = (str(tmp_path / n) for n in ("files", "table", "side", "checkpoint"))

    def delays():
        return [[r.arr_delay_minutes for r in read(spark, root).collect()] for read in (jobs.current_flight_table, read_table)]

    def load(day, delay):
        lines = lines_frame(spark, [flight_line(delay=delay)], f"day{day}.csv", day, dt.datetime(2007, 2, day))
        upsert_table(spark, lines, root, f"{side}/load{day}")

    deliver(spark, files, 0, 5, [flight_line(delay="5.00")])
    jobs.flight_table_stream(jobs.read_line_stream(spark, files), root, side, checkpoint)
    load(9, "9.00")
    assert delays() == [["9.00"], ["9.00"]]
    # A line that landed before the loaded one arrives in the stream, and the run ends with a fold.
    deliver(spark, files, 1, 7, [flight_line(delay="7.00")])
    jobs.flight_table_stream(jobs.read_line_stream(spark, files), root, side, checkpoint)
    assert delays() == [["9.00"], ["9.00"]]
    load(3, "3.00")
    assert delays() == [["9.00"], ["9.00"]]
    load(11, "11.00")
    assert delays() == [["11.00"], ["11.00"]]


def test_backlog_of_many_deliveries_takes_few_batches(spark, tmp_path):
    files, out, checkpoint = (str(tmp_path / n) for n in ("files", "out", "checkpoint"))
    for number in range(13):
        deliver(spark, files, number, 1 + number, ["same", f"only {number}"])
    pattern = f"{files}/*.parquet"
    lines = jobs.read_line_stream(spark, pattern, jobs.backlog_batch(spark, pattern))
    jobs.dedup_stream(lines, out, checkpoint)
    assert jobs.all_batches(spark, out).count() == 14
    assert len(list((tmp_path / "out").glob("batch_id=*"))) == 5
