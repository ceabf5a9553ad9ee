"""Months of the cutoff counts close once, leave the state and take nothing in afterwards."""

import datetime as dt

from flight_lines import flight_line
from test_stream_order import deliver

from ontrack.streaming import jobs


def test_month_closes_once_and_late_lines_go_to_the_side(spark, tmp_path):
    files, counts, late, checkpoint = (str(tmp_path / n) for n in ("files", "counts", "late", "checkpoint"))

    def run():
        jobs.late_cutoff_stream(jobs.read_line_stream(spark, files), counts, late, checkpoint, cutoff_days=10)
        rows = jobs.monthly_counts(spark, counts, late).collect()
        return {(r.year, r.month): (r.n, r.mean, r.late, r.closed) for r in rows}

    def line(month, delay, year="2007"):
        return flight_line(year=year, month=month, delay=delay)

    deliver(spark, files, 0, 1, [line("1", "10.00"), line("1", "20.00"), line("2", "4.00"), line("1", "1.00", "9999999")])
    far = (9999999, 1)
    assert run() == {(2007, 1): (2, 15.0, 0, False), (2007, 2): (1, 4.0, 0, False), far: (1, 1.0, 0, False)}
    # January's cutoff is 11 February: this delivery still counts, the next one doesn't.
    deliver(spark, files, 1, 10, [line("1", "30.00")])
    deliver(spark, files, 2, 12, [line("1", "99.00"), line("2", "6.00"), line("12", "5.00", "0")])
    expected = {(2007, 1): (3, 20.0, 1, True), (2007, 2): (2, 5.0, 0, False), far: (1, 1.0, 0, False), (0, 12): (0, None, 1, True)}
    assert run() == expected
    deliver(spark, files, 3, 14, [line("1", "98.00"), line("2", "8.00")])
    assert run() == expected | {(2007, 1): (3, 20.0, 2, True), (2007, 2): (3, 6.0, 0, False)}
    closed = [(r.month, r.n) for r in spark.read.parquet(counts).where("closed").collect()]
    assert closed == [(1, 3)]
    states = spark.read.format("statestore").load(f"{checkpoint}/counts").select("key.*").collect()
    assert sorted((r.year, r.month) for r in states) == [(2007, 2), far]
    assert {r.landed_at for r in spark.read.parquet(late).where("month = 1").collect()} == {dt.datetime(2007, 2, 12), dt.datetime(2007, 2, 14)}
