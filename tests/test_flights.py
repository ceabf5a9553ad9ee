"""Histories, journeys, the archive and the field profile on small made-up lines."""

import datetime as dt
import random
from collections import defaultdict

from flight_lines import HEADER, flight_line, lines_frame

from ontrack.functions.fields import FIELD_NAMES
from ontrack.operators.history import states_at
from ontrack.plans import flights


def deliveries(spark, *texts_by_day):
    """One delivery per (day of February 2007, lines)."""
    frames = [lines_frame(spark, texts, f"ontime/2007-01/t-b{i:04d}.csv", i, dt.datetime(2007, 2, day))
              for i, (day, texts) in enumerate(texts_by_day)]
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole


def test_history_holds_one_state_per_key_at_any_moment(spark):
    a, b = flight_line(delay="1.00"), flight_line(delay="2.00")
    other = flight_line(carrier="UA")
    # Delivered out of order, with a repeat, a return to an earlier text and two lines of one key in one delivery.
    history = flights.row_history(deliveries(spark, (9, [a]), (1, [b, a]), (3, [a, other]), (5, [b]), (7, ["short"]))).cache()
    rows = sorted((r.row_key[:2], r.version, r.entire_row, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect())
    assert rows == [("AA", 1, a, 1, 5), ("AA", 2, b, 5, 9), ("AA", 3, a, 9, None), ("UA", 1, other, 3, None)]
    for day, expected in ((1, {a}), (4, {a, other}), (5, {b, other}), (20, {a, other})):
        assert {r.entire_row for r in states_at(history, dt.datetime(2007, 2, day)).collect()} == expected
    assert states_at(history, dt.datetime(2007, 1, 31)).isEmpty()


def test_journeys_match_brute_force(spark):
    rng = random.Random(1)
    # A hub that most flights change at, equal times, legs that arrive before they leave, and direct flights.
    rows = [(f"2007-07-0{rng.randrange(1, 4)}", rng.choice("AABHHHZ"), rng.choice("ZZBHHHA"), rng.choice([600, 700, 930, 1300]),
             rng.choice([700, 930, 1100, 2000]), rng.randrange(90) / 2) for _ in range(900)]
    frame = spark.createDataFrame(rows, "flight_date string, origin string, dest string, dep int, arr int, delay double")
    expected = defaultdict(lambda: [0, 0.0])
    for day, o, via, dep, arr, delay in rows:
        for day2, via2, d, dep2, _, delay2 in rows:
            if (day, via) == (day2, via2) and o == "A" and d == "Z" and via not in "AZ" and dep < arr < dep2:
                expected[day][0] += 1
                expected[day][1] += delay + delay2
    got = {r.flight_date: [r.pairs, r.total_delay] for r in flights.connecting_delay(frame, "A", "Z").collect()}
    assert got == expected and sum(p for p, _ in got.values()) > 400


def test_archive_keeps_the_last_correction_and_tells_why_lines_are_rejected(spark, tmp_path):
    good = flight_line(delay="5.00")
    bad = [flight_line(date="2007-02-30"), flight_line(month="13"), flight_line(year="x"), flight_line(carrier=""), "a,b",
           good[:-1] + '"', HEADER, ""]
    lines = deliveries(spark, (5, [flight_line(delay="9.00")]), (1, [good, good, *bad]))
    archive, rejected = flights.write_archive(lines, str(tmp_path / "archive"))
    assert [(str(r.flight_date), r.arr_delay_minutes, r.copies, r.year, r.month) for r in archive.collect()] == [
        ("2007-01-05", 9.0, 3, 2007, 1)]
    reasons = [r.reason for r in rejected.orderBy("line_no").collect()]
    assert reasons == ["bad_date", "bad_month", "bad_year", "no_carrier", "short", "unclosed_quote", "bad_year", "short"]
    assert (tmp_path / "archive/flights/year=2007/month=1").is_dir()


def test_profile_of_every_field(spark):
    lines = lines_frame(spark, [HEADER, flight_line(delay="NaN"), flight_line(delay=" 1e1 "), flight_line(delay=" 1e1 "), "x"])
    profile = {r.field: r for r in flights.field_profile(lines).collect()}
    assert set(profile) == set(FIELD_NAMES)
    delay, tail = profile["ArrDelayMinutes"], profile["TaxiOut"]
    assert (delay.filled, delay.numeric, delay.distinct_values, delay.max_length) == (3, 2, 2, 5)
    assert (tail.absent, tail.empty, tail.filled, tail.max_length) == (0, 3, 0, None)
    assert len(flights.field_profile(lines.limit(0)).collect()) == 56
