"""Versions of the keyed table share what they have in common and read back whole."""

import datetime as dt
import random

from flight_lines import flight_line, lines_frame

from ontrack.operators.keyed import latest_per_key, table_rows, table_updates
from ontrack.plans.retention import merge_by_month, version_report
from ontrack.sources import flight_table as ft


def test_monthly_merges_write_their_own_rows_and_match_brute_force(spark, tmp_path):
    rng = random.Random(3)
    # Made-up flights, one key per carrier; the table holds two that landed in April.
    held = [flight_line(carrier=c, delay="1.00") for c in ("C0", "C1")]
    landed = dt.datetime(2007, 4, 15)
    writer = ft.TableWriter(spark, str(tmp_path / "table"))
    writer.replace(table_updates(latest_per_key(table_rows(lines_frame(spark, held, landed_at=landed)))))
    state = {f"C{i}": (landed, line) for i, line in enumerate(held)}
    lines, expected = None, []
    for month in range(2, 8):
        # The newest month repeats a line that the table has by then.
        carriers = {f"C{rng.randrange(9)}" for _ in range(5)} | {"C0", "C1"}
        changed = 0
        texts = [flight_line(carrier=c, delay=f"{rng.randrange(3)}.00") for c in sorted(carriers)]
        day = dt.datetime(2007, month, 3)
        for carrier, text in zip(sorted(carriers), texts, strict=True):
            before = state.get(carrier, (dt.datetime.min, None))
            if before[0] < day:
                changed += before[1] != text
                state[carrier] = (day, text)
        frame = lines_frame(spark, texts, f"ontime/{month}.csv", month, day)
        lines = frame if lines is None else lines.unionByName(frame)
        expected.append((f"2007-{month:02d}", len(state), changed))
    merge_by_month(writer, lines, str(tmp_path / "months"), keep=3)
    report = version_report(spark, writer.root).orderBy("version").collect()
    assert [tuple(r)[1:] for r in report] == expected[-3:]
    assert {r.entire_row for r in ft.read_table(spark, writer.root).collect()} == {text for _, text in state.values()}
    assert {r.entire_row for r in ft.scan_year(spark, writer.root, 2007).collect()} == {text for _, text in state.values()}
    # Only what the three versions need is left, and the newest one's own files hold its month alone.
    assert len(list((tmp_path / "table/snapshots").iterdir())) == 3
    assert spark.read.parquet(ft.current_snapshot(spark, writer.root)).count() == len(texts)
