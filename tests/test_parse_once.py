"""Lines are judged once, and only split into fields where the fields are needed."""

from flight_lines import HEADER, flight_line, lines_frame
from pyspark.sql import functions as F
from test_stream_order import deliver

from ontrack.functions import fields as fl
from ontrack.operators.cleaning import parse_lines
from ontrack.plans import loads
from ontrack.sources import flight_table as ft
from ontrack.streaming import jobs

# Made-up lines, some of them broken on purpose.
GOOD, BAD = [flight_line(), flight_line(month="2")], ["short", flight_line(year="x"), flight_line()[:-1] + '"']


def test_quarantine_judges_each_line_once(spark, tmp_path, monkeypatch):
    files, out, good, checkpoint = (str(tmp_path / n) for n in ("files", "out", "good", "checkpoint"))
    deliver(spark, files, 0, 1, GOOD + BAD)
    judged, reason = spark.sparkContext.accumulator(0), jobs.malformed_reason()

    def counted(text):
        judged.add(1)
        return text

    monkeypatch.setattr(jobs, "malformed_reason", lambda: F.udf(counted, "string")(reason))
    jobs.quarantine_stream(jobs.read_line_stream(spark, files), out, good, checkpoint)
    assert sorted(r.reason for r in jobs.all_batches(spark, out).collect()) == ["bad_year", "short", "unclosed_quote"]
    assert sorted(r.line for r in jobs.all_batches(spark, good).collect()) == sorted(GOOD)
    assert judged.value == len(GOOD + BAD)


def test_table_with_all_batches_folded_is_read_without_a_shuffle(spark, tmp_path):
    files, root, side, checkpoint = (str(tmp_path / n) for n in ("files", "table", "side", "checkpoint"))
    deliver(spark, files, 0, 1, GOOD + BAD)
    jobs.flight_table_stream(jobs.read_line_stream(spark, files), root, side, checkpoint)
    table = jobs.current_flight_table(spark, root)
    assert table.count() == 3 and "Exchange" not in table._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.reason for r in jobs.all_batches(spark, side).collect()) == ["short", "unclosed_quote"]


ENOUGH, QUOTED = "," * 41, '"' + "," * 50 + '"'
ODD = [*GOOD, *BAD, HEADER, "", None, ENOUGH, ENOUGH[1:], QUOTED, QUOTED + ENOUGH, '"' + ENOUGH, ENOUGH + '"a""b"',
       ENOUGH + '"a""b', ENOUGH + "\n", '"a\nb"' + ENOUGH + "\r", "a\nb" + ENOUGH[1:]]


def test_matching_a_line_agrees_with_splitting_it(spark):
    parsed = parse_lines(lines_frame(spark, ODD)).select(fl.well_formed().alias("split"), fl.is_well_formed_line(F.col("line")).alias("matched"))
    rows = parsed.collect()
    assert [r.matched for r in rows] == [r.split for r in rows] and {r.split for r in rows} == {True, False}


def test_kept_fields_are_those_of_the_split_line(spark):
    lines, keep = lines_frame(spark, [*ODD, 'a"b,""c"$1\\,d' + ENOUGH + '"x,y",z', ENOUGH + '"l,""a""st"']), [0, 1, 12, 41]
    split = parse_lines(lines).select("line_id", F.when(fl.well_formed(), F.array(*[F.get(fl.FIELDS_COL, i) for i in map(F.lit, keep)])).alias("f"))
    kept = fl.with_kept_fields(lines, keep).select("line_id", F.col(fl.FIELDS_COL).alias("f"))
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, split.collect()))


def test_load_checks_lines_in_the_pass_that_stores_them(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(text):
        read.add(1)
        return text

    def load(texts):
        lines = lines_frame(spark, texts).withColumn("line", F.udf(counted, "string").asNondeterministic()("line"))
        return loads.load_table(spark, lines, str(tmp_path / "table"))

    assert load(GOOD).applied and read.value == len(GOOD)
    before = ft.current_snapshot(spark, str(tmp_path / "table"))
    refused = load(GOOD + BAD)
    assert not refused.applied and sorted(r.reason for r in refused.rejected.collect()) == ["short", "unclosed_quote"]
    # Nothing is left of the refused rows.
    assert [p.name for p in (tmp_path / "table" / "snapshots").iterdir() if p.is_dir()] == [before.rpartition("/")[2]]
