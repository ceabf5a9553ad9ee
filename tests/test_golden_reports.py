"""The three core jobs on hand-built lines: exact text, shards and line order."""

import datetime as dt

from pyspark.sql import functions as F

from flight_lines import EDGE_LINES, HEADER, SAMPLE_2007, flight_line, lines_frame
from ontrack.functions.keys import report_shard
from ontrack.operators.cleaning import eligible, read_flight_csv, unloadable_lines
from ontrack.plans import loads, reports, table_reports
from ontrack.sources import flight_table as ft


def report_rows(df):
    return [tuple(r) for r in df.orderBy("shard", "line_no").select("shard", "carrier", "month", "line_no", "text").collect()]


def test_shards_follow_java_string_hash(spark):
    df = spark.createDataFrame([("WN",), ("UA",), ("AA",), ("9E",), ("",)], "c string")
    got = dict(df.select("c", report_shard(F.col("c"))).collect())
    assert got == {"WN": 3, "UA": 0, "AA": 4, "9E": 0, "": 0}


def test_csv_report_on_2007_sample(spark):
    report = reports.csv_report(lines_frame(spark, SAMPLE_2007))
    vec = "[0, 0, 0, 15, 0, 0, 0, 0, 0, 0, 0, 0]"
    assert report_rows(report) == [(3, "WN", 4, 1, vec), (3, "WN", 5, 2, vec), (3, "WN", 6, 3, vec)]


def test_csv_report_on_edge_cases(spark):
    report = reports.csv_report(lines_frame(spark, EDGE_LINES))
    z = [0] * 12

    def v(**slots):
        out = list(z)
        for k, x in slots.items():
            out[int(k[1:]) - 1] = x
        return "[" + ", ".join(map(str, out)) + "]"

    assert report_rows(report) == [
        (0, "UA", 5, 1, v(m5=8)),
        (0, "9E", 2, 2, v(m2=-2)),
        (3, "WN", 12, 1, v(m12=30)),
        (4, "AA", 1, 1, v(m1=7)),
        (4, "AA", 3, 2, v(m1=7, m3=5)),
    ]


def test_load_and_table_report_on_2007_sample(spark, tmp_path):
    root = str(tmp_path / "table")
    outcome = loads.load_table(spark, lines_frame(spark, SAMPLE_2007), root)
    assert outcome.applied
    rows = outcome.table.orderBy("row_key").collect()
    assert [r.entire_row for r in rows] == [SAMPLE_2007[1], SAMPLE_2007[3], SAMPLE_2007[4]]
    assert {r.key_range for r in rows} == {4}
    report = table_reports.table_report(ft.read_table(spark, root))
    zeros = ", ".join(f"({k}, 0)" for k in range(1, 13))
    assert report_rows(report) == [(3, "WN", 4, 1, zeros), (3, "WN", 5, 2, zeros), (3, "WN", 6, 3, zeros)]


def test_load_and_table_report_on_edge_cases(spark, tmp_path):
    root = str(tmp_path / "table")
    outcome = loads.load_table(spark, lines_frame(spark, EDGE_LINES), root)
    stored = {r.entire_row for r in outcome.table.collect()}
    assert stored == set(EDGE_LINES) - {EDGE_LINES[0], EDGE_LINES[6]}
    report = report_rows(table_reports.table_report(ft.read_table(spark, root)))

    def pairs(month, value):
        return ", ".join(f"({k}, {value if k == month else 0})" for k in range(1, 13))

    assert report == [(0, "9E", 2, 1, pairs(2, -2)), (4, "AA", 1, 1, pairs(1, 6)), (4, "AA", 3, 2, pairs(3, 4))]


def test_load_is_refused_and_table_kept_when_a_line_is_unloadable(spark, tmp_path):
    root = str(tmp_path / "table")
    loads.load_table(spark, lines_frame(spark, SAMPLE_2007), root)
    before = sorted(r.row_key for r in ft.read_table(spark, root).collect())
    for bad in ["", flight_line()[: flight_line().index(',"Chicago')] + ',"open', ",".join(["1"] * 41)]:
        outcome = loads.load_table(spark, lines_frame(spark, EDGE_LINES + [bad]), root)
        assert not outcome.applied
        assert outcome.rejected.count() == 1
        assert sorted(r.row_key for r in outcome.table.collect()) == before


def test_second_load_leaves_nothing_of_the_first(spark, tmp_path):
    root = str(tmp_path / "table")
    loads.load_table(spark, lines_frame(spark, EDGE_LINES), root)
    loads.load_table(spark, lines_frame(spark, SAMPLE_2007), root)
    assert {r.carrier for r in ft.read_table(spark, root).collect()} == {"WN"}
    assert ft.read_table(spark, root).count() == 3


def test_line_level_cases(spark):
    base = flight_line()
    cases = {
        "forty_two": ",".join(base.split(",")[:44]),  # two quoted commas come before field 41
        "sixty": base + "," * 4,
        "doubled_quote": base.replace('"Chicago, IL"', '"Chi ""Windy"" City, IL"'),
        "header": HEADER,
        "forty_one": ",".join(base.split(",")[:43]),
        "blank": "",
        "unclosed": base.replace('"Chicago, IL"', '"Chicago, IL'),
    }
    names = list(cases)
    df = lines_frame(spark, [cases[n] for n in names])
    kept = {names[r.line_id] for r in eligible(df, 2007).collect()}
    assert kept == {"forty_two", "sixty", "doubled_quote"}
    refused = {names[r.line_id]: r.reason for r in unloadable_lines(df).collect()}
    assert refused == {"forty_one": "short", "blank": "blank", "unclosed": "unclosed_quote"}
    fields = {names[r.line_id]: r for r in read_flight_csv(df).collect()}
    assert fields["doubled_quote"].OriginCityName == 'Chi "Windy" City, IL'
    assert fields["header"].Year == "Year"


def test_1988_sample_year_parameter(spark, tmp_path):
    delays = [0, 0, 12, 62, 162, 9, 0, 0, 1, 0, 6, 4, 0, 38, 12, 0, 0, 7, 8]
    lines = [flight_line("1988", "10", f"1988-10-{i + 1:02d}", "UA", "ORD", "LAX", f"{d}.00") for i, d in enumerate(delays)]
    df = lines_frame(spark, [HEADER] + lines)
    assert reports.csv_report(df).count() == 0
    got = report_rows(reports.csv_report(df, 1988))
    assert got == [(0, "UA", 10, 1, "[0, 0, 0, 0, 0, 0, 0, 0, 0, 17, 0, 0]")]
    root = str(tmp_path / "table")
    assert loads.load_table(spark, df, root).table.count() == 20
    text = table_reports.table_report(ft.read_table(spark, root), 1988).first().text
    assert text.split(", (11")[0].endswith("(10, 17)")
    means = table_reports.agg.mean_by_text_key(ft.read_table(spark, root)).where("key = 'UA_1988_10'").first()
    assert means.n == 19 and "(10, 16.89)" in means.text


def test_results_do_not_depend_on_input_partitions(spark):
    df = lines_frame(spark, EDGE_LINES * 3)
    one = report_rows(reports.csv_report(df.coalesce(1)))
    many = report_rows(reports.csv_report(df.repartition(7)))
    assert one == many


def test_latest_per_key_is_idempotent(spark):
    from ontrack.operators.keyed import latest_per_key, table_rows

    rows = table_rows(lines_frame(spark, EDGE_LINES, landed_at=dt.datetime(2007, 3, 1)))
    once = latest_per_key(rows)
    twice = latest_per_key(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.select(*once.columns).collect()))


def test_vector_invariants(spark, data_root):
    from ontrack.plans import table_reports as tr

    folder = f"{data_root}/sf0.001"
    full = {r.carrier: r.vector for r in reports.carrier_year_vector(spark, folder).collect()}
    running = reports.running_month_vector(spark, folder).collect()
    last = {}
    for r in sorted(running, key=lambda r: r.month):
        last[r.carrier] = r.vector
    assert last == full
    singles = tr.single_month_vector(spark, folder).collect()
    rounded = {(r.carrier, r.month): r.rounded for r in tr.monthly_mean_from_table(spark, folder).collect()}
    for r in singles:
        assert sum(r.vector) == rounded[(r.carrier, r.month)]
        assert [k + 1 for k, x in enumerate(r.vector) if x != 0] in ([], [r.month])


def test_report_sink_writes_report_lines_in_order(spark, data_root):
    folder = f"{data_root}/sf0.001"
    written = [tuple(r) for r in reports.report_text_lines(spark, folder).orderBy("shard", "line_no").collect()]
    report = reports.csv_report(reports.lines_of(spark, folder)).orderBy("shard", "line_no").collect()
    assert written == [(r.shard, r.line_no, f"{r.carrier}\t{r.text}") for r in report]


def test_three_jobs_from_raw_csv_files(spark, tmp_path):
    """CSV files with and without a header and with \\r line ends go through all three jobs."""
    folder = tmp_path / "deliveries"
    folder.mkdir()
    (folder / "a.csv").write_text(HEADER + "\n" + "\n".join(EDGE_LINES[:9]) + "\n")
    (folder / "b.csv").write_text("\r\n".join(EDGE_LINES[9:]) + "\r\n")
    from ontrack.sources.tables import read_delivered_csv

    read = read_delivered_csv(spark, str(folder)).collect()
    by_file = {}
    for r in sorted(read, key=lambda r: r.line_id):
        by_file.setdefault(r.file_name.rsplit("/", 1)[1], []).append((r.line_no, r.line))
    assert by_file["a.csv"] == list(enumerate([HEADER] + EDGE_LINES[:9], start=1))
    assert by_file["b.csv"] == [(i, text + "\r") for i, text in enumerate(EDGE_LINES[9:], start=1)]
    out = str(tmp_path / "report")
    report = reports.monthly_delay_from_csv_files(spark, str(folder), out)
    assert report_rows(report) == report_rows(reports.csv_report(lines_frame(spark, EDGE_LINES)))
    written = sorted(p.name for p in (tmp_path / "report").iterdir() if p.name.startswith("shard="))
    assert written == ["shard=0", "shard=3", "shard=4"]
    root = str(tmp_path / "table")
    outcome = loads.load_flight_table_from_csv(spark, str(folder), root)
    assert outcome.applied
    assert ft.read_table(spark, root).count() == 17
    from_table = table_reports.monthly_delay_from_table_root(spark, root, str(tmp_path / "report2"))
    assert [r.carrier for r in from_table.orderBy("shard", "line_no").collect()] == ["9E", "AA", "AA"]


def test_raw_csv_lines_keep_file_order_across_splits(spark, tmp_path):
    from ontrack.sources.tables import read_delivered_csv

    lines = [flight_line(delay=f"{i}.00") for i in range(300)]
    (tmp_path / "big.csv").write_text("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = read_delivered_csv(spark, str(tmp_path / "big.csv"))
        assert spark.read.text(str(tmp_path / "big.csv")).rdd.getNumPartitions() > 1
        got = [(r.line_no, r.line) for r in sorted(read.collect(), key=lambda r: r.line_id)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == list(enumerate(lines, start=1))
