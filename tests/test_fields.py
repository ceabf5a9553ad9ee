"""The field splitter against a plain character-by-character reading of the same rules."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ontrack.functions import fields as fl
from ontrack.functions import formats


def reference_fields(line: str):
    """Split at commas outside quotes; a quote toggles quoting, "" inside quotes is one quote."""
    out, cur, quoted, i = [], [], False, 0
    while i < len(line):
        c = line[i]
        if c == '"':
            if quoted and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 2
                continue
            quoted = not quoted
        elif c == "," and not quoted:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(c)
        i += 1
    out.append("".join(cur))
    return out, quoted


def spark_fields(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "id int, line string")
    parsed = fl.with_fields(df)
    width = max(len(s) for s in lines) + 2
    picked = parsed.select(
        "id", fl.OPEN_QUOTE_COL, fl.N_FIELDS_COL,
        F.transform(F.col(fl.FIELDS_COL), lambda x: fl.unquote(x)).alias("u"),
    )
    return {r.id: (r.u, r[fl.OPEN_QUOTE_COL], r[fl.N_FIELDS_COL]) for r in picked.collect()}, width


# Made-up field texts for the test: plain, quoted with commas, doubled quotes, empty.
piece = st.one_of(
    st.text(alphabet="ab 1.\r", max_size=4),
    st.builds(lambda s: '"' + s.replace('"', '""') + '"', st.text(alphabet='ab, "', max_size=5)),
)
line = st.lists(piece, min_size=1, max_size=8).map(",".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(line, min_size=1, max_size=20))
def test_split_matches_reference_on_balanced_lines(spark, lines):
    got, _ = spark_fields(spark, lines)
    for i, text in enumerate(lines):
        fields, open_quote = reference_fields(text)
        assert got[i][1] == open_quote
        if not open_quote:
            assert got[i][0] == fields, text
            assert got[i][2] == len(fields)


def test_edge_texts(spark):
    lines = ['"a""b",c', '"x,y",""""," q ",\r', "", "\r", 'a,,b,', '"",""', '"say ""hi"", ok",1']
    got, _ = spark_fields(spark, lines)
    assert got[0][0] == ['a"b', "c"]
    assert got[1][0] == ["x,y", '"', " q ", "\r"]
    assert got[2][0] == [""] and got[2][2] == 1
    assert got[3][0] == ["\r"]
    assert got[4][0] == ["a", "", "b", ""]
    assert got[5][0] == ["", ""]
    assert got[6][0] == ['say "hi", ok', "1"]


def test_number_rules(spark):
    df = spark.createDataFrame(
        [(s,) for s in ["12.00", " 12.00", "-3.00", "1e1", "7.5", "n/a", "NA", "NaN", "Infinity", "", "1e400", ".5", "5."]],
        "t string",
    )
    got = dict(df.select("t", fl.finite_value(F.col("t"))).collect())
    assert got == {"12.00": 12.0, " 12.00": 12.0, "-3.00": -3.0, "1e1": 10.0, "7.5": 7.5, "n/a": None, "NA": None,
                   "NaN": None, "Infinity": None, "": None, "1e400": None, ".5": 0.5, "5.": 5.0}
    ints = spark.createDataFrame([(s,) for s in ["2007", "02007", " 2007", "2007 ", "07", "+4", "-1", "x", ""]], "t string")
    got = dict(ints.select("t", fl.integer_value(F.col("t"))).collect())
    assert got == {"2007": 2007, "02007": 2007, " 2007": None, "2007 ": None, "07": 7, "+4": 4, "-1": -1,
                   "x": None, "": None}


@settings(max_examples=40, deadline=None)
@given(st.lists(line, min_size=1, max_size=20))
def test_reference_sql_split_matches_reference(lines):
    import duckdb

    from ontrack.plans.parsing_sql import field, parsed_cte

    con = duckdb.connect()
    con.execute("CREATE TABLE ontime_lines (id INTEGER, line VARCHAR)")
    con.executemany("INSERT INTO ontime_lines VALUES (?, ?)", list(enumerate(lines)))
    rows = con.sql(
        "WITH " + parsed_cte() + ", u AS (SELECT id, oq, nf, list_transform(f, lambda x: " + field(0, "[x]") + ") AS u FROM p) "
        "SELECT id, oq, nf, u FROM u"
    ).fetchall()
    for i, oq, nf, u in rows:
        fields, open_quote = reference_fields(lines[i])
        assert oq == open_quote
        if not open_quote:
            assert u == fields and nf == len(fields)


def test_two_decimals_round_the_exact_value(spark):
    cases = {0.075: "0.07", 1.005: "1.00", 0.125: "0.13", 12.0: "12.00", 99.999: "100.00", -0.125: "-0.13", 0.0: "0.00"}
    rows = spark.createDataFrame([(x,) for x in cases], "x double").select("x", formats.two_decimals(F.col("x")).alias("t"))
    assert {r.x: r.t for r in rows.collect()} == cases


def test_integer_fields_are_judged_by_their_text(spark):
    from flight_lines import flight_line, lines_frame

    from ontrack.operators.cleaning import eligible_flights, quarantine_malformed, typed_flights

    # Made-up years: one ends in a carriage return inside its quotes, one is longer than an integer column holds.
    lines = lines_frame(spark, [flight_line(year='"2007\r"'), flight_line(year="99999999999"), flight_line(year='"2007\n"'),
                                flight_line(year="+2007")])
    assert [(r.line_id, r.reason) for r in quarantine_malformed(lines).collect()] == [(0, "bad_year"), (2, "bad_year")]
    assert [(r.line_id, r.year) for r in typed_flights(lines).collect()] == [(1, None), (3, 2007)]
    assert [r.line_id for r in eligible_flights(lines).collect()] == [3]
