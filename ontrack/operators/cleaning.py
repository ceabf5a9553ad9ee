"""Parsing, validity rules and typed projections of delivered lines.

The monthly report counts a line only when it parses and passes every
validity test; the keyed-table load accepts any line it can split. Both sets
of rules are Column predicates over the parsed frame, so Spark evaluates them
in the scan stage, before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontrack.functions import fields as fl

# Named text fields the validity rules read; every flight frame has them.
RULE_FIELDS = {
    "year_text": fl.YEAR,
    "month_text": fl.MONTH,
    "flight_date": fl.FLIGHT_DATE,
    "carrier": fl.CARRIER,
    "dest": fl.DEST,
    "delay_text": fl.ARR_DELAY_MINUTES,
    "cancelled": fl.CANCELLED,
}
# Further named fields a job can ask for. The generator that unquotes them
# is not pruned by Catalyst, so jobs that do not need them leave them out.
EXTRA_FIELDS = {
    "tail": fl.TAIL_NUM,
    "origin": fl.ORIGIN,
    "crs_dep": fl.CRS_DEP_TIME,
}
ALL_EXTRAS = tuple(EXTRA_FIELDS)


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Delivered lines with their field array, field count and open-quote flag."""
    return fl.with_fields(lines, line_col)


def flight_fields(parsed: DataFrame, extra=ALL_EXTRAS) -> DataFrame:
    """Parsed lines plus the named text fields (rule fields and ``extra``) and typed year, month, delay."""
    fields = {**RULE_FIELDS, **{name: EXTRA_FIELDS[name] for name in extra}}
    return _with_typed(fl.materialize(parsed, [fl.field(i).alias(name) for name, i in fields.items()]))


def well_formed_flights(lines: DataFrame) -> DataFrame:
    """The well-formed lines with the rule fields and typed year, month and delay, but no other field."""
    keep = sorted(RULE_FIELDS.values())
    parsed = fl.with_kept_fields(lines, keep).where(F.col(fl.FIELDS_COL).isNotNull())
    return _with_typed(fl.materialize(parsed, [fl.field(keep.index(i)).alias(name) for name, i in RULE_FIELDS.items()]))


def _with_typed(named: DataFrame) -> DataFrame:
    return fl.materialize(
        named,
        [
            fl.integer_value(F.col("year_text")).alias("year"),
            fl.integer_value(F.col("month_text")).alias("month"),
            fl.finite_value(F.col("delay_text")).alias("delay"),
        ],
    )


def flights(lines: DataFrame, line_col: str = "line", extra=ALL_EXTRAS) -> DataFrame:
    """Parse delivered lines and add the named flight fields."""
    return flight_fields(parse_lines(lines, line_col), extra)


def is_well_formed() -> Column:
    """Splits cleanly: no open quote and at least 42 fields."""
    return fl.well_formed()


def is_loadable(line_col: str = "line") -> Column:
    """The keyed-table load accepts the line: non-empty and well formed."""
    return fl.non_empty(F.col(line_col)) & fl.well_formed()


def parses_for_report() -> Column:
    """Well formed, integer year and month (of any length), and an empty or finite delay."""
    return (
        fl.well_formed()
        & fl.is_integer_text(F.col("year_text"))
        & fl.is_integer_text(F.col("month_text"))
        & (F.col("delay").isNotNull() | ~fl.non_empty(F.col("delay_text")))
    )


def report_rules(year: int | None = 2007) -> Column:
    """Every validity test of the monthly delay report.

    Integer year (equal to ``year`` unless it is None) and month 1-12, the
    cancellation flag exactly ``0.00``, non-empty flight date, carrier and
    destination (untrimmed), and a finite delay. Each test is null-safe on
    its own, so Catalyst can split the conjunction and run every test as
    early as its columns exist (the field-count test right after the split).
    """
    tests = [
        fl.well_formed(),
        F.col("year").isNotNull(),
        F.coalesce(F.col("month").between(1, 12), F.lit(False)),
        F.coalesce(F.col("cancelled") == F.lit("0.00"), F.lit(False)),
        fl.non_empty(F.col("flight_date")),
        fl.non_empty(F.col("carrier")),
        fl.non_empty(F.col("dest")),
        F.col("delay").isNotNull(),
    ]
    if year is not None:
        tests.append(F.coalesce(F.col("year") == F.lit(year), F.lit(False)))
    cond = tests[0]
    for t in tests[1:]:
        cond = cond & t
    return cond


def eligible(lines: DataFrame, year: int | None = 2007, extra=ALL_EXTRAS) -> DataFrame:
    """Flights the monthly report counts, still carrying all parsed columns."""
    return flights(lines, extra=extra).where(report_rules(year))


def eligible_flights(lines: DataFrame, year: int = 2007) -> DataFrame:
    """line_id, carrier, month and delay of every flight the report counts."""
    return eligible(lines, year, extra=()).select("line_id", "carrier", "month", "delay")


def typed_flights(lines: DataFrame) -> DataFrame:
    """Parseable lines projected to typed year, month, route and delay.

    Malformed lines are dropped silently. A year or month too long for an
    integer column is null.
    """
    return flights(lines).where(F.coalesce(parses_for_report(), F.lit(False))).select(
        "line_id", "year", "month", "flight_date", "carrier", "origin", "dest", "cancelled", "delay"
    )


def malformed_reason() -> Column:
    """First reason the report cannot parse a line, null when it can."""
    return (
        F.when(F.col(fl.OPEN_QUOTE_COL), F.lit("unclosed_quote"))
        .when(F.col(fl.N_FIELDS_COL) < fl.MIN_FIELDS, F.lit("short"))
        .when(~fl.is_integer_text(F.col("year_text")), F.lit("bad_year"))
        .when(~fl.is_integer_text(F.col("month_text")), F.lit("bad_month"))
        .when(fl.non_empty(F.col("delay_text")) & F.col("delay").isNull(), F.lit("bad_delay"))
    )


def unloadable_reason(line_col: str = "line") -> Column:
    """Why the keyed-table load refuses a line: blank, unclosed_quote or short."""
    return (
        F.when(~fl.non_empty(F.col(line_col)), F.lit("blank"))
        .when(F.col(fl.OPEN_QUOTE_COL), F.lit("unclosed_quote"))
        .when(F.col(fl.N_FIELDS_COL) < fl.MIN_FIELDS, F.lit("short"))
    )


def quarantine_malformed(lines: DataFrame) -> DataFrame:
    """Lines the monthly report cannot parse, each with its first failing reason."""
    return (
        flights(lines, extra=())
        .select("line_id", "file_name", "line_no", malformed_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def unloadable_lines(lines: DataFrame) -> DataFrame:
    """Lines the keyed-table load cannot accept, with the reason.

    Only these are split into fields, to tell the reason; the others are just matched.
    """
    return (
        parse_lines(lines.where(~fl.is_well_formed_line(F.col("line"))))
        .select("line_id", "file_name", "line_no", unloadable_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def read_flight_csv(lines: DataFrame) -> DataFrame:
    """Well-formed lines as the 56 named text fields of the positional layout.

    Values are unquoted but otherwise exact; fields a short line lacks are
    null and fields past the 56th are dropped.
    """
    texts = fl.materialize(parse_lines(lines).where(fl.well_formed()), [fl.all_fields().alias("texts")])
    named = [F.get("texts", F.lit(i)).alias(name) for i, name in enumerate(fl.FIELD_NAMES)]
    return texts.select("line_id", "file_name", "line_no", *named)
