"""Column expressions that cut raw on-time CSV lines into positional fields.

A delivered line is a comma-separated record whose text fields sit in double
quotes; a doubled quote inside quotes stands for one quote. Everything here is
a plain Spark Column expression, so parsing runs inside whole-stage codegen on
the executors and never passes through Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma and the field after it: runs of characters that are neither comma
# nor quote, or quoted segments (which may hold commas). The line is matched
# with a comma put in front, so every match is at least one character long
# and an empty first field is not skipped. Possessive quantifiers keep the
# match linear and free of deep recursion even for fields thousands of
# characters long.
RAW_FIELD = r'[^,"]*+(?:"[^"]*+"[^,"]*+)*+'
FIELD_PATTERN = f",({RAW_FIELD})"
# A quoted segment inside a field; its body keeps doubled quotes until the
# second step of unquote turns them into single ones.
QUOTED_SEGMENT = r'"((?:[^"]++|"")*+)"'
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
# A finite decimal or exponent number, white space allowed around it.
FINITE_NUMBER_TEXT = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"

# A line needs this many fields to reach the cancellation flag.
MIN_FIELDS = 42

# The 56 positional fields of the on-time layout, in order; the last one is
# the empty field left by the trailing comma.
FIELD_NAMES = [
    "Year", "Quarter", "Month", "DayofMonth", "DayOfWeek", "FlightDate",
    "UniqueCarrier", "AirlineID", "Carrier", "TailNum", "FlightNum",
    "Origin", "OriginCityName", "OriginState", "OriginStateFips", "OriginStateName", "OriginWac",
    "Dest", "DestCityName", "DestState", "DestStateFips", "DestStateName", "DestWac",
    "CRSDepTime", "DepTime", "DepDelay", "DepDelayMinutes", "DepDel15", "DepartureDelayGroups",
    "DepTimeBlk", "TaxiOut", "WheelsOff", "WheelsOn", "TaxiIn", "CRSArrTime", "ArrTime",
    "ArrDelay", "ArrDelayMinutes", "ArrDel15", "ArrivalDelayGroups", "ArrTimeBlk",
    "Cancelled", "CancellationCode", "Diverted", "CRSElapsedTime", "ActualElapsedTime",
    "AirTime", "Flights", "Distance", "DistanceGroup", "CarrierDelay", "WeatherDelay",
    "NASDelay", "SecurityDelay", "LateAircraftDelay", "Trailing",
]

# Positions of the fields the jobs use.
YEAR = 0
MONTH = 2
DAY_OF_MONTH = 3
DAY_OF_WEEK = 4
FLIGHT_DATE = 5
CARRIER = 6
TAIL_NUM = 9
FLIGHT_NUM = 10
ORIGIN = 11
DEST = 17
CRS_DEP_TIME = 23
DEP_TIME = 24
DEP_DELAY = 25
ARR_TIME = 35
ARR_DELAY = 36
ARR_DELAY_MINUTES = 37
CANCELLED = 41
DIVERTED = 43
CRS_ELAPSED_TIME = 44
DISTANCE = 48
CAUSE_FIELDS = {
    "carrier_min": 50,
    "weather_min": 51,
    "nas_min": 52,
    "security_min": 53,
    "late_aircraft_min": 54,
}

# A whole line with at least that many fields and no open quote.
WELL_FORMED_LINE = rf'\A(?:{RAW_FIELD},){{{MIN_FIELDS - 1}}}[^"]*+(?:"[^"]*+"[^"]*+)*+\z'

FIELDS_COL = "fields"
N_FIELDS_COL = "n_fields"
OPEN_QUOTE_COL = "open_quote"


def split_fields(line: Column) -> Column:
    """Raw (still quoted) fields of a line, split at commas outside quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def has_open_quote(line: Column) -> Column:
    """True when the line ends inside a quoted field (an odd number of quotes)."""
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    return (quotes % 2) == 1


def with_kept_fields(df, keep: Sequence[int], line_col: str = "line"):
    """Add the raw texts of the fields ``keep`` (ascending) as the field array; null for a line that isn't well formed.

    For jobs that need few fields and no reason for refusing a line: one match
    tests the line and cuts it down to those fields, so only they are split.
    :func:`field` takes their places in ``keep``.
    """
    parts = [f"({RAW_FIELD})" if i in keep else RAW_FIELD for i in range(MIN_FIELDS)]
    whole = r"\A" + ",".join(parts) + r'(?:,[^"]*+(?:"[^"]*+"[^"]*+)*+)?+\z'
    cut = F.regexp_replace(F.col(line_col), whole, ",".join(f"${n}" for n in range(1, len(keep) + 1)))
    # A line that doesn't match stays as it is; one that does loses fields.
    short = materialize(df, [cut.alias("_cut")])
    fields = F.when(F.col("_cut") != F.col(line_col), split_fields(F.col("_cut")))
    return materialize(short, [fields.alias(FIELDS_COL)]).drop("_cut")


def unquote(raw: Column) -> Column:
    """Field text with its quotes removed and doubled quotes made single."""
    stripped = F.replace(F.regexp_replace(raw, QUOTED_SEGMENT, "$1"), F.lit('""'), F.lit('"'))
    return F.when(raw.contains('"'), stripped).otherwise(raw)


def materialize(df, columns: list[Column]):
    """Add computed columns that later filters cannot re-inline.

    Catalyst pushes filters below projections by substituting each alias
    with its expression, so a parsed field used in five predicates would be
    parsed five times. Producing the columns from a one-row ``inline``
    generator evaluates them once per row: filters stay above it.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def with_fields(df, line_col: str = "line"):
    """Add the raw field array, the field count and the open-quote flag.

    A null line is treated like an empty one: one empty field. The split runs
    once per line; the count is read off the materialized array.
    """
    line = F.coalesce(F.col(line_col), F.lit(""))
    split = materialize(df, [split_fields(line).alias(FIELDS_COL), has_open_quote(line).alias(OPEN_QUOTE_COL)])
    return split.withColumn(N_FIELDS_COL, F.size(FIELDS_COL))


def field(index: int) -> Column:
    """Unquoted text of field ``index`` (0-based); null when the line is shorter."""
    return unquote(F.get(F.col(FIELDS_COL), index))


def all_fields() -> Column:
    """Unquoted texts of all fields of a line, as an array.

    For jobs that read most fields: unquoting each in an expression of its own
    makes a method so long that the JVM never compiles it.
    """
    return F.transform(F.col(FIELDS_COL), unquote)


def well_formed() -> Column:
    """No unclosed quote and at least 42 fields."""
    return (~F.col(OPEN_QUOTE_COL)) & (F.col(N_FIELDS_COL) >= MIN_FIELDS)


def is_well_formed_line(line: Column) -> Column:
    """:func:`well_formed` for lines that need not be split; false for a null line."""
    return F.coalesce(line.rlike(WELL_FORMED_LINE), F.lit(False))


def is_integer_text(text: Column) -> Column:
    """An optional sign then ASCII digits, nothing else."""
    return F.coalesce(text.rlike(INTEGER_TEXT), F.lit(False))


def integer_value(text: Column) -> Column:
    """Integer value of integer text, null for anything else."""
    return F.when(is_integer_text(text), text.try_cast("int"))


def is_finite_text(text: Column) -> Column:
    """A finite decimal or exponent number, spaces around allowed."""
    return F.coalesce(text.rlike(FINITE_NUMBER_TEXT), F.lit(False))


def finite_value(text: Column) -> Column:
    """Double value of finite number text; null for empty, bad, NaN or infinite text."""
    value = F.trim(text).try_cast("double")
    return F.when(is_finite_text(text) & (F.abs(value) < F.lit(float("inf"))), value)


def non_empty(text: Column) -> Column:
    """Present and not the empty string; white space counts as present."""
    return F.coalesce(text != F.lit(""), F.lit(False))
