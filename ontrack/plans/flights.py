"""Jobs on actual flights and on the history of the keyed table's rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ontrack.functions import fields as fl
from ontrack.operators.cleaning import parse_lines
from ontrack.operators.flight_identity import FLIGHT_KEY, flight_columns, is_date_text, latest_per_flight
from ontrack.operators.history import validity_intervals
from ontrack.operators.keyed import table_rows
from ontrack.plans.reports import lines_of
from ontrack.workspace import checkpoint_root, fresh_dir

# --- history of the keyed table ----------------------------------------------


def row_history(lines: DataFrame) -> DataFrame:
    """Every state that the deliveries gave each row of the keyed table, and when it held.

    Of a key's lines that landed at one moment the last counts, by file name,
    line number and line id.
    """
    rows = table_rows(lines).select("row_key", "entire_row", "landed_at", "file_name", "line_no", "line_id")
    states = rows.groupBy("row_key", F.col("landed_at").cast("timestamp_ntz").alias("landed_at")).agg(
        F.max_by("entire_row", F.struct("file_name", "line_no", "line_id")).alias("entire_row"))
    return validity_intervals(states, "row_key", "entire_row", "landed_at")


def flight_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of all keyed-table rows: row_key, version, entire_row, valid_from, valid_to."""
    return row_history(lines_of(spark, data_dir))


# --- journeys with one change --------------------------------------------------

FIRST_DATE, LAST_DATE = "2007-06-01", "2008-05-31"
CLOCK = r"\A[0-9]{4}\z"


def flown_flights(lines: DataFrame, first_date: str = FIRST_DATE, last_date: str = LAST_DATE) -> DataFrame:
    """Flights of a period that were flown, with departure and arrival (hhmm) and delay.

    Each flight counts once, as its last line describes it.
    """
    parsed = fl.materialize(parse_lines(lines).where(fl.well_formed()), flight_columns())
    dated = parsed.where(is_date_text(F.col("flight_date")) & F.col("flight_date").between(first_date, last_date))
    told = latest_per_flight(dated.select(
        *FLIGHT_KEY, "landed_at", "file_name", "line_no", "line_id", fl.field(fl.DEP_TIME).alias("dep"),
        fl.field(fl.ARR_TIME).alias("arr"), fl.field(fl.ARR_DELAY_MINUTES).alias("delay_text"),
        fl.field(fl.CANCELLED).alias("cancelled")))
    flown = told.withColumn("delay", fl.finite_value(F.col("delay_text"))).where(
        (F.col("cancelled") == "0.00") & F.col("delay").isNotNull() & F.col("dep").rlike(CLOCK) & F.col("arr").rlike(CLOCK))
    return flown.select(F.col("flight_date").cast("date").alias("flight_date"), "origin", "dest",
                        F.col("dep").cast("int").alias("dep"), F.col("arr").cast("int").alias("arr"), "delay")


def connecting_delay(flights: DataFrame, origin: str, dest: str) -> DataFrame:
    """Pairs of flights from ``origin`` to ``dest`` with one change, and their delay, per date.

    A first leg pairs with every flight to ``dest`` that leaves its airport later
    that day. The pairs are counted, not written out: flights are summed per
    airport and minute, and each minute's departures meet the running totals of
    the arrivals before them. An airport and day has at most one row per minute,
    however many flights it has.
    """
    between = ~F.col("via").isin(origin, dest)
    into = flights.where((F.col("origin") == origin) & (F.col("arr") > F.col("dep"))).select(
        "flight_date", F.col("dest").alias("via"), F.col("arr").alias("minute"), "delay", F.lit(1).alias("first"))
    onward = flights.where(F.col("dest") == dest).select(
        "flight_date", F.col("origin").alias("via"), F.col("dep").alias("minute"), "delay", F.lit(0).alias("first"))
    legs = into.unionByName(onward).where(between).groupBy("flight_date", "via", "minute").agg(
        F.sum("first").alias("arrivals"), F.sum(F.when(F.col("first") == 1, F.col("delay")).otherwise(0.0)).alias("arrival_delay"),
        F.sum(1 - F.col("first")).alias("departures"),
        F.sum(F.when(F.col("first") == 0, F.col("delay")).otherwise(0.0)).alias("departure_delay"))
    earlier = Window.partitionBy("flight_date", "via").orderBy("minute").rangeBetween(Window.unboundedPreceding, -1)
    waiting = legs.withColumn("_n", F.coalesce(F.sum("arrivals").over(earlier), F.lit(0))).withColumn(
        "_delay", F.coalesce(F.sum("arrival_delay").over(earlier), F.lit(0.0)))
    return (
        waiting.where((F.col("departures") > 0) & (F.col("_n") > 0)).groupBy("flight_date")
        .agg(F.sum(F.col("_n") * F.col("departures")).alias("pairs"),
             F.sum(F.col("_delay") * F.col("departures") + F.col("departure_delay") * F.col("_n")).alias("total_delay"))
        .withColumn("mean_delay", F.col("total_delay") / F.col("pairs"))
    )


def two_leg_delay(spark: SparkSession, data_dir: str, origin: str | None = None, dest: str | None = None) -> DataFrame:
    """Delay of journeys with one change between two airports, per date.

    The airports default to the two with most departures, ties to the lesser code.
    """
    checkpoint_root(spark)
    flights = flown_flights(lines_of(spark, data_dir)).checkpoint()
    if origin is None or dest is None:
        busiest = flights.groupBy("origin").count().orderBy(F.col("count").desc(), "origin").take(2)
        codes = [r.origin for r in busiest] + [None, None]
        origin, dest = origin or codes[0], dest or codes[1]
    return connecting_delay(flights, origin, dest)


# --- typed archive of flights ---------------------------------------------------

ARCHIVE_SCHEMA = (
    "flight_date date, carrier string, flight_num string, origin string, dest string, sched_dep string, year int, month int, "
    "tail string, dep_delay double, arr_delay double, arr_delay_minutes double, distance double, cancelled boolean, "
    "diverted boolean, line_id bigint, copies bigint")
ARCHIVE_COLUMNS = [column.split()[0] for column in ARCHIVE_SCHEMA.split(", ")]
NUMBERS = {"dep_delay": fl.DEP_DELAY, "arr_delay": fl.ARR_DELAY, "arr_delay_minutes": fl.ARR_DELAY_MINUTES,
           "distance": fl.DISTANCE}


def _flag(text: Column) -> Column:
    return F.when(text == "1.00", True).when(text == "0.00", False)


def archive_verdicts(lines: DataFrame) -> DataFrame:
    """Every line with its typed flight fields and ``reason``, which is null for lines the archive takes."""
    parsed = fl.materialize(parse_lines(lines), [
        *flight_columns(), fl.integer_value(fl.field(fl.YEAR)).alias("year"), fl.integer_value(fl.field(fl.MONTH)).alias("month")])
    reason = (
        F.when(F.col(fl.OPEN_QUOTE_COL), "unclosed_quote")
        .when(F.col(fl.N_FIELDS_COL) < fl.MIN_FIELDS, "short")
        .when(F.col("year").isNull(), "bad_year")
        .when(~F.coalesce(F.col("month").between(1, 12), F.lit(False)), "bad_month")
        .when(~is_date_text(F.col("flight_date")), "bad_date")
        .when(~fl.non_empty(F.col("carrier")), "no_carrier")
    )
    return parsed.select(
        reason.alias("reason"), "landed_at", "file_name", "line_no", "line_id", *FLIGHT_KEY, "year", "month",
        fl.field(fl.TAIL_NUM).alias("tail"), *[fl.finite_value(fl.field(i)).alias(name) for name, i in NUMBERS.items()],
        _flag(fl.field(fl.CANCELLED)).alias("cancelled"), _flag(fl.field(fl.DIVERTED)).alias("diverted"))


def write_archive(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write one typed row per flight below ``path`` and return it with the rejected lines.

    The lines are parsed once, into ``lines/``. ``flights/`` holds the archive in
    folders by year and month, sorted by date and carrier; a large month is spread
    over many files. Rejected lines keep their reason and their place.
    """
    spark = lines.sparkSession
    verdicts = archive_verdicts(lines)
    verdicts.withColumn("accepted", F.col("reason").isNull()).write.partitionBy("accepted").parquet(f"{path}/lines")
    typed = T.StructType([*verdicts.schema.fields, T.StructField("accepted", T.BooleanType())])
    judged = spark.read.schema(typed).parquet(f"{path}/lines")
    flights = latest_per_flight(judged.where("accepted").drop("accepted", "reason"), "copies")
    (
        flights.withColumn("flight_date", F.col("flight_date").cast("date")).select(*ARCHIVE_COLUMNS)
        .repartitionByRange("year", "month", "flight_date", "carrier")
        .sortWithinPartitions("year", "month", "flight_date", "carrier")
        .write.partitionBy("year", "month").parquet(f"{path}/flights")
    )
    rejected = judged.where("NOT accepted").select("line_id", "file_name", "line_no", "reason")
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{path}/flights").select(*ARCHIVE_COLUMNS), rejected


def flight_archive(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The typed archive of all delivered flights, the latest correction of each winning."""
    return write_archive(lines_of(spark, data_dir), output or fresh_dir(spark, "flight-archive"))[0]


# --- profile of the delivered fields ----------------------------------------------

def field_profile(lines: DataFrame) -> DataFrame:
    """How often each of the 56 fields is absent, empty, filled and numeric, with its distinct values.

    One read of the lines gives every field's values, each counted before and after
    the shuffle; a field's many values lie in many tasks. Header lines are left out.
    """
    rows = parse_lines(lines).where(fl.well_formed() & (fl.field(fl.YEAR) != "Year"))
    texts = F.transform(F.sequence(F.lit(0), F.lit(len(fl.FIELD_NAMES) - 1)), lambda i: F.get(F.col(fl.FIELDS_COL), i))
    values = rows.select(F.posexplode(texts).alias("position", "_raw")).select("position", fl.unquote(F.col("_raw")).alias("value"))
    counted = values.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    value, n = F.col("value"), F.col("n")
    filled = value != ""

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    found = counted.groupBy("position").agg(
        total(value.isNull()).alias("absent"), total(value == "").alias("empty"), total(filled).alias("filled"),
        total(filled & fl.finite_value(value).isNotNull()).alias("numeric"),
        F.count(F.when(filled, 1)).alias("distinct_values"), F.max(F.when(filled, F.length(value))).alias("max_length"))
    names = F.array(*[F.lit(name) for name in fl.FIELD_NAMES])
    every = lines.sparkSession.range(len(fl.FIELD_NAMES)).select(F.col("id").cast("int").alias("position"))
    counts = ["absent", "empty", "filled", "numeric", "distinct_values"]
    return every.join(found, "position", "left").select(
        F.col("position").cast("bigint").alias("position"), F.get(names, F.col("position")).alias("field"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "max_length")


def csv_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every field over all delivered lines, repeats included."""
    return field_profile(lines_of(spark, data_dir))
