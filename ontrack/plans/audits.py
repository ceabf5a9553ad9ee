"""Checks of the deliveries, the manifest and the load log.

These jobs watch the feed rather than the flights: files against the
manifest, file quality, duplicates, late and re-delivered lines, carrier code
spellings and load-log trouble. All are aggregations or key joins on
delivery-sized keys.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.functions import fields as fl
from ontrack.functions.keys import report_shard
from ontrack.operators.cleaning import (
    flights,
    is_loadable,
    malformed_reason,
    parse_lines,
)
from ontrack.operators.keyed import input_order
from ontrack.workspace import fresh_dir
from ontrack.sources.tables import (
    LINES_TABLE,
    LOAD_LOG_TABLE,
    MANIFEST_TABLE,
    read_lines,
    read_load_log,
    read_manifest,
    table_path,
)


log = logging.getLogger(__name__)


def _lines(spark, data_dir):
    return read_lines(spark, table_path(data_dir, LINES_TABLE))


def _manifest(spark, data_dir):
    return read_manifest(spark, table_path(data_dir, MANIFEST_TABLE))


def _load_log(spark, data_dir):
    return read_load_log(spark, table_path(data_dir, LOAD_LOG_TABLE))


def is_header() -> Column:
    """Field 0, quotes removed, is exactly ``Year``."""
    return F.coalesce(fl.field(fl.YEAR) == F.lit("Year"), F.lit(False))


def validate_landed(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Deliveries against the manifest: missing, unlisted, undeclared, mismatched or ok."""
    # Counts alone are kept by hash; the least of texts would sort every line first.
    counted = (
        parse_lines(lines)
        .groupBy("landing_id", "file_name")
        .agg(F.count(F.when(~is_header(), 1)).alias("actual_lines"))
        .groupBy("landing_id")
        .agg(F.sum("actual_lines").alias("actual_lines"), F.min("file_name").alias("line_file"))
        .withColumn("_landed", F.lit(True))
    )
    listed = manifest.select("landing_id", "file_name", "declared_lines", F.lit(True).alias("_listed"))
    both = listed.join(counted, "landing_id", "full_outer")
    actual = F.coalesce(F.col("actual_lines"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_landed").isNull(), F.lit("missing"))
        .when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(F.col("declared_lines").isNull(), F.lit("undeclared"))
        .when(F.col("declared_lines") != actual, F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return both.select(
        "landing_id",
        F.coalesce(F.col("file_name"), F.col("line_file")).alias("file_name"),
        "declared_lines",
        actual.alias("actual_lines"),
        status.alias("status"),
    )


def validate_landed_files(spark: SparkSession, data_dir: str, fail_on_problem: bool = False) -> DataFrame:
    """Check deliveries against the manifest; log an alert, or fail, when any is not ok."""
    result = validate_landed(_manifest(spark, data_dir), _lines(spark, data_dir))
    if alert_on_problems(result) and fail_on_problem:
        raise ValueError("deliveries disagree with the provider manifest")
    return result


def alert_on_problems(result: DataFrame) -> int:
    """Log an alert for every delivery whose status is not ok; returns how many there are."""
    problems = result.where(F.col("status") != "ok").groupBy("status").count().collect()
    for row in problems:
        log.warning("manifest check: %d deliveries %s", row["count"], row["status"])
    return sum(row["count"] for row in problems)


def split_malformed(lines: DataFrame, path: str) -> None:
    """Write all lines below ``path`` in one pass: malformed ones under ``malformed=true``, the rest under ``malformed=false``.

    Malformed lines carry the ``reason``; it is null for the others.
    """
    judged = flights(lines, extra=()).select(*lines.columns, malformed_reason().alias("reason"))
    judged.withColumn("malformed", F.col("reason").isNotNull()).write.mode("errorifexists").partitionBy("malformed").parquet(path)


def quarantine_malformed_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Set malformed lines aside from the good ones, below ``output``, and return where each is from and its reason."""
    root = output or fresh_dir(spark, "judged-lines")
    lines = _lines(spark, data_dir)
    split_malformed(lines, root)
    schema = lines.schema.add("reason", "string").add("malformed", "boolean")
    return spark.read.schema(schema).parquet(root).where("malformed").select("line_id", "file_name", "line_no", "reason")


def load_log_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries applied twice, failures left, runs stopped mid-way and unknown deliveries."""
    log = _load_log(spark, data_dir)
    last = F.max_by(F.struct("status", "finished_at"), F.struct("started_at", "attempt_id"))
    per = log.groupBy("landing_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == "applied", 1)).alias("applied"),
        last.alias("last"),
    )
    known = (
        _lines(spark, data_dir).select("landing_id")
        .unionByName(_manifest(spark, data_dir).select("landing_id"))
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    per = per.join(known, "landing_id", "left")
    kinds = F.array(
        F.when(F.col("applied") >= 2, F.lit("applied_twice")),
        F.when(F.col("last.status") == "failed", F.lit("failed_left")),
        F.when((F.col("last.status") == "started") & F.col("last.finished_at").isNull(), F.lit("stopped")),
        F.when(F.col("_known").isNull(), F.lit("unknown")),
    )
    return (
        per.select("landing_id", "attempts", F.explode(F.array_compact(kinds)).alias("kind"))
        .select("landing_id", "kind", "attempts")
    )


def exact_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts delivered more than once, with copies, files and the first line_id."""
    lines = _lines(spark, data_dir).where(fl.non_empty(F.col("line")))
    return (
        lines.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("files"),
            F.min_by(F.col("line_id"), input_order()).alias("first_line_id"),
        )
        .where(F.col("copies") >= 2)
    )


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: lines, blank, headers, unloadable and malformed counts."""
    parsed = flights(_lines(spark, data_dir), extra=())
    blank = F.coalesce(F.col("line"), F.lit("")).rlike(r"^\s*$")
    unloadable = ~is_loadable()
    malformed = unloadable | malformed_reason().isNotNull()
    # Counts alone are kept by hash; the least of texts would sort every line first.
    counts = parsed.groupBy("landing_id", "file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(blank, 1)).alias("blank"),
        F.count(F.when(is_header(), 1)).alias("headers"),
        F.count(F.when(unloadable, 1)).alias("unloadable"),
        F.count(F.when(malformed, 1)).alias("malformed"),
    )
    return counts.groupBy("landing_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("landed_at").cast("timestamp_ntz").alias("landed_at"),
        *[F.sum(c).alias(c) for c in ("lines", "blank", "headers", "unloadable", "malformed")],
    )


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: dated flights, flights dated before the covered month, and the latest lag."""
    parsed = parse_lines(_lines(spark, data_dir))
    period = F.regexp_extract(F.col("file_name"), r"ontime/([0-9]{4}-[0-9]{2})/", 1)
    date_text = fl.field(fl.FLIGHT_DATE)
    flight_date = F.when(date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(date_text, "yyyy-MM-dd"))
    start = F.try_to_date(F.concat(period, F.lit("-01")), "yyyy-MM-dd")
    rows = fl.materialize(parsed, [period.alias("period"), flight_date.alias("flight_date"),
                                   start.alias("period_start")])
    considered = rows.where(fl.well_formed() & F.col("flight_date").isNotNull())
    days_late = F.datediff(F.col("period_start"), F.col("flight_date"))
    late = F.col("flight_date") < F.col("period_start")
    counts = considered.groupBy("landing_id", "file_name", "period").agg(
        F.count(F.lit(1)).alias("dated"),
        F.count(F.when(late, 1)).alias("late"),
        F.max(F.when(late, days_late)).cast("int").alias("max_days_late"),
    )
    return counts.groupBy("landing_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("period").alias("period"),
        F.sum("dated").alias("dated"),
        F.sum("late").alias("late"),
        F.max("max_days_late").alias("max_days_late"),
    )


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per re-delivered file, lines kept, added and removed against the original."""
    lines = _lines(spark, data_dir)
    per_text = lines.groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("c"))
    redelivered = (
        lines.select("file_name").distinct()
        .where(F.col("file_name").endswith(".v2.csv"))
        .withColumn("original", F.concat(F.expr("left(file_name, length(file_name) - 7)"), F.lit(".csv")))
    )
    originals = lines.select(F.col("file_name").alias("original")).distinct()
    pairs = redelivered.join(originals, "original", "inner")
    new = per_text.join(pairs.select("file_name", "original"), "file_name").select(
        "file_name", "original", "line", F.col("c").alias("c_new")
    )
    old = per_text.select(F.col("file_name").alias("original"), "line", F.col("c").alias("c_old")).join(
        pairs.select("file_name", "original"), "original"
    )
    both = new.join(old, ["file_name", "original", "line"], "full_outer")
    c_new = F.coalesce(F.col("c_new"), F.lit(0))
    c_old = F.coalesce(F.col("c_old"), F.lit(0))
    kept = F.least(c_new, c_old)
    summary = both.groupBy("file_name", "original").agg(
        F.sum(kept).alias("kept"), F.sum(c_new - kept).alias("added"), F.sum(c_old - kept).alias("removed")
    )
    return pairs.select("file_name", "original").join(summary, ["file_name", "original"], "left").select(
        "file_name", "original",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("kept", "added", "removed")],
    )


def carrier_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier codes written more than one way (case, surrounding white space)."""
    parsed = parse_lines(_lines(spark, data_dir)).where(fl.well_formed())
    variant = fl.field(fl.CARRIER)
    normalized = F.upper(F.regexp_replace(variant, r"^\s+|\s+$", ""))
    counts = (
        parsed.groupBy(normalized.alias("normalized"), variant.alias("variant"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("normalized") != "")
    )
    multi = counts.groupBy("normalized").agg(F.count(F.lit(1)).alias("_variants")).where(F.col("_variants") >= 2)
    return counts.join(multi.select("normalized"), "normalized", "left_semi")


def carrier_shards(spark: SparkSession, data_dir: str, shards: int = 6) -> DataFrame:
    """Report shard of every carrier code seen in well-formed lines, with its line count."""
    parsed = parse_lines(_lines(spark, data_dir)).where(fl.well_formed())
    carrier = fl.field(fl.CARRIER)
    counts = parsed.groupBy(carrier.alias("carrier")).agg(F.count(F.lit(1)).alias("lines")).where(
        fl.non_empty(F.col("carrier"))
    )
    return counts.select("carrier", report_shard(F.col("carrier"), shards).alias("shard"), "lines")


def delivery_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and covered month: files, and the least and greatest landing lag in hours."""
    manifest = _manifest(spark, data_dir).where(F.col("period").isNotNull())
    first_day = F.try_to_date(F.concat(F.col("period"), F.lit("-01")), "yyyy-MM-dd")
    next_month = F.add_months(first_day, 1).cast("timestamp_ntz")
    landed = F.col("landed_at").cast("timestamp_ntz")
    lag_hours = F.timestamp_diff("MICROSECOND", next_month, landed) / 3.6e9
    return manifest.groupBy("feed", "period").agg(
        F.count(F.lit(1)).alias("files"),
        F.min(lag_hours).alias("min_lag_hours"),
        F.max(lag_hours).alias("max_lag_hours"),
    )
