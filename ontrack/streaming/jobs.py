"""Structured Streaming versions of the report, the load, the quarantine and feed monitors.

Each job takes a streaming DataFrame of delivered lines (the columns of the
delivered-line table), a checkpoint folder and output folders, and runs
until the source has nothing more (``availableNow``), or forever with a
processing-time trigger. Progress and aggregation state live in the
checkpoint, so a restarted job neither skips nor double-counts lines.
Outputs are written per micro-batch into ``batch_id=N`` folders that a rerun
of the same batch overwrites, which makes every write idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState

from ontrack.functions import fields as fl
from ontrack.operators import aggregates as agg
from ontrack.operators.cleaning import eligible, flights, malformed_reason, report_rules, unloadable_lines
from ontrack.operators.keyed import (
    INPUT_ORDER,
    latest_per_key,
    table_rows,
    table_updates,
)
from ontrack.sources import flight_table as ft

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("landing_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])

BATCH = "batch_id"
# In so many batches a stream catches up on the files that wait for it.
BACKLOG_BATCHES = 6
APPLIED = "lines_applied"
EPOCH = "1970-01-01 00:00:00"
# Partitions of a state that holds one row per month or hour.
SUMMARY_PARTITIONS = 8


def read_line_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Stream delivered-line Parquet files from a folder, oldest file first."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def backlog_batch(spark: SparkSession, path: str, batches: int = BACKLOG_BATCHES) -> int:
    """Files per batch with which a stream catches up on ``path`` (a pattern, one match per file) in ``batches`` batches.

    A batch has a fixed cost, for its plan, its checkpoint and the state of every
    partition. One batch per file would make many small deliveries cost that each.
    """
    fs, pattern = ft.hadoop_fs(spark, path)
    return max(1, -(-len(fs.globStatus(pattern)) // batches))


@contextmanager
def _small_state(spark: SparkSession):
    """Queries started inside keep their state in few partitions.

    Each partition of the state costs every batch a task and a commit. A state
    of one row per month or hour needs few; a restarted query keeps the number
    that its checkpoint has.
    """
    key = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    spark.conf.set(key, str(min(int(usual), SUMMARY_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(key, usual)


def _run(writer, once: bool = True, summary_of: DataFrame | None = None):
    """Start a query; ``summary_of`` names its lines if its state is a small summary of them."""
    with nullcontext() if summary_of is None else _small_state(summary_of.sparkSession):
        query = (writer.trigger(availableNow=True) if once else writer).start()
    if once:
        query.awaitTermination()
    return query


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest ``batch_id=N`` folder under ``path``."""
    df = spark.read.parquet(path)
    newest = df.agg(F.max(BATCH)).first()[0]
    return df.where(F.col(BATCH) == newest).drop(BATCH)


def all_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every batch folder under ``path``, without the batch column."""
    return spark.read.parquet(path).drop(BATCH)


# --- monthly delay report ---------------------------------------------------

def monthly_delay_stream(lines: DataFrame, report_path: str, checkpoint: str, year: int = 2007,
                         once: bool = True):
    """Keep the CSV monthly delay report current as deliveries stream in.

    Sums and counts per (carrier, month) are streaming state; after each
    batch the whole report (at most twelve lines per carrier) is rebuilt
    from them and written as that batch's version.
    """
    monthly = (
        eligible(lines, year, extra=())
        .groupBy("carrier", "month")
        .agg(F.sum("delay").alias("total"), F.count(F.lit(1)).alias("n"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        means = batch.withColumn("mean", F.col("total") / F.col("n"))
        _write_batch(agg.csv_report_lines(means), report_path, batch_id)

    writer = (
        monthly.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return _run(writer, once, summary_of=lines)


# --- keyed table load -------------------------------------------------------

def _updates_dir(table_root: str) -> str:
    return f"{table_root.rstrip('/')}/updates"


def _newest_batch(spark: SparkSession, table_root: str) -> int:
    """Number of the last streamed batch; -1 if there is none."""
    fs, path = ft.hadoop_fs(spark, _updates_dir(table_root))
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(n.removeprefix(f"{BATCH}=")) for n in names if n.startswith(f"{BATCH}=")), default=-1)


def _pending_updates(spark: SparkSession, table_root: str) -> DataFrame | None:
    """Rows of the streamed batches that the table's current version doesn't include; None if it has them all."""
    folded = ft.folded_through(spark, table_root)
    if _newest_batch(spark, table_root) <= folded:
        return None
    return spark.read.parquet(_updates_dir(table_root)).where(F.col(BATCH) > folded)


def _merged_table(spark: SparkSession, table_root: str) -> DataFrame:
    base = ft.read_table(spark, table_root, landing=True).drop(ft.KEY_RANGE)
    updates = _pending_updates(spark, table_root)
    if updates is None:
        return base
    order = F.struct(*[F.col(f"{ft.LANDING}.{c}") for c in INPUT_ORDER])
    return latest_per_key(base.unionByName(updates.select(*base.columns)), "row_key", order)


def current_flight_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The table as of the newest streamed batch: snapshot plus the batches not folded in yet.

    The line that landed last wins per key, in whatever order lines arrived and
    whether a stream or a batch load brought them; any line wins over a row of a
    flat export.
    """
    return ft.with_layout_columns(_merged_table(spark, table_root).drop(ft.LANDING)).drop(ft.YEAR_PART)


def fold_updates(spark: SparkSession, table_root: str, through: int) -> None:
    """Write the current table as a new snapshot that includes batches up to ``through``.

    Fails if another writer replaces the table meanwhile; the batches stay and
    the next fold takes them in.
    """
    base = ft.last_commit_number(spark, table_root)
    if through > ft.folded_through(spark, table_root):
        ft.replace_table(spark, _merged_table(spark, table_root), table_root, base=base, through=through)


def flight_table_stream(lines: DataFrame, table_root: str, quarantine_path: str, checkpoint: str,
                        fold_every: int = 10, once: bool = True):
    """Upsert each batch of delivered lines into the keyed table.

    A batch costs work in proportion to the batch: its unloadable lines go to
    the quarantine and its latest line per key (written_at = landed_at) to
    ``updates/batch_id=N``, with the number of lines it stands for. Every
    ``fold_every`` batches, and when a run ends, the updates are folded into a new
    table snapshot. Readers use :func:`current_flight_table`, so the newest batch
    is visible at once. A rerun of a batch after a crash rewrites the same update,
    so each line takes effect exactly once.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write_batch(unloadable_lines(batch), quarantine_path, batch_id)
        latest = latest_per_key(table_rows(batch), count_as=APPLIED)
        _write_batch(table_updates(latest, APPLIED), _updates_dir(table_root), batch_id)
        if (batch_id + 1) % fold_every == 0:
            fold_updates(spark, table_root, batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    query = _run(writer, once)
    if once:
        spark = lines.sparkSession
        fold_updates(spark, table_root, _newest_batch(spark, table_root))
    return query


def applied_lines(spark: SparkSession, table_root: str) -> DataFrame:
    """How many loadable lines took effect per row key, over all runs of the streaming load."""
    return spark.read.parquet(_updates_dir(table_root)).groupBy("row_key").agg(F.sum(APPLIED).alias(APPLIED))


class LinesMiscounted(RuntimeError):
    """Some lines took effect more or less than once; ``keys`` names their row keys."""

    def __init__(self, keys: DataFrame):
        super().__init__("lines were lost or applied twice")
        self.keys = keys


def check_applied(lines: DataFrame, table_root: str) -> None:
    """Raise :class:`LinesMiscounted` unless each loadable line took effect exactly once."""
    expected = table_rows(lines).groupBy("row_key").agg(F.count(F.lit(1)).alias("expected"))
    counts = expected.join(applied_lines(lines.sparkSession, table_root), "row_key", "full")
    wrong = counts.where(~F.col("expected").eqNullSafe(F.col(APPLIED)))
    if not wrong.isEmpty():
        raise LinesMiscounted(wrong)


# --- quarantine --------------------------------------------------------------

def quarantine_stream(lines: DataFrame, quarantine_path: str, good_path: str, checkpoint: str,
                      once: bool = True):
    """Route malformed lines to the quarantine and pass good lines on unchanged."""

    def route(batch: DataFrame, batch_id: int) -> None:
        judged = flights(batch, extra=()).select(*LINE_SCHEMA.fieldNames(), malformed_reason().alias("reason"))
        # Both writes read the verdicts, so without this each line would be parsed and judged twice.
        judged.persist()
        try:
            _write_batch(judged.where(F.col("reason").isNull()).drop("reason"), good_path, batch_id)
            _write_batch(judged.where(F.col("reason").isNotNull())
                         .select("line_id", "file_name", "line_no", "reason"), quarantine_path, batch_id)
        finally:
            judged.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(route)
    return _run(writer, once)


# --- monthly counts with a landing cutoff -------------------------------------

MONTH_KEY = ["carrier", "year", "month"]
COUNTS_DDL = "carrier string, year int, month int, n bigint, total double, closed boolean"
LATE_DDL = "line_id bigint, file_name string, line_no int, landed_at timestamp_ntz, carrier string, year int, month int, delay double"


def _partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sums = batch.groupby([*MONTH_KEY, "closes"], dropna=False).agg(
            n=("delay", "size"), total=("delay", "sum"), landed=("landed", "max"))
        yield sums.reset_index()


def _count_month(key: tuple, sums: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """A month's figures so far; its last ones when its cutoff has passed, after which nothing is remembered."""
    n, total = state.get if state.exists else (0, 0.0)
    closed, closes = state.hasTimedOut, None
    if not closed:
        for batch in sums:
            n, total = n + int(batch["n"].sum()), total + float(batch["total"].sum())
            closes = batch["closes"].iloc[0]
        closed = not pd.isna(closes) and closes <= state.getCurrentWatermarkMs()
    if not closed:
        state.update((n, total))
        if not pd.isna(closes):
            state.setTimeoutTimestamp(int(closes))
    elif state.exists:
        state.remove()
    yield pd.DataFrame([(*key, n, total, closed)], columns=[*MONTH_KEY, "n", "total", "closed"])


def late_cutoff_stream(lines: DataFrame, counts_path: str, late_path: str, checkpoint: str,
                       cutoff_days: int = 60, once: bool = True):
    """Counts and delay sums per carrier and flight month, refusing lines that land late.

    A line that lands ``cutoff_days`` or more after its flight's month is late: it
    goes to ``late_path`` and never into the month's mean. Once the landing clock
    has passed a month's cutoff, the month is written as closed and leaves the
    state. Years past 9999 have no cutoff in reach and stay open.

    :func:`monthly_counts` puts the results together.
    """
    counted = flights(lines, extra=()).where(report_rules(None))
    month_start = F.when(F.col("year").between(1, 9998), F.make_date(F.col("year"), F.col("month"), F.lit(1)))
    cutoff = F.date_add(F.add_months(month_start, 1), cutoff_days).cast("timestamp_ntz")
    late = F.coalesce(F.col("landed_at") >= cutoff, F.col("year") < 1)
    tagged = counted.select("line_id", "file_name", "line_no", "landed_at", *MONTH_KEY, "delay", late.alias("late"),
                            _millis(cutoff).alias("closes"))
    late_writer = (
        tagged.where(F.col("late")).drop("late", "closes").writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/late")
        .option("path", late_path)
    )
    # Sums per task first, so that a carrier with a third of all flights is a few rows.
    sums = tagged.where(~F.col("late")).select(*MONTH_KEY, "delay", "closes", _millis(F.col("landed_at")).alias("landed")).mapInPandas(
        _partial_sums, "carrier string, year int, month int, closes bigint, n bigint, total double, landed bigint")
    months = (
        sums.withColumn("event", F.timestamp_millis("landed")).withWatermark("event", "0 seconds")
        .groupBy(*MONTH_KEY)
        .applyInPandasWithState(_count_month, COUNTS_DDL, "n bigint, total double", "update", "EventTimeTimeout")
    )
    counts_writer = (
        months.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/counts")
        .foreachBatch(lambda batch, batch_id: _write_batch(batch, counts_path, batch_id))
    )
    return _run(late_writer, once), _run(counts_writer, once, summary_of=lines)


def _millis(landed: Column) -> Column:
    """Wall-clock time in milliseconds, read as if it were UTC."""
    return F.timestamp_diff("MILLISECOND", F.lit(EPOCH).cast("timestamp_ntz"), landed)


def monthly_counts(spark: SparkSession, counts_path: str, late_path: str) -> DataFrame:
    """Per carrier and month: flights on time and their mean delay, late flights, and whether the month is closed."""
    figures = spark.read.schema(f"{COUNTS_DDL}, {BATCH} bigint").parquet(counts_path).groupBy(*MONTH_KEY).agg(
        # A delivery that arrives after a month closed, though it landed before, adds a closed row of its own.
        F.struct(F.sum(F.when(F.col("closed"), F.col("n"))).alias("n"), F.sum(F.when(F.col("closed"), F.col("total"))).alias("total")).alias("_final"),
        F.max_by(F.struct("n", "total"), BATCH).alias("_open"), F.max("closed").alias("closed"))
    current = F.when(F.col("closed"), F.col("_final")).otherwise(F.col("_open"))
    refused_late = spark.read.schema(LATE_DDL).parquet(late_path).groupBy(*MONTH_KEY).agg(F.count(F.lit(1)).alias("late"))
    return figures.withColumn("_now", current).join(refused_late, MONTH_KEY, "full").select(
        *MONTH_KEY, F.coalesce("_now.n", F.lit(0)).alias("n"), (F.col("_now.total") / F.col("_now.n")).alias("mean"),
        F.coalesce("late", F.lit(0)).alias("late"), F.coalesce("closed", F.lit(True)).alias("closed"))


# --- landing volume ------------------------------------------------------------

def landing_volume_stream(lines: DataFrame, volume_path: str, checkpoint: str,
                          once: bool = True):
    """Lines and distinct deliveries landed per hour.

    Hour windows are updated as lines arrive, however late; the state is one
    row per hour and stays. Each batch writes the windows it changed; the
    current figure of a window is its newest version.
    """
    # Event time as an instant whose epoch reading is the landing wall clock,
    # so hour windows align to whole hours whatever the session time zone.
    epoch = F.lit(EPOCH).cast("timestamp_ntz")
    event = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("landed_at")))
    volume = (
        lines.select("landing_id", event.alias("event"))
        .groupBy(F.window("event", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("lines"), F.size(F.collect_set("landing_id")).cast("bigint").alias("files"))
        .select(F.timestamp_add("MICROSECOND", F.unix_micros(F.col("w.start")), epoch).alias("window_start"),
                "lines", "files")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, volume_path, batch_id)

    writer = volume.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, once, summary_of=lines)


def current_versions(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Newest version of each key across the ``batch_id=N`` update folders."""
    df = spark.read.parquet(path)
    payload = [c for c in df.columns if c not in keys and c != BATCH]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*payload), F.col(BATCH)).alias("_v"))
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in payload])
    )


# --- distinct line texts -----------------------------------------------------------

def dedup_stream(lines: DataFrame, output_path: str, checkpoint: str, once: bool = True):
    """Pass each distinct non-empty line text on once, in the batch where it first appears.

    Of several copies in that batch the first in landing order is passed on.
    The state remembers each text with the time of its first batch, so a batch
    costs work in proportion to the batch; copies in later batches are dropped.
    """
    seen = (
        lines.where(fl.non_empty(F.col("line")))
        # In a stream this is the time of the batch, also when a batch is rerun.
        .withColumn("_batch_time", F.current_timestamp())
        .groupBy("line")
        .agg(F.min_by(F.struct("line_id", "file_name"), F.struct(*INPUT_ORDER)).alias("_f"),
             F.min("_batch_time").alias("_first"), F.max("_batch_time").alias("_last"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first") == F.col("_last"))
        _write_batch(new.select("_f.line_id", "_f.file_name", "line"), output_path, batch_id)

    writer = seen.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, once)
