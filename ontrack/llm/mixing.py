"""Mix document sources to target weights, repeating small sources a bounded number of times.

The whole corpus is shared out again by weight: each source gets a target in
words. A source below its target is repeated, up to ``max_epochs`` times; what it
cannot take up goes to the others by weight. The part of a source that is taken
once more than the rest is the documents whose hash lies below the source's
threshold, so no sort of the documents is needed and every run picks the same.

Thresholds come from histograms: words are summed by source and hash bucket, the
bucket in which a source's budget runs out is divided again, and so on until that
bucket holds one document. Only such buckets are looked at again. Documents stay
whole, so a source misses its target by at most half of the last document.

Odd input: a null text has no words and a null source is a source, the last in
order. Documents that share id and size share a hash, are taken alike and count as
one document above. Columns named like an added one are replaced. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontrack.llm.storage import written

WORD = r"[^\x20\x09-\x0D]+"
# Hashes have this many bits, and each histogram tells apart so many more of them.
HASH_BITS = 60
LEVEL_BITS = 12
# Rows of one source are dealt to so many groups where they meet its threshold.
SPREAD = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _place() -> Column:
    """A document's hash, from 0 to 2**60 - 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Per source its words and its target, from rows of ``source`` and ``size``.

    ``weights`` go to the sources in order, again from the first when they run
    out. Both windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(number, F.lit(len(weights))))
    weighed = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * max_epochs)
    # Sources reach their limit in this order. Where the first k have, the others share what is left by weight.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    shared = weighed.withColumn("unit", left / F.sum("weight").over(after))
    fits = F.col("unit") * F.col("weight") <= F.col("most")
    unit = F.first(F.when(fits, F.col("unit")), ignorenulls=True).over(everything)
    return shared.select("source", "source_size", F.coalesce(
        F.least(unit * F.col("weight"), F.col("most").cast("double")), F.col("most").cast("double")).alias("target"))


def source_plan(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Per source: ``source``, ``source_size`` and ``target`` in words, ``epochs`` and ``threshold``.

    Every document of the source is taken ``epochs`` times, and once more if its
    hash lies below ``threshold``.
    """
    sizes = written(_sized(docs).select("source", "size", _place().alias("place")), "mix-sizes")
    targets = source_targets(sizes, weights, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    plan = written(targets.withColumn("epochs", epochs.cast("long")).withColumn(
        "budget", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")

    # The bucket that a source's budget ends in: first all its documents, then ever fewer.
    ends = plan.select("source", F.lit(0).cast("long").alias("start"), "budget", (F.col("budget") > 0).alias("open"))
    inside = sizes
    for bits in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        ends, inside = _refined(ends, inside, bits)
        if ends.where("open").isEmpty():
            break
    thresholds = ends.select("source", F.col("start").alias("threshold"))
    return plan.join(thresholds, plan.source.eqNullSafe(thresholds.source), "left").select(
        plan.source, "source_size", "target", "epochs", F.coalesce("threshold", F.lit(0)).alias("threshold"))


def _refined(ends: DataFrame, inside: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """The sources' last buckets divided by the hash bits from ``bits`` on, and the documents still in an open one."""
    bucket = F.shiftright("place", bits)
    hist = inside.groupBy("source", bucket.alias("bucket")).agg(
        F.sum("size").alias("words"), F.min("place").alias("least"), F.max("place").alias("most"))
    up_to = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    summed = hist.withColumn("_before", F.sum("words").over(up_to) - F.col("words"))
    open_ends = ends.where("open").select(F.col("source").alias("_source"), "budget")
    # The last bucket that the budget reaches; one that holds a single hash is taken if most of it fits.
    last = summed.join(open_ends, F.col("source").eqNullSafe(F.col("_source"))).where(
        F.col("_before") <= F.col("budget")).groupBy("source").agg(
        F.max_by(F.struct("bucket", "words", "least", "most", (F.col("budget") - F.col("_before")).alias("rest")), "bucket").alias("b"))
    single, whole = F.col("b.least") == F.col("b.most"), F.col("b.rest") * 2 >= F.col("b.words")
    start = F.when(single & whole, F.col("b.most") + 1).otherwise(F.shiftleft("b.bucket", bits))
    found = last.select("source", start.alias("start"), F.col("b.rest").alias("budget"), (~single).alias("open"))
    ends = written(ends.where(~F.col("open")).unionByName(found), "mix-ends")
    again = ends.where("open").select(F.col("source").alias("_source"), "start")
    rows = inside.join(again, F.col("source").eqNullSafe(F.col("_source")) & (
        F.shiftright("place", bits) == F.shiftright("start", bits)), "left_semi")
    return ends, rows


def _sized(docs: DataFrame) -> DataFrame:
    return docs.withColumn("size", word_count(F.col("text")))


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """All documents with their ``size`` in words, their source's ``source_size`` and ``target``, and ``copies``.

    ``copies`` is how often the mix takes the document. ``plan`` comes from :func:`source_plan`.
    """
    kept = [c for c in docs.columns if c.lower() not in ("size", "source_size", "target", "copies")]
    placed = _sized(docs.select(*kept)).withColumn("_place", _place())
    spread = placed.withColumn("_group", F.pmod("_place", F.lit(SPREAD)))
    plans = plan.select(F.col("source").alias("_source"), "source_size", "target", "epochs", "threshold",
                        F.explode(F.array(*[F.lit(g).cast("long") for g in range(SPREAD)])).alias("_of"))
    copies = F.col("epochs") + (F.col("_place") < F.col("threshold")).cast("long")
    return spread.join(plans, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_group") == F.col("_of"))).select(
        *kept, "size", "source_size", "target", copies.alias("copies"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from each document, with weights 1, 2 and 3 and at most three epochs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    mixed = mixed_documents(docs, source_plan(docs))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
