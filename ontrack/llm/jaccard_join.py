"""Near-duplicate documents: a join on the Jaccard similarity of word shingles.

Documents with equal shingle sets are one class. Between classes, a pair must
be found before it can be checked:

1. Every class is dealt to blocks by minimum hashes of its shingles. Two
   classes at the threshold share no block with a probability below
   ``MISSED``; more similar ones still less often.
2. Within a block, shingles are hashed into groups, and the counts per group
   make a class a point. An R-tree over the points bounds the overlap of two
   sets by the sum of the smaller coordinates, first between its nodes, then
   between points; only pairs whose bound reaches the threshold go on.
3. Those pairs are checked on the exact shingle sets.

Links matter only between groups that are not connected yet. So a first
search takes each class's best partner in a few of its blocks. A second looks,
in all blocks, for the best partner of each class outside the block's largest
component, and a third takes all pairs that still join two components. A group
of thousands of near copies then costs a few checks per member instead of one
per pair, and most blocks are never searched, as they hold one component.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ontrack.llm.components import components
from ontrack.llm.storage import free_names, likely_members, with_likely_members, written
from ontrack.llm.words import distinct_shingles, each_text, key_runs, mixed, released, slices

# Chance that a pair exactly at the threshold shares no block.
MISSED = 1e-7
# Minimum hashes that make one block key.
ROWS = 5
# Groups that shingles are hashed into: the coordinates of the R-tree.
GROUPS = 128
# Blocks of each class that the first search reads; the later ones read all.
FIRST_BANDS = 8
# Points in a leaf of the R-tree, and classes of one block searched in one task.
LEAF, TASK_POINTS = 32, 4096


def _bands(share: float) -> int:
    return math.ceil(math.log(MISSED) / math.log(1 - share**ROWS))


def _hash_factors(bands: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20_07)
    shape = (bands * ROWS, 1)
    return (rng.integers(0, 2**31, shape).astype(np.uint32) * 2 + 1).astype(np.uint32), rng.integers(
        0, 2**32, shape).astype(np.uint32)


def _block_keys(shingles: np.ndarray, factors: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    short = (mixed(shingles) >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors[0]), 2**32 - 1, np.uint32)
    for start in range(0, len(short), 2048):
        part = short[start:start + 2048] * factors[0] + factors[1]
        np.minimum(least, part.min(axis=1), out=least)
    bands = np.ascontiguousarray(least.reshape(-1, ROWS))
    return np.array([xxhash.xxh3_64_intdigest(row.tobytes(), seed=i) for i, row in enumerate(bands)],
                    np.uint64).view(np.int64)


def _packed(counts: np.ndarray) -> bytes:
    """One byte per group if that holds every count, else four."""
    return counts.astype(np.uint8 if counts.max() < 256 else np.uint32).tobytes()


def _unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(counts, np.uint8 if len(counts) == GROUPS else np.uint32).astype(np.int32)


PROFILE = pa.schema([("doc_id", pa.int64()), ("row_key", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.binary()),
                     ("keys", pa.list_(pa.int64())), ("counts", pa.binary())])


def _profiles(docs: DataFrame, words: int, share: float) -> DataFrame:
    """Per row: number of shingles, identity of the set, block keys and group counts."""
    factors = _hash_factors(_bands(share))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in released(slices(batches)):
            out = []
            for doc_id, row_key, text in zip(*(part[c].to_pylist() for c in ("doc_id", "row_key", "text"))):
                s = distinct_shingles(text, words)
                if len(s) == 0:
                    out.append((doc_id, row_key, 0, None, None, None))
                    continue
                counts = np.bincount((s % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
                out.append((doc_id, row_key, len(s), xxhash.xxh3_128_digest(s.tobytes()), _block_keys(s, factors),
                            _packed(counts)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), PROFILE)], schema=PROFILE)

    return docs.mapInArrow(
        profile, "doc_id long, row_key long, n_shingles long, set_id binary, keys array<long>, counts binary")


def _ratio_bound(low: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Largest possible Jaccard similarity, given the largest possible overlap."""
    low = np.minimum(low, np.minimum(sizes_a, sizes_b))
    return low / (sizes_a + sizes_b - low)


class CountTree:
    """An R-tree with two levels over group-count points, packed by set size and counts."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        coarse = counts[:, : GROUPS // 2].sum(axis=1)
        self.order = np.lexsort((coarse, sizes))
        self.counts, self.sizes = counts[self.order], sizes[self.order]
        self.starts = np.arange(0, len(sizes), LEAF)
        self.most = np.maximum.reduceat(self.counts, self.starts)
        self.least_size = np.minimum.reduceat(self.sizes, self.starts)
        self.most_size = np.maximum.reduceat(self.sizes, self.starts)

    def near(self, other: CountTree, share: float, own: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Positions of pairs whose bound reaches ``share``, with the bound; leaf by leaf.

        ``own``: both trees are the same one, so each pair is wanted once.
        """
        for i, start in enumerate(self.starts):
            # |A & B| >= share * |A or B| >= share * max(|A|, |B|), whatever the leaf holds.
            overlap = np.minimum(self.most[i], other.most).sum(axis=1)
            open_ = overlap >= share * np.maximum(self.least_size[i], other.least_size) - 1e-6
            open_ &= (self.most_size[i] >= share * other.least_size - 1e-6)
            open_ &= (other.most_size >= share * self.least_size[i] - 1e-6)
            if own:
                open_[:i] = False
            a = slice(start, start + LEAF)
            for j in np.flatnonzero(open_):
                b = slice(other.starts[j], other.starts[j] + LEAF)
                low = np.minimum(self.counts[a, None], other.counts[None, b]).sum(axis=2)
                bound = _ratio_bound(low, self.sizes[a, None], other.sizes[None, b])
                x, y = np.nonzero(bound >= share - 1e-9)
                if own and i == j:
                    x, y = x[x < y], y[x < y]
                if len(x):
                    yield self.order[x + start], other.order[y + other.starts[j]], bound[x, y]


def _points(run: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    counts = np.array([_unpacked(row) for row in run["counts"]], np.int32).reshape(-1, GROUPS)
    return counts, run["n_shingles"].to_numpy()


def _best_partners(run: pd.DataFrame, share: float) -> tuple[np.ndarray, np.ndarray]:
    """For each point the earlier point with the highest bound, if any reaches ``share``."""
    tree = CountTree(*_points(run))
    found = np.zeros(len(run)), np.full(len(run), -1)
    for x, y, bound in tree.near(tree, share, own=True):
        late, early = np.maximum(x, y), np.minimum(x, y)
        rising = np.argsort(bound, kind="stable")
        late, early, bound = late[rising], early[rising], bound[rising]
        better = bound > found[0][late]
        # Of repeated positions the last assignment, the highest bound, stays.
        found[0][late[better]], found[1][late[better]] = bound[better], early[better]
    late = np.flatnonzero(found[1] >= 0)
    return late, found[1][late]


def _open_pairs(run: pd.DataFrame, share: float, best: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and an indexed point from different components.

    All of them, or only the ``best`` of each query: the highest bound.
    """
    asks = run["asks"].to_numpy()
    queries, points = np.flatnonzero(asks), np.flatnonzero(~asks)
    if len(queries) == 0 or len(points) == 0:
        return queries[:0], points[:0]
    names = pd.factorize(run["label"])[0]
    trees = [CountTree(*_points(run.iloc[part])) for part in (queries, points)]
    found = [(queries[:0], points[:0], np.zeros(0))]
    for x, y, bound in trees[0].near(trees[1], share, own=False):
        apart = names[queries[x]] != names[points[y]]
        found.append((queries[x[apart]], points[y[apart]], bound[apart]))
    x, y, bound = (np.concatenate(part) for part in zip(*found))
    if best:
        falling = np.lexsort((-bound, x))
        x, y = x[falling], y[falling]
        x, first = np.unique(x, return_index=True)
        y = y[first]
    return x, y


def _search(blocks: DataFrame, find: Callable[[pd.DataFrame], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Distinct candidate pairs (a, b) of set_ids that ``find`` gives for each block's part."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in key_runs(released(batches), ["key", "part"]):
            if len(run) > 1:
                x, y = find(run)
                if len(x):
                    ids = run["set_id"].to_numpy()
                    yield pd.DataFrame({"a": ids[x], "b": ids[y]})

    dealt = blocks.repartition("key", "part").sortWithinPartitions("key", "part")
    pairs = dealt.mapInPandas(search, "a binary, b binary")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("key", "set_id"), parts).cast("int")


def _queries_and_index(blocks: DataFrame, labels: DataFrame, points: DataFrame) -> DataFrame:
    """Blocks that hold several components, as queries against an index in parts.

    Members of a block's largest component are only indexed; the others are
    also sent as queries to every part of the index. The points join last, as
    few blocks are left by then.
    """
    labelled = blocks.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "label", F.coalesce("component", "set_id")).drop("component")
    largest = (labelled.groupBy("key", "label").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("key").agg(F.max_by("label", "n").alias("largest"), F.count(F.lit(1)).alias("labels"))
               .where(F.col("labels") > 1).drop("labels"))
    mixed_blocks = written(labelled.join(largest, "key"), "mixed-blocks")
    index = mixed_blocks.withColumn("asks", F.lit(False)).withColumn("part", _part(F.col("parts")))
    queries = (mixed_blocks.where(F.col("label") != F.col("largest")).withColumn("asks", F.lit(True))
               .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    return index.unionByName(queries).join(points, "set_id")


def _verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose exact shingle sets are at least ``percent`` similar."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, shingles = None, None
        for batch in released(batches):
            good = np.zeros(len(batch), bool)
            for i, (a, text_a, text_b) in enumerate(zip(batch["a"], batch["text_a"], batch["text_b"])):
                if a != last:
                    last, shingles = a, distinct_shingles(text_a, words)
                other = distinct_shingles(text_b, words)
                both = len(np.intersect1d(shingles, other, assume_unique=True))
                good[i] = 100 * both >= percent * (len(shingles) + len(other) - both)
            yield batch.loc[good, ["a", "b"]]

    side = [texts.select(F.col("set_id").alias(c), F.col("text").alias(f"text_{c}")) for c in ("a", "b")]
    return pairs.join(side[0], "a").join(side[1], "b").mapInPandas(check, "a binary, b binary")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Every row as doc_id, row_key, n_shingles and component, null for texts without words."""
    share = percent / 100
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                         F.xxhash64("doc_id", "text").alias("row_key"))
    profiles = written(_profiles(source, words, share), "shingle-profiles")
    classes = profiles.where("n_shingles > 0").select(
        "set_id", "doc_id", "n_shingles", "keys", "counts").dropDuplicates(["set_id"])

    keyed = classes.select("set_id", F.posexplode("keys").alias("band", "key"))
    shared = keyed.withColumn("members", F.count(F.lit(1)).over(W.partitionBy("key"))).where("members > 1")
    blocks = written(shared.withColumn("parts", F.ceil(F.col("members") / TASK_POINTS).cast("int")).drop("members"),
                     "shared-blocks")
    members = blocks.select("set_id").distinct()
    points = written(classes.drop("keys").join(members, "set_id"), "block-points")
    # The text of one document per class; the exact join is on the set, as doc_ids may repeat.
    texts = likely_members(source, "doc_id", points.select("doc_id"))
    texts = written(_with_set_id(texts, words).join(members, "set_id", "left_semi").dropDuplicates(["set_id"]),
                    "class-texts")

    points = points.drop("doc_id")
    few = blocks.where(F.col("band") < FIRST_BANDS).withColumn("part", _part(F.col("parts"))).join(points, "set_id")
    links = written(_verified(_search(few, partial(_best_partners, share=share)), texts, words, percent), "links")
    labels = components(links)
    for best in (True, False):
        rest = _search(_queries_and_index(blocks, labels, points), partial(_open_pairs, share=share, best=best))
        more = written(_verified(rest, texts, words, percent), "links")
        if not more.isEmpty():
            links = links.unionByName(more)
            labels = components(links)

    return profiles.select("doc_id", "row_key", "n_shingles", "set_id").join(
        labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are similar.

    ``docs`` has doc_id (long) and text; other columns are ignored. Words are
    runs of characters other than ASCII white space, with A-Z in lower case.
    Two documents link when their distinct shingles of ``words`` words are at
    least ``percent`` per cent the same (intersection over union). A text with
    fewer words counts as one shingle; null, empty and blank texts have none
    and link with nothing.

    Returns one row per input row: doc_id, n_shingles and component_id, the
    smallest doc_id that links lead to. Rows with the same doc_id stay
    separate rows and link only if their texts do. A null doc_id is allowed
    and never the smallest, unless its group has no other. An empty table
    gives an empty one.
    """
    named = _grouped(docs, words, percent)
    least = named.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar documents: the smallest doc_id.

    All columns stay as they are. Texts without words are in no group and all
    stay. Of rows that share the smallest doc_id, one stays.

    Which rows go is found by their keys alone. Only texts that may be among
    them are shuffled; the others stay where they were read.
    """
    key, suspect, stays, copy = free_names(docs, "row_key", "suspect", "stays", "copy")
    rows = _grouped(docs, words, percent).where("component is not null")
    kept = (rows.groupBy("component")
            .agg(F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("row_key"))
            .select("row_key", F.lit(True).alias(stays)))
    copies = rows.groupBy("row_key").agg(F.count(F.lit(1)).alias("n")).join(kept, "row_key", "left")
    verdicts = written(copies.where(F.col(stays).isNull() | (F.col("n") > 1)).select(
        F.col("row_key").alias(key), F.coalesce(stays, F.lit(False)).alias(stays)), "surplus-rows")

    marked = with_likely_members(docs.withColumn(key, F.xxhash64("doc_id", "text")), key, verdicts.select(key), suspect)
    judged = marked.where(suspect).join(verdicts, key, "left").where(F.coalesce(stays, F.lit(True)))
    # A verdict that a row stays is for one of several equal rows; rows without one are no copies.
    first = F.row_number().over(W.partitionBy(key).orderBy(key))
    single = judged.withColumn(copy, F.when(F.col(stays), first).otherwise(1)).where(F.col(copy) == 1)
    return marked.where(~F.col(suspect)).select(*docs.columns).unionByName(single.select(*docs.columns))


def _with_set_id(texts: DataFrame, words: int) -> DataFrame:
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in released(slices(batches)):
            sets = (distinct_shingles(text, words).tobytes() for text in each_text(part["text"]))
            yield pa.RecordBatch.from_arrays([pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()), part["text"]], ["set_id", "text"])

    return texts.select("text").mapInArrow(identify, "set_id binary, text string")


def four_word_classes(spark, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: four-word shingles, 85 per cent."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similar_documents(docs, words=4, percent=85)
