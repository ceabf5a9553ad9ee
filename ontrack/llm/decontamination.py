"""Benchmark items inside documents, by MinHash containment search.

Items are short and documents long, so their Jaccard similarity says little;
what counts is the share of an item's word shingles that a document holds. A
MinHash of an item picks one of its shingles at random, so the share of such
picks that a document holds estimates that containment, however long the
document is. Items are partitioned by size: each partition has its own number
of picks, and the smallest items are searched by all their shingles. A
document that holds any pick of an item is checked against the item's whole
shingle set. Items with fewer words than a shingle are searched as whole word
sequences and marked, as such a phrase may stand in a text by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.words import each_text, hashed, mixed, released, run_hashes, split_words

SHINGLE_WORDS, CONTAINED = 5, 0.8
# MinHash picks by item size: an item with at most so many shingles gets so
# many. An item at the threshold is missed only if all picks fall outside the
# shared part: 0.2 ** 16 is below 1e-11.
PICKS_BY_SIZE = ((16, 16), (256, 20), (2**62, 24))
# Characters of benchmark text sent to the tasks at a time.
CHARS_PER_PASS = 32_000_000
LEAK_TYPE = "array<struct<item_id: bigint, n_shingles: int, containment: double, short: boolean>>"
LEAK_ARROW_TYPE = pa.list_(pa.struct([
    ("item_id", pa.int64()), ("n_shingles", pa.int32()), ("containment", pa.float64()), ("short", pa.bool_())]))


class ItemIndex:
    """Shingles of the items that are searched for, with the items holding them."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, sets, picks = [], [], []
        # For each length below a shingle's, the items of so many words by the hash of all of them.
        self.phrases: dict[int, dict[int, list[int]]] = {}
        for item_id, text in items:
            words = hashed(split_words(text, lower=True))
            if 0 < len(words) < SHINGLE_WORDS:
                whole = int(run_hashes(words, len(words))[0])
                self.phrases.setdefault(len(words), {}).setdefault(whole, []).append(item_id)
            shingles = np.unique(run_hashes(words, SHINGLE_WORDS))
            if len(shingles):
                self.ids.append(item_id)
                sets.append(shingles)
                picks.append(self._picks(shingles))
        self.sets = sets
        owners = np.repeat(np.arange(len(picks)), [len(p) for p in picks])
        flat = np.concatenate(picks) if picks else np.empty(0, np.uint64)
        order = np.argsort(flat, kind="stable")
        self.flat, self.owners = flat[order], owners[order]

    @staticmethod
    def _picks(shingles: np.ndarray) -> np.ndarray:
        count = next(picks for size, picks in PICKS_BY_SIZE if len(shingles) <= size)
        if len(shingles) <= count:
            return shingles
        salts = mixed(np.arange(1, count + 1, dtype=np.uint64))
        return np.unique([shingles[mixed(shingles ^ salt).argmin()] for salt in salts])

    def found(self, text: str | None) -> list[tuple[int, int, float, bool]]:
        """Items of which the text holds at least ``CONTAINED`` of the shingles, and short ones it holds whole."""
        words = hashed(split_words(text, lower=True))
        short = [(item, 1, 1.0, True) for length, phrases in self.phrases.items()
                 for whole in np.unique(run_hashes(words, length)).tolist() for item in phrases.get(whole, ())]
        return self._contained(run_hashes(words, SHINGLE_WORDS)) + short

    def _contained(self, here: np.ndarray) -> list[tuple[int, int, float, bool]]:
        if len(here) == 0 or len(self.flat) == 0:
            return []
        first = np.searchsorted(self.flat, here)
        hits = np.unique(here[self.flat[np.minimum(first, len(self.flat) - 1)] == here])
        if len(hits) == 0:
            return []
        ranges = zip(np.searchsorted(self.flat, hits), np.searchsorted(self.flat, hits, "right"))
        items = np.unique(np.concatenate([self.owners[a:b] for a, b in ranges]))
        shares = ((i, np.isin(self.sets[i], here).mean()) for i in items)
        return [(self.ids[i], len(self.sets[i]), float(share), False) for i, share in shares if share >= CONTAINED]


def _slices(items: DataFrame) -> list[list[tuple[int, str]]]:
    """The items in lots of a bounded size, each of which fits a broadcast."""
    items = items.select("item_id", "text").where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    lots = 1 + size // CHARS_PER_PASS
    lot = F.pmod(F.xxhash64("item_id"), F.lit(lots))
    return [[tuple(r) for r in items.where(lot == i).distinct().toLocalIterator()] for i in range(lots)]


def leaks(text: str, items: DataFrame) -> Column:
    """Array of the benchmark items a text contains, with the share of each found.

    Words are runs of characters other than ASCII white space, A-Z in lower
    case. Items with fewer than ``SHINGLE_WORDS`` words must occur whole and have
    ``short`` set; callers decide whether such a phrase counts. Null and empty
    texts contain nothing, and items without words are contained in nothing. Benchmarks larger than ``CHARS_PER_PASS`` are searched in several
    lots, one function each.
    """
    context = SparkSession.active().sparkContext

    def search(lot: list[tuple[int, str]]) -> Column:
        index = context.broadcast(ItemIndex(lot))

        @F.arrow_udf(LEAK_TYPE)
        def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in released(batches):
                yield pa.array(map(index.value.found, each_text(texts)), LEAK_ARROW_TYPE)

        return found(text)

    return F.concat(*[search(lot) for lot in _slices(items)])


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for each document and benchmark item it contains.

    Returns doc_id, item_id, n_shingles, containment and short. Rows that repeat in
    ``docs`` repeat here; documents without an item have no row.
    """
    return docs.select("doc_id", F.explode(leaks("text", items)).alias("leak")).select("doc_id", "leak.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items contained in any document."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))
