"""Toxicity scores from the most similar labelled documents.

Training keeps the terms that labelled toxic documents use more often than
others do, and an inverted index of the labelled documents over those terms.
A document's neighbours are found by exact TF-IDF cosine: the index stores,
per term and block of examples, the highest weight in the block, so that
blocks which can't reach the current top are skipped unread. Neighbours vote
with their similarity as weight.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.labelled import fold, labelled_sample
from ontrack.llm.words import REMEMBERED_WORDS, each_text, released

# Labelled documents in the index, at most; also terms and neighbours.
EXAMPLES, TERMS, NEIGHBOURS = 6000, 512, 15
# Examples in a block of the index.
BLOCK = 64
# Weight of the overall share of toxic documents among the votes.
PRIOR_WEIGHT = 0.5
# Lowest chi-squared statistic (one degree of freedom) of an indexed term:
# significant at 5 per cent among 100,000 tested terms.
ASSOCIATION = 25.0
PUNCTUATION = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
SCORE_TYPE = "score double, neighbours array<struct<doc_id: bigint, similarity: double, label: int>>"
SCORE_ARROW_TYPE = pa.struct([("score", pa.float64()), ("neighbours", pa.list_(pa.struct([
    ("doc_id", pa.int64()), ("similarity", pa.float64()), ("label", pa.int32())])))])


def _term(word: str) -> str:
    return word.lower().strip(PUNCTUATION)


def chosen_terms(sample: DataFrame) -> list[str]:
    """Terms that are significantly more common in documents with label 1."""
    totals = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return []
    split = F.transform(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: F.btrim(w, F.lit(PUNCTUATION)))
    counts = (sample.select("label", F.explode(F.array_distinct(split)).alias("term")).where("term != ''")
              .groupBy("term").agg(F.sum("label").alias("a"), F.sum(1 - F.col("label")).alias("b")))
    n = toxic + clean
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    surplus = a * clean - b * toxic
    chi = n * surplus * surplus / (toxic * clean * (a + b) * (n - a - b + 1e-9))
    ranked = counts.where(surplus > 0).withColumn("chi", chi).where(
        (F.col("chi") > ASSOCIATION) & (a * clean > 3 * b * toxic))
    return [r["term"] for r in ranked.orderBy(F.desc("chi"), "term").limit(TERMS).collect()]


class BlockMaxIndex:
    """Labelled TF-IDF vectors by term, in blocks with their highest weights."""

    def __init__(self, terms: list[str], rows: list[tuple[int, int, dict[int, int]]], total: int, toxic: int):
        self.place = {t: i for i, t in enumerate(terms)}
        self.base = toxic / total if total else 0.0
        frequency = Counter(t for _, _, counts in rows for t in counts)
        self.idf = np.array([math.log(1 + total / (1 + frequency[i])) for i in range(len(terms))])
        vectors = [self._vector(counts) for _, _, counts in rows]
        # Like examples side by side make the blocks' highest weights tight.
        order = sorted(range(len(rows)), key=lambda i: (int(vectors[i][0][vectors[i][1].argmax()]), rows[i][0]))
        self.ids = np.array([rows[i][0] for i in order], np.int64)
        self.labels = np.array([rows[i][1] for i in order], np.int64)
        self.blocks = -(-len(rows) // BLOCK)
        self.weights = np.zeros((len(terms), self.blocks * BLOCK))
        for at, i in enumerate(order):
            self.weights[vectors[i][0], at] = vectors[i][1]
        self.highest = self.weights.reshape(len(terms), self.blocks, BLOCK).max(axis=2, initial=0)
        # Documents without any indexed term get the share of toxic ones among such examples.
        without = total - len(rows)
        toxic_without = toxic - int(self.labels.sum())
        self.silent = (toxic_without + PRIOR_WEIGHT * self.base) / (without + PRIOR_WEIGHT) if total else 0.0
        self._seen: dict[str, int] = {}

    def _vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        terms = np.fromiter(counts, np.int64, len(counts))
        weights = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.idf[terms]
        return terms, weights / np.linalg.norm(weights)

    def counts(self, text: str) -> dict[int, int]:
        seen, found = self._seen, []
        for word in text.split():
            at = seen.get(word)
            if at is None:
                if len(seen) >= REMEMBERED_WORDS:
                    seen.clear()
                at = seen[word] = self.place.get(_term(word), -1)
            if at >= 0:
                found.append(at)
        return Counter(found)

    def nearest(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the best examples; exact, ties by position."""
        terms, query = self._vector(counts)
        limits = query @ self.highest[terms]
        best, scores = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-limits, kind="stable"):
            if limits[block] <= 0 or len(best) == NEIGHBOURS and limits[block] < scores[-1]:
                break
            here = np.arange(block * BLOCK, (block + 1) * BLOCK)
            found = query @ self.weights[np.ix_(terms, here)]
            best, scores = np.append(best, here[found > 0]), np.append(scores, found[found > 0])
            top = np.lexsort((best, -scores))[:NEIGHBOURS]
            best, scores = best[top], scores[top]
        return best, scores

    def score(self, text: str | None) -> tuple[float, list[tuple[int, float, int]]]:
        counts = self.counts(text) if text and self.blocks else {}
        best, scores = self.nearest(counts) if counts else ((), ())
        if len(best) == 0:
            return self.silent, []
        labels = self.labels[best]
        share = (scores @ labels + PRIOR_WEIGHT * self.base) / (scores.sum() + PRIOR_WEIGHT)
        return float(share), list(zip(self.ids[best].tolist(), scores.tolist(), labels.tolist()))


def train_index(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> BlockMaxIndex:
    """An index from a bounded sample of the labelled documents (``EXAMPLES``)."""
    sample = labelled_sample(docs, labels, label, EXAMPLES).cache()
    terms = chosen_terms(sample)
    plain = BlockMaxIndex(terms, [], 0, 0)

    @F.pandas_udf("map<int,int>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: dict(plain.counts(t)))

    rows = sample.select("doc_id", "label", found("text").alias("counts")).collect()
    sample.unpersist()
    with_terms = sorted((r["doc_id"], r["label"], r["counts"]) for r in rows if r["counts"])
    return BlockMaxIndex(terms, with_terms, len(rows), sum(r["label"] for r in rows))


def toxicity(text: str, index: BlockMaxIndex) -> Column:
    """A struct of score (0 to 1) and the neighbours it rests on.

    A null or empty text, or one without an indexed term, has no neighbours
    and gets the share of toxic documents among labelled ones like it. With
    no labels at all every score is 0.
    """
    shared = SparkSession.active().sparkContext.broadcast(index)

    @F.arrow_udf(SCORE_TYPE)
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in released(batches):
            yield pa.array(map(shared.value.score, each_text(texts)), SCORE_ARROW_TYPE)

    return scored(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """Every document's toxicity, learnt from labels outside the held-out fold.

    Returns one row per row of ``docs``: doc_id, held_out, score, predicted
    (1 from 0.5 up) and neighbours. Null ids belong to no fold and count as
    not held out. An empty table gives an empty one.
    """
    index = train_index(docs, labels.where(fold("doc_id", folds) != held_out))
    return (docs.select("doc_id", F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
                        toxicity("text", index).alias("found"))
            .select("doc_id", "held_out", "found.score",
                    (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.neighbours"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    return score_toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/labels.parquet"))
