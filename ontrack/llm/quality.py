"""Quality scores by votes of labelled documents in a latent-semantic space.

Terms are hashed runs of three bytes, which show casing, symbols and markup
as well as spelling, and runs of equal neighbouring words. TF-IDF vectors of a
bounded labelled sample give the latent directions (truncated SVD); every
document is projected onto them and compared with every labelled vector by
exact cosine, a block of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.labelled import fold, labelled_sample

# Labelled documents compared with each text, at most.
EXAMPLES = 3000
TERMS, DIMENSIONS, NEIGHBOURS = 2048, 48, 25
# Cosines that differ by less count as equal.
ROUNDING = np.float32(1e-5)
# Documents compared at a time: bounds the block of cosines to a few MB.
BLOCK = 512
# Terms kept for the share of words that repeat the word before.
REPEATS = 8


def term_counts(text: str | None) -> np.ndarray:
    """Dampened counts of a text's hashed terms; zeros for null and empty texts."""
    counts = np.zeros(TERMS + REPEATS, np.float32)
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    if len(data) >= 3:
        runs = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA6B)
                + data[2:] * np.uint32(0xC2B2AE35))
        counts[:TERMS] = np.log1p(np.bincount(runs >> np.uint32(21), minlength=TERMS))
        words = text.split()
        same = sum(map(str.__eq__, words, words[1:])) / max(1, len(words))
        counts[TERMS + min(REPEATS - 1, int(same * REPEATS))] = 20 * same
    return counts


def _scaled(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class LatentNeighbours:
    """Labelled documents as unit vectors in the latent space."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray):
        self.labels = labels.astype(np.float32)
        self.base = float(labels.mean()) if len(labels) else 0.5
        seen = (counts > 0).sum(axis=0)
        self.idf = np.log((1 + len(counts)) / (1 + seen)).astype(np.float32) + np.float32(0.1)
        weighted = _scaled(counts * self.idf)
        # The leading eigenvectors of the term products are the right singular vectors.
        _, directions = np.linalg.eigh((weighted.T @ weighted).astype(np.float64))
        self.directions = directions[:, ::-1][:, :DIMENSIONS].astype(np.float32)
        self.vectors = _scaled(weighted @ self.directions)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among each row's nearest examples.

        Examples as near as the last of them vote too, so the order of examples does
        not matter. Rows of zeros are near to nothing and get the overall share.
        """
        if len(self.labels) == 0:
            return np.full(len(counts), self.base)
        cosines = _scaled(_scaled(counts * self.idf) @ self.directions) @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        least = np.partition(cosines, len(self.labels) - k, axis=1)[:, -k, None] - ROUNDING
        weights = np.where(cosines >= least, np.square(np.square(np.square(np.maximum(cosines, 0)))) + 1e-9, 0)
        shares = np.clip(weights @ self.labels / weights.sum(axis=1), 0, 1)
        return np.where(counts.any(axis=1), shares, self.base)


def train_neighbours(docs: DataFrame, labels: DataFrame, label: str = "quality") -> LatentNeighbours:
    """Latent vectors of a bounded sample of labelled documents (``EXAMPLES``)."""
    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: term_counts(t).astype(np.float16).tobytes())

    sample = labelled_sample(docs, labels, label, EXAMPLES)
    rows = sorted(tuple(r) for r in sample.select("doc_id", "label", counted("text")).collect())
    counts = np.frombuffer(b"".join(bytes(r[2]) for r in rows), np.float16).reshape(-1, TERMS + REPEATS)
    return LatentNeighbours(counts.astype(np.float32), np.array([r[1] for r in rows], np.int64))


def quality(text: str, model: LatentNeighbours) -> Column:
    """Score from 0 to 1; null texts and those under three bytes get the labelled documents' overall share."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [shared.value.scores(np.stack([term_counts(t) for t in texts[i:i + BLOCK]]))
                     for i in range(0, len(texts), BLOCK)]
            yield pd.Series(np.concatenate(parts) if parts else np.empty(0), dtype="float64")

    return scored(text)


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """Every document's quality, learnt from labels outside the held-out fold.

    Returns one row per row of ``docs``: doc_id, held_out, score and
    predicted (1 from 0.5 up). Null ids belong to no fold and count as not
    held out. Without labels every score is 0.5. An empty table gives an
    empty one.
    """
    model = train_neighbours(docs, labels.where(fold("doc_id", folds) != held_out))
    return (docs.select("doc_id", F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
                        quality("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents."""
    return score_quality(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         spark.read.parquet(f"{data_dir}/labels.parquet"))
