"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """Up to ``limit`` documents with a 0/1 label: doc_id, text, label.

    The sample is the same on every run: the ids with the least hashes. Rows
    without text or label are left out; of repeated ids one label counts. Only
    the chosen ids are broadcast, never more than ``limit``.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(label).cast("int").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(
        F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
