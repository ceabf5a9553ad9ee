"""Removal of long word spans that an earlier document already has.

Every window of ``span`` consecutive words is an edge of a de Bruijn graph.
Shuffling all edges would move several times the corpus, so they are
compacted into paths first:

1. Consecutive windows of a text with the same minimizer, the least hash
   among the window's shorter word runs, form one path. Equal windows have
   equal minimizers, wherever they stand, so a window can only recur among
   the paths of its own minimizer. One row per path is shuffled, about one for
   every sixteen words.
2. A path that occurs whole in a document with a smaller id does not branch
   there: all its windows are repeats. Where different paths meet under one
   minimizer, the graph branches, and the single windows of the first
   occurrence of each such path are compared.
3. The repeated windows' positions go back to their source texts, whose
   covered words are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ontrack.llm.storage import written
from ontrack.llm.words import STEP, hashed, mixed, run_hashes, split_words

SPAN_WORDS = 50


def _minimizers(words: np.ndarray, span: int) -> np.ndarray:
    """For each window of ``span`` words the least hash of its runs of two fifths that length."""
    size = max(1, span * 2 // 5)
    least, width, reach = run_hashes(words, size, salt=1), span - size + 1, 1
    count = len(words) - span + 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[:count], least[width - reach:width - reach + count])


def _paths(docs: DataFrame, span: int) -> DataFrame:
    """Compacted windows: minimizer, content hash, source and range of window starts."""

    def compact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc_id, text_id, text in zip(batch["doc_id"], batch["text_id"], batch["text"]):
                words = hashed(split_words(text))
                if len(words) < span:
                    continue
                least, windows = _minimizers(words, span), run_hashes(words, span)
                starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
                lengths = np.diff(np.append(starts, len(least)))
                place = np.arange(len(least)) - np.repeat(starts, lengths)
                content = np.add.reduceat(mixed(windows + place.astype(np.uint64) * STEP), starts)
                parts.append(pd.DataFrame({
                    "minimizer": least[starts].view(np.int64), "content": content.view(np.int64),
                    "doc_id": doc_id, "text_id": text_id,
                    "start": starts.astype(np.int32), "windows": lengths.astype(np.int32)}))
            if parts:
                yield pd.concat(parts)

    return docs.where(F.col("doc_id").isNotNull()).mapInPandas(
        compact, "minimizer long, content long, doc_id long, text_id long, start int, windows int")


def _marked(paths: DataFrame) -> DataFrame:
    """Per text its paths that repeat as a whole and those to be compared window by window."""
    dealt = paths.repartition("minimizer")
    same, meeting = W.partitionBy("minimizer", "content"), W.partitionBy("minimizer")
    ranked = dealt.withColumn("first_doc", F.min("doc_id").over(same)).withColumns({
        "least": F.min("content").over(meeting), "most": F.max("content").over(meeting)})
    repeated = F.col("first_doc") < F.col("doc_id")
    return (ranked.where(repeated | (F.col("least") != F.col("most")))
            .groupBy("doc_id", "text_id")
            .agg(F.collect_list(F.struct("start", "windows", repeated.alias("repeated"))).alias("paths")))


def _looked_up(texts: DataFrame, span: int) -> DataFrame:
    """Each text with its repeated ranges, and the hashes of the windows still to be compared."""

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ranges, starts, hashes, minimizers = [], [], [], []
            for text, paths in zip(batch["text"], batch["paths"]):
                paths = [] if paths is None else paths
                ranges.append([x for p in paths if p["repeated"] for x in (p["start"], p["windows"])])
                open_ = [np.arange(p["start"], p["start"] + p["windows"]) for p in paths if not p["repeated"]]
                if open_:
                    words, at = hashed(split_words(text)), np.concatenate(open_)
                    starts.append(at.astype(np.int32))
                    hashes.append(run_hashes(words, span)[at].view(np.int64))
                    minimizers.append(_minimizers(words, span)[at].view(np.int64))
                else:
                    starts.append(None), hashes.append(None), minimizers.append(None)
            yield batch[["doc_id", "text_id", "text"]].assign(
                ranges=ranges, starts=starts, hashes=hashes, minimizers=minimizers)

    return texts.mapInPandas(look_up, (
        "doc_id long, text_id long, text string, ranges array<int>, "
        "starts array<int>, hashes array<long>, minimizers array<long>"))


def _cut(texts: DataFrame, span: int) -> DataFrame:
    """The words that no repeated window covers, joined by single spaces."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, ranges, single in zip(
                    batch["doc_id"], batch["text"], batch["ranges"], batch["repeated_starts"]):
                words = split_words(text)
                change = np.zeros(len(words) + 1, np.int64)
                ranges = np.asarray([] if ranges is None else ranges, np.int64).reshape(-1, 2)
                single = np.asarray([] if single is None else single, np.int64)
                first = np.concatenate((ranges[:, 0], single))
                end = np.concatenate((ranges.sum(axis=1), single + 1)) + span - 1
                np.add.at(change, first, 1)
                np.add.at(change, end, -1)
                covered = np.cumsum(change[:-1]) > 0
                removed = int(covered.sum())
                if removed:
                    kept = b" ".join([words[i] for i in np.flatnonzero(~covered)])
                else:
                    kept = b" ".join(words)
                out.append((doc_id, len(words), removed, kept.decode("utf-8", "replace")))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_text"]).astype(
                {"doc_id": "Int64"})

    return texts.mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def remove_repeated_spans(docs: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """Remove the words of every ``span``-word window that a smaller doc_id also has.

    ``docs`` has doc_id (long) and text; other columns are ignored. Words are
    runs of characters other than ASCII white space, unchanged. Windows are
    judged on the input, not on what is left, and repeats within one document
    stay. Returns one row per input row: doc_id, n_words, n_removed and
    kept_text, the remaining words joined by one space.

    A null text has no words, and its kept_text is empty. A null doc_id is
    neither smaller nor larger than others: such a text is kept whole and
    removes nothing elsewhere. Rows with the same doc_id don't remove each
    other's words. An empty table gives an empty one.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")
    marked = _marked(_paths(source, span))
    looked_up = written(_looked_up(source.join(marked, ["doc_id", "text_id"], "left"), span), "repeated-paths")

    windows = (looked_up.where(F.col("starts").isNotNull())
               .select("doc_id", "text_id", F.explode(F.arrays_zip("starts", "hashes", "minimizers")).alias("w"))
               .select("doc_id", "text_id", "w.*"))
    first = F.min("doc_id").over(W.partitionBy("hashes", "minimizers"))
    repeated = (windows.withColumn("first_doc", first).where(F.col("first_doc") < F.col("doc_id"))
                .groupBy("doc_id", "text_id").agg(F.collect_set("starts").alias("repeated_starts")))
    compared = looked_up.where(F.col("starts").isNotNull()).select("doc_id", "text_id", "text", "ranges").join(
        repeated, ["doc_id", "text_id"], "left")
    settled = looked_up.where(F.col("starts").isNull()).select(
        "doc_id", "text_id", "text", "ranges", F.lit(None).cast("array<int>").alias("repeated_starts"))
    return _cut(settled.unionByName(compared), span)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without repeated 50-word spans, their texts given as SHA-256 digests."""
    kept = remove_repeated_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
