"""Words, shingles and their 64-bit hashes, for use inside Spark tasks.

A word is a run of characters other than space and the ASCII controls tab to
carriage return, which is what ``bytes.split()`` cuts on.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

Batch = TypeVar("Batch", pd.DataFrame, pa.RecordBatch, pa.Array)

# Words remembered with their hashes in one Python worker before starting over.
REMEMBERED_WORDS = 100_000
SLICE_ROWS = 500
MIX_1, MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
STEP = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_known = _WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers, so that any of their bits can be used."""
    values = values ^ (values >> np.uint64(30))
    values = values * MIX_1
    values = values ^ (values >> np.uint64(27))
    values = values * MIX_2
    return values ^ (values >> np.uint64(31))


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """The UTF-8 words of a text; none for null. ``lower`` folds A-Z only."""
    if text is None:
        return []
    data = text.encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_known.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words, in text order.

    Doubles the run length step by step, so a run of 50 costs as many array
    operations as a run of 4 times a small factor.
    """
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    power, done, result = mixed(words + np.uint64(0x9E3779B97F4A7C15 * (salt + 1) % 2**64)), 0, None
    size = 1
    while True:
        if length & size:
            part = power[done: done + count]
            result = part if result is None else mixed(result * STEP + part)
            done += size
        if done == length:
            return result
        power = mixed(power[:-size] * STEP + power[size:]) if len(power) > size else power[:0]
        size *= 2


def distinct_shingles(text: str | None, length: int, lower: bool = True) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles of ``length`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = hashed(split_words(text, lower))
    if len(words) == 0:
        return words
    return np.unique(run_hashes(words, min(length, len(words))))


def each_text(texts: pa.Array) -> Iterator[str | None]:
    """The texts of an Arrow column one by one, so that a worker never holds a whole batch of them as Python strings."""
    return (text.as_py() for text in texts)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of texts in parts of at most ``SLICE_ROWS`` rows, for work that holds a whole part as Python objects."""
    for batch in batches:
        yield from (batch.slice(start, SLICE_ROWS) for start in range(0, len(batch), SLICE_ROWS))


def released(batches: Iterator[Batch]) -> Iterator[Batch]:
    """``batches``; when they end, the worker gives memory that they left unused back to the system.

    Workers live on from task to task, so an executor would keep the largest batches of each of them.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    # Only the GNU C library has this function; others give memory back by themselves.
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def key_runs(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """Whole runs of equal ``key`` columns from batches sorted by them.

    Lets one task work through many small groups without a call per group
    from Spark; a run that spans batches is put together again.
    """
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        changed = np.zeros(len(batch), bool)
        for column in key:
            values = batch[column].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
        starts = [0, *np.flatnonzero(changed), len(batch)]
        for start, end in zip(starts, starts[1:]):
            run = batch.iloc[start:end]
            if waiting and any(waiting[-1][c].iloc[-1] != run[c].iloc[0] for c in key):
                yield pd.concat(waiting) if len(waiting) > 1 else waiting[0]
                waiting = []
            waiting.append(run)
    if waiting:
        yield pd.concat(waiting) if len(waiting) > 1 else waiting[0]
