"""Token counts that follow edits without encoding whole documents again.

A document's text is cut into pre-tokens, the pieces that the tokenizer never
merges across. Runs of pre-tokens are the leaves of a segment tree, which
holds the token count of each leaf and, above, the sums of two nodes each.
An edit changes only the leaves it touches and their neighbours: the text
between two unchanged cuts is encoded again, and the sums above are updated.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.storage import free_names

# The rank files' pre-token pattern, as published with them.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A place that is a pre-token boundary whatever surrounds it: between a letter,
# digit or sign and a single space before another such character.
CUT = regex.compile(r"(?<=[^\s])(?= [^\s])")
# Characters in a leaf, at least.
LEAF_CHARS = 512
TREE_TYPE = "struct<lengths: array<int>, sums: array<bigint>>"


def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})


def cut_leaves(text: str) -> list[str]:
    """The text in leaves of about ``LEAF_CHARS`` characters that end at safe cuts."""
    leaves, start = [], 0
    while start < len(text):
        cut = CUT.search(text, start + LEAF_CHARS)
        end = cut.start() if cut else len(text)
        leaves.append(text[start:end])
        start = end
    return leaves


class SegmentTree:
    """Leaf lengths in characters and sums of tokens, the root first.

    ``sums`` is a binary tree in one array: the children of node i are 2i and
    2i + 1, node 1 is the root and leaves fill the second half.
    """

    def __init__(self, lengths: np.ndarray, sums: np.ndarray):
        self.lengths, self.sums = lengths, sums

    @classmethod
    def of(cls, lengths: list[int], counts: list[int]) -> SegmentTree:
        width = 1 << max(0, len(counts) - 1).bit_length()
        sums = np.zeros(2 * width, np.int64)
        sums[width:width + len(counts)] = counts
        for level in range(width.bit_length() - 1, 0, -1):
            first = 1 << (level - 1)
            sums[first:2 * first] = sums[2 * first:4 * first].reshape(-1, 2).sum(axis=1)
        return cls(np.array(lengths, np.int32), sums)

    @property
    def total(self) -> int:
        return int(self.sums[1])

    def counts(self) -> np.ndarray:
        width = len(self.sums) // 2
        return self.sums[width:width + len(self.lengths)]

    def replaced(self, first: int, last: int, lengths: list[int], counts: list[int]) -> SegmentTree:
        """The tree with leaves ``first`` to ``last`` (exclusive) replaced."""
        if len(counts) == last - first:
            sums, width = self.sums.copy(), len(self.sums) // 2
            for leaf, count in zip(range(first, last), counts):
                node, change = width + leaf, count - sums[width + leaf]
                while node and change:
                    sums[node] += change
                    node //= 2
            return SegmentTree(np.concatenate((self.lengths[:first], lengths, self.lengths[last:])).astype(np.int32), sums)
        old = self.counts()
        return SegmentTree.of([*self.lengths[:first], *lengths, *self.lengths[last:]],
                              [*old[:first], *counts, *old[last:]])


def build_tree(text: str, encoding: tiktoken.Encoding) -> SegmentTree:
    leaves = cut_leaves(text)
    return SegmentTree.of([len(x) for x in leaves], [len(encoding.encode_ordinary(x)) for x in leaves])


def edit(text: str, tree: SegmentTree, start: int, end: int, new: str,
         encoding: tiktoken.Encoding) -> tuple[str, SegmentTree, int]:
    """The text and tree after replacing [start, end), and the characters encoded again.

    One leaf of context on each side is encoded along with the touched ones,
    as an edit next to a cut can move it.
    """
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    edges = np.concatenate(([0], np.cumsum(tree.lengths, dtype=np.int64)))
    first = max(0, int(np.searchsorted(edges, start, "right")) - 2)
    last = min(len(tree.lengths), int(np.searchsorted(edges, end, "left")) + 1)
    left, right = int(edges[first]), int(edges[last])
    region = text[left:start] + new + text[end:right]
    leaves = cut_leaves(region)
    counts = [len(encoding.encode_ordinary(x)) for x in leaves]
    return text[:start] + new + text[end:], tree.replaced(first, last, [len(x) for x in leaves], counts), len(region)


_encodings: dict[str, tiktoken.Encoding] = {}


def _shared_encoding(name: str) -> tiktoken.Encoding:
    if name not in _encodings:
        _encodings[name] = load_encoding(SparkFiles.get(name))
    return _encodings[name]


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with their segment tree and n_tokens; null and empty texts have no tokens.

    Columns of these names in ``docs`` are replaced, all others stay.
    """
    SparkSession.active().sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    @F.pandas_udf(TREE_TYPE)
    def built(texts: pd.Series) -> pd.DataFrame:
        trees = [build_tree(t or "", _shared_encoding(name)) for t in texts]
        return pd.DataFrame({"lengths": [t.lengths for t in trees], "sums": [t.sums for t in trees]})

    return docs.withColumn("tree", built("text")).withColumn("n_tokens", F.col("tree.sums")[1])


def apply_edits(counted: DataFrame, ranks_path: str, edits: str = "edits") -> DataFrame:
    """Counted documents after their edits, with only the touched regions encoded.

    ``edits`` names an array column of structs (start, end, new): characters
    from start to end (exclusive) are replaced, one edit after the other, each
    on the text that the last one left. Positions outside the text are moved
    to its ends, and a null ``new`` deletes. Returns the columns of ``counted``
    without the edits, text, tree and n_tokens brought up to date, and
    n_reencoded, the number of characters encoded again.
    """
    SparkSession.active().sparkContext.addFile(ranks_path)
    name = os.path.basename(ranks_path)

    @F.pandas_udf("struct<text: string, lengths: array<int>, sums: array<bigint>, n_reencoded: bigint>")
    def edited(texts: pd.Series, trees: pd.DataFrame, changes: pd.Series) -> pd.DataFrame:
        rows = []
        for text, lengths, sums, steps in zip(texts, trees["lengths"], trees["sums"], changes):
            tree, work, now = SegmentTree(lengths, sums), 0, text or ""
            for step in () if steps is None else steps:
                now, tree, size = edit(now, tree, step["start"], step["end"], step["new"] or "", _shared_encoding(name))
                work += size
            rows.append((text if text is None and not now else now, tree.lengths, tree.sums, work))
        return pd.DataFrame(rows, columns=["text", "lengths", "sums", "n_reencoded"])

    replaced = {edits.lower(), "text", "tree", "n_tokens", "n_reencoded"}
    kept = [c for c in counted.columns if c.lower() not in replaced]
    (name_after,) = free_names(counted, "after")
    after = counted.select(*kept, edited("text", "tree", edits).alias(name_after))
    new = F.col(name_after)
    return after.select(*kept, new["text"].alias("text"), F.struct(new["lengths"].alias("lengths"), new["sums"].alias("sums")).alias("tree"),
                        new["sums"][1].alias("n_tokens"), new["n_reencoded"].alias("n_reencoded"))


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
