"""Prefix trie of conversations: one node for every distinct opening sequence of turns.

Requests that open with the same turns can share the work on them. The trie
shows what they share: how many conversations pass each node, where they part
and how many bytes need not be processed again.

Turns become 16-byte ids before anything is shuffled. A conversation is laid
out as blocks of eight turn-id columns, and one ``ROLLUP`` over the columns
counts all prefixes of all blocks together. A block goes on from the node that
the conversation reached in the block before, known by the hash of its path, so
long conversations need no further passes.

Odd input: a null role or text counts as empty. Turns sort by ``turn`` (null
first); rows that share a turn sort by role, the text's first characters and
its digest, and repeated rows are turns of their own. Rows without ``conv_id``
form one conversation. Further columns are ignored. Without conversations there
are no nodes.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontrack.llm.storage import written

# Turn-id columns of a block.
WIDTH = 8
# First characters of a text that take part in the order of turns.
OPENING = 32
# Ids of one group in this range are joined in one piece of text.
IDS_PER_PIECE = 1 << 14
NO_IDS = sha256().hexdigest()


class Trie(NamedTuple):
    """``nodes`` and ``endings``: for each conversation the node it ends at.

    Both name a node in the struct column ``node``.
    """

    nodes: DataFrame
    endings: DataFrame


def turn_digest(role: Column, text: Column) -> Column:
    """16 bytes that tell turns of different role or text apart."""
    named = F.concat_ws(":", F.length(role).cast("string"), role, text)
    return F.unhex(F.substring(F.sha2(named, 256), 1, 32))


def turn_ids(turns: DataFrame) -> DataFrame:
    """Turns without their texts: a digest of role and text, the text's bytes and what turns sort by."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    return turns.select(
        "conv_id", "turn", role.alias("role"), F.substring(text, 1, OPENING).alias("opening"),
        turn_digest(role, text).alias("turn_id"), F.octet_length(text).cast("long").alias("n_bytes"))


def turn_order() -> list[Column]:
    """What the rows of :func:`turn_ids` sort by within a conversation."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("opening"), F.col("turn_id")]


def _mark(seed: int, depth: Column, turn_id: Column) -> Column:
    """What a turn at a depth adds to the hash of a path; nothing where there is no turn."""
    return F.when(turn_id.isNull(), F.lit(0)).otherwise(F.xxhash64(F.lit(seed), depth.cast("long"), turn_id))


def _combined(start: Column, marks: list[Column]) -> Column:
    return reduce(lambda a, b: a.bitwiseXOR(b), marks, start)


def _node(a: Column, b: Column, depth: Column) -> Column:
    """A node's name: the depth and 128 bits that combine the marks of all turns on its path."""
    return F.struct(a.alias("a"), b.alias("b"), depth.cast("long").alias("depth"))


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and eight turns: turn ids t0 to t7, their bytes, and the path before them.

    ``reach`` is the number of turns in the conversation's last block, and one
    more than a block holds where the conversation goes on.
    """
    starts = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("real"), *[F.lit(None).cast(t).alias(c) for c, t in turns.dtypes if c != "conv_id"])
    rows = starts.unionByName(turns.withColumn("real", F.lit(1)))
    order = Window.partitionBy("conv_id").orderBy("real", *turn_order())
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("depth", F.row_number().over(order) - 1).withColumn(
        "last", F.lead("real").over(order).isNull())
    for name, seed in (("a", 1), ("b", 2)):
        mark = _mark(seed, F.col("depth"), F.col("turn_id"))
        placed = placed.withColumn(f"_{name}", mark).withColumn(
            name, F.bit_xor(f"_{name}").over(so_far).bitwiseXOR(F.col(f"_{name}")))
    placed = placed.withColumn("block", F.expr(f"greatest(depth - 1, 0) div {WIDTH}")).withColumn(
        "slot", F.expr(f"depth - 1 - block * {WIDTH}"))

    def at(slot: int, column: str) -> Column:
        return F.max(F.when(F.col("slot") == slot, F.col(column)))

    return placed.groupBy("conv_id", "block").agg(
        F.coalesce(at(0, "a"), F.lit(0)).alias("a"), F.coalesce(at(0, "b"), F.lit(0)).alias("b"),
        F.coalesce(F.max(F.when(F.col("last"), F.col("slot") + 1)), F.lit(WIDTH + 1)).alias("reach"),
        *[at(k, "turn_id").alias(f"t{k}") for k in range(WIDTH)], *[at(k, "n_bytes").alias(f"n{k}") for k in range(WIDTH)])


def _path(level: int) -> Column:
    """The node that a block's first ``level`` turns lead to."""
    ends = []
    for name, seed in (("a", 1), ("b", 2)):
        marks = [_mark(seed, F.col("block") * WIDTH + k + 1, F.col(f"t{k}")) for k in range(level)]
        ends.append(_combined(F.col(name), marks))
    return _node(*ends, F.col("block") * WIDTH + level)


def _counted(blocks: DataFrame) -> DataFrame:
    """The nodes with what the rollup counts: smallest member, members, bytes and whether it is a leaf."""
    ids = ", ".join(f"t{k}" for k in range(WIDTH))
    sizes = ", ".join(f"max(n{k}) AS n{k}" for k in range(WIDTH))
    groups = blocks.sparkSession.sql(f"""
        SELECT block, a, b, {ids}, {WIDTH} - bit_count(grouping_id()) AS level,
               min(conv_id) AS conv_id, count(*) AS n_convs, max(reach) AS reach, {sizes}
        FROM {{blocks}} GROUP BY block, a, b, ROLLUP({ids})""", blocks=blocks)
    level = F.col("level")

    def last(prefix: str) -> Column:
        return F.get(F.array(*[F.col(f"{prefix}{k}") for k in range(WIDTH)]), level - 1)

    # A rolled-up column is null, so its turn leaves no mark. Level 0 of later blocks repeats a node of the block before.
    node = _path(WIDTH)
    depth = F.col("block") * WIDTH + level
    parent = [node[name].bitwiseXOR(_mark(seed, depth, last("t"))) for name, seed in (("a", 1), ("b", 2))]
    return groups.where(last("t").isNotNull() | ((level == 0) & (F.col("block") == 0))).select(
        _node(node["a"], node["b"], depth).alias("node"),
        F.when(depth > 0, _node(*parent, depth - 1)).alias("parent"),
        "conv_id", "n_convs", (F.col("reach") == level).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.coalesce(last("n"), F.lit(0))).alias("saved"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of the conversations in ``turns``, given as :func:`turn_ids` returns them.

    ``conversations`` may name further ones (``conv_id``), which have no turns.

    Nodes: ``node``, ``conv_id`` (the smallest conversation that passes it),
    ``depth``, ``parent_conv_id``, ``n_convs`` (conversations that pass it),
    ``n_children``, and over the node and all below it ``n_leaves`` and
    ``saved_tokens`` (bytes of text that all but one conversation share).
    """
    known = turns.select("conv_id")
    blocks = written(_blocks(turns, known if conversations is None else known.unionByName(conversations.select("conv_id"))),
                     "trie-blocks")
    nodes = written(_counted(blocks), "trie-nodes")

    # The nodes whose smallest member is one conversation are the lower end of its path. Their sums run from the bottom up.
    own = Window.partitionBy("conv_id").orderBy(F.col("node.depth").desc()).rowsBetween(Window.unboundedPreceding, 0)
    own_sums = nodes.select("*", F.sum("leaf").over(own).alias("_leaves"), F.sum("saved").over(own).alias("_saved"))
    # Every node further up that path takes the sum of the whole end.
    ends = nodes.groupBy("conv_id").agg(
        F.min("node.depth").alias("_top"), F.sum("leaf").alias("_leaves"), F.sum("saved").alias("_saved"))
    above = blocks.join(ends, blocks.conv_id.eqNullSafe(ends.conv_id)).where(F.col("_top") > F.col("block") * WIDTH)
    first = F.when(F.col("block") == 0, F.array(_path(0))).otherwise(F.array().cast(f"array<{_NODE_TYPE}>"))
    passed = F.filter(F.concat(first, F.array(*[F.when(F.col(f"t{k}").isNotNull(), _path(k + 1)) for k in range(WIDTH)])),
                      lambda n: n.isNotNull() & (n["depth"] < F.col("_top")))
    from_below = above.select(F.explode(passed).alias("node"), F.lit(0).alias("_children"), "_leaves", "_saved").unionByName(
        nodes.where(F.col("parent").isNotNull()).select(
            F.col("parent").alias("node"), F.lit(1).alias("_children"), F.lit(0).alias("_leaves"), F.lit(0).alias("_saved")))
    gathered = from_below.groupBy("node").agg(
        F.sum("_children").alias("n_children"), F.sum("_leaves").alias("_more_leaves"), F.sum("_saved").alias("_more_saved"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = own_sums.join(parents, "parent", "left").join(gathered, "node", "left").select(
        "node", "conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        (F.col("_leaves") + F.coalesce("_more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("_saved") + F.coalesce("_more_saved", F.lit(0))).alias("saved_tokens"))
    at_end = F.get(F.array(*[_path(k) for k in range(WIDTH + 1)]), F.col("reach"))
    return Trie(whole, blocks.where(F.col("reach") <= WIDTH).select("conv_id", at_end.alias("node")))


_NODE_TYPE = "struct<a: bigint, b: bigint, depth: bigint>"


def ending_digests(endings: DataFrame) -> DataFrame:
    """Per node where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    Ids are joined to pieces of a bounded range first; the pieces of one node
    then pass through the hash one by one, however many there are.
    """
    pieces = endings.where(F.col("conv_id").isNotNull()).groupBy(
        "node", F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = pieces.select("node.*", "piece", "ids").repartition("a", "b", "depth").sortWithinPartitions(
        "a", "b", "depth", "piece")

    def digests(batches):
        current, state = None, sha256()
        for batch in batches:
            done = []
            for a, b, depth, ids in zip(batch["a"], batch["b"], batch["depth"], batch["ids"]):
                if (a, b, depth) != current:
                    if current is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = (a, b, depth), sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "depth", "ends_sha256"])
        if current is not None:
            yield pd.DataFrame([(*current, state.hexdigest())], columns=["a", "b", "depth", "ends_sha256"])

    hashed = ordered.select("a", "b", "depth", "ids").mapInPandas(digests, "a long, b long, depth long, ends_sha256 string")
    return hashed.select(F.struct("a", "b", "depth").alias("node"), "ends_sha256")
