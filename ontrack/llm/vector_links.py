"""Near-duplicate embeddings through navigable graphs on overlapping shards.

Vectors go to the shards of their nearest medoids, several each, so that
close vectors meet in at least one. In a shard every vector gets a short list
of diverse neighbours (robust pruning), and the lists of both directions are
united into a flat graph. A search starts at the shard's medoid and at the
vector itself, walks greedily to closer nodes, and keeps expanding as long as
it meets vectors within the wanted range. Pairs found are verified in double
precision. A sample of vectors, chosen without regard to what was found, is
compared with all others to audit recall; below the target, the search is
repeated with more shards per vector, at last with all vectors in one shard.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontrack.llm.components import components
from ontrack.llm.storage import written
from ontrack.llm.words import key_runs

log = logging.getLogger(__name__)

# Shards per vector at first. With two, up to 13% of the pairs just within 0.95 share none.
COPIES = 4
# Members per shard aimed at, and medoids at most; both bound what a task and the driver hold.
SHARD, MEDOIDS = 3000, 4000
# Members of one shard that are searched against each other in one task, halved.
PART = 2048
# Pruned neighbours per vector, and the candidates they are chosen from.
DEGREE, NEAREST, FAR = 12, 40, 8
# A neighbour hides candidates that are this much closer to it than to the vector.
PRUNING = 1.2
# Nodes that a search expands outside the range before it gives up.
BEAM = 8
LOT = 256
RECALL = 0.99
# Vectors audited at first and at most, and the groups of linked vectors that the sample should meet.
AUDITED, MOST_AUDITED, GROUPS = 2048, 16384, 100
# Shares in which the vectors of one component are joined to its smallest id.
SHARES = 64


def neighbour_lists(unit: np.ndarray) -> np.ndarray:
    """Diverse neighbours of each row, padded with the row itself."""
    n = len(unit)
    lists = np.repeat(np.arange(n)[:, None], DEGREE, axis=1)
    near, rng = min(NEAREST, n - 1), np.random.default_rng(7)
    if near <= 0:
        return lists
    for start in range(0, n, LOT):
        rows = np.arange(start, min(start + LOT, n))
        cosines = unit[rows] @ unit.T
        cosines[np.arange(len(rows)), rows] = -2
        pool = np.argpartition(-cosines, near - 1, axis=1)[:, :near]
        pool = np.concatenate((pool, rng.integers(0, n, (len(rows), FAR))), axis=1)
        away = 1 - np.take_along_axis(cosines, pool, axis=1)
        among = 1 - np.einsum("qad,qbd->qab", unit[pool], unit[pool], optimize=True)
        at = np.arange(len(rows))
        for place in range(DEGREE):
            best = away.argmin(axis=1)
            open_ = away[at, best] < 3
            lists[rows[open_], place] = pool[at, best][open_]
            hidden = PRUNING * among[at, best] <= away
            hidden[at, best] = True
            away[hidden] = 3
    return lists


def flat_graph(lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists united with their reverses: neighbours by node, and where each node's begin."""
    n = len(lists)
    a, b = np.repeat(np.arange(n), lists.shape[1]), lists.ravel()
    pairs = np.unique(np.concatenate((a * n + b, b * n + a)))
    pairs = pairs[pairs // n != pairs % n]
    return pairs % n, np.searchsorted(pairs, np.arange(n + 1) * n)


def range_search(unit: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) of rows with a cosine of about ``least`` or more, found on the graph."""
    near, begins = flat_graph(neighbour_lists(unit))
    medoid, n = int((unit @ unit.mean(axis=0)).argmax()), len(unit)
    found = []
    for start in range(0, n, LOT):
        rows = np.arange(start, min(start + LOT, n))
        at = np.arange(len(rows))
        known = np.full((len(rows), n), -2, np.float32)
        waiting = np.zeros((len(rows), n), bool)
        waiting[at, rows] = waiting[:, medoid] = True
        known[at, rows], known[:, medoid] = 1, unit[rows] @ unit[medoid]
        for step in range(n):
            frontier = waiting & (known >= least)
            if step < BEAM:
                closest = np.where(waiting, known, -2).argmax(axis=1)
                frontier[at, closest] |= waiting[at, closest]
            q, node = np.nonzero(frontier)
            if len(q) == 0:
                break
            waiting[q, node] = False
            sizes = begins[node + 1] - begins[node]
            offsets = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            q, node = np.repeat(q, sizes), near[np.repeat(begins[node], sizes) + offsets]
            fresh = known[q, node] == -2
            met = np.unique(q[fresh] * n + node[fresh])
            q, node = met // n, met % n
            for lot in range(0, len(q), 1 << 16):
                x, y = q[lot:lot + (1 << 16)], node[lot:lot + (1 << 16)]
                known[x, y] = np.einsum("pd,pd->p", unit[rows[x]], unit[y])
            waiting[q, node] = True
        q, node = np.nonzero(known >= least)
        found.append((rows[q], node))
    return tuple(np.concatenate(side) for side in zip(*found))


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack([np.frombuffer(v, np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _least_labels(n: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The least position connected to each of n positions by the pairs."""
    labels = np.arange(n)
    while True:
        before = labels.copy()
        np.minimum.at(labels, x, before[y])
        np.minimum.at(labels, y, before[x])
        labels = labels[labels]
        if (labels == before).all():
            return labels


def _numbered(vectors: DataFrame) -> DataFrame:
    """Numbered rows, with vectors that have a direction as float64 bytes and others as null."""
    @F.pandas_udf("binary")
    def packed(rows: pd.Series) -> pd.Series:
        def pack(row: np.ndarray | None) -> bytes | None:
            row = np.asarray([] if row is None else row, np.float64)
            return row.tobytes() if len(row) and np.isfinite(row).all() and row.any() else None
        return rows.map(pack, na_action=None)

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), packed("embedding").alias("v")).withColumn(
        "row", F.monotonically_increasing_id())


def _medoids(usable: DataFrame, size: int, total: int) -> np.ndarray:
    """Vectors to shard by, from a bounded sample; none close to another."""
    wanted = min(MEDOIDS, max(1, COPIES * total // SHARD))
    same = usable.where(F.length("v") == size)
    rows = same.orderBy(F.xxhash64("row")).limit(2 * wanted).select("v").collect()
    unit, chosen = _unit(pd.Series([bytes(r["v"]) for r in rows])), []
    for row in unit:
        if len(chosen) < wanted and (not chosen or (np.stack(chosen) @ row).max() < 0.8):
            chosen.append(row)
    return np.stack(chosen)


def _dealt(usable: DataFrame, medoids: dict[int, np.ndarray], copies: int) -> DataFrame:
    """Each vector in the shards of its nearest medoids, large shards in pairs of parts."""
    shared = usable.sparkSession.sparkContext.broadcast(medoids)

    @F.pandas_udf("array<int>")
    def nearest(vectors: pd.Series) -> pd.Series:
        out = []
        for vector in vectors:
            row = np.frombuffer(vector, np.float64)
            out.append(np.sort(np.argsort(-(shared.value[len(vector)] @ row), kind="stable")[:copies]).astype(np.int32))
        return pd.Series(out, dtype=object)

    placed = written(usable.withColumn("shards", nearest("v")).withColumn("size", F.length("v")), "placed-vectors")
    spread = placed.withColumn("shard", F.explode("shards"))
    sizes = spread.groupBy("size", "shard").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return (spread.join(F.broadcast(sizes), ["size", "shard"]).withColumn("part", part).withColumn("other", other)
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .select("size", "shard", "low", "high", "part", "shards", "row", "v"))


def _links(dealt: DataFrame, least: float) -> DataFrame:
    """Per task and vector: links found there, and the least row it is connected to there.

    The links are counted by the set of shards that both vectors are in, so
    that those found in several shards can be told from others.
    """
    marks = np.random.default_rng(7).integers(1 << 48, size=MEDOIDS)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for run in key_runs(batches, ["size", "shard", "low", "high"]):
            if len(run) < 2:
                continue
            run = run.sort_values("row")
            unit, parts, rows = _unit(run["v"]), run["part"].to_numpy(), run["row"].to_numpy()
            x, y = range_search(unit.astype(np.float32), least - 1e-4)
            x, y = np.minimum(x, y), np.maximum(x, y)
            x, y = np.divmod(np.unique(x[x < y] * len(run) + y[x < y]), len(run))
            # Pairs within one part belong to the task of that part alone.
            if run["low"].iloc[0] != run["high"].iloc[0]:
                apart = parts[x] != parts[y]
                x, y = x[apart], y[apart]
            shards, close, counts = np.stack(run["shards"]), np.ones(len(x), bool), []
            for lot in range(0, len(x), 1 << 16):
                i, j = x[lot:lot + (1 << 16)], y[lot:lot + (1 << 16)]
                near = np.einsum("pd,pd->p", unit[i], unit[j]) >= least
                close[lot:lot + (1 << 16)] = near
                i, j = i[near], j[near]
                common = (shards[i][:, :, None] == shards[j][:, None, :]).any(axis=2)
                common = np.where(common, marks[shards[i]], 0).sum(axis=1)
                ends = pd.DataFrame({"at": np.concatenate((i, j)), "common": np.concatenate((common, common))})
                counts.append(ends.groupby(["at", "common"]).size())
            if close.any():
                found = pd.concat(counts).groupby(level=["at", "common"]).sum().reset_index(name="n")
                labels = _least_labels(len(run), x[close], y[close])
                yield pd.DataFrame({"row": rows[found["at"]], "shard": run["shard"].iloc[0], "common": found["common"],
                                    "n": found["n"], "root": rows[labels[found["at"]]]})

    keys = ["size", "shard", "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
        search, "row long, shard int, common long, n long, root long")


def _counts(links: DataFrame) -> DataFrame:
    """Links of each vector; those that could be found in several shards count where most were."""
    return (links.groupBy("row", "common", "shard").agg(F.sum("n").alias("n"))
            .groupBy("row", "common").agg(F.max("n").alias("n"))
            .groupBy("row").agg(F.sum("n").alias("n_links")))


def _sample(rows: DataFrame, total: int, size: int) -> DataFrame:
    """About ``size`` of ``total`` vectors, the same ones in every table."""
    return rows.where(F.pmod(F.xxhash64("row", F.lit(1)), F.lit(total)) < size)


def _real_links(usable: DataFrame, total: int, least: float) -> tuple[int, dict[int, int]]:
    """Size of a sample, and the number of links of each vector in it that has any."""
    size = AUDITED
    while True:
        rows = _sample(usable, total, size).select("row", "v").collect()
        asked = usable.sparkSession.sparkContext.broadcast([bytes(r["v"]) for r in rows])

        def count(batches: Iterator[pd.DataFrame], asked=asked) -> Iterator[pd.DataFrame]:
            sizes = np.array([len(v) for v in asked.value])
            places = {n: np.nonzero(sizes == n)[0] for n in np.unique(sizes)}
            units = {n: _unit(pd.Series([asked.value[i] for i in at])) for n, at in places.items()}
            found = np.zeros(len(sizes), np.int64)
            for batch in batches:
                for n, same in batch.groupby(batch["v"].map(len)):
                    others = _unit(same["v"]).T
                    for lot in range(0, len(places.get(n, ())), LOT):
                        found[places[n][lot:lot + LOT]] += (units[n][lot:lot + LOT] @ others >= least).sum(axis=1)
            yield pd.DataFrame({"i": np.arange(len(found)), "n": found})

        totals = usable.select("v").mapInPandas(count, "i long, n long").groupBy("i").agg(F.sum("n").alias("n"))
        # Each vector has met itself too.
        real = {rows[r["i"]]["row"]: r["n"] - 1 for r in totals.where("n > 1").collect()}
        if size >= min(total, MOST_AUDITED) or sum(1 / (1 + n) for n in real.values()) >= GROUPS:
            return size, real
        size *= 2


def mean_recall(real: dict[int, int], found: dict[int, int]) -> float:
    """Mean share of its links that a vector was given.

    The lower of two means: over vectors, and with each group of copies
    weighing as much as any other, so that a large one cannot hide lost pairs.
    """
    if not real:
        return 1.0
    links = np.array(list(real.values()))
    shares = np.minimum([found.get(row, 0) for row in real], links) / links
    return float(min(shares.mean(), np.average(shares, weights=1 / (1 + links))))


def link_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links between embeddings with a cosine of at least ``least``, and their groups.

    ``vectors`` has vec_id (long) and embedding (array of numbers); other
    columns are ignored. Returns one row per input row: vec_id, n_links (other
    rows linked directly), component_id (the smallest vec_id that links lead
    to) and kept, true for the vector that stands for its component. Vectors
    that are null, empty or zero or hold a null or non-finite number link with
    nothing, nor do vectors of different length. Rows with the same vec_id are
    separate vectors. An empty table gives an empty one.
    """
    every = written(_numbered(vectors), "numbered-vectors")
    usable = every.where("v is not null")
    totals = {r["size"]: r["n"] for r in usable.groupBy(F.length("v").alias("size")).agg(F.count(F.lit(1)).alias("n")).collect()}
    medoids = {size: _medoids(usable, size, total) for size, total in totals.items()}
    total, copies = sum(totals.values()), COPIES
    audited, real = _real_links(usable, total, least) if total else (0, {})
    while True:
        # With this few shards, comparing all vectors in a single one is less work.
        near = {size: rows if copies ** 2 < len(rows) else rows[:1] for size, rows in medoids.items()}
        links = written(_links(_dealt(usable, near, copies), least), "vector-links")
        counts = _counts(links)
        found = {r["row"]: r["n_links"] for r in _sample(counts, total, audited).collect()} if real else {}
        recall = mean_recall(real, found)
        log.info("recall %.3f with %d shards per vector", recall, copies)
        if recall >= RECALL or all(len(rows) == 1 for rows in near.values()):
            break
        copies *= 2
    groups = components(links.select(F.col("row").alias("a"), F.col("root").alias("b")))
    linked = (every.select("vec_id", "row").join(counts, "row", "left")
              .join(groups.withColumnRenamed("node", "row"), "row", "left"))
    least_ids = (linked.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least_id"))
                 .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))))
    # Vectors without links get keys of their own, below all components, as nulls would meet in one task.
    spread = (linked.withColumn("component", F.coalesce("component", -1 - F.col("row")))
              .withColumn("share", F.pmod(F.xxhash64("row"), F.lit(SHARES)).cast("int")))
    return (spread.join(least_ids, ["component", "share"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("least_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
