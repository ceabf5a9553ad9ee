"""Source targets against resharing by hand, and what the mix takes."""

import random
import re
from collections import Counter

from ontrack.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string, bucket string"


def made_up_documents() -> list[tuple]:
    """Six sources of very different size, with a null source, null and empty texts and repeated rows."""
    rng = random.Random(4)
    rows = [(i, rng.choice(["big"] * 20 + ["mid"] * 5 + ["tiny", "Ünder", None]), "w\x0b" * rng.randrange(1, 60), "s", "b")
            for i in range(2500)]
    return [*rows, rows[0], rows[0], (None, "mid", "a b", "s", "b"), (None, "mid", None, "s", "b"), (9000, "silent", "", "s", "b")]


def targets_by_resharing(sizes: dict, weights: list[float], most: int) -> dict:
    names = sorted(sizes, key=lambda n: (n is None, n))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    fixed: dict = {}
    while True:
        free = [n for n in names if n not in fixed]
        unit = (sum(sizes.values()) - sum(fixed.values())) / sum(weight[n] for n in free) if free else 0
        over = [n for n in free if unit * weight[n] > most * sizes[n]]
        if not over:
            return fixed | {n: unit * weight[n] for n in free}
        fixed |= {n: most * sizes[n] for n in over}


def test_each_source_comes_near_its_target(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mixed_documents(docs, mixing.source_plan(docs)).collect()
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert Counter((r.doc_id, r.source, r.text) for r in mixed) == Counter(r[:3] for r in rows)
    sizes, taken = Counter(), Counter()
    for _, source, text, *_ in rows:
        sizes[source] += size(text)
    expected = targets_by_resharing(sizes, [1, 2, 3], 3)
    for r in mixed:
        assert (r["size"], r.source_size) == (size(r.text), sizes[r.source]) and 0 <= r.copies <= 3
        assert abs(r.target - expected[r.source]) < 1e-6 * (1 + r.target)
        taken[r.source] += r["size"] * r.copies
    # The longest document, or group of equal ones, has under 200 words.
    assert all(abs(taken[s] - expected[s]) <= 100 for s in sizes)
    again = mixing.mixed_documents(docs.repartition(7), mixing.source_plan(docs.repartition(3))).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, mixed))


def test_last_bucket_is_divided_until_it_holds_one_document(spark):
    # One word each, so every budget can be met exactly, though thousands of documents share a first bucket.
    docs = spark.range(30_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'a', 'b') AS source", "'w' AS text")
    taken = mixing.mixed_documents(docs, mixing.source_plan(docs, weights=[1, 1])).groupBy("source").sum("copies")
    assert dict(map(tuple, taken.collect())) == {"a": 15_000, "b": 15_000}


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.mixed_documents(docs, mixing.source_plan(docs)).count() == 0
