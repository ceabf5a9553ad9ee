"""Near copies, repeated spans and linked vectors against brute force."""

import itertools
import random

import numpy as np
import pytest

from ontrack.llm import vector_links
from ontrack.llm.components import components
from ontrack.llm.jaccard_join import one_of_each_group, similar_documents
from ontrack.llm.repeated_spans import remove_repeated_spans
from ontrack.llm.vector_links import link_vectors

SCHEMA = "doc_id long, text string, row_key string, component string"


def made_up_texts() -> list[tuple]:
    """Random word sequences with copies, small edits, shared passages and odd rows."""
    rng = random.Random(5)

    def words(n: int) -> list[str]:
        return [rng.choice("abcdefghij") + rng.choice("klmnopqrst") + str(rng.randrange(40)) for _ in range(n)]

    passage, base = words(70), words(120)
    texts = [words(rng.randrange(60, 200)) for _ in range(12)]
    texts += [t[:20] + passage + t[20:] for t in texts[:4]]
    texts += [base, base, *(base[:i] + ["new"] + base[i:] for i in range(5, 100, 9)), base[:90] + words(8)]
    texts += [["same"] * 130, ["same"] * 90, ["one", "two"], ["One", "two"], ["solo"]]
    rows = [(i, " ".join(t), "x", None) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return [*rows, rows[0], (900, None, None, None), (901, "", None, None), (902, " \n\t", None, None), (None, rows[1][1], "y", "z")]


def least_reachable(ids: list, linked) -> list:
    group = list(range(len(ids)))
    for i, j in itertools.combinations(range(len(ids)), 2):
        if group[i] != group[j] and linked(i, j):
            old, new = group[j], group[i]
            group = [new if g == old else g for g in group]
    known = [min((ids[j] for j in range(len(ids)) if group[j] == group[i] and ids[j] is not None), default=None)
             for i in range(len(ids))]
    return known


def test_components_of_a_chain_and_a_pair(spark):
    edges = [(i, i + 1) for i in range(40)] + [(99, 98), (50, 50), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 98: 98, 99: 98}


def test_similar_documents_match_brute_force(spark):
    rows = made_up_texts()
    sets = []
    for _, text, *_ in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    expected = least_reachable([r[0] for r in rows], lambda i, j: sets[i] and sets[j] and (
        100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = similar_documents(docs, words=4, percent=85).collect()

    def order(row):
        return str(row)

    assert sorted(map(tuple, got), key=order) == sorted(
        ((r[0], len(s), c) for r, s, c in zip(rows, sets, expected)), key=order)
    kept = one_of_each_group(docs, words=4, percent=85)
    assert kept.columns == docs.columns
    with_words = {c for c, s in zip(expected, sets) if s}
    assert sorted(r.doc_id for r in kept.collect()) == sorted([*with_words, 900, 901, 902])


def test_repeated_spans_match_brute_force(spark):
    rows, span = made_up_texts(), 50
    first: dict = {}
    for doc_id, text, *_ in rows:
        w = (text or "").split()
        for i in range(len(w) - span + 1):
            if doc_id is not None:
                first[tuple(w[i:i + span])] = min(doc_id, first.get(tuple(w[i:i + span]), doc_id))
    expected = []
    for doc_id, text, *_ in rows:
        w = (text or "").split()
        covered = set()
        for i in range(len(w) - span + 1):
            if doc_id is not None and first[tuple(w[i:i + span])] < doc_id:
                covered.update(range(i, i + span))
        expected.append((doc_id, len(w), len(covered), " ".join(x for i, x in enumerate(w) if i not in covered)))
    got = remove_repeated_spans(spark.createDataFrame(rows, SCHEMA), span).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert sum(r[2] for r in expected) > 300


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [c + rng.normal(size=16) * s for c in centres for s in (0, 0.05, 0.1, 0.2, 0.3)]
    rows = [(i, [float(x) for x in v], "n") for i, v in enumerate(vectors)]
    odd = [(200, None, ""), (201, [0.0] * 16, ""), (202, [float("nan")] * 16, ""), (203, [None, 1.0], ""),
           (204, [1.0, 2.0], ""), (205, [], ""), (3, rows[3][1], "")]
    unit = [np.array(v) / np.linalg.norm(v) for _, v, _ in [*rows, odd[-1]]]
    ids = [*range(len(rows)), 3]
    roots = least_reachable(ids, lambda i, j: unit[i] @ unit[j] >= 0.95)
    expected = [(i, sum(u @ v >= 0.95 for v in unit) - 1, root, i == root) for i, u, root in zip(ids, unit, roots)]
    expected += [(i, 0, i, True) for i in range(200, 206)]
    got = link_vectors(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, row string"))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_lone_pairs_are_found_beside_a_large_group(spark, monkeypatch):
    # Small shards, so that pairs can be dealt apart as in a large table.
    monkeypatch.setattr(vector_links, "SHARD", 20)
    rng = np.random.default_rng(8)
    unit = rng.normal(size=(3700, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    aside = rng.normal(size=(300, 64))
    aside -= (aside * unit[:300]).sum(axis=1, keepdims=True) * unit[:300]
    partners = 0.955 * unit[:300] + (1 - 0.955**2) ** 0.5 * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    vectors = np.concatenate((unit, partners, np.repeat(unit[-1:], 200, axis=0)))
    rows = link_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"))
    links = {r.vec_id: r.n_links for r in rows.collect()}
    assert sum(links[i] == 1 for i in range(300)) >= 297
    assert links[3699] == 200


@pytest.mark.parametrize("operator", [similar_documents, one_of_each_group, remove_repeated_spans])
def test_empty_tables_stay_empty(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_vectors_give_no_rows(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


