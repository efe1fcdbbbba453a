"""Exact and near duplicates of texts and vectors, against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from dunlin.llm.components import component_ids
from dunlin.llm.exact_duplicates import EXACT_DUPLICATES_SQL, drop_exact_duplicates, exact_duplicates, \
    exact_duplicates_job
from dunlin.llm.near_duplicates import drop_near_duplicates, near_duplicates
from dunlin.llm.vector_links import linked_vectors
from tests.llm.conftest import made_up_text
from tests.oracle import check_against_sql


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components_of_chains_and_stars(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(200, 260)] + [(5, 5)]
    links += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    found = {r["id"]: r["component_id"] for r in component_ids(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = smallest_reachable({x for link in links for x in link}, links)
    assert found == {k: expected[k] for k in found}
    assert {x for a, b in links if a != b for x in (a, b)} == set(found)


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_exact_duplicates_equal_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(exact_duplicates_job(spark, data_dir), data_dir, EXACT_DUPLICATES_SQL)


def test_exact_duplicates_of_odd_rows(odd_documents, no_documents):
    twice = odd_documents.unionByName(odd_documents.where("doc_id = 3"))
    rows = {r["id"]: r for r in exact_duplicates(twice).collect()}
    assert rows[0]["keep_id"] == rows[1]["keep_id"] == 1 and rows[0]["group_size"] == 2
    assert rows[8]["keep_id"] == 10 and rows[4]["keep_id"] == 4
    assert rows[3]["copies"] == rows[3]["group_size"] == 2
    kept = drop_exact_duplicates(twice)
    assert kept.columns == odd_documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12, 13]
    assert drop_exact_duplicates(no_documents).count() == 0


def test_near_duplicates_of_odd_rows(odd_documents, no_documents):
    rows = {r["id"]: r for r in near_duplicates(odd_documents).collect()}
    assert [rows[i]["n_shingles"] for i in (0, 1, 2, 3, 5)] == [0, 0, 0, 1, 1]
    assert [rows[i]["component_id"] for i in (0, 1, 2, 3, 4, 7, 9, 10)] == [0, 1, 2, 3, 3, 6, 8, 8]
    assert sorted(r["doc_id"] for r in drop_near_duplicates(odd_documents).collect()) == \
        [0, 1, 2, 3, 5, 6, 8, 11, 12, 13]
    assert near_duplicates(no_documents).count() == 0


def test_near_duplicates_lose_no_link(spark):
    """Made-up families of edited copies whose similarities lie on both sides of the threshold."""
    rng, texts = random.Random(5), []
    for family in range(6):
        base = made_up_text(family, 120).split()
        for _ in range(40):
            copy = list(base)
            for _ in range(rng.randrange(9)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 4]) for i in range(len(w) - 3)} for w in (re.split(" ", t) for t in texts)]
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), words=4)
    assert {r["id"]: r["component_id"] for r in found.collect()} == smallest_reachable(range(len(texts)), links)


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((30, 48))
    vectors = np.concatenate([centres + s * rng.standard_normal((30, 48)) for s in (0, 0, 0.15, 0.2, 0.25, 0.4)])
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    bad = [None, [], [0.0] * 48, [float("nan")] * 48, [float("inf")] + [1.0] * 47, [None] + [1.0] * 47, [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id long")
    found = {r["id"]: r for r in linked_vectors(table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    expected = smallest_reachable(range(len(vectors)), np.argwhere(near).tolist())
    assert [found[i]["n_links"] for i in range(len(vectors))] == near.sum(axis=1).tolist()
    assert all(found[i]["component_id"] == expected[i] for i in expected)
    assert all(found[i]["n_links"] == 0 and found[i]["component_id"] == i for i in range(1000, 1000 + len(bad)))
    assert linked_vectors(table.limit(0)).count() == 0
