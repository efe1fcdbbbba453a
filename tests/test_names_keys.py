"""Similar names and key discovery, against comparing all pairs and trying every set of columns."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import DataFrame

from dunlin.operators import keys
from dunlin.operators.keys import minimal_determinants
from dunlin.operators.similar_names import pairs_within_edits
from dunlin.plans import catalog
from dunlin.sources.files import read_table


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_no_pair_of_similar_strings_is_missing(spark, edits):
    rng = random.Random(edits)
    names = {"", "a", "é", "字"} | {"".join(rng.choice("abé ") for _ in range(rng.randrange(12))) for _ in range(250)}
    want = {(*sorted((a, b)), d) for a, b in combinations(names, 2) if (d := distance(a, b)) <= edits}
    found = pairs_within_edits(spark.createDataFrame([(n,) for n in names], "name string"), "name", edits).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_very_long_strings(spark):
    names = ["x" * 3000, "x" * 3002, "x" * 2998 + "yx", "x" * 4000]
    found = pairs_within_edits(spark.createDataFrame([(n,) for n in names], "name string"), "name").collect()
    assert {tuple(r) for r in found} == {(names[0], names[1], 2), (names[0], names[2], 1)}


def test_names_are_compared_without_case_and_extra_blanks(spark, sf0001):
    products = read_table(spark, sf0001, "products")
    rows = [tuple(n if c == "name" else None for c in products.columns)
            for n in (" Red  Boot", "red boot", "red bots", "Blue boot", None, "red boot")]
    found = catalog.same_item_names(spark.createDataFrame(rows, products.schema)).collect()
    assert list(map(tuple, found)) == [("red boot", "red bots", 2, 3, 1)]


def every_set(rows: list[tuple], columns: list[str]) -> set[tuple]:
    rows, found = set(rows), []
    for size in range(len(columns) + 1):
        for own in combinations(range(len(columns)), size):
            values = len({tuple(r[k] for k in own) for r in rows})
            holds = [None] * (values == len(rows)) + [k for k in range(len(columns)) if k not in own and
                                                      len({tuple(r[j] for j in (*own, k)) for r in rows}) == values]
            found += [(own, k) for k in holds if not any(k == j and set(d) < set(own) for d, j in found)]
    return {(tuple(columns[k] for k in own), None if k is None else columns[k]) for own, k in found}


@pytest.mark.parametrize("seed", range(6))
def test_determinants_equal_those_among_all_sets(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(rng.choice([0, 1, 12, 40])):
        a, b = rng.randrange(5), rng.choice([None, 1, 2])
        rows.append((a, b, a % 2, rng.randrange(4), 7))
    columns = ["a", "b", "c", "d", "e"]
    table = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns))
    found = minimal_determinants(table)
    assert len(found) == len(set(found)) and set(found) == every_set(rows, columns)


def test_few_rows_are_checked_when_a_column_nearly_identifies_them(spark, monkeypatch):
    # Rows made up for the test: the first twenty share their id with another, the rest are alone in theirs.
    rng = random.Random(1)
    rows = [(k // 2 if k < 20 else k, *(rng.randrange(6) for _ in range(4))) for k in range(3000)]
    columns = ["id", "a", "b", "c", "d"]
    check, checked = keys._counterexamples, []

    def counted(some: DataFrame, sets: dict) -> DataFrame:
        checked.extend((own, some.count()) for own in sets)
        return check(some, sets)
    monkeypatch.setattr(keys, "_counterexamples", counted)
    found = minimal_determinants(spark.createDataFrame(rows, ", ".join(f"{c} int" for c in columns)))
    assert set(found) == every_set(rows, columns)
    assert any("id" in own for own, _ in checked) and all(n <= 20 for own, n in checked if "id" in own)


def test_keys_of_the_catalogue(spark, odd_dir):
    products = read_table(spark, odd_dir, "products")
    rows = list(map(tuple, products.collect()))
    want = {(",".join(d), c or "*") for d, c in every_set(rows, products.columns)}
    assert {tuple(r) for r in catalog.key_discovery_job(spark, odd_dir).collect()} == want
