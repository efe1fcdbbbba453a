"""Passages that occur earlier, against a plain search over all windows."""

from __future__ import annotations

import re

from dunlin.llm.repeated_passages import without_repeated_passages
from tests.llm.conftest import made_up_text

SCHEMA = "doc_id long, text string, id string, spans int"


def expected(rows: list[tuple], size: int) -> dict[int, tuple[int, int, str]]:
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    seen, found = set(), {}
    for i in sorted(words):
        own, gone = words[i], set()
        for at in range(len(own) - size + 1):
            window = tuple(own[at: at + size])
            if window in seen:
                gone.update(range(at, at + size))
            seen.add(window)
        found[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return found


def check(spark, rows: list[tuple], size: int = 20) -> None:
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA).repartition(5)
    got = {r["id"]: (r["n_words"], r["n_removed"], r["text"]) for r in
           without_repeated_passages(docs, size=size).collect()}
    assert got == expected(rows, size)


def test_equals_a_search_over_all_windows(spark):
    shared = [made_up_text(k, n) for k, n in enumerate((19, 20, 21, 45, 300))]
    rows = [(100 - k, " ".join([made_up_text(50 + k, 30), shared[k % 5], made_up_text(90 + k, k), shared[k % 3]]))
            for k in range(40)]
    check(spark, rows)


def test_few_words_and_many_repeats(spark):
    rows = [(k, " ".join("ab"[(k * j) % 7 % 2] for j in range(60))) for k in range(25)]
    check(spark, rows, size=5)
    check(spark, rows, size=20)


def test_odd_texts(spark):
    long_text = made_up_text(1, 40_000)
    check(spark, [(0, None), (1, ""), (2, " \n\t "), (3, "one"), (4, "x " * 50), (5, "x\x0b" * 19), (6, long_text),
                  (7, "start " + long_text), (8, "naïve 字 😀 \x00 \x00a a\x00 " * 9), (9, "A b " * 20), (10, "a b " * 20)])


def test_repeated_rows_and_an_empty_table(spark):
    text = made_up_text(3, 40)
    docs = spark.createDataFrame([(1, text, "", 0), (1, text, "", 0), (2, text, "", 0), (None, text, "", 0)], SCHEMA)
    rows = without_repeated_passages(docs).select("id", "n_removed").collect()
    assert sorted(map(tuple, rows)) == [(1, 0), (1, 0), (2, 40)]
    assert without_repeated_passages(docs.limit(0)).count() == 0
