"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from dunlin.llm.phrases import _by_range, _frequent_cells, collocations

SCHEMA = "doc_id long, text string, lang string, n string, key int"


def expected(rows: list[tuple], least: int, best: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[k: k + size]) for k in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in candidates.items():
            if any(len(q) > len(phrase) and b >= a and any(q[k: k + len(phrase)] == phrase for k in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, _, left, right = min((1000 * a * totals[lang] // (own[phrase[:k]] * own[phrase[k:]]), k,
                                         own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def check(spark, rows: list[tuple], least: int, best: int = 2000, **sizes) -> None:
    docs = spark.createDataFrame([(k, t, lang, "x", 1) for k, (t, lang) in enumerate(rows)], SCHEMA).repartition(4)
    got = sorted(map(tuple, collocations(docs, least=least, best=best, **sizes).collect()))
    assert got == expected(rows, least, best)


def made_up_rows(count: int) -> list[tuple]:
    rng = random.Random(5)
    words = ["new", "York", "city", "the", "of", "a", "été", "字", "x1"]
    phrases = ["New York city", "the state of the art", "a b c d e f g", "once  upon\ta time"]
    rows = []
    for k in range(count):
        parts = [rng.choice(phrases if rng.random() < 0.3 else words) + rng.choice([" ", " ", " ", ", ", "\n", "! "])
                 for _ in range(rng.randrange(40))]
        rows.append(("".join(parts), rng.choice(["en", "de", None])))
    return rows


def test_equals_a_plain_count(spark):
    rows = made_up_rows(150)
    check(spark, rows, least=6)
    check(spark, rows, least=3, best=20)


def test_split_prefixes_change_nothing(spark):
    check(spark, made_up_rows(150), least=6, group_suffixes=40)


def test_odd_texts(spark):
    check(spark, [(None, "en"), ("", "en"), (" .\n,", None), ("one", "en"), ("ha " * 3000, "en"), ("ha ha\x00 " * 9, "xx"),
                  ("ha " * 3000, "en")], least=5)
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_counts_of_many_cells_travel_in_few_rows():
    cells = np.random.default_rng(3).integers(0, 1 << 16, 200_000).astype(np.int32) + (1 << 20)
    sent = [_by_range(part) for part in np.split(cells, 4)]
    assert [batch.num_rows for batch in sent] == [1] * 4
    found = next(_frequent_cells(5)(iter(sent))).to_pydict()
    assert dict(zip(found["cell"], found["n"])) == {c: n for c, n in Counter(cells.tolist()).items() if n >= 5}
