"""Conversation repairs against an exhaustive search; the turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

from dunlin.llm.conversations import _END, _backward, _code, best_edits, conversation_repairs, repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string, position string, conv int"
SOUND = re.compile(r"(s?(ua)+)?")


def faults(turns: list[tuple]) -> list[str | None]:
    seen, found = set(), []
    for _, role, text in turns:
        visible = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append("blank" if not visible else "duplicate" if (role, text) in seen
                     else None if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns: list[tuple], own: list) -> tuple[int, str, list[str]]:
    """The cheapest edits by a search over all of them, the first in the alphabet among equals."""
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if (at, roles[-1:], bool(roles), len(roles) > 1) in done:
            continue
        done.add((at, roles[-1:], bool(roles), len(roles) > 1))
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, list(lines)

        def go(more: int, letter: str, step: int, role: str, text: str) -> None:
            new = roles + role[:1]
            if role == "" or re.fullmatch(r"s?(ua)*u?", new):
                heapq.heappush(queue, (cost + more, audit + letter, at + step, new,
                                       (*lines, f"{role}:{text}") if role else lines))
        for role in ("user", "assistant"):
            go(3, "I", 0, role, "")
        if at < len(turns):
            _, role, text = turns[at]
            go(4, "D", 1, "", "")
            if own[at] not in ("blank", "duplicate"):
                extra = 3 * (own[at] == "truncated")
                if role[:1] in ("s", "u", "a"):
                    go(extra, "K", 1, role, text)
                for new in ("user", "assistant"):
                    go(3 + extra, "R", 1, new, text)
    raise AssertionError("no edits found")


def expected(rows: list[tuple]) -> dict[int, tuple]:
    by_conv, found = defaultdict(list), {}
    for conv, turn, role, text in rows:
        by_conv[conv].append((turn, " " if role is None else role, " " if text is None else text))
    for conv, turns in by_conv.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        own, numbers = faults(turns), {t[0] for t in turns} - {None}
        cost, audit, lines = cheapest(turns, own)
        found[conv] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(own.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
    return found


def made_up_turns(conversations: int, most: int, seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    return [(conv, turn if rng.random() < 0.9 else rng.choice([None, turn + 2]),
             rng.choice(["user", "assistant"] * 3 + ["system", "tool", "", None]),
             rng.choice(["Yes.", "No", "Why?", f"Turn {turn}.", f"Turn {turn}", " \t", "", None, "Fine! \n"]))
            for conv in range(conversations) for turn in range(rng.randrange(1, most))]


def test_equals_a_search_over_all_edits(spark):
    rows = made_up_turns(300, 9)
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    for segment in (4096, 7):
        report, _ = repaired_conversations(turns, segment_turns=segment)
        want = expected(rows)
        assert {r[0]: tuple(r)[1:] for r in report.collect()} == {k: v[:-1] for k, v in want.items()}
    got = conversation_repairs(turns, turns.select("conv_id"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == want


def test_cuts_change_no_edit():
    rng = random.Random(8)
    for _ in range(60):
        codes = bytes(_code(rng.choice("suax"), rng.random() < 0.2, False) + 8 * (rng.random() < 0.1)
                      for _ in range(rng.randrange(30, 300)))
        codes = bytes(c if c < 12 else c - 8 for c in codes)
        costs, leads = _END, []
        _backward(codes, costs, leads)
        state, whole = 0, []
        for best in reversed(leads):
            _, letters, state = best[state]
            whole.append(letters)
        assert best_edits(codes, 0, _END) == (whole, state)


def test_a_conversation_over_many_segments(spark):
    rows = [(1, k, "user" if k % 3 else "assistant", f"Turn {k // 2}.") for k in range(500)]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    one, _ = repaired_conversations(turns)
    many, _ = repaired_conversations(turns, segment_turns=40)
    assert one.collect() == many.collect()


def test_conversations_without_turns(spark):
    ids = spark.createDataFrame([(1,), (1,), (None,)], "conv_id long")
    rows = conversation_repairs(spark.createDataFrame([], SCHEMA), ids).collect()
    assert list(map(tuple, rows)) == [(1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]
