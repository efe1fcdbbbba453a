"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a
user and an assistant turn.  Reading turns takes it through four states: nothing
yet, after the system turn, after a user's and after an assistant's.  Every turn
is kept, deleted or given another role, and empty turns may be put in; the edits
with the lowest total cost are wanted, and among those the ones whose initials
come first in the alphabet.

They are found by divide and conquer: costs from the start forwards and from the
end backwards, four numbers each, meet in the middle; the state in which the best
edits cross it splits the task into two halves, which are solved in turn.  No
table of all turns and states is ever held.

The first cuts are made across machines.  Turns are numbered over the whole table
and cut into segments of equal size, however long a conversation is; each piece
of a conversation is summed up by what it costs to get from any state to any
other, and these few numbers give the costs that its pieces meet at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.stored import stored
from dunlin.operators.ranking import ranked

SEGMENT_TURNS = 4096
#: Conversations up to this length are not cut further.
SHORT = 32
ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
_SPACE = r"\x20\x09-\x0D"

_NEVER = 1 << 50
_INITIALS = "sua"
#: The state after a turn with a role's initial, for each state that allows it.
_NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: The role that a turn put into a conversation has in each state.
_MISSING = {0: "user", 1: "user", 2: "assistant", 3: "user"}
#: Turns missing at the end in each state.
_TAIL = (0, 2, 1, 0)
_END = [INSERT_COST * n for n in _TAIL]


def _code(initial: str, unwanted: bool, truncated: bool) -> int:
    return (_INITIALS.find(initial) if initial else -1) + 1 + 4 * unwanted + 8 * truncated


def _moves(code: int) -> list[list[tuple[int, str, int]]]:
    """For each state, the ways to read a turn: cost, edits and the state after it, the first edits in order first."""
    initial, unwanted, extra = " sua"[code % 4], code & 4, TRUNCATED_COST * (code >= 8)
    moves = []
    for start in range(4):
        best: dict[int, tuple[int, str]] = {}
        state, edits, cost = start, "", 0
        for _ in range(3):  # a third turn put in would lead back to an earlier state
            ways = [(DELETE_COST, "D", state)]
            if not unwanted:
                ways.append((ROLE_COST + extra, "R", _NEXT[_MISSING[state][0]][state]))
                if state in _NEXT.get(initial, ()):
                    ways.append((extra, "K", _NEXT[initial][state]))
            for more, letter, after in ways:
                best[after] = min(best.get(after, (_NEVER, "")), (cost + more, edits + letter))
            state, edits, cost = _NEXT[_MISSING[state][0]][state], edits + "I", cost + INSERT_COST
        moves.append(sorted(((cost, edits, after) for after, (cost, edits) in best.items()), key=lambda m: m[1]))
    return moves


_MOVES = [_moves(code) for code in range(16)]


def _forward(codes: bytes, costs: list[int]) -> list[int]:
    """The lowest cost of each state after the turns, given those before them."""
    for code in codes:
        after = [_NEVER] * 4
        for cost, moves in zip(costs, _MOVES[code]):
            for more, _, state in moves:
                if cost + more < after[state]:
                    after[state] = cost + more
        costs = after
    return costs


def _backward(codes: bytes, costs: list[int], leads: list | None = None) -> list[int]:
    """The lowest cost from each state before the turns to the end, given those after them.

    ``leads`` gets, for each turn from the last to the first, the best move in each state.
    """
    for code in reversed(codes):
        before, best = [], []
        for moves in _MOVES[code]:
            low, move = _NEVER * 2, None
            for way in moves:  # in the order of their edits, so the first of equal ones stays
                if way[0] + costs[way[2]] < low:
                    low, move = way[0] + costs[way[2]], way
            before.append(low)
            best.append(move)
        costs = before
        if leads is not None:
            leads.append(best)
    return costs


def _crossing(codes: bytes, state: int, costs: list[int]) -> int:
    """The state in which the first of the best edits leave the turns."""
    exits = [0, 1, 2, 3]
    for code in reversed(codes):
        leads: list = []
        costs = _backward(bytes([code]), costs, leads)
        exits = [exits[move[2]] for move in leads[0]]
    return exits[state]


def best_edits(codes: bytes, state: int, costs: list[int]) -> tuple[list[str], int]:
    """The edits of each turn and the state after them, from a state and the costs of those at the end."""
    if len(codes) <= SHORT:
        leads: list = []
        _backward(codes, costs, leads)
        edits = []
        for best in reversed(leads):
            _, letters, state = best[state]
            edits.append(letters)
        return edits, state
    middle = len(codes) // 2
    start = [_NEVER] * 4
    start[state] = 0
    ahead, back = _forward(codes[:middle], start), _backward(codes[middle:], costs)
    total = [a + b for a, b in zip(ahead, back)]
    meeting = [s for s in range(4) if total[s] == min(total)]
    cross = meeting[0] if len(meeting) == 1 else _crossing(codes[:middle], state, back)
    only = [_NEVER] * 4
    only[cross] = 0
    left, _ = best_edits(codes[:middle], state, only)
    right, end = best_edits(codes[middle:], cross, costs)
    return left + right, end


def _pieces(turns: pd.DataFrame) -> Iterator[pd.DataFrame]:
    turns = turns.sort_values("position")
    return (piece for _, piece in turns.groupby("conv", sort=False))


def _summary(turns: pd.DataFrame) -> pd.DataFrame:
    """Each piece's costs from any state to any other, and its first and last roles."""
    rows = []
    for piece in _pieces(turns):
        codes, initials = bytes(piece["code"].tolist()), piece["initial"].tolist()
        ways = [_forward(codes, [0 if s == t else _NEVER for t in range(4)]) for s in range(4)]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        rows.append((piece["conv"].iloc[0], piece["segment"].iloc[0], sum(ways, []), illegal, initials[0], initials[-1]))
    return pd.DataFrame(rows, columns=["conv", "segment", "ways", "illegal", "first", "last"])


_JOINED_UP = "illegal long, cost long, pieces array<struct<segment:long,first:boolean,costs:array<long>>>"


def _joined_up(conversations: pd.Series) -> pd.DataFrame:
    """From a conversation's pieces in order, the costs from the end of each to the conversation's end."""
    rows = []
    for pieces in conversations:
        costs, ends = _END, []
        for k, piece in reversed(list(enumerate(pieces))):
            ends.append({"segment": piece["segment"], "first": k == 0, "costs": costs})
            ways = piece["ways"]
            costs = [min(ways[4 * s + t] + costs[t] for t in range(4)) for s in range(4)]
        borders = sum(a["last"] + b["first"] not in ("su", "ua", "au") for a, b in zip(pieces, pieces[1:]))
        rows.append((borders + sum(p["illegal"] for p in pieces), costs[0], ends))
    return pd.DataFrame(rows, columns=["illegal", "cost", "pieces"])


def _solved(turns: pd.DataFrame) -> pd.DataFrame:
    """The edits of each piece, for every state in which it can begin."""
    rows = []
    for piece in _pieces(turns):
        codes, roles, positions = (piece[c].tolist() for c in ("code", "role", "position"))
        costs = [int(v) for v in piece["costs"].iloc[0]]
        for begin in (0,) if piece["first"].iloc[0] else range(4):
            edits, end = best_edits(bytes(codes), begin, costs)
            state, changes = begin, []
            for position, role, letters in zip(positions, roles, edits):
                added = []
                for _ in letters[:-1]:
                    added.append(_MISSING[state])
                    state = _NEXT[_MISSING[state][0]][state]
                new = None if letters[-1] == "D" else role if letters[-1] == "K" else _MISSING[state]
                state = state if new is None else _NEXT[new[0]][state]
                changes.append({"position": position, "added": added, "role": new})
            rows.append((piece["conv"].iloc[0], piece["segment"].iloc[0], begin, end, "".join(edits), changes))
    return pd.DataFrame(rows, columns=["conv", "segment", "begin", "end", "edits", "changes"])


def _followed(conversations: pd.Series) -> pd.Series:
    """The state in which each piece begins, following the pieces from the first."""
    found = []
    for ways in conversations:
        state, segment, own = 0, None, []
        for way in ways:
            if way["segment"] != segment and way["begin"] == state:
                own.append({"segment": way["segment"], "begin": state, "end": way["end"]})
                segment, state = way["segment"], way["end"]
        found.append(own)
    return pd.Series(found)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's lines, joined by line feeds, without holding them."""
    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([digest.hexdigest()])],
                                          ["conv", "sha256"])
    now, digest, begun = None, hashlib.sha256(), False
    for batch in batches:
        for conv, lines in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if conv != now:
                if now is not None:
                    yield done()
                now, digest, begun = conv, hashlib.sha256(), False
            for line in lines:
                digest.update(b"\n" * begun + line.encode())
                begun = True
    if now is not None:
        yield done()


def repaired_conversations(turns: DataFrame, conv_column: str = "conv_id", turn_column: str = "turn",
                           role_column: str = "role", text_column: str = "text",
                           segment_turns: int = SEGMENT_TURNS) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the repaired turns.

    Report: ``conv``; ``gaps``, the turn numbers missing between the smallest and
    the largest; ``blank``, ``duplicate`` and ``truncated``, the turns with that
    fault, each counted for its first one only; ``illegal``, neighbours whose
    roles cannot follow each other; ``cost`` and ``audit``, the edits' total cost
    and initials (Keep, Rerole, Delete, Insert).  A turn is blank without a visible
    character, a duplicate if an earlier one has its role and text, and truncated
    if its last visible character is none of ``.!?``.  Blank and duplicate turns
    are always deleted; a truncated turn that stays adds to the cost.

    Repaired turns: ``conv``, ``position`` and ``lines``, the ``role:text`` that
    stand in the place of the turn at that position, in order.

    A NULL role or text counts as one space.  Turns are taken by number, NULL
    first, then by role and text.  Rows without a conversation id are left out.
    """
    space = F.lit(" ")
    given = turns.select(F.col(conv_column).cast("long").alias("conv"), F.col(turn_column).cast("long").alias("turn"),
                         F.coalesce(role_column, space).alias("role"), F.coalesce(text_column, space).alias("text"))
    placed = ranked(given.where("conv IS NOT NULL"), ["conv", "turn", "role", "text"])
    first = (placed.groupBy("conv", "role", F.sha2("text", 256)).agg(F.min("position").alias("position"))
             .select("position", F.lit(True).alias("new")))
    visible, ended = F.col("text").rlike(f"[^{_SPACE}]"), F.col("text").rlike(rf"[.!?][{_SPACE}]*\z")
    fault = F.when(~visible, "blank").when(F.col("new").isNull(), "duplicate").when(~ended, "truncated")
    initial = F.left("role", F.lit(1))
    code = (F.when(initial == "s", 1).when(initial == "u", 2).when(initial == "a", 3).otherwise(0)
            + F.when(F.col("fault").isin("blank", "duplicate"), 4).when(F.col("fault") == "truncated", 8).otherwise(0))
    marked = stored(placed.join(first, "position", "left").withColumn("fault", fault)
                    .select("conv", "turn", "position", "role", initial.alias("initial"), "fault", code.alias("code"),
                            F.floor(F.col("position") / segment_turns).alias("segment")), "turns")

    summaries = marked.groupBy("segment").applyInPandas(
        _summary, "conv long, segment long, ways array<long>, illegal long, first string, last string")
    parts = F.sort_array(F.collect_list(F.struct("segment", "ways", "illegal", "first", "last")))
    whole = stored(summaries.groupBy("conv").agg(parts.alias("parts"))
                   .select("conv", F.pandas_udf(_joined_up, _JOINED_UP)("parts").alias("all"))
                   .select("conv", "all.*"), "conversations")
    ends = whole.select("conv", F.explode("pieces").alias("piece")).select("conv", "piece.*")
    solved = stored(marked.join(ends, ["conv", "segment"]).groupBy("segment").applyInPandas(
        _solved, "conv long, segment long, begin int, end int, edits string, "
                 "changes array<struct<position:long,added:array<string>,role:string>>"), "edits")
    ways = F.sort_array(F.collect_list(F.struct("segment", "begin", "end")))
    followed = F.pandas_udf(_followed, "array<struct<segment:long,begin:int,end:int>>")
    taken = (solved.groupBy("conv").agg(ways.alias("ways")).select("conv", F.explode(followed("ways")).alias("way"))
             .select("conv", "way.*"))
    chosen = stored(solved.join(taken, ["conv", "segment", "begin", "end"]), "chosen-edits")

    tail = F.element_at(F.array(*[F.lit(n) for n in _TAIL]), F.col("last.end") + 1)
    audits = (chosen.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("segment", "edits"))).alias("edits"),
                                         F.max(F.struct("segment", "end")).alias("last"))
              .select("conv", F.concat(F.array_join("edits.edits", ""), F.repeat(F.lit("I"), tail)).alias("audit"),
                      tail.alias("missing")))
    counts = marked.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    report = (counts.join(whole.select("conv", "illegal", "cost"), "conv").join(audits, "conv")
              .select("conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))

    changes = chosen.select(F.explode("changes").alias("change")).select("change.*")
    line = F.concat("new", F.lit(":"), "text")
    lines = F.concat(F.transform("added", lambda r: F.concat(r, F.lit(":"))),
                     F.when(F.col("new").isNotNull(), F.array(line)).otherwise(F.array().cast("array<string>")))
    repaired = (placed.select("conv", "position", "text").join(changes.withColumnRenamed("role", "new"), "position")
                .select("conv", "position", lines.alias("lines")))
    endings = F.slice(F.array(F.lit("user:"), F.lit("assistant:")), 3 - F.col("missing"), F.col("missing"))
    added = audits.where("missing > 0").select("conv", F.lit((1 << 63) - 1).alias("position"), endings.alias("lines"))
    return report, repaired.unionByName(added)


def conversation_repairs(turns: DataFrame, conversations: DataFrame, **columns: str) -> DataFrame:
    """The report of ``repaired_conversations`` with ``repaired_sha256``, a row for each of ``conversations``.

    ``conversations`` has the ids in ``conv_id``; one without turns has zeros and
    an empty audit.  The digest covers the repaired lines, joined by line feeds.
    """
    report, repaired = repaired_conversations(turns, **columns)
    digests = (repaired.repartition("conv").sortWithinPartitions("conv", "position").select("conv", "lines")
               .mapInArrow(_digests, "conv long, sha256 string"))
    zero = F.lit(0).cast("long")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv")).where("conv IS NOT NULL").distinct()
    return (ids.join(report, "conv", "left").join(digests, "conv", "left")
            .select(F.col("conv").alias("conv_id"), *[F.coalesce(c, zero).alias(c) for c in numbers],
                    F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
