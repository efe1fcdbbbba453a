"""Which smallest sets of columns identify a row, and which determine other columns.

Two rows that agree on some columns and differ in another show that the former do
not determine the latter.  Rows that lie together are compared first, which leaves
few sets of columns that may determine one.  Those are checked against all rows:
a set holds if no two rows anywhere agree on it and differ in what it determines.
If it does not, two such rows are compared in full, which rules out more sets, and
the smallest sets that are then left are checked in turn.  A row that is the only one
with its value of a column cannot agree on any set with that column, so each check
leaves out the rows that are alone in the set's most varied column.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.sources.files import written_once

#: Sets checked in one pass; each passes hashes of every row on.
SETS_AT_ONCE = 12
#: Pairs of rows that are compared in full for each set that does not hold.
PAIRS = 64


def _value_hash(columns: Iterable[str], seed: int = 42):
    """A hash of the columns' values that keeps NULL apart."""
    return F.xxhash64(F.lit(seed), *[part for c in columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))])


def _neighbours_agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """On which columns rows agree that follow each other when sorted by each column and those after it."""
    for batch in batches:
        values = np.stack([column.to_numpy() for column in batch.columns])
        found = []
        for first in range(len(values)):
            rows = values[:, np.lexsort(np.roll(values, -first, axis=0)[::-1])]
            found.append(np.unique(rows[:, 1:] == rows[:, :-1], axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.hstack(found), axis=1).T.tolist(), pa.list_(pa.bool_()))],
                                         ["agree"])


def _not_alone(table: DataFrame, column: str) -> DataFrame:
    """Rows whose value of ``column`` is also in a row that differs elsewhere."""
    keys = [_value_hash([column]).alias("h"), _value_hash([column], 7).alias("g")]
    others = _value_hash([c for c in table.columns if c != column])
    shared = (table.select(*keys, others.alias("rest")).groupBy("h", "g")
              .agg(F.min("rest").alias("low"), F.max("rest").alias("high")).where("low < high").select("h", "g"))
    rows = table.select(F.struct(*[F.col(f"`{c}`") for c in table.columns]).alias("row"), *keys)
    return written_once(rows.join(shared, ["h", "g"], "left_semi").select("row.*"))


def _counterexamples(rows: DataFrame, sets: dict[frozenset[str], set[str]]) -> DataFrame:
    """``agree`` for pairs of rows that agree on one of the ``sets`` and differ in a column it should determine."""
    names = rows.columns
    keys = ["set", "h", "g"]
    values = F.explode(F.array(*[
        F.struct(F.lit(k).alias("set"), _value_hash(sorted(own)).alias("h"), _value_hash(sorted(own), 7).alias("g"),
                 _value_hash(sorted(others)).alias("rest")) for k, (own, others) in enumerate(sets.items())]))
    broken = (rows.select(values.alias("v")).select("v.*").groupBy(*keys)
              .agg(F.min("rest").alias("low"), F.max("rest").alias("high")).where("low < high")
              .groupBy("set", F.pmod("h", F.lit(PAIRS))).agg(F.min(F.struct("h", "g")).alias("one")).select("set", "one.*"))
    row = F.struct("rest", *[F.col(f"row.`{c}`").alias(f"c{k}") for k, c in enumerate(names)])
    pairs = (rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), values.alias("v")).select("row", "v.*")
             .join(F.broadcast(broken), keys, "left_semi").groupBy(*keys).agg(F.min(row).alias("a"), F.max(row).alias("b")))
    return pairs.select(F.array(*[F.col(f"a.c{k}").eqNullSafe(F.col(f"b.c{k}")) for k in range(len(names))]).alias("agree"))


def _smallest_sets(columns: list[str], column: str | None, agreements: set[frozenset[str]]) -> set[frozenset[str]]:
    """The smallest sets that may determine ``column``, or None for the whole row: no rows that differ in it agree on one."""
    found = {frozenset()}
    for agree in agreements:
        if column not in agree:
            refuted = {s for s in found if s <= agree}
            found -= refuted
            for longer in sorted({s | {c} for s in refuted for c in columns if c != column and c not in agree}, key=len):
                if not any(s <= longer for s in found):
                    found.add(longer)
    return found


def minimal_determinants(table: DataFrame) -> list[tuple[tuple[str, ...], str | None]]:
    """All minimal pairs of a set of columns and what it determines: a column, or None for the whole row.

    Repeated rows count once, NULL equals itself, and the empty set takes part.
    """
    columns = table.columns

    def agreements(found: DataFrame) -> set[frozenset[str]]:
        """The sets of columns on which pairs of different rows agree."""
        sets = {frozenset(c for c, same in zip(columns, r["agree"]) if same) for r in found.distinct().collect()}
        return sets - {frozenset(columns)}

    known = agreements(table.select(*[_value_hash([c]).alias(f"c{k}") for k, c in enumerate(columns)])
                       .mapInArrow(_neighbours_agree, "agree array<boolean>"))
    values = table.agg(*[F.approx_count_distinct(_value_hash([c])).alias(f"c{k}") for k, c in enumerate(columns)]).first()
    varied = [c for _, c in sorted(zip(values, columns), reverse=True)]
    rows_sharing: dict[str | None, DataFrame] = {None: table}
    proven: set[tuple[frozenset[str], str]] = set()
    while True:
        rules = {(s, c) for c in columns for s in _smallest_sets(columns, c, known)}
        unproven: dict[frozenset[str], set[str]] = {}
        for own, column in sorted(rules - proven, key=lambda rule: (len(rule[0]), sorted(rule[0]))):
            unproven.setdefault(own, set()).add(column)
        if not unproven:
            break
        leading = {own: next((c for c in varied if c in own), None) for own in unproven}
        column = leading[next(iter(unproven))]
        if column not in rows_sharing:
            rows_sharing[column] = _not_alone(table, column)
        checked = dict(islice(((s, c) for s, c in unproven.items() if leading[s] == column), SETS_AT_ONCE))
        found = agreements(_counterexamples(rows_sharing[column], checked))
        known |= found
        proven |= {(own, c) for own, others in checked.items() for c in others
                   if not any(own <= agree and not others <= agree for agree in found)}
    # Rows that differ do so in a column, so the pairs that leave only true rules leave only true keys.
    keys = _smallest_sets(columns, None, known)
    return [(tuple(c for c in columns if c in own), column) for own, column in [*((k, None) for k in keys), *rules]]
