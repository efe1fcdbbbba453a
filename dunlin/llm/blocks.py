"""Comparing all members of a group with each other, in blocks of bounded size.

The members of a large group are dealt into blocks, and every two blocks meet in
one run of rows, as does each block with itself.  A run is compared at once in
memory; it reports what its rows are linked to, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.llm.stored import stored


def meeting_blocks(members: DataFrame, group: str, block_rows: int) -> DataFrame:
    """Rows of groups with several members, with ``block``, ``one`` and ``two``, the blocks that meet.

    ``members`` has a column ``id``.  Each row occurs once for every block of its group.
    """
    sizes = stored(members.groupBy(group).agg(F.count("*").alias("members")).where("members > 1")
                   .select(group, F.ceil(F.col("members") / block_rows).cast("int").alias("blocks")), "group-sizes")
    return (members.join(sizes, group)
            .withColumn("block", F.pmod(F.xxhash64("id", group), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other"))
            .drop("blocks", "other"))


def in_runs(rows: DataFrame, group: str) -> DataFrame:
    """Rows dealt out so that those of two meeting blocks follow one another."""
    keys = (group, "one", "two")
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def complete_runs(batches: Iterator[pd.DataFrame], group: str) -> Iterator[tuple[pd.DataFrame, list[int]]]:
    """Batches regrouped so that no run is cut, each with the bounds of its runs."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        ends = np.flatnonzero((rows[[group, "one", "two"]].diff().iloc[1:] != 0).any(axis=1)) + 1
        last = int(ends[-1]) if len(ends) else 0
        if last:
            yield rows.iloc[:last], [0, *ends]
        rest = rows.iloc[last:].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest, [0, len(rest)]


def only_meeting(linked: np.ndarray, rows: pd.DataFrame) -> np.ndarray:
    """``linked`` without pairs inside one block where two different ones meet; those are compared elsewhere."""
    if rows["one"].iloc[0] == rows["two"].iloc[0]:
        return linked
    block = rows["block"].to_numpy()
    return linked & (block[:, None] != block)


def spanning_roots(linked: np.ndarray) -> np.ndarray:
    """The first member that each member reaches by links."""
    root = np.arange(len(linked))
    reach = linked | np.eye(len(linked), dtype=bool)
    while True:
        smaller = np.where(reach, root, len(root)).min(axis=1)
        if (smaller == root).all():
            return root
        root = smaller
