"""Packing tokenised documents into as few fixed-length sequences as possible.

Only the lengths matter for packing, and there are at most as many lengths as a
sequence has places, so the plan is made from their histogram whatever the size
of the corpus.  Patterns of two or three lengths that fill a sequence exactly
are fitted to the histogram by non-negative least squares; each is used as
often as its rounded-down count and the remaining pieces allow.  What is left is
packed longest first, each sequence filled with the longest pieces that fit, and
again the same filling is repeated as often as it can be.

The plan says, for each length, which of its pieces go where in which sequences.
Pieces are numbered within their length in small groups, so a length that very
many documents share is spread over many tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.llm.byte_bpe import byte_bpe
from dunlin.llm.stored import stored
from dunlin.llm.token_counts import VOCABULARY, token_ids
from dunlin.sources.files import read_table

CAPACITY = 1024
END_OF_TEXT = 2
#: Patterns with a positive count in the fit.
FITTED_PATTERNS = 250
#: Pieces of one length that are numbered together.
GROUP_ROWS = 2000


def token_pieces(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 vocabulary: str = VOCABULARY, end_id: int = END_OF_TEXT, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: ``id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    A document's ids are its text's, then ``end_id``; a NULL text is empty.  Only
    longer documents are cut, and only their first piece is shorter than the
    capacity.  The checksum covers the ids as little-endian 32-bit integers.
    Rows without an id are left out.
    """
    schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(encoder, text.as_py() or "").tobytes() + end
                total = len(ids) // 4
                start, stop = 0, total % capacity or min(total, capacity)
                for piece in range(-(-total // capacity)):
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start: 4 * stop])))
                    start, stop = stop, stop + capacity
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                                 schema=schema)

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return texts.where("id IS NOT NULL").mapInArrow(
        cut, "id long, piece int, start long, length long, ids_crc32 long")


def _full_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All patterns of two or three of ``lengths`` that add up to the capacity; 0 fills unused places."""
    present = np.zeros(capacity + 1, bool)
    present[lengths] = True
    present[0] = True
    a, b = np.meshgrid(lengths, lengths, indexing="ij")
    c = capacity - a - b
    fits = (a >= b) & (c >= 0) & (c <= b) & present[np.clip(c, 0, capacity)]
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def _non_negative_fit(patterns: np.ndarray, histogram: np.ndarray, support: int) -> np.ndarray:
    """Repeat counts x >= 0 of the patterns that bring their lengths closest to the histogram (active sets)."""
    x, active = np.zeros(len(patterns)), []
    columns = np.zeros((len(histogram), 0))
    residual = histogram.astype(float)
    scale = max(1.0, histogram.max())
    while len(active) < min(support, len(patterns)):
        residual[0] = 0
        gain = residual[patterns].sum(axis=1)
        gain[active] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * scale:
            break
        column = np.bincount(patterns[best], minlength=len(histogram)).astype(float)[:, None]
        column[0] = 0
        active.append(best)
        columns = np.hstack([columns, column])
        while True:
            target = np.linalg.lstsq(columns, histogram, rcond=None)[0]
            if (target > 0).all():
                break
            now, falling = x[active], target <= 0
            step = min(1.0, float((now[falling] / np.maximum(now[falling] - target[falling], 1e-300)).min()))
            now = now + step * (target - now)
            stays = now > 1e-9 * scale
            x[active] = np.where(stays, now, 0)
            active, columns = [p for p, s in zip(active, stays) if s], columns[:, stays]
            if not active:
                return x
        x[active] = target
        residual = histogram - columns @ target
    return x


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths of their pieces, how many such sequences), using every piece once."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    plan = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0

    def use(pattern: tuple[int, ...], wanted: int) -> None:
        lengths, times = np.unique(pattern, return_counts=True)
        count = min(wanted, int((left[lengths] // times).min()))
        if count > 0:
            left[lengths] -= times * count
            plan.append((pattern, count))

    patterns = _full_patterns(np.flatnonzero(left), capacity)
    if len(patterns):
        fitted = _non_negative_fit(patterns, left, FITTED_PATTERNS)
        for k in np.argsort(-fitted, kind="stable")[:np.count_nonzero(fitted)]:
            use(tuple(int(v) for v in patterns[k] if v), int(fitted[k]))
    while left.any():
        pattern, room, taken = [], capacity, left.copy()
        while room and (fitting := np.flatnonzero(taken[:room + 1])).size:
            longest = int(fitting[-1])
            times = min(int(taken[longest]), room // longest)
            pattern += [longest] * times
            taken[longest] -= times
            room -= longest * times
        use(tuple(pattern), int(left.max()))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``id``, ``piece`` and a ``length`` of 1 to ``capacity``."""
    spark = pieces.sparkSession
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    used, places, sequence = dict.fromkeys(histogram, 0), [], 0
    for pattern, count in packing_plan(histogram, capacity):
        offset = 0
        for length in pattern:
            places.append((length, used[length], used[length] + count - 1, sequence - used[length], offset))
            used[length] += count
            offset += length
        sequence += count
    # At most a few places per length and pattern, whatever the number of pieces.
    plan = F.broadcast(spark.createDataFrame(
        places, "plan_length long, first_rank long, last_rank long, shift long, offset long"))
    groups = F.broadcast(spark.createDataFrame([(k, v // GROUP_ROWS + 1) for k, v in histogram.items()],
                                               "length long, groups long"))

    grouped = pieces.join(groups, "length").withColumn(
        "group", F.pmod(F.xxhash64("id", "piece"), F.col("groups"))).drop("groups")
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (grouped.groupBy("length", "group").count()
              .select("length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    ranked = (grouped.withColumn("row", F.row_number().over(
                  Window.partitionBy("length", "group").orderBy("id", "piece")))
              .join(stored(starts, "length-groups"), ["length", "group"])
              .withColumn("rank", F.col("before") + F.col("row") - 1))
    return (ranked.join(plan, (F.col("length") == F.col("plan_length"))
                        & F.col("rank").between(F.col("first_rank"), F.col("last_rank")))
            .select(*pieces.columns, (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset"))


def packed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every piece of every document with its place in a sequence; see ``token_pieces`` and ``pack_pieces``.

    An empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, id_column, text_column), "pieces")
    return pack_pieces(pieces).withColumnRenamed("id", id_column)


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 1024 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"))
