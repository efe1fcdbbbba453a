"""Removing passages that already occur earlier in a corpus.

A passage is seen as windows of consecutive words.  Most windows occur once, and
a count-min sketch tells which: every task counts its windows in a sketch of
its own, the sketches are added up, and a window whose estimate stays below two
is unique for certain, as a sketch never counts too little.  A second pass
groups only the other windows, exactly, so none is lost.

The sketch does not count a window itself but its anchor, the run of a few words
in it with the smallest hash.  Equal windows have equal anchors, and neighbouring
windows mostly share theirs, so about a fifth of the counts suffice.

The sketch has a fixed size.  Beyond some 50 GB of text it sorts out few windows,
and the exact pass has nearly all of them to group: slower, with the same result.
Every task first settles the repeats among its own windows, so a passage that
very many documents share reaches the exact pass about once a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.llm.word_hashing import mix, shingle_hashes, word_blocks
from dunlin.sources.files import read_table

WINDOW_WORDS = 20
ANCHOR_WORDS = 10
#: Each anchor has one cell in each row of the sketch: 32 MB as bits.
SKETCH_ROWS, ROW_CELLS = 2, 1 << 27
SLICE_CELLS = 1 << 16
#: Anchors or windows that a task holds before it hands them on.
AT_ONCE = 1 << 20

_BYTES = np.arange(256, dtype=np.uint8)
_WORDS = np.ones(256, np.uint8)
_WORDS[[0x20, *range(0x09, 0x0E)]] = 0
_SALT = np.uint64(0x632BE59BD9B4E019)


class _Windows(NamedTuple):
    """The windows of a block of texts."""

    text: np.ndarray     # index of each window's text in the column
    start: np.ndarray    # its first word, from 0 in the text
    key: np.ndarray      # a hash of its words
    check: np.ndarray    # another, independent one
    anchor: np.ndarray   # index of its anchor in ``anchors``
    anchors: np.ndarray  # hashes of the anchors, one for each place in a text


def _windows(texts: pa.Array, size: int) -> Iterator[_Windows]:
    short = max(1, min(ANCHOR_WORDS, size // 2))
    for block in word_blocks(texts, _BYTES, _WORDS):
        count = len(block.hashes) - size + 1
        if count <= 0:
            continue
        bounds = block.text_bounds
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:count]
        inside = np.flatnonzero(np.arange(count) + size <= bounds[text + 1])
        if not len(inside):
            continue
        sums = np.append(np.uint64(0), np.cumsum(mix(block.hashes ^ _SALT), dtype=np.uint64))
        check = (sums[inside + size] - sums[inside]) >> np.uint64(33)
        runs = shingle_hashes(block.hashes, short)
        nearby = np.lib.stride_tricks.sliding_window_view(runs, size - short + 1)
        place = nearby.argmin(axis=1)[inside] + inside
        places, anchor = np.unique(place, return_inverse=True)
        yield _Windows(block.first_text + text[inside], inside - bounds[text[inside]],
                       shingle_hashes(block.hashes, size)[inside].view(np.int64), check.astype(np.int32),
                       anchor, runs[places])


def _cells(anchors: np.ndarray) -> np.ndarray:
    """The cells of each anchor, one in each row of the sketch."""
    rows = np.arange(SKETCH_ROWS, dtype=np.uint64)
    return mix(anchors[:, None] + rows * _SALT) % np.uint64(ROW_CELLS) + rows * np.uint64(ROW_CELLS)


def _partial_sketches(size: int):
    """Slices of a task's sketch: each holds the places of its filled cells, twice for counts above one."""
    def slices(anchors: list[np.ndarray]) -> pa.RecordBatch:
        cells = np.sort(_cells(np.concatenate(anchors)), axis=None)
        cells = cells[np.append([True, True], cells[2:] != cells[:-2])[:len(cells)]]
        number = (cells // np.uint64(SLICE_CELLS)).astype(np.int32)
        first = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
        ends = np.append(first, len(cells)).astype(np.int32) * 2
        places = (cells % np.uint64(SLICE_CELLS)).astype(np.uint16)
        return pa.RecordBatch.from_arrays(
            [pa.array(number[first]),
             pa.BinaryArray.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(places)])],
            ["slice", "places"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for windows in _windows(batch.column(1), size):
                held.append(windows.anchors)
                if sum(map(len, held)) >= AT_ONCE:
                    yield slices(held)
                    held = []
        if held:
            yield slices(held)
    return count


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the sketches, slice by slice, and keep as bits which cells count two or more."""
    now, counts = None, np.zeros(SLICE_CELLS, np.int64)

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()),
                                           pa.array([np.packbits(counts > 1).tobytes()], pa.binary())],
                                          ["slice", "bits"])
    for batch in batches:
        for number, places in zip(batch.column(0).to_pylist(), batch.column(1)):
            if number != now:
                if now is not None and (counts > 1).any():
                    yield done()
                now, counts = number, np.zeros(SLICE_CELLS, np.int64)
            counts += np.bincount(np.frombuffer(places.as_buffer(), np.uint16), minlength=SLICE_CELLS)
    if now is not None and (counts > 1).any():
        yield done()


def _repeated_cells(texts: DataFrame, size: int) -> np.ndarray:
    """The merged sketch as one bit a cell: whether its count is two or more."""
    merged = (texts.mapInArrow(_partial_sketches(size), "slice int, places binary")
              .repartition("slice").sortWithinPartitions("slice")
              .mapInArrow(_merge_sketches, "slice int, bits binary").toArrow())
    bits = np.zeros((SKETCH_ROWS * ROW_CELLS // SLICE_CELLS, SLICE_CELLS // 8), np.uint8)
    for number, own in zip(merged["slice"].to_pylist(), merged["bits"]):
        bits[number] = np.frombuffer(own.as_buffer(), np.uint8)
    return bits.reshape(-1)


def _settled(ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated windows as runs of neighbours: id, first and last start."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    new = np.append(True, (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + 1))[:len(ids)]
    first = np.flatnonzero(new)
    return ids[first], starts[first], starts[np.append(first[1:], len(ids)) - 1] if len(ids) else starts


def _likely_repeats(size: int, sketch):
    """Windows that may occur elsewhere, the first of each kind in a task, and those settled as repeats."""
    names = ["settled", "key", "check", "id", "first", "last"]

    def sorted_out(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        key, check, ids, starts = map(np.concatenate, zip(*held))
        order = np.lexsort((starts, ids, check, key))
        key, check, ids, starts = key[order], check[order], ids[order], starts[order]
        new = np.append(True, (key[1:] != key[:-1]) | (check[1:] != check[:-1]))
        leader = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (ids != ids[leader]) | (starts != starts[leader])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.zeros(new.sum(), bool)), *map(pa.array, (key[new], check[new], ids[new], starts[new],
                                                                  starts[new]))], names)
        own, first, last = _settled(ids[later], starts[later])
        spread = mix(own.view(np.uint64) + mix(first.astype(np.uint64))).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.ones(len(own), bool)), *map(pa.array, (spread, np.zeros(len(own), np.int32), own, first,
                                                                last))], names)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count, bits = [], 0, sketch.value
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for windows in _windows(batch.column(1), size):
                cells = _cells(windows.anchors).astype(np.int64)
                repeated = ((bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1).all(axis=1)
                some = np.flatnonzero(repeated[windows.anchor])
                if len(some):
                    held.append((windows.key[some], windows.check[some], ids[windows.text[some]],
                                 windows.start[some].astype(np.int32)))
                    count += len(some)
                if count >= AT_ONCE:
                    yield from sorted_out(held)
                    held, count = [], 0
        if held:
            yield from sorted_out(held)
    return find


def repeated_windows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     size: int = WINDOW_WORDS) -> DataFrame:
    """``id`` and ``spans``: the starts ``first`` to ``last`` of windows that also occur earlier.

    Earlier means in a document with a smaller id, or further up in the same one.
    Documents without such windows have no row.
    """
    texts = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
             .where("id IS NOT NULL AND text IS NOT NULL"))
    sketch = docs.sparkSession.sparkContext.broadcast(_repeated_cells(texts, size))
    found = texts.mapInArrow(_likely_repeats(size, sketch),
                             "settled boolean, key long, check int, id long, first int, last int")
    place = F.dense_rank().over(Window.partitionBy("key", "check", "settled").orderBy("id", "first"))
    return (found.withColumn("place", place).where("settled OR place > 1")
            .groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("spans")))


def _remaining_words(size: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column(2)
            for block in word_blocks(batch.column(1), _BYTES, _WORDS):
                bounds, rows = block.text_bounds, []
                for k, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    own = spans[block.first_text + k]
                    stays = np.ones(end - start, bool)
                    if own.is_valid:
                        change = np.zeros(end - start + 1, np.int64)
                        first, last = (own.values.field(c).to_numpy() for c in ("first", "last"))
                        np.add.at(change, first, 1)
                        np.add.at(change, np.minimum(last + size, end - start), -1)
                        stays = np.cumsum(change)[:-1] == 0
                    rows.append((end - start, int((~stays).sum()),
                                 _joined(block.data, block.starts[start:end][stays], block.ends[start:end][stays])))
                words, removed, texts = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first_text, len(rows)), pa.array(words, pa.int64()),
                     pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["id", "n_words", "n_removed", "text"])
    return cut


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Words joined by single spaces."""
    if not len(starts):
        return b""
    own = np.append(data[starts[0]: ends[-1]], np.uint8(0x20))
    starts, ends = starts - starts[0], ends - starts[0]
    own[ends] = 0x20
    taken = np.zeros(len(own) + 1, np.int8)
    taken[starts] += 1
    taken[ends + 1] -= 1
    return own[np.cumsum(taken, dtype=np.int8)[:-1] > 0][:-1].tobytes()


def without_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                              size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``id``, ``n_words``, ``n_removed`` and the remaining ``text``.

    Words are what stands between ASCII white space, compared as they are.  Every
    word in a run of ``size`` words that also occurs earlier is removed; what
    remains is joined by single spaces.  Runs are judged on the texts as given,
    not on what is left of them.  A NULL text counts as empty, and a text with
    fewer than ``size`` words stays whole.  Rows with one id count as one
    document: repeated rows don't empty each other.  Rows without an id are left
    out.  Other columns are ignored.
    """
    texts = (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
             .where("id IS NOT NULL"))
    return (texts.join(repeated_windows(docs, id_column, text_column, size), "id", "left")
            .select("id", "text", "spans")
            .mapInArrow(_remaining_words(size), "id long, n_words long, n_removed long, text string"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from all ``documents`` as repeats, with the SHA-256 of what remains of each."""
    found = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
