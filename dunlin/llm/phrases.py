"""Phrases whose words stand together more often than chance would have it.

Phrase counts come from suffix trees that are cut off at a depth of a few words.
One tree for a whole corpus would not fit anywhere, so it is partitioned
vertically: suffixes are grouped by their first words into groups that fit a
memory budget, and the subtree of each group is built by itself.  A prefix with
too many suffixes for one group is extended by another word, which deals its
suffixes out over several groups.

Only frequent phrases matter, and a phrase is frequent only if all its parts are.
So words are counted first, then pairs of frequent words, then runs of three in
which both pairs are frequent, and a suffix ends before the first such run that
is rare.  The runs are counted in the cells of a table of fixed size, which then
tells with a bit each which are frequent; runs that share a cell cost a few
suffixes more and change no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.llm.stored import stored
from dunlin.llm.word_hashing import byte_table, mix, shingle_hashes, word_blocks
from dunlin.sources.files import read_table

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
NO_LANGUAGE = "und"
#: Suffixes whose subtree is built at once.
GROUP_SUFFIXES = 1 << 19
#: Cells in which words and short runs are counted; as bits, 16 MB.
CELLS = 1 << 27
#: Cells whose counts are added up together, and runs that a task counts before it passes them on.
_RANGE_CELLS, _HELD_RUNS = 1 << 17, 1 << 20
_BLOCK_BYTES = 1 << 20
#: Suffixes that a task holds to merge equal ones.
_MERGED_SUFFIXES = 1 << 18

_LEAF = "group int, lang string, lang_key long, n long, text string"
_LEAF_COLUMNS = ["group", "lang", "lang_key", "n", "text"]

_FOLDED = byte_table(b"")
_KINDS = np.ones(256, np.uint8)
_KINDS[[0x20, 0x09]] = 0
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2  # these end a piece


class _Words(NamedTuple):
    """Words of a block of texts."""

    keys: np.ndarray    # hash of each word and its text's language
    piece: np.ndarray   # number of the piece each word is in
    text: np.ndarray    # index of its text in the column
    starts: np.ndarray  # its first byte in ``data``
    ends: np.ndarray
    data: np.ndarray


def _words(batch: pa.RecordBatch) -> Iterator[_Words]:
    languages = batch.column(1).to_numpy().view(np.uint64)
    for block in word_blocks(batch.column(2), _FOLDED, _KINDS, _BLOCK_BYTES):
        if len(block.starts):
            breaks = _KINDS[block.data[block.starts]] == 2
            text = np.repeat(np.arange(len(block.text_bounds) - 1), np.diff(block.text_bounds))
            word = ~breaks
            own = block.first_text + text[word]
            yield _Words(mix(block.hashes[word] + languages[own]), (np.cumsum(breaks) + text)[word], own,
                         block.starts[word], block.ends[word], block.data)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in _words(batch):
            _, first, counts = np.unique(words.keys, return_index=True, return_counts=True)
            if len(first):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(words.text[first])),
                     pa.array(shingle_hashes(words.keys, 1)[first].view(np.int64)), pa.array(counts)],
                    ["lang", "key", "n"])


def _cells(keys: np.ndarray) -> np.ndarray:
    return (keys % np.uint64(CELLS)).astype(np.int32)


def _has_bit(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    cell = _cells(keys)
    return (table[cell >> 6] >> (cell & 63).astype(np.int64)) & 1 == 1


def _bit_table(cells: DataFrame) -> np.ndarray:
    """A bit for each ``cell``, 64 to a number; the size does not depend on the number of cells set."""
    words = (cells.select(F.shiftright("cell", 6).alias("word"), (F.col("cell") % 64).cast("int").alias("bit"))
             .groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).toArrow())
    table = np.zeros(CELLS // 64, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def _runs(words: _Words, length: int, frequent: np.ndarray) -> np.ndarray:
    """Which runs of ``length`` words lie in one piece and have two frequent parts that are a word shorter."""
    parts = _has_bit(frequent, shingle_hashes(words.keys, length - 1))
    return parts[:-1] & parts[1:] & (words.piece[:len(parts) - 1] == words.piece[length - 1:])


def _by_range(cells: np.ndarray) -> pa.RecordBatch:
    """How often each cell occurs, in a row for each range of cells."""
    cells, counts = np.unique(cells, return_counts=True)
    first = np.flatnonzero(np.diff(cells // _RANGE_CELLS, prepend=-1))
    bounds = pa.array(np.append(first, len(cells)).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array(cells[first] // _RANGE_CELLS), pa.ListArray.from_arrays(bounds, pa.array(cells % _RANGE_CELLS)),
         pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int32)))], ["range", "cells", "counts"])


def _run_counts(length: int, frequent):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, runs = [], 0
        for batch in batches:
            for words in _words(batch):
                if len(words.keys) >= length:
                    held.append(_cells(shingle_hashes(words.keys, length)[_runs(words, length, frequent.value)]))
                    runs += len(held[-1])
                    if runs >= _HELD_RUNS:
                        yield _by_range(np.concatenate(held))
                        held, runs = [], 0
        if runs:
            yield _by_range(np.concatenate(held))
    return count


def _frequent_cells(least: int):
    """The cells of one range that count ``least`` or more; its rows are added up as they arrive."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, start = np.zeros(_RANGE_CELLS, np.int64), 0
        for batch in batches:
            start = batch.column(0)[0].as_py() * _RANGE_CELLS
            np.add.at(total, batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy())
        cells = np.flatnonzero(total >= least)
        yield pa.RecordBatch.from_arrays([pa.array((start + cells).astype(np.int32)), pa.array(total[cells])], ["cell", "n"])
    return add_up


def _suffixes(pairs, triples, crowded: np.ndarray, groups: int):
    """Distinct suffixes of frequent pairs with their counts, each dealt to the group of its prefix."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in _words(batch):
                pair, longer = shingle_hashes(words.keys, 2), np.zeros(len(words.keys) + LONGEST, bool)
                at = np.flatnonzero(_has_bit(pairs.value, pair) & (words.piece[:-1] == words.piece[1:]))
                if not len(at):
                    continue
                if len(words.keys) > 2:
                    runs = shingle_hashes(words.keys, 3)
                    longer[:len(runs)] = _runs(words, 3, pairs.value) & _has_bit(triples.value, runs)
                path = np.zeros((LONGEST, len(at)), np.uint64)
                path[0], path[1] = words.keys[at], words.keys[at + 1]
                depth, on = np.full(len(at), 2), np.ones(len(at), bool)
                for k in range(2, LONGEST):
                    on &= longer[at + k - 2]
                    path[k, on] = words.keys[at[on] + k]
                    depth += on
                whole = path[0].copy()
                for own in path[1:]:
                    whole = mix(whole) + own
                _, first, counts = np.unique(whole, return_index=True, return_counts=True)
                third, at, depth = path[2, first], at[first], depth[first]
                prefix = pair[at]
                split = np.isin(_cells(prefix), crowded)
                group = np.where(split, mix(prefix + third), prefix) % np.uint64(groups)
                starts, ends = words.starts[at].tolist(), words.ends[at + depth - 1].tolist()
                data = words.data.tobytes()
                texts = [b" ".join(data[s:e].split()) for s, e in zip(starts, ends)]
                text = pa.array(words.text[at])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(group.astype(np.int32)), batch.column(0).take(text), batch.column(1).take(text),
                     pa.array(counts), pa.array(texts, pa.binary()).cast(pa.string())], _LEAF_COLUMNS)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal suffixes of many blocks as one, so that fewer cross the shuffle."""
        held, rows = [], 0
        for found in cut(batches):
            held.append(found)
            rows += found.num_rows
            if rows >= _MERGED_SUFFIXES:
                yield from _sums(held)
                held, rows = [], 0
        if held:
            yield from _sums(held)
    return merged


def _sums(leaves: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    keys = [c for c in _LEAF_COLUMNS if c != "n"]
    return (pa.Table.from_batches(leaves).group_by(keys).aggregate([("n", "sum")])
            .rename_columns([*keys, "n"]).select(_LEAF_COLUMNS).to_batches(max_chunksize=1 << 16))


def _paths(leaves: pa.Table) -> np.ndarray:
    """The keys of each leaf's words, 0 after its last; hashed again, as they take more room than the text."""
    path, done = np.zeros((LONGEST, leaves.num_rows), np.uint64), 0
    for batch in leaves.select(["lang", "lang_key", "text"]).to_batches():
        for words in _words(batch):
            place = np.arange(len(words.text)) - np.searchsorted(words.text, words.text)
            path[place, done + words.text] = words.keys
        done += batch.num_rows
    return path


def _subtree(crowded: np.ndarray, least: int):
    """The nodes of one group's suffix tree that are frequent, with their counts and the keys of their parts.

    The leaves are sorted, so a node is a run of leaves with the same first words,
    and its count is the sum of theirs.  Prefixes that were split over groups
    have a part of their count here.
    """
    def build(leaves: pa.Table) -> pa.Table:
        path = _paths(leaves)
        order = np.lexsort(path[::-1])
        path, counts = path[:, order], leaves["n"].to_numpy()[order]
        new = np.zeros(len(order), bool)
        new[0] = True
        found = []
        for depth in range(1, LONGEST + 1):
            new[1:] |= path[depth - 1, 1:] != path[depth - 1, :-1]
            first = np.flatnonzero(new)
            total = np.add.reduceat(counts, first)
            own = path[:depth, first]
            if depth == 1:
                continue
            enough = (total >= least) & (own[-1] != 0)
            if depth == 2:
                pair = shingle_hashes(own.T.ravel(), 2)[::2]
                enough |= np.isin(_cells(pair), crowded)
            own, first, total = own[:, enough], first[enough], total[enough]
            if not len(first):
                continue

            def part(start: int, end: int) -> np.ndarray:
                """Keys of the words ``start`` to ``end`` of each node."""
                return shingle_hashes(own[start:end].T.ravel(), end - start)[::end - start].view(np.int64)

            inner = [part(s, s + n) for n in range(2, depth) for s in range(depth - n + 1)]
            texts = leaves["text"].take(pa.array(order[first])).to_pylist()
            lists = pa.list_(pa.int64())
            found.append(pa.table({
                "lang": leaves["lang"].take(pa.array(order[first])), "key": part(0, depth), "n": total,
                "text": [" ".join(t.split(" ")[:depth]) for t in texts],
                "firsts": pa.array(list(np.stack([part(0, k) for k in range(1, depth)], 1)), lists),
                "rests": pa.array(list(np.stack([part(k, depth) for k in range(1, depth)], 1)), lists),
                "inner": pa.array(list(np.stack(inner, 1)) if inner else [[]] * len(first), lists)}))
        return pa.concat_tables(found) if found else _NO_NODES
    return build


_NODE = "lang string, key long, n long, text string, firsts array<long>, rests array<long>, inner array<long>"
_NO_NODES = pa.table({"lang": pa.array([], pa.string()), "key": pa.array([], pa.int64()), "n": pa.array([], pa.int64()),
                      "text": pa.array([], pa.string()),
                      **{c: pa.array([], pa.list_(pa.int64())) for c in ("firsts", "rests", "inner")}})


def phrase_counts(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                  least: int = LEAST_COUNT, group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Counts of all words, and all phrases of two to five words that occur at least ``least`` times.

    Words: ``lang``, ``key`` and ``n``.  Phrases: also ``text``, and the keys of
    their parts: ``firsts`` and ``rests`` for each place to cut them, and
    ``inner`` for all shorter phrases in them.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit(NO_LANGUAGE))
    texts = docs.where(F.col(text_column).isNotNull()).select(
        lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.col(text_column).alias("text"))
    words = stored(texts.mapInArrow(_word_counts, "lang string, key long, n long")
                   .groupBy("lang", "key").agg(F.sum("n").alias("n")), "words")
    cell = F.col("key").bitwiseAND(F.lit(CELLS - 1)).cast("int").alias("cell")
    frequent = spark.sparkContext.broadcast(_bit_table(words.where(F.col("n") >= least).select(cell)))

    def frequent_runs(length: int, parts) -> DataFrame:
        counts = texts.mapInArrow(_run_counts(length, parts), "range int, cells array<int>, counts array<int>")
        return stored(counts.groupBy("range").applyInArrow(_frequent_cells(least), "cell int, n long"), f"runs-of-{length}")

    counted = frequent_runs(2, frequent)
    pairs = spark.sparkContext.broadcast(_bit_table(counted))
    triples = spark.sparkContext.broadcast(_bit_table(frequent_runs(3, pairs)))
    total = counted.agg(F.sum("n")).first()[0] or 0
    groups = max(1, -(-4 * total // group_suffixes))
    # A pair over this limit is split; at most 65,536 pairs can be.
    limit = max(group_suffixes // 4, total >> 16)
    crowded = counted.where(F.col("n") > limit).select("cell").toArrow()["cell"].to_numpy()
    nodes = (texts.mapInArrow(_suffixes(pairs, triples, crowded, groups), _LEAF)
             .groupBy("group").applyInArrow(_subtree(crowded, least), _NODE))
    whole = nodes.groupBy("lang", "key").agg(
        F.sum("n").alias("n"), *[F.first(c).alias(c) for c in ("text", "firsts", "rests", "inner")])
    return words, stored(whole.where(F.col("n") >= least), "phrases")


def collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang",
                 least: int = LEAST_COUNT, best: int = BEST, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    A phrase has two to five words of one piece of text, A-Z lower-cased; pieces
    end at ``.,;:!?`` and line ends.  It occurs ``a`` times among the language's
    ``n`` words.  Cut in two, its parts occur ``l`` and ``r`` times, and the score
    is 1000 * a * n / (l * r), rounded down: how much more often they meet than if
    words were drawn at random.  The cut with the lowest score counts.  A phrase
    that only occurs as part of one longer phrase is left out.

    A missing language is the value ``und``; NULL and empty texts have no words.
    Repeated rows count one by one.  Other columns are ignored.
    """
    words, phrases = phrase_counts(docs, text_column, lang_column, least, group_suffixes)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("total"))
    counts = words.where(F.col("n") >= least).select("lang", "key", "n").unionByName(phrases.select("lang", "key", "n"))

    cuts = phrases.select("lang", "key", F.col("n").alias("a"), F.posexplode(F.arrays_zip("firsts", "rests")).alias(
        "cut", "parts")).select("lang", "key", "a", "cut", "parts.firsts", "parts.rests")
    left = counts.select("lang", F.col("key").alias("firsts"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("key").alias("rests"), F.col("n").alias("r"))
    # Products of counts may pass 64 bits, so they are decimals of 38 digits.
    whole = {c: F.col(c).cast("decimal(16,0)") for c in ("a", "l", "r", "total")}
    scored = (cuts.join(left, ["lang", "firsts"]).join(right, ["lang", "rests"]).join(sizes, "lang")
              .withColumn("up", whole["a"] * whole["total"] * F.lit(1000).cast("decimal(4,0)"))
              .withColumn("down", whole["l"] * whole["r"]).withColumn("score", F.expr("up div down")))
    lowest = scored.groupBy("lang", "key").agg(F.min(F.struct("score", "cut", "l", "r", F.col("total").alias("n")))
                                               .alias("lowest"))

    longer = (phrases.select("lang", "n", F.explode("inner").alias("key"))
              .groupBy("lang", "key").agg(F.max("n").alias("longer")))
    alone = phrases.join(longer, ["lang", "key"], "left").where("longer IS NULL OR longer < n")
    found = (alone.select("lang", "key", F.col("text").alias("phrase"), F.col("n").alias("a"))
             .join(lowest, ["lang", "key"])
             .select("lang", "phrase", "a", *[f"lowest.{c}" for c in ("l", "r", "n", "score")]))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in all ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
