"""Near-duplicate texts: documents whose sets of word shingles overlap by a given share.

Each text gets MinHash samples of its shingle set.  Bands of a few samples are
the join keys that bring similar documents together; all samples together are
folded into an odd sketch, a small bitmap that holds the parity of how often
each bit was hit.  The number of bits in which two sketches differ estimates a
high similarity precisely, so pairs that only share a band by chance are
discarded without reading their texts.  What remains is confirmed on the full
shingle sets.

Texts with equal sets are one class from the start.  In a band's bucket every
member is first compared with the smallest one only, which joins a group of
copies with one comparison each.  Buckets that still hold separate components
are then compared in full, in blocks that report links and not pairs, so no link
between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.blocks import complete_runs, in_runs, meeting_blocks, only_meeting, spanning_roots
from dunlin.llm.components import component_ids
from dunlin.llm.stored import stored
from dunlin.llm.word_hashing import SPACE_SEPARATED, mix, shingle_hashes, word_blocks
from dunlin.sources.files import read_table

#: A pair at a similarity of 0.8 shares no band with a chance of 3 in a million.
BANDS, ROWS_PER_BAND = 32, 5
SAMPLES = BANDS * ROWS_PER_BAND
SKETCH_BITS = 512
#: Estimates scatter by about 0.035, so pairs this far below the threshold are never true links.
SKETCH_SLACK = 0.2
#: Members of a bucket that are compared in full with as many others at once.
BLOCK_ROWS = 256

_rng = np.random.default_rng(20240607)
_FLIPS = _rng.integers(0, 1 << 63, SAMPLES, np.uint64)
_FACTORS = _rng.integers(0, 1 << 63, SAMPLES, np.uint64) | np.uint64(1)
_SIGNATURE = "id long, shingles long, set_a long, set_b long, bands array<long>, sketch array<long>"


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has one shingle, its whole word
    sequence; a text without words has none.
    """
    for block in word_blocks(texts, SPACE_SEPARATED):
        runs = shingle_hashes(block.hashes, words)
        for start, end in zip(block.text_bounds, block.text_bounds[1:]):
            if end - start >= words:
                yield np.unique(runs[start: end - words + 1])
            else:
                yield shingle_hashes(block.hashes[start:end], max(1, int(end - start)))


def _signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Bands and odd sketches of non-empty sets."""
    joined = np.concatenate(sets)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    samples = np.empty((len(sets), SAMPLES), np.uint64)
    for k in range(SAMPLES):
        samples[:, k] = np.minimum.reduceat((joined ^ _FLIPS[k]) * _FACTORS[k], starts)
    samples = mix(samples + np.arange(SAMPLES, dtype=np.uint64))
    bands = mix((samples.reshape(len(sets), BANDS, ROWS_PER_BAND)
                 * _FACTORS[:ROWS_PER_BAND]).sum(axis=2, dtype=np.uint64))
    bits = (samples % np.uint64(SKETCH_BITS)).astype(np.int64) + np.arange(len(sets))[:, None] * SKETCH_BITS
    hits = np.bincount(bits.ravel(), minlength=len(sets) * SKETCH_BITS) & 1
    sketches = np.packbits(hits.astype(np.uint8)).view(np.int64).reshape(len(sets), -1)
    return bands.view(np.int64), sketches


def _sign(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, at = batch.column(0), [], 0
            for own in shingle_sets(batch.column(1), words):
                sets.append(own)
                if len(sets) == 256 or at + len(sets) == len(ids):
                    yield _signed(ids.slice(at, len(sets)), sets)
                    at, sets = at + len(sets), []
    return sign


def _signed(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    full = [i for i, s in enumerate(sets) if len(s)]
    bands, sketches = [None] * len(sets), [None] * len(sets)
    if full:
        for i, band, sketch in zip(full, *_signatures([sets[i] for i in full])):
            bands[i], sketches[i] = band, sketch
    sums = [[int(v.sum(dtype=np.uint64).astype(np.int64)) for v in (s, mix(s ^ _FLIPS[0]))] for s in sets]
    return pa.RecordBatch.from_arrays(
        [ids, pa.array([len(s) for s in sets], pa.int64()), *(pa.array(c, pa.int64()) for c in zip(*sums)),
         pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
        ["id", "shingles", "set_a", "set_b", "bands", "sketch"])


def _packed_sets(words: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), words)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), packed], ["id", "members"])
    return pack


def _might_link(percent: int) -> Column:
    """Whether two rows ``x`` and ``y`` can reach the threshold, by set sizes and odd sketches."""
    least = max(0.0, percent / 100 - SKETCH_SLACK)
    differing = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * SAMPLES * (1 - least)))
    bits = sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i]))
                for i in range(SKETCH_BITS // 64)), F.lit(0))
    sizes = F.least("x.shingles", "y.shingles") * 100 >= F.greatest("x.shingles", "y.shingles") * percent
    return sizes & (bits <= differing)


def _confirm(percent: int):
    @F.pandas_udf("boolean")
    def overlap(x: pd.Series, y: pd.Series) -> pd.Series:
        def enough(a: bytes, b: bytes) -> bool:
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            common = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * common >= percent * (len(a) + len(b) - common)
        return pd.Series([enough(a, b) for a, b in zip(x, y)], dtype=bool)
    return overlap


def _links_across(percent: int):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Spanning links between members of different components in each bucket, by their full sets."""
        for rows, bounds in complete_runs(batches, "band"):
            for start, end in zip(bounds, bounds[1:]):
                own = rows.iloc[start:end]
                component = own["component"].to_numpy()
                linked = _overlapping([np.frombuffer(m, np.uint64) for m in own["members"]], percent)
                linked = only_meeting(linked & (component[:, None] != component), own)
                if linked.any():
                    ids = own["id"].to_numpy()
                    yield pd.DataFrame({"a": ids[spanning_roots(linked)], "b": ids}).query("a != b")
    return compare


def _overlapping(sets: list[np.ndarray], percent: int, columns: int = 4096) -> np.ndarray:
    """Which of the sets overlap enough, for all pairs at once."""
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), columns):
        here = (column >= first) & (column < first + columns)
        holds = np.zeros((len(sets), columns), np.float32)
        holds[row[here], column[here] - first] = 1
        common += holds @ holds.T
    return 100 * common >= percent * (sizes[:, None] + sizes - common)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when 100 * |common shingles| >= percent * |all
    their shingles|; a shingle is a run of ``words`` space-separated words with
    A-Z lower-cased.  The component id is the smallest id reachable by links,
    the document's own included.  Documents that are NULL, empty or without
    words link with nothing; one with fewer words than a shingle has its whole
    word sequence as its only shingle.  Whole rows that are repeated give
    repeated rows.  Rows without an id are left out.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")) \
        .where("id IS NOT NULL")
    signed = stored(texts.mapInArrow(_sign(words), _SIGNATURE), "signatures")
    # The smallest document of each distinct set stands for all of them.
    classes = stored(signed.where("shingles > 0").groupBy("shingles", "set_a", "set_b").agg(F.min("id").alias("id")),
                     "shingle-sets")
    distinct = stored(signed.join(classes.select("id"), "id", "left_semi").dropDuplicates(["id"]), "distinct-sets")
    in_bands = distinct.select("id", F.explode("bands").alias("band"))
    shared = stored(in_bands.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("members"))
                    .where("members > 1").select("band", "first"), "bands")
    met = stored(in_bands.join(shared, "band"), "met")
    sketches = distinct.select("id", "shingles", "sketch")
    members = stored(texts.join(met.select("id").distinct(), "id", "left_semi")
                     .mapInArrow(_packed_sets(words), "id long, members binary").dropDuplicates(["id"]), "sets")

    to_first = met.where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    likely = (to_first.join(sketches.alias("x"), F.col("a") == F.col("x.id"))
              .join(sketches.alias("y"), F.col("b") == F.col("y.id")).where(_might_link(percent)).select("a", "b"))
    links = stored(likely.join(members.select(F.col("id").alias("a"), F.col("members").alias("x")), "a")
                   .join(members.select(F.col("id").alias("b"), F.col("members").alias("y")), "b")
                   .where(_confirm(percent)("x", "y")).select("a", "b"), "links")

    placed = stored(met.join(component_ids(links), "id", "left")
                    .select("id", "band", F.coalesce("component_id", "id").alias("component")), "placed")
    mixed = stored(placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low < high").select("band"), "mixed-bands")
    apart = stored(placed.join(mixed, "band", "left_semi").join(sketches, "id"), "apart")
    hopeful = stored(apart.alias("x").join(apart.alias("y"), (F.col("x.band") == F.col("y.band"))
                                           & (F.col("x.component") != F.col("y.component")) & _might_link(percent),
                                           "left_semi").select("id", "band", "component"), "hopeful")
    across = (in_runs(meeting_blocks(hopeful, "band", BLOCK_ROWS).join(members, "id"), "band")
              .mapInPandas(_links_across(percent), "a long, b long"))
    links = links.unionByName(stored(across.distinct(), "links-across"))

    found = (classes.join(component_ids(links), "id", "left")
             .select("shingles", "set_a", "set_b", F.coalesce("component_id", "id").alias("component_id")))
    return (signed.join(stored(found, "set-components"), ["shingles", "set_a", "set_b"], "left")
            .select("id", F.col("shingles").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id."""
    kept = near_duplicates(docs, id_column, text_column, words, percent).where("id = component_id")
    return docs.join(kept.select(F.col("id").alias(id_column)), id_column, "left_semi")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all ``documents`` by runs of four words, and whether each document is kept."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), words=4)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))
