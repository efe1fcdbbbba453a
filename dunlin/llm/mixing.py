"""Sampling a corpus so that sources, languages and topics reach target shares of its tokens.

The token counts of all combinations of source, language and topic form a table
whose margins are raked in turn: each step scales the probabilities of a margin's
cells so that their expected tokens match its targets, never above 1, and the
steps are repeated until all margins fit (iterative proportional fitting).

A value that has too few tokens for its target can only be kept whole.  Its target
is lowered to that, and the others share the difference, so that the targets add up
to what is wanted and can be met.

Topics are clusters of word use, fitted on all documents.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.byte_bpe import byte_bpe
from dunlin.llm.folds import uniform
from dunlin.llm.stored import stored
from dunlin.llm.token_counts import VOCABULARY, token_ids
from dunlin.llm.word_hashing import SPACE_SEPARATED, word_blocks
from dunlin.sources.files import read_table

MARGINS = ("source", "lang", "topic")
#: Without given targets, shares are the present ones to this power, which lifts small values.  Topics
#: mostly follow languages, so a stronger lift (a lower power) of all margins contradicts itself.
TEMPER = 0.85
#: Share of all tokens to keep.
KEPT_SHARE = 0.7
#: Raking ends when every expected share is this close to its target, or comes no closer.
CLOSE = 0.005
ROUNDS = 30
TOPICS = 8
#: Documents among which the first topic centres are chosen, and how often all documents move them.
FIRST_CENTRES, TOPIC_STEPS = 500, 8
_SLOTS = 64
UNKNOWN = "unknown"


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's tokens and how its words spread over hash slots, as a vector of length 1."""
    encoder = byte_bpe(VOCABULARY)
    for batch in batches:
        for block in word_blocks(batch.column(3), SPACE_SEPARATED):
            counts = np.diff(block.text_bounds)
            slots = np.repeat(np.arange(len(counts)), counts) * _SLOTS + (block.hashes % np.uint64(_SLOTS)).astype(int)
            use = np.sqrt(np.bincount(slots, minlength=len(counts) * _SLOTS).reshape(-1, _SLOTS))
            use /= np.maximum(np.linalg.norm(use, axis=1, keepdims=True), 1)
            texts = batch.column(3).slice(block.first_text, len(counts))
            tokens = [len(token_ids(encoder, text.as_py() or "")) + 1 for text in texts]
            own = [batch.column(k).slice(block.first_text, len(counts)) for k in range(3)]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(tokens, pa.int64()), pa.array(list(use.astype(np.float32)), pa.list_(pa.float32()))],
                ["id", "source", "lang", "tokens", "profile"])


def _far_apart(profiles: np.ndarray, topics: int, seed: int = 7) -> np.ndarray:
    """Some of the profiles, those far from the ones chosen before being likelier; one at zero without profiles."""
    if not len(profiles):
        return np.zeros((1, _SLOTS), np.float32)
    rng, centres = np.random.default_rng(seed), profiles[:1]
    while len(centres) < min(topics, len(profiles)):
        distance = np.clip(1 - (profiles @ centres.T).max(axis=1), 1e-9, None)
        centres = np.vstack([centres, profiles[rng.choice(len(profiles), p=distance / distance.sum())]])
    return centres


def _nearest(profiles: pa.Array, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    vectors = profiles.flatten().to_numpy().reshape(-1, _SLOTS)
    return vectors, (vectors @ centres.T).argmax(axis=1)


def _topic_sums(centres: np.ndarray):
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), _SLOTS))
        for batch in batches:
            vectors, nearest = _nearest(batch.column(0), centres)
            for k in np.unique(nearest):
                sums[k] += vectors[nearest == k].sum(axis=0)
        place = np.arange(sums.size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel())], ["place", "total"])
    return add_up


def fit_topics(profiles: DataFrame, topics: int = TOPICS) -> np.ndarray:
    """Centres of ``topics`` clusters of the unit vectors in ``profile``, by spherical k-means over all of them.

    Tasks add up their vectors, so only the sums of each cluster reach the driver.
    """
    first = profiles.select("id", "profile").orderBy(F.xxhash64("id"), "id").limit(FIRST_CENTRES).toArrow()
    centres = _far_apart(np.array(first["profile"].to_pylist(), np.float32).reshape(-1, _SLOTS), topics)
    for _ in range(TOPIC_STEPS):
        found = (profiles.select("profile").mapInArrow(_topic_sums(centres), "place int, total double")
                 .groupBy("place").agg(F.sum("total").alias("total")).toArrow())
        if not found.num_rows:
            break
        sums = np.zeros(centres.size)
        sums[found["place"].to_numpy()] = found["total"].to_numpy()
        sums = sums.reshape(-1, _SLOTS)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centres).astype(np.float32)
    return centres


def reachable(values: DataFrame, wanted: float) -> DataFrame:
    """Add ``target`` to values with ``tokens`` and ``share``: their part of ``wanted`` tokens.

    Parts are in proportion to the shares, but no value gets more than it has; what
    it lacks goes to the others.
    """
    level, room = 0.0, F.col("tokens") <= F.col("share") * F.lit(0.0)
    while True:
        full, rest = values.agg(F.sum(F.when(room, F.col("tokens"))), F.sum(F.when(~room, F.col("share")))).first()
        raised = (wanted - (full or 0)) / rest if rest else level
        if raised <= level * (1 + 1e-9):
            return values.withColumn("target", F.least(F.col("tokens"), F.col("share") * raised))
        level, room = raised, F.col("tokens") <= F.col("share") * raised


def rake(cells: DataFrame, targets: dict[str, DataFrame], start: float = KEPT_SHARE, rounds: int = ROUNDS,
         close: float = CLOSE) -> DataFrame:
    """Add ``probability`` to cells with ``tokens``, so that the expected tokens of each margin match its targets.

    ``targets`` has, for each margin column, a table of its values and their
    ``target`` in tokens.  Values without a target get no tokens.  If the margins
    contradict each other, the last one fits and the others as far as they can.
    """
    none, full, expected = F.lit(0.0), F.col("probability") >= 1, F.col("tokens") * F.col("probability")
    goals = {margin: f"_target_of_{margin}" for margin in targets}
    fitted, before = cells.withColumn("probability", F.lit(float(start))), float("inf")
    for margin, goal in goals.items():
        fitted = (fitted.join(targets[margin].select(margin, F.col("target").alias(goal)), margin, "left")
                  .withColumn(goal, F.coalesce(goal, none)))
    columns = [*cells.columns, *goals.values()]
    fitted = stored(fitted.select(*columns, "probability"), "raked")

    def compared(margin: str) -> DataFrame:
        return fitted.groupBy(margin).agg(
            F.sum(expected).alias("present"), F.sum(F.when(full, expected).otherwise(none)).alias("full"),
            F.sum("tokens").alias("all"), F.first(goals[margin]).alias("target"))
    for _ in range(rounds):
        for margin in targets:
            # Cells at 1 cannot give more, so what is missing comes from the others.
            free = F.col("present") - F.col("full")
            more = F.when(free > 0, (F.col("target") - F.col("full")) / free).otherwise(1.0)
            less = F.when(F.col("present") > 0, F.col("target") / F.col("present")).otherwise(none)
            factor = F.when(F.col("target") > F.col("present"), more).otherwise(less)
            # Each step reads the cells twice; unless they are written, the plan doubles with every margin.
            fitted = stored(fitted.join(compared(margin).select(margin, factor.alias("factor")), margin)
                            .withColumn("probability", F.least(F.lit(1.0), F.col("probability") * F.col("factor")))
                            .select(*columns, "probability"), "raked")
        misses = functools.reduce(DataFrame.unionAll, [
            compared(m).agg((F.max(F.abs(F.col("target") - F.col("present"))) / F.sum("all")).alias("miss")) for m in targets])
        miss = misses.agg(F.max("miss")).first()[0] or 0.0
        if miss < close or miss > 0.9 * before:
            break
        before = miss
    return fitted.drop(*goals.values())


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    targets: dict[str, DataFrame] | None = None, kept_share: float = KEPT_SHARE,
                    seed: int = 29) -> DataFrame:
    """One row per document: ``id``, ``source``, ``lang``, ``topic``, ``tokens``, ``probability`` and ``kept``.

    Tokens are those of ``token_counts`` plus one for the end of the text, so that empty and NULL
    texts count too.  A missing source or language is the value ``unknown``.
    The draw depends on the id and the seed only, so repeated rows share it.
    ``targets`` may give a margin's values and their ``share``; without them, shares
    are the present ones with small values lifted (see ``reachable``).  An empty
    table gives an empty result.  Rows without an id are left out.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(c) for c in MARGINS[:2]]
    profiles = stored(docs.select(F.col(id_column).cast("long").alias("id"), *columns, F.col(text_column).alias("text"))
                      .where("id IS NOT NULL").mapInArrow(
                          _profiles, "id long, source string, lang string, tokens long, profile array<float>"),
                      "profiles")
    centres = fit_topics(profiles)

    def with_topic(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic = pa.array(_nearest(batch.column(4), centres)[1].astype(str).tolist(), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], topic], ["id", "source", "lang", "tokens", "topic"])

    rows = stored(profiles.mapInArrow(with_topic, "id long, source string, lang string, tokens long, topic string"),
                  "topics")
    cells = stored(rows.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")
    wanted = kept_share * (cells.agg(F.sum("tokens")).first()[0] or 0)
    parts = {}
    for margin in MARGINS:
        values = cells.groupBy(margin).agg(F.sum("tokens").cast("double").alias("tokens"))
        if margin in (targets or {}):
            values = values.join(targets[margin].select(margin, "share"), margin)
        else:
            values = values.withColumn("share", F.pow("tokens", F.lit(TEMPER)))
        parts[margin] = stored(reachable(stored(values, "margins"), wanted), "targets")
    chances = rake(cells, parts, kept_share).select(*MARGINS, "probability")
    return (rows.join(chances, list(MARGINS))
            .select("id", *MARGINS, "tokens", "probability", (uniform("id", seed) < F.col("probability")).alias("kept")))


def sample_to_targets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The drawn rows of ``docs``, all columns kept; see ``mixed_documents``."""
    kept = mixed_documents(docs, id_column, text_column).where("kept").select(F.col("id").alias(id_column))
    return docs.join(kept, id_column, "left_semi")


def mixed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability and draw of all ``documents``."""
    return mixed_documents(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
