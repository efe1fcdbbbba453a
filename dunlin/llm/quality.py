"""A learned quality score: logistic regression on hashed word n-grams.

Words are runs of letters and digits or runs of punctuation, case kept.  Single
words and pairs of neighbours are hashed to the slots of one weight vector; a
word that repeats the one before it goes to one common slot, whatever the word.
Training is follow-the-regularised-leader with per-slot learning rates, which
leaves most weights at exactly zero.  It runs on a bounded sample of labelled
texts; scoring is a sparse dot product over every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.folds import held_out
from dunlin.llm.word_hashing import mix, word_blocks
from dunlin.sources.files import read_table

SLOTS = 1 << 20
REPEATED_WORD = 0
#: Labelled texts used for training; more change the held-out accuracy little.
TRAINING_TEXTS = 4000
EPOCHS = 3
#: Step size, its offset, and the weights of the absolute and squared penalties.
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.05, 0.1
#: Texts with at least this score count as good.
GOOD_SCORE = 0.3

_BYTES = np.arange(256, dtype=np.uint8)
_KINDS = np.full(256, 2, np.uint8)
_KINDS[:33] = 0
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1


def _slots(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of texts as the slots of their n-grams and the bounds of each text in them."""
    for block in word_blocks(texts, _BYTES, _KINDS):
        words, bounds = block.hashes, block.text_bounds
        pairs = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]) % np.uint64(SLOTS - 1) + np.uint64(1)
        pairs[words[:-1] == words[1:]] = REPEATED_WORD
        slots = np.empty(2 * len(words), np.int64)
        slots[0::2] = words % np.uint64(SLOTS - 1) + np.uint64(1)
        slots[2::2][words[:-1] == words[1:]] = REPEATED_WORD
        slots[1:-1:2] = pairs
        # The pair after a text's last word would reach into the next text: it counts as the word again.
        last = bounds[1:][np.diff(bounds) > 0] - 1
        slots[2 * last + 1] = slots[2 * last]
        yield slots, 2 * bounds


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = EPOCHS, seed: int = 5) -> tuple[np.ndarray, float]:
    """Weights and bias of the model; without both labels, zeros and the only label's side."""
    share = float(labels.mean()) if len(labels) else 0.5
    bias = float(np.log((share + 1e-3) / (1 - share + 1e-3)))
    z, n = np.zeros(SLOTS), np.zeros(SLOTS)
    rows = [np.unique(slots[a:b], return_counts=True)
            for slots, bounds in _slots(texts) for a, b in zip(bounds, bounds[1:])]
    rng = np.random.default_rng(seed)
    if 0 < share < 1:
        for _ in range(epochs):
            for i in rng.permutation(len(rows)):
                slots, counts = rows[i]
                if not len(slots):
                    continue
                x = counts / np.sqrt(counts.sum())
                weight = _weights(z[slots], n[slots])
                gradient = (_sigmoid(bias + weight @ x) - labels[i]) * x
                rate = (np.sqrt(n[slots] + gradient**2) - np.sqrt(n[slots])) / ALPHA
                z[slots] += gradient - rate * weight
                n[slots] += gradient**2
    return _weights(z, n).astype(np.float32), bias


def _weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0, -(z - np.sign(z) * L1) / ((BETA + np.sqrt(n)) / ALPHA + L2))


def score(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """The probability of a good label for each text; a text without words gets the labels' base rate."""
    found = []
    for slots, bounds in _slots(texts):
        sums = np.append(0, np.cumsum(weights[slots], dtype=np.float64))
        found.append((sums[bounds[1:]] - sums[bounds[:-1]]) / np.sqrt(np.maximum(np.diff(bounds), 1)))
    return _sigmoid(bias + np.concatenate(found)) if found else np.zeros(0)


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "quality", training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (0 or 1) of every document.

    ``labels`` holds 0 or 1 for some ids; rows with another or no label are
    ignored.  Held-out documents are never trained on.  A NULL text is empty.
    Repeated rows are scored one by one.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sample = (labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & ~held_out("id")).orderBy(F.xxhash64("id"), "id")
              .limit(training_texts))
    # At most ``training_texts`` ids, so the sample is broadcast and its texts fit the driver.
    training = texts.join(F.broadcast(sample), "id").orderBy("id").select("text", "label").toArrow().combine_chunks()
    text = training["text"].combine_chunks() if training.num_rows else pa.array([], pa.string())
    weights, bias = fit(text, training["label"].to_numpy())
    model = docs.sparkSession.sparkContext.broadcast((weights, bias))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(batch.column(1), *model.value))],
                                             ["id", "score"])

    return (texts.mapInArrow(scored, "id long, score double")
            .select("id", held_out("id").alias("held_out"), "score",
                    (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")))


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from ``labels``."""
    found = quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return found.withColumnRenamed("id", "doc_id")
