"""Language labels from a bidirectional gated recurrent network over bytes.

The network reads the bytes of one word forwards and backwards and gives every
byte position a probability for each language; a document's probabilities are
the mean over all its positions.  Because no state passes from word to word,
equal words have equal labels, and each distinct word of a block of texts is
read once.  The network is trained by backpropagation through time on a bounded
sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.columns import named, unused
from dunlin.llm.folds import held_out, uniform
from dunlin.llm.stored import stored
from dunlin.llm.word_hashing import byte_table, mix, word_blocks
from dunlin.sources.files import read_table

#: Documents of each language in the training sample, about.
TRAINING_DOCUMENTS = 250
STEPS, BATCH_WORDS, RATE = 500, 768, 0.01
HIDDEN = 10
#: Longer words are read in runs of this many bytes.
LONGEST_RUN = 24
UNKNOWN = "und"
#: Share of correctly labelled held-out documents whose scores lie below the one asked of a known language.
BELOW_KNOWN = 0.005
_BLOCK_BYTES = 1 << 21
_LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalpha()))


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """Per block: distinct runs as a byte matrix, their lengths, each run's distinct one, its text, and texts."""
    for block in word_blocks(texts, _LETTERS, block_bytes=_BLOCK_BYTES):
        parts = -(-(block.ends - block.starts) // LONGEST_RUN)
        word = np.repeat(np.arange(len(parts)), parts)
        part = np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = block.starts[word] + part * LONGEST_RUN
        names = block.hashes[word] + mix(part.astype(np.uint64)) * (part > 0)
        _, first, which = np.unique(names, return_index=True, return_inverse=True)
        lengths = np.minimum(block.ends[word][first] - starts[first], LONGEST_RUN)
        at = starts[first][:, None] + np.arange(LONGEST_RUN)
        inside = np.arange(LONGEST_RUN) < lengths[:, None]
        runs = np.where(inside, block.data[np.minimum(at, max(len(block.data) - 1, 0))], 0) if len(first) else \
            np.zeros((0, LONGEST_RUN), np.uint8)
        text = np.searchsorted(block.text_bounds, word, "right") - 1
        yield runs, lengths, which, text, len(block.text_bounds) - 1


class ByteTagger:
    """A bidirectional gated recurrent network that labels every byte of a word."""

    def __init__(self, labels: int, seed: int = 3):
        rng = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape).astype(np.float32)

        self.weights = {
            "in": normal(2, 256, 3 * HIDDEN) * 0.3, "state": normal(2, HIDDEN, 3 * HIDDEN) / np.sqrt(HIDDEN),
            "out": normal(2 * HIDDEN, labels) * 0.3, "bias": np.zeros(labels, np.float32)}

    def _read(self, runs: np.ndarray, active: list[int], way: int, keep: list | None) -> np.ndarray:
        """Hidden states after each byte; rows are sorted by length, so the first ``active[t]`` have a byte ``t``."""
        into, onto = self.weights["in"][way], self.weights["state"][way]
        states = np.zeros((len(active), len(runs), HIDDEN), np.float32)
        state = np.zeros((len(runs), HIDDEN), np.float32)
        for t, count in enumerate(active):
            before = state[:count]
            given, own = into[runs[:count, t]], before @ onto
            gates = 1 / (1 + np.exp(-(given[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])))
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
            state = new + update * (before - new)
            states[t, :count] = state
            if keep is not None:
                keep.append((before, update, reset, new, own[:, 2 * HIDDEN:]))
        return states

    def _positions(self, runs: np.ndarray, lengths: np.ndarray, keep: tuple | None = None):
        """Probabilities by byte position and run, and what training needs."""
        active = [int((lengths > t).sum()) for t in range(int(lengths.max(initial=0)))]
        turn = np.clip(lengths[:, None] - 1 - np.arange(len(active)), 0, None)
        forward = self._read(runs, active, 0, keep and keep[0])
        backward = self._read(np.take_along_axis(runs, turn, 1), active, 1, keep and keep[1])
        backward = backward[turn.T, np.arange(len(runs))]
        states = np.concatenate([forward, backward], axis=2)
        logits = states @ self.weights["out"] + self.weights["bias"]
        odds = np.exp(logits - logits.max(axis=2, keepdims=True))
        inside = np.arange(len(active))[:, None] < lengths
        return odds / odds.sum(axis=2, keepdims=True) * inside[:, :, None], states, active, turn

    def run_sums(self, runs: np.ndarray, lengths: np.ndarray, at_once: int = 4096) -> np.ndarray:
        """Label probabilities of each run, summed over its bytes."""
        sums = np.zeros((len(runs), len(self.weights["bias"])), np.float32)
        order = np.argsort(-lengths, kind="stable")
        for start in range(0, len(order), at_once):
            own = order[start: start + at_once]
            sums[own] = self._positions(runs[own], lengths[own])[0].sum(axis=0)
        return sums

    def gradients(self, runs: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> tuple[dict, float]:
        """Gradients of the mean cross-entropy over all positions, and its value; rows sorted by length."""
        keep = ([], [])
        odds, states, active, turn = self._positions(runs, lengths, keep)
        total, rows = lengths.sum(), np.arange(len(runs))
        right = odds[:, rows, labels]
        loss = -np.log(right[right > 0]).sum() / total
        wrong = odds.copy()
        wrong[:, rows, labels] -= (np.arange(len(active))[:, None] < lengths)
        wrong /= total
        slopes = {k: np.zeros_like(v) for k, v in self.weights.items()}
        slopes["out"] = np.tensordot(states, wrong, ((0, 1), (0, 1)))
        slopes["bias"] = wrong.sum(axis=(0, 1))
        back = wrong @ self.weights["out"].T
        for way in (0, 1):
            seen = runs if way == 0 else np.take_along_axis(runs, turn, 1)
            outer = back[:, :, :HIDDEN] if way == 0 else back[turn.T, rows, HIDDEN:]
            later, entered = np.zeros((0, HIDDEN), np.float32), []
            for t in reversed(range(len(active))):
                before, update, reset, new, own = keep[way][t]
                slope = outer[t, :active[t]].copy()
                slope[:len(later)] += later
                to_new = slope * (1 - update) * (1 - new**2)
                to_update = slope * (before - new) * update * (1 - update)
                to_reset = to_new * own * reset * (1 - reset)
                entered.append(np.hstack([to_update, to_reset, to_new]))
                own_slope = np.hstack([to_update, to_reset, to_new * reset])
                slopes["state"][way] += before.T @ own_slope
                later = slope * update + own_slope @ self.weights["state"][way].T
            read = np.concatenate([seen[:active[t], t] for t in reversed(range(len(active)))])
            slopes["in"][way] = np.stack([np.bincount(read, s, 256) for s in np.concatenate(entered).T], axis=1)
        return slopes, float(loss)


def train(texts: pa.Array, labels: np.ndarray, count: int, steps: int = STEPS, seed: int = 3) -> ByteTagger:
    """Fit a network to texts with labels 0 to ``count`` - 1, on random batches of their words."""
    tagger, rng = ByteTagger(count, seed), np.random.default_rng(seed)
    runs, lengths, owners, at = [], [], [], 0
    for distinct, sizes, which, text, number in _words(texts):
        runs.append(distinct[which])
        lengths.append(sizes[which])
        owners.append(labels[at + text])
        at += number
    runs, lengths, owners = map(np.concatenate, (runs, lengths, owners))
    if not len(runs):
        return tagger
    shares = (1 / np.maximum(np.bincount(owners, minlength=count), 1))[owners]
    picks = rng.choice(len(runs), (steps, BATCH_WORDS), p=shares / shares.sum())
    first = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    second = {k: np.zeros_like(v) for k, v in tagger.weights.items()}
    for step, pick in enumerate(picks, 1):
        pick = pick[np.argsort(-lengths[pick], kind="stable")]
        slopes, _ = tagger.gradients(runs[pick], lengths[pick], owners[pick])
        for k, slope in slopes.items():  # Adam with a falling rate
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
            tagger.weights[k] -= (RATE * (1 - step / (steps + 1)) * move).astype(np.float32)
    return tagger


def text_probabilities(tagger: ByteTagger, texts: pa.Array) -> np.ndarray:
    """Mean label probabilities over all letter positions of each text; zeros for a text without letters."""
    found = [np.zeros((0, len(tagger.weights["bias"])))]
    for runs, lengths, which, text, number in _words(texts):
        sums = tagger.run_sums(runs, lengths)[which]
        pooled = np.stack([np.bincount(text, s, number) for s in sums.T], axis=1)
        found.append(pooled / np.maximum(np.bincount(text, lengths[which], number), 1)[:, None])
    return np.concatenate(found)


def languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
              training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``id``, ``held_out``, ``lang_pred`` and ``score`` (0 to 1) of every document.

    The languages are the labels found in ``lang_column``; documents that are
    held out or have no label are not trained on.  A text that is NULL or has no
    letter gets ``und`` and a score of 0, and so does every text when no
    document has a label.  Repeated rows are labelled one by one.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                       F.col(lang_column).cast("string").alias("lang"))
    usable = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out("id"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return rows.select("id", held_out("id").alias("held_out"), F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"))
    names = sorted(counts)
    share = F.create_map(*[F.lit(v) for k in names for v in (k, min(1.0, training_documents / counts[k]))])
    sample = (usable.where(uniform("id", 17) < share[F.col("lang")]).orderBy("id").select("text", "lang")
              .toArrow().combine_chunks())
    labels = np.array([names.index(v) for v in sample["lang"].to_pylist()], np.int64)
    texts = sample["text"].combine_chunks() if sample.num_rows else pa.array([], pa.string())
    model = docs.sparkSession.sparkContext.broadcast(train(texts, labels, len(names)))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = text_probabilities(model.value, batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(np.array(names, object)[odds.argmax(axis=1)], pa.string()),
                 pa.array(odds.max(axis=1).astype(np.float64))], ["id", "readable", "lang_pred", "score"])

    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (rows.select("id", "text", readable.alias("readable"))
            .mapInArrow(label, "id long, readable boolean, lang_pred string, score double")
            .select("id", held_out("id").alias("held_out"),
                    F.when(F.col("readable"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                    F.when(F.col("readable"), F.col("score")).otherwise(0.0).alias("score")))


def in_known_languages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose text is in one of the labelled languages; a missing label is filled in.

    A text in another language gets a low score from the network.  The least
    score asked for is one that nearly all held-out documents with a correct
    label reach; a document whose label the network confirms stays whatever its
    score.  Without such documents every text with a letter stays.  Rows without
    an id are left out.
    """
    found = stored(languages(docs, id_column, text_column, lang_column), "languages")
    given = docs.where(F.col(lang_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"),
                                                              F.col(lang_column).alias("lang_pred")).distinct()
    least = (found.where("held_out").join(given, ["id", "lang_pred"], "left_semi")
             .agg(F.percentile_approx("score", BELOW_KNOWN, 10_000)).first()[0]) or 0.0
    own, label, score = (unused(docs, name) for name in ("known_id", "known_lang", "known_score"))
    best = found.groupBy(F.col("id").alias(own)).agg(F.max_by("lang_pred", "score").alias(label),
                                                     F.max("score").alias(score))
    known = (F.col(score) >= least) | F.coalesce(F.col(label) == F.col(lang_column), F.lit(False))
    filled = F.coalesce(F.col(lang_column), F.nullif(F.col(label), F.lit(UNKNOWN)))
    return (docs.where(F.col(text_column).rlike(r"\p{L}"))
            .join(best, F.col(id_column).cast("long") == F.col(own)).where(known)
            .select(*[filled.alias(c) if c == lang_column else named(c) for c in docs.columns]))


def languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all ``documents``."""
    return languages(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
