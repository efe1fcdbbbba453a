"""License phrases and notices in whole texts, found by diagonal voting.

Every pair of neighbouring words of every text is joined with the positions it
has in a small set of templates.  A hit at word ``p`` of a text and word ``q`` of
a template votes for the diagonal ``p - q``: all hits of one occurrence lie on
one diagonal.  Neighbouring diagonals are merged, which tolerates a word left
out or put in, and a merged span counts when it holds enough of its template.
Short phrases must be complete and unbroken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dunlin.llm.stored import stored
from dunlin.llm.word_hashing import ALPHANUMERIC, shingle_hashes, word_blocks
from dunlin.sources.files import read_table

GRAM_WORDS = 2

#: Phrases whose complete occurrences are counted, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Characteristic passages of common licenses, with their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
}

#: Share of a notice's word pairs that a span must hold, in order.
NOTICE_SHARE = 0.7
#: Words that may be missing from or added to a notice between two hits.
SHIFT = 2


def _template_rows() -> list[tuple[int, int, int, int, bool]]:
    """(gram hash, template number, position, grams in the template, whether it is a phrase)."""
    rows, templates = [], [*PHRASES, *NOTICES]
    for block in word_blocks(pa.array(templates), ALPHANUMERIC):
        for k, (start, end) in enumerate(zip(block.text_bounds, block.text_bounds[1:])):
            grams = shingle_hashes(block.hashes[start:end], GRAM_WORDS).view(np.int64).tolist()
            number = block.first_text + k
            rows += [(g, number, at, len(grams), number < len(PHRASES)) for at, g in enumerate(grams)]
    return rows


def _gram_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all neighbouring word pairs of each text, in order."""
    for batch in batches:
        for block in word_blocks(batch.column(1), ALPHANUMERIC):
            bounds = block.text_bounds
            grams = shingle_hashes(block.hashes, GRAM_WORDS).view(np.int64)
            inside = np.ones(len(grams) + GRAM_WORDS - 1, bool)
            ends = np.unique(bounds[1:])
            inside[ends[ends > 0] - 1] = False  # a pair must not reach into the next text
            counts = np.maximum(np.diff(bounds) - GRAM_WORDS + 1, 0)
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32),
                                             grams[inside[:len(grams)]])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_text, len(counts)), lists],
                                             ["id", "grams"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column(1), ALPHANUMERIC):
            counts = np.diff(block.text_bounds)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first_text, len(counts)), pa.array(counts)],
                                             ["id", "n_words"])


def license_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Places of phrases and notices: ``id``, ``label``, ``phrase`` (boolean), ``first_word``, ``score``.

    Words are numbered from 0; ``score`` is the share of the template found.
    NULL and empty texts have no places.  Repeated rows count once per row.
    Rows without an id are left out.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    # About a hundred rows, fixed by the templates above.
    templates = F.broadcast(spark.createDataFrame(
        _template_rows(), "gram long, template int, position int, grams int, phrase boolean"))
    labels = F.create_map(*[F.lit(v) for k, label in enumerate([*PHRASES.values(), *NOTICES.values()])
                            for v in (k, label)])
    hits = (texts.where("id IS NOT NULL").mapInArrow(_gram_lists, "id long, grams array<long>")
            .select("id", F.posexplode("grams").alias("at", "gram")).join(templates, "gram"))
    diagonals = (hits.groupBy("id", "template", "grams", "phrase", (F.col("at") - F.col("position")).alias("diagonal"))
                 .agg(F.count("*").alias("votes"), F.collect_set("position").alias("positions"),
                      F.min("at").alias("first")))
    whole = (diagonals.where("phrase AND size(positions) = grams")
             .select("id", labels[F.col("template")].alias("label"), "phrase", F.col("first").alias("first_word"),
                     F.lit(1.0).alias("score")))

    along = Window.partitionBy("id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT, F.lit(True))
    merged = (diagonals.where("NOT phrase").withColumn("apart", apart.cast("int"))
              .withColumn("span", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("id", "template", "grams", "phrase", "span")
              .agg(F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("found"),
                   F.min("first").alias("first_word"))
              .withColumn("score", F.col("found") / F.col("grams")).where(F.col("score") >= NOTICE_SHARE)
              .select("id", labels[F.col("template")].alias("label"), "phrase", "first_word", "score"))
    return whole.unionByName(merged)


def license_labels(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its words, phrase places and labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    phrases; ``labels`` also has the notices' labels, and ``score`` is the best
    share of a template found, 0 without any.  Labels are distinct, sorted and
    joined by commas.  See ``license_spans`` for odd rows.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    words = texts.where("id IS NOT NULL").mapInArrow(_word_counts, "id long, n_words long")

    def joined(only=None):
        label = F.col("label") if only is None else F.when(only, F.col("label"))
        return F.array_join(F.array_sort(F.collect_set(label)), ",")

    phrase = F.col("phrase")
    found = stored(license_spans(docs, id_column, text_column).groupBy("id").agg(
        F.count_if(phrase).alias("n_base"), F.min(F.when(phrase, F.col("first_word"))).alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).alias("last_word"), joined(phrase).alias("base_labels"),
        joined().alias("labels"), F.max("score").alias("score")), "license-places")
    return words.join(found, "id", "left").select(
        "id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), F.col("first_word").cast("long"),
        F.col("last_word").cast("long"), F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def license_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of all ``documents``."""
    return license_labels(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
