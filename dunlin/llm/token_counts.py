"""Token counts of whole texts, however long.

A long text is encoded in overlapping chunks, each with the offsets of its
tokens.  Two neighbouring chunks are spliced at a place in their overlap where
both start a token and where the encoding cannot depend on what lies further
away: before a single space between two other characters, which the split
pattern always attaches to the word after it.  When an overlap has no such
place, it is widened, in the end to the whole text.  The spliced ids are those
of the text encoded at once, but one call never sees more than a chunk of
ordinary text.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.byte_bpe import ByteBpe, byte_bpe
from dunlin.sources.files import read_table

VOCABULARY = "byte_bpe_50k.json"
CHUNK_CHARACTERS = 16_384
OVERLAP_CHARACTERS = 256
_STABLE = re.compile(r"(?<=\S) (?=\S)")


def _tokens_before(encoder: ByteBpe, ids: np.ndarray, text: str) -> int | None:
    """How many of ``ids`` make up ``text``, if a token ends there."""
    ends = np.cumsum(encoder.token_bytes[ids])
    size = len(text.encode())
    at = int(np.searchsorted(ends, size))
    return at + 1 if at < len(ends) and ends[at] == size else None


def token_ids(encoder: ByteBpe, text: str, chunk: int = CHUNK_CHARACTERS,
              overlap: int = OVERLAP_CHARACTERS) -> np.ndarray:
    """Ids of ``text``, spliced from chunks when it is longer than one."""
    start, end = 0, min(chunk, len(text))
    ids, spliced = encoder.ids(text[:end]), []
    while end < len(text):
        width, seam = overlap, None
        while seam is None and width < end - start:
            next_start, next_end = end - width, min(end - width + max(chunk, 2 * width), len(text))
            place = _STABLE.search(text, next_start + 1, end - 1)
            if place:
                next_ids = encoder.ids(text[next_start:next_end])
                left = _tokens_before(encoder, ids, text[start:place.start()])
                right = _tokens_before(encoder, next_ids, text[next_start:place.start()])
                seam = None if left is None or right is None else (left, right)
            width *= 2
        if seam is None:  # no place to cut: the chunk itself grows
            end = min(start + 2 * (end - start), len(text))
            ids = encoder.ids(text[start:end])
            continue
        spliced.append(ids[:seam[0]])
        start, end, ids = place.start(), next_end, next_ids[seam[1]:]
    return np.concatenate([*spliced, ids])


def token_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 vocabulary: str = VOCABULARY, limit: int = 512) -> DataFrame:
    """``id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) of each row.

    A NULL text counts as empty and has no tokens.  Rows are kept as they are,
    repeated ones and those without an id included.  Other columns are ignored.
    """
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoder = byte_bpe(vocabulary)
        return texts.map(lambda text: len(token_ids(encoder, text))).astype("int64")

    text = F.coalesce(F.col(text_column), F.lit(""))
    return (docs.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
                        count(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all ``documents``."""
    return token_counts(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
