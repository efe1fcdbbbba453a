"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents that stay,
with all their columns; the last one returns the packed pieces.  ``run`` writes
every stage's result to the shared checkpoint folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dunlin.llm.columns import like
from dunlin.llm.exact_duplicates import drop_exact_duplicates
from dunlin.llm.language import in_known_languages
from dunlin.llm.mixing import sample_to_targets
from dunlin.llm.near_duplicates import drop_near_duplicates
from dunlin.llm.packing import packed_documents
from dunlin.llm.stored import stored
from dunlin.sources.files import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a recognised language, missing labels filled in; rows without an id go too."""
    return in_known_languages(docs)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    return like(drop_exact_duplicates(docs), docs)


def keep_dissimilar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    return like(drop_near_duplicates(docs), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which small sources, languages and topics have more weight."""
    return like(sample_to_targets(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens placed in sequences of 1024."""
    return packed_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_dissimilar_texts),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
