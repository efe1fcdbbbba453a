"""Identical texts, found by progressive refinement.

Texts of different lengths differ, and so do texts with different beginnings.
Rows are therefore grouped by length, then by a hash of their first characters,
and only the rows of groups that still have several members are hashed in full.

The surviving groups are marked in a bit table of fixed size, which every task
gets, so each text is judged and hashed where it is read and never moves between
machines.  Two groups may share a bit; then a few unique texts are hashed for
nothing.  Groups are only ever counted and joined, never gathered, so a text
with very many copies is one hot join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.llm.stored import stored
from dunlin.sources.files import read_table

PREFIX_CHARACTERS = 256
#: Bits for surviving groups, 64 to a row: at most 262,144 rows are broadcast.
GROUP_BITS = 1 << 24


def _with_survival(rows: DataFrame, survivors: DataFrame) -> DataFrame:
    """Add ``survives``: whether the bit of a row's ``length`` and ``prefix`` is set for ``survivors``."""
    bit = F.pmod(F.xxhash64("length", "prefix"), F.lit(GROUP_BITS))
    word, place = F.shiftright(bit, 6).alias("word"), (bit % 64).cast("int").alias("place")
    words = stored(survivors.select(word, place).groupBy("word")
                   .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("bits")), "surviving-groups")
    return (rows.select("*", word, place).join(F.broadcast(words), "word", "left")
            .withColumn("survives", F.coalesce(F.getbit("bits", "place") == 1, F.lit(False)))
            .drop("word", "place", "bits"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size`` and ``copies``.

    Of equal texts the row with the largest id stays; ``keep_id`` names it and
    ``group_size`` counts the rows with that text.  A NULL text counts as an
    empty one.  ``copies`` is 1 unless a whole row is repeated: such rows share
    one result row and count one by one in ``group_size``.  Rows without an id
    are left out.  Other columns are ignored.
    """
    texts = (docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
             .where("id IS NOT NULL")
             .select("*", F.octet_length("text").alias("length"),
                     F.xxhash64(F.left("text", F.lit(PREFIX_CHARACTERS))).alias("prefix")))
    keys = stored(texts.drop("text"), "text-keys")
    lengths = stored(keys.groupBy("length").count().where("count > 1").select("length"), "text-lengths")
    prefixes = (keys.join(lengths, "length", "left_semi").groupBy("length", "prefix").count()
                .where("count > 1").select("length", "prefix"))
    survivors = stored(prefixes, "text-prefixes")

    hashed = stored(_with_survival(texts, survivors).where("survives")
                    .select("id", F.sha2("text", 256).alias("hash"))
                    .groupBy("id", "hash").agg(F.count("*").alias("copies")), "text-hashes")
    groups = stored(hashed.groupBy("hash").agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size")),
                    "text-groups")
    grouped = hashed.join(groups, "hash").select("id", "keep_id", "group_size", "copies")
    one = F.lit(1).cast("long")
    alone = (_with_survival(keys, survivors).where("NOT survives")
             .select("id", F.col("id").alias("keep_id"), one.alias("group_size"), one.alias("copies")))
    return grouped.unionByName(alone)


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text, all columns kept; see ``exact_duplicates``."""
    staying = stored(exact_duplicates(docs, id_column, text_column).where("id = keep_id")
                     .select(F.col("id").alias(id_column), "copies"), "distinct-texts")
    once, repeated = staying.where("copies = 1"), staying.where("copies > 1")
    return (docs.join(once.select(id_column), id_column, "left_semi")
            .unionByName(docs.join(repeated.select(id_column), id_column, "left_semi").dropDuplicates([id_column])))


def exact_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of all ``documents`` repeat another's text, with each text's SHA-256."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hashes = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    found = exact_duplicates(docs).withColumnRenamed("id", "doc_id")
    return (found.join(hashes, "doc_id")
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    "text_sha256"))


#: The same result in SQL over a view ``documents``.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
