"""Data quality of the product catalogue: the metric report, validations, quarantine.

The catalogue is a snapshot of products (``products``).  The quality job
measures and never rejects: it reports metrics, lists reused ids and writes
the rows that break a rule to a quarantine beside the report.  Every job here
is one scan of the snapshot with partial aggregation; the quarantine is a
narrow ``explode`` with no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlin.operators.dedup import count_copies
from dunlin.operators.joins import guarded_broadcast
from dunlin.operators.keys import minimal_determinants
from dunlin.operators.quality import report_sql, standard_report
from dunlin.operators.similar_names import pairs_within_edits
from dunlin.session import work_path
from dunlin.sources.files import read_table, write_and_keep
from dunlin.sources.schemas import PRODUCT_COLUMNS

# The catalogue's violation rules as (label, predicate).  The labels are the
# report's established metric names, including the misspelt one with two spaces.
CATALOG_RULES = [
    ("discount less than 0", "discount < 0"),
    ("discount great  than 100", "discount > 100"),
    ("available_count less than 0", "available_count < 0"),
    ("preorder_count less than 0", "preorder_count < 0"),
]


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def quality_report(products: DataFrame) -> DataFrame:
    """The fifteen metrics: size, completeness of the nine columns, distinct ids and
    the four rule-violation shares, from one aggregation."""
    return standard_report(products, PRODUCT_COLUMNS, "id", CATALOG_RULES)


def quality_report_job(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    report = quality_report(_products(spark, data_dir))
    return write_and_keep(report, report_dir or work_path(spark, "reports", "catalog_quality"), "overwrite")


QUALITY_REPORT_SQL = report_sql("products", PRODUCT_COLUMNS, "id", CATALOG_RULES)


def duplicate_ids(products: DataFrame) -> DataFrame:
    """Non-NULL ids used by more than one row: rows, and distinct full rows."""
    copies = count_copies(products.select(*PRODUCT_COLUMNS).where(F.col("id").isNotNull()))
    per_id = copies.groupBy("id").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_id.where(F.col("rows") > 1).select("id", F.col("rows").cast("bigint"), "distinct_rows")


def duplicate_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_ids(_products(spark, data_dir))


DUPLICATE_IDS_SQL = """
SELECT id, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM products WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY id HAVING sum(copies) > 1
"""


def rule_violations(products: DataFrame) -> DataFrame:
    """One row per product row and rule it breaks: the product columns plus the rule label."""
    broken = F.filter(F.array(*[F.when(F.expr(predicate), F.lit(label)) for label, predicate in CATALOG_RULES]),
                      lambda x: x.isNotNull())
    return products.select(*PRODUCT_COLUMNS, F.explode(broken).alias("rule"))


def rule_violations_job(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The quarantine, written beside the quality report."""
    out = rule_violations(_products(spark, data_dir))
    return write_and_keep(out, quarantine_dir or work_path(spark, "reports", "catalog_quarantine"), "overwrite")


RULE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT {', '.join(PRODUCT_COLUMNS)}, '{label}' AS rule FROM products WHERE {predicate}"
    for label, predicate in CATALOG_RULES)


def quality_by_type(products: DataFrame) -> DataFrame:
    """Per type as stored: rows, share with a price, share with a discount outside 0-100."""
    bad = (F.col("discount") < 0) | (F.col("discount") > 100)
    return products.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count("price") / F.count(F.lit(1))).alias("price_completeness"),
        (F.count_if(bad) / F.count(F.lit(1))).alias("bad_discount_share"))


def quality_by_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_by_type(_products(spark, data_dir))


QUALITY_BY_TYPE_SQL = """
SELECT type, count(*) AS rows, count(price) / count(*) AS price_completeness,
       (count(*) FILTER (WHERE discount < 0 OR discount > 100)) / count(*) AS bad_discount_share
FROM products GROUP BY type
"""


def normalized_type(col: str = "type"):
    """Type with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))


def type_counts(products: DataFrame) -> DataFrame:
    """Rows and distinct ids per normalised type (case and surrounding blanks ignored)."""
    return products.groupBy(normalized_type().alias("type_norm")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"))


def type_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_counts(_products(spark, data_dir))


TYPE_COUNTS_SQL = r"""
SELECT lower(regexp_replace(type, '^\s+|\s+$', '', 'g')) AS type_norm, count(*) AS rows,
       count(DISTINCT id) AS distinct_ids
FROM products GROUP BY 1
"""


def price_by_label(products: DataFrame) -> DataFrame:
    """Per brand label: rows, rows with a positive price, and mean, smallest and
    largest positive price."""
    positive = F.when(F.col("price") > 0, F.col("price"))
    return products.groupBy("label").agg(
        F.count(F.lit(1)).alias("products"), F.count(positive).alias("priced"),
        F.avg(positive).alias("avg_price"), F.min(positive).alias("min_price"), F.max(positive).alias("max_price"))


def price_by_label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_by_label(_products(spark, data_dir))


PRICE_BY_LABEL_SQL = """
SELECT label, count(*) AS products, count(*) FILTER (WHERE price > 0) AS priced,
       avg(price) FILTER (WHERE price > 0) AS avg_price, min(price) FILTER (WHERE price > 0) AS min_price,
       max(price) FILTER (WHERE price > 0) AS max_price
FROM products GROUP BY label
"""


def price_outliers(products: DataFrame, k: float = 1.5, accuracy: int = 10_000) -> DataFrame:
    """Rows whose positive price lies outside ``[Q1 - k*IQR, Q3 + k*IQR]`` of its type
    as stored (NULL type is a group), with the type's quartiles.

    Quartiles come from mergeable quantile summaries (rank error at most
    ``1/accuracy``), one small row per type, broadcast back after its size is
    checked; a type with a third of the catalogue costs no more than any other.
    """
    priced = products.where(F.col("price") > 0)
    q = F.percentile_approx("price", [0.25, 0.75], accuracy)
    bounds = (priced.groupBy(F.col("type").alias("b_type")).agg(q.alias("q"))
              .select("b_type", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")))
    joined = priced.join(guarded_broadcast(bounds), F.col("type").eqNullSafe(F.col("b_type")))
    iqr = F.col("q3") - F.col("q1")
    outside = (F.col("price") < F.col("q1") - k * iqr) | (F.col("price") > F.col("q3") + k * iqr)
    return joined.where(outside).select(*PRODUCT_COLUMNS, "q1", "q3")


def price_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_outliers(_products(spark, data_dir))


# --------------------------------------------------------------------------
# Names that differ by typing errors, and keys


def same_item_names(products: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of catalogue names at most ``edits`` typing errors apart, with the rows of each.

    Names are compared in lower case, without blanks at the ends and with single
    blanks inside.
    """
    name = F.trim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    names = products.where(F.col("name").isNotNull()).groupBy(name.alias("name")).agg(F.count("*").alias("rows"))
    pairs = pairs_within_edits(names, "name", edits)
    return (pairs.join(names.select(F.col("name").alias("a"), F.col("rows").alias("rows_a")), "a")
            .join(names.select(F.col("name").alias("b"), F.col("rows").alias("rows_b")), "b")
            .select(F.col("a").alias("name_a"), F.col("b").alias("name_b"), "edits", "rows_a", "rows_b"))


def same_item_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return same_item_names(_products(spark, data_dir))


def key_discovery(products: DataFrame) -> DataFrame:
    """The smallest column sets that identify a row (``determines`` is ``*``) or determine another column."""
    found = [(",".join(d), c or "*") for d, c in minimal_determinants(products)]
    return products.sparkSession.createDataFrame(found, "determinant string, determines string")


def key_discovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_discovery(_products(spark, data_dir))
