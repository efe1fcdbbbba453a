"""Data-quality analyzers computed in one pass.

An analyzer names a metric of a table: its size, the completeness of a
column, the number of distinct values of a column, or the compliance of the
rows with a SQL predicate.  ``analyze`` turns any list of analyzers into a
single aggregation over the table (one scan, partial aggregation before the
shuffle) and returns one row per metric in the long format
``(entity, instance, name, value)``.

Compliance predicates in the reports here describe *violations*, so a healthy
table scores 0.  A predicate that evaluates to NULL counts as not true.  A
ratio over an empty table is NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["entity", "instance", "name", "value"]


@dataclass(frozen=True)
class Size:
    """Number of rows."""

    def metric(self) -> tuple[str, str, str]:
        return ("Dataset", "*", "Size")

    def expression(self) -> Column:
        return F.count(F.lit(1)).cast("double")


@dataclass(frozen=True)
class Completeness:
    """Share of rows where ``column`` is not NULL."""
    column: str

    def metric(self) -> tuple[str, str, str]:
        return ("Column", self.column, "Completeness")

    def expression(self) -> Column:
        return F.try_divide(F.count(F.col(self.column)), F.count(F.lit(1))).cast("double")


@dataclass(frozen=True)
class CountDistinct:
    """Exact number of distinct non-NULL values of ``column``."""
    column: str

    def metric(self) -> tuple[str, str, str]:
        return ("Column", self.column, "CountDistinct")

    def expression(self) -> Column:
        return F.count_distinct(F.col(self.column)).cast("double")


@dataclass(frozen=True)
class Compliance:
    """Share of all rows for which the SQL ``predicate`` is true."""
    label: str
    predicate: str

    def metric(self) -> tuple[str, str, str]:
        return ("Column", self.label, "Compliance")

    def expression(self) -> Column:
        return F.try_divide(F.count_if(F.expr(self.predicate)), F.count(F.lit(1))).cast("double")


def analyze(df: DataFrame, analyzers: list) -> DataFrame:
    """Run all ``analyzers`` in one aggregation; one output row per metric.

    A column an analyzer names must exist: a typo fails the job instead of
    producing an empty metric.
    """
    for a in analyzers:
        column = getattr(a, "column", None)
        if column is not None and column not in df.columns:
            raise ValueError(f"no column {column!r} to analyze")
    values = df.agg(*[a.expression().alias(f"m{i}") for i, a in enumerate(analyzers)])
    rows = [
        F.struct(F.lit(e).alias("entity"), F.lit(i).alias("instance"), F.lit(n).alias("name"),
                 F.col(f"m{k}").alias("value"))
        for k, (e, i, n) in enumerate(a.metric() for a in analyzers)
    ]
    return values.select(F.inline(F.array(*rows)))


def standard_report(df: DataFrame, columns: list[str], distinct_column: str,
                    rules: list[tuple[str, str]]) -> DataFrame:
    """Size, completeness of ``columns``, distinct count of one column and rule compliance.

    ``rules`` are ``(label, predicate)`` pairs; when a label is itself the
    predicate, pass it twice.
    """
    analyzers: list = [Size()]
    analyzers += [Completeness(c) for c in columns]
    analyzers.append(CountDistinct(distinct_column))
    analyzers += [Compliance(label, predicate) for label, predicate in rules]
    return analyze(df, analyzers)


def report_sql(table: str, columns: list[str], distinct_column: str, rules: list[tuple[str, str]]) -> str:
    """The same report as ``standard_report``, stated in plain SQL over ``table``."""
    def q(text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    parts = [f"SELECT 'Dataset' AS entity, '*' AS instance, 'Size' AS name, CAST(count(*) AS DOUBLE) AS value FROM {table}"]
    parts += [f"SELECT 'Column', {q(c)}, 'Completeness', "
              f"CASE WHEN count(*) > 0 THEN count({c}) / count(*) END FROM {table}" for c in columns]
    parts.append(f"SELECT 'Column', {q(distinct_column)}, 'CountDistinct', "
                 f"CAST(count(DISTINCT {distinct_column}) AS DOUBLE) FROM {table}")
    parts += [f"SELECT 'Column', {q(label)}, 'Compliance', "
              f"CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {predicate})) / count(*) END FROM {table}"
              for label, predicate in rules]
    return "\nUNION ALL\n".join(parts)
