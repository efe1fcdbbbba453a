"""Aggregate expressions that stay defined on degenerate groups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(x: str, y: str) -> Column:
    """Pearson correlation over rows where both values are present.

    NULL, not an error or NaN, when fewer than two such rows exist or either
    column is constant over them.  Built from the mergeable regression sums,
    so it aggregates partially before the shuffle like any other sum.
    """
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    sxy = F.regr_sxy(F.col(y), F.col(x))
    denom = F.sqrt(sxx * syy)
    return F.when(denom > 0, sxy / denom)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator)