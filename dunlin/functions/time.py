"""Calendar helpers on ``timestamp_ntz`` columns.

Filters are written as half-open ranges on the bare column so that Parquet
min/max statistics can skip row groups; ``year(ts) = 2020`` would hide the
column inside a function and read everything.  Labels are built from the
integer fields (``year``, ``month``) rather than ``date_format`` so that no
session time zone is involved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ts_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, built from its text so no time zone is involved."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def in_year(ts: Column, year: int) -> Column:
    """``ts`` falls in calendar ``year``: [Jan 1, next Jan 1)."""
    return (ts >= ts_literal(dt.datetime(year, 1, 1))) & (ts < ts_literal(dt.datetime(year + 1, 1, 1)))


def month_key(ts: Column) -> Column:
    """Year and unpadded month, e.g. ``2020-3``."""
    return F.concat_ws("-", F.year(ts).cast("string"), F.month(ts).cast("string"))


def month_label(ts: Column) -> Column:
    """Year and zero-padded month, e.g. ``2020-03``."""
    return F.concat_ws("-", F.year(ts).cast("string"), F.lpad(F.month(ts).cast("string"), 2, "0"))


def iso_weekday(d: Column) -> Column:
    """Day of week numbered Monday 1 to Sunday 7."""
    return F.weekday(d) + 1


def _seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts).cast("double")


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in minutes, negative when ``end`` precedes ``start``.

    Computed from calendar fields (days apart plus seconds of day), which do
    not depend on the session time zone; a difference of zone-aware
    timestamps would gain or lose an hour across a daylight-saving change.
    """
    seconds = F.date_diff(end, start) * 86400 + _seconds_of_day(end) - _seconds_of_day(start)
    return seconds / 60.0


def weekday_of(day: str | dt.date) -> int:
    """Monday 1 to Sunday 7, for a run date."""
    return as_date(day).isoweekday()


PICKUP_COLUMN = "tpep_pickup_datetime"
DATE_PARTITION = "dt"


def year_bounds(year: int) -> tuple[dt.datetime, dt.datetime]:
    return dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)


def day_bounds(day: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime.combine(as_date(day), dt.time())
    return start, start + dt.timedelta(days=1)


def _partition_days(df: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """On a table partitioned by the pickup date, keep only the partitions of
    ``first .. last``; other tables are returned unchanged."""
    if DATE_PARTITION not in df.columns:
        return df
    return df.where((F.col(DATE_PARTITION) >= F.lit(first)) & (F.col(DATE_PARTITION) <= F.lit(last)))


def picked_up_between(df: DataFrame, start: dt.datetime, end: dt.datetime, ts: str = PICKUP_COLUMN) -> DataFrame:
    """Rows whose pickup lies in ``[start, end)``.

    The range is on the bare column, so Parquet statistics skip row groups; on
    the date-partitioned trip fact the matching ``dt`` range is added, so whole
    partitions are pruned before any file is opened.
    """
    rows = df.where((F.col(ts) >= ts_literal(start)) & (F.col(ts) < ts_literal(end)))
    return _partition_days(rows, start.date(), (end - dt.timedelta(microseconds=1)).date())


def picked_up_at(df: DataFrame, instant: dt.datetime, ts: str = PICKUP_COLUMN) -> DataFrame:
    """Rows whose pickup equals ``instant`` exactly (partition-pruned like above)."""
    return _partition_days(df.where(F.col(ts) == ts_literal(instant)), instant.date(), instant.date())
