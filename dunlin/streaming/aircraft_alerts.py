"""Alerts for aircraft that leave late three times in a row, raised while flights arrive.

Flights arrive out of order, so a late row can end, lengthen or join runs that
already gave an alert.  Every aircraft therefore keeps its departures as keyed
state, a month at a time, with the run of late departures that each month ends
in.  An arriving flight is put in its place, its month is looked through again,
and the following months only as long as the run that reaches them has changed.
Alerts that no longer hold are taken back.

An aircraft has at most one departure a minute, so a month of state is bounded
however often its flights are sent.  Months that never change again stay in the
state store, on disk with RocksDB.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from dunlin.plans.connections import scheduled_minute
from dunlin.streaming.core import batch_partition_sink, latest_groups, run_until_caught_up

LATE_MINUTES = 15
RUN_LENGTH = 3
#: Departures that a task gathers by aircraft and month before it passes them on (about 1 MB).
ROWS_TOGETHER = 30_000

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_DEPARTURES = "tail_number string, month int, minutes array<long>, delays array<double>"
_CHANGES = "tail_number string, minute long, delay double, since long, holds boolean"

#: A run of late departures: how many (at most ``RUN_LENGTH``) and the minute of the first.
Run = tuple[int, int]
_NO_RUN: Run = (0, 0)


def find_alerts(departures: dict[int, float], run: Run) -> tuple[dict[int, tuple[float, int]], Run]:
    """Alerts among ``departures`` (delay by minute) that follow ``run``, and the run they end in.

    An alert is the delay and the first minute of its run, by the minute of the run's third departure.
    """
    alerts, (length, since) = {}, run
    for minute in sorted(departures):
        if departures[minute] < LATE_MINUTES:
            length, since = _NO_RUN
            continue
        if not length:
            since = minute
        if length == RUN_LENGTH - 1:
            alerts[minute] = (departures[minute], since)
        length = min(length + 1, RUN_LENGTH)
    return alerts, (length, since)


class LateRuns(StatefulProcessor):
    """Keeps one aircraft's departures and tells which of its alerts changed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._months = handle.getMapState("months", "month int", "minutes array<long>, delays array<double>")
        self._runs = handle.getMapState("runs", "month int", "length int, since long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        arrived: dict[int, dict[int, float]] = {}
        for _, number, minutes, delays in rows:
            month = arrived.setdefault(number, {})
            for minute, delay in zip(minutes, delays):
                month[minute] = max(delay, month.get(minute, delay))
        runs = {month[0]: tuple(run) for month, run in self._runs.iterator()}
        before, now = _NO_RUN, _NO_RUN  # the run that reaches the month, as it was and as it is
        for month in sorted({*runs, *arrived}):
            if month not in arrived and before == now:
                before = now = runs[month]
                continue
            known = dict(zip(*self._months.getValue((month,)))) if month in runs else {}
            departures = known | {minute: max(delay, known.get(minute, delay))
                                  for minute, delay in arrived.get(month, {}).items()}
            old, before = find_alerts(known, before)
            new, now = find_alerts(departures, now)
            if departures != known:
                self._months.updateValue((month,), (list(departures), list(departures.values())))
            if runs.get(month) != now:
                self._runs.updateValue((month,), now)
            for minute in sorted({*old, *new}):
                if old.get(minute) != new.get(minute):
                    delay, since = new.get(minute, old.get(minute))
                    yield Row(tail_number=key[0], minute=minute, delay=delay, since=since, holds=minute in new)

    def close(self) -> None:
        pass


def _by_month(departures: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    """One row for each aircraft and month; a single thread keeps both lists in the same order."""
    found = pa.concat_tables(departures).group_by(["tail_number", "month"], use_threads=False).aggregate(
        [("minute", "list"), ("delay_max", "list")])
    yield from found.rename_columns(["tail_number", "month", "minutes", "delays"]).to_batches()


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The departures of each batch, gathered by aircraft and month from about ``ROWS_TOGETHER`` at a time.

    Handing over a row to the keyed state costs far more than looking at the flight in
    it, and repeated flights needn't cross the shuffle.
    """
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(pa.Table.from_batches([batch]).group_by(["tail_number", "month", "minute"], use_threads=False)
                       .aggregate([("delay", "max")]))
        rows += waiting[-1].num_rows
        if rows >= ROWS_TOGETHER:
            yield from _by_month(waiting)
            waiting, rows = [], 0
    if waiting:
        yield from _by_month(waiting)


def alert_changes(flights: DataFrame) -> DataFrame:
    """A stream of alerts that began to hold, changed, or (``holds`` false) hold no longer."""
    departures = (flights.where("cancelled = 0 AND tail_number IS NOT NULL AND departure_delay IS NOT NULL")
                  .select("tail_number", (F.col("year") * 12 + F.col("month")).cast("int").alias("month"),
                          scheduled_minute().cast("long").alias("minute"), F.col("departure_delay").alias("delay")))
    return departures.mapInArrow(_combined, _DEPARTURES).groupBy("tail_number").transformWithState(
        LateRuns(), _CHANGES, "update", "none")


def run_aircraft_alerts(flights: DataFrame, sink: str, checkpoint: str) -> None:
    """Raise the alerts of arriving ``flights`` into ``sink``; a later call goes on where this one stopped."""
    conf = flights.sparkSession.conf
    before = conf.get(_STORE)
    conf.set(_STORE, _ROCKSDB)  # keyed state of several variables needs this store
    try:
        run_until_caught_up(alert_changes(flights).writeStream.outputMode("update")
                            .foreachBatch(batch_partition_sink(sink)).option("checkpointLocation", checkpoint))
    finally:
        conf.set(_STORE, before)


def read_aircraft_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts that hold now: the third late departure in a row, its delay and when the run began."""
    def time(minute: str):
        return F.expr(f"timestampadd(MINUTE, {minute}, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    return latest_groups(spark, sink, ["tail_number", "minute"]).where("holds").select(
        "tail_number", time("minute").alias("departure"), F.col("delay").alias("departure_delay"),
        time("since").alias("late_since"))


AIRCRAFT_ALERTS_SQL = """
WITH departures AS (
    SELECT tail_number, make_date(year, month, day) + to_minutes(scheduled_departure // 100 * 60
           + scheduled_departure % 100) AS departure, max(departure_delay) AS delay
    FROM flights WHERE cancelled = 0 AND tail_number IS NOT NULL AND departure_delay IS NOT NULL GROUP BY ALL),
runs AS (
    SELECT *, count(*) FILTER (WHERE delay < 15) OVER (PARTITION BY tail_number ORDER BY departure) AS run
    FROM departures),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY tail_number, run ORDER BY departure) AS place,
           min(departure) OVER (PARTITION BY tail_number, run) AS late_since
    FROM runs WHERE delay >= 15)
SELECT tail_number, departure, delay AS departure_delay, late_since FROM placed WHERE place = 3
"""
