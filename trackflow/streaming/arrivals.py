"""Newly connected devices on a stream, with state and timers kept by Spark.

Two steps follow each other. The first holds the periods in which each device was
connected. A period begins with an arrival; a late record can move its beginning or
join two periods, which takes arrivals back. The second holds the arrivals of each
protocol and their running total. Both give what has changed at once, in the trigger
that read the records, so a total never waits for later data. Records later than the
allowance are left out.

State is dropped once no record that is still allowed can change it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import islice

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from trackflow.defaults import BATCH_WIDTH_S, DEVICE_TIMEOUT_S, PROTOCOL_TIMEOUT_S
from trackflow.functions.columns import batch_time

ARRIVAL_CHANGES = "at timestamp, change int, batch_time long, id int, protocol string, topic string, partition int, offset long"
TOTAL_CHANGES = "protocol string, batch_time long, total long"
PERIODS = "periods array<struct<start: bigint, last: bigint, topic: string, partition: int, offset: bigint, protocol: string>>"
TOTALS = "batches array<struct<batch_time: bigint, n: bigint>>, before bigint, total bigint"
ROWS_AT_ONCE = 10_000

# Spark prepares a stateful step in a process that does not see files added with addPyFile,
# so the processors travel with their code instead of an import of this module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def joined_periods(periods: list[tuple], timeout: int) -> list[tuple]:
    """Join periods (start, last, position and protocol at the start) that are at most ``timeout`` apart."""
    joined: list[tuple] = []
    for period in sorted(periods, key=lambda p: (p[0], *p[2:5])):
        if joined and period[0] - joined[-1][1] <= timeout:
            joined[-1] = (joined[-1][0], max(joined[-1][1], period[1]), *joined[-1][2:])
        else:
            joined.append(period)
    return joined


class ConnectedPeriods(StatefulProcessor):
    """Per device, the arrivals that its new readings add (change 1) or take back (-1)."""

    def __init__(self, timeout: int):
        self.timeout = timeout

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("periods", PERIODS)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        state = self.state.get()
        old = [tuple(p) for p in state[0]] if state else []
        new = old
        while part := [(now, now, topic, partition, offset, protocol) for _, now, _, protocol, topic, partition, offset in islice(rows, ROWS_AT_ONCE)]:
            new = joined_periods([*new, *part], self.timeout)
        if not old:
            self.handle.registerTimer((new[-1][1] + self.timeout + 1) * 1000)
        self.state.update((new,))
        arrivals = lambda periods: {(p[0], *p[2:]) for p in periods}
        changes = [(-1, a) for a in arrivals(old) - arrivals(new)] + [(1, a) for a in arrivals(new) - arrivals(old)]
        for change, (start, topic, partition, offset, protocol) in changes:
            at = datetime.fromtimestamp(start, timezone.utc)
            yield Row(at=at, change=change, batch_time=start, id=key[0], protocol=protocol, topic=topic, partition=partition, offset=offset)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        now = timerValues.getCurrentWatermarkInMs()
        open_periods = [tuple(p) for p in self.state.get()[0] if (p[1] + self.timeout + 1) * 1000 > now]
        if open_periods:
            self.state.update((open_periods,))
            self.handle.registerTimer((open_periods[-1][1] + self.timeout + 1) * 1000)
        else:
            self.state.clear()
        return iter([])

    def close(self) -> None:
        pass


def running_totals(batches: dict[int, int], before: int | None, total: int, timeout: int) -> dict[int, int]:
    """The total after each batch, from the total after batch ``before``; it restarts after more than ``timeout``."""
    totals = {}
    for now in sorted(batches):
        total = batches[now] + (total if before is not None and now - before <= timeout else 0)
        totals[now], before = total, now
    return totals


class ProtocolTotals(StatefulProcessor):
    """Per protocol, the running totals that changed arrivals change; 0 where none is left."""

    def __init__(self, timeout: int):
        self.timeout = timeout

    def init(self, handle) -> None:
        self.handle = handle
        self.state = handle.getValueState("totals", TOTALS)

    def _read(self) -> tuple[dict[int, int], int | None, int]:
        batches, before, total = self.state.get() or ([], None, 0)
        return {b[0]: b[1] for b in batches}, before, total

    def _keep(self, batches: dict[int, int], before: int | None, total: int, watermark_s: int) -> None:
        """Fold batches that can't change any more into one total."""
        closed = {t: n for t, n in batches.items() if t < watermark_s}
        if closed:
            before, total = max(running_totals(closed, before, total, self.timeout).items())
        self.state.update(([(t, n) for t, n in sorted(batches.items()) if t not in closed], before, total))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        batches, before, total = self._read()
        if not self.state.exists():
            self.handle.registerTimer(timerValues.getCurrentWatermarkInMs() + (self.timeout + 1) * 1000)
        old = running_totals(batches, before, total, self.timeout)
        for row in rows:
            batches[row.batch_time] = batches.get(row.batch_time, 0) + row.change
        batches = {t: n for t, n in batches.items() if n}
        new = running_totals(batches, before, total, self.timeout)
        self._keep(batches, before, total, timerValues.getCurrentWatermarkInMs() // 1000)
        protocol = key[0][1:] if key[0] else None
        for now in sorted(old.keys() | new.keys()):
            if old.get(now) != new.get(now):
                yield Row(protocol=protocol, batch_time=now, total=new.get(now, 0))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        batches, before, total = self._read()
        last = max([*batches, *([] if before is None else [before])], default=0)
        now = timerValues.getCurrentWatermarkInMs()
        if (last + self.timeout + 1) * 1000 > now:
            self._keep(batches, before, total, now // 1000)
            self.handle.registerTimer((last + self.timeout + 1) * 1000)
        else:
            self.state.clear()
        return iter([])

    def close(self) -> None:
        pass


def arrival_changes(readings: DataFrame, lateness_s: int, width_s: int = BATCH_WIDTH_S, device_timeout_s: int = DEVICE_TIMEOUT_S) -> DataFrame:
    """Arrivals that a stream of readings adds and takes back, with the position of their first reading."""
    now = batch_time("timestamp", width_s)
    rows = readings.select(F.timestamp_seconds(now).alias("at"), now.alias("batch_time"), "id", "protocol", "topic", "partition", "offset")
    return (
        rows.withWatermark("at", f"{lateness_s + width_s} seconds")
        .groupBy("id")
        .transformWithState(ConnectedPeriods(device_timeout_s), ARRIVAL_CHANGES, "Append", "EventTime", eventTimeColumnName="at")
    )


def total_changes(arrivals: DataFrame, protocol_timeout_s: int = PROTOCOL_TIMEOUT_S) -> DataFrame:
    """Running totals per protocol and batch that changed arrivals change."""
    keyed = arrivals.withColumn("key", F.coalesce(F.concat(F.lit("p"), "protocol"), F.lit("")))
    return keyed.groupBy("key").transformWithState(ProtocolTotals(protocol_timeout_s), TOTAL_CHANGES, "Append", "EventTime")
