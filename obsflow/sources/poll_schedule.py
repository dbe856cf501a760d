"""A Spark source of poll times that remembers how far it has come.

    spark.dataSource.register(PollSchedule)
    spark.readStream.format("poll_schedule").option("periods", "60,300").load()

Each row says that all stations of one shard with one poll period are due.  A
period is due at the start and then every so many seconds.  As a stream, the
source keeps the time it has reached in the query's checkpoint: after a stop it
goes on from there, so no due time is skipped or repeated.  As a batch, it gives
the same rows for a closed span.

Options: ``start`` and ``end`` in epoch seconds (``end`` is excluded; without
it a stream never ends and a batch ends now), ``periods`` in seconds, and
``shards``, over which the stations of a period are spread.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

#: Due times that one task lists.
TIMES_PER_TASK = 10_000


@dataclass
class DueTimes(InputPartition):
    """Every ``period`` seconds from ``first``, before ``end``."""

    first: int
    end: int
    period: int


class _Schedule:
    """Plans and lists the due times of a span; shared by the batch and the stream reader."""

    def __init__(self, options: dict[str, str]) -> None:
        self.start = int(options.get("start", 0))
        self.end = int(options["end"]) if "end" in options else None
        self.periods = sorted({int(p) for p in options.get("periods", "60").split(",")})
        self.shards = int(options.get("shards", 64))
        if self.periods[0] < 1 or self.shards < 1:
            raise ValueError("periods and shards must be at least 1")

    def reached(self) -> int:
        """The end of what is due by now."""
        now = int(time.time()) + 1
        return max(self.start, now if self.end is None else min(now, self.end))

    def plan(self, since: int, until: int) -> list[DueTimes]:
        parts = []
        for period in self.periods:
            first = since + (self.start - since) % period
            step = period * TIMES_PER_TASK
            parts += [DueTimes(at, min(at + step, until), period) for at in range(first, until, step)]
        return parts

    def read(self, partition: DueTimes) -> Iterator[tuple]:
        for at in range(partition.first, partition.end, partition.period):
            due = dt.datetime.fromtimestamp(at, dt.timezone.utc)
            for shard in range(self.shards):
                yield due, partition.period, shard


class ScheduleReader(_Schedule, DataSourceReader):
    def partitions(self) -> list[DueTimes]:
        # A batch needs a partition even if nothing is due.
        return self.plan(self.start, self.reached()) or [DueTimes(0, 0, 1)]


class ScheduleStreamReader(_Schedule, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"reached": self.start}

    def latestOffset(self) -> dict:
        return {"reached": self.reached()}

    def partitions(self, start: dict, end: dict) -> list[DueTimes]:
        return self.plan(start["reached"], end["reached"])

    def commit(self, end: dict) -> None:
        """Nothing to release: the offset alone says what has been read."""


class PollSchedule(DataSource):
    @classmethod
    def name(cls) -> str:
        return "poll_schedule"

    def schema(self) -> str:
        return "due_at timestamp, period int, shard int"

    def reader(self, schema) -> ScheduleReader:
        return ScheduleReader(dict(self.options))

    def streamReader(self, schema) -> ScheduleStreamReader:
        return ScheduleStreamReader(dict(self.options))
