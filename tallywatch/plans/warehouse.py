"""Load both event stores and both per-user tables together, in batches by arrival time.

Each load records its arrival time range before writing any data. The next load starts where that
range ends, so no row is skipped or duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.plans.loads import (
    EVENT_SCHEMAS,
    filter_by_arrival_time,
    event_table,
    first_touch_table,
    load_events,
    merge_first_touches,
    merge_sender_profiles,
    sender_profile_table,
)
from tallywatch.session import run_concurrently
from tallywatch.sources.tables import InputTables
from tallywatch.storage import Folder


@dataclass(frozen=True, order=True)
class LoadBatch:
    """A numbered load covering the rows that arrived in ``[since, until)``."""

    number: int
    since: datetime
    until: datetime

    @classmethod
    def parse(cls, name: str) -> LoadBatch:
        number, *bounds = name.split("_")
        return cls(int(number), *map(datetime.fromisoformat, bounds))

    @property
    def name(self) -> str:
        name = f"{self.number}_{self.since.isoformat()}_{self.until.isoformat()}"
        return name.replace(":", "").replace("-", "")


EMPTY_LOAD = LoadBatch(0, datetime.min, datetime.min)


def load_warehouse(
    feed: DataFrame,
    messages: DataFrame,
    output: Folder,
    until: datetime | None = None,
    since: datetime | None = None,
    number: int | None = None,
) -> None:
    """Load rows that arrived after the last load and before ``until`` (by default, all new rows).

    Rows covered by earlier loads are skipped, so inputs may partly or fully overlap previous ones.
    If the caller passes an expected ``since`` or ``number``, a gap, an overlap or an existing load
    number with a different time range raises ``ValueError``. Starting a new load while the
    previous one is incomplete also raises ``ValueError``.
    """
    started = output / "_loads/begun"
    completed = output / "_loads/done"
    load_history = [EMPTY_LOAD, *sorted(map(LoadBatch.parse, started.names()))]
    last, until = load_history[-1], until or _get_arrival_upper_bound(feed, messages)
    if number is None and since is None and until < last.until:
        return
    matching_loads = (load for load in load_history[1:] if load.until == until)
    load = next(matching_loads, LoadBatch(last.number + 1, last.until, until))
    if (
        number not in (None, load.number)
        or since not in (None, load.since)
        or until < load.since
    ):
        raise ValueError(
            f"this neither repeats a load nor follows load {last.number}, until {last.until}"
        )
    if completed.has(load.name):
        return
    if last not in (EMPTY_LOAD, load) and not completed.has(last.name):
        raise ValueError(
            f"load {last.number}, until {last.until}, was stopped; repeat it first"
        )

    def run_step(load_fn, table, events: DataFrame) -> None:
        load_fn(
            table, filter_by_arrival_time(events, load.since, load.until), load.number
        )

    steps = [
        (merge_first_touches, first_touch_table(output), feed),
        (merge_sender_profiles, sender_profile_table(output), messages),
        (load_events, event_table(output, "feed_actions"), feed),
        (load_events, event_table(output, "message_actions"), messages),
    ]
    started.mark(load.name)
    run_concurrently(output.spark, run_step, *zip(*steps))
    completed.mark(load.name)


def _get_arrival_upper_bound(feed: DataFrame, messages: DataFrame) -> datetime:
    arrival_times = feed.select("arrived_at").union(messages.select("arrived_at"))
    return (
        arrival_times.agg(F.max("arrived_at")).first()[0] or datetime.min
    ) + timedelta.resolution


@dataclass(frozen=True)
class WarehouseInputs(InputTables):
    """Job inputs backed by the ``load_warehouse`` tables, so daily jobs scan only the days needed."""

    @cached_property
    def feed(self) -> DataFrame:
        return event_table(self._folder, "feed_actions").read().drop("load")

    @cached_property
    def messages(self) -> DataFrame:
        return event_table(self._folder, "message_actions").read().drop("load")

    @cached_property
    def first_touches(self) -> DataFrame:
        return first_touch_table(self._folder).read()

    @cached_property
    def sender_profiles(self) -> DataFrame:
        return sender_profile_table(self._folder).read()

    def location(self, table_name: str) -> str:
        return (self._folder / table_name).path

    @property
    def _folder(self) -> Folder:
        folder = Folder(self.spark, self.root)
        if not all(map(folder.has, EVENT_SCHEMAS)):
            raise FileNotFoundError(f"no event stores under {self.root}")
        return folder
