"""Time period settings for jobs: the forecast horizon and the selection of training days."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import lit

from footfall.functions.columns import ColumnOrName, as_column
from footfall.functions.slots import (
    SLOT_MINUTES,
    SLOTS_PER_DAY,
    slot_date_string,
    day_of_month,
    time_of_day,
)

_STEP = timedelta(minutes=SLOT_MINUTES)


@dataclass(frozen=True)
class Horizon:
    """The slots containing ``start``, ``start`` + 10 minutes, and so on up to ``end`` inclusive, in local time.

    For example, 15:00:00 to 17:59:59 has 18 slots, 15:05 to 15:22 has two, and ``start == end`` has one.
    """

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the horizon ends ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> Horizon:
        """Parse a horizon from two timestamps in ``yyyyMMddHHmmss`` format."""
        return cls(_parse_compact_time(start), _parse_compact_time(end))

    @cached_property
    def slots(self) -> list[str]:
        """The slot labels, in chronological order."""
        steps = (
            self.start + step_no * _STEP
            for step_no in range((self.end - self.start) // _STEP + 1)
        )
        return [
            f"{step.date()}-{step.hour:02}-{step.minute // SLOT_MINUTES}"
            for step in steps
        ]

    @property
    def tods(self) -> list[str]:
        """The distinct times of day, starting from the first slot."""
        return [slot[-4:] for slot in self.slots[:SLOTS_PER_DAY]]

    @property
    def dates(self) -> list[str]:
        """The distinct dates, in ascending order."""
        return sorted({slot[:10] for slot in self.slots})

    @property
    def name(self) -> str:
        """A label built from the first and last slot, used to name horizon-specific folders."""
        return f"{self.slots[0]}_to_{self.slots[-1]}"

    def days_earlier(self, n_days: int) -> Horizon:
        """Return this horizon shifted back by ``n_days`` days."""
        return Horizon(
            self.start - timedelta(days=n_days), self.end - timedelta(days=n_days)
        )

    def covers(self, slot: ColumnOrName) -> Column:
        """Check whether a slot or timestamp is in the horizon, using a string range to allow predicate pushdown."""
        # ":" sorts just after the digits, so the upper bound exceeds every timestamp in the last slot.
        return (as_column(slot) >= self.slots[0]) & (
            as_column(slot) < self.slots[-1] + ":"
        )

    def covers_tod(self, slot: ColumnOrName) -> Column:
        """Check whether a slot or timestamp matches one of the horizon's times of day, regardless of date."""
        return time_of_day(slot).isin(self.tods)


@dataclass(frozen=True)
class DaySelection:
    """A filter on the days to use. Dates are in ``yyyy-MM-dd`` format; all days are selected by default."""

    drop_dates: Sequence[str] = ()
    drop_days_of_month: Sequence[int] = ()
    only_dates: Sequence[str] | None = None

    def __post_init__(self) -> None:
        for date_str in (*self.drop_dates, *(self.only_dates or ())):
            parse_date(date_str)

    def keeps(self, slot: ColumnOrName) -> Column:
        """Check whether a slot or timestamp falls on a selected day."""
        is_selected = (
            lit(True)
            if self.only_dates is None
            else slot_date_string(slot).isin(*self.only_dates)
        )
        if self.drop_dates:
            is_selected &= ~slot_date_string(slot).isin(*self.drop_dates)
        if self.drop_days_of_month:
            is_selected &= ~day_of_month(slot).isin(*self.drop_days_of_month)
        return is_selected


def parse_date(text: str) -> date:
    """Parse a ``yyyy-MM-dd`` date. Other formats are rejected because they would not match any slot label."""
    if not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"{text!r} is not a date written yyyy-MM-dd")
    return date.fromisoformat(text)


def _parse_compact_time(text: str) -> datetime:
    if not re.fullmatch("[0-9]{14}", text):
        raise ValueError(f"{text!r} is not a time written yyyyMMddHHmmss")
    return datetime.strptime(text, "%Y%m%d%H%M%S")
