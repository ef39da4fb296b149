"""Default job parameters: the run day and the instant ages are measured at.

Jobs never read the wall clock; a scheduler passes `run_day`/`as_of` for the
day being (re)computed, and these defaults describe one daily run.
"""

from __future__ import annotations

import datetime as dt

RUN_DAY = dt.date(2026, 11, 30)


def as_of_for(run_day: dt.date) -> dt.datetime:
    """Ages are measured at the end of the run day (next midnight, UTC)."""
    return dt.datetime.combine(run_day + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)


def epoch_s(t: dt.datetime) -> int:
    return int(t.timestamp())


def epoch_ms(t: dt.datetime) -> int:
    return int(t.timestamp()) * 1000


def midnight_ms(day: dt.date) -> int:
    """The day's midnight (UTC) in epoch milliseconds: the stamp of serving text."""
    return epoch_ms(dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc))
