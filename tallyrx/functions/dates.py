"""Billing periods and typed date/time literals.

Timestamps are naive UTC (``timestamp_ntz``). Period filters compare raw timestamp
columns with typed literals so that Parquet receives them as pushed filters.
"""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_END = dt.datetime(2300, 1, 1)  # valid_to of a row that is still open
CENTRAL = "America/Chicago"


def ts_lit(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal (a date means its midnight)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def date_lit(value: dt.date) -> Column:
    return F.expr(f"DATE '{value.isoformat()}'")


def as_date(value: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def noon_of(date_col: Column) -> Column:
    """Midnight of a date plus 12 hours: the probe time used for effective-dated lookups."""
    return date_col.cast("timestamp_ntz") + F.expr("INTERVAL 12 HOURS")


@dataclass(frozen=True)
class Period:
    """A billing period ``start..end``, both days inclusive."""

    start: dt.date
    end: dt.date

    @classmethod
    def of(cls, start: dt.date | str, end: dt.date | str) -> "Period":
        return cls(as_date(start), as_date(end))

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        return cls(dt.date(year, month, 1), dt.date(year, month, calendar.monthrange(year, month)[1]))

    @classmethod
    def quarter(cls, year: int, q: int) -> "Period":
        first = 3 * (q - 1) + 1
        return cls(dt.date(year, first, 1), cls.month(year, first + 2).end)

    @classmethod
    def year(cls, year: int) -> "Period":
        return cls(dt.date(year, 1, 1), dt.date(year, 12, 31))

    @classmethod
    def half_month(cls, year: int, month: int, second: bool) -> "Period":
        whole = cls.month(year, month)
        return cls(whole.start.replace(day=16), whole.end) if second else cls(whole.start, whole.start.replace(day=15))

    @property
    def lo(self) -> dt.datetime:
        """First instant of the period."""
        return dt.datetime(self.start.year, self.start.month, self.start.day)

    @property
    def hi(self) -> dt.datetime:
        """First instant after the period (midnight of ``end + 1``)."""
        nxt = self.end + dt.timedelta(days=1)
        return dt.datetime(nxt.year, nxt.month, nxt.day)

    def local_bounds(self, zone: str = CENTRAL) -> tuple[dt.datetime, dt.datetime]:
        """The UTC instants of local midnight at ``start`` and ``end + 1`` in ``zone``."""
        tz = ZoneInfo(zone)

        def utc(moment: dt.datetime) -> dt.datetime:
            return moment.replace(tzinfo=tz).astimezone(dt.timezone.utc).replace(tzinfo=None)

        return utc(self.lo), utc(self.hi)


def in_period(ts: Column, period: Period) -> Column:
    """``period.start <= date(ts) <= period.end`` written on the raw timestamp."""
    return (ts >= ts_lit(period.lo)) & (ts < ts_lit(period.hi))


def half_start(d: Column) -> Column:
    return F.when(F.dayofmonth(d) <= 15, F.trunc(d, "month")).otherwise(F.date_add(F.trunc(d, "month"), 15))


def half_end(d: Column) -> Column:
    return F.when(F.dayofmonth(d) <= 15, F.date_add(F.trunc(d, "month"), 14)).otherwise(F.last_day(d))


def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")


def quarter_end(d: Column) -> Column:
    return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))


def quarter_label(d: Column) -> Column:
    """``Q`` + quarter + two-digit year, e.g. ``Q424``."""
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.date_format(d, "yy"))
