"""The signed claim ledger.

A fill row (``fill_status = 'filled'``) carries a lifetime: paid at ``valid_from`` and, unless
``valid_to`` is the open end, reversed at ``valid_to``. For a period S..E a fill paid in the
period and still alive after it counts +1; a fill paid before S and reversed inside the period
counts -1. A fill paid and reversed inside the same period is absent. Late reversals are thus
booked in the period they arrive, so totals over consecutive periods telescope.

All period tests are written on the raw timestamps against typed literals, so the scan
receives them as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrx.functions.codes import is_test_claim
from tallyrx.functions.dates import Period, in_period, ts_lit
from tallyrx.functions.money import dollars, fee_dollars



def _vf() -> Column:
    return F.col("valid_from")


def _vt() -> Column:
    return F.col("valid_to")


def fill_rows(claims: DataFrame) -> DataFrame:
    return claims.filter(F.col("fill_status") == F.lit("filled"))


def without_test_claims(df: DataFrame) -> DataFrame:
    return df.filter(~is_test_claim())


def distinct_claims(df: DataFrame) -> DataFrame:
    """One row per ``correlation_id``: rows equal in it are delivered copies.

    The de-duplication is an aggregate on ``correlation_id`` with a map-side partial step,
    so copies collapse inside each input task before the shuffle: a claim delivered many
    times (even a third of all rows) sends one row per task, not all its copies, to one
    reducer. The result stays hash-partitioned by ``correlation_id``.
    """
    return df.dropDuplicates(["correlation_id"])


def period_fill(period: Period) -> Column:
    """Paid in the period and not reversed by its end."""
    return in_period(_vf(), period) & (_vt() >= ts_lit(period.hi))


def prior_reversal(period: Period) -> Column:
    """Paid before the period and reversed inside it."""
    return (_vf() < ts_lit(period.lo)) & in_period(_vt(), period)


def reversed_in_period(period: Period) -> Column:
    return in_period(_vt(), period)


def with_sign(df: DataFrame, period: Period) -> DataFrame:
    """Keep period fills (+1) and prior-period reversals (-1); add ``sign`` and ``event_time``."""
    fill = period_fill(period)
    return (df.filter(fill | prior_reversal(period))
              .withColumn("sign", F.when(fill, F.lit(1)).otherwise(F.lit(-1)))
              .withColumn("event_time", F.when(F.col("sign") == 1, _vf()).otherwise(_vt())))


def signed_ledger(claims: DataFrame, period: Period, drop_tests: bool = True,
                  dedupe: bool = True) -> DataFrame:
    """Fill rows of ``claims`` signed for ``period``.

    ``dedupe=False`` lets a caller apply a selective join (a chain filter) before the
    de-duplicating shuffle and call :func:`distinct_claims` itself.
    """
    df = fill_rows(claims)
    if drop_tests:
        df = without_test_claims(df)
    df = with_sign(df, period)
    return distinct_claims(df) if dedupe else df


def still_valid_fills(claims: DataFrame, period: Period, as_of: dt.datetime,
                      drop_tests: bool = True) -> DataFrame:
    """Fills paid in the period and not reversed by ``as_of`` (``valid_to > as_of``)."""
    df = fill_rows(claims)
    if drop_tests:
        df = without_test_claims(df)
    return distinct_claims(df.filter(in_period(_vf(), period) & (_vt() > ts_lit(as_of))))


def unreversed_by_end(claims: DataFrame, start: dt.date, end: dt.date,
                      drop_tests: bool = True) -> DataFrame:
    """Fills paid in ``start..end`` that are not reversed by the end (``date(valid_to) > end``)."""
    return still_valid_fills(claims, Period(start, end), Period(start, end).hi - dt.timedelta(microseconds=1),
                             drop_tests)


def signed(col: Column) -> Column:
    return F.col("sign") * col


def signed_dollars(cents_col: str) -> Column:
    return (F.col("sign") * dollars(cents_col)).cast("decimal(18,2)")


def signed_fee() -> Column:
    return (F.col("sign") * fee_dollars()).cast("decimal(18,2)")


def lifetime_events(claims: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Card balance events of fills that outlive their fill month.

    A fill whose ``valid_to`` is on or after the first day of the month after ``valid_from``
    emits +1 at ``valid_from`` and, once reversed before ``as_of``, -1 at ``valid_to``.
    """
    next_month = F.add_months(F.trunc(F.to_date(_vf()), "month"), 1).cast("timestamp_ntz")
    lives = distinct_claims(fill_rows(claims)).filter(_vt() >= next_month)
    opened = F.struct(_vf().alias("event_time"), F.lit(1).alias("delta"))
    closed = F.struct(_vt().alias("event_time"), F.lit(-1).alias("delta"))
    events = F.when(_vt() < ts_lit(as_of), F.array(opened, closed)).otherwise(F.array(opened))
    return (lives.select("correlation_id", "cardholder_id", F.inline(events)))
