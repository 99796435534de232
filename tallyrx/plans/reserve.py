"""What billed administration fees are expected to be clawed back by reversals still to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyrx.functions.dates import date_lit
from tallyrx.functions.money import fee_dollars, total
from tallyrx.operators import ledger as L
from tallyrx.sources.tables import Catalog

#: Reversals come up to so many calendar months after the fill.
LAGS = (1, 2, 3)


def reversal_reserve(catalog: Catalog, closing_month: dt.date) -> DataFrame:
    """Per fill month up to ``closing_month``: fees billed, fees reversed so far, and the reserve.

    The months form a development triangle: the rate of a lag is the share of fees reversed so many
    months after the fill, over all months old enough to show it. A month's reserve is its billed fees
    times the rates of the lags that lie ahead of it. Fills reversed within their month were never billed.
    """
    start, closing = F.trunc(F.to_date("valid_from"), "month"), date_lit(closing_month)
    months_on = lambda later, earlier: (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)
    fills = L.without_test_claims(L.fill_rows(catalog.claims)).filter(start <= closing)
    fills = L.distinct_claims(fills.select("correlation_id", "valid_from", "valid_to", "total_paid_response"))
    aged = (fills.select(start.alias("month_start"), months_on(F.to_date("valid_to"), start).alias("lag"), fee_dollars().alias("fee"))
            .filter("lag >= 1").withColumn("age", months_on(closing, F.col("month_start"))))
    seen = F.col("lag") <= F.col("age")
    triangle = aged.groupBy("month_start", "age").agg(
        total(F.col("fee")).alias("billed_fee"), total(F.when(seen, F.col("fee"))).alias("reversed_fee"),
        *[total(F.when(seen & (F.col("lag") == lag), F.col("fee"))).alias(f"reversed_{lag}") for lag in LAGS])
    # One row per month from here on.
    everywhere = Window.partitionBy()
    expected = F.lit(0.0)
    for lag in LAGS:
        old_enough = F.col("age") >= lag
        over = lambda column: F.sum(F.when(old_enough, F.col(column))).over(everywhere).cast("double")
        rate = F.coalesce(F.try_divide(over(f"reversed_{lag}"), over("billed_fee")), F.lit(0.0))
        expected = expected + F.when(old_enough, 0.0).otherwise(rate)
    return triangle.select("month_start", "billed_fee", "reversed_fee", (F.col("billed_fee").cast("double") * expected).alias("expected_reversal"))
