"""Operators against brute-force results on small tables built here, including odd rows."""

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
from pyspark.sql import functions as F

from tallyrx.functions.dates import Period
from tallyrx.operators.running import keyed_running_sum, ordered_row_number
from tallyrx.operators.temporal import as_of_join, resolve_versions
from tallyrx.plans.claims import previous_periods

T0 = dt.datetime(2024, 1, 1)


def test_ordered_row_number_matches_a_single_sort(spark):
    # Made-up events: many share one timestamp so ties fall on the unique second key.
    rng = random.Random(7)
    rows = [(f"c{i:05d}", rng.choice(["fill", "reversal"]), T0 + dt.timedelta(minutes=rng.choice([0, 0, 0, 5, 9])))
            for i in range(3000)]
    df = spark.createDataFrame(rows, "cid string, leg string, t timestamp_ntz")
    got = {(r.cid, r.leg): r.n for r in ordered_row_number(df, "leg", ["t", "cid"], "n").collect()}
    pdf = pd.DataFrame(rows, columns=["cid", "leg", "t"]).sort_values(["leg", "t", "cid"])
    pdf["n"] = pdf.groupby("leg").cumcount() + 1
    assert got == {(r.cid, r.leg): r.n for r in pdf.itertuples()}


def test_keyed_running_sum_matches_a_window(spark):
    rng = random.Random(3)
    rows = [("hot" if i % 3 == 0 else f"k{i % 17}", T0 + dt.timedelta(days=rng.randint(0, 400)), f"e{i}",
             rng.choice([1, -1])) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, id string, v int")
    got = {r.id: r.bal for r in keyed_running_sum(df, "k", ["t", "id"], "v", F.trunc(F.to_date("t"), "month"), "bal").collect()}
    pdf = pd.DataFrame(rows, columns=["k", "t", "id", "v"]).sort_values(["k", "t", "id"])
    pdf["bal"] = pdf.groupby("k")["v"].cumsum()
    assert got == dict(zip(pdf["id"], pdf["bal"]))


def test_resolution_picks_latest_start_and_keeps_gaps_empty(spark):
    # Made-up versions: an overlap (b inside a), a gap, and a tie on valid_from.
    def d(day):
        return dt.datetime(2024, 1, day)

    dim = spark.createDataFrame([
        (1, "a", d(1), d(10)), (1, "b", d(5), d(8)), (1, "c", d(12), d(20)), (1, "d", d(12), d(15)),
        (2, "z", d(1), d(2))], "k long, v string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    seg = resolve_versions(dim, ["k"], ["v"], tie_break=[F.col("v").asc()])
    probes = spark.createDataFrame([(i, 1, d(day)) for i, day in enumerate([1, 5, 8, 9, 10, 11, 12, 15, 19, 20])],
                                   "id int, k long, t timestamp_ntz")
    out = {r.id: r.v for r in as_of_join(probes, seg, [("k", "k")], F.col("t")).collect()}
    assert out == {0: "a", 1: "b", 2: "a", 3: "a", 4: None, 5: None, 6: "c", 7: "c", 8: "c", 9: None}


def test_previous_periods_match_the_billing_calendar(spark):
    cases = {
        dt.date(2023, 8, 2): {"half": ("2023-07-16", "2023-07-31"), "month": ("2023-07-01", "2023-07-31"),
                              "quarter": ("2023-04-01", "2023-06-30")},
        dt.date(2024, 1, 1): {"half": ("2023-12-16", "2023-12-31"), "month": ("2023-12-01", "2023-12-31"),
                              "quarter": ("2023-10-01", "2023-12-31"), "year": ("2023-01-01", "2023-12-31")},
        dt.date(2024, 1, 16): {"half": ("2024-01-01", "2024-01-15")},
        dt.date(2024, 1, 15): {"half": ("2023-12-16", "2023-12-31")},
    }
    df = spark.createDataFrame([(d,) for d in cases], "r date").select("r", F.inline(previous_periods(F.col("r"))))
    got = {(r.r, r.kind): (r.period_start.isoformat(), r.period_end.isoformat()) for r in df.collect()}
    for run, expected in cases.items():
        for kind, bounds in expected.items():
            assert got[(run, kind)] == bounds


def test_period_local_bounds_follow_daylight_saving():
    lo, hi = Period.month(2024, 3).local_bounds()
    assert lo == dt.datetime(2024, 3, 1, 6) and hi == dt.datetime(2024, 4, 1, 5)
