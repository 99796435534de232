"""The per-claim rate pick, de-duplication and first-row picks against brute-force versions."""

import datetime as dt
import itertools
import random
from decimal import Decimal

from pyspark.sql import functions as F

from tallyrx.operators.enrich import DIMENSIONS
from tallyrx.operators.ledger import distinct_claims
from tallyrx.operators.rates import best_rate, highest_rate_first
from tallyrx.plans.reconcile import first_per_authorization
from tallyrx.sources.tables import SCHEMAS, Catalog

OPEN = dt.datetime(2300, 1, 1)


def _catalog(spark, rates):
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in DIMENSIONS}
    tables["chain_rates"] = spark.createDataFrame(rates, SCHEMAS["chain_rates"])
    return Catalog(spark, None, tables)


def _rate_rows():
    # Made-up rate card: two chains (one written with odd case and spaces), both drug types,
    # own, blank and other partners, a null partner, a rate change and days-supply bands.
    rng = random.Random(3)
    rows = []
    periods = [(dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)), (dt.datetime(2025, 1, 1), OPEN)]
    for chain, partner, dtype, (lo, hi), (ds_lo, ds_hi) in itertools.product(
            ["Alder Drug", " ALDER drug ", "Birch"], ["p1", "", "P2 ", None], ["brand", "generic"], periods,
            [(0, 83), (84, 9999), (0, 9999)]):
        rate = Decimal(rng.randint(0, 40))
        rows.append((chain, "610415", partner, "", "base", "regular", dtype, "AWP", ds_lo, ds_hi,
                     rate, Decimal("1.5000"), None, lo, hi))
    return rows


def _claims(spark):
    rng = random.Random(11)
    rows = []
    for i in range(400):
        rows.append((f"c{i}", rng.choice(["alder drug", "Birch ", "Cedar"]), rng.choice(["610415", "004872"]),
                     rng.choice(["brand", "generic"]), rng.choice(["AWP", "AWP", "NADAC", None]),
                     dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(-30, 500)),
                     rng.choice([None, 10, 30, 83, 84, 90]), rng.choice(["p1", " P2", "p3", None])))
    schema = ("correlation_id string, chain_name string, bin_number string, rate_drug_type string, "
              "rate_basis string, claim_date_of_service date, days_supply int, cardholder_partner string")
    return rows, spark.createDataFrame(rows, schema)


def _norm(s):
    return None if s is None else s.strip().lower()


def _brute_force(claims, rates):
    best = {}
    for cid, chain, bin_, dtype, basis, dos, ds, partner in claims:
        d = dt.datetime.combine(dos, dt.time())
        days = 30 if ds is None else ds
        keys = []
        for r in rates:
            (r_chain, r_bin, r_partner, _, _, _, r_dtype, r_basis, ds_lo, ds_hi, target, dfer, admin, lo, hi) = r
            if (_norm(r_chain) == _norm(chain) and r_bin == bin_ and r_dtype == dtype and r_basis == basis
                    and lo <= d <= hi and ds_lo <= days <= ds_hi):
                key = _norm(r_partner or "")
                rank = 0 if partner is not None and key == _norm(partner) else (1 if key == "" else 2)
                keys.append(((rank, -(target or 0), -(dfer or 0), -(admin or 0), r_partner or ""),
                             (target, dfer, admin, r_partner)))
        if keys:
            # Rows that tie on every priority may only differ in a null against a blank.
            low = min(k for k, _ in keys)
            best[cid] = {out for k, out in keys if k == low}
    return best


def test_best_rate_matches_a_brute_force_pick(spark):
    rates = _rate_rows()
    rows, claims = _claims(spark)
    got = best_rate(claims, _catalog(spark, rates), highest_rate_first, drug_type="rate_drug_type")
    out = {r.correlation_id: (r.t, r.d, r.a, r.p) for r in got.select(
        "correlation_id", F.col("r_best.r_target_rate").alias("t"), F.col("r_best.r_dfer_target_rate").alias("d"),
        F.col("r_best.r_admin_fee_rate").alias("a"), F.col("r_best.r_partner").alias("p")).collect()}
    expected = _brute_force(rows, rates)
    assert len(expected) > 50
    assert set(out) == set(expected)
    assert all(out[cid] in choices for cid, choices in expected.items())


def test_best_rate_keeps_unmatched_claims_when_asked(spark):
    rows, claims = _claims(spark)
    got = best_rate(claims, _catalog(spark, _rate_rows()), highest_rate_first, drug_type="rate_drug_type",
                    keep_unmatched=True)
    assert got.count() == len(rows)


def test_distinct_claims_collapses_a_hot_group_of_copies(spark):
    # Made-up ledger rows: a third are copies of one claim, spread over many input partitions.
    rows = [("hot", 1)] * 1000 + [(f"c{i}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "correlation_id string, v int").repartition(16)
    out = distinct_claims(df)
    got = sorted((r.correlation_id, r.v) for r in out.collect())
    assert got == sorted(set(rows))


def test_first_per_authorization_takes_the_earliest_payment(spark):
    # Made-up claim rows: repeated authorizations, a tie on payment time and a hot authorization.
    rng = random.Random(5)
    t0 = dt.datetime(2024, 3, 1)
    rows = [(rng.choice(["A1", "A2", "A3", "HOT", "HOT", "HOT"]), f"k{i:04d}",
             t0 + dt.timedelta(hours=rng.randint(0, 5)), rng.randint(0, 9)) for i in range(600)]
    df = spark.createDataFrame(rows, "authorization_number string, correlation_id string, "
                                     "valid_from timestamp_ntz, v int")
    got = {r.authorization_number: (r.correlation_id, r.valid_from, r.v)
           for r in first_per_authorization(df).collect()}
    expected = {}
    for auth, cid, vf, v in sorted(rows, key=lambda r: (r[0], r[2], r[1])):
        expected.setdefault(auth, (cid, vf, v))
    assert got == expected
    assert first_per_authorization(df).columns == df.columns
