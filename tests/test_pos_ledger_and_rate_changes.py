"""The point-of-sale payment ledger and the impact of a new rate card, against plain Python."""

import calendar
import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tallyrx import jobs
from tallyrx.functions.dates import Period
from tallyrx.plans import pos_ledger
from tallyrx.plans.rate_changes import rate_card_change_impact
from tallyrx.sources.tables import Catalog
from tests import plain
from tests.test_feed_readiness_and_reserve import expected_readiness, half_month

DAY = dt.timedelta(days=1)


def later(day, months, last=False):
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    days = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, days if last else min(day.day, days))


def profit(row, band):
    unit = Decimal(band.payout_price or 0) / 100 / band.default_quantity if band.default_quantity else Decimal(0)
    copay = row.copay_amount or Decimal(0)
    if band.payout_type == "buydown_price":
        return copay - row.drug_quantity * unit
    if band.payout_type == "fixed_buydown":
        return copay - Decimal(band.payout_price) / 100
    return row.drug_quantity * unit - abs(row.plan_pay or Decimal(0))


def expected_ledger(feed, config):
    rows = list({r.claim_id: r for r in feed}.values())
    period = lambda r: half_month(dt.datetime.strptime(r.source_file[:10], "%Y.%m.%d").date() - DAY)
    fills = {r.claim_id: r for r in rows if r.claim_status == "PAID"}
    undone = {(r.claim_reference_id, period(r)) for r in rows if r.claim_status == "REVERSED"}
    counts, amounts = defaultdict(Counter), defaultdict(Decimal)
    within = lambda low, value, high: value is not None and (low is None or low <= value) and (high is None or value <= high)
    for r in rows:
        at, fill = period(r), fills.get(r.claim_reference_id)
        counts[at]
        if (r.claim_id, at) in undone if r.claim_status == "PAID" else fill and period(fill) == at:
            continue
        known = fill if fill and period(fill) <= at else r
        filled = dt.datetime.strptime(known.date_filled, "%Y%m%d") + plain.NOON
        bands = [b for b in config if (b.ndc, b.brand_channel_name) == (r.ndc, r.channel) and b.valid_from <= filled < b.valid_to
                 and within(b.min_quantity, r.drug_quantity, b.max_quantity) and within(b.min_ds, r.drug_days_supply, b.max_ds)]
        if len(bands) == 1:
            sign, schedule = (1 if r.claim_status == "PAID" else -1), "schedule A" if "/dcaw_" in r.source_file else "schedule B"
            for statement in (schedule, "pharmacy"):
                counts[at][statement, sign] += 1
            amounts[at, schedule] += sign * profit(r, bands[0]) * Decimal("0.45")
            amounts[at, "pharmacy"] += sign * (r.plan_pay or 0)
    missing, out = expected_readiness(feed), []
    for start, end in sorted(counts):
        for statement in ("schedule A", "schedule B", "pharmacy"):
            due = later(end, 12) if statement == "schedule B" else later(end, 1, last=end.day != 15)
            # Thirds of a cent are cut at 28 digits, so round off what that leaves before rounding to cents.
            amount = plain.to_cent(round(amounts[(start, end), statement], 9))
            out.append((start, end, statement, counts[start, end][statement, 1], counts[start, end][statement, -1], amount, due, len(missing[start, end][0])))
    owed = lambda row: sum((r[5] for r in out if r[2] == row[2] and r[0] <= row[0] and r[6] > row[1]), Decimal(0))
    return {(*row[:7], owed(row), row[7]) for row in out}


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_payment_ledger(spark, odd, dataset):
    folder = odd.replace("odd", dataset)
    found = [tuple(r) for r in jobs.pos_payment_ledger(spark, folder).collect()]
    assert set(found) == expected_ledger(plain.rows(folder, "pos_feed"), plain.rows(folder, "pos_config")) and len(set(found)) == len(found)


def test_half_months_one_by_one_and_again(spark, sf01, tmp_path):
    cat, whole, steps = Catalog(spark, sf01), str(tmp_path / "whole"), str(tmp_path / "steps")
    periods = [Period.half_month(2024, month, second) for month in (2, 3) for second in (False, True)]
    cut = cat.pos_feed.filter("source_file >= '2024.02.02' and source_file < '2024.04.02'")
    pos_ledger.settle(cut, cat.pos_config, whole)
    expected = set(map(tuple, pos_ledger.payment_ledger(spark, whole).collect()))
    for period in [*periods, periods[1]]:
        pos_ledger.settle(cat.pos_feed, cat.pos_config, steps, period)
    assert set(map(tuple, pos_ledger.payment_ledger(spark, steps).collect())) == expected and len(expected) == 12
    fills = spark.read.parquet(f"{steps}/past_fills")
    assert fills.count() == fills.select("claim_id").distinct().count() == cut.filter("claim_status = 'PAID'").select("claim_id").distinct().count()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rate_card_change(spark, odd, dataset):
    folder = odd.replace("odd", dataset)
    last = lambda *values: [(v is None, v if v is not None else 0) for v in values]
    name = lambda text: (text or "").strip(" ").lower()
    chains = plain.Versions(plain.rows(folder, "pharmacy_history"), lambda v: v.npi, lambda v: (last(v.chain_code), last(v.chain_name)))
    drugs = plain.Versions(plain.rows(folder, "drug_history"), lambda v: v.ndc, lambda v: last(v.multi_source_code))
    prices = plain.Versions(plain.rows(folder, "price_history"), lambda v: (v.price_bin, v.ndc), lambda v: last(v.awp, v.wac, v.nadac, v.gpi_nadac))
    partners, card = {c.cardholder_id: name(c.partner) for c in plain.rows(folder, "cardholders")}, plain.rows(folder, "chain_rates")
    expected = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    holds = lambda low, value, high: None not in (low, high) and low <= value <= high  # a row without a bound rates nothing
    for r in card:
        r.target_rate, r.dfer_target_rate, r.admin_fee_rate = (x or Decimal(0) for x in (r.target_rate, r.dfer_target_rate, r.admin_fee_rate))
    for c in plain.fills(folder):
        price = prices.at(("610415", c.product_id), plain.service(c))
        nadac, awp = (price.nadac, price.awp) if price else (None, None)
        if (plain.is_test(c) or not dt.date(2024, 10, 1) <= c.valid_from.date() <= dt.date(2024, 12, 31) or c.valid_to <= dt.datetime(2026, 1, 1)
                or c.basis_of_reimbursement_determination_resp == "04" or nadac is None and awp is None):
            continue
        pharmacy, drug = chains.at(c.npi, plain.service(c)), drugs.at(c.product_id, plain.service(c))
        kind, basis = "generic" if drug and drug.multi_source_code == "Y" else "brand", "NADAC" if nadac else "AWP"
        days, own = 30 if c.days_supply is None else c.days_supply, partners.get(c.cardholder_id)
        rank = lambda r: (0 if own is not None and name(r.partner) == own else 1 if not name(r.partner) else 2, -r.target_rate, -r.dfer_target_rate, -r.admin_fee_rate)
        picked = []
        for day in (dt.datetime(2024, 12, 1), dt.datetime(2025, 2, 1)):
            rows = [r for r in card if pharmacy and pharmacy.chain_name and name(r.chain_name) == name(pharmacy.chain_name) and r.bin_number == c.bin_number
                    and (r.drug_type, r.price_basis) == (kind, basis) and holds(r.valid_from, day, r.valid_to) and holds(r.days_supply_from, days, r.days_supply_to)]
            picked.append(min(rows, key=rank, default=None))
        line = expected[pharmacy and pharmacy.chain_code, kind, basis]
        line[0] += 1
        if None in picked:
            line[1] += 1
            continue
        old, new = picked
        worth = ((nadac if basis == "NADAC" else awp) or Decimal(0)) * (c.quantity_dispensed or Decimal(0))
        line[2] += plain.to_cent(worth * (100 - new.target_rate) / 100) - plain.to_cent(worth * (100 - old.target_rate) / 100)
        line[3] += new.dfer_target_rate - old.dfer_target_rate
    expected = {(*key, n, unrated, cost, plain.to_cent(fee), cost + plain.to_cent(fee)) for key, (n, unrated, cost, fee) in expected.items()}
    assert {tuple(r) for r in jobs.rate_card_change_impact(spark, folder).collect()} == expected
    assert any(total for *_, total in expected)


def test_one_card_changes_nothing(spark, sf01):
    day = dt.date(2025, 2, 1)
    found = rate_card_change_impact(Catalog(spark, sf01), Period.quarter(2024, 4), jobs.AS_OF, day, day).collect()
    assert found and not any(r.total_change or r.ingredient_change for r in found)
