"""The settlement run against its five statements, and the price feed audit against plain Python."""

import datetime as dt
from decimal import Decimal

import pytest

from tallyrx import jobs
from tallyrx.functions.dates import Period
from tallyrx.plans import payouts
from tallyrx.plans.settlement import partner_settlement_run
from tallyrx.sources.tables import Catalog
from tests import plain

NOVEMBER = Period.month(2024, 11)


def test_settlement_equals_the_statements(spark, sf01, tmp_path):
    catalog = Catalog(spark, sf01)
    found = {r.statement: r for r in partner_settlement_run(catalog, NOVEMBER, str(tmp_path)).collect()}
    alone = {
        "flat_fee_statement": payouts.flat_fee_statement(catalog, NOVEMBER, "610415"),
        "paying_claim_fee_statement": payouts.paying_claim_fee_statement(catalog, NOVEMBER, "610415", dt.date(2024, 10, 1)),
        "licensee_fee_statement": payouts.licensee_fee_statement(catalog, NOVEMBER, "610415").filter("rate_group = 'Total'"),
        "percentage_share_statement": payouts.percentage_share_statement(catalog, NOVEMBER, dt.date(2023, 1, 2)),
        "flat_or_share_statement": payouts.flat_or_share_statement(catalog, NOVEMBER, "610415").filter("flag = 'Total'")}
    for name, statement in alone.items():
        row = statement.first()
        assert (found[name].net_claims, found[name].payout) == (row.net_claims, row.payout) and row.net_claims
        detail = spark.read.option("header", True).csv(str(tmp_path / name / "claim_detail" / "2024-11-01_2024-11-30"))
        assert sum(int(r.sign) for r in detail.collect()) == row.net_claims
    total = found.pop("Total")
    assert (total.net_claims, total.payout) == (sum(r.net_claims for r in found.values()), sum(r.payout for r in found.values()))
    weeks = (dt.date(2024, 12, 1) - dt.date(2021, 4, 1)).days // 7
    assert found["flat_fee_statement"][3:] == (dt.date(2024, 11, 30), dt.date(2025, 1, 14), str(31030 + weeks))
    assert found["flat_or_share_statement"][3:] == (dt.date(2024, 12, 1), dt.date(2025, 1, 15), str(61324 + weeks))
    assert found["licensee_fee_statement"].due_date == dt.date(2025, 1, 29)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_price_feed(spark, odd, dataset):
    folder = odd.replace("odd", dataset)
    last = lambda value: (value is None, value or 0)
    chains = plain.Versions(plain.rows(folder, "pharmacy_history"), lambda v: v.npi, lambda v: v.chain_code)
    groups = plain.Versions(plain.rows(folder, "pharmacy_price_groups"), lambda v: v.npi, lambda v: v.price_group)
    prices = plain.Versions(plain.rows(folder, "price_group_drugs"), lambda v: (v.price_group, v.ndc), lambda v: last(v.mac_price))
    lines = {}
    for c in plain.fills(folder):
        if (plain.is_test(c) or not dt.date(2024, 3, 1) <= c.valid_from.date() <= dt.date(2024, 3, 31) or c.valid_to < dt.datetime(2024, 4, 1)
                or c.basis_of_reimbursement_determination_resp == "04"):
            continue
        group = groups.at(c.npi, c.valid_from)
        entry = group and prices.at((group.price_group, c.product_id), c.valid_from)
        status = "pharmacy off feed" if not group else "drug off feed" if not entry else "listed"
        paid, cost, above = plain.money(c.ingredient_cost_paid_resp), Decimal(0), Decimal(0)
        if entry and entry.mac_price is not None:
            cost = plain.to_cent(entry.mac_price * (c.quantity_dispensed or Decimal(0)))
            above = max(paid - cost, Decimal(0))
        line = lines.setdefault((getattr(chains.at(c.npi, plain.service(c)), "chain_code", None), status), [0] * 4)
        for n, amount in enumerate((1, paid, cost, above)):
            line[n] += amount
    found = {tuple(r) for r in jobs.price_feed_compliance(spark, folder).collect()}
    assert found == {(*key, *line) for key, line in lines.items()}
    assert {status for _, status in lines} == {"pharmacy off feed", "drug off feed", "listed"}
