"""Each claim of a partner report is judged by the rate of its own days-supply range."""

import datetime as dt
from decimal import Decimal

from tallyrx.functions.dates import Period
from tallyrx.operators.enrich import DIMENSIONS
from tallyrx.plans.reconcile import partner_rate_variance, rate_segment_split
from tallyrx.sources.tables import SCHEMAS, Catalog

START, OPEN = dt.datetime(2020, 1, 1), dt.datetime(2300, 1, 1)


def test_rates_match_days_supply(spark):
    # Made-up claims: two of a short supply (one null), one of a long one, and two rates.
    def row(table, **values):
        return tuple(values.get(f.name) for f in SCHEMAS[table].fields)

    paid = dt.datetime(2025, 1, 10)
    rows = {
        "claims": [row("claims", authorization_number=f"A{i}", bin_number="610415", npi=1, product_id=7, cardholder_id="c", correlation_id=f"k{i}",
                       claim_date_of_service=paid.date(), valid_from=paid, valid_to=OPEN, fill_status="filled", transaction_code="B1",
                       basis_of_reimbursement_determination_resp="03", days_supply=days) for i, days in enumerate([20, None, 90])],
        "cardholders": [("c", "Lumen", dt.date(2024, 1, 1))],
        "pharmacy_history": [(1, "A14", "Alder", "TX", "1", True, START, OPEN)],
        "chain_rates": [row("chain_rates", chain_name="Alder", bin_number="610415", partner="Lumen", drug_type="brand", price_basis="AWP",
                            days_supply_from=low, days_supply_to=high, target_rate=Decimal(rate), valid_from=START, valid_to=OPEN)
                        for low, high, rate in [(0, 83, 15), (84, 999, 20)]]}
    tables = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in {*DIMENSIONS, "claims"}}
    quarter = Period.quarter(2025, 1)
    split = rate_segment_split(Catalog(spark, None, tables), quarter, "Alder", "610415", "Lumen")
    assert {r.target_rate: r.claims for r in split.collect()} == {15: 2, 20: 1}
    lines = partner_rate_variance(Catalog(spark, None, tables), quarter, "Alder", "610415", "Lumen", dt.datetime(2026, 1, 1), dt.date(2024, 7, 1))
    assert {r.target_rate: r.claims for r in lines.collect()} == {15: 2, 20: 1, None: 0}
