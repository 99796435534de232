"""Authorizations that the rate join loses or multiplies, and how little of each claim is kept to find them."""

import datetime as dt

from tallyrx.operators.enrich import DIMENSIONS
from tallyrx.plans.pricing import join_cardinality_check
from tallyrx.sources.tables import Catalog
from tests.tables import write_table

START, END = dt.datetime(2020, 1, 1), dt.datetime(2300, 1, 1)


def test_copies_are_dropped_from_ids_and_counts_alone(spark, tmp_path):
    rate = {"chain_name": "Alder Drug", "bin_number": "610415", "drug_type": "brand", "price_basis": "AWP",
            "days_supply_from": 0, "days_supply_to": 9999, "valid_from": START, "valid_to": END}
    tables = {"chain_rates": [rate, rate | {"partner": "Orbit Card"}],
              "pharmacy_history": [{"npi": 1, "chain_code": "A14", "chain_name": "Alder Drug", "valid_from": START, "valid_to": END}]}
    claim = {"bin_number": "610415", "npi": 1, "product_id": 1, "claim_date_of_service": dt.date(2024, 3, 1), "fill_status": "filled"}
    claims = [claim | {"correlation_id": f"K{key}", "authorization_number": f"A{key}", "basis_of_reimbursement_determination_resp": code}
              for key, code in ((1, "03"), (1, "03"), (2, "04"), (3, "07"))]  # the first was delivered twice
    for name in DIMENSIONS:
        write_table(tmp_path, name, tables.get(name, []))
    write_table(tmp_path, "claims", claims)
    found = join_cardinality_check(Catalog(spark, str(tmp_path)))
    assert {tuple(r) for r in found.collect()} == {("A1", 1, 2, "duplicated"), ("A3", 1, 0, "lost")}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    dropping = [line for line in plan.splitlines() if "Aggregate [correlation_id" in line]
    assert dropping and not any("claim_date_of_service" in line or "product_id" in line for line in dropping)
