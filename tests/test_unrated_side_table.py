"""The unrated side table and the contract-priced ledger split the period's claims exactly."""

import datetime as dt

import pytest

from tallyrx import jobs
from tallyrx.functions.dates import Period
from tallyrx.plans.common import chain_ledger
from tallyrx.plans.invoices import contract_priced_ledger, contract_priced_unrated
from tallyrx.sources.tables import Catalog

PERIOD = Period.month(2025, 3)
START = dt.date(2025, 1, 1)


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_rated_and_unrated_cover_the_ledger(spark, dataset, request):
    folder = request.getfixturevalue(dataset)
    cat = Catalog(spark, folder)
    ledger = chain_ledger(cat, PERIOD, chain_code="H09", bins=["610415"], dos_from=START)
    rated = contract_priced_ledger(cat, PERIOD, "H09", "610415", START)
    unrated = contract_priced_unrated(cat, PERIOD, "H09", "610415", START)

    def ids(df):
        return sorted((r[0], r[1]) for r in df.select("correlation_id", "sign").collect())

    rated_ids, unrated_ids, all_ids = ids(rated), ids(unrated), ids(ledger)
    assert not set(rated_ids) & set(unrated_ids)
    assert sorted(rated_ids + unrated_ids) == all_ids


def test_job_columns(spark, sf001):
    df = jobs.contract_priced_unrated(spark, sf001)
    assert df.columns == ["correlation_id", "authorization_number", "sign", "bin_number",
                          "rate_drug_type", "rate_basis", "chain_name"]
