"""The unmatched side table and the single-match claims split the period's feed rows exactly."""

import pytest

from tallyrx import jobs
from tallyrx.functions.dates import Period
from tallyrx.plans import pos as POS
from tallyrx.sources.tables import Catalog

HALF = Period.half_month(2024, 3, second=False)


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_unmatched_and_single_matches_cover_the_feed(spark, dataset, request):
    cat = Catalog(spark, request.getfixturevalue(dataset))
    rows = POS.ingest(cat, HALF, require_complete=False)
    matched = POS.band_match(rows, cat.pos_config)
    unmatched = POS.unmatched_claims(rows, cat.pos_config)

    single = sorted(r[0] for r in matched.filter("matches = 1").select("claim_id").collect())
    off = unmatched.select("claim_id", "matches").collect()
    assert all(r[1] != 1 for r in off)
    off_ids = sorted(r[0] for r in off)
    assert not set(single) & set(off_ids)
    all_ids = sorted(r[0] for r in rows.select("claim_id").distinct().collect())
    assert sorted(single + off_ids) == all_ids


def test_job_columns(spark, sf001):
    df = jobs.pos_unmatched_claims(spark, sf001)
    assert df.columns == ["claim_id", "claim_status", "ndc", "channel", "fill_date", "drug_quantity",
                          "drug_days_supply", "matches"]
