"""The per-claim licensee explanation adds up to the licensee fee statement, line by line."""

from collections import defaultdict
from decimal import Decimal

import pytest

from tallyrx import jobs


@pytest.mark.parametrize("dataset", ["sf01", "odd"])
def test_explanation_sums_to_statement(spark, dataset, request):
    folder = request.getfixturevalue(dataset)
    claims = jobs.licensee_claim_explanation(spark, folder).collect()
    assert all(r["counted"] in (-1, 0, 1) for r in claims)
    by_rate = defaultdict(int)
    for r in claims:
        by_rate[f"{r['rate']:,.2f}"] += r["counted"]
    statement = {r["rate_group"]: (r["net_claims"], r["payout"])
                 for r in jobs.licensee_fee_statement(spark, folder).collect()}
    total = statement.pop("Total")
    assert {k: v[0] for k, v in statement.items()} == dict(by_rate)
    for rate, (net, payout) in statement.items():
        assert payout == Decimal(rate.replace(",", "")) * net
    assert total[0] == sum(by_rate.values())
    assert total[1] == sum(v[1] for v in statement.values())
