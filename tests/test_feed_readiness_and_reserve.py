"""Half-months of the feed and the reversal reserve, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from tallyrx import jobs
from tallyrx.plans.pos_readiness import pos_period_readiness
from tallyrx.sources.tables import SCHEMAS
from tests import plain

DAY = dt.timedelta(days=1)


def half_month(day):
    start = day.replace(day=1 if day.day <= 15 else 16)
    end = day.replace(day=15) if day.day <= 15 else (day.replace(day=28) + 4 * DAY).replace(day=1) - DAY
    return start, end


def expected_readiness(feed):
    folder = lambda r: dt.datetime.strptime(r.source_file[:10], "%Y.%m.%d").date()
    period = lambda r: half_month(folder(r) - DAY)
    copies = Counter(r.claim_id for r in feed)
    rows = list({r.claim_id: r for r in feed}.values())
    fills = {r.claim_id: folder(r) for r in rows if r.claim_status == "PAID"}
    out, at = {}, min(map(period, rows), default=None)
    while at and at <= max(map(period, rows)):
        start, end = at
        own = [r for r in rows if period(r) == at]
        days = {folder(r) for r in own}
        missing = [day for n in range((end - start).days + 1) if (day := start + (n + 1) * DAY) not in days]
        lost = sum(r.claim_status == "REVERSED" and fills.get(r.claim_reference_id, dt.date.max) > end + DAY for r in own)
        out[at] = (missing, len(own), sum(copies[r.claim_id] - 1 for r in own), lost, not missing)
        at = half_month(end + DAY)
    return out


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_readiness(spark, odd, dataset):
    folder = odd.replace("odd", dataset)
    found = {(r.period_start, r.period_end): tuple(r)[2:] for r in jobs.pos_period_readiness(spark, folder).collect()}
    expected = expected_readiness(plain.rows(folder, "pos_feed"))
    assert found == expected
    assert dataset == "odd" or {True, False} == {ready for *_, ready in found.values()}


def test_readiness_of_gaps_and_of_an_empty_feed(spark):
    row = lambda claim, status, folder, of=None: dict(claim_id=claim, claim_status=status, claim_reference_id=of, source_file=f"{folder}/rb_1.csv")
    feed = [row("f1", "PAID", "2024.02.01"), row("r1", "REVERSED", "2024.02.02", "f2"), row("f2", "PAID", "2024.04.16"),
            row("r2", "REVERSED", "2024.04.17", "f1"), row("r2", "REVERSED", "2024.04.17", "f1")]
    table = [tuple(r.get(name) for name in SCHEMAS["pos_feed"].names) for r in feed]
    found = pos_period_readiness(spark.createDataFrame(table, SCHEMAS["pos_feed"])).orderBy("period_start").collect()
    assert [(r.feed_rows, r.repeated_rows, r.unmatched_reversals) for r in found] == [(1, 0, 0), (1, 0, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 0, 0), (1, 1, 0)]
    assert found[2].missing_days == [dt.date(2024, 2, 17) + n * DAY for n in range(14)]
    assert pos_period_readiness(spark.createDataFrame([], SCHEMAS["pos_feed"])).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_reserve(spark, odd, dataset):
    folder, closing = odd.replace("odd", dataset), 2025 * 12 + 8
    month = lambda t: t.year * 12 + t.month - 1
    billed, reversed_at = Counter(), defaultdict(Counter)
    for c in plain.fills(folder):
        start, lag = month(c.valid_from), month(c.valid_to) - month(c.valid_from)
        if not plain.is_test(c) and start <= closing and lag >= 1:
            billed[start] += -plain.money(c.total_paid_response)
            if start + lag <= closing:
                reversed_at[start][lag] += -plain.money(c.total_paid_response)
    rate = {}
    for lag in (1, 2, 3):
        old = [m for m in billed if m + lag <= closing]
        rate[lag] = float(sum(reversed_at[m][lag] for m in old)) / float(sum(billed[m] for m in old))
    found = jobs.reversal_reserve(spark, folder).collect()
    assert {month(r.month_start) for r in found} == billed.keys()
    for r in found:
        m = month(r.month_start)
        assert (r.billed_fee, r.reversed_fee) == (billed[m], sum(reversed_at[m].values()))
        assert r.expected_reversal == pytest.approx(float(billed[m]) * sum(rate[lag] for lag in rate if m + lag > closing))
    assert sum(r.expected_reversal != 0 for r in found) == 3
