"""The greater-of payout against a brute-force computation over small tables built here."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from tallyrx.operators.enrich import DIMENSIONS
from tallyrx.plans.payouts import greater_of_share_or_minimum
from tallyrx.sources.tables import SCHEMAS, Catalog

OPEN = dt.datetime(2300, 1, 1)
CENT = Decimal("0.01")


def _claim(**values):
    return tuple(values.get(f.name) for f in SCHEMAS["claims"].fields)


def _tables():
    # Made-up claims, pharmacies and fees: copies, UNC and null codes, rejected answers, null
    # fees, reversals inside and after the fill month, a pharmacy that joins the network
    # mid-way, one whose network flag is null and one that is unknown.
    rng = random.Random(21)
    pharmacies = [
        (1, "A14", "Alder", "TX", "1", True, dt.datetime(2020, 1, 1), OPEN),
        (2, "B01", "Birch", "OH", "2", False, dt.datetime(2020, 1, 1), dt.datetime(2024, 2, 1)),
        (2, "B01", "Birch", "OH", "2", True, dt.datetime(2024, 2, 1), OPEN),
        (3, "C07", "Cedar", None, "3", None, dt.datetime(2020, 1, 1), OPEN),
    ]
    claims, fees = [], []
    for i in range(300):
        paid = dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 89), minutes=rng.randint(0, 1439))
        until = rng.choice([OPEN, OPEN, paid + dt.timedelta(days=rng.randint(0, 75))])
        rx = f"rx{i}"
        row = _claim(authorization_number=f"A{i}", rx_id=rx, bin_number="610415", npi=rng.choice([1, 2, 3, 4]),
                     claim_date_of_service=paid.date() - dt.timedelta(days=rng.choice([0, 0, 3])),
                     valid_from=paid, valid_to=until, product_id=7, fill_status="filled", transaction_code="B1",
                     basis_of_reimbursement_determination_resp=rng.choice(["03", "04", "20", None]),
                     total_paid_response=rng.choice([None, -250, -400, -90, 120]),
                     transaction_response_status=rng.choice(["P", "P", "D", "R", "S"]), correlation_id=f"k{i}")
        claims.append(row)
        if rng.random() < 0.1:
            claims.append(row)
        if rng.random() < 0.8:
            fees.append((rx, paid, None, None, rng.choice([None, Decimal("0.35"), Decimal("1.10")])))
            if rng.random() < 0.1:
                fees.append((rx, paid, None, None, Decimal("0.50")))
    return claims, pharmacies, fees


def _round(x):
    return x.quantize(CENT, rounding=ROUND_HALF_UP)


def _brute_force(claims, pharmacies, fees, percent=Decimal("0.50"), minimum=Decimal("2.25")):
    col = {f.name: i for i, f in enumerate(SCHEMAS["claims"].fields)}
    fills = {}
    for c in claims:
        fills.setdefault(c[col["correlation_id"]], c)
    fee = {}
    for rx, vf, _, _, pf in fees:
        if pf is not None:
            fee[(rx, vf)] = max(fee.get((rx, vf), pf), pf)
    counted = []
    for c in fills.values():
        vf, vt = c[col["valid_from"]], c[col["valid_to"]]
        month = vf.date().replace(day=1)
        next_month = (month + dt.timedelta(days=32)).replace(day=1)
        if c[col["basis_of_reimbursement_determination_resp"]] == "04":
            continue
        if c[col["transaction_response_status"]] not in ("P", "D") or vt < dt.datetime.combine(next_month, dt.time()):
            continue
        probe = dt.datetime.combine(c[col["claim_date_of_service"]], dt.time(12))
        versions = [p for p in pharmacies if p[0] == c[col["npi"]] and p[6] <= probe < p[7]]
        if not versions or not max(versions, key=lambda p: p[6])[5]:
            continue
        tpr = c[col["total_paid_response"]] or 0
        net = Decimal(-tpr) * CENT - fee.get((c[col["rx_id"]], vf), Decimal(0))
        counted.append((month, net, vt))
    months = {}
    for month, net, _ in counted:
        n, total = months.get(month, (0, Decimal(0)))
        months[month] = (n + 1, total + net)
    method = {m: ("share" if _round(percent * t) >= minimum * n else "minimum") for m, (n, t) in months.items()}
    backs = {}
    for month, net, vt in counted:
        if vt < OPEN:
            back = vt.date().replace(day=1)
            n, total = backs.get(back, (0, Decimal(0)))
            backs[back] = (n + 1, total + (percent * net if method[month] == "share" else minimum))
    out = {}
    for m in set(months) | set(backs):
        n, total = months.get(m, (0, Decimal(0)))
        share, floor = _round(percent * total), _round(minimum * n)
        r, claw = backs.get(m, (0, Decimal(0)))
        earned = (share if method[m] == "share" else floor) if m in months else Decimal(0)
        out[m] = (n, total, share, floor, method.get(m), r, _round(claw), earned - _round(claw))
    return out


def test_greater_of_share_or_minimum_matches_a_brute_force(spark):
    claims, pharmacies, fees = _tables()
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in DIMENSIONS}
    tables["claims"] = spark.createDataFrame(claims, SCHEMAS["claims"])
    tables["pharmacy_history"] = spark.createDataFrame(pharmacies, SCHEMAS["pharmacy_history"])
    tables["processing_fees"] = spark.createDataFrame(fees, SCHEMAS["processing_fees"])
    got = {r.month_start: (r.fills, r.net_fee, r.share, r.minimum, r.method, r.reversals, r.clawback, r.payout)
           for r in greater_of_share_or_minimum(Catalog(spark, None, tables)).collect()}
    expected = _brute_force(claims, pharmacies, fees)
    assert len(expected) >= 4
    assert got == expected


def _promotion_tables():
    # Made-up cards and claims: cards issued before and after the promotion start, one card
    # holding a third of all claims, cash-price claims, copies, claims reversed inside their
    # month, reversed later (before and after the as-of time) and never reversed, and fills
    # that share a payment time on one card.
    rng = random.Random(8)
    cards = [(f"C{i}", "p1", dt.date(2023, 11, 1) + dt.timedelta(days=10 * i)) for i in range(12)]
    claims = []
    t_shared = dt.datetime(2024, 2, 10, 9, 30)
    for i in range(240):
        card = "C5" if i % 3 == 0 else f"C{rng.randint(0, 12)}"
        paid = t_shared if i % 40 == 0 else (
            dt.datetime(2023, 11, 20) + dt.timedelta(days=rng.randint(0, 150), seconds=rng.randint(0, 86399)))
        until = rng.choice([OPEN, paid + dt.timedelta(days=rng.randint(0, 90))])
        row = _claim(authorization_number=f"A{i}", rx_id=f"rx{i}", bin_number="610415", npi=1,
                     claim_date_of_service=paid.date(), valid_from=paid, valid_to=until, product_id=7,
                     fill_status="filled", transaction_code="B1", correlation_id=f"k{i:03d}", cardholder_id=card,
                     basis_of_reimbursement_determination_resp=rng.choice(["03", "04", None]))
        claims.append(row)
        if rng.random() < 0.1:
            claims.append(row)
    return cards, claims


def _promotion_brute_force(enrolled, claims, as_of):
    from tallyrx.plans.claims import DEDUCTION_STEPS, OUTSTANDING_STEPS

    col = {f.name: i for i, f in enumerate(SCHEMAS["claims"].fields)}
    fills = {}
    for c in claims:
        if (c[col["basis_of_reimbursement_determination_resp"]] != "04"
                and c[col["claim_date_of_service"]] >= enrolled.get(c[col["cardholder_id"]], dt.date.max)):
            fills.setdefault(c[col["correlation_id"]], c)
    events = []
    for c in fills.values():
        vf, vt = c[col["valid_from"]], c[col["valid_to"]]
        month = vf.date().replace(day=1)
        if vt < dt.datetime.combine((month + dt.timedelta(days=32)).replace(day=1), dt.time()):
            continue
        events.append((c[col["cardholder_id"]], vf, c[col["correlation_id"]], 1))
        if vt < as_of:
            events.append((c[col["cardholder_id"]], vt, c[col["correlation_id"]], -1))
    balance, months = {}, {}
    for card, t, cid, delta in sorted(events, key=lambda e: (e[0], e[1], e[2], e[3])):
        prev = balance.get(card, 0)
        balance[card] = prev + delta
        step = (prev, prev + delta)
        m = months.setdefault(t.date().replace(day=1), [set(), 0, Decimal(0), Decimal(0)])
        m[0].add(card)
        m[1] += delta == 1
        m[2] += Decimal(DEDUCTION_STEPS.get(step, "0"))
        m[3] += Decimal(OUTSTANDING_STEPS.get(step, "0"))
    out, running = {}, Decimal(0)
    for m in sorted(months):
        users, n, deduction, outstanding = months[m]
        running += outstanding
        out[m] = (len(users), n, deduction, outstanding, running)
    return out


def test_promotion_balance_clawback_matches_a_brute_force(spark):
    from tallyrx.plans.payouts import promotion_balance_clawback

    cards, claims = _promotion_tables()
    as_of = dt.datetime(2024, 4, 1)
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in DIMENSIONS}
    tables["claims"] = spark.createDataFrame(claims, SCHEMAS["claims"])
    enrolled = {card: issued for card, _, issued in cards if card not in ("C7", "C9")}  # new cards off the promotion
    tables["promotion_cards"] = spark.createDataFrame(list(enrolled.items()), SCHEMAS["promotion_cards"])
    got = {r.month_start: (r.users, r.fills, r.deduction, r.outstanding_change, r.outstanding_balance)
           for r in promotion_balance_clawback(Catalog(spark, None, tables), as_of).collect()}
    expected = _promotion_brute_force(enrolled, claims, as_of)
    assert len(expected) >= 4
    assert got == expected


def test_off_feed_flag_matches_a_brute_force(spark):
    from tallyrx.plans.payouts import off_feed_flag

    # Made-up price groups with a gap and an overlap, and drugs that are listed, taken off, listed
    # twice at a time or without a price.
    day = dt.datetime
    groups = [(1, "PG01", day(2024, 1, 1), day(2024, 2, 1)), (1, "PG02", day(2024, 2, 10), OPEN),
              (2, "PG02", day(2024, 1, 15), OPEN), (2, "PG01", day(2024, 2, 20), OPEN)]
    listed = [("PG01", 7, Decimal("2.5"), day(2024, 1, 1), day(2024, 3, 1)), ("PG01", 7, None, day(2024, 2, 1), day(2024, 2, 15)),
              ("PG02", 7, None, day(2024, 1, 20), day(2024, 2, 18)), ("PG02", 8, Decimal("1.0"), day(2024, 1, 1), OPEN)]
    rng = random.Random(4)
    claims = []
    for i in range(200):
        paid = day(2024, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 70))
        claims.append(_claim(authorization_number=f"A{i}", rx_id=f"rx{i}", npi=rng.choice([1, 2, 3]),
                             bin_number=rng.choice(["610415", "004872", "017133"]), product_id=rng.choice([7, 8, 9]),
                             claim_date_of_service=paid.date(), valid_from=paid, valid_to=OPEN,
                             fill_status="filled", transaction_code="B1", correlation_id=f"k{i}"))
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in DIMENSIONS}
    tables["claims"] = spark.createDataFrame(claims, SCHEMAS["claims"])
    tables["pharmacy_price_groups"] = spark.createDataFrame(groups, SCHEMAS["pharmacy_price_groups"])
    tables["price_group_drugs"] = spark.createDataFrame(listed, SCHEMAS["price_group_drugs"])
    got = {r.correlation_id: r.off_feed for r in off_feed_flag(Catalog(spark, None, tables)).collect()}

    col = {f.name: i for i, f in enumerate(SCHEMAS["claims"].fields)}
    expected = {}
    for c in claims:
        t, npi, ndc = c[col["valid_from"]], c[col["npi"]], c[col["product_id"]]
        group = max(((g[2], g[1]) for g in groups if g[0] == npi and g[2] <= t < g[3]), default=(None, None))[1]
        expected[c[col["correlation_id"]]] = not any(d[0] == group and d[1] == ndc and d[3] <= t < d[4] for d in listed)
    assert got == expected
    assert 0 < sum(expected.values()) < len(expected)
