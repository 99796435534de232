"""Restated invoices, exports, history faults, card cohorts and rate card changes, against plain Python."""

import csv
import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tallyrx import jobs
from tallyrx.functions.dates import Period
from tallyrx.plans import exports
from tallyrx.sources.tables import Catalog
from tests import plain

OPEN = dt.datetime(2300, 1, 1)
BINS = ("610415", "004872", "610592")
DATASETS = pytest.mark.parametrize("dataset", ["sf0.01", "odd"])


def main_invoice_drug_type(claim, drug):
    portal = claim.claim_date_of_service >= dt.date(2024, 4, 1) and claim.bin_number == "004872"
    generic = claim.dispense_as_written == "5" or drug and (drug.multi_source_code == "Y" or portal and drug.name_type_code == "G")
    return "generic" if generic else "brand"


def histories(folder):
    """Chains and drugs as of a time; of versions that start together the first by chain, or by codes with nulls last."""
    last = lambda *values: [(v is None, v or "") for v in values]
    return (plain.Versions(plain.rows(folder, "pharmacy_history"), lambda v: v.npi, lambda v: last(v.chain_code)),
            plain.Versions(plain.rows(folder, "drug_history"), lambda v: v.ndc, lambda v: last(v.multi_source_code, v.name_type_code)))


@DATASETS
def test_restatement(spark, odd, dataset):
    folder = odd.replace("odd", dataset)
    chains, drugs = histories(folder)
    earliest = {}
    fills = plain.fills(folder)
    for c in fills:
        if c.valid_to == OPEN and c.authorization_number is not None:
            earliest[c.authorization_number] = min(earliest.get(c.authorization_number, (OPEN, "")), (c.valid_from, c.correlation_id))
    month = lambda t: t.date().replace(day=1)
    lines, reasons = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)]), {}
    for c in fills:
        pharmacy = chains.at(c.npi, plain.service(c))
        if plain.is_test(c) or c.bin_number not in BINS or not pharmacy or pharmacy.chain_code is None:
            continue
        code = c.basis_of_reimbursement_determination_resp
        if c.valid_to == OPEN and earliest[c.authorization_number] != (c.valid_from, c.correlation_id):
            reasons[c.correlation_id] = "billed twice"
        elif (pharmacy.chain_code, code, c.claim_date_of_service) == ("G40", "07", dt.date(2024, 8, 1)):
            reasons[c.correlation_id] = "wrong basis"
        if month(c.valid_from) >= month(c.valid_to):
            continue
        fee = Decimal(0) if code == "04" else -plain.money(c.total_paid_response)
        for time, sign in ((c.valid_from, 1), (c.valid_to, -1)):
            if time != OPEN:
                line = lines[month(time), pharmacy.chain_code, main_invoice_drug_type(c, drugs.at(c.product_id, plain.service(c)))]
                stays = c.correlation_id not in reasons
                for n, amount in enumerate((sign, sign * stays, sign * fee, sign * stays * fee)):
                    line[n] += amount
    expected = {(*key, *line, line[3] - line[2]) for key, line in lines.items() if line[0] != line[1] or line[2] != line[3]}
    assert {tuple(r) for r in jobs.invoice_restatement(spark, folder).collect()} == expected and expected
    assert {r.correlation_id: r.reason for r in jobs.restated_claims(spark, folder).collect()} == reasons


def test_exports(spark, sf01, tmp_path):
    period, cat = Period.month(2025, 5), Catalog(spark, sf01)
    found = exports.write_exports(cat, period, str(tmp_path)).collect()
    chains, _ = histories(sf01)
    expected = {}
    for c in plain.fills(sf01):
        pharmacy = chains.at(c.npi, plain.service(c))
        filled = period.lo <= c.valid_from < period.hi <= c.valid_to
        undone = c.valid_from < period.lo <= c.valid_to < period.hi
        if plain.is_test(c) or c.bin_number not in BINS or not pharmacy or not (filled or undone):
            continue
        reversal, number, ndc = str(c.valid_to.date()) if undone else "", c.authorization_number, str(c.product_id).zfill(11)
        fee = Decimal("0.00") if c.basis_of_reimbursement_determination_resp == "04" else -plain.money(c.total_paid_response) * (-1 if undone else 1)
        fee = f"{fee + 0:.2f}"
        layout = {"C22": [number, str(c.claim_date_of_service), str(c.valid_from.date()), ndc, fee],
                  "G40": [str(c.valid_from.date()), reversal, f'="{number}"', f'="{ndc}"', fee],
                  "H09": ["+".join(x or "" for x in (c.bin_number, c.process_control_number, c.group_id)), str(c.npi), f'="{number}"', reversal]}
        if pharmacy.chain_code in layout:
            expected[c.correlation_id] = (pharmacy.chain_code, layout[pharmacy.chain_code])
    assert {r.correlation_id: (r.chain_code, r.fields) for r in found} == expected and len(found) == len(expected)
    for chain in ("C22", "G40", "H09"):
        files = (tmp_path / chain / "claim_export" / "2025-05-01_2025-05-31").glob("part-*.csv")
        tables = [list(csv.reader(open(file, newline=""))) for file in files]
        headings = next(r.headings for r in found if r.chain_code == chain)
        assert all(table[0] == headings for table in tables if table)
        assert sorted(row for table in tables for row in table[1:]) == sorted(fields for code, fields in expected.values() if code == chain)


def test_a_layout_with_card_numbers_is_refused(spark, sf01):
    layout = [exports.Field("A14", "Card", ("cardholder_id",))]
    with pytest.raises(exports.RefusedLayout, match="cardholder_id"):
        exports.recipient_claim_export(Catalog(spark, sf01), Period.month(2025, 5), layout)


@DATASETS
def test_history_faults(spark, odd, dataset):
    folder = odd.replace("odd", dataset)
    claims = [c for c in plain.fills(folder) if not plain.is_test(c)]
    expected, listed = defaultdict(lambda: [set(), 0, Decimal(0)]), set()
    for table, column in (("pharmacy_history", "npi"), ("drug_history", "product_id"), ("drug_attributes", "product_id"), ("price_history", "product_id")):
        versions = defaultdict(list)
        for v in plain.rows(folder, table):
            values = dict(vars(v))
            key = (values.pop("price_bin", ""), values.pop("npi" if column == "npi" else "ndc"))
            versions[key].append((values.pop("valid_from"), values.pop("valid_to"), tuple(values.values())))
        for c in claims:
            price_list = (c.bin_number if c.bin_number in ("610415", "004872") else "610415") if table == "price_history" else ""
            key = (price_list, getattr(c, column))
            held = {told for start, end, told in versions.get(key, []) if start <= plain.service(c) < end}
            fault = "unknown key" if key not in versions else "gap" if not held else "conflict" if len(held) > 1 else None
            if fault:
                line = expected[table, fault]
                line[0].add(key[1])
                line[1] += 1
                line[2] -= plain.money(c.total_paid_response)
                listed.add((c.correlation_id, table, fault))
    found = {tuple(r) for r in jobs.history_fault_impact(spark, folder).collect()}
    assert found == {(*key, len(keys - {None}), claims, fee) for key, (keys, claims, fee) in expected.items()}
    assert {tuple(r)[:3] for r in jobs.history_fault_claims(spark, folder).collect()} == listed


@DATASETS
def test_card_cohorts(spark, odd, dataset):
    folder, last = odd.replace("odd", dataset), 2025 * 4 + 3
    quarter = lambda day: day.year * 4 + (day.month - 1) // 3
    name = lambda partner: None if partner is None else partner.strip(" ").lower()
    cards = {c.cardholder_id: c for c in plain.rows(folder, "cardholders") if c.created_date}
    issued = Counter((name(c.partner), quarter(c.created_date)) for c in cards.values())
    fee, active = Counter(), defaultdict(set)
    for c in plain.fills(folder):
        card = cards.get(c.cardholder_id)
        if plain.is_test(c) or not card or c.valid_from.date() < card.created_date:
            continue
        cohort, paid, undone = (name(card.partner), quarter(card.created_date)), quarter(c.valid_from), quarter(c.valid_to)
        fee[cohort, paid] -= plain.money(c.total_paid_response)
        fee[cohort, undone] += plain.money(c.total_paid_response)
        if paid != undone:
            active[cohort, paid].add(c.cardholder_id)
    expected = set()
    for cohort, cards_issued in issued.items():
        so_far = Decimal(0)
        for at in range(cohort[1], last + 1):
            so_far += fee[cohort, at]
            start = dt.date(cohort[1] // 4, cohort[1] % 4 * 3 + 1, 1)
            expected.add((cohort[0], start, at - cohort[1], cards_issued, len(active[cohort, at]), fee[cohort, at] + Decimal(0),
                          (so_far / cards_issued).quantize(Decimal("0.0001"), ROUND_HALF_UP)))
    assert {tuple(r) for r in jobs.partner_card_cohorts(spark, folder).collect()} == expected
