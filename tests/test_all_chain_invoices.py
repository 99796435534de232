"""Invoices of all chains in one run: the contract book and the publication run."""

import datetime as dt
from collections import Counter
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from tallyrx import jobs
from tallyrx.functions.dates import Period
from tallyrx.plans.contract_book import CONTRACTS, contract_book_invoice
from tallyrx.plans.invoices import invoice_claim_detail, monthly_net_invoice
from tallyrx.plans.publication import all_invoices, publish
from tallyrx.sources.tables import Catalog
from tests import plain

BASES = {"03": "AWP", "04": "UNC", "07": "MAC", "13": "WAC", "20": "NADAC"}
name = lambda text: (text or "").strip().lower()


class Tables:
    def __init__(self, folder):
        read = lambda table: plain.rows(folder, table)
        self.fills = plain.fills(folder)
        self.pharmacy = plain.Versions(read("pharmacy_history"), lambda v: v.npi, lambda v: v.chain_code)
        self.drug = plain.Versions(read("drug_history"), lambda v: v.ndc, plain.first_known)
        self.price = plain.Versions(read("price_history"), lambda v: (v.price_bin, v.ndc), plain.first_known)
        self.partner = {h.cardholder_id: h.partner for h in read("cardholders")}
        self.rates = read("chain_rates")
        self.lists = read("drug_lists")

    def listed(self, which, ndc, when):
        return any(e.list_name == which and e.ndc == ndc and e.valid_from <= when < e.valid_to for e in self.lists)

    def prices(self, price_list, claim):
        found = self.price.at((price_list, claim.product_id), plain.service(claim))
        return [getattr(found, column, None) for column in ("awp", "wac", "nadac", "gpi_nadac")]


def sign_of(claim, start, end):
    paid, until = claim.valid_from.date(), claim.valid_to.date()
    return 1 if start <= paid <= end < until else -1 if paid < start <= until <= end else 0


def terms_of(chain, claim, msc, nadac_generic, awp, wac, nadac):
    """(drug type, basis) under each chain's rules."""
    billed, multi = BASES.get(claim.basis_of_reimbursement_determination_resp), msc == "Y"
    generic = {"A14": multi or claim.dispense_as_written == "5", "C22": (nadac_generic and nadac is not None) or (multi and nadac is None),
               "J63": nadac_generic or (nadac_generic is None and multi)}.get(chain, multi)
    basis = "UNC" if billed == "UNC" or (nadac is None and awp is None) else "NADAC" if nadac else "AWP"
    if chain == "A14":
        basis = billed
    if chain == "G40":
        basis = "UNC" if billed == "UNC" else "AWP" if not generic else "NADAC" if nadac else "WAC" if wac else "UNC"
    return ("generic" if generic else "brand"), basis


def expected_book(tables, start, end):
    begins = {c.chain_code: c.first_service for c in CONTRACTS}
    lines = {}
    for c in tables.fills:
        sign, at = sign_of(c, start, end), plain.service(c)
        store = tables.pharmacy.at(c.npi, at)
        if not sign or plain.is_test(c) or c.bin_number != "610415" or not store or c.claim_date_of_service < begins.get(store.chain_code, dt.date.max):
            continue
        drug, (awp, wac, nadac, group) = tables.drug.at(c.product_id, at), tables.prices("610415", c)
        kind, basis = terms_of(store.chain_code, c, getattr(drug, "multi_source_code", None), getattr(drug, "nadac_is_generic", None), awp, wac, nadac)
        days, partner = 30 if c.days_supply is None else c.days_supply, name(tables.partner.get(c.cardholder_id))
        midnight = dt.datetime.combine(c.claim_date_of_service, dt.time())
        covering = [r for r in tables.rates if name(r.chain_name) == name(store.chain_name) and (r.bin_number, r.drug_type, r.price_basis) == ("610415", kind, basis)
                    and r.valid_from <= midnight <= r.valid_to and None not in (r.days_supply_from, r.days_supply_to)
                    and r.days_supply_from <= days <= r.days_supply_to]
        full = contracted = plain.money(c.usual_and_customary_charge)
        if basis != "UNC":
            if not covering:
                continue
            own = lambda r: 0 if partner and name(r.partner) == partner else 1 if not name(r.partner) else 2
            rate = min(covering, key=lambda r: (own(r), -r.target_rate)).target_rate
            cost = ({"AWP": awp, "WAC": wac, "NADAC": nadac or group}.get(basis) or 0) * (c.quantity_dispensed or Decimal(0))
            full, contracted = plain.to_cent(cost), plain.to_cent(cost * (100 - rate) / 100)
        line = lines.setdefault((store.chain_code, kind, basis), [0] * 5)
        for n, amount in enumerate((1, plain.money(c.ingredient_cost_paid_resp), -plain.money(c.total_paid_response), full, contracted)):
            line[n] += sign * amount
    return {(*key, *line) for key, line in lines.items()}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_contract_book(spark, odd, dataset):
    folder = odd.replace("odd", dataset)
    found = {tuple(r) for r in jobs.contract_book_invoice(spark, folder).collect()}
    assert found == expected_book(Tables(folder), dt.date(2025, 5, 1), dt.date(2025, 5, 31))
    assert len({chain for chain, *_ in found}) >= 4


def test_a_chain_alone_has_the_same_lines(spark, sf01):
    alone = contract_book_invoice(Catalog(spark, sf01), Period.month(2025, 5), "610415", [CONTRACTS[2]])
    together = jobs.contract_book_invoice(spark, sf01).filter(F.col("chain_code") == CONTRACTS[2].chain_code)
    assert sorted(map(tuple, alone.collect())) == sorted(map(tuple, together.collect())) != []


def test_one_wrong_invoice_is_withheld(spark, sf01, tmp_path):
    catalog, period = Catalog(spark, sf01), Period.month(2024, 3)
    lines, detail = all_invoices(catalog, period)
    wrong = F.when(F.col("chain_code") == "C22", F.col("fee") + 1).otherwise(F.col("fee")).cast("decimal(18,2)")
    status = {r.chain_code: r.status for r in publish(lines.withColumn("fee", wrong), detail, period, str(tmp_path)).collect()}
    assert status.pop("C22") == "withheld" and set(status.values()) == {"published"} and len(status) > 5
    for table in ("invoice", "claim_detail"):
        assert {folder.name for folder in (tmp_path / table).glob("chain_code=*")} == {f"chain_code={chain}" for chain in status}
    read = lambda table: spark.read.option("header", True).csv(str(tmp_path / table / "chain_code=A14" / "period_start=2024-03-01"))
    alone = monthly_net_invoice(catalog, period, "A14").select("drug_type", "net_claims", "fee", "grand_total_fee").collect()
    assert {tuple(r) for r in read("invoice").select("drug_type", "net_claims", "fee", "grand_total_fee").collect()} == {tuple(map(str, r)) for r in alone}
    written = [r.fill_date for r in read("claim_detail").collect()]
    assert written == sorted(written, reverse=True) and len(written) == invoice_claim_detail(catalog, period, "A14").count()


def category_of(c, drug, exempt, specialty):
    generic, otc = getattr(drug, "multi_source_code", None) == "Y", getattr(drug, "is_otc", None)
    if exempt:
        return "exempt generic"
    if generic and otc and not specialty:
        return "OTC generic"
    if c.dispense_as_written == "5" or (generic and otc is False and not specialty):
        return "generic"
    if generic and specialty:
        return "specialty generic"
    return "OTC brand" if not generic and otc and not specialty else "brand"


def test_category_discount(spark, sf01):
    folder = sf01.replace("sf0.01", "sf0.1")
    tables, lines, groups_of = Tables(folder), {}, Counter()
    for c in tables.fills:
        at = plain.service(c)
        if (plain.is_test(c) or not dt.date(2023, 1, 1) <= c.valid_from.date() <= dt.date(2023, 3, 31) or c.valid_to <= dt.datetime(2026, 1, 1)
                or c.bin_number not in ("610415", "004872", "610592") or c.basis_of_reimbursement_determination_resp != "03"
                or getattr(tables.pharmacy.at(c.npi, at), "chain_code", None) != "A14"):
            continue
        category = category_of(c, tables.drug.at(c.product_id, at), c.bin_number == "610415" and tables.listed("exempt", c.product_id, at),
                               c.bin_number == "004872" and tables.listed("specialty", c.product_id, at))
        own = c.bin_number == "610415" and name(tables.partner.get(c.cardholder_id)) == "lumen savings"
        groups = ["carved"] * own + ["rest"] * (not own or c.claim_date_of_service < dt.date(2023, 1, 21))
        groups_of[len(groups)] += 1
        awp = tables.prices("004872" if c.bin_number == "004872" else "610415", c)[0]
        for group in groups:
            line = lines.setdefault((c.bin_number, group, category), [0, Decimal(0), Decimal(0)])
            line[0] += 1
            line[1] += plain.to_cent((awp or 0) * (c.quantity_dispensed or Decimal(0)) + Decimal(0))
            line[2] += plain.money(c.ingredient_cost_paid_resp)
    discount = lambda full, paid: ((full - paid) / full).quantize(Decimal("0.0001"), ROUND_HALF_EVEN) if full else None
    found = {tuple(r) for r in jobs.drug_category_discount(spark, folder).collect()}
    assert found == {(*key, n, full, paid, discount(full, paid)) for key, (n, full, paid) in lines.items()}
    assert groups_of[2] and {category for _, _, category in lines} == {"exempt generic", "OTC generic", "generic", "specialty generic", "OTC brand", "brand"}
