"""Runnable report jobs: each takes ``(spark, tables_dir)`` and returns a lazy DataFrame.

A job binds one report plan to its standard parameters (period, chain, BINs, as-of time) and
reads the tables from ``tables_dir``. Call the plan functions directly to bill other periods
or chains.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyrx.functions.dates import Period
from tallyrx.plans import categories, cohorts, contract_book, exports, history_faults, invoices, payout_history, pos_ledger, pos_readiness, publication, rate_changes, reserve, restatement, settlement
from tallyrx.plans import claims as C
from tallyrx.plans import payouts as Y
from tallyrx.plans import pos as POS
from tallyrx.sources import pos_feed as FEED
from tallyrx.plans import reconcile as R
from tallyrx.plans import staging as S
from tallyrx.plans import pricing as P
from tallyrx.session import checkpoint_dir
from tallyrx.sources.sinks import report_manifest
from tallyrx.sources.tables import Catalog
from tallyrx.streaming import claim_lifetimes, pos_totals
from tallyrx.streaming.files import table_source

MARCH_2024 = Period.month(2024, 3)
AS_OF = dt.datetime(2026, 1, 1)


def monthly_net_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.monthly_net_invoice(Catalog(spark, tables_dir), MARCH_2024, "A14")


def invoice_claim_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoices.invoice_claim_detail(Catalog(spark, tables_dir), MARCH_2024, "A14")


def _cat(spark: SparkSession, tables_dir: str) -> Catalog:
    return Catalog(spark, tables_dir)


def signed_period_ledger(spark, tables_dir):
    return C.signed_period_ledger(_cat(spark, tables_dir), MARCH_2024)


def still_valid_fills(spark, tables_dir):
    return C.still_valid_fills(_cat(spark, tables_dir), MARCH_2024, AS_OF)


def central_time_period_fills(spark, tables_dir):
    return C.central_time_period_fills(_cat(spark, tables_dir), MARCH_2024)


def first_row_per_authorization(spark, tables_dir):
    return C.first_row_per_authorization(_cat(spark, tables_dir))


def lifetime_events(spark, tables_dir):
    return C.lifetime_events(_cat(spark, tables_dir), AS_OF)


def reversal_event_anti_join(spark, tables_dir):
    return C.reversal_event_anti_join(_cat(spark, tables_dir), MARCH_2024)


def transaction_type(spark, tables_dir):
    return C.transaction_type(_cat(spark, tables_dir))


def basis_abbreviation(spark, tables_dir):
    return C.basis_abbreviation(_cat(spark, tables_dir))


def days_supply_bands(spark, tables_dir):
    return C.days_supply_bands(_cat(spark, tables_dir))


def line_of_business(spark, tables_dir):
    return C.line_of_business(_cat(spark, tables_dir))


def contract_routing(spark, tables_dir):
    return C.contract_routing(_cat(spark, tables_dir))


def drug_type_rule(spark, tables_dir):
    return C.drug_type_rule(_cat(spark, tables_dir))


def reconciliation_basis(spark, tables_dir):
    return C.reconciliation_basis(_cat(spark, tables_dir))


def exclusion_reason(spark, tables_dir):
    return C.exclusion_reason(_cat(spark, tables_dir))


def capped_price_flags(spark, tables_dir):
    return C.capped_price_flags(_cat(spark, tables_dir))


def dea_class_split(spark, tables_dir):
    return C.dea_class_split(_cat(spark, tables_dir))


def fee_direction_split(spark, tables_dir):
    return C.fee_direction_split(_cat(spark, tables_dir), MARCH_2024)


def revenue_share(spark, tables_dir):
    return C.revenue_share(_cat(spark, tables_dir), MARCH_2024)


def export_text_fields(spark, tables_dir):
    return C.export_text_fields(_cat(spark, tables_dir))


def point_in_time_pharmacy(spark, tables_dir):
    return C.point_in_time_pharmacy(_cat(spark, tables_dir))


def star_enrichment(spark, tables_dir):
    return C.star_enrichment(_cat(spark, tables_dir))


def gated_list_join(spark, tables_dir):
    return C.gated_list_join(_cat(spark, tables_dir))


def frozen_date_price_join(spark, tables_dir):
    return C.frozen_date_price_join(_cat(spark, tables_dir), dt.datetime(2024, 1, 3, 12))


def floor_clamped_price_join(spark, tables_dir):
    return C.floor_clamped_price_join(_cat(spark, tables_dir), dt.date(2021, 6, 1))


def list_membership_flags(spark, tables_dir):
    return C.list_membership_flags(_cat(spark, tables_dir))


def processing_fee_semijoin(spark, tables_dir):
    return C.processing_fee_semijoin(_cat(spark, tables_dir), MARCH_2024, "A14")


def lost_gained_authorizations(spark, tables_dir):
    return C.lost_gained_authorizations(_cat(spark, tables_dir))


def billing_calendar(spark, tables_dir):
    return C.billing_calendar(_cat(spark, tables_dir))


def previous_period_for_run_date(spark, tables_dir):
    return C.previous_period_for_run_date(_cat(spark, tables_dir))


def invoice_header(spark, tables_dir):
    return C.invoice_header(_cat(spark, tables_dir), net_days=30, seed=21030)


def monthly_distinct_prescriptions(spark, tables_dir):
    return C.monthly_distinct_prescriptions(_cat(spark, tables_dir))


def trailing_three_month_fee(spark, tables_dir):
    return C.trailing_three_month_fee(_cat(spark, tables_dir))


def running_claim_number(spark, tables_dir):
    return C.running_claim_number(_cat(spark, tables_dir), MARCH_2024, "610415", tier=15000)


def card_balance_charges(spark, tables_dir):
    return C.card_balance_charges(_cat(spark, tables_dir), AS_OF)


def best_rate_match(spark, tables_dir):
    return P.best_rate_match(_cat(spark, tables_dir))


def contracted_and_full_cost(spark, tables_dir):
    return P.contracted_and_full_cost(_cat(spark, tables_dir))


def per_claim_rate_variance(spark, tables_dir):
    return P.per_claim_rate_variance(_cat(spark, tables_dir))


def zero_cost_audit(spark, tables_dir):
    return P.zero_cost_audit(_cat(spark, tables_dir))


def join_cardinality_check(spark, tables_dir):
    return P.join_cardinality_check(_cat(spark, tables_dir))


def rate_coverage_check(spark, tables_dir):
    return P.rate_coverage_check(_cat(spark, tables_dir), MARCH_2024, "A14", "Alder Drug")


def price_basis_audit(spark, tables_dir):
    return P.price_basis_audit(_cat(spark, tables_dir), MARCH_2024)


def state_override_rate(spark, tables_dir):
    return P.state_override_rate(_cat(spark, tables_dir))


FIRST_HALF_MARCH_2024 = Period.half_month(2024, 3, second=False)


def central_time_invoice(spark, tables_dir):
    return invoices.central_time_invoice(_cat(spark, tables_dir), MARCH_2024, "B07")


def basis_code_invoice(spark, tables_dir):
    return invoices.basis_code_invoice(_cat(spark, tables_dir), MARCH_2024, "Dunmore Drug")


def price_availability_invoice(spark, tables_dir):
    return invoices.price_availability_invoice(_cat(spark, tables_dir), MARCH_2024, "C22")


def fee_direction_invoice(spark, tables_dir):
    return invoices.fee_direction_invoice(_cat(spark, tables_dir), FIRST_HALF_MARCH_2024, "E05", "610415")


def two_bin_invoice(spark, tables_dir):
    return invoices.two_bin_invoice(_cat(spark, tables_dir), Period.month(2025, 4), "G40",
                                    "610415", dt.date(2024, 8, 1), "017133", dt.date(2025, 3, 31))


def contract_priced_invoice(spark, tables_dir):
    return invoices.contract_priced_invoice(_cat(spark, tables_dir), Period.month(2025, 3), "H09", "610415",
                                            dt.date(2025, 1, 1))


def contract_priced_unrated(spark, tables_dir):
    """Claims of the contract-priced invoice's period that no rate row covers, so the invoice drops them."""
    return invoices.contract_priced_unrated(_cat(spark, tables_dir), Period.month(2025, 3), "H09", "610415",
                                            dt.date(2025, 1, 1))


def revenue_share_invoice(spark, tables_dir):
    return invoices.revenue_share_invoice(_cat(spark, tables_dir), FIRST_HALF_MARCH_2024, "J63", "610415")


def invoice_tie_out(spark, tables_dir):
    cat = _cat(spark, tables_dir)
    return invoices.invoice_tie_out(invoices.monthly_net_invoice(cat, MARCH_2024, "A14"),
                                    invoices.invoice_claim_detail(cat, MARCH_2024, "A14"), MARCH_2024)


def flat_fee_statement(spark, tables_dir):
    return Y.flat_fee_statement(_cat(spark, tables_dir), MARCH_2024, "610415", per_claim="3.00", net_days=45)


def paying_claim_fee_statement(spark, tables_dir):
    return Y.paying_claim_fee_statement(_cat(spark, tables_dir), Period.month(2024, 11), "610415",
                                        dt.date(2024, 10, 1), per_claim="1.00")


def licensee_fee_statement(spark, tables_dir):
    return Y.licensee_fee_statement(_cat(spark, tables_dir), MARCH_2024, "610415", group="G0007")


def licensee_claim_explanation(spark, tables_dir):
    """Each claim behind the licensee fee statement: its +1/-1/0 count and the fee rate it earns."""
    return Y.licensee_claim_explanation(_cat(spark, tables_dir), MARCH_2024, "610415", group="G0007")


def percentage_share_statement(spark, tables_dir):
    return Y.percentage_share_statement(_cat(spark, tables_dir), MARCH_2024, dt.date(2023, 1, 2))


def flat_or_share_statement(spark, tables_dir):
    return Y.flat_or_share_statement(_cat(spark, tables_dir), MARCH_2024, "610415")


def volume_tier_payout(spark, tables_dir):
    return Y.volume_tier_payout(_cat(spark, tables_dir), MARCH_2024, "610415", tier=15000)


def off_feed_flag(spark, tables_dir):
    return Y.off_feed_flag(_cat(spark, tables_dir))


def margin_share_floor_payout(spark, tables_dir):
    return Y.margin_share_floor_payout(_cat(spark, tables_dir), MARCH_2024)


def greater_of_share_or_minimum(spark, tables_dir):
    return Y.greater_of_share_or_minimum(_cat(spark, tables_dir), percent="0.50", minimum="2.25")


def promotion_balance_clawback(spark, tables_dir):
    return Y.promotion_balance_clawback(_cat(spark, tables_dir), AS_OF)


def line_of_business_performance(spark, tables_dir):
    """Reports per line of business go to a new folder beside the checkpoints."""
    root = f"{checkpoint_dir(spark).rstrip('/')}/performance-{uuid.uuid4().hex}"
    return R.write_performance(_cat(spark, tables_dir), Period.quarter(2024, 1), "A14", AS_OF, root)


def partner_rate_variance(spark, tables_dir):
    return R.partner_rate_variance(_cat(spark, tables_dir), Period.quarter(2025, 1), "Alder Drug", "610415",
                                   "Lumen Savings", AS_OF, dt.date(2024, 7, 1))


def portal_rate_variance(spark, tables_dir):
    return R.portal_rate_variance(_cat(spark, tables_dir), Period.quarter(2024, 3), "Alder Drug", AS_OF)


def annual_net_rate_variance(spark, tables_dir):
    return R.annual_net_rate_variance(_cat(spark, tables_dir), Period.year(2025), "Alder Drug", "610415",
                                      "Lumen Savings", AS_OF)


def state_override_variance(spark, tables_dir):
    return R.state_override_variance(_cat(spark, tables_dir), Period.quarter(2025, 2), "B07")


def reconciliation_tie_out(spark, tables_dir):
    cat = _cat(spark, tables_dir)
    q = Period.quarter(2025, 2)
    return R.reconciliation_tie_out(R.state_override_variance(cat, q, "B07"), R.state_override_detail(cat, q, "B07"))


def store_admin_fee_detail(spark, tables_dir):
    return R.store_admin_fee_detail(_cat(spark, tables_dir), Period.quarter(2025, 2), "B07")


def ytd_exclusion_aware_variance(spark, tables_dir):
    return R.ytd_exclusion_aware_variance(_cat(spark, tables_dir), Period.year(2024), "C22", "610415",
                                          dt.date(2024, 9, 3))


def exclusion_reason_summary(spark, tables_dir):
    return R.exclusion_reason_summary(_cat(spark, tables_dir), MARCH_2024, "C22")


def admin_fee_target_gap(spark, tables_dir):
    return R.admin_fee_target_gap(_cat(spark, tables_dir), Period.year(2024), "C22", target="4.50")


def legacy_band_matrix(spark, tables_dir):
    return R.legacy_band_matrix(_cat(spark, tables_dir), Period.quarter(2024, 2), "C22")


def discount_compliance(spark, tables_dir):
    return R.discount_compliance(_cat(spark, tables_dir), Period.quarter(2025, 1), "E05", "610415")


def direct_bin_variance_matrix(spark, tables_dir):
    return R.direct_bin_variance_matrix(_cat(spark, tables_dir), Period.quarter(2024, 4), "G40", "610415",
                                        dt.date(2024, 8, 1))


def ytd_margin_and_fee_metrics(spark, tables_dir):
    return R.ytd_margin_and_fee_metrics(_cat(spark, tables_dir), Period.year(2025), "H09", "610415",
                                        dt.date(2025, 1, 1))


def cumulative_share_reconciliation(spark, tables_dir):
    return R.cumulative_share_reconciliation(_cat(spark, tables_dir), Period.of("2025-04-01", "2025-12-31"),
                                             "J63", "610415")


def monthly_basis_split_summary(spark, tables_dir):
    return R.monthly_basis_split_summary(_cat(spark, tables_dir), Period.month(2025, 4), "Dunmore Drug")


def effective_rate_verdict(spark, tables_dir):
    return R.effective_rate_verdict(_cat(spark, tables_dir), Period.quarter(2025, 1), "Dunmore Drug")


def pos_feed_ingest(spark, tables_dir):
    """Refuses (raises ``MissingFeedDay``) when a day of the half-month has no feed file."""
    return FEED.pos_feed_ingest(_cat(spark, tables_dir).pos_feed, FIRST_HALF_MARCH_2024, require_complete=True)


def pos_config_load(spark, tables_dir):
    return FEED.pos_config_load(_cat(spark, tables_dir).pos_config)


# The statement steps below take the period's rows as delivered; the completeness check
# belongs to the ingest job above, which a scheduled run executes first.

def same_period_pair_cancellation(spark, tables_dir):
    rows = POS.ingest(_cat(spark, tables_dir), FIRST_HALF_MARCH_2024, require_complete=False)
    return POS.same_period_pair_cancellation(rows).select("claim_id", "claim_status", "schedule")


def pos_config_band_match(spark, tables_dir):
    cat = _cat(spark, tables_dir)
    return POS.pos_config_band_match(POS.ingest(cat, FIRST_HALF_MARCH_2024, require_complete=False), cat.pos_config)


def pos_unmatched_claims(spark, tables_dir):
    """Point-of-sale claims with zero or several configuration bands, which the statement leaves off."""
    cat = _cat(spark, tables_dir)
    return POS.unmatched_claims(POS.ingest(cat, FIRST_HALF_MARCH_2024, require_complete=False), cat.pos_config)


def pos_schedule_statement(spark, tables_dir):
    cat = _cat(spark, tables_dir)
    return POS.pos_schedule_statement(POS.ingest(cat, FIRST_HALF_MARCH_2024, require_complete=False), cat.pos_config)


def pos_feed_stream_totals(spark, tables_dir):
    """Daily totals of the whole feed, read as a stream; state is kept in the shared checkpoint folder."""
    run = f"{checkpoint_dir(spark).rstrip('/')}/pos_feed_stream_totals/{uuid.uuid4().hex}"
    pos_totals.run_daily_totals(spark, table_source(tables_dir, "pos_feed"), f"{run}/checkpoint", f"{run}/totals")
    return pos_totals.read_totals(spark, f"{run}/totals")


def claim_lifetime_stream(spark, tables_dir):
    """Lifetimes of all claims, read as a stream; state is kept in the shared checkpoint folder."""
    run = f"{checkpoint_dir(spark).rstrip('/')}/claim_lifetime_stream/{uuid.uuid4().hex}"
    claim_lifetimes.run_lifetimes(spark, table_source(tables_dir, "claims"), f"{run}/checkpoint", f"{run}/changes")
    return claim_lifetimes.lifetimes(spark, f"{run}/changes")


def pos_period_readiness(spark, tables_dir):
    return pos_readiness.pos_period_readiness(_cat(spark, tables_dir).pos_feed)


def reversal_reserve(spark, tables_dir):
    return reserve.reversal_reserve(_cat(spark, tables_dir), dt.date(2025, 9, 1))


def drug_category_discount(spark, tables_dir):
    return categories.drug_category_discount(_cat(spark, tables_dir), Period.quarter(2023, 1), "A14", invoices.MAIN_INVOICE_BINS, "Lumen Savings", AS_OF)


def contract_book_invoice(spark, tables_dir):
    return contract_book.contract_book_invoice(_cat(spark, tables_dir), Period.month(2025, 5), "610415")


def contract_book_unrated(spark, tables_dir):
    """Claims that the contracted chains' invoices leave out because no rate covers them."""
    return contract_book.contract_book_unrated(_cat(spark, tables_dir), Period.month(2025, 5), "610415")


def price_feed_compliance(spark, tables_dir):
    return Y.price_feed_compliance(_cat(spark, tables_dir), MARCH_2024)


def partner_settlement_run(spark, tables_dir):
    """Settle November 2024 with all partners; their reports go to a new folder beside the checkpoints."""
    root = f"{checkpoint_dir(spark).rstrip('/')}/settlement-{uuid.uuid4().hex}"
    return settlement.partner_settlement_run(_cat(spark, tables_dir), Period.month(2024, 11), root)


def invoice_publication_run(spark, tables_dir):
    """Publish every chain's March 2024 invoice to a new folder beside the checkpoints."""
    root = f"{checkpoint_dir(spark).rstrip('/')}/invoices-{uuid.uuid4().hex}"
    return publication.invoice_publication_run(_cat(spark, tables_dir), MARCH_2024, root)


def pos_payment_ledger(spark, tables_dir):
    """Settle all half-months of the feed; fills and statements are stored in a new folder beside the checkpoints."""
    cat, root = _cat(spark, tables_dir), f"{checkpoint_dir(spark).rstrip('/')}/pos-ledger-{uuid.uuid4().hex}"
    pos_ledger.settle(cat.pos_feed, cat.pos_config, root)
    return pos_ledger.payment_ledger(spark, root)


def invoice_restatement(spark, tables_dir):
    return restatement.invoice_restatement(_cat(spark, tables_dir))


def restated_claims(spark, tables_dir):
    """The claims that the restatement takes off the invoices, each with its reason."""
    return restatement.claims_taken_off(_cat(spark, tables_dir))


def recipient_claim_export(spark, tables_dir):
    """Export May 2025 to each chain with a layout; the files go to a new folder beside the checkpoints."""
    root = f"{checkpoint_dir(spark).rstrip('/')}/exports-{uuid.uuid4().hex}"
    return exports.write_exports(_cat(spark, tables_dir), Period.month(2025, 5), root)


def history_fault_impact(spark, tables_dir):
    return history_faults.history_fault_impact(_cat(spark, tables_dir))


def history_fault_claims(spark, tables_dir):
    return history_faults.history_fault_claims(_cat(spark, tables_dir))


def partner_card_cohorts(spark, tables_dir):
    return cohorts.partner_card_cohorts(_cat(spark, tables_dir), dt.date(2025, 10, 1))


def partner_payout_history(spark, tables_dir):
    """Close all months up to June 2025 in a new folder beside the checkpoints, and append the live ones."""
    cat, root = _cat(spark, tables_dir), f"{checkpoint_dir(spark).rstrip('/')}/payouts-{uuid.uuid4().hex}"
    payout_history.close_months(cat, root, dt.date(2025, 6, 1))
    return payout_history.partner_payout_history(cat, root)


def rate_card_change_impact(spark, tables_dir):
    return rate_changes.rate_card_change_impact(_cat(spark, tables_dir), Period.quarter(2024, 4), AS_OF, dt.date(2024, 12, 1), dt.date(2025, 2, 1))


def stage_claims_extract(spark, tables_dir):
    return S.stage_claims_extract(_cat(spark, tables_dir), "A14", MARCH_2024)


def stage_price_slice(spark, tables_dir):
    return S.stage_price_slice(_cat(spark, tables_dir), MARCH_2024)


def multi_period_backfill(spark, tables_dir):
    return S.multi_period_backfill(_cat(spark, tables_dir), dt.date(2023, 1, 1), dt.date(2025, 12, 1))


def report_sink_by_recipient(spark, tables_dir):
    """Write the A14 March 2024 invoice, once it ties out, to a new folder beside the checkpoints;
    returns where each table went and how many rows its files hold."""
    cat, root = _cat(spark, tables_dir), f"{checkpoint_dir(spark).rstrip('/')}/reports-{uuid.uuid4().hex}"
    written = invoices.write_invoice(invoices.monthly_net_invoice(cat, MARCH_2024, "A14"),
                                     invoices.invoice_claim_detail(cat, MARCH_2024, "A14"), root, "A14", MARCH_2024)
    files = {name: spark.read.option("header", True).csv(folder) for name, folder in written.items()}
    return report_manifest(spark, files, root, "A14", MARCH_2024)


def marketplace_program_matrix(spark, tables_dir):
    return R.marketplace_program_matrix(_cat(spark, tables_dir), Period.quarter(2025, 2), "G40", "017133",
                                        dt.date(2025, 3, 31))


def dea_band_summary(spark, tables_dir):
    return R.dea_band_summary(_cat(spark, tables_dir), Period.year(2024), "E05")


def rate_segment_split(spark, tables_dir):
    return R.rate_segment_split(_cat(spark, tables_dir), Period.of("2024-10-01", "2025-03-31"), "Alder Drug",
                                "610415", "Lumen Savings")
