"""Contract rate lookups against the rate card (``chain_rates``).

The rate card is small and fixed in size, so it is broadcast behind a row-count check.

* :func:`best_rate` picks one rate per claim without a shuffle: the card is grouped by its
  equality keys (chain, BIN, drug type, basis) into one array of rate rows per key, each
  claim joins the one array for its keys, and array functions keep the rows whose date and
  days-supply ranges hold and take the smallest by priority. Claims are never multiplied
  by their candidates and never sorted or regrouped by claim.
* :func:`rate_candidates` is the exploded form (every matching row per claim), for audits of
  the join itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrx.functions.codes import days_supply, norm_name
from tallyrx.sources.tables import Catalog

RATE_COLS = ("target_rate", "dfer_target_rate", "admin_fee_rate")


def rate_card(catalog: Catalog) -> DataFrame:
    """The rate card with normalised match keys, prefixed ``r_`` (built once per catalog)."""
    return catalog.memo("rate_card", lambda: _rate_card(catalog))


def _rate_card(catalog: Catalog) -> DataFrame:
    from tallyrx.operators.enrich import small_side

    return small_side(catalog, "chain_rates", _card_columns(catalog.chain_rates))


def _card_columns(rates: DataFrame) -> DataFrame:
    return (rates.select(
        norm_name("chain_name").alias("r_chain"), F.col("bin_number").alias("r_bin"),
        norm_name(F.coalesce(F.col("partner"), F.lit(""))).alias("r_partner_key"),
        F.col("partner").alias("r_partner"), F.col("state_abbreviation").alias("r_state"),
        F.col("contract_name").alias("r_contract"), F.col("program_name").alias("r_program"),
        F.col("drug_type").alias("r_drug_type"), F.col("price_basis").alias("r_basis"),
        F.col("days_supply_from").alias("r_ds_from"), F.col("days_supply_to").alias("r_ds_to"),
        *[F.col(c).alias(f"r_{c}") for c in RATE_COLS],
        F.col("valid_from").alias("r_valid_from"), F.col("valid_to").alias("r_valid_to")))


# Equality keys of a rate match; the other card columns are tested per claim.
MATCH_KEYS = ("r_chain", "r_bin", "r_drug_type", "r_basis")


def rate_groups(catalog: Catalog) -> DataFrame:
    """The rate card as one row per equality key with that key's rate rows in ``r_rows``.

    It holds exactly the card's rows, so the card's size check bounds it too.
    """
    def build() -> DataFrame:
        from tallyrx.operators.enrich import small_side

        card = _card_columns(catalog.chain_rates)
        rest = [c for c in card.columns if c not in MATCH_KEYS]
        grouped = card.groupBy(*MATCH_KEYS).agg(F.collect_list(F.struct(*rest)).alias("r_rows"))
        return small_side(catalog, "chain_rates", grouped)
    return catalog.memo("rate_groups", build)


def matching_rates(claims: DataFrame, catalog: Catalog, drug_type: str = "drug_type", basis: str = "rate_basis",
                   chain_name: str = "chain_name", inclusive_end: bool = True, with_days_supply: bool = True,
                   extra: Callable[[Column], Column] | None = None, card_date: Column | None = None) -> DataFrame:
    """Claims with ``r_rows``, an array of all rate rows that match each; null where the card lacks its keys.

    A row must hold on ``card_date``, by default the date of service. ``extra(r)`` is a further condition on the
    row ``r``, a struct with the ``r_`` fields of :func:`rate_card`.
    """
    g = rate_groups(catalog)
    cond = [norm_name(chain_name) == g["r_chain"], F.col("bin_number") == g["r_bin"],
            F.col(drug_type) == g["r_drug_type"], F.col(basis) == g["r_basis"]]
    d = service_midnight() if card_date is None else card_date
    ds = days_supply()

    def applies(r: Column) -> Column:
        ok = (r["r_valid_from"] <= d) & ((d <= r["r_valid_to"]) if inclusive_end else (d < r["r_valid_to"]))
        if with_days_supply:
            ok = ok & (r["r_ds_from"] <= ds) & (ds <= r["r_ds_to"])
        return ok & extra(r) if extra is not None else ok

    return claims.join(g, cond, "left").drop(*MATCH_KEYS).withColumn("r_rows", F.filter("r_rows", applies))


def best_rate(claims: DataFrame, catalog: Catalog, priority: Callable[[Column], Sequence[Column]],
              alias: str = "r_best", keep_unmatched: bool = False, **match) -> DataFrame:
    """Claims with their one best rate row as struct column ``alias``; claims with no
    matching row are dropped (or kept with a null ``alias`` when ``keep_unmatched``).

    ``priority(r)`` gives the ascending sort key of a rate row ``r``; ``match`` goes to :func:`matching_rates`.
    Each claim keeps its place and partitioning: the pick is a per-row array expression.
    """
    ranked = F.transform("r_rows", lambda r: F.struct(*[p.alias(f"p{i}") for i, p in enumerate(priority(r))], r.alias("row")))
    out = matching_rates(claims, catalog, **match).withColumn(alias, F.array_min(ranked)["row"]).drop("r_rows")
    return out if keep_unmatched else out.filter(F.col(alias).isNotNull())


def service_midnight() -> Column:
    return F.col("claim_date_of_service").cast("timestamp_ntz")


def rate_candidates(claims: DataFrame, catalog: Catalog, drug_type: str = "drug_type",
                    basis: str = "rate_basis", chain_name: str = "chain_name",
                    inclusive_end: bool = True, with_days_supply: bool = True,
                    extra: Sequence[Column] = ()) -> DataFrame:
    """Every rate row matching each claim on chain, BIN, drug type, basis, date and days supply."""
    r = rate_card(catalog)
    d = service_midnight()
    cond = [norm_name(chain_name) == r["r_chain"], F.col("bin_number") == r["r_bin"],
            F.col(drug_type) == r["r_drug_type"], F.col(basis) == r["r_basis"], r["r_valid_from"] <= d,
            (d <= r["r_valid_to"]) if inclusive_end else (d < r["r_valid_to"])]
    if with_days_supply:
        ds = days_supply()
        cond += [r["r_ds_from"] <= ds, ds <= r["r_ds_to"]]
    cond += list(extra)
    joined = claims.join(r, cond, "inner")
    return joined


def partner_rank(r: Column, partner_col: str = "cardholder_partner") -> Column:
    """0 for the cardholder's own partner, 1 for a blank (any-partner) row, 2 otherwise."""
    own = norm_name(F.col(partner_col))
    return (F.when(r["r_partner_key"] == own, F.lit(0))
            .when(r["r_partner_key"] == F.lit(""), F.lit(1))
            .otherwise(F.lit(2)))


def highest_rate_first(r: Column) -> list[Column]:
    """Own partner, then any-partner rows, then others; then the highest rates; then the
    partner name, so the pick is deterministic."""
    return [partner_rank(r), *[-F.coalesce(r[f"r_{c}"], F.lit(0)) for c in RATE_COLS],
            F.coalesce(r["r_partner"], F.lit(""))]
