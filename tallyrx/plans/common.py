"""Ledger building blocks shared by the report plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrx.functions.codes import norm_name
from tallyrx.functions.dates import Period
from tallyrx.operators.enrich import attach_pharmacy, pharmacy_segments
from tallyrx.operators.ledger import distinct_claims, signed_ledger
from tallyrx.sources.tables import Catalog


def chain_filter(chain_code: str | Sequence[str] | None = None, chain_name: str | None = None) -> Column | None:
    """The test for one chain, or for any of several chain codes."""
    if chain_code is not None:
        return F.col("chain_code").isin([chain_code] if isinstance(chain_code, str) else list(chain_code))
    if chain_name is not None:
        return norm_name("chain_name") == F.lit(chain_name.strip().lower())
    return None


def at_chain(df: DataFrame, catalog: Catalog, chain_code: str | Sequence[str] | None = None,
             chain_name: str | None = None, cols: Sequence[str] = ("chain_code",)) -> DataFrame:
    """Keep claims whose pharmacy version at noon of the service date belongs to the chain.

    The chain test is applied to the resolved pharmacy segments before the join, so the
    join is inner and only the chain's claims travel on.
    """
    cols = list(dict.fromkeys([*cols, "chain_code", "chain_name"]))
    seg = pharmacy_segments(catalog, cols)
    cond = chain_filter(chain_code, chain_name)
    if cond is None:
        return attach_pharmacy(df, catalog, cols, segments=seg)
    return attach_pharmacy(df, catalog, cols, how="inner", segments=seg.filter(cond))


def chain_ledger(catalog: Catalog, period: Period, chain_code: str | Sequence[str] | None = None,
                 chain_name: str | None = None, bins: Sequence[str] | None = None,
                 dos_from=None, pharmacy_cols: Sequence[str] = ("chain_code",),
                 claims: DataFrame | None = None) -> DataFrame:
    """Signed, de-duplicated ledger of one chain's claims for ``period``.

    Filters on BIN and service date reach the scan; the chain join runs before the
    de-duplicating shuffle so that only the chain's rows are shuffled.
    """
    src = claims if claims is not None else catalog.claims
    if bins:
        src = src.filter(F.col("bin_number").isin(*bins))
    if dos_from is not None:
        from tallyrx.functions.dates import date_lit
        src = src.filter(F.col("claim_date_of_service") >= date_lit(dos_from))
    led = signed_ledger(src, period, dedupe=False)
    led = at_chain(led, catalog, chain_code, chain_name, pharmacy_cols)
    return distinct_claims(led)
