"""The given tables as plain Python rows, with the lookups that the contracts describe."""

import datetime as dt
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq

NOON = dt.timedelta(hours=12)
CENT = Decimal("0.01")


def rows(folder, table):
    return [SimpleNamespace(**row) for row in pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()]


def once(claims):
    """One row per correlation id."""
    return list({c.correlation_id: c for c in claims}.values())


def fills(folder):
    return once(c for c in rows(folder, "claims") if c.fill_status == "filled")


def is_test(claim):
    return claim.authorization_number[:1] in "Uu"


class Versions:
    """Effective-dated rows by key; the newest of those in force, of equal ones the first by ``tie``."""

    def __init__(self, found, key, tie=lambda v: 0):
        self.of, self.key, self.tie = defaultdict(list), key, tie
        for v in sorted(found, key=tie):
            self.of[key(v)].append(v)

    def at(self, key, when):
        held = [v for v in self.of.get(key, []) if v.valid_from <= when < v.valid_to]
        return max(held, key=lambda v: v.valid_from) if held else None


def service(claim):
    return dt.datetime.combine(claim.claim_date_of_service, dt.time()) + NOON


def money(cents):
    return Decimal(cents or 0) * CENT


def to_cent(amount):
    return amount.quantize(CENT, ROUND_HALF_UP)


def first_known(v):
    """Rows of one start are told apart by their values, nulls first."""
    return [(x is not None, str(x)) for name, x in vars(v).items() if name not in ("valid_from", "valid_to")]
