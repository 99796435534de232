"""The streamed lifetime table against plain Python, for any order of arrival."""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyrx import jobs
from tallyrx.streaming.claim_lifetimes import lifetimes, run_lifetimes, waiting_reversals
from tallyrx.streaming.files import STATE_STORE, table_source
from tests import plain
from tests.tables import write_table

OPEN = dt.datetime(2300, 1, 1)


def expected_lifetimes(claims):
    reversed_at, fills = {}, {}
    for c in claims:
        if c.transaction_code == "B1":
            fills[c.correlation_id] = c
        elif c.transaction_code == "B2" and c.transaction_response_status != "S":
            fill = c.fill_correlation_id or c.correlation_id
            reversed_at[fill] = min(c.valid_from, reversed_at.get(fill, OPEN))
    out = set()
    for key, c in fills.items():
        seen = reversed_at.get(key)
        result = ("agrees" if seen == (None if c.valid_to == OPEN else c.valid_to) else
                  "event missing" if seen is None else "still open" if c.valid_to == OPEN else "other time")
        out.add((key, c.authorization_number, c.valid_from, seen, result))
    return out, {(key, at) for key, at in reversed_at.items() if key not in fills}


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_and_restarts_give_one_table(spark, odd, tmp_path, seed):
    claims = pq.read_table(os.path.join(odd, "claims.parquet"))
    order = list(range(claims.num_rows))
    random.Random(seed).shuffle(order)
    claims = claims.take(pa.array(order))
    folder, state, out = tmp_path / "claims", str(tmp_path / "state"), str(tmp_path / "out")
    folder.mkdir()
    third = claims.num_rows // 3
    parts = [claims.slice(0, third), claims.slice(third), claims.slice(0, third // 2)]  # the last is delivered again
    for number, part in enumerate(parts):
        pq.write_table(part, folder / f"{number}.parquet")
        if number == 0:
            run_lifetimes(spark, str(folder), state, out)
            assert waiting_reversals(spark, out).count() > 0
    run_lifetimes(spark, str(folder), state, out, max_files=1)  # goes on where the first run stopped
    fills, waiting = expected_lifetimes(plain.rows(odd, "claims"))
    found = lifetimes(spark, out).collect()
    assert len(found) == len(fills) and {tuple(r) for r in found} == fills
    assert {tuple(r) for r in waiting_reversals(spark, out).collect()} == waiting


@pytest.mark.parametrize("files", [None, 2])
def test_the_claims_table_may_be_one_file_or_a_folder(spark, tmp_path, files):
    at = [dt.datetime(2024, 3, day) for day in (1, 2, 3)]
    rows = [{"correlation_id": "K1", "authorization_number": "A1", "transaction_code": "B1", "valid_from": at[0], "valid_to": at[2]},
            {"correlation_id": "K2", "authorization_number": "A2", "transaction_code": "B1", "valid_from": at[1], "valid_to": OPEN},
            {"correlation_id": "K3", "fill_correlation_id": "K1", "transaction_code": "B2", "valid_from": at[2], "valid_to": OPEN}]
    write_table(tmp_path, "claims", rows, files)
    write_table(tmp_path, "claims_before", rows[:1], files)  # a neighbour that is no part of the table
    assert {tuple(r) for r in jobs.claim_lifetime_stream(spark, str(tmp_path)).collect()} == {
        ("K1", "A1", at[0], at[2], "agrees"), ("K2", "A2", at[1], None, "agrees")}


def test_state_stays_out_of_the_heap_in_any_session(spark, tmp_path):
    in_heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    session = spark.newSession()
    session.conf.set(STATE_STORE, in_heap)
    write_table(tmp_path, "claims", [{"correlation_id": "K1", "transaction_code": "B1", "valid_from": OPEN, "valid_to": OPEN}])
    run_lifetimes(session, table_source(str(tmp_path), "claims"), str(tmp_path / "state"), str(tmp_path / "out"))
    assert "RocksDBStateStoreProvider" in (tmp_path / "state" / "offsets" / "0").read_text()
    assert session.conf.get(STATE_STORE) == in_heap
