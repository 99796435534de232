"""Writers and the streaming job: read back what was written; restart without double counting."""

import datetime as dt
import hashlib
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyrx import jobs
from tallyrx.functions.dates import Period
from tallyrx.plans import staging
from tallyrx.plans.invoices import monthly_net_invoice
from tallyrx.sources.tables import Catalog
from tallyrx.streaming import pos_totals
from tests.compare import assert_same_rows, rows_of_spark
from tests.tables import write_table


def _digest(folder):
    """Content digest of every data file under a folder (names and bytes)."""
    h = hashlib.sha256()
    for base, _, files in sorted(os.walk(folder)):
        for name in sorted(files):
            if name.startswith("part-"):
                with open(os.path.join(base, name), "rb") as fh:
                    h.update(name.encode() + fh.read())
    return h.hexdigest()


def test_staged_claims_replace_only_their_partition(spark, sf01, tmp_path):
    cat = Catalog(spark, sf01)
    root = str(tmp_path / "staged")
    march, april = Period.month(2024, 3), Period.month(2024, 4)
    staging.run_stage_claims(cat, "A14", march, root)
    staging.run_stage_claims(cat, "A14", april, root)
    march_before = _digest(os.path.join(root, "chain_code=A14", "period_start=2024-03-01"))
    staging.run_stage_claims(cat, "A14", april, root)
    back = spark.read.parquet(root)
    assert back.select("period_start").distinct().count() == 2
    assert _digest(os.path.join(root, "chain_code=A14", "period_start=2024-03-01")) == march_before
    expected = staging.stage_claims_extract(cat, "A14", march).drop("chain_code", "period_start")
    got = back.filter(F.col("period_start") == F.lit(dt.date(2024, 3, 1))).select(*expected.columns)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


def test_backfill_finishes_missing_months_and_keeps_finished_ones(spark, sf01, tmp_path):
    cat = Catalog(spark, sf01)
    root = str(tmp_path / "backfill")
    # A first run that stopped after the first three months.
    assert len(staging.run_backfill(cat, dt.date(2024, 1, 1), dt.date(2024, 3, 1), root)) == 3
    first = {m: _digest(os.path.join(root, f"month_start={m}")) for m in ("2024-01-01", "2024-02-01", "2024-03-01")}
    written = staging.run_backfill(cat, dt.date(2024, 1, 1), dt.date(2024, 6, 1), root)
    assert written == [dt.date(2024, m, 1) for m in (4, 5, 6)]
    for m, digest in first.items():
        assert _digest(os.path.join(root, f"month_start={m}")) == digest
    expected = staging.multi_period_backfill(cat, dt.date(2024, 1, 1), dt.date(2024, 6, 1))
    got = spark.read.parquet(root).select(*expected.columns)
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))
    assert staging.run_backfill(cat, dt.date(2024, 1, 1), dt.date(2024, 6, 1), root) == []


def test_stream_restart_counts_each_file_once(spark, sf01, tmp_path):
    feed = pq.read_table(os.path.join(sf01, "pos_feed.parquet"))
    folder = tmp_path / "feed"
    folder.mkdir()
    half = feed.num_rows // 2
    pq.write_table(feed.slice(0, half), folder / "part-a.parquet")
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "totals")
    pos_totals.run_daily_totals(spark, str(folder), ckpt, out)
    first = pos_totals.read_totals(spark, out).agg(F.sum("paid")).first()[0]
    # A new file lands after the stop; the rerun resumes from the checkpoint.
    pq.write_table(feed.slice(half), folder / "part-b.parquet")
    pos_totals.run_daily_totals(spark, str(folder), ckpt, out)
    got = pos_totals.read_totals(spark, out)
    expected = pos_totals.daily_totals(spark.read.parquet(os.path.join(sf01, "pos_feed.parquet")))
    assert_same_rows(rows_of_spark(got.select(*expected.columns)), rows_of_spark(expected))
    assert first < got.agg(F.sum("paid")).first()[0]


@pytest.mark.parametrize("files", [None, 2])
def test_the_streamed_feed_may_be_one_file_or_a_folder(spark, tmp_path, files):
    day = dt.datetime(2024, 3, 1, 9)
    rows = [{"claim_id": key, "claim_status": status, "claim_timestamp": day, "plan_pay": Decimal(pay), "source_file": "2024.03.02/dcaw_20240302.csv"}
            for key, status, pay in (("P1", "PAID", "5.00"), ("P2", "PAID", "2.50"), ("P3", "REVERSED", "5.00"), ("P1", "PAID", "5.00"))]
    write_table(tmp_path, "pos_feed", rows, files)
    assert [tuple(r) for r in jobs.pos_feed_stream_totals(spark, str(tmp_path)).collect()] == [("A", day.date(), 2, 1, Decimal("2.50"))]
