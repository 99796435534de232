"""Joins that split busy keys, streams fed out of order, and claims that reports must count."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyrx import jobs
from tallyrx.operators import enrich
from tallyrx.operators.temporal import as_of_join, resolve_versions, salted
from tallyrx.plans.reconcile import unreversed_fills
from tallyrx.functions.dates import Period
from tallyrx.sources.tables import Catalog
from tallyrx.streaming import pos_totals
from tests.compare import assert_same_rows, rows_of_spark


def test_busy_pharmacy_is_split(spark, sf01):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        cat = Catalog(spark, sf01)
        claims = cat.claims.repartition(16).select("npi", "claim_date_of_service", "correlation_id")
        segments = resolve_versions(cat.pharmacy_history, ["npi"], ["chain_code"])
        joined = as_of_join(claims, salted(segments), [("npi", "npi")], enrich.service_noon())
        rows = joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value) if value is not None else spark.conf.unset(key)
    plain = as_of_join(claims, segments, [("npi", "npi")], enrich.service_noon())
    assert sorted(map(repr, rows)) == sorted(map(repr, plain.collect()))


def test_rows_that_come_months_late_count(spark, sf01, tmp_path):
    feed = pq.read_table(os.path.join(sf01, "pos_feed.parquet"))
    folder, (checkpoint, out) = tmp_path / "feed", (str(tmp_path / "c"), str(tmp_path / "t"))
    folder.mkdir()
    new = pc.greater_equal(pc.year(feed["claim_timestamp"]), 2025)
    for name, part in (("new", feed.filter(new)), ("old", feed.filter(pc.invert(new))), ("again", feed.filter(new))):
        assert part.num_rows
        pq.write_table(part, folder / f"{name}.parquet")
        pos_totals.run_daily_totals(spark, str(folder), checkpoint, out)
    expected = pos_totals.daily_totals(spark.read.parquet(os.path.join(sf01, "pos_feed.parquet")))
    assert_same_rows(rows_of_spark(pos_totals.read_totals(spark, out)), rows_of_spark(expected))


def test_authorizations_starting_with_u_count(spark, sf01):
    cat, year = Catalog(spark, sf01), Period.year(2024)
    found = {r[0] for r in unreversed_fills(cat.claims, year, cat).select("authorization_number").collect()}
    assert any(number.upper().startswith("U") for number in found)


def test_drug_classes_come_from_the_version_in_force(spark, sf01):
    cat = Catalog(spark, sf01)
    got = {r.correlation_id: r.dea_class for r in jobs.dea_class_split(spark, sf01).collect()}
    versions = {}
    for v in cat.table("drug_attributes").collect():
        versions.setdefault(v.ndc, []).append(v)
    for c in cat.claims.filter("fill_status = 'filled'").select("correlation_id", "product_id", enrich.service_noon().alias("at")).collect():
        held = [v for v in versions.get(c.product_id, []) if v.valid_from <= c.at < v.valid_to]
        code = max(held, key=lambda v: v.valid_from).dea_class_code if held else None
        assert got[c.correlation_id] == {None: "non-controlled", "2": "2"}.get(code, "3-5")
    assert len(set(got.values())) == 3
