"""An invoice is written only when its lines agree with the claim detail."""

import os

import pytest
from pyspark.sql import functions as F

from tallyrx.functions.dates import Period
from tallyrx.plans.invoices import TieOutFailed, invoice_claim_detail, monthly_net_invoice, write_invoice
from tallyrx.sources.tables import Catalog

MARCH = Period.month(2024, 3)


def test_invoice_is_written_whole_or_not_at_all(spark, sf01, tmp_path):
    catalog = Catalog(spark, sf01)
    lines, detail = monthly_net_invoice(catalog, MARCH, "A14"), invoice_claim_detail(catalog, MARCH, "A14")
    off = lines.withColumn("fee", (F.col("fee") + 1).cast("decimal(18,2)"))
    with pytest.raises(TieOutFailed, match="fee"):
        write_invoice(off, detail, str(tmp_path / "off"), "A14", MARCH)
    assert not os.path.exists(tmp_path / "off")

    written = write_invoice(lines, detail, str(tmp_path / "good"), "A14", MARCH)
    back = {name: spark.read.option("header", True).csv(folder) for name, folder in written.items()}
    assert back["invoice"].agg(F.sum(F.col("net_claims").cast("long"))).first() == lines.agg(F.sum("net_claims")).first()
    assert back["claim_detail"].count() == detail.count() > 0
