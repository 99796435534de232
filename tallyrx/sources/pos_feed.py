"""The daily point-of-sale claim feed and its payout configuration.

Feed files land in one folder per day (``yyyy.MM.dd/<schedule prefix>yyyyMMdd.csv``), holding
the previous day's events: ``dcaw_`` files are schedule A, ``rb_`` files schedule B. A period
S..E is read from folders S+1..E+1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrx.functions.dates import Period
from tallyrx.sources.tables import SCHEMAS

FOLDER_FORMAT = "%Y.%m.%d"
SCHEDULE_PREFIXES = {"dcaw_": "A", "rb_": "B"}
OPEN_MAX = 9999999  # upper bound given to open quantity and days-supply bands


class MissingFeedDay(RuntimeError):
    """A day of the billing period has no feed file."""


def folder_date(source_file: str = "source_file") -> Column:
    return F.to_date(F.substring(F.col(source_file), 1, 10), "yyyy.MM.dd")


def schedule_of(source_file: str = "source_file") -> Column:
    name = F.regexp_extract(F.col(source_file), r"([^/]+)$", 1)
    out = F.lit(None).cast("string")
    for prefix, schedule in SCHEDULE_PREFIXES.items():
        out = F.when(name.startswith(prefix), F.lit(schedule)).otherwise(out)
    return out


def feed_days(period: Period) -> list[dt.date]:
    """Folder dates that carry a period's events: S+1 .. E+1."""
    n = (period.end - period.start).days + 1
    return [period.start + dt.timedelta(days=i + 1) for i in range(n)]


def read_feed_folders(spark: SparkSession, root: str, period: Period) -> DataFrame:
    """Read a period's CSV feed folders (explicit paths, so other days are never listed).

    ``source_file`` is rebuilt from each row's file path as ``yyyy.MM.dd/<file>``.
    """
    schema = SCHEMAS["pos_feed"]
    columns = [f for f in schema.fields if f.name != "source_file"]
    from pyspark.sql.types import StructType

    paths = [f"{root.rstrip('/')}/{d.strftime(FOLDER_FORMAT)}" for d in feed_days(period)]
    df = (spark.read.schema(StructType(columns)).option("header", True)
          .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(paths))
    path = F.col("_metadata.file_path")
    return df.withColumn("source_file", F.regexp_extract(path, r"([0-9]{4}\.[0-9]{2}\.[0-9]{2}/[^/]+)$", 1))


def period_rows(feed: DataFrame, period: Period) -> DataFrame:
    """Feed rows whose folder date lies in S+1..E+1, one row per claim id, with schedule and fill date.

    The folder prefix of ``source_file`` sorts as text, so the range also reaches the scan.
    """
    days = feed_days(period)
    lo, hi = days[0].strftime(FOLDER_FORMAT), (days[-1] + dt.timedelta(days=1)).strftime(FOLDER_FORMAT)
    rows = feed.filter((F.col("source_file") >= F.lit(lo)) & (F.col("source_file") < F.lit(hi)))
    rows = rows.filter(folder_date().between(F.lit(days[0]), F.lit(days[-1])))
    return (rows.dropDuplicates(["claim_id"])
            .withColumn("schedule", schedule_of())
            .withColumn("fill_date", F.to_date("date_filled", "yyyyMMdd")))


def missing_days(feed: DataFrame, period: Period) -> list[dt.date]:
    """Days of S+1..E+1 without any feed row (at most one row per day reaches the driver)."""
    days = feed_days(period)
    lo, hi = days[0].strftime(FOLDER_FORMAT), (days[-1] + dt.timedelta(days=1)).strftime(FOLDER_FORMAT)
    present = {r[0] for r in feed.filter((F.col("source_file") >= lo) & (F.col("source_file") < hi))
               .select(folder_date().alias("d")).distinct().collect()}
    return [d for d in days if d not in present]


INGEST_COLUMNS = ("claim_id", "claim_reference_id", "claim_status", "claim_timestamp", "fill_date", "ndc", "channel",
                  "drug_quantity", "drug_days_supply", "plan_pay", "copay_amount", "schedule")


def pos_feed_ingest(feed: DataFrame, period: Period, require_complete: bool = True) -> DataFrame:
    """A period of the feed, tagged with its schedule; refuses a period with a missing day."""
    if require_complete:
        gaps = missing_days(feed, period)
        if gaps:
            raise MissingFeedDay(f"no feed file for {', '.join(d.isoformat() for d in gaps)}")
    return period_rows(feed, period).select(*INGEST_COLUMNS)


def pos_config_load(config: DataFrame) -> DataFrame:
    """Payout bands with open bounds filled, price in dollars and a per-unit price (6 places)."""
    price = (F.col("payout_price").cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")
    dq = F.col("default_quantity")
    per_unit = F.when(dq.isNull() | (dq == 0), F.lit(None)).otherwise(F.round(price / dq, 6))
    return config.select(
        "ndc", "brand_channel_name", "payout_type", price.alias("payout_price"),
        per_unit.cast("decimal(18,6)").alias("price_per_unit"), "default_quantity",
        F.coalesce("min_quantity", F.lit(0)).cast("decimal(12,4)").alias("min_quantity"),
        F.coalesce("max_quantity", F.lit(OPEN_MAX)).cast("decimal(12,4)").alias("max_quantity"),
        F.coalesce("min_ds", F.lit(0)).cast("int").alias("min_ds"),
        F.coalesce("max_ds", F.lit(OPEN_MAX)).cast("int").alias("max_ds"),
        "valid_from", "valid_to")
