"""Column helpers shared by the corpus operators.

White space is always the six ASCII characters space, tab, line feed, vertical tab, form feed
and carriage return; letters are lower-cased from A to Z only. Other characters are left as
they are, so results don't depend on a library's Unicode version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrx.session import checkpoint_dir

WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^ \t-\r]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def whole_text(column: str) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, so that later steps neither recompute it
    nor lose it with an executor."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark deletes what a step shuffled as soon as the step ends, so that the disk holds
    the texts of one step only. It holds for tables defined in the block, whose results must be materialized there."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
