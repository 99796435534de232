"""Reading table files as they land, and keeping what each batch of them changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrx.session import DEFAULT_CONF
from tallyrx.sources.tables import SCHEMAS

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def table_source(root: str, table: str) -> str:
    """Where a stream finds ``<root>/<table>.parquet``, be it one file or a folder of files.

    A stream takes no plain path of a single file, but it takes a pattern, here one that only the table matches.
    """
    return f"{root.rstrip('/')}/{{{table}}}.parquet"


def read_stream(spark: SparkSession, table: str, folder: str, max_files: int | None = None) -> DataFrame:
    """New Parquet files of ``table`` under ``folder``, at most ``max_files`` per batch."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def keep_batches(results: DataFrame, mode: str, checkpoint: str, output: str) -> None:
    """Run a streaming aggregation over all files not yet seen, then stop.

    What each batch returns goes to ``output`` under the batch's number. A batch that is repeated after
    a failure has the same number and replaces what it had written, so nothing is lost or counted twice.
    State grows with the table, so it is kept in RocksDB, outside the executors' heap, whatever the session says.
    """
    def write(batch: DataFrame, number: int) -> None:
        (batch.withColumn("batch", F.lit(number)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(output))

    conf = results.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    try:  # a query keeps the settings that it was started with
        query = (results.writeStream.outputMode(mode).foreachBatch(write)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        conf.set(STATE_STORE, before)
    query.awaitTermination()
