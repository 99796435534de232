"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI arithmetic, naive timestamps compared in UTC, and
# adaptive execution so shuffles coalesce, skewed join partitions split and small join
# sides switch to broadcast at run time from their measured size. Streams keep their state in
# RocksDB, outside the executors' heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tallyrx", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, where jobs cut lineage and keep state.

    A cluster must name one. A session that runs on this machine alone gets a new temporary
    folder when it names none.
    """
    context = spark.sparkContext
    path = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
        path = tempfile.mkdtemp(prefix="tallyrx-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(path)
    return path


def ship_package(spark: SparkSession) -> None:
    """Send this package to the cluster's Python workers, once per session, so that functions which
    run in tasks find it without an installation."""
    context = spark.sparkContext
    if getattr(context, "_tallyrx_shipped", False):
        return
    package = Path(__file__).resolve().parent
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='tallyrx-package-')}/{package.name}", "zip", package.parent, package.name)
    context.addPyFile(archive)
    context._tallyrx_shipped = True
