"""Session settings and shared-folder helpers.

Jobs write their durable state (stream checkpoints, point stores, breach
logs, digest ledgers) under the folder the cluster names in
`spark.checkpoint.dir`, which must be on shared storage. Only a
single-machine (`local`) session without that setting gets a fresh
folder of its own, since there every task sees the same disk.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a job session should carry; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Streaming state (distinct messages, open minutes) can outgrow executor
    # memory: keep it in RocksDB on local disk, checkpointed as changelogs.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "airstream", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`)."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder on shared storage")
    path = tempfile.mkdtemp(prefix="airstream-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of `job` under `base` or the shared folder."""
    root = base or shared_dir(spark)
    return os.path.join(root, f"{job}-{uuid.uuid4().hex[:12]}")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for grouped Pandas functions).

    Zips the installed package once per application and adds it with
    `addPyFile`, the usual way to distribute job code to executors.
    """
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    base = tempfile.mkdtemp(prefix="airstream-pkg-")
    archive = shutil.make_archive(os.path.join(base, "airstream"), "zip", os.path.dirname(pkg_dir), "airstream")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
