"""Session defaults and the shared work folder used for models and sinks."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on: UTC timestamps, adaptive
# execution with skew handling (catalog owners and labels are heavily skewed),
# and ANSI casts (raw input is always parsed with try_ variants).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # State of streams stays on the executors' disks instead of in their memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "starlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    The master is left to spark-submit unless given; on a cluster never pass one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Models, topic sinks, catalogs and lineage checkpoints are written below it,
    so every executor and a restarted driver can reach them. A context whose
    checkpoint folder was set with ``setCheckpointDir`` instead serves as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/starlens/{job}-{uuid.uuid4().hex[:12]}"


def ensure_lineage_checkpoints(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when the context has none yet.

    Spark takes ``spark.checkpoint.dir`` into the context only at start-up; a
    session configured afterwards gets it here, below a ``lineage`` sub-folder.
    """
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/lineage")


def fixed_place(spark: SparkSession, base_dir: str, name: str) -> str:
    """The folder below the shared root where all jobs over one data folder find ``name``.

    What one job leaves here another one reads, in a later run or application too.
    """
    return f"{shared_root(spark)}/starlens/places/{hashlib.md5(base_dir.rstrip('/').encode()).hexdigest()[:12]}/{name}"
