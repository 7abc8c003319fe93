"""Session helpers: a local session for command-line use and tests, and the
shared folder used for checkpoints and job outputs.

On a cluster the folder comes from ``spark.checkpoint.dir`` and must be
shared storage that every executor can reach.  Only a local session may fall
back to a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "quoteflow", cores: str = "*", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured for this library's jobs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


# Settings for large clusters: adaptive execution sizes shuffles at run time,
# so the initial partition count only needs to be large enough.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def apply_cluster_settings(spark: SparkSession, overrides: dict | None = None) -> None:
    """Apply :data:`CLUSTER_SETTINGS` (and ``overrides``) to a running session."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        spark.conf.set(key, value)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting it from configuration if needed.

    Order: the folder already set on the context, then ``spark.checkpoint.dir``,
    then (local sessions only) a new temporary folder.  A cluster session with
    no shared folder configured is an error rather than a silent local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quoteflow-checkpoint-"))
    else:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable "
            "from every executor"
        )
    return sc.getCheckpointDir()


def shared_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    Used as the default output location of jobs run without an explicit
    destination, so results survive the loss of any one executor.
    """
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/quoteflow-{label}-{uuid.uuid4().hex[:12]}"


def ensure_workers_import_package(spark: SparkSession) -> None:
    """Let local Python workers import this package from where the driver does.

    Workers of a local session start from the driver's working folder, which
    need not contain the package.  Cluster sessions are left alone: there the
    package must be installed on the executors or shipped with ``--py-files``.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    current = [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in current:
        sc.environment["PYTHONPATH"] = os.pathsep.join([root, *current])
