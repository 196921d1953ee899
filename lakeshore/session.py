"""Session settings and the shared working folder for jobs that write.

Jobs that store intermediate or final tables write below the folder named by
``spark.checkpoint.dir``, which a cluster points at shared storage. A local session
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 400,
                  app_name: str = "lakeshore") -> SparkSession:
    """A session with the settings every job here assumes: UTC, AQE on, no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (event ids within the lateness allowance, open sessions) lives
        # in RocksDB on local disk instead of the JVM heap.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; a local session gets its own."""
    current = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not current:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} must name a shared folder on a cluster")
        current = tempfile.mkdtemp(prefix="lakeshore-")
        spark.conf.set(CHECKPOINT_DIR_KEY, current)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared working folder, one per call."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def table_name(prefix: str) -> str:
    """A fresh catalog table name, so reruns never collide with an earlier table."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the stored copy.

    Cuts the lineage: later steps, and retries after a lost executor, read the stored
    rows instead of recomputing them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
