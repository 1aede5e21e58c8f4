"""Spark session configuration and helpers for checkpointing intermediate results to shared storage."""

import os
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The input is many small files, so lower the open cost to pack them into partitions by actual size.
    "spark.sql.files.openCostInBytes": "512KB",
    # Streaming state grows with the data, so store it on disk in RocksDB instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Codegen produces a few hundred classes per job, which micro-batches and loop iterations reuse.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # These two features slow down plan building and compilation, and mainly benefit notebooks and shared sessions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the recommended settings. These settings do not affect query results."""
    builder = SparkSession.builder.appName("chargetrace").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_importable(spark: SparkSession) -> None:
    """Add this package's location to the Python workers' ``PYTHONPATH``. Remote executors still need ``--py-files``."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="chargetrace-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that the result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use this instead of ``materialize`` in iterative jobs.

    A checkpoint inherits its plan's size estimate, which every join multiplies. After a few iterations the estimate
    has so many digits that query planning stalls. Reading from files resets it to the actual file size.
    """
    path = new_work_dir(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def adaptive_broadcasts_only(spark: SparkSession) -> AbstractContextManager[None]:
    """Within a ``with`` block, choose broadcast joins from AQE runtime statistics instead of compressed file sizes."""
    static_key, adaptive_key = (
        f"spark.sql.{prefix}autoBroadcastJoinThreshold" for prefix in ("", "adaptive.")
    )
    return settings(
        spark,
        {
            static_key: "-1",
            adaptive_key: spark.conf.get(adaptive_key, None)
            or spark.conf.get(static_key),
        },
    )
