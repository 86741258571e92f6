"""Spark session configuration and fault-tolerant checkpointing of intermediate results."""

import posixpath
import tempfile
import uuid
from collections.abc import Mapping
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from touchloom.sources.files import write_temporary

WORK_FOLDER_CONF = "spark.touchloom.workFolder"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # These three settings cut the cost of rebuilding the same plans for each micro-batch and level.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Parquet readers load thousands of values from a row group at once. Highly compressible multi-MB
# strings only fit in memory if row groups are small and size checks start at the first row.
SMALL_ROW_GROUPS = {
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
    "parquet.enable.dictionary": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster config."""
    builder = SparkSession.builder.appName("touchloom")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of tasks over which the session spreads a shuffle."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    active_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            not active_dir
            or posixpath.normpath(urlparse(configured_dir).path) not in active_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif not active_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def persistent_folder(spark: SparkSession, name: str) -> str:
    """Return a path that is stable across restarts, for results too expensive to recompute.

    The path is under ``spark.touchloom.workFolder``, falling back to ``spark.checkpoint.dir``.
    """
    base_dir = spark.conf.get(WORK_FOLDER_CONF, None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    return f"{(base_dir or shared_folder(spark)).rstrip('/')}/{name}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving partitioning and order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    return checkpoint(observe_metrics(rows, observation, metrics)), observation.get


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`checkpoint_with_metrics`, but materialize ``rows`` as a Parquet table.

    Iterative self-joins need this: a checkpoint inherits its plan's size estimate, which is
    squared by every join, whereas a table's estimate is based on its actual size.
    """
    spark = rows.sparkSession
    observation = Observation()
    writer = observe_metrics(rows, observation, metrics).write.options(
        **SMALL_ROW_GROUPS
    )
    folder = write_temporary(spark, writer, shared_folder(spark))
    return spark.read.schema(rows.schema).parquet(folder), observation.get


def observe_metrics(
    rows: DataFrame, observation: Observation, metrics: Mapping[str, Column]
) -> DataFrame:
    """Attach an observation to ``rows`` so the first action also computes ``metrics``."""
    return rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
