"""Spark session setup, and helpers for the shared directory that holds intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the library. Results are the same on any other session."""
    builder = SparkSession.builder.appName("fundloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fundloom-"))
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, location: str) -> tuple[str, str]:
    """Return the fully qualified path in two forms: as Spark's readers report it, and as a URI."""
    file_system, path = _resolve_hadoop_path(spark, location)
    path = file_system.makeQualified(path)
    return path.toString(), path.toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, on any Hadoop-compatible file system."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or []
    )


def get_last_modified(spark: SparkSession, pattern: str) -> int:
    """Return the latest modification time of matching paths in epoch milliseconds, or 0 if none."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    statuses = file_system.globStatus(path) or []
    return max((status.getModificationTime() for status in statuses), default=0)


def create_file(spark: SparkSession, location: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def rename_part_files(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Change the suffix of the part files that Spark wrote to ``directory``."""
    for location in glob_paths(spark, f"{directory}/part-*{old_suffix}"):
        file_system, path = _resolve_hadoop_path(spark, location)
        _, new_path = _resolve_hadoop_path(
            spark, location.removesuffix(old_suffix) + new_suffix
        )
        if not file_system.rename(path, new_path):
            raise OSError(f"{location} could not be renamed.")


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a subdirectory of the shared directory that is deleted when the application exits."""
    scratch_dir = make_unique_path(spark, prefix)
    file_system, path = _resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def materialize(
    df: DataFrame, write_options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared directory, and read it back.

    Unlike a cache, the table survives executor loss and gives later joins accurate size statistics.
    Its directory is deleted when the application exits.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "stage")
    df.write.options(**(write_options or {})).parquet(scratch_dir, mode="append")
    return spark.read.schema(df.schema).parquet(scratch_dir)


def materialize_if_expensive(df: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame, unless its inputs are small enough to recompute cheaply."""
    return df if has_small_inputs(df) else materialize(df)


def has_small_inputs(df: DataFrame, fraction: float = 1.0) -> bool:
    """Return whether each source table of ``df`` fits ``fraction`` of the broadcast threshold."""
    threshold = fraction * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return all(size <= threshold for size in iter_table_sizes(df))


def iter_table_sizes(df: DataFrame) -> Iterator[int]:
    """Return an iterator over the size in bytes of each source table of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
