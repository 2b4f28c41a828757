"""Scratch space for intermediate results, on shared storage so that they survive executor loss."""

import functools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    # Local mode runs in a single process, so every task can access the local file system.
    return f"file:{tempfile.gettempdir()}"


@functools.lru_cache(maxsize=16)
def _get_session_folder(spark: SparkSession, shared_folder: str) -> str:
    return files.make_temporary_folder(spark, shared_folder, "holdfast")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the application exits."""
    return f"{_get_session_folder(spark, _get_shared_folder(spark))}/{files.unique_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch space as Parquet and read it back.

    Unlike a cache, the copy survives executor loss and is never recomputed with different results.
    Later reads benefit from column pruning, and joins are planned with accurate size statistics.
    """
    spark = rows.sparkSession
    path = make_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(files.escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within the block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
