"""Spark session tuning based on input size."""

import math

from pyspark.sql import SparkSession

from holdfast.sources import files

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Parquet data expands severalfold when shuffled, and each partition should still fit in memory.
_INPUT_BYTES_PER_PARTITION = 128 * 2**20
# Spark pads part file numbers to five digits, so more partitions would not sort by file name.
_MAX_PARTITIONS = 100_000


def estimate_shuffle_partitions(input_bytes: int, cores: int) -> int:
    """Return a shuffle partition count that uses all cores and keeps each task small."""
    partitions_for_size = math.ceil(input_bytes / _INPUT_BYTES_PER_PARTITION)
    return min(max(partitions_for_size, cores), _MAX_PARTITIONS)


def configure_shuffle_partitions(spark: SparkSession, input_path: str) -> None:
    """Set the number of shuffle partitions from the input size, unless the user has set it.

    Spark coalesces small partitions at runtime, but never starts with more than this number.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and files.exists(
        spark, input_path
    ):
        input_bytes = files.size_in_bytes(spark, input_path)
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(
            SHUFFLE_PARTITIONS, estimate_shuffle_partitions(input_bytes, cores)
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, before any coalescing."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
