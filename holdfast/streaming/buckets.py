"""Hash bucketing for state tables, so that a micro-batch reads only the buckets for its keys.

Rows are sorted by ``bucket``, a coarse hash of their key. A filter on a batch's buckets is pushed
down to the Parquet reader, which skips files and row groups that contain none of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "bucket"
BUCKET_COUNT = 4096


def with_bucket(df: DataFrame, *key_cols: str) -> DataFrame:
    """Add a bucket column computed by hashing the key columns."""
    return df.withColumn(
        BUCKET, F.pmod(F.xxhash64(*key_cols), F.lit(BUCKET_COUNT)).cast("int")
    )


def build_pruning_filter(batch_df: DataFrame, column: str = BUCKET) -> Column:
    """Build an IN filter from the batch's distinct values in a low-cardinality integer column."""
    values = batch_df.agg(F.collect_set(column)).first()[0]
    return (
        F.expr(f"{column} IN ({', '.join(map(str, values))})")
        if values
        else F.lit(False)
    )
