"""Join helpers that keep partitions balanced when join keys are skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.frames import stack
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import materialize

# A hash table with this many 64-bit keys takes about 130 MB.
MAX_BROADCAST_KEYS = 2_000_000
_SAMPLED_SHARE, _MIN_SIGHTINGS = 0.01, 20


def look_up(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with one row per key.

    Spark splits a skewed join partition only if both sides come directly from a shuffle, which
    is not the case when one side was just grouped by the join key. Materializing that side
    re-enables the split. It also gives Spark accurate size statistics, so the lookup table is
    broadcast if it is small and shuffled otherwise.
    """
    return df.join(materialize(lookup_df), key, how)


def prepare_join_keys(
    keys_df: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Materialize distinct, fixed-width keys for a semi or anti join with a much wider table.

    Up to ``max_broadcast`` keys are broadcast to avoid shuffling the wide table. Above that, a
    shuffle hash join shuffles both sides but avoids sorting the wide table.
    """
    materialized_df = materialize(keys_df)
    return materialized_df.hint(
        "broadcast" if materialized_df.count() <= max_broadcast else "shuffle_hash"
    )


def find_skewed_keys(key: str, *tables: DataFrame) -> list:
    """Return keys that would fill over a quarter of a shuffle partition, up to four per partition.

    Skew is estimated from a sample, so use the result only to choose between equivalent plans.
    """
    sample_df = (
        stack(table.select(key) for table in tables)
        .sample(_SAMPLED_SHARE, seed=0)
        .dropna()
    )
    key_counts = sample_df.groupBy(key).count()
    max_keys = 4 * get_shuffle_partitions(sample_df.sparkSession)
    top_keys = (
        key_counts.filter(F.col("count") >= _MIN_SIGHTINGS)
        .orderBy(F.desc("count"))
        .take(max_keys)
    )
    sample_size = sample_df.count() if top_keys else 0
    return [value for value, count in top_keys if count * max_keys > sample_size]


def tiled_skew_join(
    left: DataFrame, right: DataFrame, key: str, tile_side: int = 256
) -> DataFrame:
    """Inner join on keys that are skewed on both sides. Each input is scanned twice.

    Spark splits joins by input size, which does not reflect a many-to-many join's output size.
    This salts each key's rows into buckets of about ``tile_side`` rows and distributes each pair
    of buckets (a tile) independently.
    """

    def count_buckets(df: DataFrame, salt_col: str) -> DataFrame:
        return df.groupBy(key).agg(
            F.ceil(F.count("*") / tile_side).alias(f"{salt_col}s")
        )

    bucket_counts = materialize(
        count_buckets(left, "_row").join(count_buckets(right, "_column"), key)
    )
    tile_keys = [key, "_row", "_column"]

    def salt_and_replicate(
        df: DataFrame, salt_col: str, other_salt_col: str
    ) -> DataFrame:
        return (
            df.join(bucket_counts, key)
            .select(
                *df.columns,
                F.pmod(F.xxhash64(*df.columns), f"{salt_col}s").alias(salt_col),
                F.explode(F.sequence(F.lit(0), F.col(f"{other_salt_col}s") - 1)).alias(
                    other_salt_col
                ),
            )
            .repartition(get_shuffle_partitions(df.sparkSession), *tile_keys)
        )

    joined_df = salt_and_replicate(left, "_row", "_column").join(
        salt_and_replicate(right, "_column", "_row"), tile_keys
    )
    return joined_df.drop("_row", "_column")
