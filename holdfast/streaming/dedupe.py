"""Streaming deduplication with no limit on how late or how often duplicates arrive."""

from pyspark.sql import DataFrame

from holdfast.frames import join_null_safe
from holdfast.streaming.buckets import build_pruning_filter


def deduplicate_batch(
    batch_df: DataFrame, existing_df: DataFrame | None, sort_col: str
) -> DataFrame:
    """Return the distinct rows of a micro-batch, excluding any already in ``existing_df``.

    Unlike a streaming ``dropDuplicates``, this deduplicates map-side before the shuffle and keeps
    no state outside the table. The scan of ``existing_df`` is pruned to the ``sort_col`` values
    present in the batch.
    """
    if existing_df is None:
        return batch_df.distinct()
    pruned_df = existing_df.filter(build_pruning_filter(batch_df, sort_col))
    return join_null_safe(batch_df, pruned_df, batch_df.columns, "left_anti").distinct()
