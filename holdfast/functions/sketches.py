"""Mergeable sketches for approximate distinct counts."""

# 2^14 buckets give a standard error of about 0.8% in at most 16 kB.
_LOG2_BUCKETS = 14


def hll_sketch_sql(value: str) -> str:
    """Return SQL aggregating non-null values into a HyperLogLog sketch for ``hll_sketch_estimate``.

    Values are hashed first because the sketch supports few types and would skip empty strings.
    """
    return (
        f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {_LOG2_BUCKETS})"
    )
