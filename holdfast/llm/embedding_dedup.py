"""Near-duplicate detection for embeddings with the same label, based on cosine similarity.

Exact duplicates are collapsed first. The distinct vectors are quantised to binary codes and
compared in blocks of bounded size. Confidence bounds on the codes prune nearly all pairs, and the
remaining candidates are verified exactly. Each block emits only link counts and one link per
vector, so a large near-duplicate cluster never emits all of its pairs.

When it reduces work, each label is first partitioned into cells by random-hyperplane LSH, with
enough independent tables that a similar pair shares a cell in at least one. The cost is then well
below quadratic.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm import batches
from holdfast.llm.binary_codes import Quantiser, estimate_lower_bound, rescale_vectors
from holdfast.llm.components import (
    find_component_roots,
    label_components,
    with_component_id,
)
from holdfast.llm.vectors import is_valid_vector, lists_to_matrix, vec_id, vector_type
from holdfast.llm.words import get_bytes_and_offsets
from holdfast.sources.scratch import materialize

_CELL_KEY = ["family", "table", "cell"]


@dataclass(frozen=True)
class CosineSearchConfig:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    ``miss_rate`` bounds the false negative probability of quantisation and of LSH separately.
    Pairs below the threshold are never linked. ``block_size`` bounds memory use per task.
    """

    threshold: float = 0.93
    miss_rate: float = 1e-7
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.miss_rate < 1 and self.block_size >= 1
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < miss_rate < 1 and block_size >= 1"
            )

    def layout(self, count: int) -> tuple[int, int]:
        """Return the (tables, hyperplanes per table) minimising replication of ``count`` vectors."""
        num_blocks = math.ceil(count / self.block_size)
        num_planes = min(30, (num_blocks - 1).bit_length())
        table_miss_rate = max(
            1 - (1 - math.acos(self.threshold) / math.pi) ** num_planes, self.miss_rate
        )
        num_tables = math.ceil(math.log(self.miss_rate) / math.log(table_miss_rate))
        return (num_tables, num_planes) if num_tables < num_blocks else (1, 0)

    def cells(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Return each vector's LSH cell in each table, for a family of ``count`` vectors."""
        num_tables, num_planes = self.layout(count)
        shape = (num_tables, vectors.shape[1], num_planes)
        normals = np.random.default_rng([self.seed, 1]).normal(size=shape)
        vectors, bit_weights = rescale_vectors(vectors)[0], 2 ** np.arange(
            num_planes, dtype=np.int32
        )
        return np.stack(
            [(vectors @ table > 0) @ bit_weights for table in normals], axis=1
        )


def _encode_vectors(distinct_df: DataFrame, config: CosineSearchConfig) -> DataFrame:
    """Materialize each vector's code, factor and cells. A family is a (label, dimension) group."""
    quantiser = Quantiser(config.seed)
    passthrough_cols = ["family", "vector", "node", "copies", "embedding"]

    def encode_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        for batch in partition:
            groups = (
                batch.select(["dimension", "count"])
                .to_pandas()
                .groupby(["dimension", "count"])
            )
            for (_, count), indices in groups.indices.items():
                rows = batch.take(indices)
                vectors = lists_to_matrix(rows["embedding"])
                codes, factors = quantiser.encode(vectors)
                yield {name: rows[name] for name in passthrough_cols} | {
                    "code": [code.tobytes() for code in codes],
                    "factor": factors,
                    "cells": list(config.cells(vectors, count)),
                }

    with_dimension_df = distinct_df.withColumn("dimension", F.size("embedding"))
    families_df = with_dimension_df.groupBy("label", "dimension").agg(
        F.count("*").alias("count"), F.min("vector").alias("family")
    )
    schema = (
        f"family long, vector long, node long, copies long, embedding {vector_type(distinct_df)}, "
        "code binary, factor float, cells array<int>"
    )
    vectors_df = with_dimension_df.join(
        materialize(families_df), ["label", "dimension"]
    ).drop("label")
    return materialize(batches.map_partitions(vectors_df, encode_partition, schema))


def _replicate_to_block_pairs(encoded_df: DataFrame, block_size: int) -> DataFrame:
    """Replicate each vector to every block pair it belongs to, within each of its cells."""
    exploded_df = encoded_df.select("*", F.posexplode("cells").alias("table", "cell"))
    num_blocks = F.ceil(F.count("*") / block_size).alias("blocks")
    oversized_cells_df = materialize(
        exploded_df.groupBy(*_CELL_KEY).agg(num_blocks).where("blocks > 1")
    )
    return (
        exploded_df.join(oversized_cells_df, _CELL_KEY, "left")
        .fillna({"blocks": 1})
        .withColumn("block", F.pmod(F.xxhash64("vector"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .drop("blocks", "partner")
    )


def _find_similar_pairs(
    rows: pa.RecordBatch, config: CosineSearchConfig, quantiser: Quantiser
) -> tuple:
    """Return the row indices of similar pairs that did not share a cell in an earlier table."""
    table, low_block, high_block = (
        rows[name][0].as_py() for name in ("table", "low_block", "high_block")
    )
    left, right = (
        np.flatnonzero(rows["block"].to_numpy() == block)
        for block in (low_block, high_block)
    )
    vectors, norms = rescale_vectors(lists_to_matrix(rows["embedding"]))
    codes = get_bytes_and_offsets(rows["code"])[0].reshape(len(rows), -1)[left]
    factors = rows["factor"].to_numpy()[left]

    bounds = estimate_lower_bound(
        config.threshold, factors, 8 * codes.shape[1], config.miss_rate
    )
    is_candidate = quantiser.estimate(codes, factors, vectors[right]) >= bounds[:, None]
    if low_block == high_block:
        is_candidate = np.triu(is_candidate, 1)
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    is_match = is_candidate[row_mask][:, col_mask]
    cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    is_match &= cosines >= config.threshold
    for cells in lists_to_matrix(rows["cells"], np.int32).T[:table]:
        is_match &= cells[left, None] != cells[right]
    left_idx, right_idx = np.nonzero(is_match)
    return left[left_idx], right[right_idx]


def _compare_block_pairs(
    replicated_df: DataFrame, config: CosineSearchConfig
) -> DataFrame:
    """Return each linked vector's ``n_links`` and local component root, per block pair."""
    quantiser = Quantiser(config.seed)

    def compare_blocks(block_pair: pa.Table) -> batches.Columns:
        rows = block_pair.sort_by("node").combine_chunks().to_batches()[0]
        left, right = _find_similar_pairs(rows, config, quantiser)
        copies = rows["copies"].to_numpy()
        count = len(rows)
        degrees = np.bincount(left, copies[right], count) + np.bincount(
            right, copies[left], count
        )
        linked_idx = np.flatnonzero(degrees)
        return {
            "vector": rows["vector"].take(linked_idx),
            "n_links": degrees[linked_idx].astype(np.int64),
            "node": rows["node"].take(linked_idx),
            "other": rows["node"].take(
                label_components(count, left, right)[linked_idx]
            ),
        }

    schema = "vector long, n_links long, node long, other long"
    return batches.map_groups(
        replicated_df, [*_CELL_KEY, "low_block", "high_block"], compare_blocks, schema
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows with the same ``label`` and dimension are compared in double precision. ``n_links`` counts
    the other directly linked rows, including duplicates. ``component_id`` is the smallest id in the
    connected component; rows with the same id belong to the same component. A row has no links if
    its id, label or vector is null, or if the vector is empty, zero or has a null or non-finite
    element. Other columns are ignored.
    """
    valid_embedding = F.when(
        is_valid_vector() & F.col("label").isNotNull(), F.col("embedding")
    )
    vectors_df = embeddings.select(
        vec_id(), "label", valid_embedding.alias("embedding")
    )
    distinct_df = materialize(
        vectors_df.where("embedding IS NOT NULL")
        .groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        .withColumn("vector", F.monotonically_increasing_id())
    )
    members_df = materialize(
        vectors_df.join(distinct_df, ["label", "embedding"], "left").drop(
            "label", "embedding"
        )
    )
    matches_df = materialize(
        _compare_block_pairs(
            _replicate_to_block_pairs(
                _encode_vectors(distinct_df, config), config.block_size
            ),
            config,
        )
    )

    edges_df = matches_df.select("node", "other").union(
        members_df.select("vec_id", "node")
    )
    degrees_df = materialize(
        matches_df.groupBy("vector").agg(F.sum("n_links").alias("n_links"))
    )
    link_counts_df = members_df.join(degrees_df, "vector", "left").selectExpr(
        "vec_id", "coalesce(copies - 1, 0) + coalesce(n_links, 0) AS n_links"
    )
    return with_component_id(
        link_counts_df, "vec_id", find_component_roots(edges_df.where("node != other"))
    )
