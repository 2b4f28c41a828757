"""Approximate nearest neighbour search by Euclidean distance, using an inverted multi-index.

Entries are range-partitioned by cell into equal-sized shards, so a large cell spans several. A
query probes its nearest cells until they cover enough entries, and is routed only to their shards.
Each shard ranks its candidates by exact distance, and only its top k are shuffled for the merge.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.frames import create_small_dataframe
from holdfast.llm import batches
from holdfast.llm.codebooks import Codebooks
from holdfast.llm.vectors import is_valid_vector, lists_to_matrix, vec_id, vector_type
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import materialize

_ENTRIES_PER_CELL = 16
_MIN_CANDIDATES_PER_NEIGHBOUR = 50
_MIN_SHARD_SIZE = 128
_QUERIES_PER_TASK = 2048
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class MultiIndex:
    """Valid vectors with their ``cell`` and ``shard``. An empty index has no codebooks."""

    entries: DataFrame
    dimension: int
    codebooks: Codebooks | None
    cell_sizes: np.ndarray
    shard_size: int


def _sample_vectors(vectors: DataFrame, total: int, size: int, seed: int) -> DataFrame:
    """Sample at most ``size`` rows in random order, prefiltering to avoid sorting the full input."""
    random_key = F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(2**40)) / 2**40
    prefiltered = vectors.filter(random_key < 2 * size / total)
    return (
        (vectors if prefiltered.isEmpty() else prefiltered)
        .orderBy(random_key, "vec_id")
        .limit(size)
    )


def build_index(
    embeddings: DataFrame,
    sample_size: int = 16_384,
    max_centroids: int = 256,
    max_shard_size: int = 8192,
) -> MultiIndex:
    """Fit the codebooks on at most ``sample_size`` vectors, then index all valid vectors.

    A row is skipped if its id or vector is null, or the vector is empty, zero, has a null or
    non-finite component, or does not have the most common dimension. Duplicate rows are indexed
    separately, and other columns are ignored. Each of the two subspaces gets at most
    ``max_centroids`` centroids.

    ``max_shard_size`` bounds per-task memory. Smaller shards are used when needed for parallelism.
    Shard size does not affect search results.
    """
    vectors = embeddings.filter(is_valid_vector()).select(vec_id(), "embedding")
    dimensions = vectors.groupBy(F.size("embedding").alias("dimension")).count()
    dimension, total = dimensions.orderBy(F.desc("count"), "dimension").first() or (
        0,
        0,
    )
    if not total:
        return MultiIndex(vectors, 0, None, np.zeros(0, np.int64), max_shard_size)
    target_shard_size = total // (2 * get_shuffle_partitions(embeddings.sparkSession))
    shard_size = min(max_shard_size, max(target_shard_size, _MIN_SHARD_SIZE))
    vectors = vectors.filter(F.size("embedding") == dimension)
    sample = lists_to_matrix(
        _sample_vectors(vectors, total, sample_size, seed=0).toArrow()["embedding"]
    )
    codebooks = Codebooks(
        sample, min(max_centroids, math.isqrt(total // _ENTRIES_PER_CELL) + 1)
    )

    @F.arrow_udf("long")
    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells_of(lists_to_matrix(batch)))

    salt = F.xxhash64(F.monotonically_increasing_id())
    entries = materialize(
        vectors.withColumns({"cell": assign_cells("embedding"), "salt": salt})
    )
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(codebooks.cell_count, np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    cells = pa.table(
        {"cell": np.arange(len(sizes)), "size": sizes, "end": np.cumsum(sizes)}
    )
    sharded = entries.join(
        F.broadcast(entries.sparkSession.createDataFrame(cells)), "cell"
    ).select(
        "vec_id",
        "embedding",
        "cell",
        F.expr(f"(`end` - 1 - pmod(salt, size)) div {shard_size}").alias("shard"),
    )
    return MultiIndex(sharded, dimension, codebooks, sizes, shard_size)


def _plan_probes(index: MultiIndex, queries: DataFrame, candidates: int) -> DataFrame:
    """Return one row per query and target shard, listing the cells to probe in that shard."""
    codebooks = index.codebooks
    sizes = index.cell_sizes
    shard_size = index.shard_size

    def route_queries(partition: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
        offsets = batches.lengths_to_offsets(sizes)
        entry_counts = sizes.tolist()
        first_shards = offsets[:-1] // shard_size
        shard_counts = np.where(
            sizes > 0, (offsets[1:] - 1) // shard_size - first_shards + 1, 0
        )
        for batch in partition:
            for row, query in enumerate(lists_to_matrix(batch["embedding"])):
                probe_cells, remaining = [], candidates
                for cell in codebooks.nearest_cells(query):
                    probe_cells.append(cell)
                    if (remaining := remaining - entry_counts[cell]) <= 0:
                        break
                cells = np.sort(probe_cells)
                cell_shards = batches.concat_ranges(
                    first_shards[cells], shard_counts[cells]
                )
                shards, cells_per_shard = np.unique(cell_shards, return_counts=True)
                query_rows = batch.take(np.full(len(shards), row))
                cells = cells.repeat(shard_counts[cells]).astype(np.int32)
                yield {
                    "query_id": query_rows["vec_id"],
                    "query": query_rows["embedding"],
                    "shard": shards,
                    "cells": batches.build_list_array(
                        batches.lengths_to_offsets(cells_per_shard), cells
                    ),
                }

    schema = (
        f"query_id long, query {vector_type(queries)}, shard long, cells array<int>"
    )
    repartitioned = queries.repartition(
        get_shuffle_partitions(queries.sparkSession), "vec_id"
    )
    unique_queries = repartitioned.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return materialize(batches.map_partitions(unique_queries, route_queries, schema))


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest entries from its probed cells in one shard."""
    results = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
    if len(probes) and len(entries):
        entries = entries.sort_by("cell")
        vectors = lists_to_matrix(entries["embedding"])
        ids = entries["vec_id"].to_numpy()
        cells = entries["cell"].to_numpy()
        query_ids = probes["query_id"].to_numpy()
        queries = lists_to_matrix(probes["query"])
        for query_id, query, probe_cells in zip(
            query_ids, queries, probes["cells"].to_numpy()
        ):
            starts = cells.searchsorted(probe_cells)
            rows = batches.concat_ranges(
                starts, cells.searchsorted(probe_cells, "right") - starts
            )
            rows = rows[ids[rows] != query_id]
            diffs = vectors.take(rows, axis=0)
            diffs -= query
            distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
            if len(rows) > k:
                within_cutoff = distances <= np.partition(distances, k - 1)[k - 1]
                rows = rows[within_cutoff]
                distances = distances[within_cutoff]
            top_k = np.lexsort((ids[rows], distances))[:k]
            rows = rows[top_k]
            results.append(
                (np.full(len(rows), query_id), ids[rows], cells[rows], distances[top_k])
            )
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return pa.table(columns, names=["query_id", "vec_id", "cell", "score"])


def _search(
    index: MultiIndex, queries: DataFrame, k: int, candidates: int
) -> DataFrame:
    """Return ranked neighbours and their cells, splitting a shard's queries into bounded blocks."""
    probes = _plan_probes(index, queries, candidates)
    block_count = F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("blocks")
    blocks_per_shard = materialize(probes.groupBy("shard").agg(block_count))
    salted_probes = probes.join(blocks_per_shard, "shard").withColumn(
        "block", F.pmod(F.xxhash64("query_id"), "blocks")
    )
    replicated_entries = index.entries.join(
        blocks_per_shard.toDF("shard", "copies"), "shard"
    ).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    # Ranking is CPU-heavy for its input size, so fix the partition count to prevent AQE coalescing.
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    keys = ["shard", "block"]
    shard_top_k = (
        salted_probes.repartition(num_partitions, *keys)
        .groupBy(*keys)
        .cogroup(replicated_entries.repartition(num_partitions, *keys).groupBy(*keys))
        .applyInArrow(
            lambda block_probes, entries: _rerank(block_probes, entries, k),
            "query_id long, vec_id long, cell long, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return shard_top_k.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def estimate_candidates_for_recall(
    index: MultiIndex, k: int, recall: float, sample_size: int = 128
) -> int:
    """Estimate how many entries a query must scan to reach the target recall@k.

    Runs an exhaustive search for ``sample_size`` entries and measures how deep in the probe order
    their true neighbours lie. Clustered vectors need few candidates, while uniform ones need many.
    """
    total = int(index.cell_sizes.sum())
    sample_queries = materialize(
        _sample_vectors(index.entries, total, sample_size, seed=1).select(
            "vec_id", "embedding"
        )
    )
    vectors = dict(sample_queries.collect())
    ground_truth = (
        _search(index, sample_queries, k, total)
        .groupBy("query_id")
        .agg(F.collect_list("cell"))
    )
    depths = [0]
    for query_id, cells in ground_truth.collect():
        distances = index.codebooks.cell_distances(
            np.array(vectors[query_id], np.float64)
        )
        depths += [
            index.cell_sizes[distances < distances[cell]].sum() for cell in cells
        ]
    return max(int(np.quantile(depths, recall)) + 1, _MIN_CANDIDATES_PER_NEIGHBOUR * k)


def find_nearest_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    candidates: int | None = None,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance.

    Each query scans at least ``candidates`` entries, by default enough for the target ``recall``.
    A query never matches its own id, and ties go to the smaller id. Queries that fail the index's
    validation return no rows. If several queries share an id, the lexicographically smallest vector
    is used.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("need k >= 1 and 0 < recall <= 1")
    if index.codebooks is None:
        return create_small_dataframe(queries.sparkSession, [], _RESULT_SCHEMA)
    valid_queries = queries.filter(
        is_valid_vector() & (F.size("embedding") == index.dimension)
    )
    candidates = candidates or estimate_candidates_for_recall(index, k, recall)
    neighbours = _search(
        index, valid_queries.select(vec_id(), "embedding"), k, candidates
    )
    return neighbours.select("query_id", "rank", "vec_id", "score")
