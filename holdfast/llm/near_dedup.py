"""Near-duplicate document detection by Jaccard similarity of word shingles.

1. Sketch every text and keep one representative for each distinct shingle set.
2. Split the sketches into LSH bands. Only documents that share a band remain candidates.
3. Compare each candidate with the lowest-id members of a few of its bands. This connects most of
   any large near-duplicate group with work linear in its size.
4. Fully resolve bands that still span several components. Their members are compared in blocks of
   bounded size, skipping pairs already in the same component.

In steps 3 and 4, pairs are prefiltered by the sketch estimate and then verified on the full sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.concurrency import run_concurrently
from holdfast.llm import batches, hyperminhash
from holdfast.llm.components import EDGE_SCHEMA, find_component_roots, with_component_id
from holdfast.llm.documents import select_texts
from holdfast.llm.words import get_bytes_and_offsets
from holdfast.operators.joins import tiled_skew_join, prepare_join_keys, look_up
from holdfast.operators.ranking import with_running_totals
from holdfast.sources.scratch import materialize

_INITIAL_CANDIDATES = 3
# Each candidate pair is joined to a full shingle set, so a few pairs are enough work for one tile.
_CANDIDATES_PER_TILE = 32
_ESTIMATE_DEVIATIONS = 5
# Fixed overhead added to each document's shingle count, which caps the documents per block.
_DOCUMENT_WEIGHT = 400


class _ShingleSets:
    """The sketches and full shingle sets for a batch of documents."""

    def __init__(self, registers: pa.Array, shingles: pa.Array) -> None:
        self.registers = _to_register_matrix(registers)
        data, offsets = get_bytes_and_offsets(shingles)
        self.hashes = data.view(np.uint64)
        self.starts = offsets // self.hashes.itemsize
        self.sizes = np.diff(self.starts)

    def span(self, row: int) -> slice:
        return slice(self.starts[row], self.starts[row + 1])


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their shingles is at least ``threshold``.

    ``miss_rate`` is the probability that a pair exactly at the threshold shares no LSH band. It
    falls steeply as the similarity rises.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError("need shingle_words >= 1 and 0 < threshold <= 1")

    def bands(self, registers: np.ndarray) -> np.ndarray:
        """Return the LSH band keys for each sketch."""
        width = hyperminhash.choose_band_width(self.threshold, self.miss_rate)
        return hyperminhash.compute_band_keys(registers, width)

    def plausible(
        self,
        left: _ShingleSets,
        left_rows: np.ndarray | int,
        right: _ShingleSets,
        right_rows: np.ndarray,
    ) -> np.ndarray:
        """Flag pairs whose Jaccard estimate is at least the threshold minus an error margin."""
        estimate, buckets = hyperminhash.estimate_jaccard(
            left.registers[left_rows],
            right.registers[right_rows],
            left.sizes[left_rows],
            right.sizes[right_rows],
        )
        std_error = np.sqrt(self.threshold * (1 - self.threshold) / buckets)
        return (
            estimate >= self.threshold - _ESTIMATE_DEVIATIONS * std_error - 1 / buckets
        )

    def reached(
        self, overlap: np.ndarray | int, summed_sizes: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check whether the exact Jaccard similarity meets the threshold, in integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return overlap * ratio.denominator >= (summed_sizes - overlap) * ratio.numerator


def _to_register_matrix(registers: pa.Array) -> np.ndarray:
    return (
        get_bytes_and_offsets(registers)[0]
        .view(np.uint16)
        .reshape(-1, hyperminhash.NUM_BUCKETS)
    )


def _compute_signatures(
    texts: DataFrame, similarity: SimilarityConfig, with_sets: bool
) -> DataFrame:
    """Compute each text's shingle count, set digest, sketch and, optionally, full shingle set."""

    def sketch_batch(batch: pa.RecordBatch) -> batches.Columns:
        sets = hyperminhash.build_shingle_sets(batch["text"], similarity.shingle_words)
        return {
            "node": batch["doc_id"],
            "n_shingles": list(map(len, sets)),
            "digest": list(map(xxhash.xxh3_128_digest, sets)),
            "registers": [row.tobytes() for row in hyperminhash.build_sketches(sets)],
            "shingles": [hashes.tobytes() for hashes in sets if with_sets],
        }

    schema = "node long, n_shingles long, digest binary, registers binary"
    return batches.map_text_batches(
        texts, sketch_batch, schema + ", shingles binary" * with_sets
    )


def _find_band_members(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``band`` and ``node`` for shared bands, with each band's minimum node as ``other``."""

    def explode_bands(partition: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
        for batch in batches.iter_text_slices(partition, "registers"):
            keys = similarity.bands(_to_register_matrix(batch["registers"]))
            yield {
                "band": keys.ravel(),
                "node": batch["node"].to_numpy().repeat(keys.shape[1]),
            }

    sketches = representatives.select("node", "registers")
    bands = batches.map_partitions(sketches, explode_bands, "band long, node long")
    band_stats = bands.groupBy("band").agg(
        F.min("node").alias("other"), F.count("*").alias("members")
    )
    return materialize(
        look_up(
            bands, band_stats.filter("members > 1").drop("members"), "band", "inner"
        )
    )


def _find_initial_edges(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges from each node to the most frequent minimum nodes of its bands."""

    def verify_pairs(partition: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
        for pairs in batches.iter_text_slices(partition, "registers"):
            left = _ShingleSets(pairs["registers"], pairs["shingles"])
            right = _ShingleSets(pairs["other_registers"], pairs["other_shingles"])
            rows = np.arange(len(pairs))
            rows = rows[similarity.plausible(left, rows, right, rows)]
            set_pairs = (
                (left.hashes[left.span(row)], right.hashes[right.span(row)])
                for row in rows
            )
            overlap = [
                len(np.intersect1d(*pair, assume_unique=True)) for pair in set_pairs
            ]
            rows = rows[
                similarity.reached(
                    np.array(overlap), left.sizes[rows] + right.sizes[rows]
                )
            ]
            yield {"node": pairs["node"].take(rows), "other": pairs["other"].take(rows)}

    rank_window = Window.partitionBy("node").orderBy(F.desc("count"), "other")
    candidates = (
        members.filter("node > other")
        .groupBy("node", "other")
        .count()
        .select("node", "other", F.row_number().over(rank_window).alias("choice"))
        .filter(F.col("choice") <= _INITIAL_CANDIDATES)
    )
    node_sets = sets.select("node", "registers", "shingles")
    other_sets = node_sets.toDF("other", "other_registers", "other_shingles")
    # Large groups skew the join toward a few nodes, so spread the copying of their sets over tasks.
    joined = tiled_skew_join(
        materialize(candidates.drop("choice")),
        other_sets,
        "other",
        _CANDIDATES_PER_TILE,
    )
    return materialize(
        batches.map_partitions(
            joined.join(node_sets, "node"), verify_pairs, EDGE_SCHEMA
        )
    )


def _assign_blocks(
    members: DataFrame, sets: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign each node a ``block``, keeping components contiguous and near those sharing a band."""
    anchors = members.groupBy("component_id").agg(F.min("other").alias("anchor"))
    weights = sets.groupBy("node").agg(
        F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    )
    nodes = members.select("node", "component_id").distinct().join(weights, "node")
    ordered = with_running_totals(
        look_up(nodes, anchors, "component_id"),
        ["anchor", "component_id", "node"],
        ["weight"],
    )
    block = F.expr(f"(weight_through - weight) div {block_shingles}").alias("block")
    return materialize(ordered.select("node", "component_id", block))


def _find_block_pairs(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the ``partner`` blocks to compare with each (``block``, ``component_id``) pair.

    A partner block contains a node of another component in a shared band. A band's largest component
    is only paired with blocks containing other components, which avoids comparing it with itself.
    """
    band_blocks = members.select("band", "node").join(blocks, "node").drop("node")
    band_blocks = materialize(band_blocks.distinct())
    block_counts = band_blocks.groupBy("band", "component_id").count()
    largest = block_counts.groupBy("band").agg(
        F.max_by("component_id", "count").alias("largest")
    )
    band_blocks = look_up(band_blocks, largest, "band").withColumn(
        "inside", F.expr("component_id = largest")
    )
    partners = (
        band_blocks.groupBy("band", F.col("block").alias("partner"))
        .agg(
            F.min("component_id").alias("least"),
            F.max("component_id").alias("greatest"),
            F.bool_or(~F.col("inside")).alias("has_outsiders"),
        )
        .withColumn(
            "inside",
            F.explode(F.array_distinct(F.array(F.lit(False), "has_outsiders"))),
        )
    )
    join_key = F.xxhash64("band", "inside").alias("offer")
    return (
        tiled_skew_join(
            band_blocks.select(join_key, "block", "component_id"),
            partners.select(join_key, "partner", "least", "greatest"),
            "offer",
        )
        .filter("component_id != least OR component_id != greatest")
        .select("block", "component_id", "partner")
        .distinct()
    )


def _merge_components(
    block_pair: pa.Table, similarity: SimilarityConfig
) -> batches.Columns:
    """Return edges between components in a block or block pair, at most one per merged component."""
    batch = block_pair.combine_chunks().to_batches()[0]
    sets = _ShingleSets(batch["registers"], batch["shingles"])
    bands = similarity.bands(sets.registers)
    labels = batch["component_id"].to_numpy().copy()
    codes = pa.array(sets.hashes).dictionary_encode().indices.to_numpy()
    in_current_set = np.zeros(len(codes), bool)
    blocks = batch["block"].to_numpy()
    pending = blocks == batch["high_block"][0].as_py()
    edges = []
    for row in np.flatnonzero(blocks == batch["low_block"][0].as_py()):
        pending[row] = False
        candidates = np.flatnonzero(pending & (labels != labels[row]))
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        candidates = candidates[similarity.plausible(sets, row, sets, candidates)]
        if not len(candidates):
            continue
        sizes = sets.sizes[candidates]
        in_current_set[codes[sets.span(row)]] = True
        hits = in_current_set[
            codes[batches.concat_ranges(sets.starts[candidates], sizes)]
        ]
        in_current_set[codes[sets.span(row)]] = False
        overlap = np.add.reduceat(
            hits, batches.lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        matched_labels = np.unique(
            labels[candidates[similarity.reached(overlap, sizes + sets.sizes[row])]]
        )
        edges += [(label, labels[row]) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[row]
    return dict(zip(("node", "other"), np.array(edges, np.int64).reshape(-1, 2).T))


def _find_remaining_edges(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return the remaining edges between known components that share a band."""
    spans_components = F.min("component_id") < F.max("component_id")
    unresolved_bands = (
        members.groupBy("band")
        .agg(spans_components.alias("mixed"))
        .filter("mixed")
        .select("band")
    )
    members = materialize(look_up(members, unresolved_bands, "band", "left_semi"))
    blocks = _assign_blocks(members, sets, block_shingles)
    block_pair_rows = (
        blocks.join(_find_block_pairs(members, blocks), ["block", "component_id"])
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .join(sets.select("node", "registers", "shingles"), "node")
    )
    keys = ["low_block", "high_block"]
    return materialize(
        batches.map_groups(
            block_pair_rows,
            keys,
            lambda group: _merge_components(group, similarity),
            EDGE_SCHEMA,
        )
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 2**19,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row.

    Text is split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest id in
    the connected component, and that document is the one kept. Rows with a null text, no words or
    a null id match nothing. Rows that share an id form one node, which can match through any of
    their texts. Other columns are ignored.

    ``block_shingles`` bounds per-task memory and does not affect the result.
    """
    texts = select_texts(docs)
    sketches = materialize(_compute_signatures(texts, similarity, with_sets=False))
    valid_sketches = sketches.filter("n_shingles > 0 AND node IS NOT NULL")
    representatives = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("node").alias("node"), F.first("registers").alias("registers")
        )
    )
    exact_matches = valid_sketches.join(
        representatives.selectExpr("digest", "node AS other"), "digest"
    )
    members, exact_edges = run_concurrently(
        docs.sparkSession,
        lambda: _find_band_members(representatives, similarity),
        lambda: materialize(
            exact_matches.filter("node > other").select("node", "other")
        ),
    )

    candidate_ids = prepare_join_keys(members.selectExpr("node AS doc_id").distinct())
    sets = _compute_signatures(
        texts.join(candidate_ids, "doc_id", "left_semi"), similarity, with_sets=True
    )
    sets = materialize(sets.filter("n_shingles > 0").dropDuplicates(["node", "digest"]))
    initial_roots = find_component_roots(_find_initial_edges(members, sets, similarity))
    members = with_component_id(members, "node", initial_roots).drop("kept")
    edges = initial_roots.union(
        _find_remaining_edges(members, sets, similarity, block_shingles)
    )

    shingle_counts = sketches.selectExpr("node AS doc_id", "n_shingles")
    return with_component_id(
        shingle_counts, "doc_id", find_component_roots(edges.union(exact_edges))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group, deduplicated by id and text."""
    duplicate_ids = prepare_join_keys(
        find_near_duplicate_groups(docs, similarity)
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )
    same_id = docs["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    unique_docs = docs.join(duplicate_ids, same_id, "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        docs.join(repeated_ids, same_id, "left_semi").dropDuplicates(["doc_id", "text"])
    )
