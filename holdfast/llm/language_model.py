"""Train a maximum-entropy language model on a corpus and score documents with it.

Text is split on ASCII whitespace, A-Z is lower-cased, and an end token is appended. The most
frequent tokens each get a dedicated softmax slot. All others are assigned to shared slots by their
suffix (last two bytes), then resolved hierarchically to a leaf. Each shared slot also has a leaf
with Witten-Bell probability mass for unseen tokens. Every word is a distinct context.

Token counts cover the whole corpus and stay distributed. Only the vocabulary, with one leaf per
token, and the hashed weights are broadcast. If the vocabulary limit is exceeded, the rarest tokens
are hashed as whole words to additional leaves. Colliding tokens split a leaf's probability by their
counts, which are joined in. Weights are sent as the packed updates from each training step and are
only summed into a full table inside tasks.
"""

import functools
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm import batches, maxent
from holdfast.llm.documents import select_texts
from holdfast.llm.words import (
    get_bytes_and_offsets,
    hash_values,
    lookup_sorted,
    splitmix64,
    split_words,
)
from holdfast.sources.scratch import materialize

_SHARED_SLOTS = maxent.SLOTS // 4
_ROWS_PER_SHARD = 256
# Wire format of a shard update, sent compressed: 8-bit quantised deltas with a scale per row.
_SHARD_UPDATE_DTYPE = np.dtype(
    [
        ("visits", "<f4", _ROWS_PER_SHARD),
        ("scales", "<f2", _ROWS_PER_SHARD),
        ("steps", "i1", (_ROWS_PER_SHARD, maxent.WIDTH)),
    ]
)
_MAX_QUANTISED_STEP = np.iinfo(np.int8).max
# Buffering more packed updates than this would take more space than storing their sum.
_MAX_BUFFERED_UPDATES = 4

# A shard update: either packed bytes or (row indices, visit counts, weight deltas).
_ShardUpdate = bytes | tuple[np.ndarray, np.ndarray, np.ndarray]
# Accumulated updates, oldest first, keyed by the first row of their shard.
_UpdatesByShard = dict[int, list[_ShardUpdate]]


class Tokens:
    """Dictionary-encoded tokens for a batch of texts. The end token is the empty string.

    ``hashes`` and ``endings`` hold each distinct token's hash and suffix bucket, ``codes`` maps each
    occurrence to a distinct token, and ``offsets`` marks the boundaries between texts.
    """

    def __init__(self, texts: pa.Array) -> None:
        words, offsets = split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        distinct = pa.concat_arrays([encoded.dictionary, pa.array([""], words.type)])
        self.codes = np.insert(
            encoded.indices.to_numpy(), offsets[1:], len(distinct) - 1
        )
        self.offsets = offsets + np.arange(len(offsets))
        self.hashes = hash_values(distinct).view(np.int64)
        data, bounds = get_bytes_and_offsets(distinct)
        padded = np.append(data, [0, 0])
        lengths = np.diff(bounds)
        suffixes = sum(padded[bounds[1:] - i] * (lengths >= i) << 8 * i for i in (1, 2))
        self.endings = (splitmix64(suffixes.astype(np.uint64)) % _SHARED_SLOTS).astype(
            np.int16
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values, self.offsets[:-1])


@dataclass(frozen=True)
class Vocabulary:
    """Tokens sorted by hash, and their ``counts`` with a trailing 0 for out-of-vocabulary tokens.

    ``slots`` and ``masses`` describe the leaves: one per vocabulary token, then one per suffix
    bucket for unseen tokens, then ``spreads`` hashed leaves per suffix bucket for tokens that were
    seen in training but left out of the vocabulary.
    """

    hashes: np.ndarray
    counts: np.ndarray
    slots: np.ndarray
    masses: np.ndarray
    spreads: np.ndarray

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct token's count (0 if out of vocabulary), seen leaf and unseen leaf."""
        indices = lookup_sorted(self.hashes, tokens.hashes)
        suffixes = tokens.endings.astype(np.int64)
        counts = self.counts[indices]
        unseen = len(self.hashes) + suffixes
        leaf_offsets = (
            len(self.hashes) + _SHARED_SLOTS + batches.lengths_to_offsets(self.spreads)
        )
        seen = leaf_offsets[suffixes] + tokens.hashes % self.spreads[suffixes]
        return (
            counts,
            np.where(counts > 0, indices, seen),
            np.where(counts > 0, indices, unseen),
        )

    def contexts(self, tokens: Tokens, leaves: np.ndarray) -> np.ndarray:
        """Return each token's context hashes, given the distinct tokens' seen or unseen leaves."""
        words = tokens.hashes[tokens.codes]
        slots = self.slots[leaves][tokens.codes]
        return maxent.context_hashes(words, slots, tokens.offsets)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``rare_counts`` holds the tokens left out of the broadcast vocabulary."""

    vocabulary: Broadcast
    network: Broadcast
    rare_counts: DataFrame
    train_tokens: int
    distinct_tokens: int


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> batches.Columns:
        tokens = Tokens(batch["text"])
        return {
            "token": tokens.hashes,
            "ending": tokens.endings,
            "n": np.bincount(tokens.codes),
        }

    partial_counts_df = batches.map_text_batches(
        texts.select("text"), count_batch, "token long, ending short, n long"
    )
    return materialize(
        partial_counts_df.groupBy("token", "ending").agg(F.sum("n").alias("n"))
    )


def _find_min_vocabulary_count(counts_df: DataFrame, max_vocab_size: int) -> int:
    """Return the lowest power-of-two count threshold keeping at most ``max_vocab_size`` tokens."""
    vocab_size = 0
    by_bit_length = counts_df.groupBy(F.length(F.bin("n"))).count().collect()
    for bits, num_tokens in sorted(by_bit_length, reverse=True):
        if (vocab_size := vocab_size + num_tokens) > max_vocab_size:
            return 2**bits
    return 1


def _sum_hashed_counts(
    rare_counts_df: DataFrame, leaves_per_suffix: np.ndarray
) -> np.ndarray:
    """Sum the counts of the rare tokens hashed to each leaf."""
    leaf_offsets = batches.lengths_to_offsets(leaves_per_suffix)
    suffix = F.col("ending").cast("int")
    leaf = F.lit(leaf_offsets)[suffix] + F.pmod(
        "token", F.lit(leaves_per_suffix)[suffix]
    )
    sums = (
        rare_counts_df.groupBy(leaf.alias("leaf")).agg(F.sum("n").alias("n")).toArrow()
    )
    return np.bincount(sums["leaf"].to_numpy(), sums["n"].to_numpy(), leaf_offsets[-1])


def _build_vocabulary(
    frequent_counts: pa.Table,
    rare_counts_df: DataFrame,
    type_counts: np.ndarray,
    max_hashed_leaves: int,
) -> Vocabulary:
    """Build the vocabulary and its leaves. ``type_counts`` is distinct tokens per suffix bucket."""
    sorted_counts = frequent_counts.sort_by("token")
    hashes, suffixes, counts = (
        sorted_counts[name].to_numpy() for name in ("token", "ending", "n")
    )
    top_idx = np.argsort(-counts, kind="stable")[: maxent.SLOTS - _SHARED_SLOTS]
    rare_type_counts = type_counts - np.bincount(suffixes, minlength=_SHARED_SLOTS)
    leaves_per_suffix = 1 + rare_type_counts * max_hashed_leaves // max(
        1, rare_type_counts.sum()
    )
    shared_slots = np.arange(_SHARED_SLOTS, dtype=np.int16)
    slots = np.concatenate(
        [suffixes, shared_slots, shared_slots.repeat(leaves_per_suffix)]
    )
    slots[top_idx] = _SHARED_SLOTS + np.arange(len(top_idx))
    unseen_masses = (
        1 + type_counts - np.bincount(suffixes[top_idx], minlength=_SHARED_SLOTS)
    )
    masses = np.concatenate(
        [counts, unseen_masses, _sum_hashed_counts(rare_counts_df, leaves_per_suffix)]
    )
    return Vocabulary(hashes, np.append(counts, 0), slots, masses, leaves_per_suffix)


def _pack_update(visits: np.ndarray, deltas: np.ndarray) -> bytes:
    """Compress the visit counts and quantised weight deltas of a shard's visited rows."""
    rows = np.flatnonzero(visits)
    scales = np.abs(deltas[rows]).max(axis=1).clip(1e-4)
    packed = np.zeros((), _SHARD_UPDATE_DTYPE)
    packed["visits"][rows], packed["scales"][rows] = visits[rows], scales
    packed["steps"][rows] = np.rint(
        deltas[rows] * (_MAX_QUANTISED_STEP / scales)[:, None]
    )
    return pa.compress(packed.tobytes(), "zstd", asbytes=True)


def _unpack_update(update: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a packed update into visited row indices, visit counts and weight deltas."""
    (packed,) = np.frombuffer(
        pa.decompress(update, _SHARD_UPDATE_DTYPE.itemsize, "zstd"), _SHARD_UPDATE_DTYPE
    )
    rows = np.flatnonzero(packed["visits"])
    visits, scales, quantised = (
        packed[name][rows] for name in _SHARD_UPDATE_DTYPE.names
    )
    return (
        rows,
        visits,
        quantised * (scales.astype(np.float32) / _MAX_QUANTISED_STEP)[:, None],
    )


def _sum_updates(
    updates: list[_ShardUpdate], num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum updates into the visit counts and weights of a shard with ``num_rows`` rows."""
    visits = np.zeros(num_rows)
    weights = np.zeros((num_rows, maxent.WIDTH), np.float32)
    for update in updates:
        rows, visit_deltas, weight_deltas = (
            update if isinstance(update, tuple) else _unpack_update(update)
        )
        visits[rows] += visit_deltas
        weights[rows] += weight_deltas
    return visits, weights


def _append_update(updates: list[_ShardUpdate], update: bytes) -> list[_ShardUpdate]:
    """Return a shard's updates with one appended, compacting when full to keep the size bounded."""
    if len(updates) < _MAX_BUFFERED_UPDATES:
        return [*updates, update]
    visits, weights = _sum_updates([*updates, update], _ROWS_PER_SHARD)
    rows = np.flatnonzero(visits)
    return [(rows, visits[rows], weights[rows])]


def _apply_updates(network: maxent.MaxEnt, learned: _UpdatesByShard) -> maxent.MaxEnt:
    """Apply the accumulated updates to an untrained network in place and return it."""
    for shard_start, updates in learned.items():
        shard = slice(shard_start, shard_start + _ROWS_PER_SHARD)
        visits = network.visits[shard]
        weights = network.weights[shard]
        visits[:], weights[:] = _sum_updates(updates, len(visits))
    return network


def _average_updates(partition: Iterator[pa.RecordBatch]) -> Iterator[batches.Columns]:
    """Average each shard's updates, weighting each task by its visit count for the row."""
    sums = defaultdict(lambda: np.zeros((_ROWS_PER_SHARD, 1 + maxent.WIDTH)))
    for batch in partition:
        for shard, update in zip(*batch.columns, strict=True):
            rows, visits, deltas = _unpack_update(update.as_py())
            sums[shard.as_py()][rows] += np.column_stack(
                [visits, visits[:, None] * deltas]
            )
    means = [
        _pack_update(total[:, 0], total[:, 1:] / total[:, :1].clip(1))
        for total in sums.values()
    ]
    yield {"shard": list(sums), "update": means}


def _train_step(
    texts: DataFrame,
    vocabulary_bc: Broadcast,
    hash_bits: int | None,
    learned: _UpdatesByShard,
) -> None:
    """Train on each partition from the current weights and add the mean update to ``learned``.

    This is iterative parameter mixing (McDonald et al., 2010). Failed tasks are safe to retry.
    """
    learned_bc = texts.sparkSession.sparkContext.broadcast(learned)

    def train_partition(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[batches.Columns]:
        vocabulary = vocabulary_bc.value
        prior_updates = learned_bc.value
        network = _apply_updates(
            maxent.MaxEnt(vocabulary.masses, vocabulary.slots, hash_bits), prior_updates
        )
        for batch in batches.iter_text_slices(partition):
            tokens = Tokens(batch["text"])
            _, leaves, _ = vocabulary.look_up(tokens)
            network.learn(vocabulary.contexts(tokens, leaves), leaves[tokens.codes])
        updates = {}
        for shard_start in range(0, len(network.weights), _ROWS_PER_SHARD):
            shard = slice(shard_start, shard_start + _ROWS_PER_SHARD)
            old_visits, old_weights = _sum_updates(
                prior_updates.get(shard_start, []), len(network.visits[shard])
            )
            if (visits := network.visits[shard] - old_visits).any():
                updates[shard_start] = _pack_update(
                    visits, network.weights[shard] - old_weights
                )
        yield {"shard": list(updates), "update": list(updates.values())}

    schema = "shard int, update binary"
    updates_df = batches.map_partitions(
        texts.select("text"), train_partition, schema
    ).repartition("shard")
    mean_updates_rdd = batches.map_partitions(updates_df, _average_updates, schema).rdd
    for shard_start, update in mean_updates_rdd.collect():
        learned[shard_start] = _append_update(learned.get(shard_start, []), update)
    # Clean up eagerly. Waiting for garbage collection lets every step's files fill executor disks.
    mean_updates_rdd.cleanShuffleDependencies(blocking=True)
    learned_bc.destroy(blocking=True)


def fit_language_model(
    docs: DataFrame,
    steps: int = 3,
    hash_bits: int | None = None,
    max_listed_tokens: int = 2**20,
    tokens_per_task: int = 2**23,
) -> LanguageModel:
    """Count all tokens in ``docs`` and train for one epoch, split into ``steps`` steps.

    A null text contributes only the end token, and duplicate rows count once per occurrence. Each
    feature has ``2 ** hash_bits`` rows of weights, sized by default from the number of leaves.
    Counts are exact; weights vary slightly with the input partitioning.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    counts_df = _count_tokens(texts)
    token_counts, type_counts = np.zeros((2, _SHARED_SLOTS), np.int64)
    for suffix, total, distinct in (
        counts_df.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
    ):
        token_counts[suffix], type_counts[suffix] = total, distinct
    in_vocabulary = F.col("n") >= _find_min_vocabulary_count(
        counts_df, max_listed_tokens
    )
    rare_counts_df = counts_df.filter(~in_vocabulary)
    vocabulary = _build_vocabulary(
        counts_df.filter(in_vocabulary).toArrow(),
        rare_counts_df,
        type_counts,
        max_listed_tokens,
    )
    vocabulary_bc = batches.broadcast_compressed(spark, vocabulary)

    learned = {}
    train_tokens = int(token_counts.sum())
    for step in range(steps):
        # Each task emits a full table of updates, so its input should be much larger than that.
        num_tasks = max(
            spark.sparkContext.defaultParallelism,
            train_tokens // steps // tokens_per_task,
        )
        step_df = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) == step)
        _train_step(step_df.coalesce(num_tasks), vocabulary_bc, hash_bits, learned)
    untrained_network = batches.Deferred(
        functools.partial(maxent.MaxEnt, vocabulary.masses, vocabulary.slots, hash_bits)
    )
    # The updates are loaded last so that workers can release their memory afterwards.
    network_bc = spark.sparkContext.broadcast(
        batches.Deferred(_apply_updates, untrained_network, learned)
    )
    return LanguageModel(
        vocabulary_bc, network_bc, rare_counts_df, train_tokens, int(type_counts.sum())
    )


def _score_with_vocabulary_counts(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts, treating out-of-vocabulary tokens as unseen and listing them in ``rare``.

    ``gains`` holds what each such token would add to the score had it been seen once in training.
    """
    vocabulary_bc = model.vocabulary
    network_bc = model.network

    def score_batch(batch: pa.RecordBatch) -> batches.Columns:
        tokens = Tokens(batch["text"])
        vocabulary = vocabulary_bc.value
        counts, seen_leaves, unseen_leaves = vocabulary.look_up(tokens)
        contexts = vocabulary.contexts(tokens, unseen_leaves)
        leaves = unseen_leaves[tokens.codes]
        scores = network_bc.value.log10_probabilities(contexts, leaves)
        rare_idx = np.flatnonzero((counts == 0)[tokens.codes])
        rare_offsets = np.searchsorted(rare_idx, tokens.offsets)
        hashed_leaves = seen_leaves[tokens.codes[rare_idx]]
        leaf_scores = network_bc.value.log10_probabilities(
            contexts[:, rare_idx], hashed_leaves
        )
        gains = (
            leaf_scores
            - np.log10(vocabulary.masses[hashed_leaves].clip(1))
            - scores[rare_idx]
        )
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(tokens.offsets),
            "log_counts": tokens.per_text(np.log10(counts + 1)[tokens.codes]),
            "score": tokens.per_text(scores),
            "rare": batches.build_list_array(
                rare_offsets, tokens.hashes[tokens.codes[rare_idx]]
            ),
            "gains": batches.build_list_array(rare_offsets, gains.astype(np.float32)),
        }

    schema = (
        "doc_id long, n_tokens long, log_counts double, score double, "
        "rare array<long>, gains array<float>"
    )
    return batches.map_text_batches(texts, score_batch, schema)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row.

    ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under an
    add-one unigram baseline. ``n_known`` counts the tokens seen in training. A null or empty text
    is scored as just the end token. Duplicate rows and null ids are scored normally, and other
    columns are ignored.
    """
    scored_df = _score_with_vocabulary_counts(select_texts(docs), model)
    scored_df = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id())
    )
    corrections_df = (
        scored_df.select(
            "row", F.inline(F.arrays_zip("rare", "gains")).alias("token", "gain")
        )
        .join(model.rare_counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("more_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("more_log_counts"),
            F.sum(F.log10("n") + F.col("gain")).alias("more_score"),
        )
    )

    def get_correction(name: str) -> Column:
        return F.coalesce(f"more_{name}", F.lit(0))

    log_total = float(np.log10(model.train_tokens + model.distinct_tokens + 1))
    base_score = (
        F.col("log_counts")
        + get_correction("log_counts")
        - F.col("n_tokens") * log_total
    )
    totals_df = scored_df.withColumn(
        "n_listed", F.col("n_tokens") - F.size("rare")
    ).drop("rare", "gains")
    return totals_df.join(corrections_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_listed") + get_correction("known")).alias("n_known"),
        base_score.alias("base_score"),
        (F.col("score") + get_correction("score")).alias("score"),
    )
