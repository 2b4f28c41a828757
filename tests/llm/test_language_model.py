import copy
import math
import random
import subprocess
import sys
import tracemalloc
import zlib
from collections import Counter
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from holdfast.frames import create_small_dataframe
from holdfast.llm import jobs, language_model, maxent
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, stored


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def assert_unigram_scores(row, text, counts):
    doc_tokens = tokens(text)
    total = counts.total() + len(counts) + 1
    assert (row.n_tokens, row.n_known) == (
        len(doc_tokens),
        sum(token in counts for token in doc_tokens),
    )
    assert row.base_score == pytest.approx(
        sum(math.log10((counts[t] + 1) / total) for t in doc_tokens), 1e-9
    )


@pytest.mark.parametrize("further_leaves", [0, 20_000])
def test_trained_softmax_sums_to_one(further_leaves):
    rng = np.random.default_rng(0)
    slots = np.append(np.arange(maxent.SLOTS), rng.integers(0, 9, further_leaves))
    network = maxent.MaxEnt(rng.random(len(slots)), slots, hash_bits=10)
    words = rng.integers(0, 40, 20_000)
    network.learn(
        maxent.context_hashes(words, slots[words], np.array([0, 20_000])), words
    )
    words = np.array([[3, 7, leaf] for leaf in range(len(slots))]).ravel()
    contexts = maxent.context_hashes(
        words, slots[words], np.arange(0, words.size + 1, 3)
    )
    scores = network.log10_probabilities(contexts, words)
    assert (10 ** scores[2::3]).sum() == pytest.approx(1, abs=1e-4)


def test_job_has_exact_counts_and_beats_unigram_baseline_on_held_out_set(
    spark, medium_source
):
    texts = {row["doc_id"]: row["text"] for row in stored(medium_source, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    rows = jobs.language_model_scores(spark, medium_source).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            counts.total(),
        )
        assert_unigram_scores(row, texts[row.doc_id], counts)
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_skip_gram_features_capture_non_adjacent_dependencies(spark):
    rng = random.Random(0)

    def make_text(shift):
        numbers = rng.choices(range(8), k=100)
        return " ".join(
            f"open{n} any{rng.randrange(300)} close{(n + shift) % 8}" for n in numbers
        )

    model = language_model.fit_language_model(
        documents(spark, [(doc_id, make_text(0)) for doc_id in range(300)])
    )
    scored_df = language_model.score_documents(
        documents(spark, [(0, make_text(0)), (1, make_text(1))]), model
    )
    matched_score, mismatched_score = (
        row.score for row in scored_df.orderBy("doc_id").collect()
    )
    assert matched_score > mismatched_score + 100


def test_joined_and_broadcast_counts_produce_same_scores(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 400_000), generate_text(1, 50)]),
        (None, "ba do"),
        (4, "x"),
    ]
    train_df, rows = documents(spark, rows), [*rows, (99, "unseen ba unseen")]
    counts = Counter(token for _, text in rows[:-1] for token in tokens(text))
    scores = []
    for max_broadcast_tokens in (4000, 10**6):
        model = language_model.fit_language_model(
            train_df, steps=0, max_listed_tokens=max_broadcast_tokens
        )
        assert model.rare_counts.isEmpty() == (max_broadcast_tokens > len(counts))
        scored_rows = (
            language_model.score_documents(documents(spark, rows), model)
            .orderBy("doc_id")
            .collect()
        )
        assert len(scored_rows) == len(rows)
        for row in scored_rows:
            assert_unigram_scores(row, dict(rows)[row.doc_id], counts)
        scores.append([row.score for row in scored_rows])
    assert scores[0] == pytest.approx(scores[1])


def test_model_trained_on_empty_corpus_can_score(spark):
    model = language_model.fit_language_model(documents(spark, []))
    assert language_model.score_documents(documents(spark, []), model).collect() == []
    row = language_model.score_documents(documents(spark, [(1, None)]), model).first()
    assert row[:4] == (1, 1, 0, 0) and -math.inf < row.score <= 0


@pytest.mark.parametrize("listed", [2**20, 2000])
def test_learns_phrases_of_rare_words_with_shared_suffix(spark, listed):
    common_text = " ".join(f"common{n}" for n in range(1990))
    phrases = [f"left{n}xy right{n}xy" for n in range(20)]
    mismatched_phrases = [f"left{n}xy right{(n + 1) % 20}xy" for n in range(20)]
    train_df = documents(spark, enumerate([common_text] * 130 + phrases * 100))
    model = language_model.fit_language_model(train_df, max_listed_tokens=listed)
    assert model.rare_counts.count() == (40 if listed == 2000 else 0)
    scored_df = language_model.score_documents(
        documents(spark, enumerate(phrases + mismatched_phrases)), model
    )
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert sum(scores[:20]) > sum(scores[20:]) + 10


def test_disk_usage_is_bounded_after_training(spark):
    def list_shuffle_files():
        disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
        return {
            path
            for local_dir in disk_manager.localDirsString()
            for path in Path(local_dir).glob("*/shuffle_*")
        }

    def get_file_size(path):
        with suppress(FileNotFoundError):
            return Path(path).stat().st_size
        return 0

    train_df = documents(
        spark, [(doc_id, generate_text(doc_id, 2000)) for doc_id in range(60)]
    )
    existing_files = list_shuffle_files()
    model = language_model.fit_language_model(train_df)
    assert sum(map(get_file_size, list_shuffle_files() - existing_files)) < 2**21
    assert get_file_size(model.network._path) < model.network.value.weights.nbytes


def test_training_does_not_load_full_weight_table_on_driver(spark):
    train_df = documents(
        spark, [(doc_id, generate_text(doc_id, 2000)) for doc_id in range(60)]
    )
    tracemalloc.start()
    try:
        model = language_model.fit_language_model(train_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < model.network.value.weights.nbytes / 2


@pytest.mark.parametrize(("steps", "hash_bits"), [(3, 10), (10, 6)])
def test_weights_exactly_match_sequential_reference(spark, steps, hash_bits):
    texts = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(80)]
    train_df = create_small_dataframe(
        spark, texts, "doc_id long, text string"
    ).coalesce(1)
    model = language_model.fit_language_model(train_df, steps, hash_bits)
    vocab = model.vocabulary.value
    reference = maxent.MaxEnt(vocab.masses, vocab.slots, hash_bits)
    hashed_docs = train_df.select(F.xxhash64("doc_id"), "text").collect()
    for step in range(steps):
        batch_tokens = language_model.Tokens(
            pa.array([text for id_hash, text in hashed_docs if id_hash % steps == step])
        )
        replica, (_, leaves, _) = copy.copy(reference), vocab.look_up(batch_tokens)
        replica.learn(vocab.contexts(batch_tokens, leaves), leaves[batch_tokens.codes])
        visit_deltas = replica.visits - reference.visits
        weight_deltas = replica.weights - reference.weights
        for offset in range(0, len(visit_deltas), 256):
            update = language_model._pack_update(
                visit_deltas[offset:][:256], weight_deltas[offset:][:256]
            )
            row_indices, visits, delta = language_model._unpack_update(update)
            reference.visits[offset + row_indices] += visits
            reference.weights[offset + row_indices] += delta
    assert reference.weights.any()
    assert np.array_equal(model.network.value.weights, reference.weights)
    assert np.array_equal(model.network.value.visits, reference.visits)


def test_trained_network_unpickles_without_holdfast_installed(spark):
    model = language_model.fit_language_model(
        documents(spark, [(1, "ba do")]), 1, hash_bits=6
    )
    script = "import pickle, sys; sys.modules['holdfast'] = None; pickle.load(sys.stdin.buffer)"
    pickled_network = Path(model.network._path).read_bytes()
    subprocess.run([sys.executable, "-c", script], input=pickled_network, check=True)


def test_batch_updates_accumulate_per_row_and_copies_train_independently():
    slots = np.arange(maxent.SLOTS)
    original = maxent.MaxEnt(np.ones(len(slots)), slots, hash_bits=10)
    network = copy.copy(original)
    words = np.array([0, 32, 64])
    network.learn(maxent.context_hashes(words, words, np.arange(4)), words)
    assert not original.weights.any() and not original.visits.any()
    # All three texts have the same initial context, so they share the class-prediction weight row.
    for visits, rows_per_feature in ((3, 1), (1, 3)):
        gradient = (np.arange(maxent.WIDTH) < visits) - visits / maxent.WIDTH
        learning_rates = np.repeat([1, 4], 3 * rows_per_feature) / math.sqrt(
            100 + visits
        )
        learned_weights = network.weights[network.visits == visits]
        assert learned_weights == pytest.approx(np.outer(learning_rates, gradient))
