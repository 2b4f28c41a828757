import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.llm import jobs, packing
from holdfast.llm.mixture import WeightedRoundRobin
from holdfast.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, stored

SCHEMA = "doc_id long, text string, source string"


def pack(spark, rows, tokenizer=jobs.WORD_TOKENIZER, **kwargs):
    docs = documents(spark, rows, SCHEMA)
    return packing.pack_documents(docs, resolve_tokenizer_path(tokenizer), 2, **kwargs)


def assert_contiguous_and_full(pieces, sequence_length):
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == token_counts[piece.sequence_id] and piece.length > 0
        token_counts[piece.sequence_id] += piece.length
    assert sorted(token_counts) == list(range(len(token_counts)))
    assert all(token_counts[i] == sequence_length for i in range(len(token_counts) - 1))
    assert token_counts[len(token_counts) - 1] <= sequence_length


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 30)), min_size=1, max_size=5),
    st.integers(1, 9),
)
def test_round_robin_can_resume_from_any_window(queues, window_size):
    sizes, weights = zip(*sorted(queues, key=lambda queue: Fraction(*queue)))
    scheduler = WeightedRoundRobin(sizes, weights, window_size)
    turns = list(scheduler.turns(range(scheduler.window_count)))
    assert turns == [
        t
        for w in range(scheduler.window_count)
        for t in scheduler.turns(range(w, w + 1))
    ]
    global_offsets = [
        window_id * window_size + offset + n
        for window_id, offset, *_, length in turns
        for n in range(length)
    ]
    assert global_offsets == list(range(sum(sizes)))
    for window_id, _, queue, position, length in turns:
        assert {scheduler.window_of(queue, position + n) for n in range(length)} == {
            window_id
        }


@pytest.mark.parametrize("tokenizer", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def test_packs_each_token_of_edge_case_rows_exactly_once(spark, tokenizer):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer))
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b <|ENDOFTEXT|> \u0301e é IT'S",
        generate_text(0, 20_000),
    ]
    rows = [
        (doc_id, text, [None, "a", "b", "c"][doc_id % 4])
        for doc_id, text in enumerate(texts)
    ]
    rows += [(None, "no id", "a"), (77, "twice", "b"), (77, "twice", "b")]
    packed = pack(
        spark, rows, tokenizer, sequence_length=64, max_queues=2, sequences_per_task=50
    )
    pieces = packed.collect()
    assert_contiguous_and_full(pieces, 64)
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, *indexed_token)
        for piece in pieces
        for indexed_token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    encoded_docs = [
        (
            doc_id,
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
        )
        for doc_id, text, _ in rows
    ]
    assert actual == Counter(
        (doc_id, len(ids), *indexed_token)
        for doc_id, ids in encoded_docs
        for indexed_token in enumerate(ids)
    )
    first_sequence = (
        packing.assemble_sequences(packed).filter("sequence_id = 0").first()
    )
    sorted_pieces = sorted(
        (piece.offset, piece.ids) for piece in pieces if piece.sequence_id == 0
    )
    assert first_sequence.ids == b"".join(ids for _, ids in sorted_pieces)


def test_sequences_match_target_mixture_until_source_is_exhausted(spark):
    rows = [
        (doc_id, generate_text(doc_id, 100), "code" if doc_id < 10 else "web")
        for doc_id in range(60)
    ]
    pieces = pack(
        spark, rows, sequence_length=100, shares={"code": 1 / 3}, sequences_per_task=7
    ).collect()
    assert_contiguous_and_full(pieces, 100)
    code_tokens = Counter()
    for piece in pieces:
        code_tokens[piece.sequence_id] += piece.length * (piece.source == "code")
    cumulative = np.cumsum([code_tokens[i] for i in range(len(code_tokens))])
    expected = np.minimum(
        np.arange(1, len(code_tokens) + 1) * 100 / 3, code_tokens.total()
    )
    assert np.abs(cumulative - expected).max() <= 1 + 1e-6


def test_accepts_empty_input_and_rejects_invalid_shares(spark):
    assert pack(spark, []).collect() == []
    with pytest.raises(ValueError, match="shares"):
        pack(spark, [], shares={"a": 0.7, "b": 0.7})


def test_job_checksums_match_reference_token_ids(spark, small_source):
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(jobs.WORD_TOKENIZER)
    )
    ids_by_doc = {
        row["doc_id"]: [*reference_tokenizer.encode(row["text"]).ids, 2]
        for row in stored(small_source, "documents")
    }
    pieces = jobs.packed_pieces(spark, small_source).orderBy("start").collect()
    token_counts = defaultdict(int)
    assert_contiguous_and_full(pieces, 4096)
    for piece in pieces:
        expected_ids = np.array(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.start, piece.ids_crc32) == (
            token_counts[piece.doc_id],
            zlib.crc32(expected_ids),
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        doc_id: len(expected_ids) for doc_id, expected_ids in ids_by_doc.items()
    }


def test_sources_that_share_a_queue_keep_their_proportions(spark):
    sizes = {"web": 400, "books": 200, "code": 100, None: 100, "news": 50}
    rows = [
        (doc_id, generate_text(0, 10), source)
        for doc_id, source in enumerate(Counter(sizes).elements())
    ]
    pieces = pack(spark, rows, sequence_length=256, max_queues=1).collect()
    assert_contiguous_and_full(pieces, 256)
    doc_counts = Counter()
    pooled_sizes = {source: size for source, size in sizes.items() if source != "web"}
    deviations = []
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        if piece.start == 0 and piece.source in pooled_sizes:
            doc_counts[piece.source] += 1
            progress = doc_counts.total() / sum(pooled_sizes.values())
            deviations += [
                abs(doc_counts[source] - progress * size)
                for source, size in pooled_sizes.items()
            ]
    assert doc_counts == pooled_sizes
    assert max(deviations) <= 1.5
