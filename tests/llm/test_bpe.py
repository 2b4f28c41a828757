import hashlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.frames import create_small_dataframe
from holdfast.llm import bpe, jobs
from holdfast.llm.vocabulary import WordCache, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, stored

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2028\u3000'aAé\u03011²世😀<|",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(jobs.BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def model(spark):
    return bpe.load_bpe(spark, resolve_tokenizer_path(jobs.BYTE_TOKENIZER))


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), min_size=1)
)
def test_encode_matches_reference_tokenizer(model, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert model.encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.integers(0, 260) | st.integers(50_000, 50_300), max_size=12))
def test_decode_matches_reference_tokenizer(model, library, ids):
    decoded = model.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded == [library.decode(ids, skip_special_tokens=False)]


def test_unicode_tokenization_matches_reference_tokenizer(model, library):
    characters = [
        chr(code_point)
        for code_point in range(0, 0x34000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = " ".join(f"{character}'s" for character in characters)
    assert model.encode(pa.array([text]))[0].as_py() == library.encode(text).ids


def test_round_trips_edge_case_and_long_documents(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 5000,
        "ab" * 3000 + " " * 900,
        generate_text(1, 400_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "x")]
    result_df = bpe.decode_documents(
        bpe.encode_documents(documents(spark, rows), model), model
    )
    expected = [
        (doc_id, library.encode(text or "").ids, text or "") for doc_id, text in rows
    ]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_decode_skips_null_and_unknown_ids(spark, model):
    df = create_small_dataframe(
        spark,
        [(1, None), (2, [64, None, -1, 99_999, 65])],
        "doc_id int, ids array<long>",
    )
    assert [row.text for row in bpe.decode_documents(df, model).collect()] == ["", "ab"]


def test_empty_input_returns_no_rows(spark, model):
    assert bpe.decode_documents(
        bpe.encode_documents(documents(spark, []), model), model
    ).isEmpty()


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_bpe(spark, resolve_tokenizer_path(jobs.WORD_TOKENIZER))


def test_full_cache_still_encodes_every_word():
    def encode_as_lengths(words):
        return pa.array([[len(word)] for word in words], pa.list_(pa.int32()))

    cache = WordCache(max_bytes=60)
    for words in (["a", "bb", "a"], ["ccc", "bb", "dddd"], ["dddd", "a", "eeeee"]):
        assert cache.encode(pa.array(words), [0, 3], encode_as_lengths).to_pylist() == [
            list(map(len, words))
        ]


def test_round_trip_job_hashes_every_document(spark, small_source, library):
    expected = {}
    for row in stored(small_source, "documents"):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        digests = (
            hashlib.sha256(t.encode()).hexdigest()
            for t in (",".join(map(str, ids)), row["text"])
        )
        expected[row["doc_id"]] = (len(ids), *digests)
    assert {
        row[0]: row[1:] for row in jobs.bpe_round_trip(spark, small_source).collect()
    } == expected
