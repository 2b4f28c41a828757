import random
from bisect import bisect_left

import numpy as np

from holdfast.llm import jobs, substring_dedup
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
)


def run_substring_dedup(spark, rows):
    result = substring_dedup.remove_repeated_passages(documents(spark, rows))
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "removed_spans",
        "n_removed_bytes",
    ]
    return result.orderBy("doc_id", "text").collect()


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.frombuffer(generate_text(0, 50).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for byte in data:
        expected.append(
            rolling_hash := (rolling_hash * 2 + int(substring_dedup.GEAR_TABLE[byte]))
            % 2**16
        )
    assert substring_dedup.gear_hashes(data).tolist() == expected


def test_job_matches_sequential_scan(spark, medium_source):
    seen, expected = set(), {}
    for row in sorted(
        stored(medium_source, "documents"), key=lambda row: row["doc_id"]
    ):
        data = np.frombuffer(row["text"].encode(), np.uint8)
        bounds = substring_dedup.find_chunk_boundaries(
            data, np.array([0, len(data)])
        ).tolist()
        spans = [
            (a, bounds[bisect_left(bounds, a + 100)])
            for a in bounds
            if a + 100 <= len(data)
        ]
        keep_mask = np.ones(len(data), bool)
        for start, end in sorted({*spans, *((a, len(data)) for a, _ in spans[-1:])}):
            keep_mask[start:end] &= data[start:end].tobytes() not in seen
            seen.add(data[start:end].tobytes())
        expected[row["doc_id"]] = data[keep_mask].tobytes().decode()
    result = jobs.deduplicated_passages(spark, medium_source).collect()
    assert {row.doc_id: row.text for row in result} == expected


def test_keeps_text_when_all_matches_are_below_minimum_length(spark):
    text = generate_text(0, 200)
    phrases = [text[start : start + 85] for start in range(len(text))]
    assert max(len(phrase.encode()) for phrase in phrases) < 100
    assert run_substring_dedup(spark, enumerate([*phrases, text]))[-1].text == text


def test_deduplicates_passages_at_any_offset_and_keeps_surrounding_text(spark):
    passages = [generate_text(seed, 60) for seed in range(40)]
    doc_parts = [
        (
            generate_text(100 + n, n % 17 + 1),
            passages[n % 40],
            generate_text(900 + n, 20),
        )
        for n in range(120)
    ]
    result = run_substring_dedup(
        spark, enumerate(" ".join(parts) for parts in doc_parts)
    )
    assert all(row.n_removed_bytes == 0 for row in result[:40])
    for row, (before, passage, after) in zip(result[40:], doc_parts[40:], strict=True):
        assert row.n_removed_bytes >= len(passage.encode()) / 2
        assert row.text.startswith(before) and row.text.endswith(after)


def test_splits_text_without_spaces_at_character_boundaries(spark):
    passage = "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x5E00), k=200)))
    _, duplicate = run_substring_dedup(spark, [(1, passage), (2, f"前{passage}后")])
    assert len(duplicate.text) < 60 and set(duplicate.text) <= set(f"前{passage}后")


def test_handles_edge_case_long_and_duplicate_rows(spark):
    text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    long_text = generate_text(3, 500_000)
    rows = [
        (None, text),
        *enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]),
        *[(50, text)] * 4,
        *[(51, text), (51, other_text), (60, long_text), (61, long_text)],
    ]
    expected = ["", *EDGE_CASE_TEXTS * 2, *[text] * 4, "", other_text, long_text, ""]
    assert [row.text for row in run_substring_dedup(spark, rows)] == expected
    assert run_substring_dedup(spark, []) == []
    assert [row.text for row in run_substring_dedup(spark, [(1, "")])] == [""]


def test_deduplicates_repeated_word_passages_in_different_contexts(spark):
    # These spam passages are synthetic test data.
    passages = [
        " ".join([word] * 51) for word in sorted(set(generate_text(5, 80).split()))
    ]
    doc_parts = [
        (generate_text(100 + n, 20), spam, generate_text(900 + n, 20))
        for n, spam in enumerate(passages * 2)
    ]
    result = run_substring_dedup(
        spark, enumerate(" ".join(parts) for parts in doc_parts)
    )
    for row, (before, passage, after) in list(zip(result, doc_parts, strict=True))[
        len(passages) :
    ]:
        assert row.n_removed_bytes >= len(passage.encode()) / 2
        assert row.text.startswith(before) and row.text.endswith(after)


def test_chunk_sizes_are_bounded_and_independent_of_batching():
    def find_boundaries(*texts):
        offsets = np.cumsum([0, *map(len, texts)])
        return substring_dedup.find_chunk_boundaries(
            np.frombuffer(b"".join(texts), np.uint8), offsets
        )

    patterns = [
        "a",
        "=",
        " ",
        "é",
        "好",
        "🙂",
        *(f"{generate_text(n, 1 + n % 3)} " for n in range(200)),
    ]
    texts = [(pattern * 300).encode() for pattern in patterns] + [
        generate_text(0, 5000).encode()
    ]
    expected_sizes = []
    for text in texts:
        chunk_sizes = np.diff(find_boundaries(text)).tolist()
        assert max(chunk_sizes) < 72 and min(chunk_sizes[:-1]) >= 8
        assert all(
            text[boundary] & 0xC0 != 0x80 for boundary in find_boundaries(text)[:-1]
        )
        expected_sizes += chunk_sizes
    assert np.diff(find_boundaries(*texts)).tolist() == expected_sizes
