from itertools import pairwise

import pytest

from holdfast.llm import line_dedup
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
)


def generate_lines(seed, count):
    return [generate_text((seed << 20) + i, 6) for i in range(count)]


def run_line_dedup(spark, rows, **kwargs):
    result = line_dedup.remove_repeated_line_chunks(documents(spark, rows), **kwargs)
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "n_removed_lines"]
    return result.orderBy("doc_id", "text").collect()


def find_lines_in_repeated_pairs(texts):
    first_ends = {}
    for doc_id, text in sorted(texts.items()):
        lines = text.encode().split(b"\n")
        non_blank = [index for index, line in enumerate(lines) if line.strip()]
        bounds = [0, *non_blank[1:], len(lines)]
        for rank, (first, last) in enumerate(pairwise(non_blank)):
            if first_ends.setdefault(tuple(lines[first : last + 1]), (doc_id, last)) < (
                doc_id,
                first,
            ):
                yield from (
                    (doc_id, index + 1)
                    for index in range(bounds[rank], bounds[rank + 2])
                )


def test_removes_duplicate_block_at_any_offset(spark):
    block = generate_lines(0, 30)
    contexts = [(generate_lines(n, n), generate_lines(100 + n, 3)) for n in range(1, 9)]
    texts = ["\n".join([*before, *block, *after]) for before, after in contexts]
    first, *others = run_line_dedup(spark, enumerate(texts))
    assert first.text == texts[0]
    for row, (before, after) in zip(others, contexts[1:], strict=True):
        assert row.n_removed_lines == 30
        assert [
            line for line in row.text.split("\n") if line not in block
        ] == before + after


def test_chunk_removal_matches_sequential_scan(spark, medium_source):
    texts = {row["doc_id"]: row["text"] for row in stored(medium_source, "documents")}
    retained = {
        doc_id: dict(enumerate(text.split("\n"), 1)) for doc_id, text in texts.items()
    }
    seen = set()
    for _, location, content in (
        line_dedup.extract_line_chunks(documents(spark, texts.items()))
        .orderBy("place")
        .collect()
    ):
        line_numbers = range(
            location.first_line, location.first_line + location.n_lines
        )
        assert content == "\n".join(
            retained[location.doc_id][number] for number in line_numbers
        )
        assert location.n_lines >= 2
        if content in seen:
            retained[location.doc_id] = {
                n: line
                for n, line in retained[location.doc_id].items()
                if n not in line_numbers
            }
        seen.add(content)
    for doc_id, number in find_lines_in_repeated_pairs(texts):
        retained[doc_id].pop(number, None)
    expected = {doc_id: "\n".join(lines.values()) for doc_id, lines in retained.items()}
    assert expected != texts
    assert {
        row.doc_id: row.text for row in run_line_dedup(spark, texts.items())
    } == expected


def test_fingerprint_collisions_are_not_treated_as_duplicates(spark):
    texts = ["a\nb", "c\nd", "c\nd"]
    chunks = line_dedup.extract_line_chunks(documents(spark, enumerate(texts)))
    colliding = chunks.selectExpr("0L AS fingerprint", "place", "content")
    assert [
        row.doc_id for row in line_dedup.find_duplicate_blocks(colliding).collect()
    ] == [2]


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = "\n".join(generate_lines(7, 40_000))
    rows = [
        (None, "p\nq"),
        *enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]),
        *[
            (50, "a\nb\nc"),
            (50, "a\nb\nc"),
            (51, "a\nb\nc"),
            (51, "other\ntext"),
            (52, "p\nq"),
        ],
        *[(60, long_text), (61, long_text)],
    ]
    expected = [
        "p\nq",
        *EDGE_CASE_TEXTS * 2,
        "a\nb\nc",
        "a\nb\nc",
        "",
        "other\ntext",
        "",
        long_text,
        "",
    ]
    assert [row.text for row in run_line_dedup(spark, rows)] == expected
    assert run_line_dedup(spark, []) == []


def test_single_line_dedup_is_opt_in(spark):
    rows = [(1, "menu\nfirst"), (2, "menu\nsecond")]
    assert [row.text for row in run_line_dedup(spark, rows)] == [
        "menu\nfirst",
        "menu\nsecond",
    ]
    assert run_line_dedup(spark, rows, min_lines=1, mean_lines=1)[1].text == "second"
    with pytest.raises(ValueError, match="min_lines"):
        run_line_dedup(spark, rows, min_lines=4)


@pytest.mark.parametrize("gap", ["\n\n", "\n \t\n\n", "\r\n\r\n"])
def test_duplicate_document_with_blank_lines_becomes_empty(spark, gap):
    text = gap + gap.join(generate_lines(3, 20)) + gap
    chunks = (
        line_dedup.extract_line_chunks(documents(spark, [(1, text)]))
        .orderBy("place")
        .collect()
    )
    assert "\n".join(chunk.content for chunk in chunks) == text
    assert [row.text for row in run_line_dedup(spark, [(1, text), (2, text)])] == [
        text,
        "",
    ]


def test_fully_removes_short_duplicate_blocks_in_any_context(spark):
    texts, expected = [], []
    for n in range(100):
        gap = "\n" * (1 + n % 2)
        block = generate_lines(n, 2 + n % 5)
        a, b, c, d = (
            generate_lines(1000 * side + n, 1 + (n + side) % 4) for side in range(1, 5)
        )
        texts += [gap.join(a + block + b), gap.join(c + block + d)]
        expected += [(texts[-2], 0), (gap.join(c + d), len(block) * len(gap))]
    assert [
        (row.text, row.n_removed_lines)
        for row in run_line_dedup(spark, enumerate(texts))
    ] == expected


def test_overlapping_blocks_are_not_treated_as_duplicates(spark):
    rows = [(None, "a\na\na"), (1, "b\nb\nb\nb\nb"), (2, "x\na\na\n\ny")]
    assert [row.text for row in run_line_dedup(spark, rows)] == [
        "a\na\na",
        "b\nb",
        "x\ny",
    ]
