"""All addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jobs, pii
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents, stored

FRAGMENTS = [
    *"ab_@.-+ ()é19",
    "255",
    "256",
    "1.2",
    "4111 1111",
    "1111",
    "a@b.c",
    "+49 30 1234",
]


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_luhn_valid(digits):
    return (
        sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1])) % 10
        == 0
    )


def find_reference_spans(text):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 16 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 8 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_core_recognisers_match_reference_patterns(text):
    actual = [
        span[:3]
        for recogniser in pii.RECOGNISERS[:4]
        for span in recogniser.spans(text)
    ]
    assert actual == find_reference_spans(text)


def test_masking_depends_on_checksums_and_context(spark):
    cases = {
        "😀 pay 4111 1111 1111 1111 now": "😀 pay <CARD> now",
        "pay 4111 1111 1111 1112 now": None,
        "pay 4111111111111111 12 2031": "pay <CARD_AMONG_DIGITS> 12 2031",
        "to GB82 WEST 1234 5698 7654 32.": "to <IBAN>.",
        "to GB83 WEST 1234 5698 7654 32.": None,
        "amex 378282246310005": "amex <SHORT_CARD>",
        "parcel 378282246310005": None,
        "SSN 123-45-6789": "SSN <SSN>",
        "part 123-45-6789": None,
        "call 555-010-9999": "call <LOCAL_PHONE>",
        "call about order 555-010-9999": None,
        "call +1 (555) 010-9999": "call <PHONE>",
        "sample version 10.0.0.1, not 10.0.0.256": "sample version <IP>, not 10.0.0.256",
        "from 2001:db8::1 at 12:30:45": "from <IPV6> at 12:30:45",
        "password=hunter2hunter2 ok": "password=<SECRET> ok",
        "mail 10.0.0.1@host.test!": "mail <EMAIL>!",
    }
    masked = pii.mask_personal_data(documents(spark, list(enumerate(cases)))).orderBy(
        "doc_id"
    )
    assert masked.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert [row.text for row in masked.collect()] == [
        redacted or original for original, redacted in cases.items()
    ]


def test_scans_edge_case_and_long_rows_in_full(spark):
    long_texts = [
        "a" * 10**6 + "@ x@y.test",
        "7" * 10**6 + ".1.2 1.2.3.4",
        "1" * 5000 + ".1.2.3 x@y.test",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts]),
        (None, "x@y.test"),
        (None, "x@y.test"),
    ]
    detections = (
        pii.find_personal_data(documents(spark, rows)).orderBy("doc_id").collect()
    )
    assert [len(row.spans) for row in detections] == [
        1,
        1,
        *[0] * len(EDGE_CASE_TEXTS),
        1,
        1,
        1,
    ]
    masked = pii.mask_personal_data(
        documents(spark, enumerate(EDGE_CASE_TEXTS))
    ).orderBy("doc_id")
    assert [row.text for row in masked.collect()] == EDGE_CASE_TEXTS


@pytest.mark.parametrize("operator", [pii.find_personal_data, pii.mask_personal_data])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []


def test_report_covers_every_document(spark, medium_source):
    report = {
        row.doc_id: row
        for row in jobs.personal_data_report(spark, medium_source).collect()
    }
    for document in stored(medium_source, "documents"):
        spans, row = find_reference_spans(document["text"]), report.pop(
            document["doc_id"]
        )
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(s[0] == kind for s in spans) for kind in jobs.CORE_PII_KINDS
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans)
    assert not report
