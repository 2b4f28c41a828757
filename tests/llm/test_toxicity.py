"""The insults in these tests are made-up words."""

import random

import pytest

from holdfast.frames import create_small_dataframe
from holdfast.llm import jobs, toxicity
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    stored,
)

INSULTS = ["quaxhead", "quaxface", "jorkle"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rows = []
    for doc_id in range(300):
        sentences = [generate_text(10 * doc_id + n, 9) for n in range(6)]
        if doc_id % 5 == 0:
            sentences[doc_id % 6] += f" {random.Random(doc_id).choice(INSULTS)}"
        rows.append((doc_id, ". ".join(sentences)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(310)] + [
        (None, 1),
        (1, None),
        (5, 0),
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 300), (None, "x"), rows[0]]
    return toxicity.fit_toxicity(
        documents(spark, rows), documents(spark, labels, LABEL_SCHEMA)
    )


def test_returns_spans_of_toxic_sentences(spark, model):
    toxic_sentences = ["Zö pé “JORKLE” ba!", "Do quaxbrain le?"]
    text = f"{generate_text(1, 9)}. {toxic_sentences[0]} {generate_text(2, 9)}\n{toxic_sentences[1]} {generate_text(3, 9)}."
    row = toxicity.score_toxicity(documents(spark, [(1, text)]), model).first()
    assert row.score > 0.9
    assert [text[start:end] for start, end, _ in row.sentences] == toxic_sentences


def test_handles_edge_case_long_and_duplicate_rows(spark, model):
    long_text = ". ".join(generate_text(seed, 8) for seed in range(5000, 65_000))
    rows = [
        (None, "jorkle"),
        *enumerate([*EDGE_CASE_TEXTS, long_text, f"{long_text}. Jorkle."]),
        (99, "x"),
        (99, "x"),
    ]
    docs = documents(spark, rows)
    scores = [
        row.score
        for row in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert [round(score) for score in scores] == [
        1,
        *[0] * len(EDGE_CASE_TEXTS),
        0,
        1,
        0,
        0,
    ]
    filtered = toxicity.drop_toxic(docs, model)
    assert (filtered.columns, filtered.count()) == (
        ["doc_id", "text", *CONFLICTING_COLUMNS],
        len(rows) - 2,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "only clean")]])
def test_scores_are_zero_without_both_training_classes(spark, rows):
    docs = documents(spark, rows)
    fallback_model = toxicity.fit_toxicity(
        docs, create_small_dataframe(spark, [(1, 0)], LABEL_SCHEMA)
    )
    scores = [
        row.score for row in toxicity.score_toxicity(docs, fallback_model).collect()
    ]
    assert scores == pytest.approx([0] * len(rows), abs=1e-7)


def test_job_is_accurate_on_held_out_labels(spark, medium_source):
    labels = {row["doc_id"]: row["toxic"] for row in stored(medium_source, "labels")}
    scored = jobs.toxicity_scores(spark, medium_source).collect()
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in scored
        if r.held_out and r.doc_id in labels
    ]
    assert len(scored) == len(stored(medium_source, "documents"))
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))
