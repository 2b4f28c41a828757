import pytest

import corpus_pipeline
from holdfast.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def stage_results(spark, source, rows):
    docs_df = documents(spark, rows, SCHEMA)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, source))
        assert name == "packing" or docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        results[name] = docs_df.collect()
    return results


def test_each_stage_affects_only_targeted_documents(spark, medium_source):
    multiline_text = "\n".join(generate_text(n, 20) for n in range(8))
    single_line_text = generate_text(20, 300)
    # The toxic text and email address are synthetic test data.
    cases = {
        1: multiline_text,
        2: multiline_text,
        3: single_line_text,
        4: replace_random_words(single_line_text, 0, 2),
        5: f"{generate_text(21, 30)}. You stupid pathetic idiot. Worthless trash, moron.",
        6: f"{generate_text(22, 30)} someone@mail.test",
        None: generate_text(23, 30),
    } | dict(enumerate(EDGE_CASE_TEXTS, 10))
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*cases.items(), (3, single_line_text)]
    ]
    results, remaining_ids = stage_results(spark, medium_source, rows), set(cases)
    for name, dropped_ids in [
        ("toxicity", {5}),
        ("line_dedup", {2}),
        ("near_dedup", {4}),
        ("pii", set()),
    ]:
        remaining_ids -= dropped_ids
        assert {row.doc_id for row in results[name]} == remaining_ids
    expected = {doc_id: cases[doc_id] for doc_id in remaining_ids} | {
        6: f"{generate_text(22, 30)} <EMAIL>"
    }
    assert len(results["pii"]) == len(expected)
    assert {row.doc_id: row.text for row in results["pii"]} == expected
    assert all(
        row.n_chars == len(row.text) for row in results["pii"] if row.text is not None
    )
    assert {chunk.doc_id for chunk in results["packing"]} == remaining_ids


def test_all_stages_handle_empty_input(spark, small_source):
    assert not any(stage_results(spark, small_source, []).values())


def test_pipeline_packs_most_source_documents(spark, small_source):
    packed_df = corpus_pipeline.run(spark, small_source)
    assert packed_df.select("doc_id").distinct().count() == pytest.approx(170, abs=25)
