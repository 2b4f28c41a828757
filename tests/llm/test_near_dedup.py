from itertools import combinations

import numpy as np
import pytest

from holdfast.frames import create_small_dataframe
from holdfast.llm import hyperminhash, jobs, near_dedup
from holdfast.llm.components import EDGE_SCHEMA, find_component_roots
from tests.compare import get_physical_plan, watching_plans
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    replace_random_words,
    generate_text,
    stored,
)


def brute_force_dedup(texts, shingle_size):
    words_by_doc = {
        doc_id: (text or "").encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {
            tuple(words[i : i + shingle_size])
            for i in range(max(1, len(words) - shingle_size + 1))
        }
        - {()}
        for doc_id, words in words_by_doc.items()
    }
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if left and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    roots = find_connected_components(texts, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in texts
    )


@pytest.mark.parametrize(
    "size, common", [(40, 20), (3000, 0), (3000, 1000), (3000, 2700)]
)
def test_jaccard_estimates_are_unbiased(size, common):
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (300, 2 * size - common), np.uint64
    )
    left, right = (
        hyperminhash.build_sketches(list(np.sort(part)))
        for part in (hashes[:, :size], hashes[:, -size:])
    )
    estimates, _ = hyperminhash.estimate_jaccard(left, right, size, size)
    tolerance = 4 * estimates.std() / np.sqrt(len(hashes))
    assert estimates.mean() == pytest.approx(
        common / (2 * size - common), abs=tolerance
    )


def test_job_matches_brute_force(spark, medium_source):
    texts = {row["doc_id"]: row["text"] for row in stored(medium_source, "documents")}
    assert sorted(
        jobs.document_groups(spark, medium_source).collect()
    ) == brute_force_dedup(texts, 2)


def test_handles_large_groups_chains_and_edge_cases_across_blocks(spark):
    base = generate_text(0, 120)
    chain = [generate_text(1, 120)]
    words = [f"w{n}" for n in range(102)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], 1000 + step, 3))
    at_threshold = [" ".join(words), " ".join(words[:82]), " ".join(words[21:])]
    variants = [replace_random_words(base, seed, 6 - seed % 7) for seed in range(300)]
    short_and_long = [
        "One two",
        "one\tTWO ",
        "É",
        "é",
        generate_text(2, 300_000),
        generate_text(2, 290_000),
    ]
    texts = dict(
        enumerate(
            [
                *variants,
                *chain[::2],
                *chain[1::2],
                *at_threshold,
                *short_and_long,
                *EDGE_CASE_TEXTS * 2,
            ]
        )
    )
    groups = near_dedup.find_near_duplicate_groups(
        documents(spark, texts.items()),
        near_dedup.SimilarityConfig(shingle_words=3),
        block_shingles=15_000,
    )
    assert sorted(groups.collect()) == brute_force_dedup(texts, 3)


def test_keeps_one_row_per_group(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, replace_random_words(text, 0, 1)),
        (3, other_text),
        (4, None),
        (5, None),
    ]
    deduplicated = near_dedup.drop_near_duplicates(documents(spark, rows))
    assert deduplicated.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert [row.doc_id for row in deduplicated.orderBy("doc_id").collect()] == [
        None,
        1,
        3,
        4,
        5,
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_dedup.find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_components_merge_across_partitions_even_for_small_graphs(spark):
    edges = np.random.default_rng(0).integers(-150, 150, (200, 2)).tolist()
    plans = []
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    with watching_plans(lambda df: plans.append(get_physical_plan(df))):
        actual = find_component_roots(
            create_small_dataframe(spark, edges, EDGE_SCHEMA)
        ).collect()
    assert dict(actual) == {node: root for node, root in roots.items() if node != root}
    assert (
        spark.sparkContext.defaultParallelism == 1
        or "SinglePartition" not in "".join(plans)
    )
