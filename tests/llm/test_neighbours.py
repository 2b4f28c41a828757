import math

import numpy as np
import pytest

from holdfast.llm import jobs, neighbours
from holdfast.llm.codebooks import Codebooks
from tests.llm.corpus import embeddings, stored


def recall(results, vectors, query_ids):
    ground_truth = set()
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        ground_truth |= {
            (query_id, vec_id) for vec_id in np.argsort(distances, kind="stable")[:10]
        }
        query_results = sorted(row[1:] for row in results if row.query_id == query_id)
        assert [rank for rank, *_ in query_results] == list(range(1, 11))
        assert query_results == sorted(query_results, key=lambda row: row[:0:-1])
        assert [score for *_, score in query_results] == pytest.approx(
            [distances[vec_id] for _, vec_id, _ in query_results], 1e-12
        )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_nearest_cells_yields_all_cells_ordered_by_summed_distance():
    sample = np.random.default_rng(0).normal(size=(300, 7))
    codebooks = Codebooks(sample, 9)
    expected_order = np.argsort(codebooks.cell_distances(sample[0]))
    assert list(codebooks.nearest_cells(sample[0])) == expected_order.tolist()
    assert codebooks.cells_of(sample)[0] == expected_order[0]


@pytest.mark.parametrize("spread, most_visited", [(0.2, 0.2), (100, 0.9)])
def test_recall_on_clustered_and_unclustered_vectors(spark, spread, most_visited):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 32))[rng.integers(0, 60, 6000)]
    vectors = centroids + rng.normal(size=(6000, 32)) * spread
    vectors[::9] = vectors[0]
    df = embeddings(
        spark, [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)]
    )
    index = neighbours.build_index(df, sample_size=1000, max_shard_size=250)
    assert index.entries.groupBy("shard").count().agg({"count": "max"}).first()[0] < 330
    candidates = neighbours.estimate_candidates_for_recall(index, 10, 0.97)
    assert candidates < most_visited * len(vectors)
    results = neighbours.find_nearest_neighbours(
        index, df.filter("vec_id % 50 = 0"), candidates=candidates
    )
    assert recall(results.collect(), vectors, range(0, 6000, 50)) >= 0.93


def test_small_index_is_sharded_without_changing_results(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 8))
    vectors[::3] = vectors[0]
    df = embeddings(
        spark, [(vec_id, vector, None) for vec_id, vector in enumerate(vectors)]
    )
    queries = df.filter("vec_id % 100 = 0")
    default_index = neighbours.build_index(df)
    small_shard_index = neighbours.build_index(df, max_shard_size=40)
    assert (
        default_index.entries.groupBy("shard").count().agg({"count": "max"}).first()[0]
        < 300
    )
    default_results, small_shard_results = (
        sorted(
            neighbours.find_nearest_neighbours(index, queries, candidates=500).collect()
        )
        for index in (default_index, small_shard_index)
    )
    assert len(default_results) == 300 and default_results == small_shard_results


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [None, [], [0.0], [None], [math.nan], [-math.inf], [1.0, 1.0]]
    valid_vector_rows = [
        (None, [5.0]),
        (10, [5.0]),
        (10, [5.0]),
        (12, [4.0]),
        (11, [6.0]),
        (13, [5.0]),
    ]
    df = embeddings(
        spark,
        [
            (vec_id, vector, None)
            for vec_id, vector in [*enumerate(invalid_vectors), *valid_vector_rows]
        ],
    )
    results = neighbours.find_nearest_neighbours(
        neighbours.build_index(df), df.filter("vec_id <= 10")
    )
    assert sorted(results.collect()) == [
        (10, 1, 13, 0.0),
        (10, 2, 11, 1.0),
        (10, 3, 12, 1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0], 1)]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    df = embeddings(spark, rows)
    assert (
        neighbours.find_nearest_neighbours(neighbours.build_index(df), df).collect()
        == []
    )


def test_job_queries_every_hundredth_vector(spark, small_source):
    rows = sorted(stored(small_source, "embeddings"), key=lambda row: row["vec_id"])
    results = jobs.embedding_neighbours(spark, small_source).collect()
    assert (
        recall(
            results,
            np.array([row["embedding"] for row in rows]),
            range(0, len(rows), 100),
        )
        >= 0.9
    )
