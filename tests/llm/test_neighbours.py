import math

import numpy as np
import pyarrow as pa
import pytest

from tallywatch.llm.neighbours import build_index, nearest_neighbours, tune_probes
from tallywatch.llm.router import balanced_partition, build_knn_graph
from tests.support import assert_rows_equal, collect_sorted_rows

BAD_VALUES = None, math.nan, math.inf
INVALID_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [1.0] * 3,
    *([bad] + [9.0] * 7 for bad in BAD_VALUES),
]


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).selectExpr(
        "*", "'extra' AS partition", "'extra' AS score"
    )


def generate_clustered_points(count):
    rng = np.random.default_rng(10)
    centroids = rng.normal(size=(30, 8))[rng.integers(30, size=count)]
    return centroids + 0.3 * rng.normal(size=(count, 8))


def brute_force(points, query_ids, k):
    for query_id in query_ids:
        scores = sum(
            points[query_id, axis] * points[:, axis] for axis in range(points.shape[1])
        )
        ranked_ids = [
            n for n in np.argsort(-scores, kind="stable").tolist() if n != query_id
        ]
        yield from (
            (query_id, rank, n, scores[n]) for rank, n in enumerate(ranked_ids[:k], 1)
        )


@pytest.fixture(scope="module")
def indexed(spark):
    """Build an index where a third of the vectors are identical and only a subset is sampled."""
    points = generate_clustered_points(1500)
    points[::3] = points[0]
    rows = [
        *enumerate(points.tolist()),
        *enumerate(INVALID_VECTORS, 2000),
        (None, [9.0] * 8),
    ]
    vectors_df = make_vectors_df(spark, rows + rows[:40])
    return (
        points,
        vectors_df.filter("vec_id % 10 = 0 OR vec_id >= 2000"),
        build_index(vectors_df, 600),
    )


def test_probing_all_partitions_returns_exact_ranking_with_small_tiles(indexed):
    points, queries_df, index = indexed
    assert index.sizes.sum() == len(points)
    neighbours_df = nearest_neighbours(
        index, queries_df, 10, len(index.sizes), tile_bytes=4096
    )
    assert collect_sorted_rows(neighbours_df) == collect_sorted_rows(
        brute_force(points, range(0, 1500, 10), 10)
    )


def test_tuning_reaches_target_recall_with_few_probes(indexed):
    points, queries_df, index = indexed
    tuning = tune_probes(index, queries_df, 10, sample_size=80)
    assert tuning.recall >= 0.96 and tuning.probes <= len(index.sizes) / 2
    neighbours_df = nearest_neighbours(index, queries_df, 10, tuning.probes).select(
        "query_id", "vec_id"
    )
    ground_truth = {
        (query_id, n)
        for query_id, _, n, _ in brute_force(points, range(0, 1500, 10), 10)
    }
    assert len(ground_truth & set(collect_sorted_rows(neighbours_df))) >= 0.9 * len(
        ground_truth
    )


@pytest.mark.parametrize("count", [0, 7])
def test_returns_all_other_vectors_when_k_exceeds_row_count(spark, count):
    points = generate_clustered_points(count)
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    neighbours_df = nearest_neighbours(
        build_index(vectors_df), vectors_df, 20, probes=1
    )
    assert_rows_equal(neighbours_df, brute_force(points, range(count), 20))


def test_partitions_are_balanced_with_low_edge_cut():
    points = generate_clustered_points(2000)
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    graph = build_knn_graph(unit_vectors)
    partition_ids = balanced_partition(graph, unit_vectors, 10)
    assert np.bincount(partition_ids).max() <= 210
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.15
