"""Approximate maximum inner product search over learned partitions.

Each row is assigned to the partition that the router scores highest. A query probes its top few
partitions, and the rows in them are ranked by exact score.

Input tables have ``vec_id`` and ``embedding`` columns. A row is ignored if either is null, or if
the vector is zero, has a null or non-finite component, or does not have the most common dimension.
Rows are deduplicated by id, keeping the lexicographically smallest vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm.batches import to_list_array
from tallywatch.llm.frames import get_shuffle_partitions, store
from tallywatch.llm.router import PartitionRouter

SAMPLES_PER_PARTITION = 128
MIN_PARTITIONS = 16
MIN_TILE_ROWS = 256
MAX_SCORES_PER_BATCH = 1 << 21
MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class PartitionIndex:
    """A materialised table of ``rows`` with their ``partition``, and the partition ``sizes``."""

    router: PartitionRouter
    rows: DataFrame
    sizes: np.ndarray


@dataclass(frozen=True)
class ProbeTuningResult:
    """The number of partitions to probe per query, and the recall measured at that setting."""

    probes: int
    recall: float


def build_index(
    vectors: DataFrame, sample_size: int = 16_384, num_partitions: int | None = None
) -> PartitionIndex:
    """Train the router on a hash-based sample of up to ``sample_size`` rows, then index all rows.

    Defaults to one partition per 128 distinct sampled vectors, with a minimum of 16.
    """
    length_counts_df = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    most_common = length_counts_df.sort(F.desc("count"), "length").first()
    dimensions = most_common["length"] if most_common else 1
    rows_df = _deduplicate_by_id(_filter_valid_vectors(vectors), dimensions)
    sample = _to_matrix(
        _sample_by_hash(rows_df, sample_size).toArrow()["embedding"], dimensions
    )
    sample = np.unique(sample, axis=0) if len(sample) else np.ones((1, dimensions))
    num_partitions = num_partitions or max(
        len(sample) // SAMPLES_PER_PARTITION, MIN_PARTITIONS
    )
    router = PartitionRouter.learn(sample, min(num_partitions, len(sample)))

    @F.arrow_udf("int")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            router.logits(_to_matrix(embeddings, dimensions)).argmax(axis=1), pa.int32()
        )

    rows_df = store(
        rows_df.withColumn("partition", assign_partition("embedding")), "index"
    )
    return PartitionIndex(router, rows_df, _count_per_partition(rows_df, router))


def tune_probes(
    index: PartitionIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.96,
    sample_size: int = 256,
) -> ProbeTuningResult:
    """Find the fewest probes that reach ``target_recall`` against brute force on a query sample."""
    dimensions = index.router.dimensions
    num_partitions = len(index.sizes)
    sample_df = store(
        _sample_by_hash(
            _deduplicate_by_id(_filter_valid_vectors(queries), dimensions), sample_size
        ),
        "queries",
    )
    routes_df = sample_df.select(
        F.col("vec_id").alias("query_id"),
        _select_probe_partitions(index, num_partitions, k),
    )
    ground_truth_df = _search_partitions(index, sample_df, k, num_partitions).join(
        routes_df, "query_id"
    )
    required_probes = (
        ground_truth_df.select(F.array_position("route", F.col("partition")))
        .toArrow()[0]
        .to_numpy()
    )
    if not len(required_probes):
        return ProbeTuningResult(num_partitions, 1.0)
    probes = int(np.quantile(required_probes, target_recall, method="inverted_cdf"))
    return ProbeTuningResult(probes, float((required_probes <= probes).mean()))


def nearest_neighbours(
    index: PartitionIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    tile_bytes: int = 16 << 20,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Self-matches are excluded. The score is the double-precision inner product, and ties go to the
    smaller id. More than ``probes`` partitions are searched if those contain too few rows. A task
    holds about ``tile_bytes`` each of indexed rows and queries, regardless of partition skew.
    """
    queries = _deduplicate_by_id(
        _filter_valid_vectors(queries), index.router.dimensions
    )
    return _search_partitions(index, queries, k, probes, tile_bytes).drop("partition")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    rows_df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return rows_df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)


def _deduplicate_by_id(df: DataFrame, dimensions: int) -> DataFrame:
    valid_df = df.filter(F.size("embedding") == dimensions)
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample_by_hash(df: DataFrame, sample_size: int) -> DataFrame:
    # Samples of different sizes are independent, so tuning is not biased towards the training rows.
    return df.sort(F.xxhash64(F.lit(sample_size), "vec_id")).limit(sample_size)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )


def _count_per_partition(df: DataFrame, router: PartitionRouter) -> np.ndarray:
    counts = np.zeros(router.weights.shape[1], np.int64)
    for partition, count in df.groupBy("partition").count().collect():
        counts[partition] = count
    return counts


def _select_probe_partitions(index: PartitionIndex, probes: int, k: int) -> Column:
    """Return the partitions to probe for each query, in descending order of router score."""
    router, sizes = index.router, index.sizes

    @F.arrow_udf("array<int>")
    def route_queries(embeddings: pa.Array) -> pa.Array:
        order = np.argsort(
            -router.logits(_to_matrix(embeddings, router.dimensions)), kind="stable"
        )
        preceding_rows = np.cumsum(sizes[order], axis=1) - sizes[order]
        is_probed = (np.arange(len(sizes)) < probes) | (preceding_rows <= k)
        return to_list_array(
            order[is_probed].astype(np.int32), is_probed.nonzero()[0], len(order)
        )

    return route_queries("embedding").alias("route")


def _search_partitions(
    index: PartitionIndex,
    queries: DataFrame,
    k: int,
    probes: int,
    tile_bytes: int = 16 << 20,
) -> DataFrame:
    """Score each partition's rows against the queries that probe it, in tiles of bounded size."""
    dimensions = index.router.dimensions
    routed_df = store(
        queries.select("*", _select_probe_partitions(index, probes, k)), "routed"
    )
    probes_df = routed_df.select(
        "vec_id", "embedding", F.explode("route").alias("partition")
    )
    rows_per_task = max(
        index.sizes.sum() // get_shuffle_partitions(queries), MIN_TILE_ROWS
    )
    max_tile_rows = max(tile_bytes // (8 * dimensions), 1)
    row_splits = _num_splits(index.sizes, min(rows_per_task, max_tile_rows))
    query_splits = _num_splits(
        _count_per_partition(probes_df, index.router), max_tile_rows
    )

    def group_by_tile(
        df: DataFrame,
        salt_col: str,
        num_salts: Column,
        replica_col: str,
        num_replicas: Column,
    ):
        return (
            df.withColumn(salt_col, F.pmod(F.hash("vec_id"), num_salts))
            .withColumn(replica_col, F.explode(F.sequence(F.lit(0), num_replicas - 1)))
            .groupBy("partition", "row_part", "query_part")
        )

    def score_tile(
        key: tuple[pa.Scalar, ...], query_table: pa.Table, index_table: pa.Table
    ) -> pa.Table:
        matches = pa.Table.from_batches(
            _top_k_matches(query_table, index_table, dimensions, k), MATCH_SCHEMA
        )
        return matches.append_column("partition", pa.repeat(key[0], len(matches)))

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        group_by_tile(probes_df, "query_part", query_splits, "row_part", row_splits)
        .cogroup(
            group_by_tile(
                index.rows, "row_part", row_splits, "query_part", query_splits
            )
        )
        .applyInArrow(
            score_tile, "query_id long, vec_id long, score double, partition int"
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score", "partition")
    )


def _num_splits(counts: np.ndarray, rows_per_split: int) -> Column:
    """Return the number of splits for each row's partition, at about ``rows_per_split`` each."""
    return F.lit(np.maximum(-(-counts // rows_per_split), 1).astype(np.int32))[
        F.col("partition")
    ]


def _top_k_matches(
    query_table: pa.Table, index_table: pa.Table, dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` matches for each query in a tile.

    Rounding error in a matrix product varies between cells, which would break ties arbitrarily.
    The product is therefore only used to select candidates, within an error tolerance, and the
    candidates are rescored with a fixed summation order.
    """
    if not len(index_table):
        return
    ids = index_table["vec_id"].to_numpy()
    vectors = _to_matrix(index_table["embedding"], dimensions)
    tolerance = 4 * dimensions * np.finfo(float).eps * np.abs(vectors).max()
    for batch in query_table.combine_chunks().to_batches(
        max(MAX_SCORES_PER_BATCH // len(ids), 1)
    ):
        query_ids, queries = batch["vec_id"].to_numpy(), _to_matrix(
            batch["embedding"], dimensions
        )
        is_not_self = query_ids[:, None] != ids
        approx_scores = np.where(is_not_self, queries @ vectors.T, -np.inf)
        kth_scores = np.partition(approx_scores, -min(k, len(ids)), axis=1)[
            :, -min(k, len(ids))
        ]
        min_scores = kth_scores - tolerance * np.abs(queries).sum(axis=1)
        query_idx, vector_idx = (
            is_not_self & (approx_scores >= min_scores[:, None])
        ).nonzero()
        scores = sum(
            query_dim[query_idx] * vector_dim[vector_idx]
            for query_dim, vector_dim in zip(queries.T, vectors.T)
        )
        order = np.lexsort((ids[vector_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        yield pa.record_batch(
            [query_ids[query_idx[top_k]], ids[vector_idx[top_k]], scores[top_k]],
            schema=MATCH_SCHEMA,
        )
