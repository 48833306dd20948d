"""Resample data sources to match target mixture weights.

Each source is first repeated for as many full epochs as its target allows. The remainder is a
weighted sample without replacement (Efraimidis and Spirakis, "Weighted random sampling with a
reservoir", 2006): each document gets an exponential random key divided by its quality, and
documents are selected in key order until their cumulative size reaches the remainder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm.frames import (
    BROADCAST_BYTES,
    ROW_BYTES,
    skew_safe_join,
    pack_row,
    store,
    unpack_row,
)
from tallywatch.llm.text import count_words, text_or_empty

# Characters that are rare in prose and common in menus, markup and spam.
SYMBOL_PATTERN = r"[#$%&*<=>@\\^_{|}~]"
MIN_QUALITY = 1e-6
# Sampling keys are bucketed on a log scale. For any quality distribution, a bucket is expected to
# hold less than 0.37 / BUCKETS_PER_UNIT of its source's documents.
BUCKETS_PER_UNIT = 1024


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` maps each source to its weight; unlisted sources get 0. A plain sequence is assigned
    round-robin to the sources sorted by name, nulls last. The target size is ``budget`` times the
    corpus word count. Each source is capped at ``max_epochs`` epochs, and any shortfall is
    redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    broadcast_bytes: int = BROADCAST_BYTES

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers can be negative"
            )


def prose_quality() -> Column:
    """Return a quality weight: 1 for plain prose, falling to 0.5 when 2% of bytes are symbols."""
    total_bytes = F.octet_length(text_or_empty())
    symbol_bytes = total_bytes - F.octet_length(
        F.regexp_replace(text_or_empty(), SYMBOL_PATTERN, "")
    )
    return 1 / (1 + 50 * (symbol_bytes / F.greatest(total_bytes, F.lit(1))))


def plan_mix(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and number of ``copies`` in the mix.

    Also returns the row's ``size`` in words, and the ``source_size`` and ``target`` of its source.
    Documents are never split, so a source misses its target by at most half a document.
    ``quality`` is the sampling weight and defaults to ``prose_quality``; rows with a null or
    negative quality are sampled last.

    A null source is treated as a separate source. Documents with no words are never selected.
    Duplicate rows all count and are sampled together. The result is deterministic for a given
    input and seed.
    """
    sampling_df = store(
        docs.select("doc_id", *_sampling_columns(config, quality)), "draws"
    )
    return _with_copies(sampling_df, sampling_df, config).select(
        "doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame, config: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return the mix described by ``plan_mix``: one row per copy, with a 1-based ``epoch``."""
    sampling_cols = _sampling_columns(config, quality)
    rows_df = _with_copies(
        pack_row(docs, *sampling_cols),
        store(docs.select(*sampling_cols), "draws"),
        config,
    )
    epochs = F.when(
        F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies").cast("int"))
    )
    return unpack_row(
        rows_df.withColumn("epoch", F.explode(epochs)), {"epoch": F.col("epoch")}
    )


def _sampling_columns(config: MixConfig, quality: Column | None) -> list[Column]:
    """Return ``origin`` (the source as a null-safe join key), ``size`` and the sampling ``key``."""
    hash_range = 1 << 52
    uniform = (
        F.pmod(F.xxhash64(F.lit(config.seed), "doc_id", "text"), hash_range) + 0.5
    ) / hash_range
    quality = (prose_quality() if quality is None else quality).cast("double")
    weight = F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(MIN_QUALITY))
    return [
        F.struct(F.col("source").cast("string").alias("source")).alias("origin"),
        count_words(text_or_empty()).alias("size"),
        F.greatest(-F.log(uniform) / weight, F.lit(1e-300)).alias("key"),
    ]


def _with_copies(
    rows_df: DataFrame, sampling_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Add the ``copies`` column, using one key cutoff per source to avoid sorting the documents."""
    sources_df = store(_assign_source_weights(sampling_df, config.weights), "sources")
    row_bytes = F.coalesce(F.octet_length("origin.source"), F.lit(0)) + 2 * ROW_BYTES
    total_words, table_bytes = sources_df.agg(
        F.sum("source_size"), F.sum(row_bytes)
    ).first()
    targets_df = _allocate_targets(
        sources_df, config.budget * (total_words or 0), config.max_epochs
    )
    can_broadcast = (table_bytes or 0) <= config.broadcast_bytes

    key, cutoff_key = F.col("key"), F.col("last_key")
    is_sampled = F.coalesce(
        (key < cutoff_key) | ((key == cutoff_key) & F.col("last_taken")), F.lit(False)
    )
    copies = F.when(
        F.col("size") > 0, F.col("epochs") + is_sampled.cast("long")
    ).otherwise(0)
    cutoffs_df = _compute_cutoffs(sampling_df, targets_df)
    return skew_safe_join(
        rows_df, cutoffs_df, "origin", "key", can_broadcast
    ).withColumn("copies", copies)


def _assign_source_weights(
    sampling_df: DataFrame, weights: Mapping | Sequence
) -> DataFrame:
    sources_df = sampling_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, Mapping):
        entries = [
            F.struct(
                F.struct(F.lit(name).cast("string").alias("source")),
                F.lit(float(weight)),
            )
            for name, weight in weights.items()
        ]
        weights_df = sampling_df.sparkSession.range(1).select(
            F.inline(F.array(*entries))
        )
        return sources_df.join(
            weights_df.toDF("origin", "weight"), "origin", "left"
        ).fillna(0, "weight")
    weight_array = F.lit([float(weight) for weight in weights])
    return _index_sources(sources_df).select(
        *sources_df.columns,
        weight_array[(F.col("number") % len(weights)).cast("int")].alias("weight"),
    )


def _index_sources(sources_df: DataFrame) -> DataFrame:
    """Add a 0-based ``number`` in name order, range partitioning to handle high cardinality."""
    name_order = F.col("origin.source").asc_nulls_last()
    partitioned_df = sources_df.repartitionByRange(name_order).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned_df = store(partitioned_df, "ranges")
    partition_offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    local_index = (
        F.row_number().over(Window.partitionBy("range").orderBy(name_order)) - 1
    )
    offsets_df = (
        partitioned_df.groupBy("range")
        .count()
        .select("range", partition_offset.alias("before"))
    )
    return partitioned_df.join(offsets_df, "range").withColumn(
        "number", F.col("before") + local_index
    )


def _allocate_targets(
    sources_df: DataFrame, word_budget: float, max_epochs: int
) -> DataFrame:
    """Allocate ``word_budget`` by weight, iteratively redistributing the excess of capped sources.

    Each ``target`` is split into full ``epochs`` and a remaining word count, ``wanted``.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    max_words = (size * max_epochs).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * weight
        capped_words, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, max_words)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    return (
        sources_df.withColumn("target", F.least(max_words, words_per_weight * weight))
        .withColumn("epochs", F.floor(F.col("target") / F.greatest(size, F.lit(1))))
        .withColumn("wanted", F.col("target") - F.col("epochs") * size)
    )


def _compute_cutoffs(sampling_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Add ``last_key``, the sampling key at which each source reaches its target.

    ``last_taken`` is true if including that key leaves the source at least as close to its target.
    The prefix sum runs first over bucket totals, and then over the keys of the cutoff bucket only.
    """
    sampling_df = sampling_df.withColumn(
        "bucket", F.floor(F.log("key") * BUCKETS_PER_UNIT)
    )
    total_size = F.sum("size").alias("size")
    buckets_df = (
        sampling_df.groupBy("origin", "bucket")
        .agg(total_size)
        .join(targets_df, "origin")
    )
    cutoff_buckets_df = _find_cutoff_rows(buckets_df, "bucket").select(
        "origin", "bucket", "wanted"
    )
    keys_df = (
        sampling_df.join(cutoff_buckets_df, ["origin", "bucket"])
        .groupBy("origin", "key", "wanted")
        .agg(total_size)
    )
    cutoff_keys_df = _find_cutoff_rows(keys_df, "key").select(
        "origin",
        F.col("key").alias("last_key"),
        (2 * F.col("wanted") >= F.col("size")).alias("last_taken"),
    )
    return targets_df.join(cutoff_keys_df, "origin", "left")


def _find_cutoff_rows(df: DataFrame, order_col: str) -> DataFrame:
    """Return each source's row where cumulative size reaches ``wanted``, with the remainder."""
    preceding_size = F.sum("size").over(
        Window.partitionBy("origin").orderBy(order_col)
    ) - F.col("size")
    remaining, size = F.col("wanted"), F.col("size")
    return df.withColumn("wanted", remaining - preceding_size).filter(
        (remaining > 0) & (remaining <= size)
    )
