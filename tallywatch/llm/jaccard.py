"""An exact similarity join on word shingles, implemented as a blocked sparse matrix product.

The matrix has one row per document and one column per shingle, so multiplying it by its transpose
gives all pairwise overlaps. Two rows are linked if they meet the similarity threshold. Bounds
derived from each row's size keep the product sparse without losing any links:

- A row of size n needs an overlap of at least threshold * n. Columns with a single entry cannot
  contribute to an overlap and are pruned, as are rows with too few remaining columns.
- With columns ordered by increasing frequency, two linked rows share a column in their *prefixes*:
  all of their columns except the last threshold * n - 1 (Bayardo, Ma and Srikant, "Scaling up all
  pairs similarity search", 2007). A row is multiplied only with blocks that contain one of its
  prefix columns.
- Linked rows with the same size and remaining columns form an *equivalence class*, keyed by the
  ``twins`` column, and are deduplicated to one representative. This covers exact duplicates and
  texts that differ only by a unique word at the same position.

Each tile of the product returns a link count and a spanning edge per row instead of all pairs. A
large cluster of near-duplicates is spread over many tiles of bounded size, although counting its
links exactly is still quadratic in its number of equivalence classes.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallywatch.graph.components import connected_components, find_component_roots
from tallywatch.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    find_run_starts,
    rolling_hashes,
)
from tallywatch.llm.blocks import TextBlocks, CountMinSketch, BlockConfig
from tallywatch.llm.frames import (
    BROADCAST_BYTES,
    ROW_BYTES,
    keyed,
    skew_safe_join,
    get_shuffle_partitions,
    store,
    unpack_row,
)
from tallywatch.llm.sparse_product import overlap_counts

# At this width, the sketch misclassifies about 1 in 200 single-entry columns as shared.
COUNTERS_PER_BYTE = 32
MATRIX_ROW_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in ("doc_id", "version", "serial", "size", "anchor")
        ),
        ("twins", pa.binary()),
        *((name, pa.list_(pa.int64())) for name in ("prefix", "columns")),
    ]
)


@dataclass(frozen=True)
class TileConfig:
    """Soft limits on the ``rows`` and ``entries`` per block. These do not affect results."""

    rows: int = 1024
    entries: int = 1 << 20
    texts: BlockConfig = BlockConfig()
    broadcast_bytes: int = BROADCAST_BYTES


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    config: TileConfig = TileConfig(),
) -> DataFrame:
    """Link all documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in the connected component) and ``n_links`` (the number of
    other rows linked to this one).

    Texts without words have no links. Rows with a null id have no links and a null component.
    Duplicate rows are linked to each other like any other identical texts.
    """
    keyed_docs = keyed(docs.select("doc_id", "text"))
    return _compute_components(keyed_docs, shingle_words, threshold, config).drop(
        "version", "serial"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    config: TileConfig = TileConfig(),
) -> DataFrame:
    """Keep all unlinked rows and one row with the smallest id per ``jaccard_join`` component."""
    keyed_docs = keyed(docs)
    linked = _compute_components(keyed_docs, shingle_words, threshold, config).where(
        F.col("n_links") > 0
    )
    canonical_docs = linked.where(F.col("doc_id") == F.col("component_id")).groupBy(
        "doc_id", "version"
    )
    doc_id = F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    keep_flags = (
        canonical_docs.agg(
            F.min("serial").alias("serial"), F.lit(True).alias("is_first")
        )
        .union(linked.select("doc_id", "version", "serial", F.lit(False)))
        .groupBy(F.struct(doc_id, "version", "serial").alias("document"))
        .agg(F.max("is_first").alias("is_first"))
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy(F.lit(0)))
    return unpack_row(
        keyed_docs.join(keep_flags, "document", "left")
        .where(F.coalesce("is_first", F.lit(True)))
        .withColumn("copy", row_number)
        .where(F.isnull("is_first") | (F.col("copy") == 1))
    )


def _compute_components(
    docs: DataFrame, shingle_words: int, threshold: float, config: TileConfig
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    matrix = _build_shingle_matrix(docs, shingle_words, min_jaccard, config.texts)
    matrix = store(
        matrix.withColumn("number", F.monotonically_increasing_id()), "matrix"
    )
    assignments = store(_assign_blocks(matrix, config), "placed")
    tiles = _assign_tiles(matrix, assignments).groupBy("low", "high")
    schema = "doc_id long, twins binary, root long, links long"
    links = store(
        tiles.applyInArrow(lambda tile: _link_tile_rows(tile, min_jaccard), schema),
        "links",
    )

    components = connected_components(links.select("doc_id", "root"))
    class_results = (
        assignments.join(
            links.groupBy("twins").agg(F.sum("links").alias("links")), "twins", "left"
        )
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "twins",
            F.coalesce("component", "doc_id").alias("component"),
            (F.col("members") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        )
    )
    can_broadcast = assignments.count() * 2 * ROW_BYTES <= config.broadcast_bytes
    return skew_safe_join(
        matrix, class_results, "twins", "number", can_broadcast, "left"
    ).select(
        "doc_id",
        "version",
        "serial",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )


def _hash_shingles(texts: pa.ChunkedArray, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted distinct shingle hashes of each text."""
    tokens = TokenizedTexts.of(pc.ascii_lower(texts))
    token_hashes = tokens.hashes()
    shingle_hashes = rolling_hashes(token_hashes, shingle_words)
    shingle_sets = []
    for start, end in itertools.pairwise(
        lengths_to_offsets(tokens.per_text()).tolist()
    ):
        if end - start < shingle_words:
            shingle_sets.append(rolling_hashes(token_hashes[start:end], end - start))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - shingle_words + 1])
            shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
    return shingle_sets


def _build_shingle_matrix(
    docs: DataFrame, shingle_words: int, min_jaccard: Fraction, config: BlockConfig
) -> DataFrame:
    """Build one row per document, keeping only columns a count-min sketch estimates as shared."""
    blocks = TextBlocks.deal(docs, config)
    sketch = CountMinSketch.over(blocks, 1, COUNTERS_PER_BYTE)

    def build_rows(block: pa.Table, counters: pa.Table) -> pa.Table:
        shingle_sets = _hash_shingles(block["text"], shingle_words)
        offsets = lengths_to_offsets(
            np.array([len(columns) for columns in shingle_sets])
        )[1:-1]
        doc_freqs = np.split(
            sketch.estimates(np.concatenate(shingle_sets), counters), offsets
        )
        rows = block.select(["doc_id", "version", "serial"]).to_pylist()
        for row, columns, counts in zip(rows, shingle_sets, doc_freqs):
            row["size"] = len(columns)
            if row["doc_id"] is not None:
                row |= _build_matrix_entry(columns.view(np.int64), counts, min_jaccard)
        return pa.Table.from_pylist(rows, MATRIX_ROW_SCHEMA)

    def hash_block(block: pa.Table) -> np.ndarray:
        return np.concatenate(_hash_shingles(block["text"], shingle_words))

    return blocks.apply_with(
        sketch.counters(blocks, hash_block),
        build_rows,
        from_arrow_schema(MATRIX_ROW_SCHEMA),
    )


def _build_matrix_entry(
    columns: np.ndarray, doc_freqs: np.ndarray, min_jaccard: Fraction
) -> dict:
    """Return a row's fields for the product, or ``{}`` if it cannot reach the minimum overlap.

    Columns are ordered by the binary exponent of their document frequency, then by hash. The
    ``anchor`` is the blocking key: the first column in the prefix's highest frequency bucket, which
    near-duplicates usually have in common.
    """
    size = len(columns)
    min_overlap = math.ceil(min_jaccard * len(columns))
    shared = columns[doc_freqs > 1]
    doc_freqs = doc_freqs[doc_freqs > 1]
    if not 0 < min_overlap <= len(shared):
        return {}
    freq_buckets = np.frexp(doc_freqs)[1]
    prefix_indices = np.argsort(freq_buckets, kind="stable")[
        : len(shared) - min_overlap + 1
    ]
    shared_meets_threshold = len(shared) >= min_jaccard * (2 * size - len(shared))
    return {
        "twins": xxhash.xxh3_128_digest(
            (shared if shared_meets_threshold else columns).tobytes(), size
        ),
        "anchor": shared[prefix_indices[freq_buckets[prefix_indices].argmax()]],
        "prefix": shared[prefix_indices],
        "columns": shared,
    }


def _assign_blocks(matrix: DataFrame, config: TileConfig) -> DataFrame:
    """Assign one representative of each equivalence class to a ``block``.

    ``number`` identifies the representative row and ``members`` is the class size. Rows with the
    same anchor share a block, so most links fall in diagonal tiles. A skewed anchor is split evenly
    across dedicated blocks.
    """
    representatives = store(
        matrix.where(F.isnotnull("twins"))
        .groupBy("twins", "size", "anchor")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("number", "doc_id").alias("number"),
            F.count("*").alias("members"),
        ),
        "twins",
    )
    load = F.sum(
        F.greatest("size", F.lit(math.ceil(config.entries / config.rows)))
    ).alias("load")
    total_load = representatives.agg(load).first()[0] or 1
    capacity = min(
        max(total_load / get_shuffle_partitions(representatives), config.entries / 8),
        config.entries,
    )
    skewed_anchors = (
        representatives.groupBy("anchor").agg(load).where(F.col("load") > capacity / 4)
    )
    can_broadcast = 4 * total_load / capacity * ROW_BYTES <= config.broadcast_bytes

    salt = F.pmod(F.xxhash64("twins"), F.ceil(F.col("load") / capacity))
    block = F.when(F.isnotnull("load"), F.xxhash64("anchor", salt)).otherwise(
        F.pmod("anchor", F.lit(math.ceil(total_load / capacity)))
    )
    return skew_safe_join(
        representatives, skewed_anchors, "anchor", "twins", can_broadcast, "left"
    ).select("number", "doc_id", "twins", "members", block.alias("block"))


def _assign_tiles(matrix: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replicate each row to the tiles (``low``, ``high``) in which it must be compared.

    These tiles pair the row's block with each block that shares one of its prefix columns.
    """
    column_window = Window.partitionBy("column")
    inverted_index = (
        matrix.join(assignments, "number")
        .select(
            F.struct("number", "members").alias("row"), "block", F.explode("prefix")
        )
        .groupBy(F.col("col").alias("column"), "block")
        .agg(F.collect_list("row").alias("rows"))
        .withColumn("blocks", F.sort_array(F.collect_list("block").over(column_window)))
        .where((F.size("rows") > 1) | (F.size("blocks") > 1))
    )
    candidate_blocks = (
        inverted_index.repartition("block")
        .select("block", "blocks", F.inline("rows"))
        .groupBy("number", "members", "block")
        .agg(F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("blocks"))
    )
    return (
        matrix.join(candidate_blocks, "number")
        .withColumn("other", F.explode("blocks"))
        .select(
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            *("block", "doc_id", "twins", "members", "size", "columns"),
        )
    )


def _link_tile_rows(tile: pa.Table, min_jaccard: Fraction) -> pa.Table:
    """Return each linked row's link count (``links``) and component ``root`` within a tile."""
    low, high = tile["low"][0], tile["high"][0]
    left, right = (
        np.flatnonzero(pc.equal(tile["block"], block_id)) for block_id in (low, high)
    )
    columns = tile["columns"].combine_chunks()
    sizes = tile["size"].to_numpy()
    class_sizes = tile["members"].to_numpy()

    overlaps = overlap_counts(columns.take(left), columns.take(right))
    unions = sizes[left, None] + sizes[right] - overlaps
    adjacency = (
        overlaps * min_jaccard.denominator >= unions * min_jaccard.numerator
    ) & (left[:, None] != right)
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[left], link_counts[right] = (
        adjacency @ class_sizes[right],
        class_sizes[left] @ adjacency,
    )
    src, dst = adjacency.nonzero()
    roots = find_component_roots(left[src], right[dst], len(tile))
    result_cols = {"root": tile["doc_id"].take(roots), "links": link_counts}
    return pa.table(
        {"doc_id": tile["doc_id"], "twins": tile["twins"], **result_cols}
    ).filter(link_counts > 0)
