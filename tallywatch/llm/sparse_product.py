"""Multiply two blocks of a sparse binary matrix."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallywatch.llm.batches import ranges, find_run_starts

# Approximate number of dense matmul multiplications that take as long as one scatter-add.
DENSE_SPEEDUP = 256
MAX_CELLS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class _CscBlock:
    """A compressed sparse column block; column ``c`` has rows ``rows[firsts[c]:][:counts[c]]``."""

    height: int
    rows: np.ndarray
    firsts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, block: pa.ListArray, columns: np.ndarray) -> _CscBlock:
        column_ids = block.flatten().to_numpy()
        order = np.argsort(column_ids)
        column_ids, rows = (
            column_ids[order],
            block.value_parent_indices().to_numpy()[order],
        )
        starts, ends = (
            np.searchsorted(column_ids, columns, side) for side in ("left", "right")
        )
        return cls(len(block), rows, starts, ends - starts)

    def entries(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and position within ``columns`` of each nonzero in those columns."""
        starts = self.firsts[columns]
        counts = self.counts[columns]
        return self.rows[ranges(starts, counts)], np.arange(len(counts)).repeat(counts)

    def dense(self, columns: np.ndarray) -> np.ndarray:
        matrix = np.zeros((self.height, len(columns)), np.float32)
        matrix[self.entries(columns)] = 1
        return matrix


def overlap_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Count the columns that each row of ``left`` shares with each row of ``right``.

    Each row lists its nonzero columns. Sparse columns are accumulated pair by pair, and dense ones
    by batched matrix multiplication, whose sums stay small enough to be exact in float32.
    """
    columns = np.sort(left.flatten().to_numpy())
    columns = columns[find_run_starts(columns)]
    left_csc = _CscBlock.of(left, columns)
    right_csc = _CscBlock.of(right, columns)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    pair_counts = left_csc.counts * right_csc.counts
    is_dense = pair_counts * DENSE_SPEEDUP >= overlaps.size

    for batch in _batch_columns(is_dense * max(overlaps.shape)):
        overlaps += (left_csc.dense(batch) @ right_csc.dense(batch).T).astype(np.int64)
    for batch in _batch_columns(~is_dense * pair_counts):
        left_rows, column_positions = left_csc.entries(batch)
        right_rows, left_entry_indices = right_csc.entries(batch[column_positions])
        flat_indices = left_rows[left_entry_indices] * len(right) + right_rows
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(
            overlaps.shape
        )
    return overlaps


def _batch_columns(cell_counts: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the columns with a nonzero cell count, in batches with a bounded total cell count."""
    columns = np.flatnonzero(cell_counts)
    starts = find_run_starts(np.cumsum(cell_counts[columns]) // MAX_CELLS_PER_BATCH)
    yield from np.split(columns, starts)[1:]
