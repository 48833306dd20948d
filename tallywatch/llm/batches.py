"""Vectorized Arrow and NumPy helpers for processing batches of text within a task."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
# The odd multipliers of the SplitMix64 generator.
HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    target_bytes: int = SLICE_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into about ``target_bytes`` of text each, to bound memory."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_starts = find_run_starts(lengths_to_offsets(lengths)[:-1] // target_bytes)
        for start, end in itertools.pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)


def to_strings(texts: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    return [(raw or b"").decode(errors="replace") for raw in to_raw_bytes(texts)]


def to_raw_bytes(texts: pa.Array) -> np.ndarray:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``values`` into ``num_lists`` lists. They must be sorted by ``parent_indices``."""
    offsets = lengths_to_offsets(np.bincount(parent_indices, minlength=num_lists))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split on ASCII whitespace into flat, dictionary-encoded tokens.

    Token ``n`` is ``vocabulary[codes[n]]`` and belongs to the text at index ``owners[n]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    texts: int

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        texts = texts.cast(pa.large_string()).fill_null("")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        token_lists = pc.ascii_split_whitespace(texts)
        is_non_empty = pc.not_equal(token_lists.flatten(), "")
        tokens = token_lists.flatten().filter(is_non_empty).dictionary_encode()
        text_indices = (
            token_lists.value_parent_indices()
            .filter(is_non_empty)
            .to_numpy()
            .astype(np.int32)
        )
        return cls(
            tokens.dictionary.cast(pa.string()),
            tokens.indices.to_numpy(),
            text_indices,
            len(texts),
        )

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Return each text's token count, or its sum of the per-token ``values`` if given."""
        sums = np.bincount(self.owners, values, minlength=self.texts)
        return sums.astype(
            np.int64 if values is None or values.dtype.kind != "f" else np.float64
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest,
            to_raw_bytes(self.vocabulary),
            itertools.repeat(seed),
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` tokens within a single text."""
        end_text_indices = self.owners[window_size - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every sliding window of ``window_size`` hashes, doubling the span on each iteration."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        hashes = hashes[:-step] * HASH_MULTIPLIERS[0] + hashes[step:]
        hashes ^= hashes >> np.uint64(31)
        hashes *= HASH_MULTIPLIERS[1]
        hashes ^= hashes >> np.uint64(29)
        span += step
        hashes += np.uint64(span)
    return hashes
