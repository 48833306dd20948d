"""Compute exact token counts, including for documents too long to encode in one call.

Long documents are split into overlapping chunks that are encoded by separate tasks. Tokens near a
chunk boundary can be wrong, so adjacent chunks are merged at a *restart point* that both report: an
offset where the tokenizer starts a new pre-token and that no BPE merge can cross. The left chunk is
correct up to its restart points, except within a margin of its end. The tokenizer carries no state
across a restart point, so the right chunk is also correct from a shared one onwards. If any chunk
boundary has no shared restart point, the document is retried with a larger overlap until, in the
worst case, a single chunk contains the whole text.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm.batches import (
    lengths_to_offsets,
    to_raw_bytes,
    slice_batches,
    to_strings,
)
from tallywatch.llm.frames import get_shuffle_partitions, store
from tallywatch.llm.text import text_or_empty

OVERLAP_GROWTH_FACTOR = 8
# Number of characters that typical pre-tokenizers and vocabularies look past the end of a token.
LOOKAHEAD = 16
ENCODE_BATCH_BYTES = 1 << 17
WORD_DEDUP_BATCH_BYTES = 16 << 20


class HuggingFaceEncoder:
    """Encoder for a ``tokenizers`` file. Every pre-tokenizer split is a restart point.

    The plain byte-level pre-tokenizer never joins a space to a preceding visible character, so the
    end of every word is known to be a restart point without encoding the text.
    """

    def __init__(self, content: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.margin = LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )
        pre_tokenizer = self.tokenizer.pre_tokenizer
        self.restarts_after_words = (
            self.tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(" " in token.content or token.rstrip for token in added_tokens)
        )

    def counts(self, texts: Sequence[str]) -> list[int]:
        return list(
            map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )

    def restarts(self, text: str) -> tuple[int, list[tuple[int, int]]]:
        """Return the token count and each restart point as ``(offset, preceding token count)``."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        offsets = encoding.offsets
        word_id_pairs = itertools.pairwise(encoding.word_ids)
        word_starts = (
            i
            for i, (previous, current) in enumerate(word_id_pairs, 1)
            if previous != current
        )
        return len(offsets), [(offsets[i][0], i) for i in word_starts]


class SentencePieceEncoder:
    """Encoder for a SentencePiece model.

    The first space after a word is a restart point, provided that no piece spans a word boundary.
    """

    margin = 2 * LOOKAHEAD
    restarts_after_words = False

    def __init__(self, content: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self.model.id_to_piece(list(range(len(self.model))))
        self.splits_words = not any("▁" in piece.lstrip("▁") for piece in pieces)

    def counts(self, texts: Sequence[str]) -> list[int]:
        return list(map(len, self.model.encode(list(texts), num_threads=1)))

    def restarts(self, text: str) -> tuple[int, list[tuple[int, int]]]:
        """Return the token count and each restart point as ``(offset, preceding token count)``."""
        encoding = self.model.encode(text, out_type="offset_mapping")
        offsets = encoding["offsets"]
        piece_pairs = itertools.pairwise(encoding["pieces"])
        return len(offsets), [
            (offsets[i][0], i)
            for i, (previous, current) in enumerate(piece_pairs, 1)
            if self.splits_words
            and current.startswith("▁")
            and not previous.endswith("▁")
        ]


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer file's contents, serialised with each task so executors need no local copy."""

    content: bytes
    is_json: bool

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        path = Path(path)
        if path.suffix not in (".json", ".model"):
            raise ValueError(
                f"expected a tokenizers .json or a SentencePiece .model, not {path}"
            )
        return cls(path.read_bytes(), path.suffix == ".json")

    def encoder(self) -> HuggingFaceEncoder | SentencePieceEncoder:
        return (
            HuggingFaceEncoder(self.content)
            if self.is_json
            else SentencePieceEncoder(self.content)
        )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    chunk_chars: int = 65_536,
    overlap: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, as if each text were encoded whole.

    No special tokens are added. Chunks extend ``overlap`` characters into each adjacent chunk;
    neither ``overlap`` nor ``chunk_chars`` affects the counts. Null texts have zero bytes and zero
    tokens. Each row is counted independently, even if its id is null or duplicated.
    """
    if not 0 < 2 * overlap <= chunk_chars:
        raise ValueError("overlap must be positive and at most half of chunk_chars")
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    texts = docs.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    is_long = F.length("text") > chunk_chars
    counts_df = _count_single_chunk_docs(texts.filter(~is_long), tokenizer_file)
    pending_df = store(
        texts.filter(is_long).withColumn("row", F.monotonically_increasing_id()), "long"
    )
    while not pending_df.isEmpty():
        chunks_df = _encode_chunks(
            _split_into_chunks(pending_df, chunk_chars, overlap),
            tokenizer_file,
            overlap,
        )
        merged_df = store(_merge_chunk_counts(chunks_df), "spliced")
        counts_df = counts_df.unionByName(
            pending_df.join(merged_df, "row").select(*counts_df.columns)
        )
        pending_df = pending_df.join(merged_df, "row", "left_anti")
        overlap *= OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 2 * overlap)
    return counts_df


def _count_single_chunk_docs(
    texts: DataFrame, tokenizer_file: TokenizerFile
) -> DataFrame:
    """Count tokens in documents that fit in one chunk, which needs no offsets and no shuffle."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_file.encoder()
        count_texts = _count_by_word if encoder.restarts_after_words else _count_by_text
        for batch in slice_batches(batches, WORD_DEDUP_BATCH_BYTES):
            counts = pa.array(count_texts(batch["text"], encoder))
            yield batch.drop_columns("text").append_column("n_tokens", counts)

    return texts.mapInArrow(
        count_batches, texts.drop("text").schema.add("n_tokens", "long")
    )


def _count_by_text(
    texts: pa.Array, encoder: HuggingFaceEncoder | SentencePieceEncoder
) -> np.ndarray:
    batches = slice_batches([pa.record_batch({"text": texts})], ENCODE_BATCH_BYTES)
    counts = (encoder.counts(to_strings(batch["text"])) for batch in batches)
    return np.fromiter(itertools.chain.from_iterable(counts), np.int64)


def _count_by_word(texts: pa.Array, encoder: HuggingFaceEncoder) -> np.ndarray:
    """Count tokens per text, encoding each distinct segment only once.

    Texts are split into segments at spaces that follow a visible character.
    """
    content = np.frombuffer(b"".join(to_raw_bytes(texts)), np.uint8)
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    # Printable ASCII and the two-byte UTF-8 characters from U+00C0 up, none of which is whitespace.
    is_visible_char_end = (content > 0x20) & (content < 0x7F)
    is_visible_char_end[1:] |= (content[:-1] >= 0xC3) & (content[:-1] <= 0xDF)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_visible_char_end[:-1] & (content[1:] == ord(" "))
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    buffers = pa.py_buffer(segment_offsets), pa.py_buffer(content)
    segments = pa.LargeStringArray.from_buffers(
        len(segment_offsets) - 1, *buffers
    ).dictionary_encode()
    token_offsets = lengths_to_offsets(
        _count_by_text(segments.dictionary, encoder)[segments.indices.to_numpy()]
    )
    return np.diff(token_offsets[np.searchsorted(segment_offsets, text_offsets)])


def _split_into_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks with ``start`` offsets, repartitioned across tasks."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for row_id, text in zip(
                batch["row"].to_pylist(), to_strings(batch["text"])
            ):
                boundaries = range(0, max(len(text) - overlap, 1), chunk_chars)
                starts = [max(boundary - overlap, 0) for boundary in boundaries]
                chunks = [
                    text[start : boundary + chunk_chars + overlap]
                    for start, boundary in zip(starts, boundaries)
                ]
                yield pa.record_batch(
                    {"row": [row_id] * len(chunks), "start": starts, "text": chunks}
                )

    chunks_df = texts.select("row", "text").mapInArrow(
        split_batches, "row long, start long, text string"
    )
    return chunks_df.repartition(get_shuffle_partitions(texts), "row", "start")


def _encode_chunks(
    chunks_df: DataFrame, tokenizer_file: TokenizerFile, overlap: int
) -> DataFrame:
    """Return each chunk's token count (``tokens``) and the restart points in its overlap regions.

    ``head`` and ``tail`` map each restart point's document offset to the number of tokens that
    precede it in the chunk.
    """
    restart_map_type = pa.map_(pa.int64(), pa.int64())
    int_fields = [(name, pa.int64()) for name in ("row", "start", "tokens")]
    schema = pa.schema(
        [*int_fields, ("head", restart_map_type), ("tail", restart_map_type)]
    )

    def encode_chunk(
        encoder: HuggingFaceEncoder | SentencePieceEncoder,
        row: int,
        start: int,
        text: str,
    ) -> dict:
        num_tokens, restarts = encoder.restarts(text)

        def get_restarts_between(low: int, high: int) -> dict[int, int]:
            return {
                start + offset: tokens_before
                for offset, tokens_before in restarts
                if low <= offset <= high
            }

        head = get_restarts_between(encoder.margin, 2 * overlap)
        tail = get_restarts_between(len(text) - 2 * overlap, len(text) - encoder.margin)
        return {
            "row": row,
            "start": start,
            "tokens": num_tokens,
            "head": head,
            "tail": tail,
        }

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches):
            encoder = encoder or tokenizer_file.encoder()
            records = [encode_chunk(encoder, **chunk) for chunk in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(records, schema)

    return chunks_df.mapInArrow(
        encode_batches,
        "row long, start long, tokens long, head map<long, long>, tail map<long, long>",
    )


def _merge_chunk_counts(chunks_df: DataFrame) -> DataFrame:
    """Return ``n_tokens`` for each ``row`` whose adjacent chunks all share a restart point."""
    window_spec = Window.partitionBy("row").orderBy("start")
    next_head = F.col("following")
    tail = F.col("tail")
    merge_offset = F.array_min(
        F.array_intersect(F.map_keys(tail), F.map_keys(next_head))
    )
    net_tokens = F.when(next_head.isNull(), F.col("tokens")).otherwise(
        tail[merge_offset] - next_head[merge_offset]
    )
    return (
        chunks_df.withColumn("following", F.lead("head").over(window_spec))
        .groupBy("row")
        .agg(
            F.sum(net_tokens).alias("n_tokens"),
            F.every(net_tokens.isNotNull()).alias("aligned"),
        )
        .filter("aligned")
        .drop("aligned")
    )
