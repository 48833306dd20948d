"""Remove passages that already occur in an earlier document.

Most word windows are unique, and a count-min sketch filters out nearly all of them. The sketch
never undercounts, so no duplicate is missed. Only the remaining candidates are grouped, using a
128-bit hash as the key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import TokenizedTexts, to_list_array, rolling_hashes
from tallywatch.llm.blocks import (
    PAYLOAD_SCHEMA,
    TextBlocks,
    CountMinSketch,
    BlockConfig,
    MultiLevelMerge,
    SortedKeyValues,
)
from tallywatch.llm.frames import keyed


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    sketch_depth: int = 2,
    counters_per_byte: float = 1.0,
    layout: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Remove every ``window``-word sequence that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly, always against the original input.
    Returns ``doc_id``, ``text`` (remaining words joined by spaces), ``n_words`` and ``n_removed``.

    Texts shorter than the window keep all their words, and null texts become empty. Duplicates
    within a document, or between rows with the same id, are kept. Null ids sort last. The sketch
    size only affects how many false positives are grouped, and never changes the result.
    """
    if min(window, sketch_depth) < 1:
        raise ValueError("window and sketch_depth must be at least 1")
    blocks = TextBlocks.deal(keyed(docs.select("doc_id", "text")), layout)
    sketch = CountMinSketch.over(blocks, sketch_depth, counters_per_byte)
    min_doc_id_merge = MultiLevelMerge.over(
        blocks, span=1 << 64, key_words=2, combine=np.minimum
    )

    def hash_windows(block: pa.Table) -> np.ndarray:
        words = TokenizedTexts.of(block["text"])
        return rolling_hashes(words.hashes(), window)[words.window_starts(window)]

    def find_candidates(
        block: pa.Table, words: TokenizedTexts, counters: pa.Table
    ) -> tuple[np.ndarray, SortedKeyValues]:
        """Return candidate duplicate window starts and the block's minimum ``doc_id`` for each."""
        starts = words.window_starts(window)
        hashes = rolling_hashes(words.hashes(), window)
        starts = starts[sketch.estimates(hashes[starts], counters) > 1]
        keys = np.vstack(
            [hashes[starts], rolling_hashes(words.hashes(seed=1), window)[starts]]
        )
        return starts, SortedKeyValues.of(
            keys, _get_doc_ids(block)[words.owners[starts]], np.minimum
        )

    def send_candidates(block: pa.Table, counters: pa.Table) -> pa.Table:
        return min_doc_id_merge.send(
            block, find_candidates(block, TokenizedTexts.of(block["text"]), counters)[1]
        )

    def deduplicate_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        words = TokenizedTexts.of(block["text"])
        starts, candidates = find_candidates(
            block, words, replies.filter(pc.invert(replies["is_holder"]))
        )
        min_doc_ids = MultiLevelMerge.received(replies.filter(replies["is_holder"]))[
            candidates.places
        ]
        duplicate_starts = starts[
            min_doc_ids < _get_doc_ids(block)[words.owners[starts]]
        ]
        return _remove_windows(words, duplicate_starts, window).add_column(
            0, "doc_id", block["doc_id"]
        )

    counters_df = sketch.counters(blocks, hash_windows).repartition("block")
    min_doc_ids_df = min_doc_id_merge.replies(
        blocks.apply_with(counters_df, send_candidates, PAYLOAD_SCHEMA)
    )
    replies_df = counters_df.withColumn("is_holder", F.lit(False)).union(
        min_doc_ids_df.withColumn("is_holder", F.lit(True))
    )
    schema = "doc_id long, text string, n_words long, n_removed long"
    return blocks.apply_with(replies_df, deduplicate_block, schema)


def _get_doc_ids(block: pa.Table) -> np.ndarray:
    return block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def _remove_windows(words: TokenizedTexts, starts: np.ndarray, window: int) -> pa.Table:
    """Remove the windows at ``starts`` and return the remaining texts with word counts."""
    coverage_deltas = np.zeros(len(words.codes) + 1, np.int32)
    coverage_deltas[starts] += 1
    coverage_deltas[starts + window] -= 1
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    remaining_words = to_list_array(
        words.vocabulary.take(words.codes[keep_mask]),
        words.owners[keep_mask],
        words.texts,
    )
    return pa.table(
        {
            "text": pc.binary_join(remaining_words, " "),
            "n_words": words.per_text(),
            "n_removed": words.per_text(~keep_mask),
        }
    )
