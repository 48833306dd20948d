"""Detect benchmark passages in training documents using winnowing.

Each window of words is fingerprinted by its minimum k-gram hash (Schleimer, Wilkerson and Aiken,
"Winnowing: local algorithms for document fingerprinting", 2003). Identical windows have the same
fingerprint, so there are no false negatives, and adjacent windows usually share one, so the join
stays small. Each match is expanded to the windows with that fingerprint, which are then verified
by exact comparison.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywatch.llm.frames import (
    BROADCAST_BYTES,
    ROW_BYTES,
    keyed,
    skew_safe_join,
    store,
    unpack_row,
)
from tallywatch.llm.text import ascii_lower, evaluate_once, text_or_empty

# Matches runs of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SECTION_WORDS = 2048


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Report the overlap of each row of ``docs`` with ``benchmark`` (``item_id``, ``text``).

    A passage is ``window`` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores punctuation and ASCII case. Returns ``doc_id``, ``n_words``, ``n_hit`` (the
    number of words covered by any passage), ``spans`` (their zero-based, end-exclusive word ranges)
    and the sorted ``item_ids``.

    Texts without words match nothing. An item with a null id still matches but is omitted from
    ``item_ids``. Duplicate items count once, and duplicate documents each get the same result.
    ``gram`` and ``broadcast_bytes`` affect performance only.
    """
    keyed_docs = keyed(docs.select("doc_id", "text"))
    occurrences, items = _find_occurrences(
        keyed_docs, benchmark, window, gram, broadcast_bytes
    )
    item_ids = items.groupBy("document").agg(
        F.sort_array(F.collect_set("item_id")).alias("ids")
    )
    n_words = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("n_words")
    )
    return (
        keyed_docs.select("document", n_words)
        .join(_merge_spans(occurrences).join(item_ids, "document"), "document", "left")
        .select(
            "document.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    gram: int = 5,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    keyed_docs = keyed(docs)
    occurrences, _ = _find_occurrences(
        keyed_docs, benchmark, window, gram, broadcast_bytes
    )
    contaminated = store(occurrences.select("document").distinct(), "leaked")
    if contaminated.count() * ROW_BYTES <= broadcast_bytes:
        contaminated = F.broadcast(contaminated)
    return unpack_row(keyed_docs.join(contaminated, "document", "left_anti"))


def _find_occurrences(
    docs: DataFrame, benchmark: DataFrame, window: int, gram: int, broadcast_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the passage matches (``document``, ``start``, ``end``) and their benchmark items."""
    if min(window, gram) < 1:
        raise ValueError("window and gram must be at least 1")
    passages = store(_extract_passages(benchmark, window, gram), "passages")
    stats = passages.agg(
        F.sort_array(F.collect_set("reach")).alias("reaches"),
        (F.count_distinct("fingerprint") * ROW_BYTES).alias("fingerprints"),
        F.coalesce(F.sum(F.octet_length("passage") + ROW_BYTES), F.lit(0)).alias(
            "passages"
        ),
    ).first()
    fingerprints = passages.groupBy("fingerprint").agg(
        F.collect_set("length").alias("lengths")
    )
    runs = F.concat(
        *(
            _winnow(F.col("words"), prefix_len, gram)
            for prefix_len in stats.reaches or [window]
        )
    )
    hits = _match_fingerprints(
        _split_into_sections(docs, window),
        runs,
        fingerprints,
        stats.fingerprints <= broadcast_bytes,
    )

    can_broadcast = stats.passages <= broadcast_bytes
    distinct_passages = passages.select("passage").distinct()
    occurrences = store(
        skew_safe_join(
            _expand_candidates(hits),
            distinct_passages,
            "passage",
            "document",
            can_broadcast,
        ),
        "occurrences",
    )
    doc_passages = occurrences.select("document", "passage")
    items = passages.select("passage", "item_id")
    return occurrences, skew_safe_join(
        doc_passages.distinct(), items, "passage", "document", can_broadcast
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(
        ascii_lower(text_or_empty()), F.lit(WORD_PATTERN), 0
    ).alias("words")


def _extract_passages(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return each item's passages with the ``fingerprint`` of their first ``reach`` words.

    ``reach`` is the prefix length: the window size, halved until it fits within the item. Documents
    are winnowed once per prefix length, so a few passes cover items of all lengths.
    """
    length, words = F.col("length"), F.col("words")
    prefix_lens = [window >> shift for shift in range(window.bit_length())]

    def for_longest_prefix(build_expr: Callable[[int], Column]) -> Column:
        return F.coalesce(*(F.when(length >= n, build_expr(n)) for n in prefix_lens))

    return (
        benchmark.select("item_id", _tokenize())
        .withColumn("length", F.least(F.size(words), F.lit(window)))
        .filter(length > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.size(words) - length)))
        .select(
            "item_id",
            "length",
            F.slice(words, F.col("start") + 1, length).alias("words"),
        )
        .distinct()
        .select(
            "item_id",
            "length",
            F.array_join(words, " ").alias("passage"),
            for_longest_prefix(F.lit).alias("reach"),
            for_longest_prefix(
                lambda n: _compute_fingerprints(words, n, gram)[0]
            ).alias("fingerprint"),
        )
    )


def _split_into_sections(docs: DataFrame, window: int) -> DataFrame:
    """Split documents into bounded-length sections that overlap so every window fits in one."""
    offsets = F.sequence(F.lit(0), F.size("words"), F.lit(SECTION_WORDS))
    return (
        docs.select("document", _tokenize())
        .withColumn("offset", F.explode(offsets))
        .withColumn(
            "words", F.slice("words", F.col("offset") + 1, SECTION_WORDS + window - 1)
        )
    )


def _sliding_aggregate(
    values: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` consecutive values."""

    def aggregate_windows(array: Column) -> Column:
        first_values = F.slice(
            array, 1, F.greatest(F.size(array) - width + 1, F.lit(0))
        )
        return F.transform(
            first_values,
            lambda first, i: combine(first, *(array[i + n] for n in range(1, width))),
        )

    return evaluate_once(values, aggregate_windows) if width > 1 else values


def _compute_fingerprints(words: Column, window: int, gram: int) -> Column:
    """Return the minimum k-gram hash of every ``window`` consecutive words."""
    gram = min(gram, window)
    gram_hashes = _sliding_aggregate(
        F.transform(words, lambda word: F.xxhash64(word)), gram, F.xxhash64
    )
    return _sliding_aggregate(gram_hashes, window - gram + 1, F.least)


def _winnow(words: Column, window: int, gram: int) -> Column:
    """Run-length encode the ``fingerprint`` of consecutive windows.

    ``first`` and ``last`` are the start positions of the first and last window in each run.
    """

    def encode_runs(fingerprints: Column) -> Column:
        def build_runs(starts: Column) -> Column:
            return F.transform(
                starts,
                lambda start, i: F.struct(
                    fingerprints[start].alias("fingerprint"),
                    start.alias("first"),
                    (F.coalesce(F.get(starts, i + 1), F.size(fingerprints)) - 1).alias(
                        "last"
                    ),
                ),
            )

        def index_if_changed(fingerprint: Column, i: Column) -> Column:
            return F.when(~fingerprint.eqNullSafe(F.get(fingerprints, i - 1)), i)

        return evaluate_once(
            F.array_compact(F.transform(fingerprints, index_if_changed)), build_runs
        )

    return evaluate_once(_compute_fingerprints(words, window, gram), encode_runs)


def _match_fingerprints(
    sections: DataFrame, runs: Column, fingerprints: DataFrame, can_broadcast: bool
) -> DataFrame:
    """Return the runs that match the benchmark ``fingerprints``, with the words of their section.

    If the fingerprints can be broadcast, the corpus is not shuffled. Otherwise the runs are joined
    without their words, and the matches are then joined back to their sections.
    """
    section_runs = sections.withColumn("runs", runs).select(
        *sections.columns, F.inline_outer("runs")
    )
    if can_broadcast:
        return skew_safe_join(
            section_runs, fingerprints, "fingerprint", "document", can_broadcast
        )
    return (
        skew_safe_join(
            section_runs.drop("words"),
            fingerprints,
            "fingerprint",
            "document",
            can_broadcast,
        )
        .groupBy("document", "offset")
        .agg(F.collect_set(F.struct("first", "last", "lengths")).alias("hits"))
        .join(sections, ["document", "offset"])
        .select(*sections.columns, F.inline("hits"))
    )


def _expand_candidates(hits: DataFrame) -> DataFrame:
    """Expand each fingerprint match into all word spans that could equal a benchmark passage."""
    start = F.col("offset") + F.col("at")
    return (
        hits.withColumn("at", F.explode(F.sequence("first", "last")))
        .withColumn("length", F.explode("lengths"))
        .filter(F.col("at") + F.col("length") <= F.size("words"))
        .select(
            "document",
            start.alias("start"),
            (start + F.col("length")).alias("end"),
            F.array_join(F.slice("words", F.col("at") + 1, F.col("length")), " ").alias(
                "passage"
            ),
        )
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge a document's overlapping or adjacent matches into ``spans`` of ``n_hit`` words."""
    doc_window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("span", F.count_if("opens").over(doc_window))
        .groupBy("document", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("document")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )
