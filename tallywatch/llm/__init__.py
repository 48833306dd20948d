"""Operators that prepare a text corpus for language model training.

Each operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise, it returns one row per input row, returns an empty result for empty input,
treats null text as an empty string, and overwrites input columns that share a name with an output
column. Documents are never split, so task memory scales with the longest document.

Nothing else in the library depends on this package.
"""
