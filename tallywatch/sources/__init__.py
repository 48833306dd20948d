"""Readers for event tables, raw export lines and user-supplied SQL."""
