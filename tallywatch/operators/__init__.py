"""Reusable DataFrame transformations. Time is always passed in, never read from the system clock."""
