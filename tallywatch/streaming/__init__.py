"""Structured Streaming versions of the jobs.

Each job is a small class bound to an output folder: ``start`` takes the input streams and returns
the running query, and ``read`` returns the output written so far. Checkpoints are stored in the
same folder, so a restarted job resumes where it left off.
"""
