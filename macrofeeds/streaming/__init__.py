"""Incremental jobs: each run processes the input files that have arrived since the previous run.

Late data must never be dropped, so there are no watermarks, and state is kept in the output tables
rather than in an unbounded state store. Every write is idempotent: it either inserts only missing
keys or upserts the latest row per key. Replaying a micro-batch therefore has no effect, and a job
interrupted between two writes can safely repeat them.
"""
