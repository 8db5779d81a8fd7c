"""Structured Streaming jobs that update tables incrementally.

A row arriving weeks late can invalidate a flag, and a single group can be very large. Most of these
jobs therefore keep their state in partitioned tables rather than in per-key executor state, and
apply the batch operators to the data affected by each micro-batch.
"""
