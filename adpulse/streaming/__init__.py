"""Structured Streaming jobs: each micro-batch is validated and reported on its own.

Reports are appended as per-batch partial counts (no state between batches, no
watermark, so late events are never dropped: they add a row for their own hour). Each
batch is parsed once and reused by every output of the job.
"""
