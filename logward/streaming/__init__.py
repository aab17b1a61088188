"""Continuous detectors on Structured Streaming.

Batch functions are reused inside ``foreachBatch``; the only stateful
pieces are the per-client request-gap state and the watermarked windows.
"""
