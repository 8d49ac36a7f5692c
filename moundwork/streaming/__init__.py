"""Structured Streaming jobs.

Rows can arrive weeks late and must still be processed, so none are dropped by a watermark. State that
never expires doesn't belong in executor memory, so each job persists it in stored tables, and a micro-batch
rewrites only the affected partitions.
"""
