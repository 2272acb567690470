"""Structured Streaming jobs that keep stored tables up to date, with exactly-once semantics across restarts.

Rows can arrive months late and must still be processed, so no stream sets a watermark.
"""
