"""Time-based train/test split."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame


def split_at(segments: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split segments into those that take off before 00:00 UTC on ``cutoff`` and those that take off at or after it."""
    cutoff_ts = f"TIMESTAMP_LTZ '{cutoff.isoformat()} 00:00:00Z'"
    return segments.filter(f"takeoff_time < {cutoff_ts}"), segments.filter(
        f"takeoff_time >= {cutoff_ts}"
    )
