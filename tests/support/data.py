"""Helpers for accessing a directory of input tables from Spark, DuckDB and plain Python."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from skyarc.plans import limits
from skyarc.schemas import TABLES
from skyarc.sources.tables import read_table

# Disable broadcasts, treat keys with a few dozen rows as hot keys, and use a session time zone far from UTC.
LOW_LIMITS_CONF = {
    limits.TASK_ROWS: "25",
    limits.BROADCAST_BYTES: "-1",
    limits.LISTED_CODES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
