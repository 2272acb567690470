"""Parquet scan optimizations: data-skipping layouts, key filter pushdown, and aggregates from footer statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from skyarc.plans.limits import pushed_keys, row_group_rows
from skyarc.plans.staging import Staged

# One lookup in a thousand reads a row group unnecessarily. The Bloom filter costs about two bytes per distinct key.
_FALSE_POSITIVE_RATE = 0.001


@dataclass(frozen=True)
class Layout:
    """A file layout that lets scans skip row groups.

    Rows are globally sorted by the ``clustered_by`` columns, so each row group covers a narrow range of their values.
    The ``bloom_filters`` columns are not clustered by that sort, so they get a Bloom filter per row group instead.
    """

    clustered_by: Sequence[str] = ()
    bloom_filters: Sequence[str] = ()

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` configured with this layout."""
        writer = df.write
        if self.clustered_by:
            writer = df.orderBy(*self.clustered_by).write
            writer.option(
                "parquet.block.row.count.limit", row_group_rows(df.sparkSession)
            )
        for column in self.bloom_filters:
            # Parquet omits the Bloom filter for dictionary-encoded columns and reads the larger dictionary instead.
            writer.option(f"parquet.enable.dictionary#{column}", False)
            writer.option(f"parquet.bloom.filter.enabled#{column}", True)
            writer.option(f"parquet.bloom.filter.fpp#{column}", _FALSE_POSITIVE_RATE)
            writer.option("parquet.bloom.filter.adaptive.enabled", True)
        return writer


def push_down_keys(
    df: DataFrame, column: str, keys: Staged, key_cols: Sequence[str] = ()
) -> DataFrame:
    """Push the join ``keys`` down to the scan as an IN filter, if there are few enough of them.

    ``column`` is matched against the values in the ``key_cols`` of ``keys``, by default the column of the same name.
    """
    if keys.rows > pushed_keys(df.sparkSession):
        return df
    values = {
        value
        for key in keys.compact.select(*key_cols or [column]).collect()
        for value in key
    } - {None}
    return df.filter(F.col(column).isin(sorted(values)))


def max_from_statistics(
    spark: SparkSession, paths: Sequence[str], schema: str, column: str
) -> int | None:
    """Return the maximum of a non-null integer column from footer statistics, or None if the files have no rows.

    Spark looks up statistics by position, so ``schema`` must match the files' column order.
    """
    return (
        _aggregate_pushdown_session(spark)
        .read.schema(schema)
        .parquet(*paths)
        .agg(F.max(column))
        .first()[0]
    )


@lru_cache(maxsize=8)
def _aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Enable aggregate pushdown, which needs the V2 Parquet source, in a cloned session to isolate other scans."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set("spark.sql.sources.useV1SourceList", "")
    cloned_session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return cloned_session
