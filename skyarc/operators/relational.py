"""Helpers for common DataFrame operations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyarc.plans.limits import parallelism


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by SQL expressions and compute named SQL aggregates."""
    grouped = rows.groupBy(*(F.expr(key) for key in keys))
    return grouped.agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def blocked_cross_join(probes: DataFrame, rows: DataFrame) -> DataFrame:
    """Cross join ``probes`` with ``rows``. Use only when the result requires the full Cartesian product.

    Rows are hashed into blocks and each probe is replicated to every block, so neither side has to fit in one task.
    """
    num_blocks = parallelism(rows.sparkSession)
    bucketed = rows.withColumn(
        "_block", F.pmod(F.hash(*rows.columns), F.lit(num_blocks))
    )
    return (
        probes.selectExpr("*", f"explode(sequence(0, {num_blocks - 1})) AS _block")
        .join(bucketed, "_block")
        .drop("_block")
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return spark.sql(
        f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>)) WHERE false"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
