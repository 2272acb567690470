"""DataFrame helpers shared by the corpus operators. None of them runs Python on an executor."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyarc.operators.relational import union_by_name, aggregate_by
from skyarc.plans.limits import parallelism
from skyarc.plans.staging import Staged, lookup, stage


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer does not inline it into downstream filters."""
    return F.explode(F.array(expr))


def row_key(id_column: str = "doc_id", content_column: str = "text") -> Column:
    """Build a compact, non-null join key, ``row``, that distinguishes rows with the same id but different content."""
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(content_column).alias("content")
    ).alias("row")


def pack_rows(df: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all columns in the struct ``original``, avoiding name clashes with working columns."""
    return df.select(key, F.struct("*").alias("original"))


def unpack_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``original`` struct and append ``extra_columns``, which replace any fields with the same names."""
    field_names = [
        name
        for name in df.schema["original"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(F.col("original")[name].alias(name) for name in field_names), *extra_columns
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small parameter table embedded in the query plan as a literal."""
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>"))
    )


def join_salted(
    left: DataFrame, right: Staged, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``left`` to ``right`` on ``key``, handling key skew in ``left``.

    ``right`` is broadcast if it is small. Otherwise ``left`` is salted, and each right row is replicated only to the
    salts that occur with its key. ``left`` is then read twice, so stage it first if it is expensive to compute.
    """
    if right.is_small:
        return left.join(right.lookup, key, how)
    salted = left.withColumn(
        "_salt",
        F.pmod(F.xxhash64(*left.columns), F.lit(parallelism(left.sparkSession))),
    )
    replicated = salted.select(key, "_salt").distinct().join(right.frame, key)
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def stage_if_large(source: Staged, derived: DataFrame) -> Staged:
    """Wrap ``derived``, a filter or aggregate of ``source``, staging and measuring it only if ``source`` is large."""
    return replace(source, frame=derived) if source.is_small else stage(derived)


def keep_one_per_group(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked as kept in ``keep_flags`` (``row, group, kept``), deduplicated to one per group."""
    dropped_keys = lookup(keep_flags.filter("NOT kept").select("row"))
    rows = pack_rows(documents, row_key()).join(dropped_keys, "row", "left_anti")
    kept_keys = keep_flags.filter("kept").drop("kept")
    tied_groups = stage(
        aggregate_by(kept_keys, ["group"], tied="count(1) > 1").filter("tied")
    )
    if tied_groups.rows:
        tied_keys = lookup(kept_keys.distinct().join(tied_groups.lookup, "group"))
        rows = union_by_name(
            [
                rows.join(tied_keys, "row", "left_anti"),
                rows.join(tied_keys, "row").dropDuplicates(["group"]),
            ]
        )
    return rows.select("original.*")
