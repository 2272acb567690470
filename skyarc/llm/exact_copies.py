"""Exact deduplication with skew-safe aggregation, using only built-in Spark functions.

Texts are deduplicated per input partition, then per salted digest group, then globally. Every step groups by the
full content as well as its digest, so a hash collision never merges two different texts, and no step shuffles all
duplicates of a text to one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyarc.llm.frames import join_salted, keep_one_per_group, row_key
from skyarc.operators.relational import aggregate_by
from skyarc.plans.staging import stage

# Matches any run of ASCII whitespace except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"

Digest = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest as lowercase hexadecimal."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    documents: DataFrame, *, salts: int = 256, digest: Digest = sha256
) -> DataFrame:
    """Group documents (``doc_id, text``) whose texts match after collapsing ASCII whitespace runs to one space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept``
    and the ``digest`` of the normalised text. ``salts`` is the number of tasks that one group's partial aggregates
    are spread across.

    Null text is treated as empty, and texts of any length are compared in full. A null id is kept only if every id
    in its group is null. Duplicate rows all count towards ``group_size`` and get the same result. Other columns are
    ignored, and empty input returns no rows.
    """
    return _mark_duplicates(documents, salts, digest).drop("row")


def drop_exact_duplicates(documents: DataFrame, *, salts: int = 256) -> DataFrame:
    """Keep exactly one row per :func:`find_exact_duplicates` group, with all its columns unchanged."""
    marked = _mark_duplicates(documents, salts, sha256)
    return keep_one_per_group(
        documents, marked.selectExpr("row", "struct(digest, keep_id) AS group", "kept")
    )


def _mark_duplicates(documents: DataFrame, salts: int, digest: Digest) -> DataFrame:
    content = F.regexp_replace(
        F.coalesce("text", F.lit("")), _IRREGULAR_WHITESPACE, " "
    )
    texts = documents.select(row_key(), content.alias("content")).withColumn(
        "digest", digest(F.col("content"))
    )

    by_digest = aggregate_by(
        _winners(texts, salts),
        ["digest"],
        keep_id="min(keep_id)",
        group_size="sum(group_size)",
        contents="count(1)",
    )
    duplicate_groups = stage(
        by_digest.filter("group_size > 1"), collisions="count_if(contents > 1)"
    )

    # Without a collision the digest alone is a sufficient join key, which avoids shuffling the text again.
    members = join_salted(
        stage(texts.drop("content")).frame, duplicate_groups, "digest", "left"
    )
    members = members.filter("contents IS NULL OR contents = 1").drop("contents")
    if duplicate_groups.observed["collisions"]:
        colliding = texts.join(
            duplicate_groups.lookup.filter("contents > 1"), "digest", "left_semi"
        )
        members = members.unionByName(
            colliding.join(_winners(colliding, salts), ["digest", "content"]).drop(
                "content"
            )
        )

    return members.selectExpr(
        "row",
        "row.id AS doc_id",
        "coalesce(keep_id, row.id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id, row.id) <=> row.id AS kept",
        "digest",
    )


def _winners(texts: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct content: ``digest, content, keep_id, group_size``."""
    # Each partition has a single salt, so map-side aggregation deduplicates it before the shuffle.
    salted = texts.withColumn("salt", F.spark_partition_id() % salts)
    partial_groups = aggregate_by(
        salted,
        ["digest", "salt", "content"],
        keep_id="min(row.id)",
        group_size="count(1)",
    )
    return aggregate_by(
        partial_groups,
        ["digest", "content"],
        keep_id="min(keep_id)",
        group_size="sum(group_size)",
    )
