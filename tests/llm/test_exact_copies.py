"""Test exact deduplication against an in-memory reference that groups by normalised text."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyarc.llm.exact_copies import drop_exact_duplicates, find_exact_duplicates, sha256
from tests.llm.support import TEXT_SCHEMA, assert_no_python_or_cross_joins, table
from tests.support.compare import assert_same_rows, drop_columns
from tests.support.data import collect_rows

LONG_TEXT = "word " * 100_000
ROWS = [
    *enumerate(
        [
            "a b",
            "a \t\r\n\v\fb",
            "a\nb",
            " a b",
            "A b",
            "a\u00a0b",
            None,
            "",
            " ",
            "\n\n",
        ]
    ),
    (20, LONG_TEXT + "x"),
    (21, LONG_TEXT + "y"),
    (22, LONG_TEXT + " x"),
    (30, "listed twice"),
    (30, "listed twice"),
    (30, "listed  twice"),
    (30, "same id, other text"),
    (None, "a b"),
    (None, "nameless"),
    *((doc_id, "a third of all rows") for doc_id in range(500, 100, -1)),
]


def expected_verdicts() -> list[dict]:
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    return [
        {
            "doc_id": doc_id,
            "keep_id": (keep_id := min(set(ids) - {None}, default=None)),
            "group_size": len(ids),
            "kept": doc_id == keep_id,
            "digest": hashlib.sha256(content.encode()).hexdigest(),
        }
        for content, ids in groups.items()
        for doc_id in ids
    ]


@pytest.fixture
def documents(spark):
    rows = [(*row, "clash", "clash", "clash") for row in ROWS]
    return table(
        spark, rows, f"{TEXT_SCHEMA}, digest string, row string, original string"
    ).repartition(7)


def test_verdicts_match_reference(documents, any_limits, capsys):
    verdicts_df = find_exact_duplicates(documents, salts=3)
    assert_same_rows(collect_rows(verdicts_df), expected_verdicts())
    assert_no_python_or_cross_joins(verdicts_df, capsys)


def test_hash_collisions_do_not_merge_distinct_texts(documents):
    verdicts_df = find_exact_duplicates(
        documents, digest=lambda content: F.left(sha256(content), F.lit(1))
    )
    assert_same_rows(
        drop_columns(collect_rows(verdicts_df), "digest"),
        drop_columns(expected_verdicts(), "digest"),
    )


def test_keeps_one_unmodified_row_per_group(documents):
    deduplicated_df = drop_exact_duplicates(documents)
    assert (
        deduplicated_df.columns == documents.columns
        and deduplicated_df.exceptAll(documents).isEmpty()
    )
    expected_keys = {(row["digest"], row["keep_id"]) for row in expected_verdicts()}
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id")),
        [{"doc_id": doc_id} for _, doc_id in expected_keys],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_exact_duplicates(table(spark, [])).collect()
        == drop_exact_duplicates(table(spark, [])).collect()
        == []
    )
