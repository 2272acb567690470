"""Test the manifest against an in-memory Merkle tree across layouts. Corruption in the copies is synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyarc.llm.jobs import build_integrity_report
from skyarc.llm.manifest import (
    PROOF_PLACEHOLDER,
    MerkleLayout,
    audit_copy,
    build_manifest,
    fold_proof,
    compute_merkle_root,
    get_sibling_digests,
    verify_copy,
)
from tests.llm import whole_tree
from tests.llm.support import DOCUMENT_SCHEMA, table

EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    (None, "", "", "", 0),
    (2**63 - 1, "É🙂 " * 300_000, "￮", "web", -1),
    (-5, "-", "🙂", None, 1),
    (3, "twice", "en", "web", 5),
    (3, "twice", "en", "web", 5),
    (3, "Same id", "en", "web", 7),
    (None, "no id", "en", "web", 5),
]


def lower_cased(row: tuple) -> tuple:
    return row[0], row[1] and row[1].lower(), *row[2:]


@pytest.mark.parametrize("fanout, superblock_levels", [(8, 3), (8, 1), (3, 2)])
def test_group_sizes_at_fanout_and_superblock_boundaries(
    spark, fanout, superblock_levels
):
    sizes = [1, 2, 3, 7, 8, 9, 10, 64, 65, 81, 82, 512, 513]
    languages = [f"lang{size}" for size in sizes for _ in range(size)]
    rows = [
        (i * 7919 % 10_007, "text" if i % 4 else "Text", lang, "web", 4)
        for i, lang in enumerate(languages)
    ]
    documents_df, copy_df = (
        table(spark, records, DOCUMENT_SCHEMA)
        for records in (rows, map(lower_cased, rows))
    )
    report_df = verify_copy(
        documents_df,
        copy_df,
        MerkleLayout(fanout=fanout, superblock_levels=superblock_levels),
    )
    report_df = report_df.withColumn(
        "proof", F.sha2(get_sibling_digests(F.col("proof")), 256)
    )
    assert sorted(report_df.collect()) == sorted(
        whole_tree.report(rows, lower_cased, fanout)
    )


def test_edge_case_rows(spark, any_limits):
    schema = (
        f"{DOCUMENT_SCHEMA}, digest string, tree string, position string, rank string"
    )
    documents_df = table(
        spark, [(*row, *["clash"] * 4) for row in EDGE_CASE_ROWS], schema
    )
    actual = build_integrity_report(
        documents_df, table(spark, map(lower_cased, EDGE_CASE_ROWS), DOCUMENT_SCHEMA)
    ).collect()
    assert Counter(actual) == Counter(whole_tree.report(EDGE_CASE_ROWS, lower_cased))
    assert sum(not row.verified for row in actual) == 2


def test_missing_row_fails_verification_and_extra_row_is_ignored(spark):
    intact, missing, extra = ((doc_id, "text", "en", "web", 4) for doc_id in range(3))
    report_df = verify_copy(
        table(spark, [intact, missing], DOCUMENT_SCHEMA),
        table(spark, [intact, extra], DOCUMENT_SCHEMA),
    )
    verdicts_df = report_df.selectExpr("doc_id", "folded_root IS NULL", "verified")
    assert sorted(verdicts_df.collect()) == [(0, False, True), (1, True, False)]


def test_stored_proof_verifies_row_independently(spark, tmp_path):
    documents_df = table(
        spark,
        [
            (doc_id, f"text {doc_id}", "ab"[doc_id % 2], "web", 6)
            for doc_id in range(40)
        ],
        DOCUMENT_SCHEMA,
    )
    build_manifest(documents_df).write.parquet(str(tmp_path / "manifest"))
    copy_df = documents_df.filter("doc_id IN (7, 8)").withColumn(
        "source", F.expr("IF(doc_id = 8, 'books', source)")
    )
    joined_df = copy_df.join(spark.read.parquet(str(tmp_path / "manifest")), "doc_id")
    is_intact = fold_proof(MerkleLayout().leaf, F.col("proof")) == F.col("root")
    assert sorted(joined_df.select("doc_id", is_intact).collect()) == [
        (7, True),
        (8, False),
    ]


def test_proof_without_placeholder_is_rejected(spark):
    entry = build_manifest(
        table(
            spark,
            [(doc_id, "text", "en", "web", 4) for doc_id in range(2)],
            DOCUMENT_SCHEMA,
        )
    ).first()
    filled_proof = [step.replace(PROOF_PLACEHOLDER, entry.leaf) for step in entry.proof]
    root_cols = [
        fold_proof(F.lit(leaf), F.lit(proof))
        for leaf, proof in [(entry.leaf, entry.proof), ("0" * 64, filled_proof)]
    ]
    assert spark.range(1).select(*root_cols).first() == (entry.root, None)


def test_merkle_root_matches_reference_tree(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, "text", "en" if doc_id > 20 else f"lang{doc_id}", "web", 4)
            for doc_id in range(10, 110)
        ),
    ]
    expected_root = whole_tree.report(rows, lower_cased)[0][3]
    assert (
        compute_merkle_root(
            table(spark, rows, DOCUMENT_SCHEMA), MerkleLayout(superblock_levels=1)
        )
        == expected_root
    )
    assert compute_merkle_root(table(spark, [], DOCUMENT_SCHEMA)) is None


def test_audit_requires_only_manifest_and_root(spark):
    missing, modified, duplicated, forged = (
        (doc_id, "Text", "en", "web", 4) for doc_id in range(10, 14)
    )
    manifest_df = build_manifest(
        table(
            spark,
            [*EDGE_CASE_ROWS, missing, modified, duplicated, forged],
            DOCUMENT_SCHEMA,
        )
    )
    tampered_manifest_df = manifest_df.replace(
        whole_tree.leaf(forged), whole_tree.leaf(lower_cased(forged)), "leaf"
    )
    copy_rows = [
        *EDGE_CASE_ROWS,
        lower_cased(modified),
        duplicated,
        duplicated,
        lower_cased(forged),
    ]
    copy_df = table(
        spark,
        [(*row, "clash", "clash") for row in copy_rows],
        f"{DOCUMENT_SCHEMA}, leaf string, sound string",
    )
    expected = {
        **{
            row: (count, count, "intact")
            for row, count in Counter(EDGE_CASE_ROWS).items()
        },
        missing: (1, 0, "missing"),
        modified: (1, 0, "missing"),
        lower_cased(modified): (0, 1, "unlisted"),
        duplicated: (1, 2, "repeated"),
        lower_cased(forged): (0, 1, "forged"),
    }
    actual = audit_copy(
        copy_df, tampered_manifest_df, manifest_df.first().root
    ).collect()
    assert Counter(actual) == Counter(
        (row[0], whole_tree.leaf(row), *outcome) for row, outcome in expected.items()
    )
    assert audit_copy(copy_df.limit(0), manifest_df.limit(0), None).collect() == []


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    row = (1, "text", None, "web", 4)
    assert build_manifest(table(spark, [row], DOCUMENT_SCHEMA)).collect() == [
        (1, *[whole_tree.leaf(row)] * 3, [])
    ]
    assert (
        build_integrity_report(*[table(spark, [], DOCUMENT_SCHEMA)] * 2).collect() == []
    )


def test_rejects_fanout_below_two():
    with pytest.raises(ValueError, match="two nodes"):
        MerkleLayout(fanout=1)
