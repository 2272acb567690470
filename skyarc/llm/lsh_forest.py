"""Generate candidate pairs with an LSH forest (Bawa, Condie and Ganesan, 2005), using sorts and window functions.

Each tree sorts the MinHash signatures starting at a different word of four labels. Documents that agree on that word
share a *root* bucket, and the next word is their *branch* within it. A *region* is the shortest prefix that holds at
most ``region_size`` documents, so the depth adapts to the local density of the tree. A document's candidates are its
neighbours in the region, and always the adjacent document, with which it has the longest common prefix.

A root with more than ``region_size`` documents is oversized (``crowded``). Its documents are also paired with its
*pivot*: the member with the largest total bucket size across all trees, and therefore the most representative one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.llm.frames import join_salted
from skyarc.llm.shingles import LABEL_BITS, LABELS_PER_WORD
from skyarc.operators.relational import aggregate_by
from skyarc.plans.staging import stage

# Documents that share fewer roots than this are treated as dissimilar.
MIN_SHARED_ROOTS = 2
_SORT_GROUP_SIZE = 512


@dataclass(frozen=True)
class LshForest:
    """LSH forest output. Two documents with enough shared roots are a ``certain`` candidate or share an oversized root.

    ``involved`` has the ``doc_id`` of every document in the other two DataFrames. ``candidates`` pairs a ``doc_id``
    with a more representative ``partner``; ``best`` flags each document's pair with the longest common prefixes across
    all trees, and ``certain`` flags pairs that collided in a root that is not oversized. ``crowded`` has the
    ``pivot, root, tree, doc_id`` of leaves in oversized roots.
    """

    involved: DataFrame
    candidates: DataFrame
    crowded: DataFrame


def build_lsh_forest(signatures: DataFrame, region_size: int) -> LshForest:
    """Index ``doc_id, signature`` rows. Output size is linear in the document count, regardless of bucket skew."""
    leaves = _find_colliding_leaves(signatures)
    doc_stats = aggregate_by(
        leaves,
        ["doc_id"],
        roots="count(1)",
        pull="sum(size)",
        crowded=f"count_if(size > {region_size})",
    )
    members = stage(
        doc_stats.filter(F.col("roots") >= MIN_SHARED_ROOTS).selectExpr(
            "doc_id", "struct(pull, doc_id, crowded) AS member"
        )
    )
    leaves = leaves.join(members.lookup, "doc_id")

    overflow_leaves = leaves.filter(F.col("size") > region_size).filter(
        F.col("member.crowded") >= MIN_SHARED_ROOTS
    )
    pivots = stage(
        aggregate_by(overflow_leaves, ["root"], other="max(struct(member, branch))")
    )
    pivot_pairs = stage(
        join_salted(overflow_leaves, pivots, "root").drop("doc_id"), as_table=True
    ).frame

    collisions = (
        _pair_neighbours(leaves, region_size)
        .unionByName(pivot_pairs.drop("root", "tree"))
        .filter("member != other.member")
    )
    return LshForest(
        involved=members.lookup.select("doc_id"),
        candidates=stage(
            _select_candidates(collisions, region_size), as_table=True
        ).frame,
        crowded=pivot_pairs.selectExpr(
            "other.member.doc_id AS pivot", "root", "tree", "member.doc_id"
        ),
    )


def _find_colliding_leaves(signatures: DataFrame) -> DataFrame:
    """Return ``doc_id, root, branch`` and the root's ``size`` for each ``tree`` where a document shares its root."""
    leaves = signatures.selectExpr(
        "doc_id", "signature", "posexplode(signature) AS (tree, labels)"
    ).selectExpr(
        "doc_id",
        "tree",
        "xxhash64(tree, labels) AS root",
        "signature[(tree + 1) % size(signature)] AS branch",
    )
    root_sizes = stage(
        aggregate_by(leaves, ["root"], size="count(1)").filter("size > 1")
    )
    return stage(join_salted(leaves, root_sizes, "root"), as_table=True).frame


def _pair_neighbours(leaves: DataFrame, region_size: int) -> DataFrame:
    """Pair each leaf with the next in sort order and with the rest of its region. Large roots are salted to limit skew."""
    window_spec = "PARTITION BY root, salt ORDER BY branch, doc_id"
    overflow_prefix_length = _common_prefix_length("branch", "beyond")
    with_neighbours = (
        leaves.selectExpr(
            "*",
            f"pmod(xxhash64(root, doc_id), ceil(size / {_SORT_GROUP_SIZE + region_size})) AS salt",
        )
        .selectExpr("*", f"lead(branch, {region_size}) OVER ({window_spec}) AS beyond")
        .selectExpr(
            "*",
            # A prefix is oversized if and only if it is shared by two leaves that are region_size rows apart.
            f"coalesce(max({overflow_prefix_length}) OVER ({window_spec} ROWS {region_size} PRECEDING) + 1, 0) AS depth",
            f"collect_list(struct(member, branch)) OVER ({window_spec} ROWS BETWEEN 1 FOLLOWING AND {region_size} FOLLOWING)"
            " AS next",
        )
    )
    in_region = f"{_common_prefix_length('branch', 'leaf.branch')} >= depth"
    return with_neighbours.selectExpr(
        "size",
        "member",
        "branch",
        f"explode(filter(next, (leaf, place) -> place = 0 OR {in_region})) AS other",
    )


def _select_candidates(collisions: DataFrame, region_size: int) -> DataFrame:
    pairs = aggregate_by(
        collisions,
        [
            "least(member, other.member).doc_id AS doc_id",
            "greatest(member, other.member).doc_id AS partner",
        ],
        labels=f"sum({LABELS_PER_WORD} + {_common_prefix_length('branch', 'other.branch')})",
        met=f"count_if(size <= {region_size})",
        maybe_met="max(least(member.crowded, other.member.crowded))",
    )
    return (
        pairs.filter(F.col("met") + F.col("maybe_met") >= MIN_SHARED_ROOTS)
        .selectExpr(
            "doc_id",
            "partner",
            "row_number() OVER (PARTITION BY doc_id ORDER BY labels DESC, partner) = 1 AS best",
            "met > 0 AS certain",
        )
        .filter("best OR certain")
    )


def _common_prefix_length(left: str, right: str) -> str:
    """Return a SQL expression for the number of leading labels that two signature words have in common."""
    return " + ".join(
        f"int(shiftrightunsigned({left} ^ {right}, {shift}) = 0)"
        for shift in range(0, 64, LABEL_BITS)
    )
