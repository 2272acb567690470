"""Build a Merkle manifest of a dataset: a single root digest and an inclusion proof for each document.

Each row is a *leaf*. The leaves of a group are sorted by id and hashed ``fanout`` at a time, level by level, until one
node remains: the group's *subroot*. The subroots are sorted by group and hashed the same way to produce the *root*.
Digests are SHA-256 in lowercase hexadecimal, and a parent is the hash of its children's concatenated hex digests.

A *proof* has one entry per level: the sibling digests on the path from the leaf, with ``*`` as a placeholder for the
path node. *Folding* a proof replaces each ``*`` with the digest from the level below, and reproduces the root only for
the original leaf.

Each tree is partitioned into *superblocks*, subtrees of a few levels whose roots are the nodes of the next tier. In
the top-down pass, each superblock is cogrouped with the only external row it needs: the proof of its root. One UDF
call then rebuilds the inner levels, concatenates the inner and outer proofs and folds them. No task holds more than
one superblock at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from skyarc.llm.frames import join_salted
from skyarc.operators.ordered import with_rank_by_ranges
from skyarc.operators.relational import union_by_name, aggregate_by
from skyarc.plans.limits import repartition_across_cores
from skyarc.plans.staging import Staged, stage

PROOF_PLACEHOLDER = "*"

_DIGEST_LENGTH = 64
_NODE_SCHEMA = (
    "tree string, position bigint, digest string, label string, presented string"
)
_PROOF_SCHEMA = f"{_NODE_SCHEMA}, proof array<string>, subroot string, root string, folded_root string"


@dataclass(frozen=True)
class MerkleLayout:
    """Tree configuration: the ``fields`` hashed into a leaf, the ``group`` column and the ``fanout`` of each node.

    ``superblock_levels`` sets how many levels one UDF call processes and does not affect the result.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    fanout: int = 8
    superblock_levels: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.superblock_levels < 1:
            raise ValueError(
                "A run needs two nodes or more, and a superblock one level or more."
            )

    @property
    def leaf(self) -> Column:
        """The row digest. Each field is encoded as ``<UTF-8 length>:<value>``, or as ``-`` if null."""
        values = [F.col(field).cast("string") for field in self.fields]
        prefixed = (
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
            for value in values
        )
        return F.sha2(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in prefixed)), 256
        )


def build_manifest(
    documents: DataFrame, layout: MerkleLayout = MerkleLayout()
) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    Null and empty fields hash differently, and texts are never truncated. Groups are sorted by their UTF-8 bytes.
    The null group sorts first, as does a null id within its group. Ties on id are broken by leaf digest, and each
    duplicate row gets its own leaf. A single row is its own root and has an empty proof. Other columns are ignored.
    An empty input has no root and returns no rows.
    """
    leaves = _build_leaves(documents, layout).withColumn(
        "presented", F.lit(None).cast("string")
    )
    return _build_manifest_from_leaves(leaves, layout).drop("folded_root")


def verify_copy(
    documents: DataFrame, copy: DataFrame, layout: MerkleLayout = MerkleLayout()
) -> DataFrame:
    """Return the manifest of ``documents`` with ``folded_root`` and ``verified`` for each matching row in ``copy``.

    An identical row is matched if one exists. Otherwise the match is a row with the same id that is not in
    ``documents``, choosing the smallest leaf if there are several. A document missing from the copy has a null folded
    root and is not verified. Rows found only in the copy are not reported. Nulls and duplicates are handled as in
    :func:`build_manifest`.
    """
    leaves = stage(_build_leaves(documents, layout)).frame
    combined = union_by_name(
        [leaves.selectExpr("*", "true AS original"), _build_leaves(copy, layout)]
    )
    versions = aggregate_by(
        combined,
        ["struct(doc_id) AS id", "digest"],
        originals="count(original)",
        seen="count(1)",
    )
    mismatches = stage(versions.where("originals IN (0, seen)")).frame
    substitutes = aggregate_by(
        mismatches.where("originals = 0"), ["id"], instead="min(digest)"
    )
    replaced = (
        mismatches.where("originals > 0")
        .join(substitutes, "id", "left")
        .select("digest", "originals", "instead")
    )
    presented = join_salted(leaves, stage(replaced), "digest", "left").selectExpr(
        *leaves.columns, "IF(originals IS NULL, digest, instead) AS presented"
    )
    return _build_manifest_from_leaves(presented, layout).selectExpr(
        "*", "folded_root <=> root AS verified"
    )


def compute_merkle_root(
    documents: DataFrame, layout: MerkleLayout = MerkleLayout()
) -> str | None:
    """Return the same root as :func:`build_manifest` without computing proofs, or ``None`` for an empty input."""
    trees = _MerkleTrees(layout.fanout, layout.superblock_levels)
    subroots = trees.tops(
        _with_position(_build_leaves(documents, layout), "doc_id", "digest")
    )
    root = trees.tops(
        _with_position(
            subroots.selectExpr("'' AS tree", "digest", "tree AS label"), "label"
        )
    ).first()
    return root.digest if root else None


def audit_copy(
    copy: DataFrame,
    manifest: DataFrame,
    root: str | None,
    layout: MerkleLayout = MerkleLayout(),
) -> DataFrame:
    """Audit a received ``copy`` against its stored ``manifest``, trusting only the ``root``.

    Returns each distinct ``doc_id`` and ``leaf`` in either table, with its count of valid manifest entries
    (``listed``), its count in the copy (``held``) and a ``status``: ``intact``, ``missing``, ``repeated``,
    ``unlisted``, or ``forged`` if any of its proofs fails to reproduce the root. A modified row is therefore reported
    as missing in its old version and unlisted in its new one. A row deleted from both tables, or duplicated in both,
    can only be detected by running :func:`compute_merkle_root` on the copy.

    Nulls and duplicates are handled as in :func:`build_manifest`. Two empty inputs return no rows.
    """
    is_valid = fold_proof(F.col("leaf"), F.col("proof")) == F.lit(root)
    entries = manifest.select(
        "doc_id", "leaf", F.coalesce(is_valid, F.lit(False)).alias("sound")
    )
    versions = aggregate_by(
        union_by_name([entries, copy.select("doc_id", layout.leaf.alias("leaf"))]),
        ["doc_id", "leaf"],
        listed="count_if(sound)",
        held="count_if(sound IS NULL)",
        forged="count_if(NOT sound)",
    )
    status = """CASE
        WHEN forged > 0 THEN 'forged'
        WHEN listed = 0 THEN 'unlisted'
        WHEN held < listed THEN 'missing'
        WHEN held > listed THEN 'repeated'
        ELSE 'intact' END"""
    return versions.selectExpr("* EXCEPT (forged)", f"{status} AS status")


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its stored proof, to verify a row without the rest of the dataset.

    Returns null if a proof entry has no placeholder at a digest boundary, since such a proof would match any leaf.
    """

    def hash_parent(node: Column, entry: Column) -> Column:
        has_placeholder = F.instr(entry, PROOF_PLACEHOLDER) % _DIGEST_LENGTH == 1
        return F.when(
            has_placeholder,
            F.sha2(F.replace(entry, F.lit(PROOF_PLACEHOLDER), node), 256),
        )

    return F.aggregate(proof, leaf, hash_parent)


def get_sibling_digests(proof: Column) -> Column:
    """Concatenate the sibling digests of a proof, level by level and from left to right."""
    return F.replace(F.array_join(proof, ""), F.lit(PROOF_PLACEHOLDER))


def _build_leaves(documents: DataFrame, layout: MerkleLayout) -> DataFrame:
    return documents.select(
        F.col(layout.group).cast("string").alias("tree"),
        "doc_id",
        layout.leaf.alias("digest"),
    )


def _build_manifest_from_leaves(leaves: DataFrame, layout: MerkleLayout) -> DataFrame:
    trees = _MerkleTrees(layout.fanout, layout.superblock_levels)

    def build_root_proof(root: DataFrame) -> DataFrame:
        empty_proof = "CAST(array() AS array<string>) AS proof"
        return root.selectExpr(
            "tree", "position", empty_proof, "string(NULL) AS subroot", "digest AS root"
        )

    def build_subroot_proofs(subroots: DataFrame) -> DataFrame:
        root_tree = subroots.selectExpr(
            "'' AS tree", "digest", "tree AS label", "presented"
        )
        proofs = trees.proven(_with_position(root_tree, "label"), build_root_proof)
        return proofs.selectExpr(
            "label AS tree", "0L AS position", "proof", "digest AS subroot", "root"
        )

    # Cast ids to strings, since pandas would convert an integer column containing nulls to floats.
    nodes = _with_position(leaves, "doc_id", "digest").selectExpr(
        "* EXCEPT (doc_id)", "string(doc_id) AS label"
    )
    doc_id = F.col("label").cast(leaves.schema["doc_id"].dataType).alias("doc_id")
    proofs = trees.proven(nodes, build_subroot_proofs)
    return proofs.select(
        doc_id, F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root"
    )


def _with_position(nodes: DataFrame, *order_by: str) -> DataFrame:
    return with_rank_by_ranges(nodes, ["tree"], order_by).selectExpr(
        *nodes.columns, "rank - 1 AS position"
    )


@dataclass(frozen=True)
class _MerkleTrees:
    """Builds Merkle trees tier by tier. Nodes are ``_NODE_SCHEMA`` rows with a 0-based ``position`` per ``tree``."""

    fanout: int
    superblock_levels: int

    def proven(
        self, nodes: DataFrame, prove_roots: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Add a proof to every node. ``prove_roots`` supplies the root proofs once each tree is reduced to one node."""
        tier = self._next_tier(nodes)
        outer_proofs = (
            self.proven(tier.frame, prove_roots)
            if tier.observed["last"]
            else prove_roots(tier.frame)
        )
        outer_proofs = outer_proofs.selectExpr(
            "tree", "position AS superblock", "proof", "subroot", "root"
        )
        return (
            self._superblocks(nodes)
            .cogroup(
                repartition_across_cores(outer_proofs, "tree", "superblock").groupBy(
                    "tree", "superblock"
                )
            )
            .applyInPandas(
                lambda block, block_root: self._finish(block, block_root.iloc[0]),
                _PROOF_SCHEMA,
            )
        )

    def tops(self, nodes: DataFrame) -> DataFrame:
        """Return the root node of each tree."""
        tier = self._next_tier(nodes)
        return self.tops(tier.frame) if tier.observed["last"] else tier.frame

    def _next_tier(self, nodes: DataFrame) -> Staged:
        block_roots = self._superblocks(
            nodes.select("tree", "position", "digest")
        ).applyInPandas(lambda block: self._top(block), _NODE_SCHEMA)
        return stage(block_roots, last="max(position)")

    def _superblocks(self, nodes: DataFrame) -> GroupedData:
        keyed_nodes = nodes.selectExpr(
            "*", f"position DIV {self.fanout**self.superblock_levels} AS superblock"
        )
        return repartition_across_cores(keyed_nodes, "tree", "superblock").groupBy(
            "tree", "superblock"
        )

    def _top(self, block: pd.DataFrame) -> pd.DataFrame:
        (digest,) = self._levels(block.sort_values("position"))[-1]
        block_root = (
            block[["tree", "superblock"]]
            .head(1)
            .rename(columns={"superblock": "position"})
        )
        return block_root.assign(digest=digest, label=None, presented=None)

    def _finish(self, block: pd.DataFrame, block_root: pd.Series) -> pd.DataFrame:
        block = block.sort_values("position", ignore_index=True)
        proofs = [list(block_root.proof)]
        for level in reversed(self._levels(block)[:-1]):
            proofs = [
                [
                    "".join(
                        [*siblings[:index], PROOF_PLACEHOLDER, *siblings[index + 1 :]]
                    ),
                    *parent_proof,
                ]
                for siblings, parent_proof in zip(self._runs(level), proofs)
                for index in range(len(siblings))
            ]
        folded_roots = [
            _compute_root_from_proof(leaf, proof) if pd.notna(leaf) else None
            for leaf, proof in zip(block.presented, proofs)
        ]
        return block.drop(columns="superblock").assign(
            proof=pd.Series(proofs),
            subroot=block_root.subroot,
            root=block_root.root,
            folded_root=folded_roots,
        )

    def _levels(self, block: pd.DataFrame) -> list[list[str]]:
        """Return a superblock's digests by level, bottom level first.

        Only the first superblock can contain an entire tree, so only that one may stop before reaching full height.
        """
        min_height = self.superblock_levels if block.superblock.iloc[0] else 0
        levels = [block.digest.tolist()]
        while len(levels[-1]) > 1 or len(levels) <= min_height:
            levels.append(
                [_hash("".join(siblings)) for siblings in self._runs(levels[-1])]
            )
        return levels

    def _runs(self, level: list[str]) -> list[list[str]]:
        return [
            level[start : start + self.fanout]
            for start in range(0, len(level), self.fanout)
        ]


def _compute_root_from_proof(leaf: str, proof: list[str]) -> str:
    return reduce(
        lambda node, entry: _hash(entry.replace(PROOF_PLACEHOLDER, node)), proof, leaf
    )


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()
