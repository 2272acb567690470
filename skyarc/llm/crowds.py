"""Generate candidate pairs that could merge two components from the oversized root buckets of an LSH forest.

Every such pair includes a member outside the component of the bucket's pivot, an *outlier* (the ``stray`` column), so
buckets are split by outlier count. A bucket with few outliers is a single *region*. In a larger one, each tree sorts
the members by the signature words below the root and splits them after a fixed number of outliers. Each outlier is
compared with its own region and the two adjacent ones, which covers everything under the shortest prefix with few
enough outliers. The work per member is bounded at any depth.

Within a region, bitmaps prune pairs before any set is fetched (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
Each shingle flips one bit, so the Hamming distance of two bitmaps is a lower bound on the size of their sets'
symmetric difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.llm.batches import get_value_bytes, sliced_udf
from skyarc.llm.frames import stage_if_large, join_salted
from skyarc.operators.ordered import RunningAggregate, with_preceding
from skyarc.operators.relational import aggregate_by
from skyarc.plans.limits import repartition_across_cores
from skyarc.plans.staging import Staged, stage

_BITS_PER_SHINGLE = 4
_WORDS_BELOW_ROOT = 8
_TILE_MEMBERS = 256


def build_bucket_regions(
    members: DataFrame,
    leaves: DataFrame,
    sets: DataFrame,
    threshold_pct: int,
    outliers_per_region: int,
) -> Staged:
    """Split buckets into regions of about ``outliers_per_region`` outliers.

    Only members that could still reach ``threshold_pct`` similarity with another component are kept.
    ``members`` has ``pivot, doc_id, component, stray``, and ``leaves`` has their ``root, tree, signature`` in each
    tree. A region is identified by ``root`` and ``run``.
    """
    viable = stage(_filter_viable_members(stage(members), sets, threshold_pct))
    bucket_flags = aggregate_by(
        viable.frame.filter("stray"),
        ["pivot"],
        full=f"count(1) > {outliers_per_region}",
    )
    bucket_flags = stage(bucket_flags, full="count_if(full)")
    flagged = join_salted(viable.frame, bucket_flags, "pivot")
    member_columns = ["doc_id", "stray", "size", "unshared", "bitmap"]
    regions = flagged.filter("NOT full").selectExpr(
        *member_columns, "xxhash64(pivot) AS root", "0L AS run"
    )
    if bucket_flags.observed["full"]:
        prefix = f"slice(concat(signature, signature), tree + 2, {_WORDS_BELOW_ROOT}) AS prefix"
        prefixed = (
            flagged.filter("full")
            .join(leaves, ["pivot", "doc_id"])
            .selectExpr(*member_columns, "root", prefix)
        )
        outlier_count = RunningAggregate("sum", "int(stray)")
        ordered = with_preceding(
            prefixed,
            ["root"],
            ["prefix", "doc_id"],
            at_most=viable.rows,
            earlier=outlier_count,
        )
        regions = regions.unionByName(
            ordered.selectExpr(
                *member_columns, "root", f"earlier DIV {outliers_per_region} AS run"
            )
        )
    return stage(regions)


def find_candidate_pairs(
    regions: Staged, threshold_pct: int, max_candidates: int | None
) -> DataFrame:
    """Return cross-component pairs of a member (``doc_id``) and an outlier (``partner``) that pass the bitmap filter.

    If ``max_candidates`` is set, each outlier keeps only that many of its closest members per tile, and ``cut`` marks
    the tiles that were truncated.
    """
    members = regions.frame.selectExpr("*", "struct(root, run) AS region")
    tile_counts = stage_if_large(
        regions,
        aggregate_by(members, ["region"], tiles=f"ceil(count(1) / {_TILE_MEMBERS})"),
    )
    nearby_regions = "explode(transform(sequence(run - 1, run + 1), near -> struct(root, near AS run))) AS region"
    outliers = join_salted(
        regions.frame.filter("stray").selectExpr("*", nearby_regions),
        tile_counts,
        "region",
    )
    sides = (
        outliers.selectExpr("*", "explode(sequence(0, tiles - 1)) AS tile"),
        join_salted(members, tile_counts, "region").selectExpr(
            "*", "pmod(xxhash64(doc_id), tiles) AS tile"
        ),
    )
    member_columns = ["doc_id", "component", "stray", "size", "unshared", "bitmap"]
    left, right = (
        repartition_across_cores(
            side.selectExpr(
                "xxhash64(region, tile) AS tile",
                f"struct({', '.join(member_columns)}) AS member",
            ),
            "tile",
        )
        for side in sides
    )

    def compare_tile(outliers: pa.Table, members: pa.Table) -> pa.Table:
        return _select_closest_pairs(
            outliers["member"].combine_chunks(),
            members["member"].combine_chunks(),
            threshold_pct,
            max_candidates,
        )

    id_type = regions.frame.schema["doc_id"].dataType.simpleString()
    tiles = left.groupBy("tile").cogroup(right.groupBy("tile"))
    return tiles.applyInArrow(
        compare_tile, f"doc_id {id_type}, partner {id_type}, cut boolean"
    )


def _filter_viable_members(
    members: Staged, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Keep members that share enough shingles with other components, and add a bitmap of the shared shingles.

    Buckets without outliers are dropped. This prunes, in linear time, the many documents that only share a passage
    or are too heavily edited to match.
    """
    outlier_pivots = stage_if_large(
        members, members.frame.filter("stray").select("pivot").distinct()
    )
    candidates = join_salted(members.frame, outlier_pivots, "pivot")
    candidate_sets = sets.join(
        members.lookup_of(candidates.select("doc_id", "component").distinct()), "doc_id"
    )
    bitmap = sliced_udf(_build_bitmaps, "binary")(F.col("shingles")).alias("bitmap")
    sketches = _keep_cross_component_shingles(candidate_sets).select(
        "doc_id", "size", F.size("shingles").alias("shared"), bitmap
    )
    sketches = stage(
        sketches.join(members.lookup_of(candidates.drop("component")), "doc_id")
    ).frame

    # Upper bound on similarity: assume the smallest set in the bucket contains all of the member's shared shingles.
    min_sizes = stage_if_large(
        members, aggregate_by(sketches, ["pivot"], smallest="min(size)")
    )
    return (
        join_salted(sketches, min_sizes, "pivot")
        .filter(
            f"{100 + threshold_pct}L * shared >= {threshold_pct}L * (size + greatest(smallest, shared))"
        )
        .selectExpr(
            "pivot", "doc_id", "stray", "size", "size - shared AS unshared", "bitmap"
        )
    )


def _keep_cross_component_shingles(sets: DataFrame) -> DataFrame:
    """Reduce each set to the shingles that also occur in another component, keeping its original ``size``."""
    tokens = sets.selectExpr(
        "doc_id",
        "component",
        "size(shingles) AS size",
        "xxhash64(shingles) AS version",
        "shingles",
    ).dropDuplicates(["doc_id", "version"])
    tokens = tokens.selectExpr("* EXCEPT (shingles)", "explode(shingles) AS shingle")
    shingle_flags = aggregate_by(
        tokens, ["shingle"], bridging="min(component) != max(component)"
    )
    shared_tokens = join_salted(
        tokens, stage(shingle_flags.filter("bridging").select("shingle")), "shingle"
    )
    return aggregate_by(
        shared_tokens, ["doc_id", "version", "size"], shingles="collect_list(shingle)"
    )


def _build_bitmaps(sets: pa.Array) -> pa.Array:
    def to_bitmap(shingles: np.ndarray) -> bytes:
        num_bits = max(64, 1 << (_BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
        return np.packbits(
            np.bincount(shingles % num_bits, minlength=num_bits) % 2
        ).tobytes()

    return pa.array(
        [to_bitmap(shingles.values.to_numpy()) for shingles in sets], pa.binary()
    )


def _select_closest_pairs(
    outliers: pa.StructArray,
    members: pa.StructArray,
    threshold_pct: int,
    max_candidates: int | None,
) -> pa.Table:
    def get_operands(name: str) -> tuple[np.ndarray, np.ndarray]:
        left, right = (
            side.field(name).to_numpy(zero_copy_only=False)
            for side in (outliers, members)
        )
        return left[:, None], right

    distances = _compute_hamming_distances(
        outliers.field("bitmap"), members.field("bitmap")
    ) + np.add(*get_operands("unshared"))
    excess = (100 + threshold_pct) * distances - (100 - threshold_pct) * np.add(
        *get_operands("size"), dtype=np.int64
    )
    # A pair of outliers appears in both orders, so keep only one.
    is_eligible = np.where(
        get_operands("stray")[1],
        np.less(*get_operands("component")),
        np.not_equal(*get_operands("component")),
    )
    rows, columns = np.nonzero(is_eligible & (excess <= 0))
    order = np.lexsort((excess[rows, columns], rows))
    selected = order[
        np.arange(len(rows)) - np.searchsorted(rows, rows)
        < (max_candidates or len(members))
    ]
    return pa.table(
        {
            "doc_id": members.field("doc_id").take(columns[selected]),
            "partner": outliers.field("doc_id").take(rows[selected]),
            "cut": np.full(len(selected), len(selected) < len(rows)),
        }
    )


def _compute_hamming_distances(
    left_bitmaps: pa.Array, right_bitmaps: pa.Array
) -> np.ndarray:
    """Compute pairwise Hamming distances, XOR-folding the longer bitmap of each pair to the shorter one's length."""
    distances = np.zeros((len(left_bitmaps), len(right_bitmaps)), np.int64)
    for rows, left in _group_by_length(left_bitmaps):
        for columns, right in _group_by_length(right_bitmaps):
            num_words = min(left.shape[1], right.shape[1])
            folded = (
                np.bitwise_xor.reduce(side.reshape(len(side), -1, num_words), axis=1).T
                for side in (left, right)
            )
            total = np.zeros((len(rows), len(columns)), np.int32)
            for left_word, right_word in zip(*map(np.ascontiguousarray, folded)):
                total += np.bitwise_count(left_word[:, None] ^ right_word)
            distances[np.ix_(rows, columns)] = total
    return distances


def _group_by_length(bitmaps: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = pc.binary_length(bitmaps).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, get_value_bytes(bitmaps.take(indices)).view(np.uint64).reshape(
            len(indices), -1
        )
