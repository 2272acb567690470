"""Sample training data up to a size limit, without gathering rows from every partition in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.operators.ordered import with_rank_by_ranges
from skyarc.operators.relational import aggregate_by
from skyarc.plans.staging import stage

_HASH_RANGE = 2**53
_OVERSAMPLING_MARGIN = 32


def bounded_sample(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows by content hash, so the result does not depend on partitioning."""
    sample_key = (
        F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(_HASH_RANGE)) / _HASH_RANGE
    )
    return (
        df.filter(sample_key < 2 * limit / max(1, df.count()))
        .distinct()
        .orderBy(sample_key)
        .limit(limit)
    )


def sample_per_group(df: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct rows, plus their duplicates, with an equal quota per ``group_col`` value.

    Rows are selected by content hash. Only the hashes are shuffled, not the full rows.
    """
    sample_key = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE)) / _HASH_RANGE
    hashes_df = stage(df.select(group_col, sample_key.alias("draw")).distinct()).frame
    sizes = stage(aggregate_by(hashes_df, [group_col], size="count(1)"))
    if sizes.rows > limit:
        raise ValueError(
            f"A sample of {limit} rows cannot cover {sizes.rows} values of {group_col}."
        )
    quota = limit // max(1, sizes.rows)
    candidates_df = hashes_df.join(sizes.lookup, group_col).filter(
        F.col("draw") * F.col("size") < 2 * quota + _OVERSAMPLING_MARGIN
    )
    sampled_df = with_rank_by_ranges(candidates_df, [group_col], ["draw"]).filter(
        F.col("rank") <= quota
    )
    cutoffs_df = aggregate_by(sampled_df, [group_col], cutoff="max(draw)")
    return (
        df.join(sizes.lookup_of(cutoffs_df), group_col)
        .filter(sample_key <= F.col("cutoff"))
        .select(df.columns)
    )
