"""Mix sources to target weights by proportionate-fair (Pfair) scheduling, in built-in functions only.

Each source is shuffled and cut into blocks. Block ``j`` (from 0) of a source with share ``w`` is released at slot
``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Every slot goes to the released block with the earliest
deadline, so after any ``t`` slots each source has had ``w * t`` of them, give or take less than one (Baruah et al.,
"Proportionate Progress", 1996).

Shares are exact fractions. Sources and blocks stay on the cluster, so there may be any number of either.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto
from fractions import Fraction
from math import lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyarc.llm.deadlines import schedule_earliest_deadline_first
from skyarc.llm.frames import literal_table, unpack_rows
from skyarc.operators.relational import null_safe_join, aggregate_by
from skyarc.plans.limits import parallelism, repartition_across_cores
from skyarc.plans.staging import lookup, stage

_RANGES_PER_PARTITION = 8
_BLOCK_BATCH_SIZE = 1024
_WIDE_INTEGER_TYPE = "decimal(38, 0)"


class LengthPolicy(Enum):
    """How the length of a mix follows from weights and supply. Both give the input's if that meets the targets."""

    # The shortest mix with every document. Sources with less than their share are gone through again.
    COMPLETE = auto()
    # The longest mix with no document twice. Sources with more than their share leave a surplus.
    WITHOUT_REPEATS = auto()


@dataclass(frozen=True)
class Mixture:
    """Target ``weights`` of sources, and the weight that all ``others`` share in proportion to their sizes.

    The null source is the key ``None``. Weights are met exactly, a float as the decimal that it prints as. That of a
    source without documents goes to the rest, so no slot stays empty. ``length`` is a rule or a number of blocks.
    """

    weights: Mapping[str | None, float | Fraction]
    others: float | Fraction = 0
    length: LengthPolicy | int = LengthPolicy.COMPLETE
    block_size: int = 1


def mix_sources(
    documents: DataFrame, mixture: Mixture, *, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Schedule documents (``doc_id, source``), with a row for each document and each ``epoch`` that it is used in.

    The other added columns are the source's ``target_share``, the ``block`` with its ``release``, ``deadline`` and
    ``slot``, the document's ``position`` in the mix, and whether it is ``selected``. A document that the mix does not
    reach, or whose source has no positive weight, keeps one unselected row without a slot.

    Blocks and positions count documents, or the units of ``size`` (such as tokens). A document is never cut: it
    belongs to the block in which it starts. A null size or one below 1 counts as 1.

    Equal deadlines go to the source that sorts first, null before all. Rows with a null or repeated id are documents
    like any other and take neighbouring places in their source. Texts are not read. Other columns pass through unless
    named like an added one, and an empty table stays empty.
    """
    scheduled, _ = _build_schedule(documents, mixture, size, seed)
    return unpack_rows(
        scheduled,
        "target_share",
        "epoch",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "selected",
    )


def get_mixed_documents(
    documents: DataFrame, mixture: Mixture, *, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """The selected rows of :func:`mix_sources` in the order of the mix, with the columns of ``documents``.

    Only keys are scheduled, and the texts then go straight to their stretch of the mix.
    """
    rows = _with_unique_key(
        documents.select(
            "doc_id", "source", _units(size), F.struct("*").alias("document")
        )
    )
    scheduled, length = _build_schedule(
        rows.drop("document"), mixture, F.col("units"), seed
    )
    places = lookup(scheduled.filter("selected").select("original.key", "position"))
    stretches = parallelism(documents.sparkSession)
    stretch = F.expr(
        f"int(position DIV {length * mixture.block_size // stretches + 1})"
    )
    placed = (
        rows.select("key", "document")
        .join(places, "key")
        .repartitionById(stretches, stretch)
    )
    return placed.sortWithinPartitions("position").select("document.*")


def _build_schedule(
    documents: DataFrame, mixture: Mixture, size: Column | None, seed: int
) -> tuple[DataFrame, int]:
    """The rows of :func:`mix_sources` with each document as the struct ``original``, and the number of slots."""
    queued, parts = _shuffle_sources(documents, size, seed)
    sources, length = _with_shares(
        aggregate_by(parts, ["source"], total="sum(units)"), mixture
    )
    sources = stage(sources, blocks="coalesce(sum(blocks), 0)")
    timetable = schedule_earliest_deadline_first(
        _explode_blocks(sources.frame), sources.observed["blocks"], ties=["source"]
    )

    starts = parts.selectExpr(
        "*", "sum(units) OVER (PARTITION BY source ORDER BY part) - units AS earlier"
    )
    last_epoch = (
        f"greatest(0, (blocks * {mixture.block_size} - 1 - earlier - offset) DIV total)"
    )
    described = lookup(null_safe_join(starts, sources.frame, ["source"], "left"))
    uses = (
        null_safe_join(queued, described, ["source", "part"])
        .selectExpr("*", f"explode(sequence(0, {last_epoch})) AS epoch")
        .withColumn("offset", F.expr("earlier + offset + coalesce(epoch * total, 0)"))
        .selectExpr("*", f"offset DIV {mixture.block_size} AS block")
    )
    scheduled = null_safe_join(
        uses, timetable.filter(F.col("slot") < length), ["source", "block"], "left"
    ).selectExpr(
        "*",
        f"slot * {mixture.block_size} + offset % {mixture.block_size} AS position",
        "coalesce(double(share) / double(whole), 0) AS target_share",
        "slot IS NOT NULL AS selected",
    )
    return scheduled.filter("selected OR epoch = 0"), length


def _with_shares(sources: DataFrame, mixture: Mixture) -> tuple[DataFrame, int]:
    """The sources that take part, with their ``share`` of a ``whole`` and their released ``blocks``, and the length."""
    exact = [
        max(Fraction(str(weight)), 0)
        for weight in (mixture.others, *mixture.weights.values())
    ]
    unit = lcm(*(weight.denominator for weight in exact))
    others, *weights = (int(weight * unit) for weight in exact)
    named = (
        {"source": source, "weight": weight}
        for source, weight in zip(mixture.weights, weights)
    )
    named = literal_table(
        sources.sparkSession, named, f"source string, weight {_WIDE_INTEGER_TYPE}"
    )

    # A last, partial block can be filled only with repeats.
    rounding = (
        0 if mixture.length is LengthPolicy.WITHOUT_REPEATS else mixture.block_size - 1
    )
    supplied = sources.selectExpr(
        "*", f"(total + {rounding}) DIV {mixture.block_size} AS supply"
    ).filter("supply > 0")
    present = stage(
        null_safe_join(supplied, named, ["source"], "left"),
        weights="coalesce(sum(weight), 0)",
        unnamed="sum(IF(weight IS NULL, supply, NULL))",
    )
    others, unnamed = (
        (others, present.observed["unnamed"]) if present.observed["unnamed"] else (0, 1)
    )
    shares = present.frame.selectExpr(
        "*",
        f"coalesce(weight * {unnamed}, CAST({others} AS {_WIDE_INTEGER_TYPE}) * supply) AS share",
        f"CAST({(int(present.observed['weights']) + others) * unnamed} AS {_WIDE_INTEGER_TYPE}) AS whole",
    ).filter("share > 0")

    rules = {
        LengthPolicy.COMPLETE: "max((supply * whole + share - 1) DIV share)",
        LengthPolicy.WITHOUT_REPEATS: "min(supply * whole DIV share)",
    }
    length = (
        (shares.selectExpr(rules[mixture.length]).first()[0] or 0)
        if mixture.length in rules
        else mixture.length
    )
    blocks = f"({length} * share + whole - 1) DIV whole AS blocks"
    return shares.selectExpr("source", "total", "share", "whole", blocks), length


def _explode_blocks(sources: DataFrame) -> DataFrame:
    """A row per block. Even one source's blocks are made by many tasks."""
    runs = sources.filter("blocks > 0").selectExpr(
        "*", f"explode(sequence(0, blocks - 1, {_BLOCK_BATCH_SIZE})) AS first"
    )
    return (
        repartition_across_cores(runs, "source", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_BLOCK_BATCH_SIZE}, blocks) - 1)) AS block",
        )
        .selectExpr(
            "source",
            "block",
            "block * whole DIV share AS release",
            "((block + 1) * whole + share - 1) DIV share AS deadline",
        )
    )


def _shuffle_sources(
    documents: DataFrame, size: Column | None, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Shuffle each source: every row with its ``offset`` in its ``part`` of it, and the ``units`` of every part.

    The shuffled order is that of a hash, so equal ranges of the hash cut even the largest source into equal parts.
    """
    bits = (parallelism(documents.sparkSession) * _RANGES_PER_PARTITION).bit_length()
    draw = F.xxhash64(F.lit(seed), "doc_id")
    rows = documents.select(
        "source",
        _units(size),
        draw.alias("draw"),
        F.shiftright(draw, 64 - bits).alias("part"),
        F.struct("*").alias("original"),
    )
    within = "PARTITION BY source, part ORDER BY draw, original.doc_id, units ROWS UNBOUNDED PRECEDING"
    ordered = rows.selectExpr(
        "original", "source", "part", f"sum(units) OVER ({within}) - units AS offset"
    )
    return (
        ordered,
        stage(aggregate_by(rows, ["source", "part"], units="sum(units)")).frame,
    )


def _with_unique_key(rows: DataFrame) -> DataFrame:
    """Add a ``key`` that tells all rows apart: the id if that does, or else a number that is written down with them."""
    if rows.selectExpr("count(1) = count(DISTINCT doc_id)").first()[0]:
        return rows.withColumn("key", F.col("doc_id"))
    return stage(
        rows.withColumn("key", F.monotonically_increasing_id()), as_table=True
    ).frame


def _units(size: Column | None) -> Column:
    return (
        (F.lit(1) if size is None else F.greatest(size, F.lit(1)))
        .cast("bigint")
        .alias("units")
    )
