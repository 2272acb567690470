"""Audit how document filters overlap, and how many documents each one removes under every possible filter order.

The audit depends only on which filters each document fails. The corpus is therefore aggregated once into a
*contingency tensor* per ``part``, with a pass/fail axis for each filter. Every metric is a contraction of that tensor
that selects pass, fail or both along each axis, so no filter order is ever run on the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyarc.llm.frames import evaluate_once, join_salted, sanitise_text
from skyarc.operators.relational import aggregate_by
from skyarc.plans.limits import repartition_across_cores
from skyarc.plans.staging import stage

QUALITY_FILTERS = {
    "A": "too_short",
    "B": "repetitive",
    "C": "shouting",
    "D": "has_symbols",
    "E": "later_copy",
}

_PASS, _FAIL, _BOTH = (1, 0), (0, 1), (1, 1)
_ROW_BATCH_SIZE = 1 << 16


def flag_quality_failures(documents: DataFrame, *, part: str = "source") -> DataFrame:
    """Return each document's ``doc_id``, ``part`` and one flag per quality filter, true if its full text fails.

    A text is ``too_short`` if it has fewer than 200 words, ``repetitive`` if fewer than half of its words are
    distinct, and ``shouting`` if over 2% of its code points are A-Z. It ``has_symbols`` if it contains any of
    ``#$%&*|``, and is a ``later_copy`` if a document with a smaller id has identical text. Words are split on ASCII
    whitespace.

    A null text or part is treated as an empty string. Rows tied for a text's smallest id are not flagged as
    duplicates, and a null id is neither smaller nor larger than any other. Duplicate input rows each produce an
    output row. Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(
        "doc_id",
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        sanitise_text().alias("text"),
    )
    words = evaluate_once(F.regexp_extract_all("text", F.lit(r"\S+"), 0))
    flagged = stage(
        texts.withColumn("words", words).selectExpr(
            "doc_id",
            "part",
            "digest",
            "size(words) < 200 AS too_short",
            "100L * size(array_distinct(words)) < 50L * size(words) AS repetitive",
            "100L * length(regexp_replace(text, '[^A-Z]+', '')) > 2L * length(text) AS shouting",
            "text RLIKE '[#$%&*|]' AS has_symbols",
        )
    ).frame
    duplicate_groups = aggregate_by(
        flagged, ["digest"], first_id="min(doc_id)", last_id="max(doc_id)"
    ).filter("first_id < last_id")
    return join_salted(
        flagged, stage(duplicate_groups.drop("last_id")), "digest", "left"
    ).selectExpr(
        "* EXCEPT (digest, first_id)",
        "coalesce(first_id < doc_id, false) AS later_copy",
    )


def audit_filters(
    outcomes: DataFrame, filters: Mapping[str, str], **conditions: Column
) -> DataFrame:
    """Return filter metrics per ``part``, ``filter_order`` and one-based ``step``, including zero counts.

    ``outcomes`` has one row per document with its ``part``. ``filters`` maps a letter to the column that is true where
    a document fails that filter, and an order is a string of those letters. The document counts within each part are:

    - ``kept``: remain after the step;
    - ``removed``: removed by the step;
    - ``redundant``: fail the step's filter, but were removed earlier;
    - ``unique_fails``: fail the step's filter and no other;
    - one per keyword in ``conditions``: removed by the step and match that condition;
    - ``shapley``: removed by the step's filter, summed over all orders. Dividing by the number of orders gives the
      filter's Shapley value.

    A null outcome counts as a pass, a null condition is false, and null parts form their own group. Duplicate rows
    are each counted. Other columns are ignored, and empty input returns no rows.
    """
    filter_codes = list(filters)
    measures = {"removed": F.lit(True), **conditions}
    failure_mask = F.lit(0)
    for flag_column in filters.values():
        failure_mask = 2 * failure_mask + F.when(F.col(flag_column), 1).otherwise(0)
    cell_counts = outcomes.groupBy(
        F.col("part").cast("string"), failure_mask.alias("cell")
    ).agg(F.array(*map(F.count_if, measures.values())).alias("counts"))
    # Each part now has at most one row per tensor cell, regardless of its document count.
    sparse = aggregate_by(
        repartition_across_cores(cell_counts, "part"),
        ["part"],
        cells="map_from_entries(collect_list(struct(cell, counts)))",
    )
    counts_expr = (
        f"coalesce(try_element_at(cells, cell), array_repeat(0L, {len(measures)}))"
    )
    dense = sparse.selectExpr(
        "part",
        f"flatten(transform(sequence(0, {2 ** len(filter_codes) - 1}), cell -> {counts_expr}))",
    )

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = _FilterSteps(filter_codes)
        parts_per_batch = max(1, _ROW_BATCH_SIZE // len(steps.orders))
        for batch in batches:
            for offset in range(0, len(batch), parts_per_batch):
                parts, flat_counts = batch.slice(offset, parts_per_batch).columns
                tensors = (
                    flat_counts.flatten()
                    .to_numpy()
                    .reshape(len(parts), *[2] * len(filter_codes), -1)
                )
                yield steps.report(parts, tensors, metric_names)

    metric_names = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *conditions,
        "shapley",
    ]
    metric_schema = ", ".join(f"`{name}` bigint" for name in metric_names)
    return dense.mapInArrow(
        compute_metrics, f"part string, filter_order string, step int, {metric_schema}"
    )


class _FilterSteps:
    """All steps of all filter orders, with the masks used to select pass or fail along each filter's axis."""

    def __init__(self, filter_codes: Sequence[str]) -> None:
        orders = list(permutations(filter_codes))
        self.orders = np.repeat(["".join(order) for order in orders], len(filter_codes))
        self.numbers = np.tile(
            np.arange(1, len(filter_codes) + 1, dtype=np.int32), len(orders)
        )
        positions = np.repeat(
            [[order.index(code) + 1 for code in filter_codes] for order in orders],
            len(filter_codes),
            axis=0,
        )
        self._earlier, self._own = (
            positions < self.numbers[:, None],
            positions == self.numbers[:, None],
        )

    def select(
        self, tensors: np.ndarray, earlier: tuple, current: tuple, later: tuple
    ) -> np.ndarray:
        """Contract tensors indexed by (part, filter axes, measure) to counts indexed by (measure, part, step)."""
        masks = np.select(
            [self._earlier[..., None], self._own[..., None]], [earlier, current], later
        )
        filter_axes = list(range(masks.shape[1]))
        part, measure, step = range(len(filter_axes), len(filter_axes) + 3)
        selectors = [
            operand
            for axis in filter_axes
            for operand in (masks[:, axis], [step, axis])
        ]
        return np.einsum(
            tensors,
            [part, *filter_axes, measure],
            *selectors,
            [measure, part, step],
            optimize="greedy",
        )

    def report(
        self, parts: pa.Array, tensors: np.ndarray, metric_names: Sequence[str]
    ) -> pa.RecordBatch:
        """Build the :func:`audit_filters` output rows for a batch of parts."""
        kept = self.select(tensors[..., :1], _PASS, _PASS, _BOTH)[0]
        failures = self.select(tensors[..., :1], _BOTH, _FAIL, _BOTH)[0]
        unique_failures = self.select(tensors[..., :1], _PASS, _FAIL, _PASS)[0]
        removed, *condition_counts = self.select(tensors, _PASS, _FAIL, _BOTH)
        shapley = removed @ self._own @ self._own.T
        metrics = [
            kept,
            removed,
            failures - removed,
            unique_failures,
            *condition_counts,
            shapley,
        ]
        keys = [
            parts.take(np.repeat(np.arange(len(parts)), len(self.orders))),
            np.tile(self.orders, len(parts)),
            np.tile(self.numbers, len(parts)),
        ]
        return pa.record_batch(
            [*keys, *map(np.ravel, metrics)],
            ["part", "filter_order", "step", *metric_names],
        )
