"""Exact top-k inner-product search using score-at-a-time evaluation over an impact-ordered index.

Each dimension has one posting list for positive values and one for negative values, split into segments of equal
quantised magnitude (Anh and Moffat, "Pruned Query Evaluation Using Pre-Computed Impacts", 2006). A query accumulates
segments in descending order of their impact on its scores. The unread segments and the quantisation error give upper
and lower bounds on every score. The scan terminates early once these bounds exclude all but a few vectors from the
top k, and the remaining candidates are rescored exactly.

Vectors are hash-partitioned into shards of bounded size. Each task indexes one shard once and runs all queries
against it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skyarc.llm.batches import limit_arrow_batch_size
from skyarc.operators.ordered import top_k_per_group

_IMPACT_LEVELS = 64
# Fractions of the postings after which to prune, and the fraction of the vectors that may remain for rescoring.
_PRUNING_CHECKPOINTS = np.array([0.125, 0.25, 0.5, 0.625, 0.75, 0.875, 1])
_RESCORE_FRACTION = 1 / 8
# Bounds are floating-point sums, so widen them by this fraction of the maximum possible score to cover rounding error.
_ROUNDING_TOLERANCE = 1e-9
# Lower limit on the shard size when shrinking shards to use all cores.
_MIN_SHARD_COMPONENTS = 1 << 16
# Vectors share a shard only if their sizes have the same bit length, so padding at most doubles them.
_DIMENSION_BUCKET = "length(bin(size(vector)))"
_MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "overflow": pa.int32(),
        "score": pa.int64(),
    }
)


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Convert each component to ``floor(scale * x)``, stored exactly as a double, or null if that is not finite."""

    def quantise(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")).when(
            F.abs(scaled) < np.inf, scaled
        )

    return F.transform(vector, quantise)


def find_top_matches(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    *,
    shard_components: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` matches by inner product as ``query_id, rank, vec_id, score``.

    Vectors with the same id as the query are excluded.

    Both inputs have an integer ``vec_id`` and a ``vector`` of whole numbers of any size, both as integers or both as
    doubles. Ranks start at 1 and ties go to the smaller id. Scores are exact, and an error is raised if a returned
    score overflows 64 bits. ``shard_components`` bounds per-task memory and does not affect the result.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Missing trailing components are
    treated as zero, so an empty vector scores 0, and a very long vector does not increase the cost of the others.
    Duplicate rows count once. Different vectors with the same id are separate candidates, but share one ranking as
    queries. Other columns are ignored. The result is empty if there are no queries or no candidates.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_batches = (
            batch.filter(pc.equal(batch["is_query"], flag))
            for batch in batches
            for flag in (False, True)
        )
        shard = None
        for is_query, blocks in groupby(
            filter(len, split_batches), lambda block: block["is_query"][0].as_py()
        ):
            if not is_query:
                shard = _Shard(pa.Table.from_batches(blocks))
            elif shard:
                yield from (shard.search(block, k) for block in blocks)

    limit_arrow_batch_size(vectors.sparkSession)
    sharded_vectors, num_shards = _with_shard(
        _filter_valid_vectors(vectors), shard_components
    )
    replicated_queries = _filter_valid_vectors(queries).selectExpr(
        "*", f"explode(sequence(0, {num_shards - 1})) AS shard", "true AS is_query"
    )
    partitioned = replicated_queries.unionByName(
        sharded_vectors.selectExpr("*", "false AS is_query")
    ).repartitionById(num_shards, "shard")
    matches = partitioned.distinct().sortWithinPartitions("is_query")
    matches = matches.mapInArrow(
        search_partition, "query_id bigint, vec_id bigint, overflow int, score bigint"
    )
    ranked = top_k_per_group(
        matches, ["query_id"], ["overflow DESC", "score DESC", "vec_id"], k
    )
    overflow_error = "raise_error('The score of ' || query_id || ' with ' || vec_id || ' does not fit 64 bits.')"
    score = f"IF(overflow = 0, score, {overflow_error}) AS score"
    return ranked.selectExpr("query_id", "int(rank) AS rank", "vec_id", score)


class ImpactIndex:
    """An inverted index over one shard, with each posting list's segments in descending order of impact."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.size, num_dimensions = vectors.shape
        rows, dimension = np.nonzero(vectors)
        values = vectors[rows, dimension].astype(float)
        step = np.abs(values).max(initial=0) // _IMPACT_LEVELS + 1
        level = np.minimum(np.abs(values) // step, _IMPACT_LEVELS - 1).astype(int)
        segment_ids = (2 * dimension + (values < 0)) * _IMPACT_LEVELS + (
            _IMPACT_LEVELS - 1 - level
        )
        order = np.argsort(segment_ids, kind="stable")
        segments, self._starts, self._lengths = np.unique(
            segment_ids[order], return_index=True, return_counts=True
        )
        magnitudes = np.abs(values[order])
        self._postings = rows[order]
        self._list = segments // _IMPACT_LEVELS
        self._lists = 2 * num_dimensions
        self._largest = np.maximum.reduceat(magnitudes, self._starts)
        self._impact = (
            np.minimum.reduceat(magnitudes, self._starts) + self._largest
        ) / 2
        self._hidden = (step - 1) / 2

    def possible_members(
        self, query: np.ndarray, k: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return candidates guaranteed to include the top ``k`` ``eligible`` rows, and the number of postings read."""
        candidates = np.flatnonzero(eligible)
        weights = np.stack([query, -query], axis=1).astype(float)
        contribution = weights.ravel()[self._list] * self._impact
        order = np.argsort(-np.abs(contribution))[: np.count_nonzero(contribution)]
        if len(candidates) <= k or not len(order):
            return candidates, 0

        postings_read = np.cumsum(self._lengths[order])
        quantisation_error = np.abs(query) * self._hidden
        rounding_error = (
            _ROUNDING_TOLERANCE * np.abs(weights).sum() * self._largest.max()
        )
        partial_scores = np.zeros(self.size)
        segments_read = 0
        for end in (
            np.searchsorted(postings_read, _PRUNING_CHECKPOINTS * postings_read[-1]) + 1
        ):
            partial_scores += self._sum_segments(order[segments_read:end], contribution)
            segments_read = end

            # In each dimension, a row is either scored to within the quantisation error or in an unread segment.
            max_unread = np.zeros(self._lists)
            np.maximum.at(
                max_unread,
                self._list[order[segments_read:]],
                self._largest[order[segments_read:]],
            )
            unread_bounds = weights * max_unread.reshape(-1, 2)
            max_gain = np.maximum(unread_bounds.max(axis=1), quantisation_error).sum()
            max_loss = np.maximum(-unread_bounds.min(axis=1), quantisation_error).sum()

            scores = partial_scores[candidates]
            candidates = candidates[
                ~(
                    scores + max_gain + rounding_error
                    < np.partition(scores, -k)[-k] - max_loss
                )
            ]
            if len(candidates) <= max(k, _RESCORE_FRACTION * self.size):
                break
        return candidates, int(postings_read[segments_read - 1])

    def _sum_segments(
        self, segments: np.ndarray, contribution: np.ndarray
    ) -> np.ndarray:
        lengths = self._lengths[segments]
        indices = np.repeat(
            self._starts[segments] - (np.cumsum(lengths) - lengths), lengths
        )
        indices += np.arange(len(indices))
        return np.bincount(
            self._postings[indices],
            np.repeat(contribution[segments], lengths),
            self.size,
        )


class _Shard:
    """One partition of the vectors and its impact index."""

    def __init__(self, rows: pa.Table) -> None:
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_padded_matrix(rows["vector"])
        self._index = ImpactIndex(self._vectors)

    def search(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each query's top ``k`` in this shard. A score beyond 64 bits is null, with its sign in ``overflow``."""
        matches, width = [], self._vectors.shape[1]
        for query_id, vector in zip(queries["vec_id"].to_pylist(), queries["vector"]):
            query = np.pad(
                vector.values.to_numpy()[:width], (0, max(0, width - len(vector)))
            )
            candidates, _ = self._index.possible_members(
                query, k, self._ids != query_id
            )
            for score, vec_id in self._best(candidates, query, k):
                overflow = (score >= 2**63) - (score < -(2**63))
                matches.append(
                    (query_id, vec_id, overflow, None if overflow else score)
                )
        return pa.RecordBatch.from_struct_array(
            pa.array(matches, pa.struct(_MATCH_SCHEMA))
        )

    def _best(
        self, candidates: np.ndarray, query: np.ndarray, k: int
    ) -> list[tuple[int, int]]:
        """Rescore candidates and return the top ``k``, using int64 where it cannot overflow and Python ints elsewhere."""
        ids = self._ids[candidates]
        vectors = self._vectors[candidates]
        fits_int64 = np.abs(vectors, dtype=float) @ np.abs(query, dtype=float) < 2.0**62
        # A component may overflow int64 even when the score fits, but only if it is multiplied by zero.
        with np.errstate(invalid="ignore"):
            scores = vectors[fits_int64].astype(np.int64) @ query.astype(np.int64)
        top_indices = np.lexsort((ids[fits_int64], -scores))[:k]
        matches = list(
            zip(scores[top_indices].tolist(), ids[fits_int64][top_indices].tolist())
        )
        for vec_id, vector in zip(ids[~fits_int64].tolist(), vectors[~fits_int64]):
            matches.append(
                (sum(int(x) * int(y) for x, y in zip(query, vector)), vec_id)
            )
        return sorted(matches, key=lambda match: (-match[0], match[1]))[:k]


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    element_type = (
        "bigint"
        if isinstance(rows.schema["vector"].dataType.elementType, IntegralType)
        else "double"
    )
    typed = rows.selectExpr(
        "bigint(vec_id) AS vec_id", f"CAST(vector AS array<{element_type}>) AS vector"
    )
    return typed.filter(
        "vec_id IS NOT NULL AND forall(vector, value -> abs(double(value)) < double('inf'))"
    )


def _with_shard(vectors: DataFrame, shard_components: int) -> tuple[DataFrame, int]:
    """Return the vectors with a zero-based ``shard`` column, and the number of shards."""
    bucket_sizes = dict(
        vectors.groupBy(F.expr(_DIMENSION_BUCKET))
        .agg(F.sum(F.size("vector") + 1))
        .collect()
    )
    components_per_core = -(
        -sum(bucket_sizes.values())
        // vectors.sparkSession.sparkContext.defaultParallelism
    )
    capacity = min(shard_components, max(components_per_core, _MIN_SHARD_COMPONENTS))
    shard, offset = F.lit(0), 0
    for bucket, num_components in sorted(bucket_sizes.items()):
        num_shards = -(-num_components // capacity)
        bucket_shard = offset + F.pmod(
            F.xxhash64("vec_id", "vector"), F.lit(num_shards)
        )
        shard = F.when(F.expr(_DIMENSION_BUCKET) == bucket, bucket_shard).otherwise(
            shard
        )
        offset = offset + num_shards
    return vectors.withColumn("shard", shard.cast("int")), max(offset, 1)


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as the rows of a zero-padded matrix."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy()
    components = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), components.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix
