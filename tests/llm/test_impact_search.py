"""Test top-k vector search against brute-force scoring."""

from operator import mul
from random import Random

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyarc.llm.impact_search import ImpactIndex, to_fixed_point, find_top_matches
from tests.llm.support import table

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    matches = []
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(matches)


@pytest.mark.parametrize("tiling", [{}, {"shard_components": 600}])
def test_matches_brute_force_with_ties_and_edge_cases(spark, tiling):
    rng = Random(1)
    vectors = [[rng.randint(-900, 900) for _ in range(8)] for _ in range(200)] + [
        [500] * 8
    ] * 100
    vectors += [
        [],
        [0] * 8,
        [7],
        [1] * 3000,
        [2**30, -(2**30), 1],
        [2**30, -(2**30), 2],
        [2**32],
    ]
    valid_rows = list(enumerate(vectors))
    invalid_rows = [(900, None), (901, [1, None]), (None, [900] * 8)]
    queries = valid_rows[:-7:15] + valid_rows[-7:]
    queries_df, vectors_df = (
        table(spark, rows + rows[:2] + invalid_rows, VECTOR_SCHEMA)
        for rows in (queries, valid_rows)
    )
    matches_df = find_top_matches(
        queries_df, vectors_df.withColumn("score", F.lit("clash")), k=5, **tiling
    )
    assert sorted(matches_df.collect()) == brute_force_top_k(queries, valid_rows, 5)


def test_large_components_score_exactly_and_overflow_raises_only_in_top_k(spark):
    vectors = list(
        enumerate(
            [
                [1024, 1024],
                [4_096_000_000, 0],
                [2**100, -(2**100), 5],
                [-(2**90), 0],
                [1, 1, 2**80],
            ]
        )
    )
    double_rows = [(vec_id, list(map(float, vector))) for vec_id, vector in vectors]
    vectors_df = table(spark, double_rows, "vec_id int, vector array<double>")
    assert sorted(
        find_top_matches(vectors_df.filter("vec_id = 0"), vectors_df, k=3).collect()
    ) == brute_force_top_k(vectors[:1], vectors, 3)
    with pytest.raises(PySparkException, match="score of 0 with 3 does not fit"):
        find_top_matches(vectors_df.filter("vec_id = 0"), vectors_df, k=4).collect()


def test_vectors_are_shuffled_once_and_not_padded_to_max_dimension(spark, capsys):
    narrow_df = spark.range(9000).selectExpr(
        "id AS vec_id", "array(id % 97, id % 89) AS vector"
    )
    wide_df = spark.range(9000, 9001).selectExpr("id", "sequence(id, id + 1000000)")
    matches_df = find_top_matches(
        narrow_df.filter("vec_id IN (1, 2)"), narrow_df.union(wide_df), k=1
    )
    matches_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert sorted(matches_df.collect()) == [(1, 1, 9000, 18_001), (2, 1, 9000, 36_002)]


def test_fewer_than_k_candidates_and_empty_inputs(spark):
    pair_df = table(spark, [(1, [2]), (2, [-3])], VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)
    assert sorted(find_top_matches(pair_df, pair_df).collect()) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert (
        find_top_matches(pair_df, empty_df).collect()
        == find_top_matches(empty_df, pair_df).collect()
        == []
    )


@pytest.mark.parametrize("tail", [1, 3])
def test_early_termination_retains_all_top_k_matches(tail):
    rng = np.random.default_rng(tail)
    vectors = (100 * rng.standard_normal((2000, 24)) ** tail).astype(np.int64)
    index, total_postings = ImpactIndex(vectors), 0
    for query in vectors[:50]:
        candidates, postings_read = index.possible_members(
            query, 10, np.ones(len(vectors), bool)
        )
        scores = vectors @ query
        assert (
            set(np.flatnonzero(scores >= np.sort(scores)[-10])) <= set(candidates)
            and len(candidates) <= 250
        )
        total_postings += postings_read
    assert total_postings < 0.8 * 50 * np.count_nonzero(vectors)


def test_fixed_point_rounds_down_and_nulls_non_finite_values(spark):
    df = table(
        spark,
        [([0.5, -0.0001, float("nan"), float("-inf"), None, 2.0**100],)],
        "embedding array<float>",
    )
    assert df.select(to_fixed_point(F.col("embedding"), 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        2.0**110,
    ]
