"""Tests for the general-purpose operators on skewed and edge-case inputs."""

import random
from itertools import pairwise
from statistics import median

import pytest
from skyarc.operators.components import connected_components
from skyarc.operators.intervals import overlap_totals
from skyarc.operators.ordered import (
    RunningAggregate,
    medians,
    with_preceding,
    with_rank,
)
from tests.support.data import settings
from tests.support.graphs import find_connected_components


@pytest.fixture
def chance() -> random.Random:
    return random.Random(0)


def test_running_aggregates_span_range_partitions_of_hot_keys(
    spark, any_limits, chance
):
    keys = [None] * 8 + ["hot"] * 8 + list("abcdefgh")
    rows = [
        (chance.choice(keys), index, chance.choice([None, chance.randrange(-99, 99)]))
        for index in range(400)
    ]
    aggregates = {
        function: RunningAggregate(function, "value")
        for function in ("sum", "min", "max", "last")
    }
    df = spark.createDataFrame(rows, "key STRING, at INT, value BIGINT")

    actual = (
        with_preceding(df, ["key"], ["at DESC"], **aggregates).orderBy("at").collect()
    )

    for row, (key, index, value) in zip(actual, rows, strict=True):
        preceding = [
            other[2]
            for other in rows[:index:-1]
            if other[0] == key and other[2] is not None
        ]
        min_max_last = (
            (min(preceding), max(preceding), preceding[-1])
            if preceding
            else (None, None, None)
        )
        assert row == (key, index, value, sum(preceding), *min_max_last)


def test_duplicate_rows_get_distinct_ranks(spark, any_limits):
    duplicates_df = spark.range(300).selectExpr("'hot' AS key", "1 AS at")
    assert sorted(
        row.rank for row in with_rank(duplicates_df, ["key"], ["at"]).collect()
    ) == list(range(1, 301))


def test_medians(spark, any_limits, chance):
    groups = {
        size: [chance.randrange(size) for _ in range(size)]
        for size in (1, 2, 3, 4, 200, 201)
    }
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        ["key", "v"],
    )
    assert dict(medians(df, ["key"], "v").collect()) == {
        key: median(values) for key, values in groups.items()
    }


def test_overlap_totals_handles_intervals_from_microseconds_to_days(
    spark, any_limits, chance
):
    def generate_intervals(count: int) -> list[tuple]:
        starts = (
            chance.randrange(-20, 20) * 2**32 + chance.randrange(3)
            for _ in range(count)
        )
        return [
            (
                "key",
                interval_id,
                low,
                low + chance.choice([1, 2, 2**32, 2**32 + 1, 10**11]),
            )
            for interval_id, low in enumerate(starts)
        ]

    probes = generate_intervals(150)
    intervals = generate_intervals(100)
    totals_df = overlap_totals(
        spark.createDataFrame(probes, ["key", "probe", "low", "high"]),
        spark.createDataFrame(intervals, ["key", "id", "low", "high"]),
        spark.createDataFrame([("key",)], ["key"]),
        ["probe"],
    )
    overlaps_by_probe = {
        probe: [
            interval[1]
            for interval in intervals
            if interval[2] < high and low < interval[3]
        ]
        for _, probe, low, high in probes
    }
    assert sorted(totals_df.collect()) == [
        (probe, len(ids), min(ids)) for probe, ids in overlaps_by_probe.items() if ids
    ]


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, any_limits, chance
):
    nodes = chance.sample(range(-500, 1500), 1500)
    edges = [
        *pairwise(nodes[:700]),
        *pairwise(nodes[700:1000]),
        *((10**6, node) for node in nodes[1000:]),
        (-999, -999),
    ]
    chance.shuffle(edges)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    with settings(
        spark,
        {"spark.sql.adaptive.coalescePartitions.enabled": "false", **small_batch_conf},
    ):
        actual = connected_components(
            spark.createDataFrame(edges, ["first", "second"])
        ).frame.collect()
    expected = find_connected_components([*nodes, 10**6], edges)
    assert sorted(actual) == sorted(
        (node, component) for node, component in expected.items() if node != component
    )
