"""Tests that mixing matches sequential earliest-deadline-first scheduling and stays within one block of its targets."""

import math
from collections import Counter
from fractions import Fraction
from heapq import heappop, heappush
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyarc.llm.deadlines import schedule_earliest_deadline_first
from skyarc.llm.mixing import LengthPolicy, Mixture, mix_sources, get_mixed_documents
from tests.llm.support import assert_no_python_or_cross_joins, table

SCHEMA = "doc_id bigint, source string, text string, slot string, units int"
SOURCE_SIZES = {"web": 400, "books": 60, None: 25, "code": 3, "spam": 10}
SOURCE_WEIGHTS = {None: 6, "books": 14, "code": 2, "spam": 0, "web": 22}


@pytest.fixture
def documents(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    texts = {0: None, 1: "", 2: "long " * 100_000}
    rows = [
        (doc_id, source, texts.get(doc_id, "text"), "clash", doc_id % 9 or None)
        for doc_id, source in enumerate(sources)
    ]
    return table(spark, rows, SCHEMA)


def compute_reference_order(num_slots: int) -> list:
    shares = {
        source: Fraction(weight, sum(SOURCE_WEIGHTS.values()))
        for source, weight in SOURCE_WEIGHTS.items()
        if weight
    }
    allocated, order = Counter(), []
    for slot in range(num_slots):
        released = [
            source
            for source, share in shares.items()
            if math.floor(allocated[source] / share) <= slot
        ]
        order.append(
            min(
                released,
                key=lambda source: math.ceil((allocated[source] + 1) / shares[source]),
            )
        )
        allocated[order[-1]] += 1
        assert all(
            abs(allocated[source] - share * (slot + 1)) < 1
            for source, share in shares.items()
        )
    return order


def test_schedule_matches_priority_queue_reference(spark):
    rng, num_slots = Random(1), 6000
    releases = [max(0, slot - int(rng.paretovariate(0.5))) for slot in range(num_slots)]
    jobs = [
        (job, release, release + int(rng.paretovariate(0.5)) % 9000)
        for job, release in enumerate(releases)
    ]
    arrivals = sorted(jobs, key=lambda job: -job[1])
    queue = []
    expected = {}
    for slot in range(num_slots):
        while arrivals and arrivals[-1][1] <= slot:
            job, _, deadline = arrivals.pop()
            heappush(queue, (deadline, job))
        expected[heappop(queue)[1]] = slot
    result_df = schedule_earliest_deadline_first(
        table(spark, jobs, "job int, release bigint, deadline bigint"),
        num_slots,
        ["job"],
    )
    assert dict(result_df.select("job", "slot").collect()) == expected


@pytest.mark.parametrize(
    "block_size, any_limits", [(1, "roomy"), (4, "cramped")], indirect=["any_limits"]
)
def test_mix_matches_pfair_schedule(documents, block_size, any_limits, capsys):
    scheduled_df = mix_sources(
        documents, Mixture(SOURCE_WEIGHTS, length=101, block_size=block_size)
    )
    rows = scheduled_df.drop("text").collect()
    selected_rows = sorted(
        (row for row in rows if row.selected), key=lambda row: row.position
    )

    assert [row.position for row in selected_rows] == list(range(101 * block_size))
    assert [row.source for row in selected_rows] == [
        source for source in compute_reference_order(101) for _ in range(block_size)
    ]
    assert all(row.release <= row.slot < row.deadline for row in selected_rows)
    assert sorted(row.doc_id for row in rows if row.epoch == 0) == list(
        range(sum(SOURCE_SIZES.values()))
    )
    assert all(
        row.slot is None and not row.selected for row in rows if row.source == "spam"
    )
    selection_counts = Counter(
        row.doc_id for row in selected_rows if row.source == "code"
    ).values()
    assert (
        len(selection_counts) == 3
        and max(selection_counts) - min(selection_counts) <= 1
    )
    assert_no_python_or_cross_joins(scheduled_df, capsys)


@pytest.mark.parametrize("unit", [100, Fraction(44)])
def test_decimal_and_fractional_weights_give_the_same_mix(documents, unit):
    shares = {source: weight / unit for source, weight in SOURCE_WEIGHTS.items()}
    assert [
        row.source
        for row in get_mixed_documents(documents, Mixture(shares, length=60)).collect()
    ] == compute_reference_order(60)


def test_size_weighted_mix_is_within_one_document_of_target(documents):
    mixture = Mixture({"web": 1, "books": 3}, length=40, block_size=20)
    mixed_df = mix_sources(documents, mixture, size=F.col("units")).where("selected")
    totals = dict(
        mixed_df.groupBy("source").agg(F.sum(F.coalesce("units", F.lit(1)))).collect()
    )
    assert 200 <= totals["web"] < 208 and 600 <= totals["books"] < 608


def test_order_depends_on_seed_but_not_partitioning(documents):
    mixture = Mixture(SOURCE_WEIGHTS, length=60)
    baseline, repartitioned, reseeded = (
        get_mixed_documents(df, mixture, seed=seed).collect()
        for df, seed in ((documents, 0), (documents.repartition(9), 0), (documents, 1))
    )
    assert baseline == repartitioned != reseeded
    assert [row.source for row in baseline] == compute_reference_order(60) and set(
        baseline
    ) <= set(documents.collect())


@pytest.mark.parametrize(
    "weights, length, web, books",
    [
        ((20, 3), LengthPolicy.COMPLETE, 400, 60),
        ((20, 3), LengthPolicy.WITHOUT_REPEATS, 400, 60),
        ((2, 1), LengthPolicy.COMPLETE, 400, 200),
        ((2, 1), LengthPolicy.WITHOUT_REPEATS, 120, 60),
    ],
)
def test_length_is_derived_from_weights_and_source_sizes(
    documents, weights, length, web, books
):
    mixed_df = mix_sources(
        documents.drop("text"),
        Mixture(dict(zip(("web", "books"), weights)), length=length),
    )
    rows = mixed_df.where("selected").collect()
    assert Counter(row.source for row in rows) == {"web": web, "books": books}
    assert len({row.doc_id for row in rows}) == web + SOURCE_SIZES["books"]


def test_many_skewed_sources_stay_within_one_block_of_target(spark):
    source_expr = "CASE WHEN id < 2000 THEN string(id) WHEN id % 3 = 0 THEN 'hot' ELSE 'large' || bit_count(id) END"
    documents = spark.range(200_000).selectExpr(
        "id AS doc_id", f"{source_expr} AS source"
    )
    mixed_pdf = (
        mix_sources(documents, Mixture({}, others=1))
        .toArrow()
        .to_pandas()
        .sort_values("position")
    )

    assert (
        np.array_equal(mixed_pdf.position, np.arange(200_000))
        and mixed_pdf.doc_id.is_unique
    )
    positions_by_source = mixed_pdf.groupby("source").position
    prior_count = positions_by_source.cumcount()
    source_size = positions_by_source.transform("size")
    # A source lags its target most just before it is scheduled, and leads it most just after.
    assert (
        source_size * mixed_pdf.position - prior_count * len(mixed_pdf) < len(mixed_pdf)
    ).all()
    assert (
        (prior_count + 1) * len(mixed_pdf) - source_size * (mixed_pdf.position + 1)
        < len(mixed_pdf)
    ).all()


def test_handles_null_ids_duplicate_ids_and_missing_source(spark):
    rows = [
        (None, "a", "one"),
        (None, "a", "two"),
        (1, "a", "twice"),
        (1, "a", "twice"),
    ]
    documents = table(spark, rows, "doc_id bigint, source string, key string")
    assert Counter(
        get_mixed_documents(documents, Mixture({"a": 1, "absent": 10**9})).collect()
    ) == Counter(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        get_mixed_documents(
            table(spark, [], SCHEMA), Mixture(SOURCE_WEIGHTS, others=1)
        ).collect()
        == []
    )
