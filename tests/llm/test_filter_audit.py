"""Test the filter audit against a brute-force run of every filter permutation."""

from collections import Counter
from itertools import permutations
from random import Random

from pyspark.sql import functions as F

from skyarc.llm.filter_audit import (
    QUALITY_FILTERS,
    audit_filters,
    flag_quality_failures,
)
from tests.llm.support import TEXT_SCHEMA, table


def test_metrics_match_brute_force_permutations(spark):
    rng = Random(1)
    parts = (
        ["hot"] * 300 + [None] * 30 + ["lone", *(f"small{i % 40}" for i in range(120))]
    )
    rows = [
        (part, *(rng.choice([True, False, False, None]) for _ in range(5)), "clash")
        for part in parts
    ]
    flags_df = table(
        spark,
        rows,
        "part string, w boolean, x boolean, y boolean, z boolean, good boolean, cell string",
    )
    documents = flags_df.collect()

    steps, shapley = [], Counter()
    for part in set(parts):
        part_rows = [row for row in documents if row.part == part]
        for order in permutations("wxyz"):
            remaining = part_rows
            for step, name in enumerate(order, start=1):
                failing, removed = (
                    [row for row in subset if row[name]]
                    for subset in (part_rows, remaining)
                )
                remaining = [row for row in remaining if not row[name]]
                unique_failures = sum(
                    sum(bool(row[other]) for other in order) == 1 for row in failing
                )
                good_lost = sum(bool(row.good) for row in removed)
                metrics = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    unique_failures,
                    good_lost,
                )
                steps.append((name, (part, "".join(order), step, *metrics)))
                shapley[part, name] += len(removed)

    actual = audit_filters(
        flags_df, {name: name for name in "wxyz"}, good_lost=F.col("good")
    ).collect()
    assert Counter(actual) == Counter(
        (*row, shapley[row[0], name]) for name, row in steps
    )


def test_filter_thresholds_and_edge_cases(spark, any_limits):
    def make_unique_words(count: int, sep: str = " ") -> str:
        return sep.join(f"w{i}" for i in range(count))

    cases = [
        (1, make_unique_words(200, "\t\x0b\r\n"), ""),
        (2, make_unique_words(199) + "\xa0unbroken\x1f ", "A"),
        (3, f"{make_unique_words(100)} {make_unique_words(100)}", ""),
        (4, f"{make_unique_words(100)} {make_unique_words(100)} w0", "B"),
        (5, f"{make_unique_words(100)} {make_unique_words(100)} W0", ""),
        (6, "A" + "🙂" * 48 + "É", "A"),
        (7, "A" + "🙂" * 48, "AC"),
        (8, make_unique_words(200_000) + "|", "D"),
        (9, None, "A"),
        (10, "", "AE"),
        (11, "tied", "A"),
        (11, "tied", "A"),
        (12, "tied", "AE"),
        (13, "tied ", "A"),
        (None, "tied", "A"),
    ]
    rows = [
        (doc_id, text, None if doc_id == 12 else "web", "clash", "clash")
        for doc_id, text, _ in cases
    ]
    actual = flag_quality_failures(
        table(spark, rows, f"{TEXT_SCHEMA}, source string, digest string, part string")
    ).collect()
    failures = [
        (
            row.doc_id,
            "".join(code for code, name in QUALITY_FILTERS.items() if row[name]),
        )
        for row in actual
    ]
    assert Counter(failures) == Counter((doc_id, codes) for doc_id, _, codes in cases)
    assert [row.doc_id for row in actual if row.part == ""] == [12]


def test_output_is_complete_for_high_cardinality_parts(spark):
    flags_df = spark.range(1000).selectExpr(
        "id AS part", *(f"id % {n} = 0 AS by_{n}" for n in range(2, 7))
    )
    audit_df = audit_filters(flags_df, {str(n): f"by_{n}" for n in range(2, 7)})
    num_passing = sum(all(i % n for n in range(2, 7)) for i in range(1000))
    assert audit_df.selectExpr("count(1)", "sum(removed)").first() == (
        600_000,
        120 * (1000 - num_passing),
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_filters(
            flag_quality_failures(table(spark, [], f"{TEXT_SCHEMA}, source string")),
            QUALITY_FILTERS,
        ).collect()
        == []
    )
