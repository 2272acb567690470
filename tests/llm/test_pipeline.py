"""Tests that each corpus pipeline stage removes exactly the expected rows."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, SYLLABLES, generate_prose, table


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    languages = list(SYLLABLES) * 20
    clean_docs = [
        (generate_prose(Random(seed), 120, lang), lang)
        for seed, lang in enumerate(languages)
    ]
    dirty_docs = {
        100: (None, "north"),
        101: ("", None),
        102: ("123 456", "north"),
        110: (clean_docs[0][0].replace(" ", "\n "), None),
        120: (clean_docs[1][0] + " la", "south"),
    }
    rows = [
        (
            doc_id,
            text,
            lang,
            "src1" if doc_id < 3 else ["web", "books", None][doc_id % 3],
            None,
            "clash",
            "clash",
        )
        for doc_id, (text, lang) in [
            *enumerate(clean_docs),
            *dirty_docs.items(),
            (2, clean_docs[2]),
        ]
    ]
    docs = table(spark, rows, f"{DOCUMENT_SCHEMA}, score string, position string")

    ids_by_stage = {}
    for name, run_stage in corpus_pipeline.STAGES:
        run_stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        result_df = spark.read.parquet(str(tmp_path / name))
        assert name == "bpe" or result_df.dtypes == docs.dtypes
        docs, ids_by_stage[name] = result_df, sorted(
            row.doc_id for row in result_df.collect()
        )

    assert ids_by_stage["language_id"] == sorted([*range(60), 2, 110, 120])
    assert ids_by_stage["exact_dedup"] == [*range(60), 120]
    assert ids_by_stage["near_dedup"] == list(range(60))
    assert ids_by_stage["bpe"] == ids_by_stage["mix_sources"] and set(
        ids_by_stage["bpe"]
    ) == set(range(60))
    final_rows = docs.collect()
    shares = {"src1": 10 / 86}
    sizes = Counter(row.source for row in final_rows)
    assert len(final_rows) == 65 and all(
        abs(size - 65 * shares.get(source, 76 / 86 / 3)) < 1
        for source, size in sizes.items()
    )
    assert all(
        row.lang == languages[row.doc_id] and row.n_tokens == len(row.ids) > 0
        for row in final_rows
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("language_id", [3, 4, 4, 5, None, None]),
        ("exact_dedup", [1, 3, 4, None]),
        ("near_dedup", [1, 2, 3, 4, None, None]),
        ("mix_sources", [1, 2, 3, 4, 4, 5, None, None]),
        ("bpe", [1, 2, 3, 4, 4, 5, None, None]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, expected):
    duplicate, long_text, unique = (
        generate_prose(Random(size), size) for size in (30, 100_000, 40)
    )
    texts = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, duplicate),
        (4, duplicate),
        (5, duplicate),
        (None, duplicate),
        (None, unique),
    ]
    rows = [
        (doc_id, text, "north" if doc_id else None, doc_id and "web", None, 0, 0, 0)
        for doc_id, text in texts
    ]
    docs = table(spark, rows, f"{DOCUMENT_SCHEMA}, row int, key int, ids int")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
