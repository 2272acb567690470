"""Test PPM model training, code lengths and language identification on held-out texts."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from skyarc.llm.language import (
    identify_languages,
    filter_identified_documents,
    train_language_model,
)
from tests.llm.support import SYLLABLES, TEXT_SCHEMA, generate_prose, table

LABELLED_SCHEMA = f"{TEXT_SCHEMA}, lang string"
NGRAM_ORDER = 3
TRAINING_ROWS = [
    (doc_id, generate_prose(Random(doc_id), 80, lang), lang)
    for doc_id, lang in enumerate(list(SYLLABLES) * 10)
]
UNUSABLE_TRAINING_ROWS = [
    (None, None, "north"),
    (90, "", "silent"),
    (91, "unlabelled", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        table(spark, TRAINING_ROWS + UNUSABLE_TRAINING_ROWS, LABELLED_SCHEMA),
        order=NGRAM_ORDER,
    )


def test_sample_is_stratified_by_language_and_counts_are_not_pruned(spark):
    rows = [(None, chr(0x4E00 + i) * 3, "common") for i in range(500)] + [
        (None, "rare", "rare")
    ]
    sampled_model = train_language_model(
        table(spark, rows, LABELLED_SCHEMA), order=NGRAM_ORDER, max_examples=40
    )
    # Each text contributes one unique node made up of a start byte and the text's first three bytes.
    prefix_masks = [
        (tree.nodes >> 24 == 0x1FF) & (tree.nodes >> 16 != 0x1FFFF)
        for tree in sampled_model.trees.values()
    ]
    assert list(map(sum, prefix_masks)) == [20, 1]


def test_probabilities_sum_to_one_for_each_context(model):
    for tree in model.trees.values():
        for context in (b"thi", b"zzz", b"sch"):
            ngrams = int.from_bytes(context) << 8 | np.arange(256)
            assert np.exp2(
                -tree.code_lengths(ngrams, model.order)
            ).sum() == pytest.approx(1)


def test_identifies_language_of_held_out_texts(spark, model):
    rows = [
        (doc_id, generate_prose(Random(doc_id), 15, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 30, 100)
    ]
    rows.append(
        (
            1,
            generate_prose(Random(1), 50, "south")
            + " "
            + generate_prose(Random(2), 1000, "east").upper() * 400,
            "east",
        )
    )
    actual = (
        identify_languages(table(spark, rows, LABELLED_SCHEMA), model)
        .drop("text")
        .collect()
    )
    assert len(actual) == len(rows) and all(
        row.lang_pred == row.lang and 0.99 < row.score <= 1 for row in actual
    )


def test_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "12 + 3 … 🙂",
        "日本語",
        "thing and thouing",
        "thing and thouing",
    ]
    rows = [(None, text, "old", "clash", "clash") for text in texts]
    documents_df = table(spark, rows, f"{LABELLED_SCHEMA}, score string, guess string")
    actual = identify_languages(documents_df, model).collect()
    assert [(row.lang_pred, row.score, row.guess) for row in actual[:3]] == [
        ("und", 0, "clash")
    ] * 3
    assert actual[3].lang_pred in SYLLABLES
    assert (
        filter_identified_documents(documents_df, model).collect()
        == [(None, "thing and thouing", "north", "clash", "clash")] * 2
    )


def test_ties_are_broken_by_language_name(spark):
    tied_df = table(
        spark, [(1, "same text", "b"), (2, "same text", "a")], LABELLED_SCHEMA
    )
    predictions_df = identify_languages(tied_df, train_language_model(tied_df))
    assert predictions_df.select("lang_pred", "score").collect() == [("a", 0.5)] * 2


def test_empty_inputs(spark, model):
    assert identify_languages(table(spark, []), model).collect() == []
    empty_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(table(spark, [(1, "text")]), empty_model).first().lang_pred
        == "und"
    )
