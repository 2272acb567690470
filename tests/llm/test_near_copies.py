"""Tests that near-duplicate components match a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest

from skyarc.llm.frames import sanitise_text
from skyarc.llm.lsh_forest import build_lsh_forest
from skyarc.llm.near_copies import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from skyarc.llm.shingles import sketch
from tests.llm.support import TEXT_SCHEMA, table, generate_words
from tests.support.compare import assert_same_rows
from tests.support.data import collect_rows


def build_shingles(text: str | None, width: int) -> set:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force_deduplicate(rows: list[tuple], width: int = 5) -> list[dict]:
    shingle_sets = [(doc_id, build_shingles(text, width)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 100 * len(left & right) >= 80 * len(left | right)
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    component_ids = {doc_id: min(members) for doc_id, members in components.items()}
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": component_ids[doc_id],
            "kept": doc_id == component_ids[doc_id],
        }
        for doc_id, shingles in shingle_sets
    ]


def apply_random_edits(rng: Random, original: list[str], num_edits: int) -> list[str]:
    edit_indices = set(rng.sample(range(len(original)), num_edits))
    return [
        f"edit{rng.getrandbits(30)}" if index in edit_indices else word
        for index, word in enumerate(original)
    ]


def generate_adversarial_corpus(seed: int) -> list[tuple]:
    """Generate a cluster near the similarity threshold, texts sharing a passage, a long chain and small clusters."""
    rng = Random(seed)
    base, passage, chain_words = (
        generate_words(rng, 150),
        generate_words(rng, 100),
        generate_words(rng, 120),
    )
    texts = [apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(150)]
    texts += [passage + generate_words(rng, rng.randint(8, 60)) for _ in range(120)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-10:]]
    texts += [chain_words := apply_random_edits(rng, chain_words, 2) for _ in range(25)]
    for _ in range(30):
        original = generate_words(rng, rng.randint(20, 200))
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 3)) for _ in range(3)
        ]
    rng.shuffle(texts)
    return [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]


LONG_DOCUMENT_WORDS = generate_words(Random(5), 60_000)
EDGE_CASE_ROWS = [
    *enumerate(
        [
            None,
            None,
            "",
            " \n",
            "one",
            " ONE\t",
            "one two",
            "É x",
            "é x",
            "a b c d e",
            "a b c d e f",
        ]
    ),
    (20, "a b c d e f g h"),
    (21, "a b c d e f g h i"),
    (30, " ".join(LONG_DOCUMENT_WORDS)),
    (31, " ".join(LONG_DOCUMENT_WORDS[:55_000])),
    (32, " ".join(LONG_DOCUMENT_WORDS[:40_000])),
    (40, "listed twice in the table"),
    (40, "listed twice in the table"),
    (50, "one"),
    (50, "one two"),
    (None, "one"),
    (None, "nameless"),
]


def test_components_match_brute_force_on_clusters_and_chains(spark, any_limits):
    rows = generate_adversarial_corpus(seed=1)
    assert_same_rows(
        collect_rows(find_near_duplicates(table(spark, rows))),
        brute_force_deduplicate(rows),
    )


def test_small_region_size_preserves_components(spark):
    rows = generate_adversarial_corpus(seed=2)
    result_df = find_near_duplicates(
        table(spark, rows),
        SimilarityConfig(shingle_words=4, region_size=1, region_strays=32),
    )
    assert_same_rows(collect_rows(result_df), brute_force_deduplicate(rows, width=4))


def generate_form_letters(count: int, planted: int) -> list[tuple]:
    """Generate 240-word letters with 20 ten-valued fields, then append `planted` copies with a few fields changed."""
    rng = Random(4)
    template = generate_words(rng, 240)
    forms = [[rng.randrange(10) for _ in range(20)] for _ in range(count)]
    for original in rng.sample(forms, planted):
        changed_fields = rng.sample(range(20), rng.randint(2, 7))
        forms.append(
            [
                (value + (field in changed_fields)) % 10
                for field, value in enumerate(original)
            ]
        )
    texts = (
        [
            f"f{i}v{form[i // 12]}" if i % 12 == 6 else word
            for i, word in enumerate(template)
        ]
        for form in forms
    )
    return [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]


def test_lsh_tree_descent_finds_near_duplicate_form_letters(spark):
    rows = generate_form_letters(600, planted=200)
    expected = brute_force_deduplicate(rows, width=4)
    assert sum(not row["kept"] for row in expected) > 150
    result_df = find_near_duplicates(
        table(spark, rows), SimilarityConfig(shingle_words=4, region_strays=8)
    )
    assert_same_rows(collect_rows(result_df), expected)


@pytest.fixture
def odd_documents(spark):
    return table(
        spark,
        [(*row, 0, 0, 0) for row in EDGE_CASE_ROWS],
        f"{TEXT_SCHEMA}, sketch int, row int, component int",
    )


def test_components_match_brute_force_on_edge_cases(odd_documents):
    assert_same_rows(
        collect_rows(find_near_duplicates(odd_documents)),
        brute_force_deduplicate(EDGE_CASE_ROWS),
    )


def test_keeps_one_row_per_component(odd_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    expected = [0, 1, 2, 3, 4, 7, 8, 9, 10, 20, 30, 32, 40, None, None]
    assert_same_rows(
        collect_rows(deduplicated_df.select("doc_id")),
        [{"doc_id": doc_id} for doc_id in expected],
    )


def test_large_cluster_yields_few_candidate_pairs_per_document(spark):
    rng = Random(3)
    base = generate_words(rng, 200)
    documents = table(
        spark,
        [
            (doc_id, " ".join(apply_random_edits(rng, base, 1)))
            for doc_id in range(1500)
        ],
    )
    signatures = documents.withColumn(
        "signature", sketch(sanitise_text(), width=5, words=32, seed=0)["signature"]
    )
    candidates = build_lsh_forest(signatures, region_size=8).candidates
    assert (
        1450 < candidates.filter("best").count() < 1500
        and candidates.count() < 10 * 1500
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []
