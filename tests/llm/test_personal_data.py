"""Tests for base PII patterns, the semi-Markov model and redaction. All personal data here is synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pytest

from skyarc.llm import semi_markov
from skyarc.llm.jobs import build_personal_data_report
from skyarc.llm.personal_data import find_personal_data, redact_spans, train_span_model
from skyarc.llm.semi_markov import Span
from tests.llm.support import TEXT_SCHEMA, generate_prose, table, generate_words

LABELLED_SCHEMA = "text string, spans array<struct<kind string, start int, end int>>"


def passage(rng: Random) -> tuple[str, list[Span]]:
    name = " ".join(generate_words(rng, 2)).title()
    kind, cue, value = rng.choice(
        [
            ("name", "Dr. ", name),
            ("phone", "", "(###) ###-####"),
            ("address", "at ", f"## {name} Street"),
            (None, "order ", "######"),
            (None, "", name),
        ]
    )
    prefix = f"{generate_prose(rng, 6)} {cue}"
    value = re.sub("#", lambda _: str(rng.randrange(10)), value)
    return f"{prefix}{value} {generate_prose(rng, 6)}", (
        [Span(kind, len(prefix), len(prefix + value))] if kind else []
    )


def passages(seed: int, count: int) -> list[tuple[str, list[Span]]]:
    rng = Random(seed)
    return [passage(rng) for _ in range(count)]


@pytest.fixture(scope="module")
def labelled(spark):
    unusable = [
        (None, []),
        ("Text", None),
        ("Text", [(None, 0, 4)]),
        ("lower case", [("name", 0, 5)]),
    ]
    return table(spark, passages(1, 1000) + unusable, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return train_span_model(labelled)


def test_base_patterns_detect_expected_spans(spark):
    cases = {
        None: [],
        "": [],
        "🙂 a.b@c.de_f@g.hi x@y": [("email", "a.b@c.de"), ("email", "_f@g.hi")],
        "1.2.3.4.5.6.7.8 256.1.1.1.1 0001.2.3.255": [
            ("ip", "1.2.3.4"),
            ("ip", "5.6.7.8"),
            ("ip", "0001.2.3.255"),
        ],
        "4111 1111-1111 1111, 4111111111111112, 4111111111111111 1234": [
            ("card", "4111 1111-1111 1111")
        ],
        "+1 (555) 010-0199. +1 234 and +1234567890123456": [
            ("phone", "+1 (555) 010-0199")
        ],
        "+100.200.30.40@a.bc": [
            ("email", "+100.200.30.40@a.bc"),
            ("phone", "+100.200.30.40"),
            ("ip", "100.200.30.40"),
        ],
        "a" * 300_000
        + " "
        + "1" * 300_000
        + ".1.1.1 end@of.text": [("email", "end@of.text")],
    }
    untrained_model = train_span_model(table(spark, [], LABELLED_SCHEMA))
    documents = table(
        spark,
        [(None, text, "clash") for text in [*cases, *cases]],
        f"{TEXT_SCHEMA}, spans string",
    )
    results = find_personal_data(documents, untrained_model).collect()
    assert len(results) == 2 * len(cases)
    for row in results:
        assert [
            (span.kind, row.text[span.start : span.end]) for span in row.spans
        ] == cases[row.text]


def test_detects_held_out_spans_with_exact_boundaries(spark, model):
    held_out = passages(2, 300)
    results = find_personal_data(
        table(spark, enumerate(text for text, _ in held_out)), model
    ).collect()
    assert sum(
        [span[:3] for span in row.spans] == held_out[row.doc_id][1] for row in results
    ) >= 0.95 * len(held_out)


def test_trains_on_single_long_document_with_unlearnable_span(spark, caplog):
    full_text, spans = "lower case\n", [Span("name", 0, 5)]
    for text, passage_spans in passages(1, 1000):
        spans += [
            Span(kind, len(full_text) + start, len(full_text) + end)
            for kind, start, end in passage_spans
        ]
        full_text += text + "\n"
    model = train_span_model(
        table(spark, [(full_text, spans)], LABELLED_SCHEMA), max_length=150
    )
    held_out = passages(2, 100)
    assert (
        sum(model.spans(text) == expected for text, expected in held_out) >= 95
        and "1 labelled spans" in caplog.text
    )


def test_detects_no_spans_in_plain_prose(model):
    assert model.spans(generate_prose(Random(3), 5000)) == []


def test_gradients_and_viterbi_match_brute_force_enumeration():
    example = semi_markov._build_example(
        "Ann Lee 12 to Bo", [Span("a", 0, 7), Span("b", 8, 10)], ["a", "b"]
    )
    example = example._replace(features=np.arange(len(example.labels))[:, None])
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(len(example.labels), 3))
    transitions = np.pad(rng.normal(size=(2, 2)), (1, 0))

    def enumerate_segmentations(start: int) -> list[list[tuple]]:
        edges = np.flatnonzero(example.source >= start)
        continuations = (
            (edge, rest)
            for edge in edges
            for rest in enumerate_segmentations(example.target[edge])
        )
        return [[]] + [
            [(edge, label), *rest] for edge, rest in continuations for label in (1, 2)
        ]

    def count_features(path: list[tuple]) -> np.ndarray:
        segment_counts = np.zeros_like(weights)
        transition_counts = np.zeros_like(transitions)
        for edge, label in path:
            segment_counts[edge, label] = 1
        for (edge, label), (next_edge, next_label) in zip(path, path[1:]):
            transition_counts[label, next_label] += (
                example.target[edge] == example.source[next_edge]
            )
        return np.append(segment_counts, transition_counts)

    paths = enumerate_segmentations(0)
    all_counts = np.array([count_features(path) for path in paths])
    potentials = np.exp(all_counts @ np.append(weights, transitions))
    observed = count_features(
        [(edge, label) for edge, label in enumerate(example.labels) if label]
    )
    gradients = semi_markov._compute_gradients([example], weights, transitions)
    assert np.allclose(
        np.append(*gradients), observed - potentials @ all_counts / potentials.sum()
    )
    scores = semi_markov._segment_scores(weights, example.features)
    assert (
        semi_markov._viterbi_decode(example.source, example.target, scores, transitions)
        == paths[potentials.argmax()]
    )


def test_report_counts_base_spans_and_lists_model_spans(spark, labelled):
    documents = table(
        spark, [(7, "thing Dr. Anth Ering wh a@b.example or +1 (555) 010-0199")]
    )
    report = build_personal_data_report(documents, labelled)
    digest = hashlib.sha256(b"email:24:35,phone:39:56").hexdigest()
    assert report.collect() == [
        (7, 1, 0, 0, 1, digest, "name:10:20,email:24:35,phone:39:56")
    ]


def test_redaction(spark, model):
    documents = table(
        spark, [(1, "é +100.200.30.40@a.bc and 10.0.0.1!"), (2, "clean"), (3, None)]
    )
    results = find_personal_data(documents, model).select(redact_spans()).collect()
    assert [text for (text,) in results] == ["é <EMAIL> and <IP>!", "clean", None]


def test_redacts_long_text_with_many_spans(spark):
    spans = [
        {"kind": "ip", "start": start, "end": start + 8}
        for start in range(2, 11 * 100_000, 11)
    ]
    redacted_df = table(
        spark, [("é 10.0.0.1 " * 100_000, spans), ("unscanned", None)], LABELLED_SCHEMA
    ).select(redact_spans())
    assert [text for (text,) in redacted_df.collect()] == ["é <IP> " * 100_000, None]


def test_empty_input_returns_no_rows(spark, model):
    assert find_personal_data(table(spark, []), model).collect() == []
