"""End-to-end tests of the built-in corpus jobs on the test datasets."""

import hashlib
import re
import struct
import zlib
from collections import Counter
from fractions import Fraction

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from skyarc.definitions import load_definition
from skyarc.llm import jobs
from tests.llm.by_hand import PPMModel, WittenBellModel, classify_by_rules
from tests.llm.support import get_data_dir
from tests.llm.test_licenses import build_shingles
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def documents() -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{get_data_dir()}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    rows = pq.read_table(f"{get_data_dir('sf0.01')}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.mark.parametrize(
    "job",
    [
        jobs.exact_duplicates,
        jobs.near_duplicates,
        jobs.nearest_embeddings,
        jobs.filter_interactions,
    ],
)
def test_job_matches_sql_definition(spark, job):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "labels"):
            connection.read_parquet(f"{get_data_dir()}/{name}.parquet").create_view(
                name
            )
        expected = connection.sql(load_definition(job)).to_arrow_table()
    actual = job(spark, get_data_dir()).toArrow()
    assert (
        actual.schema.names == expected.schema.names
        and actual.schema.types == expected.schema.types
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def test_token_digests(spark, documents):
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_file())
    expected = []
    for doc_id, document in documents.items():
        ids = tokenizer.encode(document["text"], add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(jobs.token_digests(spark, get_data_dir()).collect()) == sorted(
        expected
    )


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def test_pii_detection_matches_regex_reference(spark, texts):
    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 12 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    actual = jobs.personal_data(spark, get_data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts) and any(
        row.spans for row in actual
    )
    for row in actual:
        matches = sorted(
            (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
            for priority, (kind, (pattern, is_valid)) in enumerate(detectors.items())
            for match in re.finditer(pattern, texts[row.doc_id])
            if is_valid(match[0])
        )
        base_spans = [span for *_, span in matches]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in detectors] == [
            sum(span.startswith(kind) for span in base_spans) for kind in detectors
        ]
        assert set(base_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search(
            r"@|\+1 |\b[0-9]{16}\b|[0-9]\.[0-9]+\.[0-9]", texts[row.doc_id]
        )


def test_detects_all_secrets_without_false_positives(spark, texts):
    secret_pattern = re.compile(r'(?i)AKIA\w{16}|(?<=password=)\w+|(?<=token = ")\w+')
    expected = sorted(
        (doc_id, *match.span())
        for doc_id, text in texts.items()
        for match in secret_pattern.finditer(text)
    )
    actual = (
        jobs.secret_findings(spark, get_data_dir("sf0.01"))
        .select("doc_id", "start", "end")
        .collect()
    )
    assert expected and sorted(actual) == expected


def test_held_out_language_predictions_match_reference_ppm(spark, documents):
    actual = jobs.language_predictions(spark, get_data_dir()).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in documents
    }
    is_correct = [
        row.lang_pred == documents[row.doc_id]["lang"] for row in actual if row.held_out
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct)

    training_rows = [documents[row.doc_id] for row in actual if not row.held_out]
    languages = {row["lang"] for row in training_rows}
    models = {
        lang: PPMModel((row["text"] for row in training_rows if row["lang"] == lang), 4)
        for lang in languages
    }
    for row in (row for row in actual if row.held_out):
        text = documents[row.doc_id]["text"]
        bits, lang = min((model.bits(text), lang) for lang, model in models.items())
        assert (row.lang_pred, row.bits_per_byte) == (
            lang,
            pytest.approx(bits / len(models[lang].events(text))),
        )


def test_held_out_toxicity_recall_and_false_positive_rate(spark):
    data_dir = get_data_dir("sf0.1")
    predictions = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, data_dir).collect()
    }
    assert (
        len(predictions) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in predictions.values()
    )
    labels = [
        row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
        if predictions[row["doc_id"]].held_out
    ]
    confusion_matrix = Counter(
        (row["toxic"], predictions[row["doc_id"]].predicted) for row in labels
    )
    assert (
        confusion_matrix[1, 1] > 5 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )


def test_url_verdicts_match_reference_rules_and_models(spark):
    pages = spark.read.parquet(f"{get_data_dir('sf0.01')}/pages.parquet")
    pages = (
        pages.selectExpr("page_id", "url", "pmod(xxhash64(url), 5) != 0 AS learned")
        .orderBy("page_id")
        .collect()
    )
    rule_results = {
        page.url: classify_by_rules(page.url, jobs.URL_RULES) for page in pages
    }
    allow_model, block_model = (
        WittenBellModel(
            {
                page.url
                for page in pages
                if page.learned and rule_results[page.url][3] == verdict
            },
            4,
        )
        for verdict in ("allow", "block")
    )
    actual = (
        jobs.url_verdicts(spark, get_data_dir("sf0.01")).orderBy("page_id").collect()
    )
    for page, row in zip(pages, actual, strict=True):
        *fields, verdict = rule_results[page.url]
        assert row[:5] == (
            page.page_id,
            *fields,
            verdict or ("allow" if row.acceptance >= 0.5 else "block"),
        )
        assert row.ratio == pytest.approx(
            allow_model.mean_log_likelihood(page.url)
            - block_model.mean_log_likelihood(page.url)
        )


def test_url_model_agrees_with_rule_labels(spark):
    labelled_rows = (
        jobs.url_verdicts(spark, get_data_dir("sf0.1"))
        .filter("rule IS NOT NULL")
        .collect()
    )
    assert sum(
        (row.acceptance >= 0.5) == (row.verdict == "allow") for row in labelled_rows
    ) >= 0.9 * len(labelled_rows)


def test_source_schedule_covers_all_documents_and_matches_sequential_reference(
    spark, documents
):
    actual = jobs.source_schedule(spark, get_data_dir()).orderBy("position").collect()
    assert sorted(
        row.doc_id for row in actual if row.selected and row.epoch == 0
    ) == sorted(documents)

    weights = {
        source: Fraction(str(weight))
        for source, weight in jobs.SOURCE_MIX.weights.items()
    }
    other_counts = Counter(
        row["source"] for row in documents.values() if row["source"] not in weights
    )
    shares = weights | {
        source: (1 - sum(weights.values())) * count / other_counts.total()
        for source, count in other_counts.items()
    }
    slot_counts = Counter()
    for slot, row in enumerate(actual):
        eligible_sources = [
            source
            for source, share in shares.items()
            if slot_counts[source] // share <= slot
        ]
        next_source = min(
            eligible_sources,
            key=lambda source: (
                -(-(slot_counts[source] + 1) // shares[source]),
                source,
            ),
        )
        assert (row.position, row.source, row.target_share) == (
            slot,
            next_source,
            pytest.approx(shares[next_source]),
        )
        slot_counts[next_source] += 1


def test_license_findings_match_brute_force(spark, texts):
    templates = [
        (name, build_shingles(text))
        for name, text in jobs.build_license_templates(spark).collect()
    ]
    expected = {}
    for doc_id, text in texts.items():
        doc_shingles = build_shingles(
            " ".join(
                [
                    text,
                    *(
                        f"spdx {tag} spdx"
                        for tag in re.findall(r"Identifier: (\S+)", text)
                    ),
                ]
            )
        )
        matches = [
            (len(shared) / len(template_shingles), len(shared), name, shared)
            for name, template_shingles in templates
            if len(shared := doc_shingles & template_shingles) / len(template_shingles)
            >= (0.8 if len(template_shingles) >= 12 else 1)
        ]
        for score, num_shared, name, shared in sorted(matches):
            if not any(
                shared < other_shared or shared == other_shared and score < other_score
                for other_score, _, _, other_shared in matches
            ):
                expected[doc_id, name] = (doc_id, name, score, num_shared)
    actual = jobs.license_findings(spark, get_data_dir("sf0.01")).collect()
    assert expected and sorted(actual) == sorted(expected.values())


def test_detects_license_notices(spark, documents):
    actual = jobs.license_findings(spark, get_data_dir()).collect()
    expected_ids = {
        doc_id
        for doc_id, row in documents.items()
        if "icense" in row["text"] or "rights reserved" in row["text"]
    }
    assert expected_ids and {row.doc_id for row in actual} == expected_ids
