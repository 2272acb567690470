"""Predefined corpus processing jobs.

Most jobs read a directory with ``documents``, ``labels``, ``embeddings`` and ``pages`` as ``<table>.parquet``. The
report builders also need labelled examples or a second copy of the corpus, so they take DataFrames instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyarc.llm import bpe
from skyarc.llm.credentials import scan_for_secrets, train_secret_model
from skyarc.llm.exact_copies import find_exact_duplicates
from skyarc.llm.filter_audit import (
    QUALITY_FILTERS,
    audit_filters,
    flag_quality_failures,
)
from skyarc.llm.impact_search import to_fixed_point, find_top_matches
from skyarc.llm.language import identify_languages, train_language_model
from skyarc.llm.licenses import find_licenses, build_license_templates
from skyarc.llm.manifest import get_sibling_digests, verify_copy
from skyarc.llm.mixing import Mixture, mix_sources
from skyarc.llm.near_copies import SimilarityConfig, find_near_duplicates
from skyarc.llm.personal_data import BASE_PATTERNS, find_personal_data, train_span_model
from skyarc.llm.starter_examples import StarterExamples
from skyarc.llm.toxicity import score_toxicity, train_toxicity_model
from skyarc.llm.url_rules import ALLOW, BLOCK, Rule, index_rules, create_rule_table
from skyarc.llm.urls import filter_urls, label_by_rules, train_url_model
from skyarc.operators.relational import aggregate_by

URL_RULES = (
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
# Upsample three sources to fixed shares; the other sources split the remainder proportionally.
SOURCE_MIX = Mixture({"src1": 0.10, "src2": 0.08, "src3": 0.06}, others=0.76)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: ``doc_id``, plus ``quality`` and ``toxic`` as 0 or 1."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def default_tokenizer_file() -> str:
    """Return the path of the word-level vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash both outputs so that runs can be compared."""
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    encoded = bpe.encode(read_documents(spark, data_dir), tokenizer_file, packed=True)
    return bpe.decode(encoded, tokenizer_file).selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner-product matches for every 100th embedding, in fixed point with 10 fractional bits."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", to_fixed_point(F.col("embedding"), 1024).alias("vector")
    )
    return find_top_matches(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to a model trained on the rule-labelled pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = index_rules(create_rule_table(spark, URL_RULES))
    return filter_urls(
        pages, rules, train_url_model(label_by_rules(pages, rules))
    ).drop("url")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_documents(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def personal_data(
    spark: SparkSession, data_dir: str, examples: StarterExamples = StarterExamples()
) -> DataFrame:
    """Run :func:`build_personal_data_report` on a corpus without labelled spans, training on the starter examples."""
    documents = read_documents(spark, data_dir)
    return build_personal_data_report(documents, examples.passages(documents))


def build_personal_data_report(
    documents: DataFrame, labelled_passages: DataFrame
) -> DataFrame:
    """Train on ``labelled_passages``, then count and list the personal data spans in each document.

    The counts and ``base_sha256`` cover only base pattern matches; ``spans`` also includes the model's predictions.
    """

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, span -> span.kind || ':' || span.start || ':' || span.end), ',')"

    detections = find_personal_data(
        documents.select("doc_id", "text"), train_span_model(labelled_passages)
    )
    return detections.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_PATTERNS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training for evaluation."""
    documents = read_documents(spark, data_dir).withColumn(
        "held_out", F.expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    predictions = identify_languages(
        documents, train_language_model(documents.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def source_schedule(
    spark: SparkSession, data_dir: str, mixture: Mixture = SOURCE_MIX
) -> DataFrame:
    """Return each document's positions in the shortest mix that meets the target shares and includes all documents."""
    return mix_sources(
        read_documents(spark, data_dir).select("doc_id", "source"), mixture
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% four-word shingle similarity and map each to its cluster's canonical document."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def secret_findings(
    spark: SparkSession, data_dir: str, examples: StarterExamples = StarterExamples()
) -> DataFrame:
    """Run :func:`build_secret_report` on a corpus without labelled findings, training on the starter examples."""
    documents = read_documents(spark, data_dir)
    return build_secret_report(documents, examples.findings(documents))


def build_secret_report(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Train on labelled ``findings``, then locate secrets without exposing their values. Uses ``source`` as the path."""
    secrets = scan_for_secrets(documents, train_secret_model(findings), path="source")
    return secrets.select("doc_id", "start", "end", "kind", "probability")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the common licences that each document quotes or names."""
    return find_licenses(
        read_documents(spark, data_dir), build_license_templates(spark)
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per quality filter and source for all orderings of the five filters, including losses by label."""
    labels = aggregate_by(
        read_labels(spark, data_dir),
        ["doc_id"],
        good="bool_or(quality = 1)",
        toxic="bool_or(toxic = 1)",
    )
    filter_results = flag_quality_failures(read_documents(spark, data_dir)).join(
        labels, "doc_id", "left"
    )
    return audit_filters(
        filter_results,
        QUALITY_FILTERS,
        good_lost=F.col("good"),
        toxic_lost=F.col("toxic"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the documents from training for evaluation."""
    documents = read_documents(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 5 <=> 0")
    model = train_toxicity_model(
        documents, read_labels(spark, data_dir).filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def build_integrity_report(documents: DataFrame, corpus_copy: DataFrame) -> DataFrame:
    """Verify each document's row in ``corpus_copy`` against the original Merkle root, and hash its proof."""
    proof_sha256 = F.sha2(get_sibling_digests(F.col("proof")), 256).alias(
        "proof_sha256"
    )
    verification = verify_copy(documents, corpus_copy)
    return verification.select(
        "doc_id", "leaf", "subroot", "root", proof_sha256, "folded_root", "verified"
    )
