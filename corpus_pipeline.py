"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns, including extra columns of any name. Empty input produces empty output.

Texts are never truncated. The first stage drops null and empty texts; later stages treat them as the empty string,
which is not similar to any text and has no tokens. A null language is predicted, a null source is treated as a separate
source, and null ids rank last. Deduplication keeps one of any duplicate rows or identical texts with the same id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyarc.llm import bpe
from skyarc.llm.exact_copies import drop_exact_duplicates
from skyarc.llm.jobs import SOURCE_MIX, default_tokenizer_file, read_documents
from skyarc.llm.language import filter_identified_documents, train_language_model
from skyarc.llm.mixing import get_mixed_documents
from skyarc.llm.near_copies import drop_near_duplicates
from skyarc.plans.staging import stage


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents, relabel all documents, and drop unidentified ones."""
    return filter_identified_documents(docs, train_language_model(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the first of each group."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% similarity of their five-word shingles and keep the first of each cluster."""
    return drop_near_duplicates(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources in their target proportions, keeping every document and oversampling scarce sources.

    Each output file is a contiguous slice of the mix, so it also has the target proportions.
    """
    return get_mixed_documents(docs, SOURCE_MIX)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, token count and decoded text."""
    round_trip = bpe.round_trip(docs, default_tokenizer_file())
    return round_trip.selectExpr(
        "doc_id", "lang", "source", "bigint(size(ids)) AS n_tokens", "ids", "decoded"
    )


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("mix_sources", balance_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet for the next stage."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), as_table=True).frame
    return docs
