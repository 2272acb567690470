"""Score texts for toxicity with a factorization machine over hashed terms.

A text's *terms* are its lower-cased words, stripped of surrounding punctuation, plus their prefixes of three to six
characters, which match inflections and spelling variants. The model weights individual terms and all pairwise
interactions, so it can learn that an insult is toxic alongside the name of a group and harmless elsewhere.

Features are selected from per-label term counts. Frequent terms are kept, since they may matter in an interaction.
Rare terms are kept if they are clearly associated with one label, as measured by a shrunk log odds ratio
(``leaning``). That ratio sets a term's feature scale and initial weight, so an insult contributes on its own even if
the few examples containing it are all explained by other insults.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.llm.batches import (
    limit_arrow_batch_size,
    get_offsets,
    sliced_udf,
    iter_slices,
)
from skyarc.llm.bounds import bounded_sample
from skyarc.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from skyarc.llm.frames import pack_rows, sanitise_text, unpack_rows
from skyarc.operators.relational import aggregate_by
from skyarc.plans.staging import lookup, stage

HASH_BITS = 24

_STEM_LENGTHS = range(3, 7)
_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…–—"
# Minimum document frequency of a frequent term, as a fraction of the examples and as a count. Both must be met.
_COMMON_SHARE, _COMMON_EXAMPLES = 0.01, 5
# Critical value of the likelihood-ratio test at p = 0.001.
_CHI_SQUARE_THRESHOLD = 10.8
# Sentinel term, counted once per example to get the per-label totals.
_ANY_TERM = -1


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization ``machine`` and its vocabulary: sorted hashed ``terms``, whose positions are feature indices."""

    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(self.machine.probabilities(_term_sets(texts, self.terms)))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 200_000,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the full text of the documents (``doc_id, text``) labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    Training uses a random sample of at most ``max_examples`` labelled ids. Labels with a null id or any other value
    are ignored, and an id with both labels is treated as toxic. Every row with a sampled id is used, including
    duplicates, and null text is treated as empty. With no training examples, every text scores 1/3.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    deduplicated_labels = stage(
        aggregate_by(valid_labels, ["doc_id"], label="int(max(toxic))")
    ).frame
    sample = lookup(bounded_sample(deduplicated_labels, max_examples, training.seed))
    examples = (
        documents.select("doc_id", "text")
        .join(sample, "doc_id")
        .select(sanitise_text().alias("text"), "label")
    )

    total_exprs = {
        label: f"coalesce(max(IF(term = {_ANY_TERM}, {label}, NULL)), 0)"
        for label in ("clean", "toxic")
    }
    counts = stage(_count_terms(examples), **total_exprs)
    n_clean = counts.observed["clean"]
    n_toxic = counts.observed["toxic"]
    vocabulary = (
        _with_log_odds_ratio(
            counts.frame.filter(F.col("term") != _ANY_TERM), n_clean, n_toxic
        )
        .toArrow()
        .sort_by("term")
    )
    terms = vocabulary["term"].to_numpy()

    features = sliced_udf(lambda texts: _term_sets(texts, terms), "array<int>")(
        F.col("text")
    )
    prior = math.log((n_toxic + 1) / (n_clean + 2))
    train_df = examples.select(features.alias("features"), "label")
    return ToxicityModel(
        terms,
        fit_factorization_machine(
            train_df,
            n_clean + n_toxic,
            vocabulary["leaning"].to_numpy(),
            prior,
            training,
        ),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full ``text``, and ``predicted``: 1 at or above ``threshold``, else 0.

    The score depends only on the text, so identical texts and duplicate rows get exactly the same score. Null or empty
    text has no terms and is scored by the model's bias alone. Each term counts once, regardless of position or text
    length. Other columns pass through unless they share a name with an added one. Empty input gives empty output.
    """
    scored = pack_rows(
        documents, sliced_udf(model.scores, "double")(sanitise_text()).alias("score")
    )
    return unpack_rows(
        scored.withColumn("predicted", (F.col("score") >= threshold).cast("int")),
        "score",
        "predicted",
    )


def _count_terms(examples: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` examples that contain each hashed ``term``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    terms, counts = np.unique(
                        _term_sets(texts).flatten().to_numpy(), return_counts=True
                    )
                    terms = np.append(terms, np.int32(_ANY_TERM))
                    counts = np.append(counts, len(texts))
                    yield pa.record_batch(
                        [terms, counts * (1 - label), counts * label],
                        ["term", "clean", "toxic"],
                    )

    limit_arrow_batch_size(examples.sparkSession)
    partial_counts = examples.mapInArrow(
        count_partition, "term int, clean bigint, toxic bigint"
    )
    return aggregate_by(
        partial_counts, ["term"], clean="sum(clean)", toxic="sum(toxic)"
    )


def _with_log_odds_ratio(counts: DataFrame, n_clean: int, n_toxic: int) -> DataFrame:
    """Select the vocabulary terms with their log odds ratios (``leaning``), where positive values indicate toxicity.

    The ratio is shrunk towards zero for terms with low statistical significance or low label purity.
    """

    def entropy_expr(count_a: str, count_b: str) -> str:
        """Build a SQL expression for the total entropy, in nats, of examples with the given two class counts."""
        return " + ".join(
            f"IF({n} > 0, {n} * ln(({count_a} + {count_b}) / {n}), 0)"
            for n in (count_a, count_b)
        )

    absent_counts = f"({n_clean}L - clean)", f"({n_toxic}L - toxic)"
    gain = f"{entropy_expr(f'{n_clean}L', f'{n_toxic}L')} - ({entropy_expr('clean', 'toxic')}) - ({entropy_expr(*absent_counts)})"
    odds_ratio = f"(toxic + 0.5D) * ({absent_counts[0]} + 0.5D) / ((clean + 0.5D) * ({absent_counts[1]} + 0.5D))"
    shrinkage = f"sqrt(1 - {_CHI_SQUARE_THRESHOLD}D / greatest(2 * ({gain}), {_CHI_SQUARE_THRESHOLD}D))"
    purity = f"(IF({odds_ratio} > 1, toxic, clean) + 0.5D) / (clean + toxic + 1)"
    is_frequent = (
        f"clean + toxic >= {max(_COMMON_SHARE * (n_clean + n_toxic), _COMMON_EXAMPLES)}"
    )
    weighted_terms = counts.selectExpr(
        "*", f"ln({odds_ratio}) * {shrinkage} * pow({purity}, 2) AS leaning"
    )
    return weighted_terms.filter(f"leaning != 0 OR {is_frequent}").select(
        "term", "leaning"
    )


def _term_sets(texts: pa.Array, vocabulary: np.ndarray | None = None) -> pa.ListArray:
    """Return each text's sorted, distinct terms as hashes, or as ``vocabulary`` indices with unknown terms dropped."""
    token_lists = pc.utf8_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    words = pc.utf8_lower(pc.utf8_trim(tokens.dictionary, _PUNCTUATION))
    stems = (
        _hash_terms(pc.utf8_slice_codeunits(words, 0, length), seed=1)
        for length in _STEM_LENGTHS
    )
    terms = np.column_stack([_hash_terms(words, seed=0), *stems])
    terms[pc.binary_length(words).to_numpy() == 0] = -1
    if vocabulary is not None:
        terms = (
            pc.index_in(terms.ravel(), pa.array(vocabulary, pa.int32()))
            .fill_null(-1)
            .to_numpy()
            .reshape(terms.shape)
        )

    token_terms = terms[tokens.indices.to_numpy()]
    text_indices = np.repeat(np.arange(len(texts)), np.diff(get_offsets(token_lists)))
    pairs = np.sort(
        (text_indices[:, None] << HASH_BITS | token_terms)[token_terms >= 0]
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << HASH_BITS)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), (pairs % (1 << HASH_BITS)).astype(np.int32)
    )


def _hash_terms(terms: pa.Array, seed: int) -> np.ndarray:
    encoded = terms.cast(pa.large_binary()).dictionary_encode()
    distinct_terms = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(term, seed) for term in distinct_terms), np.uint64
    )
    return (hashes >> 64 - HASH_BITS).astype(np.int32)[encoded.indices.to_numpy()]
