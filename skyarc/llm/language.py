"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest context in which
it was observed, after an escape from every longer one (method C with exclusions; Moffat, "Implementing the PPM Data
Compression Scheme", 1990). Counts are fixed after training, and a text is assigned the language that encodes it in
the fewest bits. Texts are first lower-cased, and each run of non-letter ASCII characters becomes one space.

A byte string of up to seven bytes is packed into one integer, its *node*: a leading 1 bit followed by the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.llm.batches import (
    SLICE_SIZE,
    get_value_bytes,
    limit_arrow_batch_size,
    sliced_udf,
    iter_slices,
)
from skyarc.llm.bounds import sample_per_group
from skyarc.llm.frames import pack_rows, sanitise_text, unpack_rows
from skyarc.operators.relational import aggregate_by

UNDETERMINED = "und"

# This byte never occurs in UTF-8, so it is used to pad the context at the start of a text.
_START_BYTE = 0xFF
_START_PADDING = 7
_SPACE = ord(" ")
_BYTE_NORMALISATION_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class ContextTree:
    """Static PPM model for one language, stored as the cost in bits of each node and each escape."""

    nodes: np.ndarray
    node_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, nodes: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build the tree from sorted ``nodes``, which must include every suffix of every node."""
        contexts, context_indices, distinct_counts = np.unique(
            nodes >> 8, return_inverse=True, return_counts=True
        )
        totals = np.bincount(context_indices, counts) + distinct_counts

        # After an escape, the context's bytes are excluded from the next shorter context. This scales up the remaining
        # probabilities by a common factor, which is included in the escape cost. At order -1, every byte has count 1.
        backoff_counts = np.where(
            nodes >> 8 == 1, 1, counts[np.searchsorted(nodes, _drop_first_byte(nodes))]
        )
        backoff_totals = np.where(
            contexts == 1,
            256,
            totals[np.searchsorted(contexts, _drop_first_byte(contexts))],
        )
        remaining_mass = (
            1 - np.bincount(context_indices, backoff_counts) / backoff_totals
        )
        return cls(
            nodes,
            np.log2(totals[context_indices] / counts),
            contexts,
            np.log2(totals / distinct_counts * remaining_mass),
        )

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding ``order`` bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length in range(order + 1, 0, -1):
            marker = 1 << 8 * length
            nodes = ngrams[pending] & (marker - 1) | marker
            indices, node_found = _lookup_sorted(self.nodes, nodes)
            bits[pending[node_found]] += self.node_bits[indices[node_found]]
            pending = pending[~node_found]
            indices, context_found = _lookup_sorted(
                self.contexts, nodes[~node_found] >> 8
            )
            bits[pending[context_found]] += self.escape_bits[indices[context_found]]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """The context trees of all trained languages, in alphabetical order."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each normalised text's code length in bits per language, and its length in bytes."""
        stream = _build_normalised_stream(texts)
        starts = np.flatnonzero(stream == _START_BYTE)[::_START_PADDING]
        bits = np.zeros((len(texts), len(self.trees)))
        for position, ngrams in _iter_ngram_windows(stream, self.order):
            first_row = np.searchsorted(starts, position, side="right") - 1
            end_row = np.searchsorted(starts, position + len(ngrams))
            offsets = np.maximum(starts[first_row:end_row] - position, 0)
            encoded = pa.array(ngrams).dictionary_encode()
            unique_ngrams, inverse = np.unique(
                encoded.dictionary.to_numpy(), return_inverse=True
            )
            ngram_indices = inverse[encoded.indices.to_numpy()]
            for column, tree in enumerate(self.trees.values()):
                cost = np.where(
                    unique_ngrams & 0xFF == _START_BYTE,
                    0,
                    tree.code_lengths(unique_ngrams, self.order),
                )
                bits[first_row:end_row, column] += np.add.reduceat(
                    cost[ngram_indices], offsets
                )
        return bits, np.diff(starts, append=len(stream)) - _START_PADDING

    def guess(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's language, returning the fields described in :func:`identify_languages`."""
        languages = np.array([*self.trees, UNDETERMINED])
        best_index = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        rows_with_letters = np.flatnonzero(pc.match_substring_regex(texts, r"\pL"))
        if self.trees and len(rows_with_letters):
            bits, lengths = self.code_lengths(texts.take(rows_with_letters))
            min_bits = bits.min(axis=1)
            best_index[rows_with_letters] = bits.argmin(axis=1)
            score[rows_with_letters] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[rows_with_letters] = min_bits / lengths
        fields = [
            pa.array(languages[best_index]),
            pa.array(score),
            pa.array(bits_per_byte, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )


def train_language_model(
    documents: DataFrame, *, order: int = 4, max_examples: int = 20_000
) -> LanguageModel:
    """Train a PPM model with contexts of up to ``order`` bytes on the full ``text`` of rows that have a ``lang``.

    Training uses a random sample of at most ``max_examples`` distinct labelled texts, split equally across languages.
    A language with fewer texts than its quota contributes all of them. Counts are not pruned.

    Rows with a null or empty text or a null language are ignored. A sampled text counts once for each row
    that has it. If there is no labelled text, the model has no languages.
    """
    if not 0 <= order < _START_PADDING:
        raise ValueError(f"The order must be from 0 to {_START_PADDING - 1}.")

    def count_ngrams_by_language(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                counts = _count_ngrams(
                    batch["text"].filter(pc.equal(batch["lang"], language)), order
                )
                yield from counts.append_column(
                    "lang", pa.repeat(language, len(counts))
                ).to_batches()

    limit_arrow_batch_size(documents.sparkSession)
    texts = documents.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitise_text().alias("text")
    )
    sample = sample_per_group(texts.where("text != ''"), "lang", max_examples)
    ngrams = aggregate_by(
        sample.mapInArrow(count_ngrams_by_language, "gram long, n long, lang string"),
        ["lang", "gram"],
        n="sum(n)",
    )
    markers = [1 << 8 * length for length in range(1, order + 2)]
    suffixes = ", ".join(f"gram & {marker - 1}L | {marker}L" for marker in markers)
    nodes = ngrams.selectExpr("lang", "n", f"explode(array({suffixes})) AS node")
    node_counts = (
        aggregate_by(nodes, ["lang", "node"], n="sum(n)").toArrow().sort_by("node")
    )

    trees = {}
    for language in sorted(node_counts["lang"].unique().to_pylist()):
        language_counts = node_counts.filter(pc.field("lang") == language)
        trees[language] = ContextTree.from_counts(
            language_counts["node"].to_numpy(), language_counts["n"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score``, and the full text's ``bits_per_byte`` in that language.

    A text that is null or has no letters gets ``und``, score 0 and null ``bits_per_byte``, as does every text if the
    model has no languages. Ties are broken alphabetically. Rows are scored independently, including duplicates. Other
    columns pass through unless they share a name with an added column, and empty input gives empty output.
    """
    return unpack_rows(
        _predict_languages(documents, model), "lang_pred", "score", "bits_per_byte"
    )


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel, *, min_score: float = 0.65
) -> DataFrame:
    """Return the documents whose language is identified, with ``lang`` set to the prediction.

    Documents are dropped if they are ``und``, score below ``min_score``, or are not compressed by any language's
    model (8 or more bits per byte).
    """
    accepted = _predict_languages(documents, model).where(
        (F.col("score") >= min_score) & (F.col("bits_per_byte") < 8)
    )
    return accepted.withColumn(
        "original", F.col("original").withField("lang", F.col("lang_pred"))
    ).select("original.*")


def _predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    prediction = sliced_udf(model.guess, _PREDICTION_SCHEMA)(sanitise_text())
    return pack_rows(documents, prediction.alias("guess")).select("original", "guess.*")


def _count_ngrams(texts: pa.Array, order: int) -> pa.Table:
    counts = [
        pc.value_counts(ngrams[ngrams & 0xFF != _START_BYTE])
        for text_slice in iter_slices(texts)
        for _, ngrams in _iter_ngram_windows(
            _build_normalised_stream(text_slice), order
        )
    ]
    table = pa.Table.from_struct_array(pa.concat_arrays(counts))
    totals = table.group_by("values", use_threads=False).aggregate([("counts", "sum")])
    return pa.table({"gram": totals["values"], "n": totals["counts_sum"]})


def _build_normalised_stream(texts: pa.Array) -> np.ndarray:
    """Concatenate the normalised texts into one byte stream, prefixing each with start padding."""
    lowercased = pc.utf8_lower(texts).cast(pa.binary())
    stream = _BYTE_NORMALISATION_TABLE[
        get_value_bytes(
            pc.binary_join_element_wise(
                bytes([_START_BYTE] * _START_PADDING), lowercased, b""
            )
        )
    ]
    return stream[np.append(True, (stream[1:] != _SPACE) | (stream[:-1] != _SPACE))]


def _iter_ngram_windows(
    stream: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(position, ngrams)`` windows of bounded size, with one n-gram per byte after the initial padding."""
    terminated = np.append(stream, np.uint8(_START_BYTE))
    strided_view = np.ndarray(
        len(terminated) - _START_PADDING, ">i8", terminated, strides=1
    )
    for position in range(0, len(strided_view), SLICE_SIZE):
        yield position, strided_view[position : position + SLICE_SIZE] & (
            (1 << 8 * (order + 1)) - 1
        )


def _drop_first_byte(nodes: np.ndarray) -> np.ndarray:
    markers = 1 << 8 * np.arange(_START_PADDING + 1)
    marker = markers[np.maximum(np.searchsorted(markers, nodes, side="right") - 2, 0)]
    return nodes & (marker - 1) | marker


def _lookup_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == queries
