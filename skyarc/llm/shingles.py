"""Word shingle sets (as 64-bit hashes) and MinHash signatures, computed over full texts.

Texts are tokenized on ASCII whitespace, with A-Z lower-cased. A text with fewer words than the shingle width
produces a single shingle containing all its words, and a text without words produces none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from skyarc.llm.batches import get_offsets, sliced_udf

LABEL_BITS = 16
LABELS_PER_WORD = 64 // LABEL_BITS

_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_32 = np.uint32(0x9E3779B1)
_SHINGLE_BATCH_SIZE = 1024


def shingle_set(text: Column, width: int) -> Column:
    """Return the distinct hashes of the text's ``width``-word shingles."""

    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.view(np.int64) for shingles in _shingle_sets(texts, width)],
            pa.list_(pa.int64()),
        )

    return sliced_udf(compute_shingle_sets, "array<bigint>")(text)


def sketch(text: Column, width: int, words: int, seed: int) -> Column:
    """Return a struct of the shingle set's size ``n_shingles``, 128-bit ``digest`` and MinHash ``signature``.

    The signature has ``words`` 64-bit integers, each packing four MinHash values hashed down to 16-bit labels.
    """
    multipliers = (
        np.random.default_rng(seed).integers(
            1 << 32, size=words * LABELS_PER_WORD, dtype=np.uint32
        )
        | 1
    )

    def compute_signature(shingles: np.ndarray) -> np.ndarray:
        hashes = (shingles >> 32).astype(np.uint32)
        minima = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            minima = np.minimum(
                minima,
                np.outer(multipliers, hashes[start : start + _SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
            )
        return (minima * _HASH_MULTIPLIER_32 >> LABEL_BITS).astype("<u2").view("<i8")

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = list(_shingle_sets(texts, width))
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            "signature": pa.array(
                map(compute_signature, shingle_sets), pa.list_(pa.int64())
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return sliced_udf(
        compute_sketches, "n_shingles bigint, digest binary, signature array<bigint>"
    )(text)


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, deduplicated shingle hashes of each text."""
    token_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(pc.ascii_trim_whitespace(texts))
    )
    tokens = token_lists.flatten().dictionary_encode()
    offsets = get_offsets(token_lists)
    vocabulary = tokens.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        tokens.indices.to_numpy()
    ]
    # Splitting an empty text yields a single empty token.
    has_words = vocabulary[tokens.indices.to_numpy()[offsets[:-1]]].astype(bool)

    # Zero-pad each text so that one with fewer than ``width`` words still fills a shingle.
    padded = np.insert(hashes, np.repeat(offsets[1:], width - 1), 0)
    shingles = np.zeros(len(padded) - width + 1, np.uint64)
    for position in range(width):
        shingles += padded[position : position + len(shingles)]
        shingles *= _HASH_MULTIPLIER_64
        shingles ^= shingles >> 32

    starts = offsets[:-1] + (width - 1) * np.arange(len(texts))
    for start, count in zip(
        starts, np.maximum(np.diff(offsets) - width + 1, 1) * has_words
    ):
        sorted_shingles = np.sort(shingles[start : start + count])
        yield np.concatenate(
            [
                sorted_shingles[:1],
                sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
            ]
        )
