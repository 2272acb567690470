"""Byte-pair encoding (BPE) with forced-boundary splitting, and decoding.

Two bytes that are never adjacent in a vocabulary token cannot be merged, so they force a token boundary. Words are
split into independent fragments at these boundaries. Merges are vectorised across all fragments in a batch, and the
resulting ids are concatenated. Encoding and decoding are narrow transformations and need no shuffle.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from heapq import heappop, heappush
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from skyarc.llm.batches import get_value_bytes, get_offsets, sliced_udf
from skyarc.llm.frames import pack_rows, sanitise_text, unpack_rows

_TOKEN_ID_DTYPE = np.dtype("<i4")
_NO_MERGE, _STALE = np.iinfo(np.int32).max, -1
_MAX_CACHE_BYTES = 1 << 24
# Vectorised merging takes one pass per merge, so fragments with more bytes are merged individually (same result).
_LONG_FRAGMENT_THRESHOLD = 256

# Vocabulary files represent printable bytes as themselves and other bytes as characters starting at U+0100. This
# module maps each special token to a single character after that range.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)).difference(_PRINTABLE)))
}
_FIRST_SPECIAL = ord(max(_CHAR_TO_BYTE)) + 1

# Byte pairs that always mark a word boundary: a visible character then a space, or a letter then one of ".,;:!?".
_ENDS_SPAN = np.zeros((256, 256), bool)
_ENDS_SPAN[ord(" ") + 1 :, ord(" ")] = True
_ENDS_SPAN[np.ix_(list(ascii_letters.encode()), list(b".,;:!?"))] = True
# The last two UTF-8 bytes of each non-ASCII whitespace character.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


def encode(
    df: DataFrame,
    tokenizer_file: str,
    *,
    text_col: str = "text",
    ids_col: str = "ids",
    packed: bool = False,
) -> DataFrame:
    """Tokenize ``text_col`` into ``ids_col``, without adding special tokens, truncating or padding.

    The ids are an array, or a binary of little-endian 32-bit integers if ``packed`` is set. ``tokenizer_file`` is a
    byte-level BPE in the ``tokenizers`` JSON format that splits words at spaces and punctuation. It is read on the
    driver. Special tokens that appear literally in the text are mapped to their own ids.

    Null or empty text yields no tokens. Every row is encoded independently, including duplicates. Other columns pass
    through, and an existing ``ids_col`` is overwritten. Empty input yields empty output.
    """
    encoder = Encoder(tokenizer_file)
    encode_udf = (
        sliced_udf(encoder.packed, "binary")
        if packed
        else sliced_udf(encoder, "array<int>")
    )
    return df.withColumn(ids_col, encode_udf(sanitise_text(text_col)))


def decode(
    df: DataFrame,
    tokenizer_file: str,
    *,
    ids_col: str = "ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Decode the packed or array ids in ``ids_col`` into ``text_col``, keeping special tokens.

    If the file defines no decoder, the raw vocabulary tokens are joined with spaces. Null and unknown ids are skipped,
    and a null list decodes to an empty string. Rows and other columns are handled as in :func:`encode`.
    """
    empty_ids = (
        F.lit(b"") if isinstance(df.schema[ids_col].dataType, BinaryType) else F.array()
    )
    return df.withColumn(
        text_col,
        sliced_udf(Decoder(tokenizer_file), "string")(F.coalesce(ids_col, empty_ids)),
    )


def round_trip(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``ids`` and ``decoded`` as :func:`encode` then :func:`decode` would, using one Python worker instead of two."""
    encoder = Encoder(tokenizer_file)
    decoder = Decoder(tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return pa.StructArray.from_arrays([ids, decoder(ids)], ["ids", "decoded"])

    result = sliced_udf(encode_and_decode, "ids array<int>, decoded string")(
        sanitise_text()
    )
    return unpack_rows(
        pack_rows(df, result.alias("both")).select("original", "both.*"),
        "ids",
        "decoded",
    )


class Encoder:
    """Encodes an Arrow string array as token ids, using ``tokenizers`` only for normalisation and pre-tokenization.

    Texts are first split into *spans* of about one word. Spans repeat often, so only cache misses are encoded.
    """

    def __init__(self, tokenizer_file: str) -> None:
        config = _read_tokenizer_config(tokenizer_file)
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self._normalizer = tokenizer.normalizer
        self._word_finder = tokenizer.pre_tokenizer

        special_tokens = sorted(
            config["added_tokens"], key=lambda token: -len(token["content"])
        )
        self._specials = {
            token["content"]: chr(code)
            for code, token in enumerate(special_tokens, _FIRST_SPECIAL)
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self._specials)) or '(?!)'})"
        )

        vocab = config["model"]["vocab"]
        word_suffix = config["model"]["end_of_word_suffix"] or ""
        self._inner_ids, self._final_ids = (
            np.array(
                [vocab.get(chr(code) + suffix, 0) for code in range(_FIRST_SPECIAL)]
                + [s["id"] for s in special_tokens],
                _TOKEN_ID_DTYPE,
            )
            for suffix in ("", word_suffix)
        )
        vocab_codes = _to_code_units(
            "\0".join(
                token.removesuffix(word_suffix)
                for token in vocab
                if token not in self._specials
            )
        )
        self._joinable = np.zeros((len(self._inner_ids),) * 2, bool)
        self._joinable[vocab_codes[:-1], vocab_codes[1:]] = True
        self._merges = _Merges(config["model"])
        self._known_spans = self._known_ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        packed = self.packed(texts)
        return pa.ListArray.from_arrays(
            get_offsets(packed) // _TOKEN_ID_DTYPE.itemsize,
            get_value_bytes(packed).view(_TOKEN_ID_DTYPE),
        )

    def packed(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed into a single binary value."""
        data = get_value_bytes(texts)
        text_offsets = get_offsets(texts)
        span_offsets = _span_bounds(data, text_offsets)
        spans = _split_bytes(data, span_offsets).dictionary_encode()
        ids = self._recall(spans.dictionary).take(spans.indices)
        return _split_bytes(
            get_value_bytes(ids),
            get_offsets(ids)[np.searchsorted(span_offsets, text_offsets)],
        ).cast(pa.binary())

    def forced_boundaries(self, codes: np.ndarray) -> np.ndarray:
        """Flag each byte, given as its vocabulary character code, that never precedes the next byte in any token."""
        return ~self._joinable[codes, np.roll(codes, -1)]

    def _recall(self, spans: pa.Array) -> pa.Array:
        indices = pc.index_in(spans, self._known_spans).fill_null(-1).to_numpy()
        cache_misses = spans.filter(indices < 0)
        ids = pa.concat_arrays([self._known_ids, self._encode_spans(cache_misses)])
        indices = np.where(
            indices < 0, len(self._known_ids) + np.cumsum(indices < 0) - 1, indices
        )
        if (
            ids.nbytes + self._known_spans.nbytes + cache_misses.nbytes
            <= _MAX_CACHE_BYTES
        ):
            self._known_spans, self._known_ids = (
                pa.concat_arrays([self._known_spans, cache_misses]),
                ids,
            )
        return ids.take(indices)

    def _encode_spans(self, spans: pa.Array) -> pa.Array:
        words: list[str] = []
        span_offsets = [0]
        for span in spans.to_numpy(zero_copy_only=False):
            words += self._words(span.decode())
            span_offsets.append(len(words))
        codes = _to_code_units("".join(words))
        word_offsets = np.cumsum([0, *map(len, words)])
        word_ends = word_offsets[1:] - 1

        symbols = self._inner_ids[codes]
        ends_fragment = self.forced_boundaries(codes)
        symbols[word_ends], ends_fragment[word_ends] = (
            self._final_ids[codes[word_ends]],
            True,
        )
        ids = self._merges.apply(symbols, ends_fragment)
        token_ends = np.flatnonzero(ids >= 0)
        return _split_bytes(
            ids[token_ends],
            _TOKEN_ID_DTYPE.itemsize
            * np.searchsorted(token_ends, word_offsets[span_offsets]),
        )

    def _words(self, span: str) -> Iterator[str]:
        for part in self._special.split(span):
            if part in self._specials:
                yield self._specials[part]
            else:
                normalised = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                yield from (
                    word for word, _ in self._word_finder.pre_tokenize_str(normalised)
                )


class _Merges:
    """The ranked BPE merge rules of a vocabulary."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        left, right, self._merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ).T
        ranks = np.arange(len(left))
        rank_by_token = np.full(max(vocab.values()) + 1, -1)
        rank_by_token[self._merged] = ranks
        if (np.maximum(rank_by_token[left], rank_by_token[right]) > ranks).any():
            raise ValueError("A merge is ranked before one that makes its parts.")
        self._pairs, self._ranks = np.unique(left << 32 | right, return_index=True)

    def apply(self, symbols: np.ndarray, ends_fragment: np.ndarray) -> np.ndarray:
        """Apply the merges and return the id of the token ending at each symbol, or -1 where no token ends."""
        ends = np.flatnonzero(ends_fragment) + 1
        lengths = np.diff(ends, prepend=0)
        is_long = lengths > _LONG_FRAGMENT_THRESHOLD
        short_mask = np.repeat(~is_long, lengths)
        tokens = np.empty(len(symbols), _TOKEN_ID_DTYPE)
        tokens[short_mask] = self._merge_side_by_side(
            symbols[short_mask], ends_fragment[short_mask]
        )
        for start, end in zip((ends - lengths)[is_long], ends[is_long]):
            tokens[start:end] = self._merge_alone(symbols[start:end])
        return tokens

    def _merge_side_by_side(
        self, symbols: np.ndarray, ends_fragment: np.ndarray
    ) -> np.ndarray:
        """Merge all fragments in vectorised passes, applying each fragment's highest-priority merge per pass."""
        tokens = np.full(len(symbols), -1, _TOKEN_ID_DTYPE)
        positions, ranks = np.arange(len(symbols)), np.full(
            len(symbols), _STALE, np.int32
        )
        while len(symbols):
            stale = np.flatnonzero((ranks == _STALE) | (np.roll(ranks, -1) == _STALE))
            updated_ranks = self._rank_of(
                symbols[stale], symbols.take(stale + 1, mode="clip")
            )
            ranks[stale] = np.where(ends_fragment[stale], _NO_MERGE, updated_ranks)

            starts = np.flatnonzero(np.roll(ends_fragment, 1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            active = min_ranks != _NO_MERGE
            tokens[positions[~active]] = symbols[~active]

            # Merge overlapping pairs, such as in a run of the same letter, from left to right.
            left = np.flatnonzero(active & (ranks == min_ranks))
            run_start = np.maximum.accumulate(
                np.where(np.diff(left, prepend=-2) > 1, left, 0)
            )
            left = left[(left - run_start) % 2 == 0]
            symbols[left + 1], ranks[left + 1], active[left] = (
                self._merged[ranks[left]],
                _STALE,
                False,
            )
            symbols, ranks, positions, ends_fragment = (
                arr[active] for arr in (symbols, ranks, positions, ends_fragment)
            )
        return tokens

    def _merge_alone(self, symbols: np.ndarray) -> array:
        """Merge a single fragment using a linked list of tokens and a min-heap of pairs keyed by rank, then position."""
        size, ranks = len(symbols), self._rank_by_pair
        # A trailing sentinel acts as the neighbour of both the first and the last token.
        tokens = array("i", np.append(symbols, -1))
        prev_index = array("i", range(-1, size))
        next_index = array("i", range(1, size + 2))
        heap: list[int] = []

        def get_pair_rank(left: int) -> int | None:
            return ranks.get(tokens[left] << 32 | tokens[next_index[left]])

        def push_pair(left: int) -> None:
            if (rank := get_pair_rank(left)) is not None:
                heappush(heap, rank * size + left)

        for position in range(size):
            push_pair(position)
        while heap:
            rank, left = divmod(heappop(heap), size)
            if get_pair_rank(left) == rank:
                previous = prev_index[left]
                right = next_index[left]
                tokens[left], tokens[right] = -1, self._merged[rank]
                next_index[previous], prev_index[right] = right, previous
                push_pair(previous)
                push_pair(right)
        return tokens[:size]

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs[:-1], pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _NO_MERGE)


class Decoder:
    """Decodes an Arrow array of token ids, given as lists or packed binary, into strings."""

    def __init__(self, tokenizer_file: str) -> None:
        config = _read_tokenizer_config(tokenizer_file)
        has_decoder = config["decoder"] is not None
        bytes_by_id = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        bytes_by_id |= {
            token_id: (
                bytes(map(_CHAR_TO_BYTE.get, token)) if has_decoder else token.encode()
            )
            for token, token_id in config["model"]["vocab"].items()
            if token_id not in bytes_by_id
        }
        self._separator = pa.scalar(b"" if has_decoder else b" ")
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )

    def __call__(self, values: pa.Array) -> pa.Array:
        unknown_id = len(self._spellings) - 1
        if pa.types.is_nested(values.type):
            ids = values.flatten().fill_null(unknown_id).to_numpy()
            offsets = get_offsets(values)
        else:
            ids = get_value_bytes(values).view(_TOKEN_ID_DTYPE)
            offsets = get_offsets(values) // _TOKEN_ID_DTYPE.itemsize
        tokens = self._spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _read_tokenizer_config(tokenizer_file: str) -> dict:
    """Parse the tokenizer file, rejecting options that this module would encode or decode incorrectly."""
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer_json = json.dumps(config["pre_tokenizer"])
    unsupported_options = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    )
    special_token_bytes = (
        np.frombuffer(token["content"].encode(), np.uint8)
        for token in config["added_tokens"]
    )
    if (
        model["type"] != "BPE"
        or '"type": "ByteLevel", "add_prefix_space": false' not in pre_tokenizer_json
        or (config["decoder"] or {}).get("type") not in (None, "ByteLevel")
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or not model["vocab"].keys() >= _CHAR_TO_BYTE.keys()
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_options
        )
        or any(
            _ENDS_SPAN[content[:-1], content[1:]].any()
            for content in special_token_bytes
        )
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer.")
    return config


def _span_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    split_points = (
        np.flatnonzero(_ENDS_SPAN.take(data[:-1].astype(np.uint16) << 8 | data[1:])) + 1
    )
    preceding_bytes = (
        data[split_points - 2].astype(np.int32) << 8 | data[split_points - 1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points[~np.isin(preceding_bytes, _MULTIBYTE_SPACE_SUFFIXES)]] = (
        is_boundary[text_offsets]
    ) = True
    return np.flatnonzero(is_boundary)


def _split_bytes(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def _to_code_units(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-16-le"), "<u2")
