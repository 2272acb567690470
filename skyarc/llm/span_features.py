"""Extract candidate spans and their span-level features from a text.

A token is an alphanumeric run with any internal connectors, any other single non-whitespace character, or a line
break. A candidate span lies on one line, has a maximum length in tokens and characters, and starts and ends on a
salient token: one that contains an upper-case letter, a digit or an ``@``, or that closely follows a name cue word.
It may also start on the ``+`` or ``(`` of a number.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_TOKENS = 8
MAX_CHARACTERS = 160
# One line break per token of feature lookback, so that features do not leak between concatenated texts.
SEPARATOR = "\n" * 3

# Cue words that may precede a lower-case name, and the maximum distance to that name in tokens.
_NAME_CUES = "ask author contact dear dr frau herr miss mme mr mrs ms name named patient prof regards signed".split()
_CUE_WINDOW = 4

_CONNECTORS = [ord(character) for character in ".-_@/+%'"]
_HASH_BASE = 0x9E3779B97F4A7C15
_DOUBLED_DIGIT_SUM = np.array([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])


def _shape_of(character: str) -> str:
    if character.isalpha():
        return "A" if character.isupper() else "a"
    if character.isspace():
        return "\n" if character in "\r\n" else " "
    return "9" if "0" <= character <= "9" else character if character.isascii() else "?"


_SHAPES = np.frombuffer(
    "".join(_shape_of(chr(code)) for code in range(0x10000)).encode(), np.uint8
)


class Candidates(NamedTuple):
    """Each span's ``start`` and ``end`` offsets, next token's start offset (``follower``) and hashed features."""

    start: np.ndarray
    end: np.ndarray
    follower: np.ndarray
    features: np.ndarray


def find_candidates(text: str) -> Candidates:
    """Return all candidate spans in a text, with offsets in code points."""
    codes = np.frombuffer((SEPARATOR + text + SEPARATOR).encode("utf-32-le"), np.uint32)
    shape = _SHAPES[np.minimum(codes, len(_SHAPES) - 1)]
    is_upper = shape == ord("A")
    is_digit = shape == ord("9")
    starts, ends = _tokenize(shape, is_upper | is_digit | (shape == ord("a")))

    hasher = _make_range_hasher(len(codes))
    is_run_start = shape != np.roll(shape, 1)
    hash_text = hasher(codes | 32)
    hash_shape = hasher(shape, is_run_start)
    hash_format = hasher(shape, is_run_start | is_digit)

    cue_indices = np.flatnonzero(
        np.isin(hash_text(starts, ends), _spellings(_NAME_CUES))
    )
    cue_windows = np.minimum(
        cue_indices[:, None] + np.arange(1, _CUE_WINDOW + 1), len(starts) - 1
    )
    is_salient = np.logical_or.reduceat(
        is_upper | is_digit | (shape == ord("@")), starts
    )
    is_salient[cue_windows] |= shape[starts[cue_windows]] == ord("a")
    is_number_prefix = (
        np.isin(shape[starts], [ord("+"), ord("(")]) & np.roll(is_digit, -1)[starts]
    )
    first, last = _candidate_segments(
        is_salient | is_number_prefix, is_salient, np.cumsum(shape[starts] == ord("\n"))
    )
    within_limit = ends[last] - starts[first] <= MAX_CHARACTERS
    first, last = first[within_limit], last[within_limit]
    start, end = starts[first], ends[last]

    def hash_token(indices: np.ndarray) -> np.ndarray:
        return hash_text(starts[indices], ends[indices])

    def hash_token_shape(indices: np.ndarray) -> np.ndarray:
        return hash_shape(starts[indices], ends[indices])

    def contains(character: str) -> np.ndarray:
        positions = np.flatnonzero(shape == ord(character))
        return np.searchsorted(positions, start) < np.searchsorted(positions, end)

    digit_counts, passes_luhn = _digit_checks(codes, is_digit, start, end)
    span_shape = hash_shape(start, end)
    prev_token = hash_token(first - 1)
    second_prev_token = hash_token(first - 2)
    run_ids = np.cumsum(is_run_start)
    templates = [
        [last - first],
        [np.minimum((end - start) // 4, 8)],
        [np.minimum(run_ids[end] - run_ids[start], 12), first == last],
        [span_shape],
        [hash_format(start, end)],
        [shape[start], shape[start + 1], shape[start + 2]],
        [contains("@"), contains("."), contains("-")],
        [digit_counts, passes_luhn & (digit_counts >= 12)],
        [hash_token(first)],
        [hash_token(last)],
        [prev_token],
        [second_prev_token],
        [hash_token(first - 3)],
        [second_prev_token, prev_token],
        [prev_token, span_shape],
        [hash_token(last + 1)],
        [hash_token_shape(first - 1), hash_token_shape(first)],
        [hash_token_shape(last), hash_token_shape(last + 1)],
    ]
    features = np.stack(
        [_hash_feature(index, parts) for index, parts in enumerate(templates, start=1)],
        axis=1,
    )
    return Candidates(
        *(offsets - len(SEPARATOR) for offsets in (start, end, starts[last + 1])),
        features,
    )


def _tokenize(shape: np.ndarray, is_alnum: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = is_alnum | np.isin(shape, _CONNECTORS) & np.roll(is_alnum, 1) & np.roll(
        is_alnum, -1
    )
    continues_word = in_word & np.roll(in_word, 1)
    non_space = shape != ord(" ")
    return (
        np.flatnonzero(non_space & ~continues_word),
        np.flatnonzero(non_space & ~np.roll(continues_word, -1)) + 1,
    )


def _candidate_segments(
    can_start: np.ndarray, can_end: np.ndarray, line_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first, last = np.broadcast_arrays(
        np.flatnonzero(can_start)[:, None], np.arange(MAX_TOKENS)
    )
    last = np.minimum(first + last, len(line_ids) - 1)
    is_valid = can_end[last] & (line_ids[first] == line_ids[last])
    return first[is_valid], last[is_valid]


def _make_range_hasher(
    size: int,
) -> Callable[..., Callable[[np.ndarray, np.ndarray], np.ndarray]]:
    """Return a factory of prefix-sum hashers that hash any range of ``symbols``, optionally masked, in O(1)."""
    powers = np.cumprod(np.full(size + 1, _HASH_BASE, np.uint64))

    def build_hasher(symbols: np.ndarray, mask: np.ndarray | None = None) -> Callable:
        offsets = np.arange(size + 1) if mask is None else np.append(0, np.cumsum(mask))
        selected = symbols if mask is None else symbols[mask]
        sums = np.append(np.uint64(0), np.cumsum(selected * powers[: len(selected)]))
        # The modular inverse normalises the powers, so the hash is independent of range position and text length.
        inverse = np.uint64(pow(_HASH_BASE, -size, 1 << 64))
        return (
            lambda start, end: (sums[offsets[end]] - sums[offsets[start]])
            * powers[size - offsets[start]]
            * inverse
        )

    return build_hasher


def _spellings(words: list[str]) -> np.ndarray:
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    offsets = np.cumsum([0, *map(len, words)])
    return _make_range_hasher(len(codes))(codes)(offsets[:-1], offsets[1:])


def _digit_checks(
    codes: np.ndarray, is_digit: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each span's digit count and whether its digits pass the Luhn check."""
    positions = np.flatnonzero(is_digit)
    digits = codes[positions].astype(np.int64) - ord("0")
    low = np.searchsorted(positions, start)
    high = np.searchsorted(positions, end)
    is_doubled = np.arange(len(digits)) % 2 == np.array([[0], [1]])
    sums = np.pad(
        np.cumsum(np.where(is_doubled, _DOUBLED_DIGIT_SUM[digits], digits), axis=1),
        ((0, 0), (1, 0)),
    )
    return high - low, (sums[high % 2, high] - sums[high % 2, low]) % 10 == 0


def _hash_feature(template_id: int, parts: list[np.ndarray]) -> np.ndarray:
    hashes = np.full(len(parts[0]), template_id, np.uint64)
    for part in parts:
        hashes = (hashes ^ hashes >> 32) * np.uint64(_HASH_BASE) + part.astype(
            np.uint64
        )
    return hashes
