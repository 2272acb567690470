"""Detect personal data (PII) in text, using regexes for four entity types and a semi-Markov model for what they miss.

The *base* patterns match email addresses, IPv4 addresses, card numbers and international phone numbers. The model
jointly predicts span boundaries and types, for whichever types it was trained on. The scan is a narrow transformation.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyarc.llm.batches import sliced_udf
from skyarc.llm.bounds import bounded_sample
from skyarc.llm.frames import sanitise_text
from skyarc.llm.semi_markov import Span, SpanModel, fit_span_model
from skyarc.llm.span_features import SEPARATOR

_SPAN = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "base": pa.bool_()}
)


class _Pattern(NamedTuple):
    """A base regex and its validator. A failed match skips a whole run of ``lead``, which keeps the search linear."""

    expression: str
    is_valid: Callable[[str], bool]
    lead: str


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip_address(match: str) -> bool:
    return all(
        len(octet) <= 3 and int(octet or 0) <= 255
        for octet in (part.lstrip("0") for part in match.split("."))
    )


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


BASE_PATTERNS = {
    "email": _Pattern(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool, "[A-Za-z0-9._%+-]"
    ),
    "ip": _Pattern(r"[0-9]+(?:\.[0-9]+){3}", _is_ip_address, "[0-9]"),
    "card": _Pattern(r"[0-9](?:[ -]?[0-9])+", _is_card_number, "[0-9]"),
    "phone": _Pattern(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
        "[^+]",
    ),
}


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Scan each ``text`` in full and add its personal data ``spans`` as ``kind, start, end, base`` structs.

    Offsets are in code points, and the end is exclusive. Base spans are each pattern's leftmost, non-overlapping
    matches that pass validation, so spans of different types may overlap. Predicted spans are added only if they
    overlap no base span. Spans are sorted by start, with ties in ``BASE_PATTERNS`` order.

    A null or empty text has no spans, and a long one is scored in overlapping windows. Every row is scanned
    independently, including duplicates. Other columns pass through, but an existing ``spans`` column is replaced.
    An empty input returns no rows.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = map(
            _merged, _find_base_spans(texts), _predict_spans(texts.to_pylist(), model)
        )
        return pa.array(spans_by_row, pa.list_(_SPAN))

    spans_udf = sliced_udf(
        detect_spans, "array<struct<kind string, start int, end int, base boolean>>"
    )
    return documents.withColumn("spans", spans_udf(sanitise_text()))


def redact_spans(text: str = "text", spans: str = "spans") -> Column:
    """Replace every span in the text with a placeholder for its type, such as ``<EMAIL>``, in a single pass.

    Overlapping spans are merged into one placeholder. Returns null if the text or the span list is null.
    """

    def mask_batch(texts: pa.Array, spans_by_row: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), spans_by_row.to_pylist()), pa.string()
        )

    return F.arrow_udf(mask_batch, "string")(F.make_valid_utf8(text), spans)


def train_span_model(
    labelled: DataFrame,
    *,
    max_examples: int = 5_000,
    max_length: int = 1_000,
    epochs: int = 4,
    seed: int = 0,
) -> SpanModel:
    """Train the model on texts (``text``) that are fully annotated with ``spans`` (``kind, start, end``).

    Long texts are split into passages of about ``max_length`` characters, at word boundaries and never inside a span.
    The model is trained on a random sample of at most ``max_examples`` passages. Rows containing nulls are ignored,
    and passages are deduplicated. If there are no usable examples, the model predicts no spans.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [
                chunk
                for row in batch.to_pylist()
                for chunk in _split_passages(row["text"], row["spans"], max_length)
            ]
            yield pa.RecordBatch.from_pylist(chunks, batch.schema)

    is_valid = "text IS NOT NULL AND forall(spans, span -> span.kind IS NOT NULL AND span.start < span.end)"
    valid_rows = labelled.filter(is_valid).select(
        sanitise_text().alias("text"), "spans"
    )
    sample = bounded_sample(
        valid_rows.mapInArrow(split_batches, valid_rows.schema), max_examples, seed
    ).take(max_examples)
    passages = [
        (text, [Span(span.kind, span.start, span.end) for span in spans])
        for text, spans in sample
    ]
    return fit_span_model(passages, epochs, seed)


def _split_passages(text: str, spans: list[dict], target_length: int) -> Iterator[dict]:
    pending_spans = sorted(spans, key=lambda span: -span["start"])
    start = 0
    while start < len(text):
        end, passage_spans = start + target_length, []
        if end < len(text):
            end = (
                max(text.rfind(" ", start, end), text.rfind("\n", start, end)) + 1
                or end
            )
        while pending_spans and pending_spans[-1]["start"] < end:
            span = pending_spans.pop()
            end = max(end, span["end"])
            passage_spans.append(
                {**span, "start": span["start"] - start, "end": span["end"] - start}
            )
        yield {"text": text[start:end], "spans": passage_spans}
        start = end


def _find_base_spans(texts: pa.Array) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for kind, pattern in BASE_PATTERNS.items():
        search = re.compile(f"({pattern.expression})|{pattern.lead}+").finditer
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.expression)
        ).to_pylist():
            matches = (
                match
                for match in search(texts[row].as_py())
                if match[1] and pattern.is_valid(match[1])
            )
            spans_by_row[row] += (Span(kind, *match.span()) for match in matches)
    return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]


def _predict_spans(texts: list[str], model: SpanModel) -> Iterator[list[Span]]:
    """Run the model once on the concatenated texts, then map the spans back to each text."""
    spans = model.spans(SEPARATOR.join(texts))
    starts = [span.start for span in spans]
    offset = 0
    for text in texts:
        text_spans = spans[
            bisect_left(starts, offset) : bisect_left(starts, offset + len(text))
        ]
        yield [
            Span(kind, start - offset, end - offset) for kind, start, end in text_spans
        ]
        offset += len(text) + len(SEPARATOR)


def _merged(base: list[Span], modelled: list[Span]) -> list[tuple]:
    starts = [span.start for span in base]
    max_ends = list(accumulate((span.end for span in base), max, initial=0))
    non_overlapping = [
        (*span, False)
        for span in modelled
        if max_ends[bisect_left(starts, span.end)] <= span.start
    ]
    return sorted(
        [(*span, True) for span in base] + non_overlapping, key=lambda span: span[1]
    )


def _mask_spans(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None or spans is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"<{span['kind'].upper()}>"
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
