"""Detect licences in documents: MinHash LSH retrieves candidate templates, and exact containment verifies them.

Documents are split into five-word windows that overlap by two words, so any three consecutive words fall in one
window. A template has a window at every word, including shorter ones at its ends. Each window is represented by its
set of word bigrams. Wherever a document quotes five words of a template, or all of a shorter template, two such sets
have a Jaccard similarity of at least 0.5, which determines the number of bands. Only built-in Spark functions are used.

A *tag* names a licence by its identifier, as in ``SPDX-License-Identifier: MIT OR Apache-2.0`` or ``License: MIT``.
Each identifier is appended to the text in a canonical form, which is also one of the licence's templates.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from random import Random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyarc.llm.frames import evaluate_once, literal_table, row_key, sanitise_text
from skyarc.llm.license_texts import TEMPLATES
from skyarc.operators.relational import aggregate_by
from skyarc.plans.staging import Staged, lookup, stage

_WINDOW_WORDS = 5
_SHINGLE_WORDS = 3
_STRIDE = _WINDOW_WORDS - _SHINGLE_WORDS + 1
_MIN_SIMILARITY = (_SHINGLE_WORDS - 1) / (_WINDOW_WORDS - 1)
_SECTIONS = 63
# A template with fewer shingles than this may differ from a related licence by only one word.
_SHORT_TEMPLATE_THRESHOLD = 12
_SPDX_TAG_PATTERN = (
    r"""(?:licen[cs]e(?:-identifier)?["']?[ \t]*+[:=]|\G[ \t)]++(?:or|and)\b)[ \t("']*+"""
    r"([a-z0-9][a-z0-9.-]*?)(?:-only|-or-later|\+)?(?![\w+-]|\.\w)"
)
_SPDX_TAG_FORMAT = " spdx %s spdx"


@dataclass(frozen=True)
class BandingConfig:
    """LSH parameters: ``rows`` MinHash values per band, and a maximum probability ``miss`` of missing a quoted window."""

    rows: int = 2
    miss: float = 1e-4
    seed: int = 0

    @property
    def bands(self) -> int:
        """The minimum number of bands that keeps the false negative rate within ``miss``."""
        return math.ceil(math.log(self.miss) / math.log(1 - _MIN_SIMILARITY**self.rows))


def build_license_templates(
    spark: SparkSession, texts: Mapping[str, Sequence[str]] = TEMPLATES
) -> DataFrame:
    """Build a ``license, text`` table from ``texts`` (the common licences by default) and their SPDX tags."""
    rows = (
        {"license": name, "text": text}
        for name, variants in texts.items()
        for text in [*variants, _SPDX_TAG_FORMAT % name]
    )
    return literal_table(spark, rows, "license string, text string")


def read_license_templates(spark: SparkSession, template_dir: str) -> DataFrame:
    """Like :func:`build_license_templates`, but read each licence's full text from an ``<identifier>.txt`` file."""
    files = spark.read.text(template_dir, wholetext=True, pathGlobFilter="*.txt")
    licenses = files.selectExpr(
        r"regexp_replace(_metadata.file_name, r'\.txt\z', '') AS license", "value"
    )
    return licenses.select(
        "license",
        F.explode(F.array("value", F.format_string(_SPDX_TAG_FORMAT, "license"))).alias(
            "text"
        ),
    )


def find_licenses(
    documents: DataFrame,
    templates: DataFrame,
    *,
    min_containment: float = 0.8,
    banding: BandingConfig = BandingConfig(),
) -> DataFrame:
    """Return one ``doc_id, license, containment, shared_shingles`` row per licence found in a document's full text.

    ``containment`` is the fraction of a template's three-word shingles present in the document; words are
    case-insensitive runs of letters and digits. A template with fewer than twelve shingles must match in full. Only
    each licence's best template is reported. To distinguish similar licences, a match is dropped if a better one covers
    all its shingles; exact ties are all reported.

    A document or template whose text is null or under three words matches nothing. Null ids are preserved, and
    duplicate rows are reported once. Other columns are ignored, and empty input gives empty output.
    """
    prepared_templates = _with_words(templates.select("license", "text").distinct())
    prepared_templates = stage(
        prepared_templates.select(
            F.monotonically_increasing_id().alias("template"),
            "license",
            "words",
            _shingles(),
        )
    )
    texts = documents.select(row_key(), "text")
    candidates = _retrieve_candidates(
        _with_words(_with_tags(texts)),
        prepared_templates.frame,
        min_containment / 2,
        banding,
    )
    return _select_best_matches(
        _verify_candidates(
            _with_tags(texts.join(lookup(candidates), "row")),
            prepared_templates,
            min_containment,
        )
    )


def _retrieve_candidates(
    texts: DataFrame, templates: DataFrame, min_hit_ratio: float, banding: BandingConfig
) -> DataFrame:
    """For each text, find the ``templates`` with LSH collisions in ``min_hit_ratio`` of the sections their shingles fill.

    The shingles of a true match span twice that many sections. The match is missed only if over half of those have no
    collision, which by Markov's inequality is at most twice as likely as missing a single section.
    """
    template_windows = _explode_windows(
        templates, first=1 - _STRIDE, stride=1
    ).selectExpr(
        "*",
        f"least(size(words), {_SECTIONS}) AS sections",
        "size(shingles) / ceil(size(words) / sections) AS filled",
        f"shiftleft(1L, int((start + {_STRIDE - 1}L) * sections DIV size(words))) AS section",
    )
    index = aggregate_by(
        _with_band_keys(template_windows, banding),
        ["key", "template", "filled"],
        hit="bit_or(section)",
    )
    collisions = _with_band_keys(
        _explode_windows(texts, first=0, stride=_STRIDE), banding
    ).join(lookup(index), "key")
    hits = aggregate_by(
        collisions, ["row", "template", "filled"], hit="bit_count(bit_or(hit))"
    )
    candidates = hits.filter(F.col("hit") >= min_hit_ratio * F.col("filled"))
    return aggregate_by(candidates, ["row"], templates="collect_list(template)")


def _verify_candidates(
    texts: DataFrame, templates: Staged, min_containment: float
) -> DataFrame:
    shingled_texts = _with_words(texts).select(
        "row", "templates", _shingles().alias("own")
    )
    overlaps = (
        shingled_texts.selectExpr("*", "explode(templates) AS template")
        .join(templates.lookup, "template")
        .withColumn("shared", evaluate_once(F.array_intersect("own", "shingles")))
    )
    threshold = F.when(F.size("shingles") < _SHORT_TEMPLATE_THRESHOLD, 1).otherwise(
        min_containment
    )
    scored = overlaps.withColumn("containment", F.size("shared") / F.size("shingles"))
    return scored.filter(F.col("containment") >= threshold).select(
        "row", "license", "shared", "containment"
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    matches_by_text = aggregate_by(
        matches, ["row"], matches="collect_set(struct(license, containment, shared))"
    )
    is_subsumed = """size(array_except(match.shared, other.shared)) = 0
        AND (size(other.shared) > size(match.shared) OR other.containment > match.containment)"""
    maximal_matches = matches_by_text.selectExpr(
        "row",
        f"inline(filter(matches, match -> NOT exists(matches, other -> {is_subsumed})))",
    )
    best_matches = aggregate_by(
        maximal_matches,
        ["row", "license"],
        best="max(struct(containment, size(shared) AS shared_shingles))",
    )
    return best_matches.selectExpr("row.id AS doc_id", "license", "best.*")


def _with_tags(texts: DataFrame) -> DataFrame:
    """Append each text's licence tags to it in canonical form."""
    lowercased = F.lower(sanitise_text())
    tags = F.transform(
        F.regexp_extract_all(lowercased, F.lit(_SPDX_TAG_PATTERN)),
        lambda name: F.format_string(_SPDX_TAG_FORMAT, name),
    )
    tag_suffix = F.when(
        F.col("text").contains("icen") | F.col("text").contains("ICEN"),
        F.array_join(tags, ""),
    )
    return texts.withColumn("text", F.concat_ws("", "text", tag_suffix))


def _with_words(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its tokenised ``words``, dropping texts shorter than one shingle."""
    words = F.regexp_extract_all(F.lower(sanitise_text()), F.lit(r"[\p{L}\p{N}]+"), 0)
    return (
        texts.withColumn("words", evaluate_once(words))
        .drop("text")
        .filter(f"size(words) >= {_SHINGLE_WORDS}")
    )


def _shingles() -> Column:
    shingle = f"concat_ws(' ', {', '.join(f'words[start + {offset}]' for offset in range(_SHINGLE_WORDS))})"
    starts = f"sequence(0, size(words) - {_SHINGLE_WORDS})"
    return F.expr(f"array_distinct(transform({starts}, start -> {shingle}))").alias(
        "shingles"
    )


def _explode_windows(texts: DataFrame, first: int, stride: int) -> DataFrame:
    """Return one row per window with the 32-bit hashes of its word bigrams; out-of-bounds bigrams are null."""
    bigram_hashes = [
        f"IF(start + {offset} BETWEEN 0 AND size(words) - 2, hash(words[start + {offset}], words[start + {offset + 1}]),"
        f" NULL) AS pair_{offset}"
        for offset in range(_WINDOW_WORDS - 1)
    ]
    starts = (
        f"explode(sequence({first}, size(words) - {_SHINGLE_WORDS}, {stride})) AS start"
    )
    return texts.selectExpr("*", starts).selectExpr("*", *bigram_hashes)


def _with_band_keys(windows: DataFrame, banding: BandingConfig) -> DataFrame:
    """Return one row per window and band, with the band's ``key``. Each odd factor permutes the 32-bit hashes."""
    rng = Random(banding.seed)
    factors = [
        F.struct(
            *(
                F.expr(f"{rng.getrandbits(32) | 1}L AS factor_{row}")
                for row in range(banding.rows)
            )
        )
        for _ in range(banding.bands)
    ]
    minhashes = [
        F.least(
            *(
                F.expr(f"shiftleft(pair_{offset} * factor_{row}, 32)")
                for offset in range(_WINDOW_WORDS - 1)
            )
        )
        for row in range(banding.rows)
    ]
    return windows.select("*", F.inline(F.array(*factors))).withColumn(
        "key", F.xxhash64(*minhashes)
    )
