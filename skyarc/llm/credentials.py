"""Scan text for secrets using only built-in Spark functions, with a random forest to filter out false positives.

A permissive regex extracts *candidates*: values of any length labelled as secrets, other assigned values of at least
six characters, opaque tokens of at least twenty, passwords in URLs and private key blocks. The forest classifies each
candidate by its length, character transitions, dictionary coverage, document path and surrounding words.
It is trained on labelled candidates with Spark ML and then evaluated as a SQL expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyarc.llm.bounds import bounded_sample
from skyarc.llm.frames import evaluate_once, row_key, sanitise_text
from skyarc.plans.staging import stage

# Words that are common in identifiers, paths and placeholders, but not in generated secrets.
DICTIONARY = tuple(
    """access account admin api app application auth base build cache change class client code com config connection
    content context controller create data default demo dev dummy env error event example factory fake false field
    file get handler here home host html http id image index info insert item java key lib list local log main manager
    message method model module name new none null number object option page password path placeholder private
    process project provider public query read redacted replace request resource response result sample secret server
    service session set setting share source src state static string system table test text the this time token true
    type update url user usr util value version view with write www your""".split()
)

# Prefix patterns for the credentials of well-known services.
KNOWN_FORMATS = {
    "aws_access_key": r"(AKIA|ASIA)[A-Z0-9]{16}$",
    "github_token": r"(gh[pousr]|github_pat)_",
    "gitlab_token": r"glpat-",
    "google_api_key": r"AIza",
    "slack_token": r"xox[abprs]-",
    "stripe_key": r"[rs]k_live_",
    "json_web_token": r"eyJ[\w-]+\.",
    "private_key": r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY(?: BLOCK)?-----",
}

_ASSIGNMENT_PREFIX = r"""(?>=>|:=|[=:])[ \t]{0,8}["']?"""
_URL_USER = r"://[^\s/:@]*+:"
_URL_CREDENTIAL = rf"""{_URL_USER}[^\s/@"]++(?=@)"""
# A key block ends at its END line or, if truncated, at its last encoded line.
_KEY_BODY = (
    r"(?:[^-]++|-(?!----))*+-----END [A-Z ]++-----|(?:(?:\s|\\[rn])++[\w+/=]{20,}+)++"
)
_KEY_BLOCK = f"(?:{_ASSIGNMENT_PREFIX})?{KNOWN_FORMATS['private_key']}(?:{_KEY_BODY})"
_ASSIGNED_VALUE = rf"""{_ASSIGNMENT_PREFIX}[^\s"'=:,;&/][^\s"',;&]{{5,}}+"""
_NO_PLAIN_WORD = r"(?![A-Z]?[a-z]++(?![\w+/-]))"
_PADDING = r"""(?:={1,2}+(?!["']?[\w+/]))?"""
_OPAQUE_TOKEN = rf"(?<![\w+/-])(?=[\w+/-]{{20}}){_NO_PLAIN_WORD}[\w+/-]++(?:\.[\w-]{{8,}}+)*+{_PADDING}"
_PASSWORD_NAMES = "password|passwd|passphrase|pass|pwd"
_SECRET_NAME = f"(?i:{_PASSWORD_NAMES}|secret|token|key|pin)"
# A secret keyword in a command-line flag or in prose.
_FLAG_OR_PROSE_PREFIX = (
    rf"""(?:--[\w-]{{0,24}}{_SECRET_NAME}|(?i:password|passphrase) is:?)[ \t]++["']?"""
)
# A separator is part of the value unless it is trailing or starts the next key=value pair.
_WHOLE_VALUE = r"""(?![=:-])(?:[^\s"',;&]++|[,;&](?![\s"']|\z|\w++=))++"""
_NAMED_SECRET = rf"""(?:(?=[=:])(?<={_SECRET_NAME}["']?[ \t]{{0,8}}){_ASSIGNMENT_PREFIX}|{_FLAG_OR_PROSE_PREFIX}){_WHOLE_VALUE}"""
_XML_SECRET = rf">(?<={_SECRET_NAME}>)[^\s<]++(?=</)"
_CANDIDATE = f"(?=[=:>pP-])(?:{_KEY_BLOCK}|{_URL_CREDENTIAL}|{_NAMED_SECRET}|{_XML_SECRET}|{_ASSIGNED_VALUE})|{_OPAQUE_TOKEN}"
_CONTEXT_CHARS = 48

_SECRET_WORDS = "secret|passw|pwd|token|key|credential|bearer|auth"
_HARMLESS_WORDS = r"sha\d*\b|md5|hash|checksum|digest|commit|revision|etag|id\b|version|public|integrity|example"
# Runs of four identical digits are common in random hex keys, so hex digits need eight to count as a placeholder.
_REPEATED_CHARS = r"([^0-9a-f])\1{3}|(.)\2{7}|\A(.)\3{3,}+\z"
_PLACEHOLDERS = (
    rf"(?i){_REPEATED_CHARS}|\A[$<%{{]|\.\.\.|change|your|example|redacted|todo"
)
_SAMPLE_PATHS = "test|spec|example|sample|fixture|mock|docs?/|readme|[.]lock"
_SETTINGS_PATHS = (
    "[.](env|ya?ml|ini|properties|toml|tf|pem)|config|setting|secret|credential"
)


@dataclass(frozen=True)
class SecretModel:
    """A random forest stored as one SQL expression per tree, plus the dictionary used to compute its features."""

    trees: Sequence[str]
    dictionary: Sequence[str]


def scan_for_secrets(
    df: DataFrame,
    model: SecretModel,
    *,
    path: str = "path",
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the :func:`find_candidates` rows that at least ``min_probability`` of the trees classify as secrets.

    The threshold is inclusive. Adds ``probability``, the fraction of positive votes, and ``kind``, the name of a
    known format or ``generic``.
    """
    candidates_df = find_candidates(df, path=path)
    votes = F.aggregate(
        F.array(*map(F.expr, model.trees)), F.lit(0.0), lambda acc, vote: acc + vote
    )
    features_df = candidates_df.withColumns(_build_features(model.dictionary))
    scored_df = features_df.withColumn(
        "probability", evaluate_once(votes / len(model.trees))
    )
    kind = F.coalesce(_match_known_format(), F.lit("generic")).alias("kind")
    return scored_df.filter(F.col("probability") >= min_probability).select(
        *candidates_df.columns, kind, "probability"
    )


def find_candidates(df: DataFrame, *, path: str = "path") -> DataFrame:
    """Extract all candidate secrets as ``doc_id, path, start, end, value``, with ``before`` and ``after`` context.

    ``df`` must have ``doc_id``, ``text`` and the column named by ``path``. Offsets are in code points and ``end`` is
    exclusive. Null or empty text has no candidates, a null path is treated as an ordinary path, and null ids are
    preserved. Duplicate rows are reported once. Other columns are ignored, and empty input yields empty output.
    """
    texts_df = df.select(
        row_key(), F.col(path).alias("path"), sanitise_text().alias("text")
    )
    split_df = texts_df.filter(F.col("text").rlike(_CANDIDATE)).select(
        "row",
        "path",
        F.regexp_extract_all("text", F.lit(_CANDIDATE), 0).alias("matches"),
        F.split("text", _CANDIDATE).alias("gaps"),
    )
    matches_df = (
        split_df.selectExpr("*", "posexplode_outer(matches) AS (place, match)")
        .withColumn(
            "lead",
            F.regexp_extract(
                "match",
                f"^(?:{_URL_USER}|{_ASSIGNMENT_PREFIX}|{_FLAG_OR_PROSE_PREFIX}|>)",
                0,
            ),
        )
        .selectExpr(
            "row",
            "path",
            "place",
            "length(gaps[place]) + length(match) AS advance",
            "substr(match, length(lead) + 1) AS value",
            f"right(concat_ws('', get(matches, place - 1), gaps[place], lead), {_CONTEXT_CHARS}) AS before",
            f"left(gaps[place + 1], {_CONTEXT_CHARS}) AS after",
        )
    )
    offsets_df = matches_df.distinct().selectExpr(
        "*", "sum(advance) OVER (PARTITION BY row, path ORDER BY place) AS end"
    )
    return offsets_df.selectExpr(
        "row.id AS doc_id",
        "path",
        "end - length(value) AS start",
        "end",
        "value",
        "before",
        "after",
    )


def train_secret_model(
    candidates_df: DataFrame,
    *,
    max_examples: int = 20_000,
    num_trees: int = 25,
    max_depth: int = 10,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 0,
) -> SecretModel:
    """Train the random forest on :func:`find_candidates` rows that have an ``is_secret`` label.

    Uses a random sample of at most ``max_examples`` rows, ignoring those without a label or value.
    If there are no training examples, the model classifies every candidate as a secret.
    """
    labelled_df = candidates_df.filter("is_secret IS NOT NULL AND value != ''")
    sample_df = bounded_sample(
        labelled_df.select("path", "value", "before", "after", "is_secret"),
        max_examples,
        seed,
    )
    features = _build_features(dictionary)
    examples = stage(
        sample_df.withColumns(features).select(
            *features, F.col("is_secret").cast("double").alias("label")
        )
    )
    if not examples.rows:
        return SecretModel(["1D"], dictionary)

    train_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples.frame)
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=seed
    ).fit(train_df)
    return SecretModel(trees_as_sql(forest, list(features)), dictionary)


def trees_as_sql(
    forest: RandomForestClassificationModel, feature_cols: Sequence[str]
) -> list[str]:
    """Convert each tree to a SQL expression that computes its prediction from ``feature_cols``."""
    traversals = (
        re.finditer(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", tree.toDebugString)
        for tree in forest.trees
    )
    return [_tree_sql(preorder, feature_cols) for preorder in traversals]


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    value, length = F.col("value"), F.length("value")
    path, before, after = (
        F.lower(F.coalesce(name, F.lit(""))) for name in ("path", "before", "after")
    )
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )

    def compute_match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def follows_keyword(pattern: str) -> Column:
        return before.rlike(rf"({pattern})\w*\W*( is \W*)?\z")

    features = {
        "value_length": length,
        "digit_share": compute_match_rate("[0-9]"),
        "capital_share": compute_match_rate("[A-Z]"),
        "symbol_share": compute_match_rate("[^A-Za-z0-9]"),
        "hex_share": compute_match_rate("[0-9A-Fa-f]"),
        "variety": F.size(F.array_distinct(F.split(value, "")))
        / F.least(length, F.lit(64)),
        "class_transitions": compute_match_rate("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        "digit_letter_transitions": compute_match_rate("[0-9][A-Za-z]"),
        "vowel_transitions": compute_match_rate("(?i)[aeiou][a-z&&[^aeiou]]"),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(value, f"(?i){dictionary_pattern}", "")) / length,
        "known_format": _match_known_format().isNotNull(),
        "placeholder": value.rlike(_PLACEHOLDERS),
        "expression": value.rlike(r"\A[\w.]+[(\[]"),
        "sample_path": path.rlike(_SAMPLE_PATHS),
        "settings_path": path.rlike(_SETTINGS_PATHS),
        "assigned": before.rlike(rf"{_ASSIGNMENT_PREFIX}\z"),
        "quoted": before.rlike(r"""["']\z"""),
        "in_sentence": before.rlike(r" is\W+\z"),
        "named_password": follows_keyword(_PASSWORD_NAMES),
        "follows_url_user": before.rlike(rf"{_URL_USER}\z"),
        "named_secret": follows_keyword(_SECRET_WORDS),
        "named_harmless": follows_keyword(_HARMLESS_WORDS),
        "secret_nearby": F.concat_ws(" ", before, after).rlike(_SECRET_WORDS),
        "harmless_nearby": F.concat_ws(" ", before, after).rlike(_HARMLESS_WORDS),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _match_known_format() -> Column:
    return F.coalesce(
        *(
            F.when(F.col("value").rlike(f"^{prefix}"), kind)
            for kind, prefix in KNOWN_FORMATS.items()
        )
    )


def _tree_sql(preorder: Iterator[re.Match], feature_cols: Sequence[str]) -> str:
    feature_index, threshold, prediction = next(preorder).groups()
    if prediction:
        return f"{prediction}D"
    return f"IF({feature_cols[int(feature_index)]} <= {threshold}D, {_tree_sql(preorder, feature_cols)}, {_tree_sql(preorder, feature_cols)})"
