"""Filter URLs by rules and by the likelihood ratio of two character language models, using only built-in functions.

One variable-order Markov model is trained on allowed URLs and one on blocked URLs. Both interpolate every context
with the next shorter one using Witten-Bell smoothing. A URL's *ratio* is its mean log-likelihood ratio per character,
which is calibrated on held-out URLs to give an acceptance probability.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.llm.frames import pack_rows, row_key, sanitise_text, unpack_rows
from skyarc.llm.url_rules import (
    ALLOW,
    BLOCK,
    RuleIndex,
    ascii_lower,
    parse_host_and_path,
)
from skyarc.operators.relational import aggregate_by
from skyarc.plans.staging import Staged, lookup, stage

log = logging.getLogger(__name__)

_START, _END = "\x02", "\x03"
_UNSEEN_PROBABILITY = 1 / 256
_FOLDS = 5
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlModel:
    """The two Markov models and the linear calibration that maps a ratio to the log-odds of acceptance.

    ``grams`` holds the ``allow`` and ``block`` counts of each ``gram``. ``contexts`` holds, for each verdict, the
    ``_total`` of those counts and the number of ``_distinct`` characters seen after each ``context``.
    """

    order: int
    grams: Staged
    contexts: Staged
    slope: float = 1.0
    intercept: float = 0.0


def filter_urls(
    pages: DataFrame, rules: RuleIndex, model: UrlModel, *, min_acceptance: float = 0.5
) -> DataFrame:
    """Classify pages (``page_id, url``) by ``url``, adding ``host, path, rule, verdict, ratio, acceptance``.

    The host follows the first ``://`` and has A-Z lower-cased. ``rule`` is the host and path of the longest matching
    rule, with ties going to block rules, and that rule sets the verdict. If no rule matches, the verdict is ``allow``
    when the model's ``acceptance`` is at least ``min_acceptance``, and ``block`` otherwise.

    A URL that is null or lacks ``://`` has an empty host and path and is classified by the model, with null treated
    as an empty string. URLs are never truncated. Every row gets a verdict, even with a null or duplicate id. Other
    columns pass through unless they share a name with an added one. Empty input gives empty output.
    """
    join_key = row_key("page_id", "url")
    urls = pages.select(join_key, "url")
    scored_urls = _compute_likelihood_ratios(urls, ["row"], model).join(
        rules.longest(urls, "row"), "row", "left"
    )
    scored_pages = (
        pack_rows(pages, join_key)
        .join(scored_urls, "row")
        .withColumns(parse_host_and_path("original.url"))
    )
    acceptance = 1 / (1 + F.exp(-(model.slope * F.col("ratio") + model.intercept)))
    model_verdict = F.when(acceptance >= min_acceptance, ALLOW).otherwise(BLOCK)
    classified = scored_pages.withColumns(
        {"acceptance": acceptance, "verdict": F.coalesce("verdict", model_verdict)}
    )
    return unpack_rows(
        classified, "host", "path", "rule", "verdict", "ratio", "acceptance"
    )


def label_by_rules(pages: DataFrame, rules: RuleIndex) -> DataFrame:
    """Build training examples by labelling each distinct ``url`` that matches a rule with its ``verdict``."""
    return rules.longest(pages, "url").drop("rule")


def train_url_model(examples: DataFrame, *, order: int = 4) -> UrlModel:
    """Train on each distinct ``url`` whose ``verdict`` is allow or block, holding out a fifth for calibration.

    Contexts have up to ``order`` characters, and all counts are stored in distributed tables. Rows with a null URL or
    any other verdict are ignored. If either class is missing from the training split, acceptance is always 0.5. Unless
    the holdout set has a higher mean ratio for allow than for block, the uncalibrated ratio is used as the log-odds
    and a warning is logged.
    """
    labelled = examples.select("url", "verdict").filter(
        F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    labelled = stage(labelled.distinct().withColumn("example", F.xxhash64("url"))).frame
    is_holdout = F.pmod("example", F.lit(_FOLDS)) == 0

    max_order_counts = aggregate_by(
        _extract_ngrams(labelled.filter(~is_holdout), ["verdict"], order),
        ["gram"],
        **{verdict: f"count_if(verdict = '{verdict}')" for verdict in (ALLOW, BLOCK)},
    )
    suffixes = F.array(
        *(F.right("gram", F.lit(length)) for length in range(1, order + 2))
    )
    sums = {verdict: f"sum({verdict})" for verdict in (ALLOW, BLOCK)}
    ngrams = stage(
        aggregate_by(
            max_order_counts.withColumn("gram", F.explode(suffixes)), ["gram"], **sums
        ),
        **sums,
    )
    contexts = aggregate_by(
        ngrams.frame,
        ["left(gram, length(gram) - 1) AS context"],
        **{f"{verdict}_total": sum_expr for verdict, sum_expr in sums.items()},
        **{f"{verdict}_distinct": f"count_if({verdict} > 0)" for verdict in sums},
    )
    model = UrlModel(order, ngrams, stage(contexts))
    return (
        _calibrate(model, labelled.filter(is_holdout))
        if all(ngrams.observed.values())
        else replace(model, slope=0.0)
    )


def _calibrate(model: UrlModel, examples: DataFrame) -> UrlModel:
    """Calibrate by fitting a Gaussian to each class's ratios, with pooled variance so that the log-odds are linear."""
    ratios = _compute_likelihood_ratios(examples, ["example", "verdict"], model)
    moments = aggregate_by(
        ratios, ["verdict"], n="count(1)", mean="avg(ratio)", variance="var_pop(ratio)"
    )
    class_stats = moments.orderBy("verdict").take(2)
    if len(class_stats) < 2 or class_stats[0].mean <= class_stats[1].mean:
        log.warning(
            "The held-out URLs do not tell the verdicts apart, so the URL model stays uncalibrated."
        )
        return model
    allowed, blocked = class_stats
    pooled_variance = (allowed.n * allowed.variance + blocked.n * blocked.variance) / (
        allowed.n + blocked.n
    )
    slope = (allowed.mean - blocked.mean) / max(pooled_variance, _MIN_VARIANCE)
    intercept = (
        math.log(allowed.n / blocked.n) - slope * (allowed.mean + blocked.mean) / 2
    )
    return replace(model, slope=slope, intercept=intercept)


def _compute_likelihood_ratios(
    urls: DataFrame, keys: Sequence[str], model: UrlModel
) -> DataFrame:
    """Compute the mean per-character log-likelihood ``ratio`` of each URL, identified by ``keys``."""
    ngrams = _extract_ngrams(urls, keys, model.order).withColumnRenamed(
        "gram", "longest"
    )
    ngrams = ngrams.withColumns(
        {f"{verdict}_p": F.lit(_UNSEEN_PROBABILITY) for verdict in (ALLOW, BLOCK)}
    )
    smoothing_exprs = [
        f"IF({v}_total > 0, (coalesce({v}, 0) + {v}_distinct * {v}_p) / ({v}_total + {v}_distinct), {v}_p) AS {v}_p"
        for v in (ALLOW, BLOCK)
    ]
    for length in range(model.order + 1):
        ngrams = (
            ngrams.selectExpr(
                "*",
                f"right(longest, {length + 1}) AS gram",
                f"substr(longest, {-length - 1}, {length}) AS context",
            )
            .join(
                _counts_for_key_length(model.grams, "gram", length + 1), "gram", "left"
            )
            .join(
                _counts_for_key_length(model.contexts, "context", length),
                "context",
                "left",
            )
            .selectExpr(*keys, "longest", *smoothing_exprs)
        )
    return aggregate_by(ngrams, keys, ratio=f"avg(ln({ALLOW}_p / {BLOCK}_p))")


def _counts_for_key_length(counts: Staged, join_key: str, length: int) -> DataFrame:
    """Return the lookup for one join key length. The hot keys are short, and always few enough to broadcast."""
    return (
        counts.lookup
        if counts.is_small
        else lookup(counts.frame.filter(F.length(join_key) == length))
    )


def _extract_ngrams(urls: DataFrame, keys: Sequence[str], order: int) -> DataFrame:
    """Emit one ``gram`` per URL character and end marker: the ``order`` preceding symbols plus that symbol."""
    symbols = F.split(
        F.concat(F.lit(_START * order), ascii_lower(sanitise_text("url")), F.lit(_END)),
        "",
    )
    return (
        urls.select(*keys, symbols.alias("symbols"))
        .selectExpr("*", f"explode(sequence({order}, size(symbols) - 1)) AS place")
        .selectExpr(
            *keys,
            f"concat({', '.join(f'symbols[place - {lag}]' for lag in range(order, -1, -1))}) AS gram",
        )
    )
