"""Match URLs against allowlists and blocklists of any size, using only equi-joins and built-in functions.

Each URL is first joined on its parent domains to get the path lengths of their rules, and then on its own path
prefixes of just those lengths. The cost per URL depends on its length, not on the number of rules for its host. The
joins are salted to handle skew, since one top-level domain may account for most of a crawl.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyarc.llm.frames import stage_if_large, join_salted, literal_table, sanitise_text
from skyarc.operators.relational import aggregate_by
from skyarc.plans.staging import Staged, stage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class RuleIndex:
    """Lookups of ``verdict`` by ``target`` and ``path_lengths`` by ``domain``, plus the maximum labels per domain."""

    verdicts: Staged
    domains: Staged
    depth: int

    def longest(self, urls: DataFrame, key: str) -> DataFrame:
        """Return the longest matching ``rule`` and its ``verdict`` for each ``key`` whose ``url`` has a match.

        Ties are broken in favour of block rules, and then of the last rule in alphabetical order.
        """
        parents = f"transform(sequence(1, {self.depth}), labels -> substring_index(host, '.', -labels))"
        parsed = urls.withColumns(parse_host_and_path()).selectExpr(
            key, "path", f"array_distinct({parents}) AS parents"
        )
        domain_matches = join_salted(
            parsed.selectExpr(key, "path", "explode(parents) AS domain"),
            self.domains,
            "domain",
        )
        targets = domain_matches.withColumn(
            "cut", F.expr("explode(filter(path_lengths, cut -> cut <= length(path)))")
        ).selectExpr(key, "struct(domain, left(path, cut) AS prefix) AS target")
        best_expr = "max(struct(length(target.domain || target.prefix), verdict, target.domain || target.prefix AS rule))"
        best_matches = aggregate_by(
            join_salted(targets, self.verdicts, "target"), [key], best=best_expr
        )
        return best_matches.select(key, "best.rule", "best.verdict")


def create_rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Create a DataFrame from a small list of rules."""
    return literal_table(
        spark, map(Rule._asdict, rules), "verdict string, host string, path string"
    )


def index_rules(rules: DataFrame) -> RuleIndex:
    """Build an index for URL matching from a DataFrame of ``verdict, host, path``.

    Hosts have A-Z lower-cased. A null or empty path matches every URL on its host. Rules with a null host or a verdict
    other than allow or block are ignored, as are extra columns. Rules are deduplicated, with block taking precedence
    when verdicts conflict. An empty rule table matches nothing.
    """
    valid_rules = rules.filter(
        F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    target = F.struct(
        ascii_lower(sanitise_text("host")).alias("domain"),
        sanitise_text("path").alias("prefix"),
    )
    deduplicated = aggregate_by(
        valid_rules.select(target.alias("target"), "verdict"),
        ["target"],
        verdict="max(verdict)",
    )
    verdicts = stage(
        deduplicated, depth="coalesce(max(size(split(target.domain, '[.]'))), 1)"
    )
    domains = aggregate_by(
        verdicts.frame,
        ["target.domain AS domain"],
        path_lengths="collect_set(length(target.prefix))",
    )
    return RuleIndex(
        verdicts, stage_if_large(verdicts, domains), verdicts.observed["depth"]
    )


def parse_host_and_path(column: str = "url") -> dict[str, Column]:
    """Extract the ``host`` (A-Z lower-cased) and ``path`` after a URL's first ``://``; both are empty without one."""
    host, path = (
        F.regexp_extract(sanitise_text(column), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
