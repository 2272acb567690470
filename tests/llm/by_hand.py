"""Reference implementations of the URL rules, URL models and PPM coder that process one text at a time."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cache


def classify_by_rules(url: str | None, rules: Iterable[tuple[str, str, str]]) -> tuple:
    """Check a URL against every rule and return its host, path, longest matching rule and verdict."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), verdict == "block", domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, None))[-2:]


class ContextCounts:
    """Next-symbol counts for each context of up to ``order`` symbols."""

    def __init__(self, texts: Iterable[str], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for (context, symbol), count in Counter(
            event for text in texts for event in self.events(text)
        ).items():
            for start in range(order + 1):
                self.followers[context[start:]][symbol] += count

    def padded(self, text: str) -> Sequence:
        raise NotImplementedError

    def events(self, text: str) -> list[tuple]:
        padded = self.padded(text)
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]


class WittenBellModel(ContextCounts):
    def padded(self, text: str) -> str:
        return "\x02" * self.order + text.encode().lower().decode() + "\x03"

    def probability(self, context: str, symbol: str) -> float:
        lower_order_prob = self.probability(context[1:], symbol) if context else 1 / 256
        counts = self.followers[context]
        return (
            (counts[symbol] + len(counts) * lower_order_prob)
            / (counts.total() + len(counts))
            if counts
            else lower_order_prob
        )

    def mean_log_likelihood(self, url: str) -> float:
        return sum(math.log(self.probability(*event)) for event in self.events(url)) / (
            len(url) + 1
        )


class PPMModel(ContextCounts):
    def padded(self, text: str) -> bytes:
        return b"\xff" * self.order + re.sub(
            rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()
        )

    def bits(self, text: str) -> float:
        return sum(self.code_length(*event) for event in self.events(text))

    @cache
    def code_length(self, context: bytes, symbol: int) -> float:
        bits, excluded = 0.0, set()
        for counts in filter(
            None, (self.followers[context[start:]] for start in range(self.order + 1))
        ):
            total = sum(
                count
                for candidate, count in counts.items()
                if candidate not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(symbol, len(counts)))
            if symbol in counts:
                return bits
            excluded |= counts.keys()
        return bits + math.log2(256 - len(excluded))
