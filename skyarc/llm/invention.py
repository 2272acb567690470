"""Generate synthetic labelled passages by filling a pattern with random values and inserting it into corpus text.

In a pattern, ``«...»`` marks the labelled span, ``#`` is a digit, ``{one|other}`` a choice and ``{field}`` a value of
a type that :class:`SyntheticTextGenerator` supports. All generated names, numbers and credentials are fictitious.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.llm.bounds import bounded_sample
from skyarc.llm.credentials import DICTIONARY

# Common given names and surnames from several countries.
GIVEN_NAMES = """Ahmed Aisha Alice Ana Andrew Anna Carlos Carmen Chen Claire Daniel David Elena Elizabeth Emily Emma
    Fatima George Hans Ivan James Jane Jean Jennifer John Jose Juan Julia Karen Klaus Laura Linda Lucas Luis Maria
    Marie Mark Mary Michael Mohammed Olga Paul Peter Pierre Priya Raj Richard Robert Sarah Sofia Susan Thomas Wei
    William Yuki""".split()
SURNAMES = """Ali Anderson Becker Bernard Brown Clark Davis Dubois Dupont Evans Fernandez Fischer Garcia Gonzalez Harris
    Ivanov Jackson Johnson Jones Khan Kim Kowalski Kumar Lee Lewis Lopez Martin Martinez Meyer Miller Moore Moreau
    Müller Nguyen Patel Perez Rodriguez Rossi Sanchez Sato Schmidt Schneider Silva Singh Smith Taylor Thompson Walker
    Wang Weber Williams Wilson Zhang""".split()
# Words commonly used in passwords.
PASSWORD_WORDS = """autumn baseball battery blue coffee correct dragon flower football hunter letmein love monkey orange
    purple qwerty shadow silver spring staple summer sunshine tiger welcome winter""".split()

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"
_CONTEXT_WORDS = 8


class SyntheticTextGenerator(Random):
    """Fills patterns with random values and inserts them into the given ``lines`` of plain text."""

    def __init__(self, lines: Sequence[str], seed: int = 0) -> None:
        super().__init__(seed)
        # Skip lines that may contain real personal data or secrets, which would go unlabelled.
        clean_lines = [
            line.split() for line in lines if not re.search(r"[0-9@=:]|[A-Z]{20}", line)
        ]
        self._lines = [words for words in clean_lines if words] or [["plain", "words"]]
        self._words = [
            word.lower() for words in self._lines for word in words if word.isalpha()
        ] or ["word"]

    @classmethod
    def from_corpus(
        cls, documents: DataFrame, max_lines: int, max_line_bytes: int, seed: int = 0
    ) -> SyntheticTextGenerator:
        """Create a generator whose context is a random sample of document lines of at most ``max_line_bytes``."""
        lines = documents.select(
            F.explode(F.split("text", "\n")).alias("line"), "doc_id"
        )
        short_lines = lines.filter(F.octet_length("line").between(1, max_line_bytes))
        return cls(
            [
                row.line
                for row in bounded_sample(short_lines, max_lines, seed).take(max_lines)
            ],
            seed,
        )

    def passage(self, patterns: Sequence[str]) -> tuple[str, tuple[int, int] | None]:
        """Return a line excerpt containing one filled pattern, and the offsets of its labelled span, if any."""
        words = self.choice(self._lines)
        index = self.randint(0, len(words))
        context_size = _CONTEXT_WORDS if self.random() < 0.9 else 0
        before = "".join(
            f"{word} " for word in words[max(0, index - context_size) : index]
        )
        after = self.choice(["", "", "", ".", ","]) + "".join(
            f" {word}" for word in words[index : index + context_size]
        )
        prefix, *parts = map(self._filled, re.split("[«»]", self.choice(patterns)))
        start = len(before + prefix)
        return "".join([before, prefix, *parts, after]), (
            (start, start + len(parts[0])) if parts else None
        )

    def _filled(self, pattern: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            return (
                self.choice(match[1].split("|"))
                if "|" in match[1]
                else self._value(match[1])
            )

        return re.sub(
            "#",
            lambda _: self.choice(string.digits),
            re.sub(r"\{(.*?)\}", expand_placeholder, pattern),
        )

    def _value(self, field: str) -> str:
        generators = {
            "word": lambda: self.choice(self._words),
            "title": lambda: self.choice(self._words).capitalize(),
            "caps": lambda: self.choice(self._words).upper(),
            "term": lambda: self.choice(DICTIONARY),
            "heading": lambda: self.choice(DICTIONARY).capitalize(),
            "given": lambda: self.choice(
                self.choice([GIVEN_NAMES, self._words])
            ).capitalize(),
            "surname": lambda: self.choice(
                self.choice([SURNAMES, self._words])
            ).capitalize(),
            "known_name": lambda: f"{self.choice(GIVEN_NAMES)} {self.choice(SURNAMES)}",
            "lower_name": lambda: self._value("known_name").lower(),
            "user": lambda: self._run(string.ascii_lowercase, 3, 9)
            + self._filled("{||.##|##|.smith|_x}"),
            "domain": lambda: self._filled("{|mail.|mail#.}example.{com|org|net}"),
            "octet": lambda: str(self.randint(0, 255)),
            "local_number": self._local_number,
            "card": lambda: self._card(valid=True),
            "bad_card": lambda: self._card(valid=False),
            "date": lambda: self._filled(
                "{19##-0#-1#|1#/0#/19##|1#.0#.19##|1# March 19##|June #, 19##}"
            ),
            "hex": lambda: self._run(_HEX, 16, 64),
            "uuid": lambda: "-".join(
                self._run(_HEX, size, size) for size in (8, 4, 4, 4, 12)
            ),
            "base32": lambda: self._run(string.ascii_uppercase + "234567", 16, 16),
            "capitals": lambda: self._run(string.ascii_uppercase, 16, 16),
            "base62": lambda: self._run(_ALPHANUMERIC, 20, 44),
            "base64": lambda: self._run(_ALPHANUMERIC, 1, 1)
            + self._run(_ALPHANUMERIC + "+/", 30, 90)
            + "=",
            "key_lines": lambda: "\n".join(
                re.findall(".{1,64}", self._run(_ALPHANUMERIC + "+/", 64, 900))
            ),
            "random": lambda: self._value(
                self.choice(["hex", "hex", "base62", "base64"])
            ),
            "password": self._password,
            "password_name": lambda: self._filled(
                "{password|password|passwd|DB_PASSWORD|admin_pwd|Passphrase}"
            ),
            "secret_name": lambda: self._filled(
                "{password|token|secret|api_key|API_KEY|client_secret|auth_token}"
            ),
            "placeholder": lambda: self._filled(
                "{changeme|your_api_key_here|xxxxxxxxxxxx|********|REDACTED|$API_TOKEN|example-token|000000000000"
                "|<password>|%s|null|None|...|TODO}"
            ),
            "identifier": self._identifier,
        }
        return generators[field]()

    def _run(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def _password(self) -> str:
        if self.random() < 0.4:
            return self._run(_ALPHANUMERIC, 1, 1) + self._run(
                _ALPHANUMERIC + "!$%*", 5, 19
            )
        words = self.choices(
            self.choice([PASSWORD_WORDS, self._words]), k=self.randint(1, 3)
        )
        suffix = (
            self._filled("{#|##|20##|20##!|123|#!}")
            if len(words) == 1 or self.random() < 0.4
            else ""
        )
        return "".join(map(self.choice([str.lower, str.capitalize]), words)) + suffix

    def _identifier(self) -> str:
        styles = [
            ("_", str.lower),
            ("_", str.upper),
            ("-", str.lower),
            ("/", str),
            (".", str),
            ("", str.title),
        ]
        separator, convert_case = self.choice(styles)
        return separator.join(
            map(convert_case, self.choices(DICTIONARY, k=self.randint(2, 6)))
        )

    def _local_number(self) -> str:
        """Return a local phone number pattern of at least nine digits, in groups of two to four."""
        groups = [self.choice(["0#", "0##", "0###", "###"])]
        while len("".join(groups)) < 9:
            groups.append("#" * self.randint(2, 4))
        return self.choice("  .-").join(groups)

    def _card(self, valid: bool) -> str:
        digits = [self.choice([4, 5]), *self.choices(range(10), k=14)]
        luhn_sum = sum(digits[1::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[::2]
        )
        number = "".join(
            map(str, [*digits, (-luhn_sum + (0 if valid else self.randint(1, 9))) % 10])
        )
        return self.choice(["", " ", "-"]).join(re.findall("....", number))
