"""Synthetic training data for bootstrapping the PII and secret detection models on an unlabelled corpus.

Synthetic values and hard negatives are inserted into lines sampled from the corpus, so that a model learns what
ordinary text looks like in that corpus. It will recognise the patterns below and close variants. Add your own labelled
findings as they accumulate. See :mod:`skyarc.llm.invention` for the pattern syntax.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyarc.llm.credentials import find_candidates
from skyarc.llm.frames import literal_table
from skyarc.llm.invention import SyntheticTextGenerator

_STREET = "{#|##|###|####|##A|###B} {surname} {Street|Avenue|Road|Lane|Drive|Place|Square|Way|St|Ave|Rd}"
_BEFORE_NAME = "{Dear|dear|my name is|Name:|signed by|patient|Please contact|contact|ask for|Regards,|Author:}"

PERSONAL_DATA = {
    "email": ["«{user}@{domain}»", "{mail|Email:|write to} «{user}@{domain}»"],
    "ip": [
        "«{octet}.{octet}.{octet}.{octet}»",
        "{IP|host|from} «{octet}.{octet}.{octet}.{octet}»",
    ],
    "card": ["«{card}»", "{card|Visa|card number:} «{card}»"],
    "phone": [
        "«{+# (###) ###-####|+## ## ### ####}»",
        "«{(###) ###-####|###-###-####}»",
        "{Call|call|call us on|dial|reach me at} «{local_number}»",
        "{Tel.|Tel:|phone:|phone|mobile|Fax:|telephone} «{local_number}»",
    ],
    "national_id": [
        "«###-##-####»",
        "{SSN|SSN:|social security number} «{###-##-####|### ## ####}»",
    ],
    "iban": [
        "{IBAN|IBAN:|account|to} «{DE|FR|ES|NL}##{ #### #### #### #### ##|##################}»"
    ],
    "birth_date": ["{born|born on|DOB:|date of birth:} «{date}»"],
    "name": [
        "{Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Mme|Sra.} «{surname}»",
        "{Mr.|Mrs.|Ms.|Dr.|Prof.} «{given} {surname}»",
        f"{_BEFORE_NAME} «{{given}} {{surname}}»",
        f"{_BEFORE_NAME} «{{lower_name}}»",
        "«{known_name}»",
        "{with|by|from|and|to} «{known_name}»",
    ],
    "address": [f"«{_STREET}»", f"{{at|Address:|lives at|to}} «{_STREET}»"],
}
NON_PERSONAL_DATA = [
    "{on|since|released|updated:} {date}",
    "{version|Version|v.|section|License, version|CC BY-NC|release} {#|#.#|#.#.|#.#.#|##.#.####.###}",
    "{order|invoice|page|ISBN|item|about|in} {#|##|###|####|######|#########|###-#-##-######-#|####-####|##,###}",
    "{order|serial|tracking} {bad_card}",
    "{title} {title}",
    "{heading} {heading}",
    "{in|the|of|is|by} {title} {title} {title}",
    "{the|under the} {caps} {title} {title}",
    "{##|###} {title} {title}",
    "{caps} {caps} {caps}",
    "{id=|password=|token = |commit }{hex}",
    '{secret_name} = "{random}"',
    "{caps}{base32}",
    "@{user}",
    f"{_BEFORE_NAME} {{the|our|a|us|your}} {{term}}",
    f"{_BEFORE_NAME} {{word}} {{word}}",
]

SECRETS = [
    "{aws_access_key_id = |key |}«{AKIA|ASIA}{base32}»",
    "«AKIA{base32}»",
    "«{AKIA|ASIA}{capitals}»",
    "{token: |}«{ghp_|glpat-|AIza|sk_live_|xoxb-############-}{base62}»",
    "{Authorization: Bearer |}«eyJ{base62}.{base62}.{base62}»",
    "{secret_name}{=| = |: }«{random}»",
    '{secret_name}{=| = |: }"«{random}»"',
    "{password_name}{=|=|: }«{password}»",
    '{password_name}{=| = |: |": }"«{password}»"',
    "{--password |--db-password |--password=}«{password}»",
    "<password>«{password}»</password>",
    "{the|my} password is «{password}{#|##|#!}»",
    "{the API key is|Bearer|access token|--token} «{base62}»",
    "{postgres|mysql|redis|https}://{term}:«{password}»@{domain}/{term}",
    "{|private_key = }«-----BEGIN {RSA |EC |OPENSSH |}PRIVATE KEY-----\n{key_lines}\n-----END PRIVATE KEY-----»",
]
NON_SECRETS = [
    "{sha256|md5|commit|checksum|etag|request_id|revision|digest}{=|: | }{hex}",
    "{id|uuid|trace_id}{=|: | }{uuid}",
    "{integrity: |data:image/png;base64,|public_key = }{base64}",
    "{hex}",
    "{secret_name}{=| = |: }{placeholder}",
    '{secret_name} = "{placeholder}"',
    '{password_name}{=| = "|: }{placeholder}',
    "{--password |--token |the password is }{placeholder}",
    "<password>{placeholder}</password>",
    "{the|your} password is {required|incorrect|wrong|too short|not set|stored|hashed|expired|case-sensitive}",
    "{secret_name} = {identifier}{||()}",
    "{key|token|sort_key|pin}{=|: | = }{word}",
    "{word}{=| = |: }{identifier}",
    "{word}{=|: }{word}{word}",
    '{term} = "{word}{word}{|##}"',
    "{time|port|size|date}{=|: }{######|####-##-##|#.##.###}",
    "{identifier}",
    "https://{domain}/{term}/{term}/{term}-{term}/####",
    "{caps}{caps}{caps}{caps}{caps}",
    "{word}{word}-{word}{word}{word}",
    "{AKIA|ghp_}{XXXXXXXXXXXXXXXX|EXAMPLEEXAMPLEID}",
    "{postgres|mysql|redis|https}://{term}:{password|pass|secret|changeme|$DB_PASSWORD|********}@{domain}/{term}",
    "-----BEGIN {RSA |}PRIVATE KEY-----\n{placeholder}\n-----END PRIVATE KEY-----",
    "-----BEGIN {CERTIFICATE|PUBLIC KEY}-----\n{base64}\n{base64}\n-----END CERTIFICATE-----",
]
PATHS = [
    "config/settings.yaml",
    "deploy/.env",
    "src/client.py",
    "notes.txt",
    "web",
    None,
]
SAMPLE_PATHS = [
    "docs/setup.md",
    "tests/fixtures.py",
    "examples/demo.sh",
    "package.lock",
]


@dataclass(frozen=True)
class StarterExamples:
    """Generates ``count`` passages from a sample of at most ``max_lines`` corpus lines of up to ``max_line_bytes``."""

    count: int = 5_000
    max_lines: int = 2_000
    max_line_bytes: int = 600
    seed: int = 0

    def passages(self, documents: DataFrame) -> DataFrame:
        """Generate ``text, spans`` rows: about 1/2 with PII, 3/8 with a hard negative and the rest plain text."""
        generator, rows = self._inventor(documents), []
        kinds = [kind for kind, patterns in PERSONAL_DATA.items() for _ in patterns]
        for kind in generator.choices(kinds, k=self.count):
            text, span = generator.passage(
                *generator.choices(
                    [PERSONAL_DATA[kind], NON_PERSONAL_DATA, ["{word}"]], [4, 3, 1]
                )
            )
            rows.append(
                {
                    "text": text,
                    "spans": (
                        [{"kind": kind, "start": span[0], "end": span[1]}]
                        if span
                        else []
                    ),
                }
            )
        schema = "text string, spans array<struct<kind string, start int, end int>>"
        return literal_table(documents.sparkSession, rows, schema)

    def findings(self, documents: DataFrame) -> DataFrame:
        """Scan passages generated with a secret or a hard negative, and label each candidate with ``is_secret``."""
        generator, rows = self._inventor(documents), []
        for index in range(self.count):
            text, span = generator.passage(SECRETS if index % 2 else NON_SECRETS)
            path = generator.choice(
                SAMPLE_PATHS if generator.random() < (0.1 if span else 0.3) else PATHS
            )
            rows.append(
                {
                    "doc_id": {"number": index, "secret_at": span and span[0]},
                    "text": text,
                    "path": path,
                }
            )
        schema = "doc_id struct<number int, secret_at int>, text string, path string"
        candidates = find_candidates(
            literal_table(documents.sparkSession, rows, schema)
        )
        return candidates.selectExpr("*", "start <=> doc_id.secret_at AS is_secret")

    def _inventor(self, documents: DataFrame) -> SyntheticTextGenerator:
        return SyntheticTextGenerator.from_corpus(
            documents, self.max_lines, self.max_line_bytes, self.seed
        )
