"""Tests that models trained on the starter examples generalise to unseen phrasing. All values here are synthetic."""

from random import Random

import pytest

from skyarc.llm.credentials import scan_for_secrets, train_secret_model
from skyarc.llm.invention import SyntheticTextGenerator
from skyarc.llm.jobs import read_documents
from skyarc.llm.personal_data import train_span_model
from skyarc.llm.starter_examples import StarterExamples
from tests.llm.support import TEXT_SCHEMA, get_data_dir, generate_prose, table

# None of these patterns appears in the starter examples.
HELD_OUT_PII_PATTERNS = [
    "Yours sincerely, «{known_name}»",
    "The report was written by «{Tobias|Imogen|Kwame|Noor} {Lindqvist|Okafor|Whitfield|Baptiste}»",
    "I spoke to Dr. «{Lindqvist|Okafor|Whitfield|Baptiste}» today",
    "Our office is located on «## {Maple|Victoria|Harbour} {Street|Road|Boulevard}»",
    "You can ring «0### ### ####» after six",
    "Phone «(0##) #### ####»",
    "Their SSN is «###-##-####»",
    "The meeting is in {Conference Room|New York|Building Seven}",
    "Revenue grew to {## ###|#,###,###} in 20##",
    "Please contact customer support",
]
HELD_OUT_SECRET_PATTERNS = [
    "export MYSQL_ROOT_PASSWORD=«{password}»",
    "'smtp_password' => '«{password}»'",
    "spring.datasource.password: «{password}»",
    "curl -H 'X-Auth-Token: «{base62}»'",
    "Server=db;User=sa;Pwd=«{password}»;Pooling=false",
    "<apiKey>«{hex}»</apiKey>",
    "mysql -u root -p«{password}»",
    "password = getpass.getpass()",
    "password_min_length: ##",
    "image: registry.example/app@sha256:{hex}",
    "cache_key = {term}_{term}",
    "Enter your password: {below|again|here}",
]


def generate_held_out_examples(patterns: list[str]) -> list[tuple]:
    generator = SyntheticTextGenerator(
        [generate_prose(Random(seed), 12, "south") for seed in range(100)], seed=1
    )
    return [generator.passage([pattern]) for pattern in patterns * 30]


@pytest.fixture(scope="module")
def span_model(spark):
    return train_span_model(
        StarterExamples().passages(read_documents(spark, get_data_dir()))
    )


@pytest.fixture(scope="module")
def secrets_in(spark):
    model = train_secret_model(
        StarterExamples().findings(read_documents(spark, get_data_dir()))
    )

    def scan(texts) -> list:
        files = table(
            spark,
            [(doc_id, text, None) for doc_id, text in enumerate(texts)],
            f"{TEXT_SCHEMA}, path string",
        )
        return scan_for_secrets(files, model).orderBy("doc_id").collect()

    return scan


@pytest.mark.parametrize(
    "text, kind, value",
    [
        ("Please contact John Smith about the invoice.", "name", "John Smith"),
        ("hello, my name is maria garcia and i need help", "name", "maria garcia"),
        ("221B Baker Street", "address", "221B Baker Street"),
        ("Call 020 7946 0958", "phone", "020 7946 0958"),
    ],
)
def test_detects_common_pii_formats(span_model, text, kind, value):
    assert [
        (span.kind, text[span.start : span.end]) for span in span_model.spans(text)
    ] == [(kind, value)]


def test_detects_common_password_formats(secrets_in):
    cases = {
        "DB_PASSWORD=Summer2024!": "Summer2024!",
        'password = "madeuphorse"': "madeuphorse",
        "password=Xk29&madeUp7q": "Xk29&madeUp7q",
        "login?password=Xk29up&lang=en": "Xk29up",
        "run --password Xk29madeUp7q": "Xk29madeUp7q",
        "<password>Xk29madeUp7q</password>": "Xk29madeUp7q",
        "pwd=x9Q!": "x9Q!",
    }
    negative_cases = [
        'password = "changeme"',
        "password=$DB_PASSWORD",
        "The password is required.",
    ]
    assert [row.value for row in secrets_in([*cases, *negative_cases])] == list(
        cases.values()
    )


def test_keys_with_repeated_digits_are_not_treated_as_placeholders(secrets_in):
    keys = ["7d41eeee09ab35c6f2", "a90c52222f7be18d4c3a", "5b8f1c0000d9e67a24bc83f1"]
    findings = secrets_in(f"password={value}" for value in [*keys, "x" * 16, "*" * 8])
    assert [row.value for row in findings] == keys
