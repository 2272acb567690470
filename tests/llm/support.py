"""Helpers for building small DataFrames and synthetic text in the corpus tests."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars bigint"

# Syllables for three synthetic test languages.
SYLLABLES = {
    "north": "th an ing er ou wh st ed ly".split(),
    "south": "ción as ez que ña do ar mi la".split(),
    "east": "sch ung keit ä ein ge tz ber er".split(),
}


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def generate_words(rng: Random, num_words: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_prose(rng: Random, num_words: int, language: str = "north") -> str:
    """Generate random text with sentences averaging about eight words."""
    text = " ".join(
        word + "." * (rng.random() < 0.125)
        for word in generate_words(rng, num_words, language)
    )
    return ". ".join(sentence.capitalize() for sentence in text.split(". "))


def get_data_dir(name: str = "sf0.001") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def assert_no_python_or_cross_joins(df: DataFrame, capsys) -> None:
    df.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "InArrow", "CartesianProduct", "NestedLoop")
    )
