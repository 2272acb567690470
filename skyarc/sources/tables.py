"""Read input tables with their declared schemas, from Spark's catalog or from Parquet files.

A job's data source is either a directory with one ``<name>.parquet`` per table, or ``catalog:<namespace>`` for
existing tables with those names. An empty namespace refers to the session's own tables and views.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from skyarc.schemas import TABLES
from skyarc.sources import filesystem

CATALOG = "catalog:"


class MissingInputError(LookupError):
    """An input table, or one of its declared columns, does not exist."""


def resolve_table(source: str, name: str) -> str:
    """Return the catalog name or path of a table in a data source."""
    if source.startswith(CATALOG):
        return f"{source.removeprefix(CATALOG)}.{name}".lstrip(".")
    return f"{source}/{name}.parquet"


def read_existing(spark: SparkSession, table: str, kind: str) -> DataFrame:
    """Read a table, such as ``geo.airport``, with the schema declared for ``kind``. A name with a slash is a path.

    A catalog table may have extra columns and may differ in column order and case. Columns are cast to the declared
    types, so decimal coordinates and 32-bit ids are accepted.
    """
    if "/" in table:
        _check_files(spark, table, kind)
        return spark.read.schema(TABLES[kind]).parquet(table)
    if not spark.catalog.tableExists(table):
        raise MissingInputError(
            f"Table {kind} was not found in the catalog as {table}."
        )
    df = spark.table(table)
    schema = StructType.fromDDL(TABLES[kind])
    _check_columns(df, table, kind)
    # Casting matches struct fields by position, so leave nested columns for DataFrame.to() to match by name.
    atomic_fields = [
        field for field in schema if isinstance(field.dataType, AtomicType)
    ]
    return df.withColumns(
        {field.name: F.col(field.name).cast(field.dataType) for field in atomic_fields}
    ).to(schema)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one table from a data source."""
    return read_existing(spark, resolve_table(source, name), name)


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read several tables from a data source, in the order given."""
    return [read_table(spark, source, name) for name in names]


@lru_cache(maxsize=256)
def _check_files(spark: SparkSession, path: str, kind: str) -> None:
    """Fail on a missing column, which a read with a declared schema would silently fill with nulls."""
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"Table {kind} was not found at {path}.")
    _check_columns(spark.read.parquet(path), path, kind)


def _check_columns(df: DataFrame, table: str, kind: str) -> None:
    present = {column.lower() for column in df.columns}
    missing = [
        column
        for column in StructType.fromDDL(TABLES[kind]).names
        if column not in present
    ]
    if missing:
        raise MissingInputError(
            f"Table {kind} at {table} lacks the columns: {', '.join(missing)}."
        )
