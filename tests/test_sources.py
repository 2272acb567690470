"""Tests for input tables, line-delimited files and stored tables."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from skyarc.ingest.jobs import validate_legs
from skyarc.sources.line_files import read_lines, write_request_files
from skyarc.sources.tables import MissingInputError, read_table
from tests.support.data import settings


def test_read_table_reports_missing_table_or_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="Table cities was not found"):
        read_table(spark, str(tmp_path), "cities")
    spark.range(1).selectExpr("id AS seq").write.parquet(
        str(tmp_path / "corridor_probes.parquet")
    )
    with pytest.raises(
        MissingInputError, match="lacks the columns: flight_id, dist_km"
    ):
        read_table(spark, str(tmp_path), "corridor_probes")


def test_read_lines_numbers_lines_across_uncompressed_file_splits(spark, tmp_path):
    files = {
        "a b+c%.jsonl": ["é", "", "last"],
        "big.jsonl": [str(i) * (i % 5) for i in range(3000)],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines), encoding="utf-8")

    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        actual = read_lines(spark, str(tmp_path)).orderBy("request_no").collect()

    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert [(row.file_name, row.line_no, row.line) for row in actual] == expected
    assert [row.request_no for row in actual] == list(range(1, 3004))


@pytest.mark.parametrize(
    "name", ["_x.jsonl", ".x.jsonl", "deep/er/_x.jsonl", "_folder/x.jsonl"]
)
def test_read_lines_rejects_files_spark_would_ignore(spark, tmp_path, name):
    (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
    for file_name in (name, "plain.jsonl"):
        (tmp_path / file_name).write_text("{}", encoding="utf-8")
    with pytest.raises(MissingInputError, match="rename them: [_.]"):
        read_lines(spark, str(tmp_path))


def test_read_lines_distinguishes_same_file_name_in_different_directories(
    spark, tmp_path
):
    for subdir in "ab":
        (tmp_path / subdir).mkdir()
        (tmp_path / subdir / "same.jsonl").write_text(subdir, encoding="utf-8-sig")
    expected = [("a/same.jsonl", 1, 1, "a"), ("b/same.jsonl", 1, 2, "b")]
    assert sorted(read_lines(spark, str(tmp_path)).collect()) == expected
    assert read_lines(spark, str(tmp_path / "b" / "same.jsonl")).collect() == [
        ("same.jsonl", 1, 1, "b")
    ]


@pytest.mark.parametrize("lines_per_part", ["1", "3"])
def test_byte_order_marks_are_preserved_across_part_files(
    spark, tmp_path, lines_per_part
):
    lines = ["\ufeff{}"] * 20 + ["{}", "\ufeff", "", "\ufeff\ufeff"]
    log_df = spark.createDataFrame(
        [(seq, "log", line) for seq, line in enumerate(lines)],
        ["seq", "file_name", "line"],
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": lines_per_part}):
        write_request_files(log_df, str(tmp_path / "files"))
    assert [
        row.line
        for row in read_lines(spark, str(tmp_path / "files"))
        .orderBy("line_no")
        .collect()
    ] == lines


def test_append_is_atomic_and_idempotent(spark, store):
    table = store.table("numbers", "id BIGINT")
    table.append(spark.range(2), "first")
    with pytest.raises(PySparkException):
        table.append(
            spark.range(2, 9).selectExpr("IF(id < 8, id, raise_error('stop')) AS id"),
            "a/second: one",
        )
    assert table.read().count() == 2

    for _ in range(2):
        table.append(spark.range(2, 9), "a/second: one")
    assert sorted(row.id for row in table.read().collect()) == list(range(9))


def test_republishing_replaces_rows_without_deleting_files(spark, store):
    store.publish("report", spark.range(5))
    original_files = set(Path(store.root).rglob("*"))
    assert store.publish("report", spark.range(3)).count() == 3
    assert original_files <= set(Path(store.root).rglob("*"))


def test_read_lines_packs_small_files_into_few_partitions(spark, tmp_path):
    for i in range(600):
        (tmp_path / f"{i:03d}.jsonl").write_text(f"{i}\n")

    lines_df = read_lines(spark, str(tmp_path))

    assert sorted(lines_df.collect()) == [
        (f"{i:03d}.jsonl", 1, i + 1, str(i)) for i in range(600)
    ]
    assert lines_df.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_write_request_files_preserves_special_file_names_and_omits_checksums(
    spark, tmp_path
):
    file_names = ["a b+c%20", "x=y:z", "d/e", "zażółć", "q?[1]{2}*#"]
    rows = [(seq, file_names[seq % 5], ["", "é", "{}"][seq % 3]) for seq in range(30)]

    write_request_files(
        spark.createDataFrame(rows, ["seq", "file_name", "line"]),
        str(tmp_path / "files"),
    )

    actual = (
        read_lines(spark, str(tmp_path / "files"))
        .select("file_name", "line_no", "line")
        .collect()
    )
    assert sorted(actual) == sorted(
        (name, seq // 5 + 1, line) for seq, name, line in rows
    )
    assert not list((tmp_path / "files").glob("*/.*.crc"))
