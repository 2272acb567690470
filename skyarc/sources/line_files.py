"""Read and write text files, preserving line order.

A logical file is either a plain file or a ``file_name=<name>`` partition directory of ordered part files, which lets
Spark write it without coalescing to a single task.
"""

from __future__ import annotations

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyarc.operators.ordered import RunningAggregate, window, with_preceding
from skyarc.operators.relational import aggregate_by
from skyarc.plans.limits import parallelism
from skyarc.plans.staging import lookup, stage
from skyarc.sources import filesystem
from skyarc.sources.mounted import write_parts
from skyarc.sources.tables import MissingInputError

_PART = r"\A(|.*/)file_name=([^/]+)/[^/]+\z"
_BYTE_ORDER_MARK = "\ufeff"
_LINE_END_SUFFIX = ".line-end"
_MAX_CONCURRENT_FILES = 16
_OPEN_COST_BYTES = 32 << 10
_setting_lock = threading.Lock()


def sort_for_write(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition and sort the rows so that the output is globally ordered when read by part number."""
    return df.repartitionByRange(
        parallelism(df.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)


def write_request_files(request_log: DataFrame, folder: str) -> None:
    """Write a request log to a new directory as raw lines, partitioned by ``file_name`` and ordered by ``seq``."""
    spark = request_log.sparkSession
    lines = sort_for_write(request_log, "file_name", "seq")
    os_path = filesystem.get_mounted_path(spark, folder)
    # Also fall back to Spark's writer to reject an existing directory or to honour maxRecordsPerFile.
    if (
        not os_path
        or filesystem.exists(spark, folder)
        or int(spark.conf.get("spark.sql.files.maxRecordsPerFile")) > 0
    ):
        lines.select("file_name", "line").write.partitionBy("file_name").text(folder)
        return
    encoded = lines.sortWithinPartitions("file_name", "seq", "line").selectExpr(
        "file_name", r"binary(coalesce(line, '') || '\n') AS line"
    )
    encoded.mapInArrow(partial(write_parts, os_path), encoded.schema).write.format(
        "noop"
    ).mode("append").save()
    filesystem.create(spark, f"{folder}/_SUCCESS")


def append_trailing_newlines(spark: SparkSession, output_dir: str) -> None:
    """Append a newline to every non-empty part file that the caller has just written to ``output_dir``.

    On file systems without append support, such as S3, the newline goes in a sidecar file that sorts right after its
    part file. Concatenating the files in name order yields the same bytes either way.
    """

    def append_newline(part_path: str) -> None:
        if not filesystem.append_bytes(spark, part_path, b"\n"):
            filesystem.create(spark, part_path + _LINE_END_SUFFIX, b"\n")

    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        list(
            pool.map(append_newline, filesystem.find_files(spark, output_dir, "part-*"))
        )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines of a file or directory, including blank ones, as ``file_name, line_no, request_no, line``.

    ``file_name`` is the path relative to the directory. ``line_no`` starts at 1 in each file, and ``request_no`` runs
    across all files in name order. Large files are read in multiple splits. Lines are numbered within each split and
    then offset by the line counts of the preceding splits, which avoids sorting the lines themselves.

    A byte order mark (BOM) is stripped only at the start of a plain file. Spark cannot read names that start with
    ``_`` or ``.``, so any such name other than ``_SUCCESS`` raises an error instead of being silently skipped.
    """
    _check_readable(spark, path)
    split_keys = ["path", "offset"]
    with _small_file_settings(spark):
        lines = stage(
            spark.read.option("recursiveFileLookup", "true")
            .text(path)
            .filter(
                f"_metadata.file_size > 1 OR NOT endswith(_metadata.file_name, '{_LINE_END_SUFFIX}')"
            )
            .selectExpr(
                "value AS line",
                "_metadata.file_path AS path",
                "_metadata.file_block_start AS offset",
                "_metadata.file_size",
                "monotonically_increasing_id() AS position",
            )
        ).frame

    prefix_pattern = (
        rf"\A[^/]*(//[^/]*)?(/[^/]+){{{filesystem.folder_depth(spark, path)}}}/"
    )
    folder, name = (
        _unescape_sql(f"regexp_extract(relative, r'{_PART}', {group})")
        for group in (1, 2)
    )
    # Spark also strips a leading BOM from part files, where it is line content. Detect this from the missing bytes.
    unread_bytes = f"file_size - sum(bytes) OVER ({window(['path'])})"
    aggregates = {
        "first": "min(position)",
        "lines": "count(1)",
        "bytes": "sum(octet_length(line) + 1)",
    }
    splits = (
        aggregate_by(lines, [*split_keys, "file_size"], **aggregates)
        .selectExpr("*", f"regexp_replace(path, r'{prefix_pattern}', '') AS relative")
        .selectExpr("*", f"relative RLIKE r'{_PART}' AS is_part")
        .selectExpr(
            *split_keys,
            *aggregates,
            f"IF(is_part, {folder} || {_unescape_sql(name)}, {_unescape_sql('relative')}) AS file_name",
            f"is_part AND offset = 0 AND {unread_bytes} = {len(_BYTE_ORDER_MARK.encode())} AS lost_mark",
            "length(path) AS path_length",
        )
    )
    # Part numbers can exceed their zero padding, so sort by path length before path.
    sort_cols = ["file_name", "path_length", *split_keys]
    offsets = with_preceding(
        splits, [], sort_cols, earlier=RunningAggregate("sum", "lines")
    ).selectExpr(
        "*", f"min(earlier) OVER ({window(['file_name'])}) AS in_earlier_files"
    )
    return lines.join(lookup(offsets), split_keys).selectExpr(
        "file_name",
        "position - first + earlier - in_earlier_files + 1 AS line_no",
        "position - first + earlier + 1 AS request_no",
        f"IF(lost_mark AND position = first, '{_BYTE_ORDER_MARK}' || line, line) AS line",
    )


@contextmanager
def _small_file_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list and read many small files with fewer tasks.

    By default it lists one directory and reads only a few files per task, and later steps inherit that partitioning.
    """
    overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism(spark),
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
    }
    with _setting_lock:
        # Explicit session settings take precedence.
        unset_keys = [key for key in overrides if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, overrides[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _check_readable(spark: SparkSession, path: str) -> None:
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"There is no file or folder at {path}.")
    names = (
        entry.rpartition("/")[2]
        for entry in [path, *filesystem.find_names(spark, path, "[_.]*")]
    )
    hidden = sorted(
        {name for name in names if name.startswith(("_", "."))}
        - {"_SUCCESS", ".", ".."}
    )
    if hidden:
        raise MissingInputError(
            f"Spark cannot read these names in {path}, so rename them: {', '.join(hidden)}"
        )


def _unescape_sql(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"
