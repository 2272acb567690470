"""Output tables stored as directories of immutable batches, and the store that groups them.

Each write creates a new directory, ``<number>.<added|merged|full|empty>.<tag>``, and is committed by its success
marker. An interrupted job therefore never exposes a partial batch, and nothing is overwritten. The tag is an
idempotency key: repeating a write is a no-op until the table is truncated. Each table supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyarc import schemas
from skyarc.operators.ordered import top_k_per_group
from skyarc.operators.relational import null_safe_join, empty_dataframe
from skyarc.plans.staging import scratch_folder
from skyarc.sources import filesystem, parquet

# Minimum number of batches to compact at once.
MERGE_FACTOR = 4

# Callback that commits a written batch, making it visible to readers.
Commit = Callable[[], None]

_BATCH_NAME = re.compile(r"(\d{10})\.(added|merged|full|empty)\.(.+)")
_written_in_scope: ContextVar[dict[Batch, Table]] = ContextVar("written_in_scope")


class Batch(NamedTuple):
    """A single write to a table. It supersedes earlier batches numbered ``first`` or higher."""

    path: str
    number: int
    kind: str
    tag: str

    @property
    def first(self) -> int:
        """The lowest batch number covered: its own if added, the start of its source range if merged, otherwise 0."""
        if self.kind == "merged":
            return int(self.tag.partition("-")[0])
        return self.number if self.kind == "added" else 0

    @property
    def last(self) -> int:
        """The number of the latest write that changed the data. Compaction is not a data change."""
        return int(self.tag.partition("-")[2]) if self.kind == "merged" else self.number


@contextmanager
def recorded_writes() -> Iterator[dict[Batch, Table]]:
    """Track the batches committed within this context, mapped to their tables."""
    committed: dict[Batch, Table] = {}
    token = _written_in_scope.set(committed)
    try:
        yield committed
    finally:
        _written_in_scope.reset(token)


def count_batches_to_merge(sizes: Sequence[int]) -> int:
    """Return how many of the latest batches to compact, given all batch sizes from oldest to newest.

    A batch is compacted once the later batches total several times its size. Sizes then decrease geometrically, so
    both the batch count and the write amplification grow logarithmically with table size.
    """
    counts = range(len(sizes), MERGE_FACTOR - 1, -1)
    return next(
        (
            count
            for count in counts
            if MERGE_FACTOR * sizes[-count] <= sum(sizes[-count:])
        ),
        0,
    )


@dataclass(frozen=True)
class Table:
    """A Parquet or text table. Its tags expire when it, or the table that it ``follows``, is truncated.

    ``condense`` optionally reduces the rows during compaction. Its flag is true if they make up the whole table.
    """

    spark: SparkSession
    folder: str
    schema: str
    file_format: str = "parquet"
    follows: Table | None = None
    layout: parquet.Layout = parquet.Layout()
    condense: Callable[[DataFrame, bool], DataFrame] | None = None
    _finished: set[str] = field(default_factory=set, compare=False, repr=False)

    def batches(self) -> list[Batch]:
        """Return the committed batches in the current snapshot, oldest first. Other batches' data may be deleted."""
        active: list[Batch] = []
        for batch in reversed(self._attempts()):
            if (not active or batch.number < active[-1].first) and self._is_finished(
                batch
            ):
                active.append(batch)
        return active[::-1]

    def find(self, tag: str | None) -> Batch | None:
        """Return the committed batch with this tag, or None if there is none or the tag has expired."""
        if tag is None:
            return None
        encoded_tag = self._tag_name(tag)
        return self._newest(
            lambda batch: batch.tag == encoded_tag and batch.kind != "merged"
        )

    def last_tag(self) -> str | None:
        """Return the escaped tag of the latest write, or None if nothing was written since the last truncation."""
        latest = self._newest(lambda batch: batch.kind != "merged")
        return (
            latest.tag.partition("@")[0] if latest and latest.kind != "empty" else None
        )

    def generation(self) -> int:
        """Return the batch number of the last truncation, or 0 if the table was never truncated."""
        truncation = self._newest(lambda batch: batch.kind == "empty")
        return truncation.number if truncation else 0

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the table, or only the given batches. A table that was never written reads as empty."""
        paths = [
            batch.path for batch in (self.batches() if batches is None else batches)
        ]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).load(paths, self.file_format)

    def highest(self, column: str, batches: Sequence[Batch]) -> int | None:
        """Return the maximum of a non-null integer column in the given batches, without scanning any rows."""
        paths = [batch.path for batch in batches]
        return (
            parquet.max_from_statistics(self.spark, paths, self.schema, column)
            if paths
            else None
        )

    def append(
        self,
        rows: DataFrame,
        tag: str | None = None,
        pre_commit: Callable[[str], None] | None = None,
        **options: str,
    ) -> None:
        """Append rows atomically, unless a write with this tag is already committed.

        ``options`` are passed to the writer. ``pre_commit`` is called with the batch directory before the commit.
        """
        if not self.find(tag):
            batch = self._write(rows, "added", self._tag_name(tag), **options)
            if pre_commit:
                pre_commit(batch.path)
            self._commit(batch)

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Replace the table's contents with ``rows``, which may be derived from the table itself."""
        if not self.find(tag):
            self._commit(self._write(rows, "full", self._tag_name(tag)))

    def prepare(
        self, rows: DataFrame, tag: str | None = None, *, replacing: bool = False
    ) -> Commit:
        """Write an uncommitted batch as :meth:`append` or :meth:`replace` would, and return its commit callback.

        Readers do not see the batch until it is committed. Nothing else may be written to the table in between.
        """
        if self.find(tag):
            return lambda: None
        return partial(
            self._commit,
            self._write(rows, "full" if replacing else "added", self._tag_name(tag)),
        )

    def clear(self) -> None:
        """Truncate the table and expire its tags, so that earlier writes can be rerun."""
        self._commit(self._write(self.read(batches=[]), "empty", self._tag_name(None)))

    def merge(self) -> None:
        """Compact the latest batches into one, as chosen by :func:`count_batches_to_merge`. Their tags stay valid."""
        active = self.batches()
        sizes = (
            [filesystem.size(self.spark, batch.path) for batch in active]
            if len(active) >= MERGE_FACTOR
            else []
        )
        if count := count_batches_to_merge(sizes):
            rows = self.read(active[-count:])
            merged = (
                self.condense(rows, count == len(active)) if self.condense else rows
            )
            self._commit(
                self._write(
                    merged, "merged", f"{active[-count].first}-{active[-1].last}"
                )
            )

    def next_number(self) -> int:
        """Return the batch number for the next write."""
        return max((batch.number for batch in self._attempts()), default=0) + 1

    def _write(self, rows: DataFrame, kind: str, name: str, **options: str) -> Batch:
        number = self.next_number()
        batch = Batch(f"{self.folder}/{number:010d}.{kind}.{name}", number, kind, name)
        typed = rows.select(
            *(
                F.col(column.name).cast(column.dataType)
                for column in StructType.fromDDL(self.schema)
            )
        )
        writer = self.layout.writer(typed).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        )
        writer.save(batch.path, self.file_format, **options)
        return batch

    def _commit(self, batch: Batch) -> None:
        filesystem.create(self.spark, f"{batch.path}/_SUCCESS")
        self._finished.add(batch.path)
        _written_in_scope.get({})[batch] = self

    def _tag_name(self, tag: str | None) -> str:
        """Escape a tag for use in a directory name, and append the table generation if it is nonzero."""
        if not tag:
            return uuid.uuid4().hex
        generation = (self.follows or self).generation()
        return quote(tag, safe="").replace("%", "+") + (
            f"@{generation}" if generation else ""
        )

    def _newest(self, predicate: Callable[[Batch], bool]) -> Batch | None:
        return next(
            filter(self._is_finished, filter(predicate, reversed(self._attempts()))),
            None,
        )

    def _attempts(self) -> list[Batch]:
        matches = filter(
            None,
            map(_BATCH_NAME.fullmatch, filesystem.list_names(self.spark, self.folder)),
        )
        return [
            Batch(f"{self.folder}/{match[0]}", int(match[1]), match[2], match[3])
            for match in matches
        ]

    def _is_finished(self, batch: Batch) -> bool:
        if batch.path not in self._finished and filesystem.exists(
            self.spark, f"{batch.path}/_SUCCESS"
        ):
            self._finished.add(batch.path)
        return batch.path in self._finished


class KeyedTable:
    """A merge-on-read table with one row per key. Upserts append only changed rows, and reads deduplicate by key.

    Rows are ranked by ``precedence``, then by latest version; within a single upsert, deletes take priority.
    Compacting ``changes`` drops the superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
    ):
        self.changes = Table(
            spark,
            folder,
            f"{schema}, version BIGINT, removed BOOLEAN",
            condense=self._winners,
        )
        self._keys = list(keys)
        self._order = [*precedence, "version DESC", "removed DESC"]

    def read(
        self, among: DataFrame | None = None, where: Column | str = "true"
    ) -> DataFrame:
        """Read the current rows, optionally limited to those whose key columns match a row in ``among``.

        ``where`` is pushed down to the scan, so if it matches one version of a key it must match all later versions.
        """
        changes = self.changes.read().filter(where)
        if among is not None:
            changes = null_safe_join(changes, among, among.columns, "left_semi")
        return self._winners(changes, complete=True).drop("version", "removed")

    def upsert(self, rows: DataFrame, tag: str | None = None) -> None:
        """Insert or replace rows by key. If the optional ``removed`` column is true, the key is deleted."""
        removed = F.col("removed") if "removed" in rows.columns else F.lit(False)
        self.changes.append(
            rows.withColumns(
                {"version": F.lit(self.changes.next_number()), "removed": removed}
            ),
            tag,
        )

    def _winners(self, changes: DataFrame, complete: bool) -> DataFrame:
        """Deduplicate by key. Unless the changes are ``complete``, keep tombstones to mask older versions."""
        deduplicated = top_k_per_group(changes, self._keys, self._order, 1).drop("rank")
        return deduplicated.filter("NOT removed") if complete else deduplicated


class Store:
    """The segment, airport and city tables, plus any other tables that jobs maintain under ``root``.

    Without a ``root``, a new empty store is created in the shared checkpoint directory. The segment layout lets
    lookups by a few departure airports or flight ids skip most row groups.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_folder(spark, "store")).rstrip("/")
        segment_layout = parquet.Layout(
            clustered_by=("takeoff_location", "takeoff_time"),
            bloom_filters=("flight_id",),
        )
        self.segments = self.table("segments", schemas.SEGMENTS, layout=segment_layout)
        self.airports = self.table("airports", schemas.AIRPORTS)
        self.cities = self.table("cities", schemas.CITIES)
        self.routes = self.table("routes", schemas.ROUTES)
        self.touches = self.table("touches", schemas.TOUCHES)
        self.quarantine = self.table(
            "quarantine", schemas.QUARANTINE, follows=self.segments
        )
        self.outcomes = self.table("outcomes", schemas.OUTCOMES, follows=self.segments)
        self.responses = self.lines("responses", follows=self.segments)
        self.reissues = self.lines("reissues")
        self.exports = self.lines("exports")

    def table(self, name: str, schema: str, **kwargs: Any) -> Table:
        """Return a table, in Parquet by default. ``kwargs`` are passed to :class:`Table`."""
        return Table(self.spark, f"{self.root}/{name}", schema, **kwargs)

    def lines(self, name: str, **kwargs: Any) -> Table:
        """Return a table of UTF-8 text files, with one line per row in the ``value`` column."""
        return self.table(name, "value STRING", file_format="text", **kwargs)

    def keyed_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a table that supports upserts."""
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, keys, precedence)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the contents of a result table with ``rows`` and read them back."""
        table = self.table(
            name, ", ".join(f"{column} {dtype}" for column, dtype in rows.dtypes)
        )
        table.replace(rows)
        return table.read()
