"""Compaction and cleanup that limit the number of batch directories left by long-running streams."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from skyarc.sources import filesystem
from skyarc.sources.store import Batch, Table, recorded_writes


class TableMaintenance:
    """Compacts tables by size after each step, and deletes batch directories from its own steps once superseded.

    Superseded directories are retained for ``retention_s`` seconds for readers that already listed them. Directories
    from earlier runs are never deleted. Text files are the stream's final output and are left untouched.
    """

    def __init__(self, retention_s: float = 0):
        self._retention_s = retention_s
        self._own: dict[Batch, Table] = {}
        self._superseded_at: dict[Batch, float] = {}

    @contextmanager
    def step(self) -> Iterator[None]:
        """Compact and clean up the Parquet tables written in this block, if it succeeds."""
        with recorded_writes() as writes:
            yield
            tables = {
                table.folder: table
                for table in writes.values()
                if table.file_format == "parquet"
            }
            for table in tables.values():
                table.merge()
        self._own |= {
            batch: table for batch, table in writes.items() if table.folder in tables
        }
        for table in tables.values():
            self._clear_away(table)

    def _clear_away(self, table: Table) -> None:
        active_batches = table.batches()
        now = time.monotonic()
        for batch in [
            batch
            for batch, batch_table in self._own.items()
            if batch_table.folder == table.folder
        ]:
            # Keep the latest write: it may be replayed, and replays are detected by directory name.
            if batch in active_batches or batch.number == active_batches[-1].last:
                continue
            if now - self._superseded_at.setdefault(batch, now) >= self._retention_s:
                filesystem.delete_path(table.spark, batch.path)
                del self._own[batch], self._superseded_at[batch]
