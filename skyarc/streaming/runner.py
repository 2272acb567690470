"""Run streaming queries that write to a store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyarc.plans.limits import batch_bytes
from skyarc.plans.staging import stage, staging_scope
from skyarc.sources.store import KeyedTable, Store, Table
from skyarc.streaming.upkeep import TableMaintenance

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
# Use RocksDB because streams accept arbitrarily late rows, so state outgrows the heap. Session config takes precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(Protocol):
    """A stored table and the stream that maintains it."""

    table: Table | KeyedTable

    def start(self, rows: DataFrame, /) -> object:
        """Start or resume the stream over ``rows``."""


@dataclass(frozen=True)
class StreamRunner:
    """Runs streams with a shared store, checkpoint directory and trigger interval.

    With an ``interval`` such as ``"1 minute"``, a stream runs until it is stopped. Without one, :meth:`start` blocks
    until all available input is processed. ``progress`` is the checkpoint directory, relative to the store root.

    Each stream compacts the small batches it writes and deletes its own superseded batches. With an ``interval``,
    these are first retained for ``retention_s`` seconds, which should exceed the longest-running query on them.
    """

    store: Store
    interval: str | None = None
    progress: str = "progress"
    retention_s: float = 3600
    _upkeep: dict[str, TableMaintenance] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def start(
        self,
        name: str,
        rows: DataFrame,
        write: Callable[[DataFrame, str], None],
        output_mode: str = "append",
        staged: bool = True,
    ) -> StreamingQuery:
        """Start the stream called ``name``, or resume it from its checkpoint.

        For idempotency, ``write(batch, tag)`` must pass the tag to every table it writes. A batch replayed after a
        failure has the same tag, so tables that already committed it skip it. Staged data is deleted after each
        batch. ``staged`` can be false if the stream is stateless and ``write`` reads the batch only once.
        """
        for key, default in _STATE_SETTINGS.items():
            rows.sparkSession.conf.set(key, rows.sparkSession.conf.get(key, default))
        maintenance = self._upkeep.setdefault(
            name, TableMaintenance(self.retention_s if self.interval else 0)
        )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            )
            with maintenance.step(), staging_scope(batch.sparkSession):
                # Staging evaluates the batch exactly once, as stateful operators require, even if reread or skipped.
                write(stage(batch).frame if staged else batch, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            rows.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.store.root}/{self.progress}/{name}")
            .foreachBatch(write_batch)
            .trigger(**trigger)
            .start()
        )
        if not self.interval:
            query.awaitTermination()
        return query


def read_parquet_stream(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Stream Parquet files from ``path``, oldest first, in micro-batches of bounded size."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes(spark))
        .parquet(path)
    )
