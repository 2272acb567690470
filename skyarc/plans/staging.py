"""Materialise intermediate results in the cluster's shared checkpoint directory, collecting metrics during the write.

A staged DataFrame survives executor loss, has no lineage, and has a known size. This library requests a broadcast
only on the basis of that size.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from skyarc.plans.limits import broadcast_bytes, is_local
from skyarc.sources import filesystem

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_STEPS_PER_TABLE = 4
_TINY_BYTES = 1 << 20
_OBSERVATION_TIMEOUT_S = 60
_setup_lock = threading.Lock()
_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


@dataclass(frozen=True)
class Staged:
    """A materialised DataFrame, with its size and any aggregates observed while it was written."""

    frame: DataFrame
    rows: int
    bytes: int
    observed: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is within the broadcast threshold."""
        return self.bytes <= broadcast_bytes(self.frame.sparkSession)

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small, otherwise unchanged for a shuffle join."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    @property
    def compact(self) -> DataFrame:
        """The DataFrame coalesced to one partition if it is tiny, so that grouping it needs no shuffle."""
        return (
            self.frame.coalesce(1)
            if self.is_small and self.bytes <= _TINY_BYTES
            else self.frame
        )

    def lookup_of(self, derived: DataFrame) -> DataFrame:
        """Like :func:`lookup` for a filter or aggregate of this DataFrame, skipping staging if this one is small."""
        return F.broadcast(derived) if self.is_small else lookup(derived)


def stage(rows: DataFrame, *, as_table: bool = False, **aggregates: str) -> Staged:
    """Materialise ``rows``, observing the SQL ``aggregates`` in the same pass.

    A checkpoint is faster to write. Parquet (``as_table``) suits data that is read repeatedly and benefits from
    column pruning.
    """
    spark = rows.sparkSession
    _checkpoint_folder(spark)
    metrics = {
        "_rows": "count(1)",
        "_bytes": f"sum({_size_estimate_sql(rows.schema, '')})",
        **aggregates,
    }
    metric_columns = [F.expr(f"{sql} AS {name}") for name, sql in metrics.items()]
    observation = Observation()
    instrumented = rows.observe(observation, *metric_columns)
    if as_table:
        path = scratch_folder(spark, "stage")
        instrumented.write.parquet(path)
        df = spark.read.schema(rows.schema).parquet(path)
    else:
        df = instrumented.checkpoint()
        _track_scratch_path(df._jdf.logicalPlan().rdd().getCheckpointFile().get())
    observed = (
        _await_observation(observation) or df.agg(*metric_columns).first().asDict()
    )
    return Staged(df, observed.pop("_rows"), observed.pop("_bytes") or 0, observed)


def stage_step(step: int, rows: DataFrame, **aggregates: str) -> Staged:
    """Stage the state of one step of an iterative algorithm.

    A checkpoint inherits the optimizer's size estimate, which every self-join squares until computing it takes
    longer than the job. Periodically writing to Parquet resets the estimate to the actual size.
    """
    return stage(rows, as_table=(step + 1) % _STEPS_PER_TABLE == 0, **aggregates)


def lookup(rows: DataFrame) -> DataFrame:
    """Stage a join side, and broadcast it only if its measured size is within the broadcast threshold."""
    return stage(rows).lookup


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory, which every executor can read and write."""
    return _track_scratch_path(
        f"{_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the staged data and scratch directories created in this block. Do not use them afterwards."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            filesystem.delete_path(spark, path)


def _track_scratch_path(path: str) -> str:
    _scoped_scratch_paths.get([]).append(path)
    return path


def _await_observation(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics, or an empty dict on timeout (e.g. if listener events are dropped under load)."""
    metrics: dict[str, Any] = {}
    thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    thread.start()
    thread.join(_OBSERVATION_TIMEOUT_S)
    return metrics


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(_CHECKPOINT_SETTING, None) or _local_folder(spark)
            )
        return sc.getCheckpointDir()


def _local_folder(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_SETTING} to a folder that every executor can read and write."
        )
    temp_dir = tempfile.mkdtemp(prefix="skyarc-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _size_estimate_sql(data_type: DataType, expr: str) -> str:
    """Return SQL estimating the size in bytes of ``expr`` in a row; an empty ``expr`` means the whole row."""
    if isinstance(data_type, StructType):
        prefix = f"{expr}." if expr else ""
        field_sizes = [
            _size_estimate_sql(
                field.dataType, f"{prefix}`{field.name.replace('`', '``')}`"
            )
            for field in data_type.fields
        ]
        return " + ".join([f"{8 * len(field_sizes) + 8}L", *filter(None, field_sizes)])
    if isinstance(data_type, (StringType, BinaryType)):
        return f"coalesce(octet_length({expr}) + 8, 0)"
    if isinstance(data_type, ArrayType):
        element_size = _size_estimate_sql(data_type.elementType, "item")
        total_size = (
            f"aggregate({expr}, 0L, (total, item) -> total + 8 + {element_size})"
            if element_size
            else f"8L * array_size({expr})"
        )
        return f"coalesce({total_size}, 0)"
    return ""
