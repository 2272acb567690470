"""Process Arrow arrays inside tasks in slices of a few megabytes, regardless of Spark's batch size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_SIZE = 1 << 21

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at about two slices instead of the default of about thirty, unless a limit is already set."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, 2 * SLICE_SIZE - SLICE_SIZE // 8)


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-limited slices of a string or list column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))
        # The Python worker is reused by later tasks, so release this task's unused memory.
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    # The UDF is deterministic. Marking it otherwise stops the optimizer from re-evaluating it for every reference.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def iter_slices(values: pa.Array, max_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_size`` bytes or list items. An oversized value gets its own slice."""
    offsets = get_offsets(values)
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield values[start:end]
        start = end


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the zero-based start offset of each string or list, followed by the end offset of the last one."""
    raw_offsets = _get_raw_offsets(values)
    return (raw_offsets - raw_offsets[0]).astype(np.int64)


def get_value_bytes(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all values."""
    raw_offsets = _get_raw_offsets(values)
    return np.frombuffer(values.buffers()[2] or b"", np.uint8)[
        raw_offsets[0] : raw_offsets[-1]
    ]


def _get_raw_offsets(values: pa.Array) -> np.ndarray:
    is_large_type = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    end = values.offset + len(values) + 1
    return np.frombuffer(
        values.buffers()[1], np.int64 if is_large_type else np.int32, end
    )[values.offset :]
