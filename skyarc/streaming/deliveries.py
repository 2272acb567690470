"""Backfill a stream from a stored table, delivering each row once even if it is resubmitted or arrives late.

Delivered rows are tracked by key in a bitmap, with one bit per key in a 64-bit word. Nearby keys, such as ids and log
offsets, share words, so the bitmap is a small fraction of the table's size.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.operators.relational import aggregate_by
from skyarc.plans.branches import run_concurrently
from skyarc.plans.limits import batch_bytes
from skyarc.plans.staging import stage, staging_scope
from skyarc.sources import filesystem
from skyarc.sources.line_files import sort_for_write
from skyarc.streaming.runner import StreamRunner
from skyarc.streaming.upkeep import TableMaintenance

_DELIVERED_FILES = "*/*.parquet"


class Deliveries:
    """The input directory and delivered-key bitmap for the stream ``name``, both stored alongside its checkpoint.

    Rows must match ``schema``, which must include a ``seq`` column. ``key`` is a non-null integer column; rows with the
    same key are duplicates.
    """

    def __init__(self, runner: StreamRunner, name: str, schema: str, key: str):
        base_dir = f"{runner.progress}/deliveries/{name}"
        self.inbox = f"{runner.store.root}/{base_dir}/inbox"
        self.record = runner.store.table(
            f"{base_dir}/record", "word BIGINT, bits BIGINT", condense=_merge_bitmaps
        )
        self._spark = runner.store.spark
        self._schema = schema
        self._upkeep = TableMaintenance()
        self._word = f"shiftright({key}, 6)"
        self._bit = f"shiftleft(1L, int({key} & 63))"

    def backfill(
        self, df: DataFrame, consume: Callable[[DataFrame], object], deliveries: int = 3
    ) -> None:
        """Write undelivered rows to the inbox in batches of consecutive ``seq`` ranges.

        ``deliveries`` is the target number of batches; more are used if needed to limit the batch size.

        ``consume`` is called with the stream after each batch is written. It should process the available data and
        return, so that every batch after the first resumes from the checkpoint. A batch's files are retained until it
        is both consumed and recorded. If a run is interrupted, the next call first completes any unfinished step.
        """
        spark = self._spark
        drain = partial(
            consume,
            spark.readStream.schema(self._schema).parquet(
                f"{self.inbox}/{_DELIVERED_FILES}"
            ),
        )
        if pending_files := filesystem.find_files(spark, self.inbox, _DELIVERED_FILES):
            run_concurrently(spark, drain, partial(self._note, *pending_files))

        with staging_scope(spark):
            df = self._undelivered(df)
            min_batches = -(-_estimated_bytes(df) // batch_bytes(spark))
            if min_batches > deliveries:
                # With many batches, sort by seq so that each one reads only its own row groups.
                df = stage(sort_for_write(df, "seq"), as_table=True).frame
            for start_seq, end_seq in _seq_ranges(df, max(deliveries, min_batches)):
                batch_path = f"{self.inbox}/{uuid.uuid4().hex}"
                df.filter(F.col("seq").between(start_seq, end_seq)).write.parquet(
                    batch_path
                )
                run_concurrently(spark, drain, partial(self._note, batch_path))
                filesystem.delete_path(spark, batch_path)

    def _undelivered(self, df: DataFrame) -> DataFrame:
        if not self.record.batches():
            return df
        # The range filter lets the scan skip bitmap words outside the input's key range.
        min_word, max_word = df.selectExpr(
            f"min({self._word})", f"max({self._word})"
        ).first()
        bitmap_df = self.record.read().filter(F.col("word").between(min_word, max_word))
        is_delivered = F.expr(f"word = {self._word} AND bits & {self._bit} != 0")
        return stage(df.join(bitmap_df, is_delivered, "left_anti"), as_table=True).frame

    def _note(self, *paths: str) -> None:
        batch_df = self._spark.read.schema(self._schema).parquet(*paths)
        with self._upkeep.step():
            self.record.append(
                _merge_bitmaps(
                    batch_df.selectExpr(f"{self._word} AS word", f"{self._bit} AS bits")
                )
            )


def _merge_bitmaps(words: DataFrame, _complete: bool = False) -> DataFrame:
    return aggregate_by(words, ["word"], bits="bit_or(bits)")


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _seq_ranges(df: DataFrame, num_ranges: int) -> list[tuple[int, int]]:
    """Return up to ``num_ranges`` contiguous, inclusive ``seq`` ranges with similar row counts, covering all rows."""
    quantiles = F.array(*(F.lit(k / num_ranges) for k in range(1, num_ranges + 1)))
    ends, start = df.select(
        F.percentile_approx("seq", quantiles, max(10_000, 10 * num_ranges)),
        F.min("seq"),
    ).first()
    ends = sorted(set(ends or []))
    return list(zip([start, *(end + 1 for end in ends)], ends))
