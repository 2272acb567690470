"""Tests that streaming output is unaffected by out-of-order rows and micro-batch replay after a crash."""

from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skyarc import schemas
from skyarc.plans import limits
from skyarc.sources.store import Store
from skyarc.sources.tables import read_table
from skyarc.streaming import itineraries, jobs, segments
from skyarc.streaming.deliveries import Deliveries
from skyarc.streaming.runner import StreamRunner
from tests.support.data import settings

# Maps each live table to its job, streaming source and static input tables.
LIVE_TABLES = {
    segments.HourlyMovements: (jobs.stream_hourly_movements, "segments", []),
    segments.DepartureBoard: (jobs.stream_departure_board, "segments", []),
    segments.CityOverflights: (
        jobs.stream_city_overflights,
        "segments",
        ["airports", "cities"],
    ),
    segments.FlightTrips: (jobs.stream_flight_trips, "segments", []),
    segments.Stopovers: (jobs.stream_stopovers, "segments", []),
    itineraries.LatestItineraries: (
        jobs.stream_latest_itinerary,
        "itineraries",
        ["airports"],
    ),
    itineraries.DistinctLegs: (jobs.stream_distinct_legs, "itineraries", ["airports"]),
    itineraries.CrossingAlerts: (
        jobs.stream_crossing_alerts,
        "itineraries",
        ["crossing_probes", "segments", "airports"],
    ),
}


@dataclass(frozen=True)
class CrashingRunner(StreamRunner):
    """Runner that crashes each stream once, between writing its first batch and committing the checkpoint."""

    crashed: set = field(default_factory=set)

    def start(self, name, rows, write, *mode, **options):
        def write_and_crash(batch_df, tag):
            write(batch_df, tag)
            self.crashed.add(name)
            raise RuntimeError("crash made up for the test")

        if name not in self.crashed:
            with suppress(StreamingQueryException):
                super().start(name, rows, write_and_crash, *mode, **options)
        return super().start(name, rows, write, *mode, **options)


def feed_micro_batches(df, batch_filters, inbox_dir, consume) -> None:
    for batch_filter in batch_filters:
        df.filter(batch_filter).write.mode("append").parquet(str(inbox_dir))
        consume(df.sparkSession.readStream.schema(df.schema).parquet(str(inbox_dir)))


def resumed(job, source: str, spark, data_dir: str):
    """Run a job on the source rows with the highest seq, then resume it on all rows using the same store."""
    store = Store(spark)
    for name in schemas.TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    source_df = read_table(spark, data_dir, source)
    source_df.filter(
        source_df.seq == source_df.selectExpr("max(seq)").first()[0]
    ).createOrReplaceTempView(source)
    job(spark, "catalog:", store.root)
    return job(spark, data_dir, store.root)


def make_resume_param(job, source: str):
    return pytest.param(
        job, id=job.__name__, marks=pytest.mark.job(run=partial(resumed, job, source))
    )


@pytest.mark.parametrize("undone", ["consuming", "recording"])
def test_interrupted_backfill_resumes_without_duplicate_keys(spark, store, undone):
    runner = StreamRunner(store)
    table = store.table("received", "seq BIGINT")
    keys = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]

    def run_backfill(keys: list[int], fail_at: str | None = None) -> None:
        inbox = Deliveries(runner, "keys", table.schema, "seq")
        consume = (
            None
            if fail_at == "consuming"
            else partial(runner.start, "keys", write=table.append)
        )
        if fail_at == "recording":
            inbox._note = lambda: None
        inbox.backfill(
            spark.createDataFrame(zip(keys), table.schema),
            lambda df: consume(df),
            deliveries=1,
        )

    with settings(spark, {limits.BATCH_BYTES: str(2**63)}):
        with pytest.raises(TypeError):
            run_backfill(keys[::2], fail_at=undone)
        run_backfill(keys)
        run_backfill(keys)
    assert sorted(row.seq for row in table.read().collect()) == keys
