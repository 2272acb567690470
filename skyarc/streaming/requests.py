"""Streaming queries over request lines with ``seq``, ``file_name`` and ``line`` columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyarc.ingest.loading import load_requests
from skyarc.ingest.routes import update_route_tables
from skyarc.requests.parsing import check_requests
from skyarc.requests.replay import run_requests
from skyarc.streaming.runner import StreamRunner


def ingest_requests(
    runner: StreamRunner, lines: DataFrame, airports: DataFrame
) -> StreamingQuery:
    """Ingest flights from incoming lines and quarantine invalid lines. Read requests are skipped."""

    def write_batch(batch: DataFrame, tag: str) -> None:
        load_requests(runner.store, check_requests(batch, airports), airports, tag)

    return runner.start("ingest", lines, write_batch, staged=False)


def serve_requests(
    runner: StreamRunner, lines: DataFrame, airports: DataFrame, cities: DataFrame
) -> StreamingQuery:
    """Ingest flights and serve read requests. Lines must arrive in ``seq`` order across batches."""

    def write_batch(batch: DataFrame, tag: str) -> None:
        if runner.store.segments.find(tag):
            update_route_tables(runner.store, airports)
        else:
            run_requests(
                runner.store,
                check_requests(batch, airports, cities),
                airports,
                cities,
                tag,
            )

    return runner.start("serve", lines, write_batch, staged=False)
