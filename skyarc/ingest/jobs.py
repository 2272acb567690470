"""Ingestion and maintenance jobs for a data directory. Output goes to a new store, or to the one at ``store_dir``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyarc.ingest import itineraries, loading, maintenance, routes
from skyarc.operators.relational import union_by_name
from skyarc.plans.branches import run_concurrently
from skyarc.sources.store import Store, Table
from skyarc.sources.tables import resolve_table, read_table, read_tables


def reset_segments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Populate and then initialise a store, reporting each table's columns and its row counts before and after."""
    store = Store(spark, store_dir)
    tables = {
        "segments": store.segments,
        "airports": store.airports,
        "cities": store.cities,
    }
    run_concurrently(
        spark,
        *(
            partial(table.replace, read_table(spark, data_dir, name))
            for name, table in tables.items()
        ),
    )
    before_dfs = {name: table.read() for name, table in tables.items()}
    loading.initialise(store)
    return union_by_name(
        _summarise_table(name, before_dfs[name], table)
        for name, table in tables.items()
    )


def ingest_flights(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the itineraries into the store and return the stored segments. Each request loads fully or not at all."""
    store = Store(spark, store_dir)
    loading.load_itineraries(
        store, *read_tables(spark, data_dir, "itineraries", "airports")
    )
    return store.segments.read().selectExpr("seq", "leg_no", "* EXCEPT (seq, leg_no)")


def append_segments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge pending itineraries into the store, first seeding it from the segment table if it is empty.

    ``old_segment_id`` is set only for rows from the store's initial batch.
    """
    store = _filled(Store(spark, store_dir), data_dir)
    loading.load_itineraries(
        store, *read_tables(spark, data_dir, "itineraries", "airports")
    )
    initial_batch, *appended_batches = store.segments.batches()
    initial_df = store.segments.read([initial_batch]).selectExpr(
        "*", "segment_id AS old_segment_id"
    )
    merged_df = union_by_name([initial_df, store.segments.read(appended_batches)])
    return merged_df.selectExpr(
        "seq", "leg_no", "old_segment_id", "* EXCEPT (seq, leg_no, old_segment_id)"
    )


def maintain_route_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, runs: int = 3
) -> DataFrame:
    """Append pending itineraries, keep the route tables up to date, and report growth per route.

    An empty store is seeded from the segment table. Requests are hash-partitioned across ``runs`` loads that share
    only the store directory. Growth is measured from the first time this job ran against the store.
    """
    store = _filled(Store(spark, store_dir), data_dir)
    baseline_table = store.table(
        "routes_at_start", store.routes.schema, follows=store.segments
    )
    baseline_table.replace(routes.stored_routes(store), tag="start")

    pending_df, airports_df = read_tables(spark, data_dir, "itineraries", "airports")
    for run in range(runs):
        batch_df = pending_df.filter(F.pmod(F.xxhash64("seq"), F.lit(runs)) == run)
        loading.append_flights(
            Store(spark, store.root), batch_df, resolve_table(data_dir, "airports")
        )
    return routes.route_growth(
        baseline_table.read(), store.routes.read(), store.touches.read()
    )


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a load: report which itineraries are fully stored, partially stored, conflicting or pending."""
    return maintenance.reconcile(
        *read_tables(spark, data_dir, "itineraries", "segments", "airports")
    )


def validate_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation errors of each itinerary leg, and whether its request would be stored."""
    pending_df, airports_df = read_tables(spark, data_dir, "itineraries", "airports")
    return itineraries.validate_itinerary_legs(
        itineraries.deduplicate_requests(pending_df), airports_df
    )


def unknown_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List airport codes that appear in the itineraries but are missing from the airport table."""
    pending_df, airports_df = read_tables(spark, data_dir, "itineraries", "airports")
    return itineraries.find_unknown_codes(
        itineraries.deduplicate_requests(pending_df), airports_df
    )


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the segment, airport and city tables and count the rows that violate each data quality rule."""
    return maintenance.audit_tables(
        *read_tables(spark, data_dir, "segments", "airports", "cities")
    )


def compact_segments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate and rewrite the store's segments, then return the stored rows.

    An empty store is seeded with the deduplicated segment table.
    """
    store = Store(spark, store_dir)
    return maintenance.compact(
        store, read_table(spark, data_dir, "segments") if _is_empty(store) else None
    )


def export_flight_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export the segment table as JSON Lines flight requests ordered by ``seq``, and return the exported lines."""
    return maintenance.export_requests(
        read_table(spark, data_dir, "segments"), Store(spark, store_dir).exports
    )


def _is_empty(store: Store) -> bool:
    return all(batch.kind == "empty" for batch in store.segments.batches())


def _filled(store: Store, data_dir: str) -> Store:
    if _is_empty(store):
        store.segments.replace(read_table(store.spark, data_dir, "segments"))
    return store


def _summarise_table(name: str, before_df: DataFrame, table: Table) -> DataFrame:
    # Infer the schema so that the report shows the columns actually present in the files.
    after_df = table.spark.read.parquet(*(batch.path for batch in table.batches()))
    return union_by_name(
        [before_df.selectExpr("true AS is_old"), after_df.selectExpr("false AS is_old")]
    ).select(
        F.lit(name).alias("table_name"),
        F.expr("count_if(is_old) AS rows_before"),
        F.expr("count_if(NOT is_old) AS rows_after"),
        F.lit(after_df.columns).alias("column_names"),
    )
