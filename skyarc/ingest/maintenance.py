"""Maintenance of stored segments: auditing, deduplication and export as flight requests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyarc.functions import json_values, sphere, times
from skyarc.ingest.itineraries import (
    deduplicate_requests,
    get_rejected_requests,
    split_legs,
)
from skyarc.operators.ordered import RunningAggregate, with_preceding
from skyarc.operators.places import with_length
from skyarc.operators.relational import null_safe_join, union_by_name, aggregate_by
from skyarc.plans.staging import stage
from skyarc.schemas import CITY, LEG, LINK
from skyarc.sources.line_files import sort_for_write
from skyarc.sources.store import Store, Table


def audit_tables(
    segments_df: DataFrame, airports_df: DataFrame, cities_df: DataFrame
) -> DataFrame:
    """Return ``total_rows`` and the violation count ``bad_rows`` for each table and data quality rule."""
    links_df = stage(
        aggregate_by(
            segments_df,
            LINK,
            size="count(1)",
            without_id="count_if(flight_id IS NULL)",
            out_of_order="count_if((takeoff_time < landing_time) IS NOT TRUE)",
        )
    ).frame
    enriched_df = with_length(links_df, airports_df, LINK)
    for key in LINK:
        enriched_df = enriched_df.join(
            airports_df.selectExpr(f"iatacode AS {key}", f"1 AS {key}_known"),
            key,
            "left",
        )
    used_codes_df = links_df.selectExpr(
        f"explode(array({', '.join(LINK)})) AS iatacode", "true AS used"
    ).distinct()
    no_position_sql = f"NOT {sphere.has_position()}"
    city_keys_df = aggregate_by(
        cities_df, CITY, size="count(1)", unplaced=f"count_if({no_position_sql})"
    )
    return union_by_name(
        [
            _count_rule_violations(
                "segments",
                enriched_df,
                null_flight_id="without_id",
                unknown_airport="IF(takeoff_location_known + landing_location_known IS NULL, size, 0)",
                time_order="out_of_order",
                no_path="IF(length IS NULL, size, 0)",
            ),
            _count_rule_violations(
                "airports",
                airports_df.join(used_codes_df, "iatacode", "left").selectExpr(
                    "*", "1 AS size"
                ),
                no_position=f"int({no_position_sql})",
                unused="int(used IS NULL)",
            ),
            _count_rule_violations(
                "cities",
                city_keys_df,
                no_position="unplaced",
                null_key="IF(name IS NULL OR province IS NULL OR country IS NULL, size, 0)",
                repeated_key="IF(size > 1, size, 0)",
            ),
        ]
    )


def summarise_airport_traffic(
    segments_df: DataFrame, airports_df: DataFrame
) -> DataFrame:
    """Return each airport's ``departures``, ``arrivals``, ``last_takeoff`` and the matching ``last_flight_id``."""
    endpoints_df = aggregate_by(
        segments_df, LINK, size="count(1)", last="max(takeoff_time)"
    ).selectExpr(
        "stack(2, takeoff_location, size, 0L, last, landing_location, 0L, size, NULL)"
        " AS (iatacode, departures, arrivals, last)"
    )
    totals = stage(
        aggregate_by(
            endpoints_df,
            ["iatacode"],
            departures="sum(departures)",
            arrivals="sum(arrivals)",
            last_takeoff="max(last)",
        )
    )
    # Join back on the latest takeoff time to avoid sorting all of an airport's departures.
    takeoffs_df = segments_df.selectExpr(
        "takeoff_location AS iatacode", "takeoff_time AS last_takeoff", "flight_id"
    )
    latest_df = null_safe_join(
        takeoffs_df, totals.lookup, ["iatacode", "last_takeoff"], "left_semi"
    )
    return (
        airports_df.join(totals.lookup, "iatacode", "left")
        .join(
            aggregate_by(latest_df, ["iatacode"], last_flight_id="min(flight_id)"),
            "iatacode",
            "left",
        )
        .selectExpr(
            "iatacode",
            "coalesce(departures, 0) AS departures",
            "coalesce(arrivals, 0) AS arrivals",
            "last_takeoff",
            "last_flight_id",
        )
    )


def reconcile(
    itineraries_df: DataFrame, segments_df: DataFrame, airports_df: DataFrame
) -> DataFrame:
    """Compare each request with the segments stored under its ``seq``. Only valid requests have expected legs.

    Counts matched legs, missing legs and surplus segments, which include duplicates. The ``status`` is, in order of
    precedence, ``conflict``, ``partial``, ``stored``, ``pending``, ``rejected`` or ``empty``.
    """
    requests = stage(
        deduplicate_requests(itineraries_df), first="min(seq)", last="max(seq)"
    )
    rejected = stage(get_rejected_requests(requests.frame, airports_df))
    validated_df = requests.frame.join(rejected.lookup, "seq", "left")
    # The range filter lets the scan skip the row groups of older requests.
    stored_df = segments_df.filter(
        F.col("seq").between(requests.observed["first"], requests.observed["last"])
    )
    stored_df = stored_df.join(
        requests.lookup_of(requests.frame.select("seq")), "seq", "left_semi"
    )

    combined_df = union_by_name(
        [
            split_legs(validated_df.filter("reason IS NULL")).selectExpr(
                "*", "true AS due"
            ),
            stored_df,
        ]
    )
    legs_df = aggregate_by(
        combined_df,
        ["seq", "leg_no", "flight_id", *LEG],
        due="count(due)",
        copies="count_if(due IS NULL)",
    )
    count_exprs = {
        "matched_legs": "sum(least(due, copies))",
        "missing_legs": "sum(greatest(due - copies, 0))",
        "surplus_segments": "sum(greatest(copies - due, 0))",
    }
    status_sql = """CASE
        WHEN surplus_segments > 0 THEN 'conflict'
        WHEN matched_legs > 0 THEN IF(missing_legs > 0, 'partial', 'stored')
        WHEN missing_legs > 0 THEN 'pending'
        ELSE IF(reason IS NULL, 'empty', 'rejected') END"""
    return validated_df.join(
        aggregate_by(legs_df, ["seq"], **count_exprs), "seq", "left"
    ).selectExpr(
        "seq",
        "flight_id",
        f"{status_sql} AS status",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
    )


def deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    """Deduplicate segments by flight, airports and times, keeping the first stored. ``copies`` is the group size."""
    grouped_df = aggregate_by(
        segments_df,
        ["flight_id", *LEG],
        kept="min(struct(seq, segment_id, leg_no))",
        copies="count(1)",
    )
    return grouped_df.select(
        "kept.segment_id", "flight_id", *LEG, "kept.seq", "kept.leg_no", "copies"
    )


def compact(store: Store, segments_df: DataFrame | None = None) -> DataFrame:
    """Apply :func:`deduplicate_segments` to the given or stored segments, overwrite the table and read it back."""
    target_table = replace(
        store.segments, schema=f"{store.segments.schema}, copies BIGINT"
    )
    target_table.replace(
        deduplicate_segments(
            store.segments.read() if segments_df is None else segments_df
        )
    )
    return target_table.read()


def build_flight_requests(segments_df: DataFrame) -> DataFrame:
    """Build one ``flight`` request line per chain of legs, such that loading all lines reproduces the segments.

    A chain is a sequence of legs within a request, each departing from the airport where the previous one landed.
    """
    request_keys = ["seq", "flight_id"]
    order_cols = ["leg_no", "segment_id"]
    row_count = segments_df.count()
    lagged_df = with_preceding(
        segments_df,
        request_keys,
        order_cols,
        at_most=row_count,
        arrived_at=RunningAggregate("last", "landing_location"),
    )
    new_chain_sql = "int(NOT takeoff_location <=> arrived_at)"
    numbered_df = with_preceding(
        lagged_df,
        request_keys,
        order_cols,
        at_most=row_count,
        earlier_breaks=RunningAggregate("sum", new_chain_sql),
    )
    chains_df = aggregate_by(
        numbered_df,
        [*request_keys, f"earlier_breaks + {new_chain_sql} AS chain"],
        legs=f"sort_array(collect_list(struct({', '.join([*order_cols, *LEG])})))",
    )
    stop_sql = json_values.json_object(
        airport="airport",
        takeoff_time=times.format_utc("get(legs, i).takeoff_time"),
        landing_time=times.format_utc("get(legs, i - 1).landing_time"),
    )
    line_sql = f"""concat(
        '{{"function":"flight","params":{{"id":', coalesce(string(flight_id), 'null'),
        ',"airports":[', array_join(transform(airports, (airport, i) -> {stop_sql}), ','), ']}}}}')"""
    airports_sql = "concat(array(legs[0].takeoff_location), legs.landing_location)"
    return chains_df.selectExpr("*", f"{airports_sql} AS airports").selectExpr(
        "legs[0].segment_id AS first_segment_id",
        *request_keys,
        "airports",
        f"{line_sql} AS line",
    )


def export_requests(segments_df: DataFrame, output_table: Table) -> DataFrame:
    """Write the result of :func:`build_flight_requests` to a text table ordered by ``seq``, and return it."""
    requests_df = stage(build_flight_requests(segments_df)).frame
    order_cols = ["seq", "first_segment_id"]
    output_table.replace(
        sort_for_write(requests_df.select(*order_cols, "line"), *order_cols).selectExpr(
            "line AS value"
        )
    )
    return requests_df


def _count_rule_violations(
    table_name: str, grouped_df: DataFrame, **rule_exprs: str
) -> DataFrame:
    """Sum violations into one row per rule. Each row of ``grouped_df`` represents ``size`` source rows."""
    totals_df = aggregate_by(
        grouped_df,
        [],
        **{
            name: f"coalesce(sum({sql}), 0)"
            for name, sql in {"size": "size", **rule_exprs}.items()
        },
    )
    stack_args = ", ".join(f"'{rule}', size, {rule}" for rule in rule_exprs)
    return totals_df.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(rule_exprs)}, {stack_args}) AS (rule, total_rows, bad_rows)",
    )
