"""Connected components of the airport network, and entity resolution for flight ids."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from skyarc.network.graph import (
    flown_links,
    linked_airports,
    reverse_links,
    propagate_until_converged,
    with_self_loops,
)
from skyarc.operators.components import connected_components, with_component
from skyarc.operators.relational import union_by_name, aggregate_by
from skyarc.plans.branches import run_concurrently
from skyarc.plans.staging import lookup, stage_step
from skyarc.schemas import LEG


def airport_groups(segments: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each airport's weakly and strongly connected components, each labelled by its smallest code."""
    links = (
        flown_links(segments)
        .frame.select("airport", "neighbour")
        .filter("airport != neighbour")
    )
    weak_labels, strong_labels = run_concurrently(
        segments.sparkSession,
        lambda: connected_components(links),
        lambda: strong_components(links),
    )
    return (
        with_component(
            airports.selectExpr("iatacode AS airport"), weak_labels, "airport"
        )
        .join(strong_labels, "airport", "left")
        .selectExpr(
            "airport AS iatacode",
            "component",
            "coalesce(label, airport) AS strong_component",
        )
        .selectExpr(
            "iatacode",
            "component",
            "count(1) OVER (PARTITION BY component) AS component_size",
            "strong_component",
            "count(1) OVER (PARTITION BY component, strong_component) AS strong_size",
        )
    )


def strong_components(links: DataFrame) -> DataFrame:
    """Return the ``label`` of each ``airport``'s strongly connected component; singletons may be omitted.

    Forward and backward label propagation gives each airport the smallest code that can reach it and the smallest
    code that it can reach. If the two match, that code labels its component. Links whose endpoints have different
    labels cannot lie within a component, so they are dropped and the search repeats on the unresolved airports.
    """
    resolved = []
    for iteration in count():
        initial_state = linked_airports(links).selectExpr(
            "airport", "explode(array(true, false)) AS forward"
        )
        directed_links = [
            links.selectExpr("*", "true AS forward"),
            reverse_links(links).selectExpr("*", "false AS forward"),
        ]
        bidirectional_links = lookup(
            with_self_loops(union_by_name(directed_links), initial_state)
        )
        labels = aggregate_by(
            propagate_until_converged(
                initial_state.selectExpr("*", "airport AS label"),
                bidirectional_links,
                ["forward"],
                {"label": "min(label)"},
            ),
            ["airport"],
            label="min(IF(forward, label, NULL))",
            reaches="min(IF(forward, NULL, label))",
        )
        resolved.append(labels.filter("label = reaches").select("airport", "label"))
        unresolved = labels.filter("label != reaches")
        same_label_links = links.join(unresolved, "airport").join(
            unresolved.withColumnRenamed("airport", "neighbour"),
            ["neighbour", "label", "reaches"],
        )
        remaining = stage_step(
            iteration, same_label_links.select("airport", "neighbour")
        )
        if not remaining.rows:
            break
        links = remaining.frame
    return union_by_name(resolved)


def canonical_flight_ids(segments: DataFrame) -> DataFrame:
    """Map each flight id to the smallest id connected to it, directly or transitively, by shared physical legs."""
    segments_with_id = segments.filter("flight_id IS NOT NULL")
    shared_legs = aggregate_by(
        segments_with_id, LEG, first_id="min(flight_id)", last_id="max(flight_id)"
    ).filter("first_id < last_id")
    components = connected_components(
        segments_with_id.join(lookup(shared_legs), LEG)
        .select("flight_id", "first_id")
        .distinct()
    )
    component_sizes = lookup(
        aggregate_by(components.frame, ["component"], group_size="count(1) + 1")
    )
    return (
        with_component(
            segments_with_id.select("flight_id").distinct(), components, "flight_id"
        )
        .join(component_sizes, "component", "left")
        .selectExpr(
            "flight_id",
            "component AS canonical_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
