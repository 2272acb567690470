"""All-pairs shortest paths and betweenness centrality for the airport network.

The searches from all origins run together. Origins are batched into *blocks*, and a state row holds one column (a
*lane*) per origin in its block, so each joined row advances many searches. A block stays in the same partition across
steps. In the SQL templates below, ``#`` is a placeholder for the lane index.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from skyarc.network import graph
from skyarc.operators.ordered import window
from skyarc.operators.places import with_length
from skyarc.operators.relational import aggregate_by
from skyarc.plans.limits import parallelism
from skyarc.plans.staging import Staged, lookup, stage, stage_step

_LANES = 16
_BLOCK = ["part", "block"]
# Sentinel distance for an airport that a lane's search has not reached yet.
_UNREACHED = "double('inf')"
_FEWEST_LEGS = "min(legs_# + IF(stay, 0, 1))"


def shortest_chains(segments: DataFrame, airports: DataFrame) -> DataFrame:
    """Return ``fewest_legs`` and ``shortest_km`` per origin and reachable destination, over links of known length."""
    flown_links = graph.flown_links(segments).frame.drop("segments")
    origins = _assign_origin_lanes(flown_links)
    links_with_length = graph.with_self_loops(
        with_length(flown_links, airports, flown_links.columns),
        origins.frame.select("airport"),
    )
    links = lookup(links_with_length).filter("stay OR length IS NOT NULL")

    initial_state = _initial_state(
        origins, {"legs_#": ("0D", _UNREACHED), "metres_#": ("0D", _UNREACHED)}
    )
    aggregates = _expand_named_lanes(
        {"legs_#": _FEWEST_LEGS, "metres_#": "min(metres_# + coalesce(length, 0))"}
    )
    distances = graph.propagate_until_converged(
        initial_state, links, _BLOCK, aggregates, _repartition_by_part
    )
    stack_args = ", ".join(
        _expand_lanes(f"#, int(nullif(legs_#, {_UNREACHED})), metres_# / 1000")
    )
    return (
        distances.selectExpr(
            *_BLOCK,
            "airport AS destination",
            f"stack({_LANES}, {stack_args}) AS (lane, fewest_legs, shortest_km)",
        )
        .filter("fewest_legs > 0")
        .join(origins.lookup, [*_BLOCK, "lane"])
        .selectExpr("airport AS origin", "destination", "fewest_legs", "shortest_km")
    )


def betweenness(segments: DataFrame) -> DataFrame:
    """Return each airport's unnormalised betweenness centrality, with path length measured in hops.

    Uses Brandes's algorithm (2001): a forward pass counts the shortest paths from each origin, then a backward pass
    accumulates each airport's per-path dependency into its predecessors, one distance level at a time.
    """
    flown_links = graph.flown_links(segments).frame.drop("segments")
    origins = _assign_origin_lanes(flown_links)
    links = stage(
        graph.with_self_loops(
            flown_links.filter("airport != neighbour"), origins.frame.select("airport")
        )
    )

    # BFS invariant: all visited predecessors of an unvisited airport are exactly one hop closer to the origin.
    current_count = "sum(IF(stay, chains_#, 0))"
    aggregates = _expand_named_lanes(
        {
            "legs_#": _FEWEST_LEGS,
            "chains_#": f"IF({current_count} > 0, {current_count}, sum(chains_#))",
        }
    )
    initial_state = _initial_state(
        origins, {"legs_#": ("0D", _UNREACHED), "chains_#": ("1D", "0D")}
    )
    path_counts = graph.propagate_until_converged(
        initial_state, links.lookup, _BLOCK, aggregates, _repartition_by_part
    )
    finite_distances = ", ".join(_expand_lanes(f"nullif(legs_#, {_UNREACHED})"))
    max_distance = path_counts.selectExpr(
        f"coalesce(int(max(greatest({finite_distances}))), 0)"
    ).first()[0]

    reversed_links = links.lookup_of(graph.reverse_links(links.frame))
    state = path_counts.selectExpr(
        "*",
        f"{max_distance} AS distance",
        "0D AS share",
        *_expand_lanes("0D AS owed_#"),
    )
    dependency_aggregates = _expand_named_lanes(
        {"owed_#": "sum(IF(legs_# = distance, pow(chains_#, -1) + owed_#, 0))"}
    )
    contribution = " + ".join(
        _expand_lanes("IF(legs_# = distance, chains_# * owed_#, 0)")
    )
    for step in range(1, max_distance):
        dependencies = graph.propagate(
            state,
            reversed_links,
            _BLOCK,
            distance="max(distance) - 1",
            before="sum(IF(stay, share, 0))",
            **dependency_aggregates,
        )
        with_path_counts = dependencies.join(
            path_counts.hint("shuffle_hash"), [*_BLOCK, "airport"]
        )
        state = with_path_counts.selectExpr("*", f"before + {contribution} AS share")
        if step % graph.STEPS_PER_STAGE == 0:
            state = stage_step(step // graph.STEPS_PER_STAGE, state).frame
    return aggregate_by(state, ["airport AS iatacode"], betweenness="sum(share)")


def _assign_origin_lanes(links: DataFrame) -> Staged:
    """Assign each airport a hash partition (``part``), a ``block`` within it, and a ``lane`` within that block."""
    num_partitions = parallelism(links.sparkSession)
    partitioned = graph.linked_airports(links).selectExpr(
        "*", f"pmod(hash(airport), {num_partitions}) AS part"
    )
    indexed = partitioned.selectExpr(
        "*", f"row_number() OVER ({window(['part'], ['airport'])}) - 1 AS place"
    )
    return stage(
        indexed.selectExpr(
            "airport",
            "part",
            f"place div {_LANES} AS block",
            f"place % {_LANES} AS lane",
        )
    )


def _initial_state(origins: Staged, values: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Build one state row per origin; ``values`` maps each column to its value in (the origin's lane, other lanes)."""
    templates = [
        f"IF(lane = #, {origin_value}, {default}) AS {name}"
        for name, (origin_value, default) in values.items()
    ]
    return origins.frame.selectExpr(
        *_BLOCK,
        "airport",
        *(expr for template in templates for expr in _expand_lanes(template)),
    )


def _repartition_by_part(state: DataFrame) -> DataFrame:
    return state.repartitionById(parallelism(state.sparkSession), "part")


def _expand_lanes(template: str) -> list[str]:
    return [template.replace("#", str(lane)) for lane in range(_LANES)]


def _expand_named_lanes(templates: Mapping[str, str]) -> dict[str, str]:
    return {
        name: sql
        for name_template, sql_template in templates.items()
        for name, sql in zip(_expand_lanes(name_template), _expand_lanes(sql_template))
    }
