"""Community detection for regional markets: groups of airports whose traffic is mostly internal.

Communities are initialised by country. As in the Louvain method, modularity is then optimised greedily by alternately
moving whole communities and single airports. Each pass applies all moves with a positive gain at once and rejects
them if modularity decreases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyarc.network.graph import flown_links, linked_airports, reverse_links
from skyarc.operators.components import connected_components, with_component
from skyarc.operators.relational import union_by_name, aggregate_by
from skyarc.plans.staging import Staged, stage

_MOVE_LEVELS = ("community", "airport")


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each ``airport``'s ``community``, each community's ``volume`` (total weighted degree), and the modularity."""

    members: Staged
    communities: Staged
    modularity: float


def find_communities(
    segments: DataFrame, airports: DataFrame, min_gain: float = 0.005
) -> DataFrame:
    """Return the ``community``, labelled by its smallest code, and community size for each airport with traffic.

    Stops when a round of community moves and airport moves improves modularity by less than ``min_gain``.
    """
    links = flown_links(segments).frame
    non_loop_links = links.filter("airport != neighbour")
    undirected_links = stage(
        aggregate_by(
            union_by_name([non_loop_links, reverse_links(non_loop_links)]),
            ["airport", "neighbour"],
            weight="sum(segments)",
        ),
        total="double(coalesce(sum(weight), 1))",
    )
    airport_countries = linked_airports(links).join(
        airports.selectExpr("iatacode AS airport", "country"), "airport", "left"
    )
    assignment = _evaluate_modularity(
        airport_countries.selectExpr(
            "airport", "min(airport) OVER (PARTITION BY country) AS community"
        ),
        undirected_links,
    )
    while True:
        previous_modularity = assignment.modularity
        for level in _MOVE_LEVELS:
            assignment = _move_to_best_communities(assignment, undirected_links, level)
        if assignment.modularity - previous_modularity < min_gain:
            break

    # Splitting a community into its connected components never lowers the modularity.
    internal_links = (
        _with_communities(undirected_links, assignment.members)
        .filter("community = target")
        .select("airport", "neighbour")
    )
    return with_component(
        linked_airports(links), connected_components(internal_links), "airport"
    ).selectExpr(
        "airport AS iatacode",
        "component AS community",
        "count(1) OVER (PARTITION BY component) AS community_size",
    )


def _with_communities(links: Staged, members: Staged) -> DataFrame:
    """Add the airport's ``community`` and the neighbour's community, ``target``, to each link."""
    targets = members.lookup.selectExpr("airport AS neighbour", "community AS target")
    return links.frame.join(members.lookup, "airport").join(targets, "neighbour")


def _evaluate_modularity(members: DataFrame, links: Staged) -> _CommunityAssignment:
    staged = stage(members, as_table=True)
    community_weights = aggregate_by(
        _with_communities(links, staged),
        ["community"],
        volume="sum(weight)",
        inside="sum(IF(community = target, weight, 0))",
    )
    # Integer sums do not depend on aggregation order, which keeps the communities deterministic.
    communities = stage(
        community_weights,
        inside="coalesce(sum(inside), 0)",
        squares="double(coalesce(sum(CAST(volume AS DECIMAL(19)) * volume), 0))",
    )
    total_weight = links.observed["total"]
    return _CommunityAssignment(
        staged,
        communities,
        communities.observed["inside"] / total_weight
        - communities.observed["squares"] / total_weight**2,
    )


def _move_to_best_communities(
    assignment: _CommunityAssignment, links: Staged, level: str
) -> _CommunityAssignment:
    """Move each airport or whole community, per ``level``, to the community with the highest modularity gain."""
    target_weights = aggregate_by(
        _with_communities(links, assignment.members),
        [f"{level} AS mover", "community", "target"],
        pull="sum(weight)",
    )
    mover_window = "OVER (PARTITION BY mover)"
    total_weight = links.observed["total"]
    gains = (
        target_weights.join(
            assignment.communities.lookup.selectExpr(
                "community", "volume AS home_volume"
            ),
            "community",
        )
        .join(
            assignment.communities.lookup.selectExpr("community AS target", "volume"),
            "target",
        )
        .selectExpr(
            "*",
            f"sum(pull) {mover_window} AS own",
            f"sum(IF(target = community, pull, 0)) {mover_window} AS home_pull",
        )
        .selectExpr(
            "*",
            f"pull - home_pull - own / {total_weight}D * (volume - home_volume + own) AS gain",
        )
        .filter("target != community AND gain > 0")
        # Only merge the smaller community into the larger, so that two communities cannot just swap labels.
        .filter("own < home_volume OR (home_volume, community) < (volume, target)")
    )
    moves = aggregate_by(
        gains, ["mover"], gain="max(gain)", target="max(struct(gain, target)).target"
    )
    # Simultaneous moves can conflict, so fall back to the single best move, which always improves modularity.
    for selected_moves in (moves, moves.orderBy(moves.gain.desc(), "mover").limit(1)):
        with_targets = assignment.members.frame.join(
            selected_moves.withColumnRenamed("mover", level), level, "left"
        )
        candidate = _evaluate_modularity(
            with_targets.selectExpr(
                "airport", "coalesce(target, community) AS community"
            ),
            links,
        )
        if candidate.modularity >= assignment.modularity:
            return candidate
    return assignment
