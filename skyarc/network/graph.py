"""Message passing over the links between airports, with one join and one aggregation per step."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame

from skyarc.operators.relational import union_by_name, aggregate_by
from skyarc.plans.staging import Staged, stage, stage_step
from skyarc.schemas import LINK

# Number of steps chained in one query plan before the state is staged and checked for convergence.
STEPS_PER_STAGE = 4


def flown_links(segments: DataFrame) -> Staged:
    """Build the directed edge list: one row per flown ``airport, neighbour`` pair, with its count of ``segments``."""
    return stage(
        aggregate_by(
            segments,
            [f"{LINK[0]} AS airport", f"{LINK[1]} AS neighbour"],
            segments="count(1)",
        )
    )


def linked_airports(links: DataFrame) -> DataFrame:
    """Return each distinct ``airport`` that is an endpoint of a link."""
    return links.selectExpr("explode(array(airport, neighbour)) AS airport").distinct()


def reverse_links(links: DataFrame) -> DataFrame:
    """Reverse the direction of each link."""
    return links.selectExpr(
        "neighbour AS airport", "airport AS neighbour", "* EXCEPT (airport, neighbour)"
    )


def with_self_loops(links: DataFrame, airports: DataFrame) -> DataFrame:
    """Add a self-loop for each of ``airports``, flagged as ``stay`` and with nulls in the other link columns.

    Each airport then receives its own previous value as a message, so a step reads the state only once and
    several steps can be chained in one query plan.
    """
    self_loops = airports.selectExpr("*", "airport AS neighbour", "true AS stay")
    return union_by_name([links.selectExpr("*", "false AS stay"), self_loops])


def propagate(
    state: DataFrame, links: DataFrame, keys: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Send each airport's state to its neighbours and aggregate the messages by ``keys`` and receiving ``airport``."""
    return _aggregate_messages(_build_messages(state, links, keys), keys, aggregates)


def propagate_until_converged(
    state: DataFrame,
    links: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    repartition: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Repeat :func:`propagate` until no value changes. Only rows changed in the last step are sent to neighbours.

    ``links`` must include self-loops. If given, ``repartition`` is applied to the state before each batch of steps.
    """
    hash_expr = f"xxhash64({', '.join(aggregates)})"
    step_aggregates = {**aggregates, "previous": "max(IF(stay, digest, NULL))"}
    state = state.selectExpr("*", f"{hash_expr} AS digest", "true AS changed")
    for stage_no in count():
        state = repartition(state) if repartition else state
        for _ in range(STEPS_PER_STAGE):
            state = _aggregate_messages(
                _build_messages(state, links, keys).filter("stay OR changed"),
                keys,
                step_aggregates,
            ).selectExpr(
                "* EXCEPT (previous)",
                f"{hash_expr} AS digest",
                f"NOT {hash_expr} <=> previous AS changed",
            )
        staged = stage_step(stage_no, state, changes="count_if(changed)")
        state = staged.frame
        if not staged.observed["changes"]:
            break
    return state.drop("digest", "changed")


def _build_messages(
    state: DataFrame, links: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return state.join(
        links, [column for column in (*keys, "airport") if column in links.columns]
    )


def _aggregate_messages(
    messages: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    return aggregate_by(messages, [*keys, "neighbour AS airport"], **aggregates)
