"""How much work a job does."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame


def get_plan_metrics(collected: DataFrame, operator: str, metric: str) -> list[int]:
    """A metric of every operator of one kind in the plan of a frame that has been collected."""
    nodes = [collected._jdf.queryExecution().executedPlan()]
    values = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == operator:
            values.append(node.metrics().apply(metric).value())
        nodes += (node.children().apply(k) for k in range(node.children().size()))
    return values
