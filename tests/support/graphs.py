"""Reference implementation of connected components using depth-first search."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, labels = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels
