"""In-memory reference implementation used to verify the distributed Merkle manifest."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from hashlib import sha256


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars = row
    fields = (doc_id, source, lang, n_chars, text)
    return digest(
        *(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def build_merkle_levels(nodes: list[str], fanout: int) -> list[list[str]]:
    if len(nodes) == 1:
        return [nodes]
    return [
        nodes,
        *build_merkle_levels(
            [
                digest(*nodes[start : start + fanout])
                for start in range(0, len(nodes), fanout)
            ],
            fanout,
        ),
    ]


def path(
    tree: list[list[str]], index: int, fanout: int
) -> list[tuple[list[str], list[str]]]:
    """Return a leaf's Merkle proof as the left and right sibling hashes at each level."""
    steps = []
    for level in tree[:-1]:
        start = index - index % fanout
        steps.append((level[start:index], level[index + 1 : start + fanout]))
        index //= fanout
    return steps


def report(
    rows: list[tuple], get_copy: Callable[[tuple], tuple], fanout: int = 8
) -> list[tuple]:
    """Return each row's ID, leaf hash, subtree root, root, proof digest, recomputed root and verification result."""
    rows_by_lang = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda row: (
            row[2] is not None,
            row[2],
            row[0] is not None,
            row[0],
            leaf(row),
        ),
    ):
        rows_by_lang[row[2]].append(row)
    subtrees = [
        build_merkle_levels(list(map(leaf, group)), fanout)
        for group in rows_by_lang.values()
    ]
    top_tree = build_merkle_levels([subtree[-1][0] for subtree in subtrees], fanout)
    root, results = top_tree[-1][0], []
    for subtree_index, (group, subtree) in enumerate(
        zip(rows_by_lang.values(), subtrees)
    ):
        for leaf_index, row in enumerate(group):
            steps, node = path(subtree, leaf_index, fanout) + path(
                top_tree, subtree_index, fanout
            ), leaf(get_copy(row))
            for left, right in steps:
                node = digest(*left, node, *right)
            proof_digest = digest(
                *(sibling for left, right in steps for sibling in left + right)
            )
            results.append(
                (
                    row[0],
                    leaf(row),
                    subtree[-1][0],
                    root,
                    proof_digest,
                    node,
                    node == root,
                )
            )
    return results
