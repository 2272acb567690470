"""Compare results, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable


def assert_same_rows(
    actual: Iterable[dict], expected: Iterable[dict], tolerance: float = 1e-9
) -> None:
    """Assert that rows are equal in any order, allowing floats to differ by a relative or absolute ``tolerance``."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row.keys() != expected_row.keys() or not all(
            _values_match(actual_row[name], expected_row[name], tolerance)
            for name in actual_row
        ):
            raise AssertionError(
                f"{len(actual)} rows for {len(expected)} expected; first difference:\n{actual_row}\n{expected_row}"
            )
    assert len(actual) == len(expected)


def drop_columns(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: dict) -> list:
    exact_values = (
        None if isinstance(value, float) else value for _, value in sorted(row.items())
    )
    return [(value is None, value) for value in exact_values]
