"""Reference geodesic distances, derived differently from the library's. All functions support NumPy broadcasting."""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np


def to_unit_vector(
    latitude: float | None, longitude: float | None
) -> np.ndarray | None:
    if latitude is None or longitude is None or not math.isfinite(latitude + longitude):
        return None
    phi = math.radians(latitude)
    lam = math.radians(longitude)
    return np.array(
        [math.cos(phi) * math.cos(lam), math.cos(phi) * math.sin(lam), math.sin(phi)]
    )


def build_airport_vectors(airports: Iterable[dict]) -> dict[str, np.ndarray | None]:
    return {
        row["iatacode"]: to_unit_vector(row["latitude"], row["longitude"])
        for row in airports
    }


def has_path(a: np.ndarray | None, b: np.ndarray | None) -> bool:
    return a is not None and b is not None and math.dist(a, -b) > 1e-9


def central_angle(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return np.arctan2(_norm(np.cross(p, q)), _dot(p, q))


def distance_metres(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    s = central_angle(p, q)
    u = p[..., 2]
    v = q[..., 2]
    h = (s + 3 * np.sin(s)) / np.maximum(2 * np.sin(s / 2) ** 2, 1e-300)
    g = (s - 3 * np.sin(s)) / np.maximum(2 * np.cos(s / 2) ** 2, 1e-12)
    return np.where(
        s < 1e-12,
        0,
        6378137 * (s - (h * (u - v) ** 2 + g * (u + v) ** 2) / (4 * 298.257223563)),
    )


def closest_point(p: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    normal = np.cross(a, b)
    projection = np.cross(np.cross(normal, p), normal)
    within_arc = (_dot(np.cross(a, p), normal) > 0) & (_dot(np.cross(p, b), normal) > 0)
    within_arc &= (_norm(normal) >= 1e-12) & (
        _norm(projection) >= 1e-12 * _dot(normal, normal)
    )
    nearest_endpoint = np.where((_norm(p - b) < _norm(p - a) - 1e-14)[..., None], b, a)
    return np.where(
        within_arc[..., None],
        projection / np.maximum(_norm(projection), 1e-300)[..., None],
        nearest_endpoint,
    )


def point_to_path_distance(p: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return distance_metres(p, closest_point(p, a, b))


def paths_intersect(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Return whether an endpoint of either path, or an intersection of their great circles, lies on both paths."""
    a, b, c, d = np.broadcast_arrays(a, b, c, d)
    line = np.cross(np.cross(a, b), np.cross(c, d))
    intersection = np.where(
        _norm(line)[..., None] > 1e-30,
        line / np.maximum(_norm(line), 1e-300)[..., None],
        a,
    )
    candidates = np.stack([a, b, c, d, intersection, -intersection])
    return (
        point_to_path_distance(candidates, a, b)
        + point_to_path_distance(candidates, c, d)
        <= 0.5
    ).any(axis=0)


def sample_path(a: np.ndarray, b: np.ndarray, num_samples: int) -> np.ndarray:
    """Return evenly spaced points along a path, including its endpoints."""
    angle = central_angle(a, b)
    fractions = np.linspace(0, 1, num_samples)[:, None]
    if angle < 1e-12:
        return np.tile(a, (num_samples, 1))
    return (
        np.sin((1 - fractions) * angle) * a + np.sin(fractions * angle) * b
    ) / np.sin(angle)


def _dot(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return (u * v).sum(axis=-1)


def _norm(u: np.ndarray) -> np.ndarray:
    return np.sqrt(_dot(u, u))
