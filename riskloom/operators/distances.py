"""Euclidean distances between bounded blocks of vectors, for use inside a task."""

from collections.abc import Iterator

import numpy as np

# Distances that agree to this many decimals are a tie.
TIE_DECIMALS = 9

# Distances held at once; small enough to stay in the processor's cache.
_DISTANCE_BLOCK_SIZE = 1 << 18

# Relative allowance for the round-off in a squared distance that comes from a matrix product.
DISTANCE_TOLERANCE = 1e-8


def iter_squared_distances(
    queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """For successive slices of the queries, their squared distances to all targets, up to round-off."""
    left = np.column_stack(
        [queries, np.square(queries).sum(axis=1), np.ones(len(queries))]
    )
    right = np.vstack(
        [-2 * targets.T, np.ones(len(targets)), np.square(targets).sum(axis=1)]
    )
    step = max(8, _DISTANCE_BLOCK_SIZE // len(targets))
    for start in range(0, len(queries), step):
        block = slice(start, start + step)
        yield block, left[block] @ right


def find_nearest_target(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The index of each query's nearest target."""
    return np.concatenate(
        [
            squares.argmin(axis=1)
            for _, squares in iter_squared_distances(queries, targets)
        ]
    )


def fit_kmeans(
    points: np.ndarray, clusters: int, rounds: int = 10
) -> tuple[np.ndarray, np.ndarray]:
    """At most ``clusters`` centres and how many points each attracts, starting from the first distinct points."""
    centres = points[
        np.sort(np.unique(points, axis=0, return_index=True)[1])[:clusters]
    ]
    for _ in range(rounds):
        _, homes, sizes = np.unique(
            find_nearest_target(points, centres),
            return_inverse=True,
            return_counts=True,
        )
        centres = (
            np.column_stack([np.bincount(homes, column) for column in points.T])
            / sizes[:, None]
        )
    return centres, sizes


def knn_within_radius(
    queries: np.ndarray,
    targets: np.ndarray,
    count: int,
    radii: np.ndarray | float = np.inf,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, target index and distance of each query's ``count`` nearest targets within its radius.

    They come by query, nearest first, and ties go to the earlier target. The matrix product only shortlists; the
    distances returned are computed from the differences.
    """
    limits = np.square(np.broadcast_to(radii, len(queries)))
    slack = DISTANCE_TOLERANCE * (1 + np.square(queries).sum(axis=1))
    found = []
    for block, squares in iter_squared_distances(queries, targets):
        near = (
            squares
            <= (limits[block] * (1 + DISTANCE_TOLERANCE) + slack[block])[:, None]
        )
        crowded = np.flatnonzero(np.count_nonzero(near, axis=1) > 4 * count)
        if len(crowded):
            tighter = np.partition(squares[crowded], count - 1, axis=1)[:, count - 1]
            near[crowded] = (
                squares[crowded]
                <= (tighter * (1 + DISTANCE_TOLERANCE) + slack[block][crowded])[:, None]
            )
        query, target = np.divmod(np.flatnonzero(near), len(targets))
        query += block.start
        distance = np.linalg.norm(queries[query] - targets[target], axis=1)
        order = np.lexsort((distance.round(TIE_DECIMALS), query))
        best = order[np.arange(len(query)) - np.searchsorted(query, query) < count]
        found.append((query[best], target[best], distance[best]))
    return tuple(map(np.concatenate, zip(*found)))
