"""Approximate nearest-neighbour search using shifted Z-order curves (Liao et al., 2001).

Points that are close on the map are close on at least one of a few shifted curves, so a probe is
compared only with the targets just before and after it on each curve. A probe searches its own
tile, then every other tile within its last hit's distance. Tiling depends only on the targets, so
the result is the same for any cluster and configuration.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from curbline.operators.box_tree import ITEM_BITS, ITEM_MASK
from curbline.operators.nearest import (
    CANDIDATES,
    Search,
    WaveSearch,
    measure_load,
    search_untiled,
)
from curbline.operators.tiling import Tiling
from curbline.session import TaskLimits

# Part of the algorithm, not a tuning setting: tile contents determine adjacency on the curves.
TILE_ROWS = 200_000

SHIFTS = (0, 1 / 3, 2 / 3)
AXIS_BITS = 31
# If the ratio of the first hit's distance to the last hit's exceeds this threshold, the probe lies
# outside the group of targets it found. It then also searches around the nearest landmarks, which
# are targets sampled at regular intervals along a curve.
OUTSIDE = 0.7
LANDMARK_EVERY, LANDMARKS = 32, 3
# Small enough for a batch's candidates to fit in the CPU cache.
POINTS_PER_BATCH = 512


def approx_nearest_lists(
    probes: DataFrame,
    targets: DataFrame,
    k: int = CANDIDATES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Approximate version of :func:`~curbline.operators.nearest.nearest_lists`.

    Lists are full length and distances are exact, but a few hits may not be true nearest
    neighbours. Recall is about 97% on uniformly distributed targets.
    """
    search = Search(k)
    load = measure_load(probes, targets)
    max_probe_rows = TaskLimits.of(probes.sparkSession).probe_rows
    if load.probes > max_probe_rows:
        probes = probes.distinct()
    if load.targets <= tile_rows:
        return search_untiled(probes, targets, search, load, CurveIndex)

    load = load._replace(tiling=Tiling(targets, tile_rows=tile_rows))
    return WaveSearch(probes, targets, search, load, CurveIndex).run()


class CurveIndex:
    """An index of unit vectors sorted along shifted Z-order curves over a conformal projection."""

    def __init__(self, items: np.ndarray):
        self._axes = items.T.copy()
        positions = _curve_positions(items)
        self._orders = np.argsort(positions, axis=1, kind="stable")
        self._positions = np.take_along_axis(positions, self._orders, axis=1)

    def nearest(
        self,
        points: np.ndarray,
        k: int,
        radius_mm: np.ndarray,
        distance_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's ``k`` nearest candidates (-1 if outside its radius) and distances."""
        ranks = np.array(
            list(map(np.searchsorted, self._positions, _curve_positions(points)))
        )
        hits = np.empty((len(points), min(k, self._axes.shape[1])), np.int64)
        for rows in np.array_split(
            np.argsort(ranks[0]), len(points) // POINTS_PER_BATCH + 1
        ):
            items = self._best_candidates(points[rows], ranks[:, rows], k)
            hits[rows] = np.sort(distance_fn(rows[:, None], items) << ITEM_BITS | items)
        distances = hits >> ITEM_BITS
        return (
            np.where(distances <= radius_mm[:, None], hits & ITEM_MASK, -1),
            distances,
        )

    def _best_candidates(
        self, points: np.ndarray, ranks: np.ndarray, k: int
    ) -> np.ndarray:
        """Select candidates from the ``k`` items before and after each point on every curve."""
        neighbours = np.hstack(
            [
                _curve_neighbours(order, rank, k)
                for order, rank in zip(self._orders, ranks)
            ]
        )
        items, squared_chords = self._closest(points, neighbours, k)
        is_outside = squared_chords[:, 0] > OUTSIDE**2 * squared_chords[:, -1]
        candidates = np.hstack(
            [items[is_outside], self._at_landmarks(points[is_outside])]
        )
        items[is_outside], _ = self._closest(points[is_outside], candidates, k)
        return items

    def _at_landmarks(self, points: np.ndarray) -> np.ndarray:
        """Return the items around each point's nearest landmarks on the first curve."""
        order = self._orders[0]
        cosines = sum(
            axis[order[::LANDMARK_EVERY]] * coord[:, None]
            for axis, coord in zip(self._axes, points.T)
        )
        n_landmarks = min(LANDMARKS, cosines.shape[1])
        nearest = (
            np.argpartition(cosines, -n_landmarks)[:, -n_landmarks:] * LANDMARK_EVERY
        )
        return np.hstack(
            [_curve_neighbours(order, ranks, LANDMARK_EVERY) for ranks in nearest.T]
        )

    def _closest(
        self, points: np.ndarray, items: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's ``k`` closest distinct items and their squared chord lengths."""
        deltas = (
            axis.take(items) - coord[:, None]
            for axis, coord in zip(self._axes, points.T)
        )
        # Positive doubles sort like their bit patterns, so the low bits can store the item index.
        packed = np.sort(
            sum(delta * delta for delta in deltas).view(np.int64) & ~ITEM_MASK | items
        )
        packed[:, 1:][packed[:, 1:] == packed[:, :-1]] = np.iinfo(np.int64).max
        packed = np.sort(packed)[:, : min(k, self._axes.shape[1])]
        return packed & ITEM_MASK, (packed & ~ITEM_MASK).view(float)


def _curve_neighbours(
    order: np.ndarray, ranks: np.ndarray, half_width: int
) -> np.ndarray:
    """Return a window of items around each rank on a curve, shifted to stay within bounds."""
    width = min(2 * half_width, len(order))
    return order.take(
        (ranks - half_width).clip(0, len(order) - width)[:, None] + np.arange(width)
    )


def _curve_positions(points: np.ndarray) -> np.ndarray:
    """Compute each point's Z-order (Morton) code in the Mercator projection, for every shift."""
    x = np.arctan2(points[:, 1], points[:, 0])
    y = np.arctanh(points[:, 2].clip(-1 + 1e-15, 1 - 1e-15))
    shifted = np.stack([x, y])[:, None] / (2 * np.pi) + np.array(SHIFTS)[:, None]
    bits = np.floor(shifted * 2**AXIS_BITS).astype(np.int64) % 2**AXIS_BITS
    for bit_shift in (16, 8, 4, 2, 1):
        bits = (bits | bits << bit_shift) & (2**64 - 1) // (2**bit_shift + 1)
    return bits[0] | bits[1] << 1
