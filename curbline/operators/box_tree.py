"""Per-tile bounding volume hierarchy with vectorized k-nearest-neighbour queries."""

from collections.abc import Callable

import numpy as np

from curbline.functions.geo import EARTH_RADIUS_MM

LEAF_ITEMS = 32

# Above this k, a brute-force scan is cheaper than merging results leaf by leaf.
MAX_TRAVERSAL_LIST_LENGTH = 128

# A hit packs distance (high bits) and item index (low bits), so sorting breaks ties by index.
ITEM_BITS = 27
ITEM_MASK = (1 << ITEM_BITS) - 1

# Exceeds the rounding error of a chord between unit vectors, so box distances stay lower bounds.
CHORD_TOLERANCE = 4e-15


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Convert latitudes and longitudes to (x, y, z) rows on the unit sphere."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def haversine_mm(lat1, lon1, lat2, lon2) -> np.ndarray:
    """NumPy equivalent of :func:`curbline.functions.geo.distance_mm`."""
    half_chord = _half_chord(lat1, lon1, lat2, lon2)
    half_angle = np.arcsin(np.minimum(half_chord, 1))
    if np.any(near_antipode := half_chord > 0.99):
        antipode_half_chord = _half_chord(lat1, lon1, -lat2, lon2 + 180)
        half_angle = np.where(
            near_antipode, np.arctan2(half_chord, antipode_half_chord), half_angle
        )
    return _arc_mm(half_angle)


def _half_chord(lat1, lon1, lat2, lon2) -> np.ndarray:
    lat_term = np.sin(np.radians(lat2 - lat1) / 2)
    lon_term = np.sin(np.radians(lon2 - lon1) / 2)
    cos_product = np.cos(np.radians(lat1)) * np.cos(np.radians(lat2))
    return np.sqrt(lat_term * lat_term + cos_product * (lon_term * lon_term))


def _arc_mm(half_angle: np.ndarray) -> np.ndarray:
    return (half_angle * (2 * EARTH_RADIUS_MM) + 0.5).astype(np.int64)


def _box_distance_mm(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    delta = np.minimum(np.maximum(points, low), high) - points
    chord = np.sqrt(np.einsum("...i,...i", delta, delta)) - CHORD_TOLERANCE
    return _arc_mm(np.arcsin(np.clip(chord / 2, 0, 1)))


def _unpack_hits(hits: np.ndarray, cutoff: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.where(hits < cutoff, hits & ITEM_MASK, -1), hits >> ITEM_BITS


def build_kd_splits(
    points: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build ``depth`` levels of k-d tree splits, each at the median of the node's widest axis.

    Returns the point indices of each leaf, and the split axis and value of each internal node.
    Node 1 is the root and node n has children 2n and 2n + 1. Leaves are padded to equal size with
    indices starting at ``len(points)``, which wrap around to the first points.
    """
    order = np.arange(-(-len(points) >> depth) << depth)
    coordinates = points.T.take(order, axis=1, mode="wrap")
    split_axes = np.zeros(1 << depth, np.int64)
    split_values = np.zeros(1 << depth)
    for level in range(depth):
        nodes = np.arange(1 << level)
        blocks = order.reshape(len(nodes), -1)
        size = blocks.shape[1]
        sample = coordinates.take(blocks[:, :: -(-size // LEAF_ITEMS)].T, axis=1)
        axis = np.ptp(sample, axis=1).argmax(axis=0)
        values = coordinates.take(blocks + len(order) * axis[:, None])
        permutation = np.argpartition(values, size // 2, axis=1)
        split_axes[len(nodes) + nodes] = axis
        split_values[len(nodes) + nodes] = values[nodes, permutation[:, size // 2]]
        order = order.take(permutation + size * nodes[:, None]).ravel()
    return order.reshape(1 << depth, -1), split_axes, split_values


class BoxTree:
    """A balanced tree of bounding boxes on the unit sphere. A point is a zero-size box.

    Items may have a tick, which queries can filter to a window, and a label, in which case queries
    return only the nearest item per label. Distance ties go to the lower item index.
    """

    def __init__(
        self,
        low: np.ndarray,
        high: np.ndarray,
        ticks: np.ndarray | None = None,
        labels: np.ndarray | None = None,
    ):
        self._low = low
        self._high = high
        self._ticks = ticks
        self._labels = labels
        self._depth = ((len(low) - 1) // LEAF_ITEMS).bit_length()
        # A fourth axis keeps co-located items in order and is too small to affect other splits.
        rank = (
            np.arange(len(low))
            if ticks is None
            else np.argsort(np.argsort(ticks, stable=True))
        )
        slots, _, _ = build_kd_splits(
            np.column_stack([(low + high) / 2, rank * 1e-18]), self._depth
        )
        self._filled = slots < len(low)
        self._items = slots % len(low)
        self._node_low = self._per_node(low, np.minimum)
        self._node_high = self._per_node(high, np.maximum)
        self._node_first = self._per_node(np.arange(len(low)), np.minimum)
        if ticks is not None:
            self._node_ticks = self._per_node(ticks, np.minimum), self._per_node(
                ticks, np.maximum
            )
        if labels is not None:
            least = self._per_node(labels, np.minimum)
            greatest = self._per_node(labels, np.maximum)
            self._sole_label = np.where(least == greatest, least, -1)

    def _per_node(self, values: np.ndarray, reducer: np.ufunc) -> np.ndarray:
        levels = [reducer.reduce(values.take(self._items.T, axis=0))]
        while len(levels[-1]) > 1:
            levels.append(reducer(levels[-1][::2], levels[-1][1::2]))
        return np.concatenate([levels[-1], *reversed(levels)])

    def nearest(
        self,
        points: np.ndarray,
        k: int,
        radius_mm: np.ndarray,
        distance_fn: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
        window: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's ``k`` nearest items within its radius, padded with -1, and distances.

        The depth-first traversal is vectorized across points, each with its own node stack.
        If given, ``distance_fn(point_indices, item_indices)`` replaces box distances with exact ones.
        """
        cutoff = ((radius_mm + 1) << ITEM_BITS)[:, None]
        top_k = np.repeat(cutoff, min(k, len(self._low)), axis=1)
        if k > MAX_TRAVERSAL_LIST_LENGTH:
            leaves = np.arange(len(self._items))
            for row in np.arange(len(points))[:, None]:
                hits, valid = self._scan(
                    points, row.repeat(len(leaves)), leaves, distance_fn, window
                )
                top_k[row] = self._keep_best(top_k[row], hits[valid][None], cutoff[row])
            return _unpack_hits(top_k, cutoff)

        stack = np.ones((len(points), self._depth + 1), np.int64)
        bounds = np.zeros_like(stack)
        stack_top = np.zeros(len(points), np.int64)
        active = np.arange(len(points))
        while active.size:
            node = stack[active, stack_top[active]]
            bound = bounds[active, stack_top[active]]
            stack_top[active] -= 1
            promising = self._is_promising(active, node, bound, top_k, window)
            is_leaf = node >= len(self._items)

            rows = active[promising & is_leaf]
            leaf = node[promising & is_leaf] - len(self._items)
            if rows.size:
                hits, valid = self._scan(points, rows, leaf, distance_fn, window)
                hits = np.where(valid, hits, cutoff[rows])
                top_k[rows] = self._keep_best(top_k[rows], hits, cutoff[rows])

            rows = active[promising & ~is_leaf]
            parent = node[promising & ~is_leaf]
            if rows.size:
                queries = points.take(rows, axis=0)
                left = self._bound(queries, 2 * parent)
                right = self._bound(queries, 2 * parent + 1)
                nearer = 2 * parent + (right < left)
                slot = stack_top[rows] + 1
                stack[rows, slot], bounds[rows, slot] = nearer ^ 1, np.maximum(
                    left, right
                )
                stack[rows, slot + 1], bounds[rows, slot + 1] = nearer, np.minimum(
                    left, right
                )
                stack_top[rows] = slot + 1
            active = active[stack_top[active] >= 0]
        return _unpack_hits(top_k, cutoff)

    def _bound(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        low = self._node_low.take(node, axis=0)
        high = self._node_high.take(node, axis=0)
        return _box_distance_mm(points, low, high) << ITEM_BITS | self._node_first[node]

    def _is_promising(self, rows, node, bound, top_k, window) -> np.ndarray:
        promising = bound < top_k[rows, -1]
        if window is not None:
            promising &= self._node_ticks[1][node] >= window[0][rows]
            promising &= self._node_ticks[0][node] <= window[1][rows]
        if self._labels is not None:
            single_label = np.flatnonzero(promising & (self._sole_label[node] >= 0))
            hits = top_k[rows[single_label]]
            same_label = (
                self._labels[hits & ITEM_MASK]
                == self._sole_label[node[single_label], None]
            )
            promising[single_label] = ~(
                same_label & (hits <= bound[single_label, None])
            ).any(axis=1)
        return promising

    def _scan(
        self, points, rows, leaf, distance_fn, window
    ) -> tuple[np.ndarray, np.ndarray]:
        items = self._items[leaf]
        valid = self._filled[leaf]
        rows = rows[:, None]
        if distance_fn is None:
            distances = _box_distance_mm(
                points[rows], self._low[items], self._high[items]
            )
        else:
            distances = distance_fn(rows, items)
        if window is not None:
            ticks = self._ticks[items]
            valid &= (window[0][rows] <= ticks) & (ticks <= window[1][rows])
        return distances << ITEM_BITS | items, valid

    def _keep_best(
        self, top_k: np.ndarray, hits: np.ndarray, cutoff: np.ndarray
    ) -> np.ndarray:
        merged = np.sort(np.hstack([top_k, hits]), axis=1)
        if self._labels is not None:
            by_label = np.argsort(
                self._labels[merged & ITEM_MASK], axis=1, kind="stable"
            )
            merged = np.take_along_axis(merged, by_label, axis=1)
            is_duplicate = (
                np.diff(self._labels[merged & ITEM_MASK], axis=1, prepend=-1) == 0
            )
            merged = np.sort(
                np.minimum(np.where(is_duplicate, cutoff, merged), cutoff), axis=1
            )
        return merged[:, : top_k.shape[1]]
