"""Small NumPy kernels run inside Spark tasks on Arrow batches.

They work on one batch or one group at a time and never see a whole table:
the convex hull of a point set (monotone chain), the antipodal vertex pairs
of a hull (rotating calipers) and an exact closest-pair distance.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd

# Orientation tests closer to zero than this share of the terms' magnitude
# are recomputed exactly with rationals.
_REL_EPS = 1e-12


def _orient(ox, oy, ax, ay, bx, by) -> int:
    """Sign of the cross product (a - o) x (b - o): +1 left turn, -1 right, 0 collinear."""
    p = (ax - ox) * (by - oy)
    q = (ay - oy) * (bx - ox)
    v = p - q
    if abs(v) > _REL_EPS * (abs(p) + abs(q)):
        return 1 if v > 0 else -1
    fo = (Fraction(ox), Fraction(oy))
    e = (Fraction(ax) - fo[0]) * (Fraction(by) - fo[1]) - (Fraction(ay) - fo[1]) * (
        Fraction(bx) - fo[0]
    )
    return (e > 0) - (e < 0)


def unique_sorted(xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Distinct points as an (n, 2) array in (x, y) order; -0.0 becomes 0.0."""
    pts = np.column_stack([xs + 0.0, ys + 0.0]).astype(np.float64)
    if len(pts) == 0:
        return pts
    return np.unique(pts, axis=0)


def _prune_interior(pts: np.ndarray) -> np.ndarray:
    """Drop points strictly inside the quadrilateral of the four axis extremes.

    Such points cannot be hull vertices (Akl and Toussaint). Points near an
    edge are kept, so rounding never removes a vertex.
    """
    if len(pts) < 16:
        return pts
    x, y = pts[:, 0], pts[:, 1]
    quad = pts[[np.argmin(x), np.argmin(y), np.argmax(x), np.argmax(y)]]
    keep = np.zeros(len(pts), dtype=bool)
    for i in range(4):
        a, b = quad[i], quad[(i + 1) % 4]
        p = (b[0] - a[0]) * (y - a[1])
        q = (b[1] - a[1]) * (x - a[0])
        keep |= (p - q) <= 1e-9 * (np.abs(p) + np.abs(q) + 1e-300)
    return pts[keep]


def convex_hull(pts: np.ndarray) -> np.ndarray:
    """Hull vertices of distinct, (x, y)-sorted points, counter-clockwise from the
    least point, with no vertex in the middle of an edge. One point gives
    itself; collinear points give the two ends."""
    pts = _prune_interior(pts)
    n = len(pts)
    if n <= 2:
        return pts

    def chain(order):
        out: list[int] = []
        for i in order:
            while len(out) >= 2:
                o, a = pts[out[-2]], pts[out[-1]]
                if _orient(o[0], o[1], a[0], a[1], pts[i][0], pts[i][1]) > 0:
                    break
                out.pop()
            out.append(i)
        return out

    lower = chain(range(n))
    upper = chain(range(n - 1, -1, -1))
    return pts[lower[:-1] + upper[:-1]]


def hull_of(xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    return convex_hull(unique_sorted(np.asarray(xs), np.asarray(ys)))


# Hulls up to this size are searched for their farthest pair by trying every
# pair of vertices; larger ones use rotating calipers.
BRUTE_FORCE_VERTICES = 2000


def farthest_candidates(hull: np.ndarray) -> np.ndarray:
    """Index pairs (i, j) of hull vertices that include every farthest pair.

    ``hull`` is counter-clockwise without collinear vertices. The result may
    hold extra pairs; callers keep those at the greatest distance.
    """
    n = len(hull)
    if n < 2:
        return np.empty((0, 2), dtype=np.int64)
    if n <= BRUTE_FORCE_VERTICES:
        i, j = np.triu_indices(n, k=1)
        dx = hull[j, 0] - hull[i, 0]
        dy = hull[j, 1] - hull[i, 1]
        d2 = dx * dx + dy * dy
        top = d2 >= d2.max() * (1 - 1e-9)
        return np.column_stack([i[top], j[top]])

    def area(i, j, k):
        a, b, c = hull[i % n], hull[j % n], hull[k % n]
        return abs((b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0]))

    pairs = []
    j = 1
    for i in range(n):
        # Farthest vertex from the line through edge (i, i+1); the area is
        # unimodal around the hull, so the pointer only moves forward.
        while area(i, i + 1, j + 1) >= area(i, i + 1, j) and (j + 1) % n != i:
            j += 1
        for jj in (j - 1, j, j + 1):
            pairs.append((i % n, jj % n))
            pairs.append(((i + 1) % n, jj % n))
    arr = np.array(pairs, dtype=np.int64)
    arr = arr[arr[:, 0] != arr[:, 1]]
    return np.unique(np.sort(arr, axis=1), axis=0)


def min_squared_distance(xs: np.ndarray, ys: np.ndarray) -> float | None:
    """Exact least squared distance between distinct points (inf for < 2 points).

    An upper bound from neighbors in x and y order sets a grid; every pair
    closer than the bound lies in the same or adjacent cells.
    """
    pts = unique_sorted(np.asarray(xs), np.asarray(ys))
    n = len(pts)
    if n < 2:
        return float("inf")
    best = np.inf
    for axis in (0, 1):
        order = np.lexsort((pts[:, 1 - axis], pts[:, axis]))
        s = pts[order]
        for k in (1, 2, 3):
            if n > k:
                d = s[k:] - s[:-k]
                best = min(best, float(np.min(d[:, 0] * d[:, 0] + d[:, 1] * d[:, 1])))
    size = float(np.sqrt(best)) * (1 + 1e-9)
    if not np.isfinite(size) or size <= 0:
        return best
    cells = pd.DataFrame(
        {"cx": np.floor(pts[:, 0] / size), "cy": np.floor(pts[:, 1] / size), "i": np.arange(n)}
    )
    for ox, oy in ((0, 0), (1, 0), (1, 1), (0, 1), (-1, 1)):
        shifted = cells.assign(cx=cells["cx"] + ox, cy=cells["cy"] + oy)
        m = cells.merge(shifted, on=["cx", "cy"], suffixes=("_a", "_b"))
        # Far from 0, a shifted cell may round to itself and pair a point with itself.
        m = m[m["i_a"] < m["i_b"]] if ox == 0 and oy == 0 else m[m["i_a"] != m["i_b"]]
        if len(m) == 0:
            continue
        d = pts[m["i_a"].to_numpy()] - pts[m["i_b"].to_numpy()]
        best = min(best, float(np.min(d[:, 0] * d[:, 0] + d[:, 1] * d[:, 1])))
    return best
