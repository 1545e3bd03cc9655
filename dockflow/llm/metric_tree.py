"""M-tree over integer vectors for exact searches by inner product."""

from __future__ import annotations

import heapq

import numpy as np

PAGE = 64


class MTree:
    """Pages of metric entries with covering radii and distances to their parent.

    One more component gives all vectors the same length, so the largest inner
    product is the smallest distance.  Inner pages hold routing points, leaf
    pages hold vectors.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, seed: int = 3):
        self.ids, self.vectors = ids, vectors
        norms = (vectors**2).sum(axis=1)
        self.reach = float(norms.max(initial=0.0))
        self.points = np.column_stack([vectors, np.sqrt(np.maximum(0.0, self.reach - norms))])
        self.rng = np.random.default_rng(seed)
        self.pages: list[tuple] = []
        centre = self.points.mean(axis=0)
        self.root = (self._page(np.arange(len(ids)), centre), centre)

    def _page(self, rows: np.ndarray, centre: np.ndarray) -> int:
        """Number of the page over ``rows`` below the routing point ``centre``."""
        away = np.linalg.norm(self.points[rows] - centre, axis=1)
        if len(rows) <= PAGE:
            self.pages.append((True, rows, None, None, away))
            return len(self.pages) - 1
        routes = self.points[self.rng.choice(rows, min(PAGE, -(-len(rows) // PAGE) + 1), replace=False)]
        near = np.argmin((routes**2).sum(axis=1) - 2 * self.points[rows] @ routes.T, axis=1)
        if np.bincount(near).max() == len(rows):  # copies of one vector: any split is as good
            near = np.arange(len(rows)) * len(routes) // len(rows)
        entries = []
        for i in np.unique(near):
            below = rows[near == i]
            radius = np.linalg.norm(self.points[below] - routes[i], axis=1).max()
            entries.append((self._page(below, routes[i]), routes[i], radius, np.linalg.norm(routes[i] - centre)))
        pages, points, radii, parents = zip(*entries, strict=True)
        self.pages.append((False, np.array(pages), np.array(points), np.array(radii), np.array(parents)))
        return len(self.pages) - 1

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best vectors other than ``own_id``; ties go to smaller ids.

        Pages are visited from the nearest on.  A distance is computed only if
        the stored distances to the parent leave an entry within reach.
        """
        q = np.append(query, 0.0)
        square = float(q @ q) + self.reach
        slack = 1e-9 * square + 1e-9
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        limit = np.inf  # distance of the k-th best so far
        waiting = [(0.0, 0, float(np.linalg.norm(q - self.root[1])), self.root[0])]
        while waiting:
            nearest, _, to_centre, number = heapq.heappop(waiting)
            if nearest > limit:
                break
            leaf, items, points, radii, parents = self.pages[number]
            gap = np.abs(to_centre - parents)
            if leaf:
                rows = items[gap <= limit]
                ids = np.concatenate([best_ids, self.ids[rows]])
                scores = np.concatenate([best, self.vectors[rows] @ query])
                others = ids != own_id
                ids, scores = ids[others], scores[others]
                order = np.lexsort((ids, -scores))[:k]
                best_ids, best = ids[order], scores[order]
                if len(best) == k:
                    limit = np.sqrt(max(0.0, square - 2 * best[-1]) + slack)
                continue
            open_ = np.flatnonzero(gap - radii <= limit)
            away = np.linalg.norm(points[open_] - q, axis=1)
            for i, d in zip(open_, away, strict=True):
                if d - radii[i] <= limit:
                    heapq.heappush(waiting, (max(0.0, d - radii[i]), int(items[i]), float(d), int(items[i])))
        return best_ids, best
