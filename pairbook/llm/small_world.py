"""A hierarchical navigable small-world graph in flat arrays.

Nodes are numbered in random order, and layer k holds the first 1/16**k of them,
so a layer is one array with a row of neighbours for each node. A search walks
from the top layer down, always on from the best nodes it has seen. Many searches
run side by side, which lets numpy do the work of each step at once.
"""

from __future__ import annotations

import numpy as np

LINKS = 16  # neighbours that a new node chooses; it may have twice as many
SHRINK = 16  # nodes of a layer for one of the next
BUILD_WIDTH = 100  # nodes that a search keeps while the graph grows
AT_ONCE = 4  # nodes that a search expands in one step
SEEN_CELLS = 1 << 25  # cells that note which search has seen which node


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


class SmallWorld:
    """Finds the vectors with the largest inner products with others.

    Vectors get one more coordinate that makes them equally long; then the
    largest inner product is also the smallest distance.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        squares = _products(vectors, vectors)
        rest = np.sqrt(np.maximum(squares.max(initial=0.0) - squares, 0))
        self.vectors = np.column_stack([vectors, rest]).astype(np.float32)
        self.layers: list[np.ndarray] = []  # from the top layer down
        if layers is not None:
            self.layers = layers
            return
        sizes = [len(vectors)]
        while sizes[-1] > BUILD_WIDTH:
            sizes.append(sizes[-1] // SHRINK)
        for size in reversed(sizes):
            self._add_layer(size)

    def _add_layer(self, size: int) -> None:
        done = len(self.layers[-1]) if self.layers else 0
        links = np.full((size, 2 * LINKS), -1, dtype=np.int32)
        if done:  # nodes that the layer above has too know their neighbours from there
            links[:done] = self.layers[-1]
        self.layers.append(links)
        while done < size:
            new = np.arange(done, min(size, done + max(BUILD_WIDTH, min(done, 1024))))
            own = self.vectors[new]
            ids, scores = self._found(own, BUILD_WIDTH, done)
            # The new nodes may be each other's neighbours too.
            among = own @ own.T
            np.fill_diagonal(among, -np.inf)
            near = np.argsort(-among, axis=1)[:, :BUILD_WIDTH // 2]
            mutual = np.take_along_axis(among, near, 1)
            near = np.where(np.isfinite(mutual), near + done, -1)
            chosen = self._diverse(np.hstack([ids, near]), np.hstack([scores, mutual]), LINKS)
            links[new, :LINKS] = chosen
            self._link_back(links, new, chosen)
            done = new[-1] + 1

    def _found(self, queries: np.ndarray, width: int, done: int) -> tuple[np.ndarray, np.ndarray]:
        if not done:
            nothing = np.zeros((len(queries), 0))
            return nothing.astype(np.int64), nothing
        return self._search(queries, width)

    def _diverse(self, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """`count` neighbours out of the candidates in each row, rather in different directions than all on one side.

        A candidate that is nearer to a chosen one than to the node itself only
        fills a place that is left.
        """
        order = np.argsort(-scores, axis=1)[:, : 4 * LINKS]
        ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
        valid = np.isfinite(scores)
        own = self.vectors[ids]
        between = own @ own.transpose(0, 2, 1)
        chosen = np.zeros(ids.shape, dtype=bool)
        for k in range(ids.shape[1]):
            beside = (chosen[:, :k] & (between[:, k, :k] > scores[:, k, None])).any(axis=1)
            chosen[:, k] = valid[:, k] & ~beside & (chosen[:, :k].sum(axis=1) < count)
        order = np.argsort(np.where(chosen, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :count]
        ids = np.where(np.take_along_axis(valid, order, 1), np.take_along_axis(ids, order, 1), -1)
        return np.pad(ids, ((0, 0), (0, count - ids.shape[1])), constant_values=-1)

    def _link_back(self, links: np.ndarray, new: np.ndarray, chosen: np.ndarray) -> None:
        """Make `new` neighbours of those they chose; of too many, the node keeps the better ones."""
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        score = _products(self.vectors[source], self.vectors[target])
        order = np.lexsort((-score, target))
        source, target, score = source[order], target[order], score[order]
        nodes, start, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(target.size) - np.repeat(start, count)
        row, width = np.repeat(np.arange(nodes.size), count), links.shape[1]
        source, score, row, place = (x[place < width] for x in (source, score, row, place))
        ids, scores = np.full((nodes.size, 2 * width), -1, dtype=np.int64), np.full((nodes.size, 2 * width), -np.inf)
        ids[:, :width] = links[nodes]
        at, column = np.nonzero(ids[:, :width] >= 0)
        scores[at, column] = _products(self.vectors[nodes[at]], self.vectors[ids[at, column]])
        known = (ids[row, :width] == source[:, None]).any(axis=1)
        ids[row[~known], width + place[~known]], scores[row[~known], width + place[~known]] = source[~known], score[~known]
        crowded = np.isfinite(scores).sum(axis=1) > width
        order = np.argsort(-scores[~crowded], axis=1)[:, :width]
        links[nodes[~crowded]] = np.take_along_axis(ids[~crowded], order, 1)
        if crowded.any():
            links[nodes[crowded]] = self._diverse(ids[crowded], scores[crowded], width)

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to `width` near nodes for each query, nearest first (-1 where there are fewer), and their inner products."""
        if not self.vectors.size:
            return np.full((len(queries), 0), -1), np.zeros((len(queries), 0))
        return self._search(np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32), width)

    def _search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        ids, scores = np.empty((len(queries), width), dtype=np.int64), np.empty((len(queries), width))
        block = max(1, SEEN_CELLS // len(self.layers[-1]))
        for start in range(0, len(queries), block):
            own = queries[start : start + block]
            entry, best = np.zeros((len(own), 1), dtype=np.int64), own @ self.vectors[:1].T
            for links in self.layers:
                last = links is self.layers[-1]
                entry, best = self._walk(links, own, entry, best, width if last else AT_ONCE)
            ids[start : start + block], scores[start : start + block] = entry, best
        return ids, scores

    def _walk(
        self, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, best: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """From the nodes `entry`, go on to the neighbours of the best nodes until `width` nodes have no better ones."""
        count = len(queries)
        ids, scores = np.full((count, width), -1, dtype=np.int64), np.full((count, width), -np.inf)
        ids[:, : entry.shape[1]], scores[:, : entry.shape[1]] = entry, best
        waiting = np.isfinite(scores)
        seen = np.zeros((count, len(links)), dtype=np.int32)
        row, column = np.nonzero(waiting)
        seen[row, ids[row, column]] = 1
        active = np.arange(count)
        while active.size:
            going = waiting[active]
            going &= np.cumsum(going, axis=1) <= AT_ONCE
            row, column = np.nonzero(going)
            waiting[active[row], column] = False
            nodes = links[ids[active[row], column]]
            row = np.repeat(row, links.shape[1])[nodes.ravel() >= 0]
            nodes = nodes[nodes >= 0]
            fresh = seen[active[row], nodes] == 0
            row, nodes = row[fresh], nodes[fresh]
            # Where a node comes up twice in one step, the last one stays.
            number = np.arange(1, nodes.size + 1, dtype=np.int32)
            seen[active[row], nodes] = number
            once = seen[active[row], nodes] == number
            row, nodes = row[once], nodes[once]
            score = _products(queries[active[row]], self.vectors[nodes])
            better = score > scores[active[row], -1]
            row, nodes, score = row[better], nodes[better], score[better]
            if row.size:
                found = np.bincount(row, minlength=active.size)
                place = np.arange(row.size) - np.repeat(np.cumsum(found) - found, found)
                more = np.full((active.size, found.max()), -1, dtype=np.int64), np.full((active.size, found.max()), -np.inf)
                more[0][row, place], more[1][row, place] = nodes, score
                all_scores = np.hstack([scores[active], more[1]])
                order = np.argsort(-all_scores, axis=1, kind="stable")[:, :width]
                scores[active] = np.take_along_axis(all_scores, order, 1)
                ids[active] = np.take_along_axis(np.hstack([ids[active], more[0]]), order, 1)
                open_now = np.hstack([waiting[active], np.isfinite(more[1])])
                waiting[active] = np.take_along_axis(open_now, order, 1)
            active = active[waiting[active].any(axis=1)]
        return ids, scores
