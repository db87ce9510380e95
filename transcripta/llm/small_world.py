"""A hierarchical navigable small-world graph over unit vectors, searched many queries at a time."""

from __future__ import annotations

import numpy as np

from transcripta.llm.words import ragged

NONE = -1


class SmallWorld:
    """Links of each point to near and varied others, on layers of which each holds fewer points.

    Points enter from the top layer down, in batches: a batch searches the
    graph as it stands and its own members, links to the best of them, and the
    points found link back.
    """

    def __init__(self, vectors: np.ndarray, links: int = 12, breadth: int = 40, seed: int = 5):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        n = len(vectors)
        draw = np.random.default_rng(seed).random(n)
        levels = np.minimum((-np.log1p(-draw) / np.log(links)).astype(int), 6)
        order = np.argsort(-levels, kind="stable")
        self.entry, top = int(order[0]), int(levels[order[0]])
        self.starts = order[: max(1, int((levels > 0).sum()))]  # the points of all upper layers
        self.layers = [np.full((n, links * (1 if layer else 2)), NONE, np.int32) for layer in range(top + 1)]
        done = 1
        while done < n:
            level = int(levels[order[done]])
            same = int(np.searchsorted(-levels[order], -level, "right"))
            batch = order[done : min(same, done + min(done, 512))]
            near = self._descend(self.vectors[batch], top, level)
            for layer in range(level, -1, -1):
                found, _ = self._beam(self.vectors[batch], near, layer, breadth)
                self._link(batch, found, layer)
                near = found[:, :1]
            done += len(batch)
        self._connect(breadth)
        self.first_back, self.back = self._back_links()
        del self.layers[1:]  # searches start at the points of these, not at their links

    def _back_links(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each point's entries begin among the points that link to it without a link back, and these points."""
        links, n = self.layers[0], len(self.vectors)
        point, near = np.repeat(np.arange(n), links.shape[1]), links.ravel().astype(np.int64)
        point, near = point[near != NONE], near[near != NONE]
        near, point = np.divmod(np.setdiff1d(near * n + point, point * n + near), n)
        return np.searchsorted(near, np.arange(n + 1)), point.astype(np.int32)

    def _connect(self, breadth: int) -> None:
        """Add links until every point can be reached from the entry."""
        while True:
            reached = np.zeros(len(self.vectors) + 1, bool)
            reached[[self.entry, NONE]] = True
            edge = np.array([self.entry])
            while len(edge):
                near = np.unique(self.layers[0][edge])
                edge = near[~reached[near]]
                reached[edge] = True
            lost = np.flatnonzero(~reached)[:512]
            if not len(lost):
                return
            near = self._beam(self.vectors[lost], np.full((len(lost), 1), self.entry), 0, breadth)[0][:, 0]
            more = np.full((len(self.vectors), 1), NONE, np.int32)
            more[near, 0] = lost
            self.layers[0] = np.concatenate([self.layers[0], more], 1)

    @classmethod
    def restore(cls, vectors: np.ndarray, state: dict) -> SmallWorld:
        """The graph over ``vectors`` whose other ``vars`` are given."""
        graph = cls.__new__(cls)
        vars(graph).update(state, vectors=np.ascontiguousarray(vectors, np.float32))
        return graph

    def _descend(self, queries: np.ndarray, top: int, level: int) -> np.ndarray:
        near = np.full((len(queries), 1), self.entry)
        for layer in range(top, level, -1):
            near = self._beam(queries, near, layer, 2)[0][:, :1]
        return near

    def _beam(self, queries: np.ndarray, near: np.ndarray, layer: int, breadth: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``breadth`` best points met from ``near``, best first, and their cosines; NONE where fewer were met."""
        links, rows = self.layers[layer], np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(self.vectors) + 1), bool)  # the last column stands for NONE
        seen[:, NONE] = True
        seen[rows, near] = True
        ids = np.full((len(queries), breadth), NONE, np.int64)
        score = np.full(ids.shape, -2, np.float32)
        ids[:, :1] = near
        score[:, :1] = (self.vectors[near[:, 0]] * queries).sum(1)[:, None]
        fresh = ids != NONE
        active = np.arange(len(queries))
        while len(active):
            first = np.argsort(~fresh[active], axis=1, kind="stable")[:, :4]  # the best not yet followed
            follow = np.where(np.take_along_axis(fresh[active], first, 1), np.take_along_axis(ids[active], first, 1), NONE)
            fresh[active[:, None], first] = False
            new = np.where(follow[:, :, None] == NONE, NONE, links[follow]).reshape(len(active), -1)
            new = np.sort(new, 1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = NONE
            new[seen[active[:, None], new]] = NONE
            seen[active[:, None], new] = True
            new = -np.sort(-new, 1)[:, : max(1, int((new != NONE).sum(1).max()))]
            cosine = np.matmul(self.vectors[new], queries[active][:, :, None])[:, :, 0]
            cosine[new == NONE] = -2
            both = np.concatenate([score[active], cosine], 1)
            best = np.argsort(-both, 1, kind="stable")[:, :breadth]
            score[active] = np.take_along_axis(both, best, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], new], 1), best, 1)
            fresh[active] = np.take_along_axis(np.concatenate([fresh[active], new != NONE], 1), best, 1)
            active = active[fresh[active].any(1)]
        return ids, score

    def _varied(self, points: np.ndarray, others: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of the candidates of each point: first those nearer to it than to any one taken before."""
        vectors = self.vectors[others]
        cosine = np.matmul(vectors, self.vectors[points][:, :, None])[:, :, 0]
        cosine[others == NONE] = -2
        order = np.argsort(-cosine, 1, kind="stable")
        others, cosine = np.take_along_axis(others, order, 1), np.take_along_axis(cosine, order, 1)
        vectors = self.vectors[others]
        between = np.matmul(vectors, vectors.transpose(0, 2, 1))
        taken = np.zeros(others.shape, bool)
        for i in range(others.shape[1]):
            taken[:, i] = (others[:, i] != NONE) & ~((between[:, i] > cosine[:, i : i + 1]) & taken).any(1)
        order = np.argsort(np.where(others == NONE, 2, ~taken), 1, kind="stable")[:, :most]
        return np.take_along_axis(others, order, 1)

    def _link(self, batch: np.ndarray, found: np.ndarray, layer: int) -> None:
        links = self.layers[layer]
        inside = self.vectors[batch] @ self.vectors[batch].T
        np.fill_diagonal(inside, -2)
        own = np.argsort(-inside, 1)[:, : min(16, len(batch) - 1)]
        chosen = self._varied(batch, np.concatenate([found, batch[own]], 1), links.shape[1] // 2 if layer == 0 else links.shape[1])
        links[batch, : chosen.shape[1]] = chosen
        to, back = chosen.ravel(), np.repeat(batch, chosen.shape[1])
        to, back = to[to != NONE], back[to != NONE]
        order = np.lexsort((-(self.vectors[to] * self.vectors[back]).sum(1), to))
        to, back = to[order], back[order]
        points, first, counts = np.unique(to, return_index=True, return_counts=True)
        place = np.arange(len(to)) - np.repeat(first, counts)
        more = np.full((len(points), min(24, int(counts.max()))), NONE)
        fits = place < more.shape[1]
        more[np.repeat(np.arange(len(points)), counts)[fits], place[fits]] = back[fits]
        for low in range(0, len(points), 1024):
            part = points[low : low + 1024]
            old = links[part]
            new = more[low : low + 1024]
            new = np.where((new[:, :, None] == old[:, None, :]).any(2), NONE, new)
            links[part] = self._varied(part, np.concatenate([old, new], 1), links.shape[1])

    def search(self, queries: np.ndarray, least: float, breadth: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, point) pairs of cosine ``least`` or more.

        A query starts at the nearest of all points of the upper layers, so that
        a dense group with few links from outside is not missed.  The beam finds
        the first of its points; from there the search spreads to
        linked points that are as near, so a query in a dense group costs in
        proportion to what it finds.
        """
        found = []
        size = max(1, min(512, (1 << 25) // len(self.vectors), (1 << 21) // breadth))
        starts = self.vectors[self.starts].T
        for low in range(0, len(queries), size):
            part = queries[low : low + size]
            near = self.starts[(part @ starts).argmax(1)][:, None]
            ids, score = self._beam(part, near, 0, min(breadth, len(self.vectors)))
            row, column = np.nonzero(score >= least)
            found += [(rows + low, points) for rows, points in self._spread(part, row, ids[row, column], least)]
        query, point = (np.concatenate([f[side] for f in found]) for side in (0, 1))
        return query, point

    def _spread(self, queries: np.ndarray, row: np.ndarray, point: np.ndarray, least: float) -> list[tuple[np.ndarray, np.ndarray]]:
        """The given (row of ``queries``, point) pairs and all that links lead to from them through points as near.

        Links count in both directions here: in a dense group some points have
        dropped the links to others, which would never be reached.
        """
        links, width = self.layers[0], len(self.vectors) + 1
        seen = np.zeros((len(queries), width), bool)  # the last column stands for NONE
        seen[:, NONE] = True
        seen[row, point] = True
        found, step = [(row, point)], 1 << 14
        while len(row):
            further = []
            for low in range(0, len(row), step):
                at, rows = point[low : low + step], row[low : low + step]
                back = self.first_back[at + 1] - self.first_back[at]
                points = np.concatenate([links[at].ravel(), self.back[ragged(self.first_back[at], back)]])
                rows = np.concatenate([np.repeat(rows, links.shape[1]), np.repeat(rows, back)])
                fresh = ~seen[rows, points]
                rows, points = np.divmod(np.unique(rows[fresh] * width + points[fresh]), width)
                seen[rows, points] = True
                near = np.einsum("ij,ij->i", self.vectors[points], queries[rows]) >= least
                further.append((rows[near], points[near]))
            row, point = (np.concatenate([f[side] for f in further]) for side in (0, 1))
            found.append((row, point))
        return found
