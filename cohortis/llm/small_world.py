"""Hierarchical navigable small-world graphs over unit vectors, in numpy.

A graph has levels: the lowest holds all vectors, each higher one a fraction
of the one below.  A search walks from the top down, always towards the query,
and keeps a beam of the best vectors it has met.  All queries of a block walk
in step, so that each step is a few array operations.
"""

from __future__ import annotations

import numpy as np

NONE = -1


class SmallWorld:
    """An index of the rows of ``vectors``, which have length 1."""

    def __init__(self, vectors: np.ndarray, links: int = 8, beam: int = 24, seed: int = 1):
        self.vectors, self.links, self.beam = np.ascontiguousarray(vectors, np.float32), links, beam
        order = np.random.default_rng(seed).permutation(len(vectors))
        sizes = [len(vectors)]
        while sizes[-1] > 8 * links:
            sizes.append(sizes[-1] // (2 * links))
        self.top = int(order[0]) if len(order) else 0
        self.levels: list[np.ndarray] = []  # neighbours of every vector, top level first
        for size in sizes[::-1]:
            self._add_level(order[:size])

    def __getstate__(self) -> dict:
        """The graph without its vectors, which its owner has; of each level only the members' rows."""
        members = [np.flatnonzero((graph != NONE).any(1)) for graph in self.levels]
        return self.__dict__ | {"vectors": None, "levels": [(len(g), m, g[m]) for g, m in zip(self.levels, members)]}

    def __setstate__(self, state: dict) -> None:
        packed = state["levels"]
        self.__dict__ = state | {"levels": [np.full((size, 2 * state["links"]), NONE, np.int32) for size, _, _ in packed]}
        for graph, (_, members, rows) in zip(self.levels, packed):
            graph[members] = rows

    def _add_level(self, members: np.ndarray) -> None:
        """Links ``members``, whose first are those of the level above, in growing batches."""
        graph = np.full((len(self.vectors), 2 * self.links), NONE, np.int32)
        entry = self._descend(self.vectors[members], self.levels, members[0])
        self.levels.append(graph)
        done = 0
        while done < len(members):
            batch = members[done : done + max(8 * self.links, min(done, 512))]
            near = self.vectors[batch] @ self.vectors[batch].T
            np.fill_diagonal(near, -np.inf)
            keep = min(self.beam, len(batch))
            inside = np.argpartition(-near, keep - 1, axis=1)[:, :keep]
            found, score = batch[inside], np.take_along_axis(near, inside, 1)
            if done:
                start = entry[done : done + len(batch)]
                # An entry that is not linked yet gives way to the level's first vector.
                start = np.where(np.isin(start, members[:done]), start, members[0])
                ids, sims = search(self.vectors, graph, self.vectors[batch], start, self.beam)
                found, score = np.concatenate([found, ids], 1), np.concatenate([score, sims], 1)
            self._link(graph, batch, found, score)
            done += len(batch)

    def _link(self, graph: np.ndarray, batch: np.ndarray, found: np.ndarray, score: np.ndarray) -> None:
        chosen = self._spread(found, score, self.links)
        graph[batch, : self.links] = chosen
        rows, columns = np.nonzero(chosen != NONE)
        targets, sources = chosen[rows, columns], batch[rows]
        order = np.argsort(targets, kind="stable")
        targets, sources = targets[order], sources[order]
        nodes, first, number = np.unique(targets, return_index=True, return_counts=True)
        # Each linked vector chooses anew among its neighbours and those that now point to it.
        wide = np.full((len(nodes), 2 * self.links + number.max(initial=0)), NONE, np.int32)
        wide[:, : 2 * self.links] = graph[nodes]
        wide[np.repeat(np.arange(len(nodes)), number), 2 * self.links + np.arange(len(sources)) - np.repeat(first, number)] = sources
        for at in range(0, len(nodes), 256):
            part = wide[at : at + 256]
            sims = np.einsum("nkd,nd->nk", self.vectors[part], self.vectors[nodes[at : at + 256]])
            sims[part == NONE] = -np.inf
            graph[nodes[at : at + 256]] = self._spread(part, sims, 2 * self.links)

    def _spread(self, found: np.ndarray, score: np.ndarray, most: int) -> np.ndarray:
        """Up to ``most`` of the ``found`` in each row: first those nearer to the row's vector than to any taken before."""
        order = np.argsort(-score, axis=1, kind="stable")[:, : 4 * most]
        found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
        points = self.vectors[found]
        between = np.einsum("nad,nbd->nab", points, points)
        usable = np.isfinite(score)
        taken = np.zeros(found.shape, bool)
        for k in range(found.shape[1]):
            blocked = (taken & (between[:, k] > score[:, k : k + 1])).any(1)
            copy = (found[:, :k] == found[:, k : k + 1]).any(1)
            usable[:, k] &= ~copy
            taken[:, k] = usable[:, k] & ~blocked & (taken.sum(1) < most)
        rank = np.argsort(np.where(taken, 0, np.where(usable, 1, 2)), axis=1, kind="stable")[:, :most]
        result = np.where(np.take_along_axis(usable, rank, 1), np.take_along_axis(found, rank, 1), NONE)
        return np.pad(result, ((0, 0), (0, most - result.shape[1])), constant_values=NONE).astype(np.int32)

    def query(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of up to ``beam`` vectors near each query, best first; id -1 where there are fewer."""
        return search(self.vectors, self.levels[-1], queries, self._descend(queries, self.levels[:-1], self.top), beam)

    def _descend(self, queries: np.ndarray, levels: list[np.ndarray], first: int) -> np.ndarray:
        """The best vector for each query that a narrow beam finds on ``levels``, from ``first`` on."""
        at = np.full(len(queries), first)
        for graph in levels:
            for i in range(0, len(at), 512):
                at[i : i + 512] = search(self.vectors, graph, queries[i : i + 512], at[i : i + 512], 4)[0][:, 0]
        return at


def search(vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int):
    """Walks one level from ``start``: widens each query's beam at its best unvisited vector until none is left."""
    n = len(queries)
    ids = np.full((n, beam), NONE, np.int64)
    sims = np.full((n, beam), -np.inf, np.float32)
    fresh = np.zeros((n, beam), bool)
    seen = np.zeros((n, len(vectors)), bool)
    ids[:, 0], fresh[:, 0], seen[np.arange(n), start] = start, True, True
    sims[:, 0] = np.einsum("nd,nd->n", vectors[start], queries)
    active = np.arange(n)
    while len(active):
        best = np.where(fresh[active], sims[active], -np.inf).argmax(1)
        fresh[active, best] = False
        near = graph[ids[active, best]]
        new = (near != NONE) & ~seen[active[:, None], near]
        row, column = np.nonzero(new)
        met = near[row, column]
        seen[active[row], met] = True
        score = np.full(near.shape, -np.inf, np.float32)
        score[row, column] = np.einsum("nd,nd->n", vectors[met], queries[active[row]])
        all_ids = np.concatenate([ids[active], near], 1)
        all_sims = np.concatenate([sims[active], score], 1)
        all_fresh = np.concatenate([fresh[active], new], 1)
        keep = np.argpartition(-all_sims, beam - 1, axis=1)[:, :beam]
        ids[active] = np.take_along_axis(all_ids, keep, 1)
        sims[active] = np.take_along_axis(all_sims, keep, 1)
        fresh[active] = np.take_along_axis(all_fresh, keep, 1) & np.isfinite(sims[active])
        active = active[fresh[active].any(1)]
    order = np.argsort(-sims, axis=1, kind="stable")
    ids, sims = np.take_along_axis(ids, order, 1), np.take_along_axis(sims, order, 1)
    return np.where(np.isfinite(sims), ids, NONE), sims
