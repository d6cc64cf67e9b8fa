"""Build and search the flat proximity graph of a single shard (Subramanya et al., "DiskANN", 2019)."""

import numpy as np

from walletkin.llm.embeddings.vectors import filter_pairs_by_cosine

# Prune points in batches small enough for their distances to fit in the CPU cache.
_PRUNE_BATCH_SIZE = 32


def robust_prune(points: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Return the out-neighbours of each unit vector, nearest first and padded with -1.

    For each point, repeatedly select the nearest remaining candidate and prune the candidates that are
    ``alpha`` times closer to that neighbour than to the point, since a search can reach them through it.
    """
    points = points.astype(np.float32)
    # Squared distances are scaled to at most 0.5, so adding 1 prunes a candidate without branching.
    distances = np.maximum(0.25 - 0.25 * points @ points.T, 0)
    np.fill_diagonal(distances, 0)
    prune_thresholds = alpha**2 * distances
    np.fill_diagonal(distances, 1)
    neighbours = np.full((len(points), degree), -1)
    for start in range(0, len(points), _PRUNE_BATCH_SIZE):
        batch_distances = distances[start : start + _PRUNE_BATCH_SIZE]
        rows = np.arange(len(batch_distances))
        for slot in range(degree):
            nearest = batch_distances.argmin(axis=1)
            neighbours[start + rows, slot] = np.where(
                batch_distances[rows, nearest] < 1, nearest, -1
            )
            batch_distances += prune_thresholds[nearest] <= batch_distances
    return neighbours


class ShardGraph:
    """Proximity graph over unit vectors. The edges ``(sources[i], targets[i])`` must be sorted by source."""

    def __init__(self, points: np.ndarray, sources: np.ndarray, targets: np.ndarray):
        self._points = points.astype(np.float32)
        self._medoid = (points @ points.mean(axis=0)).argmax()
        slots = np.arange(len(sources)) - np.searchsorted(sources, sources)
        # Pad unused slots with the medoid, which every search has already visited.
        self._outgoing = np.full((len(points), slots.max(initial=0) + 1), self._medoid)
        self._outgoing[sources, slots] = targets
        self._adjacent = np.zeros((len(points), len(points)), bool)
        self._adjacent[sources, targets] = self._adjacent[targets, sources] = True

    def greedy_search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Run a beam search from the medoid and return the top ``beam_width`` points per query, nearest first."""
        queries = queries.astype(np.float32)
        visited = np.zeros((len(queries), len(self._points)), bool)
        visited[:, self._medoid] = True
        beam = np.full((len(queries), beam_width), self._medoid)
        scores = np.full(beam.shape, -np.inf, np.float32)
        scores[:, 0] = queries @ self._points[self._medoid]
        unexpanded = np.isfinite(scores)
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            best_slots = unexpanded[active].argmax(axis=1)
            unexpanded[active, best_slots] = False
            neighbours = self._outgoing[beam[active, best_slots]]
            unvisited = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            similarities = np.where(
                unvisited,
                np.einsum("qnd,qd->qn", self._points[neighbours], queries[active]),
                -np.inf,
            )
            top_indices = np.argsort(
                -np.hstack([scores[active], similarities]), axis=1
            )[:, :beam_width]
            for state, new_values in (
                (beam, neighbours),
                (scores, similarities),
                (unexpanded, unvisited),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new_values]), top_indices, axis=1
                )
        return beam

    def expand_range(
        self, queries: np.ndarray, seeds: np.ndarray, min_similarity: float
    ) -> np.ndarray:
        """Return a mask of the points reachable from each query's ``seeds`` without falling below ``min_similarity``.

        Every point in range is expanded until no new points are found. Edges are traversed in both
        directions, because many points in a dense cluster have no incoming edges.
        """
        queries = queries.astype(np.float32)
        frontier = np.zeros((len(queries), len(self._points)), bool)
        np.put_along_axis(frontier, seeds, True, axis=1)
        visited = frontier.copy()
        in_range = np.zeros_like(frontier)
        while frontier.any():
            matches = filter_pairs_by_cosine(
                queries, self._points, frontier, min_similarity
            )
            in_range |= matches
            has_match = matches.any(axis=0)
            frontier = (
                matches[:, has_match].astype(np.float32)
                @ self._adjacent[has_match].astype(np.float32)
                > 0
            ) & ~visited
            visited |= frontier
        return in_range
