"""An M-tree (Ciaccia, Patella and Zezula, 1997) for exact inner-product search in one shard of integer vectors.

The inner product is not a metric, so each stored vector is augmented with one component that raises its norm to the
maximum norm, M. Queries are padded with a zero. The squared distance between a query and a vector is then
|q|^2 + M^2 - 2 q.x, so the nearest neighbours are the vectors with the highest scores.
"""

import math

import numpy as np

NO_ROW = -1
NO_SCORE = -np.iinfo(np.int64).max

# Scores are exact but distances have rounding error, so every bound is relaxed by this fraction of the vectors' scale.
_ROUNDING_TOLERANCE = 1e-6


class MetricTree:
    """An M-tree with at most ``page_size`` entries per page, stored as matrices with one row per page (root first).

    Each entry holds a vector index (``rows``) and that vector's distance to the page's routing vector. Entries of
    internal pages also hold a child page and the covering radius of its subtree. ``computed`` counts the inner
    products evaluated across all searches.
    """

    def __init__(self, vectors: np.ndarray, page_size: int = 64):
        self.vectors, self.computed = vectors, 0
        squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        self.largest_square = squared_norms.max()
        points = np.column_stack(
            [vectors, np.sqrt(self.largest_square - squared_norms)]
        )
        pages = _bulk_load(points, page_size)
        self.rows, self.children = np.full((2, len(pages), page_size), NO_ROW)
        self.parent_distances, self.radii = np.zeros((2, len(pages), page_size))
        for page_id, page in enumerate(pages):
            for matrix, values in zip(
                (self.rows, self.parent_distances, self.children, self.radii), page
            ):
                matrix[page_id, : len(values)] = values

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_rows: np.ndarray,
        to_beat: np.ndarray | int = NO_SCORE,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and scores for each query, skipping its entry in ``excluded_rows``.

        Runs a best-first search vectorised across queries: each query has its own priority queue and always visits
        the page with the smallest lower bound. Only scores above a query's ``to_beat`` qualify, so results from other
        trees prune this one from the first step. Ties go to the lower row index, and missing results are padded with
        ``NO_ROW`` and ``NO_SCORE``.
        """
        best_rows = np.full((len(queries), k), NO_ROW)
        best_scores = np.full((len(queries), k), NO_SCORE)
        scale = np.square(queries, dtype=np.float64).sum(axis=1) + self.largest_square
        queue = np.full((len(queries), len(self.rows)), np.inf)
        queue[:, 0], router_distances = 0, np.zeros_like(queue)
        all_query_ids = np.arange(len(queries))
        to_beat = np.broadcast_to(to_beat, len(queries))

        def score_to_distance(query_ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(scale[query_ids] - 2.0 * scores, 0))

        def compute_search_radius(
            query_ids: np.ndarray, scores: np.ndarray
        ) -> np.ndarray:
            return score_to_distance(query_ids, scores) + _ROUNDING_TOLERANCE * np.sqrt(
                scale[query_ids]
            )

        search_radius = compute_search_radius(all_query_ids, to_beat)
        while True:
            pages = queue.argmin(axis=1)
            active = np.flatnonzero(queue[all_query_ids, pages] <= search_radius)
            if not len(active):
                return best_rows, best_scores
            pages = pages[active]
            queue[active, pages] = np.inf
            # Prune entries with the triangle inequality on stored distances before computing any inner products.
            lower_bound = (
                np.abs(
                    router_distances[active, pages, None] - self.parent_distances[pages]
                )
                - self.radii[pages]
            )
            active_idx, slots = np.nonzero(
                (lower_bound <= search_radius[active, None])
                & (self.rows[pages] != NO_ROW)
            )
            query_ids, pages = active[active_idx], pages[active_idx]
            rows = self.rows[pages, slots]
            children = self.children[pages, slots]
            scores = np.einsum(
                "ij,ij->i",
                queries.take(query_ids, axis=0),
                self.vectors.take(rows, axis=0),
            )
            self.computed += len(scores)

            internal = np.flatnonzero(children != NO_ROW)
            router_distances[query_ids[internal], children[internal]] = distances = (
                score_to_distance(query_ids[internal], scores[internal])
            )
            queue[query_ids[internal], children[internal]] = (
                distances - self.radii[pages[internal], slots[internal]]
            )

            meets_threshold = (scores > to_beat[query_ids]) & (
                scores >= best_scores[query_ids, -1]
            )
            candidates = np.flatnonzero(
                meets_threshold
                & (children == NO_ROW)
                & (rows != excluded_rows[query_ids])
            )
            if len(candidates):
                updated_ids = _admit(
                    best_rows,
                    best_scores,
                    query_ids[candidates],
                    rows[candidates],
                    scores[candidates],
                )
                filled_ids = updated_ids[best_rows[updated_ids, -1] != NO_ROW]
                search_radius[filled_ids] = compute_search_radius(
                    filled_ids, best_scores[filled_ids, -1]
                )


def _bulk_load(points: np.ndarray, page_size: int) -> list[tuple]:
    """Build pages top-down by sampling routing points and assigning every other point to the nearest one."""
    rng, pages = np.random.default_rng(0), []
    queue = [(np.arange(len(points)), np.zeros(len(points)))]
    for members, parent_distances in queue:
        if len(members) <= page_size:
            pages.append((members, parent_distances))
            continue
        routers = rng.choice(
            len(members),
            min(page_size, 2 * math.ceil(len(members) / page_size)),
            replace=False,
        )
        # All norms are equal, so the highest inner product is the nearest. Jitter spreads duplicates across routers.
        similarity = points[members] @ points[members[routers]].T
        nearest = (
            similarity + rng.random(similarity.shape) * (similarity.max() + 1) * 1e-9
        ).argmax(axis=1)
        nearest[routers] = np.arange(len(routers))
        distances = np.linalg.norm(
            points[members] - points[members[routers[nearest]]], axis=1
        )
        subtrees = [
            (members[nearest == slot], distances[nearest == slot])
            for slot in range(len(routers))
        ]
        children = np.arange(len(subtrees)) + len(queue)
        pages.append(
            (
                members[routers],
                parent_distances[routers],
                children,
                [dists.max() for _, dists in subtrees],
            )
        )
        queue.extend(subtrees)
    return pages


def _admit(
    best_rows, best_scores, query_ids: np.ndarray, rows: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Merge new results into each query's sorted top-k list in place, and return the affected query indices."""
    updated_ids = np.unique(query_ids)
    k = best_rows.shape[1]
    query_ids = np.concatenate([np.repeat(updated_ids, k), query_ids])
    rows = np.concatenate([best_rows[updated_ids].ravel(), rows])
    scores = np.concatenate([best_scores[updated_ids].ravel(), scores])
    order = np.lexsort((rows, -scores, query_ids))
    top_k = order[
        np.searchsorted(query_ids[order], updated_ids)[:, None] + np.arange(k)
    ]
    best_rows[updated_ids], best_scores[updated_ids] = rows[top_k], scores[top_k]
    return updated_ids
