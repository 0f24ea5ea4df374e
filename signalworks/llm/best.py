"""The best rows of many queries, kept while tiles of scores pass by."""

from __future__ import annotations

import numpy as np

NO_ID = (1 << 63) - 1  # stands for a NULL id, which comes last among equal scores


class Best:
    """Of each query, the ``k`` highest scores seen so far; of equal scores, those with the smallest ids.

    Memory is bounded by the number of queries and one tile, however many rows pass by and
    however many of them tie.
    """

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.ids, self.scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.least = np.full(queries, -NO_ID - 1)  # lower scores can't enter any more

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in rows, each with the number of its query, its id and its score."""
        query, ids, scores = (np.concatenate(x) for x in ((self.query, query), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, ~scores, query))
        query = query[order]
        starts = np.flatnonzero(np.r_[True, query[1:] != query[:-1]]) if query.size else np.empty(0, np.int64)
        rank = np.arange(query.size) - np.repeat(starts, np.diff(np.r_[starts, query.size]))
        order, query, rank = order[rank < self.k], query[rank < self.k], rank[rank < self.k]
        self.query, self.ids, self.scores = query, ids[order], scores[order]
        last = rank == self.k - 1
        self.least[query[last]] = self.scores[last]
