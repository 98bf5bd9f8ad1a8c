"""Exact top-k search by inner product in a block-max inverted index (Ding and Suel, 2011).

Entries are partitioned into blocks of consecutive IDs. A term's postings within one block form a run, which stores
its maximum weight. These maxima give an upper bound on the score of any entry in the block, so blocks are scored in
descending order of upper bound, and the search stops when no remaining block can reach the top k.
"""

import numpy as np

from tillhouse.llm.arrays import changes, expand_ranges

BLOCK_ENTRIES = 32

_INITIAL_BLOCKS = 8


class BlockMaxIndex:
    """Index of (entry, term, positive weight) postings. Pruning works best when similar entries have adjacent IDs."""

    def __init__(
        self,
        entry_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        term_count: int,
    ):
        order = np.lexsort([entry_ids, terms])
        terms = terms[order]
        self._weights = weights[order]
        blocks, self._seats = np.divmod(entry_ids[order], BLOCK_ENTRIES)
        starts = np.flatnonzero(changes(terms, blocks))
        self._run_starts = np.append(starts, len(order))
        self._run_blocks = blocks[starts]
        self._run_maxima = np.maximum.reduceat(self._weights, starts)
        self._first_run = np.searchsorted(terms[starts], np.arange(term_count + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` entries that share a term with the query, and their scores. Ties go to the lower ID."""
        runs, range_ids = expand_ranges(
            self._first_run[terms], self._first_run[terms + 1]
        )
        blocks = self._run_blocks[runs]
        weights = weights[range_ids]
        upper_bounds = np.bincount(blocks, weights * self._run_maxima[runs])
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]

        top_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = _INITIAL_BLOCKS
        while pending.size:
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            batch_positions = np.full(len(upper_bounds), -1)
            batch_positions[batch] = np.arange(len(batch))
            run_indices = np.flatnonzero(batch_positions[blocks] >= 0)
            postings, range_ids = expand_ranges(
                self._run_starts[runs[run_indices]],
                self._run_starts[runs[run_indices] + 1],
            )
            slots = (
                batch_positions[blocks[run_indices]][range_ids] * BLOCK_ENTRIES
                + self._seats[postings]
            )
            batch_scores = np.bincount(
                slots, weights[run_indices][range_ids] * self._weights[postings]
            )

            slots = np.flatnonzero(
                batch_scores >= scores[-1] if len(top_ids) == k else batch_scores
            )
            top_ids = np.append(
                top_ids,
                batch[slots // BLOCK_ENTRIES] * BLOCK_ENTRIES + slots % BLOCK_ENTRIES,
            )
            scores = np.append(scores, batch_scores[slots])
            order = np.lexsort([top_ids, -scores])[:k]
            top_ids, scores = top_ids[order], scores[order]
            if len(top_ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return top_ids, scores
