"""Deficit round-robin scheduling over token queues, resumable at any window."""

from collections.abc import Iterator, Sequence

import numpy as np

from examlake.llm.arrays import start_offsets
from examlake.shipping import register_module_by_value

register_module_by_value(__name__)


class WeightedRoundRobin:
    """Schedules how many tokens each queue contributes to each window.

    Each round distributes one window's worth of credit, by weight, among the non-empty queues. Queues
    are served in turn, each contributing as many whole tokens as its credit covers. Unused credit
    carries over as its deficit. The credit for any round can be computed directly, so a task can start
    at any window with exactly the deficits that the earlier windows would have left.
    """

    def __init__(self, sizes: Sequence[int], weights: Sequence[float], window: int):
        self._sizes = np.array(sizes, np.int64)
        self._weights = np.array(weights, float)
        if window < 1 or not (self._weights > 0).all():
            raise ValueError(
                "The window and the weight of every source must be positive."
            )
        self._window = window
        self.n_windows = -(-int(self._sizes.sum()) // window)
        # Compute the level (credit per unit of weight) at which each queue is exhausted.
        order = np.argsort(self._sizes / self._weights)
        levels = (self._sizes / self._weights)[order]
        remaining_weight = start_offsets(self._weights[order][::-1])[::-1]
        total_credit = np.maximum.accumulate(
            np.cumsum(self._sizes[order]) + levels * remaining_weight
        )
        self._levels = np.append(0, levels)
        self._given = np.append(0, total_credit)

    def served_before(self, window: int) -> np.ndarray:
        """Return the number of tokens consumed from each queue before the given window index."""
        return self._fill(self._credit(window), window)

    def shares_from(self, first_window: int) -> Iterator[np.ndarray]:
        """Yield the per-queue token counts for each window, starting at ``first_window``."""
        served = self.served_before(first_window)
        for window in range(first_window, self.n_windows):
            previously_served = served
            served = self._fill(served, window + 1)
            yield served - previously_served

    def _fill(self, served: np.ndarray, n_windows: int) -> np.ndarray:
        """Serve the queues in turn until ``n_windows`` windows are full or all queues are exhausted."""
        target_tokens = min(n_windows * self._window, self._sizes.sum())
        n_rounds = n_windows
        while (remaining := target_tokens - served.sum()) > 0:
            deficits = np.maximum(self._credit(n_rounds) - served, 0)
            served = served + np.minimum(
                np.maximum(remaining - start_offsets(deficits), 0), deficits
            )
            n_rounds += 1
        return served

    def _credit(self, n_rounds: int) -> np.ndarray:
        """Return each queue's cumulative credit after ``n_rounds`` rounds, in whole tokens."""
        if n_rounds >= self.n_windows:
            return self._sizes
        level = np.interp(n_rounds * self._window, self._given, self._levels)
        return np.minimum(self._weights * level + 1e-9, self._sizes).astype(np.int64)
