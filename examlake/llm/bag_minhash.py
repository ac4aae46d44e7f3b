"""BagMinHash signatures (Ertl, 2018) of the multisets of word shingles in a batch of texts.

Each occurrence of a shingle is one weight level, with its own rate-1 Poisson process seeded by the
shingle. Each point is assigned to a random signature slot, and each slot keeps its earliest point.
The probability that two texts match in a slot equals their weighted Jaccard similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from examlake.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_ngrams,
    hash_words,
    mix,
    parent_indices,
    spans,
    split_words,
    start_offsets,
)
from examlake.shipping import register_module_by_value

register_module_by_value(__name__)

# A slot stores its point's arrival time in the high bits and a random id in these low bits. Signatures
# compare only the id, since the low-order bits of a logarithm may differ across machines.
_ID_MASK = np.uint64(2**24 - 1)


class ShingleBags:
    """Shingle multisets of lowercased texts. A text shorter than ``shingle_words`` yields one shingle."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        words, word_counts = split_words(pc.utf8_lower(texts))
        shingles, self.sizes = hash_ngrams(
            hash_words(words), word_counts, shingle_words
        )
        bag_offsets = start_offsets(self.sizes)
        for bag in np.split(shingles, bag_offsets[1:]):
            bag.sort()
        is_first = np.append(True, shingles[1:] != shingles[:-1])
        is_first[bag_offsets] = True
        first_indices = np.flatnonzero(is_first)
        self.rows = parent_indices(self.sizes)[first_indices]
        self.shingles = shingles[first_indices]
        self.weights = np.diff(first_indices, append=len(shingles))

    def occurrences(self) -> np.ndarray:
        """Return a hash for each (shingle, occurrence number) pair, concatenated in text order.

        Intersecting two texts' hash sets is equivalent to intersecting their shingle multisets.
        """
        return (
            np.repeat(self.shingles, self.weights)
            + spans(0, self.weights).astype(np.uint64) * GOLDEN_RATIO_64
        )


class _Processes(NamedTuple):
    """Poisson processes spanning ``width`` levels each; the shingle's weight covers the lowest ``reach``."""

    row: np.ndarray
    reach: np.ndarray
    width: np.ndarray
    time: np.ndarray
    seed: np.ndarray

    def where(self, mask: np.ndarray) -> "_Processes":
        indices = np.flatnonzero(mask)
        return _Processes(*(column[indices] for column in self))


def compute_signatures(bags: ShingleBags, n_slots: int) -> np.ndarray:
    """Compute a signature of ``n_slots`` values for each text.

    Points are sampled only up to a time horizon by which all slots are likely to be filled. Texts with
    an empty slot are retried with twice the horizon, so the result does not depend on it.
    """
    slots = np.full((len(bags.sizes), n_slots), np.inf).view(np.uint64)
    horizon = n_slots * (np.log(n_slots) + 3) / bags.sizes
    is_incomplete = np.ones(len(horizon), bool)
    while is_incomplete.any():
        _update_slots(
            _split_to_levels(
                _init_root_processes(bags, is_incomplete[bags.rows]), horizon
            ),
            horizon,
            slots,
        )
        is_incomplete &= (slots | _ID_MASK).max(axis=1) >= horizon.view(np.uint64)
        horizon = 2 * horizon
    return slots & _ID_MASK


def _init_root_processes(bags: ShingleBags, mask: np.ndarray) -> _Processes:
    """Create a root process for each level range (1, 2, 3-4, 5-8, ...) that a shingle's weight overlaps."""
    weights = bags.weights[mask]
    n_roots = np.frexp(weights - 1)[1].astype(np.int64) + 1
    shingle_index = parent_indices(n_roots)
    level_offset = (1 << spans(0, n_roots)) >> 1
    width = np.maximum(level_offset, 1)
    seed = mix(bags.shingles[mask][shingle_index] + level_offset.astype(np.uint64))
    return _Processes(
        bags.rows[mask][shingle_index],
        weights[shingle_index] - level_offset,
        width,
        _exponential_wait_times(seed) / width,
        seed,
    )


def _split_to_levels(processes: _Processes, horizon: np.ndarray) -> _Processes:
    """Bisect processes down to single levels, pruning those above the weight or beyond the horizon.

    A random child inherits the parent's first point, and its sibling's first point arrives later. The
    cost of a high-weight shingle therefore scales with its number of early points, not its weight.
    """
    leaves = []
    while len(processes.row):
        is_active = (processes.reach > 0) & (processes.time < horizon[processes.row])
        leaves.append(processes.where(is_active & (processes.width == 1)))
        row, reach, width, time, seed = processes.where(
            is_active & (processes.width > 1)
        )
        half_width = width // 2
        child_seed = mix(seed + 1)
        sibling_seed = mix(seed + 2)
        child_offset = half_width * (mix(seed + 3) & 1).astype(np.int64)
        children = (
            (row, reach - child_offset, half_width, time, child_seed),
            (
                row,
                reach - (half_width - child_offset),
                half_width,
                time + _exponential_wait_times(sibling_seed) / half_width,
                sibling_seed,
            ),
        )
        processes = _Processes(*map(np.concatenate, zip(*children)))
    return _Processes(*map(np.concatenate, zip(*leaves)))


def _update_slots(leaves: _Processes, horizon: np.ndarray, slots: np.ndarray) -> None:
    """Update ``slots`` in place by sampling each leaf process to the horizon, doubling the batch each step."""
    n_slots, n_points = slots.shape[1], 1
    row = leaves.row
    times = leaves.time[None]
    draws = leaves.seed[None]
    while len(row):
        slot_indices = row * n_slots + ((draws & 0xFFFF) * n_slots >> 16).view(np.int64)
        points = times.view(np.uint64) & ~_ID_MASK | draws >> 8 & _ID_MASK
        np.minimum.at(slots.reshape(-1), slot_indices.ravel(), points.ravel())
        active_indices = np.flatnonzero(times[-1] < horizon[row])
        seed_offsets = (
            np.arange(1, n_points + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
        )
        row = row[active_indices]
        draws = mix(draws[-1, active_indices] + seed_offsets)
        times = times[-1, active_indices] + np.cumsum(
            _exponential_wait_times(draws), axis=0
        )
        n_points *= 2


def _exponential_wait_times(draws: np.ndarray) -> np.ndarray:
    """Convert the high 32 bits of each draw to an exponential waiting time with mean 1."""
    return np.log(2.0**32) - np.log((draws >> 32) + 0.5)
