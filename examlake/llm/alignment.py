"""Longest common subsequence (LCS) in linear memory, using Hirschberg's algorithm with bit-parallel rows."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate
from operator import add

from examlake.shipping import register_module_by_value

register_module_by_value(__name__)


def longest_common_subsequence(a: Sequence, b: Sequence) -> list[int]:
    """Return the indices in ``a`` of a longest common subsequence of ``a`` and ``b``."""
    common_items = set(a).intersection(b)
    indices = [i for i, item in enumerate(a) if item in common_items]
    aligned_indices = _align(
        [a[i] for i in indices], [item for item in b if item in common_items], 0
    )
    return [indices[i] for i in aligned_indices]


def _align(a: list, b: list, offset: int) -> Iterator[int]:
    if a == b or (len(a) == 1 and a[0] in b):
        yield from range(offset, offset + len(a))
    elif len(a) > 1 and b:
        mid = len(a) // 2
        scores = list(
            map(
                add,
                _lcs_lengths(a[:mid], b),
                reversed(_lcs_lengths(a[mid:][::-1], b[::-1])),
            )
        )
        split_index = scores.index(max(scores))
        yield from _align(a[:mid], b[:split_index], offset)
        yield from _align(a[mid:], b[split_index:], offset + mid)


def _lcs_lengths(a: list, b: list) -> list[int]:
    """Return the LCS length of ``a`` and each prefix of ``b``."""
    indices_by_item = defaultdict(list)
    for i, item in enumerate(b):
        indices_by_item[item].append(i)
    get_match_mask = lru_cache(maxsize=1024)(
        lambda item: sum(1 << i for i in indices_by_item[item])
    )
    row = full_mask = (1 << len(b)) - 1
    for item in a:
        matched_bits = row & get_match_mask(item)
        row = ((row + matched_bits) | (row - matched_bits)) & full_mask
    return list(
        accumulate((bit == "0" for bit in reversed(f"{row:0{len(b)}b}")), initial=0)
    )
