"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), as column expressions.

A fingerprint is an array of entries, each with the ``hash`` of a word k-gram and the ``position`` of its
first word. Two texts that share ``k + window - 1`` consecutive words are guaranteed to share a hash
within that passage, while matches shorter than ``k`` words are ignored. No shuffle is required.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from examlake.llm.documents import text_or_empty

NGRAM_SIZE = 4
WINDOW_SIZE = 8
# Kana and Han are written without spaces, so each of their characters is treated as a word.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F\u3040-\u9FFF]+|[\u3040-\u9FFF]"
ROTATION_BITS = 13
_LOW_32_MASK = 2**32 - 1


def fingerprint(text: Column, k: int = NGRAM_SIZE, window: int = WINDOW_SIZE) -> Column:
    """Return the fingerprint of ``text`` in position order, ignoring case, whitespace and ASCII punctuation.

    Text too short to fill a window gives one entry. Null text, or text with no words, gives none.
    """
    if k < 1 or window < 1:
        raise ValueError("k and window must be positive.")
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)
    ngram_hashes = _reduce_sliding_windows(
        transform(words, lambda word: xxhash64(word)), k, _combine_rolling_hashes
    )
    # A key's upper 32 bits hold the hash and its lower 32 bits decrease with position, so the
    # minimum key selects the rightmost minimum hash.
    keys = transform(
        ngram_hashes,
        lambda ngram_hash, position: ngram_hash.bitwiseOR(_LOW_32_MASK) - position,
    )
    min_keys = array_distinct(
        _reduce_sliding_windows(keys, window, lambda left, right, _: least(left, right))
    )
    return transform(
        min_keys,
        lambda key: struct(
            shiftrightunsigned(key, 32).alias("hash"),
            (_LOW_32_MASK - key.bitwiseAND(_LOW_32_MASK)).alias("position"),
        ),
    )


def fingerprint_documents(
    docs: DataFrame, k: int = NGRAM_SIZE, window: int = WINDOW_SIZE
) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` for every row, regardless of its id or other columns."""
    return docs.select(
        "doc_id", fingerprint(text_or_empty(), k, window).alias("fingerprint")
    )


def jaccard_similarity(a: Column, b: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection = array_intersect(a["hash"], b["hash"])
    union = array_union(a["hash"], b["hash"])
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def shared_positions(a: Column, b: Column) -> Column:
    """Return the positions in ``a`` whose hashes also occur in ``b``, to help locate copied passages."""
    return _evaluate_once(
        sort_array(array_intersect(a["hash"], b["hash"])),
        lambda shared: F.filter(
            a, lambda entry: _sorted_array_contains(shared, entry["hash"])
        )["position"],
    )


def format_fingerprint(entries: Column) -> Column:
    """Format a fingerprint as space-separated ``hash@position`` entries with hexadecimal hashes."""
    return array_join(
        transform(
            entries,
            lambda entry: concat(F.hex(entry["hash"]), lit("@"), entry["position"]),
        ),
        " ",
    )


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Test membership by binary search. ``array_contains`` would make comparing two long texts O(n * m)."""
    steps = lit([1 << power for power in reversed(range(28))])
    floor_index = aggregate(
        steps,
        lit(0),
        lambda i, step: when(get(sorted_array, i + step) <= value, i + step).otherwise(
            i
        ),
    )
    return get(sorted_array, floor_index) == value


def _combine_rolling_hashes(left: Column, right: Column, n_right: int) -> Column:
    """Extend the cyclic polynomial hash ``left`` with ``right``, the hash of the next ``n_right`` words."""
    bits = ROTATION_BITS * n_right % 64
    rotated = shiftleft(left, bits).bitwiseOR(shiftrightunsigned(left, 64 - bits))
    return rotated.bitwiseXOR(coalesce(right, lit(0)))


def _reduce_sliding_windows(
    values: Column, width: int, combine: Callable[[Column, Column, int], Column]
) -> Column:
    """Reduce each sliding window of ``width`` values with ``combine``. A shorter array forms one window.

    Windows are built from windows of half the width, which takes about log2(width) passes.
    """

    def extend(
        prefixes: Column, n_prefix: int, suffixes: Column, n_suffix: int
    ) -> Column:
        return zip_with(
            prefixes,
            F.slice(suffixes, n_prefix + 1, size(suffixes)),
            lambda a, b: combine(a, b, n_suffix),
        )

    def reduce_windows(items: Column, n: int) -> Column:
        if n == 1:
            return items
        if n % 2:
            return extend(reduce_windows(items, n - 1), n - 1, items, 1)
        return _evaluate_once(
            reduce_windows(items, n // 2),
            lambda halves: extend(halves, n // 2, halves, n // 2),
        )

    def reduce_full_windows(items: Column) -> Column:
        return F.slice(
            reduce_windows(items, width), 1, greatest(size(items) - width + 1, lit(1))
        )

    return _evaluate_once(values, reduce_full_windows)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark does no subexpression elimination in lambdas."""
    return transform(array(value), func)[0]
