"""Vectorized tokenization and hashing of Arrow batches, for tasks where per-word loops are too slow."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from examlake.shipping import register_module_by_value

register_module_by_value(__name__)

# 2**64 divided by the golden ratio: an odd increment that cycles evenly through all 64-bit values.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = 512 * 1024
) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` of text to bound task memory. A text is never split."""
    estimated_bytes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 512
    )
    chunk_starts = np.flatnonzero(
        np.diff(start_offsets(estimated_bytes) // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and per-text counts (0 for null)."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), pc.list_value_length(word_lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets buffers of an Arrow string array."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty word, reading eight bytes at a time."""
    data, offsets = get_string_buffers(words)
    uint64_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=1)
    n_chunks = (np.diff(offsets) + 7) // 8
    chunk_offsets = np.repeat(offsets[:-1], n_chunks) + 8 * spans(0, n_chunks)
    remaining_bytes = (np.repeat(offsets[1:], n_chunks) - chunk_offsets).astype(
        np.uint64
    )
    chunks = uint64_windows[chunk_offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
    return np.add.reduceat(
        mix(chunks + remaining_bytes * GOLDEN_RATIO_64), start_offsets(n_chunks)
    )


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word n-gram and the n-gram count per text.

    A text with fewer than ``n`` words, even an empty one, yields a single n-gram of all its words.
    """
    padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), n), 0)
    combined = np.full(len(padded) - n + 1, n, np.uint64)
    for shift in range(n):
        combined *= GOLDEN_RATIO_64
        combined ^= combined >> 29
        combined += padded[shift : shift + len(combined)]
    ngram_counts = np.maximum(word_counts - n + 1, 1)
    return (
        mix(combined[spans(start_offsets(word_counts + n), ngram_counts)]),
        ngram_counts,
    )
