"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from examlake.llm.arrays import get_string_buffers, split_words
from examlake.shipping import register_module_by_value

register_module_by_value(__name__)

_REMEMBERED_WORDS = 1_500_000
_WHITE_SPACE_PROBE = " It's  12 o'clock,\tisn't\nit?\r\n\v\fÉté . "
_STEM_PROBES = [
    (stem, mark * n)
    for stem in ("A", "xqZZy", "Étéß")
    for mark in punctuation
    for n in (0, 1, 3)
]
_LATIN_LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"


class TokenEncoder:
    """Encodes each text as its token ids followed by ``end_id``, in little-endian bytes of type ``dtype``.

    The tokenizer file is read at construction, so executors do not need a copy. If the tokenizer discards
    whitespace, a word has the same ids in any context. Each distinct word is then encoded once and
    cached, which is several times faster and gives identical ids. If the tokenizer is also
    case-insensitive and splits before punctuation, those variants of a word share its stem's cache entry.
    """

    def __init__(self, tokenizer_path: str, end_id: int):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        tokenizer = self._load()
        text_ids, *word_ids = _encode(
            tokenizer, [_WHITE_SPACE_PROBE, *_WHITE_SPACE_PROBE.split()]
        )
        self._by_word = text_ids == list(chain(*word_ids))
        self._by_stem = self._by_word and _encodes_stems_independently(tokenizer)
        self._end_id = end_id
        self.dtype = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._by_word:
            words, word_counts = split_words(texts.cast(pa.string()))
            dict_array = words.dictionary_encode()
            lookup_ids = self._ids_by_stem if self._by_stem else self._ids_of
            data, offsets = get_string_buffers(
                lookup_ids(dict_array.dictionary).take(dict_array.indices)
            )
            ids, ends = (
                data.view(self.dtype),
                offsets[np.cumsum(word_counts)] // self.dtype.itemsize,
            )
        else:
            ids_per_text = [
                np.array(ids, self.dtype)
                for ids in _encode(self._tokenizer, texts.to_pylist())
            ]
            ids, ends = np.concatenate(ids_per_text), np.cumsum(
                [len(ids) for ids in ids_per_text]
            )
        with_end_id = self._cut(
            np.insert(ids, ends, self._end_id), ends + np.arange(1, len(ends) + 1)
        )
        return with_end_id.cast(pa.binary())

    def _ids_by_stem(self, words: pa.Array) -> pa.Array:
        """Like :meth:`_ids_of`, but look up each word's stem and trailing punctuation separately."""
        data, offsets = get_string_buffers(words)
        stems = pc.ascii_rtrim(words, punctuation)
        is_latin = pc.match_substring_regex(stems, _LATIN_LETTERS).to_numpy(
            zero_copy_only=False
        )
        split_offsets = np.repeat(offsets, 2)[1:]
        split_offsets[1::2] = np.where(
            is_latin, offsets[:-1] + pc.binary_length(stems).to_numpy(), offsets[1:]
        )
        buffers = [
            None,
            pa.py_buffer(split_offsets.astype(np.int32)),
            pa.py_buffer(data),
        ]
        parts = pa.Array.from_buffers(pa.string(), 2 * len(words), buffers)
        dict_array = pc.if_else(
            np.repeat(is_latin, 2), pc.ascii_lower(parts), parts
        ).dictionary_encode()
        ids, id_offsets = get_string_buffers(
            self._ids_of(dict_array.dictionary).take(dict_array.indices)
        )
        return self._cut(ids, id_offsets[2::2] // self.dtype.itemsize)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct ``words``, encoding only cache misses."""
        # Look up cached words in the batch rather than the reverse, as the batch makes the smaller hash table.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._word_ids, self._encode_words(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])[:_REMEMBERED_WORDS]
        self._word_ids = ids[:_REMEMBERED_WORDS]
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, passing lowercase ASCII stems directly to the tokenizer's model.

        These stems need no normalization or pre-tokenization.
        """
        is_stem = (
            pc.match_substring_regex(words, "^[a-z]+$").to_numpy(zero_copy_only=False)
            & self._by_stem
        )
        ids, ends = [], []
        for tokens in map(
            self._tokenizer.model.tokenize,
            words.filter(is_stem).to_numpy(zero_copy_only=False),
        ):
            ids += [token.id for token in tokens]
            ends.append(len(ids))
        stem_ids = self._cut(np.array(ids, self.dtype), np.array(ends, np.int64))
        indices = (
            np.where(is_stem, np.cumsum(is_stem), len(stem_ids) + np.cumsum(~is_stem))
            - 1
        )
        return pa.concat_arrays(
            [stem_ids, self._encode_as_lines(words.filter(~is_stem))]
        ).take(indices)

    def _encode_as_lines(self, words: pa.Array) -> pa.Array:
        lines = (
            "\n".join(batch) + "\n"
            for batch in batched(words.to_numpy(zero_copy_only=False), 100)
        )
        ids = np.fromiter(
            chain.from_iterable(_encode(self._tokenizer, lines)), np.int64
        )
        is_newline = ids == self._tokenizer.token_to_id("\n")
        return self._cut(
            ids[~is_newline].astype(self.dtype),
            np.flatnonzero(is_newline) - np.arange(len(words)),
        )

    def _cut(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(np.append(0, ends) * self.dtype.itemsize),
            pa.py_buffer(ids),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(ends), buffers)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = self._load()
        if self._by_word:
            tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        return tokenizer

    def _load(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _encodes_stems_independently(tokenizer: Tokenizer) -> bool:
    for stem, suffix in _STEM_PROBES:
        word_ids, stem_ids, suffix_ids = _encode(
            tokenizer, [stem + suffix, stem.lower(), suffix]
        )
        model_ids = (
            [token.id for token in tokenizer.model.tokenize(stem.lower())]
            if stem.isascii()
            else stem_ids
        )
        if not word_ids == stem_ids + suffix_ids == model_ids + suffix_ids:
            return False
    return True


def _encode(tokenizer: Tokenizer, texts: Iterable[str | None]) -> Iterator[list[int]]:
    for text in texts:
        yield tokenizer.encode_batch_fast([text or ""], add_special_tokens=False)[0].ids
