import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from examlake.llm import jobs, tokens
from examlake.llm.packing import pack_documents
from examlake.llm.round_robin import WeightedRoundRobin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ROWS_WITH_INVALID_KEYS,
    documents,
    generate_text,
    read_rows,
    build_arrow_table,
)
from tests.support import get_test_data_dir


def get_tokenizer_path(filename=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(texts, filename=jobs.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(filename))
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        for text in texts
    ]


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    rng = np.random.default_rng(0)
    alphabet = [*"aAsStT'.,!1 \t\n\x1c\x85 ̸́<=Σİé漢", "'re", "'LL"]
    fuzz_texts = ["".join(rng.choice(alphabet, 12)) for _ in range(2000)]
    encoder = tokens.TokenEncoder(get_tokenizer_path(name), end_id=2)
    for texts in ([None], fuzz_texts[:100], EDGE_CASE_TEXTS, fuzz_texts):
        actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
        assert [
            tuple(np.frombuffer(ids, encoder.dtype).tolist()) for ids in actual
        ] == reference_token_ids(texts, name)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.integers(1, 60), st.floats(0.01, 50)), min_size=1, max_size=12
    ),
    st.integers(1, 40),
)
def test_round_robin_resumes_from_any_window_with_same_deficits(queues, window_size):
    sizes, weights = zip(*queues)
    scheduler = WeightedRoundRobin(sizes, weights, window_size)
    allocations = np.array(list(scheduler.shares_from(0)))
    assert (allocations >= 0).all() and (
        allocations[:-1].sum(axis=1) == window_size
    ).all()
    assert tuple(allocations.sum(axis=0)) == sizes
    for start_window in range(scheduler.n_windows + 2):
        assert (
            scheduler.served_before(start_window)
            == allocations[:start_window].sum(axis=0)
        ).all()


def test_fractional_token_allocations_carry_over():
    scheduler = WeightedRoundRobin([10**12] * 3, [1000, 23, 1], window=100)
    for n_windows in (7, 1024, 10**9):
        expected_counts = np.array([1000, 23, 1]) * 100 * n_windows / 1024
        assert np.abs(scheduler.served_before(n_windows) - expected_counts).max() < 3


def test_every_document_round_trips_through_packed_sequences(spark, as_if_large):
    packed_df = pack_documents(
        documents(spark, ROWS_WITH_INVALID_KEYS),
        get_tokenizer_path(),
        window=1000,
        windows_per_shard=7,
    )
    sequences = sorted(packed_df.collect())
    tokens_by_doc = defaultdict(list)
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in sequences[:-1]} == {1000}
    for row in sequences:
        ids, offset = np.frombuffer(row.input_ids, "<u4").tolist(), 0
        for segment in row.pieces:
            doc_token_ids = tokens_by_doc[
                segment.doc_id, segment.doc_tokens, segment.source, segment.place
            ]
            assert (segment.offset, segment.start) == (offset, len(doc_token_ids))
            doc_token_ids += ids[offset : (offset := offset + segment.length)]
        assert offset == row.n_tokens and ids[offset:] == [0] * (1000 - offset)
    expected = zip(
        ROWS_WITH_INVALID_KEYS,
        reference_token_ids(row[1] for row in ROWS_WITH_INVALID_KEYS),
    )
    actual = Counter((*key[:2], tuple(ids)) for key, ids in tokens_by_doc.items())
    assert actual == Counter((row[0], len(ids), ids) for row, ids in expected)


def test_windows_match_target_mix_until_a_source_is_exhausted(spark):
    docs_df = documents(
        spark, [(n, generate_text(n, 50), None, "abc"[n % 3]) for n in range(90)]
    )
    packed_df = pack_documents(
        docs_df,
        get_tokenizer_path(),
        100,
        {"a": 5, "b": 2, "c": 1},
        windows_per_shard=4,
    )
    windows = [
        Counter(segment.source for segment in row.pieces for _ in range(segment.length))
        for row in sorted(packed_df.collect())
    ]
    full_mix_windows = [window for window in windows if window["a"]][:-1]
    assert len(full_mix_windows) > 50
    assert all(
        abs(w["a"] - 62.5) < 3 and abs(w["b"] - 25) < 3 and abs(w["c"] - 12.5) < 3
        for w in full_mix_windows
    )
    assert (
        abs(
            sum(window["c"] for window in full_mix_windows)
            - 12.5 * len(full_mix_windows)
        )
        < 3
    )
    assert abs(windows[len(full_mix_windows) + 2]["b"] - 200 / 3) < 3
    with pytest.raises(ValueError, match="positive"):
        pack_documents(docs_df, get_tokenizer_path(), weights={"a": 1})


def test_segment_checksums_match_token_ids(spark):
    docs = read_rows(get_test_data_dir("sf0.001"), "documents")
    tokens_by_doc = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            reference_token_ids(doc["text"] for doc in docs),
        )
    )
    segments = jobs.packed_pieces(spark, get_test_data_dir("sf0.001")).collect()
    assert sum(segment.length for segment in segments) == sum(
        map(len, tokens_by_doc.values())
    )
    for segment in segments:
        assert segment.ids_crc32 == zlib.crc32(
            np.array(
                tokens_by_doc[segment.doc_id][segment.start :][: segment.length], "<u4"
            )
        )


def test_handles_empty_input_and_sequence_without_padding(spark):
    assert pack_documents(documents(spark, []), get_tokenizer_path()).isEmpty()
    unshuffled_df = spark.createDataFrame(build_arrow_table([(1, None), (2, "")]))
    (sequence,) = pack_documents(unshuffled_df, get_tokenizer_path()).collect()
    assert np.frombuffer(sequence.input_ids, "<u4").tolist() == [2, 2]
    assert [segment.place for segment in sequence.pieces] == [0, 1]
