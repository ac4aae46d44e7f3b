from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import length

from examlake.llm import jobs
from examlake.llm.exact_dedup import (
    content_hash,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from examlake.sources.tables import load_table
from tests.llm.support import ROWS_WITH_INVALID_KEYS, assert_matches_sql_on, documents
from tests.support import assert_rows, get_physical_plan


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()


def colliding_hash(text):
    return length(text) % 5


def test_job_matches_sql(spark, corpus_dir):
    assert_matches_sql_on(
        "documents",
        jobs.exact_copies(spark, corpus_dir),
        corpus_dir,
        jobs.EXACT_COPIES_SQL,
    )


@pytest.mark.parametrize("hash_of", [content_hash, colliding_hash])
def test_detects_duplicates_by_byte_equality_regardless_of_hash(spark, hash_of):
    assert_rows(
        find_exact_duplicates(
            documents(spark, ROWS_WITH_INVALID_KEYS), hash_of=hash_of
        ),
        reference_exact_dedup(ROWS_WITH_INVALID_KEYS),
    )


def test_dedup_keeps_one_complete_row_from_skewed_group(spark, as_if_large):
    rows = ROWS_WITH_INVALID_KEYS + [(n, "again") for n in range(100, 2000)]
    docs_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual = deduped_df.collect()
    assert set(actual) <= set(docs_df.collect())
    assert_rows(
        [row[:1] for row in actual],
        [row[:1] for row in reference_exact_dedup(rows) if row[3]],
    )


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_dedup_matches_kept_flags_when_hashes_collide(spark, keep):
    docs_df = documents(
        spark,
        ROWS_WITH_INVALID_KEYS + [(n, "extremes") for n in (-(2**63), 0, 2**63 - 1)],
    )
    expected = (
        find_exact_duplicates(docs_df, keep).where("kept").select("doc_id").collect()
    )
    assert_rows(
        drop_exact_duplicates(docs_df, keep, colliding_hash).select("doc_id"), expected
    )


def test_dedup_scans_large_corpus_once(spark, as_if_large, sample_dir):
    deduped_df = drop_exact_duplicates(load_table(spark, sample_dir, "documents"))
    deduped_df.collect()
    executed_plan = get_physical_plan(deduped_df).split("== Initial Plan ==")[0]
    assert executed_plan.count("FileScan parquet") == 1


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
