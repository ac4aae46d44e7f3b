from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from examlake.llm import jobs
from examlake.llm.mixing import Mixture, mix_sources, plan_mix
from tests.llm.support import ROWS_WITH_INVALID_KEYS, assert_matches_sql_on, documents
from tests.support import assert_rows


def test_targets_match_sql(spark, corpus_dir):
    mix_df = jobs.source_mix(spark, corpus_dir)
    assert_matches_sql_on(
        "documents",
        mix_df.select(mix_df.columns[:4]),
        corpus_dir,
        jobs.SOURCE_TARGETS_SQL,
    )
    assert mix_df.where(
        "taken > 3 * size OR abs(copies - try_divide(target, source_size)) >= 1"
    ).isEmpty()


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    assert Mixture((5, 2, 1)).targets({"a": 10, "b": 150, None: 840}) == {
        "a": 30,
        "b": 450,
        None: 520,
    }
    assert Mixture({"a": 1}).targets({"a": 10, "b": 90}) == {"a": 30, "b": 0}
    with pytest.raises(ValueError):
        Mixture((1, -1)).targets({"a": 1, "b": 1})


def test_mix_approximates_targets_regardless_of_partitioning(spark):
    rows = [
        (n, "w " * (1 + n % 9), None, "aaaaaabbc"[n // 9 % 9]) for n in range(18_000)
    ]
    plan_df = plan_mix(documents(spark, rows), Mixture((1, 2, 1)))
    target_ratios_df = plan_df.groupBy("source").agg(
        F.sum(col("size") * col("copies")) / F.max("target")
    )
    assert_rows(target_ratios_df, [("a", 1.0), ("b", 1.0), ("c", 1.0)], tolerance=0.04)
    assert_rows(
        plan_df, plan_mix(documents(spark, rows[::-1], 7), Mixture((1, 2, 1))).collect()
    )


def test_rows_with_null_ids_are_sampled_independently(spark):
    rows = [(None, f"word {n}", None, "aaab"[n % 4]) for n in range(8000)]
    mixed_df = mix_sources(documents(spark, rows), Mixture({"a": 3, "b": 2}))
    assert_rows(
        mixed_df.groupBy("source").agg(count("*") / 8000),
        [("a", 0.6), ("b", 0.4)],
        tolerance=0.02,
    )


def test_output_row_counts_match_planned_copies(spark):
    docs_df = documents(spark, ROWS_WITH_INVALID_KEYS)
    mixed_df = mix_sources(docs_df, jobs.MIXTURE)
    plan_rows = plan_mix(docs_df, jobs.MIXTURE).collect()
    actual = mixed_df.collect()
    assert mixed_df.dtypes == docs_df.dtypes and set(actual) <= set(docs_df.collect())
    assert Counter(row.doc_id for row in actual) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert max(row.copies for row in plan_rows) == 3


def test_handles_empty_table_and_null_text(spark):
    assert plan_mix(documents(spark, []), jobs.MIXTURE).isEmpty()
    assert_rows(
        plan_mix(documents(spark, [(1,)]), jobs.MIXTURE), [(1, None, 0, 0, 0.0, 0)]
    )
