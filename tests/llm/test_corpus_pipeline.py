from collections import Counter

import pytest

import corpus_pipeline
from examlake.sources.tables import load_table
from examlake.workspace import scratch_table
from tests.llm.support import ROWS_WITH_INVALID_KEYS, documents, read_rows
from tests.llm.test_near_dedup import reference_near_dedup
from tests.support import assert_rows, get_test_data_dir


def test_each_stage_processes_full_output_of_previous_stage(spark, monkeypatch):
    data_dir = get_test_data_dir("sf0.001")
    stage_outputs = []

    def record_stage_output(df):
        stage_outputs.append(scratch_table(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "scratch_table", record_stage_output)
    assert corpus_pipeline.run(spark, data_dir) is stage_outputs[-1]
    assert all(
        df.dtypes == load_table(spark, data_dir, "documents").dtypes
        for df in stage_outputs[:-1]
    )
    quality_filtered, exact_deduped, near_deduped, mixed, segments = (
        df.collect() for df in stage_outputs
    )

    retained_ids = {row.doc_id for row in quality_filtered}
    label_matches = [
        (label["doc_id"] in retained_ids) == label["quality"]
        for label in read_rows(data_dir, "labels")
    ]
    assert sum(label_matches) >= 0.95 * len(label_matches)
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in quality_filtered}
    )
    assert_rows(
        [row[:1] for row in near_deduped],
        [row[:1] for row in reference_near_dedup(exact_deduped) if row[3]],
    )
    assert len(quality_filtered) > len(exact_deduped) > len(near_deduped)
    assert set(mixed) < set(near_deduped) and 1 < max(Counter(mixed).values()) <= 3
    assert_rows(
        [row[:1] for row in segments if row.start == 0], [row[:1] for row in mixed]
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, name, stage):
    docs_df = documents(spark, ROWS_WITH_INVALID_KEYS)
    assert stage(spark, docs_df.limit(0), get_test_data_dir("sf0.001")).isEmpty()
    rows = stage(spark, docs_df, get_test_data_dir("sf0.001")).collect()
    if name == "packing":
        assert sum(row.start == 0 for row in rows) == len(ROWS_WITH_INVALID_KEYS)
    else:
        assert rows and set(rows) <= set(docs_df.collect())
    if name.endswith("dedup"):
        assert len({row.text or "" for row in rows}) == len(rows)
