"""Verify that results are unchanged when shuffle output is lost and tasks are retried."""

import pytest

import corpus_pipeline
from examlake.llm import jobs
from tests.support import assert_rows, losing_shuffle_output, get_test_data_dir


@pytest.mark.parametrize(
    "job",
    [jobs.exact_copies, jobs.page_texts, jobs.document_languages, corpus_pipeline.run],
)
def test_recovers_from_lost_shuffle_output(spark, job):
    expected = job(spark, get_test_data_dir("sf0.001")).collect()
    with losing_shuffle_output(spark):
        assert_rows(job(spark, get_test_data_dir("sf0.001")), expected)
