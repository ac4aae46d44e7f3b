"""All license notices and SPDX tags in this module are synthetic test data."""

import pyarrow.parquet as pq
import pytest

from examlake.llm import jobs
from examlake.llm import license_terms as terms
from examlake.llm.__main__ import main
from examlake.llm.licenses import scan_licenses
from tests.llm.support import (
    ROWS_WITH_INVALID_KEYS,
    assert_matches_sql_on,
    documents,
    build_arrow_table,
)
from tests.support import assert_rows

SPDX_TAG = "SPDX-License-Identifier:"


def assert_base_matches_sql(spark, data_dir):
    report_df = jobs.license_report(spark, data_dir)
    assert_matches_sql_on(
        "documents", report_df.drop("labels", "score"), data_dir, jobs.BASE_NOTICES_SQL
    )
    for row in report_df.collect():
        assert (
            set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
            and 0 <= row.score <= 1
        )


def test_job_matches_sql(spark, corpus_dir):
    assert_base_matches_sql(spark, corpus_dir)


def test_phrases_match_whole_words_across_any_punctuation(spark, tmp_path):
    texts = [
        "CC_BY-NC cc by nc,cc\nby\tNC",
        "acc by nc, cc by ncx, cc by ncé, cc by nc, under the MİT license",
        "Apache License, Version 20; (Apache license version 2.0) under...the MIT license",
        "é " * 50_000 + "under the mit license",
    ]
    pq.write_table(
        build_arrow_table(list(enumerate(texts))), tmp_path / "documents.parquet"
    )
    assert_base_matches_sql(spark, str(tmp_path))


@pytest.mark.parametrize(
    "expression, labels, restriction",
    [
        ("MIT. And more prose", "mit", terms.PERMISSIVE),
        ("GPL-3.0-only OR Apache-2.0 */", "apache-2 gpl-3", terms.PERMISSIVE),
        ("MIT OR MPL-2.0 AND GPL-2.0+", "gpl-2 mit mpl-2", terms.PERMISSIVE),
        ("(MIT OR MPL-2.0) AND GPL-2.0+", "gpl-2 mit mpl-2", terms.COPYLEFT),
        (
            "MIT AND GPL-2.0-or-later WITH Classpath-exception-2.0",
            "gpl-2 mit",
            terms.WEAK_COPYLEFT,
        ),
        ("CC-BY-NC-SA-4.0\nOR MIT", "cc-by-nc-sa-4", terms.LIMITED_USE),
        ("LicenseRef-Mine)", "licenseref-mine", terms.UNKNOWN_LICENSE),
        pytest.param(
            "(" * 5000 + "0BSD" + ")" * 5000, "0bsd", terms.PUBLIC_DOMAIN, id="deep"
        ),
    ],
)
def test_evaluates_spdx_expressions(expression, labels, restriction):
    assert terms.evaluate_license_expression(expression)[:2] == (
        set(labels.split()),
        restriction,
    )


@pytest.mark.parametrize(
    "expression",
    [
        "",
        "OR MIT",
        "MIT AND",
        "(MIT",
        "()",
        "(MIT OR ISC) WITH x",
        "MIT WITH (a OR b)",
        "a WITH b WITH c",
    ],
)
def test_malformed_expressions_return_none(expression):
    assert terms.evaluate_license_expression(expression) is None


def test_combines_spdx_tags_and_notices(spark):
    texts = [
        f"é // {SPDX_TAG} CC-BY-NC-4.0 OR MIT",
        f"{SPDX_TAG} MIT\n{SPDX_TAG} (ISC OR\nx{SPDX_TAG} GPL-3.0",
        f"{SPDX_TAG} MIT\nAll rights reserved.",
    ]
    expected = [
        (0, ["cc-by-nc", "cc-by-nc-4", "mit"], terms.PERMISSIVE),
        (1, ["mit", "unreadable-tag"], terms.UNKNOWN_LICENSE),
        (2, ["all-rights-reserved", "mit"], terms.ALL_RIGHTS_RESERVED),
    ]
    assert_rows(
        scan_licenses(documents(spark, list(enumerate(texts)))).drop(
            "n_words", "notices"
        ),
        expected,
    )


def test_finds_overlapping_custom_phrases_and_preserves_edge_case_rows(spark):
    scanned_rows = scan_licenses(
        documents(spark, ROWS_WITH_INVALID_KEYS), {"La, la": "song"}
    ).collect()
    assert len(scanned_rows) == len(ROWS_WITH_INVALID_KEYS)
    assert [
        [notice.word for notice in row.notices] for row in scanned_rows if row.labels
    ] == [list(range(49_999))]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_cli_writes_license_report(spark, odd_corpus, tmp_path):
    main(["licenses", odd_corpus, str(tmp_path)], spark)
    assert_rows(
        spark.read.parquet(str(tmp_path)),
        jobs.license_report(spark, odd_corpus).collect(),
    )
