"""Tests for the physical plan properties that determine how jobs perform at scale."""

import re

import pytest

from examlake.plans.feed.messages import parse_feed_messages
from examlake.plans.recipes.following import posts_about_tracked_terms
from examlake.plans.school import data, reports, sheets, zones
from examlake.plans.university.cohort import cohort_features_narrow
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    overrides = {
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "999",
    }
    with settings(spark, overrides):
        yield


def test_cohort_features_avoid_shuffle_and_prune_columns(spark, sample_dir):
    plan = get_physical_plan(cohort_features_narrow(spark, sample_dir))
    assert not re.search("Window|Join|Cartesian|hashpartitioning|Python", plan)
    assert "GreaterThan(nu_idade,20)" in plan and "nt_fg" not in plan


def test_year_filter_prunes_partitions(spark, sample_dir):
    plan = get_physical_plan(zones.read_selected_years(spark, sample_dir))
    assert re.search(r"PartitionFilters: \[nu_ano#\d+ IN \(2018,2019\)\]", plan)
    assert "tx_respostas" not in plan


def test_lines_are_split_once_and_only_blocks_pass_through_python(spark, sample_dir):
    plan = get_physical_plan(
        data.filter_known_years(
            data.load_exam_files(spark, sample_dir).read(data.FIELDS)
        )
    )
    assert len(re.findall(r"split\(line#", plan)) == 1
    line_stage, block_stage = plan.split("Exchange")
    assert not re.search("Python|Arrow", line_stage) and "split(" not in block_stage


@pytest.mark.parametrize("job", [parse_feed_messages, posts_about_tracked_terms])
def test_messages_are_parsed_once_and_in_the_jvm(spark, sample_dir, job):
    plan = get_physical_plan(job(spark, sample_dir))
    assert plan.count("parseJson") == 1 and not re.search("Python|Arrow", plan)
    assert "followers_count" not in plan


def test_top_schools_limit_is_applied_before_final_shuffle(spark, sample_dir):
    plan = get_physical_plan(reports.top_schools_by_state(spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_state_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(reports.state_score_means_by_segment(spark, sample_dir))
    assert "EqualTo(sg_uf_residencia,MG)" in plan


def test_item_statistics_use_one_scan_and_one_shuffle(spark, sample_dir):
    plan = get_physical_plan(sheets.item_statistics(spark, sample_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "nu_nota" not in plan


def test_small_school_self_join_reuses_one_shuffle(spark, sample_dir):
    similar_pairs = sheets.similar_answer_sheets(spark, sample_dir)
    assert similar_pairs.collect()
    plan = get_physical_plan(similar_pairs).split("== Initial Plan ==")[0]
    assert plan.count("SortMergeJoin") == plan.count("ReusedExchange") == 1
    join_subplan = plan.split("SortMergeJoin")[1]
    assert join_subplan.count("Sort [") == 2 and "Broadcast" not in plan
