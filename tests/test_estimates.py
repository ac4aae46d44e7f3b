"""Tests comparing sketches, sampling and iterative algorithms with exact brute-force results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import fmean, pstdev

import pytest
from pyspark.sql.functions import col, rand

from examlake.operators.graph import page_rank
from examlake.operators.raking import rake
from examlake.operators.sampling import bootstrap_mean, stratified_sample
from examlake.plans.feed import analysis
from examlake.plans.school import distributions, sheets, weights
from examlake.plans.university.reports import cohort_mean_bootstrap
from tests.support import assert_rows, fetch_sql_rows


def test_score_quantiles_are_within_rank_tolerance(spark, data_dir):
    query = """
        SELECT nu_ano, sg_uf_residencia, area, list(score ORDER BY score)
        FROM {{valid_scores}} WHERE nu_ano <> -3 GROUP BY ALL
    """
    scores_by_group = {row[:3]: row[3] for row in fetch_sql_rows(data_dir, query)}
    estimates = distributions.approx_score_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(scores_by_group) * len(distributions.PERCENTILES)
    for *key, pct, n_scores, estimate in estimates:
        scores = scores_by_group[tuple(key)]
        min_rank = bisect_left(scores, estimate) + 1
        max_rank = bisect_right(scores, estimate)
        tolerance = 0.01 * n_scores + 1
        assert n_scores == len(scores) and min_rank <= max_rank
        assert min_rank - tolerance <= pct * n_scores / 100 <= max_rank + tolerance


def test_term_reach_approximates_distinct_author_count(spark, data_dir):
    query = """
        SELECT term, received_at::DATE AS day, count(*), count(DISTINCT author_id)
        FROM {{term_mentions}} WHERE author_id IS NOT NULL GROUP BY term, ROLLUP (day)
    """
    exact_counts = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, query)}
    estimates = analysis.approx_term_reach(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for term, day, n_messages, n_authors in estimates:
        assert n_messages == exact_counts[term, day][0]
        assert n_authors == pytest.approx(exact_counts[term, day][1], rel=0.05, abs=2)


def test_frequent_hashtags_are_found(spark, data_dir):
    query = "SELECT unnest(list_distinct([lower(t) FOR t IN hashtags])) FROM {{decoded_posts}}"
    tag_counts = Counter(tag for (tag,) in fetch_sql_rows(data_dir, query))
    estimates = analysis.approx_frequent_hashtags(spark, data_dir).collect()
    assert {row.tag for row in estimates} >= {
        tag for tag, n in tag_counts.items() if n >= tag_counts.total() / 100
    }
    for tag, estimate, total in estimates:
        assert total == tag_counts.total()
        assert (
            tag_counts[tag] >= total / 200
            and abs(estimate - tag_counts[tag]) <= total / 200
        )


def test_stratified_sample_has_exact_sizes_and_is_unbiased(spark, data_dir):
    query = """
        SELECT nu_ano, sg_uf_residencia, list(DISTINCT nu_inscricao ORDER BY nu_inscricao)
        FROM {{load_editions}} GROUP BY ALL
    """
    sample_by_stratum = defaultdict(list)
    for row in weights.stratified_candidate_sample(spark, data_dir).collect():
        sample_by_stratum[row[:2]].append(row)
    for year, state, candidate_ids in fetch_sql_rows(data_dir, query):
        rows, sample_size = sample_by_stratum.pop((year, state)), math.ceil(
            len(candidate_ids) / 20
        )
        sampled_ids = {row.nu_inscricao for row in rows}
        assert len(rows) == len(sampled_ids & set(candidate_ids)) == sample_size
        assert {row[3:] for row in rows} == {
            (len(candidate_ids), len(candidate_ids) / sample_size)
        }
        n_lower_half = len(sampled_ids & set(candidate_ids[: len(candidate_ids) // 2]))
        assert abs(n_lower_half - sample_size / 2) <= 2.5 * math.sqrt(sample_size) + 1
    assert not sample_by_stratum


def test_sampling_depends_on_seed_not_row_order(spark):
    population_df = spark.range(60_000).selectExpr(
        "id % 2 AS stratum", "id", "double(id % 50) AS x"
    )
    shuffled_df = population_df.orderBy(rand(1)).repartition(3)
    sample = stratified_sample(population_df, ["stratum"], "id", 20, seed=1).collect()
    assert len(sample) == 3000
    assert_rows(
        stratified_sample(
            shuffled_df.union(population_df), ["stratum"], "id", 20, seed=1
        ),
        sample,
    )
    assert set(
        stratified_sample(population_df, ["stratum"], "id", 20, seed=2).collect()
    ) != set(sample)
    intervals = bootstrap_mean(population_df, "stratum", "x", seed=1).collect()
    assert_rows(bootstrap_mean(shuffled_df, "stratum", "x", seed=1), intervals)


def test_bootstrap_interval_matches_normal_approximation(spark, data_dir):
    scores_by_group = dict(
        fetch_sql_rows(
            data_dir, "SELECT co_grupo, list(nt_ger) FROM {{load_cohort}} GROUP BY 1"
        )
    )
    for group, n_students, mean, low, high in cohort_mean_bootstrap(
        spark, data_dir
    ).collect():
        scores = scores_by_group.pop(group)
        assert (n_students, mean) == (len(scores), pytest.approx(fmean(scores)))
        assert min(scores) - 1e-9 <= low <= high <= max(scores) + 1e-9
        if n_students >= 100:
            std_error = pstdev(scores) / math.sqrt(n_students)
            assert low == pytest.approx(mean - 1.96 * std_error, abs=0.75 * std_error)
            assert high == pytest.approx(mean + 1.96 * std_error, abs=0.75 * std_error)
    assert not scores_by_group


def reference_raking(rows: list[tuple], sweeps: int) -> list[tuple]:
    """Rake (group, *margins, responded) rows per respondent and return each cell's count and weight."""
    respondents = [row[:-1] for row in rows if row[-1]]
    row_weights = [1.0] * len(respondents)
    for margin in list(range(1, len(rows[0]) - 1)) * sweeps:
        target_totals, weighted_totals = (
            Counter((row[0], row[margin]) for row in rows),
            Counter(),
        )
        keys = [(row[0], row[margin]) for row in respondents]
        for key, weight in zip(keys, row_weights):
            weighted_totals[key] += weight
        row_weights = [
            weight * target_totals[key] / weighted_totals[key]
            for key, weight in zip(keys, row_weights)
        ]
    weight_by_cell = dict(zip(respondents, row_weights))
    return [
        (*cell, count, weight_by_cell[cell])
        for cell, count in Counter(respondents).items()
    ]


def test_raking_weights(spark, data_dir):
    query = """
        SELECT nu_ano, sg_uf_residencia, tp_st_conclusao, q006, tp_presenca_mt = 1
        FROM {{load_editions}}
    """
    expected = reference_raking(fetch_sql_rows(data_dir, query), sweeps=20)
    assert_rows(weights.attendance_raking_weights(spark, data_dir), expected)


def test_raking_with_factors_too_large_to_broadcast(spark, as_if_large):
    df = spark.range(500).selectExpr(
        "id % 2 AS year",
        "nullif(id % 7, 0) AS a",
        "id % 9 AS b",
        "id % 9 > 0 AND id % 5 > 1 AS came",
    )
    raked_df = rake(df, "year", ["a", "b"], col("came"), sweeps=2)
    assert_rows(raked_df, reference_raking(df.collect(), sweeps=2))


def reference_pagerank(edges: list[tuple], iterations: int):
    nodes = {node for source, target, _ in edges for node in (source, target)}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_share = sum(
            rank[node] for node in nodes if node not in out_weights
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for source, target, weight in edges:
            contributions[target] += rank[source] * weight / out_weights[source]
        rank = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    return rank.items()


def test_repost_influence(spark, odd_dir):
    query = """
        SELECT author_id, repost_of_author_id, count(DISTINCT post_id)
        FROM {{decoded_posts}} WHERE author_id <> repost_of_author_id GROUP BY ALL
    """
    expected = reference_pagerank(fetch_sql_rows(odd_dir, query), iterations=20)
    assert_rows(
        analysis.repost_influence_rank(spark, odd_dir), expected, tolerance=1e-12
    )


@pytest.mark.usefixtures("as_if_large")
def test_page_rank_with_skewed_source_node(spark):
    edges = [(0, node, 1) for node in range(1, 200)] + [
        (n, n // 3, n) for n in range(1, 100)
    ]
    edges_df = spark.createDataFrame(
        edges, "source bigint, target bigint, weight bigint"
    )
    assert_rows(page_rank(edges_df, 3), reference_pagerank(edges, 3), tolerance=1e-12)


def test_ability_estimate_reproduces_raw_score(spark, data_dir):
    difficulties = defaultdict(list)
    query = "SELECT area, answer_key, n_sheets, right_rate * n_sheets FROM {{item_statistics}}"
    for area, answer_key, n_sheets, n_correct in fetch_sql_rows(data_dir, query):
        difficulties[area, answer_key].append(
            math.log((n_sheets - n_correct + 0.5) / (n_correct + 0.5))
        )
    estimates = sheets.raw_score_to_ability(spark, data_dir).collect()
    query = (
        "SELECT area, answer_key, n_right, count(*) FROM {{graded_sheets}} GROUP BY ALL"
    )
    assert_rows([row[:4] for row in estimates], fetch_sql_rows(data_dir, query))
    for area, answer_key, raw_score, _, ability in estimates:
        item_difficulties = difficulties[area, answer_key]
        if 0 < raw_score < len(item_difficulties):
            expected_score = sum(
                1 / (1 + math.exp(difficulty - ability))
                for difficulty in item_difficulties
            )
            assert expected_score == pytest.approx(raw_score, abs=1e-8)
        else:
            assert ability is None
