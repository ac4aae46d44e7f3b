import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import arrow_udf, count, expr

from examlake.models import ConvergenceError, item_response
from examlake.models.classifier import train_classifier
from examlake.models.clusters import fit_kmeans
from examlake.models.item_response import calibrate
from examlake.models.least_squares import fit_least_squares, predict
from examlake.models.topics import discover_topics
from examlake.plans.feed.analysis import post_topics
from examlake.plans.passengers.survival import (
    passenger_survival_model,
    predict_survival,
)
from examlake.plans.school import models
from examlake.plans.school.data import load_candidates
from examlake.plans.university.reports import cohort_score_regression
from examlake.sources.tables import load_table
from tests.support import assert_rows, fetch_sql_rows, settings


def reference_least_squares(target, numeric, categorical) -> list[float]:
    indicators = [
        [value == level for value in column]
        for column in categorical
        for level in set(column)
    ]
    design = np.column_stack([np.ones(len(target)), *numeric, *indicators])
    return (design @ np.linalg.lstsq(design, target, rcond=1e-12)[0]).tolist()


def test_score_regression(spark, data_dir):
    query = """
        SELECT row_id, nt_ger, idadecent, idade2, tp_sexo, qe_i01,
            if(qe_i02 IN ('F', ' '), '', qe_i02)
        FROM {{cohort_with_features}}
    """
    ids, scores, age, age_squared, *categorical = zip(*fetch_sql_rows(data_dir, query))
    expected = zip(
        ids, scores, reference_least_squares(scores, [age, age_squared], categorical)
    )
    assert_rows(cohort_score_regression(spark, data_dir), expected)


def test_regression_with_high_cardinality_nullable_feature(spark):
    df = spark.range(3000).selectExpr(
        "id", "sin(id) AS y", "id % 11 AS x", "nullif(least(id, 600), 0) AS c"
    )
    ids, y, x, c = zip(*df.collect())
    coefficients = fit_least_squares(df, "y", ["x"], ["c"])
    fitted = predict(df, coefficients, ["x"], ["c"], "fitted").select("id", "fitted")
    assert_rows(fitted, zip(ids, reference_least_squares(y, [x], [c])))


def brier_score(pairs) -> float:
    return float(
        np.mean(
            [
                (label - probability) ** 2
                for label, probability in pairs
                if label in (0, 1)
            ]
        )
    )


def test_absence_risk_beats_baseline_on_holdout_year(spark, sample_dir):
    query = """
        WITH rows AS (SELECT *, 1 - tp_presenca_mt AS absent FROM candidates WHERE absent IN (0, 1)),
        rated AS (
            SELECT nu_ano, absent, coalesce(
                avg(absent) FILTER (nu_ano IN (2017, 2018)) OVER (PARTITION BY tp_st_conclusao, q006),
                avg(absent) FILTER (nu_ano IN (2017, 2018)) OVER ()
            ) AS rate FROM rows
        )
        SELECT absent, rate FROM rated WHERE nu_ano = 2019
    """
    risks = (
        models.absence_risk_model(spark, sample_dir).select("absent", "risk").collect()
    )
    assert brier_score(risks) < brier_score(fetch_sql_rows(sample_dir, query))


def test_absence_risk_is_defined_without_any_training_rows(spark, odd_dir, tmp_path):
    latest_year_df = load_candidates(spark, odd_dir).where("nu_ano = 2019")
    risks = [
        row.risk
        for row in models.predict_absence(latest_year_df, f"{tmp_path}/model").collect()
    ]
    assert risks == pytest.approx([0.5] * latest_year_df.count())


def test_survival_model_beats_baseline_on_holdout_passengers(
    spark, sample_dir, tmp_path
):
    is_holdout = "passenger_id % 3 = 0"
    passengers = load_table(spark, sample_dir, "passengers")
    masked_df = passengers.withColumn(
        "survived", expr(f"if({is_holdout}, NULL, survived)")
    )
    probabilities = {
        row[0]: row[2]
        for row in predict_survival(masked_df, f"{tmp_path}/model").collect()
    }
    query = f"""
        SELECT passenger_id, survived,
            coalesce(avg(survived) FILTER (NOT {is_holdout}) OVER (PARTITION BY sex, pclass), 0.5)
        FROM passengers QUALIFY {is_holdout}
    """
    holdout_rows = fetch_sql_rows(sample_dir, query)
    model_error = brier_score(
        (survived, probabilities[key]) for key, survived, _ in holdout_rows
    )
    assert model_error < brier_score(row[1:] for row in holdout_rows)


def test_survival_model_scores_every_passenger(spark, odd_dir):
    predictions = passenger_survival_model(spark, odd_dir).collect()
    expected = fetch_sql_rows(odd_dir, "SELECT passenger_id, survived FROM passengers")
    assert_rows([row[:2] for row in predictions], expected)
    assert all(0 <= row.probability <= 1 for row in predictions)


def test_profile_clusters_converge_and_beat_total_score_quintiles(
    spark, data_dir, tmp_path
):
    rows = models.cluster_profiles(
        load_candidates(spark, data_dir), str(tmp_path)
    ).collect()
    query = """
        SELECT nu_inscricao, COLUMNS('^nu_nota_') FROM candidates
        WHERE COLUMNS('^nu_nota_') BETWEEN 0 AND 1000
    """
    assert_rows([row[:6] for row in rows], fetch_sql_rows(data_dir, query))
    points = np.array([row[1:6] for row in rows])
    clusters = np.array([row[6] for row in rows])
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.95
    quintiles = np.array_split(points[points.sum(axis=1).argsort()], 5)
    baseline_inertia = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum() for quintile in quintiles
    )
    assert ((points - centroids[clusters]) ** 2).sum() <= baseline_inertia
    expected = [
        (i, int(np.sum(clusters == i)), *centroids[i].tolist()) for i in range(5)
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/centres"), expected)


@pytest.mark.parametrize("n_others, n_centres", [(2, 3), (9, 5)])
def test_kmeans_finds_distinct_centroids_when_most_points_are_duplicates(
    spark, n_others, n_centres
):
    points = spark.range(500).selectExpr(f"double(if(id <= {n_others}, id, 0)) AS x")
    assert len(set(fit_kmeans(points, ["x"], 5))) == n_centres


def test_calibration_recovers_item_parameters_and_abilities(spark):
    rng = np.random.default_rng(3)
    ability = rng.normal(size=(6000, 1))
    a = rng.uniform(0.8, 2.5, 30)
    b = rng.uniform(-1.5, 1.5, 30)
    c = rng.uniform(0.1, 0.3, 30)
    is_correct = rng.random((6000, 30)) < c + (1 - c) / (1 + np.exp(-a * (ability - b)))
    rows = [
        ("x", i, "".join("01"[int(r)] for r in sheet))
        for i, sheet in enumerate(is_correct)
    ]
    sheets = spark.createDataFrame(rows, "booklet string, id int, pattern string")
    fitted = calibrate(sheets, ["booklet"], "pattern")

    items = fitted.items().orderBy("item_no").toPandas()
    assert np.abs(items.difficulty - b).mean() < 0.12
    assert np.abs(items.discrimination - a).mean() < 0.15
    assert np.abs(items.guessing - c).mean() < 0.04
    scores = fitted.abilities().orderBy("id").toPandas()
    z_scores = (scores.ability - ability[:, 0]) / scores.ability_error
    assert z_scores.std() == pytest.approx(1, abs=0.1)
    raw_score_correlation = np.corrcoef(is_correct.sum(axis=1), ability[:, 0])[0, 1]
    assert np.corrcoef(scores.ability, ability[:, 0])[0, 1] > raw_score_correlation


def test_linking_preserves_ability_gap_between_groups(spark):
    rng = np.random.default_rng(4)
    group = np.arange(3000) % 2
    ability = rng.normal(2.0 * group - 1)
    is_correct = rng.random((3000, 40)) < 0.2 + 0.8 / (
        1 + np.exp(-1.7 * (ability[:, None] - np.linspace(-2, 2, 40)))
    )
    rows = [
        (
            int(group[i]),
            float(ability[i]) if i % 5 else None,
            "".join("01"[int(r)] for r in sheet),
        )
        for i, sheet in enumerate(is_correct)
    ]
    sheets = spark.createDataFrame(rows, "booklet int, known double, pattern string")
    linked = calibrate(sheets, ["booklet"], "pattern").linked_to("known")
    assert_rows(
        linked.abilities().groupBy("booklet").avg("ability"),
        [(0, -1.0), (1, 1.0)],
        tolerance=0.1,
    )
    middle_items = linked.items().where("item_no BETWEEN 12 AND 27")
    assert_rows(
        middle_items.groupBy("booklet").avg("difficulty"),
        [(0, 0.0), (1, 0.0)],
        tolerance=0.2,
    )


@pytest.fixture
def sheets_of_one_task(spark):
    """Yield one partition of answer sheets that packs into 400 blocks, few enough for one Arrow batch."""
    pattern = "right(lpad(bin(xxhash64(id)), 64, '0'), 45) AS pattern"
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        yield spark.range(0, 200_000, 1, 1).selectExpr(
            "'x' AS booklet", "sin(id) AS known", pattern
        )


def track_peak_task_memory(monkeypatch, path):
    """Trace memory during block processing and return a function giving the highest task peak so far, in bytes."""
    original_posteriors = item_response._posteriors

    def trace_posteriors(*args):
        blocks = original_posteriors(*args)
        # Start tracing after the first result to exclude a new worker's module imports.
        yield next(blocks)
        tracemalloc.start()
        try:
            yield from blocks
            with path.open("a") as log_file:
                print(tracemalloc.get_traced_memory()[1], file=log_file)
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(item_response, "_posteriors", trace_posteriors)
    return lambda: max(map(int, path.read_text().split()))


def test_scoring_holds_one_block_in_memory_at_a_time(
    sheets_of_one_task, monkeypatch, tmp_path
):
    fitted = calibrate(sheets_of_one_task, ["booklet"], "pattern", tolerance=1)
    get_peak_bytes = track_peak_task_memory(monkeypatch, tmp_path / "peaks")
    assert_rows(
        fitted.abilities().select(count("ability"), count("ability_error")),
        [(200_000, 200_000)],
    )
    assert get_peak_bytes() < 2_000_000


def test_fitting_and_linking_hold_one_block_in_memory_at_a_time(
    sheets_of_one_task, monkeypatch, tmp_path
):
    get_peak_bytes = track_peak_task_memory(monkeypatch, tmp_path / "peaks")
    fitted = calibrate(sheets_of_one_task, ["booklet"], "pattern", tolerance=1)
    assert fitted.linked_to("known").items().count() == 45
    assert get_peak_bytes() < 2_000_000


def test_arrow_batches_sent_to_python_have_bounded_size(
    sheets_of_one_task, monkeypatch, tmp_path
):
    original_posteriors = item_response._posteriors
    path = tmp_path / "sizes"

    def record_size(batch):
        with path.open("a") as log_file:
            print(sum(column.nbytes for column in batch), file=log_file)
        return batch

    monkeypatch.setattr(
        item_response,
        "_posteriors",
        lambda batches: original_posteriors(map(record_size, batches)),
    )
    linked = calibrate(
        sheets_of_one_task, ["booklet"], "pattern", tolerance=1
    ).linked_to("known")
    assert_rows(linked.abilities().select(count("ability")), [(200_000,)])
    assert max(map(int, path.read_text().split())) < 250_000


def test_pattern_udf_and_packing_share_one_python_worker(spark, monkeypatch, tmp_path):
    # Spark pools workers by environment, so a new variable stops this test from reusing existing idle workers.
    monkeypatch.setitem(spark.sparkContext.environment, "WORKER_POOL", tmp_path.name)
    ids = spark.range(0, 50, 1, 1)
    path = tmp_path / "workers"
    original_map_in_arrow = type(ids).mapInArrow

    def record_worker_pid(values):
        with path.open("a") as log_file:
            print(os.getpid(), file=log_file)
        return values

    def spy_map_in_arrow(df, function, schema):
        return original_map_in_arrow(
            df, lambda batches: function(record_worker_pid(batches)), schema
        )

    monkeypatch.setattr(type(ids), "mapInArrow", spy_map_in_arrow)
    pattern = arrow_udf(record_worker_pid, "string")(expr("lpad(bin(id), 6, '0')"))
    sheets = ids.select(expr("id % 2 AS booklet"), pattern.alias("pattern"))
    calibrate(sheets, ["booklet"], "pattern", tolerance=1)
    udf_pid, packing_pid, *_ = path.read_text().split()
    assert udf_pid == packing_pid
    assert spark.conf.get("spark.sql.codegen.wholeStage") == "true"


def test_sheets_stay_aligned_with_answers_when_blocks_span_batches(spark):
    rng = random.Random(7)
    widths = {None: 3, "annulled": 0, "even": 512, "uneven": 701}
    rows = [
        (name, i, "".join(rng.choices("01", k=width)))
        for name, width in widths.items()
        for i in range(20)
    ]
    sheets = spark.createDataFrame(
        rows, "booklet string, id int, pattern string"
    ).coalesce(1)
    fitted = calibrate(sheets, ["booklet"], "pattern", tolerance=1)
    single_batch_rows = fitted.abilities().collect()
    assert_rows([row[:2] for row in single_batch_rows], [row[:2] for row in rows])
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert_rows(fitted.abilities(), single_batch_rows, tolerance=0)


def test_scaled_scores_approximate_published_scores(spark, sample_dir):
    scaled = models.item_response_calibration(spark, sample_dir).where("area = 'mt'")
    published = load_candidates(spark, sample_dir).where(
        "nu_nota_mt BETWEEN 0 AND 1000"
    )
    joined = scaled.join(published, ["nu_inscricao", "nu_ano"])
    correlation, bias = joined.selectExpr(
        "corr(scaled_score, nu_nota_mt)", "avg(scaled_score - nu_nota_mt)"
    ).first()
    assert correlation > 0.8 and abs(bias) < 2


def test_fitting_raises_convergence_error_at_max_steps(spark, tmp_path):
    df = spark.range(300).selectExpr(
        "sin(id) AS x", "int(id % 3 = 0) AS y", "lpad(bin(id), 9, '0') AS pattern"
    )
    with pytest.raises(ConvergenceError):
        train_classifier(df, "y", ["round(x, 1)"], f"{tmp_path}/model", max_steps=1)
    with pytest.raises(ConvergenceError):
        fit_kmeans(df, ["x"], 5, max_steps=1)
    with pytest.raises(ConvergenceError):
        calibrate(df, ["y"], "pattern", max_steps=1)


def test_calibration_covers_all_edge_case_sheets_and_items(spark, odd_dir, tmp_path):
    scores = models.rescore(load_candidates(spark, odd_dir), str(tmp_path)).collect()
    query = "SELECT nu_inscricao, nu_ano, area, answer_key FROM {{graded_sheets}}"
    assert_rows([row[:4] for row in scores], fetch_sql_rows(odd_dir, query))
    assert all(100 <= row.scaled_score <= 900 for row in scores)
    items = spark.read.parquet(str(tmp_path)).collect()
    query = "SELECT area, answer_key, item_position FROM {{item_statistics}}"
    assert_rows([row[:3] for row in items], fetch_sql_rows(odd_dir, query))
    assert np.isfinite([row[3:] for row in items]).all()


def purity(pairs) -> float:
    """Return the fraction of rows whose true label is the most common label in their topic."""
    label_counts = defaultdict(Counter)
    for topic, label in pairs:
        label_counts[topic][label] += 1
    return sum(max(c.values()) for c in label_counts.values()) / sum(
        c.total() for c in label_counts.values()
    )


def test_discover_topics_recovers_synthetic_topics(spark, tmp_path):
    # Generate synthetic posts with known topics.
    topic_words = [
        f"{letter}aa {letter}ee {letter}ii {letter}oo {letter}uu".split()
        for letter in "bcd"
    ]
    noise_words = [f"zz{letter}" for letter in "abcdefghijklmno"]
    rng = random.Random(5)
    texts = [
        (
            i % 3,
            " ".join(
                [
                    "Pixar",
                    *rng.sample(topic_words[i % 3], 3),
                    *rng.sample(noise_words, 4),
                ]
            ),
        )
        for i in range(600)
    ]
    df = spark.createDataFrame(
        [*texts, (9, "Pixar @baa once"), (9, None)], "theme int, t string"
    )
    rows = discover_topics(df, "t", 3, str(tmp_path), ignore=["Pixar"]).collect()
    assert [row.topic_probability for row in rows if row.theme == 9] == pytest.approx(
        [1 / 3] * 2, abs=0.02
    )
    assert {row.topic_id for row in rows} == {0, 1, 2}
    assert purity((row.topic_id, row.theme) for row in rows if row.theme < 9) == 1
    assert all(
        set(r.topic_words.split()[:5]) == set(topic_words[r.theme])
        for r in rows
        if r.theme < 9
    )
    assert spark.read.parquet(str(tmp_path)).count() == 3


def test_discover_topics_recovers_rare_word_topic_in_large_vocabulary(spark, tmp_path):
    def make_word(word_id: int) -> str:
        return "w" + f"{word_id:06d}".translate(
            str.maketrans("0123456789", "abcdefghij")
        )

    # Synthetic posts. Each word of the last topic is rarer than the 150 noise words, and 120,000 words occur twice.
    rng = random.Random(6)
    topic_word_ids = [range(20), range(100, 120), range(200, 500)]
    rare_word_ids = rng.sample([*range(10_000, 130_000)] * 2, 240_000)
    documents = (
        [
            *rng.sample(topic_word_ids[i % 3], 6),
            *rng.sample(range(1000, 1150), 3),
            *rare_word_ids[8 * i : 8 * i + 8],
        ]
        for i in range(30_000)
    )
    texts = [
        (i % 3, " ".join(map(make_word, word_ids)))
        for i, word_ids in enumerate(documents)
    ]
    df = spark.createDataFrame(texts, "theme int, t string")
    rows = (
        discover_topics(df, "t", 3, str(tmp_path)).select("topic_id", "theme").collect()
    )
    assert (
        len(rows) == 30_000
        and {row.topic_id for row in rows} == {0, 1, 2}
        and purity(rows) > 0.98
    )


def test_post_topics_align_with_held_out_terms(spark, sample_dir):
    terms = dict(
        fetch_sql_rows(
            sample_dir, "SELECT post_id, min(term) FROM {{term_mentions}} GROUP BY 1"
        )
    )
    rows = post_topics(spark, sample_dir).collect()
    assert sorted(row.post_id for row in rows) == sorted(terms)
    assert purity((row.topic_id, terms[row.post_id]) for row in rows) > 0.85
