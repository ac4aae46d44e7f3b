"""Tests for school exam job guarantees beyond their results: side outputs, idempotency and restarts."""

import logging
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import minute

from examlake.crosscheck import get_job_sql
from examlake.operators import joins
from examlake.plans.school import changes, data, fairness, sheets, updates, zones
from examlake.sources.tables import load_table
from examlake.sources.warehouse import Database, get_isolated_database
from examlake.workspace import BROADCAST_LIMIT_SETTING
from tests.odd_tables import write_tables
from tests.support import assert_matches_sql, assert_rows, settings


def test_top_distractor_is_null_when_no_incorrect_option_is_chosen(spark):
    rows = [
        {"tx_gabarito_mt": "AB", "tx_respostas_mt": answers}
        for answers in ("AD", ".C", "*B")
    ]
    items = sheets.compute_item_statistics(spark.createDataFrame(rows, data.SCHEMA))
    assert_rows(items.select("item_position", "top_distractor"), [(1, None), (2, "C")])


def test_publish_slim_zone_is_idempotent(spark, odd_dir, tmp_path):
    slim_df = zones.slim_zone_without_answers(spark, odd_dir)
    assert_rows(zones.publish_slim_zone(slim_df, str(tmp_path)), slim_df.collect())


def test_delivery_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    deliveries = load_table(spark, odd_dir, "candidate_files")
    table = updates.RegistrationTable(spark, str(tmp_path))
    table.initialise(data.load_candidates(spark, odd_dir))
    for predicate in ("file_id >= 98", "file_id < 98", "file_id = 100", "true"):
        table.merge(data.filter_exam_files(deliveries.where(predicate)))
    assert_matches_sql(
        table.read(), odd_dir, get_job_sql(updates.merge_delivered_registrations)
    )


def test_revision_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    revisions = load_table(spark, odd_dir, "score_revisions")
    table = updates.ScoreTable(spark, str(tmp_path))
    table.initialise(data.load_candidates(spark, odd_dir))
    table.merge(revisions.where(minute("revised_at") >= 20))
    table.merge(revisions.where(minute("revised_at") < 40))
    assert_matches_sql(
        table.read(), odd_dir, get_job_sql(updates.apply_score_revisions)
    )
    invalid_revisions_query = """
        SELECT DISTINCT * FROM score_revisions
        WHERE (area IN ('cn', 'ch', 'lc', 'mt', 'redacao')
            AND (kind = 'void' OR kind = 'set' AND nu_nota BETWEEN 0 AND 1000)) IS NOT TRUE
    """
    assert_matches_sql(table.set_aside.read(), odd_dir, invalid_revisions_query)


def test_scores_as_of_includes_revisions_at_cutoff(spark, tmp_path):
    score_key = {"nu_inscricao": 1, "area": "mt"}
    revisions = [
        {
            **score_key,
            "revision_id": day,
            "kind": kind,
            "nu_nota": new_score,
            "revised_at": datetime(2020, 2, day),
        }
        for day, kind, new_score in [
            (2, "set", 600.0),
            (4, "void", None),
            (6, "set", 700.0),
        ]
    ]
    candidates = [{"nu_inscricao": 1, "nu_nota_mt": 500.0}]
    input_dir = write_tables(
        tmp_path, {"candidates": candidates, "score_revisions": revisions}
    )
    for day, expected in {1: [(500.0,)], 2: [(600.0,)], 4: [], 9: [(700.0,)]}.items():
        assert_rows(
            updates.scores_as_of(spark, input_dir, f"2020-02-0{day}").select("score"),
            expected,
        )


def test_flags_only_biased_item_despite_ability_gap_between_sexes(spark, tmp_path):
    rng = np.random.default_rng(3)
    key = "A" * 30
    biased_position = 7
    is_woman = rng.random(6000) < 0.5
    logits = rng.normal(is_woman)[:, None] - np.linspace(-1, 2, len(key))
    logits[is_woman, biased_position - 1] -= 1.2
    is_correct = rng.logistic(size=logits.shape) < logits
    candidates = [
        {
            "nu_inscricao": i,
            "tp_sexo": sex,
            "tx_gabarito_mt": key,
            "tx_respostas_mt": "".join(answers),
        }
        for i, (sex, answers) in enumerate(
            zip(np.where(is_woman, "F", "M"), np.where(is_correct, "A", "B"))
        )
    ]
    items = fairness.item_bias_by_sex(
        spark, write_tables(tmp_path, {"candidates": candidates})
    )
    (flagged,) = items.where("is_flagged").collect()
    assert flagged.item_position == biased_position
    assert flagged.delta == pytest.approx(-2.35 * 1.2, abs=0.5)


def test_large_delivery_prefilters_registrations_before_shuffle(spark, monkeypatch):
    exprs = {"nu_inscricao": "id", "nu_ano": "2019", "nu_idade": "17"}
    columns = (
        f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in data.COLUMN_TYPES.items()
    )
    published = spark.range(20_000).selectExpr(*columns)
    lines = [
        "NU_INSCRICAO;NU_ANO;NU_IDADE",
        *(f"{40 * i};2019;{17 + i % 2}" for i in range(600)),
    ]
    delivery = (1, "MICRODADOS.csv", datetime(2020, 1, 1), "\n".join(lines).encode())
    files = spark.createDataFrame(
        [delivery],
        "file_id long, file_name string, landed_at timestamp, file_bytes binary",
    )
    original_salted_join = joins.salted_join
    shuffled_row_counts = []

    def spy_salted_join(df, *args):
        shuffled_row_counts.append(df.count())
        return original_salted_join(df, *args)

    monkeypatch.setattr(joins, "salted_join", spy_salted_join)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        report = changes.compare_deliveries(published, data.filter_exam_files(files))
        assert_rows(
            report,
            [(1, "nu_ano", 100, 500, 0, 0, 0), (1, "nu_idade", 100, 250, 0, 0, 250)],
        )
    assert 500 <= sum(shuffled_row_counts) < 1000


def test_rebalancing_clusters_rows_by_booklet(spark, tmp_path, monkeypatch):
    zone_path = str(tmp_path / "zone")
    monkeypatch.setattr(zones, "new_folder", lambda *_: zone_path)
    candidates = [
        {"nu_inscricao": i, "nu_ano": 2019, "co_prova_mt": i % 3 or None}
        for i in range(12)
    ]
    layout = zones.rebalance_staged_zone(
        spark, write_tables(tmp_path, {"candidates": candidates * 2})
    )
    assert_rows(layout, [(2019, 24, 12, 1, 24)])
    assert [row.co_prova_mt for row in spark.read.parquet(zone_path).collect()] == [
        None
    ] * 8 + [1] * 8 + [2] * 8
