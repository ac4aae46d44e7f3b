"""Tests that the question analyses recover known effects injected into synthetic exam data."""

import numpy as np
import pytest

from examlake.plans.school import questions
from tests.odd_tables import write_tables

N_QUESTIONS, N_ANCHORS, N_SHEETS = 30, 10, 3000
LEAKED_QUESTION = 3


def simulate_editions(
    output_dir, gain=0.0, easing=0.0, leak=0.0, fatigue=0.0, misprint=0.0
) -> str:
    """Write two synthetic editions, each with two booklets in opposite question order. All effects are in log odds."""
    rng, sheets, entries = np.random.default_rng(1), [], []
    indices = np.arange(N_QUESTIONS)
    for is_later, year in enumerate((2018, 2019)):
        ids = np.where(indices < N_ANCHORS, indices, 100 * year + indices)
        logits = (indices % 5 - 2) / 2 + is_later * (
            gain + easing * (indices >= N_ANCHORS) + leak * (ids == LEAKED_QUESTION)
        )
        for is_reversed, order in enumerate((indices, indices[::-1])):
            letter = "ABCD"[2 * is_later + is_reversed]
            key = letter * N_QUESTIONS
            booklet_logits = (
                logits - misprint * is_reversed * (ids == LEAKED_QUESTION)
            )[order] - fatigue * indices
            is_correct = rng.normal(size=(N_SHEETS, 1)) + booklet_logits > rng.logistic(
                size=(N_SHEETS, N_QUESTIONS)
            )
            sheets += [
                {"tx_gabarito_mt": key, "tx_respostas_mt": "".join(row)}
                for row in np.where(is_correct, letter, "E")
            ]
            booklet = {"nu_ano": year, "area": "mt", "answer_key": key}
            entries += [
                {**booklet, "item_position": n, "question_id": id_}
                for n, id_ in enumerate(ids[order], 1)
            ]
    sheets = [{"nu_inscricao": n, **sheet} for n, sheet in enumerate(sheets)]
    entries = [{"entry_id": n, **entry} for n, entry in enumerate(entries)]
    return write_tables(
        output_dir, {"candidates": sheets, "booklet_questions": entries}
    )


def test_equating_adjusts_for_easier_exam(spark, tmp_path):
    (result,) = questions.edition_equating(
        spark, simulate_editions(tmp_path, easing=1.0)
    ).collect()
    assert (
        result.n_anchors == N_ANCHORS and result.mean_right > result.previous_mean + 3
    )
    assert result.equated_mean == pytest.approx(result.previous_mean, abs=0.4)


def test_equating_preserves_ability_gain(spark, tmp_path):
    (result,) = questions.edition_equating(
        spark, simulate_editions(tmp_path, gain=0.5)
    ).collect()
    assert result.mean_right > result.previous_mean + 2
    assert result.equated_mean == pytest.approx(result.mean_right, abs=0.5)


def test_drift_detection_flags_only_leaked_anchor(spark, tmp_path):
    anchors = questions.anchor_question_drift(
        spark, simulate_editions(tmp_path, gain=0.5, leak=1.0)
    ).collect()
    assert len(anchors) == N_ANCHORS and [
        row.question_id for row in anchors if row.is_flagged
    ] == [LEAKED_QUESTION]


@pytest.mark.parametrize("fatigue", [0.0, 0.02])
def test_order_effect_is_significant_only_with_fatigue(spark, tmp_path, fatigue):
    effects = questions.question_order_effect(
        spark, simulate_editions(tmp_path, easing=-1.0, fatigue=fatigue)
    ).collect()
    assert [row.change_per_place < -3 * row.standard_error for row in effects] == [
        fatigue > 0
    ] * 2


def test_chi_square_detects_misprint_in_one_booklet(spark, tmp_path):
    stats = questions.question_statistics(
        spark, simulate_editions(tmp_path, misprint=1.0)
    )
    assert {row.question_id for row in stats.where("chi_square > 20").collect()} == {
        LEAKED_QUESTION
    }
