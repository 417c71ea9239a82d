"""Scoring, evaluation, training-log and search jobs against their reference SQL."""

from __future__ import annotations

import pytest

from cellscope.plans import evaluation as EV
from cellscope.plans import history as HI
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (EV.score_predictions, EV.SCORE_PREDICTIONS_SQL),
    (EV.confusion_matrix, EV.CONFUSION_MATRIX_SQL),
    (EV.accuracy_by_run, EV.ACCURACY_BY_RUN_SQL),
    (EV.classification_report, EV.CLASSIFICATION_REPORT_SQL),
    (EV.macro_f1, EV.MACRO_F1_SQL),
    (EV.report_averages, EV.REPORT_AVERAGES_SQL),
    (EV.compare_models, EV.COMPARE_MODELS_SQL),
    (EV.accuracy_by_patient, EV.ACCURACY_BY_PATIENT_SQL),
    (EV.stale_actual_labels, EV.STALE_ACTUAL_LABELS_SQL),
    (EV.decode_predictions, EV.DECODE_PREDICTIONS_SQL),
    (EV.attach_predictions, EV.ATTACH_PREDICTIONS_SQL),
    (HI.clean_epoch_history, HI.CLEAN_EPOCH_HISTORY_SQL),
    (HI.learning_curve, HI.LEARNING_CURVE_SQL),
    (HI.early_stop_epoch, HI.EARLY_STOP_EPOCH_SQL),
    (HI.diverged_runs, HI.DIVERGED_RUNS_SQL),
    (HI.overfitting_gap, HI.OVERFITTING_GAP_SQL),
    (HI.config_leaderboard, HI.CONFIG_LEADERBOARD_SQL),
    (HI.best_trials, HI.BEST_TRIALS_SQL),
    (HI.search_progress, HI.SEARCH_PROGRESS_SQL),
    (HI.sample_trials, HI.SAMPLE_TRIALS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), duck(root), sql)
