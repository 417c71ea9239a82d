"""The trial store lists finished trials with scores and the grid points a resumed search runs."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from cellscope.plans.training import trial_store
from tests.conftest import data_dir


def test_pending_points_fill_the_cap(spark, tmp_path):
    root = str(tmp_path)
    shutil.copy(os.path.join(data_dir("sf0.01"), "model_configs.parquet"), root)
    t0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    # A made-up search over configuration 3 (cap 10) that finished two trials, one of them twice.
    pq.write_table(pa.table({
        "run_id": pa.array([1, 2, 3], pa.int64()), "config_id": pa.array([3, 3, 3], pa.int32()),
        "task": ["cellType"] * 3, "project": ["p"] * 3, "trial_id": pa.array([1, 2, 2], pa.int64()),
        "patience": pa.array([10] * 3, pa.int32()), "max_epochs": pa.array([25] * 3, pa.int32()),
        "batch_size": pa.array([32] * 3, pa.int32()), "started_at": [t0] * 3,
    }), os.path.join(root, "fit_runs.parquet"))
    pq.write_table(pa.table({
        "trial_id": pa.array([1, 2, 2], pa.int64()), "project": ["p"] * 3, "run_id": pa.array([1, 2, 3], pa.int64()),
        "l2": [0.001, 0.01, 0.01], "units": pa.array([128, 256, 256], pa.int32()), "dropout": pa.array([None] * 3, pa.float64()),
        "learning_rate": [0.01, 0.1, 0.1], "recorded_at": [t0, t0, t0 + dt.timedelta(hours=1)],
    }), os.path.join(root, "search_trials.parquet"))
    pq.write_table(pa.table({
        "run_id": pa.array([1, 1, 2, 3], pa.int64()), "epoch": pa.array([1, 2, 1, 1], pa.int32()),
        "loss": [1.0, 0.9, 1.1, 1.0], "val_loss": [1.0, 0.9, 1.2, 1.1], "accuracy": [0.4, 0.5, 0.3, 0.35],
        "val_accuracy": [0.4, 0.55, 0.3, 0.6], "logged_at": [t0] * 4,
    }), os.path.join(root, "epoch_history.parquet"))
    rows = trial_store(spark, root).collect()
    finished = {r.trial_id: r for r in rows if r.status == "finished"}
    pending = [r for r in rows if r.status == "pending"]
    assert finished[1].score == 0.55 and finished[1].best_epoch == 2
    assert finished[2].score == 0.6 and finished[2].is_best
    assert sorted(r.trial_id for r in pending) == list(range(3, 11))
    points = {(r.l2, r.units, r.learning_rate) for r in pending}
    assert len(points) == 8
    assert (0.001, 128, 0.01) not in points and (0.01, 256, 0.1) not in points
