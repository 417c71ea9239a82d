"""Jobs over training logs and search records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import history as H
from cellscope.operators import trials as TR
from cellscope.plans.common import tables

# ---------------------------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------------------------

CLEAN_HISTORY_CTE = """
clean AS (
  SELECT run_id, epoch, loss, val_loss, accuracy, val_accuracy, logged_at AT TIME ZONE 'UTC' AS logged_at FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, epoch
      ORDER BY logged_at DESC, loss, val_loss NULLS FIRST, accuracy, val_accuracy NULLS FIRST) AS rn
    FROM epoch_history) WHERE rn = 1
),
flagged AS (
  SELECT *, max(val_accuracy) OVER (PARTITION BY run_id ORDER BY epoch
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM clean),
imp AS (SELECT *, (val_accuracy IS NOT NULL AND (prev IS NULL OR val_accuracy > prev)) AS improves FROM flagged),
li AS (
  SELECT imp.*, max(CASE WHEN improves THEN epoch END) OVER (PARTITION BY run_id ORDER BY epoch
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_imp, f.patience
  FROM imp LEFT JOIN fit_runs f USING (run_id)),
stops AS (
  SELECT run_id, CAST(count(*) AS INTEGER) AS epochs_logged,
    CAST(min(epoch) FILTER (WHERE last_imp IS NOT NULL AND patience IS NOT NULL AND epoch - last_imp >= patience)
         AS INTEGER) AS stop_epoch
  FROM li GROUP BY run_id),
best AS (
  SELECT s.run_id, CAST(max(li.epoch) FILTER (WHERE li.improves AND (s.stop_epoch IS NULL OR li.epoch <= s.stop_epoch))
                        AS INTEGER) AS best_epoch
  FROM stops s JOIN li USING (run_id) GROUP BY s.run_id),
early AS (
  SELECT s.run_id, s.epochs_logged, s.stop_epoch, b.best_epoch, c.val_accuracy AS best_val_accuracy
  FROM stops s JOIN best b USING (run_id) LEFT JOIN clean c ON c.run_id = s.run_id AND c.epoch = b.best_epoch)"""

CLEAN_EPOCH_HISTORY_SQL = f"WITH {CLEAN_HISTORY_CTE} SELECT * FROM clean"

LEARNING_CURVE_SQL = f"""
WITH {CLEAN_HISTORY_CTE}
SELECT run_id, epoch, 'train' AS split, 'loss' AS metric, loss AS value FROM clean
UNION ALL SELECT run_id, epoch, 'validation', 'loss', val_loss FROM clean
UNION ALL SELECT run_id, epoch, 'train', 'accuracy', accuracy FROM clean
UNION ALL SELECT run_id, epoch, 'validation', 'accuracy', val_accuracy FROM clean"""

EARLY_STOP_EPOCH_SQL = f"WITH {CLEAN_HISTORY_CTE} SELECT * FROM early"

DIVERGED_RUNS_SQL = f"""
WITH {CLEAN_HISTORY_CTE}
SELECT run_id, min(epoch) AS first_nan_epoch, count(*) AS nan_epochs FROM clean
WHERE lower(CAST(loss AS VARCHAR)) = 'nan' GROUP BY run_id"""

OVERFITTING_GAP_SQL = f"""
WITH {CLEAN_HISTORY_CTE}
SELECT c.run_id, CAST(max(epoch) AS INTEGER) AS last_epoch,
  max(accuracy - val_accuracy) FILTER (WHERE epoch = e.best_epoch) AS gap_best,
  arg_max(accuracy - val_accuracy, epoch) AS gap_last
FROM clean c LEFT JOIN early e USING (run_id) GROUP BY c.run_id"""

CONFIG_LEADERBOARD_SQL = f"""
WITH {CLEAN_HISTORY_CTE},
r AS (SELECT f.run_id, f.config_id, e.best_val_accuracy FROM fit_runs f LEFT JOIN early e USING (run_id)),
g AS (SELECT config_id, count(*) AS runs, count(best_val_accuracy) AS scored_runs,
             avg(best_val_accuracy) AS mean_best, max(best_val_accuracy) AS max_best FROM r GROUP BY config_id)
SELECT g.config_id, m.task, m.body, runs, scored_runs, mean_best, max_best,
  CAST(row_number() OVER (PARTITION BY m.task ORDER BY max_best DESC NULLS LAST, g.config_id) AS INTEGER) AS rank
FROM g LEFT JOIN model_configs m USING (config_id)"""

BEST_TRIALS_SQL = f"""
WITH {CLEAN_HISTORY_CTE},
tr AS (SELECT DISTINCT project, trial_id, run_id FROM search_trials),
sc AS (SELECT project, trial_id, val_accuracy, epoch, run_id,
              row_number() OVER (PARTITION BY project, trial_id ORDER BY val_accuracy DESC, epoch, run_id) AS rn
       FROM tr JOIN clean USING (run_id) WHERE val_accuracy IS NOT NULL),
params AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY project, trial_id
             ORDER BY recorded_at DESC, run_id DESC, l2 DESC NULLS LAST, units DESC NULLS LAST,
                      dropout DESC NULLS LAST, learning_rate DESC NULLS LAST) AS rn2 FROM search_trials) WHERE rn2 = 1),
ranked AS (SELECT sc.project, sc.trial_id, sc.val_accuracy AS score, CAST(sc.epoch AS INTEGER) AS best_epoch,
             p.l2, p.units, p.dropout, p.learning_rate,
             CAST(row_number() OVER (PARTITION BY sc.project ORDER BY sc.val_accuracy DESC, sc.trial_id) AS INTEGER) AS rank
           FROM sc JOIN params p USING (project, trial_id) WHERE sc.rn = 1)
SELECT project, rank, trial_id, score, best_epoch, l2, units, dropout, learning_rate FROM ranked WHERE rank <= 1"""

SEARCH_PROGRESS_SQL = """
WITH pt AS (SELECT project, trial_id, count(*) AS n FROM search_trials GROUP BY ALL),
pp AS (SELECT project, count(*) AS trials, count(*) FILTER (WHERE n > 1) AS reruns, CAST(sum(n) AS BIGINT) AS runs
       FROM pt GROUP BY project),
cfg AS (SELECT s.project, min(f.config_id) AS config_id FROM search_trials s JOIN fit_runs f USING (run_id) GROUP BY 1)
SELECT project, config_id, trials, reruns, runs,
  CAST(greatest(CASE config_id WHEN 3 THEN 10 WHEN 8 THEN 6 WHEN 14 THEN 8 WHEN 17 THEN 4 END - trials, 0) AS BIGINT)
    AS remaining
FROM pp LEFT JOIN cfg USING (project)"""

# Sampled trials of search configuration 3 with seed 42: its grid (l2 0.001, 0.01, 0.1; units
# 128, 256, 512; learning rate 0.001, 0.01, 0.1; no dropout) ordered by the first 13 hex digits
# of md5('42:<l2>:<units>:<dropout or ->:<learning rate>'), then by the values, capped at 10.
SAMPLE_TRIALS_SQL = """
WITH l2 AS (SELECT unnest([0.001, 0.01, 0.1]::DOUBLE[]) AS l2),
units AS (SELECT unnest([128, 256, 512]::INT[]) AS units),
lr AS (SELECT unnest([0.001, 0.01, 0.1]::DOUBLE[]) AS learning_rate),
grid AS (SELECT l2, units, NULL::DOUBLE AS dropout, learning_rate FROM l2, units, lr
         WHERE EXISTS (SELECT 1 FROM model_configs WHERE config_id = 3 AND learning_rate IS NULL)),
keyed AS (SELECT *, ('0x' || substr(md5('42:' || coalesce(l2::VARCHAR, '-') || ':' || coalesce(units::VARCHAR, '-')
                     || ':' || coalesce(dropout::VARCHAR, '-') || ':' || coalesce(learning_rate::VARCHAR, '-')), 1, 13))::BIGINT AS h
          FROM grid),
numbered AS (SELECT *, row_number() OVER (ORDER BY h, l2, units, dropout, learning_rate) AS trial_id FROM keyed)
SELECT trial_id::BIGINT AS trial_id, l2, units, dropout, learning_rate FROM numbered WHERE trial_id <= 10"""

# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------


def clean_epoch_history(spark: SparkSession, root: str) -> DataFrame:
    (history,) = tables(spark, root, "epoch_history")
    return H.clean_history(history)


def learning_curve(spark: SparkSession, root: str) -> DataFrame:
    return H.learning_curve(clean_epoch_history(spark, root))


def early_stop_epoch(spark: SparkSession, root: str) -> DataFrame:
    history, runs = tables(spark, root, "epoch_history", "fit_runs")
    return H.early_stop(H.clean_history(history), runs.select("run_id", "patience"))


def diverged_runs(spark: SparkSession, root: str) -> DataFrame:
    return H.diverged_runs(clean_epoch_history(spark, root))


def overfitting_gap(spark: SparkSession, root: str) -> DataFrame:
    history, runs = tables(spark, root, "epoch_history", "fit_runs")
    clean = H.clean_history(history)
    return H.overfitting_gap(clean, H.early_stop(clean, runs.select("run_id", "patience")))


def config_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    history, runs, configs = tables(spark, root, "epoch_history", "fit_runs", "model_configs")
    stops = H.early_stop(H.clean_history(history), runs.select("run_id", "patience"))
    return H.config_leaderboard(runs, stops, configs)


def best_trials(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    trials, history = tables(spark, root, "search_trials", "epoch_history")
    return TR.best_trials(trials, H.clean_history(history), k)


def search_progress(spark: SparkSession, root: str) -> DataFrame:
    trials, runs = tables(spark, root, "search_trials", "fit_runs")
    return TR.search_progress(trials, runs)


def sample_trials(spark: SparkSession, root: str, config_id: int = 3, seed: int = 42,
                  max_trials: int | None = None) -> DataFrame:
    (configs,) = tables(spark, root, "model_configs")
    return TR.sample_trials(configs, config_id, seed, max_trials)
