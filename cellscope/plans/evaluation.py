"""Jobs over scored rows: cleaned predictions, confusion counts and classifier metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.common import CANCER_NAMES, CELL_TYPE_NAMES, map_literal
from cellscope.operators import evaluation as E
from cellscope.operators import labels as L
from cellscope.plans.common import tables
from cellscope.plans.labels import CURRENT_CELLS_CTE, CURRENT_EXTRA_CTE

BY = ["run_id", "split"]

# ---------------------------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------------------------

PREDICTIONS_CTE = """
preds AS (
  SELECT run_id, InstanceID AS instance_id, split, actual,
    CASE WHEN len(scores) = 0 OR len(list_filter(scores, lambda x: x IS NULL OR isnan(x))) > 0 THEN NULL
         ELSE CAST(list_position(scores, list_max(scores)) - 1 AS INTEGER) END AS predicted,
    CASE f.task WHEN 'cellType' THEN 4 WHEN 'isCancerous' THEN 2 END AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, InstanceID
                                     ORDER BY scored_at DESC, split, actual NULLS FIRST, scores) AS rn
        FROM patch_scores) s
  LEFT JOIN fit_runs f USING (run_id)
  WHERE rn = 1
),
ev AS (SELECT * FROM preds WHERE actual IS NOT NULL AND predicted IS NOT NULL),
counts AS (SELECT run_id, split, actual, predicted, count(*) AS n FROM ev GROUP BY ALL),
report AS (
  SELECT run_id, split, class_id,
    coalesce(tp / nullif(pred, 0), 0.0) AS precision,
    coalesce(tp / nullif(support, 0), 0.0) AS recall,
    coalesce(2.0 * tp / nullif(support + pred, 0), 0.0) AS f1,
    support
  FROM (
    SELECT run_id, split, class_id,
      CAST(sum(CASE WHEN actual = class_id THEN n ELSE 0 END) AS BIGINT) AS support,
      CAST(sum(CASE WHEN predicted = class_id THEN n ELSE 0 END) AS BIGINT) AS pred,
      CAST(sum(CASE WHEN actual = class_id AND predicted = class_id THEN n ELSE 0 END) AS DOUBLE) AS tp
    FROM counts JOIN (
      SELECT DISTINCT run_id, split, actual AS class_id FROM counts
      UNION SELECT DISTINCT run_id, split, predicted FROM counts) USING (run_id, split)
    GROUP BY ALL)
),
averages AS (
  SELECT run_id, split, 'macro' AS average, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1,
         CAST(sum(support) AS BIGINT) AS support FROM report GROUP BY ALL
  UNION ALL
  SELECT run_id, split, 'weighted', coalesce(sum(precision * support) / nullif(sum(support), 0), 0.0),
         coalesce(sum(recall * support) / nullif(sum(support), 0), 0.0),
         coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0), CAST(sum(support) AS BIGINT)
  FROM report GROUP BY ALL
)"""

SCORE_PREDICTIONS_SQL = f"WITH {PREDICTIONS_CTE} SELECT run_id, instance_id, split, actual, predicted, k FROM preds"

CONFUSION_MATRIX_SQL = f"""
WITH {PREDICTIONS_CTE},
g AS (SELECT run_id, split, max(k) AS k FROM ev GROUP BY ALL),
ga AS (SELECT run_id, split, k, unnest(range(k)) AS actual FROM g),
grid AS (SELECT run_id, split, CAST(actual AS INTEGER) AS actual, CAST(unnest(range(k)) AS INTEGER) AS predicted FROM ga)
SELECT run_id, split, actual, predicted, coalesce(n, 0) AS n
FROM grid LEFT JOIN counts USING (run_id, split, actual, predicted)"""

ACCURACY_BY_RUN_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT run_id, split, count(*) AS "rows", count(*) FILTER (WHERE actual = predicted) AS correct,
       count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy
FROM ev GROUP BY ALL"""

CLASSIFICATION_REPORT_SQL = f"WITH {PREDICTIONS_CTE} SELECT * FROM report"

MACRO_F1_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT run_id, split, avg(f1) AS macro_f1, CAST(count(*) AS INTEGER) AS n_classes FROM report GROUP BY ALL"""

REPORT_AVERAGES_SQL = f"WITH {PREDICTIONS_CTE} SELECT * FROM averages"

COMPARE_MODELS_SQL = f"""
WITH {PREDICTIONS_CTE},
w AS (SELECT run_id, max(f1) FILTER (WHERE split = 'train') AS f1_train,
             max(f1) FILTER (WHERE split = 'validation') AS f1_validation,
             max(f1) FILTER (WHERE split = 'test') AS f1_test
      FROM averages WHERE average = 'weighted' GROUP BY run_id),
t AS (SELECT w.*, f.task FROM w LEFT JOIN fit_runs f USING (run_id))
SELECT run_id, task, f1_train, f1_validation, f1_test, f1_train - f1_test AS gap,
  CASE WHEN f1_validation IS NOT NULL THEN CAST(row_number() OVER (
    PARTITION BY task, f1_validation IS NULL ORDER BY f1_validation DESC, run_id) AS INTEGER) END AS rank
FROM t"""

ACCURACY_BY_PATIENT_SQL = f"""
WITH {PREDICTIONS_CTE}, {CURRENT_CELLS_CTE}
SELECT run_id, patient_id, count(*) AS "rows", count(*) FILTER (WHERE actual = predicted) AS correct,
       count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy
FROM ev JOIN current_cells USING (instance_id)
WHERE split = 'test' AND patient_id IS NOT NULL GROUP BY ALL"""

STALE_ACTUAL_LABELS_SQL = f"""
WITH {PREDICTIONS_CTE}, {CURRENT_CELLS_CTE},
r AS (SELECT p.run_id, p.instance_id, p.actual,
             CASE f.task WHEN 'cellType' THEN c.cell_type WHEN 'isCancerous' THEN c.is_cancerous END AS "current"
      FROM preds p JOIN current_cells c USING (instance_id) JOIN fit_runs f USING (run_id)
      WHERE p.actual IS NOT NULL)
SELECT * FROM r WHERE actual <> "current" """

DECODE_PREDICTIONS_SQL = f"""
WITH {PREDICTIONS_CTE}
SELECT run_id, instance_id,
  CASE WHEN k = 4 THEN CASE actual WHEN 0 THEN 'fibroblast' WHEN 1 THEN 'inflammatory' WHEN 2 THEN 'epithelial'
                                   WHEN 3 THEN 'others' END
       WHEN k = 2 THEN CASE actual WHEN 0 THEN 'Not cancerous' WHEN 1 THEN 'Cancerous' END END AS actual_name,
  CASE WHEN k = 4 THEN CASE predicted WHEN 0 THEN 'fibroblast' WHEN 1 THEN 'inflammatory' WHEN 2 THEN 'epithelial'
                                      WHEN 3 THEN 'others' END
       WHEN k = 2 THEN CASE predicted WHEN 0 THEN 'Not cancerous' WHEN 1 THEN 'Cancerous' END END AS predicted_name
FROM preds"""

ATTACH_PREDICTIONS_SQL = f"""
WITH {PREDICTIONS_CTE}, {CURRENT_EXTRA_CTE},
run AS (SELECT min(p.run_id) AS run_id FROM preds p JOIN fit_runs f USING (run_id)
        WHERE f.task = 'cellType' AND p.split = 'extra')
SELECT e.instance_id, e.patient_id, e.is_cancerous, p.predicted AS predicted_type
FROM current_extra e LEFT JOIN (SELECT * FROM preds WHERE run_id = (SELECT run_id FROM run)) p USING (instance_id)"""

# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------


def predictions(spark: SparkSession, root: str) -> DataFrame:
    scores, runs = tables(spark, root, "patch_scores", "fit_runs")
    return E.clean_scores(scores, runs)


def score_predictions(spark: SparkSession, root: str) -> DataFrame:
    return predictions(spark, root).drop("scores")


def _counts(spark, root):
    return E.confusion_counts(predictions(spark, root), BY)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return E.confusion_matrix(predictions(spark, root), BY)


def accuracy_by_run(spark: SparkSession, root: str) -> DataFrame:
    return E.accuracy(_counts(spark, root), BY)


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return E.per_class_report(_counts(spark, root), BY)


def macro_f1(spark: SparkSession, root: str) -> DataFrame:
    return E.macro_f1(classification_report(spark, root), BY)


def report_averages(spark: SparkSession, root: str) -> DataFrame:
    return E.report_averages(classification_report(spark, root), BY)


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    (runs,) = tables(spark, root, "fit_runs")
    return E.compare_models(report_averages(spark, root), runs)


def accuracy_by_patient(spark: SparkSession, root: str) -> DataFrame:
    (labels,) = tables(spark, root, "cell_labels")
    patients = L.current_main_cells(labels).select("instance_id", "patient_id").where(F.col("patient_id").isNotNull())
    test = E.evaluable(predictions(spark, root)).where(F.col("split") == "test")
    joined = test.join(patients, "instance_id")
    return E.accuracy(E.confusion_counts(joined, ["run_id", "patient_id"]), ["run_id", "patient_id"])


def stale_actual_labels(spark: SparkSession, root: str) -> DataFrame:
    labels, runs = tables(spark, root, "cell_labels", "fit_runs")
    cur = L.current_main_cells(labels).select("instance_id", "cell_type", "is_cancerous")
    preds = predictions(spark, root).where(F.col("actual").isNotNull())
    joined = preds.join(cur, "instance_id").join(runs.select("run_id", "task"), "run_id")
    current = F.when(F.col("task") == "cellType", F.col("cell_type")).when(
        F.col("task") == "isCancerous", F.col("is_cancerous"))
    return joined.select("run_id", "instance_id", "actual", current.alias("current")).where(
        F.col("actual") != F.col("current")
    )


def decode_predictions(spark: SparkSession, root: str) -> DataFrame:
    preds = predictions(spark, root)

    def name(code):
        return (
            F.when(F.col("k") == 4, F.try_element_at(map_literal(CELL_TYPE_NAMES), code))
            .when(F.col("k") == 2, F.try_element_at(map_literal(CANCER_NAMES), code))
        )

    return preds.select("run_id", "instance_id", name(F.col("actual")).alias("actual_name"),
                        name(F.col("predicted")).alias("predicted_name"))


def attach_predictions(spark: SparkSession, root: str, run_id: int | None = None) -> DataFrame:
    """Each current extra cell with the predicted type of a cell-type scoring run, by key.

    Without ``run_id`` the first cell-type run that scored extra cells is used.
    """
    extra, runs = tables(spark, root, "cell_extra", "fit_runs")
    preds = predictions(spark, root)
    if run_id is None:
        run_id = (
            preds.where(F.col("split") == "extra").join(runs.where(F.col("task") == "cellType"), "run_id")
            .agg(F.min("run_id")).first()[0]
        )
    run_preds = preds.where(F.col("run_id") == F.lit(run_id)).select("instance_id", F.col("predicted").alias("predicted_type"))
    return L.current_extra_cells(extra).join(run_preds, "instance_id", "left").select(
        "instance_id", "patient_id", "is_cancerous", "predicted_type"
    )
