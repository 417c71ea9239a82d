"""Classifier evaluation: clean scored rows, confusion counts and metrics derived from them.

Scored rows are scanned once into confusion counts per (run, split, actual, predicted);
accuracy, per-class precision/recall/F1, macro and weighted averages and model comparisons are
all computed from those counts, which hold at most K*K rows per run and split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.common import argmax_first, safe_div
from cellscope.functions.ranking import ordered_rank

def task_classes(task: F.Column) -> F.Column:
    return F.when(task == "cellType", 4).when(task == "isCancerous", 2)


def clean_scores(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per (run, cell): the latest ``scored_at`` (ties to the smaller split), with the
    first highest score as ``predicted`` (null when a score is NaN or null) and the run's K.

    The latest row is picked by a ``min`` over a struct in a partially aggregated groupBy; the
    runs table joins in after the aggregate, when it is one row per run.
    """
    order = F.struct(
        (-F.unix_micros("scored_at")).alias("neg_ts"),
        F.col("split"), F.col("actual"), F.col("scores"),
    )
    latest = scores.groupBy("run_id", "InstanceID").agg(F.min(order).alias("r"))
    k = runs.select("run_id", task_classes(F.col("task")).alias("k"))
    return latest.join(k, "run_id", "left").select(
        "run_id",
        F.col("InstanceID").alias("instance_id"),
        F.col("r.split").alias("split"),
        F.col("r.actual").alias("actual"),
        argmax_first(F.col("r.scores")).alias("predicted"),
        F.col("k").cast("int").alias("k"),
        F.col("r.scores").alias("scores"),
    )


def evaluable(predictions: DataFrame) -> DataFrame:
    return predictions.where(F.col("actual").isNotNull() & F.col("predicted").isNotNull())


def confusion_counts(predictions: DataFrame, by: list[str]) -> DataFrame:
    """Rows per ``by`` + (actual, predicted), for rows with both labels."""
    return evaluable(predictions).groupBy(*by, "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(predictions: DataFrame, by: list[str]) -> DataFrame:
    """All K x K (actual, predicted) pairs for every group with rows, zeros included.

    The pair grid is generated from the groups' own K with ``sequence``; no join with a class
    table is needed.
    """
    counts = confusion_counts(predictions, by)
    groups = evaluable(predictions).groupBy(*by).agg(F.max("k").alias("k"))
    grid = groups.select(
        *by,
        F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("actual"),
        "k",
    ).select(*by, "actual", F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("predicted"))
    return grid.join(counts, by + ["actual", "predicted"], "left").select(
        *by, F.col("actual").cast("int"), F.col("predicted").cast("int"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def accuracy(counts: DataFrame, by: list[str]) -> DataFrame:
    return counts.groupBy(*by).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).cast("bigint").alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("rows"))


def per_class_report(counts: DataFrame, by: list[str]) -> DataFrame:
    """Precision, recall, F1 and support per class seen as actual or predicted in each group;
    each metric is 0 when its denominator is 0."""
    nz = counts.where(F.col("n") > 0)
    as_actual = nz.groupBy(*by, F.col("actual").alias("class_id")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("n")).otherwise(0)).alias("tp"),
    )
    as_pred = nz.groupBy(*by, F.col("predicted").alias("class_id")).agg(F.sum("n").alias("pred"))
    joined = as_actual.join(as_pred, by + ["class_id"], "full")
    support = F.coalesce(F.col("support"), F.lit(0))
    tp = F.coalesce(F.col("tp"), F.lit(0))
    pred = F.coalesce(F.col("pred"), F.lit(0))
    return joined.select(
        *by,
        F.col("class_id").cast("int"),
        safe_div(tp, pred).alias("precision"),
        safe_div(tp, support).alias("recall"),
        safe_div(2 * tp, support + pred).alias("f1"),
        support.cast("bigint").alias("support"),
    )


def macro_f1(report: DataFrame, by: list[str]) -> DataFrame:
    return report.groupBy(*by).agg(
        F.avg("f1").alias("macro_f1"), F.count(F.lit(1)).cast("int").alias("n_classes")
    )


def report_averages(report: DataFrame, by: list[str]) -> DataFrame:
    """Macro (plain mean) and support-weighted averages of precision, recall and F1."""
    total = F.sum("support")
    macro = report.groupBy(*by).agg(
        F.lit("macro").alias("average"),
        F.avg("precision").alias("precision"), F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
        total.cast("bigint").alias("support"),
    )
    weighted = report.groupBy(*by).agg(
        F.lit("weighted").alias("average"),
        safe_div(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
        safe_div(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
        safe_div(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
        total.cast("bigint").alias("support"),
    )
    return macro.unionByName(weighted)


def compare_models(averages: DataFrame, runs: DataFrame) -> DataFrame:
    """Weighted F1 per split as columns, train-to-test gap and rank by validation F1 per task."""
    weighted = averages.where(F.col("average") == "weighted")
    wide = weighted.groupBy("run_id").agg(
        F.max(F.when(F.col("split") == "train", F.col("f1"))).alias("f1_train"),
        F.max(F.when(F.col("split") == "validation", F.col("f1"))).alias("f1_validation"),
        F.max(F.when(F.col("split") == "test", F.col("f1"))).alias("f1_test"),
    )
    with_task = wide.join(runs.select("run_id", "task"), "run_id", "left").withColumn(
        "_unscored", F.col("f1_validation").isNull()
    )
    # Runs grow with the data and a task has two values: ranked by range slices, not a window
    # that would put every run of a task in one partition.
    ranked = ordered_rank(with_task, [F.desc("f1_validation"), "run_id"], "_pos", groups=["task", "_unscored"])
    return ranked.select(
        "run_id", "task", "f1_train", "f1_validation", "f1_test",
        (F.col("f1_train") - F.col("f1_test")).alias("gap"),
        F.when(~F.col("_unscored"), F.col("_pos") + 1).cast("int").alias("rank"),
    )
