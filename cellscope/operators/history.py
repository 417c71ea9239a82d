"""Training-log operators: cleaning restarted logs, learning curves and the early-stopping rule.

Windows here are partitioned by run and ordered by epoch; a run's log is bounded by its epoch
cap, so no window holds more than one run's epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["loss", "val_loss", "accuracy", "val_accuracy"]


def clean_history(history: DataFrame) -> DataFrame:
    """One line per (run, epoch): the latest ``logged_at``; distinct lines tied on it go to the
    smaller loss, NaN last (Spark orders NaN above every number)."""
    order = F.struct(
        (-F.unix_micros("logged_at")).alias("neg_ts"),
        "loss", "val_loss", "accuracy", "val_accuracy", "logged_at",
    )
    return history.groupBy("run_id", "epoch").agg(F.min(order).alias("r")).select(
        "run_id", "epoch", "r.loss", "r.val_loss", "r.accuracy", "r.val_accuracy", "r.logged_at"
    )


def learning_curve(clean: DataFrame) -> DataFrame:
    """Long form: (run, epoch, split, metric, value) with NaN and null kept."""
    entries = F.array(
        F.struct(F.lit("train").alias("split"), F.lit("loss").alias("metric"), F.col("loss").alias("value")),
        F.struct(F.lit("validation").alias("split"), F.lit("loss").alias("metric"), F.col("val_loss").alias("value")),
        F.struct(F.lit("train").alias("split"), F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value")),
        F.struct(F.lit("validation").alias("split"), F.lit("accuracy").alias("metric"), F.col("val_accuracy").alias("value")),
    )
    return clean.select("run_id", "epoch", F.explode(entries).alias("e")).select(
        "run_id", "epoch", "e.split", "e.metric", "e.value"
    )


def early_stop(clean: DataFrame, patience: DataFrame, metric: str = "val_accuracy") -> DataFrame:
    """Per run: epochs logged, the epoch where patience-based early stopping fires, the best
    epoch and its metric value.

    An epoch improves when its metric is non-null and strictly above every earlier non-null
    value (the first non-null epoch improves). The run stops at the first epoch that lies
    ``patience`` or more epochs after the last improvement. The best epoch is the last
    improvement at or before the stop (over all epochs when the rule never fires).
    """
    w = Window.partitionBy("run_id").orderBy("epoch")
    prev_best = F.max(metric).over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = clean.select("run_id", "epoch", metric).withColumn(
        "_improves",
        F.col(metric).isNotNull() & (prev_best.isNull() | (F.col(metric) > prev_best)),
    )
    last_imp = F.max(F.when(F.col("_improves"), F.col("epoch"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    marked = flagged.withColumn("_last_imp", last_imp).join(patience, "run_id", "left")
    stops = marked.withColumn(
        "_stops",
        F.col("_last_imp").isNotNull() & F.col("patience").isNotNull()
        & ((F.col("epoch") - F.col("_last_imp")) >= F.col("patience")),
    )
    per_run = stops.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("int").alias("epochs_logged"),
        F.min(F.when(F.col("_stops"), F.col("epoch"))).alias("stop_epoch"),
        F.collect_list(
            F.when(F.col("_improves"), F.struct(F.col("epoch"), F.col(metric).alias("v")))
        ).alias("_imps"),
    )
    # Improvements are few per run (each one raises the best value); pick the last one at or
    # before the stop epoch.
    eligible = F.filter(
        F.col("_imps"),
        lambda s: F.col("stop_epoch").isNull() | (s["epoch"] <= F.col("stop_epoch")),
    )
    best = F.array_max(eligible)
    return per_run.select(
        "run_id", "epochs_logged", F.col("stop_epoch").cast("int"),
        best["epoch"].cast("int").alias("best_epoch"),
        best["v"].alias("best_val_accuracy"),
    )


def diverged_runs(clean: DataFrame) -> DataFrame:
    nan = clean.where(F.isnan("loss"))
    return nan.groupBy("run_id").agg(
        F.min("epoch").alias("first_nan_epoch"), F.count(F.lit(1)).alias("nan_epochs")
    )


def overfitting_gap(clean: DataFrame, stops: DataFrame) -> DataFrame:
    """Train minus validation accuracy at the best epoch and at the last logged epoch."""
    gap = F.col("accuracy") - F.col("val_accuracy")
    per_run = clean.join(stops.select("run_id", "best_epoch"), "run_id", "left").groupBy("run_id").agg(
        F.max("epoch").alias("last_epoch"),
        F.max(F.when(F.col("epoch") == F.col("best_epoch"), gap)).alias("gap_best"),
        F.max_by(gap, F.col("epoch")).alias("gap_last"),
    )
    return per_run.select("run_id", F.col("last_epoch").cast("int"), "gap_best", "gap_last")


def config_leaderboard(runs: DataFrame, stops: DataFrame, configs: DataFrame) -> DataFrame:
    """Per configuration: runs, runs with a best validation accuracy, its mean and maximum, and
    the rank by maximum within the task (ties by config)."""
    per_run = runs.select("run_id", "config_id").join(stops.select("run_id", "best_val_accuracy"), "run_id", "left")
    per_config = per_run.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("best_val_accuracy").alias("scored_runs"),
        F.avg("best_val_accuracy").alias("mean_best"),
        F.max("best_val_accuracy").alias("max_best"),
    )
    # model_configs is a fixed table of 22 rows.
    joined = per_config.join(F.broadcast(configs.select("config_id", "task", "body")), "config_id", "left")
    w = Window.partitionBy("task").orderBy(F.desc_nulls_last("max_best"), "config_id")
    return joined.select(
        "config_id", "task", "body", "runs", "scored_runs", "mean_best", "max_best",
        F.row_number().over(w).cast("int").alias("rank"),
    )
