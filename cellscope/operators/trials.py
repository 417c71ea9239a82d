"""Hyper-parameter search records: grids, trial sampling, best trials and search progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.functions.common import md5_int, seeded_key

# Search grids of the four search configurations: parameter -> values tried.
SEARCH_GRIDS = {
    3: {"l2": [0.001, 0.01, 0.1], "units": [128, 256, 512], "learning_rate": [0.001, 0.01, 0.1]},
    8: {"l2": [0.001, 0.01], "dropout": [0.1, 0.2], "learning_rate": [0.001, 0.01]},
    14: {"dropout": [0.1, 0.2], "units": [128, 256], "learning_rate": [0.001, 0.01]},
    17: {"dropout": [0.1, 0.2], "learning_rate": [0.001, 0.01]},
}
# Trial caps of the four search configurations.
TRIAL_CAPS = {3: 10, 8: 6, 14: 8, 17: 4}

PARAMS = [("l2", "double"), ("units", "int"), ("dropout", "double"), ("learning_rate", "double")]


def grid_points(spark: SparkSession, config_id: int) -> DataFrame:
    """Every point of a configuration's grid; unsearched parameters are null.

    Built by exploding one literal value list per parameter, so the grid is generated in place
    rather than joined.
    """
    grid = SEARCH_GRIDS[config_id]
    df = spark.range(1).select(F.lit(config_id).alias("config_id"))
    for name, dtype in PARAMS:
        if name in grid:
            df = df.withColumn(name, F.explode(F.array(*[F.lit(v).cast(dtype) for v in grid[name]])))
        else:
            df = df.withColumn(name, F.lit(None).cast(dtype))
    return df


def sample_trials(configs: DataFrame, config_id: int, seed: int, max_trials: int | None = None) -> DataFrame:
    """Up to ``max_trials`` distinct grid points in a seeded order, numbered from 1.

    The configuration must be a search configuration of ``configs`` (no fixed learning rate).
    """
    spark = configs.sparkSession
    cap = TRIAL_CAPS[config_id] if max_trials is None else max_trials
    cfg = configs.where((F.col("config_id") == config_id) & F.col("learning_rate").isNull()).select("config_id")
    points = grid_points(spark, config_id).join(cfg, "config_id", "left_semi")
    key = seeded_key(seed, *[F.coalesce(F.col(p).cast("string"), F.lit("-")) for p, _ in PARAMS])
    ordered = points.withColumn("_h", md5_int(key))
    # The grid holds at most a few dozen points.
    w = Window.orderBy("_h", *[p for p, _ in PARAMS])
    return ordered.withColumn("trial_id", F.row_number().over(w).cast("bigint")).where(
        F.col("trial_id") <= cap
    ).select("trial_id", *[p for p, _ in PARAMS])


def trial_scores(trials: DataFrame, clean: DataFrame) -> DataFrame:
    """Per (project, trial): best non-null validation accuracy over all its runs' epochs and the
    first epoch reaching it (earliest run on ties)."""
    runs = trials.select("project", "trial_id", "run_id").distinct()
    epochs = clean.where(F.col("val_accuracy").isNotNull()).select("run_id", "epoch", "val_accuracy")
    joined = runs.join(epochs, "run_id")
    best = joined.groupBy("project", "trial_id").agg(
        F.min(F.struct((-F.col("val_accuracy")).alias("neg"), F.col("epoch"), F.col("run_id"))).alias("b")
    )
    return best.select("project", "trial_id", (-F.col("b.neg")).alias("score"), F.col("b.epoch").alias("best_epoch"))


def latest_trial_params(trials: DataFrame) -> DataFrame:
    order = F.struct("recorded_at", "run_id", "l2", "units", "dropout", "learning_rate")
    return trials.groupBy("project", "trial_id").agg(F.max(order).alias("p")).select(
        "project", "trial_id", "p.l2", "p.units", "p.dropout", "p.learning_rate"
    )


def best_trials(trials: DataFrame, clean: DataFrame, k: int = 1) -> DataFrame:
    """Top ``k`` trials per project by score, then trial id, with their grid values."""
    scored = trial_scores(trials, clean).join(latest_trial_params(trials), ["project", "trial_id"])
    # One row per trial: the window runs over the per-trial summary.
    w = Window.partitionBy("project").orderBy(F.desc("score"), "trial_id")
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "project", "rank", "trial_id", "score", F.col("best_epoch").cast("int"),
        "l2", "units", "dropout", "learning_rate",
    )


def search_progress(trials: DataFrame, runs: DataFrame) -> DataFrame:
    """Per project: its configuration, distinct trials, trials rerun after a restart, rows and
    trials left before the configuration's cap."""
    per_trial = trials.groupBy("project", "trial_id").agg(F.count(F.lit(1)).alias("rows"))
    per_project = per_trial.groupBy("project").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(F.col("rows") > 1).alias("reruns"),
        F.sum("rows").alias("runs"),
    )
    config = (
        trials.select("project", "run_id").join(runs.select("run_id", "config_id"), "run_id")
        .groupBy("project").agg(F.min("config_id").alias("config_id"))
    )
    caps = F.create_map(*[x for c, cap in TRIAL_CAPS.items() for x in (F.lit(c), F.lit(cap))])
    return per_project.join(config, "project", "left").select(
        "project", "config_id", "trials", "reruns", F.col("runs").cast("bigint"),
        F.greatest(F.try_element_at(caps, F.col("config_id")) - F.col("trials"), F.lit(0)).cast("bigint").alias("remaining"),
    )
