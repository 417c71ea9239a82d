"""Training: learning, the stop rule, saved models, rows without an image and search resume."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellscope.operators.history import early_stop
from cellscope.plans.training import cells_to_augment, fresh_copies, texture_features
from cellscope.training.configs import load_config
from cellscope.training.perceptron import Model, fit, full_rounds, mean_weights, score, training_rows


def synthetic_cells(spark, n=240, seed=3):
    """Made-up images for the test: a bright disc whose radius gives the class, plus noise."""
    rng = np.random.default_rng(seed)
    rows = []
    r, c = np.meshgrid(np.arange(27), np.arange(27), indexing="ij")
    for i in range(n):
        label = i % 2
        disc = ((r - 13) ** 2 + (c - 13) ** 2) <= (4 + 5 * label) ** 2
        img = (40 + 150 * disc[..., None] + rng.integers(0, 40, (27, 27, 3))).clip(0, 255)
        split = "train" if i % 5 < 3 else ("validation" if i % 5 == 3 else "test")
        rows.append((i, split, label, img.astype(int).ravel().tolist()))
    return spark.createDataFrame(rows, "instance_id long, split string, cell_type int, pixels array<int>") \
        .withColumn("features", texture_features())


def test_fit_learns_and_its_stop_agrees_with_the_log_rule(spark):
    res = fit(synthetic_cells(spark), "cell_type", 2, 8, max_epochs=40, patience=3)
    assert [h[0] for h in res.history] == list(range(1, len(res.history) + 1))
    assert res.best_val_accuracy >= 0.9 and all(h[1] >= 0 and h[2] >= 0 for h in res.history)
    log = spark.createDataFrame([(1, h[0], h[4]) for h in res.history], "run_id long, epoch int, val_accuracy double")
    got = early_stop(log, spark.createDataFrame([(1, 3)], "run_id long, patience int")).first()
    assert (got.stop_epoch, got.best_epoch) == (len(res.history), res.best_epoch)


def test_saved_model_scores_the_same_and_null_images_score_null(spark, tmp_path):
    data = synthetic_cells(spark, n=60)
    model = fit(data, "cell_type", 2, 8, max_epochs=1, patience=None).last
    model.save(str(tmp_path / "model"))
    odd = data.withColumn("features", F.when(F.col("instance_id") != 7, F.col("features")))
    a = {r.instance_id: r for r in score(data, model).collect()}
    b = {r.instance_id: r for r in score(odd.repartition(3), Model.load(str(tmp_path / "model"))).collect()}
    assert b[7].scores is None and b[7].predicted is None
    assert all(np.allclose(a[i].scores, b[i].scores) and abs(sum(a[i].scores) - 1) < 1e-6 for i in a if i != 7)


def test_no_train_rows_is_an_error(spark):
    with pytest.raises(ValueError):
        fit(synthetic_cells(spark, n=10).where("split = 'test'"), "cell_type", 2, 8, 1, None)


def test_only_plain_dense_configurations_load(spark):
    configs = spark.createDataFrame(
        [(1, "cellType", "mlp", None, None, 0.01, 10, 50), (2, "cellType", "mlp", None, 0.1, 0.01, 10, 50),
         (3, "cellType", "lenet", None, None, 0.01, 10, 50)],
        "config_id int, task string, body string, dropout double, l2 double, learning_rate double, patience int, max_epochs int",
    )
    assert load_config(configs, 1).classes == [0, 1, 2, 3]
    for config_id in (2, 3, 9):
        with pytest.raises(ValueError):
            load_config(configs, config_id)


def test_shards_train_one_model_on_all_rows(spark):
    """Shards of 240 cells, one of them without any, give a model about as good as undivided training."""
    cells = synthetic_cells(spark)
    together = fit(cells, "cell_type", 2, 8, max_epochs=6, patience=None)
    apart = fit(cells.repartition(5), "cell_type", 2, 8, max_epochs=6, patience=None, shards=3)
    assert len(apart.history) == 6 and apart.best_val_accuracy >= together.best_val_accuracy - 0.05
    few = cells.where("instance_id < 5")
    assert len(fit(few, "cell_type", 2, 4, max_epochs=2, patience=None, shards=16).history) == 2


def test_mean_weights_count_rows(spark):
    cells = synthetic_cells(spark, n=40)
    a, b = (fit(cells, "cell_type", 2, 2, max_epochs=n, patience=None).last for n in (1, 2))
    assert np.allclose(mean_weights([a, b], [1, 3]).toArray(), (a.weights.toArray() + 3 * b.weights.toArray()) / 4)


def test_every_epoch_trains_on_its_own_copies(spark):
    cells = synthetic_cells(spark, n=100)
    copies = fresh_copies(cells.where("split = 'train'"), "cell_type", seed=7)
    one, two, again = ({r.instance_id: r.features for r in copies(e).collect()} for e in (1, 2, 1))
    assert one == again and all(one[i] != two[i] for i in one)
    asked = []
    result = fit(cells, "cell_type", 2, 8, 5, None, redrawn=lambda epoch: asked.append(epoch) or copies(epoch))
    assert asked == [1, 2, 3, 4, 5] == [h[0] for h in result.history]
    assert result.best_val_accuracy >= 0.8


def test_training_rows_compute_features_once(spark):
    """Of 20 made-up cells, two have no image."""
    computed = spark.sparkContext.accumulator(0)

    @F.udf("array<double>")
    def features(i):
        computed.add(1)
        return [float(i)] if i % 10 else None

    cells = spark.range(20).select(F.col("id").alias("instance_id"), F.lit("train").alias("split"), F.lit(1).alias("cell_type"))
    (rows,) = training_rows(cells.withColumn("features", features("instance_id")), "cell_type", 1)
    assert sorted(r.features[0] for r in rows.collect()) == [i for i in range(20) if i % 10]
    assert computed.value == 20


def test_no_core_is_idle_in_the_last_round():
    assert [full_rounds(n, 6) for n in (1, 5, 6, 7, 13, 18, 23)] == [1, 5, 6, 6, 12, 18, 18]


def test_cells_to_augment_are_dealt_out_evenly(spark):
    cores = spark.sparkContext.defaultParallelism
    cells = spark.range(400 * cores).withColumnRenamed("id", "instance_id").coalesce(1)
    held = cells_to_augment(cells).groupBy(F.input_file_name()).count().collect()
    assert len(held) == cores and max(r[1] for r in held) < 600
