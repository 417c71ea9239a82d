"""Training, scoring, pseudo-labelling and search jobs over the labelled image table.

Every job starts from the raw tables, builds (and writes) the labelled image table, trains with
:func:`cellscope.training.perceptron.fit`, and writes its history, model and results to fresh
folders of the shared directory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions import pixels as PX
from cellscope.functions.common import CANCER_NAMES, CANCEROUS_TYPE, CELL_TYPE_NAMES, map_literal, strip_ws
from cellscope.operators import evaluation as E
from cellscope.operators import images as IM
from cellscope.operators import labels as L
from cellscope.operators.prepare import split_patients
from cellscope.plans.common import tables, write_table
from cellscope.plans.images import build_labelled_image_table, ingest_patch_images, join_clean_tables
from cellscope.plans.labels import ingest_cell_labels
from cellscope.session import run_dir
from cellscope.training.augment import augment
from cellscope.training.configs import TrainConfig, load_config
from cellscope.training.perceptron import HISTORY_SCHEMA, FitResult, Model, fit, score
from cellscope.training.search import best_trial, search_units

# Configurations that set task, patience and epochs of the jobs.
CELL_TYPE_CONFIG = 1
CANCER_CONFIG = 11
CLASS_NAMES = {"cell_type": CELL_TYPE_NAMES, "is_cancerous": CANCER_NAMES}
# Hidden units over texture values and over raw pixels.
TEXTURE_UNITS = 64
PIXEL_UNITS = 256
# L-BFGS steps of a baseline fit, which has no epochs.
BASELINE_STEPS = 40
# Augmented copies of each training cell.
COPIES = 3


def train_config(spark: SparkSession, root: str, config_id: int) -> TrainConfig:
    (configs,) = tables(spark, root, "model_configs")
    return load_config(configs, config_id)


def texture_features() -> Column:
    """Texture values of the pixels, scaled to 0..1: what the classifiers see."""
    return PX.rescale(PX.texture(F.col("pixels")))


def labelled_textures(spark: SparkSession, root: str) -> DataFrame:
    return build_labelled_image_table(spark, root).withColumn("features", texture_features())


def labelled_pixels(spark: SparkSession, root: str) -> DataFrame:
    return build_labelled_image_table(spark, root).withColumn("features", PX.rescale(F.col("pixels")))


def store_fit(spark: SparkSession, result: FitResult, label_col: str, job: str) -> str:
    """Write history, class names, best and last model of a fit; returns their folder."""
    folder = run_dir(spark, job)
    spark.createDataFrame(result.history, HISTORY_SCHEMA).coalesce(1).write.parquet(f"{folder}/history")
    spark.createDataFrame(list(CLASS_NAMES[label_col].items()), "class_id int, name string") \
        .coalesce(1).write.parquet(f"{folder}/classes")
    result.best.save(f"{folder}/model")
    result.last.save(f"{folder}/last_model")
    return folder


def fit_classifier(rows: DataFrame, cfg: TrainConfig, job: str, initial: Model | None = None, shards: int = 1) -> Model:
    """Fit a classifier with early stopping, write it with its history, and return the best epoch's model."""
    units = initial.getLayers()[1] if initial else TEXTURE_UNITS
    result = fit(rows, cfg.label_col, cfg.n_classes, units, cfg.max_epochs, cfg.patience, initial=initial, shards=shards)
    store_fit(rows.sparkSession, result, cfg.label_col, job)
    return result.best


def test_predictions(table: DataFrame, model: Model, label_col: str) -> DataFrame:
    return score(table.where(F.col("split") == "test"), model).select(
        "instance_id", F.col(label_col).alias("actual"), "predicted", "scores"
    )


def train_classifier(spark: SparkSession, root: str, config_id: int) -> DataFrame:
    cfg = train_config(spark, root, config_id)
    table = labelled_textures(spark, root)
    return test_predictions(table, fit_classifier(table, cfg, f"train_{cfg.task}"), cfg.label_col)


def train_cell_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Four-class cell-type classifier: trained on train rows, stopped on validation rows
    (patience 10), saved with its class names; one scored row per test cell."""
    return train_classifier(spark, root, CELL_TYPE_CONFIG)


def train_cancer_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Cancerous-or-not classifier (patience 25, at most 100 epochs); one row per test cell."""
    return train_classifier(spark, root, CANCER_CONFIG)


def train_cell_type_classifier_sharded(spark: SparkSession, root: str, shards: int = 4) -> DataFrame:
    """The cell-type classifier trained on all train rows together and again on ``shards`` disjoint parts
    side by side, to see what averaging costs: both models' predictions for every test cell."""
    if shards < 2:
        raise ValueError("shards must be 2 at least")
    cfg = train_config(spark, root, CELL_TYPE_CONFIG)
    table = write_table(labelled_textures(spark, root).drop("pixels"), "sharded_training_cells", ["split"])
    single = test_predictions(table, fit_classifier(table, cfg, "single_training"), cfg.label_col)
    sharded = test_predictions(table, fit_classifier(table, cfg, "sharded_training", shards=shards), cfg.label_col)
    return single.select("instance_id", "actual", F.col("predicted").alias("predicted_single")).join(
        sharded.select("instance_id", F.col("predicted").alias("predicted_sharded")), "instance_id")


def fresh_copies(cells: DataFrame, label_col: str, seed: int) -> Callable[[int], DataFrame]:
    """For each epoch, one random copy of every cell of ``cells``, fixed by ``seed``, epoch and cell."""
    def copies(epoch: int) -> DataFrame:
        drawn = augment(cells, epoch, seed, first_epoch=epoch, features=PX.augmented_texture)
        return drawn.select("instance_id", label_col, "features")

    return copies


def cells_to_augment(cells: DataFrame) -> DataFrame:
    """``cells``, written in as many equal parts as there are cores: every epoch warps all of them anew."""
    return write_table(cells.repartition(cells.sparkSession.sparkContext.defaultParallelism, "instance_id"), "cells_to_augment")


def augmentation_report(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Whether augmentation narrows the gap between train and test: the cell-type classifier trained on
    plain images and on copies drawn anew in every epoch, with rows, accuracy and weighted F1 of each
    split's plain images and the epochs trained."""
    cfg = train_config(spark, root, CELL_TYPE_CONFIG)
    images = labelled_textures(spark, root)
    table = write_table(images.drop("pixels"), "augmentation_cells", ["split"])
    cells = cells_to_augment(images.where(F.col("split") == "train").select("instance_id", cfg.label_col, "pixels"))
    reports = []
    for name, redrawn in (("plain", None), ("augmented", fresh_copies(cells, cfg.label_col, seed))):
        result = fit(table, cfg.label_col, cfg.n_classes, TEXTURE_UNITS, cfg.max_epochs, cfg.patience, seed, redrawn=redrawn)
        store_fit(spark, result, cfg.label_col, f"{name}_training")
        scored = score(table, result.best).withColumnRenamed(cfg.label_col, "actual")
        counts = E.confusion_counts(scored, ["split"])
        weighted = E.report_averages(E.per_class_report(counts, ["split"]), ["split"]).where("average = 'weighted'")
        reports.append(E.accuracy(counts, ["split"]).join(weighted.select("split", F.col("f1").alias("weighted_f1")), "split").select(
            F.lit(name).alias("training"), "split", "rows", "accuracy", "weighted_f1", F.lit(len(result.history)).alias("epochs")))
    return write_table(reports[0].unionByName(reports[1]), "augmentation_report")


def train_mlp_baseline(spark: SparkSession, root: str, task: str = "cellType") -> DataFrame:
    """The one-hidden-layer baseline over raw pixels (2,187 -> 256 -> K): accuracy per split and
    parameter count."""
    cfg = train_config(spark, root, CELL_TYPE_CONFIG if task == "cellType" else CANCER_CONFIG)
    table = labelled_pixels(spark, root)
    result = fit(table, cfg.label_col, cfg.n_classes, PIXEL_UNITS, 1, None, steps=BASELINE_STEPS,
                 parts=spark.sparkContext.defaultParallelism)
    store_fit(spark, result, cfg.label_col, "mlp_baseline")
    return score(table, result.last).groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted") == F.col(cfg.label_col)).cast("double")).alias("accuracy"),
    ).withColumn("n_params", F.lit(result.last.weights.size).cast("bigint"))


def fit_with_validation(spark: SparkSession, root: str, config_id: int = CANCER_CONFIG) -> DataFrame:
    """Per-epoch train and validation loss and accuracy of one dense configuration over image
    textures, until the patience rule stops it; the history and final weights are written."""
    cfg = train_config(spark, root, config_id)
    result = fit(labelled_textures(spark, root), cfg.label_col, cfg.n_classes, TEXTURE_UNITS, cfg.max_epochs,
                 cfg.patience)
    return spark.read.parquet(f"{store_fit(spark, result, cfg.label_col, 'fit_with_validation')}/history")


def continue_training(spark: SparkSession, root: str, config_id: int = CANCER_CONFIG,
                      first_epochs: int = 5, more_epochs: int = 5) -> DataFrame:
    """Train ``first_epochs``, save the model, load it back and train ``more_epochs`` more.

    Returns the history of both phases with continuous epoch numbers, so the second phase can
    be seen to start from the first one's weights (its first loss continues the curve).
    """
    cfg = train_config(spark, root, config_id)
    table = labelled_textures(spark, root)
    first = fit(table, cfg.label_col, cfg.n_classes, TEXTURE_UNITS, first_epochs, None)
    saved = Model.load(f"{store_fit(spark, first, cfg.label_col, 'continue_training')}/last_model")
    second = fit(table, cfg.label_col, cfg.n_classes, TEXTURE_UNITS, more_epochs, None, initial=saved)
    store_fit(spark, second, cfg.label_col, "continue_training")
    rows = [("first", *h) for h in first.history]
    rows += [("continued", first_epochs + epoch, *values) for epoch, *values in second.history]
    return spark.createDataFrame(rows, "phase string, " + HISTORY_SCHEMA)


def cell_type_model(spark: SparkSession, root: str, model_path: str | None = None) -> Model:
    """The model at ``model_path``, or a newly fitted cell-type classifier."""
    if model_path:
        return Model.load(model_path)
    return fit_classifier(labelled_textures(spark, root), train_config(spark, root, CELL_TYPE_CONFIG), "cell_type_model")


def current_cells_with_images(spark: SparkSession, root: str) -> DataFrame:
    """Current main and extra cells that have a usable image: key, source, patient, flag and
    27 x 27 RGB pixels. Only the matching winning files are decoded."""
    labels, extra, images = tables(spark, root, "cell_labels", "cell_extra", "patch_images")
    # Every main cell counts here, also one whose current line has no valid type.
    main = L.current_main_lines(labels).select(
        F.col("InstanceID").alias("instance_id"), F.col("patientID").alias("patient_id"),
        strip_ws(F.col("ImageName")).alias("image_name"),
        (F.col("cellType") == CANCEROUS_TYPE).cast("int").alias("is_cancerous"), F.lit("main").alias("source"),
    )
    ext = L.current_extra_cells(extra).select("instance_id", "patient_id", "image_name", "is_cancerous",
                                              F.lit("extra").alias("source"))
    files = IM.winning_files(images).select("image_name", "data", "height", "width", "n_channels")
    return main.unionByName(ext).join(files, "image_name").select(
        "instance_id", "source", "patient_id", "is_cancerous",
        PX.decode_rgb_27("data", "height", "width", "n_channels").alias("pixels"),
    )


def score_cells(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Scores of a fitted cell-type model for every current cell with a usable image, once each."""
    cells = current_cells_with_images(spark, root).withColumn("features", texture_features())
    return score(cells, cell_type_model(spark, root, model_path)).select("instance_id", "source", "scores", "predicted")


def pseudo_labels(spark: SparkSession, root: str, model: Model) -> DataFrame:
    """Every current extra cell with an image, its predicted cell type and its pixels, with no
    confidence cut; written."""
    extra = current_cells_with_images(spark, root).where(F.col("source") == "extra")
    labelled = score(extra.withColumn("features", texture_features()), model).select(
        "instance_id", "patient_id", "is_cancerous", F.col("predicted").alias("cell_type"),
        F.try_element_at(map_literal(CELL_TYPE_NAMES), F.col("predicted")).alias("cell_type_name"), "pixels",
    )
    return write_table(labelled, "pseudo_labelled_extra")


def pseudo_label_extra_cells(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Every current extra cell with an image labelled by a fitted cell-type model; written."""
    return pseudo_labels(spark, root, cell_type_model(spark, root, model_path)).drop("pixels")


def test_report(predictions: DataFrame, classes: list[int]) -> DataFrame:
    """Precision, recall, F1 and support per class on scored test rows, every class present."""
    counts = E.confusion_counts(predictions.withColumn("_g", F.lit(1)), ["_g"])
    report = E.per_class_report(counts, ["_g"]).drop("_g")
    spark = predictions.sparkSession
    grid = spark.createDataFrame([(c,) for c in classes], "class_id int")
    return grid.join(report, "class_id", "left").select(
        "class_id",
        F.coalesce("precision", F.lit(0.0)).alias("precision"),
        F.coalesce("recall", F.lit(0.0)).alias("recall"),
        F.coalesce("f1", F.lit(0.0)).alias("f1"),
        F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
    )


def self_train_on(spark: SparkSession, root: str, table: DataFrame, model: Model, seed: int = 42) -> DataFrame:
    """Label the extra cells with ``model``, train it further on augmented copies of train and extra
    cells, and report per class on the test rows of ``table``; validation rows stop the training."""
    cfg = train_config(spark, root, CELL_TYPE_CONFIG)
    columns = ["instance_id", "split", "cell_type"]
    extra = pseudo_labels(spark, root, model).withColumn("split", F.lit("train"))
    cells = table.where(F.col("split") == "train").select(*columns, "pixels").unionByName(extra.select(*columns, "pixels"))
    copies = augment(cells, COPIES, seed, features=PX.augmented_texture).select(*columns, "features")
    held = table.where(F.col("split") == "validation").select(*columns, "features")
    tuned = fit_classifier(copies.unionByName(held), cfg, "self_train", initial=model)
    report = test_report(test_predictions(table, tuned, "cell_type"), cfg.classes)
    return write_table(report.withColumnRenamed("class_id", "cell_type"), "self_train_report")


def self_train(spark: SparkSession, root: str) -> DataFrame:
    """One round of self-training: fit a cell-type model, pseudo-label the extra cells, retrain
    from its weights on train plus pseudo-labelled cells with augmentation, and report test
    metrics per class."""
    table = labelled_textures(spark, root)
    model = fit_classifier(table, train_config(spark, root, CELL_TYPE_CONFIG), "cell_type_model")
    return self_train_on(spark, root, table, model)


def class_report(spark: SparkSession, root: str, config_id: int) -> DataFrame:
    """End to end from raw tables: ingest labels and images (written), build and split the
    labelled table, train with early stopping (history and model written), score the test split
    once per cell and write the per-class report."""
    cfg = train_config(spark, root, config_id)
    table = join_clean_tables(ingest_cell_labels(spark, root), ingest_patch_images(spark, root))
    table = table.withColumn("features", texture_features())
    model = fit_classifier(table, cfg, f"{cfg.task}_report")
    report = test_report(test_predictions(table, model, cfg.label_col), cfg.classes)
    names = map_literal(CLASS_NAMES[cfg.label_col])
    return write_table(report.withColumn("name", F.try_element_at(names, F.col("class_id"))), f"{cfg.task}_test_report")


def cell_type_test_report(spark: SparkSession, root: str) -> DataFrame:
    return class_report(spark, root, CELL_TYPE_CONFIG).select(
        F.col("class_id").alias("cell_type"), F.col("name").alias("cell_type_name"), "support", "precision", "recall", "f1")


def cancer_test_report(spark: SparkSession, root: str) -> DataFrame:
    return class_report(spark, root, CANCER_CONFIG).select(
        F.col("class_id").alias("is_cancerous"), F.col("name").alias("label"), "support", "precision", "recall", "f1")


def unseen_patient_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of a cell-type classifier on patients none of whose cells it was trained on: cells are
    split by whole patients, and each test patient gets a row."""
    table = join_clean_tables(ingest_cell_labels(spark, root), ingest_patch_images(spark, root)).drop("split")
    patients = split_patients(table.where(F.col("patient_id").isNotNull()).select("patient_id"))
    table = write_table(table.join(patients, "patient_id").withColumn("features", texture_features()).drop("pixels"),
                        "cells_by_patient", ["split"])
    model = fit_classifier(table, train_config(spark, root, CELL_TYPE_CONFIG), "unseen_patients")
    scored = score(table.where(F.col("split") == "test"), model)
    right = F.count_if(F.col("predicted") == F.col("cell_type"))
    return scored.groupBy("patient_id").agg(F.count(F.lit(1)).alias("cells"), right.alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("cells"))


def patient_composition_report(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Each patient's mix of cell types, over labelled main cells and extra cells labelled by a
    model; where an extra cell came with a cancer flag, whether the model agrees with it."""
    main = ingest_cell_labels(spark, root).select("patient_id", "cell_type", F.lit(False).alias("extra"))
    extra = pseudo_label_extra_cells(spark, root, model_path).select(
        "patient_id", "cell_type", F.lit(True).alias("extra"), F.col("is_cancerous").alias("flag"))
    cells = main.unionByName(extra, allowMissingColumns=True).where(F.col("patient_id").isNotNull())
    agrees = (F.col("cell_type") == CANCEROUS_TYPE) == (F.col("flag") == 1)
    return cells.groupBy("patient_id").agg(
        F.count_if(~F.col("extra")).alias("labelled"),
        F.count_if("extra").alias("predicted"),
        *[F.count_if(F.col("cell_type") == code).alias(name) for code, name in CELL_TYPE_NAMES.items()],
        F.count("flag").alias("flagged"),
        F.count_if(agrees).alias("agreeing"),
    )


def search_hidden_units(spark: SparkSession, root: str, sizes: tuple[int, ...] = (16, 32, 64, 128), epochs: int = 15,
                        store: str | None = None) -> DataFrame:
    """Search the hidden-layer size of the cell-type classifier: every size trained once and scored by
    its best validation accuracy. Trials and models stay in ``store``; a rerun with the same store
    trains only what is missing."""
    trials = search_units(labelled_textures(spark, root), train_config(spark, root, CELL_TYPE_CONFIG), list(sizes),
                          store or run_dir(spark, "search_hidden_units"), epochs)
    return trials.select("units", "score", "best_epoch", "epochs")


def search_then_self_train(spark: SparkSession, root: str, sizes: tuple[int, ...] = (32, 64), epochs: int = 15,
                           store: str | None = None) -> DataFrame:
    """Search the hidden-layer size, train the best model further, let it label the extra cells, retrain
    it on those too, and report test metrics per class."""
    cfg = train_config(spark, root, CELL_TYPE_CONFIG)
    table = labelled_textures(spark, root)
    model, _ = best_trial(search_units(table, cfg, list(sizes), store or run_dir(spark, "search_then_self_train"), epochs))
    return self_train_on(spark, root, table, fit_classifier(table, cfg, "tuned_model", initial=model))


def trial_store(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The search records kept as a trial store partitioned by project, with the state needed
    to resume each search.

    Recorded trials (``search_trials``) are scored from the cleaned training log; each project's
    best trial is flagged (the one a search reloads). Grid points of the project's configuration
    that no recorded trial has tried, up to the configuration's cap, are listed as ``pending``
    with the next trial ids, so a resumed search runs only those. Written by project.
    """
    from pyspark.sql import Window

    from cellscope.operators import history as H
    from cellscope.functions.common import md5_int, seeded_key
    from cellscope.operators.trials import PARAMS, TRIAL_CAPS, grid_points, latest_trial_params, trial_scores

    trials, history, runs, configs = tables(spark, root, "search_trials", "epoch_history", "fit_runs", "model_configs")
    clean = H.clean_history(history)
    project_cfg = trials.select("project", "run_id").join(runs.select("run_id", "config_id"), "run_id") \
        .groupBy("project").agg(F.min("config_id").alias("config_id"))
    params = latest_trial_params(trials)
    scored = params.join(trial_scores(trials, clean), ["project", "trial_id"], "left").join(project_cfg, "project", "left")
    w = Window.partitionBy("project").orderBy(F.desc_nulls_last("score"), "trial_id")
    finished = scored.select(
        "project", "config_id", "trial_id", *[p for p, _ in PARAMS], "score", F.col("best_epoch").cast("int"),
        F.lit("finished").alias("status"), (F.row_number().over(w) == 1).alias("is_best"),
    )
    # Pending grid points: per project, the points of its configuration's grid that no recorded
    # trial has tried, in the seeded sampling order, up to the configuration's cap. The grids
    # hold 47 points in all, so they are broadcast; every window below runs within one project.
    key = [p for p, _ in PARAMS]
    grids = None
    for cid in sorted(TRIAL_CAPS):
        g = grid_points(spark, cid).withColumn("_cap", F.lit(TRIAL_CAPS[cid]))
        grids = g if grids is None else grids.unionByName(g)
    grids = grids.withColumn(
        "_h", md5_int(seeded_key(seed, *[F.coalesce(F.col(p).cast("string"), F.lit("-")) for p in key]))
    )
    candidates = project_cfg.join(F.broadcast(grids), "config_id")
    tried = params.select("project", *key)
    untried = candidates.join(
        tried, [candidates["project"] == tried["project"]] + [candidates[k].eqNullSafe(tried[k]) for k in key],
        "left_anti",
    )
    done = params.groupBy("project").agg(F.count(F.lit(1)).alias("_done"), F.max("trial_id").alias("_max_id"))
    wp = Window.partitionBy("project").orderBy("_h", *key)
    pending = (
        untried.join(done, "project")
        .withColumn("_n", F.row_number().over(wp))
        .where(F.col("_n") <= F.greatest(F.col("_cap") - F.col("_done"), F.lit(0)))
        .select(
            "project", "config_id", (F.col("_max_id") + F.col("_n")).cast("bigint").alias("trial_id"), *key,
            F.lit(None).cast("double").alias("score"), F.lit(None).cast("int").alias("best_epoch"),
            F.lit("pending").alias("status"), F.lit(False).alias("is_best"),
        )
    )
    return write_table(finished.unionByName(pending), "trial_store", ["project"])
