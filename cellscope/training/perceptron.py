"""Training and scoring with Spark ML's multilayer perceptron.

An epoch is one ``fit`` of a few full-batch L-BFGS steps that starts from the weights of the epoch
before, so validation rows can stop the training and a saved model can be trained further. The
method is the same for every table size: Spark sums the gradient over all partitions. With shards,
each shard's rows train a copy of the epoch's first weights side by side, and the mean of their
weights goes on.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml.classification import MultilayerPerceptronClassificationModel as Model
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from cellscope.functions.common import argmax_first
from cellscope.session import run_dir

# L-BFGS steps in one epoch.
STEPS = 10
# Once an epoch lowers the train loss by a smaller share than this, later ones take one plain gradient
# step: near an optimum, L-BFGS spends many passes over the rows on searches that find no better one.
CONVERGED = 0.001
HISTORY_SCHEMA = "epoch int, loss double, val_loss double, accuracy double, val_accuracy double"


@dataclass
class FitResult:
    """``best`` is the model of the first epoch with the highest validation accuracy, ``last`` that
    of the last epoch; ``history`` has one tuple of :data:`HISTORY_SCHEMA` per epoch."""

    best: Model
    last: Model
    best_epoch: int
    history: list[tuple]

    @property
    def best_val_accuracy(self) -> float | None:
        return self.history[self.best_epoch - 1][4]


def full_rounds(tasks: int, cores: int) -> int:
    """``tasks``, or a few less where some cores would have nothing to do in the last round."""
    return tasks if tasks <= cores else tasks - tasks % cores


def training_rows(rows: DataFrame, label_col: str, parts: int, shards: int = 1) -> list[DataFrame]:
    """Train and validation rows of ``rows`` (``instance_id``, ``split``, ``features``) as labelled
    vectors, written and read back by shard; a hash of the id deals them out. Each shard is laid out by
    id over at least ``parts`` partitions, so the order of the input does not matter."""
    path = run_dir(rows.sparkSession, "training_rows")
    # Rows without features are left out after the write: a filter on features would compute them twice.
    labelled = rows.where(F.col("split").isin("train", "validation")).select(
        "instance_id", "split", F.col(label_col).cast("double").alias("label"),
        F.when(F.col("features").isNotNull(), array_to_vector("features")).alias("features"),
        F.pmod(F.xxhash64("instance_id"), F.lit(shards)).cast("int").alias("shard"),
    )
    labelled.write.partitionBy("shard").parquet(path)
    written = rows.sparkSession.read.schema(labelled.schema).parquet(path).where(F.col("features").isNotNull())
    shard = lambda i: written.where(F.col("shard") == i).drop("shard")
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return [s.repartition(max(parts, full_rounds(s.rdd.getNumPartitions(), cores)), "instance_id").sortWithinPartitions("instance_id")
            for s in map(shard, range(shards))]


def vectors(rows: DataFrame, label_col: str) -> DataFrame:
    """``label`` and ``features`` of ``rows`` as Spark ML takes them."""
    return rows.select(F.col(label_col).cast("double").alias("label"), array_to_vector("features").alias("features"))


def mean_weights(models: list[Model], rows: list[int]) -> DenseVector:
    """Mean of the models' weights, each counted by the rows it was trained on."""
    return DenseVector(sum(n * m.weights.toArray() for m, n in zip(models, rows)) / sum(rows))


def score(rows: DataFrame, model: Model) -> DataFrame:
    """``rows`` with ``scores`` (one per class, summing to 1) and ``predicted``, the class of the first
    highest score. Rows without ``features`` get nulls."""
    blank = F.array_repeat(F.lit(0.0), model.numFeatures)
    ready = rows.withColumn("_vector", array_to_vector(F.coalesce("features", blank)))
    scored = model.copy({model.featuresCol: "_vector", model.probabilityCol: "_probability",
                         model.rawPredictionCol: "", model.predictionCol: ""}).transform(ready)
    return scored.withColumn("scores", F.when(F.col("features").isNotNull(), vector_to_array("_probability"))) \
        .withColumn("predicted", argmax_first(F.col("scores"))).drop("_vector", "_probability")


def evaluate(rows: DataFrame, model: Model) -> dict[str, tuple[float, float]]:
    """Mean cross-entropy and share of right predictions per split of :func:`training_rows`."""
    p = vector_to_array("probability")
    found = model.transform(rows).groupBy("split").agg(
        F.avg(-F.log(F.greatest(F.element_at(p, F.col("label").cast("int") + 1), F.lit(1e-15)))).alias("loss"),
        F.avg((argmax_first(p) == F.col("label")).cast("double")).alias("accuracy"),
    )
    return {r.split: (max(r.loss, 0.0), r.accuracy) for r in found.collect()}


def fit(rows: DataFrame, label_col: str, n_classes: int, hidden: int, max_epochs: int, patience: int | None,
        seed: int = 42, initial: Model | None = None, steps: int = STEPS, parts: int = 1, shards: int = 1,
        redrawn: Callable[[int], DataFrame] | None = None, ready: list[DataFrame] | None = None) -> FitResult:
    """Train one hidden layer of ``hidden`` units on the train rows of ``rows``.

    Training ends ``patience`` epochs after the last strict improvement of the validation accuracy,
    or after ``max_epochs``. ``initial`` gives the first weights; without it they are drawn from
    ``seed``. The rows are spread over at least ``parts`` partitions, which pays when they are wide
    but few. With several ``shards``, every train row belongs to one of them; in each epoch the shards
    are trained at the same time, and one model takes the mean of their weights. ``redrawn`` gives the
    rows that an epoch trains on in place of the train rows, such as copies drawn for that epoch; the
    history still measures the train rows as they are. ``ready`` holds the :func:`training_rows` of ``rows``
    where several fits share them; the caller keeps and releases them. Without a train row there is nothing to fit and a
    ValueError is raised.
    """
    split = ready or [s.persist(StorageLevel.MEMORY_AND_DISK) for s in training_rows(rows, label_col, parts, shards)]
    data = reduce(DataFrame.unionByName, split)
    sizes = [s.where(F.col("split") == "train").count() for s in split]
    train = [s.where(F.col("split") == "train") for s, n in zip(split, sizes) if n]
    sizes = [n for n in sizes if n]
    if not train:
        raise ValueError("no rows to train on")
    layers = [train[0].select("features").first().features.size, hidden, n_classes]

    def run(data: DataFrame, weights, steps: int) -> Model:
        trainer = MultilayerPerceptronClassifier(layers=layers, maxIter=steps, seed=seed, solver=solver)
        return (trainer.setInitialWeights(weights) if weights is not None else trainer).fit(data)

    def next_model(epoch: int, weights, steps: int) -> Model:
        if redrawn:
            return run(vectors(redrawn(epoch), label_col), weights, steps)
        if len(train) == 1:
            return run(train[0], weights, steps)
        with ThreadPoolExecutor(len(train)) as pool:
            fitted = list(pool.map(inheritable_thread_target(rows.sparkSession)(lambda t: run(t, weights, steps)), train))
        return run(train[0], mean_weights(fitted, sizes), 0)  # without a step: a model of these weights

    model, best, best_epoch, history, solver = initial, None, 0, [], "l-bfgs"
    for epoch in range(1, max_epochs + 1):
        model = next_model(epoch, model.weights if model is not None else None, steps)
        found = evaluate(data, model)
        loss, accuracy = found["train"]
        if history and not redrawn and loss > history[-1][1] * (1 - CONVERGED):
            solver, steps = "gd", 1
        val_loss, val_accuracy = found.get("validation", (None, None))
        history.append((epoch, loss, val_loss, accuracy, val_accuracy))
        top = history[best_epoch - 1][4] if best_epoch else None
        if best is None or (val_accuracy is not None and val_accuracy > top):
            best, best_epoch = model, epoch
        if patience is not None and epoch - best_epoch >= patience:
            break
    for s in split if ready is None else []:
        s.unpersist()
    return FitResult(best, model, best_epoch, history)
