"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram's presence in a text is scaled by its naive Bayes log-count ratio: how much more often
toxic texts of the training rows hold it than clean ones do. Logistic regression on the scaled
features gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.llm.tables import read, stored
from cellscope.llm.words import pieces

SIZES = (3, 4, 5, 6)
BUCKETS = 1 << 20
FACTORS = np.random.default_rng(3).integers(1, 2**31, max(SIZES), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def ngrams(texts: list[str | None]):
    """Yields, per n-gram size, the hash bucket of the n-gram at every character of all texts and
    the position where each text starts; the same positions hold for every size. Texts are
    lower-cased and stand between blanks, so that n-grams also tell how words begin and end."""
    gap = "\0" * max(SIZES)
    padded = [f" {t.lower()} {gap}" if t else gap for t in texts]
    starts = np.concatenate([[0], np.cumsum([len(t) for t in padded])])
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), np.uint32)
    total = codes * FACTORS[0]
    for size in range(2, max(SIZES) + 1):
        total = total[:-1] + codes[size - 1 :] * FACTORS[size - 1]
        if size in SIZES:
            h = (total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * size)
            yield h >> np.uint32(32 - BUCKETS.bit_length() + 1), starts


@dataclass
class Model:
    """Weight and intercept of the classifier; ``weights`` has one entry per n-gram bucket."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        known, found = self.weights != 0, []
        for buckets, starts in ngrams(texts):
            at = np.flatnonzero(known[buckets])
            found.append((np.searchsorted(starts, at, "right") - 1) * BUCKETS + buckets[at])
        found = np.unique(np.concatenate(found))  # an n-gram counts once a text
        sums = np.bincount(found // BUCKETS, self.weights[found % BUCKETS], len(texts))[: len(texts)]
        return 1 / (1 + np.exp(-np.clip(sums + self.intercept, -500, 500)))


def training_rows(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """text, toxic and weight of at most ``most`` labelled documents per class, drawn by a hash of
    their id; weights restore the classes' shares."""
    labels = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}  # two rows
    drawn = [
        labels.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("weight", F.lit(max(1.0, counts.get(toxic, 0) / most)))
        for toxic in (0, 1)
    ]
    return docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id").select("text", "toxic", "weight")


def train(docs: DataFrame, labels: DataFrame, most: int = 8000, features: int = 4096) -> Model:
    """Fit the classifier on at most ``most`` labelled documents of each class, with the
    ``features`` n-grams that tell the classes apart best. With one class or none there is nothing
    to learn: every text then scores that class's label, or 0."""
    rows = stored(training_rows(docs, labels, most), "toxicity")
    weight = {r["toxic"]: (r["w"], r["n"]) for r in rows.groupBy("toxic").agg(F.sum("weight").alias("w"), F.count("*").alias("n")).collect()}
    if len(weight) < 2:
        return Model(np.zeros(BUCKETS), 30.0 if 1 in weight else -30.0)

    def count(batches):
        """Texts of each class that hold each n-gram, summed up per task."""
        held = np.zeros((2, BUCKETS), np.int64)
        for batch in pieces(batches, "text", 1 << 19):  # every n-gram is held at once here
            toxic = batch.column("toxic").to_numpy()
            found = np.unique(np.concatenate([(np.searchsorted(s, np.arange(len(b)), "right") - 1) * BUCKETS + b for b, s in ngrams(batch.column("text").to_pylist())]))
            for label in (0, 1):
                held[label] += np.bincount((found % BUCKETS)[toxic[np.minimum(found // BUCKETS, len(toxic) - 1)] == label], minlength=BUCKETS)
        some = np.flatnonzero(held.sum(0))
        for part in np.array_split(some, len(some) // 50_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(held[0, part]), pa.array(held[1, part])], names=["bucket", "clean", "toxic"])

    held = rows.repartition(8).mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("clean + toxic > 1")
    share = lambda c, n: (F.col(c) + 0.5) / (n + 1.0)
    ratio = F.log(share("toxic", weight[1][1]) / share("clean", weight[0][1]))
    gain = F.abs(ratio) * F.abs(share("toxic", weight[1][1]) - share("clean", weight[0][1]))
    best = held.select("bucket", ratio.alias("ratio"), gain.alias("gain")).orderBy(F.desc("gain"), "bucket").limit(features).toPandas()
    ratios = np.zeros(BUCKETS)
    ratios[best["bucket"]] = best["ratio"]
    column = np.full(BUCKETS, -1)
    column[best["bucket"]] = np.arange(len(best))

    @F.udf(VectorUDT())
    def scaled(text):
        found = np.unique(np.concatenate([b[column[b] >= 0] for b, _ in ngrams([text])]))
        found = found[np.argsort(column[found])]
        return SparseVector(len(best), column[found], ratios[found])

    fit = LogisticRegression(maxIter=30, regParam=0.001, standardization=False, weightCol="weight", labelCol="toxic")
    fitted = fit.fit(stored(rows.repartition(8).select(scaled("text").alias("features"), F.col("toxic").cast("double"), "weight"), "toxicity_features"))
    weights = np.zeros(BUCKETS)
    weights[best["bucket"]] = fitted.coefficients.toArray() * best["ratio"]
    return Model(weights, fitted.intercept)


def with_toxicity(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """Add column ``name`` to ``docs``: 0 to 1, higher where the text is likelier toxic. Null and
    empty texts get the score of a text without any known n-gram. Other columns stay; one that is
    called ``name`` already is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast((np.flatnonzero(model.weights), model.weights[model.weights != 0], model.intercept))

    def add(batches):
        at, values, intercept = shared.value
        weights = np.zeros(BUCKETS)
        weights[at] = values
        own = Model(weights, intercept)
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.score(batch.column("text").to_pylist()))], names=[*batch.schema.names, name])

    docs = docs.drop(name)
    return docs.mapInArrow(add, T.StructType([*docs.schema, T.StructField(name, T.DoubleType())]))


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, by a classifier trained on those with labels."""
    return with_toxicity(docs, train(docs, labels), "_toxicity").where(F.col("_toxicity") < threshold).drop("_toxicity")


def held_out(doc_id: Column) -> Column:
    """Whether a document's labels are kept for measuring: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out fifth."""
    docs = read(spark, root, "documents")
    model = train(docs, read(spark, root, "labels").where(~held_out(F.col("doc_id"))))
    scored = with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
