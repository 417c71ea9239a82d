"""Hard negatives for contrastive training, by filtering on summaries of vector segments.

Each segment of a vector is summed up by its mean and deviation. For two vectors, the product of
a segment's means, plus or minus the product of its deviations, bounds what the segment adds to
their inner product. Pairs whose bounds rule them out go first under long segments, then under
shorter ones, and only what is left is multiplied out.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.llm.nearest import block_pairs, whole_vectors
from cellscope.llm.tables import read, stored
from cellscope.llm.vectors import dense, widened

SEGMENTS = (16, 4)  # dimensions in a segment, level by level

Summary = list[tuple[np.ndarray, np.ndarray]]


def summaries(vectors: np.ndarray) -> Summary:
    """For each level: means and deviations of each vector's segments, times the root of their length,
    so that the product of two means or deviations counts for the whole segment."""
    levels = []
    for length in SEGMENTS:
        parts = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % length))).astype(float).reshape(len(vectors), -1, length)
        levels.append((parts.mean(2) * length**0.5, parts.std(2) * length**0.5))
    return levels


def survivors(query: int, asked: Summary, known: Summary, alive: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Those of the rows ``alive`` that ``keep`` (least, most) lets through at every level."""
    for (mean_a, spread_a), (mean_b, spread_b) in zip(asked, known):
        middle, slack = mean_b[alive] @ mean_a[query], spread_b[alive] @ spread_a[query] * (1 + 1e-9) + 1e-3
        alive = alive[keep(middle - slack, middle + slack)]
    return alive


def reachable(k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether a row may be among the ``k`` best: ``k`` rows surely reach what the others are held to."""
    return lambda least, most: most >= (np.partition(least, len(least) - k)[len(least) - k] if len(least) > k else -np.inf)


def within(windows: list[tuple[float, float]], k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether a row may be among the ``k`` best of one of the ``windows`` (lowest, highest score)."""

    def keep(least, most):
        open_ = np.zeros(len(least), bool)
        for low, high in windows:
            sure = np.sort(least[(least >= low) & (most <= high)])
            floor = sure[-k] if len(sure) >= k else low
            open_ |= (most >= max(low, floor)) & (least <= high)
        return open_

    return keep


def exact(asked: pa.StructArray, found: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Both sides' vectors as matrices of one width whose products are exact."""
    a, b = dense(asked.field("vector")), dense(found.field("vector"))
    width = max(a.shape[1], b.shape[1])
    a, b = widened(a, width), widened(b, width)
    small = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width < 2**52
    return (a.astype(float), b.astype(float)) if small else (a.astype(object), b.astype(object))


def column(rows: pa.StructArray, name: str) -> np.ndarray:
    return rows.field(name).to_numpy(zero_copy_only=False)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, rows_per_block: int = 4096, anchors_per_block: int = 1024, together: int = 4) -> DataFrame:
    """For each anchor and each of its ``positives`` best matches of its own label: the ``negatives`` best
    matches of other labels whose score is ``low`` to ``high`` percent of the positive's.

    Both tables have vec_id, vector (arrays of whole numbers) and label; the score is the inner
    product, and ties go to the smaller vec_id. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score. Rows with the anchor's own id are never its
    matches; of several rows with one id the smallest by label and vector is the anchor, while as
    matches repeated rows count each. Rows with a null take no part; shorter vectors count as filled up
    with zeros; an anchor without matches has no rows, and an empty table gives none."""
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.col("label").isNotNull()
    rows = vectors.where(usable).select("vec_id", "vector", "label")
    anchors = anchors.where(usable).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_r")).select("vec_id", "_r.vector", "_r.label")

    def find_positives(batches):
        for batch in batches:
            for asked, found in zip(batch.column("q_rows"), batch.column("c_rows")):
                asked, found = asked.values, found.values
                a, b = exact(asked, found)
                ids, label, own, own_label = column(found, "vec_id"), column(found, "label"), column(asked, "vec_id"), column(asked, "label")
                of_a, of_b, out = summaries(a), summaries(b), []
                for q in range(len(a)):
                    alive = survivors(q, of_a, of_b, np.flatnonzero((label == own_label[q]) & (ids != own[q])), reachable(positives))
                    scores = b[alive] @ a[q]
                    best = np.lexsort((ids[alive], -scores))[:positives]
                    out += [(int(own[q]), int(ids[alive[i]]), int(scores[i])) for i in best]
                yield pa.RecordBatch.from_pylist([dict(zip(("anchor_id", "vec_id", "score"), o)) for o in out], pa.schema([("anchor_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]))

    found = block_pairs(rows, anchors, rows_per_block, anchors_per_block, together).mapInArrow(find_positives, "anchor_id long, vec_id long, score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    matched = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("id"), "score"))).alias("matches"))
    asking = stored(anchors.join(matched, "vec_id"), "hard_negative_positives")
    result = pa.schema([("anchor_id", pa.int64()), ("place", pa.int32()), ("positive_id", pa.int64()), ("positive_score", pa.int64()), ("negative_id", pa.int64()), ("negative_score", pa.int64())])

    def find_negatives(batches):
        for batch in batches:
            for asked, found in zip(batch.column("q_rows"), batch.column("c_rows")):
                matches = asked.values.field("matches").to_pylist()
                asked, found = asked.values, found.values
                a, b = exact(asked, found)
                ids, label, own, own_label = column(found, "vec_id"), column(found, "label"), column(asked, "vec_id"), column(asked, "label")
                of_a, of_b, out = summaries(a), summaries(b), []
                for q in range(len(a)):
                    # Whole scores s with low * positive <= 100 * s <= high * positive.
                    windows = [(-(-low * m["score"] // 100), high * m["score"] // 100) for m in matches[q]]
                    alive = survivors(q, of_a, of_b, np.flatnonzero((label != own_label[q]) & (ids != own[q])), within(windows, negatives))
                    scores = b[alive] @ a[q]
                    order = np.lexsort((ids[alive], -scores))
                    alive, scores = alive[order], scores[order]
                    for m, (least, most) in zip(matches[q], windows):
                        for i in np.flatnonzero((scores >= least) & (scores <= most))[:negatives]:
                            out.append((int(own[q]), m["rank"], m["id"], m["score"], int(ids[alive[i]]), int(scores[i])))
                yield pa.RecordBatch.from_pylist([dict(zip(result.names, o)) for o in out], result)

    kinds = "anchor_id long, place int, positive_id long, positive_score long, negative_id long, negative_score long"
    found = block_pairs(rows, asking, rows_per_block, anchors_per_block, together).mapInArrow(find_negatives, kinds)
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every 50th embedding among all. Where an id is divisible by 7, its label first
    moves on by one, as a share of wrong labels to mine around."""
    embeddings = read(spark, root, "embeddings").where("label is not null")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    labels = embeddings.select("vec_id", "embedding", moved.alias("label"))
    vectors = stored(whole_vectors(labels, 256, "label"), "hard_negatives")
    return hard_negatives(vectors, vectors.where("vec_id % 50 = 0"))
