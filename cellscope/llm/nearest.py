"""Exact top-k search by inner product, with branch and bound over blocks of dimensions.

Vectors are stored by dimension. Products are summed up one block of dimensions at a time; what
the remaining dimensions can still add is bounded by the product of the remaining norms. A
candidate that can't reach the k-th best score any more is dropped, and the survivors are
compacted before the next block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.llm.tables import read, stored

BLOCK = 16  # dimensions summed up between two prunings
MOST_TASKS = 20_000  # beyond it, tasks search several pairs of blocks in turn


def by_dimension(vectors: list, width: int, kind: type) -> np.ndarray:
    """Vectors as columns; shorter ones are filled up with zeros."""
    out = np.zeros((width, len(vectors)), kind)
    for i, v in enumerate(vectors):
        out[: len(v), i] = v
    return out


def best_matches(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """For each query (a column), the positions and scores of its ``k`` best rows (columns) with
    another id, ties to the smaller id. ``ids`` must be sorted. Yields query, positions, scores."""
    edges = range(0, len(rows), BLOCK)
    rest = lambda m: [np.sqrt((m[e:].astype(float) ** 2).sum(0)) for e in edges] + [np.zeros(m.shape[1])]
    left_rows, left_queries = rest(rows), rest(queries)
    first = queries[:BLOCK].T @ rows[:BLOCK]  # the first block of all queries at once
    for q in range(queries.shape[1]):
        alive = np.flatnonzero(ids != query_ids[q])
        scores = first[q, alive]
        for n, e in enumerate(edges, 1):
            if n > 1:
                scores = scores + queries[e : e + BLOCK, q] @ rows[e : e + BLOCK, alive]
            if len(alive) > k and n < len(edges):
                slack = left_queries[n][q] * left_rows[n][alive] * (1 + 1e-9) + 1e-6
                floor = np.partition(scores - slack, len(alive) - k)[len(alive) - k]  # k rows reach this for sure
                keep = scores + slack >= floor
                alive, scores = alive[keep], scores[keep]
        order = np.lexsort((alive, -scores))[:k]
        yield q, alive[order], scores[order]


def block_pairs(vectors: DataFrame, queries: DataFrame, rows_per_block: int, queries_per_block: int, together: int) -> DataFrame:
    """Every block of queries (q_rows) beside every block of vectors (c_rows), both sorted by vec_id.

    Both sides have vec_id and vector first; their other columns come along. One key holds a block of
    vectors and ``together`` blocks of queries, so a vector moves once for all of these queries, and the
    number of tasks grows with either side. The copies outgrow what they are made from, so the join is
    never left to a broadcast."""
    usable = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()

    def blocks(df: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        df, row = df.where(usable), F.struct(*df.columns)
        n = max(1, -(-df.count() // size))
        hashed = df.withColumn(name, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int"))
        packed = hashed.groupBy(name).agg(F.sort_array(F.collect_list(row)).alias(f"{name}_rows"))
        return packed, n

    (asked, n), (found, m) = blocks(queries, queries_per_block, "q"), blocks(vectors, rows_per_block, "c")
    sets = -(-n // together)
    tasks = min(m * sets, MOST_TASKS)
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    found = found.withColumn("set", each(sets)).repartition(tasks, "c", "set")
    asked = asked.withColumn("set", F.floor(F.col("q") / together).cast("int")).withColumn("c", each(m)).repartition(tasks, "c", "set")
    return found.join(asked.hint("merge"), ["c", "set"])


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20, rows_per_block: int = 8192, queries_per_block: int = 1024, together: int = 4) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have vec_id and vector (arrays of whole numbers). Returns query_id, rank from 1, vec_id and
    score, ties to the smaller vec_id. Rows with the query's own id are no candidates. Queries and
    vectors meet in blocks; a block keeps ``k`` rows a query, and the best of those are the result.
    Shorter vectors count as filled up with zeros. Rows without id or vector take no part; repeated
    rows count each; an empty side gives an empty result."""
    pairs = block_pairs(vectors.select("vec_id", "vector"), queries.select("vec_id", "vector"), rows_per_block, queries_per_block, together)

    def search(batches):
        for batch in batches:
            for qs, cs in zip(batch.column("q_rows"), batch.column("c_rows")):
                (qid, q), (cid, c) = ((x.values.field("vec_id").to_numpy(), x.values.field("vector")) for x in (qs, cs))
                q, c = q.to_pylist(), c.to_pylist()
                width = max(map(len, q + c)) or 1
                largest = max((max(map(abs, v), default=0) for v in q + c), default=0)
                kind = np.float64 if largest**2 * width < 2**52 else object  # whole numbers stay exact
                out = [(qid[i], cid[a], s) for i, a, s in best_matches(by_dimension(q, width, kind), qid, by_dimension(c, width, kind), cid, k)]
                sizes = [len(a) for _, a, _ in out]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.array([i for i, _, _ in out], np.int64), sizes)), pa.array(np.repeat(np.arange(len(out)), sizes)), pa.array(np.concatenate([a for _, a, _ in out]).astype(np.int64)), pa.array(np.concatenate([s for _, _, s in out]).astype(np.int64))],
                    names=["query_id", "query", "vec_id", "score"],
                )

    best = pairs.mapInArrow(search, "query_id long, query long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 64, *more: str) -> DataFrame:
    """vec_id, vector (each component x as floor(scale * x)) and the columns ``more``. Vectors that are
    null or hold a null, infinite or undefined component are left out."""
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(finite).select("vec_id", F.transform(doubles, lambda x: F.floor(x * scale)).alias("vector"), *more)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others."""
    vectors = stored(whole_vectors(read(spark, root, "embeddings")), "nearest")
    return top_matches(vectors, vectors.where("vec_id % 20 = 0"))
