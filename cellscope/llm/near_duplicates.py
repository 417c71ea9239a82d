"""Near-duplicate documents by an inverted join on MinHash coordinates.

Every different set of shingles is posted under each coordinate of its MinHash signature. Sets
that agree in enough coordinates are compared in full. Two things keep this linear where
thousands of documents share a passage or are copies of each other: a set is posted only under
its rarest coordinates, as long as any partner must still share one of them (prefix and skip
merging); and the members of a posting list are compared with one hub, and with each other only
where that hub leaves it open whether they are similar (see ``similar_sets``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.similar_sets import grouped_documents, linked_components, set_classes, shared_elements
from cellscope.llm.tables import read, row_key, stored
from cellscope.llm.words import mix, pieces, shingle_sets

COORDINATES, MATCHES = 32, 16  # sets of similarity 0.8 agree in fewer than 16 of 32 three times in 100,000
_random = np.random.default_rng(5)
FACTORS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MASKS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64)


def signatures(batches):
    """Per document: the size of its shingle set, a hash of the set and its MinHash signature."""
    for batch in pieces(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        nodes, signature = np.zeros(len(sets), np.uint64), np.zeros((len(sets), COORDINATES), np.uint32)
        if len(full):
            every = np.concatenate([sets[i] for i in full])
            starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
            nodes[full] = mix(np.add.reduceat(mix(every), starts))
            for i in range(COORDINATES):
                signature[full, i] = np.minimum.reduceat((every ^ MASKS[i]) * FACTORS[i], starts) >> np.uint64(32)
        flat = pa.array(signature.astype(np.int32).ravel())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES), flat)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array(sizes), pa.array(nodes.astype(np.int64)), lists], names=["doc_id", "key", "n_shingles", "node", "signature"])


def shingles(batches):
    for batch in pieces(batches, "text"):
        sets = [s.astype(np.int64) for s in shingle_sets(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "elements"])


def rare_postings(sets: DataFrame) -> DataFrame:
    """Post each set under its rarest shared coordinates, all but ``MATCHES - 1`` of them. Two sets
    that agree in ``MATCHES`` coordinates then meet under one at least. Returns key and node."""
    posted = sets.select("node", F.posexplode("signature").alias("_i", "_value")).select("node", (F.shiftleft(F.col("_i").cast("long"), 32) + F.col("_value")).alias("key"))
    shared = posted.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    lists = posted.join(shared, "key").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))  # 32 at most
    rare = lists.where(F.size("keys") >= MATCHES).select("node", F.expr(f"slice(keys.key, 1, size(keys) - {MATCHES - 1})").alias("keys"))
    return rare.select(F.explode("keys").alias("key"), "node")


def linked_sets(docs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Components (node, root) of the different shingle sets under similarity ``percent``."""
    candidates = rare_postings(classes.select("node", "signature")).select("node").distinct().join(classes, "node")
    texts = docs.select(row_key("doc_id", "text").alias("key"), "text").join(candidates.select("first.key", "node"), "key").dropDuplicates(["key"]).select("node", "text")
    sets = stored(texts.mapInArrow(shingles, "node long, elements array<long>"), "near_duplicate_sets")
    sets = stored(shared_elements(sets, percent), "near_duplicate_sets")
    lists = rare_postings(classes.select("node", "signature").join(sets.select("node"), "node"))
    return linked_components(stored(lists, "near_duplicate_postings"), sets, percent)


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The group of near-duplicates of every document.

    Takes ``doc_id`` and ``text``. Documents whose sets of 5-word shingles have a similarity of
    ``percent`` or more are linked, and linked documents form a group. Returns doc_id, key (a hash
    of the row), n_shingles, component_id (the group's smallest doc_id) and first_key (the key of
    the row that stands for the group). Texts that are null or without words have no shingles and
    are linked with nothing. Repeated rows are in one group; a null doc_id is never the smallest
    unless its group has no other. An empty table gives an empty result."""
    docs = docs.select("doc_id", "text")
    rows = docs.withColumn("key", row_key("doc_id", "text"))
    rows = stored(rows.mapInArrow(signatures, "doc_id long, key long, n_shingles long, node long, signature array<int>"), "near_duplicates")
    classes = stored(set_classes(rows, "signature"), "near_duplicate_classes")
    return grouped_documents(rows.drop("signature"), classes, linked_sets(docs, classes, percent))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one to keep."""
    found = near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One document of each group of near-duplicates, and all documents without words."""
    kept = near_duplicates(docs, percent).where("n_shingles = 0 or key = first_key").groupBy("key").agg(F.max("n_shingles").alias("_n")).withColumnRenamed("key", "_key")
    rows = docs.withColumn("_key", row_key("doc_id", "text")).join(kept, "_key")
    # Rows repeated in full share a key; where they have words, one of them stays.
    repeats = rows.where("_n > 0").dropDuplicates(["_key"])
    return repeats.unionByName(rows.where("_n = 0")).select(*docs.columns)
