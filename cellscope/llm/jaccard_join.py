"""Exact similarity join of documents on their 3-word shingles, by prefixes of token combinations.

The hash values of shingles are the tokens of a set, and their order is the order of a prefix. Two
similar sets share their first common tokens within a short prefix of each. Where a token is rare,
one in common brings two sets together; where it is frequent, prefixes are one token longer and
sets meet only under combinations of two. Long sets are cut into cells by the leading bits of their
tokens, so that the number of combinations grows with the length of a text and not with its square:
sets of some similarity are at least as similar in one cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.similar_sets import grouped_documents, linked_components, set_classes, shared_elements
from cellscope.llm.tables import read, row_key, stored
from cellscope.llm.words import mix, pieces, shingle_sets

WORDS = 3  # in a shingle
CELL = 64  # tokens in a cell, up to twice as many
FREQUENT = 16  # tokens in the prefixes of more sets than this are looked up in pairs
SHARED = 4  # tokens that a similar partner has in a prefix; longer prefixes leave fewer candidates

POSTINGS = "array<struct<level: int, least: int, cell: int, need: int, token: bigint, key: boolean>>"


def levels(size: int, percent: int) -> set[int]:
    """How often to halve a set of ``size`` tokens: as its own size asks, and as that of its smallest
    partner does. The cells of any two similar sets then agree in one level."""
    return {max(0, (n // CELL).bit_length() - 1) for n in (size, -(-size * percent // 100))}


def prefix(tokens: np.ndarray, percent: int) -> list[np.ndarray]:
    """The first tokens of each cell of a sorted set, so many that any partner which is similar in that
    cell shares ``SHARED`` of them, or all that the cell asks for. The columns of POSTINGS: the level,
    tokens of the level's prefixes that others must have, the cell, tokens of the cell that others must
    have, the token, and whether it is among those that hold the first two common ones."""
    parts = []
    for level in levels(len(tokens), percent):
        cells = (tokens >> np.uint64(63 - level) >> np.uint64(1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(cells, prepend=-1))
        sizes = np.diff(starts, append=len(tokens))
        common = -(sizes * -percent // 100)
        spread = lambda x: np.repeat(x, sizes)
        position = np.arange(len(tokens)) - spread(starts)
        first = position < spread(sizes - common + SHARED)
        least = first.sum() - len(tokens) * (100 - percent) // 100
        same = lambda x: np.full(first.sum(), x)
        parts.append([same(level), same(least), cells[first] + (1 << level), spread(np.minimum(common, SHARED))[first], tokens[first], (position < spread(sizes - common + 2))[first]])
    return [np.concatenate(x) for x in zip(*parts)]


def set_prefixes(percent: int):
    def run(batches):
        """Per document: the size of its set, a hash of the set and the prefixes of its cells."""
        for batch in pieces(batches, "text"):
            sets = shingle_sets(batch.column("text"), WORDS)
            found = [prefix(s, percent) if len(s) else [s] * 6 for s in sets]
            ends = pa.array(np.cumsum([0] + [len(f[0]) for f in found]), pa.int32())
            fields = [pa.array(np.concatenate(x).astype(kind)) for x, kind in zip(zip(*found), ("i4", "i4", "i4", "i4", "i8", "?"))]
            postings = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["level", "least", "cell", "need", "token", "key"]))
            nodes = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(mix(nodes).astype(np.int64)), postings], names=["doc_id", "key", "n_shingles", "node", "postings"])

    return run


def shingles(batches):
    for batch in pieces(batches, "text"):
        sets = [s.astype(np.int64) for s in shingle_sets(batch.column("text"), WORDS)]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "elements"])


def candidate_lists(classes: DataFrame) -> DataFrame:
    """Lists (key, node) of sets that share a rare token, or two frequent ones, of one cell. Sets and
    cells with too many tokens that no other set has can't have a partner and are left out."""
    posted = classes.select("node", F.explode("postings").alias("_p")).select("node", "_p.*")
    shared = posted.groupBy("cell", "token").agg(F.count("*").alias("_n")).where("_n > 1")
    known = posted.join(shared, ["cell", "token"])
    # A set's own tokens: at most its prefixes.
    sets = known.groupBy("node", "level").agg(F.max("least").alias("_least"), F.collect_list(F.struct("cell", "need", "token", "key", "_n")).alias("_p")).where("size(_p) >= _least")
    cells = sets.select("node", "level", F.explode("_p").alias("_p")).select("node", "level", "_p.*").groupBy("node", "level", "cell", "need")
    cells = cells.agg(F.count("*").alias("_shared"), F.sort_array(F.collect_list(F.when(F.col("key"), F.struct("token", "_n")))).alias("_t")).where("_shared >= need")
    cells = stored(cells.select("node", "cell", "need", "_t"), "jaccard_cells")
    is_rare = lambda t: (F.col("need") == 1) | (t["_n"] <= FREQUENT)
    rare = cells.select("node", "cell", F.explode(F.filter("_t", is_rare)).alias("_a")).select(F.xxhash64("cell", "_a.token").alias("key"), "node")
    frequent = cells.select("node", "cell", F.filter("_t", lambda t: ~is_rare(t))["token"].alias("_t"))
    pairs = frequent.select("node", "cell", "_t", F.posexplode("_t").alias("_i", "_a"))
    pairs = pairs.select("node", "cell", "_a", F.explode(F.slice("_t", F.col("_i") + 2, F.size("_t"))).alias("_b"))
    lists = rare.union(pairs.select(F.xxhash64("cell", "_a", "_b").alias("key"), "node"))
    several = lists.groupBy("key").agg(F.count("*").alias("_n")).where("_n > 1").select("key")
    return lists.join(several, "key")


def jaccard_groups(docs: DataFrame, percent: int = 90) -> DataFrame:
    """The group of every document under a Jaccard similarity of ``percent`` (above 50) or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Words are runs of characters other than
    space and the control characters tab to carriage return, with A-Z lower-cased; a document's set
    holds its runs of three words, or its whole sequence where it has fewer. Documents whose sets are
    similar enough are linked, directly or through others, and the join misses none.

    Returns doc_id, key (a hash of the row), n_shingles, component_id (the group's smallest doc_id)
    and first_key (the key of the row that has it). Texts that are null or without words have no
    shingles and are linked with nothing. Repeated rows are in one group; a null doc_id is the
    smallest only where its group has no other. An empty table gives an empty result."""
    docs = docs.select("doc_id", "text", row_key("doc_id", "text").alias("key"))
    rows = stored(docs.mapInArrow(set_prefixes(percent), f"doc_id long, key long, n_shingles long, node long, postings {POSTINGS}"), "jaccard_documents")
    classes = stored(set_classes(rows, "postings"), "jaccard_classes")
    lists = stored(candidate_lists(classes), "jaccard_lists")
    nodes = lists.select("node").distinct().join(classes.select("node", "first.key"), "node")
    texts = docs.join(nodes, "key").dropDuplicates(["key"]).select("node", "text")
    sets = stored(texts.mapInArrow(shingles, "node long, elements array<long>"), "jaccard_sets")
    sets = stored(shared_elements(sets, percent), "jaccard_sets")
    found = linked_components(lists.join(sets.select("node"), "node"), sets, percent)
    return grouped_documents(rows.drop("postings"), classes.select("node", "first"), found)


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document among all that share nine tenths of their 3-word shingles."""
    return jaccard_groups(read(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")
