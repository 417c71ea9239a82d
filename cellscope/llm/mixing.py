"""Mixing sources to target weights by a low-discrepancy schedule.

A mix is a sequence of slots, each filled with one block of about equally many words from one
source. Each source owns a stretch of the schedule as long as its share. Van der Corput points
visit the whole schedule evenly, so at any moment of training every source has been seen about
as often as its weight asks. A source's blocks are cut from its documents in shuffled order; a
source whose target is larger than itself starts over after its last block.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.ranking import ordered_rank, running_total
from cellscope.llm.tables import read, row_key, stored

WORD = r"[^\x20\x09-\x0D]+"
SLOTS_PER_CHUNK = 1 << 14


def with_targets(sources: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Add ``target`` to one row per source with ``rank`` and ``source_size``: words by weight
    (``weights`` repeat along the ranks), at most ``most`` times the source's size. What a source
    can't take is shared among the others by weight, until none is above its limit."""
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int")).cast("double")
    sources = sources.withColumn("weight", weight).withColumn("_limit", (most * F.col("source_size")).cast("double"))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(share) >= F.col("_limit")
        now, taken, free = sources.agg(F.count_if(above), F.sum(F.when(above, F.col("_limit"))), F.sum(F.when(~above, F.col("weight")))).first()
        if now == full or not free:
            break
        share, full = (total - (taken or 0.0)) / free, now
    return sources.withColumn("target", F.least("_limit", F.col("weight") * F.lit(share))).drop("_limit", "weight")


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, block_words: int = 1024, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """The documents with their place in the mix, and the pieces that fill its slots.

    Takes ``doc_id``, ``text`` and ``source``; other columns are not looked at. The first table
    has a row per document: doc_id, key (a hash of the row), source, size (words), source_size,
    target and first_word (where it begins among its source's shuffled words). The second has a
    row per document and slot: doc_id, key, first_word, slot (its place in the mix), from_word and
    to_word. Null texts have no words, a null source is a source, repeated rows each count, and an
    empty table gives empty results. The same rows give the same mix, whatever their order."""
    sized = stored(
        docs.select(
            "doc_id", row_key("doc_id", "text").alias("key"), "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("_shuffle"),
        ),
        "mixing",
    )
    order = [F.col("source").asc_nulls_last(), F.col("_shuffle"), F.col("doc_id")]
    placed = running_total(sized, order, "size", "_word")
    sources = placed.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("_word").alias("_first"))
    sources = with_targets(ordered_rank(sources, [F.col("source").asc_nulls_last()]), weights, most)
    words = F.least(F.round("target").cast("long"), most * F.col("source_size"))
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = (
        sources.withColumn("_blocks", blocks.cast("long"))
        .withColumn("_passes", F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("_rest", words - F.col("_passes") * F.col("source_size"))
        .withColumn("_slots", F.col("_passes") * F.col("_blocks") + F.ceil(F.col("_rest") / block_words))
    )
    sources = running_total(sources, [F.col("rank")], "_slots", "_place")
    slots = schedule(sources)

    of = sources.select(F.col("source").alias("_source"), "rank", "source_size", "target", "_first")
    documents = placed.join(of, F.col("source").eqNullSafe(F.col("_source"))).withColumn("first_word", F.col("_word") - F.col("_first"))
    documents = documents.select("doc_id", "key", "source", "size", "source_size", "target", "first_word", "rank")
    end = F.col("first_word") + F.col("size")
    pieces = (
        documents.where("size > 0")
        .withColumn("_block", F.explode(F.sequence(F.floor(F.col("first_word") / block_words), F.floor((end - 1) / block_words))))
        .withColumn("_from", F.greatest("first_word", F.col("_block") * block_words))
        .withColumn("_to", F.least(end, (F.col("_block") + 1) * block_words))
        .join(slots, ["rank", "_block"])
        .withColumn("_to", F.least("_to", "_until"))
        .where("_from < _to")
        .select("doc_id", "key", "rank", "first_word", "slot", (F.col("_from") - F.col("first_word")).alias("from_word"), (F.col("_to") - F.col("first_word")).alias("to_word"))
    )
    return documents, pieces


def schedule(sources: DataFrame) -> DataFrame:
    """The slots of all sources: rank, _block, _until (the word of the source at which the mix
    stops in this pass) and slot.

    Source s owns the places _place to _place + _slots. The van der Corput sequence visits place p
    at the time given by the reversed bits of p; the order of these times ranks a source's slots,
    and its blocks fill them one after the other."""
    places = sources.agg(F.sum("_slots")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(places + 1)))
    chunks = F.explode(F.sequence(F.lit(0), F.floor((F.col("_slots") - 1) / SLOTS_PER_CHUNK)))
    chunked = sources.where("_slots > 0").withColumn("_chunk", chunks).repartition("rank", "_chunk")
    start = F.col("_chunk") * SLOTS_PER_CHUNK
    place = F.explode(F.sequence(F.col("_place") + start, F.col("_place") + F.least(F.col("_slots"), start + SLOTS_PER_CHUNK) - 1))
    time = F.conv(F.reverse(F.lpad(F.bin("_at"), bits, "0")), 2, 10).cast("long")
    slots = chunked.select("rank", "source_size", "_blocks", "_passes", "_rest", place.alias("_at")).withColumn("slot", time).drop("_at")
    ranked = ordered_rank(slots, [F.col("slot")], "_turn", groups=["rank"])
    last = F.floor(F.col("_turn") / F.col("_blocks")) >= F.col("_passes")
    return ranked.select("rank", (F.col("_turn") % F.col("_blocks")).alias("_block"), F.when(last, F.col("_rest")).otherwise(F.col("source_size")).alias("_until"), "slot")


def words_taken(docs: DataFrame, **settings) -> DataFrame:
    """How many words of each document the mix takes, repeats counted: the documents of ``mix``
    with ``taken``."""
    documents, pieces = mix(docs, **settings)
    place = ["rank", "first_word", "key"]
    taken = pieces.groupBy(*place).agg(F.sum(F.col("to_word") - F.col("from_word")).alias("_taken"))
    # Documents without words stand where the next one begins, so the join looks at sized ones only.
    some = documents.where("size > 0").join(taken, place, "left")
    none = documents.where("size = 0").withColumn("_taken", F.lit(0).cast("long"))
    return some.unionByName(none).withColumn("taken", F.coalesce("_taken", F.lit(0)).cast("long")).drop("_taken", "rank")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents by source weight takes from each of them."""
    return words_taken(read(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix in full: one copy for every time all of a document's words are
    taken and one that ends after the words of the last, partial pass. Texts without words stay as
    they are. ``n_chars`` follows the text."""
    taken = words_taken(docs, **settings).where("taken > 0 or size = 0").groupBy("key").agg(F.first("size").alias("_size"), F.sum("taken").alias("_taken"), F.count("*").alias("_rows"))
    keyed = docs.withColumn("_key", row_key("doc_id", "text")).join(taken.withColumnRenamed("key", "_key"), "_key")
    # Exact repeats of a row share a key: each takes an equal part of their words.
    own = F.ceil(F.col("_taken") / F.col("_rows")).cast("long")
    whole = F.when(F.col("_size") > 0, F.floor(own / F.col("_size"))).otherwise(1).cast("int")
    rest = F.when(F.col("_size") > 0, own % F.col("_size")).otherwise(0).cast("int")
    copies = keyed.withColumn("_rest", F.explode(F.concat(F.array_repeat(F.lit(0), whole), F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<int>")))))
    words = F.slice(F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"), F.lit(1), F.greatest(F.col("_rest"), F.lit(1)))
    text = F.when(F.col("_rest") > 0, F.array_join(words, "")).otherwise(F.col("text"))
    return copies.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)
