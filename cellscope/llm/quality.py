"""Quality rules whose thresholds come with a guarantee.

Each rule rejects documents where a measure lies above a cutoff. Labelled documents show how many
good ones a cutoff would reject; an exact binomial test says whether that share is small for good
documents at large. Only cutoffs that pass may be used, one per stratum and rule. Each language is
a stratum, and so are the documents without one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.tables import read, stored
from cellscope.llm.words import SPACE, mix, pieces, span_hashes, text_bytes, window_hashes, word_spans

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SHOUTING = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ!"))
STEPS = 40

# What is measured, as a share of 0 to 1; every rule rejects large values.
RULES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "shouting_share": ("n_shouting", "word_chars"),
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouting"]


def share(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.try_divide(F.col(part), F.col(whole))


def measure(texts: pa.Array) -> list[np.ndarray]:
    """The ``MEASURES`` of each text."""
    data, offsets = text_bytes(texts)
    within = lambda mark: np.diff(np.concatenate([[0], np.cumsum(mark)])[offsets])
    starts, ends, first = word_spans(data, offsets)
    n_words = np.diff(first)
    text_of = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)

    # Lines with a word, by their bytes; the text's number keeps equal lines of two texts apart.
    cuts = np.union1d(np.flatnonzero(data == 10), offsets[1:])
    begins = np.unique(np.concatenate([offsets[:-1], np.flatnonzero(data == 10) + 1]))
    begins = begins[np.searchsorted(begins, starts, "right") - 1]
    begins, some = np.unique(begins, return_index=True)
    of = text_of[some]
    lines = span_hashes(data, begins, cuts[np.searchsorted(cuts, begins, "right")]) ^ mix(of)
    _, earliest = np.unique(lines, return_index=True)
    n_lines = np.bincount(of.astype(np.int64), minlength=len(texts))
    distinct = np.bincount(of[earliest].astype(np.int64), minlength=len(texts))

    # Windows of three words that start and end in the same text.
    windows = window_hashes(span_hashes(data, starts, ends), 3)
    repeated = np.zeros(len(starts), bool)
    if len(windows):
        at = np.flatnonzero(text_of[:-2] == text_of[2:])
        _, which, count = np.unique(windows[at] ^ mix(text_of[at]), return_inverse=True, return_counts=True)
        again = at[count[which] > 1]
        for i in range(3):
            repeated[again + i] = True
    repeats = np.diff(np.concatenate([[0], np.cumsum(repeated)])[first])
    characters = within(~SPACE[data] & ((data & 0xC0) != 0x80))
    return [n_words, characters, within(SYMBOLS[data]), n_lines - distinct, repeats, n_lines, within(SHOUTING[data])]


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, stratum and the ``MEASURES`` of each text; a null text has no words."""

    def run(batches):
        for batch in pieces(batches, "text"):
            found = [pa.array(x.astype(np.int64)) for x in measure(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("stratum"), *found], names=["doc_id", "stratum", *MEASURES])

    return docs.select("doc_id", "text", F.col("lang").alias("stratum")).mapInArrow(run, "doc_id long, stratum string, " + ", ".join(f"{m} long" for m in MEASURES))


def at_most(rejected: int, n: int, risk: float) -> float:
    """Chance of ``rejected`` or fewer rejections among ``n`` if each had probability ``risk``. Terms
    are added from the largest count down, until they are too small to matter."""
    total = 0.0
    for i in range(rejected, -1, -1):
        term = math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(risk) + (n - i) * math.log1p(-risk))
        total += term
        if i < n * risk and term <= total * 1e-17:
            break
    return min(1.0, total)


def failed_base() -> Column:
    """Too short, or mostly repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def cutoffs(labelled: DataFrame, risk: float, error: float) -> DataFrame:
    """One cutoff per stratum and rule: columns stratum, rule and cutoff.

    ``labelled`` has stratum, the measures and good (boolean). For each stratum and rule, cutoffs are
    tested from the loosest on and the first failure ends the series, so the series needs no
    correction; ``error`` is divided by the number of series, and ``risk`` by the number of rules. Of
    the cutoffs that pass, the one that rejects most bad documents is taken, and the loosest of
    equals. Where no cutoff passes or none helps, the rule has no row and rejects nothing."""
    series = labelled.select("stratum").distinct().count() * len(RULES)
    values = F.array(*[F.struct(F.lit(r).alias("rule"), F.least(F.ceil(F.coalesce(share(r), F.lit(0)) * STEPS), F.lit(STEPS)).cast("int").alias("step")) for r in RULES])
    counts = labelled.select("stratum", "good", F.inline(values)).groupBy("stratum", "rule", "step").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))

    def choose(rows):
        good, bad = np.zeros(STEPS + 2, int), np.zeros(STEPS + 2, int)
        good[rows["step"]], bad[rows["step"]] = rows["good"], rows["bad"]
        above = lambda x: x[::-1].cumsum()[::-1]  # documents whose measure is above (step - 1) / STEPS
        rejected, caught, best = above(good), above(bad), (0, None)
        n, allowed = int(good.sum()), risk / len(RULES)
        for step in range(STEPS, 0, -1):
            # More rejections than expected at the allowed share never pass.
            if rejected[step] > n * allowed or at_most(int(rejected[step]), n, allowed) > error / series:
                break
            if caught[step] > best[0]:
                best = (int(caught[step]), (step - 1) / STEPS)
        return rows.iloc[: int(best[1] is not None)][["stratum", "rule"]].assign(cutoff=best[1])

    return counts.groupBy("stratum", "rule").applyInPandas(choose, "stratum string, rule string, cutoff double")


def judge_quality(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """The measures of every document, base_failed and kept.

    Takes doc_id, text and lang of ``docs``, doc_id and quality (1 good, 0 bad) of ``labels``. With
    probability 1 - ``error``, the rules reject no more than the share ``risk`` of good documents in any
    stratum. Without labels only the base rule holds. Null texts have no words and fail it; repeated
    rows are judged alike; an empty table gives an empty result."""
    rows = stored(measured(docs), "quality")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    found = cutoffs(rows.where(~failed_base()).join(known, "doc_id"), risk, error)
    limits = stored(found.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff")), "quality_cutoffs")
    limits = limits.select(F.col("stratum").alias("_stratum"), *[F.col(r).alias(f"{r}_cutoff") for r in RULES])
    rejected = F.exists(F.array(*[share(r) > F.col(f"{r}_cutoff") for r in RULES]), lambda x: F.coalesce(x, F.lit(False)))
    judged = rows.join(limits, F.col("stratum").eqNullSafe(F.col("_stratum")), "left").drop("_stratum").withColumn("base_failed", failed_base())
    return judged.withColumn("kept", ~F.col("base_failed") & ~rejected)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the quality rules keep, with what they measured."""
    judged = judge_quality(read(spark, root, "documents"), read(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
