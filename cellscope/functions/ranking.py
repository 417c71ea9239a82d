"""Exact global ranks without a single-partition window.

A global ``row_number()`` over the whole table runs in one task. Here rows are ordered by a
uniform 52-bit hash, so the top bits of the hash cut the table into buckets of roughly equal
size. Per-bucket counts form a small table whose running sums give each bucket's first rank;
rows are then numbered inside their own bucket only. The bucket count is chosen from the
largest group size, so every bucket stays bounded whatever the data volume.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

HASH_BITS = 52


def bucket_bits(max_rows: int, rows_per_bucket: int) -> int:
    if max_rows <= rows_per_bucket:
        return 0
    return min(20, int(math.ceil(math.log2(max_rows / rows_per_bucket))))


def exact_rank(
    df: DataFrame,
    hash_col: str,
    tie_col: str,
    group_cols: list[str] | None = None,
    rows_per_bucket: int = 250_000,
    rank_col: str = "rank",
    size_col: str | None = None,
) -> DataFrame:
    """Add the 0-based rank of each row within its group, ordered by ``hash_col`` then ``tie_col``.

    ``hash_col`` must be a uniform non-negative 52-bit integer. ``size_col``, when given, also
    receives the row count of the row's group.
    """
    groups = list(group_cols or [])
    sizes = df.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n")) if groups else None
    max_rows = (sizes.agg(F.max("_n")).first()[0] if groups else df.count()) or 0
    bits = bucket_bits(max_rows, rows_per_bucket)
    bucket = F.shiftright(F.col(hash_col), HASH_BITS - bits) if bits else F.lit(0)
    keyed = df.withColumn("_bucket", bucket.cast("int"))
    counts = keyed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    # One row per (group, bucket): these windows run over the small counts table only.
    gw = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    offsets = counts.select(
        *groups,
        "_bucket",
        F.coalesce(
            F.sum("_bn").over(gw.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_bn").over(gw).alias("_gn"),
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(hash_col, tie_col)
    ranked = keyed.join(offsets, groups + ["_bucket"]).withColumn(
        rank_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint")
    )
    if size_col:
        ranked = ranked.withColumn(size_col, F.col("_gn").cast("bigint"))
    return ranked.drop("_bucket", "_offset", "_gn")


def ordered_rank(df: DataFrame, order: list, rank_col: str = "rank", slices: int | None = None,
                 groups: list[str] | None = None) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order`` (columns or names; the
    order should be unique, e.g. end with a key), without a single-partition window. With
    ``groups``, positions count within each group (nulls form a group of their own): rows are
    ordered by the groups first, and each group's first position is subtracted, so a group
    holding most rows is still spread over many slices.

    Rows are range-partitioned on the order into ``slices`` contiguous slices of similar size
    (Spark samples the boundaries; rows with equal leading values are split by the later ones),
    sorted inside each slice and numbered there. Because the sampled boundaries could differ
    if the slices were computed twice, they are fixed once by a reliable checkpoint in the
    shared checkpoint folder. One count per slice then gives each slice's first position.
    """
    from cellscope.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(groups or [])
    order = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    sliced = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_slice").cast("bigint"), 33))
        .checkpoint()
    )
    counts = sliced.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"))
    # One row per slice: this window runs over the slice counts only.
    offsets = counts.select(
        "_slice",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    ranked = (
        sliced.join(F.broadcast(offsets), "_slice")
        .withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_slice", "_local", "_offset")
    )
    if not groups:
        return ranked
    # One row per group: its first position. Joined null-safely, as a null group is a group.
    firsts = ranked.groupBy(*groups).agg(F.min(rank_col).alias("_first")).select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "_first"
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    return ranked.join(firsts, cond).withColumn(rank_col, F.col(rank_col) - F.col("_first")).drop(
        "_first", *[f"_g{i}" for i in range(len(groups))]
    )


def running_total(df: DataFrame, order: list, amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of the long column ``amount`` over all rows that stand earlier in the
    total order ``order``, without a single-partition window.

    Rows are cut into slices of the order as in ``ordered_rank``; each slice adds up its own rows,
    and one sum per slice gives where each begins. A value that most rows share is split as long
    as ``order`` ends with columns that tell its rows apart."""
    from cellscope.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_slice", F.spark_partition_id())

    def add_up(batches):
        total = 0
        for batch in batches:
            amounts = batch.column(amount).to_numpy(zero_copy_only=False)
            ends = total + np.cumsum(amounts)
            before = pa.array(ends - amounts, pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, before], names=[*batch.schema.names, name])
            total = int(ends[-1]) if len(ends) else total

    summed = sliced.mapInArrow(add_up, T.StructType([*sliced.schema, T.StructField(name, T.LongType())])).checkpoint()
    # One row per slice, so this window and the broadcast are as small as the number of tasks.
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = summed.groupBy("_slice").agg(F.sum(amount).alias("_sum"))
    starts = sums.select("_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    placed = summed.join(F.broadcast(starts), "_slice")
    return placed.withColumn(name, F.col(name) + F.col("_start")).drop("_slice", "_start")
