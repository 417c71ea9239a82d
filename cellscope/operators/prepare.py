"""Preparing labelled cells for training: image checks, exact splits, batches and encodings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.common import CANCER_NAMES, md5_int, seeded_key
from cellscope.functions.ranking import exact_rank, ordered_rank, running_total

SPLITS = ("train", "validation", "test")


def validate_image_refs(cells: DataFrame, image_names: DataFrame) -> DataFrame:
    """Status of each cell's image: ``kept`` when a usable file has exactly that name
    (case-sensitive), ``no_extension`` when the name does not end in ``.png``, else ``missing``.

    ``image_names`` holds one row per usable name (the clean image table's key), so the left
    join cannot multiply cells.
    """
    names = image_names.select("image_name", F.lit(True).alias("_found"))
    return cells.join(names, "image_name", "left").withColumn(
        "status",
        F.when(F.col("_found"), "kept")
        .when(~F.lower("image_name").endswith(".png"), "no_extension")
        .otherwise("missing"),
    ).drop("_found")


def split_cells(cells: DataFrame, key: str = "instance_id", seed: int = 42,
                test_size: float = 0.2, validation_size: float = 0.25) -> DataFrame:
    """Seeded train / validation / test split with exact sizes.

    Cells are ordered by ``H(seed:key)``, the first 13 hex digits of an MD5 read as an integer,
    then by key. The first ``ceil(test_size * n)`` are test, the next
    ``ceil(validation_size * rest)`` validation and the rest train. The split of a cell depends
    only on its key and the seed, never on partitioning. Cells of one patient may land in
    different splits; see the patient-leakage report.
    """
    hashed = cells.withColumn("_h", md5_int(seeded_key(seed, F.col(key))))
    ranked = exact_rank(hashed, "_h", key, rank_col="_rank", size_col="_n")
    n = F.col("_n")
    n_test = F.ceil(n * F.lit(test_size))
    n_val = F.ceil((n - n_test) * F.lit(validation_size))
    return ranked.withColumn(
        "split",
        F.when(F.col("_rank") < n_test, "test")
        .when(F.col("_rank") < n_test + n_val, "validation")
        .otherwise("train"),
    ).drop("_h", "_rank", "_n")


def split_patients(cells: DataFrame, seed: int = 42, shares: int = 5) -> DataFrame:
    """The split of each patient, so that no patient has cells in two of them.

    ``cells`` has patient_id, once per cell. Patients are taken in the order of ``H(seed:patient)``: for
    the test split until it holds one in ``shares`` of all cells, then as many for validation.
    """
    patients = cells.groupBy("patient_id").agg(F.count(F.lit(1)).alias("cells"))
    hashed = patients.withColumn("_h", md5_int(seeded_key(seed, F.col("patient_id"))))
    placed = running_total(hashed, ["_h", "patient_id"], "cells", "_before")
    total = placed.agg(F.sum("cells")).first()[0] or 0
    is_test = F.col("_before") * shares < total
    tested = placed.agg(F.sum(F.when(is_test, F.col("cells")))).first()[0] or 0
    split = F.when(is_test, "test").when((F.col("_before") - tested) * shares < total, "validation").otherwise("train")
    return placed.select("patient_id", split.alias("split"))


def assign_batches(cells: DataFrame, epochs: int, seed: int, batch_size: int = 32,
                   key: str = "instance_id") -> DataFrame:
    """Per epoch, a fresh seeded order of the cells cut into batches of ``batch_size``.

    The order of epoch ``e`` is ``H(seed:e:key)`` then key, so batches are the same under any
    partitioning; ranks come from :func:`exact_rank` per epoch.
    """
    per_epoch = cells.select(key).withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    hashed = per_epoch.withColumn("_h", md5_int(seeded_key(seed, F.col("epoch"), F.col(key))))
    ranked = exact_rank(hashed, "_h", key, group_cols=["epoch"], rank_col="_rank")
    return ranked.select(
        F.col("epoch").cast("int"), F.col(key),
        F.floor(F.col("_rank") / batch_size).cast("int").alias("batch"),
    )


def one_hot_labels(cells: DataFrame, target: str, key: str = "instance_id") -> DataFrame:
    """Label as text, its class index by sorted text order, and a one-hot vector.

    The dictionary of distinct labels is one small aggregate (K rows), so it is broadcast.
    """
    labelled = cells.select(key, F.col(target).cast("string").alias("label")).where(F.col("label").isNotNull())
    labels = labelled.select("label").distinct()
    dictionary = labels.select(
        "label",
        (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("class_index"),
        F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).cast("int").alias("_k"),
    )
    joined = labelled.join(F.broadcast(dictionary), "label")
    return joined.select(
        key, "label", "class_index",
        F.transform(F.sequence(F.lit(0), F.col("_k") - 1),
                    lambda i: F.when(i == F.col("class_index"), 1.0).otherwise(0.0)).alias("one_hot"),
    )


def encode_categories(lines: DataFrame, column: str) -> DataFrame:
    """Codes for a string column: 0-based position of each distinct non-null value in
    code-point order; null values get -1.

    The dictionary has no proven size bound (dirty names multiply it), so its codes come from
    an exact ordered rank rather than a single-partition window, and the join is left to
    adaptive execution, which broadcasts the dictionary only when it is small at run time.
    """
    values = lines.where(F.col(column).isNotNull()).select(column).distinct()
    dictionary = ordered_rank(values.withColumn("_bytes", F.col(column).cast("binary")), ["_bytes"], "code").select(
        column, F.col("code").cast("int").alias("code")
    )
    return lines.join(dictionary, column, "left").withColumn("code", F.coalesce(F.col("code"), F.lit(-1)))


def union_cells(main: DataFrame, extra: DataFrame) -> DataFrame:
    """Main cells followed by extra cells by column name; missing columns null, duplicates kept."""
    return main.withColumn("source", F.lit("main")).unionByName(
        extra.withColumn("source", F.lit("extra")), allowMissingColumns=True
    )


def caption(type_name: F.Column, flag: F.Column) -> F.Column:
    """Cell-type name, a newline, and the cancer flag's display name."""
    flag_name = F.when(flag == 1, CANCER_NAMES[1]).otherwise(CANCER_NAMES[0])
    return F.concat_ws("\n", type_name, flag_name)
