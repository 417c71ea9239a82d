"""Image-table operators: file validation, decoding, de-duplication and reference checks.

The listing is filtered and de-duplicated on metadata first; only the winning files are
decoded (late materialisation), in one fused Arrow pass that converts to RGB and resizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.pixels import decode_rgb, decode_rgb_27


def file_name(origin: F.Column) -> F.Column:
    """Last path segment of a file path."""
    return F.element_at(F.split(origin, "/"), -1)


def failure_reason() -> F.Column:
    """First failing check of an image file, null when the file is usable."""
    h, w, c = F.col("height"), F.col("width"), F.col("n_channels")
    return (
        F.when(~F.lower(file_name(F.col("origin"))).endswith(".png"), "not_image")
        .when((h <= 0) | (w <= 0) | (c <= 0), "undecodable")
        .when(~c.isin(1, 3, 4), "bad_channels")
        .when(F.coalesce(F.octet_length("data"), F.lit(0)) != h * w * c, "truncated")
    )


def usable_files(images: DataFrame) -> DataFrame:
    """Files that can be decoded: a ``.png`` name, a positive shape, 1, 3 or 4 channels and
    exactly ``height * width * n_channels`` bytes."""
    return images.where(failure_reason().isNull()).withColumn("image_name", file_name(F.col("origin")))


def winning_files(images: DataFrame) -> DataFrame:
    """One usable file per image name: the latest ``modified_at``, ties to the smaller origin.

    A ``min_by`` aggregate keeps one candidate per name in each map-side partial buffer, so a
    name uploaded many times does not gather all its copies in one task.
    """
    usable = usable_files(images)
    order = F.struct((-F.unix_micros("modified_at")).alias("neg_ts"), F.col("origin"))
    payload = F.struct("origin", "patientID", "height", "width", "n_channels", "data", "modified_at")
    return (
        usable.groupBy("image_name")
        .agg(F.min_by(payload, order).alias("f"))
        .select("image_name", "f.*")
    )


def ingest_images(images: DataFrame) -> DataFrame:
    """Clean image table: one row per image name with 2,187 RGB integers (27 x 27 x 3)."""
    win = winning_files(images)
    return win.select(
        "image_name",
        "origin",
        F.col("patientID").alias("patient_id"),
        decode_rgb_27("data", "height", "width", "n_channels").alias("pixels"),
        "modified_at",
    )


def winner_origins(images: DataFrame) -> DataFrame:
    """``(image_name, origin)`` of the winning file per name, from metadata only (no pixels)."""
    usable = usable_files(images)
    order = F.struct((-F.unix_micros("modified_at")).alias("neg_ts"), F.col("origin"))
    return usable.groupBy("image_name").agg(F.min(order).alias("w")).select(
        "image_name", F.col("w.origin").alias("origin")
    )


def rejected_files(images: DataFrame) -> DataFrame:
    """Files that cannot be used, with the first failing check, or ``superseded`` when another
    usable file with the same name wins."""
    meta = images.select(
        "origin", "modified_at", "height", "width", "n_channels",
        F.octet_length("data").alias("nbytes"),
    ).withColumn("data", F.lit(None).cast("binary"))
    checked = meta.select(
        "origin", "modified_at",
        F.when(~F.lower(file_name(F.col("origin"))).endswith(".png"), "not_image")
        .when((F.col("height") <= 0) | (F.col("width") <= 0) | (F.col("n_channels") <= 0), "undecodable")
        .when(~F.col("n_channels").isin(1, 3, 4), "bad_channels")
        .when(F.coalesce(F.col("nbytes"), F.lit(0)) != F.col("height") * F.col("width") * F.col("n_channels"),
              "truncated")
        .alias("reason"),
    )
    failed = checked.where(F.col("reason").isNotNull()).select("origin", "reason")
    usable = checked.where(F.col("reason").isNull()).select(
        "origin", "modified_at", file_name(F.col("origin")).alias("image_name")
    )
    order = F.struct((-F.unix_micros("modified_at")).alias("neg_ts"), F.col("origin"))
    winners = usable.groupBy("image_name").agg(F.min(order).alias("w")).select(
        "image_name", F.col("w.origin").alias("win")
    )
    # Every usable file that is not its name's winner was superseded.
    superseded = (
        usable.join(winners, "image_name")
        .where(F.col("origin") != F.col("win"))
        .select("origin", F.lit("superseded").alias("reason"))
    )
    return failed.unionByName(superseded)


def decodable() -> F.Column:
    """A positive shape, 1, 3 or 4 channels and exactly ``height * width * n_channels`` bytes."""
    h, w, c = F.col("height"), F.col("width"), F.col("n_channels")
    return (h > 0) & (w > 0) & c.isin(1, 3, 4) & (F.octet_length("data") == h * w * c)


def to_pixels(images: DataFrame) -> DataFrame:
    """Each decodable file as an RGB channels-last list at its own size."""
    return images.where(decodable()).select(
        "origin", "height", "width",
        decode_rgb("data", "height", "width", "n_channels").alias("pixels"),
    )


def image_dimensions(images: DataFrame) -> DataFrame:
    """Files per stored (height, width, n_channels), unusable files included."""
    return images.groupBy("height", "width", "n_channels").agg(F.count(F.lit(1)).alias("n"))


def duplicate_content(images: DataFrame) -> DataFrame:
    """Files whose stored bytes and shape are identical to at least one other file.

    Files are grouped by a SHA-256 digest of their bytes plus shape and length, so only
    32-byte keys are shuffled, never the pixel data. Group size and smallest origin come from
    an aggregate that is joined back to its members.
    """
    keyed = images.where(F.octet_length("data") > 0).select(
        "origin",
        F.sha2("data", 256).alias("digest"),
        F.octet_length("data").alias("nbytes"),
        "height", "width", "n_channels",
    )
    keys = ["digest", "nbytes", "height", "width", "n_channels"]
    groups = (
        keyed.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("files"), F.min("origin").alias("group_origin"))
        .where(F.col("files") >= 2)
    )
    return keyed.join(groups, keys).select("origin", "group_origin", "files")
