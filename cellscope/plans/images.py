"""Jobs over the image listing: ingest, rejects, pixel transforms and the labelled image table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.functions import pixels as PX
from cellscope.functions.common import uniform
from cellscope.operators import images as IM
from cellscope.operators import labels as L
from cellscope.operators import prepare as P
from cellscope.plans.common import tables, write_table
from cellscope.plans.labels import CURRENT_CELLS_CTE, CURRENT_EXTRA_CTE
from cellscope.sources.image_folder import read_images, unreadable_files

# ---------------------------------------------------------------------------------------------
# Reference SQL
# ---------------------------------------------------------------------------------------------

# Byte ``b`` (0-based) of a file's data as an integer.
_BYTE = "CAST(('0x' || substr(hex(data), 2 * ({b}) + 1, 2)) AS INTEGER)"

USABLE_FILES_CTE = """
usable AS (
  SELECT *, split_part(origin, '/', -1) AS image_name FROM patch_images
  WHERE suffix(lower(split_part(origin, '/', -1)), '.png')
    AND height > 0 AND width > 0 AND n_channels IN (1, 3, 4)
    AND octet_length(data) = height * width * n_channels
),
winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY image_name ORDER BY modified_at DESC, origin) AS rn FROM usable)
  WHERE rn = 1
)"""

# RGB 27 x 27 pixel list of a stored file, nearest-neighbour resized.
_PIXELS_27 = (
    "list_transform(range(2187), lambda i: " + _BYTE.format(
        b="((((2 * (i // 81) + 1) * height) // 54) * width + ((2 * ((i // 3) % 27) + 1) * width) // 54)"
          " * n_channels + CASE WHEN n_channels = 1 THEN 0 ELSE 2 - i % 3 END"
    ) + ")"
)

CLEAN_IMAGES_CTE = USABLE_FILES_CTE + f""",
clean_images AS (
  SELECT image_name, origin, patientID AS patient_id, {_PIXELS_27} AS pixels,
         modified_at AT TIME ZONE 'UTC' AS modified_at
  FROM winners
)"""

CLEAN_IMAGES_SQL = f"WITH {CLEAN_IMAGES_CTE} SELECT * FROM clean_images"

REJECTED_IMAGE_FILES_SQL = f"""
WITH {USABLE_FILES_CTE},
failed AS (
  SELECT origin, CASE
    WHEN NOT suffix(lower(split_part(origin, '/', -1)), '.png') THEN 'not_image'
    WHEN height <= 0 OR width <= 0 OR n_channels <= 0 THEN 'undecodable'
    WHEN n_channels NOT IN (1, 3, 4) THEN 'bad_channels'
    WHEN coalesce(octet_length(data), 0) <> height * width * n_channels THEN 'truncated'
  END AS reason FROM patch_images)
SELECT origin, reason FROM failed WHERE reason IS NOT NULL
UNION ALL
SELECT origin, 'superseded' FROM usable WHERE origin NOT IN (SELECT origin FROM winners)"""

TO_PIXELS_SQL = """
SELECT origin, height, width,
  list_transform(range(height * width * 3), lambda i: """ + _BYTE.format(
    b="(i // 3) * n_channels + CASE WHEN n_channels = 1 THEN 0 ELSE 2 - i % 3 END") + """) AS pixels
FROM patch_images
WHERE height > 0 AND width > 0 AND n_channels IN (1, 3, 4) AND octet_length(data) = height * width * n_channels"""

RESIZE_IMAGES_SQL = """
WITH p AS (""" + TO_PIXELS_SQL + """)
SELECT origin, list_transform(range(2187), lambda i:
  pixels[((((2 * (i // 81) + 1) * height) // 54) * width + ((2 * ((i // 3) % 27) + 1) * width) // 54) * 3
         + i % 3 + 1]) AS pixels
FROM p"""

PIXEL_CHECKSUMS_SQL = f"""
WITH {CLEAN_IMAGES_CTE}
SELECT image_name, CAST(list_sum(pixels) AS BIGINT) AS pixel_sum,
  CAST(list_sum(list_transform(pixels, lambda p, i: p * i)) AS BIGINT) AS weighted_sum,
  list_avg(list_filter(pixels, lambda p, i: (i - 1) % 3 = 0)) AS mean_r,
  list_avg(list_filter(pixels, lambda p, i: (i - 1) % 3 = 1)) AS mean_g,
  list_avg(list_filter(pixels, lambda p, i: (i - 1) % 3 = 2)) AS mean_b
FROM clean_images"""

RESCALE_PIXELS_SQL = f"""
WITH {CLEAN_IMAGES_CTE}
SELECT image_name, list_transform(pixels, lambda p: p / 255.0) AS features FROM clean_images"""

# Clean images moved one pixel right (dx = 1, dy = 0), edge pixels repeated into the gap.
SHIFT_IMAGES_SQL = f"""
WITH {CLEAN_IMAGES_CTE}
SELECT image_name, list_transform(range(0, len(pixels)), lambda i:
    pixels[(least(greatest(i // 81 - 0, 0), 26) * 27 + least(greatest((i // 3) % 27 - 1, 0), 26)) * 3 + i % 3 + 1]
  ) AS pixels
FROM clean_images"""

# Clean images brightened by a factor of 1.5, clipped to 255.
ADJUST_BRIGHTNESS_SQL = f"""
WITH {CLEAN_IMAGES_CTE}
SELECT image_name, list_transform(pixels, lambda p: least(p * 1.5, 255.0)) AS pixels FROM clean_images"""

SELECT_CHANNEL_SQL = f"""
WITH {CLEAN_IMAGES_CTE}
SELECT image_name, list_filter(pixels, lambda p, i: (i - 1) % 3 = 0) AS pixels FROM clean_images"""

IMAGE_DIMENSIONS_SQL = "SELECT height, width, n_channels, count(*) AS n FROM patch_images GROUP BY ALL"

DUPLICATE_IMAGE_CONTENT_SQL = """
WITH f AS (SELECT origin, data, height, width, n_channels FROM patch_images WHERE octet_length(data) > 0),
g AS (SELECT data, height, width, n_channels, count(*) AS files, min(origin) AS group_origin
      FROM f GROUP BY ALL HAVING count(*) >= 2)
SELECT origin, group_origin, files FROM f JOIN g USING (data, height, width, n_channels)"""

ORPHAN_IMAGE_FILES_SQL = f"""
WITH {USABLE_FILES_CTE},
current_main AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY InstanceID ORDER BY ingested_at DESC, source_file DESC, cellType DESC NULLS LAST) AS rn
    FROM cell_labels) WHERE rn = 1),
current_x AS (
  SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY InstanceID ORDER BY ingested_at DESC, source_file DESC, isCancerous DESC NULLS LAST) AS rn
    FROM cell_extra) WHERE rn = 1),
refs AS (
  SELECT trim(ImageName, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) AS image_name FROM current_main
  UNION SELECT trim(ImageName, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) FROM current_x)
SELECT image_name, origin, patientID AS patient_id FROM winners
WHERE image_name NOT IN (SELECT image_name FROM refs WHERE image_name IS NOT NULL)"""

VALIDATE_IMAGE_REFS_SQL = f"""
WITH {CURRENT_CELLS_CTE}, {USABLE_FILES_CTE}
SELECT instance_id, c.image_name, CASE
  WHEN w.image_name IS NOT NULL THEN 'kept'
  WHEN NOT suffix(lower(c.image_name), '.png') THEN 'no_extension'
  ELSE 'missing' END AS status
FROM current_cells c LEFT JOIN (SELECT DISTINCT image_name FROM winners) w ON c.image_name = w.image_name"""

LABELLED_IMAGES_CTE = f"""{CURRENT_CELLS_CTE}, {CLEAN_IMAGES_CTE},
kept AS (
  SELECT c.*, i.pixels FROM current_cells c JOIN clean_images i ON c.image_name = i.image_name),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY CAST(('0x' || substr(md5('42:' || instance_id), 1, 13)) AS BIGINT),
                                        instance_id) - 1 AS r,
         count(*) OVER () AS n FROM kept),
labelled AS (
  SELECT instance_id, patient_id, cell_type, is_cancerous,
    CASE WHEN r < ceil(0.2 * n) THEN 'test'
         WHEN r < ceil(0.2 * n) + ceil(0.25 * (n - ceil(0.2 * n))) THEN 'validation'
         ELSE 'train' END AS split,
    pixels
  FROM ordered)"""

LABELLED_IMAGE_TABLE_SQL = f"WITH {LABELLED_IMAGES_CTE} SELECT * FROM labelled"

SPLIT_SIZES_SQL = f"""
WITH {LABELLED_IMAGES_CTE}
SELECT split, cell_type, count(*) AS n, max(s) AS split_rows FROM (
  SELECT split, cell_type, count(*) OVER (PARTITION BY split) AS s FROM labelled) GROUP BY ALL"""

PATIENT_LEAKAGE_SQL = f"""
WITH {LABELLED_IMAGES_CTE},
p AS (SELECT patient_id, count(*) FILTER (WHERE split = 'train') AS train,
             count(*) FILTER (WHERE split = 'validation') AS validation,
             count(*) FILTER (WHERE split = 'test') AS test
      FROM labelled WHERE patient_id IS NOT NULL GROUP BY patient_id)
SELECT *, CAST((train > 0)::INT + (validation > 0)::INT + (test > 0)::INT AS INTEGER) AS n_splits FROM p
WHERE (train > 0)::INT + (validation > 0)::INT + (test > 0)::INT >= 2"""

TO_FEATURES_SQL = f"""
WITH {LABELLED_IMAGES_CTE}
SELECT instance_id, split, cell_type AS label, list_transform(pixels, lambda p: p / 255.0) AS features
FROM labelled"""

SAMPLE_GALLERY_SQL = f"""
WITH {LABELLED_IMAGES_CTE},
g AS (SELECT * FROM (
        SELECT c.*, i.pixels FROM current_cells c JOIN clean_images i ON c.image_name = i.image_name)
      ORDER BY instance_id LIMIT 40),
p AS (SELECT *, row_number() OVER (ORDER BY instance_id) - 1 AS pos FROM g)
SELECT CAST(pos // 10 AS INTEGER) AS grid_row, CAST(pos % 10 AS INTEGER) AS grid_col, instance_id,
       'patch_images/' || image_name AS path,
       cell_type_name || chr(10) || CASE WHEN is_cancerous = 1 THEN 'Cancerous' ELSE 'Not cancerous' END AS caption,
       CAST(list_sum(list_transform(pixels, lambda v, i: v * i)) AS BIGINT) AS pixel_sum
FROM p"""

# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------


def clean_images(spark: SparkSession, root: str) -> DataFrame:
    (images,) = tables(spark, root, "patch_images")
    return IM.ingest_images(images)


def ingest_patch_images(spark: SparkSession, root: str) -> DataFrame:
    """Clean RGB 27 x 27 x 3 image table, written; rejected files go to a side table."""
    (images,) = tables(spark, root, "patch_images")
    out = write_table(IM.ingest_images(images), "clean_images")
    write_table(IM.rejected_files(images), "rejected_image_files")
    return out


def rejected_image_files(spark: SparkSession, root: str) -> DataFrame:
    (images,) = tables(spark, root, "patch_images")
    return IM.rejected_files(images)


def to_pixels(spark: SparkSession, root: str) -> DataFrame:
    (images,) = tables(spark, root, "patch_images")
    return IM.to_pixels(images)


def resize_images(spark: SparkSession, root: str) -> DataFrame:
    (images,) = tables(spark, root, "patch_images")
    rgb = IM.to_pixels(images)
    return rgb.select("origin", PX.resize_nearest(F.col("pixels"), F.col("height"), F.col("width")).alias("pixels"))


def rescale_pixels(spark: SparkSession, root: str) -> DataFrame:
    return clean_images(spark, root).select("image_name", PX.rescale(F.col("pixels")).alias("features"))


def select_channel(spark: SparkSession, root: str, channel: int = 0) -> DataFrame:
    return clean_images(spark, root).select("image_name", PX.select_channel(F.col("pixels"), channel).alias("pixels"))


def pixel_checksums(spark: SparkSession, root: str) -> DataFrame:
    px = F.col("pixels")
    return clean_images(spark, root).select(
        "image_name",
        PX.pixel_sum(px).alias("pixel_sum"),
        PX.weighted_pixel_sum(px).alias("weighted_sum"),
        PX.channel_mean(px, 0).alias("mean_r"),
        PX.channel_mean(px, 1).alias("mean_g"),
        PX.channel_mean(px, 2).alias("mean_b"),
    )


def shift_images(spark: SparkSession, root: str, dx: int = 1, dy: int = 0) -> DataFrame:
    return clean_images(spark, root).select("image_name", PX.shift(F.col("pixels"), dx, dy).alias("pixels"))


def adjust_brightness(spark: SparkSession, root: str, factor: float = 1.5) -> DataFrame:
    return clean_images(spark, root).select("image_name", PX.brightness(F.col("pixels"), factor).alias("pixels"))


def rotate_images(spark: SparkSession, root: str, seed: int = 42, max_angle: float = 90.0) -> DataFrame:
    """Every clean image rotated about its centre by a seeded angle in ``[-max_angle, max_angle]``,
    bilinear sampling with edge pixels repeated; the angle is fixed by (seed, image name)."""
    imgs = clean_images(spark, root)
    angle = (uniform(seed, "angle", F.col("image_name")) * 2.0 - 1.0) * max_angle
    return imgs.select("image_name", "pixels", angle.alias("angle")).select(
        "image_name", "angle", PX.rotate_pixels(F.col("pixels"), F.col("angle")).alias("pixels")
    )


def rotate_images_by_angle(spark: SparkSession, root: str, angle: float = 30.0) -> DataFrame:
    """Every clean image rotated clockwise about its centre by ``angle`` degrees."""
    return clean_images(spark, root).select("image_name", PX.rotate_pixels(F.col("pixels"), F.lit(angle)).alias("pixels"))


def image_dimensions(spark: SparkSession, root: str) -> DataFrame:
    (images,) = tables(spark, root, "patch_images")
    return IM.image_dimensions(images)


def duplicate_image_content(spark: SparkSession, root: str) -> DataFrame:
    (images,) = tables(spark, root, "patch_images")
    return IM.duplicate_content(images)


def orphan_image_files(spark: SparkSession, root: str) -> DataFrame:
    """Usable image files that no current main or extra cell refers to (exact names)."""
    labels, extra, images = tables(spark, root, "cell_labels", "cell_extra", "patch_images")
    refs = L.current_main_image_names(labels).select("image_name").unionByName(
        L.current_extra_cells(extra).select("image_name")
    )
    winners = IM.winner_origins(images)
    files = images.select("origin", F.col("patientID").alias("patient_id"))
    return winners.join(refs, "image_name", "left_anti").join(files, "origin").select(
        "image_name", "origin", "patient_id"
    )


def validate_image_refs(spark: SparkSession, root: str) -> DataFrame:
    labels, images = tables(spark, root, "cell_labels", "patch_images")
    cells = L.current_main_cells(labels)
    return P.validate_image_refs(cells, IM.winner_origins(images).select("image_name")).select(
        "instance_id", "image_name", "status"
    )


def kept_cells(cells: DataFrame, image_names: DataFrame, seed: int = 42) -> DataFrame:
    """Clean cells that have a usable image, with their split; no pixels."""
    checked = P.validate_image_refs(cells, image_names)
    kept = checked.where(F.col("status") == "kept").select(
        "instance_id", "patient_id", "image_name", "cell_type", "is_cancerous"
    )
    return P.split_cells(kept, seed=seed)


def split_table(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """The cells of the labelled image table with their split, for jobs that need no pixels."""
    labels, images = tables(spark, root, "cell_labels", "patch_images")
    return kept_cells(L.current_main_cells(labels), IM.winner_origins(images).select("image_name"), seed)


def labelled_images(labels: DataFrame, images: DataFrame, seed: int = 42) -> DataFrame:
    """Kept current cells with their split and 27 x 27 RGB pixels (not written).

    Cells are split on their narrow columns first; the join then attaches the winning file's
    bytes, and only the joined files are decoded.
    """
    split = kept_cells(L.current_main_cells(labels), IM.winner_origins(images).select("image_name"), seed)
    files = IM.winning_files(images).select("image_name", "data", "height", "width", "n_channels")
    return split.join(files, "image_name").select(
        "instance_id", "patient_id", "cell_type", "is_cancerous", "split",
        PX.decode_rgb_27("data", "height", "width", "n_channels").alias("pixels"),
    )


def join_clean_tables(cells: DataFrame, images: DataFrame, seed: int = 42) -> DataFrame:
    """The labelled image table made from the written clean label and image tables, and written."""
    split = kept_cells(cells, images.select("image_name"), seed)
    joined = split.join(images.select("image_name", "pixels"), "image_name").drop("image_name")
    return write_table(joined, "labelled_images", ["split"])


def build_labelled_image_table(spark: SparkSession, root: str, seed: int = 42, path: str | None = None) -> DataFrame:
    """The labelled image table, written partitioned by split and read back."""
    labels, images = tables(spark, root, "cell_labels", "patch_images")
    return write_table(labelled_images(labels, images, seed), "labelled_images", ["split"], path=path)


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    per = split_table(spark, root).groupBy("split", "cell_type").agg(F.count(F.lit(1)).alias("n"))
    # Twelve rows at most: three splits of four types.
    return per.withColumn("split_rows", F.sum("n").over(Window.partitionBy("split")))


def patient_leakage(spark: SparkSession, root: str) -> DataFrame:
    table = split_table(spark, root)
    per = table.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        *[F.count_if(F.col("split") == s).alias(s) for s in ("train", "validation", "test")]
    )
    n = sum(((F.col(s) > 0).cast("int") for s in ("train", "validation", "test")), F.lit(0))
    return per.withColumn("n_splits", n.cast("int")).where(F.col("n_splits") >= 2)


def to_features(spark: SparkSession, root: str) -> DataFrame:
    table = build_labelled_image_table(spark, root)
    return table.select("instance_id", "split", F.col("cell_type").alias("label"),
                        PX.rescale(F.col("pixels")).alias("features"))


def assign_batches(spark: SparkSession, root: str, epochs: int = 3, seed: int = 42, batch_size: int = 32) -> DataFrame:
    table = write_table(split_table(spark, root).select("instance_id", "split"), "split_cells")
    return P.assign_batches(table.where(F.col("split") == "train"), epochs, seed, batch_size)


def sample_gallery(spark: SparkSession, root: str, n: int = 40, per_row: int = 10) -> DataFrame:
    """The first ``n`` kept cells by id, with captions, grid positions and a pixel checksum.

    ``orderBy(...).limit(n)`` picks the cells as a top-k before any pixels are decoded.
    """
    labels, images = tables(spark, root, "cell_labels", "patch_images")
    cells = L.current_main_cells(labels)
    checked = P.validate_image_refs(cells, IM.winner_origins(images).select("image_name"))
    first = checked.where(F.col("status") == "kept").orderBy("instance_id").limit(n)
    # At most ``n`` names: only their files are de-duplicated and decoded.
    wanted = F.broadcast(first.select("image_name"))
    candidates = images.join(wanted, IM.file_name(images["origin"]) == wanted["image_name"], "left_semi")
    files = IM.winning_files(candidates).select("image_name", "data", "height", "width", "n_channels")
    pos = F.row_number().over(Window.orderBy("instance_id")) - 1
    joined = first.join(files, "image_name").withColumn("_pos", pos)
    return joined.select(
        F.floor(F.col("_pos") / per_row).cast("int").alias("grid_row"),
        (F.col("_pos") % per_row).cast("int").alias("grid_col"),
        "instance_id",
        F.concat(F.lit("patch_images/"), F.col("image_name")).alias("path"),
        P.caption(F.col("cell_type_name"), F.col("is_cancerous")).alias("caption"),
        PX.weighted_pixel_sum(PX.decode_rgb_27("data", "height", "width", "n_channels")).alias("pixel_sum"),
    )


def augment_images(spark: SparkSession, root: str, epochs: int = 2, seed: int = 42) -> DataFrame:
    """One augmented copy per training cell and epoch: seeded angle, shifts and brightness,
    then the warped, brightened and rescaled features."""
    from cellscope.training.augment import augment

    table = build_labelled_image_table(spark, root)
    return augment(table.where(F.col("split") == "train"), epochs, seed).select(
        "epoch", "instance_id", "angle", "shift_x", "shift_y", "brightness", "features"
    )


def read_image_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Scan a folder tree of image files once: the readable images as clean RGB rows and the files that
    can't be read, both written."""
    images = write_table(read_images(spark, folder), "folder_images")
    return images, write_table(unreadable_files(spark, folder, images), "unreadable_images")
