"""Jobs over the label tables: ingest, quarantine, delivery checks and profiles.

Each job takes a session and the folder holding the raw tables and returns a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over the raw tables; the tests run
both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.ranking import ordered_rank
from cellscope.operators import delivery_profile as DP
from cellscope.operators import labels as L
from cellscope.operators import prepare as P
from cellscope.operators import profiling as PR
from cellscope.plans.common import SQL_TYPE_NAME, SQL_WS, tables, write_table
from cellscope.session import run_dir

# ---------------------------------------------------------------------------------------------
# Reference SQL building blocks
# ---------------------------------------------------------------------------------------------

CURRENT_CELLS_CTE = f"""
current_main AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY InstanceID
      ORDER BY ingested_at DESC, source_file DESC, cellType DESC NULLS LAST, patientID DESC NULLS LAST,
               ImageName DESC NULLS LAST, cellTypeName DESC NULLS LAST, isCancerous DESC NULLS LAST) AS rn
    FROM cell_labels) WHERE rn = 1
),
current_cells AS (
  SELECT InstanceID AS instance_id, patientID AS patient_id, trim(ImageName, {SQL_WS}) AS image_name,
         cellType AS cell_type, {SQL_TYPE_NAME.format(c='cellType')} AS cell_type_name,
         CASE WHEN cellType = 2 THEN 1 ELSE 0 END AS is_cancerous,
         ingested_at AT TIME ZONE 'UTC' AS ingested_at
  FROM current_main WHERE cellType BETWEEN 0 AND 3
)"""

CURRENT_EXTRA_CTE = f"""
current_extra AS (
  SELECT InstanceID AS instance_id, patientID AS patient_id, trim(ImageName, {SQL_WS}) AS image_name,
         isCancerous AS is_cancerous, ingested_at AT TIME ZONE 'UTC' AS ingested_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY InstanceID
      ORDER BY ingested_at DESC, source_file DESC, isCancerous DESC NULLS LAST, patientID DESC NULLS LAST,
               ImageName DESC NULLS LAST) AS rn
    FROM cell_extra) WHERE rn = 1
)"""

CURRENT_CELLS_SQL = f"WITH {CURRENT_CELLS_CTE} SELECT * FROM current_cells"
CURRENT_EXTRA_CELLS_SQL = f"WITH {CURRENT_EXTRA_CTE} SELECT * FROM current_extra"

QUARANTINED_LINES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM cell_labels),
r AS (
  SELECT InstanceID AS instance_id, source_file, ingested_at AT TIME ZONE 'UTC' AS ingested_at,
    CASE
      WHEN cellType IS NULL THEN 'null_type'
      WHEN cellType NOT BETWEEN 0 AND 3 THEN 'bad_type'
      WHEN cellTypeName IS NULL OR lower(trim(cellTypeName, {SQL_WS})) <> {SQL_TYPE_NAME.format(c='cellType')}
        THEN 'name_mismatch'
      WHEN isCancerous IS NULL OR isCancerous <> CASE WHEN cellType = 2 THEN 1 ELSE 0 END THEN 'flag_mismatch'
      WHEN patientID IS NULL THEN 'null_patient'
      WHEN NOT suffix(lower(trim(ImageName, {SQL_WS})), '.png') OR trim(ImageName, {SQL_WS}) <> ImageName
        THEN 'bad_image_name'
    END AS reason
  FROM d)
SELECT DISTINCT * FROM r WHERE reason IS NOT NULL"""

LABEL_CORRECTIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM cell_labels WHERE cellType BETWEEN 0 AND 3),
g AS (SELECT InstanceID, count(*) AS deliveries, count(DISTINCT cellType) AS n_types FROM v GROUP BY InstanceID),
f AS (SELECT InstanceID, cellType AS first_type FROM (
        SELECT *, row_number() OVER (PARTITION BY InstanceID ORDER BY ingested_at, source_file, cellType) AS rn
        FROM v) WHERE rn = 1),
l AS (SELECT InstanceID, cellType AS current_type FROM (
        SELECT *, row_number() OVER (PARTITION BY InstanceID
                                     ORDER BY ingested_at DESC, source_file DESC, cellType DESC) AS rn
        FROM v) WHERE rn = 1)
SELECT g.InstanceID AS instance_id, deliveries, first_type, current_type
FROM g JOIN f USING (InstanceID) JOIN l USING (InstanceID) WHERE n_types >= 2"""

LATE_LABEL_LINES_SQL = """
WITH x AS (
  SELECT 'main' AS source, InstanceID, source_file, ingested_at FROM cell_labels
  UNION ALL SELECT 'extra', InstanceID, source_file, ingested_at FROM cell_extra),
y AS (
  SELECT DISTINCT source, InstanceID AS instance_id, source_file, ingested_at,
    try_cast(nullif(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1), '') AS DATE) AS d
  FROM x),
z AS (
  SELECT source, instance_id, source_file, ingested_at AT TIME ZONE 'UTC' AS ingested_at,
    CAST(floor((epoch_us(ingested_at) - epoch_us(CAST(d AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS delay_days
  FROM y WHERE d IS NOT NULL)
SELECT * FROM z WHERE delay_days >= 10 AND NOT suffix(source_file, '_fix.csv')"""

INGEST_VOLUME_BY_DAY_SQL = """
WITH a AS (SELECT 'main' AS source, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day,
             count(*) AS lines, count(DISTINCT InstanceID) AS cells FROM cell_labels GROUP BY ALL),
ad AS (SELECT 'main' AS source, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS distinct_lines
       FROM (SELECT DISTINCT * FROM cell_labels) GROUP BY ALL),
b AS (SELECT 'extra' AS source, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day,
             count(*) AS lines, count(DISTINCT InstanceID) AS cells FROM cell_extra GROUP BY ALL),
bd AS (SELECT 'extra' AS source, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS distinct_lines
       FROM (SELECT DISTINCT * FROM cell_extra) GROUP BY ALL)
SELECT source, day, lines, distinct_lines, cells FROM a JOIN ad USING (source, day)
UNION ALL
SELECT source, day, lines, distinct_lines, cells FROM b JOIN bd USING (source, day)"""

# Every run looks at the lines delivered before it started, and at today's table.
LABEL_CHANGES_SINCE_RUN_SQL = f"""
WITH {CURRENT_CELLS_CTE},
delivered AS (
  SELECT run_id, InstanceID, cellType, row_number() OVER (
      PARTITION BY run_id, InstanceID ORDER BY ingested_at DESC, source_file DESC, cellType DESC NULLS LAST) AS rn
  FROM fit_runs JOIN cell_labels ON ingested_at <= started_at),
compared AS (
  SELECT run_id, count(*) AS cells_then, count(c.instance_id) AS kept,
    count(*) FILTER (WHERE c.cell_type <> cellType) AS type_changed,
    count(*) FILTER (WHERE (c.cell_type = 2) <> (cellType = 2)) AS flag_changed
  FROM delivered LEFT JOIN current_cells c ON c.instance_id = InstanceID
  WHERE rn = 1 AND cellType BETWEEN 0 AND 3 GROUP BY run_id)
SELECT run_id, task, coalesce(cells_then, 0) AS cells_then, (SELECT count(*) FROM current_cells) AS cells_now,
  (SELECT count(*) FROM current_cells) - coalesce(kept, 0) AS added, coalesce(cells_then - kept, 0) AS withdrawn,
  coalesce(CASE WHEN task = 'isCancerous' THEN flag_changed ELSE type_changed END, 0) AS relabelled
FROM fit_runs LEFT JOIN compared USING (run_id)"""

TABLE_INFO_SQL = """
WITH c AS (SELECT count(*) AS n, count(InstanceID) AS c1, count(patientID) AS c2, count(ImageName) AS c3,
                  count(cellTypeName) AS c4, count(cellType) AS c5, count(isCancerous) AS c6,
                  count(ingested_at) AS c7, count(source_file) AS c8 FROM cell_labels)
SELECT 1 AS position, 'InstanceID' AS "column", 'bigint' AS data_type, c1 AS non_null, n AS "rows" FROM c
UNION ALL SELECT 2, 'patientID', 'int', c2, n FROM c
UNION ALL SELECT 3, 'ImageName', 'string', c3, n FROM c
UNION ALL SELECT 4, 'cellTypeName', 'string', c4, n FROM c
UNION ALL SELECT 5, 'cellType', 'int', c5, n FROM c
UNION ALL SELECT 6, 'isCancerous', 'int', c6, n FROM c
UNION ALL SELECT 7, 'ingested_at', 'timestamp', c7, n FROM c
UNION ALL SELECT 8, 'source_file', 'string', c8, n FROM c"""

NULL_COUNTS_SQL = """
SELECT 'run_id' AS "column", count(*) FILTER (WHERE run_id IS NULL) AS missing FROM epoch_history
UNION ALL SELECT 'epoch', count(*) FILTER (WHERE epoch IS NULL) FROM epoch_history
UNION ALL SELECT 'loss', count(*) FILTER (WHERE loss IS NULL OR isnan(loss)) FROM epoch_history
UNION ALL SELECT 'val_loss', count(*) FILTER (WHERE val_loss IS NULL OR isnan(val_loss)) FROM epoch_history
UNION ALL SELECT 'accuracy', count(*) FILTER (WHERE accuracy IS NULL OR isnan(accuracy)) FROM epoch_history
UNION ALL SELECT 'val_accuracy', count(*) FILTER (WHERE val_accuracy IS NULL OR isnan(val_accuracy)) FROM epoch_history
UNION ALL SELECT 'logged_at', count(*) FILTER (WHERE logged_at IS NULL) FROM epoch_history"""

CELL_TYPE_COUNTS_SQL = """
WITH c AS (SELECT cellTypeName AS cell_type_name, count(*) AS n
           FROM (SELECT DISTINCT * FROM cell_labels) WHERE cellTypeName IS NOT NULL GROUP BY 1)
SELECT cell_type_name, n, CAST(row_number() OVER (ORDER BY n DESC, cell_type_name) AS INTEGER) AS rank FROM c"""

CLASS_SHARES_SQL = f"""
WITH {CURRENT_CELLS_CTE},
l AS (SELECT 'cell_type' AS target, cell_type AS value FROM current_cells
      UNION ALL SELECT 'is_cancerous', is_cancerous FROM current_cells),
c AS (SELECT target, value, count(*) AS n FROM l GROUP BY ALL)
SELECT target, value, n, round(100.0 * n / sum(n) OVER (PARTITION BY target), 1) AS pct FROM c"""

PATIENT_HISTOGRAM_SQL = f"""
WITH {CURRENT_CELLS_CTE},
v AS (SELECT CAST(patient_id AS DOUBLE) AS v FROM current_cells WHERE patient_id IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v),
b AS (SELECT CAST(least(floor((v - lo) / ((hi - lo) / 10)), 9) AS INTEGER) AS bin FROM v, r),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(10))
SELECT g.bin, lo + g.bin * (hi - lo) / 10 AS lower,
       CASE WHEN g.bin = 9 THEN hi ELSE lo + (g.bin + 1) * (hi - lo) / 10 END AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS n
FROM g, r"""

TYPE_CANCER_CROSSTAB_SQL = f"""
WITH {CURRENT_CELLS_CTE}
SELECT cell_type_name, count(*) FILTER (WHERE is_cancerous = 0) AS not_cancerous,
       count(*) FILTER (WHERE is_cancerous = 1) AS cancerous
FROM current_cells GROUP BY cell_type_name"""

DISTINCT_CELLS_BY_TYPE_SQL = """
SELECT 'type' AS grouping, cellTypeName AS cell_type_name, cellType AS cell_type, CAST(NULL AS INTEGER) AS is_cancerous,
       count(DISTINCT InstanceID) AS n_cells
FROM cell_labels WHERE cellTypeName IS NOT NULL AND cellType IS NOT NULL GROUP BY cellTypeName, cellType
UNION ALL
SELECT 'flag', NULL, NULL, isCancerous, count(DISTINCT InstanceID)
FROM cell_labels WHERE isCancerous IS NOT NULL GROUP BY isCancerous"""

LABEL_DICTIONARY_SQL = f"""
WITH p AS (SELECT cellType AS cell_type, lower(trim(cellTypeName, {SQL_WS})) AS name, count(*) AS lines
           FROM cell_labels WHERE cellType IS NOT NULL AND cellTypeName IS NOT NULL GROUP BY ALL),
nc AS (SELECT name, count(*) AS n_codes FROM p GROUP BY name),
top AS (SELECT cell_type, name FROM (
          SELECT *, row_number() OVER (PARTITION BY cell_type ORDER BY lines DESC, name) AS rn FROM p) WHERE rn = 1),
agg AS (SELECT cell_type, CAST(count(*) AS INTEGER) AS n_names, max(n_codes) AS max_codes
        FROM p JOIN nc USING (name) GROUP BY cell_type)
SELECT cell_type, top.name AS cell_type_name, n_names, (n_names = 1 AND max_codes = 1) AS one_to_one
FROM agg JOIN top USING (cell_type)"""

DESCRIBE_NUMERIC_SQL = f"""
WITH {CURRENT_CELLS_CTE},
l AS (SELECT 'instance_id' AS "column", CAST(instance_id AS DOUBLE) AS v FROM current_cells
      UNION ALL SELECT 'patient_id', CAST(patient_id AS DOUBLE) FROM current_cells
      UNION ALL SELECT 'cell_type', CAST(cell_type AS DOUBLE) FROM current_cells
      UNION ALL SELECT 'is_cancerous', CAST(is_cancerous AS DOUBLE) FROM current_cells)
SELECT "column", count(v) AS n, avg(v) AS mean, CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS stddev,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max
FROM l WHERE v IS NOT NULL GROUP BY "column" """

PATIENT_CELL_COUNTS_SQL = f"""
WITH {CURRENT_CELLS_CTE}, {CURRENT_EXTRA_CTE},
u AS (SELECT patient_id, 1 AS m, 0 AS e, is_cancerous FROM current_cells WHERE patient_id IS NOT NULL
      UNION ALL SELECT patient_id, 0, 1, is_cancerous FROM current_extra WHERE patient_id IS NOT NULL),
g AS (SELECT patient_id, sum(m) AS main_cells, sum(e) AS extra_cells,
             count(*) FILTER (WHERE is_cancerous = 1) AS cancerous, count(*) AS total FROM u GROUP BY patient_id)
SELECT patient_id, CAST(main_cells AS BIGINT) AS main_cells, CAST(extra_cells AS BIGINT) AS extra_cells, cancerous,
       total / sum(total) OVER () AS share,
       CAST(row_number() OVER (ORDER BY total DESC, patient_id) AS INTEGER) AS rank
FROM g"""

PREVIEW_ROWS_SQL = f"""
WITH {CURRENT_CELLS_CTE}
SELECT CAST(row_number() OVER (ORDER BY instance_id) - 1 AS BIGINT) AS position, instance_id, patient_id,
       image_name, cell_type_name, cell_type, is_cancerous
FROM current_cells ORDER BY instance_id LIMIT 5"""

UNION_DATASETS_SQL = f"""
WITH {CURRENT_CELLS_CTE}, {CURRENT_EXTRA_CTE}
SELECT instance_id, 'main' AS source, patient_id, image_name, cell_type, cell_type_name, is_cancerous FROM current_cells
UNION ALL
SELECT instance_id, 'extra', patient_id, image_name, NULL, NULL, is_cancerous FROM current_extra"""

ENCODE_CATEGORIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM cell_labels),
v AS (SELECT cellTypeName, CAST(row_number() OVER (ORDER BY cellTypeName) - 1 AS INTEGER) AS code
      FROM (SELECT DISTINCT cellTypeName FROM d WHERE cellTypeName IS NOT NULL))
SELECT InstanceID AS instance_id, ingested_at AT TIME ZONE 'UTC' AS ingested_at, d.cellTypeName AS cell_type_name,
       coalesce(code, -1) AS code
FROM d LEFT JOIN v ON d.cellTypeName = v.cellTypeName"""

ONE_HOT_LABELS_SQL = f"""
WITH {CURRENT_CELLS_CTE},
l AS (SELECT instance_id, CAST(cell_type AS VARCHAR) AS label FROM current_cells WHERE cell_type IS NOT NULL),
d AS (SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS class_index,
             count(*) OVER () AS k FROM (SELECT DISTINCT label FROM l))
SELECT instance_id, label, class_index,
       list_transform(range(k), lambda i: CASE WHEN i = class_index THEN 1.0 ELSE 0.0 END::DOUBLE) AS one_hot
FROM l JOIN d USING (label)"""

# ---------------------------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------------------------


def current_cells(spark: SparkSession, root: str) -> DataFrame:
    (labels,) = tables(spark, root, "cell_labels")
    return L.current_main_cells(labels)


def current_extra(spark: SparkSession, root: str) -> DataFrame:
    (extra,) = tables(spark, root, "cell_extra")
    return L.current_extra_cells(extra)


def ingest_cell_labels(spark: SparkSession, root: str) -> DataFrame:
    """Current label table, written; quarantined lines go to a side table beside it."""
    (labels,) = tables(spark, root, "cell_labels")
    out = write_table(L.current_main_cells(labels), "current_labels")
    write_table(L.quarantined_lines(labels), "quarantined_label_lines")
    return out


def quarantine_label_lines(spark: SparkSession, root: str) -> DataFrame:
    (labels,) = tables(spark, root, "cell_labels")
    return L.quarantined_lines(labels)


def ingest_extra_cells(spark: SparkSession, root: str) -> DataFrame:
    return write_table(current_extra(spark, root), "current_extra")


def label_corrections(spark: SparkSession, root: str) -> DataFrame:
    (labels,) = tables(spark, root, "cell_labels")
    return L.label_corrections(labels)


def late_label_lines(spark: SparkSession, root: str) -> DataFrame:
    labels, extra = tables(spark, root, "cell_labels", "cell_extra")
    return L.late_lines(labels, extra)


def ingest_volume_by_day(spark: SparkSession, root: str) -> DataFrame:
    labels, extra = tables(spark, root, "cell_labels", "cell_extra")
    return L.volume_by_day(labels, extra)


def label_changes_since_run(spark: SparkSession, root: str) -> DataFrame:
    """Cells labelled, relabelled or withdrawn since each training run started: which models to
    train again."""
    labels, runs = tables(spark, root, "cell_labels", "fit_runs")
    return L.changes_since(labels, runs)


def table_info(spark: SparkSession, root: str) -> DataFrame:
    (labels,) = tables(spark, root, "cell_labels")
    return PR.table_info(labels)


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    (history,) = tables(spark, root, "epoch_history")
    return PR.null_counts(history)


def cell_type_counts(spark: SparkSession, root: str) -> DataFrame:
    (labels,) = tables(spark, root, "cell_labels")
    return PR.value_counts(labels.distinct(), "cellTypeName", "cell_type_name").select(
        "cell_type_name", "n", F.col("rank").cast("int")
    )


def class_shares(spark: SparkSession, root: str) -> DataFrame:
    return PR.class_shares(current_cells(spark, root), ["cell_type", "is_cancerous"])


def patient_histogram(spark: SparkSession, root: str) -> DataFrame:
    return PR.histogram(current_cells(spark, root), "patient_id", 10)


def type_cancer_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return PR.crosstab(current_cells(spark, root), "cell_type_name", "is_cancerous", [0, 1],
                       ["not_cancerous", "cancerous"])


def distinct_cells_by_type(spark: SparkSession, root: str) -> DataFrame:
    (labels,) = tables(spark, root, "cell_labels")
    by_type = PR.distinct_by_group(labels, "InstanceID", ["cellTypeName", "cellType"]).select(
        F.lit("type").alias("grouping"), F.col("cellTypeName").alias("cell_type_name"),
        F.col("cellType").alias("cell_type"), F.lit(None).cast("int").alias("is_cancerous"), "n_cells",
    )
    by_flag = PR.distinct_by_group(labels, "InstanceID", ["isCancerous"]).select(
        F.lit("flag").alias("grouping"), F.lit(None).cast("string").alias("cell_type_name"),
        F.lit(None).cast("int").alias("cell_type"), F.col("isCancerous").alias("is_cancerous"), "n_cells",
    )
    return by_type.unionByName(by_flag)


def label_dictionary(spark: SparkSession, root: str) -> DataFrame:
    (labels,) = tables(spark, root, "cell_labels")
    return PR.label_dictionary(labels)


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return PR.describe_numeric(current_cells(spark, root), ["instance_id", "patient_id", "cell_type", "is_cancerous"])


def patient_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    main = current_cells(spark, root).select("patient_id", F.lit(1).alias("m"), F.lit(0).alias("e"), "is_cancerous")
    extra = current_extra(spark, root).select("patient_id", F.lit(0).alias("m"), F.lit(1).alias("e"), "is_cancerous")
    both = main.unionByName(extra).where(F.col("patient_id").isNotNull())
    per = both.groupBy("patient_id").agg(
        F.sum("m").cast("bigint").alias("main_cells"),
        F.sum("e").cast("bigint").alias("extra_cells"),
        F.count_if(F.col("is_cancerous") == 1).alias("cancerous"),
    ).withColumn("_total", F.col("main_cells") + F.col("extra_cells"))
    # Patients grow with the data: the rank is exact without a single-partition window, and
    # the grand total is one scalar read from the ranked (checkpointed) table.
    ranked = ordered_rank(per, [F.desc("_total"), F.asc("patient_id")], "_pos")
    total = ranked.agg(F.sum("_total")).first()[0]
    return ranked.select(
        "patient_id", "main_cells", "extra_cells", "cancerous",
        (F.col("_total") / F.lit(total)).alias("share"),
        (F.col("_pos") + 1).cast("int").alias("rank"),
    )


def approx_patient_quantiles(spark: SparkSession, root: str) -> DataFrame:
    per_patient = (
        current_cells(spark, root).where(F.col("patient_id").isNotNull())
        .groupBy("patient_id").agg(F.count(F.lit(1)).alias("cells"))
    )
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    return PR.approx_quantiles(per_patient, "cells", qs)


def approx_distinct_cells(spark: SparkSession, root: str) -> DataFrame:
    labels, extra = tables(spark, root, "cell_labels", "cell_extra")
    both = labels.select("patientID", "InstanceID").unionByName(extra.select("patientID", "InstanceID"))
    return PR.approx_distinct_per_group(both, "patientID", "InstanceID", rsd=0.01).select(
        F.col("patientID").alias("patient_id"), F.col("approx").cast("bigint").alias("approx_cells")
    )


def preview_rows(spark: SparkSession, root: str, offset: int = 0, n: int = 5) -> DataFrame:
    return PR.preview_rows(current_cells(spark, root), "instance_id", offset, n).select(
        "position", "instance_id", "patient_id", "image_name", "cell_type_name", "cell_type", "is_cancerous"
    )


def union_datasets(spark: SparkSession, root: str) -> DataFrame:
    main = current_cells(spark, root).drop("ingested_at")
    extra = current_extra(spark, root).drop("ingested_at")
    return P.union_cells(main, extra).select(
        "instance_id", "source", "patient_id", "image_name", "cell_type", "cell_type_name", "is_cancerous"
    )


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    (labels,) = tables(spark, root, "cell_labels")
    return P.encode_categories(labels.distinct(), "cellTypeName").select(
        F.col("InstanceID").alias("instance_id"), "ingested_at",
        F.col("cellTypeName").alias("cell_type_name"), "code",
    )


def one_hot_labels(spark: SparkSession, root: str, target: str = "cell_type") -> DataFrame:
    return P.one_hot_labels(current_cells(spark, root), target)


def profile_dataset(spark: SparkSession, root: str) -> DataFrame:
    """One long table of profiles of the raw label and image tables.

    Rows are ``(section, item, measure, value)``: shapes and non-null counts of both label
    tables, missing values, class counts, the type-by-flag crosstab, the label dictionary and
    image sizes. Each section is its own aggregate; the union is a single job.
    """
    from cellscope.operators.images import image_dimensions

    labels, extra, images = tables(spark, root, "cell_labels", "cell_extra", "patch_images")

    def long(df: DataFrame, section: str, item: F.Column, measures: list[str]) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"), item.cast("string").alias("item"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                                for m in measures])).alias("e"),
        ).select("section", "item", "e.measure", "e.value")

    parts = [
        long(PR.table_info(labels), "main_columns", F.col("column"), ["non_null", "rows"]),
        long(PR.table_info(extra), "extra_columns", F.col("column"), ["non_null", "rows"]),
        long(PR.null_counts(labels), "main_missing", F.col("column"), ["missing"]),
        long(PR.null_counts(extra), "extra_missing", F.col("column"), ["missing"]),
        long(PR.describe_numeric(labels, ["patientID", "cellType", "isCancerous"]), "main_summary", F.col("column"),
             ["n", "mean", "stddev", "min", "q25", "q50", "q75", "max"]),
        long(PR.describe_numeric(extra, ["patientID", "isCancerous"]), "extra_summary", F.col("column"),
             ["n", "mean", "stddev", "min", "q25", "q50", "q75", "max"]),
        long(PR.value_counts(labels, "cellTypeName", "value"), "cell_type_names", F.col("value"), ["n"]),
        long(PR.crosstab(labels, "cellType", "isCancerous", [0, 1], ["not_cancerous", "cancerous"]),
             "type_by_flag", F.col("cellType"), ["not_cancerous", "cancerous"]),
        long(PR.label_dictionary(labels), "dictionary", F.concat_ws("=", "cell_type", "cell_type_name"),
             ["n_names"]),
        long(image_dimensions(images), "image_shapes", F.concat_ws("x", "height", "width", "n_channels"), ["n"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_by_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the main label table after each day's delivery, to see when missing values, distinct
    values or averages shift. The last day is added to the stored profile of the days before it."""
    (lines,) = tables(spark, root, "cell_labels")
    day = F.to_date(F.to_utc_timestamp("ingested_at", F.current_timezone()))
    last = lines.agg(F.max(day)).first()[0]
    store = run_dir(spark, "profile_by_delivery")
    columns = ["InstanceID", "patientID", "cellType", "isCancerous"], ["ImageName", "cellTypeName"]
    DP.update_profile(spark, store, lines.where(day < F.lit(last)), *columns, first=True)
    DP.update_profile(spark, store, lines.where(day == F.lit(last)), *columns)
    return DP.read_profile(spark, store)
