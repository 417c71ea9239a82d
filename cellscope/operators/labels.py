"""Label-table operators: current-line selection, quarantine and delivery checks.

A cell can be delivered several times (exact repeats, later corrections, late files). The
current line of a cell is picked with one ``groupBy(InstanceID)`` and a ``max`` over a struct
whose field order encodes the tie rules. That is a hash/sort aggregate with a map-side partial
step, so a cell that is delivered very often is reduced before the shuffle instead of landing
whole in one task, as it would under a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.functions.common import (
    CANCEROUS_TYPE,
    cell_type_name,
    normalise_name,
    strip_ws,
)
from cellscope.functions.ranking import ordered_rank, running_total

MAIN_COLUMNS = ["InstanceID", "patientID", "ImageName", "cellTypeName", "cellType", "isCancerous",
                "ingested_at", "source_file"]
EXTRA_COLUMNS = ["InstanceID", "patientID", "ImageName", "isCancerous", "ingested_at", "source_file"]


def latest_line(lines: DataFrame, key: str, order: list[str], rest: list[str]) -> DataFrame:
    """One row per ``key``: the line that is greatest by ``order`` (nulls lowest), then ``rest``.

    Exact repeats need no separate pass: they tie on every field and give the same maximum.
    """
    packed = F.struct(*[F.col(c) for c in order + rest])
    return (
        lines.groupBy(key)
        .agg(F.max(packed).alias("_cur"))
        .select(key, *[F.col(f"_cur.{c}").alias(c) for c in order + rest])
    )


def current_main_lines(labels: DataFrame) -> DataFrame:
    """The current line of every main cell: latest ``ingested_at``, then greater ``source_file``,
    then greater ``cellType``. Invalid lines are still included; see :func:`current_main_cells`."""
    return latest_line(
        labels,
        "InstanceID",
        ["ingested_at", "source_file", "cellType"],
        ["patientID", "ImageName", "cellTypeName", "isCancerous"],
    )


def valid_type(code) -> F.Column:
    return code.isNotNull() & code.between(0, 3)


def current_main_cells(labels: DataFrame) -> DataFrame:
    """Clean current label table: one row per cell whose current line has a valid type.

    The cell-type name and cancer flag are derived from the type code, whatever the delivered
    name and flag say; the image name is trimmed but keeps its case.
    """
    cur = current_main_lines(labels).where(valid_type(F.col("cellType")))
    return cur.select(
        F.col("InstanceID").alias("instance_id"),
        F.col("patientID").alias("patient_id"),
        strip_ws(F.col("ImageName")).alias("image_name"),
        F.col("cellType").alias("cell_type"),
        cell_type_name(F.col("cellType")).alias("cell_type_name"),
        (F.col("cellType") == CANCEROUS_TYPE).cast("int").alias("is_cancerous"),
        F.col("ingested_at"),
    )


def current_main_image_names(labels: DataFrame) -> DataFrame:
    """Trimmed image name of every main cell's current line, quarantined ones included."""
    return current_main_lines(labels).select(
        F.col("InstanceID").alias("instance_id"), strip_ws(F.col("ImageName")).alias("image_name")
    )


def current_extra_cells(extra: DataFrame) -> DataFrame:
    """Current extra-cell table: latest ``ingested_at``, then greater ``source_file``, then greater
    ``isCancerous`` (null lowest). Lines are never dropped for nulls."""
    cur = latest_line(
        extra,
        "InstanceID",
        ["ingested_at", "source_file", "isCancerous"],
        ["patientID", "ImageName"],
    )
    return cur.select(
        F.col("InstanceID").alias("instance_id"),
        F.col("patientID").alias("patient_id"),
        strip_ws(F.col("ImageName")).alias("image_name"),
        F.col("isCancerous").alias("is_cancerous"),
        F.col("ingested_at"),
    )


def quarantine_reason() -> F.Column:
    """First failing check of a main label line, null when the line passes."""
    code = F.col("cellType")
    trimmed = strip_ws(F.col("ImageName"))
    return (
        F.when(code.isNull(), "null_type")
        .when(~code.between(0, 3), "bad_type")
        .when(
            F.col("cellTypeName").isNull()
            | (normalise_name(F.col("cellTypeName")) != cell_type_name(code)),
            "name_mismatch",
        )
        .when(
            F.col("isCancerous").isNull()
            | (F.col("isCancerous") != F.when(code == CANCEROUS_TYPE, 1).otherwise(0)),
            "flag_mismatch",
        )
        .when(F.col("patientID").isNull(), "null_patient")
        .when(
            ~F.lower(trimmed).endswith(".png") | (trimmed != F.col("ImageName")),
            "bad_image_name",
        )
    )


def quarantined_lines(labels: DataFrame) -> DataFrame:
    """Distinct main label lines failing validation, with the first failing check as reason."""
    return (
        labels.select(*MAIN_COLUMNS)
        .withColumn("reason", quarantine_reason())
        .where(F.col("reason").isNotNull())
        .select(
            F.col("InstanceID").alias("instance_id"),
            "source_file",
            "ingested_at",
            "reason",
        )
        .distinct()
    )


def label_corrections(labels: DataFrame) -> DataFrame:
    """Main cells delivered with at least two different valid types: first and current type.

    Distinct lines are formed first (a partial-aggregated shuffle on the whole line), then one
    aggregate per cell takes the earliest and latest line (min and max of a struct), the set of
    types (at most four values) and the number of distinct lines.
    """
    valid = labels.where(valid_type(F.col("cellType"))).select(*MAIN_COLUMNS).distinct()
    agg = valid.groupBy("InstanceID").agg(
        F.min(F.struct("ingested_at", "source_file", "cellType")).alias("first"),
        F.max(F.struct("ingested_at", "source_file", "cellType")).alias("last"),
        F.size(F.collect_set("cellType")).alias("n_types"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    return agg.where(F.col("n_types") >= 2).select(
        F.col("InstanceID").alias("instance_id"),
        F.col("deliveries").cast("bigint"),
        F.col("first.cellType").alias("first_type"),
        F.col("last.cellType").alias("current_type"),
    )


def utc_day(at_col: str) -> F.Column:
    """Days since 1970-01-01 of the UTC date of a timestamp, whatever the session's time zone."""
    return F.floor(F.unix_micros(F.col(at_col)) / F.lit(86_400_000_000))


def file_date_delay(source_col: str = "source_file", at_col: str = "ingested_at") -> F.Column:
    """Whole days from midnight UTC of the first yyyy-mm-dd in the file name to the landing time."""
    day = F.regexp_extract(F.col(source_col), r"(\d{4}-\d{2}-\d{2})", 1)
    start = F.unix_date(F.when(day != "", day).try_cast("date"))
    return (utc_day(at_col) - start).cast("int")


def late_lines(labels: DataFrame, extra: DataFrame, min_days: int = 10) -> DataFrame:
    """Distinct label lines of both tables that landed ``min_days`` or more after their file date.

    Re-delivery files (``*_fix.csv``) are expected to be late and are left out.
    """
    def one(df: DataFrame, source: str) -> DataFrame:
        return (
            df.select(
                F.lit(source).alias("source"),
                F.col("InstanceID").alias("instance_id"),
                "source_file",
                "ingested_at",
                file_date_delay().alias("delay_days"),
            )
            .where((F.col("delay_days") >= min_days) & ~F.col("source_file").endswith("_fix.csv"))
        )

    return one(labels, "main").unionByName(one(extra, "extra")).distinct()


def volume_by_day(labels: DataFrame, extra: DataFrame) -> DataFrame:
    """Lines, distinct lines and distinct cells landed per UTC day and source table.

    Exact repeats are folded first with their multiplicity, so the per-day aggregate needs only
    one distinct count (cells).
    """
    def one(df: DataFrame, source: str) -> DataFrame:
        folded = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        return folded.groupBy(F.date_from_unix_date(utc_day("ingested_at").cast("int")).alias("day")).agg(
            F.sum("_copies").alias("lines"),
            F.count(F.lit(1)).alias("distinct_lines"),
            F.count_distinct("InstanceID").alias("cells"),
        ).select(F.lit(source).alias("source"), "day", "lines", "distinct_lines", "cells")

    return one(labels, "main").unionByName(one(extra, "extra"))


def changes_since(labels: DataFrame, runs: DataFrame) -> DataFrame:
    """How the clean label table changed since each training run started.

    Returns run_id, task, cells_then, cells_now, added, withdrawn and relabelled (by the run's own
    target: the cancer flag or the cell type). A cell's lines cut time into spans with one type each.
    Every span raises the counts where it begins and lowers them where it ends, so one running total
    over time answers all runs at once and no run looks at the lines again.
    """
    line = F.max(F.struct("source_file", "cellType")).alias("_line")
    code = F.col("_line.cellType")
    steps = labels.groupBy("InstanceID", "ingested_at").agg(line).select(
        "InstanceID", "ingested_at", F.when(valid_type(code), code).alias("type")
    )
    placed = ordered_rank(steps, ["InstanceID", "ingested_at"], "_at")
    following = placed.select(
        (F.col("_at") - 1).alias("_at"), F.col("InstanceID").alias("_next"), F.col("ingested_at").alias("_until")
    )
    current = placed.groupBy("InstanceID").agg(F.max(F.struct("ingested_at", "type")).alias("_cur")).select(
        "InstanceID", F.col("_cur.type").alias("now")
    )
    spans = placed.join(following, "_at", "left").join(current, "InstanceID")

    then, now = F.col("type"), F.col("now")
    both = then.isNotNull() & now.isNotNull()
    counts = {
        "then": then.isNotNull(),
        "withdrawn": then.isNotNull() & now.isNull(),
        "kept": both,
        "type_changed": both & (then != now),
        "flag_changed": both & ((then == CANCEROUS_TYPE) != (now == CANCEROUS_TYPE)),
    }
    measures = F.array_compact(F.array(*[F.when(counted, F.lit(name)) for name, counted in counts.items()]))
    edges = F.array(
        F.struct(F.col("ingested_at").alias("at"), F.lit(1).cast("bigint").alias("amount")),
        F.struct(F.when(F.col("_next") == F.col("InstanceID"), F.col("_until")).alias("at"), F.lit(-1).cast("bigint").alias("amount")),
    )
    moves = spans.select(F.explode(measures).alias("measure"), edges.alias("edges")).select("measure", F.inline("edges"))
    moves = moves.where(F.col("at").isNotNull())
    # Cells of today's table count from the beginning of time.
    today = current.where(now.isNotNull()).select(
        F.lit("now").alias("measure"), F.lit(None).cast("timestamp").alias("at"), F.lit(1).cast("bigint").alias("amount")
    )
    moves = moves.unionByName(today).groupBy("measure", "at").agg(F.sum("amount").alias("amount"))
    asked = runs.select(
        F.explode(F.array(*map(F.lit, [*counts, "now"]))).alias("measure"), F.col("started_at").alias("at"),
        F.lit(0).cast("bigint").alias("amount"), "run_id", "task",
    )
    # At equal times moves stand before runs, whose ids are not null.
    order = ["measure", "at", "run_id"]
    totals = running_total(moves.unionByName(asked, allowMissingColumns=True), order, "amount", "total")
    # One row per measure: where its total begins.
    bases = totals.groupBy("measure").agg(F.min_by("total", F.struct("at", "run_id")).alias("_base"))
    answers = totals.where(F.col("run_id").isNotNull()).join(F.broadcast(bases), "measure")
    value = {m: F.sum(F.when(F.col("measure") == m, F.col("total") - F.col("_base")).otherwise(0)) for m in [*counts, "now"]}
    return answers.groupBy("run_id", "task").agg(
        value["then"].alias("cells_then"),
        value["now"].alias("cells_now"),
        (value["now"] - value["kept"]).alias("added"),
        value["withdrawn"].alias("withdrawn"),
        F.when(F.col("task") == "isCancerous", value["flag_changed"]).otherwise(value["type_changed"]).alias("relabelled"),
    )
