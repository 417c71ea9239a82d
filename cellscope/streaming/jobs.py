"""Streaming jobs: label, extra-cell and image upserts, early-stop alerts and live confusion counts.

Each job reads the delivered files of its table from a landing folder as a stream, keeps its
state and progress under a state folder (a fresh one under the shared directory unless given),
processes everything available, and returns the resulting table. Running it again with the
same state folder after more files land resumes from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.pixels import decode_rgb_27
from cellscope.operators import evaluation as E
from cellscope.operators import history as H
from cellscope.operators import images as IM
from cellscope.operators import labels as L
from cellscope.session import run_dir
from cellscope.sources.tables import read_table
from cellscope.streaming.upserts import FILES_PER_TRIGGER, current, run_upserts, source_stream

MAIN_ORDER = ["ingested_at", "source_file", "cellType", "patientID", "ImageName", "cellTypeName", "isCancerous"]
EXTRA_ORDER = ["ingested_at", "source_file", "isCancerous", "patientID", "ImageName"]


def stream_label_upserts(spark: SparkSession, root: str, state_dir: str | None = None,
                         files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Current label table kept up to date from a stream of main label lines.

    Lines whose current version fails the type check give no row; the distinct failing lines
    of each micro-batch are also appended to a quarantine side table.
    """
    state = state_dir or run_dir(spark, "stream_label_upserts")

    stream = source_stream(spark, root, "cell_labels", files_per_trigger)
    quarantined = (
        stream.withColumn("reason", L.quarantine_reason()).where(F.col("reason").isNotNull())
        .select(F.col("InstanceID").alias("instance_id"), "source_file", "ingested_at", "reason")
        .dropDuplicates()
    )
    q = (
        quarantined.writeStream.outputMode("append").format("parquet")
        .option("path", f"{state}/quarantine")
        .option("checkpointLocation", f"{state}/quarantine_checkpoint")
        .trigger(availableNow=True).start()
    )
    run_upserts(stream, ["InstanceID"], F.struct(*MAIN_ORDER), state)
    q.awaitTermination()
    lines = current(spark, state, ["InstanceID"])
    return L.current_main_cells(lines)


def stream_extra_upserts(spark: SparkSession, root: str, state_dir: str | None = None,
                         files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Current extra-cell table kept up to date from a stream of delivered lines."""
    state = state_dir or run_dir(spark, "stream_extra_upserts")
    stream = source_stream(spark, root, "cell_extra", files_per_trigger)
    run_upserts(stream, ["InstanceID"], F.struct(*EXTRA_ORDER), state)
    return L.current_extra_cells(current(spark, state, ["InstanceID"]))


def stream_image_ingest(spark: SparkSession, root: str, state_dir: str | None = None,
                        files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Clean image table kept current from a stream of file listings.

    Unusable files go to a rejects side table as they arrive; usable ones are folded per image
    name (latest ``modified_at``, ties to the smaller origin), and only the winners are decoded.
    """
    state = state_dir or run_dir(spark, "stream_image_ingest")
    stream = source_stream(spark, root, "patch_images", files_per_trigger)
    rejects = stream.select("origin", IM.failure_reason().alias("reason")).where(F.col("reason").isNotNull())
    q = (
        rejects.writeStream.outputMode("append").format("parquet")
        .option("path", f"{state}/rejected")
        .option("checkpointLocation", f"{state}/rejected_checkpoint")
        .trigger(availableNow=True).start()
    )
    usable = IM.usable_files(stream)
    order = F.struct(
        (-F.unix_micros("modified_at")).alias("neg_ts"), "origin", "patientID", "height", "width",
        "n_channels", "data", "modified_at",
    )
    run_upserts(usable, ["image_name"], order, state, smallest=True)
    q.awaitTermination()
    win = current(spark, state, ["image_name"], smallest=True)
    return win.select(
        "image_name", "origin", F.col("patientID").alias("patient_id"),
        decode_rgb_27("data", "height", "width", "n_channels").alias("pixels"), "modified_at",
    )


def stream_early_stop_alerts(spark: SparkSession, root: str, state_dir: str | None = None,
                             files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Early-stop epochs of runs whose patience rule has fired, from a stream of log lines.

    Log lines are folded per (run, epoch), later restart lines replacing earlier ones. After each
    micro-batch, the runs it touched are re-evaluated over their current log and the runs whose
    rule fired are appended to an alerts table. The returned table is the rule over the whole
    current log: one row per run with a stop epoch.
    """
    state = state_dir or run_dir(spark, "stream_early_stop_alerts")
    runs = read_table(spark, root, "fit_runs").select("run_id", "patience")
    order = F.struct((-F.unix_micros("logged_at")).alias("neg_ts"), "loss", "val_loss", "accuracy",
                     "val_accuracy", "logged_at")

    def alert(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("run_id").distinct()
        log = current(spark, state, ["run_id", "epoch"], smallest=True).join(touched, "run_id", "left_semi")
        fired = H.early_stop(log.drop("neg_ts"), runs).where(F.col("stop_epoch").isNotNull())
        fired.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
            .parquet(f"{state}/alerts/batch={batch_id}")

    stream = source_stream(spark, root, "epoch_history", files_per_trigger)
    run_upserts(stream, ["run_id", "epoch"], order, state, smallest=True, on_batch=alert)
    log = current(spark, state, ["run_id", "epoch"], smallest=True).drop("neg_ts")
    return H.early_stop(log, runs).where(F.col("stop_epoch").isNotNull())


def stream_scores_confusion(spark: SparkSession, root: str, state_dir: str | None = None,
                            files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Confusion counts per scoring run and split, from a stream of scored rows.

    Scored rows are folded per (run, cell) to the latest one (ties to the smaller split), so
    repeats and re-deliveries count once; the counts are derived from the folded rows.
    """
    state = state_dir or run_dir(spark, "stream_scores_confusion")
    runs = read_table(spark, root, "fit_runs")
    order = F.struct((-F.unix_micros("scored_at")).alias("neg_ts"), "split", "actual", "scores", "scored_at")
    stream = source_stream(spark, root, "patch_scores", files_per_trigger)
    run_upserts(stream, ["run_id", "InstanceID"], order, state, smallest=True)
    folded = current(spark, state, ["run_id", "InstanceID"], smallest=True).drop("neg_ts")
    preds = E.clean_scores(folded, runs)
    return E.confusion_matrix(preds, ["run_id", "split"])
