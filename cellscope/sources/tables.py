"""Declared schemas of the raw tables and a reader that applies them.

Reading with a declared schema keeps types stable across deliveries (no inference pass over
the data) and lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cellscope.session import ship_library

CELL_LABELS = T.StructType(
    [
        T.StructField("InstanceID", T.LongType()),
        T.StructField("patientID", T.IntegerType()),
        T.StructField("ImageName", T.StringType()),
        T.StructField("cellTypeName", T.StringType()),
        T.StructField("cellType", T.IntegerType()),
        T.StructField("isCancerous", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

CELL_EXTRA = T.StructType(
    [
        T.StructField("InstanceID", T.LongType()),
        T.StructField("patientID", T.IntegerType()),
        T.StructField("ImageName", T.StringType()),
        T.StructField("isCancerous", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

PATCH_IMAGES = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("patientID", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("n_channels", T.IntegerType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

FIT_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("config_id", T.IntegerType()),
        T.StructField("task", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("trial_id", T.LongType()),
        T.StructField("patience", T.IntegerType()),
        T.StructField("max_epochs", T.IntegerType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
    ]
)

EPOCH_HISTORY = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("val_loss", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("val_accuracy", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

SEARCH_TRIALS = T.StructType(
    [
        T.StructField("trial_id", T.LongType()),
        T.StructField("project", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("l2", T.DoubleType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("dropout", T.DoubleType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

PATCH_SCORES = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("InstanceID", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("actual", T.IntegerType()),
        T.StructField("scores", T.ArrayType(T.DoubleType())),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

MODEL_CONFIGS = T.StructType(
    [
        T.StructField("config_id", T.IntegerType()),
        T.StructField("task", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("dropout", T.DoubleType()),
        T.StructField("l2", T.DoubleType()),
        T.StructField("optimizer", T.StringType()),
        T.StructField("learning_rate", T.DoubleType()),
        T.StructField("augment", T.BooleanType()),
        T.StructField("patience", T.IntegerType()),
        T.StructField("max_epochs", T.IntegerType()),
    ]
)

SCHEMAS = {
    "cell_labels": CELL_LABELS,
    "cell_extra": CELL_EXTRA,
    "patch_images": PATCH_IMAGES,
    "fit_runs": FIT_RUNS,
    "epoch_history": EPOCH_HISTORY,
    "search_trials": SEARCH_TRIALS,
    "patch_scores": PATCH_SCORES,
    "model_configs": MODEL_CONFIGS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under folder ``root`` with its declared schema."""
    ship_library(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
