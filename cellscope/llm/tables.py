"""Reading corpus tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.session import run_dir, ship_library


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under folder ``root``."""
    ship_library(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read again: later steps start from the
    files, so what made them runs once, and a lost executor costs only its running tasks."""
    ship_library(df.sparkSession)
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's contents; exact repeats of a row share it."""
    return F.xxhash64(*columns)
