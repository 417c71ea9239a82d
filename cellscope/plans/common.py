"""Helpers shared by the jobs: table reads, writes of results and SQL fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellscope.session import run_dir
from cellscope.sources.tables import read_table


def tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def write_table(df: DataFrame, job: str, partition_by: list[str] | None = None, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder of the shared directory and read it back.

    Reading back cuts the lineage: later steps start from the written files, so a lost
    executor recomputes from this table rather than from the raw inputs.
    """
    spark = df.sparkSession
    target = path or run_dir(spark, job)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    out = spark.read.parquet(target)
    return out.select(*df.columns)


# DuckDB fragments used by the reference SQL of the jobs.
SQL_WS = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
SQL_TYPE_NAME = (
    "CASE {c} WHEN 0 THEN 'fibroblast' WHEN 1 THEN 'inflammatory' "
    "WHEN 2 THEN 'epithelial' WHEN 3 THEN 'others' END"
)
