"""Label CSV files as delivered: header line, one label line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Timestamp layout of delivered files: ISO 8601 with microseconds and offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_labels_csv(spark: SparkSession, path: str, schema: StructType | None = None,
                    timestamp_format: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Scan label CSV files under ``path``, keeping surrounding blanks in values.

    With ``schema`` the declared types are applied (no inference pass, the production setting);
    without it, column types are inferred from the data.
    """
    reader = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", timestamp_format)
    )
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
