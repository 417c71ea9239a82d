"""Zip archives of delivered files, unpacked into rows on the executors.

``binaryFile`` lists the archives; each archive is opened in the task that reads it, so
parallelism comes from the number of archives and no archive passes through the driver.
Member paths that are absolute or climb out of the archive (``..``) are rejected.
"""

from __future__ import annotations

import io
import posixpath
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cellscope.session import ship_library

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive", T.StringType()),
        T.StructField("member", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def safe_member(name: str) -> bool:
    """True when ``name`` stays inside the archive's folder once extracted."""
    if name.startswith("/") or name.startswith("\\"):
        return False
    norm = posixpath.normpath(name.replace("\\", "/"))
    return not (norm == ".." or norm.startswith("../"))


def _unpack(batches):
    schema = pa.schema([("archive", pa.string()), ("member", pa.string()), ("size", pa.int64()),
                        ("content", pa.binary())])
    for batch in batches:
        paths = batch.column("path").to_pylist()
        blobs = batch.column("content").to_pylist()
        for path, blob in zip(paths, blobs):
            rows = {"archive": [], "member": [], "size": [], "content": []}
            with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                for info in zf.infolist():
                    if info.is_dir() or not safe_member(info.filename):
                        continue
                    data = zf.read(info)
                    rows["archive"].append(path)
                    rows["member"].append(info.filename)
                    rows["size"].append(len(data))
                    rows["content"].append(data)
            yield pa.RecordBatch.from_pydict(rows, schema=schema)


def unpack_archives(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """One row per file member of every archive under ``path``: archive path, member name,
    size in bytes and content."""
    ship_library(spark)
    archives = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return archives.select("path", "content").mapInArrow(_unpack, MEMBER_SCHEMA)
