"""Keyed upserts from a stream of delivered files, surviving stops and restarts.

A delivered line replaces the current line of its key when it is greater under the table's
tie rules (latest timestamp first). That rule is a ``max`` over a struct, which is associative
and commutative, so the result does not depend on the order or batching of arrivals, and a
repeated line changes nothing.

Each micro-batch is folded by key and written to a change log under ``changes/batch_id=N``; a
replayed batch overwrites its own folder, so writes are idempotent. The log is the state that lasts
from batch to batch: the current table is the log folded by the same ``max`` per key, and nothing
has to be held in memory between batches. The checkpoint keeps the source progress, so a restarted
query neither loses nor doubles a file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.session import ship_library
from cellscope.sources.tables import SCHEMAS

# Files in one micro-batch at most. Each batch has fixed costs, so large deliveries go in few of them.
FILES_PER_TRIGGER = 100


def source_stream(spark: SparkSession, source_dir: str, table: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Parquet files landing in ``source_dir`` as ``<table>*.parquet``, or inside a folder of such a name
    as Spark writes them, read as a stream."""
    ship_library(spark)
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")
    )


def run_upserts(
    stream: DataFrame,
    keys: list[str],
    order: F.Column,
    state_dir: str,
    smallest: bool = False,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Fold ``stream`` by ``keys`` into the change log under ``state_dir``, processing everything
    available now, then stop. ``order`` is a struct; the greatest (or smallest) value wins."""
    agg = F.min(order) if smallest else F.max(order)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        path = f"{state_dir}/changes/batch_id={batch_id}"
        batch.groupBy(*keys).agg(agg.alias("_cur")).write.mode("overwrite").parquet(path)
        if on_batch is not None:
            on_batch(batch.sparkSession.read.parquet(path), batch_id)

    query = (
        stream.writeStream
        .foreachBatch(write_changes)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current(spark: SparkSession, state_dir: str, keys: list[str], smallest: bool = False) -> DataFrame:
    """The current line per key from the change log: the winner over all recorded changes."""
    changes = spark.read.parquet(f"{state_dir}/changes").drop("batch_id")
    agg = F.min("_cur") if smallest else F.max("_cur")
    return changes.groupBy(*keys).agg(agg.alias("_cur")).select(*keys, "_cur.*")
