"""Streaming jobs: files arrive in any order and batching, with a restart in between; the final
tables equal the batch jobs over the whole table."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellscope.plans import evaluation as EV
from cellscope.plans import history as HI
from cellscope.plans import images as IMG
from cellscope.plans import labels as LB
from cellscope.streaming import jobs as SJ
from tests.conftest import data_dir
from tests.oracle import rows_of_spark


def deliver(table: str, src_root: str, landing: str, parts: int, first: int, last: int, seed: int = 7) -> None:
    """Copy rows of ``table`` into ``parts`` shuffled files and deliver files ``first..last-1``."""
    data = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    import numpy as np

    order = np.random.default_rng(seed).permutation(data.num_rows)
    chunks = np.array_split(order, parts)
    for i in range(first, last):
        pq.write_table(data.take(chunks[i]), os.path.join(landing, f"{table}_part{i:03d}.parquet"))


CASES = [
    ("cell_labels", SJ.stream_label_upserts, LB.current_cells),
    ("cell_extra", SJ.stream_extra_upserts, LB.current_extra),
    ("patch_images", SJ.stream_image_ingest, IMG.clean_images),
    ("patch_scores", SJ.stream_scores_confusion, EV.confusion_matrix),
    ("epoch_history", SJ.stream_early_stop_alerts,
     lambda s, r: HI.early_stop_epoch(s, r).where(F.col("stop_epoch").isNotNull())),
]


@pytest.mark.parametrize("table,job,batch", CASES, ids=[c[0] for c in CASES])
def test_stream_with_restart_equals_batch(spark, table, job, batch):
    src = data_dir("odd")
    landing = tempfile.mkdtemp(prefix="landing-")
    state = tempfile.mkdtemp(prefix="state-")
    if table in ("patch_scores", "epoch_history"):
        # These jobs also read the run table, which is not streamed.
        pq.write_table(pq.read_table(os.path.join(src, "fit_runs.parquet")), os.path.join(landing, "fit_runs.parquet"))
    deliver(table, src, landing, parts=5, first=0, last=2)
    job(spark, landing, state_dir=state, files_per_trigger=1).count()
    deliver(table, src, landing, parts=5, first=2, last=5)
    got = job(spark, landing, state_dir=state, files_per_trigger=2)
    want = batch(spark, src)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


@pytest.mark.parametrize("table,job,batch", CASES, ids=[c[0] for c in CASES])
def test_stream_of_a_table_written_as_a_folder(spark, table, job, batch):
    """Spark writes a table as a folder of part files, whose own names do not tell the table."""
    src = data_dir("odd")
    landing = tempfile.mkdtemp(prefix="landing-")
    for name in {table, "fit_runs"}:
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(landing, f"{name}.parquet"))
    want = batch(spark, src)
    assert rows_of_spark(job(spark, landing).select(*want.columns)) == rows_of_spark(want)


def test_repeated_delivery_changes_nothing(spark):
    src = data_dir("odd")
    landing = tempfile.mkdtemp(prefix="landing-")
    deliver("cell_labels", src, landing, parts=3, first=0, last=3)
    deliver("cell_labels", src, landing, parts=3, first=0, last=3, seed=7)
    # Deliver the same rows again under other file names.
    for name in list(os.listdir(landing)):
        pq.write_table(pq.read_table(os.path.join(landing, name)), os.path.join(landing, "cell_labels_again_" + name))
    got = SJ.stream_label_upserts(spark, landing, state_dir=tempfile.mkdtemp(prefix="state-"))
    assert rows_of_spark(got) == rows_of_spark(LB.current_cells(spark, src))
