"""Small worked cases built in the tests, including edge rows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cellscope.functions import pixels as PX
from cellscope.functions.common import argmax_first
from cellscope.operators import evaluation as E
from cellscope.operators import history as H
from cellscope.operators import images as IM
from cellscope.operators import prepare as P
from cellscope.sources.tables import PATCH_IMAGES


def test_bgr_bytes_become_rgb(spark):
    import datetime as dt

    rows = [
        ("x/patch_images/1/a.png", 1, 1, 1, 3, 16, bytes([0x01, 0x02, 0xFF]), dt.datetime(2026, 1, 5)),
        ("x/patch_images/1/g.png", 1, 1, 2, 1, 0, bytes([7, 9]), dt.datetime(2026, 1, 5)),
        ("x/patch_images/1/t.png", 1, 2, 2, 3, 16, bytes([1, 2, 3]), dt.datetime(2026, 1, 5)),
    ]
    got = {r.origin: r.pixels for r in IM.to_pixels(spark.createDataFrame(rows, PATCH_IMAGES)).collect()}
    assert got["x/patch_images/1/a.png"] == [255, 2, 1]
    assert got["x/patch_images/1/g.png"] == [7, 7, 7, 9, 9, 9]
    assert "x/patch_images/1/t.png" not in got  # truncated file


def test_shift_brightness_and_argmax(spark):
    img = [10, 20, 30, 40, 50, 60, 70, 80, 90]
    df = spark.createDataFrame([(img, [100, 200], [0.1, 0.4, 0.4, 0.1], [0.2, float("nan")])],
                               "p array<int>, b array<int>, s array<double>, n array<double>")
    r = df.select(
        PX.shift(F.col("p"), 1, 0, side=3, channels=1).alias("right"),
        PX.shift(F.col("p"), 0, 0, side=3, channels=1).alias("same"),
        PX.brightness(F.col("b"), 1.5).alias("bright"),
        argmax_first(F.col("s")).alias("a"),
        argmax_first(F.col("n")).alias("nan"),
    ).first()
    assert r.right[:3] == [10, 10, 20]
    assert r.same == img
    assert r.bright == [150.0, 255.0]
    assert r.a == 1 and r.nan is None


def test_resize_keeps_27_and_warp_zero_is_identity(spark):
    rng = np.random.default_rng(1)
    img = rng.integers(0, 256, 2187).tolist()
    df = spark.createDataFrame([(img, 27, 27)], "p array<int>, h int, w int")
    assert df.select(PX.resize_nearest(F.col("p"), F.col("h"), F.col("w")).alias("r")).first().r == img
    x = np.asarray(img, dtype=np.float64).reshape(1, 27, 27, 3)
    z = np.zeros(1)
    assert np.allclose(PX.warp_batch(x, z, z, z), x)


def test_split_worked_case_and_sizes(spark):
    keys = spark.range(10).select(F.col("id").alias("instance_id"))
    got = {r.instance_id: r.split for r in P.split_cells(keys).collect()}
    assert {k for k, s in got.items() if s == "test"} == {5, 8}
    assert {k for k, s in got.items() if s == "validation"} == {3, 6}
    big = spark.range(9896).select(F.col("id").alias("instance_id"))
    a = P.split_cells(big.repartition(3))
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert counts == {"test": 1980, "validation": 1979, "train": 5937}
    b = P.split_cells(big.repartition(7).orderBy(F.rand(3)))
    assert sorted(a.collect()) == sorted(b.collect())


def test_exact_rank_across_many_buckets(spark):
    from cellscope.functions.common import md5_int, seeded_key
    from cellscope.functions.ranking import exact_rank

    df = spark.range(5000).withColumn("_h", md5_int(seeded_key(1, F.col("id"))))
    ranked = exact_rank(df, "_h", "id", rows_per_bucket=100)
    got = [r.id for r in ranked.orderBy("rank").collect()]
    want = [r.id for r in df.orderBy("_h", "id").collect()]
    assert got == want
    assert [r.rank for r in ranked.orderBy("rank").collect()] == list(range(5000))


def test_ordered_rank_with_a_hot_value_and_nulls(spark):
    from cellscope.functions.ranking import ordered_rank

    # A third of the rows share one sort value and some values are null; ranks must equal
    # a plain global row_number under any input partitioning.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 11 == 1, F.lit(None))
        .otherwise(F.col("id") % 5).alias("t"),
        F.col("id").alias("k"),
    )
    want = [r.k for r in df.orderBy(F.desc("t"), "k").collect()]
    for parts in (1, 6):
        ranked = ordered_rank(df.repartition(parts), [F.desc("t"), "k"], "pos", slices=5)
        rows = ranked.orderBy("pos").collect()
        assert [r.k for r in rows] == want
        assert [r.pos for r in rows] == list(range(3000))


def test_ordered_rank_within_groups_including_a_null_group(spark):
    from pyspark.sql import Window

    from cellscope.functions.ranking import ordered_rank

    df = spark.range(2000).select(
        F.when(F.col("id") % 4 == 0, F.lit(None)).when(F.col("id") % 4 == 1, F.lit("b")).otherwise(F.lit("a")).alias("g"),
        (F.col("id") % 13).alias("t"),
        F.col("id").alias("k"),
    )
    want = {r.k: r.r for r in df.select(
        "k", (F.row_number().over(Window.partitionBy("g").orderBy(F.desc("t"), "k")) - 1).alias("r")).collect()}
    got = {r.k: r.pos for r in ordered_rank(df, [F.desc("t"), "k"], "pos", slices=6, groups=["g"]).collect()}
    assert got == want


def test_batches_of_32_last_short_and_stable(spark):
    cells = spark.range(70).select(F.col("id").alias("instance_id"))
    b = P.assign_batches(cells, epochs=2, seed=5)
    sizes = sorted((r.epoch, r.batch, r["count"]) for r in b.groupBy("epoch", "batch").count().collect())
    assert [s[2] for s in sizes if s[0] == 1] == [32, 32, 6]
    again = P.assign_batches(cells.repartition(5), epochs=2, seed=5)
    assert sorted(b.collect()) == sorted(again.collect())
    e1 = {r.instance_id: r.batch for r in b.where("epoch = 1").collect()}
    e2 = {r.instance_id: r.batch for r in b.where("epoch = 2").collect()}
    assert e1 != e2


def test_one_hot_sorts_labels_as_text(spark):
    cells = spark.createDataFrame([(1, 2), (2, 10), (3, 1)], "instance_id long, t int")
    got = {r.label: (r.class_index, r.one_hot) for r in P.one_hot_labels(cells, "t").collect()}
    assert got["2"][0] == 2 and got["10"][0] == 1 and got["1"][0] == 0
    assert got["10"][1] == [0.0, 1.0, 0.0]


def test_validate_refs(spark):
    cells = spark.createDataFrame([(1, "a.png"), (2, "b.png"), (3, "c.png"), (4, "d.PNG"), (5, "e")],
                                  "instance_id long, image_name string")
    names = spark.createDataFrame([("a.png",), ("c.png",), ("d.png",)], "image_name string")
    got = {r.instance_id: r.status for r in P.validate_image_refs(cells, names).collect()}
    assert got == {1: "kept", 2: "missing", 3: "kept", 4: "missing", 5: "no_extension"}


def test_evaluation_worked_case(spark):
    actual = [0, 0, 0, 1, 1, 2, 2, 2]
    pred = [0, 0, 1, 1, 3, 0, 1, 1]
    rows = [(1, "test", i, a, p, 4) for i, (a, p) in enumerate(zip(actual, pred))]
    rows.append((1, "test", 99, None, 1, 4))  # no label: not evaluated
    df = spark.createDataFrame(rows, "run_id long, split string, instance_id long, actual int, predicted int, k int")
    counts = E.confusion_counts(df, ["run_id", "split"])
    assert E.accuracy(counts, ["run_id", "split"]).first().accuracy == pytest.approx(0.375)
    rep = {r.class_id: r for r in E.per_class_report(counts, ["run_id", "split"]).collect()}
    assert (rep[0].precision, rep[0].recall, rep[0].f1, rep[0].support) == pytest.approx((2 / 3, 2 / 3, 2 / 3, 3))
    assert (rep[1].precision, rep[1].recall, rep[1].f1) == pytest.approx((0.25, 0.5, 1 / 3))
    assert (rep[2].f1, rep[2].support, rep[3].f1, rep[3].support) == (0.0, 3, 0.0, 0)
    avg = {r.average: r for r in E.report_averages(E.per_class_report(counts, ["run_id", "split"]),
                                                   ["run_id", "split"]).collect()}
    assert (avg["macro"].precision, avg["macro"].recall, avg["macro"].f1) == pytest.approx((0.229167, 0.291667, 0.25), abs=1e-6)
    assert (avg["weighted"].precision, avg["weighted"].recall, avg["weighted"].f1) == pytest.approx((0.3125, 0.375, 1 / 3))
    cm = E.confusion_matrix(df, ["run_id", "split"])
    assert cm.count() == 16 and cm.agg(F.sum("n")).first()[0] == 8


def test_early_stop_worked_case(spark):
    vals = [0.5, 0.6, 0.6, 0.55, 0.7]
    rows = [(1, e + 1, v) for e, v in enumerate(vals)] + [(2, 1, None), (2, 2, None)]
    clean = spark.createDataFrame(rows, "run_id long, epoch int, val_accuracy double")
    pat = spark.createDataFrame([(1, 2), (2, 2)], "run_id long, patience int")
    got = {r.run_id: r for r in H.early_stop(clean, pat).collect()}
    assert (got[1].stop_epoch, got[1].best_epoch, got[1].best_val_accuracy, got[1].epochs_logged) == (4, 2, 0.6, 5)
    assert got[2].stop_epoch is None and got[2].best_epoch is None


def test_quarter_turns_equal_numpy_rot90():
    rng = np.random.default_rng(3)
    imgs = rng.integers(0, 256, (2, 27, 27, 3)).astype(np.float64)
    zero = np.zeros(2)
    # Sampling is the inverse map, so +90 degrees turns the picture clockwise.
    clockwise = PX.warp_batch(imgs, np.full(2, 90.0), zero, zero)
    counter = PX.warp_batch(imgs, np.full(2, -90.0), zero, zero)
    assert np.allclose(clockwise, np.rot90(imgs, k=-1, axes=(1, 2)), atol=1e-9)
    assert np.allclose(counter, np.rot90(imgs, k=1, axes=(1, 2)), atol=1e-9)


def test_pixel_functions_hand_over_few_images_at_once():
    """A batch of 300 images is worked on in parts, which together give what the whole batch would."""
    flat, angle = np.arange(300 * PX.FLAT, dtype=np.int32) % 251, np.linspace(-90, 90, 300)
    pixels = pa.ListArray.from_arrays(pa.array(np.arange(301, dtype=np.int32) * PX.FLAT), pa.array(flat))
    parts = list(PX.rotate_pixels.func(iter([(pixels, pa.array(angle))])))
    assert max(map(len, parts)) <= PX.CHUNK
    whole = PX.warp_batch(flat.reshape(300, PX.SIDE, PX.SIDE, 3), angle, np.zeros(300), np.zeros(300))
    assert (np.concatenate([p.flatten().to_numpy() for p in parts]) == whole.ravel()).all()
