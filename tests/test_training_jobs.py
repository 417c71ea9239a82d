"""Scoring and reports of the training jobs on the smallest tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from cellscope.operators import images as IM
from cellscope.operators import labels as L
from cellscope.plans import labels as LB
from cellscope.plans import training as TR
from cellscope.plans.images import build_labelled_image_table
from tests.conftest import data_dir


def test_score_cells_covers_every_current_cell_with_an_image(spark):
    root = data_dir("sf0.001")
    labels, extra, images = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("cell_labels", "cell_extra", "patch_images"))
    names = L.current_main_image_names(labels).unionByName(L.current_extra_cells(extra).select("instance_id", "image_name"))
    want = {r[0] for r in names.join(IM.winning_files(images).select("image_name"), "image_name").select("instance_id").collect()}
    scored = TR.score_cells(spark, root).select("instance_id", "scores").collect()
    assert len(scored) == len(want) and {r.instance_id for r in scored} == want


def test_report_covers_the_test_split_only(spark):
    root = data_dir("sf0.001")
    table = build_labelled_image_table(spark, root)
    report = TR.cancer_test_report(spark, root)
    supports = [r.support for r in report.select("support").collect()]
    assert table.where(F.col("split") == "test").count() in (sum(supports), max(supports))


def test_profile_has_numeric_summaries(spark):
    rows = LB.profile_dataset(spark, data_dir("sf0.001")).where("section = 'main_summary' and item = 'cellType'").collect()
    found = {r.measure: r.value for r in rows}
    assert found["min"] == 0 and found["max"] == 3 and found["min"] <= found["q25"] <= found["q50"] <= found["q75"]


def test_classifier_scores_each_test_cell_once(spark):
    root = data_dir("sf0.001")
    want = {r.instance_id: r.cell_type for r in build_labelled_image_table(spark, root).where("split = 'test'").collect()}
    got = TR.train_cell_type_classifier(spark, root).collect()
    assert len(got) == len(want) and {r.instance_id: r.actual for r in got} == want
    assert all(r.predicted == r.scores.index(max(r.scores)) for r in got)


def test_self_training_reports_all_test_cells(spark):
    root = data_dir("sf0.001")
    report = TR.self_train(spark, root).collect()
    tested = build_labelled_image_table(spark, root).where("split = 'test'").count()
    assert sorted(r.cell_type for r in report) == [0, 1, 2, 3] and sum(r.support for r in report) == tested


def test_baseline_has_a_weight_per_connection(spark):
    rows = TR.train_mlp_baseline(spark, data_dir("sf0.001")).collect()
    assert {r.n_params for r in rows} == {561156} and all(0 <= r.accuracy <= 1 for r in rows)


def test_no_patient_is_both_trained_on_and_tested(spark):
    root = data_dir("sf0.001")
    cells = build_labelled_image_table(spark, root).where("patient_id is not null")
    counts = {r[0]: r[1] for r in cells.groupBy("patient_id").count().collect()}
    total, before, want = sum(counts.values()), 0, {}
    for patient in sorted(counts, key=lambda p: (int(hashlib.md5(f"42:{p}".encode()).hexdigest()[:13], 16), p)):
        if before * 5 < total:
            want[patient] = counts[patient]
        before += counts[patient]
    report = TR.unseen_patient_report(spark, root).collect()
    assert {r.patient_id: r.cells for r in report} == want
    assert all(r.accuracy == r.correct / r.cells for r in report)


def test_patient_composition_counts_every_cell_once(spark):
    root = data_dir("sf0.001")
    report = TR.patient_composition_report(spark, root).collect()
    main = LB.current_cells(spark, root).where("patient_id is not null").groupBy("patient_id").count().collect()
    assert {r.patient_id: r.labelled for r in report if r.labelled} == {r[0]: r[1] for r in main}
    for r in report:
        assert r.fibroblast + r.inflammatory + r.epithelial + r.others == r.labelled + r.predicted
        assert r.agreeing <= r.flagged <= r.predicted
