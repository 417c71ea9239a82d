"""Label-table jobs against their reference SQL, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from cellscope.plans import labels as J
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    (J.current_cells, J.CURRENT_CELLS_SQL),
    (J.current_extra, J.CURRENT_EXTRA_CELLS_SQL),
    (J.quarantine_label_lines, J.QUARANTINED_LINES_SQL),
    (J.label_corrections, J.LABEL_CORRECTIONS_SQL),
    (J.late_label_lines, J.LATE_LABEL_LINES_SQL),
    (J.ingest_volume_by_day, J.INGEST_VOLUME_BY_DAY_SQL),
    (J.label_changes_since_run, J.LABEL_CHANGES_SINCE_RUN_SQL),
    (J.table_info, J.TABLE_INFO_SQL),
    (J.null_counts, J.NULL_COUNTS_SQL),
    (J.cell_type_counts, J.CELL_TYPE_COUNTS_SQL),
    (J.class_shares, J.CLASS_SHARES_SQL),
    (J.patient_histogram, J.PATIENT_HISTOGRAM_SQL),
    (J.type_cancer_crosstab, J.TYPE_CANCER_CROSSTAB_SQL),
    (J.distinct_cells_by_type, J.DISTINCT_CELLS_BY_TYPE_SQL),
    (J.label_dictionary, J.LABEL_DICTIONARY_SQL),
    (J.describe_numeric, J.DESCRIBE_NUMERIC_SQL),
    (J.patient_cell_counts, J.PATIENT_CELL_COUNTS_SQL),
    (J.preview_rows, J.PREVIEW_ROWS_SQL),
    (J.union_datasets, J.UNION_DATASETS_SQL),
    (J.encode_categories, J.ENCODE_CATEGORIES_SQL),
    (J.one_hot_labels, J.ONE_HOT_LABELS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    root = data_dir(scale)
    assert_same(job(spark, root), duck(root), sql)


def test_ingest_writes_the_current_table(spark):
    root = data_dir("sf0.01")
    written = J.ingest_cell_labels(spark, root)
    assert written.count() == J.current_cells(spark, root).count()
    assert written.select("instance_id").distinct().count() == written.count()


def test_approx_distinct_cells_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = {r.patient_id: r.approx_cells for r in J.approx_distinct_cells(spark, root).collect()}
    exact = duck(root).sql("""
        SELECT patientID, count(DISTINCT InstanceID) FROM (
          SELECT patientID, InstanceID FROM cell_labels UNION ALL SELECT patientID, InstanceID FROM cell_extra)
        WHERE patientID IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for p, n in exact:
        assert abs(got[p] - n) <= 0.05 * n


def test_approx_patient_quantiles_rank_error(spark):
    root = data_dir("sf0.01")
    rows = J.approx_patient_quantiles(spark, root).orderBy("q").collect()
    counts = sorted(r[0] for r in duck(root).sql(f"""
        WITH {J.CURRENT_CELLS_CTE} SELECT count(*) FROM current_cells WHERE patient_id IS NOT NULL
        GROUP BY patient_id""").fetchall())
    n = len(counts)
    assert [round(r.q, 1) for r in rows] == [round(0.1 * i, 1) for i in range(1, 10)]
    values = [r.value for r in rows]
    assert values == sorted(values)
    tol = max(1, 0.01 * n)
    for r in rows:
        lo = sum(c < r.value for c in counts)
        hi = sum(c <= r.value for c in counts)
        target = r.q * n
        assert lo - tol <= target <= hi + tol


def test_histogram_worked_cases(spark):
    from cellscope.operators.profiling import histogram

    df = spark.createDataFrame([(v,) for v in [1, 1, 2, 2, 3, 5, 8, 11]], "x int")
    assert [r.n for r in histogram(df, "x").orderBy("bin").collect()] == [2, 2, 1, 0, 1, 0, 0, 1, 0, 1]
    const = histogram(spark.createDataFrame([(3,), (3,), (3,)], "x int"), "x").orderBy("bin").collect()
    assert [r.n for r in const] == [0, 0, 0, 0, 0, 3, 0, 0, 0, 0]
    assert const[0].lower == 2.5 and const[-1].upper == 3.5


def test_describe_worked_case(spark):
    from cellscope.operators.profiling import describe_numeric

    df = spark.createDataFrame([(v,) for v in [1, 1, 2, 2, 3, 5, 8, 11]], "x int")
    r = describe_numeric(df, ["x"]).first()
    assert r.mean == pytest.approx(4.125)
    assert r.stddev == pytest.approx(3.642507, abs=1e-6)
    assert (r.q25, r.q50, r.q75) == (pytest.approx(1.75), pytest.approx(2.5), pytest.approx(5.75))


def test_null_counts_treat_nan_as_missing(spark):
    from cellscope.operators.profiling import null_counts

    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    assert null_counts(df).first().missing == 2


def test_utc_days_do_not_follow_the_session_time_zone(spark):
    from cellscope.operators.labels import file_date_delay, utc_day
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1767229200, "labels_main_2025-12-20.csv")], "s long, source_file string").select(
        F.timestamp_seconds("s").alias("ingested_at"), "source_file"
    )  # 2026-01-01 01:00 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(F.date_from_unix_date(utc_day("ingested_at").cast("int")).cast("string"), file_date_delay()).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2026-01-01", 12)


def test_names_are_lower_cased_character_by_character(spark):
    from cellscope.functions.common import normalise_name
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(" EPİTHELİAL\t", "ΟΣ")], "a string, b string")
    assert tuple(df.select(normalise_name(F.col("a")), normalise_name(F.col("b"))).first()) == ("epithelial", "οσ")


def test_quartiles_with_many_equal_values(spark):
    from cellscope.operators.profiling import describe_numeric

    df = spark.createDataFrame([(7, i) for i in range(101)] + [(None, None), (9, None)], "x int, y int")
    x, y = describe_numeric(df, ["x", "y"]).collect()
    assert (x.n, x.q25, x.q50, x.q75, x.max) == (102, 7, 7, 7, 9)
    assert (y.n, y.q25, y.q50, y.q75) == (101, 25, 50, 75)
