"""The stored profile of label deliveries against a plain count over all lines up to each day."""

from __future__ import annotations

import pandas as pd
import pytest

from cellscope.operators import delivery_profile as DP
from cellscope.plans.labels import profile_by_delivery
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_profile_equals_plain_counts(spark, scale):
    lines = pd.read_parquet(f"{data_dir(scale)}/cell_labels.parquet")
    days = pd.to_datetime(lines["ingested_at"]).dt.date
    found = profile_by_delivery(spark, data_dir(scale)).toPandas()
    assert len(found) == 6 * days.nunique() == len(found.drop_duplicates(["day", "column"]))
    for r in found.itertuples():
        values = lines.loc[days <= r.day, r.column]
        present = values.dropna()
        assert (r.lines, r.missing) == (len(values), len(values) - len(present))
        assert abs(r.approx_distinct - present.nunique()) <= max(1, 0.05 * present.nunique())
        if r.column in ("ImageName", "cellTypeName") or present.empty:
            assert pd.isna(r.mean) and pd.isna(r.approx_median)
        else:
            assert r.mean == pytest.approx(present.mean())
            slack = max(1, 0.01 * len(present))
            assert (present < r.approx_median).sum() - slack <= len(present) / 2 <= (present <= r.approx_median).sum() + slack
            assert (present == r.approx_median).any()


def test_repeated_delivery_changes_nothing(spark, tmp_path):
    lines = spark.createDataFrame([(1, "2026-01-01 23:59:59"), (None, "2026-01-02 00:00:00"), (3, "2026-01-02 10:00:00")], "n int, at string")
    lines = lines.selectExpr("n", "cast(at as timestamp) as ingested_at")
    store = str(tmp_path / "profile")
    DP.update_profile(spark, store, lines.limit(0), ["n"], [], first=True)
    for _ in range(2):
        DP.update_profile(spark, store, lines, ["n"], [])
    found = [(str(r.day), r.lines, r.missing, r.approx_distinct, r.mean) for r in DP.read_profile(spark, store).orderBy("day").collect()]
    assert found == [("2026-01-01", 1, 0, 1, 1.0), ("2026-01-02", 3, 1, 2, 2.0)]
