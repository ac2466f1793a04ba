"""Rolling statistics of whole chunks, and how the feature table is put together from them."""

import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from loadflex.operators import features as feat
from loadflex.operators import frames, splits

SCHEMA = "site string, meter_id long, ts timestamp_ntz, temp_c double, ghi_wm2 double, power_kw double, dr_flag int, dr_capacity_kw double"


@pytest.fixture(scope="module")
def readings(spark):
    """Made-up readings of two meters over twelve days."""
    draw, start = np.random.default_rng(1), datetime.datetime(2024, 1, 1)
    rows = [(f"s{m}", m, start + datetime.timedelta(hours=i), *draw.normal(20, 5, 3).tolist(), 0, 0.0)
            for m in (1, 2) for i in range(288)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_frame_statistics_equal_pandas():
    draw = np.random.default_rng(2)
    x, y = (np.where(draw.random(500) < 0.3, np.nan, draw.normal(1e6, 1, 500)) for _ in range(2))
    for n in (4, 96):
        rolling = pd.Series(x).rolling(n, min_periods=1)
        found = frames.statistics(x, n)
        for name, wanted in (("mean", rolling.mean()), ("min", rolling.min()), ("max", rolling.max())):
            np.testing.assert_allclose(found[name], wanted, rtol=1e-12)
        np.testing.assert_allclose(found["std"], [pd.Series(x[max(0, i - n + 1):i + 1]).std() for i in range(500)], rtol=1e-6)
        np.testing.assert_allclose(frames.long_mean(x, n), rolling.mean(), rtol=1e-12)
    wanted = [pd.Series(x[max(0, i - 95):i + 1]).corr(pd.Series(y[max(0, i - 95):i + 1]), min_periods=10) for i in range(500)]
    np.testing.assert_allclose(frames.correlation(x, y, 96, 10), wanted, atol=1e-6)


@pytest.mark.parametrize("past_only", [False, True])
def test_feature_table_stores_readings_only(readings, monkeypatch, past_only):
    widths, checkpoint = [], DataFrame.checkpoint
    monkeypatch.setattr(DataFrame, "checkpoint", lambda df, *a, **k: widths.append(len(df.columns)) or checkpoint(df, *a, **k))
    assert feat.all_features(readings, past_only=past_only).count() == readings.count()
    assert max(widths) <= len(readings.columns)


def test_time_split_does_not_bring_a_site_together(readings, spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for cuts whose size is not known
    try:
        plan = splits.split_by_time(readings)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_site_one_hot_runs_no_function_for_each_element(readings):
    out = feat.site_one_hot(readings)
    assert {(r["site"], r["site_index"], *r["site_onehot"]) for r in out.collect()} == {("s1", 0, 1, 0), ("s2", 1, 0, 1)}
    assert "lambdafunction" not in out._jdf.queryExecution().optimizedPlan().toString()
