"""Hand-worked cases of the operators on small rows built here, including odd rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from loadflex.operators import cleaning, metrics, splits, weights
from loadflex.operators import features as feat

T0 = dt.datetime(2024, 1, 1)
SERIES_SCHEMA = "site string, meter_id bigint, ts timestamp_ntz, temp_c double, ghi_wm2 double, power_kw double"


def series(spark, values, meter=1, site="s", col="power_kw", step_minutes=15):
    rows = []
    for i, v in enumerate(values):
        r = {"site": site, "meter_id": meter, "ts": T0 + dt.timedelta(minutes=step_minutes * i),
             "temp_c": 20.0, "ghi_wm2": 0.0, "power_kw": 1.0}
        r[col] = v
        rows.append((r["site"], r["meter_id"], r["ts"], r["temp_c"], r["ghi_wm2"], r["power_kw"]))
    return spark.createDataFrame(rows, SERIES_SCHEMA)


def column(df, name, order="ts"):
    return [r[name] for r in df.orderBy("meter_id", order).collect()]


def close(a, b, tol=1e-6):
    return all((x is None and y is None) or (x is not None and y is not None and abs(x - y) < tol)
               for x, y in zip(a, b)) and len(a) == len(b)


def test_power_dynamics_and_opportunity(spark):
    df = series(spark, [10.0, 4.0, 6.0, 6.0, 14.0])
    out = feat.dr_opportunity_score(df)
    assert close(column(out, "power_rate_change"), [None, -6, 2, 0, 8])
    assert close(column(out, "power_acceleration"), [None, None, 8, -2, 8])
    assert close(column(out, "power_normalized"), [0.6, 0, 0.2, 0.2, 1])
    assert close(column(out, "volatility_normalized"), [None, 0.75, 0.25, 0, 1])
    assert close(column(out, "dr_opportunity_score"), [None, 0, 0.05, 0, 1])


def test_infinite_power_is_missing_in_windows(spark):
    df = series(spark, [1.0, float("inf"), 3.0])
    out = feat.power_dynamics(df)
    assert close(column(out, "power_rate_change"), [None, None, None])


def test_fills_and_interpolation(spark):
    vals = [None, 2.0, None, None, 8.0, None]
    df = series(spark, vals)
    assert column(cleaning.fill_forward(df), "power_kw") == [0, 2, 2, 2, 8, 8]
    assert column(cleaning.fill_backward(df), "power_kw") == [2, 2, 8, 8, 8, 0]
    assert close(column(cleaning.interpolate_linear(df), "power_kw"), [0, 2, 4, 6, 8, 8])


def test_fills_cross_chunks_and_never_meters(spark):
    # A gap of 200 days crosses several chunks; a second meter must not feed the first.
    a = series(spark, [5.0] + [None] * 3, meter=1, step_minutes=60 * 24 * 50)
    b = series(spark, [None, 7.0], meter=2)
    df = a.unionByName(b)
    ff = cleaning.fill_forward(df).orderBy("meter_id", "ts").collect()
    assert [r.power_kw for r in ff] == [5, 5, 5, 5, 0, 7]
    fb = cleaning.fill_backward(df).orderBy("meter_id", "ts").collect()
    assert [r.power_kw for r in fb] == [5, 0, 0, 0, 7, 7]


def test_chunked_lags_equal_unchunked(spark):
    vals = [float(i % 17) for i in range(3000)]
    df = series(spark, vals, step_minutes=60)
    small = feat.run_windows(df, 96, [lambda: feat.lag_columns(["power_kw"], (1, 96))], chunk_days=3)
    whole = feat.run_windows(df, 96, [lambda: feat.lag_columns(["power_kw"], (1, 96))], chunk_days=100000)
    assert column(small, "power_kw_lag_96") == column(whole, "power_kw_lag_96")
    assert column(small, "power_kw_lag_96")[96:100] == vals[0:4]


def test_quantile_bin_weights(spark):
    ys = [-4.0] + [0.0] * 18 + [6.0]
    df = spark.createDataFrame([("s", i, T0, y) for i, y in enumerate(ys)],
                               "site string, meter_id bigint, ts timestamp_ntz, dr_capacity_kw double")
    out = {r.meter_id: r.weight for r in weights.quantile_bin_weights(df).collect()}
    assert math.isclose(out[0], 1.818182, rel_tol=1e-5)
    assert math.isclose(out[5], 0.181818, rel_tol=1e-5) and math.isclose(out[19], 0.181818, rel_tol=1e-5)


def test_class_weights(spark):
    flags = [-1] * 10 + [0] * 980 + [1] * 10
    df = spark.createDataFrame([("s", f) for f in flags], "site string, dr_flag int")
    bal = {r.dr_flag: r.weight for r in weights.balanced_weights(df).collect()}
    assert math.isclose(bal[-1], 33.333333, rel_tol=1e-6) and math.isclose(bal[0], 0.340136, rel_tol=1e-5)
    maj = {r.dr_flag: r.weight for r in weights.majority_ratio_weights(df).collect()}
    assert maj == {-1: 98.0, 0: 1.0, 1: 98.0}
    eff = {r.dr_flag: (r.weight, r.penalized_weight) for r in weights.effective_number_weights(df).collect()}
    assert math.isclose(eff[1][0], 0.100045, rel_tol=1e-5) and math.isclose(eff[1][1], 0.500225, rel_tol=1e-5)
    assert math.isclose(eff[0][0], eff[0][1])
    plan = {r.dr_flag: (r.n_add, r.k) for r in weights.resampling_plan(
        spark.createDataFrame([("s", f) for f in [-1] * 3 + [0] * 90 + [1] * 7], "site string, dr_flag int"))
        .collect()}
    assert plan == {-1: (87, 2), 0: (0, 2), 1: (83, 2)}


def _scored(spark, actual, predicted):
    rows = [(1, "m", a, p) for a, p in zip(actual, predicted)]
    return spark.createDataFrame(rows, "run_id bigint, model string, dr_flag int, pred_flag int")


def test_classification_metrics_and_gmean(spark):
    df = _scored(spark, [-1, -1, 0, 0, 0, 0, 1, 1], [-1, 0, 0, 0, 0, 1, 1, 0])
    counts = metrics.confusion_counts(df)
    m = metrics.classification_metrics(counts).collect()[0]
    assert math.isclose(m.accuracy, 0.625) and math.isclose(m.precision_macro, 0.7)
    assert math.isclose(m.recall_macro, 0.583333, rel_tol=1e-5)
    assert math.isclose(m.f1_score_macro, 0.611111, rel_tol=1e-5)
    g = metrics.geometric_mean(counts).collect()[0]
    assert math.isclose(g.gmean, 0.673575, rel_tol=1e-5) and math.isclose(g.gmean_recall, 0.572357, rel_tol=1e-5)
    cm = {(r.actual, r.predicted): r.n_rows for r in metrics.confusion_matrix(counts).collect()}
    assert [cm[(-1, p)] for p in (-1, 0, 1)] == [1, 1, 0] and [cm[(0, p)] for p in (-1, 0, 1)] == [0, 3, 1]
    zeros = metrics.classification_metrics(metrics.confusion_counts(_scored(spark, [0, 0], [0, 0]))).collect()[0]
    assert zeros.accuracy == 1.0 and math.isclose(zeros.f1_score_macro, 1 / 3)


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1, "m", a, p) for a, p in zip([0.0, 0.0, 4.0, -2.0], [1.0, 0.0, 2.0, -2.0])],
                               "run_id bigint, model string, dr_capacity_kw double, pred_capacity_kw double")
    r = metrics.regression_metrics(df).collect()[0]
    assert math.isclose(r.mae, 0.75) and math.isclose(r.rmse, 1.118034, rel_tol=1e-6)
    assert math.isclose(r.cv_rmse, 111.803399, rel_tol=1e-6)


def test_time_split_sizes_and_ties(spark):
    rows = [("s", m, T0 + dt.timedelta(minutes=15 * (i // 2))) for i, m in enumerate([1, 2] * 6)][:11]
    df = spark.createDataFrame(rows, "site string, meter_id bigint, ts timestamp_ntz")
    out = splits.split_by_time(df).orderBy("ts", "meter_id").collect()
    assert [r.split for r in out] == ["train"] * 8 + ["validation"] * 3


@pytest.mark.parametrize("partitions", [1, 7])
def test_random_split_exact_and_stable(spark, partitions):
    df = spark.range(1000).select(F.lit("s").alias("site"), F.col("id").alias("meter_id"),
                                  F.lit(T0).cast("timestamp_ntz").alias("ts")).repartition(partitions)
    out = splits.split_random(df)
    assert out.where(F.col("split") == "validation").count() == 200
    chosen = sorted(r.meter_id for r in out.where(F.col("split") == "validation").collect())
    again = sorted(r.meter_id for r in splits.split_random(df.repartition(3)).where(
        F.col("split") == "validation").collect())
    assert chosen == again


def test_sanitize_counts_infinities(spark):
    df = series(spark, [None, float("inf"), 1.0, None])
    out, obs = cleaning.sanitize_features(df, ["power_kw"])
    rows = sorted(out.collect(), key=lambda r: r.ts)
    assert [r.power_kw for r in rows] == [0.0, 0.0, 1.0, 0.0]
    assert obs.get["infinite_power_kw"] == 2


def _brute_std(vals):
    v = [x for x in vals if x is not None]
    if len(v) < 2:
        return None
    m = sum(v) / len(v)
    return math.sqrt(sum((x - m) ** 2 for x in v) / (len(v) - 1))


def test_block_frames_equal_brute_force(spark):
    # odd rows: nulls, a constant stretch and a jump
    vals = [None, 3.0, 3.0, 3.0, 3.0, 3.0, None, 7.5, -2.0, 0.25] + [float((i * 37) % 11) for i in range(40)]
    df = series(spark, vals)
    out = feat.rolling_features(df, ["std", "min", "max"], cols=("power_kw",), windows=(4, 8, 12, 24))
    for n in (4, 8, 12, 24):
        frames = [vals[max(0, i - n + 1):i + 1] for i in range(len(vals))]
        present = [[x for x in f if x is not None] for f in frames]
        assert close(column(out, f"power_kw_rolling_std_{n}"), [_brute_std(f) for f in frames], 1e-9)
        assert close(column(out, f"power_kw_rolling_min_{n}"), [min(p) if p else None for p in present])
        assert close(column(out, f"power_kw_rolling_max_{n}"), [max(p) if p else None for p in present])
    assert column(out, "power_kw_rolling_std_4")[5] == 0.0


def test_block_chain_builds_every_length():
    for n in (1, 4, 5, 17, 95, 96, 672):
        chain = feat.block_chain(n)
        assert chain[-1] == n
        done = []
        for m in chain:
            parts = feat._split(m, done)
            assert parts is None or (sum(parts) == m and all(p in done for p in parts))
            done.append(m)
