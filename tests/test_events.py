"""Events, drift, exact quantiles and rolling deviations on small made-up readings."""

import datetime as dt
import random

import numpy as np
import pytest

from loadflex.operators import events, features

T0 = dt.datetime(2024, 3, 1)
STEP = dt.timedelta(minutes=15)
READINGS = "site string, meter_id long, ts timestamp_ntz, dr_flag int, dr_capacity_kw double, power_kw double, extra string"


def test_ledger_compares_an_event_with_the_days_before(spark):
    rows = [("s", 1, T0 + dt.timedelta(days=d) + i * STEP, 0, 0.0, 10.0, "x") for d in range(3) for i in range(2)]
    day = T0 + dt.timedelta(days=3)
    rows += [("s", 1, day, 1, 4.0, 6.0, "x"), ("s", 1, day + STEP, 1, -4.0, 8.0, "x"),
             ("s", 1, day + 3 * STEP, 1, None, float("inf"), "x"), ("s", 1, day + 4 * STEP, -1, 2.0, 1.0, "x"),
             ("s", 1, day + 5 * STEP, None, None, 1.0, "x")]
    first, second, third = events.event_ledger(spark.createDataFrame(rows, READINGS)).orderBy("start_ts").collect()
    assert first.asDict() == {"meter_id": 1, "start_ts": day, "end_ts": day + 2 * STEP, "site": "s", "direction": 1,
                              "n_intervals": 2, "reported_kwh": 0.0, "peak_capacity_kw": 4.0, "n_measured": 2, "measured_kwh": 1.5}
    assert (second.n_intervals, second.reported_kwh, second.peak_capacity_kw, second.measured_kwh) == (1, None, None, None)
    assert (third.direction, third.reported_kwh, third.n_measured) == (-1, 0.5, 0)


def test_an_event_over_several_chunks_stays_whole(spark):
    rows = [("s", 1, T0 + i * STEP, 0 if i == 0 else 1, 1.0, 5.0, "x") for i in range(96 * 140)]
    one = events.event_ledger(spark.createDataFrame(rows, READINGS)).collect()
    assert [(r.start_ts, r.n_intervals) for r in one] == [(T0 + STEP, len(rows) - 1)]


def test_detection_counts_whole_events_and_alarms(spark):
    rows = [(1, "m", 7, T0 + i * STEP, flag, pred) for i, (flag, pred) in enumerate(zip([0, 1, 1, 1, 0], [1, 0, 1, 0, 1]))]
    schema = "run_id long, model string, meter_id long, ts timestamp_ntz, dr_flag int, pred_flag int"
    out = events.event_detection(spark.createDataFrame(rows, schema)).orderBy("direction").collect()
    assert [tuple(r)[2:] for r in out] == [(-1, 0, 0, None, 0, 0), (1, 1, 1, 15.0, 3, 2)]
    assert events.event_detection(spark.createDataFrame([], schema)).count() == 0


def test_deviations_keep_their_digits_at_large_loads(spark):
    draw = random.Random(4)
    power = [5000 + draw.random() / 1000 for _ in range(300)]
    temp = [20 + draw.random() / 1000 for _ in range(300)]
    df = spark.createDataFrame([(1, T0 + i * STEP, t, 0.0, p) for i, (t, p) in enumerate(zip(temp, power))],
                               "meter_id long, ts timestamp_ntz, temp_c double, ghi_wm2 double, power_kw double")
    rolled = features.rolling_features(df, ["std"]).orderBy("ts").collect()
    related = features.temp_power_correlation(df).orderBy("ts").collect()
    for i in range(9, 300, 10):
        for n in (4, 24, 96):
            exact = np.std(np.array(power[max(0, i - n + 1):i + 1]) - 5000, ddof=1)
            assert rolled[i][f"power_kw_rolling_std_{n}"] == pytest.approx(exact, rel=1e-9)
        last = slice(max(0, i - 95), i + 1)
        exact = np.corrcoef(np.array(temp[last]) - 20, np.array(power[last]) - 5000)[0, 1]
        assert related[i].temp_power_correlation == pytest.approx(exact, rel=1e-7, abs=1e-9)


def test_rolling_statistics_go_through_a_chunk_once(spark):
    """Frames are no window functions, which would visit each row's frame; they reach across chunks."""
    power = [None if i % 7 == 0 else float(i * 31 % 17) for i in range(150)]
    df = spark.createDataFrame([(1, T0 + i * dt.timedelta(days=1), 1.0, None, p) for i, p in enumerate(power)],
                               "meter_id long, ts timestamp_ntz, temp_c double, ghi_wm2 double, power_kw double")
    rolled = features.rolling_features(df, ["std", "mean"])
    assert "RowFrame, -" not in rolled._jdf.queryExecution().toString()
    for i, r in enumerate(rolled.orderBy("ts").collect()):
        known = [p for p in power[max(0, i - 95):i + 1] if p is not None]
        assert r.power_kw_rolling_mean_96 == (pytest.approx(np.mean(known)) if known else None)
        assert r.power_kw_rolling_std_96 == (pytest.approx(np.std(known, ddof=1)) if len(known) > 1 else None)
        assert r.ghi_wm2_rolling_mean_4 is None and r.temp_c_rolling_std_4 == (0.0 if i else None)


def test_threshold_with_the_greatest_f1(spark):
    schema = "run_id long, model string, dr_flag int, pred_flag int, p_zero double"
    rows = [(1, "m", flag, pred, p) for flag, pred, p in [(1, 1, 0.1), (0, None, 0.2), (-1, 0, 0.6), (0, 1, 0.9)]]
    rows += [(1, "m", None, 1, 0.1), (1, "m", 1, 1, None), (1, "m", 1, 1, float("nan")), (2, "m", 0, 0, 0.5)]
    some, none = events.event_threshold(spark.createDataFrame(rows, schema)).orderBy("run_id").collect()
    assert tuple(some) == (1, "m", 4, 2, pytest.approx(5 / 6), 0.6, 3, pytest.approx(0.8), pytest.approx(0.5))
    assert tuple(none) == (2, "m", 1, 0, None, None, None, None, None)
    assert events.event_threshold(spark.createDataFrame([], schema)).count() == 0
