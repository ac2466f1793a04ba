"""The training suite and batch scoring on small made-up meter series."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from loadflex.operators import features as feat
from loadflex.operators import suite

T0 = dt.datetime(2024, 3, 1)
LABELLED = ("site string, meter_id bigint, ts timestamp_ntz, temp_c double, ghi_wm2 double, power_kw double, "
            "dr_flag int, dr_capacity_kw double, loaded_at timestamp_ntz")


def _readings(spark, days=4, seed=5):
    rnd = random.Random(seed)
    rows = []
    for meter, site in ((1, "north"), (2, "north"), (3, "south")):
        for i in range(days * 96):
            ts = T0 + dt.timedelta(minutes=15 * i)
            hour = ts.hour
            flag = 1 if 14 <= hour < 16 and rnd.random() < 0.5 else (-1 if rnd.random() < 0.03 else 0)
            power = 50 + 20 * math.sin(i / 10) + rnd.uniform(-5, 5) - 8 * flag
            temp = None if i % 97 == 5 else 15 + 10 * math.sin(i / 40)
            rows.append((site, meter, ts, temp, max(0.0, 600 * math.sin(math.pi * (hour - 6) / 12)), power,
                         flag, 8.0 * flag, ts))
    return spark.createDataFrame(rows, LABELLED)


def test_suite_config_rejects_bad_runs():
    with pytest.raises(ValueError):
        suite.SuiteConfig(tasks=())
    with pytest.raises(ValueError):
        suite.SuiteConfig(tasks=("classification", "forecasting"))
    with pytest.raises(ValueError):
        suite.SuiteConfig(sampler="made_up")
    assert suite.SuiteConfig(tasks=("regression", "regression")).tasks == ("regression",)


def test_training_features_do_not_look_ahead(spark):
    """Later rows, here with extreme values and after a gap, change no feature of earlier rows."""
    readings = _readings(spark, days=5).where("meter_id < 3")
    cut = F.lit(T0 + dt.timedelta(days=3, hours=7))
    readings = readings.withColumn("power_kw", F.when(F.col("ts") > cut, F.col("power_kw") * 100).otherwise(
        F.when(F.minute("ts") != 30, F.col("power_kw"))))
    whole, early = (feat.all_features(r, past_only=True, chunk_days=2, include_rolling=False).where(F.col("ts") <= cut)
                    for r in (readings, readings.where(F.col("ts") <= cut)))
    whole, early = ({(r["meter_id"], r["ts"]): list(r)[3:] for r in t.collect()} for t in (whole, early))
    assert len(early) == 2 * (79 * 4 + 1) and whole.keys() == early.keys()
    for key, row in early.items():
        assert whole[key] == pytest.approx(row, rel=1e-9, abs=1e-9)
