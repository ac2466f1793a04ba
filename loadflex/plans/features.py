"""Feature queries over the curated training readings, one per feature family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadflex.operators import features as feat
from loadflex.sources.meter import CURATED_TRAINING_SQL, curated_training, stored_training

KEYS = ["meter_id", "ts"]


def _names(prefix_cols, suffix, values):
    return [f"{c}_{suffix}_{v}" for c in prefix_cols for v in values]


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["hour", "day_of_week", "day_of_month", "month", "quarter", "day_of_year", "week_of_year"]
    return feat.calendar_parts(curated_training(spark, tables_dir)).select(*KEYS, *cols)


def cyclical_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = [f"{p}_{f}" for p in ("hour", "day_of_week", "month", "day_of_year") for f in ("sin", "cos")]
    return feat.cyclical_encoding(curated_training(spark, tables_dir)).select(*KEYS, *cols)


def time_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["is_weekend", "is_business_hours", "is_peak_hours", "is_night"]
    return feat.time_flags(curated_training(spark, tables_dir)).select(*KEYS, *cols)


def polynomial_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["temp_squared", "solar_squared", "power_squared", "temp_solar_interaction"]
    return feat.polynomial_terms(curated_training(spark, tables_dir)).select(*KEYS, *cols)


def temperature_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.temperature_bands(curated_training(spark, tables_dir)).select(*KEYS, "temp_category")


def daylight_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.daylight_flags(curated_training(spark, tables_dir)).select(*KEYS, "is_daylight")


def site_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.site_one_hot(curated_training(spark, tables_dir)).select(*KEYS, "site_index", "site_onehot")


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = feat.lag_features(stored_training(spark, tables_dir))
    return out.select(*KEYS, *_names(feat.MEASURES, "lag", feat.LAGS))


def rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = feat.rolling_features(stored_training(spark, tables_dir, *KEYS, *feat.MEASURES), ["mean"])
    return out.select(*KEYS, *_names(feat.MEASURES, "rolling_mean", feat.WINDOWS))


def rolling_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = feat.rolling_features(stored_training(spark, tables_dir, *KEYS, *feat.MEASURES), ["std"])
    return out.select(*KEYS, *_names(feat.MEASURES, "rolling_std", feat.WINDOWS))


def rolling_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = feat.rolling_features(stored_training(spark, tables_dir, *KEYS, *feat.MEASURES), ["min", "max"])
    return out.select(*KEYS, *_names(feat.MEASURES, "rolling_min", feat.WINDOWS),
                      *_names(feat.MEASURES, "rolling_max", feat.WINDOWS))


def power_dynamics(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = feat.power_dynamics(stored_training(spark, tables_dir))
    return out.select(*KEYS, "power_rate_change", "power_acceleration", "power_volatility")


def power_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.power_deviation(stored_training(spark, tables_dir)).select(*KEYS, "power_deviation_24h")


def power_percentile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.power_percentile(stored_training(spark, tables_dir)).select(*KEYS, "power_percentile_24h")


def capacity_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = feat.capacity_history(stored_training(spark, tables_dir))
    return out.select(*KEYS, "dr_capacity_lag_96", "dr_capacity_lag_672")


def peak_offpeak_power(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = feat.peak_offpeak_power(stored_training(spark, tables_dir))
    return out.select(*KEYS, "avg_peak_power_1week", "avg_offpeak_power_1week", "peak_offpeak_ratio")


def load_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.load_factor(stored_training(spark, tables_dir)).select(*KEYS, "load_factor_24h")


def max_ramp_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.max_ramp_rate(stored_training(spark, tables_dir)).select(*KEYS, "max_ramp_rate_4h")


def dr_opportunity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = feat.dr_opportunity_score(stored_training(spark, tables_dir))
    return out.select(*KEYS, "power_normalized", "volatility_normalized", "dr_opportunity_score")


def temp_power_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = feat.temp_power_correlation(stored_training(spark, tables_dir))
    return out.select(*KEYS, "temp_power_correlation", "is_cooling_dominated")


def load_shift_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At which hours does each building best shift load, and how much did it shift?

    Per site and hour of day: mean DR opportunity score (whole-meter min-max normalised
    power times normalised volatility), mean DR capacity and the signed activation rate.
    """
    scored = feat.dr_opportunity_score(stored_training(spark, tables_dir))
    return (scored.groupBy("site", F.hour("ts").alias("hour"))
                  .agg(F.count(F.lit(1)).alias("n_rows"),
                       F.avg("dr_opportunity_score").alias("mean_opportunity"),
                       F.avg("dr_capacity_kw").alias("mean_capacity_kw"),
                       (F.avg("dr_flag") * 100.0).alias("activation_rate")))


# --- reference SQL (DuckDB dialect) ------------------------------------------------------------
# Each runs over the raw tables registered under their names; ``CURATED_TRAINING_SQL``
# supplies the curated readings and ``SERIES_SQL`` the window input with power infinities
# as NULL.

SERIES_SQL = "WITH " + CURATED_TRAINING_SQL + """,
series AS (SELECT *, CASE WHEN isinf(power_kw) THEN NULL ELSE power_kw END AS p FROM curated)
"""


def _lag_sql() -> str:
    cols = ", ".join(f"lag({'p' if m == 'power_kw' else m}, {k}) OVER w AS {m}_lag_{k}"
                     for m in feat.MEASURES for k in feat.LAGS)
    return SERIES_SQL + f"SELECT meter_id, ts, {cols} FROM series WINDOW w AS (PARTITION BY meter_id ORDER BY ts)"


def _rolling_sql(stats) -> str:
    fn = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}
    cols = ", ".join(
        f"{fn[s]}({'p' if m == 'power_kw' else m}) OVER (PARTITION BY meter_id ORDER BY ts "
        f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS {m}_rolling_{s}_{n}"
        for s in stats for m in feat.MEASURES for n in feat.WINDOWS)
    return SERIES_SQL + f"SELECT meter_id, ts, {cols} FROM series"


LAG_FEATURES_SQL = _lag_sql()
ROLLING_MEAN_SQL = _rolling_sql(["mean"])
ROLLING_STD_SQL = _rolling_sql(["std"])
ROLLING_MIN_MAX_SQL = _rolling_sql(["min", "max"])

CALENDAR_PARTS_SQL = "WITH " + CURATED_TRAINING_SQL + """
SELECT meter_id, ts, CAST(hour(ts) AS INT) AS hour, CAST(isodow(ts) - 1 AS INT) AS day_of_week,
       CAST(day(ts) AS INT) AS day_of_month, CAST(month(ts) AS INT) AS month,
       CAST(quarter(ts) AS INT) AS quarter, CAST(dayofyear(ts) AS INT) AS day_of_year,
       CAST(weekofyear(ts) AS INT) AS week_of_year
FROM curated"""

CYCLICAL_ENCODING_SQL = "WITH " + CURATED_TRAINING_SQL + """
SELECT meter_id, ts,
       sin(2 * pi() * hour(ts) / 24) AS hour_sin, cos(2 * pi() * hour(ts) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(ts) - 1) / 7) AS day_of_week_sin, cos(2 * pi() * (isodow(ts) - 1) / 7) AS day_of_week_cos,
       sin(2 * pi() * month(ts) / 12) AS month_sin, cos(2 * pi() * month(ts) / 12) AS month_cos,
       sin(2 * pi() * dayofyear(ts) / 365) AS day_of_year_sin, cos(2 * pi() * dayofyear(ts) / 365) AS day_of_year_cos
FROM curated"""

TIME_FLAGS_SQL = "WITH " + CURATED_TRAINING_SQL + """
SELECT meter_id, ts,
       CAST(isodow(ts) - 1 >= 5 AS INT) AS is_weekend,
       CAST(hour(ts) BETWEEN 9 AND 17 AS INT) AS is_business_hours,
       CAST(hour(ts) BETWEEN 17 AND 21 AS INT) AS is_peak_hours,
       CAST(hour(ts) >= 22 OR hour(ts) <= 6 AS INT) AS is_night
FROM curated"""

POLYNOMIAL_TERMS_SQL = "WITH " + CURATED_TRAINING_SQL + """
SELECT meter_id, ts, temp_c * temp_c AS temp_squared, ghi_wm2 * ghi_wm2 AS solar_squared,
       power_kw * power_kw AS power_squared, temp_c * ghi_wm2 AS temp_solar_interaction
FROM curated"""

TEMPERATURE_BAND_SQL = "WITH " + CURATED_TRAINING_SQL + """
SELECT meter_id, ts, CAST(CASE WHEN temp_c IS NULL THEN NULL WHEN temp_c <= 10 THEN 0
                               WHEN temp_c <= 20 THEN 1 WHEN temp_c <= 30 THEN 2 ELSE 3 END AS INT) AS temp_category
FROM curated"""

DAYLIGHT_FLAG_SQL = "WITH " + CURATED_TRAINING_SQL + """
SELECT meter_id, ts, CAST(CASE WHEN ghi_wm2 > 50 THEN 1 ELSE 0 END AS INT) AS is_daylight FROM curated"""

SITE_ONE_HOT_SQL = "WITH " + CURATED_TRAINING_SQL + """,
vocab AS (SELECT site, CAST(row_number() OVER (ORDER BY site) - 1 AS INT) AS site_index,
                 CAST(count(*) OVER () AS INT) AS n FROM (SELECT DISTINCT site FROM curated))
SELECT c.meter_id, c.ts, v.site_index,
       list_transform(range(v.n), lambda i: CAST(CASE WHEN i = v.site_index THEN 1 ELSE 0 END AS INT)) AS site_onehot
FROM curated c JOIN vocab v USING (site)"""

POWER_DYNAMICS_SQL = SERIES_SQL + """
SELECT meter_id, ts, p - lag(p) OVER w AS power_rate_change,
       (p - lag(p) OVER w) - (lag(p) OVER w - lag(p, 2) OVER w) AS power_acceleration,
       abs(p - lag(p) OVER w) AS power_volatility
FROM series WINDOW w AS (PARTITION BY meter_id ORDER BY ts)"""

POWER_DEVIATION_SQL = SERIES_SQL + """
SELECT meter_id, ts, p - avg(p) OVER (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN 95 PRECEDING AND CURRENT ROW)
       AS power_deviation_24h
FROM series"""

POWER_PERCENTILE_SQL = SERIES_SQL + """
SELECT meter_id, ts,
       CASE WHEN count(p) OVER w = 0 THEN NULL WHEN p IS NULL THEN 0.0
            ELSE len(list_filter(list(p) OVER w, lambda v: v >= p)) / count(*) OVER w END AS power_percentile_24h
FROM series WINDOW w AS (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN 95 PRECEDING AND CURRENT ROW)"""

CAPACITY_HISTORY_SQL = SERIES_SQL + """
SELECT meter_id, ts, lag(dr_capacity_kw, 96) OVER w AS dr_capacity_lag_96,
       lag(dr_capacity_kw, 672) OVER w AS dr_capacity_lag_672
FROM series WINDOW w AS (PARTITION BY meter_id ORDER BY ts)"""

PEAK_OFFPEAK_POWER_SQL = SERIES_SQL + """,
m AS (
  SELECT meter_id, ts,
         avg(CASE WHEN hour(ts) BETWEEN 17 AND 21 THEN p ELSE 0.0 END) OVER w AS pk,
         avg(CASE WHEN hour(ts) BETWEEN 17 AND 21 THEN 0.0 ELSE p END) OVER w AS op
  FROM series WINDOW w AS (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN 671 PRECEDING AND CURRENT ROW))
SELECT meter_id, ts, pk AS avg_peak_power_1week, op AS avg_offpeak_power_1week,
       CASE WHEN pk IS NULL OR op IS NULL THEN NULL ELSE least(greatest(pk / greatest(op, 0.001), 0.0), 1000.0) END
         AS peak_offpeak_ratio
FROM m"""

LOAD_FACTOR_SQL = SERIES_SQL + """
SELECT meter_id, ts,
       CASE WHEN max(p) OVER w IS NULL THEN NULL
            ELSE least(greatest(avg(p) OVER w / greatest(max(p) OVER w, 0.001), 0.0), 1.0) END AS load_factor_24h
FROM series WINDOW w AS (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN 95 PRECEDING AND CURRENT ROW)"""

MAX_RAMP_RATE_SQL = SERIES_SQL + """,
d AS (SELECT meter_id, ts, p - lag(p) OVER (PARTITION BY meter_id ORDER BY ts) AS r FROM series)
SELECT meter_id, ts, abs(max(r) OVER (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN 15 PRECEDING AND CURRENT ROW))
       AS max_ramp_rate_4h
FROM d"""

OPPORTUNITY_SQL = SERIES_SQL + """,
d AS (SELECT *, abs(p - lag(p) OVER (PARTITION BY meter_id ORDER BY ts)) AS v FROM series),
b AS (SELECT *, min(p) OVER m AS p_lo, max(p) OVER m AS p_hi, min(v) OVER m AS v_lo, max(v) OVER m AS v_hi
      FROM d WINDOW m AS (PARTITION BY meter_id)),
n AS (SELECT *,
             CASE WHEN p IS NOT NULL THEN least(greatest((p - p_lo) / greatest(p_hi - p_lo, 0.001), 0.0), 1.0) END
               AS power_normalized,
             CASE WHEN v IS NOT NULL THEN least(greatest((v - v_lo) / greatest(v_hi - v_lo, 0.001), 0.0), 1.0) END
               AS volatility_normalized
      FROM b)
"""

DR_OPPORTUNITY_SCORE_SQL = OPPORTUNITY_SQL + """
SELECT meter_id, ts, power_normalized, volatility_normalized,
       power_normalized * volatility_normalized AS dr_opportunity_score
FROM n"""

LOAD_SHIFT_HOURS_SQL = OPPORTUNITY_SQL + """
SELECT site, CAST(hour(ts) AS INT) AS hour, count(*) AS n_rows,
       avg(power_normalized * volatility_normalized) AS mean_opportunity,
       avg(dr_capacity_kw) AS mean_capacity_kw, 100.0 * avg(dr_flag) AS activation_rate
FROM n GROUP BY site, hour(ts)"""

TEMP_POWER_CORRELATION_SQL = SERIES_SQL + """,
q AS (SELECT *, CASE WHEN temp_c IS NOT NULL AND p IS NOT NULL THEN temp_c END AS t2,
             CASE WHEN temp_c IS NOT NULL AND p IS NOT NULL THEN p END AS p2 FROM series),
r AS (SELECT meter_id, ts,
             CASE WHEN count(t2) OVER w >= 10 AND stddev_samp(t2) OVER w > 0 AND stddev_samp(p2) OVER w > 0
                  THEN covar_samp(t2, p2) OVER w / (stddev_samp(t2) OVER w * stddev_samp(p2) OVER w) END AS c
      FROM q WINDOW w AS (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN 95 PRECEDING AND CURRENT ROW))
SELECT meter_id, ts, c AS temp_power_correlation, CAST(CASE WHEN c > 0 THEN 1 ELSE 0 END AS INT) AS is_cooling_dominated
FROM r"""


def all_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full sanitised feature table of the curated training readings."""
    return feat.all_features(stored_training(spark, tables_dir))
