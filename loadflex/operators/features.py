"""Time-series features of meter readings: lags, rolling statistics and load shape.

Each series is one ``meter_id`` ordered by ``ts``; frames count rows, not time, and end
at the current row.  Window features of one call are planned together: the series is
chunked once (see :mod:`loadflex.operators.series`) with a halo as long as the longest
frame, so all lag and rolling columns share one exchange and one sort.

Infinite power counts as missing in every window feature, while the interaction terms
keep it, as a single infinite reading must not poison a week of rolling statistics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadflex.functions.calendar import (calendar_columns, cyclical_columns, is_peak_hour,
                                         time_flag_columns)
from loadflex.functions.values import clip, finite_or_null
from loadflex.functions.weather import daylight_flag, polynomial_columns, temperature_band
from loadflex.operators import frames
from loadflex.operators.series import (CHUNK, DEFAULT_CHUNK_DAYS, HALO, SERIES_KEY, SERIES_ORDER, chunk_series,
                                       drop_halo, series_window, trailing)
from loadflex.session import ensure_checkpoint_dir

MEASURES = ("temp_c", "ghi_wm2", "power_kw")
LAGS = (1, 2, 4, 8, 12, 24, 48, 96)
WINDOWS = (4, 8, 12, 24, 48, 96)
CAPACITY_LAGS = (96, 672)
DAY_ROWS = 96
WEEK_ROWS = 672
RAMP_ROWS = 16
CORRELATION_MIN_PAIRS = 10
# Floors that keep ratios finite: off-peak mean, daily peak and min-max range.
RATIO_FLOOR = 0.001
PEAK_RATIO_CAP = 1000.0

P = "_p"  # power with infinities as NULL, the input of every window feature


def window_input(df: DataFrame, power: str = "power_kw") -> DataFrame:
    return df.withColumn(P, finite_or_null(power))


def _src(col: str) -> str:
    return P if col == "power_kw" else col


def run_windows(df: DataFrame, lookback: int, stages: Sequence[Callable[[], dict[str, Column]]],
                key: str = SERIES_KEY, order: str = SERIES_ORDER,
                chunk_days: int = DEFAULT_CHUNK_DAYS) -> DataFrame:
    """Chunk once, evaluate each stage's window columns in turn, then drop the halo.

    Stages run in order because a later stage may window over an earlier stage's column
    (a rolling maximum of first differences); consecutive stages reuse the same sort.
    """
    out = chunk_series(window_input(df), lookback, key, order, chunk_days)
    for stage in stages:
        out = out.withColumns(stage())
    return drop_halo(out).drop(P)


# --- column builders (valid on a chunked frame) --------------------------------------------

def trailing_avg(x: Column, n: int) -> Column:
    """Mean of the non-null values among the current row and the n-1 before it.

    Written as a difference of two running sums (frames that start at the partition
    start), which Spark evaluates incrementally; a sliding n-row frame would re-aggregate
    all n rows for every row.
    """
    w = series_window()
    upto_now = w.rowsBetween(Window.unboundedPreceding, 0)
    upto_before = w.rowsBetween(Window.unboundedPreceding, -n)
    total = F.sum(x).over(upto_now) - F.coalesce(F.sum(x).over(upto_before), F.lit(0.0))
    count = F.count(x).over(upto_now) - F.coalesce(F.count(x).over(upto_before), F.lit(0))
    return F.when(count > 0, total / count)


BASE_BLOCK = 12


def block_chain(n: int) -> list[int]:
    """Frame lengths from which an n-row frame is assembled by halving (n included)."""
    if n <= BASE_BLOCK:
        return [n]
    half = n // 2
    return sorted(set(block_chain(half) + block_chain(n - half) + [n]))


def _split(n: int, done: Sequence[int]) -> tuple[int, int] | None:
    """(a, b) with a + b = n, both already built, a the larger; None for a base frame."""
    if n <= BASE_BLOCK:
        return None
    for a in sorted(done, reverse=True):
        if a < n and n - a in done and a >= n - a:
            return a, n - a
    raise ValueError(f"no split of {n} among {sorted(done)}")


class Moment(NamedTuple):
    """Sum of the products of x's and y's deviations from their frame's means.

    ``count``, ``x_sum`` and ``y_sum`` name the inputs with the frame's count and sums; x and
    y are null in the same rows.
    """

    x: Column
    y: Column
    count: str
    x_sum: str
    y_sum: str


def block_stages(inputs: dict[str, tuple[Column, str] | Moment], windows: Sequence[int]) -> list[Callable[[], dict]]:
    """Window stages computing ``_b_<name>_<n>`` for every input and frame length n.

    ``inputs`` maps a name to (column, kind) with kind ``sum``, ``count``, ``min`` or
    ``max``.  Frames of at most BASE_BLOCK rows slide; a longer frame of n rows combines the
    frame of a rows ending at the current row with the frame of n - a rows ending a rows
    earlier (a lag), so a row re-reads at most BASE_BLOCK rows, not n, and the number of
    window stages grows with log n.  At the start of a series the lag is missing and the
    frame is truncated, exactly as a sliding frame is.  Sums add the frame's own values
    (no running totals, so no cancellation across the series); minima and maxima are exact.
    A ``Moment`` merges the deviations of two frames with the gap between their means, so it
    keeps its digits where values are large and vary little.
    """
    lengths = sorted({m for n in windows for m in block_chain(n)})
    level, parts, done = {}, {}, []
    for n in lengths:
        parts[n] = _split(n, done)
        level[n] = 0 if parts[n] is None else 1 + max(level[parts[n][0]], level[parts[n][1]])
        done.append(n)

    def combine(kind: str, a: Column, b: Column) -> Column:
        if kind in ("sum", "count"):
            return a + F.coalesce(b, F.lit(0))
        return F.least(a, b) if kind == "min" else F.greatest(a, b)

    def base(kind: str, x: Column, n: int) -> Column:
        w = trailing(n)
        if kind == "sum":
            return F.coalesce(F.sum(x).over(w), F.lit(0.0))
        if kind == "count":
            return F.count(x).over(w)
        return (F.min if kind == "min" else F.max)(x).over(w)

    def deviations(m: Moment, n: int) -> Column:
        w = trailing(n)
        return F.coalesce(F.covar_pop(m.x, m.y).over(w), F.lit(0.0)) * F.count(m.x).over(w)

    def merged_deviations(name: str, m: Moment, a: int, b: int) -> Column:
        def ends(block: str) -> tuple[Column, Column]:
            return F.col(f"_b_{block}_{a}"), F.coalesce(F.lag(f"_b_{block}_{b}", a).over(series_window()), F.lit(0))

        (n_a, n_b), (now, before) = ends(m.count), ends(name)
        gap_x, gap_y = (late / n_a - early / n_b for late, early in (ends(m.x_sum), ends(m.y_sum)))
        return now + before + F.when((n_a > 0) & (n_b > 0), gap_x * gap_y * n_a * n_b / (n_a + n_b)).otherwise(0.0)

    def stage(lvl: int) -> Callable[[], dict]:
        def columns() -> dict[str, Column]:
            out = {}
            w = series_window()
            for name, given in inputs.items():
                for n in lengths:
                    if level[n] != lvl:
                        continue
                    if isinstance(given, Moment):
                        out[f"_b_{name}_{n}"] = (deviations(given, n) if parts[n] is None
                                                 else merged_deviations(name, given, *parts[n]))
                        continue
                    x, kind = given
                    if parts[n] is None:
                        out[f"_b_{name}_{n}"] = base(kind, x, n)
                    else:
                        a, b = parts[n]
                        out[f"_b_{name}_{n}"] = combine(kind, F.col(f"_b_{name}_{a}"),
                                                        F.lag(f"_b_{name}_{b}", a).over(w))
            return out
        return columns

    return [stage(lvl) for lvl in range(max(level.values()) + 1)]


def merge_stages(*stage_lists: list) -> list[Callable[[], dict]]:
    """Stage i of the result evaluates stage i of every list (they are independent)."""
    depth = max((len(x) for x in stage_lists), default=0)

    def merged(i: int) -> Callable[[], dict]:
        def columns() -> dict[str, Column]:
            out = {}
            for x in stage_lists:
                if i < len(x):
                    out.update(x[i]())
            return out
        return columns

    return [merged(i) for i in range(depth)]


def block_names(inputs: Sequence[str], windows: Sequence[int]) -> list[str]:
    lengths = sorted({m for n in windows for m in block_chain(n)})
    return [f"_b_{name}_{n}" for name in inputs for n in lengths]


def lag_columns(cols=MEASURES, lags=LAGS) -> dict[str, Column]:
    w = series_window()
    return {f"{c}_lag_{k}": F.lag(_src(c), k).over(w) for c in cols for k in lags}


def power_difference_columns() -> dict[str, Column]:
    w = series_window()
    prev = F.lag(P, 1).over(w)
    prev2 = F.lag(P, 2).over(w)
    rate = F.col(P) - prev
    return {
        "power_rate_change": rate,
        "power_acceleration": rate - (prev - prev2),
        "power_volatility": F.abs(rate),
    }


def power_deviation_column(n: int = DAY_ROWS) -> dict[str, Column]:
    return {"power_deviation_24h": F.col(P) - trailing_avg(F.col(P), n)}


def power_percentile_column(n: int = DAY_ROWS) -> dict[str, Column]:
    """Share of frame rows (NULL-power rows included) whose power is at or above the row's."""
    w = trailing(n)
    at_or_above = F.size(F.filter(F.collect_list(P).over(w), lambda v: v >= F.col(P)))
    share = at_or_above.cast("double") / F.count(F.lit(1)).over(w)
    return {"power_percentile_24h": F.when(F.count(P).over(w) == 0, F.lit(None).cast("double"))
                                     .when(F.col(P).isNull(), F.lit(0.0)).otherwise(share)}


def capacity_lag_columns(lags=CAPACITY_LAGS, target: str = "dr_capacity_kw") -> dict[str, Column]:
    w = series_window()
    return {f"dr_capacity_lag_{k}": F.lag(target, k).over(w) for k in lags}


def peak_offpeak_columns(n: int = WEEK_ROWS) -> dict[str, Column]:
    """Rolling means with the other hours counted as 0; NULL power is skipped where it would count."""
    peak = is_peak_hour()
    peak_mean = trailing_avg(F.when(peak, F.col(P)).otherwise(F.lit(0.0)), n)
    off_mean = trailing_avg(F.when(peak, F.lit(0.0)).otherwise(F.col(P)), n)
    ratio = F.when(peak_mean.isNull() | off_mean.isNull(), F.lit(None).cast("double")).otherwise(
        clip(peak_mean / F.greatest(off_mean, F.lit(RATIO_FLOOR)), 0.0, PEAK_RATIO_CAP))
    return {"avg_peak_power_1week": peak_mean, "avg_offpeak_power_1week": off_mean,
            "peak_offpeak_ratio": ratio}


def load_factor_column(n: int = DAY_ROWS) -> dict[str, Column]:
    mean, peak = trailing_avg(F.col(P), n), F.max(P).over(trailing(n))
    return {"load_factor_24h": F.when(peak.isNull(), F.lit(None).cast("double"))
                               .otherwise(clip(mean / F.greatest(peak, F.lit(RATIO_FLOOR)), 0.0, 1.0))}


def max_ramp_column(n: int = RAMP_ROWS) -> dict[str, Column]:
    """|largest signed first difference| over the frame; needs ``power_rate_change``."""
    return {"max_ramp_rate_4h": F.abs(F.max("power_rate_change").over(trailing(n)))}


def correlation_inputs(temp: str = "temp_c") -> dict[str, tuple[Column, str] | Moment]:
    both = F.col(temp).isNotNull() & F.col(P).isNotNull()
    t, p = F.when(both, F.col(temp)), F.when(both, F.col(P))
    return {"cr_n": (t, "count"), "cr_t": (t, "sum"), "cr_p": (p, "sum"),
            "cr_tt": Moment(t, t, "cr_n", "cr_t", "cr_t"), "cr_pp": Moment(p, p, "cr_n", "cr_p", "cr_p"),
            "cr_tp": Moment(t, p, "cr_n", "cr_t", "cr_p"), "cr_tlo": (t, "min"), "cr_thi": (t, "max"),
            "cr_plo": (p, "min"), "cr_phi": (p, "max")}


def correlation_columns(n: int = DAY_ROWS, min_pairs: int = CORRELATION_MIN_PAIRS) -> dict[str, Column]:
    """Rolling Pearson correlation of temperature and power over complete pairs, from the
    block moments of :func:`correlation_inputs`; NULL when either side is constant."""
    def b(name: str) -> Column:
        return F.col(f"_b_cr_{name}_{n}")

    c = b("n")
    flat = (b("tlo") == b("thi")) | (b("plo") == b("phi"))
    r = F.when(~flat, b("tp") / (F.sqrt(b("tt")) * F.sqrt(b("pp"))))
    corr = F.when(c >= min_pairs, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
    return {"temp_power_correlation": corr,
            "is_cooling_dominated": F.when(corr > 0, F.lit(1)).otherwise(F.lit(0))}


def correlation_stages(n: int = DAY_ROWS) -> tuple[list, list[str]]:
    inputs = correlation_inputs()
    return [*block_stages(inputs, [n]), lambda: correlation_columns(n)], block_names(inputs, [n])


# --- single-feature operators ----------------------------------------------------------------

def with_keys(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(SERIES_KEY, SERIES_ORDER, *cols)


def lag_features(df: DataFrame, cols=MEASURES, lags=LAGS) -> DataFrame:
    return run_windows(df, max(lags), [lambda: lag_columns(cols, lags)])


def rolling_features(df: DataFrame, stats: Sequence[str], cols=MEASURES, windows=WINDOWS) -> DataFrame:
    """Statistics over each row's last n rows: NULL in frames without a value, deviations also in those with one.

    A chunk's frames are computed together on arrays, as window functions take each frame row by row.
    """
    names = [(c, s, n) for s in stats for c in cols for n in windows]
    schema = T.StructType([*df.schema, *[T.StructField(f"{c}_rolling_{s}_{n}", T.DoubleType()) for c, s, n in names]])
    kept = df.columns

    def rolled(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by(SERIES_ORDER)
        own, found = ~chunk[HALO].to_numpy(), {}
        for c in cols:
            x = chunk[_src(c)].cast(pa.float64()).to_numpy()
            for n in windows:
                with np.errstate(all="ignore"):
                    values, count = frames.statistics(x, n), frames.known_values(x, n)
                for s in stats:
                    few = count < (2 if s == "std" else 1)
                    found[c, s, n] = pa.array(values[s][own], mask=few[own])
        rows = chunk.filter(pa.array(own))
        return pa.table([*[rows[c] for c in kept], *[found[name] for name in names]], schema.names)

    rows = chunk_series(window_input(df), max(windows) - 1)
    return rows.groupBy(SERIES_KEY, CHUNK).applyInArrow(rolled, schema)


def power_dynamics(df: DataFrame) -> DataFrame:
    return run_windows(df, 2, [power_difference_columns])


def power_deviation(df: DataFrame, n: int = DAY_ROWS) -> DataFrame:
    return run_windows(df, n - 1, [lambda: power_deviation_column(n)])


def power_percentile(df: DataFrame, n: int = DAY_ROWS) -> DataFrame:
    return run_windows(df, n - 1, [lambda: power_percentile_column(n)])


def capacity_history(df: DataFrame, lags=CAPACITY_LAGS) -> DataFrame:
    return run_windows(df, max(lags), [lambda: capacity_lag_columns(lags)])


def peak_offpeak_power(df: DataFrame, n: int = WEEK_ROWS) -> DataFrame:
    return run_windows(df, n - 1, [lambda: peak_offpeak_columns(n)])


def load_factor(df: DataFrame, n: int = DAY_ROWS) -> DataFrame:
    return run_windows(df, n - 1, [lambda: load_factor_column(n)])


def max_ramp_rate(df: DataFrame, n: int = RAMP_ROWS) -> DataFrame:
    return run_windows(df, n, [power_difference_columns, lambda: max_ramp_column(n)])


def temp_power_correlation(df: DataFrame, n: int = DAY_ROWS) -> DataFrame:
    stages, helpers = correlation_stages(n)
    return run_windows(df, n - 1, stages).drop(*helpers)


def series_minmax(df: DataFrame, cols: Sequence[str], key: str = SERIES_KEY) -> DataFrame:
    """Per-series least and greatest non-null value of each column (a combining aggregate)."""
    return df.groupBy(key).agg(*[f(c).alias(f"_{n}_{c}") for c in cols
                                 for f, n in ((F.min, "min"), (F.max, "max"))])


def minmax_normalize(df: DataFrame, bounds: DataFrame, cols: dict[str, str],
                     key: str = SERIES_KEY) -> DataFrame:
    """``(x - min) / max(max - min, floor)`` clipped to [0, 1], from per-series bounds.

    ``bounds`` has one row per series, so the join is broadcast when AQE sees it is small
    and shuffled otherwise.
    """
    return scale_to_bounds(df.join(bounds, key, "left"), cols)


def running_minmax(df: DataFrame, cols: Sequence[str], key: str = SERIES_KEY, order: str = SERIES_ORDER,
                   chunk_days: int = DEFAULT_CHUNK_DAYS) -> DataFrame:
    """Each row's least and greatest non-null value so far in its series, the row included.

    The series is cut into chunks; the bounds of all earlier chunks come from a table with one
    row per chunk, so a long series is spread over tasks.
    """
    chunked = chunk_series(df, 0, key, order, chunk_days)
    kinds = [(f, n, c) for c in cols for f, n in ((F.min, "min"), (F.max, "max"))]
    earlier = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = chunked.groupBy(key, CHUNK).agg(*[f(c).alias(f"_{n}_{c}") for f, n, c in kinds])
    carried = carried.select(key, CHUNK, *[f(f"_{n}_{c}").over(earlier).alias(f"_before_{n}_{c}") for f, n, c in kinds])
    so_far = series_window(key, order).rowsBetween(Window.unboundedPreceding, 0)
    out = chunked.join(carried, [key, CHUNK], "left").withColumns({
        f"_{n}_{c}": (F.least if n == "min" else F.greatest)(f(c).over(so_far), F.col(f"_before_{n}_{c}")) for f, n, c in kinds})
    return drop_halo(out).drop(*[f"_before_{n}_{c}" for _, n, c in kinds])


def scale_to_bounds(out: DataFrame, cols: dict[str, str]) -> DataFrame:
    exprs = {}
    for src, name in cols.items():
        lo, hi = F.col(f"_min_{src}"), F.col(f"_max_{src}")
        exprs[name] = clip((F.col(src) - lo) / F.greatest(hi - lo, F.lit(RATIO_FLOOR)), 0.0, 1.0)
    return out.withColumns(exprs).drop(*[f"_{n}_{c}" for c in cols for n in ("min", "max")])


def opportunity_score(df: DataFrame, past_only: bool = False, chunk_days: int = DEFAULT_CHUNK_DAYS) -> DataFrame:
    """Min-max normalised power and volatility, and their product.

    The bounds are those of the whole series or, with ``past_only``, of its rows so far.
    ``df`` needs ``power_volatility`` (from :func:`power_dynamics`).
    """
    base, names = df.withColumn(P, finite_or_null("power_kw")), {P: "power_normalized", "power_volatility": "volatility_normalized"}
    if past_only:
        out = scale_to_bounds(running_minmax(base, list(names), chunk_days=chunk_days), names)
    else:
        out = minmax_normalize(base, series_minmax(base, list(names)), names)
    return out.withColumn("dr_opportunity_score",
                          F.col("power_normalized") * F.col("volatility_normalized")).drop(P)


def dr_opportunity_score(df: DataFrame) -> DataFrame:
    return opportunity_score(power_dynamics(df))


# --- row-wise features ----------------------------------------------------------------------

def calendar_parts(df: DataFrame, ts: str = SERIES_ORDER) -> DataFrame:
    return df.withColumns(calendar_columns(ts))


def cyclical_encoding(df: DataFrame, ts: str = SERIES_ORDER) -> DataFrame:
    return df.withColumns(cyclical_columns(calendar_columns(ts)))


def time_flags(df: DataFrame, ts: str = SERIES_ORDER) -> DataFrame:
    parts = calendar_columns(ts)
    return df.withColumns(time_flag_columns(parts["hour"], parts["day_of_week"]))


def polynomial_terms(df: DataFrame) -> DataFrame:
    return df.withColumns(polynomial_columns())


def temperature_bands(df: DataFrame) -> DataFrame:
    return df.withColumn("temp_category", temperature_band())


def daylight_flags(df: DataFrame) -> DataFrame:
    return df.withColumn("is_daylight", daylight_flag())


def site_vocabulary(df: DataFrame, site: str = "site") -> DataFrame:
    """Distinct sites with their 0-based index in code-point order, and the vocabulary size."""
    sites = df.select(F.col(site).alias("_site")).distinct()
    w = Window.orderBy("_site")
    return sites.select("_site", (F.row_number().over(w) - 1).cast("int").alias("site_index"),
                        F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("_n_sites"))


def site_one_hot(df: DataFrame, site: str = "site") -> DataFrame:
    """``site_index`` and a one-hot ``site_onehot`` array over the sorted site vocabulary.

    The vocabulary is one row per site; it is joined back (broadcast when small), so no
    site list passes through the Spark driver.
    """
    vocab = site_vocabulary(df, site)
    out = df.join(vocab, df[site] == vocab["_site"], "left")
    # Whole runs of zeros, as a function called for each element takes most of the time.
    onehot = F.concat(F.array_repeat(F.lit(0), F.col("site_index")), F.array(F.lit(1)),
                      F.array_repeat(F.lit(0), F.col("_n_sites") - 1 - F.col("site_index")))
    return out.withColumn("site_onehot", onehot).drop("_site", "_n_sites")


# --- the full feature table ------------------------------------------------------------------

TEMPORAL = ["hour", "day_of_week", "day_of_month", "month", "quarter", "day_of_year", "week_of_year",
            "hour_sin", "hour_cos", "day_of_week_sin", "day_of_week_cos", "month_sin", "month_cos",
            "day_of_year_sin", "day_of_year_cos", "is_weekend", "is_business_hours", "is_peak_hours", "is_night"]
INTERACTION = ["temp_squared", "temp_category", "solar_squared", "is_daylight", "power_squared",
               "temp_solar_interaction", "power_rate_change", "power_acceleration", "power_volatility",
               "power_deviation_24h", "power_percentile_24h", "dr_capacity_lag_96", "dr_capacity_lag_672"]
ENERGY = ["avg_peak_power_1week", "avg_offpeak_power_1week", "peak_offpeak_ratio", "load_factor_24h",
          "max_ramp_rate_4h", "power_normalized", "volatility_normalized", "dr_opportunity_score",
          "temp_power_correlation", "is_cooling_dominated"]


def lag_names(cols=MEASURES, lags=LAGS) -> list[str]:
    return [f"{c}_lag_{k}" for c in cols for k in lags]


def rolling_names(cols=MEASURES, windows=WINDOWS) -> list[str]:
    return [f"{c}_rolling_{s}_{n}" for c in cols for n in windows for s in ("mean", "std", "min", "max")]


def power_bounds(df: DataFrame, past_only: bool, chunk_days: int) -> DataFrame:
    """Per series and chunk (``_series``, ``_part``): ``_bounds``, the least and greatest power and volatility of the whole
    series or, with ``past_only``, of its earlier chunks."""
    cols = (P, "power_volatility")
    moved = window_input(run_windows(df, 2, [power_difference_columns], chunk_days=chunk_days))
    own = chunk_series(moved, 0, chunk_days=chunk_days).groupBy(SERIES_KEY, CHUNK).agg(
        *[f(c).alias(f"_{n}_{c}") for c in cols for f, n in ((F.min, "min"), (F.max, "max"))])
    reach = Window.partitionBy(SERIES_KEY)
    if past_only:
        reach = reach.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    return own.where(F.col(SERIES_KEY).isNotNull() & F.col(CHUNK).isNotNull()).select(
        F.col(SERIES_KEY).alias("_series"), F.col(CHUNK).alias("_part"), F.array(
        *[f(f"_{n}_{c}").over(reach) for c in cols for f, n in ((F.min, "min"), (F.max, "max"))]).alias("_bounds"))


def scaled(x: np.ndarray, low: np.ndarray | float, high: np.ndarray | float) -> np.ndarray:
    return np.clip((x - low) / np.maximum(high - low, RATIO_FLOOR), 0.0, 1.0)


def chunk_features(given: dict[str, np.ndarray], bounds: Sequence[float], past_only: bool, lag_cols: Sequence[str],
                   rolling_cols: Sequence[str]) -> dict[str, np.ndarray]:
    """The window features of a chunk's rows in time order, its halo included; NaN stands for null."""
    power, temp, peak = given[P], given["temp_c"], given["_peak"] > 0
    stats = {(c, n): frames.statistics(given[_src(c)], n) for c in dict.fromkeys([*rolling_cols, "power_kw"])
             for n in (WINDOWS if c in rolling_cols else (DAY_ROWS,))}
    day = stats["power_kw", DAY_ROWS]
    rate, previous = power - frames.lag(power, 1), frames.lag(power, 1) - frames.lag(power, 2)
    out = {"power_rate_change": rate, "power_acceleration": rate - previous, "power_volatility": np.abs(rate),
           "power_deviation_24h": power - day["mean"], "power_percentile_24h": frames.share_at_or_above(power, DAY_ROWS)}
    if "dr_capacity_kw" in given:
        out |= {f"dr_capacity_lag_{k}": frames.lag(given["dr_capacity_kw"], k) for k in CAPACITY_LAGS}
    at_peak, off_peak = (frames.long_mean(np.where(counted, power, 0.0), WEEK_ROWS) for counted in (peak, ~peak))
    correlation = frames.correlation(temp, power, DAY_ROWS, CORRELATION_MIN_PAIRS)
    out |= {"avg_peak_power_1week": at_peak, "avg_offpeak_power_1week": off_peak,
            "peak_offpeak_ratio": np.clip(at_peak / np.maximum(off_peak, RATIO_FLOOR), 0.0, PEAK_RATIO_CAP),
            "load_factor_24h": np.clip(day["mean"] / np.maximum(day["max"], RATIO_FLOOR), 0.0, 1.0),
            "max_ramp_rate_4h": np.abs(frames.statistics(rate, RAMP_ROWS)["max"]),
            "temp_power_correlation": correlation, "is_cooling_dominated": (correlation > 0).astype("float64")}
    for name, x, low, high in (("power_normalized", power, *bounds[:2]), ("volatility_normalized", np.abs(rate), *bounds[2:])):
        if past_only:
            low, high = np.fmin(np.fmin.accumulate(x), low), np.fmax(np.fmax.accumulate(x), high)
        out[name] = scaled(x, low, high)
    out["dr_opportunity_score"] = out["power_normalized"] * out["volatility_normalized"]
    out |= {f"{c}_lag_{k}": frames.lag(given[_src(c)], k) for c in lag_cols for k in LAGS}
    return out | {f"{c}_rolling_{s}_{n}": x for c in rolling_cols for n in WINDOWS for s, x in stats[c, n].items()}


def carried_fills(ends: pa.Table, backward: bool) -> pa.Table:
    """For each chunk of a series, the feature values that fill its gaps from the chunks before (or after) it."""
    ends = ends.sort_by([("_part", "descending" if backward else "ascending")])
    values = np.array(ends["_fill"].to_pylist(), "float64")
    carried = np.stack([frames.lag(frames.filled(x, np.nan), 1) for x in values.T], axis=1)
    return ends.set_column(ends.column_names.index("_fill"), "_fill", pa.array(list(carried), pa.list_(pa.float64())))


def all_features(df: DataFrame, include_lags: bool = True, include_rolling: bool = True,
                 lag_cols: Sequence[str] | None = None, rolling_cols: Sequence[str] | None = None,
                 fill: str = "backward", chunk_days: int = DEFAULT_CHUNK_DAYS,
                 materialize: bool = True, past_only: bool = False) -> DataFrame:
    """The model-ready feature table: raw measures, temporal, interaction, energy, site, lag and
    rolling features, then sanitised (backward fill per meter, gaps 0, infinities 0).

    The readings are chunked once with a halo of the longest look-back (a week of rows), and each
    chunk's features are computed together.  A first pass keeps only what each chunk hands on to fill
    its neighbours' gaps, so the wide table is never stored or moved between tasks.  Capacity lags are
    present only when the input has the capacity column.  ``site_index`` indexes the sorted site
    vocabulary; models one-hot encode it.  Targets are carried along unchanged.

    With ``past_only``, as models need it, a row's features depend on the row and earlier rows of
    its meter alone: gaps take the last earlier value, and power is scaled by its bounds so far.
    """
    lag_cols = list(lag_cols) if lag_cols is not None else list(MEASURES)
    rolling_cols = list(rolling_cols) if rolling_cols is not None else lag_cols
    fill = "forward" if past_only else fill
    if fill not in ("backward", "forward", "zero"):
        raise ValueError(f"unknown fill method {fill!r}; use 'backward', 'forward' or 'zero'")
    targets = [t for t in ("dr_flag", "dr_capacity_kw") if t in df.columns]
    keys = ["site", SERIES_KEY, SERIES_ORDER]
    df = df.select(*keys, *MEASURES, *targets)
    if materialize:
        ensure_checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)  # read for the vocabulary, the bounds, and each pass

    parts = calendar_columns()
    row_wise = {**parts, **cyclical_columns(parts), **time_flag_columns(parts["hour"], parts["day_of_week"])}
    measured = {**polynomial_columns(), "temp_category": temperature_band(), "is_daylight": daylight_flag()}
    available = [*df.columns, *row_wise, *measured, *INTERACTION, *ENERGY, "site_index", *lag_names(lag_cols), *rolling_names(rolling_cols)]
    if "dr_capacity_kw" not in targets:
        available = [n for n in available if not n.startswith("dr_capacity_lag_")]
    features = feature_columns(available, include_lags, include_rolling, lag_cols, rolling_cols)
    made = [n for n in features if n not in row_wise]

    vocab = site_vocabulary(df).drop("_n_sites")
    rows = chunk_series(window_input(df), WEEK_ROWS, chunk_days=chunk_days)
    rows = rows.join(F.broadcast(vocab), rows["site"] == vocab["_site"], "left").drop("_site")
    rows = rows.withColumns({**measured, "_peak": is_peak_hour().cast("int")}).groupBy(SERIES_KEY, CHUNK)
    numbers = [P, "_peak", "site_index", *MEASURES, *measured, *[t for t in targets if t == "dr_capacity_kw"]]
    options = (past_only, lag_cols if include_lags else [], rolling_cols if include_rolling else [])

    def computed(chunk: pa.Table, series: pa.Table) -> tuple[pa.Table, np.ndarray]:
        """The chunk's own rows in time order, and their features, one in each line."""
        chunk = chunk.sort_by(SERIES_ORDER)
        given = {c: chunk[c].cast(pa.float64()).to_numpy() for c in numbers}
        bounds = np.array(series["_bounds"][0].as_py() if series.num_rows else [None] * 4, "float64")
        with np.errstate(all="ignore"):
            found = given | chunk_features(given, bounds, *options)
        own = ~chunk[HALO].to_numpy()
        return chunk.filter(pa.array(own)), np.stack([found[n][own] for n in made])

    def ends(chunk: pa.Table, series: pa.Table) -> pa.Table:
        if not series.num_rows:  # rows without a meter or a time fill nothing elsewhere
            return series.append_column("_fill", pa.array([], pa.list_(pa.float64())))
        values = computed(chunk, series)[1][:, ::-1 if fill == "backward" else 1]
        last = [frames.filled(x, np.nan)[-1] for x in values]
        return series.append_column("_fill", pa.array([last], pa.list_(pa.float64())))

    def finished(chunk: pa.Table, series: pa.Table) -> pa.Table:
        own, values = computed(chunk, series)
        if fill != "zero":
            before = np.array(series["_fill"][0].as_py() if series.num_rows else [None] * len(made), "float64")
            way = -1 if fill == "backward" else 1
            values = np.stack([frames.filled(x[::way], b)[::way] for x, b in zip(values, before)])
        values[~np.isfinite(values)] = 0.0
        return pa.table({**{c: own[c] for c in (*keys, *targets)}, **{f"_{n}": x for n, x in zip(made, values)}})

    series = power_bounds(df, past_only, chunk_days)
    if fill != "zero":
        kind = f"_series {df.schema[SERIES_KEY].dataType.simpleString()}, _part long, _bounds array<double>, _fill array<double>"
        series = (rows.cogroup(series.groupBy("_series", "_part")).applyInArrow(ends, kind)
                      .groupBy("_series").applyInArrow(lambda t: carried_fills(t, fill == "backward"), kind))
    schema = T.StructType([df.schema[c] for c in (*keys, *targets)] + [T.StructField(f"_{n}", T.DoubleType()) for n in made])
    out = rows.cogroup(series.groupBy("_series", "_part")).applyInArrow(finished, schema)
    whole = () if fill == "forward" else ("temp_category", "is_daylight", "site_index", "is_cooling_dominated")
    columns = {n: F.coalesce(c.cast("double") if fill == "forward" else c, F.lit(0)) for n, c in row_wise.items()}
    columns |= {n: F.col(f"_{n}").cast("int" if n in whole else "double") for n in made}
    return out.select(*keys, *[columns[n].alias(n) for n in features], *targets)


def feature_columns(available: Sequence[str], include_lags: bool = True, include_rolling: bool = True,
                    lag_cols: Sequence[str] = MEASURES, rolling_cols: Sequence[str] = MEASURES) -> list[str]:
    """Feature names of :func:`all_features` in table order, limited to those available."""
    names = [*MEASURES, *TEMPORAL, *INTERACTION, *ENERGY, "site_index"]
    if include_lags:
        names += lag_names(lag_cols)
    if include_rolling:
        names += rolling_names(rolling_cols)
    have = set(available)
    return [n for n in names if n in have]
