"""Fills, drops and sanitising of meter measures, per series and in time order.

Forward and backward fills and linear interpolation can reach arbitrarily far back or
ahead, so a fixed halo is not enough.  The series is cut into chunks (no halo), each
chunk fills from its own rows, and the one boundary value a chunk needs from earlier or
later chunks comes from a per-chunk table (see :mod:`loadflex.operators.series`).  A hot
meter is spread over as many tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from loadflex.functions.values import is_infinite
from loadflex.operators.series import (CHUNK, POS, SERIES_KEY, SERIES_ORDER, carry_from_next_chunks,
                                       carry_from_previous_chunks, carry_positions, chunk_series, drop_halo)

MEASURES = ("temp_c", "ghi_wm2", "power_kw")
TARGETS = ("dr_flag", "dr_capacity_kw")
ROW_COLUMNS = ("site", "meter_id", "ts", "temp_c", "ghi_wm2", "power_kw", "dr_flag", "dr_capacity_kw")


def _within_chunk(order_desc: bool = False) -> Window:
    order = F.col(SERIES_ORDER).desc() if order_desc else F.col(SERIES_ORDER)
    return Window.partitionBy(SERIES_KEY, CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)


def fill_forward(df: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    """A null takes the last earlier non-null value of its series; leading nulls become 0."""
    chunked = chunk_series(df, 0)
    carried = carry_from_previous_chunks(chunked, list(cols))
    w = _within_chunk()
    out = chunked.join(carried, [SERIES_KEY, CHUNK], "left").withColumns({
        c: F.coalesce(F.last(c, ignorenulls=True).over(w), F.col(f"_prev_{c}"), F.lit(0.0)) for c in cols})
    return drop_halo(out).drop(*[f"_prev_{c}" for c in cols])


def fill_backward(df: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    """A null takes the next later non-null value of its series; trailing nulls become 0.

    The in-chunk fill runs over descending time with a preceding frame; a frame from the
    current row to the end of the partition would be re-scanned for every row.
    """
    chunked = chunk_series(df, 0)
    carried = carry_from_next_chunks(chunked, list(cols))
    w = _within_chunk(order_desc=True)
    out = chunked.join(carried, [SERIES_KEY, CHUNK], "left").withColumns({
        c: F.coalesce(F.last(c, ignorenulls=True).over(w), F.col(f"_next_{c}"), F.lit(0)).cast(
            chunked.schema[c].dataType) for c in cols})
    return drop_halo(out).drop(*[f"_next_{c}" for c in cols])


def interpolate_linear(df: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    """Linear interpolation in row position between a null's neighbours in its series.

    After the last value of a series the value repeats; before the first (or in an
    all-null series) the result is 0.  Values from other chunks are joined after the sorts of the
    windows, which would hold them once for every row.
    """
    chunked = chunk_series(df, 0, positions=True)
    out = chunked
    for name, window in (("b", _within_chunk()), ("a", _within_chunk(order_desc=True))):
        out = out.withColumns({f"_{name}_{c}": F.last(F.when(F.col(c).isNotNull(), F.struct(
            F.col(POS).alias("p"), F.col(c).alias("v"))), ignorenulls=True).over(window) for c in cols})
    out = out.join(carry_positions(chunked, list(cols)), [SERIES_KEY, CHUNK], "left")
    filled = {}
    for c in cols:
        b, a = F.coalesce(f"_b_{c}", f"_prev_{c}"), F.coalesce(f"_a_{c}", f"_next_{c}")
        slope = (a["v"] - b["v"]) / (a["p"] - b["p"]).cast("double")
        filled[c] = (F.when(F.col(c).isNotNull(), F.col(c))
                      .when(b.isNotNull() & a.isNotNull(), b["v"] + slope * (F.col(POS) - b["p"]))
                      .when(b.isNotNull(), b["v"])
                      .otherwise(F.lit(0.0)))
    out = out.withColumns(filled)
    helpers = [f"_{k}_{c}" for c in cols for k in ("b", "a", "prev", "next")]
    return drop_halo(out).drop(*helpers)


def drop_incomplete(df: DataFrame, cols: Sequence[str] = ROW_COLUMNS) -> DataFrame:
    """Rows without a null in any of ``cols``; infinities are values."""
    return df.select(*cols).dropna(how="any")


def fill_zero(df: DataFrame, cols: Sequence[str] = (*MEASURES, *TARGETS)) -> DataFrame:
    """Nulls in the numeric ``cols`` become 0; everything else is unchanged."""
    return df.fillna(0, subset=list(cols))


def sanitize_features(df: DataFrame, cols: Sequence[str] = MEASURES,
                      fill: str = "backward") -> tuple[DataFrame, Observation]:
    """Backward fill (or ``fill="forward"`` or ``"zero"``), remaining nulls 0, then infinities 0.

    Returns the frame and an :class:`Observation` whose ``get`` maps ``infinite_<col>`` to
    the number of infinities replaced in that column, available after the first action.
    Targets are left alone so that unlabelled rows stay recognisable.
    """
    if fill == "backward":
        filled = fill_backward(df, cols)
    elif fill == "forward":
        filled = fill_forward(df, cols)
    elif fill == "zero":
        filled = fill_zero(df, cols)
    else:
        raise ValueError(f"unknown fill method {fill!r}; use 'backward', 'forward' or 'zero'")
    observation = Observation("sanitize_features")
    counted = filled.observe(observation, *[F.count_if(is_infinite(c)).alias(f"infinite_{c}") for c in cols])
    out = counted.withColumns({c: F.when(is_infinite(c), F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0)))
                               .cast(counted.schema[c].dataType) for c in cols})
    return out, observation


def filter_sites(df: DataFrame, sites: Sequence[str]) -> DataFrame:
    """Rows of the listed sites (exact, case- and accent-sensitive names)."""
    return df.where(F.col("site").isin(*sites))


KEY_COLUMNS = ("site", "meter_id", "ts")
BOOKKEEPING = ("loaded_at", "version")


def feature_names(df: DataFrame, targets: Sequence[str] = TARGETS) -> list[str]:
    """Every column that is not a key, a target or load bookkeeping."""
    skip = set(KEY_COLUMNS) | set(targets) | set(BOOKKEEPING)
    return [c for c in df.columns if c not in skip and not c.startswith("_")]


def feature_matrix(df: DataFrame, features: Sequence[str] | None = None,
                   targets: Sequence[str] = TARGETS) -> DataFrame:
    """Keys, features (by default all non-key, non-target columns) and present targets."""
    feats = list(features) if features is not None else feature_names(df, targets)
    return df.select(*KEY_COLUMNS, *feats, *[t for t in targets if t in df.columns])
