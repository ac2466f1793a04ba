"""Row-ordered windows over long meter series, cut into chunks so no series is one task.

Features count rows, not time: "the last 96 rows of this meter".  A plain
``Window.partitionBy("meter_id")`` would put a whole series into one task, so a meter that
holds a large share of all rows would stall the stage.  Instead each series is cut into
chunks of ``chunk_days`` calendar days, and every chunk receives a read-only copy (a
*halo*) of the rows just before it - at least ``lookback`` rows, or all earlier rows if
there are fewer.  Windows then run per (meter, chunk) and the halo copies are dropped.
Results equal those of the unchunked window for every frame of at most ``lookback + 1``
rows.

Which days form a chunk's halo follows from a small per-(meter, day) count table, so the
cut is exact even across gaps in the series.  Values that can reach further back than
any fixed halo (forward and backward fills) use :func:`carry_from_previous_chunks` and
:func:`carry_from_next_chunks` instead, which pass one boundary value per chunk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEY = "meter_id"
SERIES_ORDER = "ts"
DEFAULT_CHUNK_DAYS = 64

CHUNK = "_chunk"
HALO = "_halo"
POS = "_pos"
_DAY = "_day"


def _day_number(order: str) -> Column:
    return F.unix_date(F.to_date(F.col(order)))


def daily_counts(df: DataFrame, key: str = SERIES_KEY, order: str = SERIES_ORDER,
                 chunk_days: int = DEFAULT_CHUNK_DAYS) -> DataFrame:
    """Rows per (key, day) with the day's chunk and cumulative row count in the series."""
    w = Window.partitionBy(key).orderBy(_DAY).rowsBetween(Window.unboundedPreceding, 0)
    return (df.select(key, _day_number(order).alias(_DAY))
              .groupBy(key, _DAY).agg(F.count(F.lit(1)).alias("_n"))
              .withColumns({CHUNK: F.floor(F.col(_DAY) / F.lit(chunk_days)).cast("long"),
                            "_cum": F.sum("_n").over(w)}))


def _halo_targets(daily: DataFrame, key: str, lookback: int) -> DataFrame:
    """Per (key, day): later chunks whose first ``lookback`` frame rows reach into the day.

    Day d (last row at series position cum(d) - 1) must be copied into chunk c > chunk(d)
    when cum(d) > start(c) - lookback, start(c) being the position of c's first row.  The
    per-key list of chunk starts has one entry per chunk, so it grows with the time span,
    not with the number of rows.
    """
    starts = (daily.groupBy(key, CHUNK).agg(F.min(F.col("_cum") - F.col("_n")).alias("_start"))
                   .groupBy(key).agg(F.collect_list(F.struct(F.col(CHUNK).alias("c"),
                                                              F.col("_start").alias("s"))).alias("_starts")))
    targets = F.transform(
        F.filter("_starts", lambda e: (e["c"] > F.col(CHUNK)) & (e["s"] < F.col("_cum") + F.lit(lookback))),
        lambda e: e["c"])
    return (daily.join(starts, key)
                 .select(key, _DAY, (F.col("_cum") - F.col("_n")).alias("_offset"), targets.alias("_targets")))


def chunk_series(df: DataFrame, lookback: int, key: str = SERIES_KEY, order: str = SERIES_ORDER,
                 chunk_days: int = DEFAULT_CHUNK_DAYS, positions: bool = False) -> DataFrame:
    """Add ``_chunk`` and ``_halo`` (and ``_pos``, the 0-based row position in the series).

    Every input row appears once with ``_halo`` false, plus once per later chunk whose
    look-back reaches it, with ``_halo`` true.  Use :func:`series_window` for windows and
    :func:`drop_halo` afterwards.
    """
    daily = daily_counts(df, key, order, chunk_days)
    info = _halo_targets(daily, key, lookback)
    if not positions:
        info = info.where(F.size("_targets") > 0).drop("_offset")
    rows = df.withColumn(_DAY, _day_number(order))
    rows = rows.join(info, [key, _DAY], "left")
    own = F.array(F.struct(F.floor(F.col(_DAY) / F.lit(chunk_days)).cast("long").alias("c"),
                           F.lit(False).alias("h")))
    copies = F.transform(F.coalesce(F.col("_targets"), F.array().cast("array<long>")),
                         lambda c: F.struct(c.alias("c"), F.lit(True).alias("h")))
    out = (rows.withColumn("_copy", F.explode(F.concat(own, copies)))
               .withColumns({CHUNK: F.col("_copy.c"), HALO: F.col("_copy.h")})
               .drop("_copy", "_targets"))
    if positions:
        w = series_window(key, order)
        out = out.withColumn(POS, F.first("_offset").over(w.rowsBetween(Window.unboundedPreceding, 0))
                             + F.row_number().over(w) - 1).drop("_offset")
    return out.drop(_DAY)


def series_window(key: str = SERIES_KEY, order: str = SERIES_ORDER) -> Window:
    """Window over one chunk of one series in time order (rows frames are relative to it)."""
    return Window.partitionBy(key, CHUNK).orderBy(order)


def trailing(n: int, key: str = SERIES_KEY, order: str = SERIES_ORDER) -> Window:
    """The current row and the ``n - 1`` rows before it in the same series."""
    return series_window(key, order).rowsBetween(-(n - 1), 0)


def drop_halo(df: DataFrame) -> DataFrame:
    """Keep each row's own copy and remove the chunking columns."""
    return df.where(~F.col(HALO)).drop(CHUNK, HALO, POS)


def carry_from_previous_chunks(chunked: DataFrame, cols: list[str], key: str = SERIES_KEY,
                               order: str = SERIES_ORDER) -> DataFrame:
    """Per (key, chunk): the last non-null value of each column in any earlier chunk.

    One row per chunk and two small windows over chunk numbers, joined back by the caller.
    """
    own = chunked.where(~F.col(HALO))
    per_chunk = own.groupBy(key, CHUNK).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_last_{c}") for c in cols])
    w = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    return per_chunk.select(key, CHUNK, *[F.last(f"_last_{c}", ignorenulls=True).over(w).alias(f"_prev_{c}")
                                          for c in cols])


def carry_from_next_chunks(chunked: DataFrame, cols: list[str], key: str = SERIES_KEY,
                           order: str = SERIES_ORDER) -> DataFrame:
    """Per (key, chunk): the first non-null value of each column in any later chunk."""
    own = chunked.where(~F.col(HALO))
    per_chunk = own.groupBy(key, CHUNK).agg(*[
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(f"_first_{c}") for c in cols])
    # Descending chunk order with a preceding frame: a following-to-end frame re-scans
    # the rest of the partition for every row.
    w = Window.partitionBy(key).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return per_chunk.select(key, CHUNK, *[F.last(f"_first_{c}", ignorenulls=True).over(w).alias(f"_next_{c}")
                                          for c in cols])


def carry_positions(chunked: DataFrame, cols: list[str], key: str = SERIES_KEY) -> DataFrame:
    """Per (key, chunk): (position, value) of the last non-null value before the chunk and the first after it."""
    own = chunked.where(~F.col(HALO))
    per_chunk = own.groupBy(key, CHUNK).agg(*[
        pick(F.struct(F.col(POS).alias("p"), F.col(c).alias("v")),
             F.when(F.col(c).isNotNull(), F.col(POS))).alias(f"_{end}_{c}")
        for c in cols for end, pick in (("first", F.min_by), ("last", F.max_by))])
    before = Window.partitionBy(key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(key).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return per_chunk.select(key, CHUNK, *[
        F.last(f"_{end}_{c}", ignorenulls=True).over(w).alias(f"_{name}_{c}")
        for c in cols for name, end, w in (("prev", "last", before), ("next", "first", after))])
