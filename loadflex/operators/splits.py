"""Exact train / validation splits without a global sort or one task per site.

"The first m of n rows in order" is decided from a small count table instead of a
``row_number`` over the whole group: rows are counted per (group, coarse key) - the
interval for time order, a hash bucket for random order - the counts are prefix-summed,
and only the rows that share the one coarse key where the cut falls are ranked.  The
result is a cut point of one row per group, broadcast to the rows, so every row is labelled
in a single map-side pass.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAIN, VALIDATION = "train", "validation"
HASH_BUCKET_BITS = 16


def first_rows(df: DataFrame, by: Sequence[str], coarse: Column, fine: Sequence[str],
               how_many: Callable[[Column], Column], group_values: DataFrame | None = None,
               keys: DataFrame | None = None) -> DataFrame:
    """Add boolean ``_first``: the row is among the first ``how_many(n)`` of its group.

    Rows are ordered by ``coarse`` then by ``fine`` columns, which together must be unique
    within a group.  ``n`` is the group's row count.  With no ``by`` the cut of the single
    group is one row and is brought to the Spark driver as literals.  ``keys`` may hold the key
    columns of the same rows, if ``df`` itself is costly to read more than once.
    """
    by = list(by)
    d = df.withColumn("_coarse", coarse)
    keyed = d if keys is None else keys.withColumn("_coarse", coarse)
    counts = keyed.groupBy(*by, "_coarse").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*by)
    running = group.orderBy("_coarse").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumns({"_cum": F.sum("_n").over(running), "_total": F.sum("_n").over(group)})
    if group_values is not None:
        counts = counts.join(group_values, by)
    counts = counts.withColumn("_k", how_many(F.col("_total")).cast("long"))
    cut = counts.where((F.col("_cum") - F.col("_n") < F.col("_k")) & (F.col("_k") <= F.col("_cum"))).select(
        *by, F.col("_coarse").alias("_cut"), (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_need"))
    fine_struct = F.struct(*[F.col(c) for c in fine])
    if by:
        at_cut = keyed.join(F.broadcast(cut), by).where(F.col("_coarse") == F.col("_cut"))
        rank = F.row_number().over(Window.partitionBy(*by).orderBy(*fine))
        last_first = (at_cut.withColumn("_rank", rank).where(F.col("_rank") == F.col("_need"))
                            .select(*by, "_cut", fine_struct.alias("_cut_fine")))
        # A row for each group: all rows stay where they are, however many a group has.
        out = d.join(F.broadcast(last_first), by, "left")
        first = F.coalesce((F.col("_coarse") < F.col("_cut"))
                           | ((F.col("_coarse") == F.col("_cut")) & (fine_struct <= F.col("_cut_fine"))),
                           F.lit(False))
        return out.withColumn("_first", first).drop("_coarse", "_cut", "_cut_fine")
    row = cut.first()
    if row is None:
        return d.withColumn("_first", F.lit(False)).drop("_coarse")
    at_cut = keyed.where(F.col("_coarse") == F.lit(row["_cut"]))
    rank = F.row_number().over(Window.orderBy(*fine))
    last = at_cut.withColumn("_rank", rank).where(F.col("_rank") == row["_need"]).select(*fine).first()
    cut_fine = F.struct(*[F.lit(last[c]).alias(c) for c in fine])
    first = (F.col("_coarse") < F.lit(row["_cut"])) | (
        (F.col("_coarse") == F.lit(row["_cut"])) & (fine_struct <= cut_fine))
    return d.withColumn("_first", first).drop("_coarse")


def split_by_time(df: DataFrame, validation_size: float = 0.2, by: Sequence[str] = ("site",),
                  ts: str = "ts", tie: Sequence[str] = ("meter_id",), keys: DataFrame | None = None) -> DataFrame:
    """Add ``split``: per group the earliest ``floor(n·(1-size))`` rows train, the rest validate.

    ``by=()`` is the pooled cut of merged training: all rows ordered by time, then ``tie``.
    ``keys`` is as in :func:`first_rows`.
    """
    if not 0.0 <= validation_size < 1.0:
        raise ValueError("validation_size must be in [0, 1)")
    keep = 1.0 - validation_size
    flagged = first_rows(df, by, F.col(ts), list(tie), lambda n: F.floor(n * F.lit(keep)), keys=keys)
    return flagged.withColumn("split", F.when(F.col("_first"), F.lit(TRAIN)).otherwise(F.lit(VALIDATION))) \
                  .drop("_first")


def random_key(seed: int, cols: Sequence[str]) -> Column:
    """A per-row pseudo-random hex string from the seed and the row key.

    It depends only on values, so the split is the same whatever the partitioning.
    """
    return F.md5(F.concat_ws("|", F.lit(str(seed)), *[F.col(c).cast("string") for c in cols]))


def split_random(df: DataFrame, validation_size: float = 0.2, seed: int = 42,
                 by: Sequence[str] = ("site",), key: Sequence[str] = ("meter_id", "ts")) -> DataFrame:
    """Add ``split``: per group exactly ``ceil(n·size)`` rows, chosen by hash order, validate."""
    if not 0.0 < validation_size < 1.0:
        raise ValueError("validation_size must be in (0, 1)")
    h = random_key(seed, [*by, *key])
    hex_digits = HASH_BUCKET_BITS // 4
    bucket = F.conv(F.substring(h, 1, hex_digits), 16, 10).cast("long")
    d = df.withColumn("_hash", h)
    flagged = first_rows(d, by, bucket, ["_hash", *key], lambda n: F.ceil(n * F.lit(validation_size)))
    return (flagged.withColumn("split", F.when(F.col("_first"), F.lit(VALIDATION)).otherwise(F.lit(TRAIN)))
                   .drop("_first", "_hash"))
