"""Class and sample weights for rare DR events.

Class weights come from one count per (group, class): a tiny table that is joined back
to rows when a fit needs a weight column.  Quantile-bin weights need each group's
quantiles, from value counts in ranges, then one count per (group, bin).
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadflex.operators.ranks import exact_quantiles

EFFECTIVE_BETA = 0.9999
EXTREME_SHARE = 0.1
EXTREME_PENALTY = 5.0
MAX_BINS = 10
POSITIVE_DIRECTION_WEIGHT = 100.0
NEGATIVE_DIRECTION_WEIGHT = 1.0


def class_counts(df: DataFrame, label: str = "dr_flag", by: Sequence[str] = ("site",)) -> DataFrame:
    """Rows per (group, class) of labelled rows, with the group's total, class count and extremes."""
    counts = df.where(F.col(label).isNotNull()).groupBy(*by, label).agg(F.count(F.lit(1)).alias("n_rows"))
    g = Window.partitionBy(*by)
    return counts.withColumns({"_total": F.sum("n_rows").over(g), "_classes": F.count(F.lit(1)).over(g),
                               "_largest": F.max("n_rows").over(g), "_smallest": F.min("n_rows").over(g)})


def balanced_weights(df: DataFrame, label: str = "dr_flag", by: Sequence[str] = ("site",)) -> DataFrame:
    """``N / (K · n_c)`` per class, K the number of classes present."""
    c = class_counts(df, label, by)
    return c.select(*by, label, "n_rows",
                    (F.col("_total") / (F.col("_classes") * F.col("n_rows"))).cast("double").alias("weight"))


def majority_ratio_weights(df: DataFrame, label: str = "dr_flag", by: Sequence[str] = ("site",)) -> DataFrame:
    """``n_max / n_c`` per class."""
    c = class_counts(df, label, by)
    return c.select(*by, label, "n_rows", (F.col("_largest") / F.col("n_rows")).cast("double").alias("weight"))


def effective_number_weights(df: DataFrame, label: str = "dr_flag", by: Sequence[str] = ("site",),
                             beta: float = EFFECTIVE_BETA) -> DataFrame:
    """``(1-β) / (1-β^n_c)`` per class, and the same ×5 for classes under a tenth of the largest."""
    c = class_counts(df, label, by)
    w = F.lit(1.0 - beta) / (F.lit(1.0) - F.pow(F.lit(beta), F.col("n_rows")))
    extreme = F.col("n_rows") < F.lit(EXTREME_SHARE) * F.col("_largest")
    return c.select(*by, label, "n_rows", w.alias("weight"),
                    F.when(extreme, w * F.lit(EXTREME_PENALTY)).otherwise(w).alias("penalized_weight"))


def direction_weights(df: DataFrame, label: str = "dr_flag",
                      positive: float = POSITIVE_DIRECTION_WEIGHT) -> DataFrame:
    """Event rows only: ``positive`` for +1, 1 for -1 (the cascade's second stage)."""
    events = df.where(F.col(label).isNotNull() & (F.col(label) != 0))
    return events.withColumn("weight", F.when(F.col(label) == 1, F.lit(float(positive)))
                             .otherwise(F.lit(NEGATIVE_DIRECTION_WEIGHT)))


def _bin_fractions(max_bins: int) -> list[Fraction]:
    """Every i/b with 1 <= b <= max_bins, sorted: the quantile levels any group may need."""
    return sorted({Fraction(i, b) for b in range(1, max_bins + 1) for i in range(b + 1)})


def quantile_bin_weights(df: DataFrame, target: str = "dr_capacity_kw", by: Sequence[str] = ("site",),
                         max_bins: int = MAX_BINS) -> DataFrame:
    """Rarity weights: quantile bins of the target, weight ∝ 1/(bin count + 1), mean 1 over bins.

    With b = min(max_bins, distinct values), the edges are the distinct values among the
    interpolated quantiles at 0, 1/b, ..., 1.  Bins close on the left and the last one also
    holds the maximum.  A constant target gets weight 1.  Adds ``bin`` and ``weight``.
    """
    by = list(by)
    y = F.col(target)
    rows = df.where(y.isNotNull())
    levels = _bin_fractions(max_bins)
    stats = exact_quantiles(rows, by, target, levels).select(
        *by, F.least("n_distinct", F.lit(max_bins)).cast("int").alias("_b"), F.col("quantiles").alias("_q"))
    # position of level i/b in the sorted level list, as a literal lookup table
    index = {f: i for i, f in enumerate(levels)}
    lookup = F.create_map(*[v for b in range(1, max_bins + 1) for v in (
        F.lit(b), F.array(*[F.lit(index[Fraction(i, b)]) for i in range(b + 1)]))])
    edges = F.array_distinct(F.transform(F.element_at(lookup, F.col("_b")), lambda i: F.col("_q")[i]))
    stats = stats.select(*by, edges.alias("_edges"))
    if by:
        joined = rows.join(stats, by)
    else:
        # one pooled group: its single row of edges is broadcast to every row
        joined = rows.withColumn("_all", F.lit(0)).join(
            F.broadcast(stats.withColumn("_all", F.lit(0))), "_all").drop("_all")
    lower_edges = F.slice(F.col("_edges"), 1, F.greatest(F.size("_edges") - 1, F.lit(1)))
    bin_ = F.greatest(F.size(F.filter(lower_edges, lambda e: e <= y)) - 1, F.lit(0))
    binned = joined.withColumn("bin", bin_.cast("int")).withColumn("_constant", F.size("_edges") <= 1)
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("_count"))
    counts = counts.withColumn("_raw", F.lit(1.0) / (F.col("_count") + 1))
    counts = counts.withColumn("_w", F.col("_raw") / F.avg("_raw").over(Window.partitionBy(*by)))
    out = binned.join(counts.select(*by, "bin", "_w"), [*by, "bin"])
    return out.withColumn("weight", F.when(F.col("_constant"), F.lit(1.0)).otherwise(F.col("_w"))) \
              .drop("_edges", "_constant", "_w")


def resampling_plan(df: DataFrame, label: str = "dr_flag", by: Sequence[str] = ("site",),
                    max_k: int = 5) -> DataFrame:
    """Rows to add per minority class (to reach the largest class) and the neighbour count k."""
    c = class_counts(df, label, by)
    n_add = F.when(F.col(label) == 0, F.lit(0)).otherwise(F.col("_largest") - F.col("n_rows"))
    k = F.when(F.col("_smallest") == 1, F.lit(1)).otherwise(F.least(F.lit(max_k), F.col("_smallest") - 1))
    return c.select(*by, label, "n_rows", n_add.cast("long").alias("n_add"), k.cast("int").alias("k"))
