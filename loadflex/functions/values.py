"""Value rules shared by curation and features: version tags, NaN and infinities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written forms of the current data release, after trimming and lower-casing.
CURRENT_VERSION = "v0.2"
CURRENT_VERSION_ALIASES = ("", "2", "02", "v2", "0.2", "v0.2")


def normalized_version(col: Column | str) -> Column:
    """Trim and lower-case a version tag; null and every alias of v0.2 map to ``v0.2``."""
    tag = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    return (F.when(tag.isNull() | tag.isin(*CURRENT_VERSION_ALIASES), F.lit(CURRENT_VERSION))
            .otherwise(tag))


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes SQL NULL; infinities and other values are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_infinite(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(float("inf"), float("-inf"))


def finite_or_null(col: Column | str) -> Column:
    """Keep finite values; infinities (and NaN) become NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c) | is_infinite(c), F.lit(None).cast("double")).otherwise(c)


def clip(x: Column, low: float | None, high: float | None) -> Column:
    """Clip ``x`` to [low, high]; NULL stays NULL (``greatest``/``least`` alone would not)."""
    out = x
    if low is not None:
        out = F.greatest(out, F.lit(float(low)))
    if high is not None:
        out = F.least(out, F.lit(float(high)))
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(out)
