"""Statistics over the last n rows of a series, for all rows of a chunk at once.

The functions take the values of consecutive rows in time order, with NaN for missing ones, and
return one value a row, NaN where there is none.  Frames are cut off at the first row given.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

#: Rows whose frames are looked at together; bounds the memory of dense series.
SLICE_ROWS = 4096


def lag(x: np.ndarray, n: int) -> np.ndarray:
    return np.concatenate([np.full(min(n, len(x)), np.nan), x[:-n]])


def _frames(x: np.ndarray, n: int):
    """The n values that end at each row, in slices; earlier than the first row is NaN."""
    frames = sliding_window_view(np.concatenate([np.full(n - 1, np.nan), x]), n)
    for at in range(0, len(x), SLICE_ROWS):
        yield slice(at, at + SLICE_ROWS), frames[at:at + SLICE_ROWS]


def _deviations(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number and mean of each frame's values, and their deviations from it, 0 where missing."""
    known = ~np.isnan(values)
    count = known.sum(axis=1)
    mean = np.where(known, values, 0.0).sum(axis=1) / np.where(count, count, np.nan)
    return count, mean, np.where(known, values - mean[:, None], 0.0)


def statistics(x: np.ndarray, n: int) -> dict[str, np.ndarray]:
    """Mean, sample standard deviation (from two values on), minimum and maximum."""
    out = {s: np.full(len(x), np.nan) for s in ("mean", "std", "min", "max")}
    for rows, values in _frames(x, n):
        count, out["mean"][rows], off = _deviations(values)
        low, high = np.fmin.reduce(values, axis=1), np.fmax.reduce(values, axis=1)
        spread = np.sqrt(np.einsum("ij,ij->i", off, off) / np.where(count > 1, count - 1, np.nan))
        out["std"][rows] = np.where((count > 1) & (low == high), 0.0, spread)
        out["min"][rows], out["max"][rows] = low, high
    return out


def known_values(x: np.ndarray, n: int) -> np.ndarray:
    """How many values each frame has."""
    count = np.cumsum(~np.isnan(x))
    count[n:] -= count[:-n].copy()
    return count


def long_mean(x: np.ndarray, n: int) -> np.ndarray:
    """The mean by running sums, whose work does not grow with n."""
    known = ~np.isnan(x)
    total, count = (np.cumsum(v) for v in (np.where(known, x, 0.0), known))
    for sums in (total, count):
        sums[n:] -= sums[:-n].copy()
    return total / np.where(count, count, np.nan)


def share_at_or_above(x: np.ndarray, n: int) -> np.ndarray:
    """Share of a frame's rows, missing values included, that reach the row's own value: 0 where
    that is missing, NaN where all are."""
    out = np.full(len(x), np.nan)
    for rows, values in _frames(x, n):
        own, size = x[rows], np.minimum(np.arange(len(x))[rows] + 1, n)
        out[rows] = np.where(np.isnan(values).all(axis=1), np.nan, (values >= own[:, None]).sum(axis=1) / size)
    return out


def correlation(x: np.ndarray, y: np.ndarray, n: int, least: int) -> np.ndarray:
    """Pearson correlation of complete pairs; NaN under ``least`` pairs or where a side is constant."""
    missing, out = np.isnan(x) | np.isnan(y), np.full(len(x), np.nan)
    for (rows, a), (_, b) in zip(*(_frames(np.where(missing, np.nan, v), n) for v in (x, y))):
        flat = [np.fmin.reduce(v, axis=1) == np.fmax.reduce(v, axis=1) for v in (a, b)]
        (count, _, a), (_, _, b) = _deviations(a), _deviations(b)
        both, first, second = (np.einsum("ij,ij->i", *p) for p in ((a, b), (a, a), (b, b)))
        out[rows] = np.where(flat[0] | flat[1] | (count < least), np.nan, np.clip(both / (np.sqrt(first) * np.sqrt(second)), -1, 1))
    return out


def filled(x: np.ndarray, before: float) -> np.ndarray:
    """Missing values replaced by the last one before them, at first by ``before``."""
    x = np.concatenate([[before], x])
    return x[np.maximum.accumulate(np.where(np.isnan(x), 0, np.arange(len(x))))][1:]
