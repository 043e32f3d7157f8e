"""Power transforms that make a skewed positive column nearly symmetric.

The best power maximises a likelihood that no built-in aggregate gives. It
depends only on how the logarithms are spread, so each task keeps them in
narrow bins with their first three moments. Such states merge by addition,
and from the merged one the likelihood follows to about ten digits for any power.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

WIDTH = 0.01


class BestPower:
    """A column statistic for :func:`.table.apply_columns`: the power in ``[low, high]``
    with the largest normal likelihood; None below two distinct positive values."""

    def __init__(self, low: float = -2.0, high: float = 2.0) -> None:
        self.low, self.high = low, high

    def add(self, values: np.ndarray) -> dict[str, np.ndarray]:
        """The state of one batch: counts and moments of the logarithms by bin."""
        logs = np.log(values[(values > 0) & (values < np.inf)])
        bins, at = np.unique(np.floor(logs / WIDTH).astype(np.int64), return_inverse=True)
        off = logs - (bins[at] + 0.5) * WIDTH
        ends = [logs.min(), -logs.max()] if len(logs) else [np.inf, np.inf]
        return {"bins": bins, "sums": np.stack([np.bincount(at, off ** p, len(bins)) for p in range(4)]), "ends": np.array(ends)}

    def merge(self, a: dict, b: dict) -> dict:
        """The state of both states' values together."""
        bins, at = np.unique(np.concatenate([a["bins"], b["bins"]]), return_inverse=True)
        sums = np.stack([np.bincount(at, s, len(bins)) for s in np.concatenate([a["sums"], b["sums"]], axis=1)])
        return {"bins": bins, "sums": sums, "ends": np.minimum(a["ends"], b["ends"])}

    def finish(self, state: dict) -> float | None:
        """The best power, by a grid and then finer ones around its best point."""
        if not len(state["bins"]) or state["ends"][0] >= -state["ends"][1]:
            return None
        powers = np.linspace(self.low, self.high, 401)
        while True:
            best = int(np.argmin([_log_spread(state, k) for k in powers]))
            step = powers[1] - powers[0]
            if step < 1e-5:
                return float(powers[best])
            powers = np.linspace(max(self.low, powers[best] - step), min(self.high, powers[best] + step), 21)


def _log_spread(state: dict, k: float) -> float:
    """The logarithm of the variance of ``(x**k - 1) / k``, with x scaled to a geometric
    mean of 1; the likelihood is largest where this is smallest."""
    n, d1, d2, d3 = state["sums"]
    center = (state["bins"] + 0.5) * WIDTH
    log = center - (n @ center + d1.sum()) / n.sum()
    value = np.expm1(k * log) / k if k else log
    slope = np.exp(k * log)
    # Taylor series around each bin's centre, of the value and of its square.
    mean = (n @ value + d1 @ slope + d2 @ (k * slope) / 2 + d3 @ (k * k * slope) / 6) / n.sum()
    value = value - mean
    square = n @ value ** 2 + d1 @ (2 * value * slope) + d2 @ (slope ** 2 + value * k * slope) \
        + d3 @ (6 * k * slope ** 2 + 2 * value * k * k * slope) / 6
    return float(np.log(max(square / n.sum(), 1e-300))) if np.isfinite(square) else np.inf


def power_of(x: Column, k: float | None) -> Column:
    """``(x**k - 1) / k``, or the logarithm for 0, of positive values; others give
    null. Without a power, values are only shifted, as with 1."""
    k = 1.0 if k is None else k
    log = F.log(x.cast("double"))
    value = log if k == 0 else F.expm1(F.lit(k) * log) / F.lit(k)
    return F.when((x > 0) & ~F.isnan(x.cast("double")), value)
