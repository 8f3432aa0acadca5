"""The never-falling curve closest to 0/1 targets (isotonic regression), fitted in ranges.

Neighbouring values that fall are pooled to their common mean until none do.  The order of pooling
does not matter, so each range of the table pools its own rows first, and what remains is pooled
once more across ranges.  Each remaining step but a range's first holds a positive and has its own
fraction of positives, so n rows leave in the order of n^(2/3) steps per range at most: few enough
for one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Step = tuple[float, float, int, int]  # first and last value, rows, positives


def pool(steps: Iterable[Step], pooled: list[Step] | None = None) -> list[Step]:
    """``steps`` in order, joined to the end of ``pooled``, with falling and equal neighbours pooled."""
    pooled = [] if pooled is None else pooled
    for first, last, n, pos in steps:
        while pooled and pooled[-1][3] * n >= pos * pooled[-1][2]:
            first, _, n_before, pos_before = pooled.pop()
            n, pos = n + n_before, pos + pos_before
        pooled.append((first, last, n, pos))
    return pooled


def _pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pooled: list[Step] = []
    for batch in batches:
        at, n, pos = (batch[c].to_numpy() for c in ("at", "n", "pos"))
        if not len(at):
            continue
        # Runs without positives are equal neighbours: most rows, pooled at once.
        starts = np.flatnonzero(np.concatenate([[True], (pos[1:] > 0) | (pos[:-1] > 0)]))
        ends = np.append(starts[1:], len(at)) - 1
        steps = zip(at[starts].tolist(), at[ends].tolist(), np.add.reduceat(n, starts).tolist(), np.add.reduceat(pos, starts).tolist())
        pool(steps, pooled)
    yield pd.DataFrame(pooled, columns=["first", "last", "n", "pos"])


def rising_curve(rows: DataFrame, value: str, positive: str) -> tuple[np.ndarray, np.ndarray]:
    """Corner points (values, shares of positives) of the curve; empty without rows.

    ``positive`` is a boolean column. The curve is straight between corners and constant outside them.
    """
    counts = rows.groupBy(F.col(value).alias("at")).agg(F.count(F.lit(1)).alias("n"), F.count_if(positive).alias("pos"))
    ranges = counts.repartitionByRange("at").sortWithinPartitions("at")
    found = ranges.mapInPandas(_pool_range, "first double, last double, n long, pos long").collect()
    steps = pool(sorted(map(tuple, found)))
    corners = {at: pos / n for first, last, n, pos in steps for at in (first, last)}
    return np.array(list(corners)), np.array(list(corners.values()))


def height(curve: tuple[np.ndarray, np.ndarray], values: np.ndarray) -> np.ndarray:
    """The curve at ``values``, which never falls, not even by rounding."""
    at, share = curve
    right = np.searchsorted(at, values).clip(0, len(at) - 1)
    left = (np.searchsorted(at, values, side="right") - 1).clip(0)
    return np.clip(np.interp(values, at, share), share[np.minimum(left, right)], share[np.maximum(left, right)])
