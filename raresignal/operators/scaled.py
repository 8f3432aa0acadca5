"""Ridge logistic models with an intercept and standardised inputs.

Each fit standardises the inputs by the means and standard deviations of its own training rows and
minimises  sum ln(1 + e^(-y (a + beta.z))) + lam ||beta||^2  over the intercept a and beta.

All fits share one table, standardised by the development rows as a whole, with a last column of
ones for the intercept.  A fit's own scale then only changes the penalty of each coefficient, so
fits on different rows still run in the same passes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raresignal.functions.logistic import feature_cols
from raresignal.operators.descent import training_table
from raresignal.operators.newton import newton_fit
from raresignal.session import release

# An input whose standard deviation is a smaller share of its mean counts as constant: doubles cannot tell.
SMALLEST_SPREAD = 1e-12


@dataclass(frozen=True)
class ScaledFit:
    intercept: float
    beta: np.ndarray
    mean: np.ndarray
    std: np.ndarray  # 0 for a constant input
    weights: np.ndarray  # the same model by the columns of the shared table


class ScaledTable:
    """``rows`` (fold, y, x1..xd) ready for fits on any of ``folds``. A context that frees its cache at the end.

    The statistics and the table each read ``rows`` once, so they should be stored.
    """

    def __init__(self, rows: DataFrame, d: int, folds: tuple[int, ...]):
        xs = feature_cols(d)
        found = rows.groupBy("fold").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("y") == 1).alias("pos"),
            *[F.avg(x).alias(f"m{x}") for x in xs],
            *[F.var_pop(x).alias(f"v{x}") for x in xs],
        )
        self._stats = {
            r["fold"]: (r["n"], r["pos"], np.array([r[f"m{x}"] for x in xs]), np.array([r[f"v{x}"] for x in xs])) for r in found.collect()
        }
        self._mean, std = self.scale(folds) if self.both_classes(folds) else (np.zeros(d), np.ones(d))
        self._unit = np.where(std > 0, std, 1.0)
        columns = [((F.col(x) - F.lit(float(m))) / F.lit(float(s))).alias(x) for x, m, s in zip(xs, self._mean, self._unit)]
        self.d = d + 1
        self.data = training_table(rows.select("fold", "y", *columns, F.lit(1.0).alias(f"x{d + 1}")), self.d)

    def __enter__(self) -> ScaledTable:
        return self

    def __exit__(self, *_) -> None:
        release(self.data)

    def both_classes(self, folds: tuple[int, ...]) -> bool:
        n, pos = (sum(self._stats[f][i] for f in folds if f in self._stats) for i in (0, 1))
        return 0 < pos < n

    def scale(self, folds: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Mean and standard deviation (n - 1) of every input over ``folds``, 0 for a constant one."""
        n, _, means, variances = (np.array(c, float) for c in zip(*(self._stats[f] for f in folds if f in self._stats)))
        mean = n @ means / n.sum()
        std = np.sqrt(n @ (variances + (means - mean) ** 2) / (n.sum() - 1))
        return mean, np.where(std > SMALLEST_SPREAD * np.abs(mean), std, 0.0)

    def fit(self, specs: dict[int, tuple[float, tuple[int, ...]]]) -> dict[int, ScaledFit]:
        """A fit for each key of ``specs`` (lam, training folds); those that lack a class are left out."""
        scales = {k: self.scale(folds) for k, (_, folds) in specs.items() if self.both_classes(folds)}
        # Rows where an input is constant leave its coefficient to the penalty alone, which makes it 0.
        ratio = {k: np.where(std > 0, std, self._unit) / self._unit for k, (_, std) in scales.items()}
        penalised = [(k, np.append(specs[k][0] * ratio[k] ** 2, 0.0), specs[k][1]) for k in scales]
        found = newton_fit(self.data.sparkSession, self.data, penalised, self.d, rel_tol=1e-12) if penalised else {}
        fits = {}
        for k, (weights, *_) in found.items():
            mean, std = scales[k]
            slopes = np.where(std > 0, weights[:-1], 0.0)
            intercept = float(weights[-1] + slopes @ ((mean - self._mean) / self._unit))
            fits[k] = ScaledFit(intercept, slopes * ratio[k], mean, std, np.append(slopes, weights[-1]))
        return fits
