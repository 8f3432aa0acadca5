"""Threshold statistics: confusion counts, recall / precision / FPR and the 100-point curve.

A row is predicted positive when its score is strictly above the threshold.  The curve
uses thresholds ``tau_i = i * 0.01`` (double arithmetic), i = 0 .. 99.  Instead of one pass
per threshold, each scored row is put in a bucket: the number of grid thresholds strictly
below its score.  A row is then positive at threshold i exactly when its bucket exceeds i,
so one two-phase aggregate of (group, bucket) class counts, at most 101 rows per group,
gives every point of the curve through a running sum over the buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raresignal.config import CURVE_POINTS


def tau_of(i: int) -> float:
    return i * 0.01


def grid_bucket(score: Column, n_points: int = CURVE_POINTS) -> Column:
    """Number of i in 0 .. n_points-1 with i * 0.01 < score, without a loop over the grid.

    ``floor(score * 100) + 1`` is the count up to rounding; one comparison on each side
    with the exact grid values corrects it.
    """
    est = F.least(F.greatest(F.floor(score * F.lit(100.0)) + 1, F.lit(0)), F.lit(n_points)).cast("int")
    down = (est > 0) & ((est - 1).cast("double") * F.lit(0.01) >= score)
    up = (est < n_points) & (est.cast("double") * F.lit(0.01) < score)
    return (F.when(down, est - 1).when(up, est + 1).otherwise(est)).cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def rates(tp: Column, fp: Column, tn: Column, fn: Column) -> list[Column]:
    return [
        safe_ratio(tp, tp + fn).alias("recall"),
        safe_ratio(tp, tp + fp).alias("precision"),
        safe_ratio(fp, fp + tn).alias("fpr"),
    ]


def _count(c: Column) -> Column:
    return F.sum(F.when(c, 1).otherwise(0)).cast("long")


def confusion_counts(scored: DataFrame, groups: list[str], tau: float, score: str = "score", label: str = "y") -> DataFrame:
    """tp, fp, tn, fn per group at one threshold (positive iff score > tau)."""
    pos = F.col(score) > F.lit(float(tau))
    y = F.col(label) == 1
    return scored.groupBy(*groups).agg(
        _count(pos & y).alias("tp"),
        _count(pos & ~y).alias("fp"),
        _count(~pos & ~y).alias("tn"),
        _count(~pos & y).alias("fn"),
    )


def curve_points(
    scored: DataFrame,
    keys: DataFrame,
    key: str = "model_id",
    score: str = "score",
    label: str = "y",
    n_points: int = CURVE_POINTS,
) -> DataFrame:
    """tp, fp, tn, fn, recall, precision, fpr at every grid threshold for every key.

    ``keys`` lists the groups to report (column ``key``), so a group with no scored rows
    still gets its rows of zero counts.  Rows: key, tau_idx, tau, tp, fp, tn, fn, rates.
    """
    y = F.col(label) == 1
    hist = scored.groupBy(key, grid_bucket(F.col(score), n_points).alias("tau_idx")).agg(
        _count(y).alias("_p"), _count(~y).alias("_n")
    )
    grid = keys.select(key).distinct().select(key, F.explode(F.sequence(F.lit(0), F.lit(n_points))).alias("tau_idx"))
    per = grid.join(hist, [key, "tau_idx"], "left").fillna(0, ["_p", "_n"])
    upto = Window.partitionBy(key).orderBy("tau_idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(key)
    # Rows with bucket <= i are negative at threshold i; bucket n_points only adds to totals.
    cum = per.select(
        key,
        "tau_idx",
        F.sum("_p").over(upto).alias("fn"),
        F.sum("_n").over(upto).alias("tn"),
        F.sum("_p").over(whole).alias("_tp_all"),
        F.sum("_n").over(whole).alias("_tn_all"),
    ).where(F.col("tau_idx") < n_points)
    out = cum.select(
        key,
        F.col("tau_idx").cast("int").alias("tau_idx"),
        (F.col("tau_idx").cast("double") * F.lit(0.01)).alias("tau"),
        (F.col("_tp_all") - F.col("fn")).cast("long").alias("tp"),
        (F.col("_tn_all") - F.col("tn")).cast("long").alias("fp"),
        F.col("tn").cast("long").alias("tn"),
        F.col("fn").cast("long").alias("fn"),
    )
    return out.select("*", *rates(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")))
