"""How far ROC AUC and precision-recall AUC vary when the rows are drawn again.

A resample holds each row k times, with k independently Poisson distributed with mean 1.  The
areas depend only on how many negatives lie between neighbouring positives, and the copies of n
such rows add up to a Poisson number with mean n.  So each resample draws one number per gap
between positives instead of one per row, and the work grows with the positives alone.

The gaps of a group are dealt into blocks.  A first pass sums each block of each resample, running
sums over the blocks tell what lies above a block, and a second pass draws the same numbers again
and adds up the areas.  No task holds more than one block of one group.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSITIVES_PER_BLOCK = 500


def gaps(ranked: DataFrame, key: str) -> DataFrame:
    """key, above, between, p, q from ranked counts, by descending margin.

    ``above`` positives have a higher margin than the p positives and q negatives of a row, and
    ``between`` negatives lie between the two. The last row of a group may have no positives.
    """
    near = F.col("p") > 0
    return ranked.groupBy(key, (F.col("p_upto") - F.col("p")).alias("above")).agg(
        F.sum(F.when(near, 0).otherwise(F.col("q"))).alias("between"),
        F.sum("p").alias("p"),
        F.sum(F.when(near, F.col("q")).otherwise(0)).alias("q"),
    )


def _draw(rows: pd.DataFrame, key: int, block: int, resamples: int, seed: int) -> list[np.ndarray]:
    """Copies of between, p and q in each resample (a row each), the same on every call."""
    rows = rows.sort_values("above")
    rng = np.random.default_rng([seed, key % 2**63, block])
    return [rng.poisson(rows[c].to_numpy(float), (resamples, len(rows))).astype(float) for c in ("between", "p", "q")]


def resampled_areas(
    found: DataFrame,
    key: str,
    resamples: int,
    seed: int,
    store: Callable[[DataFrame], DataFrame],
    per_block: int = POSITIVES_PER_BLOCK,
) -> DataFrame:
    """key, resample, auc and pr_auc for the result of :func:`gaps`; resamples lacking a class are absent.

    ``key`` is an integer column. Reruns over the same rows give the same areas, however the rows are dealt.
    """
    blocks = store(found.withColumn("block", F.floor(F.col("above") / per_block)))

    def totals(of: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        between, p, q = _draw(rows, *map(int, of), resamples, seed)
        return pd.DataFrame(
            {key: of[0], "block": of[1], "resample": np.arange(resamples), "n_pos": p.sum(1), "n_neg": (between + q).sum(1)}
        )

    def add_up(of: tuple, rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        between, p, q = _draw(rows, *map(int, of), resamples, seed)
        above = above.sort_values("resample")
        tp = above["pos_above"].to_numpy()[:, None] + p.cumsum(1)
        fp = above["neg_above"].to_numpy()[:, None] + (between + q).cumsum(1)
        precision = tp / np.maximum(tp + fp, 1)
        earlier = tp - p + fp - q
        before = np.where(earlier > 0, (tp - p) / np.maximum(earlier, 1), precision)
        lost, area = (p * (fp - q / 2)).sum(1), (p * (precision + before) / 2).sum(1)
        return pd.DataFrame({key: of[0], "resample": above["resample"], "n_pos": p.sum(1), "n_neg": (between + q).sum(1), "lost": lost, "area": area})

    sums = store(
        blocks.groupBy(key, "block").applyInPandas(totals, f"{key} long, block long, resample int, n_pos double, n_neg double")
    )
    earlier = Window.partitionBy(key, "resample").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    above = sums.select(
        key, "block", "resample", *[F.coalesce(F.sum(f"n_{c}").over(earlier), F.lit(0.0)).alias(f"{c}_above") for c in ("pos", "neg")]
    )
    parts = blocks.groupBy(key, "block").cogroup(above.groupBy(key, "block")).applyInPandas(
        add_up, f"{key} long, resample int, n_pos double, n_neg double, lost double, area double"
    )
    whole = parts.groupBy(key, "resample").agg(*[F.sum(c).alias(c) for c in ("n_pos", "n_neg", "lost", "area")])
    return whole.where((F.col("n_pos") > 0) & (F.col("n_neg") > 0)).select(
        key, "resample", (1 - F.col("lost") / (F.col("n_pos") * F.col("n_neg"))).alias("auc"), (F.col("area") / F.col("n_pos")).alias("pr_auc")
    )
