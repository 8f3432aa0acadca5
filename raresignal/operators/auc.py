"""Exact ROC AUC and precision-recall AUC per group, without a global sort.

ROC AUC is the share of (positive, negative) pairs in which the positive has the higher
margin, ties counting one half; it is NULL when a group lacks a class.  The precision-recall
area is the trapezoid area under the (recall, precision) points taken at each distinct
margin from the highest down (rows at or above it predicted positive), preceded by the point
(0, first precision).

Both areas only ask how many rows of each class lie above each positive.  So negatives need
their own margin only near a positive:

1. Margins are rounded to a few significant bits.  The cells that hold a positive are few,
   as positives are rare.
2. Class counts per group and margin, where the negatives of every other cell share the cell's
   rounded margin.  The shuffle carries these counts, not one row per distinct margin.
3. Running sums of the counts from the highest margin down, dealt by ranges of margins.

The cells only save work; the result does not depend on them.

Running areas, where each group also holds the rows of all earlier groups, take each row once
instead of once per later group.  Only the positives are looked up in every group: the classes at
and above each of them are counted group by group, and these counts are added up over the groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raresignal.operators.running import running_sums
from raresignal.session import Scratch, materialize

# Significant bits of a rounded margin: neighbours differ by a thousandth to a five-hundredth.
CELL_BITS = 10


def rounded(margin: Column, bits: int = CELL_BITS) -> Column:
    """``margin`` to the nearest number of ``bits`` significant bits, whatever its scale.

    Rounding keeps the order: a rounded margin lies among those rounded to it.  Adding and
    taking away a large multiple of the margin drops its lower bits.
    """
    large = margin * F.lit(float(2 ** (53 - bits) + 1))
    return F.when(F.abs(margin) < F.lit(2.0**900), large - (large - margin)).otherwise(margin)


def ranked_counts(
    scored: DataFrame, groups: list[str], margin: str, label: str, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """groups, p, q, p_upto, q_upto: positives and negatives at a margin, and at or above it.

    There is one row for each margin of a positive or near one, and one for each other cell.
    ``store`` writes an intermediate table and reads it back.
    """
    m = F.col(margin).cast("double")
    rows = store(scored.select(*groups, m.alias("_m"), (F.col(label) == 1).alias("_pos")))
    rows = rows.withColumn("_cell", rounded(F.col("_m")))
    # Stored, so that Spark knows its size and broadcasts it only if it is small.
    near = store(rows.where("_pos").select(*groups, "_cell").distinct()).withColumn("_near", F.lit(True))
    at = F.when(F.col("_near"), F.col("_m")).otherwise(F.col("_cell"))
    counts = rows.join(near, [*groups, "_cell"], "left").groupBy(*groups, (-at).alias("_down")).agg(
        F.count_if("_pos").alias("p"), F.count_if(~F.col("_pos")).alias("q")
    )
    return running_sums(counts, groups, "_down", ["p", "q"], store).drop("_down")


def running_ranked_counts(
    scored: DataFrame, group: str, margin: str, label: str, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """As :func:`ranked_counts`, with the rows of all groups up to and including each ``group``.

    There is one row for each group and margin of a positive, and one for each group's other rows.
    Rows that count nothing are left out.
    """
    down, positive = -F.col(margin).cast("double"), F.col(label) == 1
    rows = store(scored.select(group, down.alias("_down"), positive.alias("_pos")))
    # NULL stands for every margin without a positive.
    places = rows.select(F.when(F.col("_pos"), F.col("_down")).alias("_down")).distinct()
    looked_up = places.crossJoin(F.broadcast(rows.select(group).distinct()))
    counts = (
        rows.withColumn("_place", F.lit(False))
        .unionByName(looked_up.select(group, "_down", F.lit(None).cast("boolean").alias("_pos"), F.lit(True).alias("_place")))
        .groupBy(group, "_down")
        .agg(F.count_if("_pos").alias("p"), F.count_if(~F.col("_pos")).alias("q"), F.max("_place").alias("_place"))
    )
    sums = running_sums(counts, [group], "_down", ["p", "q"], store)
    at_places = sums.groupBy(group, F.when(F.col("_place"), F.col("_down")).alias("_at")).agg(
        F.sum("p").alias("p"), F.sum("q").alias("q"), F.max("p_upto").alias("p_upto"), F.max("q_upto").alias("q_upto")
    )
    so_far = Window.partitionBy("_at").orderBy(group)
    added = at_places.select(group, *[F.sum(c).over(so_far).alias(c) for c in ("p", "q", "p_upto", "q_upto")])
    return added.where((F.col("p") > 0) | (F.col("q") > 0))


def areas(ranked: DataFrame, groups: list[str]) -> DataFrame:
    """groups, n_pos, n_neg, auc and pr_auc from the result of :func:`ranked_counts`."""
    p, q, tp, fp = (F.col(c).cast("double") for c in ("p", "q", "p_upto", "q_upto"))
    precision = tp / (tp + fp)
    before = F.coalesce(F.try_divide(tp - p, tp - p + fp - q), precision)
    sums = ranked.groupBy(*groups).agg(
        F.sum("p").alias("n_pos"),
        F.sum("q").alias("n_neg"),
        F.sum(p * (fp - q / 2)).alias("_lost"),
        F.sum(p * (precision + before) / 2).alias("_area"),
    )
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return sums.select(
        *groups,
        "n_pos",
        "n_neg",
        F.when(both, 1 - F.col("_lost") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
        F.when(both, F.col("_area") / F.col("n_pos")).alias("pr_auc"),
    )


def exact_auc(
    scored: DataFrame, groups: list[str] | tuple[str, ...] = (), margin: str = "margin", label: str = "y", running: bool = False
) -> DataFrame:
    """Exact ROC and PR AUC of ``margin`` against ``label`` (+1 / -1) per group.

    Returns groups, n_pos, n_neg (long), auc, pr_auc (double, NULL if a class is absent).
    Groups with no rows are absent.  With ``running``, ``groups`` names one column, and each group
    also holds the rows of all earlier groups; a row whose label is NULL only names its group.
    """
    keys = list(groups) or ["_all"]
    rows = scored if groups else scored.withColumn("_all", F.lit(0))
    with Scratch(scored.sparkSession) as scratch:
        if running:
            ranked = running_ranked_counts(rows, *keys, margin, label, scratch.store)
        else:
            ranked = ranked_counts(rows, keys, margin, label, scratch.store)
        found = areas(ranked, keys)
        return materialize(found if groups else found.drop("_all"), cache=False)


def binned_auc(
    scored: DataFrame, groups: list[str] | tuple[str, ...], margin: str = "margin", label: str = "y", bits: int = CELL_BITS
) -> DataFrame:
    """Approximate ROC and PR AUC from margins rounded to ``bits`` significant bits.

    Rows only need class counts per group and rounded margin: a single aggregate whose output is
    bounded by the number of such margins, not by the number of rows.  Pairs with the same
    rounded margin count as ties, so the ROC error is at most half their share.
    """
    groups = list(groups)
    positive = F.col(label) == 1
    counts = scored.groupBy(*groups, (-rounded(F.col(margin), bits)).alias("_down")).agg(
        F.count_if(positive).alias("p"), F.count_if(~positive).alias("q")
    )
    with Scratch(scored.sparkSession) as scratch:
        return materialize(areas(running_sums(counts, groups, "_down", ["p", "q"], scratch.store), groups), cache=False)
