"""Running sums over groups of any size."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raresignal.session import materialize


def running_sums(
    rows: DataFrame,
    groups: list[str],
    order: str,
    values: list[str],
    store: Callable[[DataFrame], DataFrame] = partial(materialize, cache=False),
) -> DataFrame:
    """``rows`` with ``<value>_upto`` for each of ``values``: its sum over the rows of the same
    group up to and including this one, by ascending ``order``, which is distinct within a group.

    Rows are dealt into ranges of (group, order), so a large group spreads over many tasks. Each
    range sums its own rows and adds what lies in the group's earlier ranges. There are fewer such
    pairs of group and range than groups and ranges together, so they are broadcast. ``store``
    writes an intermediate table and reads it back.
    """
    # Finding the ranges reads the rows once more, so they are stored first.
    dealt = store(store(rows).repartitionByRange(*groups, order).withColumn("_range", F.spark_partition_id()))
    within = Window.partitionBy(*groups, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(*groups, "_range").agg(*[F.sum(v).alias(v) for v in values]).select(
        *groups, "_range", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}_before") for v in values]
    )
    summed = dealt.select("*", *[F.sum(v).over(within).alias(f"_{v}_within") for v in values])
    return summed.join(F.broadcast(offsets), [*groups, "_range"]).select(
        *rows.columns, *[(F.col(f"_{v}_before") + F.col(f"_{v}_within")).alias(f"{v}_upto") for v in values]
    )
