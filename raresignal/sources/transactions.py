"""The card-transaction export: reading, deduplicating and validating rows.

Repeated deliveries of a transaction are exact copies of the whole row, so one row per
``txn_id`` is kept.  Validity never differs between copies, so filters run before the
deduplicating shuffle and shrink it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_FEATURES: tuple[str, ...] = tuple(f"v{i}" for i in range(1, 29))


def read_txns(spark: SparkSession, path: str) -> DataFrame:
    """Read the transaction export (Parquet)."""
    return spark.read.parquet(path)


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def features_ok(prefix_cols: tuple[str, ...] = RAW_FEATURES) -> Column:
    """All of v1..v28 and amount are non-NULL and finite."""
    return reduce(lambda a, b: a & b, [_finite(F.col(c)) for c in (*prefix_cols, "amount")])


def once_per_txn(df: DataFrame) -> DataFrame:
    """One row per txn_id; copies are identical, so any copy may stand for the rest."""
    return df.dropDuplicates(["txn_id"])


def model_inputs(prefix: str = "x") -> list[Column]:
    """x = [v1, ..., v28, amount / 100] as columns ``x1 .. x29``."""
    cols = [F.col(c).cast("double").alias(f"{prefix}{i}") for i, c in enumerate(RAW_FEATURES, 1)]
    cols.append((F.col("amount") / F.lit(100.0)).alias(f"{prefix}{len(RAW_FEATURES) + 1}"))
    return cols


def scorable_rows(txns: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Transactions that can be scored: once per txn_id, features and amount finite.

    Columns: txn_id, fold, class, the ``keep`` columns, then x1 .. x29.
    """
    base = ("txn_id", "fold", "class")
    extra = [c for c in keep if c not in base]
    return once_per_txn(
        txns.where(features_ok()).select(*base, *extra, *model_inputs())
    )


def usable_rows(txns: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Labelled transactions usable for training and evaluation.

    Once per txn_id, class and all inputs non-NULL and finite.  Columns: txn_id, fold, y
    (+1 for class 1, else -1), the ``keep`` columns, then x1 .. x29.
    """
    extra = [c for c in keep if c not in ("txn_id", "fold", "y")]
    filtered = txns.where(features_ok() & F.col("class").isNotNull())
    return once_per_txn(
        filtered.select(
            "txn_id",
            "fold",
            F.when(F.col("class") == 1, F.lit(1)).otherwise(F.lit(-1)).cast("int").alias("y"),
            *extra,
            *model_inputs(),
        )
    )


def failure_reason() -> Column:
    """First failed check of a transaction, or NULL when it is usable."""
    feats = [F.col(c) for c in RAW_FEATURES]
    any_null = reduce(lambda a, b: a | b, [c.isNull() for c in feats])
    any_nonfinite = reduce(
        lambda a, b: a | b, [F.isnan(c) | (F.abs(c) == F.lit(float("inf"))) for c in feats]
    )
    amt = F.col("amount")
    return (
        F.when(any_null, "null_feature")
        .when(any_nonfinite, "nonfinite_feature")
        .when(amt.isNull(), "null_amount")
        .when(F.isnan(amt) | (F.abs(amt) == F.lit(float("inf"))), "nonfinite_amount")
        .when(F.col("class").isNull(), "null_class")
    )
