"""Fold assignment and train / validation splits.

Folds are a pure function of a seed string and a row key, so they do not depend on
partitioning, row order or reruns, and repeated deliveries of a row land in the same fold.
The hash is a 64-bit xxhash of (seed, key), reduced modulo K: every fold gets a share of
1/K up to sampling noise, and labels play no part (unstratified).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raresignal.config import DEV_FOLDS


def hashed_fold(key: Column, k: int, seed: str) -> Column:
    """Fold in 0 .. k-1 from xxhash64(seed, key); same inputs, same fold, everywhere."""
    if k < 1:
        raise ValueError("K must be at least 1")
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(k)).cast("int")


def assign_folds(df: DataFrame, key: str, k: int, seed: str, out: str = "new_fold") -> DataFrame:
    """One row per distinct key with its fold.  Projecting the key before ``distinct`` keeps
    the shuffle to one long per row; a map-side partial distinct removes repeats early."""
    return df.select(key).distinct().withColumn(out, hashed_fold(F.col(key), k, seed))


def check_held_out(held_out: int, dev_folds: tuple[int, ...] = DEV_FOLDS) -> None:
    if held_out not in dev_folds:
        raise ValueError(f"held-out fold {held_out} is not a development fold {dev_folds}")


def split_roles(df: DataFrame, held_out: int, dev_folds: tuple[int, ...] = DEV_FOLDS) -> DataFrame:
    """Development rows with role 'validate' (fold == held_out) or 'train'; other folds drop."""
    check_held_out(held_out, dev_folds)
    return df.where(F.col("fold").isin(*dev_folds)).withColumn(
        "role", F.when(F.col("fold") == held_out, "validate").otherwise("train")
    )


def training_folds(held_out: int | None, dev_folds: tuple[int, ...] = DEV_FOLDS) -> tuple[int, ...]:
    """Folds a model trains on: the development folds without the held-out one."""
    return tuple(f for f in dev_folds if f != held_out)
