"""Shared pieces of the end-to-end jobs: table loading, prepared row sets, result writers."""

from __future__ import annotations

import datetime as _dt
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from raresignal.config import N_FEATURES
from raresignal.sources.fold_lines import accepted_rows, read_fold_lines
from raresignal.sources.models import read_models
from raresignal.sources.transactions import read_txns, scorable_rows, usable_rows
from raresignal.functions.logistic import unpack_array


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_txns(spark, table_path(data_dir, "card_txns"))


def models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_models(spark, table_path(data_dir, "models"))


def fold_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_fold_lines(spark, table_path(data_dir, "fold_lines"))


def sweep_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "sweep_runs"))


def sweep_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "sweep_log"))


def usable(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Labelled, valid transactions once per txn_id: txn_id, fold, y, keep..., x1..x29."""
    return usable_rows(txns(spark, data_dir), keep)


def scorable(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Transactions with valid inputs once per txn_id (class may be NULL)."""
    return scorable_rows(txns(spark, data_dir), keep)


def scorable_copies(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with valid inputs, repeated deliveries still present: txn_id, fold, class, the
    ``keep`` columns, x1..x29.  Copies are identical, so a job may score first and drop
    repeats afterwards, shuffling a few narrow columns instead of all 29 inputs."""
    from raresignal.sources.transactions import features_ok, model_inputs

    base = ("txn_id", "fold", "class")
    extra = [c for c in keep if c not in base]
    return txns(spark, data_dir).where(features_ok()).select(*base, *extra, *model_inputs())


def fold_file_rows(spark: SparkSession, data_dir: str, d: int = N_FEATURES) -> DataFrame:
    """Accepted fold-file lines as fold, y, x1..xd (repeated lines kept)."""
    acc = accepted_rows(fold_lines(spark, data_dir))
    return acc.select("line_id", "fold", "y", *unpack_array("features", d, "x"))


def new_model_id() -> int:
    """A fresh positive 62-bit model id."""
    return uuid.uuid4().int >> 66


MODEL_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType(), False),
        T.StructField("lam", T.DoubleType(), False),
        T.StructField("held_out", T.IntegerType(), True),
        T.StructField("beta", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("origin", T.StringType(), False),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]
)


def model_rows_frame(
    spark: SparkSession, fitted: list[tuple[float, int | None, np.ndarray]], origin: str = "sweep"
) -> DataFrame:
    """Model-store rows for fitted (lam, held_out, beta) triples, with fresh ids."""
    now = _dt.datetime.now().replace(microsecond=0)
    rows = [
        (new_model_id(), float(lam), None if h is None else int(h), [float(v) for v in beta], origin, now)
        for lam, h, beta in fitted
    ]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def pos_frame(spark: SparkSession, values: dict[str, list[float]], d: int = N_FEATURES) -> DataFrame:
    """Rows pos = 1..d with one double column per entry of ``values``."""
    names = list(values)
    schema = T.StructType(
        [T.StructField("pos", T.IntegerType(), False)]
        + [T.StructField(n, T.DoubleType(), True) for n in names]
    )
    rows = [(i + 1, *[float(values[n][i]) for n in names]) for i in range(d)]
    return spark.createDataFrame(rows, schema)


def pos_names(d: int = N_FEATURES) -> list[str]:
    from raresignal.config import FEATURE_NAMES

    return list(FEATURE_NAMES[:d])


def name_of_pos(pos: F.Column) -> F.Column:
    names = F.array(*[F.lit(n) for n in pos_names()])
    return F.element_at(names, pos)


def unpack_rows(accepted: DataFrame, d: int = N_FEATURES) -> DataFrame:
    """Typed fold-file rows (fold, y, features array) as fold, y, x1..xd."""
    return accepted.select("fold", "y", *unpack_array("features", d, "x"))
