"""The model store: coefficient vectors keyed by model_id.

A model is usable for scoring when its ``beta`` has exactly one coefficient per input and no
NULL element.  Model tables are small (one row per fitted model), and every job that ships
one to all tasks checks its size first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raresignal.config import N_FEATURES
from raresignal.sources.fold_lines import DECIMAL_RE


def read_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_model_text(spark: SparkSession, path: str) -> DataFrame:
    """model_id and beta of models exported as text: a folder a model, each with one line of
    comma-separated coefficients."""
    lines = spark.read.schema("value string, model_id long").text(path)
    return lines.select("model_id", F.split("value", ",").cast("array<double>").alias("beta"))


def read_model_files(spark: SparkSession, folder: str, d: int = N_FEATURES) -> DataFrame:
    """Plain coefficient files below ``folder``, each read whole: numbers joined by commas.

    A file is named by its model_id, as in ``12.txt``, or lies in a folder ``model_id=12``. Returns
    model_id, file_path, text, n_values (0 for a blank file) and beta, which is NULL unless the file
    holds exactly ``d`` finite numbers. White space around the text and its numbers does not count.
    Spark's readers pass over files without a single byte, so these have no row.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    in_folder, in_name = F.regexp_extract("path", "model_id=([0-9]+)/", 1), F.regexp_extract("path", "([0-9]+)[^/0-9]*$", 1)
    text = F.regexp_replace(F.decode("content", "ISO-8859-1"), r"^\s+|\s+$", "")  # reads any bytes; numbers are ASCII
    fields = F.transform(F.split("text", ",", -1), lambda v: F.trim(v))
    read = files.select(
        F.when(in_folder != "", in_folder).otherwise(in_name).try_cast("long").alias("model_id"),
        F.col("path").alias("file_path"),
        text.alias("text"),
    )
    numbers = F.transform(fields, lambda v: F.when(v.rlike(DECIMAL_RE), v.cast("double")))
    finite = F.forall(numbers, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    n_values = F.when(F.col("text") == "", 0).otherwise(F.size(fields))
    return read.select("*", n_values.alias("n_values"), F.when((n_values == d) & finite, numbers).alias("beta"))


def has_width(beta: Column, d: int = N_FEATURES) -> Column:
    """beta has exactly d elements and none is NULL."""
    return (F.size(beta) == d) & ~F.exists(beta, lambda v: v.isNull())


def valid_models(models: DataFrame, d: int = N_FEATURES) -> DataFrame:
    """Rows whose beta has ``d`` elements, none NULL."""
    return models.where(F.col("beta").isNotNull() & has_width(F.col("beta"), d))


def refit_model(models: DataFrame, lam: float, d: int = N_FEATURES) -> DataFrame:
    """The stored refit model at ``lam``: the valid model with the smallest model_id among
    origin 'sweep' and held_out NULL.  One row, or none if no such model exists."""
    cands = valid_models(models, d).where(
        (F.col("origin") == "sweep") & F.col("held_out").isNull() & (F.col("lam") == F.lit(float(lam)))
    )
    return cands.orderBy("model_id").limit(1)


def model_reject_reason(d: int = N_FEATURES) -> Column:
    """First reason a model row cannot be registered, or NULL when it is accepted."""
    beta = F.col("beta")
    lam = F.col("lam")
    return (
        F.when(beta.isNull() | (F.size(beta) != d), "width")
        .when(F.exists(beta, lambda v: v.isNull()), "null_coef")
        .when(F.exists(beta, lambda v: F.isnan(v) | (F.abs(v) == F.lit(float("inf")))), "nonfinite_coef")
        .when(lam.isNull() | F.isnan(lam) | (F.abs(lam) == F.lit(float("inf"))) | (lam < 0), "bad_lam")
    )
