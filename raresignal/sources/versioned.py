"""Parquet tables that are replaced as a whole, without ever being damaged.

A new state is first written to a folder of its own. Only then does one small appended row name it
as the newest version. A write that fails leaves the version before it in force.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def _newest(spark: SparkSession, path: str) -> tuple[int, str] | None:
    try:
        row = spark.read.parquet(f"{path}/versions").orderBy("version", "folder", ascending=False).first()
    except AnalysisException:
        return None
    return (row["version"], row["folder"]) if row else None


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``; None if nothing was ever stored."""
    newest = _newest(spark, path)
    return spark.read.parquet(f"{path}/{newest[1]}") if newest else None


def replace_current(table: DataFrame, path: str) -> DataFrame:
    """Store ``table``, which may be built from the current version, as the next version."""
    spark = table.sparkSession
    folder, newest = f"v-{uuid.uuid4().hex[:12]}", _newest(spark, path)
    table.write.parquet(f"{path}/{folder}")
    entry = spark.createDataFrame([((newest[0] if newest else 0) + 1, folder)], "version long, folder string")
    entry.coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return spark.read.parquet(f"{path}/{folder}")
