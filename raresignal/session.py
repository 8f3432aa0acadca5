"""Session-level helpers: the shared checkpoint folder, job output folders, materialisation."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach, so it is required.
    A local-mode session without the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
                "to cut lineage and to write their result tables"
            )
        configured = tempfile.mkdtemp(prefix="raresignal-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def job_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Folder for the tables a job writes: ``out_dir`` if given, else a fresh folder under the
    shared checkpoint folder, so that reruns never mix with earlier output."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/jobs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, *, cache: bool = True) -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a Parquet table under the shared
    checkpoint folder and reading it back (optionally cached).

    One job computes and writes the rows; lost executors then re-read their blocks from
    those files instead of re-running the scans and shuffles that built the table.  (An
    RDD checkpoint of an unpersisted frame would compute it twice: once for the action and
    once more to write the checkpoint files.)
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    out = spark.read.parquet(path)
    if cache:
        out = out.persist(StorageLevel.MEMORY_AND_DISK)
        out.count()
    return out


class Scratch:
    """Tables that a job stores on its way to a result, and deletes once nothing reads them any more.

    They lie in a new folder of their own in the shared checkpoint folder. As a context it deletes
    all of them at the end, so the result must be stored elsewhere or be a plain value by then.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
        self._stored: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame) -> DataFrame:
        path = f"{self._folder}/{len(self._stored)}"
        df.write.mode("errorifexists").parquet(path)
        self._stored.append((self._spark.read.schema(df.schema).parquet(path), path))
        return self._stored[-1][0]

    def drop(self, *frames: DataFrame) -> None:
        for stored, path in self._stored:
            if any(stored is frame for frame in frames):
                self._delete(path)

    def _delete(self, path: str) -> None:
        target = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(target, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self._delete(self._folder)


def release(*frames: DataFrame | None) -> None:
    """Drop cached blocks of frames built by :func:`materialize`."""
    for f in frames:
        if f is not None:
            f.unpersist(blocking=False)


@contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]):
    """Apply session settings for the duration of a block, then restore the old values."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
