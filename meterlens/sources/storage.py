"""Where jobs write their tables, models and checkpoints.

Jobs write under the shared folder named by the session's ``spark.checkpoint.dir``,
which every executor can reach. Only a local-mode session without that setting
gets a fresh private folder, so laptop runs work without configuration while a
cluster never falls back to machine-local disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output, taken from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterlens-"))
    return sc.getCheckpointDir()


def output_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared output folder, such as ``tables/client_features_mean``."""
    root = spark.conf.get("meterlens.output.dir", None) or os.path.join(
        shared_dir(spark), "meterlens"
    )
    return os.path.join(root, *parts)


def folder_key(folder: str) -> str:
    """A short name for a table folder, so that what was fitted on it is kept apart."""
    return hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever storage ``path`` names."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose tables Spark has written to the end, in order of name."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(pattern, "_SUCCESS"))
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return [status.getPath().getParent().toString() for status in found]


def load_saved(spark: SparkSession, path: str) -> PipelineModel | None:
    """The model saved at ``path``, or None if there is none; a damaged model fails."""
    return PipelineModel.load(path) if path_exists(spark, path) else None


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing any earlier table, and read it back.

    Reading the written table back cuts the lineage, so later actions on the
    result do not recompute the job.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header, replacing any earlier file set."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return df.sparkSession.read.option("header", True).schema(df.schema).csv(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
