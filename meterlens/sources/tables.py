"""Scans of the billing tables: Parquet with declared types, and CSV with inferred ones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterlens.schemas import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a billing table from Parquet with its declared schema.

    Columns bind by name, so a file with extra columns or another column order
    still loads; the scan reads only the columns a plan later uses.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file letting the reader infer types from the whole file."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)
