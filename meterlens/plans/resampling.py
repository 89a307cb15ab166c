"""Samples, hold-out splits, folds and rebalanced training sets of labelled clients
and invoices. Every draw is a seeded hash rank: exact in size and identical for
the same data and seed however the data is partitioned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlens.operators import sampling
from meterlens.operators.cleaning import unique_rows
from meterlens.sources.tables import read_table

# Seed of the project's repeatable draws.
DEFAULT_SEED = 42


def labelled_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "client_train").select("client_id", "target")


def labelled_invoices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct invoices of register clients, each with its client's label."""
    inv = unique_rows(read_table(spark, sf_dir, "invoice_train"), ["invoice_id", "client_id"])
    return inv.join(labelled_clients(spark, sf_dir), "client_id", "inner").select("invoice_id", "client_id", "target")


def sample_exact(spark: SparkSession, sf_dir: str, n: int = 10000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``min(n, population)`` labelled invoice rows without replacement."""
    return sampling.sample_exact(labelled_invoices(spark, sf_dir), n, seed, ["invoice_id"])


def sample_balanced(spark: SparkSession, sf_dir: str, n: int = 10000, seed: int = DEFAULT_SEED) -> DataFrame:
    """``min(n // 2, class size)`` labelled invoice rows of each class."""
    return sampling.sample_per_class(labelled_invoices(spark, sf_dir), n // 2, seed, ["invoice_id"])


def split_random(spark: SparkSession, sf_dir: str, test_share: float = 0.3, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.split_random(labelled_clients(spark, sf_dir), test_share, seed, ["client_id"])


def split_stratified(spark: SparkSession, sf_dir: str, test_share: float = 0.3, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.split_stratified(labelled_clients(spark, sf_dir), test_share, seed, ["client_id"])


def split_three_way(spark: SparkSession, sf_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.split_three_way(labelled_clients(spark, sf_dir), seed, ["client_id"])


def stratified_folds(spark: SparkSession, sf_dir: str, k: int = 5, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.stratified_folds(labelled_clients(spark, sf_dir), k, seed, ["client_id"])


def oversample(spark: SparkSession, sf_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.oversample(labelled_clients(spark, sf_dir), seed, ["client_id"]).select("client_id", "target", "copy")


def undersample(spark: SparkSession, sf_dir: str, ratio: float = 0.3, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.undersample(labelled_clients(spark, sf_dir), ratio, seed, ["client_id"])


def class_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Balanced training weights: each class's weights sum to half the client count."""
    return sampling.balanced_weights(labelled_clients(spark, sf_dir))


CLASS_WEIGHTS_SQL = """
WITH n AS (SELECT count(*) AS total FROM client_train), k AS (SELECT target, count(*) AS nc FROM client_train GROUP BY target)
SELECT c.client_id, c.target, n.total / (2.0 * k.nc) AS weight FROM client_train c JOIN k ON k.target = c.target, n
"""
