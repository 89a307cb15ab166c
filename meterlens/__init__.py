"""Fraud analytics over utility billing data, as Spark DataFrame and Spark ML jobs."""
