"""Batch readers of the stored tables under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyledger.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def route_current(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "route_current")


def route_audit(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "route_audit")


def revision_info(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "revision_info")


def route_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "route_batches")


def route_removals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "route_removals")
