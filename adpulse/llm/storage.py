"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.session import written

__all__ = ["read_table", "written"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
