"""Loaded tables: the typed parquet tables a lender keeps per dataset.

A tables folder holds one parquet table per name (``<folder>/<name>.parquet``),
as written by the ingest jobs. Readers are lazy, so Catalyst prunes columns
and pushes filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` in ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
