"""Where jobs write their tables and state.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(read from the session), so every executor and a restarted driver see the same
files. Each run takes a fresh, uniquely named subfolder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; fails when it is not set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/loanbook/{name}-{uuid.uuid4().hex}"


def written_once(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a fresh folder and read back, so that several uses compute them once."""
    folder = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
