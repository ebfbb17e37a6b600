"""Cutting the lineage of intermediate results.

Results that several later jobs read are written once to the folder the
cluster names in ``spark.checkpoint.dir``, which every executor shares, so a
lost executor never forces the whole plan to run again.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame


def _shared_folder(df: DataFrame) -> str:
    """The context's checkpoint folder.

    A session without one (a local one) gets a fresh temporary folder; on a
    cluster the setting is required.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        shared = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not shared and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="loanbook-llm-"))
    return context.getCheckpointDir()


def materialise(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from a checkpoint."""
    _shared_folder(df)
    return df.checkpoint()


def materialise_table(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet and read back, for results of repeated rounds.

    A checkpoint keeps the plan's size estimate, which joins multiply round by
    round without end; a table has its own size.
    """
    path = f"{_shared_folder(df)}/{uuid.uuid4().hex}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
