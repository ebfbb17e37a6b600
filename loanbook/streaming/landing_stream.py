"""Streaming ingest of landing folders into one append-only table per dataset.

Each dataset's landing folder is a Structured Streaming file source read with
the fixed schema and reader options. Files are taken in modification-time
(arrival) order; the source's checkpointed log records every path it has
taken, so a restarted query resumes where it stopped and never takes a path
twice, also when a file arrives carrying an older timestamp than files
already taken (``maxFileAge`` is set far beyond any delivery delay). The
parquet sink commits each micro-batch through its own log, so a batch
retried after a failure is written once. Readers of the table see committed
batches only.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loanbook import schemas
from loanbook.plans import jobs

# Files older than this relative to the newest file seen would be ignored by the
# file source; a century keeps every late delivery.
MAX_FILE_AGE = "36500d"


def landing_stream(spark: SparkSession, dataset: str, folder: str, files_per_batch: int = 100) -> DataFrame:
    """Streaming DataFrame of ``dataset`` rows from files arriving in ``folder``."""
    return (spark.readStream.format("csv")
            .schema(schemas.schema(dataset))
            .options(**schemas.CSV_OPTIONS)
            .option("maxFilesPerTrigger", str(files_per_batch))
            .option("latestFirst", "false")
            .option("maxFileAge", MAX_FILE_AGE)
            .load(folder))


def start_ingest(spark: SparkSession, dataset: str, folder: str, table: str, checkpoint: str,
                 files_per_batch: int = 100, available_now: bool = True) -> StreamingQuery:
    """Start appending ``dataset`` rows from ``folder`` to the parquet table at ``table``.

    With ``available_now`` the query takes every file present, in arrival
    order and in batches of ``files_per_batch``, then stops; otherwise it runs
    continuously.
    """
    writer = (landing_stream(spark, dataset, folder, files_per_batch).writeStream
              .format("parquet")
              .outputMode("append")
              .option("path", table)
              .option("checkpointLocation", checkpoint)
              .queryName(f"ingest_{dataset}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_available(spark: SparkSession, folders: Mapping[str, str], target: str,
                     files_per_batch: int = 100) -> None:
    """Take every file now present in each dataset's folder, then stop.

    Tables go to ``<target>/tables/<dataset>`` and progress to
    ``<target>/checkpoints/<dataset>``; calling again later resumes.
    """
    running = [start_ingest(spark, dataset, folder, f"{target}/tables/{dataset}",
                            f"{target}/checkpoints/{dataset}", files_per_batch)
               for dataset, folder in folders.items()]
    for query in running:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def appended_rows(spark: SparkSession, target: str, datasets) -> DataFrame:
    """(dataset, rows_appended): rows committed to each dataset's table so far."""
    tables = {d: spark.read.schema(schemas.schema(d)).parquet(f"{target}/tables/{d}") for d in datasets}
    return jobs.row_counts(spark, tables).withColumnRenamed("row_count", "rows_appended")
