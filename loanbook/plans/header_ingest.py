"""Ingest that puts every landed value in the column its file's header names.

The fixed reader binds fields by position and reads line by line, so files with
reordered columns land in the wrong ones, records with a quoted line break fall
apart and numbers such as ``$1,234.00`` are lost. This ingest reads whole
records, binds them by each file's own header, accepts formatted numbers and
takes every delivery once. What it can't place is kept apart with its file and
line number.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook import schemas
from loanbook.functions import csv_line, csv_record
from loanbook.operators.deliveries import resent_files
from loanbook.operators.hot_keys import join_spread
from loanbook.plans import catalog, workspace
from loanbook.sources import landing
from loanbook.sources.landed_records import records
from loanbook.sources.profiles import Profiles
from loanbook.sources.tables import read_table


def delivered_lines(lines: DataFrame, locations: Mapping[str, str]) -> DataFrame:
    """dataset, path, arrived_at, line_no and text of the data files at the locations, without repeated deliveries."""
    dataset = F.coalesce(*(F.when(landing.under(F.col("path"), location), name)
                           for name, location in locations.items()))
    data = (lines.where(csv_line.is_data_file(F.col("path")))
            .select(dataset.alias("dataset"), "path", "arrived_at", "line_no", "text").where(F.col("dataset").isNotNull()))
    return data.join(resent_files(lines).select("path"), "path", "left_anti")


def judged_records(found: DataFrame) -> DataFrame:
    """Records below their file's header: dataset, path, arrived_at, line_no, text, fields, header and why they are rejected.

    ``reason`` is null for accepted records, ``header`` where the header is
    repeated, ``field_count`` where the number of fields differs from the header's,
    and ``too_long`` for records whose text was not kept.
    """
    headers = (found.groupBy("path")
               .agg(F.min("line_no").alias("header_line"), F.min_by("text", "line_no").alias("header_text"))
               .select("path", "header_line", csv_record.fields(F.col("header_text")).alias("header")))
    reason = (F.when(F.col("text").isNull(), "too_long")
              .when(F.col("fields") == F.col("header"), "header")
              .when(F.coalesce(F.size("fields") != F.size("header"), F.lit(True)), "field_count"))
    return (join_spread(found, headers, "path").where(F.col("line_no") > F.col("header_line"))
            .withColumn("fields", csv_record.fields(F.col("text")))
            .select("dataset", "path", "arrived_at", "line_no", "text", "fields", "header", reason.alias("reason")))


def typed_records(judged: DataFrame, dataset: str) -> DataFrame:
    """path, arrived_at, line_no and the typed columns of a dataset's accepted records. Columns no header names are null."""
    cells = {name: F.get("fields", (F.array_position("header", F.lit(name)) - 1).cast("int"))
             for name in schemas.columns(dataset)}
    return (judged.where((F.col("dataset") == dataset) & F.col("reason").isNull())
            .select("path", "arrived_at", "line_no", csv_record.typed_columns(cells, dataset).alias("row"))
            .select("path", "arrived_at", "line_no", "row.*"))


def rejected_records(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select("dataset", "path", "line_no", "reason", "text")


def landed_records(spark: SparkSession, lines: DataFrame, locations: Mapping[str, str], folder: str) -> DataFrame:
    """The records of :func:`delivered_lines`, put together once and written below ``folder``."""
    found = records(delivered_lines(lines, locations))
    found.write.partitionBy("dataset").parquet(f"{folder}/records")
    return spark.read.schema(found.schema).parquet(f"{folder}/records")


def ingest_by_header(spark: SparkSession, lines: DataFrame, locations: Mapping[str, str], database: str,
                     folder: str) -> dict[str, DataFrame]:
    """Write the typed table ``database.<dataset>`` of each location, and ``database.rejected_records``.

    Each typed table has the path and first line of every record before its
    columns; repeats are kept. ``folder`` is a new folder for this run's files. The
    catalog's tables switch to them once all are written, so a rerun replaces the
    tables and a failed run leaves them as they were.
    """
    found = landed_records(spark, lines, locations, folder)
    tables = {name: typed_records(judged_records(found.where(F.col("dataset") == name)), name).drop("arrived_at")
              for name in locations}
    tables["rejected_records"] = rejected_records(judged_records(found))
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    catalog.create_database(spark, database, f"{folder}/database")
    return {name: catalog.publish_table(spark, database, name, f"{folder}/{name}", table.schema)
            for name, table in tables.items()}


def ingest_by_header_job(spark: SparkSession, tables_dir: str, profile: str = "PROD",
                         database: str = "loanbook_by_header") -> DataFrame:
    """Ingest a profile's landed files and return the loans table."""
    profiles = Profiles.from_table(read_table(spark, tables_dir, "env_locations"))
    return ingest_by_header(spark, read_table(spark, tables_dir, "landing_lines"), profiles.locations(profile),
                            database, workspace.fresh_folder(spark, "ingest-by-header"))["loans"]
