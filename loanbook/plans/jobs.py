"""Jobs over dataset locations: open, count, preview, load by environment, ingest.

Each job plans lazy Spark reads of CSV files; row counts are computed by Spark
in one job over the union of the scans (column pruning makes a count read no
typed cells), never by collecting rows to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook import schemas
from loanbook.plans import catalog
from loanbook.sources import files
from loanbook.sources.profiles import Profiles

COUNT_SCHEMA = "dataset string, row_count bigint"


def _names(spark: SparkSession, names: Sequence[str], column: str = "dataset") -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], f"{column} string")


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(dataset, row_count) for every table, 0 for an empty one, in one Spark job."""
    labelled = [df.select(F.lit(name).alias("dataset")) for name, df in tables.items()]
    union = labelled[0]
    for part in labelled[1:]:
        union = union.unionByName(part)
    counts = union.groupBy("dataset").agg(F.count(F.lit(1)).alias("row_count"))
    return (_names(spark, list(tables)).join(counts, "dataset", "left")
            .select("dataset", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def load_all_tables(spark: SparkSession, locations: Mapping[str, str]) -> DataFrame:
    """Open all four datasets and count each one's rows.

    Fails with EmptyLocationError, naming the dataset, when any location holds
    no data file, before any row is counted.
    """
    return row_counts(spark, files.open_datasets(spark, locations))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order.

    Rows are ordered by ``order_by`` (default: every column in order), ascending
    with nulls last. Spark plans this as a per-partition top-n merged once
    (TakeOrderedAndProject), so no full sort or shuffle of the data happens.
    """
    keys = list(order_by) if order_by is not None else df.columns
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)


def preview_repayments(spark: SparkSession, location: str, n: int = 5) -> DataFrame:
    """The first ``n`` repayment rows ordered by loan_id, then each other column."""
    return preview(files.read_dataset(spark, "loans_repayments", location), n)


def preview_repayments_job(spark: SparkSession, profiles: Profiles, profile: str = "LOCAL",
                           n: int = 5) -> DataFrame:
    """Open all four datasets of ``profile`` and show ``n`` repayment rows.

    Unknown profiles and empty locations fail, even though only repayments are shown.
    """
    tables = files.open_datasets(spark, profiles.locations(profile))
    return preview(tables["loans_repayments"], n)


def load_by_environment(spark: SparkSession, profiles: Profiles, dataset: str = "loans",
                        envs: Sequence[str] = ("TEST", "PROD")) -> DataFrame:
    """All rows of ``dataset`` from each profile's location, tagged with column ``env``."""
    schemas.check_dataset(dataset)
    for env in envs:
        profiles.check_profile(env)
    parts = [files.open_dataset(spark, dataset, profiles.location(env, dataset))
             .select(F.lit(env).alias("env"), "*") for env in envs]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ingest_tables(spark: SparkSession, locations: Mapping[str, str], database: str, folder: str) -> DataFrame:
    """Write each dataset read at its location as the typed table ``database.<dataset>``.

    ``folder`` is a new folder for this run's files. The catalog's tables switch
    to them once all are written, so a rerun replaces the tables, a failed run
    leaves them as they were, and results read earlier stay readable. Former
    folders can be removed when no reader needs them. Returns
    (dataset, rows_written), counted from the written tables.
    """
    tables = files.open_datasets(spark, locations)
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")
    catalog.create_database(spark, database, f"{folder}/database")
    written = {name: catalog.publish_table(spark, database, name, f"{folder}/{name}") for name in tables}
    return row_counts(spark, written).withColumnRenamed("row_count", "rows_written")


def env_profile_row_counts(spark: SparkSession, profiles: Profiles) -> DataFrame:
    """Row counts of every (profile, dataset) entry, null where a location has no data file.

    Listing is per location (metadata); the rows of all non-empty locations are
    counted together in one Spark job.
    """
    entries = []
    scans = []
    for profile, dataset, location in profiles.pairs():
        resolved = profiles.location(profile, dataset)
        found, n_files = files.find_dataset(spark, dataset, resolved)
        entries.append((profile, dataset, location, n_files))
        if found is not None:
            scans.append(found.select(F.lit(profile).alias("profile"), F.lit(dataset).alias("dataset")))
    listing = spark.createDataFrame(entries, "profile string, dataset string, location string, files bigint")
    if not scans:
        return listing.withColumn("row_count", F.lit(None).cast("bigint"))
    union = scans[0]
    for part in scans[1:]:
        union = union.unionByName(part)
    counts = union.groupBy("profile", "dataset").agg(F.count(F.lit(1)).alias("row_count"))
    return (listing.join(counts, ["profile", "dataset"], "left")
            .select("profile", "dataset", "location", "files",
                    F.when(F.col("files") > 0, F.coalesce("row_count", F.lit(0)))
                    .cast("bigint").alias("row_count")))
