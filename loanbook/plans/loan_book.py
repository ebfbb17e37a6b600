"""The loan book kept up to date from landed files: current tables, and every past state of the repayment totals.

Both jobs start from the loaded tables, which they never change, and take in
everything that has landed. So a file that comes late takes its place by its
time of arrival, and a rerun gives the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook import schemas
from loanbook.operators.loan_master import loan_master
from loanbook.operators.snapshots import REPAYMENT_COLUMNS, latest_repayment_snapshot, merge_landed
from loanbook.plans import catalog, workspace
from loanbook.plans.header_ingest import judged_records, landed_records, rejected_records, typed_records
from loanbook.sources.profiles import Profiles
from loanbook.sources.tables import read_table

#: The id by which landed rows replace loaded ones. Credit histories have none: a borrower may have several.
REPLACED_BY = {"customers": "member_id", "loans": "loan_id", "loans_repayments": "loan_id"}


def updated_tables(loaded: Mapping[str, DataFrame], landed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Each loaded table with what has landed: rows of the same id are replaced, credit histories added."""
    tables = {name: merge_landed(loaded[name], landed[name], name, key) for name, key in REPLACED_BY.items()}
    histories = schemas.columns("loans_defaulters")
    tables["loans_defaulters"] = (loaded["loans_defaulters"].select(*histories)
                                  .unionByName(landed["loans_defaulters"].select(*histories)))
    return tables


def refresh_loan_book(spark: SparkSession, loaded: Mapping[str, DataFrame], lines: DataFrame,
                      locations: Mapping[str, str], database: str, folder: str) -> DataFrame:
    """Bring the four tables up to date in ``database`` and rebuild ``loan_master`` from them; the latter.

    Landed records are read as by :func:`loanbook.plans.header_ingest.ingest_by_header`;
    those rejected go to ``rejected_records``. ``folder`` is a new folder for this
    run's files. The catalog's tables switch to them once all are written, so a
    failed run leaves the tables of the last one.
    """
    found = landed_records(spark, lines, locations, folder)
    landed = {name: typed_records(judged_records(found.where(F.col("dataset") == name)), name) for name in schemas.DATASETS}
    tables = updated_tables(loaded, landed)
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")
    written = {name: spark.read.schema(table.schema).parquet(f"{folder}/{name}") for name, table in tables.items()}
    tables["rejected_records"] = rejected_records(judged_records(found))
    tables["loan_master"] = loan_master(written["loans"], written["customers"], written["loans_repayments"])
    for name in ("rejected_records", "loan_master"):
        tables[name].write.parquet(f"{folder}/{name}")
    catalog.create_database(spark, database, f"{folder}/database")
    return {name: catalog.publish_table(spark, database, name, f"{folder}/{name}", table.schema)
            for name, table in tables.items()}["loan_master"]


def refresh_loan_book_job(spark: SparkSession, tables_dir: str, profile: str = "PROD",
                          database: str = "loanbook_current") -> DataFrame:
    """Take in a profile's landed files and return the rebuilt clean loan table."""
    profiles = Profiles.from_table(read_table(spark, tables_dir, "env_locations"))
    return refresh_loan_book(spark, {name: read_table(spark, tables_dir, name) for name in schemas.DATASETS},
                             read_table(spark, tables_dir, "landing_lines"), profiles.locations(profile), database,
                             workspace.fresh_folder(spark, "loan-book"))


def repayment_history(repayments: DataFrame, landed: DataFrame) -> DataFrame:
    """Every state of each loan's repayment totals: the repayment columns, valid_from and valid_to.

    A loan's first state is its latest loaded row, with a null valid_from. Each
    landed row with a loan_id is a state from its file's arrival on, the last line
    of the greatest path counting among those that arrived together. A state equal
    to the one before it opens no version. valid_to is null for the current one.

    Rows that arrived together are reduced on every task before the one shuffle by loan.
    """
    first = latest_repayment_snapshot(repayments).withColumn("valid_from", F.lit(None).cast("timestamp"))
    totals = F.struct(*REPAYMENT_COLUMNS[1:])
    arrived = (landed.where(F.col("loan_id").isNotNull()).groupBy("loan_id", F.col("arrived_at").alias("valid_from"))
               .agg(F.max_by(totals, F.struct("path", "line_no")).alias("totals")))
    states = first.select("loan_id", "valid_from", totals.alias("totals")).unionByName(arrived)
    loan = Window.partitionBy("loan_id").orderBy("valid_from")
    versions = (states.withColumn("before", F.lag(F.struct("totals")).over(loan))
                .where(~F.struct("totals").eqNullSafe(F.col("before")))
                .withColumn("valid_to", F.lead("valid_from").over(loan)))
    return versions.select("loan_id", "totals.*", "valid_from", "valid_to")


def repayment_history_job(spark: SparkSession, tables_dir: str, profile: str = "PROD",
                          database: str = "loanbook_history") -> DataFrame:
    """Write a profile's repayment history as the table ``repayment_history`` of ``database``."""
    profiles = Profiles.from_table(read_table(spark, tables_dir, "env_locations"))
    name, folder = "loans_repayments", workspace.fresh_folder(spark, "repayment-history")
    found = landed_records(spark, read_table(spark, tables_dir, "landing_lines"),
                           {name: profiles.location(profile, name)}, folder)
    history = repayment_history(read_table(spark, tables_dir, name), typed_records(judged_records(found), name))
    history.write.parquet(f"{folder}/history")
    catalog.create_database(spark, database, f"{folder}/database")
    return catalog.publish_table(spark, database, "repayment_history", f"{folder}/history", history.schema)
