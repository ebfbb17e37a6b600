"""External catalog tables over the dataset locations, queryable by name in SQL.

The tables are external: the catalog records the location, schema and reader
options, and the data stays where it is. Works with the Hive metastore and
with Spark's in-memory catalog alike.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loanbook import schemas
from loanbook.sources import files


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def register_tables(spark: SparkSession, locations: Mapping[str, str], database: str,
                    database_location: str | None = None) -> list[str]:
    """Register one external CSV table per dataset in ``database``.

    Registering again replaces the catalog entries (never the data) and leaves
    one table per name. Fails with EmptyLocationError before touching the
    catalog when a location holds no data file.
    """
    files.open_datasets(spark, locations)
    create_database(spark, database, database_location)
    names = []
    for dataset, location in locations.items():
        qualified = f"{_quote(database)}.{_quote(dataset)}"
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.catalog.createTable(f"{database}.{dataset}", path=location, source="csv",
                                  schema=schemas.schema(dataset), **schemas.CSV_OPTIONS)
        names.append(dataset)
    return names


def publish_table(spark: SparkSession, database: str, name: str, path: str,
                  schema: T.StructType | None = None) -> DataFrame:
    """Point the external parquet table ``database.name`` at the table written at ``path``.

    ``schema`` is that of the dataset ``name`` unless given.

    Readers that opened the table earlier go on reading its former files, which
    are left in place.
    """
    qualified = f"{_quote(database)}.{_quote(name)}"
    if spark.catalog.tableExists(f"{database}.{name}"):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.catalog.refreshTable(f"{database}.{name}")
    else:
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet",
                                  schema=schema or schemas.schema(name))
    return spark.table(f"{database}.{name}")


def catalog_row_counts(spark: SparkSession, database: str, tables: list[str]) -> DataFrame:
    """(dataset, row_count) counted by one SQL query on the registered table names."""
    parts = [f"SELECT '{t}' AS dataset, count(*) AS row_count FROM {_quote(database)}.{_quote(t)}"
             for t in tables]
    return spark.sql(" UNION ALL ".join(parts))
