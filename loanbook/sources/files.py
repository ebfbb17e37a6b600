"""The fixed CSV reader of the four loan datasets.

A location is anything Spark's file source accepts: a file, a folder, a glob
pattern with ``*``, or a list of them, on any Hadoop file system. Folders are
listed by Spark (in parallel on large trees); names starting with ``_`` or
``.`` are skipped as markers, temporary or checksum files; ``.gz`` files are
decompressed. Every reader returns a lazy DataFrame: nothing is read until an
action runs, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loanbook import schemas

Location = str | Sequence[str]


class EmptyLocationError(ValueError):
    """A dataset's location holds no data file."""

    def __init__(self, dataset: str, location: Location):
        self.dataset = dataset
        self.location = location
        super().__init__(f"dataset {dataset!r}: no data file at {_show(location)}")


def _show(location: Location) -> str:
    return location if isinstance(location, str) else ", ".join(location)


def _paths(location: Location) -> list[str]:
    return [location] if isinstance(location, str) else list(location)


def read_dataset(spark: SparkSession, dataset: str, location: Location) -> DataFrame:
    """Read ``dataset`` at ``location`` with its fixed schema and reader options.

    Fields bind by position, failed cells are null, every row is kept. Raises
    AnalysisException (PATH_NOT_FOUND) when a path does not exist.
    """
    return (spark.read.format("csv")
            .schema(schemas.schema(dataset))
            .options(**schemas.CSV_OPTIONS)
            .load(_paths(location)))


def find_dataset(spark: SparkSession, dataset: str, location: Location) -> tuple[DataFrame | None, int]:
    """``dataset`` at ``location`` and its number of data files; (None, 0) when none or missing.

    The location is listed once, when the DataFrame is made. The files are
    counted in Spark's own file index; no list of paths reaches Python, and no
    row is read.
    """
    try:
        found = read_dataset(spark, dataset, location)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None, 0
        raise
    count = len(found._jdf.inputFiles())
    return (found, count) if count else (None, 0)


def open_dataset(spark: SparkSession, dataset: str, location: Location) -> DataFrame:
    """Like :func:`read_dataset`, but fails with EmptyLocationError when no data file exists."""
    schemas.check_dataset(dataset)
    found, _ = find_dataset(spark, dataset, location)
    if found is None:
        raise EmptyLocationError(dataset, location)
    return found


def open_datasets(spark: SparkSession, locations: Mapping[str, Location]) -> dict[str, DataFrame]:
    """Open every dataset in ``locations``; one empty location fails the whole load.

    All locations are checked before any DataFrame is returned, so a failure
    happens before a single row is counted.
    """
    for dataset in locations:
        schemas.check_dataset(dataset)
    return {dataset: open_dataset(spark, dataset, location) for dataset, location in locations.items()}
