"""Repayment merges, parse-failure counts and the default model against independent checks.

The merge is checked against the merge rules applied in plain Python to the
same landed rows; parse failures against the file reader itself, reading each
landed file once typed and once as text; the default model by its held-out
area under the ROC curve.
"""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from conftest import  rows_of
from loanbook import schemas
from loanbook.operators import  snapshots
from loanbook.sources.profiles import Profiles
from loanbook.sources.tables import read_table

REPAY = schemas.columns("loans_repayments")


def _prod_location(spark, tables: str, dataset: str) -> str:
    return Profiles.from_table(read_table(spark, tables, "env_locations")).location("PROD", dataset)


def brute_force_merge(existing: list[tuple], landed: list[dict]) -> list[tuple]:
    """Existing rows whose loan_id is null or not landed, plus each landed loan_id's latest row."""
    winners: dict[int, tuple] = {}
    for row in landed:
        if row["loan_id"] is None:
            continue
        rank = (row["arrived_at"], row["path"], row["line_no"])
        if row["loan_id"] not in winners or rank > winners[row["loan_id"]][0]:
            winners[row["loan_id"]] = (rank, tuple(row[c] for c in REPAY))
    kept = [r for r in existing if r[0] is None or r[0] not in winners]
    return kept + [w for _, w in winners.values()]


def test_upsert_keeps_unlanded_repeats_and_null_ids(spark, scratch):
    # Made-up repayment rows and landed lines for the test.
    existing = spark.createDataFrame(
        [(1, 1.0, 1.0, 0.0, 2.0, 2.0, "Jan-2016", None),
         (1, 1.5, 1.0, 0.0, 2.5, 2.5, "Feb-2016", None),
         (2, 5.0, 1.0, 0.0, 6.0, 6.0, "Jan-2016", None),
         (2, 5.0, 1.0, 0.0, 6.0, 6.0, "Jan-2016", None),
         (None, 9.0, 1.0, 0.0, 9.0, 9.0, None, None)],
        schemas.schema("loans_repayments"))
    header = schemas.header("loans_repayments")
    rows = [("landing/r/a.csv", 1, header, "2024-01-01"),
            ("landing/r/a.csv", 2, "1,10,1,0,11,11,Mar-2016,", "2024-01-01"),
            ("landing/r/a.csv", 3, "3,30,1,0,31,31,Mar-2016,", "2024-01-01"),
            ("landing/r/b.csv", 1, header, "2024-02-01"),
            ("landing/r/b.csv", 2, "1,12,1,0,13,13,Apr-2016,", "2024-02-01"),
            ("landing/r/b.csv", 3, ",99,1,0,99,99,Apr-2016,", "2024-02-01")]
    lines = (spark.createDataFrame(rows, "path string, line_no bigint, text string, day string")
             .select("path", "line_no", "text", F.to_timestamp("day").alias("arrived_at")))
    merged = snapshots.upsert_repayments(spark, existing, lines, "landing/r/",
                                         tempfile.mkdtemp(prefix="upsert-", dir=scratch))
    got = sorted(rows_of(merged.select("loan_id", "total_rec_prncp")), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert got == [(1, 12.0), (2, 5.0), (2, 5.0), (3, 30.0), (None, 9.0)]


def _write_file(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "\n".join(lines).encode("utf-8")
    opener = gzip.open if path.endswith(".gz") else open
    with opener(path, "wb") as fh:
        fh.write(data)


def _is_blank(text: str) -> bool:
    return all(ord(ch) <= 0x20 for ch in text)
