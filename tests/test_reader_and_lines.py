"""The fixed CSV reader and the line-level parser agree, and both keep the reader's quirks.

Every test writes its own small CSV files into a fresh scratch folder. The
rows are made up for the test, including the damaged ones: reordered headers,
cells that fail their type, short and long rows, blank lines, quotes.
"""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import rows_of
from loanbook import schemas
from loanbook.plans import jobs
from loanbook.sources import files

LOANS_HEADER = schemas.header("loans")
REPAY_HEADER = schemas.header("loans_repayments")

# Made-up loan lines covering the reader's edge cases.
ODD_LOAN_LINES = [
    '1,m1,1000,1000,36 months,10.5,32.1,Jan-2015,Fully Paid,car,plain title',
    '2,m2,2000,2000,60 months,12.0,44.4,Feb-2015,Charged Off,debt,"with, comma"',
    '3,m3,3000,3000,36 months,9.9,11.1,Mar-2015,Current,home,"escaped \\" quote"',
    '4,m4,4000,4000,36 months,8.0,12.2,Apr-2015,Current,home,"doubled "" quote"',
    '5,,,,,,,,,,',
    '6,m6,1e3,NaN,36 months,Inf,-0.5,May-2015,Current,car,""',
    '7.0,m7,$100,1,000,36 months,5%,1,Jun-2015,Current,car,bad values',
    ' 8,m8, 80 ,80,36 months,1,1,Jul-2015,Current,car, spaced ',
    '99999999999,m9,1,1,36 months,1,1,Aug-2015,Current,car,overflow id',
    '10,m10,1,1',
    '11,m11,1,1,36 months,1,1,Sep-2015,Current,car,title,extra,fields',
    '',
    '   ',
    LOANS_HEADER,
    '12,null,n/a,1,36 months,1,1,Oct-2015,Current,car,null',
    '13,m13,1,1,36 months,1,1,Nov-2015,Current,car,"open quote, runs on',
]


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="loanbook-files-", dir="/tmp")


def _write(path: str, lines: list[str], compress: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = ("\n".join(lines) + "\n").encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as fh:
            fh.write(data)
    else:
        with open(path, "wb") as fh:
            fh.write(data)


def _lines_frame(spark, files_lines: dict[str, list[str]]):
    """A landing table (path, line_no, text, arrived_at) holding the given files."""
    rows = [(path, i + 1, text) for path, lines in files_lines.items() for i, text in enumerate(lines)]
    return (spark.createDataFrame(rows, "path string, line_no bigint, text string")
            .withColumn("arrived_at", F.to_timestamp(F.lit("2024-01-01 00:00:00"))))


def test_reader_quirks(spark, folder):
    _write(f"{folder}/loans/a.csv", [LOANS_HEADER] + ODD_LOAN_LINES)
    df = files.read_dataset(spark, "loans", f"{folder}/loans")
    rows = {r["member_id"]: r for r in df.collect()}
    # Blank lines are skipped; a repeated header is data; every other line is a row.
    assert df.count() == len(ODD_LOAN_LINES) - 2
    assert rows["member_id"]["loan_id"] is None and rows["member_id"]["term"] == "term"
    assert rows["m2"]["title"] == "with, comma" and rows["m3"]["title"] == 'escaped " quote'
    # Doubled quotes are not unescaped.
    assert rows["m4"]["title"] == '"doubled "" quote"'
    assert rows["m1"]["loan_id"] == 1 and rows["m1"]["int_rate"] == pytest.approx(10.5)
    # A failed cell becomes null and its row stays; the thousands separator
    # splits its field, so later values shift and the extra field is dropped.
    bad = rows["m7"]
    assert bad["loan_id"] is None and bad["loan_amnt"] is None and bad["term"] == "000"
    assert bad["title"] == "car"
    # Floats accept exponents, NaN and Inf; empty quotes are null.
    odd = rows["m6"]
    assert odd["loan_amnt"] == 1000.0 and odd["int_rate"] == float("inf") and odd["title"] is None
    # Integers reject padding; floats accept it; text is not trimmed.
    spaced = rows["m8"]
    assert spaced["loan_id"] is None and spaced["loan_amnt"] == 80.0 and spaced["title"] == " spaced "
    # An all-empty row keeps its id and nulls elsewhere.
    assert rows[None]["loan_id"] == 5 and rows[None]["loan_amnt"] is None
    # 'null' and 'n/a' are text, not nulls; 'n/a' fails the float column.
    assert rows["null"]["title"] == "null" and rows["null"]["loan_amnt"] is None
    # Short rows are padded with nulls; extra fields are dropped.
    assert rows["m10"]["funded_amnt"] == 1.0 and rows["m10"]["term"] is None
    assert rows["m11"]["title"] == "title"
    # An unclosed quote runs to the end of its line only.
    assert rows["m13"]["title"] == "open quote, runs on"


def test_short_rows_are_padded_with_nulls(spark, folder):
    _write(f"{folder}/r/a.csv", [REPAY_HEADER, "1,2,3", "2,1,1,1,1,1,Jan-2015,Feb-2015,extra", ""])
    got = sorted(rows_of(files.read_dataset(spark, "loans_repayments", f"{folder}/r")),
                 key=lambda r: r[0])
    assert got[0] == (1, 2.0, 3.0, None, None, None, None, None)
    assert got[1] == (2, 1.0, 1.0, 1.0, 1.0, 1.0, "Jan-2015", "Feb-2015")


def test_multi_file_folder_skips_markers(spark, folder):
    base = f"{folder}/multi"
    _write(f"{base}/part-1.csv", [LOANS_HEADER, ODD_LOAN_LINES[0], ODD_LOAN_LINES[1]])
    _write(f"{base}/part-2.csv.gz", [LOANS_HEADER, ODD_LOAN_LINES[2]], compress=True)
    _write(f"{base}/_SUCCESS", [])
    _write(f"{base}/.part-1.csv.crc", ["not data"])
    _write(f"{base}/_tmp.csv", [LOANS_HEADER, ODD_LOAN_LINES[3]])
    df = files.read_dataset(spark, "loans", base)
    assert sorted(r[0] for r in df.select("loan_id").collect()) == [1, 2, 3]
    assert files.find_dataset(spark, "loans", base)[1] == 2
    assert files.find_dataset(spark, "loans", f"{folder}/nowhere") == (None, 0)
    # A glob and a single file are locations too.
    assert files.read_dataset(spark, "loans", f"{base}/part-*.csv").count() == 2
    assert files.open_dataset(spark, "loans", f"{base}/part-2.csv.gz").count() == 1


def test_open_datasets_fails_on_empty_location(spark, folder):
    _write(f"{folder}/loans/a.csv", [LOANS_HEADER, ODD_LOAN_LINES[0]])
    os.makedirs(f"{folder}/empty", exist_ok=True)
    locations = {d: f"{folder}/loans" for d in schemas.DATASETS}
    locations["customers"] = f"{folder}/empty"
    with pytest.raises(files.EmptyLocationError, match="customers"):
        jobs.load_all_tables(spark, locations)
    locations["customers"] = f"{folder}/missing"
    with pytest.raises(files.EmptyLocationError):
        files.open_datasets(spark, locations)
