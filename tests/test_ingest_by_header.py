"""Landed records bound by their own header, against a character-by-character reader and literal rows.

All files here are made up for the tests, with deliberately damaged lines.
"""

from __future__ import annotations

import datetime
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from loanbook import schemas
from loanbook.functions import csv_record
from loanbook.plans import header_ingest
from loanbook.sources.landed_records import records


def read_records(lines):
    """(first line, fields) of every record, reading one character after the other."""
    found, quoted = [], False
    for number, line in enumerate(lines, 1):
        line = line.removesuffix("\r")
        line = line.removeprefix("﻿") if number == 1 else line
        if quoted:
            found[-1][1][-1] += "\n"
        elif line.strip("".join(map(chr, range(33)))):
            found.append((number, [""]))
            begins = True
        else:
            continue
        fields, i = found[-1][1], 0
        while i < len(line):
            if quoted and line[i:i + 2] in ('\\"', '""'):
                fields[-1] += '"'
                i += 1
            elif quoted and line[i] == '"':
                quoted = begins = False
            elif not quoted and line[i] == ",":
                fields.append("")
                begins = True
                i += 1
                continue
            elif not quoted and begins and line[i] == '"':
                quoted = True
            else:
                fields[-1] += line[i]
            begins = False
            i += 1
    return found


@pytest.mark.parametrize("block_lines", [3, 100_000])
def test_records_equal_a_plain_reader(spark, block_lines):
    r = random.Random(block_lines)
    parts, weights = ['"', ",", "a", "b ", "\\", '""', '\\"', " "], [3, 4, 4, 2, 1, 1, 1, 1]
    files = {f"f{i}": ["".join(r.choices(parts, weights, k=r.randrange(9))) + r.choice(["", "", "\r"])
                       for _ in range(r.randrange(1, 14))] for i in range(300)}
    files["bom"] = ['﻿"a",b', "1,2"]
    lines = spark.createDataFrame([(p, i, t) for p, ts in files.items() for i, t in enumerate(ts, 1)],
                                  "path string, line_no long, text string")
    found = defaultdict(list)
    for row in records(lines, block_lines).withColumn("fields", csv_record.fields(F.col("text"))).collect():
        found[row["path"]].append((row["line_no"], row["fields"]))
    for path, texts in files.items():
        assert sorted(found[path]) == read_records(texts), texts


def test_a_stray_quote_gives_one_record_without_text(spark):
    lines = spark.createDataFrame([("f", i, 'a,"b' if i == 3 else "a,b") for i in range(1, 40)],
                                  "path string, line_no long, text string")
    found = sorted((r["line_no"], r["text"]) for r in records(lines, 5, longest=10).collect())
    assert found == [(1, "a,b"), (2, "a,b"), (3, None)]


def landed(spark, files):
    rows = [(path, number, text, datetime.datetime(2019, 1, day)) for day, (path, lines) in enumerate(files.items(), 1)
            for number, text in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "path string, line_no long, text string, arrived_at timestamp")


def test_values_follow_their_header(spark, scratch):
    header = schemas.header("loans")
    turned = ",".join(reversed(schemas.columns("loans")))
    lines = landed(spark, {
        "in/loans/a.csv": ["﻿" + header + "\r", '1,m1,"$1,234.50", 7 , 36 months,13.5%,1.2e3,Jan-2015,Current,car,"say ""hi"""',
                           '2,m2,x,NaN,,,,,,,"two', "", 'lines, one record"', header, "3,m3,1", "", "Total rows: 3"],
        "in/loans/b.csv": [turned, '"a \\"b\\"",car,Current,Jan-2015,5,6%,t,100,200,m4,4', "t,p,s,d,1,2,t,3,4,m5,5.0"],
        "in/loans/b_resent.csv": [turned, '"a \\"b\\"",car,Current,Jan-2015,5,6%,t,100,200,m4,4', "t,p,s,d,1,2,t,3,4,m5,5.0"],
        "in/loans/_marker": [header, "9,m9,1,1,t,1,1,d,s,p,t"],
        "in/paid/c.csv": ["loan_id,unknown,total_pymnt", "7,?,$8"]})
    locations = {"loans": "in/loans/", "loans_repayments": "in/paid/"}
    for run in range(2):  # the second run replaces the tables of the first
        tables = header_ingest.ingest_by_header(spark, lines, locations, "by_header_test", f"{scratch}/by-header-{run}")
    name = lambda path: path.rsplit("/", 1)[1]
    loans = {(name(r["path"]), r["line_no"]): tuple(r)[2:] for r in spark.table("by_header_test.loans").collect()}
    nan = loans["a.csv", 3][3]
    assert nan != nan
    assert loans == {
        ("a.csv", 2): (1, "m1", 1234.5, 7.0, " 36 months", 13.5, 1200.0, "Jan-2015", "Current", "car", 'say "hi"'),
        ("a.csv", 3): (2, "m2", None, nan, None, None, None, None, None, None, "two\n\nlines, one record"),
        ("b.csv", 2): (4, "m4", 200.0, 100.0, "t", 6.0, 5.0, "Jan-2015", "Current", "car", 'a "b"'),
        ("b.csv", 3): (None, "m5", 4.0, 3.0, "t", 2.0, 1.0, "d", "s", "p", "t")}
    assert [tuple(r)[2:] for r in tables["loans_repayments"].collect()] == [(7, None, None, None, 8.0, None, None, None)]
    rejected = {(name(r["path"]), r["line_no"]): r["reason"] for r in tables["rejected_records"].collect()}
    assert rejected == {("a.csv", 6): "header", ("a.csv", 7): "field_count", ("a.csv", 9): "field_count"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_loans_equal_a_plain_reader(spark, folder):
    """Every loans file of the feed, read in full by both."""
    tables = data_dir(folder)
    found = {(r["path"], r["line_no"]): tuple(r)[2:] for r in header_ingest.ingest_by_header_job(spark, tables).collect()}
    files, contents = defaultdict(list), {}
    feed = spark.read.parquet(f"{tables}/landing_lines.parquet").where("path like 'landing/prod/loan_book/%'")
    for row in feed.orderBy("arrived_at", "path", "line_no").collect():
        files[row["path"]].append(row["text"])
    expected = {}
    for path, lines in files.items():
        if contents.setdefault(tuple(lines), path) != path or re.search(r"/[_.][^/]*$", path):
            continue
        (_, header), *rows = read_records(lines)
        expected |= {(path, number): dict(zip(header, fields)) for number, fields in rows
                     if fields != header and len(fields) == len(header)}
    assert found.keys() == expected.keys() and len(found) > 50
    for key, fields in expected.items():
        for (column, kind), value in zip(schemas.column_types("loans"), found[key]):
            text = fields[column]
            if kind.simpleString() == "string":
                assert value == (text or None)
            elif value is None:
                assert not re.fullmatch(r" *\$?[0-9][0-9,]*%? *", text)
            elif value == value:
                assert value == pytest.approx(float(text.strip(" $%").replace(",", "")), rel=1e-6)
