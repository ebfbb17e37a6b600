"""What the file reader does with unusual lines, reported from the landing feed.

The landed lines are made up for the test: a reordered header, cells that fail
their type, short and long rows, quotes and empty fields.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from loanbook import schemas

LOANS = schemas.header("loans")
SWAPPED = LOANS.replace("loan_id,member_id", "member_id,loan_id")
FILES = {
    "prod/loans/a.csv": [LOANS,
                         "1,m1,1000,1000,36 months,10.5,32,Jan-2015,Current,car,plain",
                         '2,m2,$5,7,36 months,5%,1,Jan-2015,Current,car,"with, comma"',
                         "x3,,1,1,36 months,1,1,Jan-2015,Current,car,title"],
    "prod/loans/b.csv": [SWAPPED, "m4,4,1,1,36 months,1,1,Jan-2015,Current,car,moved"],
    "prod/loans/_tmp.csv": [SWAPPED, "m5,5,$,1,,1,1,Jan-2015,Current,car,marker file"],
    "prod/repayments/a.csv": [schemas.header("loans_repayments"),
                              "1,2,3",
                              "2,1,1,1,1,1,Jan-2015,Feb-2015",
                              "3,1,1,1,1,1,Jan-2015,Feb-2015,extra"],
}


@pytest.fixture(scope="module")
def tables(spark, scratch):
    folder = tempfile.mkdtemp(prefix="landed-", dir=scratch)
    lines = [(path, i, text) for path, texts in FILES.items() for i, text in enumerate(texts, 1)]
    (spark.createDataFrame(lines, "path string, line_no bigint, text string")
     .withColumn("arrived_at", F.to_timestamp(F.lit("2024-01-01"))).write.parquet(f"{folder}/landing_lines.parquet"))
    spark.createDataFrame([("PROD", "loans", "prod/loans/"), ("PROD", "loans_repayments", "prod/repayments/")],
                          "profile string, dataset string, location string"
                          ).write.parquet(f"{folder}/env_locations.parquet")
    return folder


def test_columns_of_every_dataset():
    assert {d: schemas.columns(d) for d in schemas.DATASETS} == {
        "customers": ["member_id", "emp_title", "emp_length", "home_ownership", "annual_inc", "addr_state", "zip_code",
                      "country", "grade", "sub_grade", "verification_status", "tot_hi_cred_lim", "application_type",
                      "annual_inc_joint", "verification_status_joint"],
        "loans": ["loan_id", "member_id", "loan_amnt", "funded_amnt", "term", "int_rate", "installment", "issue_d",
                  "loan_status", "purpose", "title"],
        "loans_defaulters": ["member_id", "delinq_2yrs", "delinq_amnt", "pub_rec", "pub_rec_bankruptcies",
                             "inq_last_6mths", "total_rec_late_fee", "mths_since_last_delinq",
                             "mths_since_last_record"],
        "loans_repayments": ["loan_id", "total_rec_prncp", "total_rec_int", "total_rec_late_fee",
                             "total_pymnt", "last_pymnt_amnt", "last_pymnt_d", "next_pymnt_d"],
    }
