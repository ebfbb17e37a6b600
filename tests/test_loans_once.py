"""Loans listed in several rows count once; columns without values and odd line ends keep their rows."""

from pyspark.sql import functions as F

from loanbook import schemas
from loanbook.functions import text
from loanbook.operators import profiling

LOAN = (None, "m1", 100.0, 100.0, " 36 months", 10.0, 5.0, "Jan-2015", "Current", "car", "t")


def loans(spark, *changes):
    names = schemas.columns("loans")
    return spark.createDataFrame([tuple({**dict(zip(names, LOAN)), **c}[n] for n in names) for c in changes],
                                 schemas.schema("loans"))


def test_quantiles_of_a_column_without_values(spark):
    rows = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    found = profiling.approx_quantiles(rows, "t", ["x"]).collect()
    assert len(found) == len(profiling.QUANTILE_PROBABILITIES) and all(r["value"] is None for r in found)


def test_titles_ending_in_line_separators_join_their_group(spark):
    rows = spark.createDataFrame([("Nurse",), ("nurse\u0085",), ("NURSE ",)], "t string")
    assert {r["n"] for r in text.with_normal_title(rows, "t", "n").collect()} == {"nurse"}
    assert not rows.select(text.is_ascii(F.lit("a\u0085"))).first()[0]
