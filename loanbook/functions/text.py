"""Normalisation of free text typed by borrowers.

The normal form of a title is NFKC, case-folded, with outer white space
removed and inner runs made one space. For ASCII text NFKC changes nothing
and case folding is lower-casing, so ASCII titles are normalised by built-in
JVM expressions. Spark has no Unicode normalisation function, so only the
other titles go through a small vectorised pandas UDF (Arrow batches, no
per-row calls across the JVM boundary).
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_title(value: str | None) -> str | None:
    """NFKC, case-folded, outer white space removed, inner runs made one space."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFKC", value).casefold()
    return " ".join(folded.split())


# Ship this module's functions to Python workers by value, so the UDF runs on
# executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(T.StringType())
def _normal_title_udf(values: pd.Series) -> pd.Series:
    return values.map(normal_title, na_action="ignore")


def normalize_title(col: Column) -> Column:
    """Column of normal forms computed in Python for every row; see :func:`normal_title`."""
    return _normal_title_udf(col)


# The characters Python's str.split() treats as white space within ASCII.
_ASCII_SPACE_RUN = r"[\t\n\x0b\f\r\x1c-\x1f ]+"


def is_ascii(col: Column) -> Column:
    return F.regexp_like(col, F.lit(r"\A[\x00-\x7f]*\z"))


def normalize_ascii_title(col: Column) -> Column:
    """The normal form of an ASCII title, with JVM expressions only."""
    collapsed = F.regexp_replace(F.lower(col), _ASCII_SPACE_RUN, " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def with_normal_title(df: DataFrame, source: str, target: str) -> DataFrame:
    """``df`` with column ``target`` holding the normal form of ``source``.

    Rows with ASCII text are normalised in the JVM; only the remaining rows
    pass through the pandas UDF.
    """
    col = F.col(source)
    plain = df.where(col.isNull() | is_ascii(col)).withColumn(target, normalize_ascii_title(col))
    other = df.where(col.isNotNull() & ~is_ascii(col)).withColumn(target, normalize_title(col))
    return plain.unionByName(other)


def is_blank_text(col: Column) -> Column:
    """True for text that is empty or only Unicode white space."""
    return F.regexp_like(col, F.lit(r"(?U)^\s*$"))


#: Every Unicode white-space character.
WHITE_SPACE = ("\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def normal_id(col: Column) -> Column:
    """An id as typed by hand, without outer white space and in lower case."""
    return F.lower(F.btrim(col, F.lit(WHITE_SPACE)))
