"""Fixed schemas of the four loan datasets and the CSV options they are read with.

Every dataset is delivered as comma-separated text with a header line. Fields
bind to columns by position, so the column order below is the file order and
must never be changed. Money, rates and counts are 32-bit floats; ids are
64-bit integers; dates stay text because their format varies between feeds.
"""

from __future__ import annotations

from pyspark.sql import types as T

DATASETS: tuple[str, ...] = ("customers", "loans", "loans_defaulters", "loans_repayments")

_STRING = T.StringType()
_FLOAT = T.FloatType()
_LONG = T.LongType()

# Column name and type of every dataset, in file order.
_COLUMNS: dict[str, list[tuple[str, T.DataType]]] = {
    "customers": [
        ("member_id", _STRING),
        ("emp_title", _STRING),
        ("emp_length", _STRING),
        ("home_ownership", _STRING),
        ("annual_inc", _FLOAT),
        ("addr_state", _STRING),
        ("zip_code", _STRING),
        ("country", _STRING),
        ("grade", _STRING),
        ("sub_grade", _STRING),
        ("verification_status", _STRING),
        ("tot_hi_cred_lim", _FLOAT),
        ("application_type", _STRING),
        ("annual_inc_joint", _FLOAT),
        ("verification_status_joint", _STRING),
    ],
    "loans": [
        ("loan_id", _LONG),
        ("member_id", _STRING),
        ("loan_amnt", _FLOAT),
        ("funded_amnt", _FLOAT),
        ("term", _STRING),
        ("int_rate", _FLOAT),
        ("installment", _FLOAT),
        ("issue_d", _STRING),
        ("loan_status", _STRING),
        ("purpose", _STRING),
        ("title", _STRING),
    ],
    "loans_defaulters": [
        ("member_id", _STRING),
        ("delinq_2yrs", _FLOAT),
        ("delinq_amnt", _FLOAT),
        ("pub_rec", _FLOAT),
        ("pub_rec_bankruptcies", _FLOAT),
        ("inq_last_6mths", _FLOAT),
        ("total_rec_late_fee", _FLOAT),
        ("mths_since_last_delinq", _FLOAT),
        ("mths_since_last_record", _FLOAT),
    ],
    "loans_repayments": [
        ("loan_id", _LONG),
        ("total_rec_prncp", _FLOAT),
        ("total_rec_int", _FLOAT),
        ("total_rec_late_fee", _FLOAT),
        ("total_pymnt", _FLOAT),
        ("last_pymnt_amnt", _FLOAT),
        ("last_pymnt_d", _STRING),
        ("next_pymnt_d", _STRING),
    ],
}

# Options of the fixed reader, each set explicitly so that a change of Spark's
# defaults cannot change what a scan returns:
# - the first line of every file is a header that is dropped without checking it;
# - a cell that fails its type becomes null and its row is kept (PERMISSIVE);
# - empty fields and "" are null, text is never trimmed;
# - a backslash escapes a quote inside quotes; doubled quotes are not unescaped;
# - one physical line is one record, so a quoted line break splits the record.
CSV_OPTIONS: dict[str, str] = {
    "header": "true",
    "enforceSchema": "true",
    "mode": "PERMISSIVE",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "nullValue": "",
    "multiLine": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# The subset of CSV_OPTIONS that applies to parsing one line of text, used by
# from_csv so that a line parsed alone gives the same values as the file read.
LINE_OPTIONS: dict[str, str] = {
    key: CSV_OPTIONS[key]
    for key in ("mode", "sep", "quote", "escape", "nullValue",
                "ignoreLeadingWhiteSpace", "ignoreTrailingWhiteSpace")
}


def check_dataset(dataset: str) -> str:
    """Return ``dataset`` if it is a known dataset name, else raise ValueError."""
    if dataset not in _COLUMNS:
        raise ValueError(
            f"unknown dataset {dataset!r}; valid datasets: {', '.join(DATASETS)}")
    return dataset


def columns(dataset: str) -> list[str]:
    """Column names of ``dataset`` in file order."""
    return [name for name, _ in _COLUMNS[check_dataset(dataset)]]


def column_types(dataset: str) -> list[tuple[str, T.DataType]]:
    """(name, type) pairs of ``dataset`` in file order."""
    return list(_COLUMNS[check_dataset(dataset)])


def schema(dataset: str) -> T.StructType:
    """The fixed StructType of ``dataset``; every column is nullable."""
    return T.StructType([T.StructField(n, t, True) for n, t in column_types(dataset)])


def ddl(dataset: str) -> str:
    """The schema of ``dataset`` as a DDL string, e.g. for from_csv."""
    return ", ".join(f"{n} {t.simpleString()}" for n, t in column_types(dataset))


def header(dataset: str) -> str:
    """The header line a well-formed file of ``dataset`` starts with."""
    return ",".join(columns(dataset))


def typed_columns(dataset: str) -> list[str]:
    """Columns of ``dataset`` whose text is converted to a number on read."""
    return [n for n, t in column_types(dataset) if not isinstance(t, T.StringType)]


def float_columns(dataset: str) -> list[str]:
    return [n for n, t in column_types(dataset) if isinstance(t, T.FloatType)]


def numeric_columns(dataset: str) -> list[str]:
    """Float columns plus integer ids, in file order."""
    return typed_columns(dataset)


def string_columns(dataset: str) -> list[str]:
    return [n for n, t in column_types(dataset) if isinstance(t, T.StringType)]
