"""Approximate profiles against exact answers, and the title ranking against plain Python."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pytest

from conftest import data_dir, duck
from loanbook import schemas
from loanbook.operators import profiling, reports


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_error(spark, folder):
    tables = data_dir(folder)
    con = duck(tables)
    got = {(r.table_name, r.column_name): r.approx_distinct
           for r in profiling.approx_distinct_by_column_job(spark, tables).collect()}
    assert len(got) == 43
    for table in schemas.DATASETS:
        for column in schemas.columns(table):
            exact = con.sql(f"SELECT count(DISTINCT {column}) FROM {table}").fetchall()[0][0]
            estimate = got[(table, column)]
            if exact == 0:
                assert estimate == 0
            else:
                assert abs(estimate - exact) <= 0.05 * exact, (table, column, estimate, exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, folder):
    tables = data_dir(folder)
    con = duck(tables)
    rows = profiling.approx_numeric_quantiles_job(spark, tables).collect()
    assert len(rows) == len(profiling.QUANTILE_COLUMNS) * len(profiling.QUANTILE_PROBABILITIES)
    for r in rows:
        col = f"CAST({r.column_name} AS DOUBLE)"
        keep = f"{r.column_name} IS NOT NULL AND NOT isnan({col})"
        n, below, upto = con.sql(
            f"SELECT count(*), count(*) FILTER (WHERE {col} < {r.value!r}), "
            f"count(*) FILTER (WHERE {col} <= {r.value!r}) FROM {r.table_name} WHERE {keep}").fetchall()[0]
        assert upto > below, (r, "value not present in the column")
        target = r.p * n
        # Some rank of the value, between below+1 and upto, is within 0.01 * n of p * n.
        distance = max(0.0, below + 1 - target, target - upto)
        assert distance <= 0.01 * n, (r, n, below, upto)


def _normal_form(title: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", title).casefold().split())


def _brute_force_top_titles(con, k=20):
    members = defaultdict(set)
    for member_id, title in con.sql(
            "SELECT member_id, emp_title FROM customers "
            "WHERE member_id IS NOT NULL AND emp_title IS NOT NULL").fetchall():
        norm = _normal_form(title)
        if norm:
            members[norm].add(member_id)
    ranked = sorted(((len(m), t) for t, m in members.items()), key=lambda x: (-x[0], x[1]))[:k]
    return [(i + 1, t, n) for i, (n, t) in enumerate(ranked)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_emp_titles_matches_brute_force(spark, folder):
    tables = data_dir(folder)
    got = [tuple(r) for r in reports.top_emp_titles_job(spark, tables).collect()]
    assert sorted(got) == _brute_force_top_titles(duck(tables))


def test_top_emp_titles_normalises_case_space_and_unicode(spark):
    # Made-up borrower listings for this test.
    rows = [("m1", "Teacher"), ("m2", "  teacher "), ("m3", "TEACHER"), ("m3", "teacher"),
            ("m4", "Café Owner"), ("m5", "café  owner"), ("m6", "ＮＵＲＳＥ"),
            ("m7", "nurse"), ("m8", "   "), ("m9", None), (None, "teacher"), ("m10", "Straße Worker"),
            ("m11", "STRASSE worker")]
    customers = spark.createDataFrame(rows, "member_id string, emp_title string")
    got = [tuple(r) for r in reports.top_emp_titles(customers, k=4).collect()]
    assert got == [(1, "teacher", 3), (2, "café owner", 2), (3, "nurse", 2), (4, "strasse worker", 2)]
