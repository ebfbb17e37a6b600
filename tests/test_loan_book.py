"""Tables kept up to date from landed files and ledger entries. All rows and files are made up."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from conftest import data_dir
from loanbook import schemas
from loanbook.operators import snapshots
from loanbook.operators.loan_master import loan_master
from loanbook.plans import loan_book
from loanbook.streaming import payment_totals
from test_ledger_reports import by_loan, invented, ledger_of

EARLY, LATE = datetime(2019, 1, 1), datetime(2019, 2, 1)
REPAYMENTS = schemas.schema("loans_repayments")


def totals(loan, paid, month="Jan-2018"):
    return (loan, paid, None, float("nan"), paid, None, month, None)


def landed_repayments(spark, rows):
    """(path, arrived_at, line_no, repayment row) of each."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REPAYMENTS)
    return spark.createDataFrame([(*place, *row) for *place, row in rows],
                                 f"path string, arrived_at timestamp, line_no long, {fields}")


def test_history_has_a_version_for_each_change(spark):
    loaded = spark.createDataFrame([totals(1, 10.0), totals(1, 5.0, "Dec-2017"), totals(2, 7.0)], REPAYMENTS)
    landed = landed_repayments(spark, [
        ("b", EARLY, 2, totals(1, 10.0)), ("a", EARLY, 9, totals(1, 99.0)),  # path b counts, and changes nothing
        ("c", LATE, 2, totals(1, 12.0)), ("c", LATE, 3, totals(1, 13.0)), ("d", datetime(2019, 3, 1), 2, totals(1, 10.0)),
        ("a", EARLY, 2, totals(3, 1.0)), ("c", LATE, 4, totals(3, 1.0)), ("c", LATE, 5, totals(None, 1.0))])
    found = loan_book.repayment_history(loaded, landed).collect()
    assert sorted((r["loan_id"], str(r["valid_from"]), str(r["valid_to"]), r["total_pymnt"]) for r in found) == sorted([
        (1, "None", str(LATE), 10.0), (1, str(LATE), "2019-03-01 00:00:00", 13.0), (1, "2019-03-01 00:00:00", "None", 10.0),
        (2, "None", "None", 7.0), (3, str(EARLY), "None", 1.0)])


def test_landed_rows_replace_loaded_ones(spark):
    def rows(name, *filled, extra=""):
        fields = [f.name for f in schemas.schema(name)]
        places = ("path", "arrived_at", "line_no") if extra else ()
        table = [tuple(row.get(c) for c in (*places, *fields)) for row in filled]
        return spark.createDataFrame(table, extra + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.schema(name)))

    place = "path string, arrived_at timestamp, line_no long, "
    loaded = {"customers": rows("customers", {"member_id": "a", "grade": "A"}, {"member_id": None, "grade": "B"}),
              "loans": rows("loans", {"loan_id": 1, "purpose": "car"}, {"loan_id": 1}, {"loan_id": None}, {"loan_id": 2}),
              "loans_repayments": rows("loans_repayments", {"loan_id": 1, "total_pymnt": 1.0}),
              "loans_defaulters": rows("loans_defaulters", {"member_id": "a"})}
    landed = {"customers": rows("customers", {"member_id": "a", "grade": "C", "path": "f", "arrived_at": LATE, "line_no": 2}, extra=place),
              "loans": rows("loans", {"loan_id": 1, "purpose": "new", "path": "a", "arrived_at": LATE, "line_no": 2},
                            {"loan_id": 1, "purpose": "old", "path": "b", "arrived_at": EARLY, "line_no": 2},
                            {"loan_id": None, "path": "b", "arrived_at": EARLY, "line_no": 3}, extra=place),
              "loans_repayments": rows("loans_repayments", extra=place),
              "loans_defaulters": rows("loans_defaulters", {"member_id": "a", "path": "h", "arrived_at": LATE, "line_no": 2}, extra=place)}
    tables = loan_book.updated_tables(loaded, landed)
    assert sorted((str(r["loan_id"]), r["purpose"]) for r in tables["loans"].collect()) == [("1", "new"), ("2", None), ("None", None)]
    assert sorted(str(r["grade"]) for r in tables["customers"].collect()) == ["B", "C"]
    assert tables["loans_defaulters"].count() == 2 and tables["loans_repayments"].count() == 1


def test_only_rows_that_may_be_replaced_are_joined(spark, monkeypatch):
    joined, with_mark = [], snapshots.with_mark

    def counted(rows, ids, key, mark):
        marked = with_mark(rows, ids, key, mark)
        joined.append(marked.where(mark).count())
        return marked

    monkeypatch.setattr(snapshots, "with_mark", counted)
    loaded = spark.createDataFrame([totals(n, 1.0) for n in (None, None, *range(1000), *range(5))], REPAYMENTS)
    landed = landed_repayments(spark, [("a", LATE, n, totals(n * 200, 2.0)) for n in range(6)] + [("a", LATE, 9, totals(None, 3.0))])
    found = [(r["loan_id"], r["total_pymnt"]) for r in snapshots.merge_landed(loaded, landed).collect()]
    kept = [(n, 1.0) for n in (None, None, *range(1000), *range(5)) if n is None or n % 200]
    assert sorted(found, key=str) == sorted(kept + [(n * 200, 2.0) for n in range(6)], key=str)
    assert 6 <= joined[0] < 20


def test_rows_of_a_loan_are_chosen_alike_with_fewer_columns(spark):
    rows = spark.createDataFrame([(n % 3, float(n % 2), None, 0.0, 5.0, float(n), m, None) for n, m in
                                  enumerate(["Jan-2018", "Mar-2018", "Mar-2018", None, "Feb-2018", "Mar-2018", "Jan-2018"])], REPAYMENTS)
    short = snapshots.latest_repayment_snapshot(rows, last="total_pymnt")
    assert short.columns == [f.name for f in REPAYMENTS][:5]
    assert sorted(map(tuple, short.collect()), key=str) == sorted((tuple(r)[:5] for r in snapshots.latest_repayment_snapshot(rows).collect()), key=str)


def test_a_second_refresh_changes_nothing(spark):
    first = loan_book.refresh_loan_book_job(spark, data_dir("sf0.001"), database="refreshed").collect()
    sizes = {name: spark.table(f"refreshed.{name}").count() for name in (*schemas.DATASETS, "rejected_records")}
    again = loan_book.refresh_loan_book_job(spark, data_dir("sf0.001"), database="refreshed")
    assert sorted(map(str, first)) == sorted(map(str, again.collect()))
    assert sizes == {name: spark.table(f"refreshed.{name}").count() for name in sizes}
    tables = [spark.table(f"refreshed.{name}") for name in ("loans", "customers", "loans_repayments")]
    assert sorted(map(str, loan_master(*tables).collect())) == sorted(map(str, first))


def plain_totals(entries):
    paid = [e for e in set(entries) if e[3] == "payment"]
    if not paid:
        return None
    total = lambda kind: sum(e[4] for e in set(entries) if e[3] == kind)
    last = max(paid, key=lambda e: (e[2], e[1]))
    return total("payment") - total("reversal"), total("recovery"), last[2], last[4]


@pytest.mark.parametrize("files_per_batch", [1, 4])
def test_totals_do_not_depend_on_order_batches_or_stops(spark, scratch, files_per_batch):
    rows = invented(21)
    random.Random(files_per_batch).shuffle(rows)
    waves = [rows[:40], rows[40:], rows[::7]]  # the last wave repeats entries
    source, folder = f"{scratch}/entries-{files_per_batch}", f"{scratch}/totals-{files_per_batch}"
    assert not payment_totals.current_totals(spark, folder).collect()
    seen = []
    for wave in waves:
        ledger_of(spark, wave).repartition(3).write.mode("append").parquet(source)
        seen += wave
        found = payment_totals.update_totals(spark, source, folder, files_per_batch).collect()
        expected = {loan: paid for loan, own in by_loan(seen).items() if (paid := plain_totals(own))}
        assert len(found) == len(expected) and {r[0]: tuple(r)[1:] for r in found} == expected
