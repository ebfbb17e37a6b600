"""Cohort reports, balances, provisions and the early warning, against DuckDB and plain loops. All ledgers are made up."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_matches_sql, data_dir, duck
from loanbook.functions.cash_flows import monthly_rate, positive_roots
from loanbook.operators import arrears, balances, cohorts, early_warning, loan_master
from loanbook.sources.tables import read_table
from test_ledger_reports import by_loan, day, invented, ledger_of

CASES = {
    "default_timing_curve": (cohorts.default_timing_curve_job, cohorts.DEFAULT_TIMING_CURVE_SQL),
    "recovery_forecast": (cohorts.recovery_forecast_job, cohorts.RECOVERY_FORECAST_SQL),
    "loan_master_table": (loan_master.loan_master_table_job, loan_master.LOAN_MASTER_TABLE_SQL),
    "attribute_strength": (loan_master.attribute_strength_job, loan_master.ATTRIBUTE_STRENGTH_SQL),
}
LOANS = "loan_id long, member_id string, loan_amnt float, funded_amnt float, term string, int_rate float, " \
        "installment float, issue_d string, loan_status string, purpose string, title string"
REPAYMENTS = "loan_id long, total_rec_prncp float, total_rec_int float, total_rec_late_fee float, total_pymnt float, " \
             "last_pymnt_amnt float, last_pymnt_d string, next_pymnt_d string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, data_dir(folder)), duck(data_dir(folder)), sql)


def months_apart(later, earlier):
    return 12 * (later.year - earlier.year) + later.month - earlier.month


def test_a_year_whose_loans_all_default(spark):
    rows = [(1, 1, day("2016-01-05"), "disbursement", 100), (1, 2, day("2016-03-01"), "charge_off", 90),
            (2, 1, day("2016-01-05"), "disbursement", 100), (2, 2, day("2016-02-01"), "charge_off", 90),
            (2, 3, day("2016-02-01"), "paid_off", 0), (3, 1, day("2017-01-05"), "instalment", 5)]
    found = sorted(map(tuple, cohorts.default_timing_curve(ledger_of(spark, rows)).collect()))
    assert found == [(2016, 0, 2, 0, 0.0), (2016, 1, 2, 1, 0.5), (2016, 2, 1, 1, 1.0)]


def test_rates_of_return():
    assert monthly_rate([0, 1], [-100, 101]) == pytest.approx(0.01)
    assert monthly_rate([0, 2], [-100, 25]) == pytest.approx(-0.5)
    assert monthly_rate([0, 1, 2], [-100, 0, 100]) == 0
    assert monthly_rate([0, 5], [-100, 0]) is None and monthly_rate([0], [0]) == 0
    # Two rates fit, 10 % and 100 %.
    assert monthly_rate([0, 1, 2], [-100, 310, -220]) == pytest.approx(0.1)
    assert positive_roots([-6.0, 11.0, -6.0, 1.0]) == pytest.approx([1, 2, 3])
    assert positive_roots([1.0, -2.0, 1.0]) == pytest.approx([1]) and not positive_roots([2.0, -2.0, 1.0])


def test_flows_add_up_to_nothing_at_the_return(spark):
    rows, as_of = invented(5, 200), day("2022-01-01")
    expected = defaultdict(lambda: [0, 0, 0, []])
    for own in by_loan(rows).values():
        start = min(e[2] for e in own if e[3] == "disbursement").replace(day=1)
        cohort = expected[start]
        cohort[0] += 1
        for _, _, date, kind, amount in set(own):
            received = amount * {"payment": 1, "recovery": 1, "reversal": -1}.get(kind, 0)
            lent = amount * (kind == "disbursement")
            cohort[1] += lent
            cohort[2] += received
            cohort[3].append((months_apart(date, start), received - lent))
    expected = {month: c for month, c in expected.items() if months_apart(as_of, month) >= 65}
    found = {r["issue_month"]: r for r in cohorts.cohort_returns(ledger_of(spark, rows), as_of, 65).collect()}
    assert found.keys() == expected.keys()
    for month, (loans, lent, received, flows) in expected.items():
        assert tuple(found[month])[1:4] == (loans, lent, received)
        rate = (1 + found[month]["annual_return"]) ** (1 / 12) - 1
        assert abs(sum(amount / (1 + rate) ** t for t, amount in flows)) < 1e-6 * lent


def plain_months(entries, rate, as_of):
    """(interest, written off, balance) of every month of a loan."""
    entries = sorted((e[2], e[1], e[3], e[4]) for e in set(entries) if e[2] <= as_of)
    if not any(kind == "disbursement" for _, _, kind, _ in entries):
        return {}
    found, balance, end = defaultdict(lambda: [0, 0, None]), 0, as_of.replace(day=1)
    for date, _, kind, amount in entries:
        month = found[date.replace(day=1)]
        if kind == "instalment":
            interest = math.floor(balance * rate / 1200 + 0.5)
            balance, month[0] = balance + interest, month[0] + interest
        elif kind in ("charge_off", "paid_off"):
            month[1:], end = [balance, 0], date.replace(day=1)
            break
        else:
            balance = max(0, balance + amount * {"disbursement": 1, "reversal": 1, "payment": -1}.get(kind, 0))
        month[2] = balance
    rows, month, last = {}, entries[0][0].replace(day=1), 0
    while month <= end:
        interest, lost, after = found[month]
        last = last if after is None else after
        rows[month] = (interest, lost, last)
        month = (month + datetime.timedelta(32)).replace(day=1)
    return rows


def test_balances_equal_a_plain_loop(spark, scratch):
    rows, as_of = invented(11), day("2017-02-14")
    rates = {loan: [None, math.nan, 0.0, 12.0, 23.26][loan % 5] for loan in range(55)}
    loans = spark.createDataFrame([(loan, "m", 1.0, 1.0, None, rate, None, None, "Current", None, None)
                                   for loan, rate in rates.items()], LOANS)
    found = defaultdict(dict)
    folder = f"{scratch}/balances"
    for row in balances.write_monthly_balances(spark, ledger_of(spark, rows), loans, folder, as_of).collect():
        found[row["loan_id"]][row["month"]] = tuple(row)[2:]
    rated = {loan for loan, rate in rates.items() if rate is not None and not math.isnan(rate)}
    as_float = lambda rate: spark.createDataFrame([(rate,)], "x float").first()[0]
    exact = {rate: as_float(rate) for rate in (0.0, 12.0, 23.26)}
    expected = {loan: plain_months(own, exact[rates[loan]], as_of) for loan, own in by_loan(rows).items() if loan in rated}
    assert found == {loan: months for loan, months in expected.items() if months}
    without = {r[0] for r in spark.read.parquet(f"{folder}/without_rate").collect()}
    assert without == {loan for loan, own in by_loan(rows).items() if loan not in rated and any(e[2] <= as_of for e in own)}
    totals = spark.read.parquet(f"{folder}/months").agg(F.sum("balance_cents")).first()[0]
    assert totals == sum(m[2] for months in found.values() for m in months.values())


def test_provision(spark):
    loan = lambda i, funded, status: (i, "m", 1.0, funded, None, 1.0, None, None, status, None, None)
    loans = spark.createDataFrame([loan(1, 100.0, "Current"), loan(2, 100.0, "Default"), loan(3, None, "Current"),
                                   loan(4, 9.0, "Fully Paid"), loan(5, 50.0, "In Grace Period"), loan(6, 5.0, None)], LOANS)
    repaid = spark.createDataFrame([(1, 40.0, *[None] * 6), (5, 60.0, *[None] * 6), (2, math.nan, *[None] * 6)], REPAYMENTS)
    chances = {"0": 0.1, "1-15": 0.2, "16-30": 0.3, "31-120": 0.4, "121+": 1.0}
    assert sorted(map(tuple, balances.loss_provision(loans, repaid, chances, 0.5).collect())) == [
        (1, "0", 60.0, 0.1, 3.0), (2, "121+", 100.0, 1.0, 50.0), (3, "0", None, 0.1, None), (5, "1-15", 0.0, 0.2, 0.0)]


def test_chances_are_those_of_the_forecast(spark):
    ledger = ledger_of(spark, invented(8))
    chances = balances.charge_off_chances(ledger)
    moves, latest = arrears.band_history(ledger)
    expected = sum(loans * chances.get(state, 0) for state, loans in zip(arrears.STATES, latest))
    forecast = {(r[0], r[1]): r[2] for r in arrears.loss_forecast(ledger).collect()}
    assert expected == pytest.approx(forecast[12, "charged_off"]) and 0 <= balances.lost_share(ledger) <= 1
    assert balances.lost_share(ledger.limit(0)) == 1


def test_warnings_rank_loans_and_ignore_the_future(spark):
    ledger, as_of = read_table(spark, data_dir("sf0.1"), "loan_ledger"), day("2018-06-30")
    found = {r[0]: r[1] for r in early_warning.early_warnings(ledger.where(F.col("booked_on") <= as_of)).collect()}
    running = arrears.arrears_ageing(ledger, as_of).where("days_past_due <= 30").select("loan_id")
    assert found.keys() == {r[0] for r in running.collect()}
    later = arrears.monthly_states(ledger, F.lit(day("2018-12-31"))).where("month_end > '2018-06-30'")
    behind = {r[0] for r in later.where(F.col("state").isin("31-120", "121+", "charged_off")).select("loan_id").collect()}
    bad, good = ([p for loan, p in found.items() if (loan in behind) == side] for side in (True, False))
    assert len(bad) >= 200
    assert sum((b > g) + (b == g) / 2 for b in bad for g in good) >= 0.65 * len(bad) * len(good)
    small = read_table(spark, data_dir("sf0.001"), "loan_ledger")
    repeated = early_warning.early_warnings(small.unionByName(small.where("entry_no % 3 = 0")))
    assert sorted(repeated.collect()) == sorted(early_warning.early_warnings(small).collect())
    assert not early_warning.early_warnings(small.limit(0)).collect()
