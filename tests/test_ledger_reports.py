"""Reports over the account ledger, against DuckDB and against plain loops over small invented ledgers."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

import pytest

from conftest import assert_matches_sql, data_dir, duck
from loanbook.operators import arrears

LEDGER = "loan_id long, entry_no long, booked_on date, kind string, amount_cents long"
CASES = {
    "arrears_ageing": (arrears.arrears_ageing_job, arrears.ARREARS_AGEING_SQL),
    "roll_rates": (arrears.roll_rates_job, arrears.ROLL_RATES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, data_dir(folder)), duck(data_dir(folder)), sql)


def day(text):
    return datetime.date.fromisoformat(text)


def ledger_of(spark, rows):
    return spark.createDataFrame(rows, LEDGER)


def invented(seed, loans=60):
    """Made-up accounts: payments late, early, in parts or bounced, some closed, entries delivered again."""
    r = random.Random(seed)
    rows = []
    for loan in range(loans):
        start = day("2016-01-01") + datetime.timedelta(r.randrange(300))
        entries = [(start, "disbursement", 10_000)]
        for k in range(1, r.randrange(1, 15)):
            due = start + datetime.timedelta(30 * k)
            entries.append((due, "instalment", r.choice([0, 500, 1000])))
            if r.random() < 0.8:
                paid = due + datetime.timedelta(r.choice([-40, -3, 0, 0, 2, 20, 70]))
                entries.append((paid, "payment", r.choice([500, 1000, 1000, 2500])))
                if r.random() < 0.1:
                    entries.append((paid + datetime.timedelta(3), "reversal", 1000))
        entries.sort(key=lambda e: e[0])
        if r.random() < 0.4:
            end = entries[-1][0] + datetime.timedelta(r.choice([0, 1, 40]))
            entries.append((end, r.choice(["charge_off", "paid_off"]), 700))
            if r.random() < 0.5:
                entries.append((end + datetime.timedelta(50), "recovery", 100))
        numbered = [(loan, i, *entry) for i, entry in enumerate(entries, 1)]
        rows += numbered + r.sample(numbered, 1)
    return rows


def days_past_due(entries, as_of):
    """None for a loan that isn't running, from its entries by the day ``as_of``."""
    entries = sorted(e for e in set(entries) if e[2] <= as_of)
    if not entries or any(e[3] in ("charge_off", "paid_off") for e in entries):
        return None
    paid = sum(e[4] * {"payment": 1, "reversal": -1}.get(e[3], 0) for e in entries)
    due = 0
    for date in sorted({e[2] for e in entries if e[3] == "instalment"}):
        due += sum(e[4] for e in entries if e[3] == "instalment" and e[2] == date)
        if due > paid:
            return (as_of - date).days
    return 0


def band(days):
    return "0" if not days else "1-15" if days <= 15 else "16-30" if days <= 30 else "31-120" if days <= 120 else "121+"


def by_loan(rows):
    loans = defaultdict(list)
    for row in rows:
        loans[row[0]].append(row)
    return loans


def month_ends(first, last):
    ends, month = [], first.replace(day=1)
    while (following := (month + datetime.timedelta(32)).replace(day=1)) - datetime.timedelta(1) <= last:
        ends.append(following - datetime.timedelta(1))
        month = following
    return ends


@pytest.mark.parametrize("as_of", ["2016-12-31", "2017-02-14"])
def test_payments_settle_the_oldest_instalments(spark, as_of):
    rows = invented(3)
    expected = {loan: days for loan, own in by_loan(rows).items() if (days := days_past_due(own, day(as_of))) is not None}
    found = {r["loan_id"]: r for r in arrears.arrears_ageing(ledger_of(spark, rows), day(as_of)).collect()}
    assert {loan: r["days_past_due"] for loan, r in found.items()} == expected
    assert all(r["band"] == band(r["days_past_due"]) and r["overdue_cents"] >= 0 for r in found.values())


def test_literal_arrears(spark):
    rows = [(1, 1, day("2018-10-31"), "instalment", 100), (1, 2, day("2018-11-30"), "instalment", 100),
            (1, 3, day("2018-12-05"), "payment", 100), (1, 3, day("2018-12-05"), "payment", 100),  # delivered again
            (2, 1, day("2018-12-31"), "instalment", 50),  # due today
            (3, 1, day("2018-11-01"), "instalment", 50), (3, 2, day("2018-11-01"), "payment", 50),
            (3, 3, day("2018-11-09"), "reversal", 50), (4, 1, day("2018-11-01"), "paid_off", 0),
            (5, 1, day("2019-01-01"), "instalment", 50)]
    assert sorted(map(tuple, arrears.arrears_ageing(ledger_of(spark, rows)).collect())) == [
        (1, 31, 100, "31-120"), (2, 0, 50, "0"), (3, 60, 50, "31-120")]


def expected_moves(rows):
    moves, latest = Counter(), Counter()
    ends = month_ends(min(r[2] for r in rows), max(r[2] for r in rows))
    for own in by_loan(rows).values():
        def state(end):
            kinds = {e[3] for e in own if e[2] <= end}
            return ("charged_off" if "charge_off" in kinds else "paid_off" if "paid_off" in kinds
                    else band(days_past_due(own, end)) if kinds else None)
        states = [state(end) for end in ends]
        for end, here, there in zip(ends, states, states[1:] + [None]):
            if here not in (None, "charged_off", "paid_off"):
                moves[end, here, there] += there is not None
                latest[here] += there is None
    return +moves, latest


def test_moves_and_forecast_equal_plain_loops(spark):
    rows = invented(8)
    moves, latest = expected_moves(rows)
    found = arrears.roll_rates(ledger_of(spark, rows)).collect()
    assert {(r["month_end"], r["from_band"], r["to_band"]): r["loans"] for r in found} == moves
    totals = Counter()
    for r in found:
        totals[r["month_end"], r["from_band"]] += r["rate"]
    assert all(abs(total - 1) < 1e-9 for total in totals.values())

    pairs, leaving = Counter(), Counter()
    for (_, here, there), loans in moves.items():
        pairs[here, there] += loans
        leaving[here] += loans
    expected = dict(latest)
    forecast = {(r["months_ahead"], r["state"]): r["expected_loans"]
                for r in arrears.loss_forecast(ledger_of(spark, rows), 3).collect()}
    assert len(forecast) == 4 * len(arrears.STATES)
    for ahead in range(4):
        assert all(abs(forecast[ahead, s] - expected.get(s, 0)) < 1e-9 for s in arrears.STATES)
        after = Counter()
        for here, loans in expected.items():
            if leaving[here]:
                for there in arrears.STATES:
                    after[there] += loans * pairs[here, there] / leaving[here]
            else:
                after[here] += loans
        expected = after


def test_empty_ledger(spark):
    empty = ledger_of(spark, [])
    assert not arrears.arrears_ageing(empty).collect() and not arrears.roll_rates(empty).collect()
    assert {r["expected_loans"] for r in arrears.loss_forecast(empty).collect()} == {0.0}
