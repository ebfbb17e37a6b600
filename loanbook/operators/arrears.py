"""Arrears: how long and how much loans are overdue, how they move between bands, and where that leads.

Payments don't name the instalment they pay, so they settle the oldest ones
first, whenever they came. A loan is overdue since the first instalment with
which its instalments total more than it has paid.
"""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.operators.ledger import CLOSING_KINDS, amount_of, booked_by, entries_once, paid_change
from loanbook.plans import workspace
from loanbook.sources.tables import read_table

#: Bands of days past due, each with its last day, as the loan feed's statuses cut them.
BANDS = (("0", 0), ("1-15", 15), ("16-30", 30), ("31-120", 120), ("121+", None))
CLOSED_STATES = ("charged_off", "paid_off")
STATES = tuple(name for name, _ in BANDS) + CLOSED_STATES


def band_of(days: Column) -> Column:
    """The band that a number of days past due falls in."""
    *bounded, (last, _) = BANDS
    band = F
    for name, limit in bounded:
        band = band.when(days <= limit, name)
    return band.otherwise(last)


# ---------------------------------------------------------------- as of one day

ARREARS_AGEING_SQL = """
WITH e AS (SELECT DISTINCT * FROM loan_ledger WHERE booked_on <= DATE '2018-12-31'),
l AS (SELECT loan_id, coalesce(sum(amount_cents) FILTER (WHERE kind = 'payment'), 0)
                      - coalesce(sum(amount_cents) FILTER (WHERE kind = 'reversal'), 0) AS paid,
             coalesce(sum(amount_cents) FILTER (WHERE kind = 'instalment'), 0) AS due
      FROM e GROUP BY loan_id HAVING NOT bool_or(kind IN ('charge_off', 'paid_off'))),
i AS (SELECT loan_id, booked_on, sum(amount_cents) OVER (PARTITION BY loan_id ORDER BY booked_on) AS due
      FROM e WHERE kind = 'instalment'),
s AS (SELECT l.loan_id, min(i.booked_on) AS since FROM l JOIN i ON l.loan_id = i.loan_id AND i.due > l.paid
      GROUP BY l.loan_id),
d AS (SELECT l.loan_id, CAST(coalesce(DATE '2018-12-31' - s.since, 0) AS INTEGER) AS days_past_due,
             CAST(greatest(l.due - l.paid, 0) AS BIGINT) AS overdue_cents
      FROM l LEFT JOIN s ON l.loan_id = s.loan_id)
SELECT *, CASE WHEN days_past_due = 0 THEN '0' WHEN days_past_due <= 15 THEN '1-15'
               WHEN days_past_due <= 30 THEN '16-30' WHEN days_past_due <= 120 THEN '31-120'
               ELSE '121+' END AS band
FROM d
"""


def arrears_ageing(ledger: DataFrame, as_of: datetime.date = datetime.date(2018, 12, 31)) -> DataFrame:
    """One row per loan running at ``as_of``: loan_id, days_past_due, overdue_cents and band.

    Later entries are ignored. A loan runs when it has an entry but is neither
    charged off nor paid off. The ledger is shuffled once, by loan.
    """
    loan = Window.partitionBy("loan_id")
    instalment = amount_of("instalment")
    entries = entries_once(booked_by(ledger, as_of)).select(
        "loan_id", "booked_on", "kind", instalment.alias("instalment"),
        F.sum(instalment).over(loan.orderBy("booked_on")).alias("due"),
        F.sum(paid_change()).over(loan).alias("paid"))
    unsettled = (F.col("kind") == "instalment") & (F.col("due") > F.col("paid"))
    loans = (entries.groupBy("loan_id")
             .agg(F.min(F.when(unsettled, F.col("booked_on"))).alias("since"),
                  (F.sum("instalment") - F.first("paid")).alias("overdue"),
                  F.max(F.col("kind").isin(*CLOSING_KINDS)).alias("closed"))
             .where(~F.col("closed")))
    days = F.coalesce(F.date_diff(F.lit(as_of), F.col("since")), F.lit(0))
    return loans.select("loan_id", days.alias("days_past_due"),
                        F.greatest("overdue", F.lit(0)).cast("long").alias("overdue_cents"),
                        band_of(days).alias("band"))


def band_totals(ageing: DataFrame) -> DataFrame:
    """Number of loans and overdue sum per band of :func:`arrears_ageing`."""
    return ageing.groupBy("band").agg(F.count(F.lit(1)).alias("loans"), F.sum("overdue_cents").alias("overdue_cents"))


def write_arrears(spark: SparkSession, ledger: DataFrame, folder: str,
                  as_of: datetime.date = datetime.date(2018, 12, 31)) -> DataFrame:
    """Write the aged loans to ``<folder>/loans`` and the totals per band to ``<folder>/bands``; the loans."""
    arrears_ageing(ledger, as_of).write.mode("overwrite").parquet(f"{folder}/loans")
    loans = spark.read.parquet(f"{folder}/loans")
    band_totals(loans).write.mode("overwrite").parquet(f"{folder}/bands")
    return loans


def arrears_ageing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_arrears(spark, read_table(spark, tables_dir, "loan_ledger"), workspace.fresh_folder(spark, "arrears"))


# ---------------------------------------------------------------- month by month

def monthly_states(ledger: DataFrame, last: Column) -> DataFrame:
    """Every loan's state at each month end up to the day ``last``, which stands for the end of its own month.

    Columns: loan_id, month_end, days_past_due, state (a band, or how the loan was
    closed), overdue_cents, and running sums and counts of its entries by then:
    due_cents, paid_cents, reversals. After a loan is closed, a month end appears
    only where the loan has an entry in that month.

    One pass over the ledger. Each entry stands for the month ends before the
    next one. These and the instalments are then put in order of money: a month
    end at what was paid by then, an instalment at what was due with it. The next
    instalment above a month end is the oldest one not settled.
    """
    loan = Window.partitionBy("loan_id")
    so_far = loan.orderBy("booked_on", "entry_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = entries_once(ledger.where(F.col("booked_on") <= last)).select(
        "loan_id", "booked_on", (F.col("kind") == "instalment").alias("is_instalment"),
        F.sum(amount_of("instalment")).over(so_far).alias("due_cents"),
        F.sum(paid_change()).over(so_far).alias("paid_cents"),
        F.count_if(F.col("kind") == "reversal").over(so_far).alias("reversals"),
        F.max(F.col("kind").isin(*CLOSING_KINDS)).over(so_far).alias("closed"),
        F.max(F.col("kind") == "charge_off").over(so_far).alias("charged_off"),
        F.lead("booked_on").over(loan.orderBy("booked_on", "entry_no")).alias("next_on"), last.alias("last"))
    first = F.trunc("booked_on", "month")
    final = F.coalesce(F.add_months(F.trunc("next_on", "month"), -1), F.trunc("last", "month"))
    final = F.when(F.col("closed"), F.least(first, final)).otherwise(final)
    months = F.when(first <= final, F.sequence(first, final, F.expr("INTERVAL 1 MONTH")))
    ends = F.transform(F.coalesce(months, F.array().cast("array<date>")), lambda m: F.least(F.last_day(m), "last"))
    due_dates = F.when(F.col("is_instalment"), F.array(F.lit(None).cast("date"))).otherwise(F.array().cast("array<date>"))
    points = known.withColumn("month_end", F.explode(F.concat(ends, due_dates)))
    is_due = F.col("month_end").isNull()
    money = F.when(is_due, F.col("due_cents")).otherwise(F.col("paid_cents"))
    above = (loan.orderBy(money.desc(), is_due.asc(), F.when(is_due, F.col("booked_on")).desc())
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    since = F.last(F.when(is_due, F.col("booked_on")), ignorenulls=True).over(above)
    days = F.greatest(F.coalesce(F.date_diff("month_end", "since"), F.lit(0)), F.lit(0))
    state = (F.when(F.col("charged_off"), "charged_off").when(F.col("closed"), "paid_off")
             .otherwise(band_of(F.col("days_past_due"))))
    return (points.withColumn("since", since).where(~is_due)
            .withColumn("days_past_due", days)
            .select("loan_id", "month_end", "days_past_due", state.alias("state"),
                    F.greatest(F.col("due_cents") - F.col("paid_cents"), F.lit(0)).alias("overdue_cents"),
                    "due_cents", "paid_cents", "reversals"))


def last_month_end(ledger: DataFrame) -> Column:
    """The last month end not after the latest booking, as a scalar column."""
    latest = F.max("booked_on")
    return ledger.select(F.when(latest == F.last_day(latest), latest)
                         .otherwise(F.date_sub(F.trunc(latest, "month"), 1))).scalar()


def band_moves(ledger: DataFrame) -> DataFrame:
    """Running loans counted by month_end, from_band and to_band, their state at the next month end.

    ``to_band`` is null at the last month end, from which no move is known yet.
    """
    months = monthly_states(ledger, last_month_end(ledger))
    following = F.lead("state").over(Window.partitionBy("loan_id").orderBy("month_end"))
    return (months.withColumn("to_band", following).where(~F.col("state").isin(*CLOSED_STATES))
            .groupBy("month_end", F.col("state").alias("from_band"), "to_band").agg(F.count(F.lit(1)).alias("loans")))


ROLL_RATES_SQL = """
WITH e AS (SELECT DISTINCT * FROM loan_ledger),
m AS (SELECT CAST(last_day(CAST(d AS DATE)) AS DATE) AS month_end
      FROM (SELECT unnest(generate_series(date_trunc('month', min(booked_on)), max(booked_on), INTERVAL 1 MONTH)) AS d
            FROM e)
      WHERE last_day(CAST(d AS DATE)) <= (SELECT max(booked_on) FROM e)),
s AS (SELECT m.month_end, e.loan_id, bool_or(kind = 'charge_off') AS charged_off, bool_or(kind = 'paid_off') AS paid_off,
             coalesce(sum(amount_cents) FILTER (WHERE kind = 'payment'), 0)
             - coalesce(sum(amount_cents) FILTER (WHERE kind = 'reversal'), 0) AS paid
      FROM m JOIN e ON e.booked_on <= m.month_end GROUP BY m.month_end, e.loan_id),
i AS (SELECT loan_id, booked_on, sum(amount_cents) OVER (PARTITION BY loan_id ORDER BY booked_on) AS due
      FROM e WHERE kind = 'instalment'),
d AS (SELECT s.month_end, s.loan_id, any_value(s.charged_off) AS charged_off, any_value(s.paid_off) AS paid_off,
             coalesce(s.month_end - min(i.booked_on), 0) AS days
      FROM s LEFT JOIN i ON i.loan_id = s.loan_id AND i.due > s.paid AND i.booked_on <= s.month_end
      GROUP BY s.month_end, s.loan_id),
b AS (SELECT month_end, loan_id, CASE WHEN charged_off THEN 'charged_off' WHEN paid_off THEN 'paid_off'
             WHEN days = 0 THEN '0' WHEN days <= 15 THEN '1-15' WHEN days <= 30 THEN '16-30'
             WHEN days <= 120 THEN '31-120' ELSE '121+' END AS state FROM d),
n AS (SELECT a.month_end, a.state AS from_band, z.state AS to_band, count(*) AS loans
      FROM b a JOIN b z ON z.loan_id = a.loan_id AND z.month_end = last_day(a.month_end + 1)
      WHERE a.state NOT IN ('charged_off', 'paid_off') GROUP BY ALL)
SELECT month_end, from_band, to_band, loans, loans / sum(loans) OVER (PARTITION BY month_end, from_band) AS rate FROM n
"""


def roll_rates(ledger: DataFrame) -> DataFrame:
    """Moves of running loans from each month end to the next: month_end, from_band, to_band, loans and rate.

    ``rate`` is the share of the loans in ``from_band`` that made this move.
    """
    band = Window.partitionBy("month_end", "from_band")
    return (band_moves(ledger).where(F.col("to_band").isNotNull())
            .withColumn("rate", F.col("loans") / F.sum("loans").over(band)))


def roll_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roll_rates(read_table(spark, tables_dir, "loan_ledger"))


# ---------------------------------------------------------------- forecast

def transition_matrix(moves: np.ndarray) -> np.ndarray:
    """Rates between ``STATES`` from counts of moves; closed loans, and bands never left, keep their loans."""
    totals = moves.sum(axis=1, keepdims=True)
    return np.where(totals > 0, moves / np.maximum(totals, 1), np.eye(len(STATES)))


def expected_states(start: np.ndarray, rates: np.ndarray, months: int) -> np.ndarray:
    """Expected loans per state for 0 to ``months`` months ahead, one row a month."""
    rows = [start]
    for _ in range(months):
        rows.append(rows[-1] @ rates)
    return np.array(rows)


def band_history(ledger: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Moves between ``STATES`` over all months, and the loans per state at the last month end.

    Both come from one pass over the ledger; the driver gets a count for each pair of states.
    """
    moves, latest = np.zeros((len(STATES), len(STATES))), np.zeros(len(STATES))
    for row in band_moves(ledger).groupBy("from_band", "to_band").agg(F.sum("loans").alias("loans")).collect():
        start = STATES.index(row["from_band"])
        if row["to_band"] is None:
            latest[start] = row["loans"]
        else:
            moves[start, STATES.index(row["to_band"])] = row["loans"]
    return moves, latest


def loss_forecast(ledger: DataFrame, months: int = 12) -> DataFrame:
    """Expected running and closed loans for the next months if loans move between bands as before.

    One row per months_ahead (from 0, the last month end) and state, zeros included.
    """
    moves, latest = band_history(ledger)
    expected = expected_states(latest, transition_matrix(moves), months)
    rows = [(ahead, state, float(loans)) for ahead, row in enumerate(expected) for state, loans in zip(STATES, row)]
    return ledger.sparkSession.createDataFrame(rows, "months_ahead int, state string, expected_loans double")


def loss_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loss_forecast(read_table(spark, tables_dir, "loan_ledger"))
