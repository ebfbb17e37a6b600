"""How loans paid out, or written off, in one month or year turn out in the end.

Young cohorts have had less time than old ones. The reports here allow for it:
a loan counts towards a month on the books only if it was watched that long.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions.cash_flows import rate_of_return
from loanbook.operators.ledger import amount_of, booked_by, entries_once, months_between, paid_change
from loanbook.sources.tables import read_table

LAST_DAY = datetime.date(2018, 12, 31)


def _first_of(kind: str) -> Column:
    """The earliest day with an entry of this kind; null without one."""
    return F.min(F.when(F.col("kind") == kind, F.col("booked_on")))


# ---------------------------------------------------------------- when loans default

DEFAULT_TIMING_CURVE_SQL = """
WITH l AS (SELECT min(booked_on) FILTER (WHERE kind = 'disbursement') AS start,
                  min(booked_on) FILTER (WHERE kind = 'charge_off') AS lost,
                  min(booked_on) FILTER (WHERE kind = 'paid_off') AS paid
           FROM loan_ledger WHERE booked_on <= DATE '2018-12-31' GROUP BY loan_id),
n AS (SELECT CAST(year(start) AS INTEGER) AS issue_year, coalesce(lost <= coalesce(paid, lost), false) AS charged_off,
             greatest(0, datediff('month', start, coalesce(least(lost, paid), DATE '2018-12-31'))) AS length
      FROM l WHERE start IS NOT NULL),
m AS (SELECT issue_year, CAST(unnest(generate_series(0, max(length))) AS INTEGER) AS month_on_book FROM n GROUP BY issue_year),
r AS (SELECT issue_year, month_on_book, count(*) AS at_risk,
             count(*) FILTER (WHERE charged_off AND length = month_on_book) AS charge_offs
      FROM m JOIN n USING (issue_year) WHERE length >= month_on_book GROUP BY ALL)
SELECT *, 1 - product(1 - charge_offs / at_risk) OVER (PARTITION BY issue_year ORDER BY month_on_book) AS charged_off_share
FROM r
"""


def default_timing_curve(ledger: DataFrame, as_of: datetime.date = LAST_DAY) -> DataFrame:
    """Share of loans charged off by months since payout, per year of payout, estimated from closed and running loans.

    One row per issue_year and month_on_book (0 to the longest time watched):
    ``at_risk`` loans were watched at least that long, ``charge_offs`` of them ended
    in that month by charge-off, and ``charged_off_share`` is one minus the product
    of the shares that got through each month so far. Loans never paid out are left out.

    Repeated entries don't matter to earliest days, so the ledger is aggregated as
    it is; all further steps work on a row per year and month.
    """
    loans = (booked_by(ledger, as_of).groupBy("loan_id")
             .agg(_first_of("disbursement").alias("start"), _first_of("charge_off").alias("lost"),
                  _first_of("paid_off").alias("paid")).where(F.col("start").isNotNull()))
    end = F.coalesce(F.least("lost", "paid"), F.lit(as_of))
    charged_off = F.col("lost") <= F.coalesce("paid", "lost")
    ended = (loans.groupBy(F.year("start").alias("issue_year"),
                           F.greatest(months_between(end, F.col("start")), F.lit(0)).alias("month_on_book"))
             .agg(F.count(F.lit(1)).alias("loans"), F.count_if(charged_off).alias("charge_offs")))
    year = Window.partitionBy("issue_year").orderBy("month_on_book")
    from_here = year.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # A month without an end has the loans at risk of the next month with one.
    months = (ended.select("*", F.sum("loans").over(from_here).alias("at_risk"), F.col("month_on_book").alias("ended_in"),
                           (F.coalesce(F.lag("month_on_book").over(year), F.lit(-1)) + 1).alias("begin"))
              .withColumn("month_on_book", F.explode(F.sequence("begin", "month_on_book")))
              .withColumn("charge_offs", F.when(F.col("month_on_book") == F.col("ended_in"), F.col("charge_offs"))
                          .otherwise(F.lit(0).cast("long"))))
    survived = F.product(1 - F.col("charge_offs") / F.col("at_risk"))
    so_far = year.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.select("issue_year", "month_on_book", "at_risk", "charge_offs",
                         (1 - survived.over(so_far)).alias("charged_off_share"))


def default_timing_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return default_timing_curve(read_table(spark, tables_dir, "loan_ledger"))


# ---------------------------------------------------------------- what lending earned

def cohort_returns(ledger: DataFrame, as_of: datetime.date = LAST_DAY, term_months: int = 60) -> DataFrame:
    """Yearly return on each month's lending, from the money that went out and came back.

    One row per issue_month at least ``term_months`` before ``as_of``, so that all its
    loans have run their term: loans, lent_cents, received_cents (payments and
    recoveries minus reversals) and annual_return, from the monthly rate at which
    the month's flows add up to nothing (see :func:`loanbook.functions.cash_flows.rate_of_return`);
    null without such a rate. Loans never paid out are left out.

    The rates are computed from one sum per issue month and month since.
    """
    loan = Window.partitionBy("loan_id")
    start = F.trunc(_first_of("disbursement").over(loan), "month")
    entries = (entries_once(booked_by(ledger, as_of))
               .select("booked_on", start.alias("issue_month"), amount_of("disbursement").alias("lent"),
                       (paid_change() + amount_of("recovery")).alias("received"),
                       (F.col("entry_no") == F.min("entry_no").over(loan)).alias("is_first"))
               .where(months_between(F.lit(as_of), F.col("issue_month")) >= term_months))
    flows = (entries.groupBy("issue_month", months_between(F.col("booked_on"), F.col("issue_month")).alias("month"))
             .agg(F.count_if("is_first").alias("loans"), F.sum("lent").alias("lent"), F.sum("received").alias("received")))
    cohorts = flows.groupBy("issue_month").agg(
        F.sum("loans").alias("loans"), F.sum("lent").alias("lent_cents"), F.sum("received").alias("received_cents"),
        F.collect_list("month").alias("months"), F.collect_list(F.col("received") - F.col("lent")).alias("amounts"))
    return cohorts.select("issue_month", "loans", "lent_cents", "received_cents",
                          (F.pow(1 + rate_of_return("months", "amounts"), 12) - 1).alias("annual_return"))


def cohort_returns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohort_returns(read_table(spark, tables_dir, "loan_ledger"))


# ---------------------------------------------------------------- what comes back after charge-off

RECOVERY_FORECAST_SQL = """
WITH e AS (SELECT DISTINCT * FROM loan_ledger WHERE booked_on <= DATE '2018-12-31'),
l AS (SELECT loan_id, min(booked_on) AS start, datediff('month', min(booked_on), DATE '2018-12-31') AS age,
             sum(amount_cents) AS loss FROM e WHERE kind = 'charge_off' GROUP BY loan_id),
r AS (SELECT loan_id, greatest(0, datediff('month', start, booked_on)) AS age, amount_cents
      FROM e JOIN l USING (loan_id) WHERE kind = 'recovery'),
s AS (SELECT age, sum(amount_cents) / (SELECT nullif(sum(loss), 0) FROM l WHERE l.age >= r.age) AS share FROM r GROUP BY age),
c AS (SELECT year(start) AS charge_off_year, loss,
             coalesce((SELECT sum(amount_cents) FROM r WHERE r.loan_id = l.loan_id), 0) AS recovered,
             loss * coalesce((SELECT sum(share) FROM s WHERE s.age > l.age), 0) AS coming FROM l)
SELECT CAST(charge_off_year AS INTEGER) AS charge_off_year, count(*) AS loans, CAST(sum(loss) AS BIGINT) AS charged_off_cents,
       CAST(sum(recovered) AS BIGINT) AS recovered_cents, sum(recovered) + sum(coming) AS expected_cents
FROM c GROUP BY charge_off_year
"""


def recovery_forecast(ledger: DataFrame, as_of: datetime.date = LAST_DAY) -> DataFrame:
    """What will have come back in the end of the money written off each year.

    One row per charge_off_year: loans, charged_off_cents, recovered_cents so far and
    expected_cents. The share of a loss that comes back some months after the
    charge-off is taken from all loans written off at least that long ago; younger
    ones are expected to follow.

    All loans written off in one month are equally old, so what is left after one
    pass over the ledger is a row per month of age, which one task sums up.
    """
    loan = Window.partitionBy("loan_id")
    entries = (entries_once(booked_by(ledger, as_of))
               .select("kind", "amount_cents", "booked_on", "entry_no", _first_of("charge_off").over(loan).alias("start"),
                       F.min("entry_no").over(loan).alias("first_no")).where(F.col("start").isNotNull()))
    own_age = months_between(F.lit(as_of), F.col("start"))
    recovery_age = F.greatest(months_between(F.col("booked_on"), F.col("start")), F.lit(0))
    sums = (entries.groupBy(own_age.alias("age"), recovery_age.alias("recovery_age"))
            .agg(F.count_if(F.col("entry_no") == F.col("first_no")).alias("loans"),
                 F.sum(amount_of("charge_off")).alias("loss"), F.sum(amount_of("recovery")).alias("recovered")))
    by_age = sums.groupBy("age").agg(*(F.sum(c).alias(c) for c in ("loans", "loss", "recovered")))
    came_back = sums.groupBy(F.col("recovery_age").alias("age")).agg(F.sum("recovered").alias("came_back"))
    oldest_first = Window.orderBy(F.col("age").desc())
    share = F.col("came_back") / F.nullif(F.sum("loss").over(oldest_first), F.lit(0))
    ages = (by_age.join(came_back, "age", "full").withColumn("share", share)
            .withColumn("coming", F.sum("share").over(oldest_first.rowsBetween(Window.unboundedPreceding, -1)))
            .where(F.col("loans") > 0))
    year = F.year(F.add_months(F.lit(as_of), -F.col("age")))
    expected = F.col("recovered") + F.col("loss") * F.coalesce("coming", F.lit(0.0))
    return ages.groupBy(year.alias("charge_off_year")).agg(
        F.sum("loans").alias("loans"), F.sum("loss").alias("charged_off_cents"),
        F.sum("recovered").alias("recovered_cents"), F.sum(expected).alias("expected_cents"))


def recovery_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recovery_forecast(read_table(spark, tables_dir, "loan_ledger"))
