"""Which running loans will fall behind within six months, learned from how earlier ones paid.

Every loan is looked at on every past month end: how late it is and was, what it
paid of what fell due, and what became of it in the six months after. All
features are coarse steps, so the loan-months of any ledger sum up to a bounded
number of different cases with their counts, and the model is fitted to those.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.operators.arrears import BANDS, monthly_states
from loanbook.operators.ledger import booked_by
from loanbook.plans import workspace
from loanbook.sources.tables import read_table

#: Months that a loan is watched for falling behind, and months that its record reaches back.
MONTHS_AHEAD = 6
MONTHS_BACK = 6

#: Bands that count as behind. Loans already in one are not scored.
BEHIND = tuple(name for name, last in BANDS if last is None or last > 30)

#: Each feature takes whole values from 0 up to the number given here.
FEATURES = {"late_now": 2, "worst_band": 4, "months_late": 6, "bounced": 2, "age": 5, "paid_of_due": 4}


def _step(value: Column, *limits: float) -> Column:
    """How many of the limits a value reaches."""
    return sum((F.when(value >= limit, 1).otherwise(0) for limit in limits), F.lit(0))


def payment_record(ledger: DataFrame, as_of: datetime.date) -> DataFrame:
    """One row per month end up to ``as_of`` and loan then running and at most 30 days late: the features and the outcome.

    ``fell_behind`` is whether the loan was charged off or more than 30 days late at one
    of the next six month ends. It is null where they had not all passed by ``as_of``.
    """
    months = monthly_states(booked_by(ledger, as_of), F.lit(as_of)).withColumn(
        "month", 12 * F.year("month_end") + F.month("month_end"))
    loan = Window.partitionBy("loan_id").orderBy("month")
    back, ahead = loan.rangeBetween(1 - MONTHS_BACK, 0), loan.rangeBetween(1, MONTHS_AHEAD)
    band = F.array_position(F.array(*(F.lit(name) for name, _ in BANDS)), F.col("state")).cast("int") - 1
    state = F.col("state")
    fell_behind = F.coalesce(F.max(state.isin(*BEHIND, "charged_off")).over(ahead), F.lit(False))
    due = F.col("due_cents") - F.coalesce(F.first("due_cents").over(loan.rangeBetween(-3, 0)), F.lit(0))
    paid = F.col("paid_cents") - F.coalesce(F.first("paid_cents").over(loan.rangeBetween(-3, 0)), F.lit(0))
    following = as_of + datetime.timedelta(1)
    last_month = 12 * following.year + following.month - 1  # the last one whose end has passed
    return (months.select(
        "loan_id", "month_end", "state", band.alias("late_now"), F.max(band).over(back).alias("worst_band"),
        F.count_if(F.col("days_past_due") > 0).over(back).cast("int").alias("months_late"),
        F.least("reversals", F.lit(2)).cast("int").alias("bounced"),
        _step(F.col("month") - F.min("month").over(loan), 3, 6, 12, 24, 36).alias("age"),
        F.when(due > 0, _step(paid / due, 0.3, 0.6, 0.9, 1.1)).otherwise(3).alias("paid_of_due"),
        F.when(F.col("month") + MONTHS_AHEAD <= last_month, fell_behind).alias("fell_behind"))
        .where(state.isin(*(name for name, _ in BANDS if name not in BEHIND))).drop("state"))


def _indicators() -> Column:
    """One 0 or 1 for each value from 1 on that a feature may take."""
    return array_to_vector(F.array(*(F.when(F.col(name) == value, 1.0).otherwise(0.0)
                                     for name, most in FEATURES.items() for value in range(1, most + 1))))


def fit_early_warning(record: DataFrame) -> LogisticRegressionModel:
    """A logistic regression on the loan-months whose outcome is known.

    Half a loan of either outcome is added, so that it can be fitted to any record, an empty one too.
    """
    cases = (record.where(F.col("fell_behind").isNotNull())
             .groupBy(*FEATURES, F.col("fell_behind").cast("double").alias("label"))
             .agg(F.count(F.lit(1)).cast("double").alias("loans")))
    added = record.sparkSession.createDataFrame([(*(0 for _ in FEATURES), label, 0.5) for label in (0.0, 1.0)],
                                                ", ".join(f"{n} int" for n in FEATURES) + ", label double, loans double")
    # In one order, so that equal cases give the very same model.
    cases = cases.unionByName(added).repartition(1).sortWithinPartitions(*FEATURES, "label", "loans")
    return (LogisticRegression(weightCol="loans", regParam=1e-4, maxIter=100)
            .fit(workspace.written_once(cases, "early-warning").select("label", "loans", _indicators().alias("features"))))


def early_warnings(ledger: DataFrame, as_of: datetime.date = datetime.date(2018, 6, 30)) -> DataFrame:
    """loan_id and the probability that it falls behind within six months, for loans running at ``as_of``.

    Loans more than 30 days late by then are left out. Later entries are not looked at.
    """
    record = payment_record(ledger, as_of)
    model = fit_early_warning(record)
    latest = record.where(F.col("month_end") == F.lit(as_of)).select("loan_id", _indicators().alias("features"))
    return model.transform(latest).select("loan_id", vector_to_array("probability")[1].alias("probability"))


def early_warning_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return early_warnings(read_table(spark, tables_dir, "loan_ledger"))
