"""What running loans still owe: month by month from the ledger, and what to set aside for losses."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.operators import arrears
from loanbook.operators.cohorts import recovery_forecast
from loanbook.operators.ledger import CLOSING_KINDS, booked_by, entries_once
from loanbook.operators.loan_master import preferred_loan_rows
from loanbook.operators.snapshots import latest_repayment_snapshot
from loanbook.plans import workspace
from loanbook.sources.tables import read_table

LAST_DAY = datetime.date(2018, 12, 31)


# ---------------------------------------------------------------- month by month

def _booked(step: Column, entry: Column, rate: Column) -> Column:
    """The step that follows ``step`` with one more entry: its month, interest, loss and the balance after it."""
    balance, kind, amount = step["balance"], entry["kind"], entry["amount_cents"]
    interest = F.when((kind == "instalment") & ~step["closed"], F.floor(balance * rate / 1200 + 0.5)).otherwise(F.lit(0))
    closing = kind.isin(*CLOSING_KINDS)
    after = (F.when(step["closed"] | closing, F.lit(0))
             .when(kind.isin("disbursement", "reversal"), balance + amount)
             .when(kind == "payment", F.greatest(balance - amount, F.lit(0)))
             .otherwise(balance + interest))
    return F.struct(F.trunc(entry["booked_on"], "month").alias("month"), interest.cast("long").alias("interest"),
                    F.when(closing, balance).otherwise(F.lit(0)).cast("long").alias("written_off"),
                    after.cast("long").alias("balance"), (step["closed"] | closing).alias("closed"))


def rated_ledger(ledger: DataFrame, loans: DataFrame, as_of: datetime.date = LAST_DAY) -> DataFrame:
    """Per loan its entries in order of booking, and the yearly rate from the loans table; null if not a finite number."""
    entries = (entries_once(booked_by(ledger, as_of)).groupBy("loan_id")
               .agg(F.array_sort(F.collect_list(F.struct("booked_on", "entry_no", "kind", "amount_cents"))).alias("entries")))
    rate = F.col("int_rate").cast("double")
    rates = preferred_loan_rows(loans).select("loan_id", F.when(F.abs(rate) < float("inf"), rate).alias("rate"))
    return entries.join(rates, "loan_id", "left")


def monthly_balances(rated: DataFrame, as_of: datetime.date = LAST_DAY) -> DataFrame:
    """One row per loan and month: interest_cents and written_off_cents of the month, balance_cents at its end.

    ``rated`` is the result of :func:`rated_ledger`; loans without a rate or a
    disbursement are left out. Disbursements and bounced payments raise the
    balance, payments lower it to 0 at least, and every instalment adds a month's
    interest in whole cents, halves up. Closing a loan writes off the rest and ends
    its months; other loans have every month up to ``as_of``.

    Interest depends on the rounded balance before it, so a loan's entries, a few
    hundred at most, are gone through one by one, in one expression.
    """
    paid_out = F.exists("entries", lambda e: e["kind"] == "disbursement")
    start = F.struct(F.lit(None).cast("date").alias("month"), F.lit(0).cast("long").alias("interest"),
                     F.lit(0).cast("long").alias("written_off"), F.lit(0).cast("long").alias("balance"),
                     F.lit(False).alias("closed"))
    steps = F.aggregate("entries", F.array(start), lambda done, entry: F.concat(
        done, F.when(F.element_at(done, -1)["closed"], F.slice(done, 1, 0))
        .otherwise(F.array(_booked(F.element_at(done, -1), entry, F.col("rate"))))))
    months = (rated.where(paid_out & F.col("rate").isNotNull())
              .select("loan_id", F.posexplode(F.slice(steps, F.lit(2), F.size("entries"))).alias("position", "step"))
              .groupBy("loan_id", "step.month")
              .agg(F.sum("step.interest").alias("interest"), F.sum("step.written_off").alias("written_off"),
                   F.max_by("step.balance", "position").alias("balance"), F.max("step.closed").alias("closed")))
    following = F.lead("month").over(Window.partitionBy("loan_id").orderBy("month"))
    last = F.when(F.col("closed"), F.col("month")).otherwise(F.trunc(F.lit(as_of), "month"))
    until = F.coalesce(F.add_months(F.col("following"), -1), last)
    own = lambda name: F.when(F.col("month") == F.col("first"), F.col(name)).otherwise(F.lit(0).cast("long"))
    return (months.withColumn("following", following).withColumn("first", F.col("month"))
            .withColumn("month", F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))))
            .select("loan_id", "month", own("interest").alias("interest_cents"),
                    own("written_off").alias("written_off_cents"), F.col("balance").alias("balance_cents")))


def write_monthly_balances(spark: SparkSession, ledger: DataFrame, loans: DataFrame, folder: str,
                           as_of: datetime.date = LAST_DAY) -> DataFrame:
    """Write the loans' months to ``<folder>/loans``, each month's totals to ``<folder>/months``, and
    the ids of loans left out for want of a rate to ``<folder>/without_rate``; the loans' months."""
    rated = workspace.written_once(rated_ledger(ledger, loans, as_of), "rated-ledger")
    monthly_balances(rated, as_of).write.mode("overwrite").parquet(f"{folder}/loans")
    rated.where(F.col("rate").isNull()).select("loan_id").write.mode("overwrite").parquet(f"{folder}/without_rate")
    balances = spark.read.parquet(f"{folder}/loans")
    (balances.groupBy("month").agg(F.count(F.lit(1)).alias("loans"), *(F.sum(c).alias(c) for c in balances.columns[2:]))
     .write.mode("overwrite").parquet(f"{folder}/months"))
    return balances


def monthly_balances_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_monthly_balances(spark, read_table(spark, tables_dir, "loan_ledger"), read_table(spark, tables_dir, "loans"),
                                  workspace.fresh_folder(spark, "monthly-balances"))


# ---------------------------------------------------------------- what to set aside

#: The arrears band that each status of a running loan stands for.
BAND_OF_STATUS = {"Current": "0", "In Grace Period": "1-15", "Late (16-30 days)": "16-30",
                  "Late (31-120 days)": "31-120", "Default": "121+"}


def charge_off_chances(ledger: DataFrame, months: int = 12) -> dict[str, float]:
    """The chance of a loan in each arrears band to be charged off within ``months``, if loans move as before."""
    moves, _ = arrears.band_history(ledger)
    ahead = np.linalg.matrix_power(arrears.transition_matrix(moves), months)
    lost = arrears.STATES.index("charged_off")
    return {band: float(ahead[i, lost]) for i, (band, _) in enumerate(arrears.BANDS)}


def lost_share(ledger: DataFrame) -> float:
    """The share of written-off money that never comes back, by the forecast of recoveries; 1 without any loss."""
    totals = recovery_forecast(ledger).agg(F.sum("charged_off_cents"), F.sum("expected_cents")).first()
    return max(0.0, 1 - totals[1] / totals[0]) if totals[0] else 1.0


def loss_provision(loans: DataFrame, repayments: DataFrame, chances: dict[str, float], loss_share: float) -> DataFrame:
    """What to set aside for each running loan: loan_id, band, outstanding, charge_off_chance and provision.

    The provision is what the loan still owes, times its band's chance of a
    charge-off, times the share lost then. Without a known repayment nothing was
    repaid; without a funded amount outstanding and provision are null.
    """
    known = lambda name: F.when(~F.isnan(name), F.col(name).cast("double"))
    table = F.create_map(*(F.lit(v) for pair in BAND_OF_STATUS.items() for v in pair))
    chance = F.create_map(*(F.lit(v) for pair in chances.items() for v in pair))
    funded = known("funded_amnt")
    outstanding = F.when(funded.isNotNull(), F.greatest(funded - F.coalesce(known("total_rec_prncp"), F.lit(0.0)), F.lit(0.0)))
    return (preferred_loan_rows(loans).where(F.col("loan_status").isin(*BAND_OF_STATUS))
            .join(latest_repayment_snapshot(repayments).select("loan_id", "total_rec_prncp"), "loan_id", "left")
            .select("loan_id", table[F.col("loan_status")].alias("band"), outstanding.alias("outstanding"))
            .withColumn("charge_off_chance", chance[F.col("band")])
            .withColumn("provision", F.col("outstanding") * F.col("charge_off_chance") * loss_share))


def write_loss_provision(spark: SparkSession, loans: DataFrame, repayments: DataFrame, ledger: DataFrame,
                         folder: str) -> DataFrame:
    """Write the provision per loan to ``<folder>/loans`` and the totals per band to ``<folder>/bands``; the loans."""
    loss_provision(loans, repayments, charge_off_chances(ledger), lost_share(ledger)).write.mode("overwrite").parquet(
        f"{folder}/loans")
    provided = spark.read.parquet(f"{folder}/loans")
    (provided.groupBy("band").agg(F.count(F.lit(1)).alias("loans"), F.sum("outstanding").alias("outstanding"),
                                  F.sum("provision").alias("provision"))
     .write.mode("overwrite").parquet(f"{folder}/bands"))
    return provided


def loss_provision_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    loans, repayments, ledger = (read_table(spark, tables_dir, n) for n in ("loans", "loans_repayments", "loan_ledger"))
    return write_loss_provision(spark, loans, repayments, ledger, workspace.fresh_folder(spark, "loss-provision"))
