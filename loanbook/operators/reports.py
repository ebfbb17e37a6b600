"""Loan-book reports over the loaded tables.

All reports are built from Spark's built-in aggregates. Aggregations on a
possibly hot key (one broker member_id holds about a tenth of all loans) rely
on partial, map-side aggregation, so a hot key is reduced to one row per
input partition before any shuffle; joins are made after pre-aggregation so
they never see the hot key's raw rows. Each report has its reference SQL
beside it (``*_SQL``) stating the same result over tables of the same names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.functions import dates, text
from loanbook.sources.tables import read_table


def as_double(name: str) -> Column:
    return F.col(name).cast("double")


def finite_or_null(name: str) -> Column:
    """The column as double, with NaN turned into null so aggregates skip it."""
    return F.when(~F.isnan(F.col(name)), F.col(name).cast("double"))


# ---------------------------------------------------------------- join

LOAN_REPAYMENT_JOIN_SQL = """
SELECT l.loan_id, l.member_id, l.funded_amnt, l.loan_status,
       r.total_rec_prncp, r.total_pymnt, r.last_pymnt_d, r.next_pymnt_d
FROM loans l JOIN loans_repayments r ON l.loan_id = r.loan_id
"""


def loan_repayment_join(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Every pair of a loan row and a repayment row with the same (non-null) loan_id."""
    left = loans.select("loan_id", "member_id", "funded_amnt", "loan_status")
    right = repayments.select("loan_id", "total_rec_prncp", "total_pymnt", "last_pymnt_d", "next_pymnt_d")
    return left.join(right, "loan_id")


def loan_repayment_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loan_repayment_join(read_table(spark, tables_dir, "loans"),
                               read_table(spark, tables_dir, "loans_repayments"))


# ---------------------------------------------------------------- per borrower

MEMBER_LOAN_SUMMARY_SQL = """
SELECT member_id, count(*) AS loans, count(DISTINCT loan_id) AS distinct_loans,
       sum(CAST(funded_amnt AS DOUBLE)) AS funded_total,
       avg(CAST(int_rate AS DOUBLE)) FILTER (WHERE NOT isnan(int_rate)) AS avg_int_rate
FROM loans WHERE member_id IS NOT NULL GROUP BY member_id
"""


def member_loan_summary(loans: DataFrame) -> DataFrame:
    """Per member_id: loan rows, distinct loan ids, funded total and mean rate.

    The distinct count is planned by Spark as an aggregation on
    (member_id, loan_id) first, so the broker's rows spread over many tasks.
    """
    return (loans.where(F.col("member_id").isNotNull())
            .groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.countDistinct("loan_id").alias("distinct_loans"),
                 F.sum(as_double("funded_amnt")).alias("funded_total"),
                 F.avg(finite_or_null("int_rate")).alias("avg_int_rate")))


def member_loan_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_loan_summary(read_table(spark, tables_dir, "loans"))


CUSTOMER_CREDIT_SUMMARY_SQL = """
WITH l AS (SELECT member_id, count(*) AS listings FROM customers
           WHERE member_id IS NOT NULL GROUP BY member_id),
     h AS (SELECT member_id, count(*) AS history_records,
                  max(CAST(delinq_2yrs AS DOUBLE)) FILTER (WHERE NOT isnan(delinq_2yrs)) AS delinq_2yrs_max,
                  max(CAST(pub_rec AS DOUBLE)) FILTER (WHERE NOT isnan(pub_rec)) AS pub_rec_max,
                  max(CAST(pub_rec_bankruptcies AS DOUBLE))
                      FILTER (WHERE NOT isnan(pub_rec_bankruptcies)) AS bankruptcies_max,
                  sum(CAST(total_rec_late_fee AS DOUBLE))
                      FILTER (WHERE NOT isnan(total_rec_late_fee)) AS late_fee_total
           FROM loans_defaulters WHERE member_id IS NOT NULL GROUP BY member_id)
SELECT l.member_id, l.listings, coalesce(h.history_records, 0) AS history_records,
       h.delinq_2yrs_max, h.pub_rec_max, h.bankruptcies_max, h.late_fee_total
FROM l LEFT JOIN h ON l.member_id = h.member_id
"""


def customer_credit_summary(customers: DataFrame, defaulters: DataFrame) -> DataFrame:
    """One row per listed member_id with its listing count and credit-history aggregates.

    Both sides are aggregated to one row per member before the join.
    """
    listings = (customers.where(F.col("member_id").isNotNull())
                .groupBy("member_id").agg(F.count(F.lit(1)).alias("listings")))
    history = (defaulters.where(F.col("member_id").isNotNull())
               .groupBy("member_id")
               .agg(F.count(F.lit(1)).alias("history_records"),
                    F.max(finite_or_null("delinq_2yrs")).alias("delinq_2yrs_max"),
                    F.max(finite_or_null("pub_rec")).alias("pub_rec_max"),
                    F.max(finite_or_null("pub_rec_bankruptcies")).alias("bankruptcies_max"),
                    F.sum(finite_or_null("total_rec_late_fee")).alias("late_fee_total")))
    return (listings.join(history, "member_id", "left")
            .select("member_id", "listings",
                    F.coalesce("history_records", F.lit(0)).alias("history_records"),
                    "delinq_2yrs_max", "pub_rec_max", "bankruptcies_max", "late_fee_total"))


def customer_credit_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_credit_summary(read_table(spark, tables_dir, "customers"),
                                   read_table(spark, tables_dir, "loans_defaulters"))


# ---------------------------------------------------------------- loan book breakdowns

LOAN_BOOK_BY_GRADE_STATUS_SQL = """
WITH g AS (SELECT member_id, min(upper(trim(grade))) AS grade FROM customers
           WHERE grade IS NOT NULL AND trim(grade) <> '' GROUP BY member_id)
SELECT g.grade, l.loan_status, count(*) AS loans,
       sum(CAST(l.funded_amnt AS DOUBLE)) AS funded_total,
       avg(CAST(l.int_rate AS DOUBLE)) FILTER (WHERE NOT isnan(l.int_rate)) AS avg_int_rate
FROM loans l LEFT JOIN g ON l.member_id = g.member_id
GROUP BY g.grade, l.loan_status
"""


def member_grades(customers: DataFrame) -> DataFrame:
    """One grade per member_id: the smallest trimmed, upper-cased, non-empty grade listed."""
    grade = F.upper(F.trim(F.col("grade")))
    return (customers.select("member_id", grade.alias("grade"))
            .where(F.col("member_id").isNotNull() & F.col("grade").isNotNull() & (F.col("grade") != ""))
            .groupBy("member_id").agg(F.min("grade").alias("grade")))


def loan_book_by_grade_status(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Loans, funded total and mean rate per (grade, loan_status).

    Loans are first aggregated per (member_id, loan_status), which folds the
    broker's rows into a handful before they meet the grade join.
    """
    rate = finite_or_null("int_rate")
    per_member = (loans.groupBy("member_id", "loan_status")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.sum(as_double("funded_amnt")).alias("funded"),
                       F.sum(rate).alias("rate_sum"),
                       F.count(rate).alias("rate_n")))
    joined = per_member.join(member_grades(customers), "member_id", "left")
    return (joined.groupBy("grade", "loan_status")
            .agg(F.sum("n").alias("loans"),
                 F.sum("funded").alias("funded_total"),
                 F.sum("rate_sum").alias("rate_sum"),
                 F.sum("rate_n").alias("rate_n"))
            .select("grade", "loan_status", "loans", "funded_total",
                    F.when(F.col("rate_n") > 0, F.col("rate_sum") / F.col("rate_n")).alias("avg_int_rate")))


def loan_book_by_grade_status_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loan_book_by_grade_status(read_table(spark, tables_dir, "loans"),
                                     read_table(spark, tables_dir, "customers"))


ISSUANCE_BY_MONTH_SQL = """
WITH m AS (
  SELECT *, trim(issue_d) AS t FROM loans),
p AS (
  SELECT *, CASE
    WHEN regexp_full_match(t, '[A-Za-z]{3}-[0-9]{4}')
         AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                           lower(substr(t, 1, 3))) IS NOT NULL
      THEN make_date(CAST(substr(t, 5, 4) AS INTEGER),
                     list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                   lower(substr(t, 1, 3))), 1)
    WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
      THEN CAST(date_trunc('month', try_cast(t AS DATE)) AS DATE)
  END AS issue_month FROM m)
SELECT issue_month, count(*) AS loans, sum(CAST(funded_amnt AS DOUBLE)) AS funded_total,
       avg(CAST(int_rate AS DOUBLE)) FILTER (WHERE NOT isnan(int_rate)) AS avg_int_rate
FROM p GROUP BY issue_month
"""


def issuance_by_month(loans: DataFrame) -> DataFrame:
    """Loans, funded total and mean rate per issue month (null month as its own group)."""
    return (loans.groupBy(dates.issue_month(F.col("issue_d")).alias("issue_month"))
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.sum(as_double("funded_amnt")).alias("funded_total"),
                 F.avg(finite_or_null("int_rate")).alias("avg_int_rate")))


def issuance_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issuance_by_month(read_table(spark, tables_dir, "loans"))


# ---------------------------------------------------------------- top-k reports

def top_emp_titles(customers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` job titles with most distinct borrowers, after normalising each title.

    Ranked by members descending, then title ascending (code-point order).
    The distinct count aggregates by (title, member_id) first, so a very
    common title spreads over many tasks; Spark then computes the top ``k``
    per partition and merges them once.
    """
    listed = (customers.where(F.col("member_id").isNotNull() & F.col("emp_title").isNotNull())
              .select("member_id", "emp_title"))
    titled = (text.with_normal_title(listed, "emp_title", "title")
              .select("member_id", "title").where(F.col("title") != ""))
    counts = titled.groupBy("title").agg(F.countDistinct("member_id").alias("members"))
    top = counts.orderBy(F.col("members").desc(), F.col("title").asc()).limit(k)
    order = Window.orderBy(F.col("members").desc(), F.col("title").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "title", "members")


def top_emp_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_emp_titles(read_table(spark, tables_dir, "customers"))


BORROWER_CONCENTRATION_SQL = """
WITH per AS (SELECT member_id, count(*) AS loans, sum(CAST(funded_amnt AS DOUBLE)) AS funded
             FROM loans WHERE member_id IS NOT NULL GROUP BY member_id),
tot AS (SELECT sum(CAST(funded_amnt AS DOUBLE)) AS total FROM loans),
top AS (SELECT * FROM per ORDER BY funded DESC NULLS LAST, member_id ASC LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY funded DESC NULLS LAST, member_id ASC) AS INTEGER) AS rank,
       member_id, loans, funded, funded / (SELECT total FROM tot) AS share
FROM top
"""


def borrower_concentration(loans: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` members with the largest funded sums and their share of the whole book.

    The book total is a scalar subquery over all loan rows (null members
    included), evaluated once; the top ``k`` is a per-partition top-k merge.
    """
    per_member = (loans.where(F.col("member_id").isNotNull())
                  .groupBy("member_id")
                  .agg(F.count(F.lit(1)).alias("loans"),
                       F.sum(as_double("funded_amnt")).alias("funded")))
    order = [F.col("funded").desc_nulls_last(), F.col("member_id").asc()]
    top = per_member.orderBy(*order).limit(k)
    total = loans.select(F.sum(as_double("funded_amnt"))).scalar()
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "member_id", "loans", "funded", (F.col("funded") / total).alias("share"))


def borrower_concentration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return borrower_concentration(read_table(spark, tables_dir, "loans"))
