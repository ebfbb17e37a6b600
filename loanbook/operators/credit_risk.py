"""Credit-risk reports: outcomes by grade and by credit history, cohort repayment, exposure by state.

A loan's outcome is its final status: finished loans are fully paid, charged
off or defaulted (including the "does not meet the credit policy" forms), and
bad loans are the charged-off and defaulted ones. A loan listed in several rows
counts once, by the rule of ``each_loan_once``. Repayment totals come from the latest repayment snapshot of each
loan (one row per loan_id), so a resent snapshot never doubles a repayment.

Every report aggregates loans per borrower (or per loan) before it meets the
borrower attributes, so a broker account holding a large share of all loans
reaches each join as a handful of pre-aggregated rows. Borrower attributes are
reduced to one row per member_id first, and repayments to one row per loan_id,
so no join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loanbook.functions import dates
from loanbook.operators.hot_keys import join_spread
from loanbook.operators.loan_versions import (BAD_STATUSES, EACH_LOAN_ONCE_SQL, GOOD_STATUSES, each_loan_once,
                                              identified_loans, unidentified_loans)
from loanbook.operators.snapshots import LATEST_REPAYMENT_SNAPSHOT_SQL, latest_repayment_snapshot
from loanbook.sources.tables import read_table


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_BAD_SQL = _sql_list(BAD_STATUSES)
_FINISHED_SQL = _sql_list(BAD_STATUSES + GOOD_STATUSES)


def is_bad(status: Column) -> Column:
    """True when the loan ended charged off or in default; false otherwise (also for null)."""
    return F.coalesce(F.trim(status).isin(*BAD_STATUSES), F.lit(False))


def is_finished(status: Column) -> Column:
    """True when the loan has ended, well or badly; false while running or unknown."""
    return F.coalesce(F.trim(status).isin(*(BAD_STATUSES + GOOD_STATUSES)), F.lit(False))


def _double(name: str) -> Column:
    return F.col(name).cast("double")


def _rate(numerator: str, denominator: str) -> Column:
    return F.when(F.col(denominator) > 0, F.col(numerator) / F.col(denominator))


def _outcome_sums(prefix: str = "") -> list[Column]:
    """Loans, finished, bad and funded sums of pre-aggregated rows (columns n, finished, bad, funded)."""
    return [F.sum(f"{prefix}n").alias("loans"),
            F.sum(f"{prefix}finished").alias("finished_loans"),
            F.sum(f"{prefix}bad").alias("bad_loans"),
            F.sum(f"{prefix}funded").alias("funded_total"),
            F.sum(f"{prefix}bad_funded").alias("bad_funded")]


def outcomes_per_member(loans: DataFrame) -> DataFrame:
    """Per member_id (null kept as its own group): loans, finished, bad and funded sums.

    Each loan counts once. Partial aggregation folds a hot
    member's rows on every task before the shuffle.
    """
    funded = _double("funded_amnt")
    bad = is_bad(F.col("loan_status"))
    return (each_loan_once(loans)
            .groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(is_finished(F.col("loan_status")), 1)).alias("finished"),
                 F.count(F.when(bad, 1)).alias("bad"),
                 F.sum(funded).alias("funded"),
                 F.coalesce(F.sum(F.when(bad, funded)), F.lit(0.0)).alias("bad_funded")))


def _finish(grouped: DataFrame, keys: list[str]) -> DataFrame:
    return grouped.select(*keys, "loans", "finished_loans", "bad_loans",
                          _rate("bad_loans", "finished_loans").alias("bad_rate"),
                          "funded_total", "bad_funded")


# ---------------------------------------------------------------- by grade

def member_ratings(customers: DataFrame) -> DataFrame:
    """One (grade, sub_grade) per member_id, both trimmed and upper-cased, from one listing.

    The member's smallest non-empty grade, and the smallest sub-grade among
    the listings carrying that grade (null when none has one).
    """
    grade = F.upper(F.trim("grade"))
    sub = F.upper(F.trim("sub_grade"))
    listed = (customers.select("member_id", grade.alias("g"), sub.alias("s"))
              .where(F.col("member_id").isNotNull() & F.col("g").isNotNull() & (F.col("g") != "")))
    # The minimum struct takes the smallest grade, then a listing that has a
    # sub-grade over one that lacks it, then the smallest sub-grade.
    missing = F.col("s").isNull() | (F.col("s") == "")
    best = listed.groupBy("member_id").agg(
        F.min(F.struct("g", missing.alias("missing"), "s")).alias("r"))
    return best.select("member_id", F.col("r.g").alias("grade"),
                       F.when(~F.col("r.missing"), F.col("r.s")).alias("sub_grade"))


GRADE_DEFAULT_RATES_SQL = f"""
WITH c AS (SELECT member_id, upper(trim(grade)) AS g, upper(trim(sub_grade)) AS s FROM customers
           WHERE member_id IS NOT NULL AND grade IS NOT NULL AND trim(grade) <> ''),
     g AS (SELECT member_id, min(g) AS grade FROM c GROUP BY member_id),
     r AS (SELECT g.member_id, g.grade, min(c.s) FILTER (WHERE c.s IS NOT NULL AND c.s <> '') AS sub_grade
           FROM g JOIN c ON g.member_id = c.member_id AND g.grade = c.g GROUP BY g.member_id, g.grade),
     l AS ({EACH_LOAN_ONCE_SQL})
SELECT r.grade, r.sub_grade, count(*) AS loans,
       count(*) FILTER (WHERE trim(l.loan_status) IN ({_FINISHED_SQL})) AS finished_loans,
       count(*) FILTER (WHERE trim(l.loan_status) IN ({_BAD_SQL})) AS bad_loans,
       CASE WHEN count(*) FILTER (WHERE trim(l.loan_status) IN ({_FINISHED_SQL})) > 0
            THEN count(*) FILTER (WHERE trim(l.loan_status) IN ({_BAD_SQL}))
                 / count(*) FILTER (WHERE trim(l.loan_status) IN ({_FINISHED_SQL})) END AS bad_rate,
       sum(CAST(l.funded_amnt AS DOUBLE)) AS funded_total,
       coalesce(sum(CAST(l.funded_amnt AS DOUBLE)) FILTER (WHERE trim(l.loan_status) IN ({_BAD_SQL})), 0)
           AS bad_funded
FROM l LEFT JOIN r ON l.member_id = r.member_id
GROUP BY r.grade, r.sub_grade
"""


def grade_default_rates(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Per (grade, sub_grade) of the borrower: loans, finished and bad loans, bad rate, funded sums.

    The bad rate is bad loans over finished loans (null while none has
    finished); loans of unlisted borrowers fall in the null grade.
    """
    joined = outcomes_per_member(loans).join(member_ratings(customers), "member_id", "left")
    return _finish(joined.groupBy("grade", "sub_grade").agg(*_outcome_sums()), ["grade", "sub_grade"])


def grade_default_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grade_default_rates(read_table(spark, tables_dir, "loans"),
                               read_table(spark, tables_dir, "customers"))


# ---------------------------------------------------------------- by credit history

DELINQUENCY_BUCKETS = ("none", "one", "two_or_more", "unknown")
PUBLIC_RECORD_BUCKETS = ("none", "one_or_more", "unknown")


def member_history_buckets(defaulters: DataFrame) -> DataFrame:
    """Per member_id: the largest delinquency and public-record counts over its history rows, bucketed.

    NaN and infinite counts are ignored; a member whose every count is
    missing falls in "unknown", as does a member without history rows.
    """
    def finite(name: str) -> Column:
        v = _double(name)
        return F.when(~F.isnan(v) & (F.abs(v) != float("inf")), v)

    most = (defaulters.where(F.col("member_id").isNotNull())
            .groupBy("member_id")
            .agg(F.max(finite("delinq_2yrs")).alias("delinq"), F.max(finite("pub_rec")).alias("pub")))
    return most.select(
        "member_id",
        F.when(F.col("delinq").isNull(), "unknown").when(F.col("delinq") <= 0, "none")
        .when(F.col("delinq") < 2, "one").otherwise("two_or_more").alias("delinquency"),
        F.when(F.col("pub").isNull(), "unknown").when(F.col("pub") <= 0, "none")
        .otherwise("one_or_more").alias("public_records"))


DELINQUENCY_VS_OUTCOME_SQL = f"""
WITH h AS (SELECT member_id,
                  max(CAST(delinq_2yrs AS DOUBLE)) FILTER (WHERE NOT isnan(delinq_2yrs) AND NOT isinf(delinq_2yrs)) AS d,
                  max(CAST(pub_rec AS DOUBLE)) FILTER (WHERE NOT isnan(pub_rec) AND NOT isinf(pub_rec)) AS p
           FROM loans_defaulters WHERE member_id IS NOT NULL GROUP BY member_id),
     b AS (SELECT member_id,
                  CASE WHEN d IS NULL THEN 'unknown' WHEN d <= 0 THEN 'none' WHEN d < 2 THEN 'one'
                       ELSE 'two_or_more' END AS delinquency,
                  CASE WHEN p IS NULL THEN 'unknown' WHEN p <= 0 THEN 'none' ELSE 'one_or_more' END
                      AS public_records
           FROM h),
     l AS ({EACH_LOAN_ONCE_SQL})
SELECT coalesce(b.delinquency, 'unknown') AS delinquency,
       coalesce(b.public_records, 'unknown') AS public_records, count(*) AS loans,
       count(*) FILTER (WHERE trim(l.loan_status) IN ({_FINISHED_SQL})) AS finished_loans,
       count(*) FILTER (WHERE trim(l.loan_status) IN ({_BAD_SQL})) AS bad_loans,
       CASE WHEN count(*) FILTER (WHERE trim(l.loan_status) IN ({_FINISHED_SQL})) > 0
            THEN count(*) FILTER (WHERE trim(l.loan_status) IN ({_BAD_SQL}))
                 / count(*) FILTER (WHERE trim(l.loan_status) IN ({_FINISHED_SQL})) END AS bad_rate,
       sum(CAST(l.funded_amnt AS DOUBLE)) AS funded_total,
       coalesce(sum(CAST(l.funded_amnt AS DOUBLE)) FILTER (WHERE trim(l.loan_status) IN ({_BAD_SQL})), 0)
           AS bad_funded
FROM l LEFT JOIN b ON l.member_id = b.member_id
GROUP BY 1, 2
"""


def delinquency_vs_outcome(loans: DataFrame, defaulters: DataFrame) -> DataFrame:
    """Loan outcomes per bucket of the borrower's delinquencies (two years) and public records.

    Buckets: delinquency none / one / two_or_more / unknown and public
    records none / one_or_more / unknown. Shows whether the credit-history
    table ranks risk: the bad rate should rise with either count.
    """
    joined = (outcomes_per_member(loans).join(member_history_buckets(defaulters), "member_id", "left")
              .select(F.coalesce("delinquency", F.lit("unknown")).alias("delinquency"),
                      F.coalesce("public_records", F.lit("unknown")).alias("public_records"),
                      "n", "finished", "bad", "funded", "bad_funded"))
    return _finish(joined.groupBy("delinquency", "public_records").agg(*_outcome_sums()),
                   ["delinquency", "public_records"])


def delinquency_vs_outcome_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delinquency_vs_outcome(read_table(spark, tables_dir, "loans"),
                                  read_table(spark, tables_dir, "loans_defaulters"))


# ---------------------------------------------------------------- repayment by cohort

def loans_with_latest_repayment(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Each loan once with the latest snapshot's principal, interest and late fees received.

    The received amounts are null when the loan has no repayment row. Both
    sides of the join hold one row per loan_id and are partitioned by it;
    loans without an id are added after the join.
    """
    principal = latest_repayment_snapshot(repayments).select(
        "loan_id", _double("total_rec_prncp").alias("principal_repaid"),
        _double("total_rec_int").alias("interest"), _double("total_rec_late_fee").alias("late_fees"),
        F.lit(True).alias("has_repayment"))
    return (identified_loans(loans).join(principal, "loan_id", "left")
            .unionByName(unidentified_loans(loans), allowMissingColumns=True))


VINTAGE_REPAYMENT_CURVE_SQL = f"""
WITH s AS ({LATEST_REPAYMENT_SNAPSHOT_SQL}),
     l AS ({EACH_LOAN_ONCE_SQL}),
     j AS (SELECT l.*, CAST(s.total_rec_prncp AS DOUBLE) AS principal_repaid, s.loan_id AS s_id
           FROM l LEFT JOIN s ON l.loan_id = s.loan_id),
     m AS (SELECT *, trim(issue_d) AS t FROM j),
     p AS (SELECT *, CASE
       WHEN regexp_full_match(t, '[A-Za-z]{{3}}-[0-9]{{4}}')
            AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                              lower(substr(t, 1, 3))) IS NOT NULL
         THEN make_date(CAST(substr(t, 5, 4) AS INTEGER),
                        list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                      lower(substr(t, 1, 3))), 1)
       WHEN regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(date_trunc('month', try_cast(t AS DATE)) AS DATE)
     END AS issue_month FROM m)
SELECT issue_month, loan_status, count(*) AS loans, count(s_id) AS loans_with_repayment,
       sum(CAST(funded_amnt AS DOUBLE)) AS funded_total,
       coalesce(sum(principal_repaid), 0) AS principal_repaid,
       CASE WHEN sum(CAST(funded_amnt AS DOUBLE)) > 0
            THEN coalesce(sum(principal_repaid), 0) / sum(CAST(funded_amnt AS DOUBLE)) END AS repaid_share
FROM p GROUP BY issue_month, loan_status
"""


def vintage_repayment_curve(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Per issue month and loan status: loans, funded total, principal repaid and its share of funded.

    Comparing the share across issue months of the same status shows how
    cohorts of different ages repay. Loans without a repayment row add no
    principal; the share is null when nothing was funded.
    """
    joined = loans_with_latest_repayment(loans, repayments)
    grouped = (joined.groupBy(dates.issue_month(F.col("issue_d")).alias("issue_month"), "loan_status")
               .agg(F.count(F.lit(1)).alias("loans"),
                    F.count("has_repayment").alias("_with"),
                    F.sum(_double("funded_amnt")).alias("funded_total"),
                    F.coalesce(F.sum("principal_repaid"), F.lit(0.0)).alias("principal_repaid")))
    return grouped.select("issue_month", "loan_status", "loans",
                          F.col("_with").alias("loans_with_repayment"), "funded_total", "principal_repaid",
                          F.when(F.col("funded_total") > 0,
                                 F.col("principal_repaid") / F.col("funded_total")).alias("repaid_share"))


def vintage_repayment_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vintage_repayment_curve(read_table(spark, tables_dir, "loans"),
                                   read_table(spark, tables_dir, "loans_repayments"))


# ---------------------------------------------------------------- exposure by state

def member_states(customers: DataFrame) -> DataFrame:
    """One state per member_id: the smallest trimmed, upper-cased, non-empty addr_state listed."""
    state = F.upper(F.trim("addr_state"))
    return (customers.select("member_id", state.alias("addr_state"))
            .where(F.col("member_id").isNotNull() & F.col("addr_state").isNotNull()
                   & (F.col("addr_state") != ""))
            .groupBy("member_id").agg(F.min("addr_state").alias("addr_state")))


STATE_EXPOSURE_SQL = f"""
WITH s AS ({LATEST_REPAYMENT_SNAPSHOT_SQL}),
     l AS ({EACH_LOAN_ONCE_SQL}),
     j AS (SELECT l.*, CAST(s.total_rec_prncp AS DOUBLE) AS principal_repaid FROM l LEFT JOIN s
           ON l.loan_id = s.loan_id),
     st AS (SELECT member_id, min(upper(trim(addr_state))) AS addr_state FROM customers
            WHERE member_id IS NOT NULL AND addr_state IS NOT NULL AND trim(addr_state) <> ''
            GROUP BY member_id),
     per AS (SELECT st.addr_state, count(DISTINCT j.member_id) AS borrowers, count(*) AS loans,
                    sum(CAST(j.funded_amnt AS DOUBLE)) AS funded_total,
                    count(*) FILTER (WHERE trim(j.loan_status) NOT IN ({_FINISHED_SQL}))
                        AS running_loans,
                    coalesce(sum(CASE WHEN j.funded_amnt IS NOT NULL THEN
                                 greatest(CAST(j.funded_amnt AS DOUBLE) - coalesce(j.principal_repaid, 0), 0) END)
                        FILTER (WHERE trim(j.loan_status) NOT IN ({_FINISHED_SQL})), 0)
                        AS outstanding_principal
             FROM j LEFT JOIN st ON j.member_id = st.member_id GROUP BY st.addr_state)
SELECT addr_state, borrowers, loans, funded_total, running_loans, outstanding_principal,
       funded_total / (SELECT sum(funded_total) FROM per) AS funded_share
FROM per
"""


def state_exposure(loans: DataFrame, customers: DataFrame, repayments: DataFrame) -> DataFrame:
    """Per borrower state: borrowers, loans, funded total, running loans, outstanding principal, share.

    Outstanding principal sums, over running loans (of a known, unfinished status), the funded
    amount less the principal repaid in the latest snapshot, never below
    zero. Loans of unlisted borrowers fall in the null state. The share is
    the state's funded total over the whole book's.
    """
    funded = _double("funded_amnt")
    running = F.col("loan_status").isNotNull() & ~is_finished(F.col("loan_status"))
    left = F.when(funded.isNotNull(),
                  F.greatest(funded - F.coalesce(F.col("principal_repaid"), F.lit(0.0)), F.lit(0.0)))
    per_member = (loans_with_latest_repayment(loans, repayments)
                  .groupBy("member_id")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.sum(funded).alias("funded"),
                       F.count(F.when(running, 1)).alias("running"),
                       F.coalesce(F.sum(F.when(running, left)), F.lit(0.0)).alias("outstanding")))
    per_state = (per_member.join(member_states(customers), "member_id", "left")
                 .groupBy("addr_state")
                 .agg(F.count("member_id").alias("borrowers"),
                      F.sum("n").alias("loans"),
                      F.sum("funded").alias("funded_total"),
                      F.sum("running").alias("running_loans"),
                      F.sum("outstanding").alias("outstanding_principal")))
    # per_state holds one row per state, so the book total over an unpartitioned
    # window sums a few dozen rows in one task.
    book = F.sum("funded_total").over(Window.partitionBy())
    return per_state.select("addr_state", "borrowers", "loans", "funded_total", "running_loans",
                            "outstanding_principal", (F.col("funded_total") / book).alias("funded_share"))


def state_exposure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_exposure(read_table(spark, tables_dir, "loans"),
                          read_table(spark, tables_dir, "customers"),
                          read_table(spark, tables_dir, "loans_repayments"))


# ---------------------------------------------------------------- by purpose

def normal_purpose(purpose: Column) -> Column:
    """The loan purpose trimmed and lower-cased; empty text becomes null."""
    p = F.lower(F.trim(purpose))
    return F.when(p != "", p)


PURPOSE_DEFAULT_RATES_SQL = f"""
WITH l AS ({EACH_LOAN_ONCE_SQL}),
     p AS (SELECT *, CASE WHEN lower(trim(purpose)) <> '' THEN lower(trim(purpose)) END AS purpose_n FROM l)
SELECT purpose_n AS purpose, count(*) AS loans,
       count(*) FILTER (WHERE trim(loan_status) IN ({_FINISHED_SQL})) AS finished_loans,
       count(*) FILTER (WHERE trim(loan_status) IN ({_BAD_SQL})) AS bad_loans,
       CASE WHEN count(*) FILTER (WHERE trim(loan_status) IN ({_FINISHED_SQL})) > 0
            THEN count(*) FILTER (WHERE trim(loan_status) IN ({_BAD_SQL}))
                 / count(*) FILTER (WHERE trim(loan_status) IN ({_FINISHED_SQL})) END AS bad_rate,
       sum(CAST(funded_amnt AS DOUBLE)) AS funded_total,
       coalesce(sum(CAST(funded_amnt AS DOUBLE)) FILTER (WHERE trim(loan_status) IN ({_BAD_SQL})), 0)
           AS bad_funded
FROM p GROUP BY purpose_n
"""


def purpose_default_rates(loans: DataFrame) -> DataFrame:
    """Per loan purpose: loans, finished and bad loans, bad rate and funded sums.

    Purposes are few, so each is a hot key; the aggregate folds them on every
    task before the shuffle, leaving a handful of rows per task to move.
    """
    funded = _double("funded_amnt")
    bad = is_bad(F.col("loan_status"))
    grouped = (each_loan_once(loans)
               .groupBy(normal_purpose(F.col("purpose")).alias("purpose"))
               .agg(F.count(F.lit(1)).alias("loans"),
                    F.count(F.when(is_finished(F.col("loan_status")), 1)).alias("finished_loans"),
                    F.count(F.when(bad, 1)).alias("bad_loans"),
                    F.sum(funded).alias("funded_total"),
                    F.coalesce(F.sum(F.when(bad, funded)), F.lit(0.0)).alias("bad_funded")))
    return _finish(grouped, ["purpose"])


def purpose_default_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purpose_default_rates(read_table(spark, tables_dir, "loans"))


# ---------------------------------------------------------------- yield by grade

INTEREST_YIELD_BY_GRADE_SQL = f"""
WITH s AS ({LATEST_REPAYMENT_SNAPSHOT_SQL}),
     c AS (SELECT member_id, upper(trim(grade)) AS g, upper(trim(sub_grade)) AS s FROM customers
           WHERE member_id IS NOT NULL AND grade IS NOT NULL AND trim(grade) <> ''),
     g AS (SELECT member_id, min(g) AS grade FROM c GROUP BY member_id),
     l AS ({EACH_LOAN_ONCE_SQL}),
     j AS (SELECT l.member_id, CAST(l.funded_amnt AS DOUBLE) AS funded, s.loan_id AS s_id,
                  CAST(s.total_rec_prncp AS DOUBLE) AS prncp, CAST(s.total_rec_int AS DOUBLE) AS intr,
                  CAST(s.total_rec_late_fee AS DOUBLE) AS fee
           FROM l LEFT JOIN s ON l.loan_id = s.loan_id)
SELECT g.grade, count(*) AS loans, count(j.s_id) AS loans_with_repayment,
       sum(j.funded) AS funded_total,
       coalesce(sum(j.prncp), 0) AS principal_repaid,
       coalesce(sum(j.intr), 0) AS interest_received,
       coalesce(sum(j.fee), 0) AS late_fees_received,
       CASE WHEN sum(j.funded) > 0 THEN coalesce(sum(j.intr), 0) / sum(j.funded) END AS interest_to_funded
FROM j LEFT JOIN g ON j.member_id = g.member_id
GROUP BY g.grade
"""


def interest_yield_by_grade(loans: DataFrame, customers: DataFrame, repayments: DataFrame) -> DataFrame:
    """Per borrower grade: funded total, principal, interest and late fees received, interest over funded.

    Repayment totals come from each loan's latest snapshot; loans without one
    add nothing received. Totals are summed per borrower before the grade is
    attached, so a broker account reaches the join as one row.
    """
    joined = loans_with_latest_repayment(loans, repayments)
    per_member = (joined.groupBy("member_id")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.count("has_repayment").alias("with"),
                       F.sum(_double("funded_amnt")).alias("funded"),
                       F.sum("principal_repaid").alias("prncp"),
                       F.sum("interest").alias("intr"),
                       F.sum("late_fees").alias("fee")))
    grades = member_ratings(customers).select("member_id", "grade")
    per_grade = (per_member.join(grades, "member_id", "left")
                 .groupBy("grade")
                 .agg(F.sum("n").alias("loans"),
                      F.sum("with").alias("loans_with_repayment"),
                      F.sum("funded").alias("funded_total"),
                      F.coalesce(F.sum("prncp"), F.lit(0.0)).alias("principal_repaid"),
                      F.coalesce(F.sum("intr"), F.lit(0.0)).alias("interest_received"),
                      F.coalesce(F.sum("fee"), F.lit(0.0)).alias("late_fees_received")))
    return per_grade.select("grade", "loans", "loans_with_repayment", "funded_total", "principal_repaid",
                            "interest_received", "late_fees_received",
                            F.when(F.col("funded_total") > 0,
                                   F.col("interest_received") / F.col("funded_total"))
                            .alias("interest_to_funded"))


def interest_yield_by_grade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interest_yield_by_grade(read_table(spark, tables_dir, "loans"),
                                   read_table(spark, tables_dir, "customers"),
                                   read_table(spark, tables_dir, "loans_repayments"))


# ---------------------------------------------------------------- by affordability

# Upper bounds of the payment-to-income bands: a year of instalments over the
# borrower's annual income, below 10%, 10-20%, 20-30%, and 30% or more.
PAYMENT_TO_INCOME_BANDS = ((0.10, "under_10pct"), (0.20, "10_to_20pct"), (0.30, "20_to_30pct"))
PAYMENT_TO_INCOME_TOP = "30pct_or_more"


def member_incomes(customers: DataFrame) -> DataFrame:
    """One annual income per member_id: the largest finite, positive annual_inc listed."""
    income = _double("annual_inc")
    usable = F.when(~F.isnan(income) & (F.abs(income) != float("inf")) & (income > 0), income)
    return (customers.where(F.col("member_id").isNotNull())
            .groupBy("member_id").agg(F.max(usable).alias("annual_inc"))
            .where(F.col("annual_inc").isNotNull()))


def payment_to_income_band(ratio: Column) -> Column:
    band = F.when(ratio.isNull(), "unknown")
    for bound, name in PAYMENT_TO_INCOME_BANDS:
        band = band.when(ratio < bound, name)
    return band.otherwise(PAYMENT_TO_INCOME_TOP)


def _band_sql(ratio: str) -> str:
    cases = " ".join(f"WHEN {ratio} < {bound} THEN '{name}'" for bound, name in PAYMENT_TO_INCOME_BANDS)
    return f"CASE WHEN {ratio} IS NULL THEN 'unknown' {cases} ELSE '{PAYMENT_TO_INCOME_TOP}' END"


AFFORDABILITY_DEFAULT_RATES_SQL = f"""
WITH inc AS (SELECT member_id,
                    max(CAST(annual_inc AS DOUBLE)) FILTER (WHERE NOT isnan(annual_inc) AND NOT isinf(annual_inc)
                                                             AND annual_inc > 0) AS annual_inc
             FROM customers WHERE member_id IS NOT NULL GROUP BY member_id),
     l AS ({EACH_LOAN_ONCE_SQL}),
     r AS (SELECT l.*, CASE WHEN NOT isnan(l.installment) AND NOT isinf(l.installment) AND l.installment >= 0
                            THEN CAST(l.installment AS DOUBLE) * 12 / inc.annual_inc END AS ratio
           FROM l LEFT JOIN inc ON l.member_id = inc.member_id),
     b AS (SELECT *, {_band_sql("ratio")} AS payment_to_income FROM r)
SELECT payment_to_income, count(*) AS loans,
       count(*) FILTER (WHERE trim(loan_status) IN ({_FINISHED_SQL})) AS finished_loans,
       count(*) FILTER (WHERE trim(loan_status) IN ({_BAD_SQL})) AS bad_loans,
       CASE WHEN count(*) FILTER (WHERE trim(loan_status) IN ({_FINISHED_SQL})) > 0
            THEN count(*) FILTER (WHERE trim(loan_status) IN ({_BAD_SQL}))
                 / count(*) FILTER (WHERE trim(loan_status) IN ({_FINISHED_SQL})) END AS bad_rate,
       sum(CAST(funded_amnt AS DOUBLE)) AS funded_total,
       coalesce(sum(CAST(funded_amnt AS DOUBLE)) FILTER (WHERE trim(loan_status) IN ({_BAD_SQL})), 0)
           AS bad_funded
FROM b GROUP BY payment_to_income
"""


def affordability_default_rates(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Loan outcomes per band of payment to income: twelve instalments over the annual income.

    The income is the borrower's largest usable listed income; a loan whose
    borrower has none, or whose instalment is missing, negative or not
    finite, falls in "unknown". Incomes are one row per member, so the join
    never multiplies loans; a member with very many loans is spread over many
    tasks, and the band aggregate folds them on every task.
    """
    funded = _double("funded_amnt")
    bad = is_bad(F.col("loan_status"))
    pay = _double("installment")
    usable_pay = F.when(~F.isnan(pay) & (F.abs(pay) != float("inf")) & (pay >= 0), pay)
    needed = each_loan_once(loans).select("loan_id", "member_id", "loan_status", "installment", "funded_amnt")
    joined = join_spread(needed, member_incomes(customers), "member_id")
    grouped = (joined.groupBy(payment_to_income_band(usable_pay * 12 / F.col("annual_inc"))
                              .alias("payment_to_income"))
               .agg(F.count(F.lit(1)).alias("loans"),
                    F.count(F.when(is_finished(F.col("loan_status")), 1)).alias("finished_loans"),
                    F.count(F.when(bad, 1)).alias("bad_loans"),
                    F.sum(funded).alias("funded_total"),
                    F.coalesce(F.sum(F.when(bad, funded)), F.lit(0.0)).alias("bad_funded")))
    return _finish(grouped, ["payment_to_income"])


def affordability_default_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return affordability_default_rates(read_table(spark, tables_dir, "loans"),
                                       read_table(spark, tables_dir, "customers"))


# ---------------------------------------------------------------- early payoff

def term_months(term: Column) -> Column:
    """The number in a term text such as " 36 months"; null when there is none."""
    digits = F.regexp_extract(term, r"(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def _month_index(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


_MONTHS_LIST = "[" + ", ".join(f"'{m}'" for m in dates.MONTH_ABBREVIATIONS) + "]"


EARLY_PAYOFF_BY_TERM_SQL = f"""
WITH s AS ({LATEST_REPAYMENT_SNAPSHOT_SQL}),
     l AS (SELECT * FROM ({EACH_LOAN_ONCE_SQL}) WHERE trim(loan_status) IN ({_sql_list(GOOD_STATUSES)})),
     j AS (SELECT l.term, l.issue_d, s.last_pymnt_d FROM l LEFT JOIN s ON l.loan_id = s.loan_id),
     t AS (SELECT *, trim(issue_d) AS ti, trim(last_pymnt_d) AS tp,
                  CASE WHEN regexp_extract(term, '([0-9]+)', 1) <> ''
                       THEN TRY_CAST(regexp_extract(term, '([0-9]+)', 1) AS INTEGER) END AS term_months FROM j),
     m AS (SELECT *,
       CASE WHEN regexp_full_match(ti, '[A-Za-z]{{3}}-[0-9]{{4}}') AND list_position({_MONTHS_LIST}, lower(substr(ti, 1, 3))) IS NOT NULL
              THEN CAST(substr(ti, 5, 4) AS INTEGER) * 12 + list_position({_MONTHS_LIST}, lower(substr(ti, 1, 3))) - 1
            WHEN regexp_full_match(ti, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast(ti AS DATE) IS NOT NULL
              THEN year(try_cast(ti AS DATE)) * 12 + month(try_cast(ti AS DATE)) - 1 END AS issued,
       CASE WHEN regexp_full_match(tp, '[A-Za-z]{{3}}-[0-9]{{4}}') AND list_position({_MONTHS_LIST}, lower(substr(tp, 1, 3))) IS NOT NULL
              THEN CAST(substr(tp, 5, 4) AS INTEGER) * 12 + list_position({_MONTHS_LIST}, lower(substr(tp, 1, 3))) - 1
            END AS last_paid FROM t),
     d AS (SELECT term_months, last_paid - issued AS months_to_payoff FROM m)
SELECT term_months, count(*) AS paid_off_loans, count(months_to_payoff) AS dated_loans,
       count(*) FILTER (WHERE months_to_payoff < term_months) AS early_payoffs,
       CASE WHEN count(months_to_payoff) > 0
            THEN count(*) FILTER (WHERE months_to_payoff < term_months) / count(months_to_payoff) END
           AS early_share,
       avg(months_to_payoff) AS avg_months_to_payoff
FROM d GROUP BY term_months
"""


def early_payoff_by_term(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Per loan term: fully paid loans, how many were paid off before the term ran out, and how fast.

    Months to payoff run from the issue month to the last payment month of the
    loan's latest repayment snapshot; loans missing either month are counted
    as paid off but left out of the dated figures. A loan is an early payoff
    when its months to payoff fall short of its term. The early share is over
    dated loans.
    """
    paid = each_loan_once(loans).where(F.coalesce(F.trim("loan_status").isin(*GOOD_STATUSES), F.lit(False)))
    last = latest_repayment_snapshot(repayments).select("loan_id", "last_pymnt_d")
    joined = paid.join(last, "loan_id", "left")
    to_payoff = (dates.mon_yyyy_index(F.col("last_pymnt_d"))
                 - _month_index(dates.issue_month(F.col("issue_d"))))
    dated = joined.select(term_months(F.col("term")).alias("term_months"),
                          to_payoff.alias("months_to_payoff"))
    grouped = dated.groupBy("term_months").agg(
        F.count(F.lit(1)).alias("paid_off_loans"),
        F.count("months_to_payoff").alias("dated_loans"),
        F.count(F.when(F.col("months_to_payoff") < F.col("term_months"), 1)).alias("early_payoffs"),
        F.avg("months_to_payoff").alias("avg_months_to_payoff"))
    return grouped.select("term_months", "paid_off_loans", "dated_loans", "early_payoffs",
                          _rate("early_payoffs", "dated_loans").alias("early_share"),
                          "avg_months_to_payoff")


def early_payoff_by_term_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return early_payoff_by_term(read_table(spark, tables_dir, "loans"),
                                read_table(spark, tables_dir, "loans_repayments"))
