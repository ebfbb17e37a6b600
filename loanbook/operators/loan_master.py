"""The clean loan table that reports start from, and how well its attributes tell good loans from bad ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook import schemas
from loanbook.functions import dates, text
from loanbook.operators.hot_keys import join_spread
from loanbook.operators.reports import customer_credit_summary, member_grades
from loanbook.operators.snapshots import latest_repayment_snapshot
from loanbook.plans import workspace
from loanbook.sources.tables import read_table

LOAN_COLUMNS = schemas.columns("loans")


def ended_badly(status: Column) -> Column:
    return F.coalesce(status.endswith("Charged Off") | (status == "Default"), F.lit(False))


def ended_well(status: Column) -> Column:
    return F.coalesce(status.endswith("Fully Paid"), F.lit(False))


def preferred_loan_rows(loans: DataFrame, last: str = LOAN_COLUMNS[-1]) -> DataFrame:
    """One row per non-null loan_id: a finished one before others, then the smallest in column order, nulls last.

    The minimum is combined on every task before the shuffle by loan_id. Columns
    after ``last`` are left out; they only decide between rows equal up to it.
    """
    columns = LOAN_COLUMNS[:LOAN_COLUMNS.index(last) + 1]
    status = F.col("loan_status")
    fields = [(~(ended_badly(status) | ended_well(status))).alias("_unfinished")]
    for name in columns[1:]:
        fields += [F.col(name).isNull().alias(f"_null_{name}"), F.col(name)]
    best = (loans.where(F.col("loan_id").isNotNull()).groupBy(F.col("loan_id").alias("_key"))
            .agg(F.min(F.struct(*fields)).alias("_row")))
    return best.select(*(F.col("_key" if name == "loan_id" else f"_row.{name}").alias(name) for name in columns))


_NORMAL_ID_SQL = rf"lower(regexp_replace(member_id, '^[{text.WHITE_SPACE}]+|[{text.WHITE_SPACE}]+$', '', 'g'))"
_MONTH_SQL = "try_strptime(trim(issue_d), '%b-%Y')"

LOAN_MASTER_TABLE_SQL = f"""
WITH l AS (SELECT * FROM loans WHERE loan_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY
             CASE WHEN loan_status LIKE '%Fully Paid' OR loan_status LIKE '%Charged Off' OR loan_status = 'Default'
                  THEN 0 ELSE 1 END, {", ".join(f"{c} NULLS LAST" for c in LOAN_COLUMNS)}) = 1),
g AS (SELECT {_NORMAL_ID_SQL} AS member_id, min(upper(trim(grade))) AS grade FROM customers
      WHERE trim(grade) <> '' GROUP BY ALL),
r AS (SELECT * FROM (SELECT *, try_strptime(trim(last_pymnt_d), '%b-%Y') AS m FROM loans_repayments WHERE loan_id IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY m DESC NULLS LAST, total_pymnt DESC NULLS LAST,
             {", ".join(f"{c} NULLS LAST" for c in schemas.columns("loans_repayments"))}) = 1),
m AS (SELECT loan_id, {_NORMAL_ID_SQL} AS member_id, funded_amnt, int_rate,
             try_cast(regexp_extract(term, '[0-9]+') AS INTEGER) AS term_months,
             CAST(date_trunc('month', coalesce({_MONTH_SQL}, try_strptime(trim(issue_d), '%Y-%m-%d'))) AS DATE) AS issue_month,
             loan_status, purpose FROM l)
SELECT m.*, g.grade, r.total_rec_prncp, r.total_rec_int, r.total_pymnt
FROM m LEFT JOIN g ON m.member_id = g.member_id LEFT JOIN r ON m.loan_id = r.loan_id
"""


def loan_master(loans: DataFrame, customers: DataFrame, repayments: DataFrame) -> DataFrame:
    """Each loan once, with its borrower's grade and its latest repayment totals.

    Where a loan's rows differ, :func:`preferred_loan_rows` chooses. Borrowers are
    matched whatever the case and outer spaces of their ids. Loans and totals are
    shuffled once each, by loan; a borrower with very many loans is spread.
    """
    chosen = preferred_loan_rows(loans, last="purpose").select(
        "loan_id", text.normal_id(F.col("member_id")).alias("member_id"), "funded_amnt", "int_rate",
        F.regexp_extract("term", r"(\d+)", 1).try_cast("int").alias("term_months"),
        dates.issue_month(F.col("issue_d")).alias("issue_month"), "loan_status", "purpose")
    totals = (latest_repayment_snapshot(repayments, last="total_pymnt")
              .select("loan_id", "total_rec_prncp", "total_rec_int", "total_pymnt"))
    grades = member_grades(customers.withColumn("member_id", text.normal_id(F.col("member_id"))))
    return (join_spread(chosen.join(totals, "loan_id", "left"), grades, "member_id")
            .select(*chosen.columns, "grade", "total_rec_prncp", "total_rec_int", "total_pymnt"))


def write_loan_master(spark: SparkSession, tables: dict[str, DataFrame], target: str) -> DataFrame:
    """Write :func:`loan_master` of the loaded tables, given by name, to ``target``."""
    loan_master(tables["loans"], tables["customers"], tables["loans_repayments"]).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def loan_master_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {name: read_table(spark, tables_dir, name) for name in ("loans", "customers", "loans_repayments")}
    return write_loan_master(spark, tables, workspace.fresh_folder(spark, "loan-master"))


# ---------------------------------------------------------------- what separates good loans from bad ones

#: Attributes grouped by their values, and numbers grouped by tenths of the loans.
VALUE_ATTRIBUTES = ("purpose", "grade", "term_months")
NUMBER_ATTRIBUTES = ("funded_amnt", "int_rate", "delinq_2yrs_max", "pub_rec_max", "bankruptcies_max")

ATTRIBUTE_STRENGTH_SQL = f"""
WITH master AS ({LOAN_MASTER_TABLE_SQL}),
h AS (SELECT member_id, {", ".join(f"max(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan({c})) AS {a}" for a, c in
      zip(NUMBER_ATTRIBUTES[2:], ("delinq_2yrs", "pub_rec", "pub_rec_bankruptcies")))}
      FROM loans_defaulters WHERE member_id IN (SELECT member_id FROM customers) GROUP BY member_id),
i AS (SELECT m.*, h.* EXCLUDE (member_id), loan_status NOT LIKE '%Fully Paid' AS bad FROM master m LEFT JOIN h USING (member_id)
      WHERE loan_status LIKE '%Fully Paid' OR loan_status LIKE '%Charged Off' OR loan_status = 'Default'),
v AS ({" UNION ALL ".join(f"SELECT '{a}' AS attribute, CAST({a} AS VARCHAR) AS part, bad FROM i" for a in VALUE_ATTRIBUTES)}
      UNION ALL {" UNION ALL ".join(f'''SELECT '{a}', CAST(CASE WHEN {a} IS NOT NULL AND NOT isnan({a}) THEN
          (10 * count(*) OVER (PARTITION BY {a} IS NULL OR isnan({a}) ORDER BY {a})
           + count(*) OVER (PARTITION BY {a} IS NULL OR isnan({a})) - 1)
          // count(*) OVER (PARTITION BY {a} IS NULL OR isnan({a})) END AS VARCHAR), bad FROM i''' for a in NUMBER_ATTRIBUTES)}),
p AS (SELECT attribute, part, (count(*) FILTER (WHERE NOT bad) + 0.5) / (SELECT nullif(count(*), 0) FROM i WHERE NOT bad) AS g,
             (count(*) FILTER (WHERE bad) + 0.5) / (SELECT nullif(count(*), 0) FROM i WHERE bad) AS b FROM v GROUP BY ALL)
SELECT attribute, CAST(count(*) AS INTEGER) AS value_groups, sum((g - b) * ln(g / b)) AS information_value
FROM p GROUP BY attribute
"""


def tenths(counts: DataFrame, parts: int = 64) -> DataFrame:
    """``counts`` with ``tenth``: in which tenth of an attribute's loans a value falls, from 1 to 10.

    ``counts`` has a row per attribute and ``number``, with its ``loans``. The tenth is
    ten times the loans up to and with this value, over all, rounded up. Values are
    cut into ranges by approximate quantiles, so that running sums need no task
    with all values: first the sums of the ranges, then those within each. The
    result is exact wherever the cuts lie.
    """
    steps = [i / parts for i in range(1, parts)]
    cuts = counts.groupBy("attribute").agg(F.percentile_approx("number", steps, 1000).alias("cuts"))
    placed = counts.join(F.broadcast(cuts), "attribute").withColumn(
        "range", F.size(F.filter("cuts", lambda cut: cut < F.col("number")))).drop("cuts")
    in_order = Window.partitionBy("attribute").orderBy("range")
    ranges = (placed.groupBy("attribute", "range").agg(F.sum("loans").alias("within"))
              .select("attribute", "range", (F.sum("within").over(in_order) - F.col("within")).alias("below"),
                      F.sum("within").over(Window.partitionBy("attribute")).alias("all")))
    up_to = F.col("below") + F.sum("loans").over(Window.partitionBy("attribute", "range").orderBy("number"))
    return (placed.join(F.broadcast(ranges), ["attribute", "range"])
            .withColumn("up_to", up_to).withColumn("tenth", F.expr("(10 * up_to + `all` - 1) div `all`").cast("int"))
            .drop("range", "below", "all", "up_to"))


def attribute_strength(master: DataFrame, credit: DataFrame) -> DataFrame:
    """How well each attribute separates loans that ended well from others: attribute, value_groups, information_value.

    ``master`` is the table of :func:`loan_master`, ``credit`` that of
    :func:`loanbook.operators.reports.customer_credit_summary`. Running loans are
    left out. The information value sums (g - b) * ln(g / b) over the groups, g and b
    being a group's share of good and bad loans, each with half a loan added. It is
    null without any good or any bad loan. Missing values form a group of their own.

    Loans are counted per value first; all later steps work on these counts.
    """
    status = F.col("loan_status")
    ended = (master.where(ended_badly(status) | ended_well(status))
             .select("loan_id", "member_id", *VALUE_ATTRIBUTES, *NUMBER_ATTRIBUTES[:2], ended_badly(status).alias("bad")))
    loans = join_spread(ended, credit.select("member_id", *NUMBER_ATTRIBUTES[2:]), "member_id")
    number = lambda name: F.when(~F.isnan(name), F.col(name).cast("double"))
    cells = [F.struct(F.lit(name).alias("attribute"), F.col(name).cast("string").alias("value"),
                      F.lit(None).cast("double").alias("number")) for name in VALUE_ATTRIBUTES]
    cells += [F.struct(F.lit(name).alias("attribute"), F.lit(None).cast("string").alias("value"),
                       number(name).alias("number")) for name in NUMBER_ATTRIBUTES]
    counts = (loans.select("bad", F.explode(F.array(*cells)).alias("cell")).groupBy("cell.attribute", "cell.value", "cell.number")
              .agg(F.count(F.lit(1)).alias("loans"), F.count_if("bad").alias("bad")))
    counts = workspace.written_once(counts, "attribute-counts")
    grouped = (tenths(counts.where(F.col("number").isNotNull())).withColumn("value", F.col("tenth").cast("string"))
               .select("attribute", "value", "loans", "bad")
               .unionByName(counts.where(F.col("number").isNull()).select("attribute", "value", "loans", "bad"))
               .groupBy("attribute", "value").agg(F.sum("loans").alias("loans"), F.sum("bad").alias("bad")))
    every = Window.partitionBy("attribute")
    good = (F.col("loans") - F.col("bad") + 0.5) / F.nullif(F.sum(F.col("loans") - F.col("bad")).over(every), F.lit(0))
    bad = (F.col("bad") + 0.5) / F.nullif(F.sum("bad").over(every), F.lit(0))
    values = (grouped.select("attribute", good.alias("g"), bad.alias("b")).groupBy("attribute")
              .agg(F.count(F.lit(1)).cast("int").alias("value_groups"),
                   F.sum((F.col("g") - F.col("b")) * F.ln(F.col("g") / F.col("b"))).alias("information_value")))
    names = counts.sparkSession.createDataFrame([(n,) for n in VALUE_ATTRIBUTES + NUMBER_ATTRIBUTES], "attribute string")
    return names.join(values, "attribute", "left").select(
        "attribute", F.coalesce("value_groups", F.lit(0)).alias("value_groups"), "information_value")


def attribute_strength_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = {name: read_table(spark, tables_dir, name)
              for name in ("loans", "customers", "loans_defaulters", "loans_repayments")}
    return attribute_strength(loan_master(tables["loans"], tables["customers"], tables["loans_repayments"]),
                              customer_credit_summary(tables["customers"], tables["loans_defaulters"]))
