"""Data-quality checks over the loaded tables: repeats, conflicting keys, orphans.

The feed declares no keys and keeps duplicates, so these checks measure them
instead of assuming them away. Row equality treats nulls as equal and NaN as
equal to NaN (Spark's grouping semantics). Grouping by whole rows uses
map-side partial aggregation, so a row repeated millions of times collapses
to one row per task before the shuffle. Orphan checks pre-aggregate by the
key before the anti join, so a hot key reaches the join as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook import schemas
from loanbook.sources.tables import read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


DUPLICATE_ROWS_BY_TABLE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows FROM {t}"
    for t in schemas.DATASETS)


def row_repeats(df: DataFrame, name: str) -> DataFrame:
    """(table_name, row_count, distinct_rows, repeated_rows) for one table, in one shuffle."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                      F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(name).alias("table_name"), "row_count", "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("repeated_rows"))


def duplicate_rows_by_table(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([row_repeats(df, name) for name, df in tables.items()])


def duplicate_rows_by_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_rows_by_table({t: read_table(spark, tables_dir, t) for t in schemas.DATASETS})


KEYED_TABLES = (("customers", "member_id"), ("loans", "loan_id"), ("loans_repayments", "loan_id"))

REPEATED_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, sum(n) AS rows, "
    f"count(*) AS versions FROM (SELECT *, count(*) AS n FROM {t} WHERE {k} IS NOT NULL "
    f"GROUP BY ALL) GROUP BY {k} HAVING count(*) > 1"
    for t, k in KEYED_TABLES)


def conflicting_keys(df: DataFrame, name: str, key: str) -> DataFrame:
    """Keys of ``df`` that occur in at least two different full rows."""
    versions = (df.where(F.col(key).isNotNull())
                .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")))
    return (versions.groupBy(key)
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") > 1)
            .select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                    "rows", "versions"))


def repeated_keys(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([conflicting_keys(tables[t], t, k) for t, k in KEYED_TABLES])


def repeated_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_keys({t: read_table(spark, tables_dir, t) for t, _ in KEYED_TABLES})


ORPHAN_LOANS_SQL = """
SELECT member_id, count(*) AS loans, sum(CAST(loan_amnt AS DOUBLE)) AS loan_amnt_total
FROM loans l
WHERE member_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.member_id = l.member_id)
GROUP BY member_id
"""


def orphan_loans(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Loan rows whose member_id is null or matches no customer listing, per member_id."""
    per_member = (loans.groupBy("member_id")
                  .agg(F.count(F.lit(1)).alias("loans"),
                       F.sum(F.col("loan_amnt").cast("double")).alias("loan_amnt_total")))
    listed = customers.select("member_id").where(F.col("member_id").isNotNull()).distinct()
    return per_member.join(listed, "member_id", "left_anti")


def orphan_loans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_loans(read_table(spark, tables_dir, "loans"), read_table(spark, tables_dir, "customers"))


ORPHAN_REPAYMENTS_SQL = """
SELECT loan_id, count(*) AS rows, sum(CAST(total_pymnt AS DOUBLE)) AS total_pymnt
FROM loans_repayments r
WHERE loan_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM loans l WHERE l.loan_id = r.loan_id)
GROUP BY loan_id
"""


def orphan_repayments(repayments: DataFrame, loans: DataFrame) -> DataFrame:
    """Repayment rows whose loan_id is null or matches no loan, per loan_id."""
    per_loan = (repayments.groupBy("loan_id")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.sum(F.col("total_pymnt").cast("double")).alias("total_pymnt")))
    known = loans.select("loan_id").where(F.col("loan_id").isNotNull()).distinct()
    return per_loan.join(known, "loan_id", "left_anti")


def orphan_repayments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_repayments(read_table(spark, tables_dir, "loans_repayments"),
                             read_table(spark, tables_dir, "loans"))


LOANS_WITHOUT_REPAYMENT_SQL = """
SELECT loan_status, count(*) AS loans, count(DISTINCT loan_id) AS distinct_loans,
       sum(CAST(funded_amnt AS DOUBLE)) AS funded_total
FROM loans l
WHERE loan_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM loans_repayments r WHERE r.loan_id = l.loan_id)
GROUP BY loan_status
"""


def loans_without_repayment(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Per loan_status: loan rows with a non-null loan_id that no repayment row names."""
    per_loan = (loans.where(F.col("loan_id").isNotNull())
                .groupBy("loan_id", "loan_status")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.col("funded_amnt").cast("double")).alias("funded")))
    repaid = repayments.select("loan_id").where(F.col("loan_id").isNotNull()).distinct()
    unpaid = per_loan.join(repaid, "loan_id", "left_anti")
    return (unpaid.groupBy("loan_status")
            .agg(F.sum("n").cast("bigint").alias("loans"),
                 F.count(F.lit(1)).alias("distinct_loans"),
                 F.sum("funded").alias("funded_total")))


def loans_without_repayment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loans_without_repayment(read_table(spark, tables_dir, "loans"),
                                   read_table(spark, tables_dir, "loans_repayments"))


DEDUP_LOANS_TABLE_SQL = "SELECT DISTINCT * FROM loans WHERE loan_id IS NOT NULL"


def dedup_loans(loans: DataFrame) -> DataFrame:
    """Loans without rows lacking a loan_id and without exact repeats."""
    return loans.where(F.col("loan_id").isNotNull()).distinct()


def write_dedup_loans(spark: SparkSession, loans: DataFrame, target: str) -> DataFrame:
    """Write the deduplicated loans table to ``target`` (replacing it) and return it."""
    dedup_loans(loans).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def dedup_loans_table_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    from loanbook.plans import workspace
    return write_dedup_loans(spark, read_table(spark, tables_dir, "loans"),
                             target or workspace.fresh_folder(spark, "loans-dedup"))
