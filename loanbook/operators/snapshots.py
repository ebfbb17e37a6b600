"""One repayment row per loan: latest snapshots and merges of landed totals.

Choosing one row per loan is a grouped ``min``/``max`` over a struct whose
leading fields encode the preference order. Unlike a window over the key, it
aggregates partially on every task, so a loan id with very many rows never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook import schemas
from loanbook.functions import dates
from loanbook.operators.id_filter import with_mark
from loanbook.sources import landing
from loanbook.sources.tables import read_table

REPAYMENT_COLUMNS = schemas.columns("loans_repayments")


def latest_snapshot_key(last: str = REPAYMENT_COLUMNS[-1]) -> list[Column]:
    """Fields of a struct whose minimum is the preferred row of a loan.

    Latest ``last_pymnt_d`` month first (rows without a month last), then the
    larger total_pymnt (nulls last; NaN counts as the largest value), then the
    smallest row comparing the columns in file order, nulls last. The month is
    parsed once per row; each repayment column appears once, so the minimum
    carries the winning row itself, up to the column ``last``.
    """
    days = dates.mon_yyyy_index(F.col("last_pymnt_d"))
    paid = F.col("total_pymnt").cast("double")
    fields = [F.isnull(days).alias("_no_month"), (-days).alias("_month"),
              paid.isNull().alias("_no_paid"),
              (~F.isnan(paid)).alias("_not_nan"),
              F.when(~F.isnan(paid), -paid).alias("_paid")]
    for name in REPAYMENT_COLUMNS[:REPAYMENT_COLUMNS.index(last) + 1]:
        fields += [F.col(name).isNull().alias(f"_null_{name}"), F.col(name)]
    return fields


_MONTHS_LIST = "[" + ", ".join(f"'{m}'" for m in dates.MONTH_ABBREVIATIONS) + "]"

LATEST_REPAYMENT_SNAPSHOT_SQL = f"""
WITH t AS (SELECT *, trim(last_pymnt_d) AS _t FROM loans_repayments WHERE loan_id IS NOT NULL),
m AS (SELECT *, CASE WHEN regexp_full_match(_t, '[A-Za-z]{{3}}-[0-9]{{4}}')
                      AND list_position({_MONTHS_LIST}, lower(substr(_t, 1, 3))) IS NOT NULL
                 THEN make_date(CAST(substr(_t, 5, 4) AS INTEGER),
                                list_position({_MONTHS_LIST}, lower(substr(_t, 1, 3))), 1) END AS _m
      FROM t),
ranked AS (SELECT *, row_number() OVER (
    PARTITION BY loan_id
    ORDER BY _m DESC NULLS LAST, total_pymnt DESC NULLS LAST,
             {", ".join(f"{c} ASC NULLS LAST" for c in REPAYMENT_COLUMNS)}) AS _rn FROM m)
SELECT {", ".join(REPAYMENT_COLUMNS)} FROM ranked WHERE _rn = 1
"""


def latest_repayment_snapshot(repayments: DataFrame, last: str = REPAYMENT_COLUMNS[-1]) -> DataFrame:
    """One row per non-null loan_id: its latest snapshot, columns unchanged.

    The preference key is computed in a projection before the aggregate, and
    the aggregate is a plain ``min`` of one struct per row, combined partially
    on every task before the shuffle on loan_id.

    Columns after ``last`` are left out. They only decide between rows that are
    equal up to it, so callers that don't need them spare carrying them.
    """
    keyed = (repayments.where(F.col("loan_id").isNotNull())
             .select(F.col("loan_id").alias("_key"), F.struct(*latest_snapshot_key(last)).alias("_pref")))
    best = keyed.groupBy("_key").agg(F.min("_pref").alias("_pref"))
    # The grouping column itself is returned, so a join on loan_id needs no second shuffle.
    return best.select(*[F.col("_key" if name == "loan_id" else f"_pref.{name}").alias(name)
                         for name in REPAYMENT_COLUMNS[:REPAYMENT_COLUMNS.index(last) + 1]])


def write_latest_repayment_snapshot(spark: SparkSession, repayments: DataFrame, target: str) -> DataFrame:
    latest_repayment_snapshot(repayments).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def latest_repayment_snapshot_job(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    from loanbook.plans import workspace
    return write_latest_repayment_snapshot(spark, read_table(spark, tables_dir, "loans_repayments"),
                                           target or workspace.fresh_folder(spark, "repayments-latest"))


def landed_winners(landed: DataFrame, dataset: str = "loans_repayments", key: str = "loan_id") -> DataFrame:
    """One landed row per non-null ``key``: latest arrived_at, then greatest path, then line_no.

    ``landed`` has these three and the dataset's columns.
    """
    row = F.struct(*[F.col(c) for c in schemas.columns(dataset)])
    order = F.struct("arrived_at", "path", "line_no")
    return (landed.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max_by(row, order).alias("row"))
            .select("row.*"))


def merge_landed(existing: DataFrame, landed: DataFrame, dataset: str = "loans_repayments",
                 key: str = "loan_id") -> DataFrame:
    """Existing rows whose ``key`` is null or not landed, plus one winning landed row per key.

    The winners are written once. Most existing rows are seen to stay without a
    join, so only those that may be replaced are shuffled.
    """
    from loanbook.plans import workspace
    columns = schemas.columns(dataset)
    winners = workspace.written_once(landed_winners(landed, dataset, key), f"landed-{dataset}")
    marked = with_mark(existing.select(*columns), winners, key, "_maybe_landed")
    kept = marked.where("_maybe_landed").join(winners.select(key), key, "left_anti")
    return (marked.where("not _maybe_landed").select(*columns).unionByName(kept.select(*columns))
            .unionByName(winners.select(*columns)))


def upsert_repayments(spark: SparkSession, existing: DataFrame, lines: DataFrame, location: str,
                      target: str) -> DataFrame:
    """Merge repayment totals landed under ``location`` into ``existing``; write to ``target``.

    ``target`` must not be where ``existing`` is read from; write a new
    version and switch readers to it. Rerunning with the same input gives the
    same table.
    """
    landed = landing.parsed_lines(landing.data_lines(lines, location), "loans_repayments")
    merge_landed(existing, landed).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def upsert_repayments_from_landing_job(spark: SparkSession, tables_dir: str,
                                       profile: str = "PROD", target: str | None = None) -> DataFrame:
    """Merge the profile's landed repayment files into the loaded repayments table."""
    from loanbook.plans import workspace
    from loanbook.sources.profiles import Profiles
    profiles = Profiles.from_table(read_table(spark, tables_dir, "env_locations"))
    return upsert_repayments(spark, read_table(spark, tables_dir, "loans_repayments"),
                             read_table(spark, tables_dir, "landing_lines"),
                             profiles.location(profile, "loans_repayments"),
                             target or workspace.fresh_folder(spark, "repayments-merged"))
