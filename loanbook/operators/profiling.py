"""Column profiles of the loaded tables: nulls, blanks, NaN, distinct values, statistics.

Each table is profiled in one scan. For distinct values its rows are unpivoted into a narrow long
form (one row per cell, see :func:`cells`) and aggregated grouped by column
name, so the aggregation state stays small whatever the table's width, and
partial aggregation merges it map-side before the shuffle. Approximate
variants use HyperLogLog++ and Greenwald-Khanna sketches, whose partial states
also merge map-side, so their cost does not grow with the number of distinct
values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook import schemas
from loanbook.functions import text
from loanbook.sources.tables import read_table


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def _is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))


def cells(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One row per cell, in long form: column_name, s (text), d (float), l (integer).

    Exactly one of s, d, l holds the cell's value; all three are null for a
    null cell. Float cells widen to double, which keeps every distinct value
    distinct. Profiles aggregate this narrow form grouped by column_name, so
    their aggregation buffers stay small however wide the table is, and the
    unpivot is a generator pipelined into the scan, never materialised.
    """
    fields = [f for f in df.schema.fields if names is None or f.name in names]
    entries = []
    for f in fields:
        col = F.col(f.name)
        none = {"s": F.lit(None).cast("string"), "d": F.lit(None).cast("double"),
                "l": F.lit(None).cast("bigint")}
        if isinstance(f.dataType, T.StringType):
            none["s"] = col
        elif _is_float(f.dataType):
            none["d"] = col.cast("double")
        elif _is_integral(f.dataType):
            none["l"] = col.cast("bigint")
        else:
            none["s"] = col.cast("string")
        entries.append(F.struct(F.lit(f.name).alias("column_name"),
                                none["s"].alias("s"), none["d"].alias("d"), none["l"].alias("l")))
    return df.select(F.inline(F.array(*entries)))


def _value_present() -> Column:
    return F.col("s").isNotNull() | F.col("d").isNotNull() | F.col("l").isNotNull()


def _every_column(df: DataFrame, table: str, names: list[str], per_column: DataFrame,
                  zeros: dict[str, Column]) -> DataFrame:
    """Attach per-column results to the list of column names, so an empty table still has its rows.

    The name list is schema metadata (one row per column), joined by broadcast.
    """
    listing = df.sparkSession.createDataFrame([(n,) for n in names], "column_name string")
    out = F.broadcast(listing).join(per_column, "column_name", "left")
    filled = [F.coalesce(F.col(c), zeros[c]).alias(c) if c in zeros else F.col(c)
              for c in per_column.columns if c != "column_name"]
    return out.select(F.lit(table).alias("table_name"), "column_name", *filled)


# Unicode white space as Java's (?U)\s sees it, written for DuckDB's RE2.
_UNICODE_SPACE_CLASS = r"[\t\n\x{0b}\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _null_profile_sql(table: str, cols: list[tuple[str, T.DataType]]) -> str:
    parts = []
    for name, dtype in cols:
        blanks = (f"count(*) FILTER (WHERE regexp_full_match({name}, '{_UNICODE_SPACE_CLASS}*'))"
                  if isinstance(dtype, T.StringType) else "0")
        nans = f"count(*) FILTER (WHERE isnan({name}))" if isinstance(dtype, T.FloatType) else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
            f"count(*) - count({name}) AS nulls, {blanks} AS blanks, {nans} AS nans, "
            f"count(DISTINCT {name}) AS distinct_values FROM {table}")
    return " UNION ALL ".join(parts)


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    _null_profile_sql(t, schemas.column_types(t)) for t in schemas.DATASETS)


def null_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: rows, nulls, blanks (text), nans (floats) and exact distinct non-null values.

    Two aggregations of the long form: by (column, value) first, which
    collapses repeated values map-side, then by column over the distinct
    values, where blank and NaN tests run once per distinct value.
    """
    by_value = (cells(df).groupBy("column_name", "s", "d", "l")
                .agg(F.count(F.lit(1)).alias("n")))
    present = _value_present()
    per_column = by_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~present, F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce(F.sum(F.when(text.is_blank_text(F.col("s")), F.col("n"))), F.lit(0))
        .cast("bigint").alias("blanks"),
        F.coalesce(F.sum(F.when(F.isnan("d"), F.col("n"))), F.lit(0)).cast("bigint").alias("nans"),
        F.count(F.when(present, 1)).alias("distinct_values"))
    zero = F.lit(0).cast("bigint")
    return _every_column(df, table, df.columns, per_column,
                         {"rows": zero, "nulls": zero, "blanks": zero, "nans": zero,
                          "distinct_values": zero})


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([null_profile(df, name) for name, df in tables.items()])


def column_null_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_null_profile({t: read_table(spark, tables_dir, t) for t in schemas.DATASETS})


def _numeric_stats_sql(table: str, name: str) -> str:
    v = f"CAST({name} AS DOUBLE)"
    keep = f"{name} IS NOT NULL AND NOT isnan({v})"
    return (f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n, "
            f"min({v}) AS min_value, max({v}) AS max_value, avg({v}) AS mean_value, "
            f"stddev_samp({v}) AS stddev_value, count(*) FILTER (WHERE {v} = 0) AS zeros, "
            f"count(*) FILTER (WHERE {v} < 0) AS negatives FROM {table} WHERE {keep}")


NUMERIC_COLUMN_STATS_SQL = " UNION ALL ".join(
    _numeric_stats_sql(t, c) for t in schemas.DATASETS for c in schemas.numeric_columns(t))


def numeric_stats(df: DataFrame, table: str, names: list[str]) -> DataFrame:
    """Per numeric column (as double, nulls and NaN excluded): n, min, max, mean, stddev, zeros, negatives.

    One aggregation without a grouping key: every task folds its rows into one
    row of counters for all columns.
    """
    measures = {}
    for name in names:
        cell = F.col(name).cast("double")
        v = F.when(~F.isnan(cell), cell)
        measures[name] = {"n": F.count(v), "min_value": F.min(v), "max_value": F.max(v), "mean_value": F.avg(v),
                          "stddev_value": F.stddev_samp(v), "zeros": F.count(F.when(v == 0, 1)),
                          "negatives": F.count(F.when(v < 0, 1))}
    wide = df.agg(*[measure.alias(f"{name}__{m}") for name in names for m, measure in measures[name].items()])
    entries = [F.struct(F.lit(name).alias("column_name"), *[F.col(f"{name}__{m}").alias(m) for m in measures[name]])
               for name in names]
    return wide.select(F.lit(table).alias("table_name"), F.inline(F.array(*entries)))


def numeric_column_stats(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([numeric_stats(df, name, schemas.numeric_columns(name)) for name, df in tables.items()])


def numeric_column_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return numeric_column_stats({t: read_table(spark, tables_dir, t) for t in schemas.DATASETS})


def hll_relative_sd(max_error: float) -> float:
    """HyperLogLog++ relative standard deviation that keeps every estimate within ``max_error``.

    An estimate's error is about normal with this standard deviation, so a
    quarter of the target puts the bound four deviations out.
    """
    return max_error / 4.0


def approx_distinct(df: DataFrame, table: str, max_error: float = 0.05) -> DataFrame:
    """Estimated distinct non-null values of every column (HyperLogLog++ over the long form)."""
    rsd = hll_relative_sd(max_error)
    value = F.when(_value_present(), F.struct("s", "d", "l"))
    per_column = (cells(df).groupBy("column_name")
                  .agg(F.approx_count_distinct(value, rsd).alias("approx_distinct")))
    return _every_column(df, table, df.columns, per_column,
                         {"approx_distinct": F.lit(0).cast("bigint")})


def approx_distinct_by_column(tables: dict[str, DataFrame], max_error: float = 0.05) -> DataFrame:
    return _union([approx_distinct(df, name, max_error) for name, df in tables.items()])


def approx_distinct_by_column_job(spark: SparkSession, tables_dir: str, max_error: float = 0.05) -> DataFrame:
    return approx_distinct_by_column({t: read_table(spark, tables_dir, t) for t in schemas.DATASETS},
                                     max_error)


QUANTILE_COLUMNS = (("customers", "annual_inc"), ("loans", "loan_amnt"), ("loans", "int_rate"),
                    ("loans", "installment"), ("loans_repayments", "total_pymnt"))
QUANTILE_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)


def percentile_accuracy(rank_error: float) -> int:
    """Accuracy argument of percentile_approx whose rank error stays within ``rank_error``.

    Spark's sketch guarantees a rank error of at most 1/accuracy of n; the
    factor of two leaves margin for its merging of partial sketches.
    """
    return int(math.ceil(2.0 / rank_error))


def approx_quantiles(df: DataFrame, table: str, names: list[str],
                     probabilities=QUANTILE_PROBABILITIES, rank_error: float = 0.01) -> DataFrame:
    """Per column and probability p: a value of the column whose rank is within rank_error*n of p*n."""
    accuracy = percentile_accuracy(rank_error)
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    aggs = []
    for name in names:
        v = F.col(name).cast("double")
        aggs.append(F.percentile_approx(F.when(~F.isnan(v), v), ps, accuracy).alias(name))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(n).alias("column_name"), F.col(n).alias("values")) for n in names]
    return (wide.select(F.explode(F.array(*entries)).alias("e"))
            .select(F.lit(table).alias("table_name"), "e.column_name",
                    "e.values", F.posexplode(ps).alias("i", "p"))
            .select("table_name", "column_name", "p", F.col("values")[F.col("i")].alias("value")))


def approx_numeric_quantiles(tables: dict[str, DataFrame], rank_error: float = 0.01) -> DataFrame:
    by_table: dict[str, list[str]] = {}
    for table, name in QUANTILE_COLUMNS:
        by_table.setdefault(table, []).append(name)
    return _union([approx_quantiles(tables[t], t, names, rank_error=rank_error)
                   for t, names in by_table.items()])


def approx_numeric_quantiles_job(spark: SparkSession, tables_dir: str, rank_error: float = 0.01) -> DataFrame:
    tables = {t: read_table(spark, tables_dir, t) for t in {t for t, _ in QUANTILE_COLUMNS}}
    return approx_numeric_quantiles(tables, rank_error)
