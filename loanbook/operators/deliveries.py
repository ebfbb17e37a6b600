"""Repeated deliveries: landed files whose whole content repeats an earlier file.

Files are compared through an order-sensitive fingerprint (two independent
64-bit hashes of every (line_no, text) pair, combined with XOR, plus the line
count and the byte length), computed per file in one aggregation. Files with
equal fingerprints in the same folder are then compared line by line with a
join on line_no, so a reported repeat is exact, not probabilistic. Each
candidate is compared against the group's original only, so the work stays
linear in the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions import csv_line
from loanbook.sources.tables import read_table


SKIP_RESENT_FILES_SQL = """
WITH f AS (SELECT path, regexp_extract(path, '^(.*/)', 1) AS folder, max(arrived_at) AS arrived_at,
                  count(*) AS lines, string_agg(text, chr(10) ORDER BY line_no) AS content
           FROM landing_lines GROUP BY path),
o AS (SELECT folder, content, path AS original FROM (
        SELECT *, row_number() OVER (PARTITION BY folder, content ORDER BY arrived_at, path) AS rn FROM f)
      WHERE rn = 1)
SELECT f.path, o.original, f.arrived_at, f.lines FROM f JOIN o USING (folder, content)
WHERE f.path <> o.original
"""


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per path: folder, arrived_at, lines and content fingerprint."""
    return (lines.groupBy("path")
            .agg(F.max("arrived_at").alias("arrived_at"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum(F.length("text").cast("bigint")).alias("_chars"),
                 F.bit_xor(F.xxhash64("line_no", "text")).alias("_h1"),
                 F.bit_xor(F.xxhash64(F.lit("salt"), "text", "line_no")).alias("_h2"))
            .withColumn("folder", csv_line.folder(F.col("path"))))


def resent_files(lines: DataFrame) -> DataFrame:
    """Files repeating an earlier delivery: path, original, arrived_at (of the repeat), lines.

    Two files are the same delivery when they share a folder and their line
    sequences are identical byte for byte. The original of a group is the file
    that arrived first, ties broken by the smallest path.
    """
    prints = file_fingerprints(lines)
    group = ["folder", "lines", "_chars", "_h1", "_h2"]
    # The original of each group is an aggregate (partial on every task), so a
    # file delivered very many times never gathers its copies in one task.
    originals = (prints.groupBy(*group)
                 .agg(F.min_by("path", F.struct("arrived_at", "path")).alias("original")))
    candidates = (prints.join(originals, group).where(F.col("path") != F.col("original"))
                  .select("path", "original", "arrived_at", "lines"))
    # Exact check: every line of the candidate equals the original's line with the same number.
    cand_lines = lines.select("path", "line_no", F.col("text").alias("_t")).join(
        candidates.select("path", "original"), "path")
    wanted = candidates.select(F.col("original").alias("path")).distinct()
    orig_lines = (lines.join(wanted, "path", "left_semi")
                  .select(F.col("path").alias("original"), "line_no", F.col("text").alias("_o")))
    mismatched = (cand_lines.join(orig_lines, ["original", "line_no"], "left")
                  .where(F.col("_o").isNull() | (F.col("_o") != F.col("_t")))
                  .select("path").distinct())
    return candidates.join(mismatched, "path", "left_anti")


def skip_resent_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resent_files(read_table(spark, tables_dir, "landing_lines"))
