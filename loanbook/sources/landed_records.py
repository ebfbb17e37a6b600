"""CSV records from landed lines, with quoted line breaks mended.

Whether a line starts inside quotes depends on all lines of its file before it.
For each line with quotes it is known what it does to that state: set it, flip
it or leave it. These effects combine in any grouping, so a file is worked on in
blocks of lines: first each block's effect as a whole, then, from one row per
block, the state every block starts in, then the lines within it. A huge file
therefore spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import csv_line, csv_record

#: Lines of a file that one task puts in order.
BLOCK_LINES = 100_000


def _combined(rows: DataFrame, keys: list[str], position: str) -> DataFrame:
    """``rows`` with ``sets`` and ``flips`` replaced by the joint effect of all rows of a key up to each.

    An effect either ``sets`` the state to 0 or 1 or, where that is null, ``flips`` it (1) or not (0).
    """
    so_far = (Window.partitionBy(*keys).orderBy(position)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    counted = rows.withColumn("_flips", F.sum("flips").over(so_far))
    last_set = F.last(F.when(F.col("sets").isNotNull(), F.struct("sets", "_flips")), ignorenulls=True).over(so_far)
    return (counted.withColumn("_set", last_set)
            .withColumn("sets", (F.col("_set.sets") + F.col("_flips") - F.col("_set._flips")) % 2)
            .withColumn("flips", F.col("_flips") % 2).drop("_set", "_flips"))


def _after(start: Column, sets: Column, flips: Column) -> Column:
    """The state that an effect leads to."""
    return F.coalesce(sets, (start + flips) % 2)


def records(lines: DataFrame, block_lines: int = BLOCK_LINES, longest: int = 10_000) -> DataFrame:
    """One row per record: the columns of ``lines`` other than line_no and text, then line_no and text.

    ``lines`` has a path, line_no and text; other columns must be the same for all
    lines of a file. ``line_no`` is that of the record's first line, and ``text`` joins
    its lines by a line break. Trailing carriage returns, a byte-order mark and
    blank lines outside quotes are dropped.

    A stray quote may turn much of a file into one record. One of more than
    ``longest`` lines gets a null text.
    """
    others = [c for c in lines.columns if c not in ("line_no", "text")]
    text = csv_line.strip_line_break(F.col("text"))
    cleaned = lines.select(*others, "line_no", F.when(F.col("line_no") == 1, csv_line.strip_bom(text)).otherwise(text)
                           .alias("text"), F.floor(F.col("line_no") / block_lines).alias("block"))
    from_outside = csv_record.leaves_quote_open(F.col("text")).cast("int")
    from_inside = csv_record.leaves_quote_open(F.concat(F.lit('"'), F.col("text"))).cast("int")
    quotes = F.col("text").contains('"')
    effects = (cleaned.withColumn("sets", F.when(quotes & (from_outside == from_inside), from_outside))
               .withColumn("flips", F.when(quotes & (from_outside > from_inside), 1).otherwise(0)))

    block = ["path", "block"]
    whole = (_combined(effects.where(quotes).select(*block, "line_no", "sets", "flips"), block, "line_no")
             .groupBy(*block).agg(F.max_by(F.struct("sets", "flips"), "line_no").alias("effect")))
    in_order = Window.partitionBy("path").orderBy("block")
    every = (effects.select(*block).distinct().join(whole, block, "left")
             .select(*block, "effect.sets", F.coalesce("effect.flips", F.lit(0)).alias("flips")))
    starts = (_combined(every, ["path"], "block")
              .select(*block, F.coalesce(F.lag(_after(F.lit(0), F.col("sets"), F.col("flips"))).over(in_order), F.lit(0))
                      .alias("start")))

    within = Window.partitionBy(*block).orderBy("line_no")
    placed = (_combined(effects, block, "line_no").join(starts, block)
              .withColumn("after", _after(F.col("start"), F.col("sets"), F.col("flips")))
              .withColumn("before", F.coalesce(F.lag("after").over(within), "start")))
    whole_lines = placed.where("before = 0 and after = 0").where(~csv_line.is_blank(F.col("text")))
    return whole_lines.select(*others, "line_no", "text").unionByName(
        _joined_pieces(placed.where("before = 1 or after = 1"), others, longest))


def _joined_pieces(pieces: DataFrame, others: list[str], longest: int) -> DataFrame:
    """Records of several lines, from the lines that begin or end inside quotes."""
    in_order = Window.partitionBy("path").orderBy("line_no")
    numbered = pieces.withColumn("first", F.last(F.when(F.col("before") == 0, F.col("line_no")), ignorenulls=True)
                                 .over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    early = F.col("line_no") < F.col("first") + longest
    joined = numbered.groupBy(*others, "first").agg(
        F.max("line_no").alias("last"),
        F.array_sort(F.collect_list(F.when(early, F.struct("line_no", "text")))).alias("lines"))
    text = F.array_join(F.transform("lines", lambda line: line["text"]), "\n")
    return joined.select(*others, F.col("first").alias("line_no"),
                         F.when(F.col("last") < F.col("first") + longest, text).alias("text"))
