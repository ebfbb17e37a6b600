"""A filter of bounded size that spares a join most of the rows without a partner.

Joining a large table with few ids shuffles all its rows, only to drop most of
them. The ids are hashed to bits, which every task can hold; rows whose bit is
not set can't have a partner and need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, as a power of two: half a million words of 64 bits at most.
FILTER_BITS = 25


def _place(key: str) -> tuple[Column, Column]:
    """The word and the bit in it that stand for a row's ``key``."""
    slot = F.shiftrightunsigned(F.xxhash64(key), 64 - FILTER_BITS)
    return F.shiftrightunsigned(slot, 6), slot.bitwiseAND(F.lit(63)).cast("int")


def with_mark(rows: DataFrame, ids: DataFrame, key: str, mark: str) -> DataFrame:
    """``rows`` with the boolean ``mark``: false only where ``key`` is not among those of ``ids``.

    It is true for every row whose key is among them and, by chance, for some
    others: about one in sixteen with two million ids. With very many ids it is
    true for most rows.
    """
    word, bit = _place(key)
    words = (ids.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word")
             .agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")))
    return (rows.withColumn("_word", word).join(F.broadcast(words), "_word", "left")
            .withColumn(mark, F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_word", "_bits"))


def maybe_among(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not among those of ``ids``; all others stay."""
    return with_mark(rows, ids, key, "_maybe").where("_maybe").drop("_maybe")
