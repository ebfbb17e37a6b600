"""Packing tokenised documents into fixed windows by minimum bin slack.

Documents are cut into full windows and one shorter rest. How the rests share
windows depends only on how many there are of each length, so the plan is made
from that histogram, which never has more entries than a window has tokens:
for each window, the longest rest left is completed by the multiset of other
lengths that comes closest to the window's capacity. A bitset holds the
reachable sums (subset-sum dynamic programming) and is traced back to the
copies of each length. A filling is repeated as long as its lengths last.

Spark then numbers the pieces of each length and looks up their places, so no
document passes through the driver. Lengths that hold a large share of all
pieces are numbered in salted parts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.llm.byte_tokens import document_ids, share_encoding
from loanbook.llm.lineage import materialise
from loanbook.sources.tables import read_table

WINDOW = 1024

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACES = ("length", "first_rank", "last_rank", "copies", "first_sequence", "first_offset")


def cut_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pieces of at most ``window`` tokens of every document's whole text, in ``PIECES`` columns.

    ``start`` counts the document's ids before the piece, ``ids_crc32`` is the
    checksum of the piece's ids as little-endian unsigned 32-bit numbers. Every
    document ends with id 0, so null and empty texts give one piece of one id.
    Repeated rows are cut each for itself.
    """
    encoding = share_encoding(docs.sparkSession, tokenizer_path)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = document_ids(encoding.value, text)
                rows += [(doc_id, start, len(piece := ids[start:start + window]), zlib.crc32(piece), len(ids))
                         for start in range(0, len(ids), window)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The lengths and copies that fill one window: the longest left, and what best completes it."""
    longest = max(counts)
    chosen, room = {longest: 1}, capacity - longest
    reachable, within, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, chunk = min(counts[length] - (length == longest), room // length), 1
        while left > 0 and not reachable >> room:
            take = min(chunk, left)
            steps.append((length, take, reachable))
            reachable |= (reachable << (length * take)) & within
            left, chunk = left - take, chunk * 2
        if reachable >> room:
            break
    total = reachable.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return chosen


def plan_windows(histogram: dict[int, int], capacity: int = WINDOW) -> list[tuple[dict[int, int], int]]:
    """Fillings and how often each is repeated, until no piece is left."""
    counts, plan = {n: c for n, c in histogram.items() if c}, []
    while counts:
        filling = fill_window(counts, capacity)
        times = min(counts[n] // c for n, c in filling.items())
        plan.append((filling, times))
        for n, c in filling.items():
            counts[n] -= c * times
            if not counts[n]:
                del counts[n]
    return plan


def places(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, ...]]:
    """Where the pieces of each length go, by their rank among equals, in ``PLACES`` columns."""
    rows, used, sequence = [], {}, 0
    for filling, times in plan:
        offset = 0
        for length, copies in filling.items():
            first = used.get(length, 0)
            used[length] = first + copies * times
            rows.append((length, first, used[length] - 1, copies, sequence, offset))
            offset += length * copies
        sequence += times
    return rows


def pack(pieces: DataFrame, window: int = WINDOW, part_rows: int = 100_000) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each.

    ``pieces`` needs a long column ``length`` from 1 to ``window`` and must give
    equal rows whenever it is read. Sequences have no gaps; each piece lies in
    exactly one. An empty table stays empty. Equal rows are placed one by one.
    """
    spark = pieces.sparkSession
    if pieces.where(~F.col("length").between(1, window) | F.col("length").isNull()).limit(1).count():
        raise ValueError(f"piece lengths must be from 1 to {window}")
    own = pieces.columns
    salts = max(64, pieces.count() // part_rows)
    salted = pieces.withColumn("_part", F.pmod(F.xxhash64(*own), F.lit(salts)))
    parts = materialise(salted.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")))
    histogram = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    in_part = Window.partitionBy("length", "_part").orderBy(*own)
    ranked = (salted.withColumn("_row", F.row_number().over(in_part) - 1)
              .join(starts, ["length", "_part"])
              .withColumn("_rank", F.col("_before") + F.col("_row")))
    # At most a few places for each length that a window can hold, whatever the corpus.
    # From an Arrow table, which the JVM reads itself: a list of rows would start Python workers of another kind.
    found = np.array(places(plan_windows(histogram, window)), np.int64).reshape(-1, len(PLACES))
    where = spark.createDataFrame(pa.table(dict(zip(PLACES, found.T)))).withColumnRenamed("length", "_length")
    turn = F.col("_rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(where), (F.col("length") == F.col("_length"))
                        & F.col("_rank").between(F.col("first_rank"), F.col("last_rank")))
            .select(*own, (F.col("first_sequence") + F.floor(turn / F.col("copies"))).alias("sequence_id"),
                    (F.col("first_offset") + F.col("length") * (turn % F.col("copies"))).alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, window: int = WINDOW) -> DataFrame:
    """Every document's pieces with their places in the packed sequences."""
    return pack(materialise(cut_documents(docs, tokenizer_path, window)), window)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
