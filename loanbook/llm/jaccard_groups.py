"""Similar documents by the Jaccard similarity of their word shingles, with a token-group matrix.

1. Documents with equal shingle sets are one class, led by its smallest id.
2. Of each leader only the leading shingles are looked at: with all shingles in
   one common order, two sets as similar as asked share a known number among the
   first few of each. Rare shingles come first in that order, so passages that
   many documents share play little part. How rare they are is estimated by a
   sketch of fixed size over all documents; any order is right.
3. Leaders with enough shared leading shingles are partitioned into groups of
   similar documents of like length, of bounded size. The matrix says which
   leading shingles occur in which group; it bounds the overlap of the documents
   of two groups, and only pairs of groups that can hold a link are opened. The
   many groups of one family are first joined through a few of them, and only
   groups that are still apart are compared with each other.
4. In an opened pair, a document whose overlap with the union of the other
   group's shingles is too small for any member is passed over; the others are
   compared with the members exactly. Each pair of groups reports how its
   documents hang together, never its list of pairs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.components import Links, connected_components
from loanbook.llm.lineage import materialise, materialise_table
from loanbook.llm.shingles import mix, shingle_sets
from loanbook.llm.slices import slices
from loanbook.operators.id_filter import maybe_among
from loanbook.sources.tables import read_table

#: Counters of the rarity sketch, as a power of two, and the slices it is summed up in.
SKETCH_BITS = 20
SKETCH_SLICES = 64

#: Documents and shingles (of 8 bytes) that a group holds on average at most.
GROUP_DOCS = 64
GROUP_SHINGLES = 1 << 22

_MEMBER = ("doc_id", "size", "group_id")
_SETS = "doc_id long, n_shingles long, print_a long, print_b long, slice int, counts binary"
_ARROW_SETS = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("print_a", pa.int64()),
                         ("print_b", pa.int64()), ("slice", pa.int32()), ("counts", pa.binary())])


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def _set_prints(docs: DataFrame, width: int) -> DataFrame:
    """Size and 128-bit fingerprint of every document's set, and the slices of one packed sketch of each task."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(1 << SKETCH_BITS, np.uint32)
        for part in slices(batches):
            rows = []
            for shingles in shingle_sets(part["text"].to_pylist(), width):
                np.add.at(sketch, _counter(shingles), 1)
                rows.append((len(shingles), *np.array([shingles.sum(), mix(~shingles).sum()], np.uint64).view(np.int64)))
            none = [None] * len(rows)
            yield pa.record_batch([part["doc_id"], *zip(*rows), none, none], schema=_ARROW_SETS)
        for number, counts in enumerate(np.split(sketch, SKETCH_SLICES)):
            if counts.any():
                row = (None, None, None, None, number, zlib.compress(counts.tobytes(), 1))
                yield pa.record_batch([[value] for value in row], schema=_ARROW_SETS)

    return docs.select("doc_id", "text").mapInArrow(prints, _SETS)


def _rarity(prints: DataFrame) -> np.ndarray:
    """For every counter of the sketch, the class of its count, on a logarithmic scale.

    The slices of all tasks are summed up where they meet, one at a time. The
    driver gets one byte a counter, a megabyte in all.
    """
    def total(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for batch in batches:
            for number, counts in zip(batch["slice"], batch["counts"]):
                sums[number] = sums.get(number, 0) + np.frombuffer(zlib.decompress(counts), np.uint32).astype(np.int64)
        yield pd.DataFrame({"slice": list(sums), "classes": [(4 * np.log2(s + 1)).astype(np.uint8).tobytes()
                                                             for s in sums.values()]})

    found = (prints.where(F.col("slice").isNotNull()).select("slice", "counts").repartition(SKETCH_SLICES, "slice")
             .mapInPandas(total, "slice int, classes binary").collect())
    rarity = np.zeros((SKETCH_SLICES, (1 << SKETCH_BITS) // SKETCH_SLICES), np.uint8)
    for row in found:
        rarity[row["slice"]] = np.frombuffer(row["classes"], np.uint8)
    return rarity.ravel()


def spare(size, percent: int):
    """How many shingles of a set of ``size`` a partner may lack. Works on numbers and columns."""
    return size - (percent * size + 99 - (percent * size + 99) % 100) / 100


def shared_leaders(size, percent: int):
    """How many leading shingles a set of ``size`` shares with any partner of its size or more.

    A set leads with ``spare + shared_leaders`` shingles. All but ``spare`` of
    either set are common, so that many of the leading ones are.
    """
    allowed = spare(size, percent)
    return 1 + (allowed - allowed % 2) / 2


def _leading_shingles(docs: DataFrame, width: int, percent: int, rarity: np.ndarray) -> DataFrame:
    """The leading shingles of each document: the rarest, ties by hash."""
    order = docs.sparkSession.sparkContext.broadcast(rarity)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, found = [], []
            for shingles in shingle_sets(part["text"].to_pylist(), width):
                first = np.argsort(order.value[_counter(shingles)], kind="stable")
                n = len(shingles)
                sizes.append(n)
                found.append(shingles[first[:int(spare(n, percent) + shared_leaders(n, percent))]].view(np.int64))
            yield pa.record_batch({"doc_id": part["doc_id"], "size": pa.array(sizes, pa.int64()),
                                   "shingles": pa.array(found, pa.list_(pa.int64()))})

    return docs.select("doc_id", "text").mapInArrow(lead, "doc_id long, size long, shingles array<long>")


def _candidates(hits: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``size`` and ``home`` shingle of the documents that share enough to have a partner.

    ``hits`` has the leading shingles that several leaders have. The smallest
    partner of a set has ``percent`` percent of its size.
    """
    smallest = F.ceil(F.col("size") * percent / 100)
    return (hits.groupBy("doc_id", "size")
            .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("n_docs", "shingle")).alias("most_shared"))
            .where(F.col("n") >= shared_leaders(smallest, percent))
            .select("doc_id", "size", F.col("most_shared")["shingle"].alias("home")))


def _grouped(docs: DataFrame, *like: str) -> DataFrame:
    """``docs`` with ``group_id`` and ``parts``: groups of documents alike in some columns, in parts of bounded size."""
    room = F.greatest(F.count(F.lit(1)) / GROUP_DOCS, F.sum("size") / GROUP_SHINGLES)
    parts = materialise(docs.groupBy(*like).agg(F.ceil(room).alias("parts")))
    return (docs.join(parts, list(like))
            .withColumn("group_id", F.xxhash64(*like, F.pmod(F.xxhash64("doc_id"), "parts"))))


def _matrix(hits: DataFrame, members: DataFrame) -> DataFrame:
    """The leading ``shingle``s of each ``group_id``, with its ``unit`` and its range of set sizes ``low``, ``high``."""
    sizes = members.groupBy("group_id", "unit").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    return materialise(hits.select("doc_id", "shingle").join(members.select("doc_id", "group_id"), "doc_id")
                       .select("shingle", "group_id").distinct().join(sizes, "group_id"))


def _side(matrix: DataFrame, name: str, column: str) -> DataFrame:
    """One side of a join of the matrix with itself: ``column`` and the others, named for the side."""
    return matrix.select("shingle", F.col(column).alias(name),
                         *(F.col(c).alias(f"{name}_{c}") for c in ("unit", "low", "high")))


def _linkable(shared: DataFrame, percent: int) -> DataFrame:
    """The pairs ``g``, ``h`` with enough rows (shared shingles) and sizes that allow a link between them."""
    return (shared.where((100 * F.col("g_high") >= percent * F.col("h_low"))
                         & (100 * F.col("h_high") >= percent * F.col("g_low")))
            .groupBy("g", "h").agg(F.count(F.lit(1)).alias("n"), F.min(F.least("g_low", "h_low")).alias("low"))
            .where(F.col("n") >= shared_leaders(F.col("low"), percent)).select("g", "h"))


def _pairs(matrix: DataFrame, percent: int) -> DataFrame:
    """The pairs ``g`` < ``h`` of units that may hold a link."""
    both = _side(matrix, "g", "unit").join(_side(matrix, "h", "unit"), "shingle")
    return _linkable(both.where(F.col("g") < F.col("h")), percent)


def _pairs_between_units(matrix: DataFrame, percent: int) -> DataFrame:
    """The pairs of groups of different units that may hold a link.

    Units are compared first, so the many groups of one unit never meet each other.
    """
    units = materialise(matrix.groupBy("shingle", "unit")
                        .agg(F.min("low").alias("low"), F.max("high").alias("high"),
                             F.max(F.col("unit") != F.col("group_id")).alias("wide")))
    wide = units.where("wide").select("unit").distinct().withColumn("wide", F.lit(True))
    pairs = materialise(_pairs(units, percent).join(wide.toDF("g", "g_wide"), "g", "left")
                        .join(wide.toDF("h", "h_wide"), "h", "left")
                        .select("g", "h", F.coalesce("g_wide", "h_wide", F.lit(False)).alias("wide")))
    inside = (pairs.where("wide").select(F.col("g").alias("g_unit"), F.col("h").alias("h_unit"))
              .join(_side(matrix, "g", "group_id"), "g_unit")
              .join(_side(matrix, "h", "group_id"), ["h_unit", "shingle"]))
    return pairs.where("not wide").select("g", "h").union(_linkable(inside, percent))


def _packed(sets: DataFrame) -> DataFrame:
    """One row per group of ``sets``: its documents' ids and shingles."""
    return sets.groupBy("group_id", "known").agg(F.collect_list(F.struct("doc_id", "shingles")).alias("members"))


def _packed_groups(docs: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """The groups with their documents' shingles; nothing is known of their links yet."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [s.tobytes() for s in shingle_sets(part["text"].to_pylist(), width)]
            yield pa.record_batch({"group_id": part["group_id"], "doc_id": part["doc_id"],
                                   "known": pa.array([False] * len(found)), "shingles": pa.array(found, pa.binary())})

    return _packed(docs.select("doc_id", "text").join(members.select("doc_id", "group_id"), "doc_id")
                   .mapInArrow(sets, "group_id long, doc_id long, known boolean, shingles binary"))


def similar_in_groups(left: list, right: list | None, percent: int) -> list[tuple[int, int]]:
    """How the documents of two groups (of one, if ``right`` is None) hang together.

    Members are (id, shingles as bytes). Returns links that connect what the
    similar pairs connect.
    """
    names = [m[0] for m in left] + [m[0] for m in right or ()]
    sets = [np.frombuffer(m[1], np.uint64) for m in left]
    others = [np.frombuffer(m[1], np.uint64) for m in right] if right is not None else sets
    shift = len(left) if right is not None else 0
    union, codes = np.unique(np.concatenate(others), return_inverse=True)
    sizes = np.array([len(s) for s in others])
    starts = np.append(0, np.cumsum(sizes)[:-1])
    marks, links = np.zeros(len(union) + 1, np.int32), Links(len(names))
    for i, own in enumerate(sets):
        at = np.searchsorted(union, own)
        at = at[union[np.minimum(at, len(union) - 1)] == own]
        # The smallest overlap that any partner could do with: |A and B| >= percent of |A|.
        if 100 * len(at) < percent * len(own):
            continue
        marks[at] = 1
        overlap = np.add.reduceat(marks[codes], starts)
        marks[at] = 0
        for j in np.flatnonzero(100 * overlap >= percent * (len(own) + sizes - overlap)):
            if j + shift != i:
                links.join(i, int(j) + shift)
    return links.edges(names)


def _links(groups: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Links between leaders, from within every group not yet ``known`` and from every opened pair of groups."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = lambda members: [(m["doc_id"], m["shingles"]) for m in members]
        # A group may hold megabytes of shingles, so groups are unpacked one at a time.
        for row in slices(batches, 1):
            sides = {name: unpack(row[name][0].as_py()) for name in row.schema.names}
            links = similar_in_groups(sides["left"], sides.get("right"), percent)
            if links:
                a, b = zip(*links)
                yield pa.record_batch({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    side = lambda key, name: groups.select(F.col("group_id").alias(key), F.col("members").alias(name))
    within = groups.where(~F.col("known") & (F.size("members") > 1)).select(F.col("members").alias("left"))
    between = pairs.join(side("g", "left"), "g").join(side("h", "right"), "h").select("left", "right")
    return within.mapInArrow(compare, "a long, b long").union(between.mapInArrow(compare, "a long, b long"))


def _family_links(groups: DataFrame, hits: DataFrame, large: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of documents in families of several groups, by a few comparisons a group.

    Each group is compared with the first of its family, and the first groups of
    the families with each other. That joins nearly all variants of one text;
    links that it misses are left to the pairs of groups opened later.
    """
    firsts = materialise(large.groupBy("home", "length_class").agg(F.min("group_id").alias("g")))
    rays = (large.select("home", "length_class", F.col("group_id").alias("h")).distinct()
            .join(firsts, ["home", "length_class"]).where(F.col("g") != F.col("h")).select("g", "h"))
    heads = large.join(firsts.select(F.col("g").alias("group_id")), "group_id", "left_semi")
    between = _pairs(_matrix(hits, heads.withColumn("unit", F.col("group_id"))), percent)
    own = groups.join(large.select("group_id").distinct(), "group_id", "left_semi")
    return materialise_table(connected_components(_links(own, rays.union(between).distinct(), percent)))


def _regrouped(large: DataFrame, found: DataFrame) -> DataFrame:
    """New groups for documents of large families: those of one large component are a unit, in groups of their own."""
    big = found.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= GROUP_DOCS)
    joined = found.join(big, "component").select(F.col("node").alias("doc_id"), "component")
    placed = materialise_table(large.select("doc_id", "size", "home", "length_class").join(joined, "doc_id", "left"))
    together = _grouped(placed.where(F.col("component").isNotNull()), "component", "length_class")
    others = _grouped(placed.where(F.col("component").isNull()), "home", "length_class")
    return materialise_table(together.select(*_MEMBER, F.xxhash64("component").alias("unit"))
                             .union(others.select(*_MEMBER, F.col("group_id").alias("unit"))))


def _leader_links(docs: DataFrame, hits: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that connect all leaders which similar pairs connect.

    A family of very many variants of one text fills many groups. Its documents
    are first joined through a few of them; only pairs of groups that are still
    apart are opened.
    """
    # As tables, whose true size lets Spark spare the texts a shuffle when few documents have partners.
    candidates = (materialise_table(_candidates(hits, percent))
                  .withColumn("length_class", F.floor(F.log2("size") * 4)))
    members = materialise_table(_grouped(candidates, "home", "length_class").withColumn("unit", F.col("group_id")))
    # Most documents have no partner: their texts and shingles are left out before the joins that shuffle.
    docs, hits = maybe_among(docs, members, "doc_id"), maybe_among(hits, members, "doc_id")
    groups = materialise(_packed_groups(docs, members, width))
    large = members.where(F.col("parts") > 1)
    if large.isEmpty():
        return _links(groups, _pairs(_matrix(hits, members), percent), percent)

    found = _family_links(groups, hits, large, percent)
    moved = _regrouped(large, found)
    kept = groups.join(large.select("group_id").distinct(), "group_id", "left_anti")
    sets = (groups.join(large.select("group_id").distinct(), "group_id", "left_semi")
            .select(F.explode("members").alias("member")).select("member.*")
            .join(moved.select("doc_id", "group_id", (F.col("unit") != F.col("group_id")).alias("known")), "doc_id"))
    matrix = _matrix(hits, members.where(F.col("parts") == 1).select(*_MEMBER, "unit").union(moved))
    groups = materialise(kept.unionByName(_packed(sets)))
    return (_links(groups, _pairs_between_units(matrix, percent), percent)
            .union(found.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Two documents link when their sets of ``width``-word shingles overlap in at
    least ``percent`` percent of their union; ``component_id`` is the smallest
    id reachable by links, itself included. Null texts and texts without a word
    link with nothing. Repeated rows link with each other; an empty table gives
    an empty result; other columns play no part.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    prints = materialise_table(_set_prints(docs, width))
    key = ["print_a", "print_b", "n_shingles"]
    rows = prints.where(F.col("slice").isNull()).drop("slice", "counts")
    leaders = materialise(rows.where(F.col("n_shingles") > 0).groupBy(*key).agg(F.min("doc_id").alias("leader")))
    led = materialise_table(rows.join(leaders, key).select("doc_id", "n_shingles", "leader"))
    # Copies are few, leaders many: leaving out the former seldom takes a shuffle of all leading shingles.
    copies = materialise_table(led.groupBy("doc_id").agg(F.max(F.col("doc_id") == F.col("leader")).alias("leads"))
                               .where(~F.col("leads")).select("doc_id"))
    leading = (_leading_shingles(docs, width, percent, _rarity(prints))
               .where(F.col("doc_id").isNotNull() & (F.col("size") > 0))
               .join(copies, "doc_id", "left_anti"))
    postings = materialise_table(leading.select("doc_id", "size", F.explode("shingles").alias("shingle")))
    shared = postings.groupBy("shingle").agg(F.count(F.lit(1)).alias("n_docs")).where(F.col("n_docs") > 1)
    hits = materialise_table(postings.join(shared, "shingle"))

    found = connected_components(_leader_links(docs, hits, width, percent))
    classes = materialise_table(found.withColumnRenamed("node", "leader"))
    empty = rows.where(F.col("n_shingles") == 0).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (led.join(classes, "leader", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "leader").alias("component_id")).union(empty))


def _with_row_key(docs: DataFrame, key: str, stored: bool) -> DataFrame:
    """``docs`` with a number of its own for every row, the same whenever it is read.

    Rows of stored files are numbered by file and place. There is a number per
    file to hand out, as many as the driver lists anyway.
    """
    if not stored:
        # Written once: numbered anew, a row could get another key.
        return materialise_table(docs.withColumn(key, F.monotonically_increasing_id()))
    path, place, number = (f"{key}_{part}" for part in ("path", "place", "number"))
    placed = docs.select("*", F.col("_metadata.file_path").alias(path), F.col("_metadata.row_index").alias(place))
    paths = sorted(row[0] for row in placed.select(path).distinct().collect())
    # From an Arrow table, which the JVM reads itself: a list of rows would start Python workers of another kind.
    files = docs.sparkSession.createDataFrame(pa.table({number: pa.array(range(len(paths)), pa.int64()),
                                                        path: pa.array(paths, pa.string())}))
    return (placed.join(F.broadcast(files), path)
            .withColumn(key, F.shiftleft(number, 40) + F.col(place)).drop(path, place, number))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80, stored: bool = False) -> DataFrame:
    """``docs`` without near duplicates: of each component one row stays, that with the smallest ``doc_id``.

    Rows are told apart by a key of their own, so repeated rows, different texts
    under one id and null ids are fine: of equal ids any one row stays, and a
    null id comes after all others. Texts without a word all stay.

    ``stored`` says that ``docs`` is a Parquet table just as it was read; its rows
    are then known by their places in the files, and no copy is written.
    """
    key = "_row"
    while key in docs.columns:
        key = "_" + key
    keyed = _with_row_key(docs, key, stored)
    found = materialise_table(similar_documents(keyed.select(F.col(key).alias("doc_id"), "text"), width, percent)
                              .select(F.col("doc_id").alias("row"), "component_id"))
    ids = keyed.select(F.col(key).alias("row"), F.col("doc_id").alias("id"))
    kept = (found.join(ids, "row").groupBy("component_id")
            .agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")).select("first.row"))
    # Fewer rows go than stay, so the texts seldom need a shuffle to be told apart.
    dropped = materialise_table(found.join(kept, "row", "left_anti").select(F.col("row").alias(key)))
    return keyed.join(dropped, key, "left_anti").drop(key)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"), width=3, percent=90)
