"""Periodic runs, fill-in-the-middle texts and exact vector search against plain versions. All texts are made up."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanbook.llm import fill_middle, periodic_runs, pivot_search

TEXTS = [None, "", " \n\t ", "one", " two  words ", "a b " * 30, "x y z " * 5000 + "end", "Zeile eins 你好 😀 " * 7,
         "has <S> inside it " * 4, "q" * 40_000, "tail space \n", "\x0b\x0cstart", "u v w x " * 3 + "u v w"]


def plain_runs(words, least):
    """Every maximal stretch of each period, by comparing word by word."""
    found, size = {}, len(words)
    for period in range(1, size // 2 + 1):
        start = 0
        while start < size - period:
            end = start
            while end < size - period and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


@pytest.mark.parametrize("least", [2, 12])
def test_runs_equal_trying_every_period(least):
    r = random.Random(least)
    for _ in range(1500):
        words = [r.randrange(r.choice([1, 2, 3])) for _ in range(r.choice([1, 2, 12, 40, 70]))]
        for _ in range(r.randrange(3)):
            start, period = r.randrange(len(words)), r.randint(1, 1 + len(words) // 3)
            for i in range(start + period, min(len(words), start + 4 * period)):
                words[i] = words[i - period]
        assert list(map(tuple, periodic_runs.find_runs(np.array(words), least).tolist())) == plain_runs(words, least)


def test_periodic_texts_collapse_to_one_period(spark):
    r = random.Random(5)
    texts = TEXTS + [" ".join(r.choices("abc", k=r.randint(10, 90))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, texts[5]])], "doc_id long, text string, n_words string")
    rows = periodic_runs.with_periodic_runs(docs).collect()
    assert rows[0].asDict().keys() == {"doc_id", "text", "n_words", "periodic_runs"}
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        found = row["periodic_runs"]
        runs = plain_runs(words, 12) if len(words) < 1000 else [(0, 15_000, 3)]
        assert [tuple(run) for run in found["runs"]] == runs and found["n_words"] == len(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
    digests = {d["doc_id"]: d for d in periodic_runs.run_digests(docs).collect()}
    assert (digests[5]["start"], digests[5]["length"], digests[5]["period"], digests[5]["exponent_milli"]) == (0, 60, 2, 30_000)
    assert digests[0]["start"] is None and digests[0]["runs_sha256"] == hashlib.sha256(b"").hexdigest()
    assert not periodic_runs.run_digests(docs.limit(0)).collect()


def test_boundary_index_is_exact():
    r = np.random.default_rng(1)
    for steps in (r.integers(1, 12, 50_000), np.append(r.integers(1, 5, 3000), 10**6), np.array([1] * 900 + [500] * 900), np.array([3])):
        offsets = np.append(0, np.cumsum(steps))
        index = fill_middle.BoundaryIndex(offsets)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all()
        assert len(index.first) < len(offsets) / 50 + 5


def test_texts_are_cut_at_the_drawn_tokens_and_come_back(spark):
    options = fill_middle.FillOptions(percent=80, suffix_first=50, seed=7)
    rows = [(i, t, "kept", "kept") for i, t in enumerate(TEXTS * 8)] + [(None, "no id at all", "kept", "kept")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, Cuts string")
    restored = fill_middle.restored_text(F.col("fill.output"), F.col("fill.form"), options)
    found = fill_middle.with_filled_middle(docs, options).withColumn("restored", restored).collect()
    assert {row["fill"]["form"] for row in found} == {"plain", "psm", "spm"}
    for row in found:
        text, fill = row["text"] or "", row["fill"]
        tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = hashlib.sha256(f"7:{'' if row['doc_id'] is None else row['doc_id']}".encode()).hexdigest()
        one, two, three, four = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
        first, second = sorted((one % (len(tokens) + 1), two % (len(tokens) + 1)))
        prefix, middle, suffix = ("".join(part) for part in (tokens[:first], tokens[first:second], tokens[second:]))
        form = "plain" if not text or "<S>" in text or three % 100 >= 80 else "spm" if four % 100 < 50 else "psm"
        output = {"plain": row["text"], "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        cuts = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert tuple(fill) == (output, form, len(tokens), *cuts)
        assert row["restored"] == row["text"] and row["form"] == row["Cuts"] == "kept"
    assert not fill_middle.with_filled_middle(docs.limit(0)).collect()


def nearest(table, step, k, scale=1024):
    """All scores of every query, sorted."""
    rows = {(i, tuple(v)) for i, v in table if i is not None and v and len(v) == 8
            and all(x is not None and math.isfinite(x) and abs(x) < 1e5 for x in v)}
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    found = []
    for query, a in whole:
        if query % step == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != query)
            found += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("size, options", [
    (700, pivot_search.PivotOptions(pivots=8, sample_rows=100, block_rows=60, slice_rows=40)),
    (700, pivot_search.PivotOptions(pivots=1, block_rows=5000)), (6, pivot_search.PivotOptions())])
def test_search_equals_all_scores(spark, size, options):
    r = np.random.default_rng(size)
    centres = r.normal(size=(9, 8)) * r.choice([0.1, 1, 30], size=(9, 1))
    table = [(i, (centres[i % 9] + 0.05 * r.normal(size=8)).tolist()) for i in range(size)]
    table += [(1000 + i, table[0][1]) for i in range(size // 4)] + table[:3]  # equal vectors, and repeated rows
    table += [(2000, None), (2005, []), (2010, [math.nan] * 8), (2015, [None] + [1.0] * 7), (2020, [math.inf] * 8),
              (2025, [1.0] * 3), (2030, [0.0] * 8), (None, [1.0] * 8), (2035, [1e300] * 8)]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in table], "vec_id long, embedding array<double>, rank int")
    found = pivot_search.nearest_vectors(vectors, F.col("vec_id") % 5 == 0, 4, options)
    assert sorted(map(tuple, found.collect())) == nearest(table, 5, 4)


def test_search_without_vectors_or_queries(spark):
    vectors = spark.createDataFrame([(1, [1.0, 2.0]), (2, None)], "vec_id long, embedding array<double>")
    for table, wanted in ((vectors.limit(0), F.lit(True)), (vectors.where("vec_id = 2"), F.lit(True)), (vectors, F.lit(False))):
        assert not pivot_search.nearest_vectors(table, wanted).collect()
