"""Periodic runs of words: passages that repeat themselves back to back.

A run is a stretch of consecutive words in which every word equals the one
``period`` words before it, for the smallest such period, and which can't be
extended either way. Scraped tables, stuck generators and filler text leave
such runs. They are found without trying every period, by a dictionary of basic
factors: every stretch of 1, 2, 4, 8, ... words gets a number, equal for equal
stretches. For each power of two, neighbouring occurrences of one stretch less
than twice its length apart form arithmetic progressions, and the steps within
and between those propose periods. The same numbers then extend each proposal
to its full run by halving steps. The work is n log n in the words of a text.

A word is a run of characters other than the six ASCII white-space characters.
The work is one pass over the documents with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS_TYPE = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _numbered(keys: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers by place for equal ``keys``, -1 where a key occurs once.

    Also the places of repeated keys, grouped by key and ascending, and their numbers.
    """
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    changes = keys[1:] != keys[:-1]
    new = np.ones(len(keys), bool)
    new[1:] = changes
    repeated = ~new
    repeated[:-1] |= ~changes
    places, group = places[order][repeated], np.cumsum(new[repeated]) - 1
    names = np.full(size, -1)
    names[places] = group
    return names, places, group


def _proposals(places: np.ndarray, group: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods, from ``length`` to under twice that, that occurrences of equal stretches suggest.

    Occurrences at most half a length apart form one progression. Every
    occurrence proposes its distances to the first of the next progression and
    to the last of the one before: two periods an occurrence at most.
    """
    apart = (np.diff(group) != 0) | (2 * np.diff(places) > length)
    part = np.append(0, np.cumsum(apart))
    first = np.append(0, np.flatnonzero(apart) + 1)
    last = np.append(first[1:], len(places)) - 1
    following = first[np.minimum(part + 1, len(first) - 1)]
    former = last[np.maximum(part - 1, 0)]
    starts = np.append(places, places[former])
    periods = np.append(places[following], places) - starts
    fits = (np.append(group[following], group[former]) == np.append(group, group)) & (periods >= length) & (
        periods < 2 * length)
    return starts[fits], periods[fits]


def find_runs(words: np.ndarray, least: int = 12) -> np.ndarray:
    """(start, length, period) of every run with at least ``least`` words and two periods, in that order.

    ``words`` holds a number for each word, from 0 on, equal for equal words.
    """
    size = len(words)
    levels, starts, periods = [], [], []
    names, places, group = _numbered(words, np.arange(size), size)
    length = 1
    while len(places):
        levels.append(names)
        start, period = _proposals(places, group, length)
        starts.append(start)
        periods.append(period)
        both = np.flatnonzero((names[:size - length] >= 0) & (names[length:] >= 0)) if length < size else places[:0]
        keys = names[both] * (int(names.max()) + 1) + names[both + length]
        names, places, group = _numbered(keys, both, size)
        length *= 2
    if not starts:
        return np.empty((0, 3), np.int64)
    start, period = np.divmod(np.unique(np.concatenate(starts) * size + np.concatenate(periods)), size)
    end = start + period
    for level in range(len(levels) - 1, -1, -1):
        name, step = levels[level], 1 << level
        at = np.minimum(end, size - 1)
        end = end + step * ((end < size) & (name[at] >= 0) & (name[at] == name[at - period]))
    for level in range(len(levels) - 1, -1, -1):
        name, step = levels[level], 1 << level
        at = np.maximum(start - step, 0)
        ahead = np.minimum(at + period, size - 1)
        start = start - step * ((start >= step) & (name[at] >= 0) & (name[at] == name[ahead]))
    length = end - start
    long = length >= np.maximum(least, 2 * period)
    found = np.unique(np.stack((start, length, period), axis=1)[long], axis=0)
    # A multiple of a run's period gives the same stretch; the smallest comes first.
    return found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))] if len(found) else found


def _slices(texts: Iterable[str | None], size: int = 1 << 20) -> Iterator[list[list[bytes]]]:
    """The words of the texts, a few texts at a time, about ``size`` characters together."""
    part, chars = [], 0
    for text in texts:
        part.append((text or "").encode("utf-8", "surrogatepass").split())
        chars += len(text or "")
        if chars >= size:
            yield part
            part, chars = [], 0
    if part:
        yield part


def text_runs(texts: Iterable[str | None], least: int = 12) -> Iterator[tuple[int, np.ndarray, str]]:
    """Number of words, runs and collapsed text of every text, in order.

    Several texts are searched together, with a word between them that occurs
    nowhere else, so no run crosses from one to the next.
    """
    for part in _slices(texts):
        ends = np.cumsum([len(words) + 1 for words in part])
        every = np.empty(ends[-1], object)
        every[:] = [word for words in part for word in (*words, None)]
        codes, _ = pd.factorize(every)
        codes[ends - 1] = len(codes) + np.arange(len(part))
        runs = find_runs(codes, least)
        bounds = np.searchsorted(runs[:, 0], np.append(0, ends))
        for words, begin, first, end in zip(part, np.append(0, ends), bounds, bounds[1:]):
            own = runs[first:end] - [begin, 0, 0]
            kept = np.ones(len(words), bool)
            for start, length, period in own:
                kept[start + period:start + length] = False
            left = words if kept.all() else [words[i] for i in np.flatnonzero(kept)]
            yield len(words), own, b" ".join(left).decode("utf-8", "surrogatepass")


def with_periodic_runs(docs: DataFrame, text: str = "text", least: int = 12) -> DataFrame:
    """``docs`` with a struct column ``periodic_runs``: n_words, runs and collapsed.

    ``runs`` lists the start (word number from 0), length and period in words of
    every run of at least ``least`` words, by start. ``collapsed`` holds the words
    that no run repeats, i.e. each run's first period only, joined by one space.
    A null text has no words, no runs and an empty ``collapsed``, as an empty one.
    Repeated rows get equal results. An existing column ``periodic_runs`` is
    replaced; the others pass through.
    """
    @F.pandas_udf(RUNS_TYPE)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(n, [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()], collapsed)
                    for n, runs, collapsed in text_runs(texts, least)]
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    # Else each use of a field would search every text again.
    return docs.withColumn("periodic_runs", search.asNondeterministic()(F.col(text)))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest
    period. ``exponent_milli`` is a thousand times length over period, rounded down.
    """
    runs = F.col("periodic_runs.runs")
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    longest = F.array_max(F.transform(runs, lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    found = (with_periodic_runs(docs.select("doc_id", "text"))
             .select("doc_id", F.size(runs).cast("long").alias("n_runs"), longest.alias("longest"),
                     F.sha2(F.array_join(F.transform(runs, line), ""), 256).alias("runs_sha256"),
                     F.sha2(F.col("periodic_runs.collapsed"), 256).alias("collapsed_sha256")))
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return found.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
