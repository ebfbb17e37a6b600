"""Fill-in-the-middle training texts: a document's parts in another order, so that a model learns to fill gaps.

Documents are cut at token boundaries into prefix, middle and suffix, and some
are rewritten with a marker before each part. Where boundaries lie is held in a
learned index: the boundaries' offsets by their rank follow a few straight
lines, each within a set error, and a small residual per boundary corrects the
line's prediction exactly. So a cut after any number of tokens is found from
one byte per boundary and a handful of lines, without searching.

A token is a word with the white space before it; white space at the end of a
text is a token of its own. White space is the six ASCII white-space
characters. Offsets count code points. The work is one pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.columns import unused_names
from loanbook.sources.tables import read_table

#: Largest distance of a boundary from its line; residuals then fit in one byte.
MAX_ERROR = 127


@dataclass(frozen=True)
class FillOptions:
    """``percent`` of the documents are rewritten, ``suffix_first`` percent of those with the suffix in front.

    ``seed`` fixes the draws, which otherwise depend on the document's id only.
    The markers stand before prefix, suffix and middle; none may begin as another, or itself, ends.
    """

    percent: int = 50
    suffix_first: int = 80
    seed: int = 42
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


class BoundaryIndex:
    """Offsets by rank, as straight lines and residuals.

    ``offsets`` ascend. Each line starts at a boundary and reaches as far as one
    slope keeps every offset within ``max_error``.
    """

    def __init__(self, offsets: np.ndarray, max_error: int = MAX_ERROR):
        self.first, self.base, self.slope = [], [], []
        start, size = 0, len(offsets)
        while start < size:
            end, slope = self._line(offsets, start, max_error)
            self.first.append(start)
            self.base.append(int(offsets[start]))
            self.slope.append(slope)
            start = end
        self.first, self.base, self.slope = map(np.array, (self.first, self.base, self.slope))
        self.residuals = np.zeros(size, np.int8)
        if size:
            self.residuals = (offsets - self._predicted(np.arange(size))).astype(np.int8)

    @staticmethod
    def _line(offsets: np.ndarray, start: int, max_error: int) -> tuple[int, float]:
        """End and slope of the longest line from ``start``: the slopes that fit narrow with every boundary."""
        low, high, end, step = 0.0, np.inf, start + 1, 1024
        while end < len(offsets):
            rise = offsets[end:end + step] - offsets[start]
            run = np.arange(end - start, end - start + len(rise))
            lows = np.maximum.accumulate(np.maximum((rise - max_error + 1) / run, low))
            highs = np.minimum.accumulate(np.minimum((rise + max_error - 1) / run, high))
            fitting = int(np.searchsorted(lows > highs, True))
            if fitting:
                low, high = lows[fitting - 1], highs[fitting - 1]
            end += fitting
            if fitting < len(rise):
                break
            step *= 2
        return end, (low + high) / 2 if high < np.inf else 0.0

    def _predicted(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.first, ranks, "right") - 1
        return self.base[line] + np.rint(self.slope[line] * (ranks - self.first[line])).astype(np.int64)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of the boundaries of these ranks."""
        return self._predicted(ranks) + self.residuals[ranks] if len(ranks) else np.empty(0, np.int64)


def token_ends(texts: list[str]) -> np.ndarray:
    """Where the tokens of the texts end, in code points from the start of the first text."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    ends = np.zeros(len(codes) + 1, bool)
    ends[1:-1] = space[1:] & ~space[:-1]
    ends[np.cumsum([len(text) for text in texts], dtype=np.int64)] = True
    ends[0] = False
    return np.flatnonzero(ends)


def _slices(rows: Iterable[tuple], size: int = 1 << 20) -> Iterator[list[tuple]]:
    """Rows that start with a text, a few at a time, about ``size`` characters together."""
    part, chars = [], 0
    for row in rows:
        part.append(row)
        chars += len(row[0])
        if chars >= size:
            yield part
            part, chars = [], 0
    if part:
        yield part


def cut_texts(texts: Iterable[str | None], draws: Iterable[tuple[int, int]]) -> Iterator[np.ndarray]:
    """For a few texts at a time: number of tokens, and the offsets of both cuts.

    The two draws, each modulo one more than the number of tokens, say after how
    many tokens to cut; the smaller one cuts first.
    """
    for part in _slices((text or "", *draw) for text, draw in zip(texts, draws)):
        lengths = np.array([len(row[0]) for row in part])
        starts = np.cumsum(lengths) - lengths
        ends = np.append(0, token_ends([row[0] for row in part]))
        index = BoundaryIndex(ends)
        first = np.searchsorted(ends, starts)
        tokens = np.searchsorted(ends, starts + lengths) - first
        cuts = np.sort(np.array([row[1:] for row in part], np.int64) % (tokens + 1)[:, None], axis=1)
        offsets = index.offsets((first[:, None] + cuts).ravel()).reshape(-1, 2) - starts[:, None]
        yield np.column_stack((tokens, offsets))


def with_filled_middle(docs: DataFrame, options: FillOptions = FillOptions(), text: str = "text",
                       key: str = "doc_id") -> DataFrame:
    """``docs`` with a struct column ``fill``: output, form, n_tokens, prefix_chars and middle_chars.

    ``form`` is ``plain`` (output is the text), ``psm`` (prefix, suffix, middle) or
    ``spm`` (suffix, prefix, middle). Empty and null texts and texts that contain a
    marker stay plain; the output of a null text is null. ``prefix_chars`` and
    ``middle_chars`` are null for plain ones. Rows with the same key and text get
    the same result; a null key draws like an empty one. An existing column
    ``fill`` is replaced; the others pass through.
    """
    digest = F.sha2(F.concat(F.lit(f"{options.seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    body = F.col(text)

    @F.pandas_udf("n_tokens long, first long, second long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, one, two in batches:
            found = list(cut_texts(texts, zip(one, two)))
            yield pd.DataFrame(np.concatenate(found) if found else np.empty((0, 3), np.int64),
                               columns=["n_tokens", "first", "second"])

    marked = F.lit(False)
    for marker in (options.prefix, options.suffix, options.middle):
        marked = marked | body.contains(marker)
    plain = body.isNull() | (body == "") | marked | (draws[2] % 100 >= options.percent)
    drawn_form = F.when(plain, "plain").when(draws[3] % 100 < options.suffix_first, "spm").otherwise("psm")
    cuts, form = unused_names(docs, "cuts", "form")
    # Else each use of a field would cut every text again.
    parted = docs.withColumns({cuts: cut.asNondeterministic()(body, draws[0], draws[1]), form: drawn_form})
    first, second = (F.col(cuts)[name].cast("int") for name in ("first", "second"))
    prefix = F.concat(F.lit(options.prefix), F.substring(body, F.lit(1), first))
    suffix = F.concat(F.lit(options.suffix), F.substring(body, second + 1, F.length(body)))
    middle = F.concat(F.lit(options.middle), F.substring(body, first + 1, second - first))
    output = (F.when(F.col(form) == "psm", F.concat(prefix, suffix, middle))
              .when(F.col(form) == "spm", F.concat(suffix, prefix, middle)).otherwise(body))
    rewritten = F.col(form) != "plain"
    return parted.withColumn("fill", F.struct(
        output.alias("output"), F.col(form).alias("form"), F.col(cuts)["n_tokens"].alias("n_tokens"),
        F.when(rewritten, first.cast("long")).alias("prefix_chars"),
        F.when(rewritten, (second - first).cast("long")).alias("middle_chars"))).drop(cuts, form)


def restored_text(output: Column, form: Column, options: FillOptions = FillOptions()) -> Column:
    """The original text, from an output and its form alone."""
    markers = "|".join(re.escape(m) for m in (options.prefix, options.suffix, options.middle))
    parts = F.split(output, markers, -1)
    order = lambda *places: F.concat(*(parts[i] for i in places))
    return F.when(form == "psm", order(1, 3, 2)).when(form == "spm", order(2, 3, 1)).otherwise(output)


def filled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's training text and of the text restored from it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    fill = with_filled_middle(docs).select("doc_id", "fill.*")
    restored = restored_text(F.col("output"), F.col("form"))
    return fill.select("doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
