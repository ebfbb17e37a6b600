"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary's pieces that end at each
character; dynamic programming carries the best score and its number of pieces
from character to character. As in the tokenizer, of equal scores the one with
the longest last piece is kept, and a character that is no piece costs more than
any piece and counts once for each of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.piece_models import chunks, read_model, unigram_scores
from loanbook.sources.tables import read_table

#: How far below the lowest score a character outside the vocabulary lies.
UNKNOWN_PENALTY = 10.0


class PieceCounter:
    """Counts the pieces of chunks; remembers up to ``memory`` of them."""

    def __init__(self, scores: dict[str, float], memory: int = 500_000):
        self.matches = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.characters = {piece for piece in scores if len(piece) == 1}
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        self.memory, self.known = memory, {}

    def count(self, chunk: str) -> int:
        """The number of pieces on the best path through one chunk."""
        best, counts = [0.0] + [None] * len(chunk), [0] * (len(chunk) + 1)
        at = 0
        for end, (length, score) in self.matches.iter(chunk):
            while at < end:
                at += 1
                self._close(chunk, at, best, counts)
            start = end + 1 - length
            total = best[start] + score
            if best[end + 1] is None or total > best[end + 1]:
                best[end + 1], counts[end + 1] = total, counts[start] + 1
        while at < len(chunk):
            at += 1
            self._close(chunk, at, best, counts)
        return counts[-1]

    def _close(self, chunk: str, at: int, best: list, counts: list) -> None:
        """Let the character before ``at`` stand for itself where the vocabulary lacks it."""
        letter = chunk[at - 1]
        if letter not in self.characters:
            total = best[at - 1] + self.unknown
            if best[at] is None or total > best[at]:
                best[at] = total
                counts[at] = counts[at - 1] + len(letter.encode("utf-8", "surrogatepass"))

    def count_text(self, text: str | None) -> int:
        total, known = 0, self.known
        for chunk in chunks(text):
            n = known.get(chunk)
            if n is None:
                if len(known) >= self.memory:
                    known.clear()
                n = known[chunk] = self.count(chunk)
            total += n
        return total


def piece_count(spark: SparkSession, text: Column | str, model_path: str | None = None) -> Column:
    """The number of pieces of a text column; 0 for null and empty texts."""
    # A worker leaves its counter in the broadcast value, and so keeps it for its next tasks.
    shared = spark.sparkContext.broadcast({"scores": unigram_scores(read_model(model_path))})

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if "counter" not in shared.value:
            shared.value["counter"] = PieceCounter(shared.value["scores"])
        counter = shared.value["counter"]
        for texts in batches:
            yield pd.Series([counter.count_text(t) for t in texts], dtype="int64")

    return count(text)


def document_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id`` and ``n_pieces`` of every document's whole text."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", piece_count(spark, "text").alias("n_pieces"))
