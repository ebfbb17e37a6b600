"""SentencePiece encoding and decoding as a weighted finite-state transducer.

The transducer is compiled once from a model: the normaliser's arcs turn spaces
into the space mark, the pieces form a trie whose final states write a piece's
id, and a character outside the vocabulary passes through arcs that write its
bytes. Composed with a text it has a state for every position; the ids are
those on its shortest path, where weights add up along a path and the least of
all paths is taken (the tropical semiring).

A unigram model's weights are its negated scores. A byte-pair model has no
weights but an order of merges: there, two pieces may follow each other only if
merging leaves them apart. Exactly one path of the transducer keeps to that, the
one that merging step by step would give.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.piece_counts import UNKNOWN_PENALTY
from loanbook.llm.piece_models import SPACE, PieceModel, chunks, read_model
from loanbook.sources.tables import read_table

#: Where a state of the trie keeps the piece that it writes; its other keys are single characters.
_WRITES = "piece"

ENCODED = "ids array<int>, decoded_equal boolean"


class PieceTransducer:
    """The compiled transducer of a model, with a memory of the last ``memory`` to twice as many chunks."""

    def __init__(self, model: PieceModel, memory: int = 500_000):
        self.model, self.memory, self.known, self.older = model, memory, {}, {}
        self.start: dict = {}
        for piece in model.pieces:
            state = self.start
            for letter in piece:
                state = state.setdefault(letter, {})
            state[_WRITES] = piece
        self.unknown = UNKNOWN_PENALTY - min(score for _, score in model.pieces.values())
        self.letters = {i: piece for piece, (i, _) in model.pieces.items()}
        self.bytes = {i: bytes([b]) for b, i in enumerate(model.byte_ids)}
        self.halves: dict[str, tuple[str, str] | None] = {}
        self.apart: dict[str, dict[str, bool]] = {}

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts that merging joins last to make ``piece``; None for a single character."""
        if piece not in self.halves:
            parts, pieces = list(piece), self.model.pieces
            while len(parts) > 2:
                joined = [(-pieces[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in pieces]
                if not joined:
                    break
                i = min(joined)[1]
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            self.halves[piece] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.halves[piece]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether merging keeps the boundary between two neighbouring pieces.

        The merges that made both pieces are taken back from the last one on.
        What touches the boundary then must not be joined before the merge just
        taken back; of equal merges the one further left comes first.
        """
        after = self.apart.setdefault(left, {})
        if right not in after:
            after[right] = self._stay_apart(left, right)
        return after[right]

    def _stay_apart(self, left: str, right: str) -> bool:
        pieces = self.model.pieces
        made = lambda piece: -pieces[piece][1] if len(piece) > 1 else -1.0
        before, ties = float("inf"), False
        while True:
            joined = pieces.get(left + right)
            if joined is not None and (-joined[1] < before or ties and -joined[1] == before):
                return False
            if len(left) == len(right) == 1:
                return True
            if made(left) > made(right):
                before, ties, left = made(left), False, self.last_merge(left)[1]
            else:
                before, ties, right = made(right), True, self.last_merge(right)[0]

    def _only_path(self, chunk: str) -> list:
        """For a byte-pair model: the path's last arc into each position that was reached.

        No two paths of pieces that stay apart lead to the same position, so the
        first path found to the end is the shortest; longer pieces are tried first.
        """
        length, trie, apart = len(chunk), self.start, self.apart
        back: list[tuple[int, str | None] | None] = [None] * (length + 1)
        back[0] = (0, None)
        start, arcs = 0, []
        while True:
            state = trie.get(chunk[start])
            if state is None or _WRITES not in state:
                arcs.append((start, start + 1, None))
            end = start
            while state is not None:
                end += 1
                piece = state.get(_WRITES)
                if piece is not None and back[end] is None:
                    arcs.append((start, end, piece))
                if end == length:
                    break
                state = state.get(chunk[end])
            while True:
                start, end, piece = arcs.pop()
                if back[end] is None:
                    last = back[start][1]
                    if last is None or piece is None:
                        break
                    after = apart.get(last)
                    kept = None if after is None else after.get(piece)
                    if self.stay_apart(last, piece) if kept is None else kept:
                        break
            back[end] = (start, piece)
            if end == length:
                return back
            start = end

    def _lightest_path(self, chunk: str) -> list:
        """For a unigram model: the last arc of the lightest path into each position."""
        weights: list[float | None] = [0.0] + [None] * len(chunk)
        back: list[tuple[int, str | None] | None] = [None] * (len(chunk) + 1)
        for start, letter in enumerate(chunk):
            state, end = self.start, start
            while end < len(chunk) and (state := state.get(chunk[end])) is not None:
                end += 1
                piece = state.get(_WRITES)
                if piece is not None:
                    total = weights[start] - self.model.pieces[piece][1]
                    if weights[end] is None or total < weights[end]:
                        weights[end], back[end] = total, (start, piece)
            if letter not in self.model.pieces:
                total = weights[start] + self.unknown
                if weights[start + 1] is None or total < weights[start + 1]:
                    weights[start + 1], back[start + 1] = total, (start, None)
        return back

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        """The ids on the shortest path through one chunk."""
        back = self._only_path(chunk) if self.model.is_bpe else self._lightest_path(chunk)
        ids, end = [], len(chunk)
        while end:
            start, piece = back[end]
            if piece is None:
                letter = chunk[start:end].encode("utf-8", "surrogatepass")
                ids += [self.model.byte_ids[b] for b in reversed(letter)]
            else:
                ids.append(self.model.pieces[piece][0])
            end = start
        return tuple(reversed(ids))

    def encode(self, text: str | None) -> list[int]:
        """The ids of a text; none for null and empty."""
        ids, known = [], self.known
        for chunk in chunks(text):
            found = known.get(chunk)
            if found is None:
                found = known[chunk] = self.older.get(chunk) or self.encode_chunk(chunk)
                if len(known) >= self.memory:
                    self.older, self.known = known, {}
                    known = self.known
            ids += found
        return ids

    def decode(self, ids: Sequence[int]) -> str:
        """The text that ids stand for: the transducer run from its output to its input."""
        letters, parts, raw = self.letters, [], b""
        for i in ids:
            piece = letters.get(i)
            if piece is None:
                raw += self.bytes.get(i, b"")
                continue
            if raw:
                parts.append(raw.decode("utf-8", "replace"))
                raw = b""
            parts.append(piece)
        parts.append(raw.decode("utf-8", "replace"))
        return "".join(parts).replace(SPACE, " ").removeprefix(" ")


def encoded_pieces(spark: SparkSession, text: Column | str, model_path: str | None = None) -> Column:
    """A struct column: the ids of a text column, and whether decoding them gives the text again.

    Null and empty texts have no ids. A text that holds the space mark itself
    decodes to a space there.
    """
    # A worker leaves its transducer in the broadcast value, and so keeps it for its next tasks.
    model = read_model(model_path)
    shared = spark.sparkContext.broadcast({"model": (model.pieces, model.byte_ids, model.is_bpe)})

    @F.pandas_udf(ENCODED)
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if "transducer" not in shared.value:
            shared.value["transducer"] = PieceTransducer(PieceModel(*shared.value["model"]))
        transducer = shared.value["transducer"]
        for texts in batches:
            ids = [transducer.encode(t) for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded_equal": [transducer.decode(i) == (t or "")
                                                              for i, t in zip(ids, texts)]})

    return encode(text)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id``, SentencePiece ids and round-trip flag of every document's whole text."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", encoded_pieces(spark, "text").alias("encoded")).select("doc_id", "encoded.*")
