"""Packed training sequences as binary rows, by best-fit-decreasing.

Each task packs the documents it reads, some million tokens at a time, so
nothing is shuffled and memory does not depend on the corpus. Documents longer
than a sequence are split; every id is written once. Pieces are placed from
the longest to the shortest, each where it leaves the least room; a segment
tree over the possible amounts of room finds that place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from loanbook.llm.byte_tokens import document_ids, share_encoding
from loanbook.sources.tables import read_table

#: ``input_ids`` is one row of the id matrix: ``length`` unsigned little-endian 16-bit ids, then
#: zeros. ``position_ids`` are of the same kind and start from 0 in every segment.
#: ``segment_ends`` are the cumulative segment lengths, from 0. ``doc_ids`` and ``starts`` say
#: which document, and from which of its ids on, each segment holds.
SEQUENCES = ("sequence_id long, length int, input_ids binary, position_ids binary, "
             "segment_ends array<int>, doc_ids array<long>, starts array<long>")


class RoomTree:
    """A segment tree over amounts of room: which amounts some open sequence has."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.open: list[list[int]] = [[] for _ in range(most + 1)]
        self.any = bytearray(2 * self.leaves)

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        node = room + self.leaves
        while node and not self.any[node]:
            self.any[node] = 1
            node //= 2

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return the (room, sequence) with the least room of at least ``needed``."""
        node = needed + self.leaves
        while not self.any[node]:
            while node & 1:
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.any[node] = 0
            while node > 1 and not self.any[node ^ 1]:
                node //= 2
                self.any[node] = 0
        return room, sequence


def best_fit(lengths: list[int], window: int) -> list[list[int]]:
    """The pieces (by position in ``lengths``) of each sequence."""
    rooms, sequences = RoomTree(window), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = rooms.take(lengths[i])
        if found is None:
            sequences.append([])
            found = (window, len(sequences) - 1)
        sequences[found[1]].append(i)
        if found[0] > lengths[i]:
            rooms.add(found[0] - lengths[i], found[1])
    return sequences


def packed_rows(documents: list[tuple[int, np.ndarray]], window: int) -> Iterator[tuple]:
    """The ``SEQUENCES`` columns after the id, for documents of (id, token ids)."""
    pieces = [(doc_id, start, ids[start:start + window])
              for doc_id, ids in documents for start in range(0, len(ids), window)]
    for members in best_fit([len(piece[2]) for piece in pieces], window):
        held = [pieces[i] for i in members]
        lengths = [len(ids) for _, _, ids in held]
        row, positions = np.zeros((2, window), "<u2")
        row[:sum(lengths)] = np.concatenate([ids for _, _, ids in held])
        positions[:sum(lengths)] = np.concatenate([np.arange(n) for n in lengths])
        yield (sum(lengths), row.tobytes(), positions.tobytes(), np.cumsum([0, *lengths]),
               [doc_id for doc_id, _, _ in held], [start for _, start, _ in held])


def pack_sequences(docs: DataFrame, tokenizer_path: str | None = None, window: int = 1024,
                   task_tokens: int = 2_000_000) -> DataFrame:
    """Every document of ``docs`` (``doc_id``, ``text``) in packed sequences, in ``SEQUENCES`` columns.

    A document ends with id 0, so null and empty texts take one id. Repeated
    rows are packed each for itself, a null id stays null, and an empty table
    gives no sequence. ``task_tokens`` is how much a task packs at once.
    """
    encoding = share_encoding(docs.sparkSession, tokenizer_path)
    if encoding.value.n_vocab > 1 << 16:
        raise ValueError("ids over 65,535 do not fit the matrix")
    names = [part.split()[0] for part in SEQUENCES.split(", ")]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 33
        waiting, tokens = [], 0

        def packed() -> pd.DataFrame:
            nonlocal first, waiting, tokens
            rows = [(first + i, *row) for i, row in enumerate(packed_rows(waiting, window))]
            first, waiting, tokens = first + len(rows), [], 0
            return pd.DataFrame(rows, columns=names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64").astype(object), batch["text"]):
                ids = document_ids(encoding.value, text).astype("<u2")
                waiting.append((None if doc_id is pd.NA else doc_id, ids))
                tokens += len(ids)
                if tokens >= task_tokens:
                    yield packed()
        yield packed()

    return docs.select("doc_id", "text").mapInPandas(pack, SEQUENCES)


def packed_id_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as rows of 1,024 ids."""
    return pack_sequences(read_table(spark, tables_dir, "documents"))
