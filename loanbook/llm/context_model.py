"""Log-probabilities of documents under prediction by partial matching.

The model is a trie of byte contexts learnt from all training texts: a byte is
predicted from the four bytes before it; where they were never followed by it,
the model escapes to the last three, and so on down to no context, and at last to
all bytes alike. An escape is as likely as the context has different followers,
and followers of a longer context are excluded from the shorter one, since they
would not have needed the escape. A unigram model of words gives a base score
beside it.

The trie grows with the corpus, so no task holds it all. Documents are dealt
into blocks of bounded size, and each block lists the contexts and words it
contains, once each, with their counts. Equal ones are summed over all blocks
before anything is done with them. Two bytes of context have a bounded number of
continuations, so all that follows them fits in one task, which turns counts
into log-probabilities; each block then gets those it listed. Counts of single
bytes and pairs are one small table for all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.language_mix import held_out
from loanbook.llm.lineage import materialise_table
from loanbook.llm.shingles import word_hashes
from loanbook.sources.tables import read_table

#: Length of the longest context, and of the shortest that the trie holds.
ORDER, SHORTEST = 4, 2

#: Entries of the trie that one task turns into log-probabilities, unless two bytes alone have more.
PART_ENTRIES = 1 << 20

#: Bytes that no UTF-8 text contains: before its first byte, and after its last.
BEFORE, AFTER = b"\xff" * ORDER, b"\xfe"

SYMBOLS = 257

#: The token that ends every document, among the hashes of words.
END_TOKEN = np.uint64(0)

_U = np.uint64


def _slices(texts: list[bytes], size: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``size`` bytes, each with the position of its first."""
    first, length = 0, 0
    for i, text in enumerate(texts):
        length += len(text)
        if length >= size or i == len(texts) - 1:
            yield first, texts[first:i + 1]
            first, length = i + 1, 0


def context_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts and their ends, it and the four bytes before; and where each text starts."""
    codes = np.frombuffer(b"".join(BEFORE + text + AFTER for text in texts), np.uint8).astype(_U)
    grams = codes[ORDER:].copy()
    for back in range(1, ORDER + 1):
        grams |= codes[ORDER - back:-back] << _U(8 * back)
    lengths = np.array([len(text) + 1 for text in texts])
    starts = np.cumsum(lengths + ORDER) - lengths - ORDER
    own = np.ones(len(codes), bool)
    own[(starts[:, None] + np.arange(ORDER)).ravel()] = False
    return grams[own[ORDER:]], np.cumsum(lengths) - lengths


def text_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, each text's followed by its end token; and where each text starts."""
    starts, words = word_hashes(b"\n".join(texts))
    ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts]))
    tokens = np.insert(words, ends, END_TOKEN)
    return tokens, np.append(0, ends[:-1] + np.arange(1, len(texts)))


def _distinct(texts: list[bytes], counted: np.ndarray, split) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct items of the texts, and how often each occurs in those that are ``counted``."""
    keys, counts = [], []
    for first, some in _slices(texts):
        items, starts = split(some)
        taken = np.repeat(counted[first:first + len(some)], np.diff(np.append(starts, len(items))))
        for part, weight in ((items[taken], 1), (items[~taken], 0)):
            found, n = np.unique(part, return_counts=True)
            keys.append(found)
            counts.append(n * weight)
    if not keys:
        return np.empty(0, _U), np.empty(0, np.int64)
    return _added(np.concatenate(keys), np.concatenate(counts))[:2]


def _added(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the sum of the values of each, and each given key's position among them."""
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, values, len(distinct)).astype(values.dtype), at


def log_probabilities(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Natural log-probability of the last byte of each gram after the others.

    ``grams`` are distinct; together they hold all followers, with training
    ``counts``, of every two-byte context among them. ``pairs`` counts in all
    training texts how often each byte (row) is followed by each (column).
    """
    result, open_ = np.zeros(len(grams)), np.ones(len(grams), bool)
    # What the longer context has excluded, for each gram: total count, followers.
    excluded, excluded_kinds = np.zeros(len(grams)), np.zeros(len(grams))

    def settle(count, total, kinds) -> None:
        left, left_kinds = total - excluded, kinds - excluded_kinds
        known = open_ & (count > 0)
        result[known] += np.log(count[known] / (left[known] + left_kinds[known]))
        open_[known] = False
        escapes = open_ & (left_kinds > 0)
        result[escapes] += np.log(left_kinds[escapes] / (left[escapes] + left_kinds[escapes]))

    byte, symbol = (grams >> _U(8) & _U(255)).astype(int), (grams & _U(255)).astype(int)
    for order in range(ORDER, SHORTEST - 1, -1):
        here = grams & _U(256 ** (order + 1) - 1)
        _, count, at = _added(here, counts.astype(float))
        first = np.unique(at, return_index=True)[1]
        seen = count > 0
        contexts, context_at = np.unique(here[first] >> _U(8), return_inverse=True)
        of_context = lambda values: np.bincount(context_at, values, len(contexts))[context_at][at]
        kinds = of_context(seen)
        settle(count[at], of_context(count), kinds)
        # The followers of this context, counted after the next shorter one.
        if order > SHORTEST:
            _, shorter_count, shorter_at = _added(grams & _U(256 ** order - 1), counts.astype(float))
            excluded = of_context(seen * shorter_count[shorter_at[first]])
        else:
            excluded = of_context(seen * pairs[byte[first], symbol[first]])
        excluded_kinds = kinds
    singles, followed = pairs.sum(axis=0), pairs > 0
    settle(pairs[byte, symbol], pairs.sum(axis=1)[byte], followed.sum(axis=1)[byte])
    excluded, excluded_kinds = (followed @ singles)[byte], followed.sum(axis=1)[byte]
    settle(singles[symbol], singles.sum(), (singles > 0).sum())
    result[open_] -= np.log(SYMBOLS - (singles > 0).sum())
    return result


def _bytes(texts: pd.Series) -> list[bytes]:
    return [(text or "").encode("utf-8", "replace").lower() for text in texts]


def score_documents(docs: DataFrame, training: Column, block_bytes: int = 8 << 20, least_blocks: int = 16) -> DataFrame:
    """Scores of every row of ``docs`` (``doc_id``, ``text``); those where ``training`` is true teach the models.

    ``n_tokens`` counts words (of texts lower-cased in A-Z) and one end,
    ``n_known`` those that occur in training texts, ``train_tokens`` all tokens
    of these. ``base_score`` is the log10 probability under the unigram model,
    with one added to every count, ``score`` that under the context model. Null is
    an empty text. Repeated rows are scored, and counted, each for itself. Without
    a training text all bytes are equally likely.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(least_blocks, size // block_bytes)
    dealt = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"),
                        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).alias("block"))

    def list_items(block: pd.DataFrame) -> pd.DataFrame:
        texts, counted = _bytes(block["text"]), block["training"].to_numpy(bool)
        words, grams = (_distinct(texts, counted, split) for split in (text_tokens, context_grams))
        return pd.DataFrame({"block": block["block"].iloc[0], "is_word": np.repeat([True, False], [len(words[0]), len(grams[0])]),
                             "item": np.concatenate((words[0], grams[0])).view(np.int64),
                             "count": np.concatenate((words[1], grams[1]))})

    listed = materialise_table(dealt.groupBy("block").applyInPandas(
        list_items, "block long, is_word boolean, item long, count long"))
    counts = materialise_table(listed.groupBy("is_word", "item").agg(F.sum("count").alias("count")))
    tokens, kinds, entries = counts.agg(F.coalesce(F.sum(F.when(F.col("is_word"), F.col("count"))), F.lit(0)),
                                        F.count_if(F.col("is_word") & (F.col("count") > 0)), F.count_if(~F.col("is_word"))).first()
    answers = listed.drop("count").join(_values(counts, max(least_blocks, entries // PART_ENTRIES)), ["is_word", "item"])

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        texts, answers = _bytes(block["text"]), answers.sort_values("item")
        words, grams = (answers[answers["is_word"] == side] for side in (True, False))
        value = lambda known, items: known["value"].to_numpy()[np.searchsorted(known["item"].to_numpy(), items.view(np.int64))]
        found = []
        for _, some in _slices(texts):
            tokens, starts = text_tokens(some)
            seen = value(words, tokens)
            items, gram_starts = context_grams(some)
            found.append(np.stack([np.diff(np.append(starts, len(tokens))), np.add.reduceat(seen > 0, starts, dtype=int),
                                   np.add.reduceat(np.log10(seen + 1), starts),
                                   np.add.reduceat(value(grams, items), gram_starts)]))
        n_tokens, n_known, word_logs, byte_logs = np.concatenate(found, axis=1)
        return pd.DataFrame({"doc_id": block["doc_id"], "n_tokens": n_tokens.astype(int), "n_known": n_known.astype(int),
                             "word_logs": word_logs, "score": byte_logs / np.log(10)})

    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, "doc_id long, n_tokens long, n_known long, word_logs double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         (F.col("word_logs") - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
                         "score")


def _values(counts: DataFrame, parts: int) -> DataFrame:
    """``is_word``, ``item`` and ``value``: a word's count, or a gram's natural log-probability."""
    item, grams = F.col("item"), counts.where(~F.col("is_word"))
    pairs = np.zeros((256, 256))
    for last_two, count in grams.groupBy(item.bitwiseAND(0xFFFF)).agg(F.sum("count")).collect():
        pairs[last_two >> 8, last_two & 255] = count
    shared = counts.sparkSession.sparkContext.broadcast(pairs)

    def logs(part: pd.DataFrame) -> pd.DataFrame:
        found = log_probabilities(part["item"].to_numpy().astype(_U), part["count"].to_numpy(), shared.value)
        return pd.DataFrame({"is_word": False, "item": part["item"], "value": found})

    context = F.shiftright("item", 8).bitwiseAND(256 ** SHORTEST - 1)
    return (grams.groupBy(F.pmod(F.xxhash64(context), F.lit(parts)).alias("part"))
            .applyInPandas(logs, "is_word boolean, item long, value double")
            .union(counts.where("is_word").select("is_word", "item", F.col("count").cast("double"))))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both scores of every document, by models of six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    out = held_out("doc_id", folds=7)
    scores = score_documents(docs, ~out)
    return scores.select("doc_id", out.alias("held_out"), *scores.columns[1:])
