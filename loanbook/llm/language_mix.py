"""Languages of documents as mixtures.

A language is a distribution over letter trigrams, counted over all labelled
training texts and hashed into a fixed number of buckets, so the model's size
depends on the number of languages only. A document is a mixture of
languages: expectation-maximisation estimates the share of its trigrams that
each language explains, and the set of languages is the one whose likelihood,
less a penalty per language, is highest.

Training is one pass that sums counts; prediction is one pass without shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.slices import slices
from loanbook.sources.tables import read_table

UNKNOWN = "und"

BUCKET_BITS = 16

PREDICTION = "lang_pred string, score double, languages array<string>, shares array<double>"


@dataclass(frozen=True)
class LanguageModel:
    """``likelihood[i, b]``: the probability of trigram bucket b in ``languages[i]``."""

    languages: tuple[str, ...]
    likelihood: np.ndarray


_NOT_LETTERS = re.compile(r"[\W\d_]+")


def trigram_buckets(text: str) -> np.ndarray:
    """The bucket of every trigram of ``text`` in lower case; runs of other characters are one space.

    Empty if the text has no letter.
    """
    letters = _NOT_LETTERS.sub(" ", f" {text.lower()} ")
    if not any(map(str.isalpha, letters)):
        return np.empty(0, np.uint32)
    codes = np.frombuffer(letters.encode("utf-32-le", "replace"), np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA6B)
             + codes[2:] * np.uint32(0xC2B2AE35))
    mixed ^= mixed >> np.uint32(15)
    return (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BUCKET_BITS)


def train(labelled: DataFrame, smoothing: float = 0.5, max_languages: int = 1000) -> LanguageModel:
    """A model from all rows of ``labelled`` (``lang``, ``text``) where neither is null.

    More than ``max_languages`` labels raise an error: the column then is no language.
    Without a row to learn from, the model knows no language.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                total = totals.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                np.add.at(total, trigram_buckets(text), 1)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    rows = labelled.select("lang", "text").where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    labels = [r["lang"] for r in rows.select("lang").distinct().limit(max_languages + 1).collect()]
    if len(labels) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    counts = (rows.mapInPandas(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(set(counts["lang"])))
    table = np.full((len(languages), 1 << BUCKET_BITS), smoothing)
    table[np.searchsorted(languages, counts["lang"].to_numpy(str)) if languages else [],
          counts["bucket"].to_numpy(int)] += counts["n"].to_numpy(float)
    return LanguageModel(languages, table / table.sum(axis=1, keepdims=True))


def fit_shares(likelihood: np.ndarray, counts: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Mixture shares of the rows of ``likelihood`` by expectation-maximisation, and the log-likelihood."""
    shares = np.full(len(likelihood), 1 / len(likelihood))
    total = counts.sum()
    for _ in range(rounds if len(likelihood) > 1 else 0):
        new = shares * (likelihood @ (counts / (shares @ likelihood))) / total
        moved = np.abs(new - shares).max()
        shares = new
        if moved < 1e-3:
            break
    return shares, float(counts @ np.log(shares @ likelihood))


def mixture(model: LanguageModel, text: str | None, penalty: float = 3.0) -> tuple[str, float, list, list]:
    """The document's main language, its share, and all its languages with their shares.

    Languages join the set in the order of their shares while each raises the
    log-likelihood by more than ``penalty`` times half the logarithm of the
    number of trigrams (which overlap, hence the factor). Null, text without a
    letter and a model without languages give ``und`` and 0.
    """
    found = trigram_buckets(text) if text else ()
    if not len(found) or not model.languages:
        return UNKNOWN, 0.0, [], []
    buckets, counts = np.unique(found, return_counts=True)
    likelihood, counts = model.likelihood[:, buckets], counts.astype(float)
    order = np.argsort(-fit_shares(likelihood, counts)[0], kind="stable")
    singles = np.log(likelihood) @ counts
    chosen, shares, best = [int(np.argmax(singles))], np.ones(1), float(singles.max())
    for language in order:
        if language in chosen:
            continue
        tried, likely = fit_shares(likelihood[[*chosen, language]], counts)
        if likely - best <= penalty * 0.5 * np.log(counts.sum()):
            break
        chosen, shares, best = [*chosen, int(language)], tried, likely
    ranked = sorted(zip(-shares, (model.languages[i] for i in chosen)))
    return ranked[0][1], min(1.0, float(-ranked[0][0])), [lang for _, lang in ranked], [float(-s) for s, _ in ranked]


def predict_language(spark: SparkSession, model: LanguageModel, text: Column | str) -> Column:
    """A struct column of ``PREDICTION`` from a text column alone."""
    shared = spark.sparkContext.broadcast((model.languages, model.likelihood))

    @F.pandas_udf(PREDICTION)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = LanguageModel(*shared.value)
        for texts in slices(batches):
            yield pd.DataFrame([mixture(model, t) for t in texts],
                               columns=["lang_pred", "score", "languages", "shares"])

    # Else a filter on the prediction would make it a second time.
    return predict.asNondeterministic()(text)


def held_out(doc_id: Column | str, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept out of training: by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def keep_known_languages(docs: DataFrame, min_share: float = 0.5) -> DataFrame:
    """The documents whose main language explains at least ``min_share`` of their text.

    The model learns from the documents' own labels. ``lang`` becomes the language
    found in the text; all other columns pass through. Documents without a letter go.
    Where no label can be learnt from, no language can be told: all documents
    with a letter stay then, with ``lang`` as it was.
    """
    model = train(docs.where(~held_out("doc_id")))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    prediction = "_language"
    while prediction in docs.columns:
        prediction = "_" + prediction
    return (docs.withColumn(prediction, predict_language(docs.sparkSession, model, "text"))
            .where((F.col(prediction)["lang_pred"] != UNKNOWN) & (F.col(prediction)["score"] >= min_share))
            .withColumn("lang", F.col(prediction)["lang_pred"]).drop(prediction))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language mixture of every document, learnt from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out("doc_id")))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"),
                        predict_language(spark, model, "text").alias("prediction"))
            .select("doc_id", "held_out", "prediction.*"))
