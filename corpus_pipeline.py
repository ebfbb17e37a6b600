"""From raw documents to packed training sequences.

Documents go through four stages, each over all that the one before it kept:
line rules clean texts and reject documents, documents without a clear language
go, one document of each group of near duplicates stays, and what is left is
packed into windows of tokens. Each stage's result is written as Parquet under
``spark.checkpoint.dir`` and read again, so a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanbook.llm.jaccard_groups import keep_one_of_each
from loanbook.llm.language_mix import keep_known_languages
from loanbook.llm.line_rules import clean_documents
from loanbook.llm.slack_packing import pack_documents
from loanbook.plans.workspace import fresh_folder
from loanbook.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines of junk; those that lose too much text, are short or repeat themselves go."""
    return clean_documents(docs)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with one main language, which ``lang`` then names."""
    return keep_known_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return keep_one_of_each(docs, width=5, percent=80, stored=True)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces and their places in packed sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("language", language),
    ("near duplicates", near_duplicates),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
