"""Line-first cleaning of documents.

Every line is judged on its own by three rules; lines that fail are removed,
and a document that loses too much of its text is rejected as a whole:

- punctuation: the line carries more markup-like symbols than prose does, or it
  breaks off with an ellipsis as many lines of the document do, like a page of teasers;
- navigation: the line is a menu, i.e. words strung together by separators, or it
  stands in a long run of lines of a few words that end no clause, a menu with one
  entry a line. Short lists within prose and the lines of poems stay;
- boilerplate: the line says little else than phrases of cookies, scripts,
  logins and the like, or repeats an earlier line of the document. A long line
  that holds such a phrase is prose and stays.

A word is a run of characters other than the six ASCII white-space characters.
The work is one pass over the documents with no shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.slices import slices
from loanbook.sources.tables import read_table

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"

#: Phrases of web-page furniture in English, German, French and Spanish.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "click here", "enable javascript", "log in to",
    "privacy policy", "share this", "sign up for", "subscribe to our", "terms of use",
    "alle rechte vorbehalten", "datenschutzerklärung", "newsletter abonnieren",
    "tous droits réservés", "politique de confidentialité",
    "todos los derechos reservados", "política de privacidad",
)

#: What a line of prose or verse ends with, and a line that breaks off.
CLAUSE_ENDS = tuple(".!?:;,…。！？：；，\"'”’»)")
ELLIPSES = ("...", "…")

VERDICT_TYPE = ("text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                "n_repeat_words long, base_failed boolean, kept boolean, n_lines long, "
                "punctuation_lines long, navigation_lines long, boilerplate_lines long, lost_share double")


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.

    ``symbol_share``: a line fails with more symbols per character than this.
    ``separator_share``: a line is a menu with more lone separators per word than this.
    ``menu_words`` and ``menu_lines``: so many lines in a row, each of at most so many words and none
    ending a clause, are a menu too.
    ``ellipsis_share``: lines that end in an ellipsis fail if they are more of the document's lines than this.
    ``phrase_share``: a line is boilerplate when its stock phrases hold more of its words than this.
    ``lost_share``: a document is rejected when it loses more of its word characters than this.
    ``min_words`` and ``repeat_percent``: a document is rejected with fewer words, or with a
    larger percentage of words in three-word windows that occur more than once in it.
    """

    symbol_share: float = 0.1
    separator_share: float = 0.2
    menu_words: int = 3
    menu_lines: int = 10
    ellipsis_share: float = 0.3
    phrase_share: float = 0.25
    lost_share: float = 0.5
    min_words: int = 50
    repeat_percent: int = 50


_SEPARATORS = frozenset((b"|", b"/", b">", b"::", "»".encode(), "›".encode(), "·".encode(), "•".encode()))
_ASCII_SPACE = " \t\n\v\f\r"


def words_of(text: str) -> list[bytes]:
    """The words of ``text`` in UTF-8: runs free of ASCII white space, which is what bytes split at."""
    return text.encode("utf-8", "surrogatepass").split()


def phrase_words(line: str) -> int:
    """How many words of ``line`` belong to phrases of ``BOILERPLATE``."""
    lowered = line.lower()
    return sum(lowered.count(phrase) * len(phrase.split()) for phrase in BOILERPLATE if phrase in lowered)


def repeated_window_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that occurs at least twice."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def menu_entries(lines: list[str], rules: LineRules = LineRules()) -> set[int]:
    """The positions of lines that belong to a menu with one entry a line. Blank lines don't end a menu."""
    found, run = set(), []
    for i, line in enumerate(lines):
        line = line.strip(_ASCII_SPACE)
        if not line:
            continue
        if line.endswith(CLAUSE_ENDS) or len(line.split(None, rules.menu_words)) > rules.menu_words:
            run = []
            continue
        run.append(i)
        if len(run) == rules.menu_lines:
            found.update(run)
        elif len(run) > rules.menu_lines:
            found.add(i)
    return found


def judge_text(text: str | None, rules: LineRules = LineRules()) -> tuple:
    """One document's cleaned text, counts and verdict, in the order of ``VERDICT_TYPE``."""
    words: list[bytes] = []
    seen: set[str] = set()
    failed = {"punctuation": 0, "navigation": 0, "boilerplate": 0}
    word_chars = n_symbols = repeats = lost = 0
    kept_lines = []
    lines = (text or "").split("\n")
    menu = menu_entries(lines, rules) if len(lines) >= rules.menu_lines else ()
    breaking_off = sum(line.rstrip(_ASCII_SPACE).endswith(ELLIPSES) for line in lines)
    teasers = breaking_off > 1 and breaking_off > rules.ellipsis_share * len(lines)
    for i, line in enumerate(lines):
        line_words = words_of(line)
        symbols = sum(map(line.count, SYMBOLS))
        n_symbols += symbols
        if not line_words:
            kept_lines.append(line)
            continue
        words += line_words
        repeated = line in seen
        seen.add(line)
        repeats += repeated
        chars = len(line) - sum(map(line.count, _ASCII_SPACE))
        word_chars += chars
        separators = sum(map(_SEPARATORS.__contains__, line_words))
        if i in menu or separators > rules.separator_share * len(line_words):
            rule = "navigation"
        elif symbols > rules.symbol_share * chars or teasers and line.rstrip(_ASCII_SPACE).endswith(ELLIPSES):
            rule = "punctuation"
        elif repeated or phrase_words(line) > rules.phrase_share * len(line_words):
            rule = "boilerplate"
        else:
            kept_lines.append(line)
            continue
        failed[rule] += 1
        lost += chars
    repeat_words = repeated_window_words(words)
    base_failed = len(words) < rules.min_words or 100 * repeat_words > rules.repeat_percent * len(words)
    lost_share = lost / word_chars if word_chars else 0.0
    return (None if text is None else "\n".join(kept_lines), len(words), word_chars, n_symbols, repeats,
            repeat_words, base_failed, not base_failed and lost_share <= rules.lost_share, len(lines),
            failed["punctuation"], failed["navigation"], failed["boilerplate"], lost_share)


def line_verdict(text: Column | str, rules: LineRules = LineRules()) -> Column:
    """A struct column of ``VERDICT_TYPE`` for a text column.

    ``text`` in it is the document without its failed lines (null for null). A
    null or empty text has no words, so it fails the base rule and is not kept.
    Equal documents get equal verdicts; other columns play no part.
    """
    names = [part.split()[0] for part in VERDICT_TYPE.split(", ")]

    @F.pandas_udf(VERDICT_TYPE)
    def verdicts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in slices(batches):
            yield pd.DataFrame([judge_text(t, rules) for t in texts], columns=names)

    # Else a filter on the verdict would judge every text a second time.
    return verdicts.asNondeterministic()(text)


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, with their failed lines removed and ``n_chars`` of what is left.

    All other columns pass through unchanged, whatever their names.
    """
    verdict = "_line_verdict"
    while verdict in docs.columns:
        verdict = "_" + verdict
    judged = docs.withColumn(verdict, line_verdict("text", rules)).where(F.col(verdict)["kept"])
    changed = {"text": F.col(verdict)["text"]}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(F.col(verdict)["text"]).cast(docs.schema["n_chars"].dataType)
    return judged.withColumns(changed).drop(verdict)


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document: which are kept, and which lines fail by which rule."""
    docs = read_table(spark, tables_dir, "documents")
    return (docs.select("doc_id", line_verdict("text").alias("verdict"))
            .select("doc_id", "verdict.*").drop("text"))
