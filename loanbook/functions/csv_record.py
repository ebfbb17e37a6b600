"""Column functions for CSV records whose quoted fields may hold commas, quotes and line breaks.

A field that starts with a double quote runs to its closing quote; inside, a
quote is written as ``\\"`` or ``""``. Text after the closing quote, up to the
next comma, belongs to the field. Quotes elsewhere are plain text. A quoted
field without a closing quote runs to the end. Everything stays in JVM
expressions, and no pattern backtracks, so the time is linear in the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanbook import schemas

# The inside of a quoted field: text, backslashes with the quote they escape, doubled quotes.
_INSIDE = r'(?:[^"\\]++|\\"?+|"")*+'
_LEFT_OPEN = rf'\A(?:(?:"{_INSIDE}"[^,]*+|[^",][^,]*+)?+,)*+"{_INSIDE}\z'
_FIELD = rf',(?:"{_INSIDE}(?:"[^,]*+|\z)|[^,]*+)'
_QUOTED = rf'\A,"({_INSIDE})(?:"([^,]*+))?+\z'


def leaves_quote_open(text: Column) -> Column:
    """Whether a record that starts with ``text`` is inside quotes at its end."""
    return text.contains('"') & F.regexp_like(text, F.lit(_LEFT_OPEN))


def fields(text: Column) -> Column:
    """The fields of a record as an array of texts, without their quotes; empty fields are empty texts."""
    # With a comma in front of every field, none is matched by nothing.
    found = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(0))
    inside = lambda f: F.regexp_replace(F.regexp_extract(f, _QUOTED, 1), r'\\"|""', '"')
    value = lambda f: (F.when(f.startswith(',"'), F.concat(inside(f), F.regexp_extract(f, _QUOTED, 2)))
                       .otherwise(F.substring(f, F.lit(2), F.length(f))))
    return F.when(text.contains('"'), F.transform(found, value)).otherwise(F.split(text, ",", -1))


def plain_number(cell: Column) -> Column:
    """A number without outer spaces, a leading ``$``, a trailing ``%`` and thousands commas."""
    return F.regexp_replace(F.regexp_replace(F.trim(cell), r"\A\$|%\z", ""), ",", "")


def typed_columns(cells: dict[str, Column], dataset: str) -> Column:
    """A struct of the dataset's columns from a text for each column; empty and missing ones are null.

    Numbers may carry ``$``, ``%`` and thousands commas. They are converted by the
    parser that the file reader uses, so the same texts count as numbers; others
    become null.
    """
    numbers = schemas.typed_columns(dataset)
    cleaned = [F.coalesce(plain_number(cells[name]), F.lit("")) for name in numbers]
    line = F.concat_ws(",", *(F.when(F.regexp_like(n, F.lit(r'["\\\r\n]')), "").otherwise(n) for n in cleaned))
    types = dict(schemas.column_types(dataset))
    parsed = F.from_csv(line, ", ".join(f"{n} {types[n].simpleString()}" for n in numbers), schemas.LINE_OPTIONS)
    return F.struct(*((parsed[name] if name in numbers else F.when(cells[name] != "", cells[name])).alias(name)
                      for name in schemas.columns(dataset)))
