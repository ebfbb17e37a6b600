"""Month parsing for the text dates of the loan feed.

Feeds write months as ``Mon-YYYY`` (``Mar-2016``), sometimes in another case or
with outer spaces, and a few as ISO dates ``YYYY-MM-DD``. The functions return
the first day of the month, or null for any other text, using only built-in
expressions (ANSI-safe ``try_`` forms, so bad text never fails a job).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations in calendar order, lower case.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")

_MON_YYYY = r"^([A-Za-z]{3})-([0-9]{4})$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def mon_yyyy_index(text: Column) -> Column:
    """Months since year 0 (``year * 12 + month - 1``) of a ``Mon-YYYY`` text; null otherwise.

    Any case and outer spaces are accepted. Plain substrings and an array
    lookup, so the parse stays inside generated code.
    """
    trimmed = F.trim(text)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]),
                             F.lower(F.substring(trimmed, 1, 3)))
    year = F.substring(trimmed, 5, 4).cast("int")
    return F.when(F.regexp_like(trimmed, F.lit(_MON_YYYY)) & (month > 0),
                  year * 12 + month.cast("int") - 1)


def mon_yyyy_month(text: Column) -> Column:
    """First day of the month a ``Mon-YYYY`` text names (any case, outer spaces ignored)."""
    index = mon_yyyy_index(text)
    return F.make_date(F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), F.lit(1))


def issue_month(text: Column) -> Column:
    """First day of the month named by ``Mon-YYYY`` or ``YYYY-MM-DD`` text; null otherwise."""
    trimmed = F.trim(text)
    iso = F.when(F.regexp_like(trimmed, F.lit(_ISO_DATE)),
                 F.trunc(F.try_to_date(trimmed, "yyyy-MM-dd"), "month"))
    return F.coalesce(mon_yyyy_month(text), iso)
