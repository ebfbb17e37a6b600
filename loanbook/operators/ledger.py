"""The account ledger: every sum due and received per loan, as reports read it.

Entries may be delivered again; rows with the same ``loan_id`` and ``entry_no``
are copies and count once. A loan's entries number a few hundred at most, so
they fit in one task with room to spare; there are as many keys as loans.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of entries after which an account is no longer running.
CLOSING_KINDS = ("charge_off", "paid_off")


def entries_once(ledger: DataFrame) -> DataFrame:
    """Each entry once, with all entries of a loan in one partition.

    One shuffle by loan_id serves this step and all later work per loan.
    """
    return ledger.repartition("loan_id").dropDuplicates(["loan_id", "entry_no"])


def booked_by(ledger: DataFrame, as_of: datetime.date) -> DataFrame:
    """The entries booked on ``as_of`` or before."""
    return ledger.where(F.col("booked_on") <= F.lit(as_of))


def amount_of(*kinds: str) -> Column:
    """An entry's amount if it is of one of these kinds, else 0."""
    return F.when(F.col("kind").isin(*kinds), F.col("amount_cents")).otherwise(F.lit(0).cast("long"))


def paid_change() -> Column:
    """What an entry adds to a loan's paid sum: payments count, bounced ones no longer."""
    return amount_of("payment") - amount_of("reversal")


def months_between(later: Column, earlier: Column) -> Column:
    """Calendar months from one date's month to another's."""
    return (12 * (F.year(later) - F.year(earlier)) + F.month(later) - F.month(earlier)).cast("int")
