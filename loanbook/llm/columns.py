"""Names for helper columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_names(df: DataFrame, *wanted: str) -> list[str]:
    """The wanted names, with underscores in front until no column of ``df`` has them (in any case of letters)."""
    taken = {name.lower() for name in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        names.append(name)
    return names
