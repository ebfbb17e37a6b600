"""Small slices of the batches that Spark hands to Python.

A batch holds thousands of whole texts. As Python objects, with the results for
all of them, they take several times their size, and a worker keeps most of
that memory for as long as it lives. Taken a slice at a time, only the batch
itself is ever held as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

import pandas as pd
import pyarrow as pa

#: Rows of a slice of texts.
SLICE_ROWS = 256

Batch = TypeVar("Batch", pa.RecordBatch, pd.Series)


def slices(batches: Iterable[Batch], rows: int = SLICE_ROWS) -> Iterator[Batch]:
    """The rows of all ``batches`` in their order, at most ``rows`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch[start:start + rows] if isinstance(batch, pd.Series) else batch.slice(start, rows)
