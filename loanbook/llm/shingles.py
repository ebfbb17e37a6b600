"""Hashed word shingles of texts, computed for many texts at once.

Texts are lower-cased in A-Z only; words are runs free of ASCII white space.
Every shingle is a 64-bit hash, equal on all machines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_U = np.uint64
_ODD = _U(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    values = (values ^ (values >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U(27))) * _U(0x94D049BB133111EB)
    return values ^ (values >> _U(31))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of ``text``."""
    codes = np.frombuffer(text, np.uint8)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    starts = np.flatnonzero(~space & np.append(True, space[:-1]))
    if not len(starts):
        return starts, np.empty(0, _U)
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    before = np.concatenate(([0], starts, [len(codes)]))
    place = np.arange(len(codes)) - np.repeat(before[:-1], np.diff(before))
    powers = np.cumprod(np.full(int(place.max()) + 1, _ODD))
    symbol = mix(np.arange(1, 257, dtype=_U))
    parts = symbol[codes] * powers[place]
    parts[space] = 0
    return starts, mix(np.add.reduceat(parts, starts) + (ends - starts).astype(_U))


def _batches(texts: Iterable[str | None], size: int) -> Iterator[list[bytes]]:
    batch, length = [], 0
    for text in texts:
        batch.append((text or "").encode("utf-8", "surrogatepass").lower())
        length += len(batch[-1])
        if length >= size:
            yield batch
            batch, length = [], 0
    if batch:
        yield batch


def shingle_sets(texts: Iterable[str | None], width: int, batch_bytes: int = 1 << 17) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of ``width`` words of each text.

    A text with fewer words has its whole sequence as its one shingle; without
    words, or null, its set is empty.
    """
    for batch in _batches(texts, batch_bytes):
        starts, words = word_hashes(b"\n".join(batch))
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(text) + 1 for text in batch]))
        if len(words) >= width:
            every = sum((mix(words[i:len(words) - width + 1 + i] + _U(i)) for i in range(width)), _U(0))
            every = mix(every)
        for first, end in zip(bounds, bounds[1:]):
            if end - first >= width:
                yield _distinct(every[first:end - width + 1])
            elif end > first:
                yield mix(mix(words[first:end] + np.arange(end - first, dtype=_U)).sum(keepdims=True)
                          + _U(end - first))
            else:
                yield np.empty(0, _U)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])]
