"""Words of whole texts as 64-bit hashes, computed on the bytes of an Arrow column.

A word is a maximal run of bytes other than ASCII white space (0x20, 0x09-0x0D), which is
what ``bytes.split()`` returns.  A text's words are hashed all at once with a polynomial
over a random byte table, so no Python object is made per word.  Equal words have equal
hashes; two different words share one with a chance of about 2**-64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at once, which bounds the working arrays whatever the length of a text.
_SPAN = 1 << 17
_BASE = 0x9E3779B97F4A7C15
#: Bytes of text handled together by one call of an operator's function.
BATCH_BYTES = 1 << 20


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """White-space flags, byte values with and without case, powers of the base and of its inverse."""
    space = np.zeros(256, bool)
    space[[0x20, *range(0x09, 0x0E)]] = True
    values = np.random.default_rng(20_240_229).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    lowered = values.copy()
    lowered[0x41:0x5B] = values[0x61:0x7B]
    powers, inverse = np.ones((2, _SPAN + 1), np.uint64)
    powers[1:], inverse[1:] = _BASE, pow(_BASE, -1, 2**64)
    return space, values, lowered, np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any of their bits can serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of :func:`mix`."""
    back = np.uint64(pow(0xD6E8FEB86659FD93, -1, 2**64))
    x = x ^ (x >> np.uint64(32))
    x = x * back
    x ^= x >> np.uint64(32)
    x *= back
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of some texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), self.counts())


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, hashed: bool = True) -> Words:
    """Words of each text; a null text has none.  ``lower`` folds A-Z only."""
    if not len(texts):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(1, np.int64), none, none, none.astype(np.uint8))
    data, offsets = _bytes_of(texts)
    space = _tables()[0][data]
    after = np.ones(len(data) + 1, bool)  # a word can start after white space or at the start of a text
    after[1:] = space
    after[offsets] = True
    starts = np.flatnonzero(~space & after[:-1])
    ends = np.flatnonzero(~space & after[1:] | ~space & np.append(space[1:], True)) + 1 if len(data) else starts
    first = np.searchsorted(starts, offsets)
    return Words(_hash(data, starts, ends, lower) if hashed else np.zeros(0, np.uint64), first, starts, ends, data)


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    _, plain, lowered, powers, inverse = _tables()
    values, out, i = lowered if lower else plain, np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        at = starts[i]
        j = int(np.searchsorted(ends, at + _SPAN, "right"))
        if j > i:
            sums = np.zeros(ends[j - 1] - at + 1, np.uint64)
            np.cumsum(values[data[at : ends[j - 1]]] * powers[: len(sums) - 1], out=sums[1:])
            begin = starts[i:j] - at
            out[i:j] = (sums[ends[i:j] - at] - sums[begin]) * inverse[begin]
        else:  # one word longer than the span: add up its parts
            j, total = i + 1, 0
            for k in range(at, ends[i], _SPAN):
                part = data[k : min(k + _SPAN, ends[i])]
                total += int((values[part] * powers[: len(part)]).sum()) * pow(_BASE, int(k - at), 2**64)
            out[i] = total % 2**64
        i = j
    return mix(out)


def runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` consecutive words within a text, and the first run of each text."""
    counts = np.maximum(words.counts() - size + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    n = len(words.hashes) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64), first
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words.hashes[k : k + n]
    return mix(total[np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], counts)]), first


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of each text's word runs, and where each text's set begins.

    A text with fewer than ``size`` words, but at least one, has its whole word sequence
    as its only shingle; a text without words has none.
    """
    found, first = runs(words, size)
    sets = [np.unique(found[first[i] : first[i + 1]]) for i in range(len(words))]
    counts = words.counts()
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        sets[i] = mix(np.array([_fold(words.hashes[words.first[i] : words.first[i + 1]])], np.uint64))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate([found[:0], *sets]), np.concatenate([[0], np.cumsum(sizes)])


def _fold(hashes: np.ndarray) -> int:
    total = len(hashes)
    for x in hashes.tolist():
        total = (total * _BASE + x) % 2**64
    return total


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces whose texts hold about ``size`` bytes, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = _bytes_of(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def release_memory() -> None:
    """Give freed memory back to the system; Python workers live on after a task, side by side with others."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def releasing(each: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """A ``mapInArrow`` function that does what ``each`` does and then returns its task's freed memory."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from each(batches)
        release_memory()

    return run


def over_texts(make: Callable[[pa.RecordBatch], pa.RecordBatch | None], column: str = "text", size: int = BATCH_BYTES):
    """A ``mapInArrow`` function that calls ``make`` on pieces whose texts hold about ``size`` bytes."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, column, size):
            made = make(piece)
            if made is not None and made.num_rows:
                yield made

    return releasing(each)


def signed(x: np.ndarray) -> np.ndarray:
    """Hashes as Spark's signed longs."""
    return np.ascontiguousarray(x).view(np.int64)
