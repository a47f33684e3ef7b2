"""Document fingerprints: the ``k`` smallest hashes of a text's word shingles.

Sketches of parts merge into the sketch of the whole.  Two sketches estimate how alike two
texts are (resemblance), how much of one lies in the other (containment), and each one how
many distinct shingles its text has.

In tables a sketch is a text column: :func:`fingerprint` makes it, :func:`merge_fingerprints`
merges those of a group, and :func:`likeness`, :func:`share_within` and :func:`shingle_count`
read them.  Null texts and null sketches count as empty.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from access_ledger.llm.words import release_memory, releasing, shingle_sets, slices, split_words

#: Hashes kept of each text, and words in a shingle.
SIZE, SHINGLE = 128, 5
#: Leading bytes kept of each hash: 2**48 values are enough to tell billions of shingles apart.
_BYTES = 6


def sketches(texts: pa.Array) -> list[np.ndarray]:
    """The sketch of each text: its smallest shingle hashes, ascending.  Without words it is empty."""
    values, first = shingle_sets(split_words(texts), SHINGLE)
    return [values[a : min(b, a + SIZE)] >> np.uint64(64 - 8 * _BYTES) for a, b in zip(first[:-1], first[1:], strict=True)]


def merge(*parts: np.ndarray) -> np.ndarray:
    """The sketch of several parts taken together.  Shingles across their borders are not in it."""
    return np.unique(np.concatenate(parts))[:SIZE]


def distinct_shingles(sketch: np.ndarray) -> float:
    """How many distinct shingles the text has; exact below :data:`SIZE`."""
    return float(len(sketch)) if len(sketch) < SIZE else (SIZE - 1) * 2.0 ** (8 * _BYTES) / (float(sketch[-1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of common shingles among all of both; 1 for two texts without words."""
    both = merge(a, b)
    return float((np.isin(both, a) & np.isin(both, b)).mean()) if len(both) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of ``a``'s shingles that ``b`` has too; 1 where ``a`` has none."""
    if not len(a):
        return 1.0
    common = resemblance(a, b) * distinct_shingles(merge(a, b))
    return min(1.0, common / distinct_shingles(a))


def to_text(sketch: np.ndarray) -> str:
    """A sketch as text, for storing and comparing."""
    return b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - _BYTES :].tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    raw = np.frombuffer(b64decode(text), np.uint8).reshape(-1, _BYTES)
    return np.pad(raw, ((0, 0), (8 - _BYTES, 0))).copy().view(">u8").ravel().astype(np.uint64)


def fingerprint(text: str | Column) -> Column:
    """The sketch of each whole text; equal texts have equal ones."""

    def each(texts: pa.Array) -> pa.Array:
        pieces = slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text")
        found = [to_text(sketch) for piece in pieces for sketch in sketches(piece.column("text"))]
        release_memory()
        return pa.array(found, pa.string())

    return F.arrow_udf(each, StringType())(text)


def _estimate(function: Callable[..., float], *columns: str | Column) -> Column:
    def each(*stored: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in stored), strict=True)
        return pa.array([function(*(from_text(x or "") for x in row)) for row in rows], pa.float64())

    return F.arrow_udf(each, DoubleType())(*columns)


def likeness(a: str | Column, b: str | Column) -> Column:
    """The :func:`resemblance` of two columns of sketches, from 0 to 1."""
    return _estimate(resemblance, a, b)


def share_within(a: str | Column, b: str | Column) -> Column:
    """The :func:`containment` of the sketches ``a`` in ``b``, from 0 to 1."""
    return _estimate(containment, a, b)


def shingle_count(sketch: str | Column) -> Column:
    """About how many distinct shingles went into each sketch."""
    return _estimate(distinct_shingles, sketch)


def merge_fingerprints(prints: DataFrame, *keys: str, column: str = "fingerprint") -> DataFrame:
    """One row for each value of ``keys`` with the sketch of all its rows taken together; null is a value too.

    Every task first merges its own rows, so that a group of any size reaches the task that
    finishes it as one row from each of the others.  Rows pass sorted, and only one group's
    sketch is held at a time.  An empty table gives no row.
    """
    schema = StructType([prints.schema[name] for name in (*keys, column)])

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((batch.schema, row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        held = []
        for key, group in groupby(rows, lambda row: row[1][:-1]):
            merged = from_text("")
            for kinds, row in group:
                merged = merge(merged, from_text(row[-1] or ""))
            held.append((*key, to_text(merged)))
            if len(held) == 1000:
                yield batch_of(held, kinds)
                held = []
        if held:
            yield batch_of(held, kinds)

    def batch_of(rows: list[tuple], kinds: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds.types, strict=True)], schema=kinds)

    def sort(rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*keys) if keys else rows

    own = sort(prints.select(*keys, column)).mapInArrow(releasing(each), schema)
    return sort(own.repartition(*(keys or [1]))).mapInArrow(releasing(each), schema)
