"""Find and remove passages that occur anywhere else, by hashes of their windows of words.

The corpus is its own reference.  Short anchors chosen by content index it in blocks: equal
passages have equal anchors, so only windows of words whose anchor occurs twice are looked
at, and their hashes grouped.  Windows that occur twice are removed.  A factor is a run of
them that refer to the same document, the one with the smallest id that has each window; it
need not be the longest copy, and that document may not have the run as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_ledger.llm.words import Words, over_texts, runs, signed, slices, split_words

#: Words in an anchor.
ANCHOR = 8
#: Bits that mark anchors that occur twice, and pieces they are sent in.  False marks cost time, not truth.
MARKS, _PIECES = 1 << 27, 256
_NO_ID = -(2**63)
_RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, factors array<struct<start:long,words:long,reference:long>>"


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours, by doubling."""
    n, step = len(values) - width + 1, 1
    if n < 1:
        return values[:0]
    while 2 * step <= width:
        values, step = pick(values[:-step], values[step:]), 2 * step
    return pick(values[:n], values[width - step : width - step + n])


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of each window of each text, the first window of each text, and all anchors as they occur."""
    short, begins = runs(words, ANCHOR)
    width = window - ANCHOR + 1
    counts = np.maximum(words.counts() - window + 1, 0)
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) + np.repeat(begins[:-1] - first[:-1], counts)
    anchors = _sliding(short, width, np.minimum)[at] if len(at) else short[:0]
    held = np.zeros(len(short) + width - 1, np.uint64)
    held[at + width - 1] = anchors
    return anchors, first, short[_sliding(held, width, np.maximum) == short] if len(short) else short


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes % np.uint64(MARKS)
    return marks[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0


def mark(hashes: DataFrame) -> np.ndarray:
    """A fixed number of bits, set where one of ``hashes`` (one long column) points."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(MARKS // 8, np.uint8)
        for batch in batches:
            at = batch.column(0).to_numpy().view(np.uint64) % np.uint64(MARKS)
            np.bitwise_or.at(marks, at >> np.uint64(3), (np.uint64(1) << (at & np.uint64(7))).astype(np.uint8))
        pieces = marks.reshape(_PIECES, -1)
        used = np.flatnonzero(pieces.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array([pieces[i].tobytes() for i in used], pa.binary())], ["piece", "bits"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, bits in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                pieces[piece] = np.frombuffer(bits, np.uint8) | pieces.get(piece, np.uint8(0))
        if pieces:
            yield pa.RecordBatch.from_arrays([pa.array(pieces, pa.int32()), pa.array([x.tobytes() for x in pieces.values()], pa.binary())], ["piece", "bits"])

    out = np.zeros((_PIECES, MARKS // 8 // _PIECES), np.uint8)
    for piece, bits in hashes.mapInArrow(each, "piece int, bits binary").repartition("piece").mapInArrow(merge, "piece int, bits binary").collect():
        out[piece] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _anchors(window: int):
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, counts = np.unique(_windows(split_words(batch.column("text")), window)[2], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(signed(found)), pa.array(counts)], ["anchor", "n"])

    return each


def _candidates(shared, window: int):
    """The windows whose anchor occurs twice: their hash, place, row and document."""

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch.column("text"))
        anchors, first, _ = _windows(words, window)
        at = np.flatnonzero(_marked(shared.value, anchors))
        row = np.searchsorted(first, at, "right") - 1
        places = pa.array(signed(runs(words, window)[0][at])), pa.array((at - first[row]).astype(np.int32))
        return pa.RecordBatch.from_arrays([*places, *(batch.column(c).take(pa.array(row)) for c in ("row_id", "doc_id"))], ["window", "place", "row_id", "doc_id"])

    return each


def _texts(shared, window: int, repeated: bool):
    """The rows that have such windows, or those that have none."""

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        anchors, first, _ = _windows(split_words(batch.column("text")), window)
        before = np.concatenate([[0], np.cumsum(_marked(shared.value, anchors))])
        return batch.filter(pa.array((before[first[1:]] > before[first[:-1]]) == repeated))

    return each


def factors(places: np.ndarray, references: np.ndarray, window: int) -> list[dict]:
    """Runs of repeated windows: each goes on while the next window refers to the same document."""
    if not len(places):
        return []
    breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(references) != 0)) + 1
    starts, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(places)]])
    return [
        {"start": int(places[a]), "words": int(b - a) + window - 1, "reference": None if references[a] == _NO_ID else int(references[a])} for a, b in zip(starts, ends, strict=True)
    ]


def _result(doc_id: int | None, text: str | None, found: list[dict]) -> dict:
    words = (text or "").encode().split()
    kept = np.ones(len(words), bool)
    for x in found:
        kept[x["start"] : x["start"] + x["words"]] = False
    left = b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])
    sha = hashlib.sha256(left).hexdigest()
    return {"doc_id": doc_id, "n_words": len(words), "n_removed": int(len(words) - kept.sum()), "kept_sha256": sha, "factors": found}


def _schema() -> pa.Schema:
    factor = pa.struct([("start", pa.int64()), ("words", pa.int64()), ("reference", pa.int64())])
    return pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_sha256", pa.string()), ("factors", pa.list_(factor))])


def _parse(window: int):
    """Rows come by ``row_id``: first the texts, then their repeated windows in order."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, texts, places, references = None, [], [], []

        def done() -> list[dict]:
            if not texts:
                return []
            at, index = np.unique(np.concatenate([np.zeros(0, np.int64), *places]), return_index=True)
            found = factors(at, np.concatenate([np.zeros(0, np.int64), *references])[index], window)
            return [_result(doc, text, found) for doc, text in texts]

        for batch in slices(batches, "text"):
            ids, place, reference = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row_id", "place", "reference"))
            edges, out = np.flatnonzero(np.diff(ids)) + 1, []
            for a, b in zip([0, *edges], [*edges, len(ids)], strict=True):
                if ids[a] != row:
                    out += done()
                    row, texts, places, references = ids[a], [], [], []
                split = a + int(np.searchsorted(place[a:b], 0))
                texts += zip(*(batch.column(c).slice(a, split - a).to_pylist() for c in ("doc_id", "text")), strict=True)
                places.append(place[split:b].astype(np.int64))
                references.append(reference[split:b].astype(np.int64))
            yield pa.RecordBatch.from_pylist(out, _schema())
        yield pa.RecordBatch.from_pylist(done(), _schema())

    return each


def without_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): its words, how many are repeated, and what is left.

    A word is removed if any ``window`` consecutive words around it occur, in the same order,
    at another place of the corpus, the same text included.  Returns ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_sha256`` (of the words left, joined by spaces) and ``factors``: the
    first word, the number of words and the reference document of each copied stretch.  Null
    texts have no words; repeated rows are copies of each other.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"))
    anchors = docs.mapInArrow(over_texts(_anchors(window)), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    shared = spark.sparkContext.broadcast(mark(anchors.filter("n > 1").select("anchor")))
    windows = docs.mapInArrow(over_texts(_candidates(shared, window)), "window long, place int, row_id long, doc_id long")
    reference = F.coalesce(F.min("doc_id"), F.lit(_NO_ID)).alias("reference")
    repeated = windows.groupBy("window").agg(F.count("*").alias("n"), reference).filter("n > 1")
    copied = windows.drop("doc_id").join(repeated, "window").select("row_id", "place", "reference")
    texts = docs.mapInArrow(over_texts(_texts(shared, window, True)), docs.schema)
    texts = texts.select("row_id", F.lit(-1).alias("place"), F.lit(0).cast("long").alias("reference"), "doc_id", "text")
    rows = texts.unionByName(copied, allowMissingColumns=True)
    parsed = rows.repartition("row_id").sortWithinPartitions("row_id", "place").mapInArrow(_parse(window), _RESULT)
    others = docs.mapInArrow(over_texts(_texts(shared, window, False)), docs.schema).mapInArrow(over_texts(_unchanged), _RESULT)
    return parsed.union(others)


def _unchanged(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
    return pa.RecordBatch.from_pylist([_result(doc, text, []) for doc, text in rows], _schema())


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` without the passages of 35 words or more that occur anywhere else."""
    kept = without_repeats(spark.read.parquet(f"{root}/documents.parquet"), 35)
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256", F.size("factors").alias("n_factors"))
