"""Tell written text from junk: plain counts, and a comparison of hashed n-grams.

The n-grams of texts that people have marked as good give one distribution, those of the
whole corpus another.  A document's score is the mean logarithm of how much likelier its
n-grams are in the first.  Boilerplate, symbols and broken text are common in the corpus
but rare in good texts, so they score low.  Every document is compared with one threshold;
nothing is drawn at random.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from access_ledger.llm.hashed_counts import bucket_totals
from access_ledger.llm.words import Words, mix, over_texts, runs, split_words

#: Bytes in an n-gram, and hashed buckets.
GRAM, BUCKETS = 4, 1 << 16
#: Trusted documents that are counted, at most; the choice is random but the same in every run.
TRUSTED_ROWS = 20_000
#: The least mean score, in thousandths, that a document needs.
THRESHOLD = -250
#: Words that a document needs, and the share of words in repeated three-word windows, in percent, that it may have.
LEAST_WORDS, MOST_REPEATED = 50, 50
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram at each place of some text in UTF-8."""
    code = np.zeros(max(len(data) - GRAM + 1, 0), np.uint32)
    for i in range(GRAM):
        code = code << np.uint32(8) | data[i : i + len(code)]
    return (code * np.uint32(2654435761) >> np.uint32(16)).astype(np.int64) % BUCKETS


def _joined(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, each one closed by a line end, and where each begins."""
    parts = [(x or "").encode() + b"\n" for x in texts.to_pylist()]
    return np.frombuffer(b"".join(parts), np.uint8), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


def log_ratios(trusted: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the log of how much likelier it is in trusted texts; whole numbers add up exactly."""
    t, c = trusted + 0.5, corpus + 0.5
    return np.rint(1000 * np.log(t / t.sum() * c.sum() / c)).astype(np.int64)


def mean_scores(texts: pa.Array, ratios: np.ndarray) -> np.ndarray:
    """The mean log ratio of each text's n-grams, in thousandths; 0 for an empty text."""
    data, first = _joined(texts)
    sums = np.concatenate([[0], np.cumsum(ratios[gram_buckets(data)]), np.zeros(GRAM, np.int64)])
    last = np.maximum(first[1:] - GRAM + 1, first[:-1])
    return (sums[last] - sums[first[:-1]]) / np.maximum(last - first[:-1], 1)


def repeated_words(words: Words, size: int = 3) -> np.ndarray:
    """How many words of each text lie in a window of ``size`` words that the text has more than once."""
    found, first = runs(words, size)
    owner = np.repeat(np.arange(len(words)), np.diff(first))
    _, which, n = np.unique(mix(found + owner.astype(np.uint64)), return_inverse=True, return_counts=True)
    again = np.flatnonzero(n[which] > 1)
    at = again - first[owner[again]] + words.first[owner[again]]  # the window's first word
    covered = np.zeros(len(words.starts), bool)
    for i in range(size):
        covered[at + i] = True
    return np.diff(np.concatenate([[0], np.cumsum(covered)])[words.first])


def repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").encode().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """The plain counts of each text, by the names in :data:`MEASURES`."""
    words = split_words(texts)
    characters = np.concatenate([[0], np.cumsum(words.data & 0xC0 != 0x80)])  # bytes that begin a character
    in_words = np.concatenate([[0], np.cumsum(characters[words.ends] - characters[words.starts])])
    data, first = _joined(texts)
    symbols = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))])
    lines = np.array([repeated_lines(x) for x in texts.to_pylist()], np.int64)
    return dict(zip(MEASURES, (words.counts(), np.diff(in_words[words.first]), np.diff(symbols[first]), lines, repeated_words(words)), strict=True))


def trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts of ``docs`` that ``labels`` (``doc_id``, ``quality``) calls good, :data:`TRUSTED_ROWS` ids at most.

    Rows with a null id or label are left out; of an id labelled more than once, the least label counts.
    """
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.filter("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_ROWS)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text")


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``doc_id``, the counts in :data:`MEASURES`, ``base_failed``, ``mean_score`` and ``kept`` of every document.

    ``docs`` needs ``doc_id`` and ``text``, ``trusted`` needs ``text``; other columns are
    ignored.  A null text counts as empty, and an empty one fails for its lack of words.
    Without trusted texts there is nothing to compare with, so only the counts decide.
    """
    found = lambda texts: gram_buckets(_joined(texts)[0])
    good = bucket_totals(trusted, BUCKETS, found)
    ratios = log_ratios(good, bucket_totals(docs, BUCKETS, found)) if good.any() else np.zeros(BUCKETS, np.int64)

    def judged(batch: pa.RecordBatch) -> pa.RecordBatch:
        counted, score = measures(batch.column("text")), mean_scores(batch.column("text"), ratios)
        failed = (counted["n_words"] < LEAST_WORDS) | (100 * counted["n_repeat_words"] > MOST_REPEATED * counted["n_words"])
        columns = [*map(pa.array, counted.values()), pa.array(failed), pa.array(score), pa.array(~failed & (score >= THRESHOLD))]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], kinds.names)

    counts = [StructField(name, LongType()) for name in MEASURES]
    verdict = [StructField("base_failed", BooleanType()), StructField("mean_score", DoubleType()), StructField("kept", BooleanType())]
    docs = docs.select("doc_id", "text")
    kinds = StructType([docs.schema["doc_id"], *counts, *verdict])
    return docs.mapInArrow(over_texts(judged), kinds)


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which ``documents`` to keep, judged by those that ``labels`` calls good."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return judge(docs, trusted_texts(docs, labels))
