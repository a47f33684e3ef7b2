"""Toxicity scores from subword embeddings averaged into a linear softmax.

Each word is the average of the vectors of its character n-grams (and of the word itself),
so a misspelling never seen in training still shares most of its vectors.  A passage of a
few words is the average of its words, and a two-class softmax scores it.  A text is as
toxic as its worst passage: averaging a long text as a whole would drown single insults.
Embeddings and softmax are trained together in numpy on labelled rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from access_ledger.llm.words import Words, mix, over_texts, release_memory, slices, split_words

#: Words in a passage; passages overlap by half.
PASSAGE = 8
#: Embedding rows for hashed n-grams, their width, and the n-gram lengths in bytes.
ROWS, WIDTH, GRAMS = 1 << 18, 8, (3, 4, 5)
#: Labelled rows used for training, at most; the choice is random but the same in every run.
TRAIN_ROWS = 8_000
#: Steps of gradient descent, how far each moves the vectors, and the greatest slope it follows.
STEPS, RATE, CLIP = 60, 3_000.0, 2e-4
#: N-grams hashed at once, which bounds the working arrays.
_HASHED = 1 << 17
#: Distinct words split into n-grams at once.
_SPLIT = 1 << 15
THRESHOLD = 0.7


@dataclass
class Vocabulary:
    """Distinct words of some texts and each running word's number among them.

    ``grams`` has, for each length of n-gram, the embedding rows of all words in turn, and
    where each word's begin; the words themselves come first.
    """

    grams: list[tuple[np.ndarray, np.ndarray]]
    counts: np.ndarray
    index: np.ndarray

    def average(self, values: np.ndarray) -> np.ndarray:
        """The mean of ``values`` over the n-grams of each distinct word."""
        total = np.zeros(len(self.counts))
        for rows, first in self.grams:
            sums = _sums_at(values, rows, first)
            total += sums[1:] - sums[:-1]
        return total / self.counts

    def spread(self, by_word: np.ndarray) -> np.ndarray:
        """What each embedding row gets if every word deals its value out evenly to its n-grams."""
        each, total = by_word / self.counts, np.zeros(ROWS)
        for rows, first in self.grams:
            dealt = np.zeros(ROWS)
            for k in range(0, len(each), _HASHED):
                begins = first[k : k + _HASHED + 1]
                np.add.at(dealt, rows[begins[0] : begins[-1]], np.repeat(each[k : k + _HASHED], np.diff(begins)))
            total += dealt
        return total


def _sums_at(values: np.ndarray, index: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sums of ``values[index]`` up to each of the ascending ``ends``, looked up in parts."""
    sums, total, done = np.zeros(len(ends)), 0.0, int(np.searchsorted(ends, 0, "right"))
    for k in range(0, len(index), _HASHED):
        part = values[index[k : k + _HASHED]]
        part[0] += total
        np.cumsum(part, out=part)
        to = int(np.searchsorted(ends, k + len(part), "right"))
        sums[done:to] = part[ends[done:to] - k - 1]
        total, done = part[-1], to
    return sums


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct hash occurs, by ascending hash, and the number of every hash among them."""
    order = np.argsort(hashes)
    new = np.ones(len(hashes), bool)
    new[1:] = np.diff(hashes[order]) != 0
    index = np.empty(len(hashes), np.int32)
    index[order] = np.cumsum(new, dtype=np.int32) - 1
    return order[new], index


def _rows_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(ROWS)).astype(np.int32)


def subwords(words: Words) -> Vocabulary:
    """Hashed n-grams of ``<word>``, with A-Z folded, for every distinct word."""
    at, index = _distinct(words.hashes)
    parts = [_grams(words, at[k : k + _SPLIT]) for k in range(0, max(len(at), 1), _SPLIT)]
    grams = [(_rows_of(words.hashes[at] >> np.uint64(1)), np.arange(len(at) + 1))]
    for same in zip(*parts, strict=True):
        rows, counts = (np.concatenate(x) for x in zip(*same, strict=True))
        grams.append((rows, np.concatenate([[0], np.cumsum(counts)])))
    return Vocabulary(grams, sum(np.diff(begins) for _, begins in grams), index)


def _grams(words: Words, at: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each length of n-gram, the embedding rows of the words ``at`` some places in turn, and how many each has."""
    lengths = words.ends[at] - words.starts[at] + 2
    first = np.concatenate([[0], np.cumsum(lengths)])
    text = np.full(first[-1], ord("<"), np.uint8)
    text[first[1:] - 1] = ord(">")
    inner = np.ones(len(text), bool)
    inner[first[:-1]] = inner[first[1:] - 1] = False
    places = np.repeat((words.starts[at] - first[:-1] - 1).astype(np.int32), lengths)
    places += np.arange(len(text), dtype=np.int32)
    text[inner] = words.data[places[inner]]
    del places, inner
    text[(text >= 65) & (text <= 90)] += 32
    left = np.repeat(first[1:].astype(np.int32), lengths) - np.arange(len(text), dtype=np.int32)  # bytes to the word's end
    grams = []
    for n in GRAMS:
        total = np.full(max(len(text) - n + 1, 0), n, np.uint64)
        for k in range(n if len(total) else 0):
            total *= np.uint64(257)
            total += text[k : len(total) + k]
        rows = np.empty(len(total), np.int32)
        for k in range(0, len(total), _HASHED):
            rows[k : k + _HASHED] = _rows_of(mix(total[k : k + _HASHED]))
        grams.append((rows[left[: len(total)] >= n], np.maximum(lengths - n + 1, 0)))
    return grams


def read_words(texts: pa.Array) -> tuple[Vocabulary, Words]:
    """The vocabulary of many texts, and where each text's words begin (``first``; the rest is left empty).

    Texts are split in pieces, of which only the distinct words are kept.
    """
    none, no_hashes, no_bytes = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint8)
    known, new, lengths, data, counts, pieces = no_hashes, [no_hashes], [none], [no_bytes], [none], []
    for piece in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
        words = split_words(piece.column(0), lower=True)
        at, index = _distinct(words.hashes)
        hashes = words.hashes[at]
        pieces.append((hashes, index))
        counts.append(words.counts())
        unseen = np.isin(hashes, known, assume_unique=True, invert=True)
        at, length = at[unseen], (words.ends - words.starts)[at[unseen]]
        new.append(hashes[unseen])
        lengths.append(length)
        data.append(words.data[np.repeat(words.starts[at] - np.cumsum(length) + length, length) + np.arange(length.sum())])
        known = np.sort(np.concatenate([known, new[-1]]))
    length = np.concatenate(lengths)
    ends = np.cumsum(length)
    vocabulary = subwords(Words(np.concatenate(new), none, ends - length, ends, np.concatenate(data)))
    vocabulary.index = np.concatenate([none.astype(np.int32), *(np.searchsorted(known, hashes).astype(np.int32)[index] for hashes, index in pieces)])
    first = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    return vocabulary, Words(no_hashes, first, none, none, no_bytes)


def passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each passage, and the first passage of each text; a text has one at least."""
    counts = words.counts()
    each = 1 + np.maximum(0, -(-(counts - PASSAGE) // (PASSAGE // 2)))
    first = np.concatenate([[0], np.cumsum(each)])
    step = (np.arange(first[-1]) - np.repeat(first[:-1], each)) * (PASSAGE // 2)
    return np.repeat(words.first[:-1], each) + np.minimum(step, np.repeat(np.maximum(counts - PASSAGE, 0), each)), first


@dataclass
class Model:
    """``weights`` holds each n-gram vector's product with the softmax's difference of classes."""

    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance, from 0 to 1, that each text is toxic."""
        words = split_words(texts, lower=True)
        vocabulary = subwords(words)
        starts, first = passages(words)
        logits = _passage_logits(starts, _passage_ends(words, starts, first), vocabulary, self.weights)
        return 1 / (1 + np.exp(-(np.maximum.reduceat(logits, first[:-1]) + self.bias)))


def _passage_ends(words: Words, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.minimum(starts + PASSAGE, np.repeat(words.first[1:], np.diff(first)))


def _passage_logits(starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary, weights: np.ndarray) -> np.ndarray:
    values = vocabulary.average(weights)
    return (_sums_at(values, vocabulary.index, ends) - _sums_at(values, vocabulary.index, starts)) / PASSAGE


def train(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Fit embeddings and softmax together by gradient descent on the log loss of each text's worst passage.

    Plain steps with momentum, not steps scaled per vector, keep n-grams of a few texts from
    being learned by heart.  Without both classes among the labels the model gives every
    text the share of toxic ones.
    """
    share = float((toxic.sum() + 0.5) / (len(toxic) + 1))
    bias = float(np.log(share / (1 - share)))
    if not 0 < toxic.sum() < len(toxic):
        return Model(np.zeros(ROWS), bias)
    vocabulary, words = read_words(texts)
    starts, first = passages(words)
    ends = _passage_ends(words, starts, first)
    text_of = np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first))
    release_memory()
    random = np.random.default_rng(0)
    vectors, classes = random.normal(0, 0.01, (ROWS, WIDTH)), random.normal(0, (2 * WIDTH) ** -0.5, (WIDTH, 2))
    moved_vectors, moved_classes = np.zeros_like(vectors), np.zeros_like(classes)
    for _ in range(STEPS):
        difference = classes[:, 1] - classes[:, 0]
        logits = _passage_logits(starts, ends, vocabulary, vectors @ difference)
        worst = np.maximum.reduceat(logits, first[:-1])
        at_worst = np.flatnonzero(logits == worst[text_of])
        chosen = at_worst[np.unique(text_of[at_worst], return_index=True)[1]]
        error = toxic - 1 / (1 + np.exp(-(worst + bias)))
        # Each text's error goes to the words of its worst passage, and from them to their n-grams.
        counts = ends[chosen] - starts[chosen]
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        reached = vocabulary.index[inside + np.repeat(starts[chosen], counts)]
        by_word = np.bincount(reached, np.repeat(error / PASSAGE, counts), len(vocabulary.counts))
        by_gram = np.clip(vocabulary.spread(by_word / len(toxic)), -CLIP, CLIP)  # passages of one repeated word would move its n-grams too far
        slope = by_gram @ vectors
        moved_vectors *= 0.9
        for k in range(WIDTH):
            moved_vectors[:, k] += by_gram * difference[k]
        moved_classes = 0.9 * moved_classes + np.stack([-slope, slope], 1)
        for k in range(WIDTH):
            vectors[:, k] += RATE * moved_vectors[:, k]
        classes += moved_classes
        bias += 2 * error.mean()
    return Model(vectors @ (classes[:, 1] - classes[:, 0]), bias)


def train_on_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on ``labels`` (``doc_id``, ``toxic``), :data:`TRAIN_ROWS` at most, and the texts of ``docs``.

    Rows with a null id or label are left out; of an id labelled more than once, the
    greatest label counts.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("toxic").cast("double"))
    # The sample is small enough for one task, and an executor has more memory to spare than Spark's driver.
    fitted = rows.repartition(1).sortWithinPartitions("doc_id", "text").mapInArrow(_fit, "weights binary, bias double").first()
    return Model(np.frombuffer(fitted.weights), fitted.bias) if fitted else train(pa.array([], pa.string()), np.zeros(0))


def _fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if held := [batch for batch in batches if batch.num_rows]:
        table = pa.Table.from_batches(held)
        texts, toxic = table["text"].combine_chunks(), table["toxic"].to_numpy()
        del held, table
        model = train(texts, toxic)
        del texts
        release_memory()
        yield pa.RecordBatch.from_pydict({"weights": [model.weights.tobytes()], "bias": [model.bias]})


def score_texts(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs``, whose text is in ``text``, with a score from 0 to 1 added under a ``name`` that they don't have yet.

    Null and empty texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(over_texts(_scorer(shared, name)), StructType([*docs.schema, StructField(name, DoubleType())]))


def _scorer(shared, name: str) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    return lambda batch: batch.append_column(name, pa.array(shared.value.score(batch.column("text"))))


def held_out():
    """Whether a document is kept from training: a third of all, chosen by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all ``documents`` by a model trained on the ``labels`` that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train_on_labels(docs, spark.read.parquet(f"{root}/labels.parquet").filter(~held_out()))
    scored = score_texts(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
