"""Draw the documents of a corpus that are distributed like a target set of texts.

Every document gets an importance weight: how much likelier its words are in the target
texts than in the corpus, from counts of hashed word runs.  Random noise that depends on
the document's id alone is added, and the documents with the greatest sums are drawn; that
is a sample without replacement in proportion to the weights, the same in every run.

Ranks come from parallel sorting by regular sampling.  Each partition is sorted on its own;
rows at regular distances in these runs give the splitters; the segments between splitters
are exchanged and put in order; and the sizes of the segments before it turn a row's place
in its segment into its rank in the whole table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from access_ledger.llm.hashed_counts import bucket_totals
from access_ledger.llm.words import over_texts
from access_ledger.session import ensure_checkpoint_dir

#: Production settings: words in a feature, buckets, least words of a drawn document, and percent drawn.
LONGEST, BUCKETS, LEAST_WORDS, PERCENT = 1, 10_000, 20, 10
#: Rows sampled for each segment; more make the segments more alike in size.
SAMPLES = 16
#: Letters A-Z become small, and every other ASCII character but digits and letters white space.
_CLEANED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())
_SEED = "2024"
#: Columns that order rows, the last one first.
_KEYS = ("_place", "_id", "_down")


def feature_buckets(text: str | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words in a text, and the buckets of its runs of 1 to ``longest`` words."""
    words = (text or "").encode().translate(_CLEANED).split()
    runs = words + [b" ".join(words[i : i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), np.fromiter(map(crc32, runs), np.int64, len(runs)) % buckets


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature in each bucket adds to a weight: a thousand times the log of how much commoner it is in the target."""
    s, t, n = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def noise(doc_id: int | None) -> int:
    """Gumbel noise in thousandths from a document's id; all documents without an id have the same."""
    h = int(sha256(f"{_SEED}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return int(np.floor(-1000 * np.log(-np.log((h + 0.5) / 2**32))))


def weigh(docs: DataFrame, target: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` (weight and noise) of every document.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are
    ignored.  A null or empty text has no features and the weight 0.
    """
    found = lambda texts: np.concatenate([np.zeros(0, np.int64), *(feature_buckets(x, longest, buckets)[1] for x in texts.to_pylist())])
    gain = gains(bucket_totals(docs, buckets, found), bucket_totals(target, buckets, found))

    def weighed(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
            n_words, features = feature_buckets(text, longest, buckets)
            weight = int(gain[features].sum())
            rows.append((doc_id, n_words, len(features), weight, weight + noise(doc_id)))
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names)

    names = ["doc_id", "n_words", "n_features", "weight", "score"]
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(over_texts(weighed), ", ".join(f"{name} long" for name in names))


def ranked(rows: DataFrame, segments: int | None = None) -> DataFrame:
    """``rows`` with ``rank``: 1 for the greatest ``score``, ties to the smaller ``doc_id``, nulls first.

    Both columns are long.  Repeated rows get successive ranks.  ``segments`` is the number
    of parts sorted side by side, by default that of shuffle partitions.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    segments = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The first key has no ties, so even many copies of one row can lie in several segments.
    keys = {"_place": F.monotonically_increasing_id(), "_id": F.coalesce("doc_id", F.lit(-(2**63))), "_down": -F.col("score")}
    runs = rows.withColumns(keys).sortWithinPartitions(*reversed(_KEYS)).checkpoint()
    step = max(1, runs.count() // (segments * SAMPLES))
    sampled = _keys(runs.select(*_KEYS).mapInArrow(_every(step), ", ".join(f"{key} long" for key in _KEYS)).toArrow())
    order = np.lexsort(sampled)
    splitters = sampled[:, order[np.arange(1, segments) * len(order) // segments]] if len(order) else sampled
    placed = runs.mapInArrow(_in_segments(splitters), StructType([*runs.schema, StructField("_segment", LongType())]))
    sizes = sorted(tuple(r) for r in placed.groupBy("_segment").count().collect())
    before = np.cumsum([0, *(n for _, n in sizes)]).tolist()
    starts = spark.createDataFrame([(s, b) for (s, _), b in zip(sizes, before, strict=False)], "_segment long, _before long")
    inside = F.row_number().over(Window.partitionBy("_segment").orderBy(*reversed(_KEYS)))
    return placed.join(F.broadcast(starts), "_segment").select(*rows.columns, (F.col("_before") + inside).alias("rank"))


def _keys(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack([rows[key].to_numpy() for key in _KEYS])


def _in_segments(splitters: np.ndarray):
    """Rows with their segment: how many splitters they don't come before."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.lexsort(np.hstack([splitters, _keys(batch)]))
            segment = np.empty(len(order), np.int64)
            segment[order] = np.cumsum(order < splitters.shape[1])
            yield batch.append_column("_segment", pa.array(segment[splitters.shape[1] :]))

    return each


def _every(step: int):
    """The rows at regular distances in a partition, one at least."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange(-at % step, batch.num_rows, step)))
            at += batch.num_rows

    return each


def resample(docs: DataFrame, target: DataFrame, longest: int, buckets: int, least_words: int, percent: int) -> DataFrame:
    """Every document's ``n_features``, ``weight`` and ``score``, and its ``rank`` if it is drawn.

    Of the documents with ``least_words`` words or more, ``percent`` percent are drawn; all
    others have a null rank.  Repeated rows take part as often as they occur.
    """
    weighed = weigh(docs, target, longest, buckets)
    ensure_checkpoint_dir(docs.sparkSession)
    weighed = weighed.checkpoint()
    enough = weighed.filter(F.col("n_words") >= least_words)
    drawn = enough.count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")
    short = weighed.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked(enough).unionByName(short).select("doc_id", "n_features", "weight", "score", rank)


def resample_documents(spark: SparkSession, root: str) -> DataFrame:
    """The tenth of ``documents`` whose words are distributed like those of ``benchmark``."""
    docs, target = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target, LONGEST, BUCKETS, LEAST_WORDS, PERCENT)
