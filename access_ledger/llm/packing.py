"""Pack documents into padded batches with length buckets that waste the least padding.

A global histogram of lengths is all that reaches Spark's driver.  Dynamic programming over
it chooses the bucket boundaries with the least total padding.  Each bucket then forms
batches of random documents whose padded size stays within a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from access_ledger.llm.mixing import word_count
from access_ledger.llm.order import random_key, range_of, totals_before
#: Production settings: number of buckets, and padded words in a batch.
BUCKETS, BATCH_WORDS = 16, 32_768
#: Lengths keep this many leading binary digits in the histogram, so it has a few thousand bins at most.
DIGITS = 8


def length_bin(length: Column) -> Column:
    """The histogram bin of a length: exact up to 255, then within a 128th."""
    step = F.pow(F.lit(2.0), F.greatest(F.length(F.bin(length)) - DIGITS, F.lit(0)))
    return F.floor(length / step) * step.cast("long")


def best_buckets(longest: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of the ``buckets`` buckets (or fewer) with the least padding.

    ``longest`` has the greatest length in each histogram bin, ascending, and ``counts`` the
    documents there.  ``cost[j]`` is the least number of padded words for the first ``j``
    bins; a bucket over bins ``i`` to ``j`` pads each of its documents to ``longest[j - 1]``.
    """
    n, before = len(longest), np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost, choices = np.concatenate([[0.0], np.full(n, np.inf)]), []
    for _ in range(min(buckets, n)):
        new, chosen = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        for j in range(1, n + 1):
            tried = cost[:j] + longest[j - 1] * (before[j] - before[:j])
            chosen[j] = tried.argmin()
            new[j] = tried[chosen[j]]
        cost = new
        choices.append(chosen)
    ends, j = [], n
    for chosen in reversed(choices):
        ends.append(int(longest[j - 1]))
        j = chosen[j]
    return ends[::-1]


def pack(docs: DataFrame, length: Column, buckets: int, batch_words: int) -> DataFrame:
    """``docs`` with ``pack``: a struct of ``length``, ``bucket``, ``padded_length`` and ``batch``.

    A batch holds documents of one bucket, and ``padded_length`` times its documents is
    within ``batch_words``, unless a single document is longer.  Only a bucket's last batch
    can be less full than another document would allow.  Null lengths count as 0; an empty
    table gives an empty result; repeated rows are packed as often as they occur.  ``docs``
    needs ``doc_id`` and ``text`` for the random order, and keeps all its columns, a column
    ``pack`` excepted.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(length, F.lit(0)).cast("long").alias("length"))
    found = rows.groupBy(length_bin(F.col("length")).alias("bin")).agg(F.max("length").alias("longest"), F.count("*").alias("n"))
    bins = sorted((x["longest"], x["n"]) for x in found.collect())
    ends = best_buckets(*np.array(bins, float).reshape(-1, 2).T, buckets) if bins else [0]
    lengths = F.array(*map(F.lit, ends))
    # Named once for each end, a costly length is worked out once a row; inside a lambda it would be for each end.
    bucket = sum(((F.col("length") > end).cast("int") for end in ends), F.lit(0))
    padded = F.element_at(lengths, F.col("bucket") + 1).cast("long")
    placed = rows.withColumn("bucket", bucket).withColumn("key", random_key("row.doc_id", "row.text"))
    placed = placed.withColumn("range", range_of(F.col("key")))
    before = totals_before(placed, "bucket", "key", F.lit(1)).select("bucket", "range", "before")
    inside = F.row_number().over(Window.partitionBy("bucket", "range").orderBy("key")) - 1
    fits = F.greatest(F.floor(F.lit(batch_words) / F.greatest(padded, F.lit(1))), F.lit(1))
    numbered = placed.join(before, ["bucket", "range"]).withColumn("batch", F.floor((F.col("before") + inside) / fits))
    packed = F.struct("length", "bucket", padded.alias("padded_length"), "batch").alias("pack")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "pack"]
    return numbered.select(*kept, packed)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """The batch of every document of ``documents``, by its number of words."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    slim = docs.select("doc_id", F.xxhash64("text").alias("text"), word_count("text").alias("words"))
    return pack(slim, F.col("words"), BUCKETS, BATCH_WORDS).select("doc_id", "pack.*")
