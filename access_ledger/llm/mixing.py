"""Mix sources to target weights: a random part of each source, or several epochs of it.

Documents get hash-random keys.  Distributed running totals over the keys of each source
find the one document at which the source's word budget is used up; everything before it
is taken, that document gives its leading words, and the rest is left out.  A budget above
the source's size repeats the whole source first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from access_ledger.llm.order import random_key, range_of, totals_before
from access_ledger.llm.words import release_memory, releasing, slices, split_words

#: Sources up to this number are sent to every task as one small table; more are joined by a shuffle.
BROADCAST_SOURCES = 10_000

#: The standard mix: sources weigh these in turn, share 1.5 times all words, and repeat twice at most.
WEIGHTS, SHARE, EPOCHS = (3, 1, 2), 1.5, 2.0


@F.arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Words of each text: runs of anything but ASCII white space.  Null texts have none."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    parts = [split_words(x.column(0), hashed=False).counts() for x in slices([batch], "text")]
    counts = np.concatenate([np.zeros(0, np.int64), *parts])
    release_memory()
    return pa.array(counts, pa.int64())


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """The words to take from each source: ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source (``source``, ``source_size``).  Sources in code-point
    order, null last, take ``weights`` in turn.  The targets add up to ``share`` times all
    words, follow the weights, and stop at ``epochs`` times the source's size; what a full
    source can't take goes to the others by weight.
    """
    each = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("nth") % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("nth", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    full = ranked.select("source", "source_size", each.alias("weight"), (F.col("source_size") * epochs).alias("most"))
    # Sources fill up in this order; with the first k full, the rest shares what is left by weight.
    # No such level exceeds the true one, and the true one is among them.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(all_rows) * share - F.coalesce(F.sum("most").over(filling), F.lit(0.0))
    level = left / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(filling), F.lit(0.0)))
    levelled = full.withColumn("level", level).withColumn("level", F.max("level").over(all_rows))
    return levelled.select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def mixing_plan(docs: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """How to take each source: its target and the document at which the last epoch is cut.

    Columns ``of`` (the source), ``source_size``, ``target``, ``copies`` (whole epochs),
    ``cut_key`` (documents with a lower key are taken once more) and ``cut_words`` (leading
    words taken of the document with that key, or of each row that repeats it).  The plan is written to the checkpoint
    folder, so every later use sees the same cuts.
    """
    rows = docs.select("source", word_count("text").alias("size"), random_key("doc_id", "text").alias("key"))
    ranges = totals_before(rows, "source", "key", F.col("size")).checkpoint()
    sizes = ranges.groupBy("source").agg(F.sum("total").alias("source_size"))
    targets = source_targets(sizes, weights, share, epochs).withColumnRenamed("source", "of")
    words, size = F.round("target").cast("long"), F.col("source_size")
    copies = F.when(size > 0, F.floor(words / size)).otherwise(0).cast("long")
    targets = targets.withColumn("copies", copies).withColumn("left", words - copies * size)
    # Only the documents of the range in which the budget runs out are sorted.
    cut = targets.join(ranges, F.col("source").eqNullSafe(F.col("of")))
    cut = cut.filter("left > before AND left <= before + total").select("of", "range", F.expr("left - before AS needed"))
    near = rows.join(cut, F.col("source").eqNullSafe(F.col("of")) & (range_of(F.col("key")) == F.col("range")))
    # Repeated rows have one key; they share what is taken of them.
    near = near.groupBy("of", "needed", "key").agg(F.sum("size").alias("size"), F.count("*").alias("n_rows"))
    running = Window.partitionBy("of").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    last = near.withColumn("upto", F.sum("size").over(running)).filter("upto >= needed AND upto - size < needed")
    last = last.select(F.col("of").alias("source"), F.col("key").alias("cut_key"), F.expr("(needed - upto + size) DIV n_rows AS cut_words"))
    plan = targets.join(last, F.col("source").eqNullSafe(F.col("of")), "left")
    return plan.select("of", "source_size", "target", "copies", "cut_key", "cut_words").checkpoint()


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (``source``, ``key``, ``size``) with their source's plan and ``extra``, the words taken besides whole epochs."""
    plan = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    key, cut = F.col("key"), F.col("cut_key")
    extra = F.when(key < cut, F.col("size")).when(key == cut, F.col("cut_words")).otherwise(0)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).withColumn("extra", extra)


def taken_words(docs: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """What a mix takes of each document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored, and a null
    is a source or an id of its own.  Repeated rows count as often as they occur.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), random_key("doc_id", "text").alias("key"))
    taken = (F.col("copies") * F.col("size") + F.col("extra")).cast("long").alias("taken")
    plan = mixing_plan(docs, weights, share, epochs)
    return _with_plan(sized, plan).select("doc_id", "size", "source_size", "target", taken)


def mix_documents(docs: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """The mixed corpus in the columns of ``docs``: a row for each time a document is taken.

    The last document taken of a source is cut after the word that meets its budget.
    Documents without words are not taken, as they use up no budget.
    """
    plan = mixing_plan(docs, weights, share, epochs)
    row = docs.select("source", word_count("text").alias("size"), random_key("doc_id", "text").alias("key"), F.struct("*").alias("row"))
    planned = _with_plan(row, plan).filter("copies > 0 OR extra > 0").filter("size > 0")
    take = "_take" + "_" * max(map(len, docs.columns))  # longer than any name that could clash
    flat = planned.select("row.*", F.struct("copies", "extra", "size").alias(take))
    return flat.mapInArrow(releasing(_copies), docs.schema)


def _copies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        take = batch.column(batch.num_columns - 1)
        copies, extra, size = (take.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        docs, text = batch.select(batch.schema.names[:-1]), batch.schema.get_field_index("text")
        whole = copies + (extra == size)
        yield docs.take(pa.array(np.repeat(np.arange(len(whole)), whole)))
        for i in np.flatnonzero((extra > 0) & (extra < size)):
            words, one = split_words(docs.column(text).slice(i, 1), hashed=False), docs.slice(i, 1)
            cut = words.data[: words.ends[extra[i] - 1]].tobytes().decode()
            yield one.set_column(text, "text", pa.array([cut], one.schema.field(text).type))


def mix_corpus(spark: SparkSession, root: str) -> DataFrame:
    """What the standard mix takes of each document of ``documents``."""
    return taken_words(spark.read.parquet(f"{root}/documents.parquet"), WEIGHTS, SHARE, EPOCHS)
