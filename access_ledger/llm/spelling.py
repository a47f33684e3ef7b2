"""Group the spelling variants of a corpus: which rare words are slips of common ones.

Two words are near if one inserted, deleted or replaced character turns one into the other.
To find such pairs without comparing all words, each word is cut into two disjoint chunks,
and the other word of a pair gives the positional grams in which a chunk can turn up.  One
edit leaves a chunk whole: the first stays at the start, the second moves with the end, by
one place at most.  So near words meet on a common chunk, and only those that meet are
compared in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from access_ledger.llm.words import releasing, slices
from access_ledger.session import ensure_checkpoint_dir

#: Letters of which words consist, least characters and occurrences of a word, and how much commoner its form must be.
LETTERS, LEAST_LENGTH, LEAST_COUNT, COMMONER = "A-Za-zÀ-ÿ", 5, 3, 2
#: Distinct words that a task adds up before it passes them on.
_HELD = 1 << 17


def word_counts(docs: DataFrame, letters: str = LETTERS, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, with only A-Z made small.

    A word is a maximal run of ``letters``.  Null and empty texts have none.
    """
    run = re.compile(f"[{letters}]{{{least_length},}}")  # maximal, as the pattern takes all it can get

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for piece in slices(batches, "text"):
            for text in piece.column("text").to_pylist():
                held.update(run.findall(text or ""))
            if len(held) > _HELD:
                yield counted(held)
                held.clear()
        yield counted(held)

    def counted(held: Counter[str]) -> pa.RecordBatch:
        words = [word.encode().lower().decode() for word in held]  # bytes know no other capitals than A-Z
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

    found = docs.select("text").mapInArrow(releasing(count), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _chunks(length: Column) -> list[Column]:
    """What the two chunks of a word with ``length`` characters are if it is near ``word``: the start and the end of ``word``."""
    half = F.floor(length / 2).cast("int")
    grams = F.left("word", half), F.right("word", length - half)
    return [F.struct(length.alias("length"), F.lit(part).alias("part"), gram.alias("gram")) for part, gram in enumerate(grams)]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words one edit apart, in both directions: ``word``, ``near`` and ``near_n``.

    ``words`` has distinct ``word`` and their ``n``.  Pairs that share a chunk but are not
    near never leave the join, and a chunk that very many words share is joined in several
    tasks by adaptive execution.
    """
    length = F.char_length("word")
    chunks = words.select(F.explode(F.array(*_chunks(length))).alias("chunk"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    reached = [gram for edit in (-1, 0, 1) for gram in _chunks(length + edit)]
    grams = words.select(F.explode(F.array(*reached)).alias("gram"), "word")
    half = F.floor(F.col("gram.length") / 2).cast("int")
    first = (F.col("gram.part") == 0) | (F.left("word", half) != F.left("near", half))  # a pair with both chunks in common counts once
    near = (F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    return grams.join(chunks, (F.col("gram") == F.col("chunk")) & first & near).select("word", "near", "near_n")


def roots(forms: DataFrame) -> DataFrame:
    """Where the steps from ``word`` to ``form`` end: ``word`` and ``root``.

    Every round doubles the steps taken, and a form is at least twice as common as its
    word, so a few rounds are enough for any corpus.
    """
    ensure_checkpoint_dir(forms.sparkSession)
    links = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).checkpoint()
    while not links.filter("moved").isEmpty():
        further = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        stepped = links.join(further, "root", "left")
        links = stepped.select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")).checkpoint()
    return links.select("word", "root")


def group_variants(words: DataFrame, commoner: int = COMMONER) -> DataFrame:
    """The form that each of ``words`` (``word``, ``n``) stands for.

    ``n_near`` is the number of near words.  ``form`` is the commonest of them, ties to the
    first in code-point order, if it is at least ``commoner`` times as common as the word,
    else null; ``form_n`` is its count.  ``root`` is where forms of forms end, or the word itself.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("down"), "near")).alias("best")
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    enough = -F.col("best.down") >= commoner * F.col("n")
    joined = words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.down")).alias("form_n"),
    ).checkpoint()
    ends = roots(joined.filter("form IS NOT NULL"))
    return joined.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variants_of(docs: DataFrame) -> DataFrame:
    """The spelling variants among the words of all texts of ``docs`` (column ``text``; others are ignored)."""
    return group_variants(word_counts(docs))
