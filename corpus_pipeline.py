"""From raw documents to packed training batches, in five stages.

Each stage is a function of the session, the documents its predecessor kept and the folder
of the input tables.  Stages are written as Parquet before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from access_ledger.llm.mixing import EPOCHS, SHARE, WEIGHTS, mix_documents
from access_ledger.llm.packing import BATCH_WORDS, BUCKETS, pack
from access_ledger.llm.pseudonyms import pseudonym_key, pseudonymise_texts
from access_ledger.llm.shared_files import new_folder
from access_ledger.llm.similarity_join import one_of_each
from access_ledger.llm.toxicity import THRESHOLD, score_texts, train_on_labels

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a classifier trained on ``labels`` does not take for toxic."""
    model = train_on_labels(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return score_texts(docs, model, "_toxic").filter(F.col("_toxic") < THRESHOLD).drop("_toxic")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 %."""
    return one_of_each(docs, 5, 80)


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data."""
    replaced = pseudonymise_texts(docs, pseudonym_key(spark), "_replaced").drop("_replaced")
    return replaced.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The standard mix of sources; a document taken twice has two rows."""
    mixed = mix_documents(docs, WEIGHTS, SHARE, EPOCHS)
    return mixed.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with the length bucket and the batch in which they are trained on."""
    return pack(docs, F.regexp_count("text", F.lit(WORD)), BUCKETS, BATCH_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``documents``; every intermediate result stays in the shared folder."""
    folder, docs = new_folder(spark, "corpus"), spark.read.parquet(f"{root}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
