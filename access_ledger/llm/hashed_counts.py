"""How often hashed features occur in all texts of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from access_ledger.llm.words import releasing, slices


def bucket_totals(texts: DataFrame, buckets: int, found: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The number of features of all ``texts`` (column ``text``) in each of ``buckets`` buckets.

    ``found`` gives the buckets of all features in an array of texts, repeats included.
    Every task adds up its own first, so a task shuffles one row for each bucket at most,
    and one number for each bucket reaches Spark's driver.
    """

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for piece in slices(batches, "text"):
            total += np.bincount(found(piece.column("text")), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": total[some]})

    counted = texts.select("text").mapInArrow(releasing(add_up), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows, total = counted.toArrow(), np.zeros(buckets, np.int64)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total
