"""Fingerprints as table columns."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from access_ledger.llm import fingerprints as fp


@pytest.fixture(scope="module")
def texts():
    long = [" ".join(f"w{i}" for i in range(a, a + 900)) for a in (0, 300, 5000)]
    return [*long, long[0], None, "", " \n", "one", "x" * 100_000]


@pytest.fixture(scope="module")
def prints(spark, texts):
    """Row i has the text i; one group holds most rows, and null is a group of its own."""
    rows = [(i, ["hot", "hot", None, "hot", "hot", "few"][i % 6], t, 0.5) for i, t in enumerate(texts * 5)]
    docs = spark.createDataFrame(rows, "row long, source string, text string, score double").repartition(7)
    return docs.withColumn("fingerprint", fp.fingerprint("text")).cache()


def test_a_column_of_sketches_equals_those_of_the_texts(prints, texts):
    want = [fp.to_text(s) for s in fp.sketches(pa.array(texts))]
    got = {r.row: r.fingerprint for r in prints.collect()}
    assert [got[i] for i in range(len(got))] == want * 5
    assert want[0] == want[3] and want[4] == want[5] == want[6] == ""


def test_merged_sketches_equal_the_sketch_of_all_shingles(prints, texts):
    groups = {}
    for r in prints.collect():
        groups.setdefault(r.source, []).append(fp.from_text(r.fingerprint))
    merged = {r.source: r.fingerprint for r in fp.merge_fingerprints(prints, "source").collect()}
    assert merged == {source: fp.to_text(fp.merge(*parts)) for source, parts in groups.items()} and None in merged
    whole = fp.merge_fingerprints(prints).collect()
    assert [r.fingerprint for r in whole] == [fp.to_text(fp.merge(*fp.sketches(pa.array(texts))))]
    none = prints.filter("row < 0")
    assert fp.merge_fingerprints(none, "source").count() == fp.merge_fingerprints(none).count() == 0


def test_estimates_are_near_the_truth(prints):
    """Texts 0 and 1 share 596 of 1,196 shingles, 0 and 3 are equal, 2 shares none, and 5 is empty."""
    first = prints.filter("row = 0").select(F.col("fingerprint").alias("own"))
    near = {r.row: r for r in prints.filter("row < 9").join(first).select(
        "row", fp.likeness("own", "fingerprint").alias("alike"), fp.share_within("own", "fingerprint").alias("within"),
        fp.shingle_count("fingerprint").alias("shingles"),
    ).collect()}
    assert near[1].alike == pytest.approx(596 / 1196, abs=0.15) and near[1].within == pytest.approx(596 / 896, abs=0.2)
    assert (near[3].alike, near[2].alike, near[5].alike) == (1, 0, 0)
    assert near[0].shingles == pytest.approx(896, rel=0.3) and (near[5].shingles, near[7].shingles) == (0, 1)
