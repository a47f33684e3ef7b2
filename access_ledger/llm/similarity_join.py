"""Documents linked by the Jaccard similarity of their word shingles, through a token-group matrix.

Similar documents are put into groups, and the matrix holds which shingles occur in each
group.  Two groups are opened, and their documents compared exactly, only if they have
enough shingles in common for a linked pair to be among them.  No link is missed:

* Of two linked sets, each lacks few of the other's shingles.  So it is enough to enter the
  first shingles of each set, in an order common to all, and a few more: that many must be shared.
* The order puts rare shingles first.  Passages that many documents share hardly enter.

Near copies of one text fill many groups, each of which has most shingles of the others.  So
opened groups are not compared as wholes at once.  First each group is compared within, and
one set of it visits the other group.  That mostly joins all copies.  Then only sets that are
not yet joined with most of the other group visit it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from access_ledger.llm.components import connected
from access_ledger.llm.words import mix, over_texts, release_memory, releasing, shingle_sets, signed, split_words

#: Counters of the sketch that tells rare shingles from common ones, and blocks it is sent in.
COUNTERS, _PIECES = 1 << 22, 64
#: Shingles in a group, about.
GROUP_SHINGLES = 1 << 18
#: Shingle columns compared at once, and sets of either side, which bounds the working arrays whatever the size of a group.
_COLUMNS, _SETS = 2048, 1024
#: Rows that are looked through at once for flagged ones.
_ROWS = 1000
#: Sets that visit a group in one task, about; for more, the group is sent to several tasks.
VISITORS = 1 << 13


def count_sketch(rows: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], text: str | None = None) -> np.ndarray:
    """How often hashes occur, by their last bits; a fixed number of counters whatever the input.

    Most counts of a task fit in a byte, so it sends the last byte of each, and the rest only of those that have more.
    """
    width = COUNTERS // _PIECES

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.uint32)
        for batch in over_texts(lambda b: b, text)(batches) if text else batches:
            at, n = np.unique(hashes(batch) % np.uint64(COUNTERS), return_counts=True)
            total[at] += n.astype(np.uint32)
        if total.any():
            pieces = [x.astype(np.uint8).tobytes() + _above_a_byte(x).tobytes() for x in total.reshape(_PIECES, -1)]
            yield pa.RecordBatch.from_arrays([pa.array(range(_PIECES), pa.int32()), pa.array(pieces, pa.binary())], ["piece", "counts"])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = totals.setdefault(piece, np.zeros(width, np.uint64))
                total += np.frombuffer(counts, np.uint8, width)
                at, more = np.frombuffer(counts, np.uint32, offset=width).reshape(2, -1)
                total[at] += more
        if totals:
            values = pa.array([np.minimum(x, 2**32 - 1).astype(np.uint32).tobytes() for x in totals.values()], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), values], ["piece", "counts"])

    shape = "piece int, counts binary"
    pieces = rows.mapInArrow(releasing(count), shape).repartition("piece").mapInArrow(releasing(add), shape).collect()
    out = np.zeros((_PIECES, width), np.uint32)
    for piece, counts in pieces:
        out[piece] = np.frombuffer(counts, np.uint32)
    return out.ravel()


def _above_a_byte(counts: np.ndarray) -> np.ndarray:
    """Where counts exceed a byte, and what they have besides their last byte."""
    at = np.flatnonzero(counts > 255)
    return np.stack([at.astype(np.uint32), counts[at] & np.uint32(0xFFFFFF00)])


def _flags(hashes: DataFrame) -> Broadcast:
    """Where the values of a column of hashes point among the counters, for :func:`_flagged`."""
    flags = hashes.sparkSession.sparkContext.broadcast(count_sketch(hashes, lambda b: b.column(0).to_numpy().view(np.uint64)) > 0)
    release_memory()
    return flags


def _flagged(rows: DataFrame, column: str, flags: Broadcast, wanted: bool = True) -> DataFrame:
    """The rows whose hash in ``column`` may be among those that were flagged, or those that surely are not.

    It takes no shuffle, so what rows carry is not sent anywhere.
    """

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                at = part.column(column).to_numpy().view(np.uint64) % np.uint64(COUNTERS)
                yield part.filter(pa.array(flags.value[at] == wanted))

    return rows.mapInArrow(releasing(each), rows.schema)


class Sets:
    """The shingle sets of a batch of texts, with an id that equal sets share and the group of each."""

    def __init__(self, texts: pa.Array, size: int, counts: np.ndarray | None = None) -> None:
        self.shingles, self.first = shingle_sets(split_words(texts, lower=True), size)
        self.sizes = np.diff(self.first)
        self.full = np.flatnonzero(self.sizes)
        starts = self.first[:-1][self.full]
        self.ids = np.zeros(len(self.sizes), np.uint64)
        if len(starts):
            sums = np.add.reduceat(mix(self.shingles), starts)
            self.ids[self.full] = mix(sums + self.sizes[self.full].astype(np.uint64))
        self.groups = np.zeros(len(self.sizes), np.uint64)
        if counts is not None and len(starts):
            self._group(self.shingles[starts], counts)

    def _group(self, lowest: np.ndarray, counts: np.ndarray) -> None:
        """Sets of like size with the same lowest hash form a group, as similar sets mostly do; large groups are split."""
        usual = counts.mean() + 4 * np.sqrt(counts.mean())
        others = np.maximum(counts[lowest % np.uint64(COUNTERS)] - usual, 0)
        scale = np.floor(np.log2(self.sizes[self.full]))
        parts = 1 + (others * 2**scale / GROUP_SHINGLES).astype(np.uint64)
        self.groups[self.full] = mix(mix(lowest + scale.astype(np.uint64)) + self.ids[self.full] % parts)

    def of(self, i: int) -> np.ndarray:
        return self.shingles[self.first[i] : self.first[i + 1]]


def _entries(shared, size: int, percent: int) -> Callable[[pa.RecordBatch], pa.RecordBatch | None]:
    """The matrix rows of a batch: ``shingle``, ``group`` and ``least``, the shared shingles to expect of a link."""

    def each(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        counts = shared.value
        sets = Sets(batch.column("text"), size, counts)
        common = np.log2(counts[sets.shingles % np.uint64(COUNTERS)] + 1.0).astype(np.uint64)
        order = common << np.uint64(58) | sets.shingles >> np.uint64(6)
        found = []
        for i in sets.full:
            n, least = int(sets.sizes[i]), 1 + int(sets.sizes[i]) // 20
            entered = min(n, n - -(-percent * n // 100) + least)  # all but those that a linked set must share, and a few more
            at = np.argpartition(order[sets.first[i] : sets.first[i + 1]], entered - 1)[:entered]
            found.append((sets.of(i)[at], np.full(entered, sets.groups[i]), np.full(entered, least)))
        if not found:
            return None
        shingle, group, least = (np.concatenate(x) for x in zip(*found, strict=True))
        _, once = np.unique(mix(shingle + mix(group)) + least.astype(np.uint64), return_index=True)
        columns = [pa.array(signed(shingle[once])), pa.array(signed(group[once])), pa.array(least[once].astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["shingle", "group", "least"])

    return each


def _opened_sets(shared, opened, size: int):
    """The distinct sets of a task's texts whose group may be opened."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()

        def make(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets, rows = Sets(batch.column("text"), size, shared.value), []
            for i in sets.full[opened.value[sets.groups[sets.full] % np.uint64(COUNTERS)]]:
                if (name := int(sets.ids[i])) not in sent:
                    sent.add(name)
                    rows.append(i)
            columns = [pa.array(signed(sets.groups[rows])), pa.array(signed(sets.ids[rows])), pa.array([sets.of(i).tobytes() for i in rows], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, ["group", "set_id", "shingles"])

        yield from over_texts(make)(batches)

    return each


def links_between(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``left`` and ``right`` have ``percent`` of their union in common."""
    sizes = [np.array([len(x) for x in side]) for side in (left, right)]
    values = [np.concatenate(side) for side in (left, right)]
    owners = [np.repeat(np.arange(len(n)), n) for n in sizes]
    both = np.intersect1d(*values)
    shared = np.zeros((len(left), len(right)), np.float32)
    places = [np.searchsorted(both, v) for v in values]
    kept = [both[np.minimum(p, len(both) - 1)] == v if len(both) else np.zeros(len(v), bool) for p, v in zip(places, values, strict=True)]
    order = [np.flatnonzero(k)[np.argsort(p[k], kind="stable")] for p, k in zip(places, kept, strict=True)]
    for at in range(0, len(both), _COLUMNS):
        parts = []
        for place, owner, n, rows in zip(places, owners, sizes, order, strict=True):
            a, b = np.searchsorted(place[rows], [at, at + _COLUMNS])
            part = np.zeros((len(n), min(_COLUMNS, len(both) - at)), np.float32)
            part[owner[rows[a:b]], place[rows[a:b]] - at] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    union = sizes[0][:, None] + sizes[1] - shared
    return 100 * shared.astype(np.int64) >= percent * union.astype(np.int64)


def _compare(percent: int):
    """Compare each group's sets with its visitors, and where ``within`` is set also with each other.

    Rows are sorted by ``home`` and ``part``, a group's own sets before its visitors.  ``a``
    and ``b`` of the result link every set to one it is joined with.
    """

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("home", "part", "guest", "within", "set_id", "shingles")
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns), strict=True))
        for _, met in groupby(rows, itemgetter(0, 1)):
            own, roots = {}, {}
            for (guest, within), some in groupby(met, itemgetter(2, 3)):
                for block in batched(some, _SETS) if guest else [some]:
                    sets = {name: np.frombuffer(shingles, np.uint64) for *_, name, shingles in block}
                    own = own if guest else sets
                    if guest or within:
                        yield joined(own, sets, roots)

    def joined(own: dict, others: dict, roots: dict[int, int]) -> pa.RecordBatch:
        # A tree is enough to join what is linked: each set to the first it is linked with, and those to each other.
        pairs = []
        for some, more in product(_parts([*own]), _parts([*others])):
            for i, j in np.argwhere(links_between([own[k] for k in some], [others[k] for k in more], percent)):
                x, y = _root(roots, some[i]), _root(roots, more[j])
                if x != y:
                    roots[max(x, y)] = min(x, y)
                    pairs.append((some[i], more[j]))
        x, y = zip(*pairs, strict=True) if pairs else ([], [])
        return pa.RecordBatch.from_pydict({"a": pa.array(x, pa.int64()), "b": pa.array(y, pa.int64())})

    return each


def _parts(names: list[int]) -> list[list[int]]:
    return [names[i : i + _SETS] for i in range(0, len(names), _SETS)]


def _root(roots: dict[int, int], node: int) -> int:
    while node in roots:
        roots[node] = roots.get(roots[node], roots[node])
        node = roots[node]
    return node


def _visit(opened: DataFrame, visits: DataFrame, percent: int, within: bool) -> DataFrame:
    """Links (``a``, ``b``) of the sets in ``visits`` (``set_id``, ``home``) with those of the group they visit.

    ``within`` also compares every group of ``opened`` with itself.
    """
    load = visits.groupBy("home").agg(F.floor(F.count("*") / VISITORS).cast("int").alias("last"))
    load = F.broadcast(load.filter("last > 0"))  # one row for VISITORS visits at most
    guests = _flagged(opened.select("set_id", "shingles"), "set_id", _flags(visits.select("set_id")))
    guests = visits.join(load, "home", "left").join(guests, "set_id")
    part = F.pmod(F.xxhash64("set_id"), F.coalesce("last", F.lit(0)) + 1).cast("int")
    guests = guests.select("home", part.alias("part"), F.lit(True).alias("guest"), F.lit(False).alias("within"), "set_id", "shingles")
    own = opened if within else _flagged(opened, "group", _flags(visits.select("home")))
    own = own.withColumnRenamed("group", "home").join(load, "home", "left")
    own = own.withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("last", F.lit(0)))))
    own = own.select("home", "part", F.lit(False).alias("guest"), (F.lit(within) & (F.col("part") == 0)).alias("within"), "set_id", "shingles")
    rows = own.union(guests).repartition("home", "part").sortWithinPartitions("home", "part", "guest")
    return rows.mapInArrow(releasing(_compare(percent)), "a long, b long")


def _join_groups(opened: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` of all joined sets in ``opened`` (``set_id``, ``group``, ``shingles``).

    ``pairs`` has the groups ``a`` and ``b`` between which there may be links.
    """
    groups = opened.groupBy("group").agg(F.struct(F.count("*").alias("n"), F.col("group"), F.min("set_id").alias("set_id")).alias("it"))
    sides = [groups.select(F.col("group").alias(c), F.col("it").alias(f"{c}_it")) for c in ("a", "b")]
    both = pairs.join(sides[0], "a").join(sides[1], "b").select(F.least("a_it", "b_it").alias("small"), F.greatest("a_it", "b_it").alias("large"))
    both = both.select("small", F.col("large.group").alias("home")).checkpoint()
    joined = connected(_visit(opened, both.select("small.set_id", "home"), percent, within=True))

    # A set need not visit a group if it is joined with the group's largest component: whatever
    # else is there visits the set's own group.  A small group of one set has made its visit.
    members = opened.select("set_id", "group").join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
    members = members.withColumn("root", F.coalesce("root", "set_id")).checkpoint()
    parts = members.groupBy("group", "root").agg(F.count("*").alias("n"))
    most = parts.groupBy(F.col("group").alias("home")).agg(F.max(F.struct("n", "root")).root.alias("most"))
    left = both.filter("small.n > 1").select(F.col("small.group").alias("group"), "home").join(most, "home")
    there = left.join(parts, "group")
    back = there.filter("root = most").select(F.col("home").alias("group"), F.col("group").alias("home"), "most").join(parts, "group")
    visits = there.union(back.select(there.columns)).filter("root != most").select("group", "root", "home")
    visits = members.join(visits, ["group", "root"]).select("set_id", "home").checkpoint()
    return connected(joined.toDF("a", "b").union(_visit(opened, visits, percent, within=False)))


def _rooted(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``root`` of every row; joined texts have the same root."""
    docs, spark = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), docs.sparkSession
    counts = count_sketch(docs, lambda b: Sets(b.column("text"), size).shingles, "text")
    shared = spark.sparkContext.broadcast(counts)

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = Sets(batch.column("text"), size, shared.value)
        columns = [batch.column("doc_id"), batch.column("text_hash"), *map(pa.array, (sets.sizes, signed(sets.ids), signed(sets.groups)))]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "set_id", "group"])

    sets = docs.mapInArrow(over_texts(describe), "doc_id long, text_hash long, n_shingles long, set_id long, group long").checkpoint()
    matrix = docs.mapInArrow(over_texts(_entries(shared, size, percent)), "shingle long, group long, least int")
    matrix = matrix.repartition("shingle").groupBy("shingle", "group").agg(F.min("least").alias("least"))
    other = matrix.select("shingle", F.col("group").alias("b"), F.col("least").alias("other"))
    met = matrix.withColumnRenamed("group", "a").join(other, "shingle").filter("a < b")
    met = met.groupBy("a", "b").agg(F.count("*").alias("n"), F.min(F.least("least", "other")).alias("least"))
    pairs = met.filter("n >= least").select("a", "b").checkpoint()
    several = sets.filter("n_shingles > 0").groupBy("group").agg(F.min("set_id").alias("x"), F.max("set_id").alias("y")).filter("x != y")
    wanted = several.select("group").union(pairs.select(F.explode(F.array("a", "b"))))
    opened = docs.mapInArrow(_opened_sets(shared, _flags(wanted), size), "group long, set_id long, shingles binary")
    roots = _join_groups(opened.dropDuplicates(["set_id"]).checkpoint(), pairs, percent)
    joined = sets.join(roots, F.col("set_id") == F.col("node"), "left")
    return joined.select("doc_id", "text_hash", "n_shingles", F.coalesce("root", "set_id").alias("root"))


def similar_documents(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Texts are linked if their sets of ``size``-word shingles, A-Z folded, have at least
    ``percent`` of their union in common.  ``component_id`` is the smallest id that links
    reach.  A text with fewer words is one shingle; a null or empty text has none and is
    linked with nothing.  Repeated ids stay separate rows; null ids are never the smallest.
    """
    joined = _rooted(docs, size, percent)
    least = joined.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return joined.join(least, "root", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def one_of_each(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``docs`` without near copies: of each component, one row with the smallest id stays.

    Rows without an id go before others, and of several texts with the smallest id one stays.
    Other texts with the id of a removed row stay.  Of texts without words only those that
    repeat an id and its text go.
    """
    joined, key = _rooted(docs, size, percent), F.xxhash64("doc_id", "text_hash")
    found = joined.filter("n_shingles > 0").select("root", F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash").alias("it"))
    first = found.groupBy("root").agg(F.min("it").alias("first"))
    gone = found.distinct().join(first, "root").filter("it != first").select("it.doc_id", "it.text_hash").checkpoint()
    repeated = joined.groupBy("doc_id", "text_hash").agg(F.count("*").alias("n")).filter("n > 1")

    # Most rows are neither near copies nor repeated; they stay without being shuffled.
    flags = _flags(gone.select(key).union(repeated.select(key)))
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", F.xxhash64("text")))
    rows = _flagged(keyed, "_key", flags).select(F.struct(*docs.columns).alias("row"), F.xxhash64("text").alias("text_hash"), "doc_id")
    gone = gone.toDF("id", "hash")
    left = rows.join(gone, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left_anti")
    nth = F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy(F.lit(0)))
    wordless = ~F.coalesce("row.text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    left = left.withColumn("nth", nth).filter((F.col("nth") == 1) | F.isnull("doc_id") & wordless).select("row.*")
    return _flagged(keyed, "_key", flags, wanted=False).select(docs.columns).union(left)


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of ``documents`` whose 4-word shingles agree to 85 %."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), 4, 85)
