"""A word n-gram model with interpolated modified Kneser-Ney smoothing, of trigrams unless told otherwise.

Tasks count words and n-grams; the counts meet by hash range and are written as sorted
hash arrays to the shared folder.  Workers map those files into memory and look up whole
batches of texts, so a model may be larger than any worker's memory.

N-grams are counted by 32 bits of each of their words, which makes a few rare words share
their n-gram counts.  Counts of single words are exact.  N-grams of three words or more are
stored side by side with all others that begin alike, most of them as bare keys, since most
occur once; what follows a context is then a range of keys and needs no table of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from access_ledger.llm.shared_files import delete_folder, mapped_array, new_file, new_folder
from access_ledger.llm.words import Words, mix, over_texts, releasing, slices, split_words

#: Hashes of what stands before a text's first word and after its last.
_BEGIN, _END = np.uint64(0x5BD1E995_00000001), np.uint64(0xC2B2AE35_00000002)
_HALF = np.uint64(32)
#: Tokens counted before a task passes on what it has.
_TOKENS = 4_000_000

#: Bytes of text whose n-grams one shard holds, about; it bounds a task's memory whatever the size of the corpus.
_SHARD_BYTES = 1 << 24
#: Bytes of text scored at once: the more n-grams are looked up together, the closer they lie in the stored tables.
_SCORED_BYTES = 1 << 22
#: Bits of a stored n-gram of three words or more that stand for its last word; the others stand for those before.
_LAST = np.uint64(28)

#: Words in the longest n-grams.
ORDER = 3


def _form(kind: str) -> tuple:
    """Type of a stored table's keys, then of each value.

    ``word`` has counts and ``after`` the number of different words before a word.  ``gram2``
    has counts of pairs, or in a model of longer n-grams the number of different words before
    them.  ``context2`` has, for the word before the last, the sum of these and how many are
    one, two or more.
    """
    if kind == "word":
        return np.uint64, np.int64
    return (np.uint64 if kind == "gram2" else np.uint32), *[np.float32] * (4 if kind == "context2" else 1)


def _layout(kind: str, size: int, once: int) -> list[tuple[type, int]]:
    """Type and length of each array in the file of a table with ``size`` keys, ``once`` of them with a count of one.

    N-grams that occur once are bare keys after the others.  Those of three words or more have
    running totals, from 0, of their counts and of how many occur twice.
    """
    if not kind.startswith("gram"):
        return [(form, size) for form in _form(kind)]
    often = size - once
    counts = [(np.float32, often)] if kind == "gram2" else [(np.int64, often + 1), (np.uint32, often + 1)]
    return [(np.uint64, often), *counts, (np.uint64, once)]


_BLOCKS = "kind string, shard int, size long, data binary, words binary, path string, total long, seen array<long>"


def _pack(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Sorted keys as differences, and values, byte by byte: the many zero bytes compress well."""
    columns = [np.diff(keys.astype(np.uint64), prepend=np.uint64(0)), *(v.astype(np.uint64) for v in values)]
    return pa.compress(b"".join(np.ascontiguousarray(c.view(np.uint8).reshape(-1, 8).T).tobytes() for c in columns), "zstd", asbytes=True)


def _unpack(data: bytes, size: int | None = None) -> list[np.ndarray]:
    """What :func:`_pack` was given; without ``size`` a single column."""
    planes = np.frombuffer(pa.CompressedInputStream(pa.BufferReader(data), "zstd").read(), np.uint8)
    planes = planes.reshape(-1, 8, len(planes) // 8 if size is None else size)
    keys, *values = (np.ascontiguousarray(p.T).view(np.uint64).ravel() for p in planes)
    return [np.cumsum(keys, dtype=np.uint64), *values]


def _summed(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Each key once, ascending, with the sums of its values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return [keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)]


def _blocks(kind: str, shards: int, keys: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
    """Counts cut by the leading bits of their keys."""
    shift = keys.dtype.type(8 * np.dtype(_form(kind)[0]).itemsize - shards.bit_length() + 1)
    edges = np.searchsorted(keys >> shift, np.arange(shards + 1, dtype=keys.dtype))
    rows = [
        {"kind": kind, "shard": i, "size": int(b - a), "data": _pack(keys[a:b], *(v[a:b] for v in values))}
        for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True))
        if a < b
    ]
    return pa.RecordBatch.from_pylist(rows, _arrow_schema())


def _distinct(gram: list[np.ndarray], count: np.ndarray | None, shard: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each n-gram once with the sum of its counts (one each if None) and its shard, by shard."""
    order = np.argsort(_key(gram))
    order = order[np.argsort(shard[order], kind="stable")]
    gram = [w[order] for w in gram]
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([w[1:] != w[:-1] for w in gram])
    first = np.flatnonzero(new)
    total = np.diff(first, append=len(order)) if count is None else np.add.reduceat(count[order], first, dtype=np.int64)
    return [w[first] for w in gram], total, shard[order[first]]


def _gram_blocks(shards: int, gram: list[np.ndarray]) -> pa.RecordBatch:
    """Counted n-grams; those of three words or more are dealt out by all words but the last."""
    shard = (_key(gram[: max(2, len(gram) - 1)]) >> np.uint64(65 - shards.bit_length())).astype(np.uint16 if shards <= 1 << 16 else np.uint32)
    gram, count, shard = _distinct(gram, None, shard)
    edges, rows = np.searchsorted(shard, np.arange(shards + 1)), []
    for i, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        if a < b:
            words, numbers = _numbered(np.concatenate([w[a:b] for w in gram]))
            *first, before, last = numbers.reshape(len(gram), -1)
            order = np.lexsort((*first, before))
            data = _pack(*(x[order] for x in (before, *first, last, count[a:b])))
            rows.append({"kind": f"gram{len(gram)}", "shard": i, "size": int(b - a), "data": data, "words": _pack(words)})
    return pa.RecordBatch.from_pylist(rows, _arrow_schema())


def _numbered(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different words, and the number of each running word among them; frequent ones have small numbers, which take less room."""
    different, index, counts = np.unique(words, return_inverse=True, return_counts=True)
    order = np.lexsort((different, -np.frexp(counts)[1]))
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.arange(len(order))
    return different[order], numbers[index]


def _grams(data: bytes, size: int, words: bytes) -> list[np.ndarray]:
    """The words of n-grams, one array for each place, and their counts."""
    before, *others, count = _unpack(data, size)
    known = _unpack(words)[0].astype(np.uint32)
    return [*(known[x] for x in (*others[:-1], before, others[-1])), count]


def _arrow_schema() -> pa.Schema:
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in _BLOCKS.split(", "))])


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every token, ends of texts included, and the word before it."""
    return np.insert(words.hashes, words.first[1:], _END), np.insert(words.hashes, words.first[:-1], _BEGIN)


def histories(words: Words, order: int) -> list[np.ndarray]:
    """Of every token, ends of texts included, the ``order - 1`` tokens before it and itself, 32 bits of each."""
    token, _ = tokens(words)
    place = np.arange(len(token)) - np.repeat(words.first[:-1] + np.arange(len(words)), words.counts() + 1)
    return [np.where(place < back, _BEGIN, np.roll(token, back)) >> _HALF for back in reversed(range(order))]


def _key(gram: list[np.ndarray]) -> np.ndarray:
    """The key of n-grams given word by word; that of a single word is the word."""
    gram = [word.astype(np.uint64) for word in gram]
    if len(gram) == 1:
        return gram[0]
    key = mix(gram[-2] << _HALF | gram[-1])
    for word in reversed(gram[:-2]):
        key = mix(key + mix(word))
    return key


def _beside(context: np.ndarray, last: np.ndarray, shards: int) -> np.ndarray:
    """Stored keys of n-grams within their shard.

    The bits of ``context`` that tell the shard are left out, so more shards make the keys of a
    larger corpus no less distinct.
    """
    return context << np.uint64(shards.bit_length() - 1) >> _LAST << _LAST | last.astype(np.uint64) >> (_HALF - _LAST)


def _count(shards: int, order: int) -> Callable:
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True)
            held.append((tokens(words)[0], *(w.astype(np.uint32) for w in histories(words, order))))
            size += len(held[-1][0])
            if size >= _TOKENS:
                yield from counted(held)
                held, size = [], 0
        if held:
            yield from counted(held)

    def counted(held: list) -> Iterator[pa.RecordBatch]:
        token, *gram = (np.concatenate(x) for x in zip(*held, strict=True))
        yield _blocks("word", shards, *np.unique(token, return_counts=True))
        yield _gram_blocks(shards, gram)

    return releasing(each)


def _merge(folder: str, shards: int) -> Callable:
    """Add up and store the blocks of each table and shard; pass on what n-grams say about shorter ones."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, at = [], None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if row["path"] is not None:
                    yield batch.slice(i, 1)
                    continue
                if at not in (None, (row["kind"], row["shard"])):
                    yield from stored(*at, held)
                    held = []
                at = row["kind"], row["shard"]
                held.append(_grams(row["data"], row["size"], row["words"]) if row["words"] else _unpack(row["data"], row["size"]))
        if held:
            yield from stored(*at, held)

    def stored(kind: str, shard: int, held: list) -> Iterator[pa.RecordBatch]:
        columns, gram = [np.concatenate(x) for x in zip(*held, strict=True)], []
        held.clear()
        if kind.startswith("gram"):
            *gram, count = columns
            gram, count, _ = _distinct(gram, count, np.zeros(len(count), np.uint8))
            columns = [_key(gram), count] if len(gram) == 2 else [_beside(_key(gram[:-1]), gram[-1], shards), count]
            order = np.argsort(columns[0])
            columns = [c[order] for c in columns]
        else:
            columns = _summed(*columns)
        keys, count = columns[:2]
        with new_file(folder, f".{kind}") as (out, path):
            often, once = count != 1, keys[:0]
            if gram:
                columns, once = [c[often] for c in columns[:2]], keys[~often]
            if len(gram) > 2:
                columns = [columns[0], *(np.concatenate([[0], np.cumsum(x)]) for x in (columns[1], columns[1] == 2))]
            for column, (form, _) in zip([*columns, once], _layout(kind, 0, 0), strict=False):
                out.write(column.astype(form).tobytes())
        seen = [int((count == n).sum()) for n in (1, 2, 3, 4)]
        row = {"kind": kind, "shard": shard, "size": len(keys), "path": path, "total": int(count.sum()), "seen": seen}
        yield pa.RecordBatch.from_pylist([row], _arrow_schema())
        if len(gram) > 2:
            yield _gram_blocks(shards, gram[1:])
        elif gram:
            often = [(count == 1), (count == 2), (count > 2)]
            yield _blocks("context2", shards, *_summed(gram[0][order], count, *(x.astype(np.uint64) for x in often)))
            yield _blocks("after", shards, *_summed(gram[1], np.ones(len(count), np.uint64)))

    return releasing(each)


def _discounts(seen: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    one, two, three, four = np.maximum(seen, 1).astype(float)
    rate = one / (one + 2 * two)
    found = [1 - 2 * rate * two / one, 2 - 3 * rate * three / two, 3 - 4 * rate * four / three]
    return np.array([0.0, *np.clip(found, 0.05, [0.95, 1.9, 2.85])])


def _found(stored: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``keys`` are among ascending ``stored`` ones, and which of them are there."""
    at = np.searchsorted(stored, keys)
    known = at < len(stored)
    known[known] = stored[at[known]] == keys[known]
    return at, known


def _alike(stored: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The range of ``stored`` n-grams that begin like each of ``keys``, where the key itself is, and which are there."""
    low = np.searchsorted(stored, keys >> _LAST << _LAST)
    high, at, known = low.copy(), low.copy(), np.zeros(len(keys), bool)
    some = np.flatnonzero(low < len(stored))
    some = some[stored[low[some]] >> _LAST == keys[some] >> _LAST]
    last = np.minimum(low[some] + 1, len(stored) - 1)
    alone = (last == low[some]) | (stored[last] >> _LAST != keys[some] >> _LAST)
    high[some] += 1
    several = some[~alone]  # most contexts go on in one way only
    high[several] = np.searchsorted(stored, keys[several] | (np.uint64(1) << _LAST) - np.uint64(1), "right")
    at[several] = np.searchsorted(stored, keys[several])
    some = some[at[some] < len(stored)]
    known[some] = stored[at[some]] == keys[some]
    return low, high, at, known


@dataclass
class Model:
    """A stored model; ``files`` has, for each table's shards, the path, the size and how many of its counts are one."""

    folder: str
    shards: int
    files: dict[str, dict[int, tuple[str, int, int]]]
    n_tokens: int
    n_words: int
    n_pairs: int
    discounts: dict[int, np.ndarray]  # by the length of n-grams, from 2
    word_discounts: np.ndarray
    unseen: float
    _open: dict = field(default_factory=dict, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_open": {}}

    def delete(self) -> None:
        delete_folder(self.folder)

    def _columns(self, kind: str, shard: int) -> list[np.ndarray]:
        if (kind, shard) not in self._open:
            path, size, once = self.files[kind][shard]
            data, at, columns = mapped_array(path, np.uint8), 0, []
            for form, n in _layout(kind, size, once):
                columns.append(data[at : at + n * np.dtype(form).itemsize].view(form))
                at += n * np.dtype(form).itemsize
            self._open[kind, shard] = columns
        return self._open[kind, shard]

    def look_up(self, kind: str, keys: np.ndarray) -> np.ndarray:
        """The values of ascending ``keys``, a row for each value column; 0 where a key is unknown."""
        form = _form(kind)
        out = np.zeros((len(form) - 1, len(keys)))
        shift = np.uint64(8 * np.dtype(form[0]).itemsize - self.shards.bit_length() + 1)
        edges = np.searchsorted(keys >> shift, np.arange(self.shards + 1, dtype=np.uint64))
        for shard in self.files.get(kind, {}):
            a, b = edges[shard], edges[shard + 1]
            if a < b:
                stored, *values = self._columns(kind, shard)
                wanted = keys[a:b].astype(form[0])
                if kind == "gram2":
                    out[0, a:b] = _found(values.pop(), wanted)[1]
                at, known = _found(stored, wanted)
                for line, column in zip(out, values, strict=True):
                    line[a:b][known] = column[at[known]]
        return out

    def follow(self, gram: list[np.ndarray]) -> np.ndarray:
        """Of n-grams of three words or more: their counts, and of all that begin alike the sum and how many are one, two or more."""
        context = _key(gram[:-1])
        order = np.argsort(context)
        context, last, found = context[order], gram[-1][order], np.zeros((5, len(order)))
        edges = np.searchsorted(context >> np.uint64(65 - self.shards.bit_length()), np.arange(self.shards + 1, dtype=np.uint64))
        for shard in self.files.get(f"gram{len(gram)}", {}):
            a, b = edges[shard], edges[shard + 1]
            if a < b:
                often, total, twice, once = self._columns(f"gram{len(gram)}", shard)
                key = _beside(context[a:b], last[a:b], self.shards)
                (i, j, at, known), (k, m, _, single) = _alike(often, key), _alike(once, key)
                count = single.astype(float)
                count[known] = total[at[known] + 1] - total[at[known]]
                one, two = m - k, twice[j].astype(int) - twice[i]
                found[:, order[a:b]] = count, total[j] - total[i] + one, one, two, j - i - two
        return found

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and the log10 probabilities by word counts and by the model."""
        words = split_words(texts, lower=True)
        token, _ = tokens(words)
        first = words.first[:-1] + np.arange(len(words))
        distinct, index = np.unique(token, return_inverse=True)
        count = self.look_up("word", distinct)[0]
        base = np.log10((count + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1)))
        chance = self.chances(histories(words, max(self.discounts)))
        return {
            "n_tokens": words.counts() + 1,
            "n_known": np.add.reduceat((count > 0)[index], first, dtype=np.int64),
            "base_score": np.add.reduceat(base[index], first),
            "score": np.add.reduceat(np.log10(chance), first),
        }

    def chances(self, gram: list[np.ndarray]) -> np.ndarray:
        """The chance of each last word after the others; ``gram`` is as :func:`histories` gives it."""
        short, of = np.unique(gram[-1], return_inverse=True)
        chance = self._lower(self.look_up("after", short)[0])[of]
        for order, discounts in sorted(self.discounts.items()):
            together, begun, *seen = self.follow(gram[-order:]) if order > 2 else self._pairs(gram[-2:])
            taken = sum(discount * n for discount, n in zip(discounts[1:], seen, strict=True))  # a matrix product would start threads in every task
            left = np.where(begun > 0, taken / np.maximum(begun, 1), 1.0)
            together = together - discounts[np.minimum(together, 3).astype(int)]
            chance = together / np.maximum(begun, 1) + left * chance
        return chance

    def _pairs(self, gram: list[np.ndarray]) -> list[np.ndarray]:
        """What :meth:`follow` gives, for pairs of words."""
        keys, at = np.unique(_key(gram), return_inverse=True)
        contexts, context = np.unique(gram[0], return_inverse=True)
        return [self.look_up("gram2", keys)[0][at], *self.look_up("context2", contexts)[:, context]]

    def _lower(self, before: np.ndarray) -> np.ndarray:
        """Chance of a word by the number of different words it follows; some is left for unseen words."""
        discounted = before - self.word_discounts[np.minimum(before, 3).astype(int)]
        return discounted / max(self.n_pairs, 1) + self.unseen / (self.n_words + 1)


def train(docs: DataFrame, order: int = ORDER) -> Model:
    """Count all texts of ``docs`` (column ``text``); null texts are empty, and each text ends with an end token.

    ``order`` is the number of words in the longest n-grams, two at least.
    """
    folder = new_folder(docs.sparkSession, "language-model")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 << max(6, (size // _SHARD_BYTES).bit_length())
    merge = _merge(folder, shards)
    blocks = docs.select("text").mapInArrow(_count(shards, order), _BLOCKS)
    for _ in range(order):  # words and the longest n-grams, then what follows from them for shorter ones
        blocks = blocks.repartition("kind", "shard").sortWithinPartitions("kind", "shard").mapInArrow(merge, _BLOCKS)
    stored = blocks.drop("data").collect()  # a row for each file
    files: dict = {}
    for row in stored:
        files.setdefault(row.kind, {})[row.shard] = row.path, row.size, row.seen[0]
    total = lambda kind: sum(x.total for x in stored if x.kind == kind)
    seen = lambda kind: np.array([x.seen for x in stored if x.kind == kind]).reshape(-1, 4).sum(0)
    n_pairs, kinds = total("after"), sum(x.size for x in stored if x.kind == "after")
    discounts, (one, two, *_) = _discounts(seen("after")), seen("after")
    taken = discounts[1] * one + discounts[2] * two + discounts[3] * (kinds - one - two)
    return Model(
        folder=folder,
        shards=shards,
        files=files,
        n_tokens=total("word"),
        n_words=sum(x.size for x in stored if x.kind == "word"),
        n_pairs=n_pairs,
        discounts={n: _discounts(seen(f"gram{n}")) for n in range(2, order + 1)},
        word_discounts=discounts,
        unseen=taken / n_pairs if n_pairs else 1.0,
    )


_SCORES = {"n_tokens": LongType(), "n_known": LongType(), "base_score": DoubleType(), "score": DoubleType()}


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with the scores of ``text`` added; columns of these names are replaced.

    Added are ``n_tokens``, ``n_known``, ``base_score`` and ``score``; the perplexity of a
    text is ``10 ** (-score / n_tokens)``.
    """
    docs = docs.drop(*_SCORES)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        for name, values in shared.value.score(batch.column("text")).items():
            batch = batch.append_column(name, pa.array(values))
        return batch

    schema = StructType([*docs.schema, *(StructField(name, kind) for name, kind in _SCORES.items())])
    return docs.mapInArrow(over_texts(each, size=_SCORED_BYTES), schema)


def held_out():
    """Whether a document is kept from training: a fifth of all, chosen by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Score all ``documents`` with a model of those that are not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    model = train(docs.filter(~held_out()))
    columns = "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).alias("train_tokens"), "base_score", "score"
    scores = score_texts(docs, model).select(*columns).checkpoint()
    model.delete()
    return scores
