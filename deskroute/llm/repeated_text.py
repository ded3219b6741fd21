"""Remove long passages that occur more than once anywhere in a corpus, byte by byte.

Suffixes are indexed at anchors only: in every stretch of ``length`` bytes, the place where the
hash of the next ``PREFIX`` bytes is smallest. Equal stretches have their anchor at the same
offset, so a repeated stretch always shows as two suffixes with equal first bytes. The suffix
arrays hold these first bytes in byte order, so equal ones are neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskroute.llm.rolling import gram_hashes, prefix_sums, sliding_minimum, substring_hashes
from deskroute.session import run_dir

#: Bytes at the start of a suffix that decide its place in the suffix array.
PREFIX = 50
_PLACE_MASK = np.uint64((1 << 30) - 1)


def anchored_suffixes(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """The suffixes to index for one text, as arrays with one entry for each anchor.

    ``first`` and ``last``: the stretches of ``length`` bytes that start there have this
    anchor. ``suffix``: the first bytes at the anchor, a row for each. ``context``: hash of all
    bytes that these stretches cover. Texts shorter than ``length`` have none.
    """
    sums = prefix_sums(data)
    starts = len(data) - length + 1
    prefix = min(PREFIX, length)
    if starts < 1:
        none = np.empty(0, dtype=np.int64)
        return none, none, np.empty((0, prefix), dtype=np.uint8), none
    hashes = gram_hashes(sums, prefix)
    keys = hashes & ~_PLACE_MASK | (_PLACE_MASK - (np.arange(len(hashes), dtype=np.uint64) & _PLACE_MASK))
    smallest = sliding_minimum(keys, length - prefix + 1)
    first = np.concatenate(([0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1))
    last = np.append(first[1:] - 1, starts - 1)
    # The anchor's place modulo 2**30 is exact relative to the first stretch that has it.
    offset = ((_PLACE_MASK - (smallest[first] & _PLACE_MASK)) - first.astype(np.uint64)) & _PLACE_MASK
    beginnings = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, dtype=np.uint8), prefix)
    suffix = beginnings[first + offset.astype(np.int64)]
    return first, last, suffix, substring_hashes(sums, first, last + length).view(np.int64)


def _column(parts: tuple[np.ndarray, ...]) -> pa.Array:
    """One Arrow column from numbers, or from tables of bytes with a row for each value."""
    values = np.concatenate(parts)
    if values.ndim == 1:
        return pa.array(values)
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _gathered(names: list[str], documents: Iterable[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Join the columns made for single documents into record batches of useful size."""
    waiting, rows = [], 0
    for columns in documents:
        waiting.append(columns)
        rows += len(columns[0])
        if rows >= 1 << 17:
            yield pa.RecordBatch.from_arrays(list(map(_column, zip(*waiting))), names=names)
            waiting, rows = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays(list(map(_column, zip(*waiting))), names=names)


def _suffix_rows(documents: DataFrame, length: int) -> DataFrame:
    def rows(batches):
        for batch in batches:
            for document, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                first, last, suffix, context = anchored_suffixes(text.encode(), length)
                yield np.full(len(first), document), first.astype(np.int32), last.astype(np.int32), suffix, context

    names = ["document", "first", "last", "suffix", "context"]
    return documents.select("document", "text").mapInArrow(
        lambda batches: _gathered(names, rows(batches)), "document long, first int, last int, suffix binary, context long"
    )


class SuffixIndex:
    """A family of sorted suffix arrays whose sizes grow by doubling.

    Each array is dealt over files by its suffixes and holds them in byte order in every file. A
    new batch gets its own array, which is scanned side by side with those already there for
    suffixes that both have. Arrays of equal size are merged, so that after n batches of about
    equal size there are at most log2(n) + 1, and each suffix has been rewritten as often at most.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder = spark, run_dir(spark, "suffix-index")
        self.levels: list[tuple[int, DataFrame]] = []
        self.matches: list[DataFrame] = []
        self.written = 0

    def write(self, table: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.folder}/{self.written}"
        table.write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def add(self, suffixes: DataFrame) -> None:
        """Index one batch (column ``suffix``, repeats included) and note what it shares."""
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, a), (_, b) = self.levels.pop(), self.levels.pop()
            merged = a.unionByName(b).groupBy("suffix").agg(F.sum("times").alias("times"))
            self.levels.append((2 * size, self.write(merged.sortWithinPartitions("suffix"))))
        batch = self.write(suffixes.groupBy("suffix").agg(F.count("*").alias("times")).sortWithinPartitions("suffix"))
        found = [batch.where("times > 1").select("suffix")]
        found += [batch.join(level, "suffix", "left_semi").select("suffix") for _, level in self.levels]
        self.matches.append(self.write(reduce(DataFrame.unionByName, found)))
        self.levels.append((1, batch))

    def repeated(self) -> DataFrame:
        """Suffixes that stand at two or more places, in one batch or in different ones."""
        return reduce(DataFrame.unionByName, self.matches).distinct()


def _packed(text: Column) -> Column:
    """A text's UTF-8 bytes, compressed, as texts are moved twice."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=3).compress
        return pa.array([compress(t.encode()) for t in texts.to_pylist()], pa.binary())

    return pack(text)


def _context_rows(texts: DataFrame, length: int) -> DataFrame:
    """The bytes around each listed suffix, as far as the stretches that it anchors reach."""

    def rows(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            columns = [[] for _ in range(6)]
            for document, packed, places in zip(*(batch.column(i).to_pylist() for i in range(3))):
                text = unpack(packed)
                for p in places:
                    row = p["suffix"], p["n"], document, p["first"], p["last"], text[p["first"] : p["last"] + length]
                    for column, value in zip(columns, row):
                        column.append(value)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names=names)

    names = ["suffix", "n", "document", "first", "last", "bytes"]
    return texts.select("document", "packed", "places").mapInArrow(
        rows, "suffix long, n long, document long, first int, last int, bytes binary"
    )


def _stretches(batch: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, start and hash of every stretch in a batch of contexts."""
    first, last = (batch.column(name).to_numpy() for name in ("first", "last"))
    sizes = (last - first + 1).astype(np.int64)
    hashes, at = [], 0
    contexts = batch.column("bytes").to_pylist()
    while at < len(contexts):  # some thousand at a time, to keep the tables of powers small
        part = contexts[at : at + 4096]
        own = sizes[at : at + 4096]
        offsets = np.concatenate(([0], np.cumsum([len(c) for c in part])[:-1]))
        starts = np.arange(own.sum()) + np.repeat(offsets - np.concatenate(([0], np.cumsum(own)[:-1])), own)
        hashes.append(substring_hashes(prefix_sums(b"".join(part)), starts, starts + length))
        at += 4096
    starts = np.arange(sizes.sum()) + np.repeat(first - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
    return np.repeat(batch.column("document").to_numpy(), sizes), starts, np.concatenate(hashes).view(np.int64)


def _recurring_in_groups(contexts: DataFrame, length: int) -> DataFrame:
    """Runs of starts of repeated stretches, comparing the contexts of each suffix in one task."""

    def compare(contexts: pa.Table) -> pa.RecordBatch:
        document, start, stretch = _stretches(contexts.combine_chunks().to_batches()[0], length)
        _, group, times = np.unique(stretch, return_inverse=True, return_counts=True)
        document, start = document[times[group] > 1], start[times[group] > 1]
        new = np.concatenate(([True], (document[1:] != document[:-1]) | (start[1:] != start[:-1] + 1)))[: len(start)]
        ends = np.append(np.flatnonzero(new)[1:] - 1, len(start) - 1)[: new.sum()]
        return pa.RecordBatch.from_arrays(
            [pa.array(document[new]), pa.array(start[new].astype(np.int32)), pa.array(start[ends].astype(np.int32))],
            names=["document", "first", "last"],
        )

    def rows(batches):
        waiting = []
        for batch in batches:
            suffix = batch.column("suffix").to_numpy()
            if not len(suffix):
                continue
            cut = int(np.searchsorted(suffix, suffix[-1]))  # the last suffix may go on in the next batch
            if cut or (waiting and waiting[-1].column("suffix")[-1].as_py() != suffix[-1]):
                waiting.append(batch.slice(0, cut))
                yield compare(pa.Table.from_batches(waiting))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield compare(pa.Table.from_batches(waiting))

    return contexts.repartition("suffix").sortWithinPartitions("suffix").mapInArrow(rows, "document long, first int, last int")


def _recurring_across_tasks(contexts: DataFrame, length: int) -> DataFrame:
    """The same by grouping single stretches, for suffixes with too many contexts for one task."""

    def rows(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, _stretches(batch, length))), names=names)

    names = ["document", "first", "stretch"]
    stretches = contexts.mapInArrow(rows, "document long, first long, stretch long")
    recurring = stretches.groupBy("stretch").agg(F.count("*").alias("n")).where("n > 1")
    first = F.col("first").cast("int")
    return stretches.join(recurring, "stretch", "left_semi").select("document", first.alias("first"), first.alias("last"))


def _cut(length: int, packed: Column, ranges: Column) -> Column:
    """Bytes kept and runs removed, given the starts of repeated stretches."""

    @F.arrow_udf("kept binary, n_bytes long, removed array<array<int>>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        unpack = zstandard.ZstdDecompressor().decompress
        kept, sizes, removed = [], [], []
        for text, found in zip(texts.to_pylist(), starts.to_pylist()):
            data = np.frombuffer(unpack(text), dtype=np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int32)
            for r in found or ():
                change[r["first"]] += 1
                change[r["last"] + length] -= 1
            gone = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False])).astype(np.int8)))
            kept.append(data[~gone].tobytes())
            sizes.append(len(data))
            removed.append(edges.reshape(-1, 2).tolist())
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.list_(pa.list_(pa.int32())))],
            names=["kept", "n_bytes", "removed"],
        )

    return cut(packed, ranges)


def remove_repeated_text(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 200,
    batches: int = 3,
    group_limit: int = 50_000,
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere.

    "Elsewhere" is any other place in any text, the same one included; strings never cross
    texts and are judged on the input. Returns, for each input row, ``id_column``, ``kept``
    (the remaining bytes; a cut may fall inside a character), ``n_bytes`` and ``removed``
    (start and end of each run, in bytes). Null texts are empty. Repeated rows repeat each
    other's text, so all of them lose it.

    1. The texts' suffixes enter a :class:`SuffixIndex` in ``batches`` batches, which finds
       those that occur more than once.
    2. Where all bytes around such a suffix recur as well, every stretch there is repeated.
       Elsewhere, at the ends of passages, the stretches are compared one by one: in one task
       for each suffix, or spread over all tasks if a suffix has over ``group_limit`` contexts.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(F.col(id_column).alias("id"), text.alias("text"))
    texts = texts.withColumn("document", F.xxhash64("id", "text"))

    index = SuffixIndex(spark)
    for k in range(batches):
        index.add(_suffix_rows(texts.where(F.pmod("document", F.lit(batches)) == k), length).select("suffix"))
    shared = _suffix_rows(texts, length).join(index.repeated(), "suffix", "left_semi")
    # From here on a suffix only says which stretches to compare, so a short number will do.
    shared = index.write(shared.withColumn("suffix", F.xxhash64("suffix")))

    contexts = shared.groupBy("suffix", "context").agg(
        F.count("*").alias("times"), F.min(F.struct("document", "first", "last")).alias("place")
    )
    contexts = index.write(contexts)
    whole = shared.join(contexts.where("times > 1").select("context"), "context", "left_semi")

    # One place stands for all that share a context; a suffix with a single context needs no comparison.
    mixed = contexts.groupBy("suffix").agg(F.count("*").alias("n")).where("n > 1")
    compared = contexts.join(mixed, "suffix").select("suffix", "n", "place.*")
    compared = compared.groupBy("document").agg(F.collect_list(F.struct("suffix", "n", "first", "last")).alias("places"))
    packed = texts.select("id", "document", _packed(F.col("text")).alias("packed"))
    around = index.write(_context_rows(packed.join(compared, "document"), length))
    single = _recurring_in_groups(around.where(F.col("n") <= group_limit), length).unionByName(
        _recurring_across_tasks(around.where(F.col("n") > group_limit), length)
    )

    found = whole.select("document", "first", "last").unionByName(single)
    found = found.groupBy("document").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))
    cut = packed.join(found, "document", "left").select("id", _cut(length, F.col("packed"), F.col("ranges")).alias("cut"))
    return cut.select(F.col("id").alias(id_column), "cut.*")
