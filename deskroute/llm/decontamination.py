"""Find benchmark passages in documents by Wu-Manber search over words."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskroute.llm.slices import in_slices

#: 0-9, a-z and all bytes from 128 on make words; A-Z are lower-cased, the rest separates.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
#: Words in the blocks that the shift tables are keyed by.
BLOCK = 3
#: Benchmark text searched for at a time; a larger benchmark takes more passes.
SLICE_BYTES = 32 << 20


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


class WuManber:
    """Search for many word sequences of one length at once.

    The table of shifts tells, for the block of words that ends at a position, how far the
    search may jump without missing a sequence; most blocks occur in none and allow the
    longest jump. Where a block ends some sequence, the sequences of its bucket are compared
    with the words themselves.
    """

    def __init__(self, patterns: Iterable[tuple[bytes, ...]], length: int) -> None:
        self.length, self.block = length, min(BLOCK, length)
        self.jump = length - self.block + 1
        self.shifts: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], set[tuple[bytes, ...]]] = {}
        for pattern in patterns:
            for end in range(self.block, length + 1):
                part = pattern[end - self.block : end]
                self.shifts[part] = min(self.shifts.get(part, self.jump), length - end)
            self.buckets.setdefault(pattern[-self.block :], set()).add(pattern)

    def find(self, text: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """Start and pattern of every occurrence, overlapping ones included, in order."""
        shift_of, jump, block, length = self.shifts.get, self.jump, self.block, self.length
        end, n = length, len(text)
        while end <= n:
            part = tuple(text[end - block : end])
            shift = shift_of(part, jump)
            if shift:
                end += shift
                continue
            found = tuple(text[end - length : end])
            if found in self.buckets[part]:
                yield end - length, found
            end += 1


class BenchmarkSearch:
    """All windows of a set of benchmark items, with the items that each occurs in."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int) -> None:
        self.owners: dict[tuple[bytes, ...], set] = {}
        for item, text in items:
            w = words(text)
            for at in range(max(1, len(w) - window + 1) if w else 0):
                self.owners.setdefault(tuple(w[at : at + window]), set()).add(item)
        self.searches = [
            WuManber((p for p in self.owners if len(p) == length), length)
            for length in sorted({len(p) for p in self.owners})
        ]

    def scan(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Disjoint word spans covered by windows, in order, and the items they belong to."""
        found, items = [], set()
        for search in self.searches:
            for start, pattern in search.find(text):
                found.append((start, start + search.length))
                items |= self.owners[pattern]
        spans: list[tuple[int, int]] = []
        for start, end in sorted(found):
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
            else:
                spans.append((start, end))
        return spans, items


def _scanned(documents: DataFrame, search: BenchmarkSearch) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(search)
    fields = [("id", None), ("n_words", pa.int64()), ("spans", pa.list_(pa.list_(pa.int64()))), ("items", pa.list_(pa.string()))]

    def scan(batches):
        for batch in batches:
            columns = [[], [], []]
            for text in in_slices(batch.column(1)):
                w = words(text)
                spans, items = shared.value.scan(w)
                for column, value in zip(columns, (len(w), spans, sorted(items))):
                    column.append(value)
            arrays = [batch.column(0), *(pa.array(c, t) for c, (_, t) in zip(columns, fields[1:]))]
            yield pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])

    kind = documents.schema[0].dataType.simpleString()
    return documents.mapInArrow(scan, f"id {kind}, n_words long, spans array<array<long>>, items array<string>")


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive benchmark words in every document.

    An item with fewer words, but not none, is searched for as a whole. Returns
    ``id_column``, ``n_words``, ``n_hit`` (words inside any occurrence) and ``items`` (the
    ids of the items found, as sorted strings), one row for each distinct id: repeated rows
    of one id count once. A null text has no words; items with a null id are ignored, and
    an empty benchmark leaves every document clean.

    The benchmark is cut into slices of at most about ``slice_bytes`` of text by a hash of
    item id and text. One slice at a time is gathered and sent to all executors, so the
    memory this takes doesn't grow with the benchmark; documents are scanned once a slice.
    """
    docs = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    items = items.where("item is not null and text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, math.ceil(total / slice_bytes))
    part = F.pmod(F.xxhash64("item", "text"), F.lit(slices))
    scans = [
        _scanned(docs, BenchmarkSearch(((r.item, r.text) for r in items.where(part == k).toLocalIterator()), window))
        for k in range(slices)
    ]
    covered = F.flatten(F.transform(F.flatten(F.collect_list("spans")), lambda s: F.sequence(s[0], s[1] - 1)))
    return (
        reduce(DataFrame.unionAll, scans)
        .groupBy("id")
        .agg(
            F.max("n_words").alias("n_words"),
            F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
        .withColumnRenamed("id", id_column)
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Keep the documents that hold no window of any benchmark item in their ``text``.

    Whether a document goes depends on its text alone, so ids may be null or repeated. Null
    and empty texts stay.
    """
    texts = documents.select(F.sha2("text", 256).alias("digest"), "text").where("text is not null")
    found = benchmark_overlap(texts, benchmark, window, id_column="digest").where("n_hit > 0").select("digest")
    rows = documents.select(F.struct("*").alias("row"))
    return rows.join(found, F.sha2("row.text", 256) == F.col("digest"), "left_anti").select("row.*")
