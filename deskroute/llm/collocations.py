"""Phrases whose words stand together far more often than their parts' frequencies explain.

Phrases are counted length by length. A phrase can only be frequent if both phrases inside it
that are one word shorter are, so each pass counts only what the last one left. Every task counts
into quotient filters, which Spark merges by their first bits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskroute.llm import quotient_filter
from deskroute.llm.rolling import mix
from deskroute.session import run_dir

UNKNOWN_LANGUAGE = "und"
#: Stands for every sign that ends a piece; it can't be part of a word.
BREAK = b"."
_SIGNS = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 9
)
#: Frequent phrases are remembered in a bitmap of this fixed size (8 MB). A full bitmap only lets
#: more phrases be counted than need be.
PLACE_BITS = 26
#: A task turns its counts into filters when it holds so many words or phrases.
HELD = 1 << 20


def words_and_breaks(text: str | None) -> list[bytes]:
    """The words of a text with A to Z lower-cased, and a ``BREAK`` wherever a piece ends."""
    return (text or "").encode().translate(_SIGNS).replace(BREAK, b" . ").split()


def word_id(language: str, word: bytes, seed: int) -> int:
    return xxhash.xxh64_intdigest(language.encode() + b"\0" + word, seed) or 1


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64), pa.int64())


def _places(ids: np.ndarray) -> np.ndarray:
    return (ids >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def count_words(documents: DataFrame, seed: int) -> DataFrame:
    """(lang, word, id, place, n) for every word of a table (``lang``, ``text``)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def rows() -> pa.RecordBatch:
            found = [(lang, word, n) for lang, words in counts.items() for word, n in words.items()]
            ids = np.array([word_id(lang, word, seed) for lang, word, _ in found], dtype=np.uint64)
            columns = [
                pa.array([lang for lang, _, _ in found], pa.string()),
                pa.array([word for _, word, _ in found], pa.binary()),
                _signed(ids),
                pa.array(_places(mix(ids)), pa.int64()),
                pa.array([n for _, _, n in found], pa.int64()),
            ]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["lang", "word", "id", "place", "n"])

        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                    counts.setdefault(lang, Counter()).update(words_and_breaks(text))
                for words in counts.values():
                    words.pop(BREAK, None)
                if sum(map(len, counts.values())) >= HELD // 4:
                    yield rows()
        yield rows()

    each = documents.mapInArrow(counted, "lang string, word binary, id long, place long, n long")
    return each.groupBy("lang", F.col("word").cast("string").alias("word"), "id", "place").agg(F.sum("n").alias("n"))


def _bitmap(frequent: DataFrame):
    """The places of frequent words or phrases as bits, shared with all tasks. Its size is fixed."""
    number = F.col("place") + 1
    rows = frequent.groupBy(F.bitmap_bucket_number(number).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")
    )
    bitmap = np.zeros(1 << (PLACE_BITS - 3), dtype=np.uint8)
    for row in rows.collect():
        start = (row["part"] - 1) * len(row["bits"])
        bitmap[start : start + len(row["bits"])] = np.frombuffer(bytes(row["bits"]), dtype=np.uint8)
    return frequent.sparkSession.sparkContext.broadcast(bitmap)


def _is_set(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


class _FrequentIds(dict):
    """Ids of one language's frequent words, 0 for others, of all words met so far."""

    def __init__(self, language: str, seed: int, bitmap: np.ndarray) -> None:
        super().__init__({BREAK: 0})
        self.language, self.seed, self.bitmap = language, seed, bitmap

    def meet(self, words: set[bytes]) -> None:
        """Look up new words, all at once: most words of a corpus are rare, and so are often new."""
        new = [word for word in words if word not in self]
        ids = np.array([word_id(self.language, word, self.seed) for word in new], dtype=np.uint64)
        frequent = _is_set(self.bitmap, _places(mix(ids)))
        self.update(zip(new, np.where(frequent, ids, np.uint64(0)).tolist()))


def encode_frequent_words(documents: DataFrame, frequent: DataFrame, seed: int) -> DataFrame:
    """Each text as ``ids`` of its frequent words, with a 0 wherever two aren't neighbours."""
    shared = _bitmap(frequent)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, _FrequentIds] = {}
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, out = batch.slice(at, 256), []
                texts = list(zip(part["lang"].to_pylist(), map(words_and_breaks, part["text"].to_pylist())))
                met: dict[str, set[bytes]] = {}
                for lang, words in texts:
                    met.setdefault(lang, set()).update(words)
                for lang, words in met.items():
                    ids = known.get(lang) or known.setdefault(lang, _FrequentIds(lang, seed, shared.value))
                    ids.meet(words)
                for lang, words in texts:
                    line = np.zeros(len(words) + 2, dtype=np.uint64)
                    line[1:-1] = np.fromiter(map(known[lang].__getitem__, words), np.uint64, len(words))
                    # A word between two zeros is in no phrase; of several zeros one is enough.
                    line[1:-1][(line[:-2] == 0) & (line[2:] == 0)] = 0
                    out.append(line[1:][(line[1:] != 0) | (line[:-1] != 0)])
                lengths = np.cumsum([0, *map(len, out)])
                lists = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), _signed(np.concatenate(out)))
                yield pa.RecordBatch.from_arrays([lists], ["ids"])
                if sum(map(len, known.values())) >= HELD // 2:
                    known.clear()

    return documents.mapInArrow(encoded, "ids array<long>").where(F.size("ids") > 0)


def count_phrases(texts: DataFrame, size: int, shorter: DataFrame, prefix_bits: int) -> DataFrame:
    """(ids, place, n) for phrases of ``size`` words in which both phrases one word shorter are frequent."""
    shared = _bitmap(shorter)

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            found = np.concatenate(held) if held else np.empty((0, size), dtype=np.uint64)
            held.clear()
            distinct = quotient_filter.add_up(found, np.ones(len(found), dtype=np.int64))
            pairs = quotient_filter.by_prefix(*distinct, prefix_bits)
            return pa.RecordBatch.from_arrays(
                [pa.array([p for p, _ in pairs], pa.int32()), pa.array([f for _, f in pairs], pa.binary())], ["prefix", "filter"]
            )

        for batch in batches:
            for at in range(0, len(batch), 512):
                ids = batch["ids"].slice(at, 512).flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                if len(ids) < size:
                    continue
                grams = np.lib.stride_tricks.sliding_window_view(ids, size)
                grams = grams[(grams != 0).all(axis=1)]
                if size > 2:  # words are known to be frequent already
                    first, last = (quotient_filter.permute(part)[:, 0] for part in (grams[:, :-1], grams[:, 1:]))
                    grams = grams[_is_set(shared.value, _places(first)) & _is_set(shared.value, _places(last))]
                held.append(quotient_filter.permute(grams))
                if sum(map(len, held)) >= HELD:
                    yield rows()
        yield rows()

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        grams, counts = quotient_filter.merge(key[0].as_py(), table["filter"].to_pylist())
        places = _places(quotient_filter.permute(grams)[:, 0])
        offsets = pa.array(np.arange(len(grams) + 1) * size, pa.int32())
        lists = pa.ListArray.from_arrays(offsets, _signed(np.ascontiguousarray(grams).reshape(-1)))
        return pa.Table.from_arrays([lists, pa.array(places, pa.int64()), pa.array(counts, pa.int64())], ["ids", "place", "n"])

    parts = texts.mapInArrow(filters, "prefix int, filter binary")
    return parts.groupBy("prefix").applyInArrow(merged, "ids array<long>, place long, n long")


def frequent_phrases(documents: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words (lang, word, id, n), phrases of 2 to ``longest`` words (ids, n), both with n >= ``least``, and (lang, words)."""
    spark, folder = documents.sparkSession, run_dir(documents.sparkSession, "collocations")
    docs = documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    for seed in count():
        count_words(docs, seed).write.parquet(f"{folder}/words-{seed}")
        every = spark.read.parquet(f"{folder}/words-{seed}")
        # Two words with one id would be counted as one; another seed tells them apart.
        alike = every.groupBy("id").agg(F.count("*").alias("words"), F.max("n").alias("n")).where((F.col("words") > 1) & (F.col("n") >= least))
        if alike.isEmpty():
            break
    totals = every.groupBy("lang").agg(F.sum("n").alias("words"))
    words = every.where(F.col("n") >= least)
    encode_frequent_words(docs, words, seed).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    # Enough ranges of n-grams that each one's counts fit into a task.
    in_all = totals.agg(F.sum("words")).first()[0] or 0
    prefix_bits = max(6, (in_all >> 20).bit_length())
    shorter, phrases = words, []
    for size in range(2, longest + 1):
        found = count_phrases(texts, size, shorter, prefix_bits).where(F.col("n") >= least)
        found.write.parquet(f"{folder}/phrases-{size}")
        shorter = spark.read.parquet(f"{folder}/phrases-{size}")
        phrases.append(shorter.select("ids", "n"))
    every_phrase = phrases[0]
    for more in phrases[1:]:
        every_phrase = every_phrase.unionByName(more)
    return words.select("lang", "word", "id", "n"), every_phrase, totals


def collocations(documents: DataFrame, longest: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much they exceed chance.

    Texts (columns ``lang`` and ``text``) are cut at ``.,;:!?`` and line ends, then into words at
    blanks and tabs, with A to Z lower-cased. A phrase has 2 to ``longest`` words and occurs
    ``least`` times or more, overlaps included. Its score is 1000 times its count over the count
    expected from two parts, for the cut where that is lowest (the first such cut). A phrase is
    left out if a longer one that holds it is as frequent.

    Returns ``lang``, ``rank``, ``phrase``, ``count``, ``first_count`` and ``rest_count`` (of the
    two parts), ``words`` (of the language) and ``score``. A null ``lang`` is ``und``; null and
    empty texts have no words; repeated rows count each time; other columns are ignored.
    """
    words, phrases, totals = frequent_phrases(documents, longest, least)
    known = phrases.unionByName(words.select(F.array("id").alias("ids"), "n"))
    size = F.size("ids")

    inside = phrases.where(size > 2).select(F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)"))).alias("ids"), "n")
    longer = inside.groupBy("ids").agg(F.max("n").alias("longer"))
    kept = phrases.join(longer, "ids", "left").where(F.col("longer").isNull() | (F.col("longer") < F.col("n"))).drop("longer")

    # The words of each phrase, and with them its language.
    spelled = (
        kept.select("ids", "n", F.posexplode("ids").alias("at", "id"))
        .join(words.select("id", "lang", "word"), "id")
        .groupBy("ids", "n", "lang")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    )
    cuts = spelled.join(totals, "lang").withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumn("first", F.expr("slice(ids, 1, cut)")).withColumn("rest", F.expr("slice(ids, cut + 1, size(ids) - cut)"))
    counted = cuts.join(known.select(F.col("ids").alias("first"), F.col("n").alias("first_count")), "first").join(
        known.select(F.col("ids").alias("rest"), F.col("n").alias("rest_count")), "rest"
    )
    exact = lambda column: F.col(column).cast("decimal(17,0)")
    score = F.call_function("div", exact("n") * 1000 * exact("words"), exact("first_count") * exact("rest_count"))
    lowest = F.min(F.struct("score", "cut", "first_count", "rest_count")).alias("best")
    scored = counted.withColumn("score", score).groupBy("lang", "phrase", "n", "words").agg(lowest).select("*", "best.*")

    # First within parts of each language, so that no task has to sort all its phrases.
    order = (F.col("score").desc(), F.col("n").desc(), F.col("phrase"))
    part = F.pmod(F.xxhash64("phrase"), F.lit(256)).alias("part")
    for group in (("lang", part), ("lang",)):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        scored = scored.withColumn("rank", rank).where(F.col("rank") <= top)
    return scored.select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("count"), "first_count", "rest_count", "words", "score"
    )
