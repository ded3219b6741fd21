"""Byte-pair encoding of whole texts, split first where no vocabulary token can cross.

Reads tokenizer files of the ``tokenizers`` library whose model is a byte-level BPE with an
end-of-word suffix, lower-casing and dropping white space, and gives the same ids.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Words whose ids a worker keeps; when full, it starts over.
CACHED_PARTS = 1 << 18
#: Texts encoded at a time, which bounds the memory for results.
TEXTS_AT_A_TIME = 256
_NO_MERGE = 1 << 62
_SPACES = regex.compile(r"\s+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    kept = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in kept else chr(next(others)) for b in range(256)]


class FragmentEncoder:
    """Encodes and decodes texts with the vocabulary and merges of one tokenizer file."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model.get("end_of_word_suffix") or ""
        vocabulary: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = {
            # One number for rank and merged token, which sorts by rank.
            (vocabulary[a], vocabulary[b]): rank << 32 | vocabulary[a + b] for rank, (a, b) in enumerate(merges)
        }
        characters = byte_characters()
        self.inner = [vocabulary[c] for c in characters]
        self.last = [vocabulary[c + self.end] for c in characters]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        named = {i: t for t, i in (vocabulary | self.special).items()}
        self.tokens = [named.get(i, "") for i in range(max(named) + 1)]
        self.special_pattern = (
            regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
            if self.special
            else None
        )
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split).findall

        # Byte pairs that stand inside some token; every other pair is a certain cut.
        codes = {c: b for b, c in enumerate(characters)}
        self.joined: set[tuple[int, int]] = set()
        for token in vocabulary:
            inside = [codes[c] for c in (token[: -len(self.end)] if self.end and token.endswith(self.end) else token)]
            self.joined.update(zip(inside, inside[1:]))
        self.known: dict[str, bytes] = {}

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to a fragment's symbols: best rank first, leftmost among equals."""
        if len(ids) > 64:
            return self._merge_long(ids)
        merge_of = self.merges.get
        ranks = [merge_of(pair, _NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != _NO_MERGE:
            at = ranks.index(best)
            ids[at : at + 2] = (best & 0xFFFFFFFF,)
            del ranks[at]
            if at:
                ranks[at - 1] = merge_of((ids[at - 1], ids[at]), _NO_MERGE)
            if at < len(ranks):
                ranks[at] = merge_of((ids[at], ids[at + 1]), _NO_MERGE)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of possible merges, whose time hardly grows with the length."""
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))
        queue = [(self.merges[pair], at, pair) for at, pair in enumerate(zip(ids, ids[1:])) if pair in self.merges]
        heapq.heapify(queue)
        while queue:
            best, at, pair = heapq.heappop(queue)
            right = after[at]
            if right < 0 or (ids[at], ids[right]) != pair:
                continue  # one of the two has been merged meanwhile
            ids[at], ids[right] = best & 0xFFFFFFFF, -1
            after[at] = after[right]
            if after[right] >= 0:
                before[after[right]] = at
            after[right] = -1
            for left in (before[at], at):
                if left >= 0 and after[left] >= 0 and (pair := (ids[left], ids[after[left]])) in self.merges:
                    heapq.heappush(queue, (self.merges[pair], left, pair))
        return [i for i in ids if i >= 0]

    def word_ids(self, word: str) -> list[int]:
        """Ids of one word: cut at every forced boundary, encode each fragment, join the ids."""
        data = word.encode()
        symbols = [self.inner[b] for b in data]
        symbols[-1] = self.last[data[-1]]
        ids, start = [], 0
        for cut, pair in enumerate(zip(data, data[1:]), 1):
            if pair not in self.joined:
                ids += self.merge(symbols[start:cut])
                start = cut
        return ids + self.merge(symbols[start:])

    def _packed(self, part: str) -> bytes:
        """Packed ids of a run of characters without white space, kept for the next time if short."""
        packed = np.array([i for word in self.words(part) for i in self.word_ids(word)], dtype="<u4").tobytes()
        if len(part) < 64:
            if len(self.known) >= CACHED_PARTS:
                self.known.clear()
            self.known[part] = packed
        return packed

    def _plain(self, text: str) -> bytes:
        # Lower-casing goes letter by letter: a capital sigma at a word's end isn't special.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        known = self.known.get
        return b"".join([known(part) or self._packed(part) for part in _SPACES.split(text)])

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; null counts as empty. Special tokens' strings are kept whole."""
        text = text or ""
        if self.special_pattern and self.special_pattern.search(text):
            parts = [
                np.uint32(self.special[part]).tobytes() if part in self.special else self._plain(part)
                for part in self.special_pattern.split(text)
            ]
            return np.frombuffer(b"".join(parts), dtype="<u4")
        return np.frombuffer(self._plain(text), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The ids' tokens with one space between, which is how such files without a decoder decode."""
        return " ".join([self.tokens[i] for i in ids.tolist()])


@lru_cache(maxsize=2)
def _encoder(file_name: str) -> FragmentEncoder:
    with open(SparkFiles.get(file_name), encoding="utf-8") as file:
        return FragmentEncoder(file.read())


def encode_texts(texts: DataFrame, tokenizer_path: str, text_column: str = "text") -> DataFrame:
    """Encode every text of a table, and decode it again.

    Returns the other columns with ``ids`` (packed, 4 little-endian bytes each), ``n_tokens``
    and ``decoded`` in place of ``text_column``; columns that have these names are replaced.
    Null texts are empty and have no ids; every row stays. Spark hands the tokenizer file to
    every executor, which reads it once for all its tasks.
    """
    texts.sparkSession.sparkContext.addFile(tokenizer_path)
    file_name = tokenizer_path.rsplit("/", 1)[-1]
    made = {"ids": "binary", "n_tokens": "long", "decoded": "string"}
    kept = [field for field in texts.schema if field.name not in (text_column, *made)]

    def encode(batches):
        encoder = _encoder(file_name)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_A_TIME):
                part = batch.slice(at, TEXTS_AT_A_TIME)
                ids = [encoder.encode(t) for t in part.column(len(kept)).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns[: len(kept)],
                        pa.array([i.tobytes() for i in ids], pa.binary()),
                        pa.array([len(i) for i in ids], pa.int64()),
                        pa.array([encoder.decode(i) for i in ids], pa.string()),
                    ],
                    names=[*(field.name for field in kept), *made],
                )

    schema = StructType(list(kept))
    for name, kind in made.items():
        schema = schema.add(name, kind)
    return texts.select(*(F.col(f"`{field.name}`") for field in kept), text_column).mapInArrow(encode, schema)
