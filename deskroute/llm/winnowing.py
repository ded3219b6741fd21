"""Document fingerprints by winnowing: few hashes, yet no long shared passage goes unseen."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskroute.llm.rolling import gram_hashes, prefix_sums, sliding_minimum

#: Bits that tell places apart when hashes are equal; enough for texts of 1 GB.
_PLACE_BITS = np.uint64(30)
_PLACE_MASK = np.uint64((1 << 30) - 1)


def winnow(text: str | None, gram: int = 12, window: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Selected hashes of a text and their places (byte offsets in UTF-8), in order.

    Of every ``window`` neighbouring runs of ``gram`` bytes the one with the smallest hash is
    kept, the rightmost of equal ones. Two texts that share ``gram + window - 1`` bytes or
    more therefore share a hash, and its places tell where. A text too short for one window
    is a single window; one shorter than ``gram`` bytes gives one hash of the whole. Null and
    empty texts give none.
    """
    data = (text or "").encode()
    if not data:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    hashes = gram_hashes(prefix_sums(data), min(gram, len(data)))
    # The place, counted down, stands below the hash: of equal hashes the rightmost is smallest.
    places = _PLACE_MASK - np.arange(len(hashes), dtype=np.uint64)
    keys = hashes & ~_PLACE_MASK | places
    smallest = sliding_minimum(keys, min(window, len(keys)))
    kept = smallest[np.concatenate(([True], smallest[1:] != smallest[:-1]))]
    at = (_PLACE_MASK - (kept & _PLACE_MASK)).astype(np.int64)
    return hashes[at], at


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How many of both texts' distinct selected hashes the other has too, as a share; 1 if neither has any."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 2 * shared / (len(a) + len(b)) if len(a) or len(b) else 1.0


def digest(hashes: np.ndarray, places: np.ndarray) -> str:
    """Hexadecimal digest of all selected hashes with their places."""
    return hashlib.sha256(hashes.astype("<u8").tobytes() + places.astype("<i8").tobytes()).hexdigest()


def fingerprint_column(text: Column, gram: int = 12, window: int = 16) -> Column:
    """Struct of ``hashes`` and ``places`` (see :func:`winnow`) for a text column."""

    @F.arrow_udf("hashes array<long>, places array<long>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = [winnow(t, gram, window) for t in texts.to_pylist()]
        kind = pa.list_(pa.int64())
        return pa.StructArray.from_arrays(
            [pa.array([h.view(np.int64) for h, _ in found], kind), pa.array([p for _, p in found], kind)],
            names=["hashes", "places"],
        )

    return fingerprint(text)


def compared_column(text: Column, *others: Column, gram: int = 12, window: int = 16) -> Column:
    """Fingerprint a text and compare it with others of its row.

    Array of structs, the first for ``text`` itself: ``fingerprint`` (a digest, equal for
    equal texts) and ``likeness`` to ``text``, from 0 to 1. Null texts count as empty.
    """

    @F.arrow_udf("array<struct<fingerprint: string, likeness: double>>")
    def compared(*columns: pa.Array) -> pa.Array:
        rows = []
        for texts in zip(*(column.to_pylist() for column in columns)):
            found = [winnow(t, gram, window) for t in texts]
            rows.append([{"fingerprint": digest(*f), "likeness": likeness(found[0][0], f[0])} for f in found])
        return pa.array(rows, pa.list_(pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64())])))

    return compared(text, *others)
