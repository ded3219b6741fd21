"""Counting quotient filters: exact counters for n-grams, small and sorted, so that filters merge.

An n-gram is a row of 64-bit word ids. An invertible permutation of the row spreads n-grams
evenly; the leading bits of its first column are the quotient, all other bits the remainder.
Quotients aren't stored: one bit vector tells how many remainders each of them has. As the whole
remainder is kept, nothing is lost, and the n-grams can be read back.
"""

from __future__ import annotations

import numpy as np

from deskroute.llm.rolling import mix

_WORD = 1 << 64


def _unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of :func:`deskroute.llm.rolling.mix`."""
    x = (x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))) * np.uint64(pow(0x94D049BB133111EB, -1, _WORD))
    x = (x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, _WORD))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def _rest(grams: np.ndarray) -> np.ndarray:
    """What the later columns add to the first one."""
    out = np.zeros(len(grams), dtype=np.uint64)
    for column in range(1, grams.shape[1]):
        out = mix(out + grams[:, column] + np.uint64(column))
    return out


def permute(grams: np.ndarray) -> np.ndarray:
    """Replace the first column of (rows, words) by one that depends on every word of its row."""
    return np.column_stack([mix(grams[:, 0] ^ _rest(grams)), grams[:, 1:]])


def restore(permuted: np.ndarray) -> np.ndarray:
    return np.column_stack([_unmix(permuted[:, 0]) ^ _rest(permuted), permuted[:, 1:]])


def add_up(permuted: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct permuted n-grams in order, with the sums of their counts."""
    if not len(permuted):
        return permuted, counts
    order = np.argsort(permuted[:, 0], kind="stable")
    rows = permuted[order]
    same_first = rows[1:, 0] == rows[:-1, 0]
    if (same_first & (rows[1:] != rows[:-1]).any(axis=1)).any():
        # Different n-grams with the same first column: only a full sort brings equal ones together.
        order = np.lexsort(permuted.T[::-1])
        rows = permuted[order]
    starts = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]).any(axis=1)]))
    return rows[starts], np.add.reduceat(counts[order], starts)


def pack(permuted: np.ndarray, counts: np.ndarray, skip_bits: int) -> bytes:
    """A filter of distinct permuted n-grams in order that share their first ``skip_bits`` bits.

    Holds in turn: sizes; in unary, the number of remainders of each quotient; the remainders,
    in whole bytes; the later columns; and the counters, of one byte or, from 255 on, of nine.
    """
    n, width = permuted.shape
    bits = max(n - 1, 1).bit_length()
    quotients = (permuted[:, 0] << np.uint64(skip_bits)) >> np.uint64(64 - bits)
    runs = np.zeros(n + (1 << bits), dtype=np.uint8)
    runs[quotients.astype(np.int64) + np.arange(n)] = 1
    size = (64 - skip_bits - bits + 7) // 8
    remainders = permuted[:, 0].astype("<u8").view(np.uint8).reshape(n, 8)[:, :size]
    large = counts >= 255
    return b"".join(
        (
            np.array([n, width, bits, skip_bits], dtype="<u4").tobytes(),
            np.packbits(runs).tobytes(),
            remainders.tobytes(),
            permuted[:, 1:].astype("<u8").tobytes(),
            np.where(large, 255, counts).astype(np.uint8).tobytes(),
            counts[large].astype("<i8").tobytes(),
        )
    )


def unpack(data: bytes, prefix: int) -> tuple[np.ndarray, np.ndarray]:
    """The permuted n-grams and counts of a filter whose n-grams all begin with the bits ``prefix``."""
    n, width, bits, skip_bits = (int(x) for x in np.frombuffer(data, "<u4", 4))
    at = 16

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(data, kind, count, at)
        at += part.nbytes
        return part

    runs = np.unpackbits(take("u1", (n + (1 << bits) + 7) // 8), count=n + (1 << bits))
    quotients = (np.flatnonzero(runs) - np.arange(n)).astype(np.uint64)
    size = (64 - skip_bits - bits + 7) // 8
    low = np.zeros((n, 8), dtype=np.uint8)
    low[:, :size] = take("u1", n * size).reshape(n, size)
    keep = np.uint64((1 << (64 - skip_bits - bits)) - 1)
    first = (low.view("<u8").reshape(n) & keep) | (quotients << np.uint64(64 - skip_bits - bits))
    if skip_bits:
        first |= np.uint64(prefix << (64 - skip_bits))
    permuted = np.column_stack([first, take("<u8", n * (width - 1)).reshape(n, width - 1)])
    counts = take("u1", n).astype(np.int64)
    large = counts == 255
    counts[large] = take("<i8", int(large.sum()))
    return permuted, counts


def by_prefix(permuted: np.ndarray, counts: np.ndarray, prefix_bits: int) -> list[tuple[int, bytes]]:
    """Cut sorted n-grams into filters by their first bits: (prefix, filter) pairs."""
    prefixes = permuted[:, 0] >> np.uint64(64 - prefix_bits)
    starts = np.flatnonzero(np.concatenate([[True], prefixes[1:] != prefixes[:-1]])) if len(permuted) else []
    ends = [*starts[1:], len(permuted)]
    return [(int(prefixes[a]), pack(permuted[a:b], counts[a:b], prefix_bits)) for a, b in zip(starts, ends)]


def merge(prefix: int, filters: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of several filters with one prefix, each once with its total count."""
    parts = [unpack(data, prefix) for data in filters]
    permuted, counts = add_up(np.concatenate([p for p, _ in parts]), np.concatenate([c for _, c in parts]))
    return restore(permuted), counts
