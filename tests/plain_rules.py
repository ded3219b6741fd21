"""Plain-Python statements of the text and hashing rules, used to check the Spark jobs."""

import re

SEPARATORS = re.compile(r"[ \t\n\x0b\f\r]")


def java_split(text: str, pattern: re.Pattern | str) -> list[str]:
    """Split like Java's String.split: no match keeps the text; trailing empties drop."""
    rx = pattern if isinstance(pattern, re.Pattern) else re.compile(re.escape(pattern))
    if not rx.search(text):
        return [text]
    parts = rx.split(text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def normalize(text):
    s = (text or "").lower()
    s = s.replace('"', " ").replace("<br />", " ")
    s = re.sub(r"[^a-z0-9 ]", " ", s)
    s = re.sub(r"[0-9]", " ", s)
    s = re.sub(r" [a-z] ", " ", s)
    s = re.sub(r" +", " ", s)
    return s.strip(" ")


def remove_stopwords(text, stopwords) -> str:
    stops = set(stopwords)
    return " ".join(p for p in java_split(text or "", " ") if p not in stops)


def clean(text, stopwords) -> str:
    return remove_stopwords(normalize(text), stopwords)


def tokenize(text) -> list[str]:
    return java_split((text or "").lower(), SEPARATORS)


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    h = seed
    blocks = len(data) // 4
    for i in range(blocks):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    tail = data[4 * blocks :]
    if tail:
        k = int.from_bytes(tail, "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def bucket(term: str, n: int = 10_000) -> int:
    return murmur3_32(term.encode("utf-8")) % n
