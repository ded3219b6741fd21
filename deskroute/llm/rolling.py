"""64-bit hashes of many substrings of one byte string at once, with numpy.

A prefix sum of byte codes times powers of an odd base gives the hash of any substring in
constant time, because an odd base has an inverse modulo 2**64. The result only depends on
the substring's bytes, not on where it stands.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)


class _Powers:
    """Powers of the base and of its inverse, grown to the longest text seen so far."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = max(n, 2 * len(self.up), 1 << 14)
            self.up, self.down = self._of(_BASE, size), self._of(_INVERSE, size)

    @staticmethod
    def _of(base: int, size: int) -> np.ndarray:
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors)


_powers = _Powers()


def prefix_sums(data: bytes) -> np.ndarray:
    """Sums from which :func:`substring_hashes` reads the hash of any substring of ``data``."""
    n = len(data)
    _powers.reach(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[np.frombuffer(data, dtype=np.uint8)] * _powers.up[:n], out=sums[1:])
    return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``data[start:end]`` for each pair, as unsigned 64-bit numbers."""
    return mix((sums[ends] - sums[starts]) * _powers.down[starts] + (ends - starts).astype(np.uint64) * _GOLDEN)


def gram_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hash of every substring of ``size`` bytes, in order of its start."""
    n = len(sums) - size
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    return mix((sums[size:] - sums[:n]) * _powers.down[:n] + np.full(1, size, dtype=np.uint64) * _GOLDEN)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values, by doubling the width covered."""
    covered, out = 1, values
    while covered < width:
        step = min(covered, width - covered)
        out = np.minimum(out[:-step], out[step:])
        covered += step
    return out
