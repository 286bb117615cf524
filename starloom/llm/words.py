"""Words, n-grams and their 64-bit hashes, for code that runs inside tasks.

A word is a run of bytes other than the six ASCII white-space characters, so
words are the same whatever the language. Hashes are fixed (no per-process
seed): a task that runs again on another executor gives the same values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of each value over all 64 (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of n consecutive words, by its start; empty if
    there are fewer words."""
    count = len(hashes) - n + 1
    if count <= 0:
        return hashes[:0]
    total = hashes[:count].copy()
    for k in range(1, n):
        total *= _STEP
        total += hashes[k : k + count]
    return mix(total)


def text_values(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of an Arrow column as UTF-8, one at a time."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py()


def pack_keys(keys: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each 64-bit key."""
    return keys.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpack_keys(packed: bytes, width: int) -> np.ndarray:
    raw = np.frombuffer(packed, np.uint8).reshape(-1, width)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, :width] = raw
    return wide.view("<u8").ravel()
