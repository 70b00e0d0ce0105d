"""Hashes of word sequences as numpy arrays, for operators that compare runs of words.

Words are split at ASCII white space. A run of k words is hashed as a polynomial of its words'
64-bit hashes, for all positions of a text at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from xxhash import xxh3_64_intdigest

_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """UTF-8 words of a text; with ``lower``, A-Z become a-z. A null text has none."""
    raw = (text or "").encode()
    return (raw.lower() if lower else raw).split()


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


@lru_cache(maxsize=64)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base`` to the powers 0, 1, ... and to 0, -1, ..., modulo 2**64."""
    def table(b: int) -> np.ndarray:
        out = np.full(size, b, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    return table(base), table(pow(base, -1, 1 << 64))


def hash_runs(hashes: np.ndarray, k: int, which: int = 0) -> np.ndarray:
    """Hash of the k items from each position on; ``which`` picks one of two independent functions."""
    n = len(hashes)
    if n < k:
        return np.empty(0, np.uint64)
    up, down = _powers(_BASES[which], 1 << (n - 1).bit_length() if n > 1 else 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[:n], dtype=np.uint64)])
    return (sums[k:] - sums[:-k]) * down[:n - k + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that their order is random."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of the ``width`` values from each position on."""
    span = 1
    while span * 2 <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    rest = width - span
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def text_chunks(batch: pa.RecordBatch, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices with about ``most_bytes`` of ``text`` each; one text is never split."""
    sizes = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch["text"]), 0).to_numpy())
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end
