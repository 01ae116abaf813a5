"""Words and shingles of a batch of texts as flat NumPy arrays.

Python workers receive texts as Arrow columns.  Splitting them word by word in a
Python loop costs more than everything that follows, so this module works on the
UTF-8 bytes of many texts at once: one array holds a 64-bit hash per word, and an
offsets array says which words belong to which text.

A word is a maximal run of bytes outside a set of ASCII separators, which makes every
byte of a non-ASCII letter a word byte.  A-Z are lower-cased, other letters are kept.

Hashes are polynomial sums modulo 2**64 over random byte values, finished by a mixing
step.  Two different words share a hash with probability about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes that end a word: space and the control characters tab to carriage return.
WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
#: All ASCII characters that are neither letters nor digits (texts are lower-cased first).
NON_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_SLICE_BYTES = 1 << 20
_RANDOM = np.random.Generator(np.random.PCG64(20011))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_VALUES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection, so it adds no collisions."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    h ^= h >> np.uint64(32)
    return h


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << max(20, int(n).bit_length())
    if size not in _powers:
        _powers.clear()
        base = np.full(size, _BASE, dtype=np.uint64)
        inverse = np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
        base[0] = inverse[0] = 1
        _powers[size] = np.multiply.accumulate(base), np.multiply.accumulate(inverse)
    return _powers[size]


@dataclass
class Words:
    """Words of consecutive texts.

    ``hashes[offsets[i]:offsets[i + 1]]`` are the words of text ``i``; ``starts`` and
    ``ends`` are their byte positions in ``data``, the lower-cased texts joined by spaces.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: bytes

    def data_bytes(self) -> np.ndarray:
        return np.frombuffer(self.data, dtype=np.uint8)

    def __len__(self) -> int:
        return len(self.offsets) - 1


def split(texts: list[bytes], separators: bytes, lower: bool = True) -> Words:
    """Split UTF-8 texts into hashed words."""
    data = b" ".join(texts) + b" "
    if lower:
        data = data.translate(_LOWER)
    is_word = np.frombuffer(data.translate(bytes(b not in separators for b in range(256))), dtype=np.bool_)
    edges = np.flatnonzero(is_word[1:] != is_word[:-1]) + 1
    if is_word[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    text_starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=text_starts[1:])
    offsets = np.searchsorted(starts, text_starts)
    power, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[np.frombuffer(data, dtype=np.uint8)] * power[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return Words(hashes, offsets, starts, ends, data)


def slices(column: pa.Array, slice_bytes: int = _SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a text column into runs of about ``slice_bytes``; NULL becomes an empty text.

    Yields the position of the first text and the texts.  Working on short runs keeps the
    memory of a Python worker independent of the size of Arrow batches.
    """
    first, size, run = 0, 0, []
    for i, text in enumerate(column.cast(pa.large_binary())):
        value = text.as_py() or b""
        run.append(value)
        size += len(value)
        if size >= slice_bytes:
            yield first, run
            first, size, run = i + 1, 0, []
    if run:
        yield first, run


def word_bytes(split_: Words, which: np.ndarray) -> pa.Array:
    """The chosen words as an Arrow column of bytes."""
    size = split_.ends[which] - split_.starts[which]
    ends = np.cumsum(size)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(split_.starts[which] - (ends - size), size)
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(split_.data_bytes()[at])])


def tally(counts: Iterator[tuple[np.ndarray, np.ndarray, pa.Array]],
          most: int = 1_500_000) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Merge counts of words (hashes, counts, bytes) over a task, in parts of about ``most`` words at most."""
    held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []
    waiting = 0

    def merged() -> tuple[np.ndarray, np.ndarray, pa.Array]:
        found, first, where = np.unique(np.concatenate([h[0] for h in held]), return_index=True, return_inverse=True)
        n = np.bincount(where, weights=np.concatenate([h[1] for h in held]), minlength=len(found))
        return found, n.astype(np.int64), pa.concat_arrays([h[2] for h in held]).take(pa.array(first))

    for part in counts:
        held.append(part)
        waiting += len(part[0])
        if waiting > most:
            held = [merged()]
            waiting = len(held[0][0])
            if waiting > most // 2:
                yield held[0]
                held, waiting = [], 0
    if held:
        yield merged()


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` consecutive words from each position (shorter by length - 1)."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.full(n, length, dtype=np.uint64)
    for j in range(length):
        total += hashes[j : j + n] * _PLACE_VALUES[j]
    return mix(total)


def distinct_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct ``size``-word shingles of every text, and their offsets.

    A text of fewer words, but not none, has its whole sequence as its only shingle.
    """
    hashed = runs(words.hashes, size)
    short = {n: runs(words.hashes, n) for n in range(1, size)}
    found: list[np.ndarray] = []
    offsets = np.zeros(len(words) + 1, dtype=np.int64)
    for i, (a, b) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True)):
        n = b - a
        if n >= size:
            own = np.sort(hashed[a : b - size + 1])
            found.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif n:
            found.append(short[n][a : a + 1])
        offsets[i + 1] = offsets[i] + (len(found[-1]) if n else 0)
    return (np.concatenate(found) if found else np.empty(0, dtype=np.uint64)), offsets
