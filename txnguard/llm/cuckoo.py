"""Cuckoo filters of 64-bit hashes, which forget what is deleted from them.

A filter keeps a 16-bit fingerprint of each hash in one of two buckets.  The second bucket
follows from the first and the fingerprint, so a full bucket can move one of its entries to
that entry's other bucket.  What finds no place goes to a further layer of the same size.
A hash that was inserted is always found; another one is found with a probability of about
one in 8,000 for each layer.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
_LOAD = 0.8
_ROUNDS = 200
_SPREAD = np.uint64(0x5BD1E995)


class CuckooFilter:
    """``layers`` has the shape (layer, bucket, slot); 0 marks a free slot."""

    def __init__(self, layers: np.ndarray):
        self.layers = layers

    @classmethod
    def sized(cls, n: int) -> CuckooFilter:
        """An empty filter with room for about ``n`` hashes in its first layer."""
        buckets = 1 << max(4, int(n / SLOTS / _LOAD)).bit_length()
        return cls(np.zeros((1, buckets, SLOTS), dtype=np.uint16))

    @classmethod
    def from_bytes(cls, raw: bytes, layers: int) -> CuckooFilter:
        return cls(np.frombuffer(raw, dtype=np.uint16).reshape(layers, -1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.layers.tobytes()

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = (hashes >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        return prints, (hashes & np.uint64(self.layers.shape[1] - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        step = (prints.astype(np.uint64) * _SPREAD) & np.uint64(self.layers.shape[1] - 1)
        return bucket ^ step.astype(np.int64)

    def insert(self, hashes: np.ndarray) -> None:
        """Add hashes; each insertion needs a deletion of its own."""
        prints, bucket = self._places(hashes)
        layer = 0
        while len(prints):
            if layer == len(self.layers):
                self.layers = np.concatenate((self.layers, np.zeros_like(self.layers[:1])))
            table = self.layers[layer]
            for round_ in range(_ROUNDS):
                if not len(prints):
                    break
                own, first = np.unique(bucket, return_index=True)  # one entry for each bucket and round
                free = table[own] == 0
                slot = np.where(free.any(axis=1), free.argmax(axis=1), round_ % SLOTS)
                moved = table[own, slot]
                table[own, slot] = prints[first]
                out = moved != 0
                waits = np.ones(len(prints), dtype=np.bool_)
                waits[first] = False
                prints, bucket = (np.concatenate((prints[waits], moved[out])),
                                  np.concatenate((bucket[waits], self._other(moved[out], own[out]))))
            layer += 1

    def delete(self, hashes: np.ndarray) -> None:
        """Remove hashes that were inserted before."""
        prints, bucket = self._places(hashes)
        for table in self.layers:
            for other in (False, True):
                at = self._other(prints, bucket) if other else bucket
                left = np.ones(len(prints), dtype=np.bool_)
                todo = np.arange(len(prints))
                while len(todo):
                    own, first = np.unique(at[todo], return_index=True)  # one entry for each bucket and round
                    entry = todo[first]
                    same = table[own] == prints[entry][:, None]
                    has = same.any(axis=1)
                    table[own[has], same[has].argmax(axis=1)] = 0
                    left[entry[has]] = False
                    todo = np.delete(todo, first)
                prints, bucket = prints[left], bucket[left]

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, bucket = self._places(hashes)
        found = np.zeros(len(hashes), dtype=np.bool_)
        for table in self.layers:
            for at in (bucket, self._other(prints, bucket)):
                found |= (table[at] == prints[:, None]).any(axis=1)
        return found
