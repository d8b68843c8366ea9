"""Whole texts as numpy byte blocks: words, lines, hashes of any substring, repeated keys.

A block holds the UTF-8 bytes of a few documents end to end, so that one numpy call serves many short texts. Memory
is a fixed multiple of the block size, or of the longest single text where that is larger.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
#: The two largest primes below 2**32: products of residues fit into 64 bits, and so do both residues of a hash.
PRIMES = (np.uint64(2**32 - 5), np.uint64(2**32 - 17))
SPACES = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
CODES = np.random.default_rng(7).integers(1, PRIMES[1], 256, dtype=np.uint32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them is evenly distributed."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def power_table(factor: int, prime: np.uint64, size: int) -> np.ndarray:
    """The first powers of a factor modulo a prime."""
    table, known = np.ones(size, np.uint32), 1
    while known < size:
        more = min(known, size - known, BLOCK_BYTES // 8)
        table[known : known + more] = table[:more] * np.uint64(pow(factor, known, int(prime))) % prime
        known += more
    return table


class Powers:
    """Powers of a multiplier and of its inverse modulo each of PRIMES, extended as longer blocks arrive."""

    def __init__(self) -> None:
        self.up = self.down = [np.ones(1, np.uint32) for _ in PRIMES]

    def to(self, n: int) -> Powers:
        if len(self.up[0]) < n:
            size = max(n, BLOCK_BYTES + 1)
            self.up = [power_table(MULTIPLIER, prime, size) for prime in PRIMES]
            self.down = [power_table(pow(MULTIPLIER, -1, int(prime)), prime, size) for prime in PRIMES]
        return self


class Rolling:
    """Hashes of arbitrary slices of a sequence from running sums; equal slices hash alike wherever they start."""

    def __init__(self, values: np.ndarray, powers: Powers) -> None:
        self.powers = powers.to(len(values) + 1)
        self.sums = [np.zeros(len(values) + 1, np.uint32) for _ in PRIMES]
        for sums, up, prime in zip(self.sums, self.powers.up, PRIMES):
            # a piece at a time, so that sums of 64 bits are never held for all of a long text
            for at in range(0, len(values), BLOCK_BYTES // 8):
                terms = values[at : at + BLOCK_BYTES // 8].astype(np.uint64) % prime
                terms *= up[at : at + len(terms)]
                terms %= prime
                terms[0] += sums[at]
                sums[at + 1 : at + 1 + len(terms)] = np.cumsum(terms) % prime

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        both = np.zeros(len(starts), np.uint64)
        for sums, down, prime in zip(self.sums, self.powers.down, PRIMES):
            part = sums[ends] + prime
            part -= sums[starts]
            part %= prime
            part *= down[starts]
            part %= prime
            both <<= np.uint64(32)
            both |= part
        del part
        both += (ends - starts).astype(np.uint64)
        return mix(both)


@dataclass
class Block:
    """Documents of one record batch slice: `data` holds their bytes, document i is data[offsets[i]:offsets[i + 1]]."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    @property
    def docs(self) -> int:
        return len(self.offsets) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Marked bytes in each document."""
        sums = np.zeros(len(mask) + 1, np.int64)
        np.cumsum(mask, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def words(self, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of every run of non-space bytes; words never cross documents."""
        solid = ~spaces[self.data]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < len(solid))]
        first, last = solid.copy(), solid.copy()
        first[1:] &= ~solid[:-1]
        last[:-1] &= ~solid[1:]
        first[edges] = solid[edges]
        last[edges - 1] = solid[edges - 1]
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last) + 1, self.doc_of(starts)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and document of every non-empty line, without its line feed."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.unique(np.concatenate([self.offsets[:-1], breaks + 1]))
        starts = starts[starts < len(self.data)]
        ends = np.append(starts[1:], len(self.data))[: len(starts)]
        ends = ends - (self.data[ends - 1] == 10)
        filled = ends > starts
        return starts[filled], ends[filled], self.doc_of(starts[filled])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def text_blocks(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut record batches into blocks of about `size` bytes of text, at least one document each."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield Block(batch.slice(at, to - at), data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
            at = to


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the entries whose key occurs again, and of those that are not the first with their key."""
    every, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if len(keys):
        order = np.argsort(keys)
        ranked = keys[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        heads = np.flatnonzero(new)
        shared = np.diff(np.append(heads, len(keys))) > 1
        every[order] = np.repeat(shared, np.diff(np.append(heads, len(keys))))
        later |= every
        later[np.minimum.reduceat(order, heads)] = False
    return every, later


def within(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same document."""
    return mix(hashes + docs.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
