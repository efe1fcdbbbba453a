"""64-bit hashes of the words of many texts at once, without a Python loop over words.

Words are maximal runs of bytes that a 256-entry table maps to a non-zero value
(the table also folds upper-case ASCII).  A word's hash is a polynomial of its
bytes, taken from running sums over the whole block, so a block costs a few
array passes however many words it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def byte_table(separators: bytes) -> np.ndarray:
    """Byte values with A-Z folded to lower case and ``separators`` mapped to 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = 0
    return table


#: Words are what stands between ASCII white space.
SPACE_SEPARATED = byte_table(bytes([0x20, *range(0x09, 0x0E)]))
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = byte_table(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, for exponents below ``n``."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


class WordBlock(NamedTuple):
    """Words of a block of texts, in order."""

    first_text: int        # index of the block's first text in the column
    data: np.ndarray       # the block's bytes, folded, separators as 0
    starts: np.ndarray     # first byte of each word
    ends: np.ndarray       # byte after each word
    hashes: np.ndarray     # uint64 hash of each word
    text_bounds: np.ndarray  # word index at which each text begins, and the number of words


def _blocks(column: pa.Array, block_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts as (index of the first, their bytes, byte offsets of the texts)."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        yield at, data[offsets[at]: offsets[to]], offsets[at: to + 1] - offsets[at]
        at = to


def word_blocks(column: pa.Array, table: np.ndarray, kinds: np.ndarray | None = None,
                block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Hash the words of a column of texts, block by block; NULL counts as empty.

    With ``kinds``, a table of byte kinds (0: separator), a word also ends where
    the kind changes.
    """
    kinds = (table != 0).astype(np.uint8) if kinds is None else kinds
    for first, raw, offsets in _blocks(column, block_bytes):
        data = table[raw]
        kind = np.zeros(len(data) + 2, np.uint8)
        kind[1:-1] = kinds[raw]
        changes = kind[1:] != kind[:-1]
        opens, closes = changes & (kind[1:] != 0), changes & (kind[:-1] != 0)
        # A text's end closes the word before it, and the next text may open one there.
        cuts = offsets[1:-1]
        touching = cuts[(kind[cuts] != 0) & (kind[cuts + 1] == kind[cuts])]
        opens[touching] = True
        closes[touching] = True
        starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
        power, inverse = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * power[:-1], out=sums[1:])
        hashes = mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
        yield WordBlock(first, data, starts, ends, hashes, np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for k in range(1, size):
        total = total * np.uint64(_BASE) + words[k: k + n]
    return mix(total)
