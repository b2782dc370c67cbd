"""Whole batches of UTF-8 text as numpy arrays: words, their hashes, rolling hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WHITE_BYTES = (9, 10, 11, 12, 13, 32)

_CHUNK_WORDS = 100_000


def _random_words(seed: int, count: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_WHITE = np.zeros(256, dtype=bool)
_WHITE[list(WHITE_BYTES)] = True
BYTE_CODES = _random_words(11, 256)
_STEPS = _random_words(12, 64)
_POWERS = np.concatenate([[np.uint64(1)], np.cumprod(np.full(4095, _STEPS[0], dtype=np.uint64))])


def powers(length: int) -> np.ndarray:
    """The first `length` powers of the hashing base, modulo 2^64."""
    if length <= len(_POWERS):
        return _POWERS
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(length, _STEPS[0], dtype=np.uint64))])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (in place)."""
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts on end, and where each begins and ends (one more than texts); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def strings(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The opposite of `utf8`: an Arrow array of `kind` (string or binary) over bytes and bounds."""
    wide = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    )
    return wide.cast(kind)


class Words:
    """Words (runs of bytes other than ASCII white space) of a batch of texts.

    `starts` and `ends` are byte positions; `first[d]` to `first[d + 1]` are the words of text d.
    `apart` may mark other bytes than white space as those between words.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, apart: np.ndarray = _WHITE):
        self.data, self.bounds = data, bounds
        self.inner = ~apart[data]
        begins, closes = self.inner.copy(), self.inner.copy()
        begins[1:] &= ~self.inner[:-1]
        closes[:-1] &= ~self.inner[1:]
        full = np.flatnonzero(np.diff(bounds))
        heads, tails = bounds[full], bounds[full + 1] - 1
        begins[heads], closes[tails] = self.inner[heads], self.inner[tails]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """One 64-bit hash per word; `data` may replace the bytes, such as by lower case."""
        data = self.data if data is None else data
        out = np.empty(len(self), dtype=np.uint64)
        for low in range(0, len(self), _CHUNK_WORDS):
            high = min(low + _CHUNK_WORDS, len(self))
            area = slice(self.starts[low], self.ends[high - 1])
            lengths = self.ends[low:high] - self.starts[low:high]
            heads = np.cumsum(lengths) - lengths
            codes = BYTE_CODES[data[area][self.inner[area]]]
            place = np.arange(len(codes)) - np.repeat(heads, lengths)
            codes *= powers(int(lengths.max()))[place]
            out[low:high] = np.add.reduceat(codes, heads)
        return mixed(out)

    def within(self, size: int) -> np.ndarray:
        """For each word, whether `size` words of the same text begin with it."""
        room = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self))
        return room >= size


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive hashes; runs that pass the end are zero."""
    out = np.zeros(len(hashes), dtype=np.uint64)
    count = len(hashes) - size + 1
    if count > 0:
        total = out[:count]
        for step in range(size):
            total *= _STEPS[1]
            total += hashes[step : step + count]
        mixed(total)
    return out


def covered(starts: np.ndarray, size: int) -> np.ndarray:
    """Marks the `size` places from each marked start on."""
    edges = np.zeros(len(starts) + size + 1, dtype=np.int32)
    edges[: len(starts)] += starts
    edges[size : size + len(starts)] -= starts
    return np.cumsum(edges)[: len(starts)] > 0


def gathered(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches of `data` on end, and where each begins and ends."""
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    places = np.repeat(starts - bounds[:-1], lengths)
    places += np.arange(bounds[-1])
    return data[places], bounds


def joined_words(words: Words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of each text's kept words, joined by one space."""
    places = np.flatnonzero(kept)
    first = np.searchsorted(places, words.first)
    lengths = words.ends[places] - words.starts[places] + 1
    lengths[first[1:][np.diff(first) > 0] - 1] -= 1
    data, bounds = gathered(np.where(words.inner, words.data, np.uint8(32)), words.starts[places], lengths)
    return data, bounds[first]
