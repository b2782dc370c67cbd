"""Suffix arrays of byte shards, their common prefixes, and searches across shards."""

from __future__ import annotations

import numpy as np

WORD = 8


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each position the next eight bytes as one number that sorts as they do; zeros follow the end."""
    words = np.zeros(len(data) + WORD, dtype=np.uint64)
    words[: len(data)] = data
    for shift in (1, 2, 4):
        words[: len(data)] = (words[: len(data)] << np.uint64(8 * shift)) | words[shift : len(data) + shift]
    return words


def suffix_array(data: np.ndarray, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the order of their suffixes, and which positions may share `length` bytes with another.

    Larsson and Sadakane's refinement: groups that agree so far are sorted by the ranks found
    at the distance they agree to, which doubles each time; settled positions are not touched again.
    """
    order = np.argsort(words[: len(data)])
    keys = words[order]
    fresh = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    ranks = np.zeros(len(data) + 1, dtype=np.int64)
    heads = np.flatnonzero(fresh)
    ranks[order] = np.repeat(heads, np.diff(np.append(heads, len(order)))) + 1
    reach, open_places = WORD, np.flatnonzero(~(fresh & np.append(fresh[1:], True)))
    alike = np.zeros(len(data), dtype=bool)
    alike[order[open_places]] = True
    while len(open_places):
        members = order[open_places]
        own = ranks[members]
        keys = own << 32 | ranks[np.minimum(members + reach, len(data))]
        turn = np.argsort(keys)
        members, keys = members[turn], keys[turn]
        order[open_places] = members
        fresh = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        heads = np.flatnonzero(fresh)
        ranks[members] = np.repeat(open_places[heads], np.diff(np.append(heads, len(keys)))) + 1
        open_places = open_places[~(fresh & np.append(fresh[1:], True))]
        reach *= 2
        if reach <= length:
            alike[:] = False
            alike[order[open_places]] = True
    return order, alike


def common_prefixes(words: np.ndarray, order: np.ndarray, alike: np.ndarray, limit: int, lane: int = 512) -> np.ndarray:
    """For each place in `order`, the bytes (up to `limit`) shared with the suffix before it.

    Only positions that `alike` marks are looked at; the others get 0.

    Kasai's scheme: walking through the text, a suffix shares at least one byte less than the
    one that began a byte earlier. Many stretches of the text are walked at the same time.
    """
    size = len(order)
    before = np.full(size, -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    before[~alike] = -1
    shared = np.zeros(size, dtype=np.int16)
    lanes = np.arange(0, size, lane)
    held = np.zeros(len(lanes), dtype=np.int64)
    for step in range(min(lane, size)):
        here = lanes + step
        if here[-1] >= size:
            here, held, lanes = here[:-1], held[:-1], lanes[:-1]
        other = before[here]
        held = np.maximum(held - 1, 0)
        held[other < 0] = 0
        active = np.flatnonzero(other >= 0)
        while len(active):
            left, right = here[active] + held[active], other[active] + held[active]
            inside = np.maximum(left, right) < size
            active, left, right = active[inside], left[inside], right[inside]
            differs = words[left] ^ words[right]
            # Without the bit after the highest one, rounding to a float keeps the number of bits.
            bits = np.frexp((differs & ~(differs >> np.uint64(1))).astype(np.float64))[1]
            equal = (64 - bits) // 8
            # Zeros stand for what lies past the end.
            held[active] += np.minimum(equal, size - np.maximum(left, right))
            active = active[(equal == WORD) & (held[active] < limit)]
        held = np.minimum(held, limit)
        shared[here] = held
    return shared[order]


def find_strings(words: np.ndarray, listed: np.ndarray, others: np.ndarray, wanted: np.ndarray, length: int) -> np.ndarray:
    """For strings at `wanted` in `others`, a place in `listed` (positions in `words`, sorted) that holds the same, or -1.

    `length` is a multiple of eight. A binary search over the sorted suffixes of the other shard.
    """
    steps = np.arange(0, length, WORD)
    out = np.full(len(wanted), -1, dtype=np.int64)
    for low in range(0, len(wanted), 20_000):
        mine = others[wanted[low : low + 20_000, None] + steps]
        begin, end = np.zeros(len(mine), np.int64), np.full(len(mine), len(listed))
        found = np.full(len(mine), -1, dtype=np.int64)
        for _ in range(int(len(listed)).bit_length()):
            open_ones = begin < end
            middle = np.minimum((begin + end) // 2, len(listed) - 1)
            theirs = words[listed[middle][:, None] + steps]
            unequal = theirs != mine
            first = unequal.argmax(1)
            rows = np.arange(len(mine))
            same = ~unequal[rows, first]
            found[same & open_ones] = middle[same & open_ones]
            less = theirs[rows, first] < mine[rows, first]
            begin = np.where(open_ones & less, middle + 1, begin)
            end = np.where(open_ones & ~less, middle, end)
        out[low : low + 20_000] = found
    return out
