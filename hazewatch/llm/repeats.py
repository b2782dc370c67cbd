"""Removes byte strings that occur more than once in the corpus, by suffix arrays.

Suffix arrays of a whole corpus would compare every text with every other. Here a string
goes to a shard chosen by its own content: the smallest hash among the short substrings of
the string. Equal strings meet in one shard, and neighbouring strings mostly share their
smallest hash and travel as one fragment. Fragments whose hash occurs once are never sent.
A shard that is too large is cut, and its parts are merged by binary search.

Texts that share a line have one smallest hash around it but different fragments. Where
these are too many for one shard, each string goes by a 128-bit hash of all its bytes
instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hazewatch.llm import slices, suffixes
from hazewatch.llm.text import BYTE_CODES, covered, mixed, powers, strings, utf8

_SEED_BYTES = 32
_STEPS = np.random.default_rng(17).integers(1, 2**63, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _seed_hashes(data: np.ndarray, seed: int) -> np.ndarray:
    """Hash of the `seed` bytes from each position, from those of its parts of 1, 2, 4, ... bytes."""
    hashes, size, base = BYTE_CODES[data], 1, powers(64)
    total, done = np.zeros(len(data), dtype=np.uint64), 0
    while size <= seed:
        if seed & size:
            total[: len(data) - done] += hashes[done:] * base[done] if done else hashes
            done += size
        hashes[:-size] = hashes[:-size] + hashes[size:] * base[size] if size < len(data) else hashes[:-size]
        size *= 2
    return mixed(total)


def _smallest(seeds: np.ndarray, width: int) -> np.ndarray:
    """For each position, the smallest of the `width` hashes from there."""
    least, span = seeds.copy(), 1
    while span * 2 <= width:
        np.minimum(least[:-span], least[span:], out=least[:-span])
        span *= 2
    if width > span:
        rest = width - span
        np.minimum(least[:-rest], least[rest:], out=least[:-rest])
    return least


class _Fragments:
    """Runs of neighbouring strings with the same smallest hash: first string, their number, the hash.

    `looping` marks runs that hold their smallest seed twice: only they can repeat themselves.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int, part: int = 1 << 20):
        starts, counts, keys, looping = [], [], [], []
        seed = min(_SEED_BYTES, length)
        width = length - seed + 1
        long_ones = np.flatnonzero(np.diff(bounds) >= length)
        low = 0
        while low < len(long_ones):  # some texts at a time, to bound memory
            high = max(low + 1, int(np.searchsorted(bounds[long_ones], bounds[long_ones[low]] + part)))
            texts = long_ones[low:high]
            begin, end = bounds[texts[0]], bounds[texts[-1] + 1]
            seeds = _seed_hashes(data[begin:end], seed)
            least = _smallest(seeds, width)
            valid = np.zeros(len(least) + 1, dtype=np.int8)
            np.add.at(valid, bounds[texts] - begin, 1)
            np.add.at(valid, bounds[texts + 1] - begin - length + 1, -1)
            valid = np.cumsum(valid[:-1]) > 0
            fresh = valid.copy()
            fresh[1:] &= (least[1:] != least[:-1]) | ~valid[:-1]
            fresh[bounds[texts] - begin] = True
            heads = np.flatnonzero(fresh)
            total = np.concatenate([[0], np.cumsum(valid)])
            starts.append(heads + begin)
            counts.append(np.diff(np.append(total[heads], total[-1])))
            # Smallest hashes are small numbers; mixed again, they spread over all buckets.
            keys.append(mixed(least[heads]))
            entering = valid & ~fresh
            entering[: len(seeds) - width + 1] &= seeds[width - 1 :] == least[: len(seeds) - width + 1]
            entered = np.concatenate([[0], np.cumsum(entering)])
            first = np.lib.stride_tricks.sliding_window_view(seeds, width)[heads] == least[heads, None]
            looping.append((first.sum(1) > 1) | (np.diff(entered[np.append(heads, len(seeds))]) > 0))
            low = high
        empty = np.zeros(0, np.int64)
        self.starts = np.concatenate(starts) if starts else empty
        self.counts = np.concatenate(counts) if counts else empty
        self.keys = np.concatenate(keys) if keys else empty.astype(np.uint64)
        self.looping = np.concatenate(looping) if looping else empty.astype(bool)


class _Strings:
    """Distinct strings of `length` bytes in the given fragments, by 128-bit hashes."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int, buckets: int):
        before = np.cumsum(counts) - counts
        places = np.repeat(starts - before, counts) + np.arange(counts.sum())
        hashes = np.zeros((2, len(places)), dtype=np.uint64)
        if len(places):
            codes = mixed(suffixes.eight_bytes(data))
            for step in range(0, length, suffixes.WORD):
                hashes *= _STEPS[:, None]
                hashes += codes[places + step]
            mixed(hashes)
        order, fresh = _distinct(hashes)
        self.places, self.group = places[order], np.cumsum(fresh) - 1
        self.keys = np.ascontiguousarray(hashes[:, order[fresh]].T)
        self.repeated = np.bincount(self.group, minlength=len(self.keys)) > 1
        self.buckets = ((self.keys[:, 0] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the columns that puts equal ones together, and which begin a group in it."""
    order = np.lexsort(hashes[::-1])
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (hashes[:, order[1:]] != hashes[:, order[:-1]]).any(0)
    return order, fresh


def _answer_same_strings(table: pa.Table) -> pa.Table:
    """For each string's hash, whether another slice sent it too."""
    asked = [np.frombuffer(x, np.uint64).reshape(-1, 2) for x in table.column("keys").to_pylist()]
    order, fresh = _distinct(np.concatenate(asked).T)
    group = np.cumsum(fresh) - 1
    often = np.empty(len(order), dtype=bool)
    often[order] = np.bincount(group)[group] > 1
    return slices.packed_answers(table, np.split(often, np.cumsum([len(x) for x in asked])[:-1]))


def _answer_keys(table: pa.Table, most: int) -> pa.Table:
    """For each key, whether another slice has it, and then whether all slices have more than about `most` fragments of it."""
    known = slices.answer_flagged_elsewhere(table)
    asked = [np.frombuffer(x, np.uint32) for x in table.column("keys").to_pylist()]
    counts = 2.0 ** np.frombuffer(b"".join(table.column("extra").to_pylist()), np.uint8)
    _, group = np.unique(np.concatenate(asked), return_inverse=True)
    crowded = np.split(np.bincount(group, counts)[group] > most, np.cumsum([len(x) for x in asked])[:-1])
    bits = [a + np.packbits(b).tobytes() for a, b in zip(known.column("bits").to_pylist(), crowded)]
    return known.set_column(2, "bits", pa.array(bits, pa.binary()))


def _repeated_strings(texts: list[bytes], keys: np.ndarray, length: int, shard_bytes: int) -> list[np.ndarray]:
    """For each distinct text, which of its strings of `length` bytes occur elsewhere in these texts.

    `keys` ascends; equal strings only occur in texts with the same key.
    """
    sizes = np.array([len(x) for x in texts])
    marks = [np.zeros(n - length + 1, dtype=bool) for n in sizes]
    shards, low = [], 0
    while low < len(texts):
        high = low + max(1, int(np.searchsorted(np.cumsum(sizes[low:]), shard_bytes, "right")))
        members = range(low, min(high, len(texts)))
        data = np.frombuffer(b"".join(texts[low:high]), np.uint8)
        words = suffixes.eight_bytes(data)
        order, alike = suffixes.suffix_array(data, words, length)
        shared = suffixes.common_prefixes(words, order, alike, length)
        ends = np.cumsum(sizes[low:high])
        valid = np.ones(len(data), dtype=bool)
        edges = np.zeros(len(data) + 1, dtype=np.int64)
        np.add.at(edges, ends - length + 1, 1)
        np.add.at(edges, ends, -1)
        valid = np.cumsum(edges[:-1]) == 0
        group = np.cumsum(shared < length)
        inside = valid[order]
        places, group = order[inside], group[inside]
        often = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
        repeated = np.zeros(len(data), dtype=bool)
        repeated[places[often]] = True
        shards.append((members, words, places, group, repeated, ends))
        low = high
    _merge_shards(shards, keys, length)
    for members, _, _, _, repeated, ends in shards:
        for k, end in zip(members, ends):
            marks[k] = repeated[end - sizes[k] : end - length + 1]
    return marks


def _merge_shards(shards: list[tuple], keys: np.ndarray, length: int) -> None:
    """Marks strings that two shards share; only shards that one key spans can share any."""
    for a, (members, words, places, group, repeated, ends) in enumerate(shards):
        last = keys[members[-1]]
        for other_members, other_words, other_places, other_group, other_repeated, other_ends in shards[a + 1 :]:
            if keys[other_members[0]] != last:
                break
            mine = np.flatnonzero(keys[members[0] + np.searchsorted(ends, places, "right")] == last)
            theirs = np.flatnonzero(keys[other_members[0] + np.searchsorted(other_ends, other_places, "right")] == last)
            # Strings of a group are equal: one of each is searched for, and all are marked.
            wanted = theirs[np.unique(other_group[theirs], return_index=True)[1]]
            found = suffixes.find_strings(words, places[mine], other_words, other_places[wanted], length)
            hit = found >= 0
            repeated[places[np.isin(group, group[mine[found[hit]]])]] = True
            other_repeated[other_places[np.isin(other_group, other_group[wanted[hit]])]] = True


def remove_repeated_strings(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    length: int = 200,
    carry: Sequence[str] = (),
    slice_bytes: int = 4 << 20,
    shard_bytes: int = 1 << 20,
) -> DataFrame:
    """Cuts every byte covered by a string of `length` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; strings never span two texts, may overlap, and are judged on the
    input, so all copies go. `length` is a multiple of eight, at least 40.

    Returns one row per input row: `doc_id` (under its own name), `n_bytes`, `n_removed`, `kept`
    (remaining bytes, which a cut may leave invalid as UTF-8), `removed` (maximal cut runs as
    pairs of first byte and count) and the columns named in `carry`, with `_carried` added to a name
    that the result has itself; other columns are ignored.

    Null and empty texts give empty bytes; texts shorter than `length` lose nothing. Repeated rows
    are copies of each other and lose everything if long enough. An empty table gives an empty result.
    """
    if length % suffixes.WORD or length < 40:
        raise ValueError("length must be a multiple of 8, at least 40")
    plan = slices.layout(docs, text, slice_bytes)
    shards = 4 * plan.buckets
    dealt = slices.sliced(docs, plan, doc_id, text, carry)

    def ask_hashes(table: pa.Table) -> pa.Table:
        number = slices.slice_number(table)
        found = _Fragments(*utf8(slices.in_order(table).column("text")), length)
        prints = slices.Fingerprints(found.keys, np.ones(len(found.keys), bool), plan.buckets)
        return slices.packed_questions(number, prints.buckets, prints.keys, np.log2(prints.counts).astype(np.uint8))

    def ask_fragments(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not table.num_rows:
            return slices.packed_questions(0, np.zeros(0, np.int64), np.zeros(0, np.uint64))
        number = slices.slice_number(table)
        data, bounds = utf8(slices.in_order(table).column("text"))
        found = _Fragments(data, bounds, length)
        prints = slices.Fingerprints(found.keys, np.ones(len(found.keys), bool), plan.buckets)
        twice = prints.at_places(slices.unpacked_answers(answers, prints.buckets) | prints.repeated)
        crowded = prints.at_places(slices.unpacked_answers(answers, prints.buckets, plane=1))
        crowd = np.flatnonzero(crowded)
        single = _Strings(data, found.starts[crowd], found.counts[crowd], length, shards)
        chosen = np.flatnonzero((twice | found.looping) & ~crowded)
        chosen = chosen[np.argsort(found.keys[chosen], kind="stable")]
        view, distinct, owner = memoryview(data).cast("B"), {}, np.zeros(len(chosen), np.int64)
        often = []
        for k, at in enumerate(chosen.tolist()):
            start = int(found.starts[at])
            content = bytes(view[start : start + int(found.counts[at]) + length - 1])
            owner[k] = place = distinct.setdefault(content, len(distinct))
            if place == len(often):
                often.append([at, 0])
            often[place][1] += 1
        firsts = np.array([x for x, _ in often], np.int64)
        keys = found.keys[firsts]
        buckets = ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
        texts = list(distinct)
        cuts = np.flatnonzero(np.append(True, np.diff(buckets) > 0)[: len(buckets)])
        ends = np.append(cuts[1:], len(buckets))
        sizes = np.array([len(x) for x in texts], np.int64)
        rows = {
            "bucket": pa.array(buckets[cuts]),
            "slice": pa.array(np.full(len(cuts), number, np.int32)),
            "keys": pa.array([b"".join(texts[a:b]) for a, b in zip(cuts, ends)], pa.binary()),
            "extra": pa.array([np.stack([keys[a:b], sizes[a:b].astype(np.uint64)]).tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        }
        note = np.concatenate(
            [
                [len(chosen), len(texts), len(crowd)],
                found.starts[chosen],
                owner,
                buckets,
                sizes - length + 1,
                [n > 1 for _, n in often],
                found.starts[crowd],
                found.counts[crowd],
            ]
        ).astype(np.int64)
        hashed = slices.packed_questions(number, shards + single.buckets, single.keys)
        return pa.concat_tables([pa.table(rows), hashed, slices.packed_questions(number, np.array([-1 - number]), note[None, :])])

    def answer(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() < 0:
            return pa.table({"slice": table.column("slice"), "bucket": table.column("bucket"), "bits": table.column("keys")})
        if table.column("bucket")[0].as_py() >= shards:
            return _answer_same_strings(table)
        distinct: dict[bytes, int] = {}
        asked, keys, times = [], [], []
        for data, extra in zip(table.column("keys").to_pylist(), table.column("extra").to_pylist()):
            own, sizes = np.frombuffer(extra, np.uint64).reshape(2, -1)
            mine, at = [], 0
            for key, size in zip(own.tolist(), sizes.tolist()):
                content = data[at : at + size]
                at += size
                mine.append(place := distinct.setdefault(content, len(distinct)))
                if place == len(keys):
                    keys.append(key)
                    times.append(0)
                times[place] += 1
            asked.append(mine)
        keys, times, texts = np.array(keys, np.uint64), np.array(times), list(distinct)
        order = np.argsort(keys, kind="stable")
        alike = np.diff(keys[order]) == 0
        rivals = order[np.append(alike, False) | np.append(False, alike)]
        marks = [np.full(len(x) - length + 1, n > 1) for x, n in zip(texts, times)]
        for k, found in zip(rivals, _repeated_strings([texts[k] for k in rivals], keys[rivals], length, shard_bytes)):
            marks[k] = marks[k] | found
        # A text with a key of its own can still repeat itself.
        alone = [k for k in np.setdiff1d(order, rivals) if len(texts[k]) > length and times[k] == 1]
        alone.sort(key=lambda k: keys[k])
        for k, found in zip(alone, _repeated_strings([texts[k] for k in alone], keys[alone], length, shard_bytes) if alone else []):
            marks[k] = found
        return slices.packed_answers(table, [np.concatenate([marks[k] for k in mine]) for mine in asked])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = slices.in_order(table)
        data, bounds = utf8(table.column("text"))
        repeats = np.zeros(len(data), dtype=bool)
        if table.num_rows and answers.num_rows:
            notes = [x for b, x in zip(answers.column("bucket").to_pylist(), answers.column("bits").to_pylist()) if b < 0]
            note = np.frombuffer(notes[0], np.int64)
            n_chosen, n_texts, n_crowd = note[:3].tolist()
            parts = np.cumsum([n_chosen, n_chosen, n_texts, n_texts, n_texts, n_crowd])
            starts, owner, buckets, windows, often, crowd, counts = np.split(note[3:], parts)
            found = slices.unpacked_answers(answers, np.repeat(buckets, windows)) | np.repeat(often > 0, windows)
            ends = np.cumsum(windows)
            for start, k in zip(starts.tolist(), owner.tolist()):
                repeats[start : start + windows[k]] |= found[ends[k] - windows[k] : ends[k]]
            single = _Strings(data, crowd, counts, length, shards)
            repeats[single.places] = (slices.unpacked_answers(answers, shards + single.buckets) | single.repeated)[single.group]
        removed = covered(repeats, length)
        total = np.concatenate([[0], np.cumsum(~removed)])
        begins = removed & ~np.append(False, removed[:-1])[: len(removed)]
        heads = bounds[:-1][np.diff(bounds) > 0]
        begins[heads] = removed[heads]
        first = np.flatnonzero(begins)
        gone = np.concatenate([[0], np.cumsum(removed)])
        text = np.searchsorted(bounds, first, "right") - 1
        counts = np.diff(np.append(gone[first], gone[-1]))
        runs = pa.StructArray.from_arrays([pa.array(first - bounds[text]), pa.array(counts)], ["first_byte", "n_bytes"])
        sizes = np.diff(bounds)
        return pa.table(
            {
                "id": table.column("id"),
                "n_bytes": sizes,
                "n_removed": sizes - np.diff(total[bounds]),
                "kept": strings(data[~removed], total[bounds], pa.binary()),
                "removed": pa.ListArray.from_arrays(pa.array(np.searchsorted(first, bounds).astype(np.int32)), runs),
                "rest": table.column("rest"),
            }
        )

    hashes = dealt.groupBy("slice").applyInArrow(ask_hashes, slices.QUESTIONS)
    most = 2 * shard_bytes // length  # fragments of one key have up to two lengths, so these fill about four shards
    known = hashes.groupBy("bucket").applyInArrow(lambda table: _answer_keys(table, most), slices.ANSWERS)
    fragments = dealt.groupBy("slice").cogroup(known.groupBy("slice")).applyInArrow(ask_fragments, slices.QUESTIONS)
    judged = fragments.groupBy("bucket").applyInArrow(answer, slices.ANSWERS)
    kinds = {field.name: field.dataType.simpleString() for field in dealt.schema}
    schema = (
        f"id {kinds['id']}, n_bytes long, n_removed long, kept binary, "
        f"removed array<struct<first_byte:long,n_bytes:long>>, rest {kinds['rest']}"
    )
    result = dealt.groupBy("slice").cogroup(judged.groupBy("slice")).applyInArrow(cut, schema)
    return slices.with_carried(result, doc_id, ["n_bytes", "n_removed", "kept", "removed"], carry)
