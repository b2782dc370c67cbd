"""Byte-pair encoding of whole documents, sharing the work of words that begin alike.

The last token of a prefix's encoding fixes the rest: the tokens before it encode what is
left without it. So the distinct words of a batch are visited as a trie, depth first (which
is their sorted order), and each trie node stores one token, found from the nodes above it.
Prefixes that many words share are encoded once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import unicodedata
from pyspark.sql import DataFrame

# Characters with the Unicode property White_Space.
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0  -     　"
_ONLY_PYTHON_SPLITS_AT = "\x1c\x1d\x1e\x1f"
_CACHED_WORDS = 700_000
_PART_BYTES = 1 << 20


def default_vocabulary() -> str:
    """Path of the lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Encoder:
    """A byte-pair vocabulary with word ends, read from a `tokenizers` JSON file.

    The file's settings are those of lower-casing word vocabularies: composed characters,
    white space only separates, and words never join across it.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.end = model["end_of_word_suffix"]
        self.specials = {x["content"]: x["id"] for x in settings["added_tokens"]}
        self.tokens = dict(model["vocab"])
        self.names = [""] * (max([*self.tokens.values(), *self.specials.values()]) + 1)
        for name, number in [*self.tokens.items(), *self.specials.items()]:
            self.names[number] = name
        split = next(x for x in settings["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
        self._split = regex.compile(split["pattern"]["Regex"].replace(r"\s", _WHITE_SPACE)).findall
        self._space = regex.compile(f"[{_WHITE_SPACE}]+")
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        self._letters = dict(enumerate(_byte_letters()))
        self._packed = [x.to_bytes(4, "little") for x in range(len(self.names))]
        self._read_merges(model["merges"])
        self._read_suffixes()
        self._fits: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}

    def _read_merges(self, merges: list) -> None:
        """How each token is made of two others, and in which order tokens are made."""
        self.made_from: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.turn: dict[int, int] = {}
        for turn, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            whole = self.tokens[left + right]
            parts = self.tokens[left], self.tokens[right]
            self.merged[parts] = turn
            self.made_from[whole] = parts
            self.turn[whole] = turn

    def _read_suffixes(self) -> None:
        """All endings of tokens, inside a word and at its end: the token that they are, or -1."""
        self._inside: dict[str, int] = {}
        self._ending: dict[str, int] = {}
        for name, number in self.tokens.items():
            if number in self.made_from and not self._stays_whole(number):
                continue
            ends = name.endswith(self.end) and len(name) > len(self.end)
            table, letters = (self._ending, name[: -len(self.end)]) if ends else (self._inside, name)
            for start in range(1, len(letters)):
                table.setdefault(letters[start:], -1)
            table[letters] = number

    def _stays_whole(self, token: int) -> bool:
        """Whether encoding the token's own text gives back the token."""
        left, right = self.made_from[token]
        return not self._crosses(left, right, self.turn[token])

    def _crosses(self, left: int, right: int, before: int) -> bool:
        """Whether a merge across the border of two tokens comes before the given turn.

        Follows the parts at the border back in time: whichever side was made last is undone.
        """
        while True:
            turn = self.merged.get((left, right))
            if turn is not None and turn < before:
                return True
            made_left, made_right = self.turn.get(left, -1), self.turn.get(right, -1)
            if made_left < 0 and made_right < 0:
                return False
            if made_left > made_right:
                left, before = self.made_from[left][1], made_left
            else:  # of equal merges the one further left comes first
                right, before = self.made_from[right][0], made_right + 1

    def _encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of distinct words, given in byte letters, as packed 32-bit numbers."""
        out, fits, inside, ending, single = {}, self._fits, self._inside, self._ending, self._packed
        path, sizes, before = [0], [0], ""
        never = 1 << 62
        for word in sorted(words):
            size = len(word)
            same, most = 0, min(size - 1, len(before), len(path) - 1)
            if before[:most] == word[:most]:
                same = most
            else:
                while before[same] == word[same]:
                    same += 1
            del path[same + 1 :], sizes[same + 1 :]
            for depth in range(same + 1, size + 1):
                table = inside if depth < size else ending
                # Most often the last token grows by the new letter. Only one token can be right.
                start = depth - 1 - sizes[depth - 1]
                token = table.get(word[start:depth], -1)
                if token >= 0 and (not start or fits.get(path[start] << 20 | token)):
                    if depth < size:
                        path.append(token)
                        sizes.append(depth - start)
                    continue
                start = depth - 1
                while start >= 0:
                    token = table.get(word[start:depth])
                    if token is None:
                        start = -1
                        break
                    if token >= 0:
                        if not start:
                            break
                        pair = path[start] << 20 | token
                        good = fits.get(pair)
                        if good is None:
                            good = fits[pair] = not self._crosses(path[start], token, never)
                        if good:
                            break
                    start -= 1
                if start < 0:
                    raise ValueError(f"the vocabulary has no tokens for {word[:depth]!r}")
                if depth < size:
                    path.append(token)
                    sizes.append(depth - start)
            packed = single[token]
            while start:
                packed = single[path[start]] + packed
                start -= sizes[start]
            out[word] = packed
            before = word
        if len(fits) > 2_000_000:
            fits.clear()
        return out

    def _learn(self, runs: set[str]) -> None:
        """Adds runs of characters without white space to the known ones."""
        whole, parts, words = {}, {}, self._words
        for run in runs:
            if run.isascii():
                lower = run.lower()
            else:
                lower = unicodedata.normalize("NFC", run).replace("Σ", "σ").lower()
            if lower.isalpha():
                whole[run] = lower
            elif lower[:-1].isalpha() and lower[-1] in ",.;:!?":
                parts[run] = (lower[:-1], lower[-1])
            else:
                parts[run] = self._split(lower)
        needed = set(whole.values()).union(*parts.values())
        fresh = needed.difference(words)
        if len(words) + len(fresh) > _CACHED_WORDS:
            words.clear()
            fresh = needed
        spelled = {x: x if x.isascii() and x.isprintable() else x.encode().decode("latin-1").translate(self._letters) for x in fresh}
        ids = self._encode_words(spelled.values())
        for word, letters in spelled.items():
            words[word] = ids[letters]
        known = self._known
        for run, word in whole.items():
            known[run] = words[word]
        for run, found in parts.items():
            known[run] = b"".join([words[x] for x in found])

    def _runs(self, text: str) -> list[str]:
        if any(x in text for x in _ONLY_PYTHON_SPLITS_AT):
            return [x for x in self._space.split(text) if x]
        return text.split()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed little-endian 32-bit numbers."""
        if self._special and any("<|" in x for x in texts):
            return [self._with_specials(x) for x in texts]
        runs = [self._runs(x) for x in texts]
        fresh = set().union(*runs).difference(self._known)
        if fresh:
            if len(self._known) + len(fresh) > _CACHED_WORDS:
                self._known.clear()
                fresh = set().union(*runs)
            self._learn(fresh)
        known = self._known.__getitem__
        return [b"".join(map(known, x)) for x in runs]

    def _with_specials(self, text: str) -> bytes:
        pieces = self._special.split(text)
        plain = self._encode_plain(pieces[::2])
        marks = [np.array([self.specials[x]], "<u4").tobytes() for x in pieces[1::2]]
        return b"".join(x for pair in zip(plain, [*marks, b""]) for x in pair)

    def _encode_plain(self, texts: list[str]) -> list[bytes]:
        out = []
        for text in texts:
            runs = self._runs(text)
            fresh = set(runs).difference(self._known)
            if fresh:
                self._learn(fresh if len(self._known) + len(fresh) <= _CACHED_WORDS else set(runs))
            out.append(b"".join([self._known[x] for x in runs]))
        return out

    def decode(self, ids: list[int]) -> str:
        """Token strings joined by blanks, as vocabularies without a decoder give them."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def parts(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts (null: empty) in runs of about a megabyte, each with its first row's number."""
    low, held, size = 0, [], 0
    for row, text in enumerate(texts):
        held.append(text.as_py() or "")
        size += len(held[-1])
        if size >= _PART_BYTES:
            yield low, held
            low, held, size = row + 1, [], 0
    if held:
        yield low, held


def encode_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: columns `doc_id` (under its own name) and `ids`.

    Null and empty texts have no ids. Rows that repeat an id are encoded each; other columns
    are ignored. No special tokens are added, but those written in a text are recognised.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(vocabulary)
        for batch in batches:
            for low, texts in parts(batch.column(1)):
                found = tool.encode(texts)
                bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join(found), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, len(texts)), pa.ListArray.from_arrays(pa.array(bounds), ids)], ["id", "ids"]
                )

    picked = docs.select(docs[doc_id].alias("id"), docs[text].cast("string").alias("text"))
    return picked.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", doc_id)


def decode_documents(tokens: DataFrame, vocabulary: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Adds `decoded` to token ids: columns `doc_id` (under its own name), `ids` and `decoded`.

    No ids, or null, give an empty text.
    """
    kind = tokens.schema[doc_id].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(vocabulary)
        for batch in batches:
            lists = batch.column(1)
            for low in range(0, len(lists), 200):
                some = lists.slice(low, 200)
                texts = [tool.decode(x or ()) for x in map(_as_list, some)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(low, 200), some, pa.array(texts, pa.string())], ["id", "ids", "decoded"])

    picked = tokens.select(tokens[doc_id].alias("id"), tokens[ids].alias("ids"))
    return picked.mapInArrow(decode, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", doc_id)


def _as_list(value: pa.ListScalar) -> list[int] | None:
    return value.values.to_numpy(zero_copy_only=False).tolist() if value.is_valid else None
