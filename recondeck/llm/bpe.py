"""Byte-pair encoding by longest matches, and decoding by an offset table.

Merging symbols pair by pair takes many steps for a long word. But two tokens stand
side by side in a word's encoding exactly if no merge crosses the border between them,
which depends on these two alone. So the encoder takes the longest token at each place,
keeps it if it is compatible with the token before, and otherwise tries the next shorter
one or steps back. A place found to be a dead end is never tried again: each place
is left at most once by each token that starts there."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Added to the code of a word's last symbol, so that it differs from the same symbol inside a word.
LAST = 0x1000
NEVER = 1 << 60
#: Bytes of the longest chunk whose ids are kept: longer ones hardly ever come again.
LONGEST_KEPT = 64
#: A run of letters and a mark after it; such chunks are most of a text.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]?)")


class Borders(dict):
    """Which pairs of tokens may stand side by side, worked out when first asked."""

    def __init__(self, merges: dict, parts: dict) -> None:
        self.merges, self.parts = merges, parts

    def stays(self, left: int, right: int, before: int = NEVER) -> bool:
        """Whether no merge earlier than `before` crosses the border.

        Goes back through the merges that made both tokens, the latest first. The
        symbols that meet at the border at some time are merged if their pair is
        due before either has grown on; of equal pairs the leftmost goes first."""
        left_grows = right_grows = before
        while True:
            due = self.merges.get((left, right), NEVER)
            if due < left_grows and due <= right_grows and due != NEVER:
                return False
            made_left, made_right = self.parts.get(left), self.parts.get(right)
            if made_left is None and made_right is None:
                return True
            if made_left is None or made_right is not None and made_right[0] >= made_left[0]:
                right_grows, right = made_right[0], made_right[1]
            else:
                left_grows, left = made_left[0], made_left[2]

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) > 400_000:
            self.clear()
        self[pair] = answer = self.stays(*pair)
        return answer


class Encoder(dict):
    """Encodes texts as a tokenizer file says, and keeps the ids of the
    chunks between blanks that it has met. After `cache` new ones, those not met
    since the last time are forgotten.

    The file must hold byte-level BPE that drops white space, so that a text can be
    taken chunk by chunk; other files are refused."""

    def __init__(self, path: str, cache: int = 400_000) -> None:
        from tokenizers import Tokenizer
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, added = spec["model"], spec["added_tokens"]
        tokenizer = Tokenizer.from_file(path)
        if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
            raise ValueError(f"{path} is no byte-level BPE that drops white space")
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.suffix = model.get("end_of_word_suffix") or ""
        vocab = {self._symbols(token): i for token, i in model["vocab"].items()}
        plain = not any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in added)
        known = model["type"] == "BPE" and not model.get("continuing_subword_prefix") and not model.get("ignore_merges")
        if not (plain and known and [w for w, _ in self.split(self.normalize("a \n b"))] == ["a", "b"]):
            raise ValueError(f"{path} is no byte-level BPE that drops white space")
        self.special = {t["content"]: t["id"] for t in added}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

        merges, parts = {}, {}
        for rank, (a, b) in enumerate(m.split(" ") if isinstance(m, str) else m for m in model["merges"]):
            left, right, whole = (vocab[self._symbols(x)] for x in (a, b, a + b))
            merges[left, right] = rank
            parts[whole] = rank, left, right
        self.borders = Borders(merges, parts)
        # A token that its own text doesn't encode to can't occur and would only mislead.
        reached = {s: i for s, i in vocab.items()
                   if i not in parts or self.borders.stays(parts[i][1], parts[i][2], parts[i][0])}
        self.size = {i: len(s) for s, i in reached.items()}
        self.shorter = {i: next((reached[s[:n]] for n in range(len(s) - 1, 0, -1) if s[:n] in reached), None)
                        for s, i in reached.items()}
        self.longest = ahocorasick.Automaton()
        for s, i in reached.items():
            self.longest.add_word(s[::-1], i)  # read backwards, a match ends where the token starts
        self.longest.make_automaton()
        self.cache, self.older = cache, {}
        # Byte-level symbols of all 256 bytes: printable ones stand for themselves, the rest follow from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.symbols = {b: 256 + i for i, b in enumerate(hidden)}
        probe = "Àb".lower().encode().decode("latin-1").translate(self.symbols)
        self.plain = [w for w, _ in self.split(self.normalize("Àb,"))] == [probe, ","]

    def _symbols(self, token: str) -> str:
        """The token with the end of a word marked in its last symbol's code."""
        if self.suffix and token.endswith(self.suffix) and len(token) > len(self.suffix):
            token = token[:-len(self.suffix)]
            return token[:-1] + chr(ord(token[-1]) + LAST)
        return token

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, given in byte-level symbols."""
        if self.suffix:
            word = word[:-1] + chr(ord(word[-1]) + LAST)
        size, borders, last = self.size, self.borders, len(word) - 1
        # By the place where a match starts, counted from the word's end; the longest match comes first.
        longest = dict(list(self.longest.iter(word[::-1]))[::-1])
        ids: list[int] = []
        at, dead, token = last, set(), longest.get(last)
        while at >= 0:
            while token is not None and (at - size[token] in dead or ids and not borders[ids[-1], token]):
                token = self.shorter[token]
            if token is not None:
                ids.append(token)
                at -= size[token]
                token = longest.get(at)
            else:
                dead.add(at)
                token = ids.pop()
                at += size[token]
                token = self.shorter[token]
        return ids

    def __missing__(self, chunk: bytes) -> bytes:
        raw = self.older.get(chunk)
        if raw is None:
            raw = self.encode_chunk(chunk)
        if len(chunk) <= LONGEST_KEPT:
            self[chunk] = raw
        return raw

    def encode_chunk(self, chunk: bytes) -> bytes:
        """The ids of a chunk without blanks, as `encode` gives them."""
        ids: list[int] = []
        text = chunk.decode()
        if self.plain and (match := PLAIN.fullmatch(text)):
            word, mark = match.groups()
            if mark:
                return self[word.encode()] + self[mark.encode()]
            ids = self.encode_word(word.lower().encode().decode("latin-1").translate(self.symbols))
        else:
            for part in self.cut.split(text):
                if part in self.special:
                    ids.append(self.special[part])
                elif part:
                    for word, _ in self.split(self.normalize(part)):
                        ids += self.encode_word(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if len(self) > self.cache:
            self.older = dict(self)
            self.clear()
        raw = text.encode("utf-8", "replace").replace(b"\n", b" ")
        if self.plain and b"<" not in raw:  # lower case saves entries, but special tokens must stay as they are
            raw = raw.lower()
        return b"".join(map(self.__getitem__, raw.split(b" ")))


class OffsetTable:
    """All tokens' texts, each with a blank after it, in one piece of memory, and where each begins."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        names = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        table = [(names.get(i, "") + " ").encode() for i in range(max(names) + 1)]
        self.text = np.frombuffer(b"".join(table), "u1")
        self.offsets = np.cumsum([0, *map(len, table)])

    def decode(self, ids: bytes, at_once: int = 1 << 20) -> str:
        """The tokens' texts with blanks between them."""
        numbers, out = np.frombuffer(ids, "<u4").astype("int64"), []
        for at in range(0, len(numbers), at_once):
            starts, ends = self.offsets[numbers[at:at + at_once]], self.offsets[numbers[at:at + at_once] + 1]
            sizes = ends - starts
            places = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
            out.append(self.text[places].tobytes())
        return b"".join(out)[:-1].decode()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One for each Python process, so that tasks share what it has learned."""
    return Encoder(path)


@lru_cache(maxsize=2)
def offset_table(path: str) -> OffsetTable:
    """One for each Python process."""
    return OffsetTable(path)


def in_parts(values: pa.Array | pa.RecordBatch, size: int = 256) -> Iterator[pa.Array | pa.RecordBatch]:
    """Some hundred values at a time. As Python objects, the texts of a whole batch take several times their room."""
    return (values.slice(at, size) for at in range(0, len(values), size))


def changed(values: pa.Array, change: Callable, kind: pa.DataType) -> pa.Array:
    """`change` of every value."""
    parts = [pa.array([change(v) for v in part.to_pylist()], kind) for part in in_parts(values)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def encode(text: Column, tokenizer_path: str) -> Column:
    """Each text's token ids, as binary with four bytes for an id, the lowest first.

    A null text counts as empty and gives no ids. The tokenizer's file must lie at
    that path on every machine."""
    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return changed(texts, encoder(tokenizer_path).encode, pa.binary())

    return ids(F.coalesce(text, F.lit("")))


def decode(ids: Column, tokenizer_path: str) -> Column:
    """The text of token ids made by `encode`, special tokens included. A null gives an empty text."""
    @F.arrow_udf("string")
    def text(values: pa.Array) -> pa.Array:
        return changed(values, offset_table(tokenizer_path).decode, pa.string())

    return text(F.coalesce(ids, F.lit(b"")))


def encode_and_decode(text: Column, tokenizer_path: str) -> Column:
    """Each text's `ids` as `encode` gives them and the `text` that `decode` makes of them.

    One Python process does both for a task: processes serve either step in turn,
    and with two for a task, each would come to hold the encoder's memory."""
    @F.arrow_udf("struct<ids: binary, text: string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = changed(texts, encoder(tokenizer_path).encode, pa.binary())
        return pa.StructArray.from_arrays([ids, changed(ids, offset_table(tokenizer_path).decode, pa.string())], ["ids", "text"])

    return both(F.coalesce(text, F.lit("")))
