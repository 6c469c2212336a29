"""Byte-level BPE encoding and decoding of whole texts.

The encoder finds, with one Aho-Corasick pass over a word, the longest token that starts at every
byte. It then walks the word left to right, takes the longest token that may stand after the one
before it, and steps back where no token fits. Whether two tokens may stand side by side is a
property of the pair alone: they may if merging their joined bytes gives the two tokens again. The
walk visits each byte a bounded number of times and its result is exactly that of applying the
merges in order.

Words repeat, so each Python worker keeps the ids of the words it has met, up to a fixed number.
Decoding looks up every id in a table of offsets into the joined bytes of the vocabulary.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.frames import documents

#: White space as the tokenizer's split pattern understands it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: How byte-level vocabularies split a text before merging.
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: A space before a visible character always starts a new piece, so texts can be cut there first.
CUT = re.compile(r" (?=\S)")
#: Words whose ids a Python worker keeps; a full store is emptied and filled anew.
KEPT_WORDS = 800_000
NEVER = 1 << 60


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class _WordIds(dict):
    """Ids, as little-endian bytes, of the words met so far that stand after a given prefix."""

    def __init__(self, codec: BpeCodec, prefix: str):
        super().__init__()
        self.codec, self.prefix = codec, prefix

    def __missing__(self, word: str) -> bytes:
        text, codec = self.prefix + word, self.codec
        pieces = [text] if word.isalpha() else SPLIT.findall(text)
        if len(pieces) < 2:
            ids = array("I", codec.encode_piece(text.encode().decode("latin-1"))).tobytes() if text else b""
        else:
            ids = b"".join([codec.after_space[p[1:]] if p[0] == " " else codec.bare[p] for p in pieces])
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(word) < 100:
            self[word] = ids
        return ids


class BpeCodec:
    """Encoder and decoder of one byte-level vocabulary file (``tokenizers`` JSON)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        byte_of = {char: byte for byte, char in byte_characters().items()}
        vocabulary = spec["model"]["vocab"]
        spelled = {token: bytes(byte_of[c] for c in token) for token in vocabulary}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        by_id = {i: spelled[token] for token, i in vocabulary.items()}
        by_id |= {i: text.encode() for text, i in self.special.items()}
        size = max(by_id) + 1
        texts = [by_id.get(i, b"") for i in range(size)]
        self.table = np.frombuffer(b"".join(texts), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])

        self.length = [len(t) for t in texts]
        self.rank = [-1] * size
        self.halves: list[tuple[int, int]] = [(-1, -1)] * size
        self.merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair, whole = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self.merged[pair] = rank
            self.rank[whole], self.halves[whole] = rank, pair
        plain = {spelled[token].decode("latin-1"): i for token, i in vocabulary.items() if token not in self.special}
        self.longest = ahocorasick.Automaton()
        for token, i in plain.items():
            self.longest.add_word(token, i)
        self.longest.make_automaton()
        self.shorter = [-1] * size
        for token, i in plain.items():
            self.shorter[i] = next((plain[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in plain), -1)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.after_space, self.bare = _WordIds(self, " "), _WordIds(self, "")
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def fits(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens gives the same two tokens.

        Follows the two tokens that touch the seam back in time, undoing the later merge first. A
        merge over the seam that comes before either of them was absorbed would have won. Of equal
        merges in a row, the leftmost goes first.
        """
        end_left = end_right = NEVER
        while True:
            over = self.merged.get((left, right), NEVER)
            if over < end_left and over <= end_right and over != NEVER:
                return False
            if self.rank[left] > self.rank[right]:
                end_left, left = self.rank[left], self.halves[left][1]
            elif self.rank[right] >= 0:
                end_right, right = self.rank[right], self.halves[right][0]
            else:
                return True

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece of the split, given as one character per byte."""
        size, length, pairs = len(piece), self.length, self.pairs
        longest = [0] * (size + 1)
        for end, token in self.longest.iter(piece):
            longest[end + 1 - length[token]] = token
        ids: list[int] = []
        usable = bytearray(b"\1") * (size + 1)
        at, token = 0, longest[0]
        while at < size:
            end = at + length[token]
            if usable[end]:
                if not ids:
                    fits = True
                elif (fits := pairs.get(pair := (ids[-1], token))) is None:
                    if len(pairs) >= 4 * KEPT_WORDS:
                        pairs.clear()
                    fits = pairs[pair] = self.fits(*pair)
                if fits:
                    ids.append(token)
                    at, token = end, longest[end]
                    continue
            token = self.shorter[token]
            if token < 0:  # nothing fits here: no token may end at this place
                usable[at] = 0
                token = ids.pop()
                at -= length[token]
        return ids

    def _encode_plain(self, text: str) -> bytes:
        first, *rest = CUT.split(text)
        return self.bare[first] + b"".join(map(self.after_space.__getitem__, rest))

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a whole text. The names of special tokens in it become their ids."""
        if not text:
            return np.zeros(0, "<u4")
        if not any(name in text for name in self.special):
            return np.frombuffer(self._encode_plain(text), "<u4")
        return np.frombuffer(b"".join(
            np.array([self.special[part]], "<u4").tobytes() if part in self.special else self._encode_plain(part)
            for part in self.at_special.split(text) if part), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """Text of a sequence of ids; bytes that are no UTF-8 become replacement characters."""
        starts = self.offsets[ids]
        sizes = self.offsets[np.asarray(ids, np.int64) + 1] - starts
        shift = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return self.table[shift + np.arange(len(shift))].tobytes().decode("utf-8", "replace")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def codec(path: str) -> BpeCodec:
    """The codec of a vocabulary file, built once in each Python process."""
    return BpeCodec(path)


def encode(text: Column | str, vocabulary: str) -> Column:
    """Token ids of a text column as an array of integers; a null or empty text has none."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoded = [codec(vocabulary).encode(t) for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
        values = np.concatenate([*encoded, np.zeros(0, "<u4")]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))

    return ids(text)


def decode(ids: Column | str, vocabulary: str) -> Column:
    """The text that a column of token ids spells; null for a null array."""
    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        values, ends = arrays.values.to_numpy(zero_copy_only=False), arrays.offsets.to_numpy()
        return pa.array([codec(vocabulary).decode(values[a:b]) if valid else None
                         for a, b, valid in zip(ends, ends[1:], arrays.is_valid().to_pylist())], pa.string())

    return texts(ids)


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of tokens and digests of both directions.

    Columns: doc_id, n_tokens, ids_sha256 (decimal ids joined by commas), decoded_sha256. A null text
    counts as empty. ``vocabulary`` defaults to the byte-level file in the folder TOKENIZER_DIR.
    """
    path = vocabulary or default_vocabulary()
    encoded = documents(spark, folder).select("doc_id", encode("text", path).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decode("ids", path), 256).alias("decoded_sha256"))
