"""Byte-pair encoding and decoding with published vocabularies.

A word's parts and the merge ranks of neighbouring parts lie in two small
arrays.  The lowest rank is searched, its boundary deleted and the two ranks
beside it renewed, until no merge is left.  This is done for many new words at
once, one row of the arrays each.  Words are remembered, as most repeat.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.texts import per_batch, table

#: Split pattern of byte-level vocabularies that name none of their own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_MERGE = np.iinfo(np.int32).max
PAD = 0xFFFF
#: Widths of the arrays that words are sorted into; longer words are merged singly with a heap.
WIDTHS = (6, 10, 16, 28, 64)
REMEMBERED = 400_000
#: Characters of text whose new words are merged together.
GROUP_CHARS = 1 << 20


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Vocabulary(dict):
    """One tokenizer file.  As a mapping it holds the packed ids of stretches between spaces."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, before = spec["model"], spec["pre_tokenizer"]
        steps = before.get("pretokenizers", [before])
        normal = spec["normalizer"] or {}
        normal = {x["type"] for x in normal.get("normalizers", [normal]) if x}
        unknown = normal - {"NFC", "Replace", "Lowercase"} | {x["type"] for x in steps} - {"Split", "ByteLevel"}
        if model["type"] != "BPE" or unknown or len(model["vocab"]) > PAD:
            raise ValueError(f"{path}: not a byte-level BPE vocabulary of a known form: {unknown}")
        self.lower, self.nfc = "Lowercase" in normal, "NFC" in normal
        own = next((x["pattern"]["Regex"] for x in steps if x["type"] == "Split"), None)
        #: Without an own pattern a word takes the space before it along.
        self.spaced = own is None
        self.split = regex.compile(own or BYTE_LEVEL_PATTERN).findall
        ids, end = model["vocab"], model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.first = np.array([ids[c] for c in letters], np.uint32)
        self.last = np.array([ids[c + end] for c in letters], np.uint32)
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in reversed(list(enumerate(pairs)))}
        self.merged = np.array([ids[a + b] for a, b in pairs], np.uint32)
        codes = np.array([a << 16 | b for a, b in self.ranks], np.uint32)
        order = np.argsort(codes)
        self.codes, self.code_ranks = codes[order], np.array(list(self.ranks.values()), np.int32)[order]
        # Ranks of two neighbouring bytes, the second inside or at the end of a word; row and column 256 are padding.
        first, after = np.append(self.first, PAD), np.concatenate([self.first, self.last, [PAD]]).astype(np.uint32)
        self.symbols = after
        self.byte_ranks = self._rank(first[:, None].astype(np.uint32), after[None, :]).astype(np.int32)
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        names = {i: t for t, i in (ids | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.bytes = {c: i for i, c in enumerate(letters)}
        self.joined_bytes = (spec["decoder"] or {}).get("type") == "ByteLevel"

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        code = left << 16 | right
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[at] == code, self.code_ranks[at], NO_MERGE)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word after all merges, lowest rank first, leftmost among equals."""
        out: list[bytes] = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        low = 0
        for width in WIDTHS:
            rows = np.flatnonzero((sizes > low) & (sizes <= width))
            low = width
            if len(rows):
                n = sizes[rows]
                inside = np.arange(width) < n[:, None]
                raw = np.full(inside.shape, 512, np.int32)
                raw[inside] = np.frombuffer(b"".join([words[i] for i in rows.tolist()]), np.uint8)
                raw[np.arange(len(rows)), n - 1] += 256
                self._merge_rows(self.symbols[raw], self.byte_ranks[np.minimum(raw[:, :-1], 256), raw[:, 1:]], n, rows, out)
        for i in np.flatnonzero(sizes > low):
            out[i] = self._merge_long(words[i])
        return out

    def _merge_rows(self, parts: np.ndarray, ranks: np.ndarray, n: np.ndarray, rows: np.ndarray,
                    out: list[bytes]) -> None:
        while len(rows):
            if ranks.shape[1]:
                i = ranks.argmin(1)
                best = ranks[np.arange(len(rows)), i]
            else:
                best = np.full(len(rows), NO_MERGE)
            done = np.flatnonzero(best == NO_MERGE)
            if len(done):
                packed, step = parts[done].astype("<u4").tobytes(), 4 * parts.shape[1]
                for k, (row, size) in enumerate(zip(rows[done].tolist(), n[done].tolist())):
                    out[row] = packed[k * step:k * step + 4 * size]
                left = np.flatnonzero(best != NO_MERGE)
                if not len(left):
                    return
                parts, ranks, n, rows, i, best = parts[left], ranks[left], n[left], rows[left], i[left], best[left]
            every, width = np.arange(len(rows)), ranks.shape[1]
            parts[every, i] = self.merged[best]
            stay = np.arange(width + 1) != (i + 1)[:, None]
            parts = parts[stay].reshape(len(rows), width)
            ranks = ranks[stay[:, 1:]].reshape(len(rows), width - 1)
            n = n - 1
            k = np.flatnonzero(i > 0)
            ranks[k, i[k] - 1] = self._rank(parts[k, i[k] - 1], parts[k, i[k]])
            k = np.flatnonzero(i < width - 1)
            ranks[k, i[k]] = self._rank(parts[k, i[k]], parts[k, i[k] + 1])

    def _merge_long(self, word: bytes) -> bytes:
        parts = self.first[np.frombuffer(word, np.uint8)].tolist()
        parts[-1] = int(self.last[word[-1]])
        n, get = len(parts), self.ranks.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(get(p), i, p) for i, p in enumerate(zip(parts, parts[1:])) if p in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or (parts[i], parts[j]) != pair:
                continue
            parts[i], parts[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (found := get((parts[a], parts[b]))) is not None:
                    heapq.heappush(heap, (found, a, (parts[a], parts[b])))
        return np.array([p for p in parts if p >= 0], "<u4").tobytes()

    def _normal(self, text: str) -> str:
        if self.nfc and not text.isascii():
            text = unicodedata.normalize("NFC", text)
        # Letter by letter: a final sigma is not treated apart.
        return text.replace("\u03a3", "\u03c3").lower() if self.lower else text

    def _stretches(self, text: str) -> list[str]:
        """The text cut where no word can reach across.

        With words that take their space along, a cut before each space is safe
        only while spaces stand singly between other characters.
        """
        if not self.spaced:
            return self._normal(text).split(" ")
        if "  " in text or text[:1].isspace() or text[-1:].isspace() or "\n " in text:
            return [text]
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]

    def _learn(self, stretches: set[str]) -> None:
        """Remember the ids of new stretches; those of letters alone are single words."""
        new = stretches - self.keys()
        plain = [s for s in new if (s[1:] if self.spaced and s[:1] == " " else s).isalpha()]
        mixed = list(new.difference(plain))
        words = [self.split(s) for s in mixed]
        parts = list({w for ws in words for w in ws} - self.keys() - set(plain))
        singles = plain + parts
        self.update(zip(singles, self.merge_words(list(map(str.encode, singles)))))
        for s, ws in zip(mixed, words):
            self[s] = b"".join(map(self.__getitem__, ws))

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        start = 0
        while start < len(texts):
            end, chars = start, 0
            while end < len(texts) and chars < GROUP_CHARS:
                chars += len(texts[end])
                end += 1
            group = [[(p, self.special.get(p), self._stretches(p) if p not in self.special else ())
                      for p in (self.specials.split(t) if any(s in t for s in self.special) else [t]) if p]
                     for t in texts[start:end]]
            if len(self) > REMEMBERED:
                self.clear()
            self._learn({s for pieces in group for _, _, stretches in pieces for s in stretches})
            for pieces in group:
                yield b"".join([b"".join(map(self.__getitem__, stretches)) if special is None
                                else special.to_bytes(4, "little") for _, special, stretches in pieces])
            start = end

    def encode(self, text: str) -> bytes:
        return next(self.encode_all([text]))

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; vocabularies without a decoder give their tokens parted by spaces."""
        tokens = map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist())
        if not self.joined_bytes:
            return " ".join(tokens)
        return bytes(self.bytes[c] for c in "".join(tokens) if c in self.bytes).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary in a file, loaded once per Python process."""
    return Vocabulary(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded(text: Column, path: str) -> Column:
    """Binary column of packed ids; null and empty texts give no ids."""
    return per_batch(vocabulary_rows(path, lambda known, ids: (ids,)), {"ids": "binary"})(text)["ids"]


def vocabulary_rows(path: str, row: Callable[[Vocabulary, bytes], tuple]) -> Callable[[list[str]], list[tuple]]:
    """A function that encodes a batch of texts and gives ``row(vocabulary, ids)`` for each."""
    def run(texts: list[str]) -> list[tuple]:
        known = vocabulary(path)
        return [row(known, ids) for ids in known.encode_all(texts)]
    return run


def decoded(ids: Column, path: str) -> Column:
    """Text of a column of packed ids."""
    def run(packed: pa.Array) -> pa.Array:
        return pa.array([vocabulary(path).decode(x or b"") for x in packed.to_pylist()], pa.string())
    run.__annotations__ = {"packed": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "string")(ids)


def _digests(known: Vocabulary, ids: bytes) -> tuple:
    return (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(known.decode(ids).encode()).hexdigest())


def token_digests(text: Column, path: str) -> Column:
    """Struct of the number of ids, and SHA-256 digests of the ids and of the text they decode to."""
    fields = {"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"}
    return per_batch(vocabulary_rows(path, _digests), fields)(text)


def document_tokens(spark: SparkSession, tables_dir: str, vocabulary_file: str | None = None) -> DataFrame:
    """Encode and decode every document; digests stand for the ids and the decoded texts."""
    path = vocabulary_file or tokenizer_file("word_bpe_49k.json")
    docs = table(spark, tables_dir, "documents")
    return docs.select("doc_id", token_digests(F.col("text"), path).alias("t")).select("doc_id", "t.*")
