"""Byte-pair encoding and decoding with a published vocabulary.

A text is cut into pieces (a word with the space before it, a run of digits,
punctuation or white space) and each piece's bytes are merged pair by pair in
the order of the merge ranks. Pending pairs wait in a priority queue; symbols
form a doubly linked list, so a merge touches its neighbours only, and queue
entries whose pair has changed meanwhile are skipped. A piece of n bytes takes
O(n log n) steps. Decoding concatenates the vocabulary's byte strings.

Spark deals the documents out; each worker keeps the results of recent pieces
in a cache of fixed size, as few distinct pieces make up most of a corpus.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from keelson import session

VOCABULARY = "byte_bpe_50k.json"
# How the vocabulary's authors cut texts into pieces.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space whose cut at a blank would depend on what follows it.
LONG_GAP = re.compile(r"\s (?=\s|$)")


class Cache(dict):
    """Results of ``compute`` for keys seen lately: emptied when it holds
    ``limit`` entries, and keys too long to recur are not kept."""

    def __init__(self, compute: Callable, limit: int = 400_000, longest: int = 40):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def byte_letters() -> dict[int, str]:
    """The printable letter that vocabulary files write for each byte: itself
    if it is visible in Latin-1, else the next free one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Vocabulary:
    """Merge ranks and byte strings of one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, letters = spec["model"]["vocab"], byte_letters()
        to_byte = {letter: b for b, letter in letters.items()}
        self.first = [ids[letters[b]] for b in range(256)]
        self.ranks: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.ranks[ids[left] << 32 | ids[right]] = rank
            self.merged.append(ids[left + right])
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.strings = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.strings[i] = bytes(to_byte[c] for c in token if c in to_byte)
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self.sections = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") \
            if self.special else None
        self.pieces = Cache(self._merge)
        self.chunks = Cache(lambda chunk: self._encode_plain(" " + chunk))

    def _merge(self, piece: str) -> bytes:
        """Token ids of one piece, as bytes of 32-bit integers."""
        symbols = [self.first[b] for b in piece.encode()]
        n, ranks = len(symbols), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue = [rank * n + i for i in range(n - 1)
                 if (rank := ranks.get(symbols[i] << 32 | symbols[i + 1])) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), n)
            j = after[i]
            if symbols[i] < 0 or j >= n or ranks.get(symbols[i] << 32 | symbols[j]) != rank:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = self.merged[rank], -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (rank := ranks.get(symbols[i] << 32 | symbols[k])) is not None:
                    heapq.heappush(queue, rank * n + i)
            h = before[i]
            if h >= 0 and (rank := ranks.get(symbols[h] << 32 | symbols[i])) is not None:
                heapq.heappush(queue, rank * n + h)
        return np.array([s for s in symbols if s >= 0], "<i4").tobytes()

    def _encode_plain(self, text: str) -> bytes:
        return b"".join([self.pieces[piece] for piece in PIECE.findall(text)])

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text. Special tokens in the text keep their id."""
        if self.sections and any(token in text for token in self.special):
            return b"".join([np.array([self.special[part]], "<i4").tobytes()
                             if part in self.special else self.encode_section(part)
                             for part in self.sections.split(text)])
        return self.encode_section(text)

    def encode_section(self, text: str) -> bytes:
        # A piece never reaches across the blank after a word, so texts with
        # single blanks are looked up chunk by chunk.
        if not text or LONG_GAP.search(text):
            return self._encode_plain(text)
        first, *rest = text.split(" ")
        return self._encode_plain(first) + b"".join(map(self.chunks.__getitem__, rest))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def vocabulary(folder: str | None, name: str = VOCABULARY) -> Vocabulary:
    """The vocabulary, loaded once per worker; ``folder`` defaults to the
    environment variable ``TOKENIZER_DIR``."""
    return Vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def encode(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id`` and the token ids (``ids``, a list of int) of every row's
    whole ``text``. Null and empty texts have no ids; other columns are
    left out, repeated rows stay repeated, no rows give no rows."""
    session.ship_package(docs.sparkSession)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(folder)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = [words.encode(text or "") for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *[len(ids) // 4 for ids in found]], dtype="int32")
                ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]),
                                            [None, pa.py_buffer(b"".join(found))])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), ids)],
                    ["doc_id", "ids"])

    return (docs.selectExpr("cast(doc_id as long) doc_id", "text")
            .mapInArrow(encoded, "doc_id long, ids array<int>"))


def decode(encoded: DataFrame, folder: str | None = None) -> DataFrame:
    """Add ``decoded``, the text of the token ids in ``ids`` (null: empty), to
    ``doc_id`` and ``ids``. Special tokens are written out."""
    session.ship_package(encoded.sparkSession)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(folder)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [words.decode(ids.values.to_numpy().tolist() if ids.is_valid else [])
                         for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(
        decoded, "doc_id long, ids array<int>, decoded string")
