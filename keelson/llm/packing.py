"""Packing of documents into training sequences of a fixed length.

Documents are tokenised and closed with an end token; only those longer than
a sequence are cut. Pieces are then placed by the sum-of-squares rule: for
every possible free length, count the open sequences with that much room, and
put the piece where the sum of the squared counts becomes smallest. That keeps
room of every size at hand, so later pieces find an exact fit.

Pieces are dealt into blocks by hash, each packed by one task. A block holds
enough pieces for a tight packing and a fixed number of them, so a larger
corpus has more blocks, not larger ones.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson import session
from keelson.llm import tables
from keelson.llm.bpe import Cache, byte_letters

VOCABULARY = "word_bpe_49k.json"
LENGTH = 2048
END = (0).to_bytes(4, "little")
PIECES_PER_BLOCK = 100_000
PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


class WordTokenizer:
    """Token ids of texts by the ``tokenizers`` library, with a cache.

    The vocabulary never joins characters across white space, so a text is
    encoded chunk by chunk. A chunk of plain letters and closing punctuation
    goes straight to the library's merge model, any other through the whole
    library.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.runs = Cache(self._run, 300_000)
        self.chunks = Cache(self._chunk, 500_000)

    def _run(self, run: str) -> bytes:
        tokens = self.model.tokenize(run.encode().decode("latin-1").translate(self.letters))
        return b"".join([token.id.to_bytes(4, "little") for token in tokens])

    def _chunk(self, chunk: str) -> bytes:
        if plain := PLAIN.fullmatch(chunk.lower()):
            word, marks = plain.groups()
            return self.runs[word] + self.runs[marks] if marks else self.runs[word]
        ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        return b"".join(map(self.chunks.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def tokenizer(folder: str | None) -> WordTokenizer:
    return WordTokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def pieces(docs: DataFrame, length: int = LENGTH, folder: str | None = None) -> DataFrame:
    """Tokenise every row's whole text: ``doc_id, piece, start, length, ids``.

    ``ids`` holds little-endian unsigned 32-bit ids, the last document piece
    ends with the end token. Null and empty texts are one end token. Repeated
    rows give repeated pieces.
    """
    session.ship_package(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(folder)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(),
                                        part.column("text").to_pylist()):
                    ids = words.encode(text or "") + END
                    rows += [(doc_id, k, at // 4, min(len(ids) - at, 4 * length) // 4,
                              ids[at:at + 4 * length])
                             for k, at in enumerate(range(0, len(ids), 4 * length))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return (docs.selectExpr("cast(doc_id as long) doc_id", "text")
            .mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary"))


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each piece, longest pieces first.

    ``open_counts[g]`` is the number of open sequences with g tokens free.
    Placing a piece of s tokens moves one sequence from g to g - s, which
    changes the sum of squares by 2 * (open[g - s] - open[g] + 1); full and
    empty sequences do not count. Among equals the tightest room is taken.
    """
    open_counts = np.zeros(capacity + 1, np.int64)
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        before, after = open_counts[size:], open_counts[:capacity - size + 1]
        change = np.where(before > 0, 2 * (after - before + 1), np.iinfo(np.int64).max)
        if before[0] > 0:
            change[0] = 1 - 2 * before[0]  # an exact fit closes the sequence
        best = int(np.argmin(change))
        room = size + best
        if before[best] > 0:
            bin_ = rooms[room].pop()
            open_counts[room] -= 1
        else:
            room, bin_, used = capacity, used, used + 1
        sequence[i], offset[i] = bin_, capacity - room
        if room > size:
            rooms[room - size].append(bin_)
            open_counts[room - size] += 1
    return sequence, offset


def pack(cut: DataFrame, length: int = LENGTH,
         pieces_per_block: int = PIECES_PER_BLOCK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` column of 1
    to ``length`` tokens each. All given columns are kept; no rows give none."""
    kept = tables.materialise(cut, "pieces")
    blocks = max(1, round(kept.count() / pieces_per_block))
    columns = kept.columns

    def packed(block: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = place(block["length"].to_numpy(), length)
        return block.assign(sequence_id=block["block"].to_numpy() * 2**32 + sequence,
                            offset=offset).drop(columns="block")

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    block = F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(blocks)).cast("long")
    return (kept.withColumn("block", block).groupBy("block")
            .applyInPandas(packed, f"{schema}, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, length: int = LENGTH, folder: str | None = None) -> DataFrame:
    """Pack whole documents: one row per piece with its place and a checksum of
    its ids; ``sequences`` builds the sequences themselves from the same docs."""
    return pack(pieces(docs, length, folder)
                .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")),
                length)


def sequences(cut: DataFrame, packed: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id, ids`` (little-endian unsigned
    32-bit) and ``doc_ids``, from ``pieces`` and ``pack`` of one corpus with
    unique ``doc_id``."""
    placed = packed.select("doc_id", "piece", "sequence_id", "offset")
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (cut.join(placed, ["doc_id", "piece"]).groupBy("sequence_id").agg(members.alias("m"))
            .select("sequence_id", F.expr("aggregate(m.ids, X'', (all, ids) -> concat(all, ids))")
                    .alias("ids"), F.col("m.doc_id").alias("doc_ids")))
