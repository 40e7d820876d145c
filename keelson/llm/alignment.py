"""Alignment of two tokenizers' tokens, and how often their tokens meet.

Vocabulary A is a byte-level one, B a piece vocabulary. Where a token of A and
one of B end at the same byte, the text is cut; tokens between two cuts form a
group, and all pairs across a group are linked. The libraries report which
characters each token spans. That gives the cuts between characters. A token
that ends inside a character of several bytes is placed by its decoded bytes.

Texts are aligned segment by segment (``segments``); workers keep the result
for recent segments and encode the others many at a time.

Documents are counted per linked pair of ids. The counts of the most frequent
pairs (a fixed number) go to every worker; the rest, which grows with the
corpus, is joined by Spark.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from keelson import session
from keelson.llm import tables
from keelson.llm.bpe import byte_letters
from keelson.llm.segments import LONGEST, segments

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
FREQUENT = 1 << 20
TOGETHER = 100   # segments encoded at once
KEPT = 600_000   # segments whose alignment a worker keeps


def byte_positions(text: str, ends: np.ndarray, inside: np.ndarray,
                   lengths: np.ndarray) -> np.ndarray:
    """Where tokens end, in bytes. ``ends`` are their last characters' ends;
    tokens marked ``inside`` stop within a character and are placed by the
    decoded ``lengths`` of all tokens up to them."""
    if text.isascii():
        return ends
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    widths = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
    found = np.concatenate([[0], np.cumsum(widths)])[ends]
    return np.where(inside, np.cumsum(lengths), found)


class Aligner:
    """Alignments of segments. One is ``(tokens of A and B, groups, links)``:
    both numbers in one integer, the groups as text, and each link as a 64-bit
    id pair; None if the tokens do not spell the segment."""

    def __init__(self, folder: str):
        self.a = Tokenizer.from_file(os.path.join(folder, BYTE_VOCABULARY))
        self.a.encode_special_tokens = True  # in a text they are ordinary characters
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
        letters = {letter: byte for byte, letter in byte_letters().items()}
        ids = range(self.a.get_vocab_size())
        self.a_bytes = [bytes(letters[c] for c in self.a.id_to_token(i) if c in letters) for i in ids]
        self.b_bytes = [bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i)
                        else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece, range(len(self.b))))]
        self.a_lengths = np.array(list(map(len, self.a_bytes)))
        self.b_lengths = np.array(list(map(len, self.b_bytes)))
        self.names = list(map(str, range(max(len(self.a_bytes), len(self.b_bytes)))))
        self.known: dict[str, tuple | None] = {}

    def align(self, text: str) -> list[tuple | None]:
        """The alignments of the text's segments, in order."""
        parts = segments(text)
        found = list(map(self.known.get, parts))
        if None in found:
            new = list({part for part, x in zip(parts, found) if x is None and part not in self.known})
            if len(self.known) > KEPT:
                self.known.clear()
                new = list(set(parts))
            for at in range(0, len(new), TOGETHER):
                some = new[at:at + TOGETHER]
                self.known.update(zip(some, self._align_all(some)))
            found = list(map(self.known.get, parts))
            for part in new:
                if len(part) > LONGEST:
                    del self.known[part]
        return found

    def _align_all(self, parts: list[str]) -> list[tuple | None]:
        """Alignments of several segments, encoded as one text."""
        if len(parts) > 1 and any("▁" in part or part[:1].isspace() or part[-1:].isspace()
                                  for part in parts):
            return [self._align_all([part])[0] for part in parts]
        text = " " + " ".join(parts)
        a = self.a.encode(text, add_special_tokens=False)
        b = self.b.encode(text[1:], return_type="offset_mapping")
        a_ids, b_ids = np.array(a.ids), np.array(b["ids"])
        if (b"".join([self.a_bytes[i] for i in a.ids]) != text.encode()
                or b"".join([self.b_bytes[i] for i in b["ids"]]) != text.encode()):
            return [None] if len(parts) == 1 else [self._align_all([part])[0] for part in parts]
        spans, b_spans = np.array(a.offsets), np.array(b["offsets"]) + 1
        b_spans[0, 0] = 0
        # A token of A that ends inside a character shares it with the next
        # one; B gives a character to the last of its bytes only.
        a_ends = byte_positions(text, spans[:, 1], np.append(spans[1:, 0] < spans[:-1, 1], False),
                                self.a_lengths[a_ids])
        b_ends = byte_positions(text, b_spans[:, 1], b_spans[:, 0] == b_spans[:, 1],
                                self.b_lengths[b_ids])
        cuts = np.intersect1d(a_ends, b_ends)
        a_from = np.concatenate([[0], np.searchsorted(a_ends, cuts, "right")])
        b_from = np.concatenate([[0], np.searchsorted(b_ends, cuts, "right")])
        n_b = np.diff(b_from)
        # Every token of A beside every token of B of its group.
        group = np.repeat(np.arange(len(cuts)), np.diff(a_from))
        times = n_b[group]
        first = np.cumsum(times) - times
        partner = np.arange(times.sum()) - np.repeat(first - b_from[group], times)
        links = (np.repeat(a_ids, times) << 32 | b_ids[partner]).astype("<i8").tobytes()
        link_from = np.append(first, len(partner))[a_from].tolist()
        a_names = [self.names[i] for i in a.ids]
        b_names = [self.names[i] for i in b["ids"]]
        ends = np.cumsum([len(part.encode()) + 1 for part in parts])
        group_from = [0, *np.searchsorted(cuts, ends, "right").tolist()]
        a_from, b_from = a_from.tolist(), b_from.tolist()
        groups = [f"{','.join(a_names[i:j])}|{','.join(b_names[k:m])}"
                  for i, j, k, m in zip(a_from, a_from[1:], b_from, b_from[1:])]
        return [((a_from[h] - a_from[g]) << 32 | b_from[h] - b_from[g], ";".join(groups[g:h]),
                 links[8 * link_from[g]:8 * link_from[h]])
                for g, h in zip(group_from, group_from[1:])]


@lru_cache(maxsize=1)
def aligner(folder: str | None) -> Aligner:
    return Aligner(folder or os.environ["TOKENIZER_DIR"])


def digests(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, a ``row_id``, the numbers of tokens,
    groups and links, the checksum of the groups, and its distinct linked pairs
    (``pairs``, packed 64-bit numbers) with how often each is linked (``times``)."""
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, row_id = aligner(folder), TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = []
                for text in part.column("text"):
                    found = tool.align(text.as_py() or "")
                    if not found or None in found:
                        rows.append((row_id, 0, 0, 0, 0, "", b"", b""))
                    else:
                        counts, groups, links = zip(*found)
                        tokens, groups = sum(counts), ";".join(groups)
                        pairs, times = np.unique(np.frombuffer(b"".join(links), "<i8"),
                                                 return_counts=True)
                        rows.append((row_id, tokens >> 32, tokens & 0xFFFFFFFF,
                                     groups.count(";") + 1, int(times.sum()),
                                     hashlib.sha256(groups.encode()).hexdigest(),
                                     pairs.tobytes(), times.astype("<i4").tobytes()))
                    row_id += 1
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *[pa.array(column, kind) for column, kind in zip(
                        zip(*rows), [pa.int64()] * 5 + [pa.string(), pa.binary(), pa.binary()])]],
                    ["doc_id", *COLUMNS, "pairs", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        aligned, "doc_id long, row_id long, n_a long, n_b long, n_groups long, n_links long, "
                 "groups_sha256 string, pairs binary, times binary")


COLUMNS = ["row_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


def count_pairs(digested: DataFrame, flush: int = 1 << 21) -> DataFrame:
    """``pair, n, best``: how many documents hold each linked pair, and whether
    no other pair with the same id of A is in more of them."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, waiting, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            found, at = np.unique(np.concatenate([pairs, *waiting]), return_inverse=True)
            ones = np.ones(size, np.int64)
            return found, np.bincount(at, np.concatenate([counts, ones])).astype(np.int64)

        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])

        for batch in batches:
            for own in batch.column("pairs"):
                waiting.append(np.frombuffer(own.as_py(), "<i8"))
                size += len(waiting[-1])
                if size > flush:
                    pairs, counts = merged()
                    waiting, size = [], 0
                    if len(pairs) > flush:
                        yield sent()
                        pairs, counts = pairs[:0], counts[:0]
        pairs, counts = merged()
        yield sent()

    counts = (digested.select("pairs").mapInArrow(counted, "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")))
    counts = tables.materialise(counts, "pair-counts")
    a = F.shiftright("pair", 32)
    # One row per id of vocabulary A.
    best = counts.groupBy(a.alias("a")).agg(F.max("n").alias("most"))
    return tables.materialise(
        counts.join(F.broadcast(best), a == F.col("a")).select(
            "pair", "n", (F.col("n") == F.col("most")).alias("best")), "pairs")


def align(docs: DataFrame, folder: str | None = None, frequent: int = FREQUENT) -> DataFrame:
    """Alignment figures of every row's whole ``text``: ``doc_id, n_a, n_b,
    n_groups, n_links, n_best`` (links to the partner that shares most documents
    with the id of A, ties included), ``count_sum`` (documents per link, summed)
    and ``groups_sha256``.

    Null and empty texts, and those that the tokens of one vocabulary do not
    spell (it writes blanks with a character of the text), have zeros and an
    empty checksum. Every row is a document of its own, so repeated rows count
    each time; other columns are left out; no rows give no rows.
    """
    session.ship_package(docs.sparkSession)
    digested = tables.materialise(digests(docs, folder), "alignments")
    counts = count_pairs(digested)
    top = counts.orderBy(F.desc("n"), "pair").limit(frequent).toArrow().sort_by("pair")
    shared = docs.sparkSession.sparkContext.broadcast(
        tuple(top.column(name).to_numpy() for name in ("pair", "n", "best")))

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, n, best = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sums, rare, rare_times, ends = [], [], [], [0]
                for pairs, times in zip(part.column("pairs"), part.column("times")):
                    pairs = np.frombuffer(pairs.as_py(), "<i8")
                    times = np.frombuffer(times.as_py(), "<i4")
                    at = np.minimum(np.searchsorted(table, pairs), max(len(table) - 1, 0))
                    known = table[at] == pairs if len(table) else np.zeros(len(pairs), bool)
                    at, often = at[known], times[known].astype(np.int64)
                    sums.append((int(often[best[at]].sum()), int((often * n[at]).sum())))
                    rare.append(pairs[~known])
                    rare_times.append(times[~known])
                    ends.append(ends[-1] + len(rare[-1]))
                left = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate(rare)), pa.array(np.concatenate(rare_times))],
                    ["pair", "times"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("row_id"), *[pa.array(c, pa.int64()) for c in zip(*sums)],
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), left)],
                    ["row_id", "n_best", "count_sum", "rare"])

    found = tables.materialise(digested.select("row_id", "pairs", "times").mapInArrow(
        looked_up, "row_id long, n_best long, count_sum long, "
                   "rare array<struct<pair: long, times: int>>"), "pair-sums")
    tail = (found.select("row_id", F.inline("rare")).join(counts, "pair")
            .select("row_id", F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"),
                    (F.col("times") * F.col("n")).alias("count_sum")))
    sums = (found.select("row_id", "n_best", "count_sum").unionByName(tail)
            .groupBy("row_id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return digested.drop("pairs", "times").join(sums, "row_id").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
