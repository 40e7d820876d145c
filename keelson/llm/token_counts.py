"""Token counts of whole texts, without moving words between machines.

Counting needs the number of tokens of each segment of a text (``segments``),
not the tokens. It is looked up in two tiers. A first pass counts segments
within each task, merges the tasks' short lists in a tree, and gives every
worker a table with the token numbers of the most frequent ones. Segments that
are not in it are encoded by the library, and the worker keeps their numbers.
Both tables only save work: each has a fixed size, and results do not depend
on what they hold.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from keelson import session
from keelson.llm.segments import LONGEST, segments

VOCABULARY = "piece_bpe_32k.model"
FREQUENT = 1 << 17
KEPT = 1 << 19


@lru_cache(maxsize=2)
def encoder(folder: str | None, name: str = VOCABULARY) -> SentencePieceProcessor:
    """The vocabulary, loaded once per worker; ``folder`` defaults to the
    environment variable ``TOKENIZER_DIR``."""
    return SentencePieceProcessor(
        model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def most_frequent(counts: Counter, size: int) -> Counter:
    return Counter(dict(counts.most_common(size))) if len(counts) > size else counts


def frequent_segments(docs: DataFrame, size: int = FREQUENT) -> list[str]:
    """About the ``size`` most frequent segments of all texts. Tasks forget rare
    segments when their own list is full, so the order is not exact."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update((text.as_py() or "").split(" "))
                if len(found) > 4 * size:
                    found = most_frequent(found, size)
        found = most_frequent(
            Counter({s: n for s, n in found.items() if n > 1 and 0 < len(s) <= LONGEST}), size)
        yield pa.RecordBatch.from_pydict(
            {"segments": pa.array([list(found)], pa.list_(pa.string())),
             "counts": pa.array([list(found.values())], pa.list_(pa.int64()))})

    lists = (docs.select("text").mapInArrow(counted, "segments array<string>, counts array<long>")
             .rdd.map(lambda row: Counter(dict(zip(row["segments"], row["counts"])))))
    merge = lambda a, b: most_frequent(a + b, size)
    return list(lists.treeAggregate(Counter(), merge, merge))


class TokenCounter:
    """Numbers of tokens of texts, from ``frequent`` and what was found lately."""

    def __init__(self, frequent: dict[str, int], library: SentencePieceProcessor):
        self.frequent, self.library = frequent, library
        self.recent: dict[str, int] = {}

    def count(self, text: str) -> int:
        total, rest = self._look_up(self.frequent, segments(text))
        if rest:
            more, new = self._look_up(self.recent, rest)
            lengths = [len(ids) for ids in self.library.encode(new, num_threads=1)] if new else []
            if len(self.recent) > KEPT:
                self.recent.clear()
            self.recent.update((s, n) for s, n in zip(new, lengths) if len(s) <= LONGEST)
            total += more + sum(lengths)
        return total

    @staticmethod
    def _look_up(table: dict[str, int], wanted: list[str]) -> tuple[int, list[str]]:
        """Sum over the segments in ``table``, and the others."""
        found = list(map(table.get, wanted))
        if None not in found:
            return sum(found), []
        return sum(filter(None, found)), [s for s, n in zip(wanted, found) if n is None]


def token_count(docs: DataFrame, folder: str | None = None, size: int = FREQUENT) -> Column:
    """The number of tokens of ``docs.text`` without begin, end or other added
    tokens (a long). Null and empty texts have none; special tokens written in a
    text count as the library counts them."""
    session.ship_package(docs.sparkSession)
    frequent = frequent_segments(docs, size)
    ids = encoder(folder).encode(frequent, num_threads=1) if frequent else []
    shared = docs.sparkSession.sparkContext.broadcast(dict(zip(frequent, map(len, ids))))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(shared.value, encoder(folder))
        for texts in batches:
            yield pa.array([counter.count(text.as_py() or "") for text in texts], pa.int64())

    # Marked so that a later filter on it does not run it a second time.
    return count.asNondeterministic()(docs["text"])


def measure(docs: DataFrame, max_tokens: int = 4096, folder: str | None = None) -> DataFrame:
    """``doc_id, n_bytes`` (in UTF-8), ``n_tokens`` and ``over_limit`` of every
    row's whole text. A null text is an empty one; other columns are left out,
    repeated rows stay repeated, no rows give no rows."""
    counted = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(docs, folder).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
