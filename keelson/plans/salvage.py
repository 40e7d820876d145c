"""Recovering the messages behind the damaged spot of broken files.

Every other job reads a file up to its first undecodable value. Here the rest is
searched for messages: complete maps whose keys are all text, ``class`` among
them. Where one starts it is taken and the search goes on behind it; elsewhere it
goes on one byte further.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import msgpack as mp
from keelson.plans import feed
from keelson.plans.normalise import write_back
from keelson.session import join_checked, new_work_dir, ship_package
from keelson.sources import messages as sm

MARK = "class"  # the key that every message of a receiver has
# The header of a map that is not empty, then that of a text.
_START = re.compile(rb"(?:[\x81-\x8f]|\xde..|\xdf....)[\xa0-\xbf\xd9-\xdb]", re.DOTALL)
_LONGEST_START = 6


class MessageSearch:
    """Searches content that arrives in pieces. It holds only what the message
    under examination may still need."""

    def __init__(self, offset: int):
        self.offset = offset  # of the first byte held
        self.held, self.pieces = b"", []
        self.size, self.enough = 0, 0

    def feed(self, piece: bytes, last: bool = False):
        """Yield ``(offset, message)`` for what is complete with this piece."""
        self.pieces.append(piece)
        self.size += len(piece)
        # A long message is looked at again only when twice as much is there.
        if self.size < self.enough and not last:
            return
        data, pos = self.held + b"".join(self.pieces), 0
        self.enough = 0
        while True:
            start = _START.search(data, pos)
            if start is None:
                pos = len(data) if last else max(pos, len(data) - _LONGEST_START + 1)
                break
            pos = start.start()
            try:
                value, end = mp.decode_at(data, pos)
            except mp.DecodeError as error:
                if error.kind == mp.TRUNCATED and not last:
                    self.enough = 2 * (len(data) - pos)
                    break
                pos += 1
                continue
            message = data[pos:end]
            if MARK in value and all(type(key) is str for key, _, _ in mp.map_entry_spans(message)):
                yield self.offset + pos, message
                pos = end
            else:
                pos += 1
        self.held, self.pieces = data[pos:], []
        self.size = len(self.held)
        self.offset += pos


def recovered(frame: DataFrame) -> DataFrame:
    """``source_file, offset, out_raw``: every message behind the first undecodable
    value of its file, with the position of its first byte in the file's content.

    Only the ends of broken files are shuffled. The end of one file is searched by
    one task, piece by piece, as each message decides where the next may start.
    """
    ship_package(frame.sparkSession)
    broken = sm.error_report(frame).select("source_file", "failed_seq", "offset")
    ends = (join_checked(frame, broken, "source_file").where("seq >= failed_seq")
            .select("source_file", "seq", "offset", "raw")
            .repartition("source_file").sortWithinPartitions("source_file", "seq"))

    def search(batches):
        name, current = None, None
        for batch in batches:
            files, offsets, found = [], [], []

            def take(piece, last=False):
                for offset, message in current.feed(piece, last):
                    files.append(name), offsets.append(offset), found.append(message)

            for file, offset, raw in zip(*(batch.column(c).to_pylist() for c in ("source_file", "offset", "raw"))):
                if file != name:
                    if current is not None:
                        take(b"", last=True)
                    name, current = file, MessageSearch(offset)
                take(raw)
            yield pa.RecordBatch.from_arrays(
                [pa.array(files, pa.string()), pa.array(offsets, pa.int64()), pa.array(found, pa.binary())],
                names=["source_file", "offset", "out_raw"])
        if current is not None:
            rest = list(current.feed(b"", last=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(rest), pa.string()), pa.array([o for o, _ in rest], pa.int64()),
                 pa.array([m for _, m in rest], pa.binary())], names=["source_file", "offset", "out_raw"])

    return ends.mapInArrow(search, "source_file string, offset bigint, out_raw binary")


def salvage_broken_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the messages recovered from broken files as MessagePack files that every
    other job can read; the broken files stay as they are."""
    return write_back(recovered(feed.frame(spark, data_dir)),
                      out_dir or new_work_dir(spark, "salvaged"), "salvaged-%s.msgpack", "offset")
