"""Messages recovered from broken files, against a search byte by byte."""

import glob
import os
import random

import pytest

import model as ref
from conftest import data_root
from keelson.functions import msgpack as mp
from keelson.plans import salvage


def search(content, pos=0):
    """Every message from ``pos`` on, trying each byte in turn."""
    found = []
    while pos < len(content):
        end = None
        if content[pos] >> 4 == 8 or content[pos] in (0xDE, 0xDF):
            try:
                _, end = mp.decode_at(content, pos)
            except mp.DecodeError:
                pass
        keys = [k for k, _, _ in mp.map_entry_spans(content[pos:end])] if end else []
        if "class" in keys and all(isinstance(k, str) for k in keys):
            found.append((pos, content[pos:end]))
            pos = end
        else:
            pos += 1
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_salvaged_messages(spark, tmp_path, name):
    folder = os.path.join(data_root(), name)
    want = set()
    for file, rows in ref.files(folder).items():
        good, bad = ref.decoded_files(folder)[file]
        if bad is not None:
            content = b"".join(raw for _, raw in rows)
            want |= {(file, *found) for found in search(content, sum(len(raw) for _, raw, _ in good))}
    out = salvage.salvage_broken_files(spark, folder, str(tmp_path / "out")).collect()
    assert {(r[0], r[1], bytes(r[2])) for r in out} == want
    assert len(out) == len(want) > 0
    written = [open(f, "rb").read() for f in glob.glob(str(tmp_path / "out" / "*.msgpack"))]
    assert sum(len(mp.split_values(content)[0]) for content in written) == len(out)
    assert all(mp.split_values(content)[1] is None for content in written)


def test_search_in_pieces_of_any_size():
    """Damaged content made up for the test: messages between stray bytes, a map
    without text keys, one inside another, a long one and a cut one."""
    chance = random.Random(5)
    message = mp.encode({"class": "AIS", "mmsi": 7, "inner": {"class": "x"}})
    long = mp.encode({"class": "AIS", "data": "é" * 3000})
    parts = [b"\xc1", message, b"\xdf\x00", message, mp.encode({1: 2, "class": 3}), b"\x81\xa5cl", long,
             bytes(chance.randrange(256) for _ in range(4000)), b"\xde\x00\x01" + mp.encode("class") + b"\x01",
             mp.encode({"outer": {"class": 1}}), b"\x81\xa1a\xdb\x7f\xff\xff\xff", message, message[:-3]]
    content = b"".join(parts)
    want = [(offset + 100, found) for offset, found in search(content)]
    assert len(want) >= 6
    for size in (1, 7, 100, 5000, len(content)):
        finder = salvage.MessageSearch(100)
        got = [hit for at in range(0, len(content), size) for hit in finder.feed(content[at:at + size])]
        assert got + list(finder.feed(b"", last=True)) == want
