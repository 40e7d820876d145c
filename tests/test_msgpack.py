"""The MessagePack codec against fixed byte vectors and round trips."""

import math

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from keelson.functions import messages as fm
from keelson.functions import msgpack as mp


def test_fixed_vectors_decode():
    assert mp.decode_one(bytes.fromhex("81a16101")) == ("ok", {"a": 1})
    assert mp.decode_one(bytes.fromhex("81a161c0")) == ("ok", {"a": None})
    assert mp.decode_one(bytes.fromhex("c3")) == ("ok", True)
    assert mp.decode_one(bytes.fromhex("cb3ff8000000000000")) == ("ok", 1.5)
    assert mp.decode_one(bytes.fromhex("ca3fc00000")) == ("ok", 1.5)
    assert mp.decode_one(bytes.fromhex("cfffffffffffffffff")) == ("ok", (1 << 64) - 1)
    assert mp.decode_one(bytes.fromhex("d3ffffffffffffffff")) == ("ok", -1)
    assert mp.decode_one(bytes.fromhex("ff")) == ("ok", -1)
    assert mp.decode_one(bytes.fromhex("c40201ff")) == ("ok", b"\x01\xff")
    assert mp.decode_one(bytes.fromhex("920102")) == ("ok", [1, 2])
    assert mp.decode_one(bytes.fromhex("d90141")) == ("ok", "A")


def test_bad_values():
    # Deliberately broken values, made up for the test.
    assert mp.decode_one(bytes.fromhex("c1")) == ("invalid", None)
    assert mp.decode_one(bytes.fromhex("82a16101"))[0] == "truncated"
    assert mp.decode_one(bytes.fromhex("0101"))[0] == "trailing"
    assert mp.decode_one(b"")[0] == "truncated"
    # a string whose bytes are not UTF-8 (made up for the test)
    assert mp.decode_one(bytes.fromhex("a1ff"))[0] == "invalid"
    # a map with an integer key, and one with a list as key
    assert mp.decode_one(bytes.fromhex("810102")) == (mp.OK, {1: 2})
    assert mp.decode_one(bytes.fromhex("81910102")) == (mp.OK, {"[1]": 2})


def test_fixed_vectors_encode():
    assert mp.encode({"a": 1}).hex() == "81a16101"
    assert mp.encode({"a": None}).hex() == "81a161c0"
    assert mp.encode(-33).hex() == "d0df"
    assert mp.encode(300).hex() == "cd012c"
    assert mp.encode(2.5).hex() == "cb4004000000000000"
    assert mp.encode("x" * 40)[:2].hex() == "d928"


def test_split_values_keeps_prefix():
    # Deliberately broken content, made up for the test.
    data = mp.encode({"a": 1}) + mp.encode([1, 2]) + bytes.fromhex("c1") + mp.encode(3)
    spans, error = mp.split_values(data)
    assert len(spans) == 2
    assert error.kind == "invalid" and error.offset == spans[-1][1]
    spans, error = mp.split_values(mp.encode(1) + mp.encode({"a": "bcd"})[:-1])
    assert len(spans) == 1 and error.kind == "truncated"


def test_map_with_fields_keeps_bytes_and_order():
    raw = bytes.fromhex("82a16101a162cb7ff8000000000000")  # {"a": 1, "b": NaN}
    out = mp.map_with_fields(raw, [("c", 2.0), ("a", None)])
    status, value = mp.decode_one(out)
    assert status == "ok" and list(value) == ["a", "b", "c"]
    assert value["a"] is None and math.isnan(value["b"]) and value["c"] == 2.0
    assert bytes.fromhex("a162cb7ff8000000000000") in out


values = st.recursive(
    st.none() | st.booleans() | st.integers(-(1 << 63), (1 << 64) - 1)
    | st.floats(allow_nan=False) | st.text() | st.binary(),
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(st.text(), inner, max_size=4),
    max_leaves=12)


@settings(max_examples=300, deadline=None)
@given(values)
def test_round_trip(value):
    status, back = mp.decode_one(mp.encode(value))
    assert status == "ok" and back == value
    assert mp.encode(back) == mp.encode(value)


def test_extension_as_key():
    status, value = mp.decode_one(b"\x81\xd4\x01\x02\x03")
    assert status == mp.OK and value == {mp.Ext(1, b"\x02"): 3}


def test_batches_are_decoded_in_parts(monkeypatch):
    sizes, decode = [], fm._decode_batch
    monkeypatch.setattr(fm, "_decode_batch", lambda raws, wanted: sizes.append(len(raws)) or decode(raws, wanted))
    batch = pa.RecordBatch.from_pydict({"raw": [mp.encode({"i": i}) for i in range(2500)]})
    found = pa.Table.from_batches(fm.decoded_parts([batch], "raw", None))
    assert sizes == [1024, 1024, 452]
    assert [dict(m["fields"])["i"]["int"] for m in found.column("m").to_pylist()] == list(range(2500))
