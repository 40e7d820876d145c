"""Hand-made message frames with odd rows: key presence, dates, typing,
broken files, lossless copies, rolling files and merges."""

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from keelson.functions import msgpack as mp
from keelson.operators import fields as of
from keelson.operators.ordering import merge_sorted
from keelson.sinks.msgpack_files import write_message_files, write_rolling
from keelson.sources import messages as sm
from keelson.sources.files import read_message_files

FRAME = "source_file string, seq bigint, raw binary"


def frame(spark, files):
    """A message frame from ``{name: [value or raw bytes, ...]}``."""
    rows = []
    for name, values in files.items():
        for seq, v in enumerate(values):
            rows.append((name, seq, v if isinstance(v, bytes) else mp.encode(v)))
    return spark.createDataFrame(rows, FRAME)


def test_key_presence_and_dates(spark):
    # Made-up messages for the test.
    df = frame(spark, {"f": [
        {"draught": None}, {}, {"mmsi": 1, "timestamp": "2018-09-24T23:30:00-02:00"},
        {"mmsi": 2, "timestamp": "2018-09-24 03:20"}, {"mmsi": 3}, "not a map",
        {"mmsi": 4, "timestamp": 1537759200}, {"mmsi": 5, "timestamp": "2018-09-24t10:00"}]})
    msgs = sm.decoded(df)
    got = {r["seq"]: r for r in msgs.select(
        "seq", of.with_draught().alias("d"), of.message_date().alias("date")).collect()}
    assert got[0]["d"] and not got[1]["d"] and not got[5]["d"]
    assert got[2]["date"] == "2018-09-24"
    assert got[3]["date"] == "2018-09-24 03:20"
    assert got[4]["date"] is None and got[6]["date"] is None
    assert got[7]["date"] == "2018-09-24t10:00"


def test_typing_never_fails(spark):
    # Made-up messages for the test.
    df = frame(spark, {"f": [
        {"mmsi": 257, "draught": 7, "scaled": True, "type": "5", "length": "12.5", "beam": 3.25},
        {"mmsi": "0257", "draught": "x", "scaled": False, "type": 1 << 40, "length": ""},
        {"mmsi": None, "draught": "7.2", "type": 2.0, "beam": [1, 2]}]})
    rows = {r["seq"]: r for r in of.project_draught(sm.decoded(df)).collect()}
    assert rows[0]["draught"] == 7.0 and rows[0]["mmsi"] == "257" and rows[0]["scaled"] == "true"
    assert rows[0]["type"] == 5 and rows[0]["length"] == 12.5 and rows[0]["beam"] == "3.25"
    assert rows[1]["draught"] is None and rows[1]["mmsi"] == "0257" and rows[1]["scaled"] == "false"
    assert rows[1]["type"] is None and rows[1]["length"] is None
    assert abs(rows[2]["draught"] - 7.2) < 1e-6 and rows[2]["mmsi"] is None
    assert rows[2]["type"] is None and rows[2]["beam"] is None


def test_broken_files_keep_their_prefix(spark):
    # Deliberately broken files, made up for the test.
    good = [mp.encode({"a": 1}), mp.encode({"a": None})]
    df = frame(spark, {
        "bad": good + [bytes.fromhex("c1"), mp.encode({"a": 2})],
        "cut": good + [mp.encode({"a": "long text"})[:-2]],
        "fine": good,
    })
    kept = sorted((r["source_file"], r["seq"]) for r in sm.decoded(df).collect())
    assert kept == [("bad", 0), ("bad", 1), ("cut", 0), ("cut", 1), ("fine", 0), ("fine", 1)]
    tolerant = sm.read_tolerant(df).where("is_error").collect()
    assert sorted((r["source_file"], r["seq"], r["offset"]) for r in tolerant) == [
        ("bad", 2, 8), ("cut", 2, 8)]
    report = {r["source_file"]: r["kind"] for r in sm.error_report(df).collect()}
    assert report == {"bad": "invalid", "cut": "truncated"}
    with pytest.raises(Exception, match="undecodable"):
        sm.read_strict(df).collect()
    assert sm.read_strict(df.where("source_file = 'fine'")).count() == 2


def test_copy_is_lossless(spark):
    # Made-up values for the test: nested map, binary, 64-bit integers, NaN.
    values = [{"n": {"x": [1, {"y": b"\x00\xff"}]}, "big": (1 << 64) - 1, "neg": -(1 << 63)},
              {"f": float("nan"), "g": 1e300, "s": "Åse Ø"}, [1, 2, 3], None]
    df = frame(spark, {"a:b+00:00-0.msgpack": values})
    out = tempfile.mkdtemp(prefix="copy-")
    manifest = write_message_files(df.withColumn("part", F.lit(0)), out, "testout.%s.msgpack",
                                   "part", ["seq"])
    assert [r["name"] for r in manifest.collect()] == ["testout.0.msgpack"]
    with open(os.path.join(out, "testout.0.msgpack"), "rb") as fh:
        assert fh.read() == b"".join(mp.encode(v) for v in values)
    back = read_message_files(manifest.select("path")).orderBy("seq").collect()
    assert [bytes(r["raw"]) for r in back] == [mp.encode(v) for v in values]
    status, value = mp.decode_one(bytes(back[1]["raw"]))
    assert status == "ok" and math.isnan(value["f"])


def test_rolling_files_hold_exact_counts(spark):
    df = spark.range(5000).select(F.col("id").alias("pos"), F.lit(mp.encode("r")).alias("raw"))
    out = tempfile.mkdtemp(prefix="rolling-")
    manifest = write_rolling(df, out, "part-%s.msgpack", "pos", 2000)
    assert sorted((r["part"], r["n_records"]) for r in manifest.collect()) == [
        (0, 2000), (1, 2000), (2, 1000)]
    empty = write_rolling(df.where("pos < 0"), tempfile.mkdtemp(prefix="rolling-"),
                          "part-%s.msgpack", "pos", 2000)
    assert empty.count() == 0


def test_merge_keeps_every_row(spark):
    left = spark.createDataFrame([(1, 0), (2, 1), (5, 2)], "k int, i int")
    right = spark.createDataFrame([(3, 0), (4, 1), (2, 2)], "k int, i int")
    out = merge_sorted(left, right.where("i < 2"), [F.col("k")], ["i"], ["i"]).orderBy("pos")
    assert [r["k"] for r in out.collect()] == [1, 2, 3, 4, 5]
    ties = merge_sorted(left, right, [F.col("k")], ["i"], ["i"]).orderBy("pos").collect()
    assert [(r["k"], r["side"]) for r in ties][:3] == [(1, "left"), (2, "left"), (2, "right")]


def test_split_stream_across_chunks():
    import io
    from keelson.sources.files import split_stream
    values = [{"k": "x" * n} for n in range(0, 300, 7)] + [list(range(50))]
    data = b"".join(mp.encode(v) for v in values)
    for chunk in (1, 3, 16, 1 << 20):
        out = list(split_stream(io.BytesIO(data), chunk))
        assert [bytes(r) for _, _, r, _ in out] == [mp.encode(v) for v in values]
        assert [o for _, o, _, _ in out][1] == len(mp.encode(values[0]))
        assert all(ok for *_, ok in out)
    # Deliberately broken content, made up for the test.
    broken = data + bytes.fromhex("c1") + mp.encode(1)
    out = list(split_stream(io.BytesIO(broken), 5))
    assert out[-1][1] == len(data) and out[-1][2] == bytes.fromhex("c1") + mp.encode(1)
    assert out[-1][3] is False
    cut = data + mp.encode({"a": "bcdef"})[:-3]
    out = list(split_stream(io.BytesIO(cut), 4))
    assert len(out) == len(values) + 1 and out[-1][1] == len(data)
    assert list(split_stream(io.BytesIO(b""), 4)) == []


def test_from_sequence_and_listing(spark):
    from pyspark.sql import functions as F
    from keelson.sources.files import list_directory
    from keelson.sources.sequence import from_sequence
    df = from_sequence(spark, [f"r{i}" for i in range(10)], 4)
    parts = df.select("part", "pos", F.spark_partition_id().alias("pid")).collect()
    assert sorted((r["pos"], r["part"]) for r in parts) == [(i, i // 3) for i in range(10)]
    assert all(r["pid"] == r["part"] for r in parts)
    out = tempfile.mkdtemp(prefix="listing-")
    frame_df = frame(spark, {"x": [1, 2]}).withColumn("part", F.lit(7))
    write_message_files(frame_df, out, "feed-2024-01-01T00:00:00+00:00-%s.msgpack", "part", ["seq"])
    listed = list_directory(spark, out).collect()
    names = [os.path.basename(r["path"]) for r in listed]
    assert names == ["feed-2024-01-01T00:00:00+00:00-7.msgpack"]
    assert listed[0]["length"] == 2 and listed[0]["mtime"] > 0


def test_copy_real_files(spark):
    from keelson.plans.export import copy_message_files
    from keelson.sources.files import list_directory
    src = tempfile.mkdtemp(prefix="src-")
    # Made-up feed files for the test; the second one ends in a cut-off value.
    df = frame(spark, {"a": [{"x": 1}, {"x": 2}], "b": [{"y": "z"}, mp.encode({"y": "zz"})[:-1]]})
    numbered = df.withColumn("part", F.when(F.col("source_file") == "a", 0).otherwise(1))
    write_message_files(numbered, src, "hub-2024-01-01T00:00:00+00:00-%s.msgpack", "part", ["seq"])
    out = tempfile.mkdtemp(prefix="dst-")
    manifest = copy_message_files(list_directory(spark, src), out)
    got = {r["name"]: r["n_records"] for r in manifest.collect()}
    assert got == {"testout.0.msgpack": 2, "testout.1.msgpack": 1}
    with open(os.path.join(out, "testout.1.msgpack"), "rb") as fh:
        assert fh.read() == mp.encode({"y": "z"})
