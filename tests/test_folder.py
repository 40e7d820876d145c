"""Scheduled runs over a folder of real message files."""

import io
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelson.functions import msgpack as mp
from keelson.operators import weather as ow
from keelson.plans import draught as dj
from keelson.plans import folder, weather
from keelson.session import new_work_dir
from keelson.sources.files import list_folder, read_message_files, split_stream

BROKEN = b"\xc1 made-up damage"
PLACE = {"lat": 60.0, "lon": 5.0, "timestamp": "2025-06-10T00:00:00+00:00"}
# Made-up messages: a position with draught, a draught without a vessel, a
# position, text, a map for no output, and a nil draught.
VALUES = [{"mmsi": 1, "draught": 5.5, **PLACE}, {"draught": 4}, {"mmsi": 2, **PLACE}, "text",
          {"mmsi": 3}, {"mmsi": 4, "draught": None}]
FLAGS = {0: (True, True, True), 1: (False, True, False), 2: (False, False, True), 5: (True, True, False)}


def put(root, path, mtime, content):
    full = os.path.join(root, path)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "wb") as file:
        file.write(content)
    os.utime(full, ns=(round(mtime * 1e6) * 1000,) * 2)


def values(*found):
    return b"".join(map(mp.encode, found))


@pytest.fixture
def job(spark, tmp_path, small_dir):
    """A folder with two new files, one not new enough and one too new."""
    root = str(tmp_path / "in")
    put(root, "hub/a:1.msgpack", 100.000002, values(*VALUES))
    put(root, "hub/b.msgpack", 200.5, values(VALUES[0]) + BROKEN)
    put(root, "hub/newest.msgpack", 300.0, BROKEN)
    put(root, "other/old.msgpack", 100.000001, BROKEN)
    store = folder.FolderStore(new_work_dir(spark, "folder-test"))
    history = spark.createDataFrame([(1, "x", 100.000002)], "run_no long, path string, mtime double")
    dj.cur.CursorStore(spark, store.cursor).initialize(history)
    return root, store, *weather.weather_tables(spark, small_dir)


def found(spark, store):
    return Counter((r[0], r[1], tuple(r[2:])) for r in folder.processed(spark, store).collect())


EXPECTED = Counter([("hub/a:1.msgpack", pos, flags) for pos, flags in FLAGS.items()]
                   + [("hub/b.msgpack", 0, FLAGS[0])])


def test_one_run_feeds_three_outputs(spark, job):
    root, store, grid, defs = job
    unread = [os.path.join(root, name) for name in ("hub/newest.msgpack", "other/old.msgpack")]
    before = [os.stat(path).st_atime_ns for path in unread]
    done = folder.run(spark, root, store, grid, defs, "2025-07-01")
    assert found(spark, store) == EXPECTED
    assert [os.stat(path).st_atime_ns for path in unread] == before  # never opened
    table = {(r["source_file"], r["seq"]): (r["mmsi"], r["draught"], r["date"])
             for r in dj.draught_reports(spark, store).collect()}
    assert table == {("hub/a:1.msgpack", 0): ("1", 5.5, "2025-06-10"), ("hub/a:1.msgpack", 5): ("4", None, None),
                     ("hub/b.msgpack", 0): ("1", 5.5, "2025-06-10")}
    out = {kind: [bytes(r["raw"]) for r in
                  read_message_files(done[kind].select("path")).orderBy("source_file", "seq").collect()]
           for kind in ("exported", "enriched")}
    assert out["exported"] == [mp.encode(VALUES[i]) for i in (0, 1, 5, 0)]
    enriched = [mp.decode_one(raw)[1] for raw in out["enriched"]]
    assert [{k: v for k, v in row.items() if k in VALUES[0]} for row in enriched] == [VALUES[i] for i in (0, 2, 0)]
    assert all(name in row for row in enriched for name, _ in ow.PARAMETERS)
    report = spark.read.parquet(f"{store.quarantine}/report").collect()
    assert [(r["source_file"], r["failed_seq"], r["offset"], r["n_bytes"], r["kind"]) for r in report] == [
        ("hub/b.msgpack", 1, len(values(VALUES[0])), len(BROKEN), "invalid")]


def test_retry_on_another_day_and_later_files(spark, job):
    root, store, grid, defs = job
    with pytest.raises(RuntimeError):
        folder.run(spark, root, store, grid, defs, "2025-07-01", fail_after_write=True)
    assert not found(spark, store)
    put(root, "hub/later.msgpack", 400.0, values({"draught": 1}))
    assert folder.run(spark, root, store, grid, defs, "2025-07-02")["run_date"] == "2025-07-01"
    assert found(spark, store) == EXPECTED and dj.draught_reports(spark, store).count() == 3
    put(root, "hub/z.msgpack", 500.0, b"")
    folder.run(spark, root, store, grid, defs, "2025-07-02")
    assert found(spark, store) == EXPECTED + Counter([("hub/later.msgpack", 0, FLAGS[1])])
    assert folder.run(spark, root, store, grid, defs)["batch"] is None


def test_named_files_leave_the_cursor_alone(spark, job):
    root, store, grid, defs = job
    own = folder.FolderStore(new_work_dir(spark, "folder-named"))
    folder.run_named(spark, root, ["other/old.msgpack", "hub/b.msgpack"], own, grid, defs, "2025-07-01")
    assert dj.read_day(spark, own.table, "2025-07-01").count() == 1
    assert dj.cur.CursorStore(spark, store.cursor).current().first()["mtime"] == 100.000002
    assert not dj.path_exists(spark, own.cursor)


def test_listing_to_the_microsecond(spark, job):
    listed = {r["path"]: (r["mtime"], r["length"]) for r in list_folder(spark, job[0]).collect()}
    assert listed["other/old.msgpack"] == (100.000001, len(BROKEN)) and len(listed) == 4
    assert listed["hub/a:1.msgpack"][0] == 100.000002


def test_long_remainders_come_in_pieces(spark, tmp_path):
    rest = BROKEN * 100
    out = list(split_stream(io.BytesIO(mp.encode("x") + rest), 64, 100))
    assert max(len(raw) for _, _, raw, _ in out) == 100 and [valid for *_, valid in out].count(True) == 1
    assert b"".join(raw for _, _, raw, valid in out if not valid) == rest
    assert [offset for _, offset, _, _ in out[1:3]] == [2, 102] and [seq for seq, *_ in out] == list(range(len(out)))


def test_only_the_needed_part_of_the_grid_is_read(spark, small_dir):
    grid, defs = weather.weather_tables(spark, small_dir)
    points = spark.createDataFrame(
        [(60.0, 5.0, "2025-06-10 01:00:00"), (60.5, 5.5, "2025-06-10 09:00:00"), (91.0, 181.0, "2025-06-20 00:00:00"),
         (None, 5.0, None)], "lat double, lon double, t string").withColumn("t", F.to_timestamp("t"))
    near = ow.around(grid, defs, points)
    assert 0 < near.count() < grid.count() / 10
    names = [parameter for parameter, _ in ow.PARAMETERS]
    assert sorted(map(str, ow.interpolate(points, near, defs, names).collect())) == sorted(
        map(str, ow.interpolate(points, grid, defs, names).collect()))
    assert ow.around(grid, defs, points.where("lat > 90")).count() == 0
