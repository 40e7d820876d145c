"""Jobs over a feed that grows: files that arrive later, back-dated files,
retried runs and repeated incremental runs."""

import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelson.functions import msgpack as mp
from keelson.operators import udfs
from keelson.plans import draught as dj
from keelson.plans import feed, fields, reading, weather
from keelson.sources import messages as sm

FRAME = "source_file string, seq bigint, raw binary"


def add_file(spark, folder, name, mtime, values):
    """Append one file to a feed's tables. The messages are made up."""
    rows = [(name, i, v if isinstance(v, bytes) else mp.encode(v)) for i, v in enumerate(values)]
    spark.createDataFrame(rows, FRAME).write.mode("append").parquet(f"{folder}/ais_messages.parquet")
    spark.createDataFrame([(name, mtime, 10)], "path string, mtime double, length bigint") \
        .write.mode("append").parquet(f"{folder}/feed_files.parquet")


def report(mmsi, **more):
    return {"mmsi": mmsi, "type": 5, "timestamp": "2025-06-10T00:00:00+00:00", **more}


@pytest.fixture
def growing(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([], "run_no bigint, path string, mtime double").write.parquet(
        f"{folder}/draught_cursor.parquet")
    add_file(spark, folder, "a", 100.0, [report(1, draught=5.0), report(2)])
    add_file(spark, folder, "b", 200.0, [report(3, draught=6.0), b"\xc1", report(4)])
    return folder


def test_results_follow_new_files(spark, growing):
    assert reading.list_files(spark, growing).count() == 2
    assert reading.zip_with_index(spark, growing).count() == 3
    assert reading.count_records(spark, growing).first()["n_messages"] == 3
    add_file(spark, growing, "c", 300.0, [report(5), report(6), b"\xc1", report(7)])
    assert reading.list_files(spark, growing).count() == 3
    assert reading.zip_with_index(spark, growing).count() == 5
    assert reading.count_records(spark, growing).first()["n_messages"] == 5


def test_retry_on_the_next_day_writes_once(spark, growing):
    store = dj.new_store(spark, growing, "next-day")
    frame, listing = feed.frame(spark, growing), feed.listing(spark, growing)
    with pytest.raises(RuntimeError):
        dj.run(spark, frame, listing, store, "2025-07-01", fail_after_write=True)
    done = dj.run(spark, frame, listing, store, "2025-07-02")
    assert done["run_date"] == "2025-07-01" and done["rows"] == 1
    assert dj.draught_reports(spark, store).count() == 1
    audit = spark.read.parquet(store.audit)
    assert Counter(r["item"] for r in audit.collect()) == {
        "newest_file": 1, "first_vessel_message": 1, "first_draught_message": 1}


def test_named_file_without_draught(spark, growing):
    add_file(spark, growing, "c", 300.0, [report(5)])
    assert dj.draught_job_named_file(spark, growing, path="c").count() == 0
    assert dj.draught_job_named_file(spark, growing, path="a").count() == 1


def test_incremental_weather_keeps_every_run(spark, growing, small_dir, tmp_path):
    for name in ("weather_grid", "grid_defs"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{growing}/{name}.parquet")
    place = {"lat": 60.0, "lon": 5.0}
    add_file(spark, growing, "c", 300.0, [report(5, **place)])
    add_file(spark, growing, "d", 400.0, [report(6, **place), report(7, **place)])
    state = str(tmp_path / "state")
    assert weather.weather_job_incremental(spark, growing, state).count() == 1
    add_file(spark, growing, "e", 500.0, [report(8, **place)])
    assert weather.weather_job_incremental(spark, growing, state).count() == 2
    written = [os.path.join(d, f) for d, _, names in os.walk(f"{state}/out") for f in names
               if f.endswith(".msgpack")]
    found = [v["mmsi"] for path in written for v in [mp.decode_at(open(path, "rb").read())[0]]]
    assert sorted(found) == [5, 6]


def test_strict_read_fails_whatever_is_read(spark, growing):
    with pytest.raises(Exception, match="in file b at seq 1"):
        sm.read_strict(feed.frame(spark, growing)).count()


def test_user_functions_on_records(spark, growing):
    add_file(spark, growing, "c", 300.0, [report(5, speed=10.0), report(6, speed=0.0), {1: "x"}])
    moving = {r["seq"]: r["moving"] for r in fields.map_records(spark, growing).collect()
              if r["source_file"] == "c"}
    assert moving == {0: True, 1: False, 2: None}
    keys = fields.flat_map_records(spark, growing).where("source_file = 'c' AND seq = 2").collect()
    assert [r["key"] for r in keys] == ["1"]


def test_selected_paths_reach_the_scan(spark, growing):
    files = feed.listing(spark, growing).where(F.col("path") == "a").select("path")
    plan = sm.restrict_to_files(feed.frame(spark, growing), files)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(source_file,a)" in plan


def test_fold_with_user_functions(spark):
    rows = spark.createDataFrame([("a", 2), ("b", 5), ("a", 3), (None, 7)], "k string, x long").repartition(3)
    out = udfs.fold_by_key(rows, "k", lambda: {"product": 1},
                           lambda state, row: {"product": state["product"] * row["x"]},
                           lambda a, b: {"product": a["product"] * b["product"]}, "product long")
    assert {r["k"]: r["product"] for r in out.collect()} == {"a": 6, "b": 5, None: 7}


def _reports(spark, store):
    """Each report's file and how often it is in the table."""
    return Counter(r["source_file"] for r in dj.draught_reports(spark, store).collect())


def _run(spark, folder, store, **options):
    return dj.run(spark, feed.frame(spark, folder), feed.listing(spark, folder), store, **options)


def _stopped(spark, folder, store, **options):
    with pytest.raises(RuntimeError):
        _run(spark, folder, store, fail_after_write=True, **options)


ARRIVALS = {
    "backfill, idle run, new files": ["rebuild", "run", "c", "run", "d", "run", "e", "run"],
    "failed backfill, new file, retry": ["rebuild fails", "c", "run", "run", "d", "run"],
    "failed runs in a row": ["c", "fails", "d", "fails", "run", "run", "e", "fails", "run", "run"],
    "backfill of a running job": ["run", "c", "run", "rebuild", "d", "run", "rebuild fails", "rebuild"],
    "repairs between runs": ["run", "repair", "c", "repair fails", "d", "run", "repair", "e", "run"],
    "newest included": ["drain", "drain", "c", "run", "d", "drain", "run"],
}


@pytest.mark.parametrize("steps", ARRIVALS.values(), ids=ARRIVALS.keys())
def test_every_file_is_written_once(spark, growing, steps):
    store, mtime = dj.new_store(spark, growing, "orders"), 200.0
    actions = {"run": {}, "drain": {"include_newest": True}, "rebuild": {"rebuild": True},
               "repair": {"repair": True}}
    for step in steps:
        action, _, fails = step.partition(" ")
        if step == "fails":
            _stopped(spark, growing, store)
        elif action in actions:
            (_stopped if fails else _run)(spark, growing, store, **actions[action])
        else:
            mtime += 100
            add_file(spark, growing, step, mtime, [report(5, draught=7.0)])
        assert set(_reports(spark, store).values()) <= {1}, step
    _run(spark, growing, store)
    _run(spark, growing, store, include_newest=True)
    assert _reports(spark, store) == {name: 1 for name in ["a", "b"] + [s for s in steps if len(s) == 1]}


def test_files_sharing_the_newest_time_are_not_lost(spark, growing):
    store = dj.new_store(spark, growing, "ties")
    _run(spark, growing, store)
    add_file(spark, growing, "c", 200.0, [report(5, draught=7.0)])
    add_file(spark, growing, "d", 300.0, [report(6, draught=7.0)])
    _run(spark, growing, store)
    assert _reports(spark, store) == {"a": 1, "b": 1, "c": 1}


def test_backfill_rebuilds_a_running_jobs_table(spark, growing):
    store = dj.new_store(spark, growing, "rebuilt")
    _run(spark, growing, store)
    add_file(spark, growing, "late", 50.0, [report(5, draught=7.0)])  # before the cursor
    _run(spark, growing, store)
    assert _reports(spark, store) == {"a": 1}
    assert dj.draught_backfill(spark, growing, root=store.root).count() == 3
    assert _reports(spark, store) == {"a": 1, "b": 1, "late": 1}


def test_repair_of_a_job_that_never_ran(spark, growing):
    store = dj.new_store(spark, growing, "unused")
    out = dj.repair(spark, feed.frame(spark, growing), feed.listing(spark, growing), store).collect()
    assert {(r["source_file"], r["change"]) for r in out} == {("a", "added"), ("b", "added")}
    assert len(out) == 2


def test_preview_opens_more_files_when_needed(spark, growing):
    for n, want in ((1, [("a", 0)]), (2, [("a", 0), ("a", 1)]), (9, [("a", 0), ("a", 1), ("b", 0)])):
        found = reading.take_first(spark, growing, n, first_files=1).orderBy("pos").collect()
        assert [(r["source_file"], r["seq"]) for r in found] == want


def test_no_copy_stays_cached(spark, growing):
    spark.catalog.clearCache()
    reading.zip_with_index(spark, growing).collect()
    cached = spark.sparkContext._jsc.getPersistentRDDs()
    kept = [r for r in spark.sparkContext._jsc.sc().getRDDStorageInfo() if r.memSize() + r.diskSize() > 10_000]
    assert not kept, cached
