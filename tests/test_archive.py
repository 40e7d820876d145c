"""The archive of position reports against a plain loop over all messages."""

import datetime as dt
import os
import random
from collections import Counter

import model as ref
import pytest
from conftest import data_root
from pyspark.sql import functions as F

from keelson.plans import archive, feed
from keelson.session import new_work_dir


def plain_archive(ddir):
    first, times = {}, Counter()
    listed = {r["path"] for r in ref.table(ddir, "feed_files")}
    for name, seq, raw, value in ref.messages(ddir):
        if name in listed and all(ref.has(value, k) for k in ("mmsi", "lat", "lon", "timestamp")):
            first.setdefault(raw, (name, seq, value))
            times[raw] += 1
    number = lambda v: float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    return {(name, seq): (times[raw], ref.id_number(v["mmsi"]),
                          *[repr(number(v.get(k))) for k in ("lat", "lon", "speed", "course")])
            for raw, (name, seq, v) in first.items()}


def rows(found):
    return {(r["source_file"], r["seq"]): (r["n_receptions"], r["mmsi"], *[
        repr(r[k]) for k in ("lat", "lon", "speed", "course")]) for r in found.collect()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_archive_of_the_feed(spark, name):
    ddir = os.path.join(data_root(), name)
    found = archive.position_archive_job(spark, ddir)
    assert rows(found) == plain_archive(ddir) and found.count() == len(plain_archive(ddir))
    day = F.to_date("t")  # the session's time zone is UTC
    assert found.where(~day.eqNullSafe(F.col("day"))).isEmpty()


def test_any_order_of_arrival_gives_the_same_archive(spark, small_dir):
    frame, listing = feed.frame(spark, small_dir), feed.listing(spark, small_dir)
    paths = [r["path"] for r in listing.select("path").collect()]
    random.Random(4).shuffle(paths)
    store = archive.ArchiveStore(new_work_dir(spark, "archive-test"))
    for part in (paths[::3], paths[1::3]):
        archive.run(spark, frame, listing.where(F.col("path").isin(part)), store)
    with pytest.raises(RuntimeError):
        archive.run(spark, frame, listing, store, fail_after_write=True)
    before = archive.archive(spark, store).count()
    archive.run(spark, frame, listing.limit(0), store)  # the retry takes the failed run's files
    assert before < archive.archive(spark, store).count()
    assert rows(archive.archive(spark, store)) == plain_archive(small_dir)
    assert archive.run(spark, frame, listing, store) == {"batch": None, "days": []}


def test_only_touched_days_are_rewritten(spark):
    from keelson.functions import msgpack as mp

    def frame(files):  # made-up reports
        return spark.createDataFrame(
            [(name, seq, mp.encode({"mmsi": 1, "lat": 1, "lon": 2.5, "timestamp": t}))
             for name, times in files.items() for seq, t in enumerate(times)],
            "source_file string, seq long, raw binary")

    files = {"b": ["2025-06-01T23:59:59Z", "2025-06-02T00:00:00Z"], "c": ["2025-06-02T01:30:00+02:00", "soon"]}
    listing = spark.createDataFrame([(name, float(i)) for i, name in enumerate("bca")], "path string, mtime double")
    store = archive.ArchiveStore(new_work_dir(spark, "archive-days"))
    first = archive.run(spark, frame(files), listing.where("path <> 'a'"), store)
    assert first["days"] == ["2025-06-01", "2025-06-02", "undated"]
    files["a"] = ["2025-06-02T00:00:00Z"]
    second = archive.run(spark, frame(files), listing, store)
    assert second["days"] == ["2025-06-02"]
    assert archive.current_days(spark, store) == {
        "2025-06-01": first["batch"], "2025-06-02": second["batch"], "undated": first["batch"]}
    found = {(r["source_file"], r["seq"]): (r["n_receptions"], r["day"]) for r in archive.archive(spark, store).collect()}
    day = dt.date(2025, 6, 1)
    assert found == {("a", 0): (2, dt.date(2025, 6, 2)), ("b", 0): (1, day), ("c", 0): (1, day), ("c", 1): (1, None)}
