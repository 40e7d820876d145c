"""The cursor rules and the draught job's run protocol."""

import os
from collections import Counter

import pyarrow as pa
from pyspark import TaskContext

import model as ref
from conftest import data_root
from keelson.operators.fields import DRAUGHT_COLUMNS
from keelson.plans import draught as dj
from keelson.plans import feed, reading

LISTING = "path string, mtime double, length bigint"
HISTORY = "run_no bigint, path string, mtime double"


def _paths(df):
    return sorted(r["path"] for r in df.collect())


def _expected_draught(ddir, lo, hi):
    mt = {r["path"]: r["mtime"] for r in ref.table(ddir, "feed_files")}
    out = []
    for f, s, _, v in ref.messages(ddir):
        if f in mt and lo <= mt[f] < hi and ref.has(v, "mmsi") and ref.has(v, "draught"):
            row = []
            for n, t in DRAUGHT_COLUMNS:
                if n == "date":
                    row.append(ref.date_of(v.get("timestamp")))
                elif t == "float":
                    row.append(ref.as_float(v.get(n)))
                elif t == "int":
                    row.append(ref.as_int(v.get(n)))
                else:
                    row.append(ref.text(v.get(n)))
            out.append(tuple(row))
    return out


def test_draught_job_rows(spark):
    ddir = os.path.join(data_root(), "sf0.01")
    hist = ref.table(ddir, "draught_cursor")
    lo = max(hist, key=lambda r: r["run_no"])["mtime"] if hist else 0.0
    hi = max(r["mtime"] for r in ref.table(ddir, "feed_files"))
    got = [tuple(r) for r in dj.draught_job(spark, ddir, run_date="2025-07-01").collect()]
    assert Counter(got) == Counter(_expected_draught(ddir, lo, hi))


def test_advance_cursor_appends_newest(spark):
    ddir = os.path.join(data_root(), "sf0.001")
    out = [tuple(r) for r in reading.advance_cursor(spark, ddir).collect()]
    hist = [(r["run_no"], r["path"], r["mtime"]) for r in ref.table(ddir, "draught_cursor")]
    top = sorted(ref.table(ddir, "feed_files"), key=lambda r: (-r["mtime"], r["path"]))[0]
    nxt = max((h[0] for h in hist), default=0) + 1
    assert Counter(out) == Counter(hist + [(nxt, top["path"], top["mtime"])])


def test_run_audit_names_the_first_messages(spark):
    ddir = os.path.join(data_root(), "sf0.01")
    times = {r["path"]: r["mtime"] for r in ref.table(ddir, "feed_files")}
    lo = max(ref.table(ddir, "draught_cursor"), key=lambda r: r["run_no"])["mtime"]
    batch = [(f, s, v) for f, s, _, v in ref.messages(ddir) if f in times and lo <= times[f] < max(times.values())]
    vessels = [(f, s, v) for f, s, v in batch if ref.has(v, "mmsi")]
    (f1, s1, _), (f2, s2, _) = vessels[0], next(r for r in vessels if ref.has(r[2], "draught"))
    newest = min(times, key=lambda path: (-times[path], path))
    assert {tuple(r) for r in dj.write_run_audit(spark, ddir).collect()} == {
        ("newest_file", newest, None, times[newest]), ("first_vessel_message", f1, s1, times[f1]),
        ("first_draught_message", f2, s2, times[f2])}


def test_run_keeps_no_decoded_messages(spark, monkeypatch):
    ddir, plans = os.path.join(data_root(), "sf0.001"), []
    write = dj.write_dated

    def seen(rows, *args):
        plans.append(rows._jdf.queryExecution().toString())
        write(rows, *args)
    monkeypatch.setattr(dj, "write_dated", seen)
    assert dj.run(spark, feed.frame(spark, ddir), feed.listing(spark, ddir), dj.new_store(spark, ddir))["rows"]
    assert len(plans) == 1 and "InMemoryRelation" not in plans[0] and "MapInArrow" not in plans[0]


def test_failures_are_summed_up_by_many_tasks(spark, monkeypatch, tmp_path):
    def tasks(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"task": [TaskContext.get().partitionId()]})

    kept = spark.createDataFrame([("a",)], "source_file string")
    kept._keelson_rows = 1
    monkeypatch.setattr(dj.sm, "bad_rows", lambda frame: kept)
    monkeypatch.setattr(dj.sm, "error_report", lambda frame: frame.mapInArrow(tasks, "task long"))
    dj.report_failures(spark.range(0, 40, 1, 4), str(tmp_path), "b")
    report = spark.read.parquet(f"{tmp_path}/report")
    assert {row["task"] for row in report.collect()} == {0, 1, 2, 3}
    assert len(list(tmp_path.glob("report/batch=b/part-*.parquet"))) == 1
