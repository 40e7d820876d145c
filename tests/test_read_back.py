"""Joins on messages read back from written files."""

import pytest
from pyspark.sql import functions as F

from keelson.functions import messages as fm
from keelson.plans import export, records
from keelson.sinks.msgpack_files import write_message_files


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sorted_records_are_not_broadcast(spark, tmp_path):
    values = ["b", "a", "c", "a"]
    spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)], "rec_id long, part int, value string"
                          ).write.parquet(f"{tmp_path}/hex_records.parquet")
    out = records.merge_sort_job(spark, str(tmp_path))
    assert "SortMergeJoin [pos" in plan(out)
    assert [tuple(r) for r in out.orderBy("pos").collect()] == [
        (0, 1, "a", 0), (1, 3, "a", 0), (2, 0, "b", 0), (3, 2, "c", 0)]


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_copied_messages_are_not_broadcast(spark, tmp_path, limit):
    rows = (spark.createDataFrame([(0, "f", 0, "x"), (0, "f", 1, "y"), (1, "g", 5, "z")],
                                  "part long, source_file string, seq long, text string")
            .withColumn("raw", fm.encode_text(F.col("text"))))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        back = export.read_back(write_message_files(rows, f"{tmp_path}/out", "m-%s.msgpack", "part", ["seq"]),
                                rows)
        assert "SortMergeJoin [part" in plan(back)
        assert {(r["source_file"], r["seq"], bytes(r["out_raw"]), r["name"]) for r in back.collect()} == {
            ("f", 0, b"\xa1x", "m-0.msgpack"), ("f", 1, b"\xa1y", "m-0.msgpack"),
            ("g", 5, b"\xa1z", "m-1.msgpack")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
