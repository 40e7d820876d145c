"""Listing, cursor and record jobs against their SQL statements run on DuckDB."""

import math
import os
from collections import Counter

import duckdb
import pytest

from conftest import data_root
from keelson.plans import reading, records, sql, timeliness

CASES = [
    ("list_files", reading.list_files, sql.LIST_FILES),
    ("format_path", reading.format_path, sql.FORMAT_PATH),
    ("newest_file", reading.newest_file, sql.NEWEST_FILE),
    ("current_cursor", reading.current_cursor, sql.CURRENT_CURSOR),
    ("select_new_files", reading.select_new_files, sql.SELECT_NEW_FILES),
    ("select_new_files_strict", reading.select_new_files_strict, sql.SELECT_NEW_FILES_STRICT),
    ("select_new_files_drain", reading.select_new_files_drain, sql.SELECT_NEW_FILES_DRAIN),
    ("advance_cursor", reading.advance_cursor, sql.ADVANCE_CURSOR),
    ("sort_global", records.sort_global, sql.SORT_GLOBAL),
    ("sort_within_partitions", records.sort_within_partitions, sql.SORT_WITHIN_PARTITIONS),
    ("from_records", records.from_records, sql.FROM_RECORDS),
    ("write_messages_rolling", records.write_messages_rolling, sql.WRITE_MESSAGES_ROLLING),
    ("merge_sort_job", records.merge_sort_job, sql.MERGE_SORT_JOB),
    ("hub_windows", timeliness.hub_windows, sql.HUB_WINDOWS),
]


def duck(ddir, query):
    con = duckdb.connect()
    for name in ("feed_files", "draught_cursor", "hex_records"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{ddir}/{name}.parquet')")
    return con.execute(query).fetchall()


def norm(row):
    return tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v) else v for v in row)


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, sf, name, job, query):
    ddir = os.path.join(data_root(), sf)
    got = Counter(norm(tuple(r)) for r in job(spark, ddir).collect())
    want = Counter(norm(r) for r in duck(ddir, query))
    assert got == want


def test_sort_laws(spark):
    ddir = os.path.join(data_root(), "sf0.01")
    rows = records.sort_global(spark, ddir).orderBy("pos").collect()
    values = [r["value"] for r in rows]
    assert values == sorted(values)
    assert [r["pos"] for r in rows] == list(range(len(rows)))
    src = duck(ddir, "SELECT value FROM hex_records")
    assert Counter(values) == Counter(v for (v,) in src)
