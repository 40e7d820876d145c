"""Weather interpolation against a direct computation, and hand-made cases."""

import datetime as dt
import math
import os

import pytest

import model as ref
from conftest import data_root
from keelson import session
from keelson.operators import weather as ow
from keelson.plans import weather as pw

UTC = dt.timezone.utc


def _instant(v):
    import re
    if not isinstance(v, str):
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})?", v)
    if not m:
        return None
    frac = (m.group(4) or "")[:6].ljust(6, "0")
    zone = m.group(5) or "+00:00"
    zone = "+00:00" if zone == "Z" else zone
    try:
        t = dt.datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}.{frac}{zone}")
    except ValueError:
        return None
    return t.timestamp()


def _grid(ddir):
    defs = {r["parameter"]: r for r in ref.table(ddir, "grid_defs")}
    nodes = {}
    for r in ref.table(ddir, "weather_grid"):
        d = defs[r["parameter"]]
        i = round((r["lat"] - d["lat0"]) / d["dlat"])
        j = round((r["lon"] - d["lon0"]) / d["dlon"])
        k = round((r["valid_time"].timestamp() - d["t0"].timestamp()) / d["dt_seconds"])
        nodes[(r["parameter"], i, j, k)] = r["value"]
    return defs, nodes


def _value(defs, nodes, p, lat, lon, t, comp=None):
    d = defs[p]
    if lat is None or lon is None or t is None:
        return None
    x = (lat - d["lat0"]) / d["dlat"]
    y = (lon - d["lon0"]) / d["dlon"]
    z = (t - d["t0"].timestamp()) / d["dt_seconds"]
    if not (0 <= x <= d["n_lat"] - 1 and 0 <= y <= d["n_lon"] - 1 and 0 <= z <= d["n_t"] - 1):
        return None
    i, j, k = min(math.floor(x), d["n_lat"] - 2), min(math.floor(y), d["n_lon"] - 2), min(math.floor(z), d["n_t"] - 2)
    a, b, c = x - i, y - j, z - k

    def node(ii, jj, kk):
        v = nodes.get((p, ii, jj, kk))
        if v is None or comp is None:
            return v
        return comp(math.radians(v))

    def bil(kk):
        total = 0.0
        for di, dj in ((0, 0), (0, 1), (1, 0), (1, 1)):
            w = (a if di else 1 - a) * (b if dj else 1 - b)
            if w == 0:
                continue
            v = node(i + di, j + dj, kk)
            if v is None:
                return None
            total += w * v
        return total

    v0 = bil(k)
    if c == 0:
        return v0
    v1 = bil(k + 1)
    if v0 is None or v1 is None:
        return None
    return v0 + (v1 - v0) * c


def _expected(ddir):
    defs, nodes = _grid(ddir)
    out = {}
    for f, s, _, v in ref.messages(ddir):
        if not all(ref.has(v, k) for k in ("lat", "lon", "timestamp")):
            continue
        num = lambda x: float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None
        lat, lon, t = num(v["lat"]), num(v["lon"]), _instant(v["timestamp"])
        vals = []
        for p, _ in ow.PARAMETERS:
            if p in ow.CIRCULAR:
                sn = _value(defs, nodes, p, lat, lon, t, math.sin)
                cs = _value(defs, nodes, p, lat, lon, t, math.cos)
                vals.append(None if sn is None or cs is None else math.degrees(math.atan2(sn, cs)) % 360.0)
            else:
                vals.append(_value(defs, nodes, p, lat, lon, t))
        out[(f, s)] = vals
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_enrich_weather_matches_direct_computation(spark, name):
    ddir = os.path.join(data_root(), name)
    expected = _expected(ddir)
    got = {(r[0], r[1]): list(r[2:]) for r in pw.enrich_weather(spark, ddir).collect()}
    assert set(got) == set(expected)
    filled = 0
    for key, vals in expected.items():
        for a, b in zip(got[key], vals):
            assert ref.float_eq(a, b, rel=1e-9) or (a is not None and b is not None and abs(a - b) < 1e-6), (key, got[key], vals)
            filled += a is not None
    assert filled > 0
    one = {(r[0], r[1]): r[2] for r in pw.interpolate_parameter(spark, ddir).collect()}
    assert all(ref.float_eq(one[k], v[0]) for k, v in expected.items())


def test_hand_made_grid(spark):
    t0 = dt.datetime(2025, 6, 1, tzinfo=UTC)
    defs = spark.createDataFrame(
        [("P Pressure", 50.0, 0.0, 1.0, 1.0, 3, 3, t0, 3600, 2),
         ("Wind Direction", 50.0, 0.0, 1.0, 1.0, 3, 3, t0, 3600, 2)],
        "parameter string, lat0 double, lon0 double, dlat double, dlon double, n_lat int, "
        "n_lon int, t0 timestamp, dt_seconds int, n_t int")
    grid = []
    for i in range(3):
        for j in range(3):
            for k in range(2):
                when = t0 + dt.timedelta(hours=k)
                grid.append(("P Pressure", when, 50.0 + i, float(j), 1000.0 + 10 * i + j + 100 * k))
                grid.append(("Wind Direction", when, 50.0 + i, float(j), 350.0 if j == 0 else 10.0))
    grid.append(grid[0])  # a repeated row counts once
    grid_df = spark.createDataFrame(grid, "parameter string, valid_time timestamp, lat double, lon double, value double")
    points = spark.createDataFrame([
        (1, 51.0, 1.0, t0),                                  # on a node
        (2, 52.0, 2.0, t0 + dt.timedelta(hours=1)),          # on the upper edge
        (3, 53.0, 1.0, t0),                                  # outside
        (4, 51.0, 0.5, t0),                                  # midway between 350 and 10 degrees
        (5, None, 1.0, t0),                                  # no latitude
    ], "id int, lat double, lon double, t timestamp")
    out = {r["id"]: r for r in ow.interpolate(points, grid_df, defs, ["P Pressure", "Wind Direction"],
                                               names={"P Pressure": "p", "Wind Direction": "d"}).collect()}
    assert out[1]["p"] == 1011.0
    assert out[2]["p"] == 1122.0
    assert out[3]["p"] is None and out[5]["p"] is None
    assert round(out[4]["d"], 6) % 360.0 == 0.0


def test_weather_job_writes_enriched_maps(spark):
    import tempfile
    from collections import Counter
    from keelson.functions import msgpack as mp
    from keelson.sources.files import read_message_files
    ddir = os.path.join(data_root(), "sf0.001")
    out = tempfile.mkdtemp(prefix="weather-")
    values = {(r[0], r[1]): list(r[2:]) for r in pw.weather_job(spark, ddir, out).collect()}
    files = [os.path.join(out, n) for n in os.listdir(out) if n.endswith(".msgpack")]
    paths = spark.createDataFrame([(p,) for p in files], "path string")
    written = [bytes(r["raw"]) for r in read_message_files(paths).where("valid").collect()]
    keys = [p for p, _ in ow.PARAMETERS]
    expected = []
    for f, s, raw, v in ref.messages(ddir):
        if (f, s) in values:
            fields = [(k, None if x is None else float(x)) for k, x in zip(keys, values[(f, s)])]
            expected.append(mp.map_with_fields(raw, fields))
    assert Counter(written) == Counter(expected)
    for raw in written[:50]:
        status, m = mp.decode_one(raw)
        assert status == "ok" and list(m)[-7:] == keys


def test_cells_too_large_to_broadcast(spark, small_dir, monkeypatch):
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    broadcast = pw.enrich_weather(spark, small_dir)
    monkeypatch.setattr(session, "BROADCAST_MAX_BYTES", 0)
    shuffled = pw.enrich_weather(spark, small_dir)
    assert "strategy=broadcast" in plan(broadcast) and "strategy=broadcast" not in plan(shuffled)
    assert sorted(map(str, shuffled.collect())) == sorted(map(str, broadcast.collect()))


def test_rows_are_shuffled_while_narrow(spark):
    grid = spark.createDataFrame([("Temperature", dt.datetime(2025, 6, 1, tzinfo=UTC), 54.0, 3.0, 11.5)],
                                 "parameter string, valid_time timestamp, lat double, lon double, value double")
    gdef = {"lat0": 54.0, "lon0": 3.0, "dlat": 1.0, "dlon": 1.0, "n_lat": 2, "n_lon": 2, "n_t": 2,
            "t0": dt.datetime(2025, 6, 1, tzinfo=UTC), "dt_seconds": 3600}
    cells = ow.cells(grid, gdef, ["Temperature"])
    plan = cells._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffled = [plan[i + 1] for i, line in enumerate(plan) if "Exchange" in line]
    assert len(shuffled) == 2 and not any("Aggregate" in line for line in shuffled)
    assert [(r["i"], r["j"], r["k"], r["Temperature__000"]) for r in cells.collect()] == [(0, 0, 0, 11.5)]
