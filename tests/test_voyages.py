"""Draught and weather at each position, and the live picture of positions."""

import math
import os

import pytest

import model as ref
from conftest import data_root
from keelson.functions import msgpack as mp
from keelson.plans import voyages
from test_fleet import is_int, is_number
from test_weather import _expected, _grid, _instant, _value


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_voyage_conditions(spark, name):
    folder = os.path.join(data_root(), name)
    weather, reports, rows = _expected(folder), {}, {}
    for file, seq, _, v in ref.messages(folder):
        if not ref.has(v, "mmsi"):
            continue
        mmsi, t, draught = ref.id_number(v["mmsi"]), _instant(v.get("timestamp")), ref.as_float(v.get("draught"))
        if None not in (mmsi, t, draught) and 0 < draught < math.inf:
            reports.setdefault(mmsi, []).append((t, file, seq, draught))
        if (file, seq) in weather:
            rows[file, seq] = mmsi, t
    out = voyages.voyage_conditions_job(spark, folder).collect()
    assert len(out) == len({(r["source_file"], r["seq"]) for r in out}) == len(rows)
    found = 0
    for r in out:
        key = r["source_file"], r["seq"]
        mmsi, t = rows[key]
        last = max((p for p in reports.get(mmsi, []) if t is not None and p[0] <= t), default=None)
        assert (r["mmsi"], r["draught"]) == (mmsi, last and last[3])
        assert r["draught_age_s"] == (last and pytest.approx(t - last[0], abs=1e-4))
        assert all(ref.float_eq(a, b) or abs(a - b) < 1e-6 for a, b in zip(r[5:], weather[key]))
        found += last is not None
    assert found


def hourly(fixes):
    """{(vessel, hour): (gap, lat, lon)} from {vessel: {time: (lat, lon)}}, hour by hour."""
    out = {}
    for m, held in fixes.items():
        times = sorted(held)
        for hour in range(math.floor(times[0] / 3600), math.ceil(times[-1] / 3600) + 1):
            h = hour * 3600
            before = max((t for t in times if t <= h), default=None)
            after = min((t for t in times if t >= h), default=None)
            if before is None or after is None or after - before > 6 * 3600:
                continue
            (lat, lon), (lat2, lon2) = held[before], held[after]
            share = (h - before) / (after - before) if after > before else 0.0
            way = (lon2 - lon + 180) % 360 - 180
            out[m, h] = after - before, lat + (lat2 - lat) * share, (lon + way * share + 180) % 360 - 180
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_hourly_fleet(spark, name):
    folder = os.path.join(data_root(), name)
    fixes = {}
    for _, _, _, v in ref.messages(folder):  # in input order, so the last one stays
        if isinstance(v, dict) and is_int(v.get("type")) and v["type"] in (1, 2, 3, 18, 27):
            m, t, lat, lon = ref.id_number(v.get("mmsi")), _instant(v.get("timestamp")), v.get("lat"), v.get("lon")
            if (None not in (m, t) and is_number(lat) and is_number(lon)
                    and -90 <= lat <= 90 and -180 <= lon <= 180):
                fixes.setdefault(m, {})[t] = lat, lon
    want, (defs, nodes) = hourly(fixes), _grid(folder)
    out = voyages.hourly_fleet_job(spark, folder).collect()
    assert len(out) == len(want) > 10
    for r in out:
        h = r["hour"].timestamp()
        assert tuple(r)[2:5] == pytest.approx(want[r["mmsi"], h], abs=1e-4)
        assert r["p_pressure"] == pytest.approx(_value(defs, nodes, "P Pressure", r["lat"], r["lon"], h))


def test_hours_between_positions(spark):
    """Positions made up for the test, as (vessel, time, lat, lon, seq)."""
    rows = [(1, "2025-06-10 09:30:00", 10.0, 179.0, 0), (1, "2025-06-10 10:30:00", 12.0, -179.0, 1),
            (1, "2025-06-10 16:30:00", 12.0, -179.0, 2), (1, "2025-06-10 22:30:01", 0.0, 0.0, 3),
            (2, "2025-06-10 08:00:00", 1.0, 180.0, 4), (2, "2025-06-10 08:00:00", 2.0, 180.0, 5),
            (3, "1969-12-31 22:30:00", 0.0, 0.0, 6), (3, "1969-12-31 23:30:00", 1.0, 1.0, 7)]
    located = spark.createDataFrame(rows, "mmsi long, t string, lat double, lon double, seq long").selectExpr(
        "mmsi", "CAST(t AS timestamp) AS t", "lat", "lon", "'f' AS source_file", "seq")
    out = {(r["mmsi"], str(r["hour"])[:13]): tuple(r)[2:] for r in voyages.at_full_hours(located).selectExpr(
        "mmsi", "CAST(hour AS string) AS hour", "gap_s", "lat", "lon").collect()}
    assert out == {
        (1, "2025-06-10 10"): (3600.0, 11.0, -180.0),
        **{(1, f"2025-06-10 {h}"): (21600.0, 12.0, -179.0) for h in range(11, 17)},
        (2, "2025-06-10 08"): (0.0, 2.0, -180.0),
        (3, "1969-12-31 23"): (3600.0, 0.5, 0.5)}
