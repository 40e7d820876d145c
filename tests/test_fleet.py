"""Fleet, schema and rewriting jobs against the plain model, row by row."""

import datetime as dt
import glob
import math
import os
from collections import Counter, defaultdict

import pytest

import model as ref
from conftest import data_root
from keelson.functions import msgpack as mp
from keelson.plans import fleet, normalise, schema
from test_weather import _instant

UTC = dt.timezone.utc


def is_int(v):
    return type(v) is int


def is_number(v):
    return type(v) in (int, float)


def day_of(t):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=math.floor(t))).date()


def register(data_dir):
    best = defaultdict(dict)
    for file, seq, _, v in ref.messages(data_dir):
        if not isinstance(v, dict) or not is_int(v.get("type")) or v["type"] not in (5, 24):
            continue
        mmsi = ref.id_number(v.get("mmsi"))
        if mmsi is None:
            continue
        t = _instant(v.get("timestamp"))
        at = (-math.inf if t is None else t, file, seq)
        found = {k: v.get(k) for k in ("imo", "ship_type") if is_int(v.get(k)) and 1 <= v[k] < 2**31}
        for k in ("shipname", "callsign", "destination"):
            if isinstance(v.get(k), str) and v[k].split("@")[0].strip(" "):
                found[k] = v[k].split("@")[0].strip(" ")
        if is_int(v.get("to_bow")) and is_int(v.get("to_stern")) and v["to_bow"] + v["to_stern"] > 0:
            found["length_m"] = v["to_bow"] + v["to_stern"]
        best[mmsi]
        for k, value in found.items():
            best[mmsi][k] = max(best[mmsi].get(k, ((-math.inf, "", -1), None)), (at, value),
                                key=lambda held: held[0])
    return {m: {k: value for k, (_, value) in found.items()} for m, found in best.items()}


def positions(data_dir):
    found = set()
    for _, _, _, v in ref.messages(data_dir):
        if not isinstance(v, dict) or not is_int(v.get("type")) or v["type"] not in (1, 2, 3, 18, 27):
            continue
        mmsi, t = ref.id_number(v.get("mmsi")), _instant(v.get("timestamp"))
        lat, lon = v.get("lat"), v.get("lon")
        if (mmsi is not None and t is not None and is_number(lat) and is_number(lon)
                and -90 <= lat <= 90 and -180 <= lon <= 180):
            found.add((mmsi, t, float(lat), float(lon)))
    return sorted(found)


def test_vessel_register(spark, mid_dir):
    want = register(mid_dir)
    out = fleet.vessel_register(spark, mid_dir).collect()
    assert len(out) == len(want) > 50
    for r in out:
        assert {k: v for k, v in r.asDict().items() if k != "mmsi" and v is not None} == want[r["mmsi"]]


def test_vessel_days(spark, mid_dir):
    want, last = defaultdict(lambda: [0, 0.0, None]), None
    for row in positions(mid_dir):
        mmsi, t, lat, lon = row
        day = want[mmsi, day_of(t)]
        day[0] += 1
        if last and last[0] == mmsi:
            a, b, c, d = map(math.radians, (last[2], last[3], lat, lon))
            cosine = math.sin(a) * math.sin(c) + math.cos(a) * math.cos(c) * math.cos(d - b)
            day[1] += 6371 * math.acos(max(-1.0, min(1.0, cosine)))
            day[2] = max(day[2] or 0.0, t - last[1])
        last = row
    out = fleet.vessel_days(spark, mid_dir).collect()
    assert len(out) == len(want) > 50
    for r in out:
        n, km, gap = want[r["mmsi"], r["day"]]
        assert r["n_positions"] == n
        assert r["distance_km"] == pytest.approx(km, rel=1e-4, abs=1e-3 * n)
        assert r["max_gap_s"] == (None if gap is None else pytest.approx(gap, abs=1e-4))


def test_traffic_density(spark, mid_dir):
    types = {m: found.get("ship_type") for m, found in register(mid_dir).items()}
    vessels, reports = defaultdict(set), Counter()
    for mmsi, t, lat, lon in positions(mid_dir):
        group = (day_of(t), math.floor(8 * lat) / 8, math.floor(8 * lon) / 8, types.get(mmsi))
        vessels[group].add(mmsi)
        reports[group] += 1
    out = fleet.traffic_density(spark, mid_dir).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in out} == {g: (len(v), reports[g]) for g, v in vessels.items()}
    assert len(out) == len(vessels)


def test_schema_profile(spark, mid_dir):
    keys, maps = Counter(), Counter()
    for _, _, _, v in ref.messages(mid_dir):
        if isinstance(v, dict):
            kind = v.get("type") if is_int(v.get("type")) else None
            maps[kind] += 1
            keys.update((kind, k, mp.type_name(held)) for k, held in v.items() if isinstance(k, str))
    out = [tuple(r) for r in schema.schema_profile(spark, mid_dir).collect()]
    assert sorted(out, key=str) == sorted(((*k, n, maps[k[0]]) for k, n in keys.items()), key=str)


def test_normalised_feed(spark, small_dir, tmp_path):
    want = {}
    for file, seq, raw, v in ref.messages(small_dir):
        if isinstance(v, dict):
            v = dict(v)
            if _instant(v.get("timestamp")) is not None:
                t = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(
                    microseconds=round(_instant(v["timestamp"]) * 1e6))
                v["timestamp"] = t.isoformat(timespec="microseconds")
            if isinstance(v.get("mmsi"), str) and v["mmsi"].isascii() and v["mmsi"].isdigit() and len(v["mmsi"]) < 10:
                v["mmsi"] = int(v["mmsi"])
            v["source"] = file
        want[file, seq] = repr(v)
    out = normalise.normalise_feed_job(spark, small_dir, str(tmp_path / "out")).collect()
    assert {(r["source_file"], r["seq"]): repr(mp.decode_one(r["out_raw"])[1]) for r in out} == want
    written = b"".join(open(f, "rb").read() for f in glob.glob(str(tmp_path / "out" / "*.msgpack")))
    assert len(written) == sum(len(r["out_raw"]) for r in out)


def test_any_key_can_be_set(spark):
    from pyspark.sql import functions as F
    from keelson.functions import messages as fm
    rows = [(mp.encode({"a": 1, "b": [2]}), 7.5), (mp.encode({"b": None}), None), (mp.encode("text"), 1.0)]
    out = spark.createDataFrame(rows, "raw binary, x double").select(
        fm.set_fields(F.col("raw"), {"a": F.col("x"), "new": F.lit(True)}, {"b": F.col("x") > 5})).collect()
    assert [mp.decode_one(r[0])[1] for r in out] == [
        {"a": 7.5, "b": None, "new": True}, {"b": None, "new": True}, "text"]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_annotated_positions(spark, tmp_path, name):
    folder = os.path.join(data_root(), name)
    known, want = register(folder), {}
    for file, seq, _, v in ref.messages(folder):
        if all(ref.has(v, k) for k in ("mmsi", "lat", "lon", "timestamp")):
            found = known.get(ref.id_number(v["mmsi"]), {})
            want[file, seq] = repr({**v, **{k: found.get(k) for k in normalise.PARTICULARS}})
    out = normalise.annotate_positions_job(spark, folder, str(tmp_path / "out")).collect()
    assert {(r["source_file"], r["seq"]): repr(mp.decode_one(r["out_raw"])[1]) for r in out} == want
    assert len(out) == len(want) and any("'shipname': '" in text for text in want.values())
    written = b"".join(open(f, "rb").read() for f in glob.glob(str(tmp_path / "out" / "*.msgpack")))
    assert len(written) == sum(len(r["out_raw"]) for r in out)
