"""Port areas and loading against the plain model, row by row."""

import math
import os
from collections import defaultdict

import pytest

import model as ref
from conftest import data_root
from keelson.plans import ports
from test_fleet import is_int, is_number
from test_weather import _instant


def stays(folder):
    """(vessel, time, file, seq, lat, lon) of ships moored or at anchor."""
    for file, seq, _, v in ref.messages(folder):
        if not isinstance(v, dict) or not is_int(v.get("type")) or v["type"] not in (1, 2, 3, 18, 27):
            continue
        mmsi, t, lat, lon = ref.id_number(v.get("mmsi")), _instant(v.get("timestamp")), v.get("lat"), v.get("lon")
        if (None not in (mmsi, t) and is_int(v.get("status")) and v["status"] in (1, 5)
                and is_number(lat) and is_number(lon) and -90 <= lat <= 90 and -180 <= lon <= 180):
            yield mmsi, t, file, seq, float(lat), float(lon)


def cell_of(lat, lon):
    return math.floor(16 * lat), math.floor(16 * lon)


def flood(cells):
    """The smallest cell of each cell's area, by walking from cell to cell."""
    area = {}
    for start in sorted(cells):
        ahead = [start]
        while ahead:
            y, x = ahead.pop()
            if (y, x) in cells and (y, x) not in area:
                area[y, x] = start
                ahead += [(y + i, x + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
    return area


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_port_areas(spark, tmp_path, name):
    folder = os.path.join(data_root(), name)
    found = {(m, t, lat, lon) for m, t, _, _, lat, lon in stays(folder)}
    area = flood({cell_of(lat, lon) for _, _, lat, lon in found})
    want = defaultdict(lambda: [0, set(), 0])
    for start in area.values():
        want[start][0] += 1
    for m, _, lat, lon in found:
        want[area[cell_of(lat, lon)]][1].add(m)
        want[area[cell_of(lat, lon)]][2] += 1
    out = ports.port_areas(spark, folder, str(tmp_path / "cells")).collect()
    assert sorted(tuple(r) for r in out) == sorted(
        (y / 16, x / 16, n, len(vessels), reports) for (y, x), (n, vessels, reports) in want.items())
    assert out and spark.read.parquet(str(tmp_path / "cells")).count() == len(area)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_port_loading(spark, name):
    folder = os.path.join(data_root(), name)
    stops, reports = defaultdict(list), defaultdict(dict)
    for m, t, file, seq, lat, lon in stays(folder):
        stops[m].append((t, file, seq, cell_of(lat, lon)))
    for file, seq, _, v in ref.messages(folder):
        if isinstance(v, dict):
            m, t, draught = ref.id_number(v.get("mmsi")), _instant(v.get("timestamp")), ref.as_float(v.get("draught"))
            if None not in (m, t, draught) and 0 < draught < math.inf:
                reports[m][t] = max(reports[m].get(t, ("", -1, 0)), (file, seq, draught))
    area = flood({s[3] for held in stops.values() for s in held})
    want = defaultdict(lambda: [set(), 0, 0, 0.0, 0.0])
    for m, held in reports.items():
        times = sorted(held)
        for before, t in zip(times, times[1:]):
            change = held[t][2] - held[before][2]
            if change:
                last = max((s for s in stops[m] if before < s[0] <= t), default=None)
                row = want[last and area[last[3]]]
                row[0].add(m)
                row[1 if change > 0 else 2] += 1
                row[3 if change > 0 else 4] += abs(change)
    out = {None if r[0] is None else (r[0] * 16, r[1] * 16): r[2:] for r in ports.port_loading(spark, folder).collect()}
    assert out.keys() == want.keys() and len(want) > 1
    for key, (vessels, up, down, deeper, shallower) in want.items():
        assert out[key][:3] == (len(vessels), up, down)
        assert out[key][3:] == (pytest.approx(deeper), pytest.approx(shallower))


def test_winding_and_separate_areas(spark):
    """A spiral, a comb, neighbours across a corner and cells on either side of the
    date line, all made up for the test."""
    spiral, y, x, step = set(), 900, 900, 1
    for length in range(2, 40, 2):
        for dy, dx in ((0, step), (step, 0)):
            for _ in range(length):
                spiral.add((y, x))
                y, x = y + dy, x + dx
        step = -step
    comb = {(0, x) for x in range(0, 60)} | {(y, x) for x in range(0, 60, 3) for y in range(-9, 9)}
    corner = {(-500, 7), (-499, 8), (-497, 8)}
    date_line = {(5, -2880), (5, 2879), (5, 2880), (6, -2880)}
    cells = spiral | comb | corner | date_line
    number = lambda c: (c[0] + 1440) * ports.ROW + c[1] + 2880
    out = ports.join_cells(spark.createDataFrame([(number(c),) for c in cells], "cell long")).collect()
    assert {r["cell"]: r["area"] for r in out} == {number(c): number(a) for c, a in flood(cells).items()}
    assert len(out) == len(cells)


def test_no_ship_at_rest(spark):
    assert ports.join_cells(spark.createDataFrame([], "cell long")).collect() == []
