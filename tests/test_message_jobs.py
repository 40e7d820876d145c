"""Message jobs against the plain-Python model, on the small data set and on
the odd one (nulls, repeated rows and keys)."""

import os
from collections import Counter

import pytest

import model as ref
from conftest import data_root
from test_weather import _instant
from keelson.operators.fields import DRAUGHT_COLUMNS
from keelson.plans import export, fields, reading, vessels

DIRS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DIRS)
def ddir(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} data")
    return path


def rows(df):
    return [tuple(r) for r in df.collect()]


def same(got, expected):
    assert Counter(got) == Counter(expected)


def test_filters(spark, ddir):
    msgs = ref.messages(ddir)
    same(rows(fields.filter_has_mmsi(spark, ddir)),
         [(f, s) for f, s, _, v in msgs if ref.has(v, "mmsi")])
    same(rows(fields.filter_has_draught(spark, ddir)),
         [(f, s, v["draught"] is None) for f, s, _, v in msgs if ref.has(v, "draught")])
    same(rows(fields.filter_positioned(spark, ddir)),
         [(f, s) for f, s, _, v in msgs if all(ref.has(v, k) for k in ("lat", "lon", "timestamp"))])


def test_dates_and_keys(spark, ddir):
    msgs = ref.messages(ddir)
    same(rows(fields.add_message_date(spark, ddir)),
         [(f, s, ref.date_of(v.get("timestamp"))) for f, s, _, v in msgs if ref.has(v, "mmsi")])
    same(rows(fields.date_prefix(spark, ddir)),
         [(f, s, ref.date_of(v["timestamp"])) for f, s, _, v in msgs if ref.has(v, "timestamp")])
    flags = ["mmsi", "draught", "lat", "lon", "timestamp"]
    same(rows(fields.has_key(spark, ddir)),
         [(f, s, *[ref.has(v, k) for k in flags]) for f, s, _, v in msgs])
    expected = []
    for f, s, _, v in msgs:
        if ref.has(v, "mmsi"):
            keys = list(v) if "date" in v else list(v) + ["date"]
            expected.append((f, s, tuple(keys), ref.date_of(v.get("timestamp"))))
    same([(f, s, tuple(k), d) for f, s, k, d in rows(fields.set_field(spark, ddir))], expected)


def test_get_field(spark, ddir):
    expected = []
    for f, s, _, v in ref.messages(ddir):
        d = v if isinstance(v, dict) else {}
        name = d.get("shipname")
        lat = d.get("lat")
        expected.append((f, s, ref.id_text(d.get("mmsi")), name if isinstance(name, str) else None,
                         float(lat) if isinstance(lat, (int, float)) and not isinstance(lat, bool) else None))
    got = rows(fields.get_field(spark, ddir))
    same(got, expected)


def _typed(v, kind):
    if kind == "float":
        return ref.as_float(v)
    if kind == "int":
        return ref.as_int(v)
    return ref.text(v)


def test_project_draught_schema(spark, ddir):
    expected = []
    for f, s, _, v in ref.messages(ddir):
        if ref.has(v, "mmsi") and ref.has(v, "draught"):
            expected.append((f, s, *[_typed(v.get(n), t) for n, t in DRAUGHT_COLUMNS]))
    same(rows(fields.project_draught_schema(spark, ddir)), expected)


def test_counts_and_errors(spark, ddir):
    msgs = ref.messages(ddir)
    assert rows(reading.count_records(spark, ddir)) == [
        (len(msgs), sum(isinstance(v, dict) for *_, v in msgs))]
    dec = ref.decoded_files(ddir)
    expected = []
    for r in ref.table(ddir, "feed_files"):
        m, bad = dec.get(r["path"], ([], None))
        expected.append((r["path"], len(m), sum(isinstance(x[2], dict) for x in m), bad is None))
    same(rows(reading.file_message_counts(spark, ddir)), expected)
    expected = []
    for name, (m, bad) in dec.items():
        if bad:
            offset = sum(len(raw) for seq, raw in ref.files(ddir)[name] if seq < bad[0])
            expected.append((name, bad[0], offset, len(m),
                             "truncated" if bad[1] == "truncated" else "invalid"))
    same(rows(reading.decode_error_report(spark, ddir)), expected)


def test_tolerant_and_strict_reads(spark, ddir):
    dec = ref.decoded_files(ddir)
    expected = []
    for name, rows_ in ref.files(ddir).items():
        m, bad = dec[name]
        offset = 0
        for seq, raw in rows_:
            if bad and seq == bad[0]:
                expected.append((name, seq, offset, None, True))
                break
            status, value = ref.mp.decode_one(raw)
            expected.append((name, seq, offset, ref.mp.type_name(value), False))
            offset += len(raw)
    got = [(f, s, o, t, e) for f, s, o, t, e, _ in rows(reading.read_messages_tolerant(spark, ddir))]
    same(got, expected)
    listed = sorted(r["path"] for r in ref.table(ddir, "feed_files"))
    clean = [n for n in listed if n not in dec or dec[n][1] is None]
    expected = [(n, s, clean.index(n), ref.mp.type_name(v),
                 tuple(v) if isinstance(v, dict) else None)
                for n in clean if n in dec for s, _, v in dec[n][0]]
    got = [(f, s, i, t, tuple(k) if k is not None else None)
           for f, s, i, t, k in rows(reading.read_messages(spark, ddir))]
    same(got, expected)


def test_order_and_index(spark, ddir):
    msgs = ref.messages(ddir)
    same(rows(reading.zip_with_index(spark, ddir)), [(f, s, i) for i, (f, s, _, _) in enumerate(msgs)])
    assert rows(reading.take_first(spark, ddir)) == sorted(
        [(i, f, s, ref.mp.type_name(v)) for i, (f, s, _, v) in enumerate(msgs[:20])])
    listing = sorted(ref.table(ddir, "feed_files"), key=lambda r: (-r["mtime"], r["path"]))
    order = {r["path"]: i for i, r in enumerate(listing)}
    named = sorted([(order[f], f, s) for f, s, _, _ in msgs if f in order])
    same(rows(reading.read_named_files(spark, ddir)), [(i, f, s, p) for p, (i, f, s) in enumerate(named)])


def test_chunks_and_partitions(spark, ddir):
    msgs = ref.messages(ddir)
    chunks = {}
    for f, s, _, _ in msgs:
        c = chunks.setdefault((f, s // 1000), [0, s, s])
        c[0] += 1
        c[1], c[2] = min(c[1], s), max(c[2], s)
    same(rows(reading.read_messages_chunked(spark, ddir)),
         [(f, c, n, a, b) for (f, c), (n, a, b) in chunks.items()])
    paths = sorted(r["path"] for r in ref.table(ddir, "feed_files"))
    per = {}
    for f, s, _, _ in msgs:
        per.setdefault(f, []).append(s)
    got = [(p, f, n, tuple(x)) for p, f, n, x in rows(reading.collect_partitions(spark, ddir))]
    same(got, [(paths.index(f), f, len(x), tuple(sorted(x))) for f, x in per.items() if f in paths])
    drafted = {f for f, _, _, v in msgs if ref.has(v, "draught")}
    same(rows(reading.partition_profile(spark, ddir)),
         [("listed", len(paths), len(paths)), ("read", len(per), len(per)),
          ("filtered", len(drafted), len(drafted))])


def _groups(ddir, keep, key=lambda v: ref.id_text(v.get("mmsi")) if isinstance(v, dict) else None):
    out = {}
    for f, s, _, v in ref.messages(ddir):
        if keep(v):
            out.setdefault(key(v), []).append((f, s, v))
    return out


def test_vessel_groups(spark, ddir):
    groups = _groups(ddir, lambda v: True)
    got = [(k, n, tuple(tuple(m) for m in ms)) for k, n, ms in rows(vessels.group_messages(spark, ddir))]
    same(got, [(k, len(ms), tuple((f, s) for f, s, _ in ms)) for k, ms in groups.items()])
    got = rows(vessels.fold_by_key(spark, ddir))
    same(got, [(k, len(ms), ms[0][0], ms[0][1], ms[-1][0], ms[-1][1]) for k, ms in groups.items()])
    first = min((k for k in groups if k is not None), default=None)
    members = groups[first]
    same(rows(vessels.group_by_vessel_job(spark, ddir)),
         [(first, i, f, s) for i, (f, s, _) in enumerate(members)])
    dgroups = _groups(ddir, lambda v: ref.has(v, "mmsi") and ref.has(v, "draught"))
    got = [(k, n, tuple(d)) for k, n, d in rows(vessels.group_draught_by_vessel(spark, ddir))]
    same(got, [(k, len(ms), tuple(ref.as_float(v["draught"]) for _, _, v in ms))
               for k, ms in dgroups.items()])

    def num(x):
        return float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None
    tgroups = _groups(ddir, lambda v: all(ref.has(v, k) for k in ("mmsi", "lat", "lon", "timestamp")))
    got = [(k, n, tuple(tuple(p) for p in ps)) for k, n, ps in rows(vessels.vessel_tracks(spark, ddir))]
    same(got, [(k, len(ms), tuple((f, s, num(v["lat"]), num(v["lon"])) for f, s, v in ms))
               for k, ms in tgroups.items()])


def test_keyed_sorts(spark, ddir):
    msgs = ref.messages(ddir)
    keyed = [(ref.id_number(v.get("mmsi")) if isinstance(v, dict) else None, f, s) for f, s, _, v in msgs]
    order = sorted(keyed, key=lambda t: (t[0] is None, t[0] or 0, t[1], t[2]))
    same(rows(vessels.sort_messages_by_mmsi(spark, ddir)),
         [(i, f, s, k) for i, (k, f, s) in enumerate(order)])
    files = rows(vessels.sort_messages_to_files(spark, ddir))
    expected = {}
    for i, (k, f, s) in enumerate(order):
        e = expected.setdefault(i // 2000, [0, k, k])
        e[0] += 1
        e[2] = k
    same(files, [(n, c, a, b) for n, (c, a, b) in expected.items()])


def test_exports(spark, ddir):
    msgs = ref.messages(ddir)
    kept = [(f, s, raw) for f, s, raw, v in msgs if ref.has(v, "draught")]
    same(rows(export.draught_export_job(spark, ddir)), kept)
    same(rows(export.copy_job(spark, ddir)), [(f, s, raw) for f, s, raw, _ in msgs])
    paths = sorted(r["path"] for r in ref.table(ddir, "feed_files"))
    per = Counter(f for f, _, _ in kept)
    same(rows(export.write_messages(spark, ddir)),
         [(paths.index(f), f"ais-{paths.index(f)}.msgpack", n) for f, n in per.items()])
    rolling = {}
    for i, (f, s, _) in enumerate(kept):
        r = rolling.setdefault(i // 2000, [0, f, s])
        r[0] += 1
    same(rows(export.draught_export_rolling(spark, ddir)),
         [(n, c, f, s) for n, (c, f, s) in rolling.items()])
    counts = Counter(f for f, *_ in msgs)
    same(rows(export.roundtrip_check(spark, ddir)),
         [(p, counts.get(p, 0), counts.get(p, 0), True) for p in paths])


def test_vessel_draught_changes(spark, ddir):
    from test_weather import _instant
    import datetime as dt
    per = {}
    for f, s, _, v in ref.messages(ddir):
        if ref.has(v, "mmsi") and ref.has(v, "draught"):
            k, t = ref.id_text(v["mmsi"]), _instant(v.get("timestamp"))
            if k is not None and t is not None:
                per.setdefault(k, []).append((t, f, s, ref.as_float(v["draught"])))
    expected = []
    for k, reps in per.items():
        reps.sort(key=lambda r: (r[0], r[1], r[2]))
        for a, b in zip(reps, reps[1:]):
            if a[3] != b[3]:
                expected.append((k, round(b[0], 6), b[1], b[2], a[3], b[3]))
    got = [(k, round(t.replace(tzinfo=dt.timezone.utc).timestamp(), 6), f, s, p, d)
           for k, t, f, s, p, d in rows(vessels.vessel_draught_changes(spark, ddir))]
    same(got, expected)


def test_duplicates(spark, ddir):
    from keelson.plans import duplicates
    expected = []
    for name, (msgs_, _) in ref.decoded_files(ddir).items():
        by_seq = {s: raw for s, raw, _ in msgs_}
        for s, raw, _ in msgs_:
            earlier = [s - d for d in range(1, 4) if by_seq.get(s - d) == raw]
            if earlier:
                expected.append((name, s, max(earlier)))
    same(rows(duplicates.repeated_receptions(spark, ddir)), expected)
    contents = {}
    for name, rows_ in ref.files(ddir).items():
        contents.setdefault(b"".join(r for _, r in rows_) + bytes([len(rows_) % 251]), []).append(name)
    expected = []
    for names in contents.values():
        names.sort()
        expected += [(n, names[0], len(ref.files(ddir)[n])) for n in names[1:]]
    same(rows(duplicates.resent_files(spark, ddir)), expected)


def test_late_messages(spark, ddir):
    import datetime as dt
    import re
    from test_weather import _instant
    from keelson.plans import timeliness
    expected = []
    for f, s, _, v in ref.messages(ddir):
        if not ref.has(v, "timestamp"):
            continue
        m = re.search(r"-(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?)-[^/]*$", f)
        start = _instant(m.group(1)) if m else None
        t = _instant(v["timestamp"])
        if start is not None and t is not None and t < start:
            expected.append((f, s, round(start - t, 3)))
    got = [(f, s, round(late, 3)) for f, s, _, _, late in rows(timeliness.late_messages(spark, ddir))]
    same(got, expected)
    assert expected


def test_port_calls(spark, ddir):
    _check_port_calls(spark, ddir)


def test_port_calls_on_a_larger_feed(spark):
    assert _check_port_calls(spark, os.path.join(data_root(), "sf0.01"))


def _check_port_calls(spark, ddir):
    import datetime as dt
    from test_weather import _instant
    per = {}
    for f, s, _, v in ref.messages(ddir):
        if not (ref.has(v, "mmsi") and all(ref.has(v, k) for k in ("lat", "lon", "timestamp"))):
            continue
        num = lambda x: float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else None
        k, t = ref.id_text(v["mmsi"]), _instant(v["timestamp"])
        la, lo, sp = num(v["lat"]), num(v["lon"]), num(v.get("speed"))
        if k is None or t is None or la is None or lo is None or sp is None:
            continue
        if not (-90 <= la <= 90 and -180 <= lo <= 180 and sp < 102.3):
            continue
        per.setdefault(k, []).append((t, f, s, la, lo, sp < 0.5))
    expected = []
    for k, reps in per.items():
        reps.sort(key=lambda r: (r[0], r[1], r[2]))
        n, spell = 0, []
        for r in reps + [None]:
            if r is not None and r[5]:
                if not spell:
                    n += 1
                spell.append(r)
                continue
            if spell and spell[-1][0] - spell[0][0] >= 1800:
                expected.append((k, n, round(spell[0][0], 3), round(spell[-1][0], 3), len(spell),
                                 round(sum(x[3] for x in spell) / len(spell), 6),
                                 round(sum(x[4] for x in spell) / len(spell), 6)))
            spell = []
    from keelson.plans import vessels as vj
    got = [(k, c, round(a.replace(tzinfo=dt.timezone.utc).timestamp(), 3),
            round(b.replace(tzinfo=dt.timezone.utc).timestamp(), 3), n, round(la, 6), round(lo, 6))
           for k, c, a, b, n, la, lo in rows(vj.port_calls(spark, ddir))]
    same(got, expected)
    return expected


def test_user_function_per_partition(spark, ddir):
    names = fields.type_lookup()
    want = [(f, s, kind, names.get(kind)) for f, s, _, v in ref.messages(ddir)
            for kind in [ref.as_int(v.get("type")) if isinstance(v, dict) else None]]
    same(rows(fields.map_partitions(spark, ddir)), want)


def test_positions_in_time_order(spark, ddir):
    found = [(_instant(v["timestamp"]), f, s) for f, s, _, v in ref.messages(ddir)
             if all(ref.has(v, k) for k in ("lat", "lon", "timestamp"))]
    found.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1], r[2]))
    out = vessels.sort_positions_by_time(spark, ddir).selectExpr(
        "pos", "source_file", "seq", "unix_micros(t) / 1e6").collect()
    assert sorted(map(tuple, out)) == [(i, f, s, t) for i, (t, f, s) in enumerate(found)]
