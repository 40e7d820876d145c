"""A plain-Python model of the feed semantics, used to check the Spark jobs.

It reads the Parquet tables with pyarrow and applies the rules row by row:
a file's messages are its rows in seq order up to the first row that is not
exactly one complete valid MessagePack value.
"""

from __future__ import annotations

import functools
import math
import re

import numpy as np
import pyarrow.parquet as pq

from keelson.functions import msgpack as mp


@functools.lru_cache(maxsize=None)
def table(data_dir: str, name: str) -> list:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@functools.lru_cache(maxsize=None)
def files(data_dir: str) -> dict:
    """source_file -> list of (seq, raw) in seq order."""
    out: dict = {}
    for r in table(data_dir, "ais_messages"):
        out.setdefault(r["source_file"], []).append((r["seq"], r["raw"]))
    for rows in out.values():
        rows.sort()
    return out


@functools.lru_cache(maxsize=None)
def decoded_files(data_dir: str) -> dict:
    """source_file -> (messages [(seq, raw, value)], first bad (seq, status) or None)."""
    out = {}
    for name, rows in files(data_dir).items():
        msgs, bad = [], None
        for seq, raw in rows:
            status, value = mp.decode_one(raw)
            if status != mp.OK:
                bad = (seq, status)
                break
            msgs.append((seq, raw, value))
        out[name] = (msgs, bad)
    return out


def messages(data_dir: str) -> list:
    """All messages in input order: (source_file, seq, raw, value)."""
    out = []
    for name in sorted(decoded_files(data_dir)):
        for seq, raw, value in decoded_files(data_dir)[name][0]:
            out.append((name, seq, raw, value))
    return out


def has(v, k) -> bool:
    return isinstance(v, dict) and k in v


def text(v):
    return mp.scalar_text(v) if not isinstance(v, (dict, list, bytes)) and v is not None else None


_DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
_INT = re.compile(r"^[+-]?[0-9]+$")


def as_float(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(np.float32(v))
    if isinstance(v, str) and _DEC.match(v):
        return float(np.float32(float(v)))
    return None


def as_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if -(1 << 31) <= v < (1 << 31) else None
    if isinstance(v, str) and _INT.match(v):
        n = int(v)
        return n if -(1 << 31) <= n < (1 << 31) else None
    return None


def id_text(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return str(v)
    if isinstance(v, str):
        return v
    return None


def id_number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[0-9]+", v):
        return int(v)
    return None


def date_of(v):
    return v.split("T")[0] if isinstance(v, str) else None


def float_eq(a, b, rel=1e-9):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
