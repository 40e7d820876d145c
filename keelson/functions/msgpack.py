"""A small MessagePack codec, written from the published format specification.

Spark has no MessagePack reader, so the tasks that decode or encode messages
use these helpers on one value at a time. Everything around them (listing,
ordering, filtering, grouping, writing) is done with DataFrame operations.

Decoding follows the usual Python mapping: maps become dicts (string keys,
stored order kept, a repeated key keeps its first position and last value),
strings must be valid UTF-8, and ``bin`` values become ``bytes``.
"""

from __future__ import annotations

import struct

# Status of one encoded value.
OK = "ok"
INVALID = "invalid"  # a byte that begins no value, or bad content such as broken UTF-8
TRUNCATED = "truncated"  # the bytes end inside a value
TRAILING = "trailing"  # a complete value followed by extra bytes

# Names used for the type of a decoded value.
MAP, ARRAY, STRING, INTEGER, FLOAT, BOOLEAN, NIL, BINARY, EXT = (
    "map", "array", "string", "integer", "float", "boolean", "nil", "binary", "ext")


class DecodeError(ValueError):
    """Raised when bytes do not hold a valid MessagePack value."""

    def __init__(self, kind: str, offset: int, message: str):
        super().__init__(f"{kind} MessagePack value at byte {offset}: {message}")
        self.kind = kind
        self.offset = offset


class Ext:
    """An extension value: a type code and its payload."""

    __slots__ = ("code", "data")

    def __init__(self, code: int, data: bytes):
        self.code = code
        self.data = data

    def __eq__(self, other):
        return isinstance(other, Ext) and (self.code, self.data) == (other.code, other.data)

    def __hash__(self):  # an extension may be the key of a map
        return hash((self.code, self.data))

    def __repr__(self):
        return f"Ext({self.code}, {self.data!r})"


_U8 = struct.Struct(">B")
_U16 = struct.Struct(">H")
_U32 = struct.Struct(">I")
_U64 = struct.Struct(">Q")
_I8 = struct.Struct(">b")
_I16 = struct.Struct(">h")
_I32 = struct.Struct(">i")
_I64 = struct.Struct(">q")
_F32 = struct.Struct(">f")
_F64 = struct.Struct(">d")

# Payload sizes of fixext 1/2/4/8/16.
_FIXEXT = {0xD4: 1, 0xD5: 2, 0xD6: 4, 0xD7: 8, 0xD8: 16}


class _Truncated(Exception):
    pass


class _Invalid(Exception):
    pass


_unpack = struct.unpack_from


def _decode(buf, pos):
    """Decode the value at ``pos``; return ``(value, end)``. Raises
    _Invalid, _Truncated, IndexError or struct.error (both truncation)."""
    b = buf[pos]
    if b < 0x80:
        return b, pos + 1
    if b >= 0xE0:
        return b - 0x100, pos + 1
    if b >= 0xA0:
        if b <= 0xBF:
            end = pos + 1 + (b & 0x1F)
            if end > len(buf):
                raise _Truncated
            return buf[pos + 1:end].decode("utf-8"), end
    elif b <= 0x8F:
        return _map(buf, pos + 1, b & 0x0F)
    elif b <= 0x9F:
        return _array(buf, pos + 1, b & 0x0F)
    if b == 0xCB:
        return _unpack(">d", buf, pos + 1)[0], pos + 9
    if b == 0xC0:
        return None, pos + 1
    if b == 0xC2:
        return False, pos + 1
    if b == 0xC3:
        return True, pos + 1
    if b == 0xCC:
        return buf[pos + 1], pos + 2
    if b == 0xCD:
        return _unpack(">H", buf, pos + 1)[0], pos + 3
    if b == 0xCE:
        return _unpack(">I", buf, pos + 1)[0], pos + 5
    if b == 0xCF:
        return _unpack(">Q", buf, pos + 1)[0], pos + 9
    if b == 0xCA:
        return _unpack(">f", buf, pos + 1)[0], pos + 5
    if b == 0xD0:
        return _unpack(">b", buf, pos + 1)[0], pos + 2
    if b == 0xD1:
        return _unpack(">h", buf, pos + 1)[0], pos + 3
    if b == 0xD2:
        return _unpack(">i", buf, pos + 1)[0], pos + 5
    if b == 0xD3:
        return _unpack(">q", buf, pos + 1)[0], pos + 9
    if b == 0xD9:
        return _text(buf, pos + 2, buf[pos + 1])
    if b == 0xDA:
        return _text(buf, pos + 3, _unpack(">H", buf, pos + 1)[0])
    if b == 0xDB:
        return _text(buf, pos + 5, _unpack(">I", buf, pos + 1)[0])
    if b == 0xDE:
        return _map(buf, pos + 3, _unpack(">H", buf, pos + 1)[0])
    if b == 0xDF:
        return _map(buf, pos + 5, _unpack(">I", buf, pos + 1)[0])
    if b == 0xDC:
        return _array(buf, pos + 3, _unpack(">H", buf, pos + 1)[0])
    if b == 0xDD:
        return _array(buf, pos + 5, _unpack(">I", buf, pos + 1)[0])
    if b == 0xC4:
        return _binary(buf, pos + 2, buf[pos + 1])
    if b == 0xC5:
        return _binary(buf, pos + 3, _unpack(">H", buf, pos + 1)[0])
    if b == 0xC6:
        return _binary(buf, pos + 5, _unpack(">I", buf, pos + 1)[0])
    if b in _FIXEXT:
        return _ext(buf, pos + 1, _FIXEXT[b])
    if b == 0xC7:
        return _ext(buf, pos + 2, buf[pos + 1])
    if b == 0xC8:
        return _ext(buf, pos + 3, _unpack(">H", buf, pos + 1)[0])
    if b == 0xC9:
        return _ext(buf, pos + 5, _unpack(">I", buf, pos + 1)[0])
    raise _Invalid  # 0xC1 begins no value


def _text(buf, pos, n):
    end = pos + n
    if end > len(buf):
        raise _Truncated
    return buf[pos:end].decode("utf-8"), end


def _binary(buf, pos, n):
    end = pos + n
    if end > len(buf):
        raise _Truncated
    return bytes(buf[pos:end]), end


def _ext(buf, pos, n):
    end = pos + 1 + n
    if end > len(buf):
        raise _Truncated
    return Ext(_unpack(">b", buf, pos)[0], bytes(buf[pos + 1:end])), end


def _array(buf, pos, n):
    out = []
    append = out.append
    for _ in range(n):
        v, pos = _decode(buf, pos)
        append(v)
    return out, pos


def _map(buf, pos, n):
    out = {}
    size = len(buf)
    for _ in range(n):
        kb = buf[pos]
        if 0xA0 <= kb <= 0xBF:
            end = pos + 1 + (kb & 0x1F)
            if end > size:
                raise _Truncated
            key = buf[pos + 1:end].decode("utf-8")
            pos = end
        else:
            key, pos = _decode(buf, pos)
            if isinstance(key, (list, dict)):
                key = repr(key)  # valid, but no key of a Python dict
        value, pos = _decode(buf, pos)
        out[key] = value
    return out, pos


def decode_at(buf, pos: int = 0):
    """Decode one value starting at ``pos``; return ``(value, end_position)``.

    Raises DecodeError (kind invalid or truncated) at ``pos`` otherwise."""
    try:
        return _decode(buf, pos)
    except (IndexError, struct.error, _Truncated):
        raise DecodeError(TRUNCATED, pos, "unexpected end of data") from None
    except (_Invalid, UnicodeDecodeError, RecursionError):
        raise DecodeError(INVALID, pos, "bytes that begin no valid value") from None


def decode_one(data: bytes):
    """Decode bytes that must hold exactly one complete value.

    Returns ``(status, value)`` where status is one of OK, INVALID, TRUNCATED
    or TRAILING; value is None unless the status is OK.
    """
    if not data:
        return TRUNCATED, None
    try:
        value, end = _decode(data, 0)
    except (IndexError, struct.error, _Truncated):
        return TRUNCATED, None
    except (_Invalid, UnicodeDecodeError, RecursionError):
        return INVALID, None
    if end != len(data):
        return TRAILING, None
    return OK, value


def value_span(buf, pos: int) -> int:
    """End position of the value starting at ``pos``, checking it fully."""
    return decode_at(buf, pos)[1]


def split_values(buf):
    """Split concatenated values into ``(offset, end)`` spans.

    Stops at the first value that does not decode; returns
    ``(spans, error)`` where error is None or the DecodeError met.
    """
    buf = bytes(buf)
    spans = []
    pos = 0
    n = len(buf)
    while pos < n:
        try:
            end = value_span(buf, pos)
        except DecodeError as exc:
            return spans, exc
        spans.append((pos, end))
        pos = end
    return spans, None


def type_name(value) -> str:
    """The MessagePack type name of a decoded value."""
    if value is None:
        return NIL
    if isinstance(value, bool):
        return BOOLEAN
    if isinstance(value, int):
        return INTEGER
    if isinstance(value, float):
        return FLOAT
    if isinstance(value, str):
        return STRING
    if isinstance(value, (bytes, bytearray)):
        return BINARY
    if isinstance(value, dict):
        return MAP
    if isinstance(value, (list, tuple)):
        return ARRAY
    if isinstance(value, Ext):
        return EXT
    raise TypeError(f"not a MessagePack value: {type(value).__name__}")


def scalar_text(value):
    """Text form of a scalar: strings as is, integers in decimal, booleans as
    true or false, floats as the shortest decimal that reads back the same.
    Other values give None."""
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, float):
        return repr(value)
    return None


# ---------------------------------------------------------------- encoding


def encode(value) -> bytes:
    """Encode a Python value, choosing the smallest representation.

    Floats are written as float64, so NaN and every double survive a round
    trip."""
    out = bytearray()
    _encode(value, out)
    return bytes(out)


def _encode(v, out):
    if v is None:
        out.append(0xC0)
    elif v is True:
        out.append(0xC3)
    elif v is False:
        out.append(0xC2)
    elif isinstance(v, int):
        _encode_int(v, out)
    elif isinstance(v, float):
        out.append(0xCB)
        out += _F64.pack(v)
    elif isinstance(v, str):
        data = v.encode("utf-8")
        n = len(data)
        if n <= 31:
            out.append(0xA0 | n)
        elif n <= 0xFF:
            out.append(0xD9)
            out += _U8.pack(n)
        elif n <= 0xFFFF:
            out.append(0xDA)
            out += _U16.pack(n)
        else:
            out.append(0xDB)
            out += _U32.pack(n)
        out += data
    elif isinstance(v, (bytes, bytearray, memoryview)):
        data = bytes(v)
        n = len(data)
        if n <= 0xFF:
            out.append(0xC4)
            out += _U8.pack(n)
        elif n <= 0xFFFF:
            out.append(0xC5)
            out += _U16.pack(n)
        else:
            out.append(0xC6)
            out += _U32.pack(n)
        out += data
    elif isinstance(v, dict):
        _encode_header(len(v), 0x80, 0xDE, 0xDF, out)
        for k, item in v.items():
            _encode(k, out)
            _encode(item, out)
    elif isinstance(v, (list, tuple)):
        _encode_header(len(v), 0x90, 0xDC, 0xDD, out)
        for item in v:
            _encode(item, out)
    elif isinstance(v, Ext):
        n = len(v.data)
        fixed = {1: 0xD4, 2: 0xD5, 4: 0xD6, 8: 0xD7, 16: 0xD8}
        if n in fixed:
            out.append(fixed[n])
        elif n <= 0xFF:
            out.append(0xC7)
            out += _U8.pack(n)
        elif n <= 0xFFFF:
            out.append(0xC8)
            out += _U16.pack(n)
        else:
            out.append(0xC9)
            out += _U32.pack(n)
        out += _I8.pack(v.code)
        out += v.data
    else:
        raise TypeError(f"cannot encode {type(v).__name__}")


def _encode_header(n, fix, head16, head32, out):
    if n <= 15:
        out.append(fix | n)
    elif n <= 0xFFFF:
        out.append(head16)
        out += _U16.pack(n)
    else:
        out.append(head32)
        out += _U32.pack(n)


def _encode_int(v, out):
    if 0 <= v <= 0x7F:
        out.append(v)
    elif -32 <= v < 0:
        out += _I8.pack(v)
    elif 0 <= v <= 0xFF:
        out.append(0xCC)
        out += _U8.pack(v)
    elif 0 <= v <= 0xFFFF:
        out.append(0xCD)
        out += _U16.pack(v)
    elif 0 <= v <= 0xFFFFFFFF:
        out.append(0xCE)
        out += _U32.pack(v)
    elif 0 <= v <= 0xFFFFFFFFFFFFFFFF:
        out.append(0xCF)
        out += _U64.pack(v)
    elif -0x80 <= v < 0:
        out.append(0xD0)
        out += _I8.pack(v)
    elif -0x8000 <= v < 0:
        out.append(0xD1)
        out += _I16.pack(v)
    elif -0x80000000 <= v < 0:
        out.append(0xD2)
        out += _I32.pack(v)
    elif -0x8000000000000000 <= v < 0:
        out.append(0xD3)
        out += _I64.pack(v)
    else:
        raise OverflowError("integer does not fit in 64 bits")


def map_header_span(buf):
    """For bytes holding one map, return ``(n_entries, header_size)``."""
    b = buf[0]
    if 0x80 <= b <= 0x8F:
        return b & 0x0F, 1
    if b == 0xDE:
        return _U16.unpack_from(buf, 1)[0], 3
    if b == 0xDF:
        return _U32.unpack_from(buf, 1)[0], 5
    raise ValueError("not a map")


def map_entry_spans(buf):
    """For bytes holding one map, the ``(key, key_start, value_end)`` spans of
    its entries in stored order."""
    n, pos = map_header_span(buf)
    spans = []
    for _ in range(n):
        start = pos
        key, pos = _decode(buf, pos)
        pos = value_span(buf, pos)
        spans.append((key, start, pos))
    return spans


def map_with_fields(raw: bytes, fields: list) -> bytes:
    """Set ``fields`` (pairs of key and value) in the map encoded in ``raw``.

    Every other entry keeps its original bytes and place; a key already
    present is replaced where it stands, a new key is appended at the end.
    """
    spans = map_entry_spans(raw)
    index = {k: i for i, (k, _, _) in enumerate(spans)}
    replaced = {}
    appended = []
    for k, v in fields:
        entry = encode(k) + encode(v)
        if k in index:
            replaced[index[k]] = entry
        else:
            appended.append(entry)
    out = bytearray()
    _encode_header(len(spans) + len(appended), 0x80, 0xDE, 0xDF, out)
    for i, (_, start, end) in enumerate(spans):
        out += replaced.get(i, raw[start:end])
    for entry in appended:
        out += entry
    return bytes(out)
