"""Column functions over encoded and decoded messages.

A message is one MessagePack value, usually a map. Decoding runs in an
Arrow-batched UDF and yields a struct column ``m``:

``status``      ok, invalid, truncated or trailing (``msgpack`` module)
``value_type``  map, array, string, integer, float, boolean, nil, binary or ext
``keys``        a map's keys in stored order; null for other values
``fields``      map from key to a typed cell ``struct<type, text, num, int>``

Every other function here is a plain Spark expression over that struct, so
filters, projections and conversions stay in the JVM and in whole-stage
code generation.
"""

from __future__ import annotations

from typing import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions import msgpack as mp
from keelson.session import ship_package

CELL = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("num", T.DoubleType()),
    T.StructField("int", T.LongType()),
])

DECODED = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("value_type", T.StringType()),
    T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("fields", T.MapType(T.StringType(), CELL)),
])

_CELL_ARROW = pa.struct([("type", pa.string()), ("text", pa.string()),
                         ("num", pa.float64()), ("int", pa.int64())])
_DECODED_ARROW = pa.struct([
    ("status", pa.string()), ("value_type", pa.string()),
    ("keys", pa.list_(pa.string())),
    ("fields", pa.map_(pa.string(), _CELL_ARROW)),
])

_INT64_MIN, _INT64_MAX = -(1 << 63), (1 << 63) - 1
SLICE_ROWS = 1024  # decoded values are many times larger than their bytes


def slices(batch):
    """An Arrow batch or array in parts of at most ``SLICE_ROWS`` rows."""
    for at in range(0, len(batch), SLICE_ROWS):
        yield batch.slice(at, SLICE_ROWS)


def _decode_batch(raws: pa.Array, wanted) -> pa.Array:
    """Decode a batch, building the Arrow columns directly."""
    status, vtype = [], []
    key_offsets, key_values, key_valid = [0], [], []
    f_offsets, f_keys, c_type, c_text, c_num, c_int = [0], [], [], [], [], []
    type_name, text_of = mp.type_name, mp.scalar_text
    for raw in raws.to_pylist():
        st, value = mp.decode_one(raw)
        status.append(st)
        is_map = st == mp.OK and type(value) is dict
        vtype.append(type_name(value) if st == mp.OK else None)
        if is_map:
            keys = [k if type(k) is str else k.decode("utf-8", "replace") if type(k) is bytes
                    else str(k) for k in value]
            key_values.extend(keys)
            for k, v in zip(keys, value.values()):
                if wanted is not None and k not in wanted:
                    continue
                t = type(v)
                f_keys.append(k)
                if t is str:
                    c_type.append(mp.STRING), c_text.append(v), c_num.append(None), c_int.append(None)
                elif t is int:
                    c_type.append(mp.INTEGER), c_text.append(str(v)), c_num.append(float(v))
                    c_int.append(v if _INT64_MIN <= v <= _INT64_MAX else None)
                elif t is float:
                    c_type.append(mp.FLOAT), c_text.append(repr(v)), c_num.append(v), c_int.append(None)
                else:
                    c_type.append(type_name(v)), c_text.append(text_of(v))
                    c_num.append(None), c_int.append(None)
        key_valid.append(is_map)
        key_offsets.append(len(key_values))
        f_offsets.append(len(f_keys))
    n = len(status)
    valid = pa.array(key_valid, type=pa.bool_())
    keys_arr = pa.ListArray.from_arrays(pa.array(key_offsets, type=pa.int32()),
                                        pa.array(key_values, type=pa.string()),
                                        mask=pc.invert(valid))
    cells = pa.StructArray.from_arrays(
        [pa.array(c_type, type=pa.string()), pa.array(c_text, type=pa.string()),
         pa.array(c_num, type=pa.float64()), pa.array(c_int, type=pa.int64())],
        fields=list(_CELL_ARROW))
    fields_arr = pa.MapArray.from_arrays(pa.array(f_offsets, type=pa.int32()),
                                         pa.array(f_keys, type=pa.string()), cells,
                                         type=pa.map_(pa.string(), _CELL_ARROW),
                                         mask=pc.invert(valid))
    return pa.StructArray.from_arrays(
        [pa.array(status, type=pa.string()), pa.array(vtype, type=pa.string()), keys_arr,
         fields_arr], fields=list(_DECODED_ARROW))[:n]


def decode(raw: Column | str, fields: Iterable[str] | None = None) -> Column:
    """Decode one MessagePack value per row into the struct described above.

    ``fields`` limits which keys get a typed cell (all keys are still listed
    in ``keys``); pass the keys a job reads to keep rows small.
    """
    ship_package()
    wanted = None if fields is None else frozenset(fields)

    @F.arrow_udf(DECODED)
    def decode_msgpack(raws: pa.Array) -> pa.Array:
        return _decode_batch(raws, wanted)

    return decode_msgpack(F.col(raw) if isinstance(raw, str) else raw)


def has_key(name: str, m: str = "m") -> Column:
    """True when the message is a map holding key ``name``, whatever its value."""
    return F.coalesce(F.array_contains(F.col(f"{m}.keys"), F.lit(name)), F.lit(False))


def cell(name: str, m: str = "m") -> Column:
    """The typed cell of key ``name``; null when the key is absent."""
    return F.try_element_at(F.col(f"{m}.fields"), F.lit(name))


_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
_DIGITS = r"^[0-9]+\z"


def as_text(c: Column) -> Column:
    """Text as is, integers in decimal, booleans as true or false, floats as
    the shortest round-trip decimal; anything else null."""
    return c["text"]


def as_float(c: Column, dtype: str = "float") -> Column:
    """Numbers, or text holding a plain decimal number; anything else null."""
    t = c["type"]
    return (F.when(t.isin(mp.INTEGER, mp.FLOAT), c["num"].cast(dtype))
            .when((t == mp.STRING) & c["text"].rlike(_PLAIN_DECIMAL),
                  c["text"].try_cast(dtype)))


def as_number(c: Column) -> Column:
    """Numbers as double; anything else, text included, null."""
    return F.when(c["type"].isin(mp.INTEGER, mp.FLOAT), c["num"])


def as_int32(c: Column) -> Column:
    """Integers, or integer text, within 32-bit range; anything else null."""
    t = c["type"]
    lo, hi = -(1 << 31), (1 << 31) - 1
    return (F.when((t == mp.INTEGER) & c["int"].between(lo, hi), c["int"].cast("int"))
            .when((t == mp.STRING) & c["text"].rlike(_PLAIN_INTEGER),
                  c["text"].try_cast("int")))


def id_text(c: Column) -> Column:
    """A vessel identifier as text: integers in decimal, text as is."""
    return F.when(c["type"].isin(mp.INTEGER, mp.STRING), c["text"])


def id_number(c: Column) -> Column:
    """A vessel identifier as a number: integers as is, text of ASCII digits
    as that integer (leading zeros dropped); anything else null."""
    t = c["type"]
    return (F.when(t == mp.INTEGER, c["int"])
            .when((t == mp.STRING) & c["text"].rlike(_DIGITS), c["text"].try_cast("bigint")))


def date_prefix(text: Column) -> Column:
    """Text before the first upper-case T, or all of it; no parsing, so a
    time-zone offset never moves the day."""
    return F.substring_index(text, "T", 1)


def text_date(c: Column) -> Column:
    """date_prefix of a text value; null for nil, absent or non-text values."""
    return F.when(c["type"] == mp.STRING, date_prefix(c["text"]))


_INSTANT = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})"
            r"(\.([0-9]+))?(Z|[+-][0-9]{2}:[0-9]{2})?\z")


def parse_instant(text: Column) -> Column:
    """Timestamp text ``YYYY-MM-DD``, ``T`` or a space, ``HH:MM:SS``, an
    optional fraction and an optional ``Z`` or ``+HH:MM`` offset (none means
    UTC) as an instant; anything else null. The session time zone plays no
    part because the offset is always explicit."""
    ok = text.rlike(_INSTANT)
    day = F.regexp_extract(text, _INSTANT, 1)
    clock = F.regexp_extract(text, _INSTANT, 2)
    frac = F.rpad(F.substring(F.regexp_extract(text, _INSTANT, 4), 1, 6), 6, "0")
    zone = F.regexp_extract(text, _INSTANT, 5)
    zone = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    canonical = F.concat(day, F.lit("T"), clock, F.lit("."), frac, zone)
    return F.when(ok, F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")))


def text_instant(c: Column) -> Column:
    """parse_instant of a text value; null for other values."""
    return F.when(c["type"] == mp.STRING, parse_instant(c["text"]))


def encode_text(text: Column) -> Column:
    """Each string encoded as one MessagePack value (a bare string record)."""
    ship_package()

    @F.arrow_udf(T.BinaryType())
    def encode_msgpack_text(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else mp.encode(v) for v in values.to_pylist()],
                        type=pa.binary())

    return encode_msgpack_text(text)


def decode_text(raw: Column) -> Column:
    """A bare string record decoded from its MessagePack bytes (null when the
    value is not a string)."""
    ship_package()

    @F.arrow_udf(T.StringType())
    def decode_msgpack_text(raws: pa.Array) -> pa.Array:
        out = []
        for r in raws.to_pylist():
            status, value = mp.decode_one(r)
            out.append(value if status == mp.OK and isinstance(value, str) else None)
        return pa.array(out, type=pa.string())

    return decode_msgpack_text(raw)


def set_fields(raw: Column, values: dict[str, Column],
               to_nil: dict[str, Column] | None = None) -> Column:
    """Encoded maps with each key of ``values`` set, in place where it stands
    and appended otherwise; all other entries keep their bytes. A null leaves
    the key as it is, unless the key's condition in ``to_nil`` holds: then it is
    set to nil. Values other than maps stay unchanged."""
    ship_package()
    to_nil = to_nil or {}
    keys = list(dict.fromkeys([*values, *to_nil]))

    @F.arrow_udf(T.BinaryType())
    def set_msgpack_fields(raws: pa.Array, rows: pa.Array) -> pa.Array:
        out = []
        found_rows = (row for part in slices(rows) for row in part.to_pylist())
        for encoded, row in zip(raws.to_pylist(), found_rows):
            found = [(key, None if row[f"nil{i}"] else row[f"value{i}"]) for i, key in enumerate(keys)
                     if row[f"nil{i}"] or row[f"value{i}"] is not None]
            is_map = encoded[0] >> 4 == 8 or encoded[0] in (0xDE, 0xDF)
            out.append(mp.map_with_fields(encoded, found) if is_map else encoded)
        return pa.array(out, type=pa.binary())

    return set_msgpack_fields(raw, F.struct(*[
        column for i, key in enumerate(keys)
        for column in (values.get(key, F.lit(None).cast("string")).alias(f"value{i}"),
                       to_nil.get(key, F.lit(False)).alias(f"nil{i}"))]))


def decoded_parts(batches, raw: str, wanted):
    """The batches with column ``m``, some rows at a time."""
    for batch in batches:
        for part in slices(batch):
            m = _decode_batch(part.column(raw), wanted)
            yield pa.RecordBatch.from_arrays(part.columns + [m], names=part.schema.names + ["m"])


def decode_frame(df, fields: Iterable[str] | None = None, raw: str = "raw"):
    """``df`` with the decoded struct ``m`` appended, decoded batch by batch
    in ``mapInArrow``. Being opaque to the optimizer, it also keeps filters on
    ``m`` from being pushed below a repartition that spreads the work."""
    ship_package(df.sparkSession)
    wanted = None if fields is None else frozenset(fields)
    schema = T.StructType(list(df.schema.fields) + [T.StructField("m", DECODED)])

    return df.mapInArrow(lambda batches: decoded_parts(batches, raw, wanted), schema)


def bad_values(df, raw: str = "raw"):
    """Rows of ``df`` (``source_file, seq``) whose bytes are not exactly one
    complete valid value, with their ``status``; other rows are dropped in
    the task, so only the few bad rows leave it."""
    ship_package(df.sparkSession)

    def check(batches):
        for batch in batches:
            raws = batch.column(raw).to_pylist()
            bad = [i for i, r in enumerate(raws) if mp.decode_one(r)[0] != mp.OK]
            if bad:
                idx = pa.array(bad, type=pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("source_file").take(idx), batch.column("seq").take(idx),
                     pa.array([mp.decode_one(raws[i])[0] for i in bad], type=pa.string())],
                    names=["source_file", "seq", "status"])

    return df.select("source_file", "seq", raw).mapInArrow(
        check, "source_file string, seq bigint, status string")
