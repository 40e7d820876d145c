"""Weather interpolation as joins.

The weather grid is a table ``parameter, valid_time, lat, lon, value`` and
``grid_defs`` gives, per parameter, the regular grid it lies on: first node
``(lat0, lon0, t0)``, spacing ``(dlat, dlon, dt_seconds)`` and node counts.

For a point at ``(lat, lon, t)`` and a parameter:

* ``x = (lat - lat0) / dlat``, ``y = (lon - lon0) / dlon``,
  ``z = (t - t0) / dt``; the value is null unless ``0 <= x <= n_lat - 1``
  (likewise y and z) and lat, lon are numbers and t exists;
* ``i = min(floor(x), n_lat - 2)`` and ``a = x - i`` (likewise ``j, b`` and
  ``k, c``);
* bilinear values at times ``k`` and ``k + 1`` over nodes ``i..i+1``,
  ``j..j+1`` with weights ``(1-a or a)(1-b or b)``, then
  ``v0 + (v1 - v0) * c``;
* null when a node with non-zero weight is missing or null; repeated grid
  rows count once; directions interpolate their sine and cosine and
  recombine them with ``atan2`` into ``[0, 360)``.

Plan: parameters that share a grid definition are pivoted into one node
table; the grid side (never the messages) is then turned into *cells*, one
row per lower corner holding all eight surrounding node values. Each
message needs a single equi-join per grid on its cell index, and the cell
table is broadcast when a count shows it small, so messages are not
shuffled.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.session import join_checked, keep

# The seven weather parameters, in output order, with their output columns.
PARAMETERS = [
    ("P Pressure", "p_pressure"),
    ("Temperature", "temperature"),
    ("U component of wind", "u_wind"),
    ("V component of wind", "v_wind"),
    ("Wave Height", "wave_height"),
    ("Wind Speed", "wind_speed"),
    ("Wind Direction", "wind_direction"),
]
# Parameters holding directions in degrees, interpolated on the circle.
CIRCULAR = {"Wind Direction"}

_DEF_COLS = ["lat0", "lon0", "dlat", "dlon", "n_lat", "n_lon", "t0", "dt_seconds", "n_t"]
_CORNERS = list(product((0, 1), repeat=3))  # (dk, di, dj)


def _seconds(ts: Column) -> Column:
    return F.unix_micros(ts).cast("double") / F.lit(1e6)


def _safe(name: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in name)


def _components(parameter: str) -> list:
    """Columns a parameter contributes to a node: its value, or for a
    direction its sine and cosine."""
    if parameter in CIRCULAR:
        return [f"{_safe(parameter)}__sin", f"{_safe(parameter)}__cos"]
    return [_safe(parameter)]


def grid_groups(defs: DataFrame, parameters: list) -> list:
    """Parameters grouped by identical grid definition: a list of
    ``(definition_row_dict, [parameter, ...])``. ``grid_defs`` has one row
    per parameter, so this is a handful of rows."""
    rows = defs.where(F.col("parameter").isin(parameters)).collect()
    groups: dict = {}
    for r in rows:
        key = tuple(r[c] for c in _DEF_COLS)
        groups.setdefault(key, (r.asDict(), []))[1].append(r["parameter"])
    return list(groups.values())


def cells(grid: DataFrame, gdef: dict, parameters: list) -> DataFrame:
    """One row per lower cell corner ``(i, j, k)`` holding the eight
    surrounding node values of each parameter (columns ``<comp>__<dk><di><dj>``).
    Built from the grid alone; duplicate grid rows count once."""
    lat0, lon0, dlat, dlon = (float(gdef[c]) for c in ("lat0", "lon0", "dlat", "dlon"))
    n_lat, n_lon, n_t, dts = (int(gdef[c]) for c in ("n_lat", "n_lon", "n_t", "dt_seconds"))
    t0 = _seconds(F.lit(gdef["t0"]))
    rows = grid.where(F.col("parameter").isin(parameters)).select(
        "parameter",
        F.round((F.col("lat") - lat0) / dlat).cast("int").alias("i"),
        F.round((F.col("lon") - lon0) / dlon).cast("int").alias("j"),
        F.round((_seconds(F.col("valid_time")) - t0) / dts).cast("int").alias("k"),
        "value")
    rows = rows.where(F.col("i").between(0, n_lat - 1) & F.col("j").between(0, n_lon - 1)
                      & F.col("k").between(0, n_t - 1))
    aggs = []
    for p in parameters:
        v = F.when(F.col("parameter") == p, F.col("value"))
        if p in CIRCULAR:
            aggs += [F.max(F.sin(F.radians(v))).alias(_components(p)[0]),
                     F.max(F.cos(F.radians(v))).alias(_components(p)[1])]
        else:
            aggs.append(F.max(v).alias(_components(p)[0]))
    # Rows are sent to their node, and corners to their cell, while they are narrow.
    # Spark would otherwise begin the wide rows before each shuffle, nearly one for each
    # row that a task reads, all in its memory.
    nodes = rows.repartition("i", "j", "k").groupBy("i", "j", "k").agg(*aggs)
    comps = [c for p in parameters for c in _components(p)]
    # Each node is a corner of up to eight cells: send it to each of them and
    # gather every cell's corners with one aggregation (one shuffle).
    corners = F.array(*[F.struct(F.lit(f"{dk}{di}{dj}").alias("tag"),
                                 (F.col("i") - di).alias("ci"), (F.col("j") - dj).alias("cj"),
                                 (F.col("k") - dk).alias("ck"))
                        for dk, di, dj in _CORNERS])
    spread = nodes.select(*comps, F.explode(corners).alias("c")).select(
        *comps, "c.tag", F.col("c.ci").alias("i"), F.col("c.cj").alias("j"), F.col("c.ck").alias("k"))
    spread = spread.where(F.col("i").between(0, max(n_lat - 2, 0))
                          & F.col("j").between(0, max(n_lon - 2, 0))
                          & F.col("k").between(0, max(n_t - 2, 0)))
    gathered = [F.max(F.when(F.col("tag") == f"{dk}{di}{dj}", F.col(c))).alias(f"{c}__{dk}{di}{dj}")
                for c in comps for dk, di, dj in _CORNERS]
    return spread.repartition("i", "j", "k").groupBy("i", "j", "k").agg(*gathered)


def _cell_index(x: Column, n: int) -> Column:
    return F.least(F.floor(x), F.lit(n - 2)).cast("int")


def prepare(grid: DataFrame, defs: DataFrame, parameters: list) -> list:
    """The cell tables of the parameters, one per distinct grid, built and
    kept once so that repeated interpolations (stream micro-batches) reuse
    them: a list of ``(definition, parameters, cells)``. Grid number g keys
    its cells by ``_g<g>i, _g<g>j, _g<g>k``."""
    out = []
    for g, (gdef, params) in enumerate(grid_groups(defs, parameters)):
        table = cells(grid, gdef, params)
        table = table.select(*[F.col(c).alias(f"_g{g}{c}") if c in ("i", "j", "k") else F.col(c)
                               for c in table.columns])
        out.append((gdef, params, keep(table)))
    return out


def around(grid: DataFrame, defs: DataFrame, points: DataFrame) -> DataFrame:
    """The part of the grid that ``points`` (``lat, lon, t``) can need: the range
    of their places and times, a grid step wider on each side. The bounds are
    literals, so the grid's scan can skip what lies outside."""
    far = defs.agg(
        F.min(F.least("lat0", F.expr("lat0 + dlat * (n_lat - 1)"))).alias("lat0"),
        F.max(F.greatest("lat0", F.expr("lat0 + dlat * (n_lat - 1)"))).alias("lat1"),
        F.min(F.least("lon0", F.expr("lon0 + dlon * (n_lon - 1)"))).alias("lon0"),
        F.max(F.greatest("lon0", F.expr("lon0 + dlon * (n_lon - 1)"))).alias("lon1"),
        F.max(F.abs("dlat")).alias("dlat"), F.max(F.abs("dlon")).alias("dlon"),
        F.max("dt_seconds").alias("dt")).first()
    if far["dt"] is None:
        return grid
    near = (points.where(F.col("lat").between(far["lat0"], far["lat1"])
                         & F.col("lon").between(far["lon0"], far["lon1"]) & F.col("t").isNotNull())
            .agg(*[f(c).alias(f"{c}{k}") for c in ("lat", "lon", "t")
                   for k, f in enumerate((F.min, F.max))]).first())
    if near["t0"] is None:
        return grid.limit(0)
    step = dt.timedelta(seconds=far["dt"])
    return grid.where(F.col("valid_time").between(near["t0"] - step, near["t1"] + step)
                      & F.col("lat").between(near["lat0"] - far["dlat"], near["lat1"] + far["dlat"])
                      & F.col("lon").between(near["lon0"] - far["dlon"], near["lon1"] + far["dlon"]))


def _elsewhere(points: DataFrame) -> Column:
    """A negative number that differs from row to row. As a cell index it
    matches no cell, and spreads rows outside the grid over a join's tasks."""
    plain = [name for name, kind in points.dtypes
             if kind != "binary" and not kind.startswith(("map", "struct", "array", "variant"))]
    return (-1 - F.pmod(F.xxhash64(*plain), F.lit(1 << 20))).cast("int")


def _geometry(g: int, gdef: dict, lat: str, lon: str, t: str, outside: Column) -> list:
    """Cell index and offsets of a point on grid ``g``, as select columns."""
    lat0, lon0, dlat, dlon = (float(gdef[c]) for c in ("lat0", "lon0", "dlat", "dlon"))
    n_lat, n_lon, n_t, dts = (int(gdef[c]) for c in ("n_lat", "n_lon", "n_t", "dt_seconds"))
    x = (F.col(lat) - lat0) / dlat
    y = (F.col(lon) - lon0) / dlon
    z = (_seconds(F.col(t)) - _seconds(F.lit(gdef["t0"]))) / dts
    inside = F.coalesce(x.between(0, n_lat - 1) & y.between(0, n_lon - 1)
                        & z.between(0, n_t - 1), F.lit(False))
    cols = [inside.alias(f"_g{g}in")]
    for axis, v, n in (("i", x, n_lat), ("j", y, n_lon), ("k", z, n_t)):
        index = F.when(inside, _cell_index(v, n))
        cols += [F.coalesce(index, outside).alias(f"_g{g}{axis}"), (v - index).alias(f"_g{g}{axis}f")]
    return cols


def interpolate(points: DataFrame, grid: DataFrame, defs: DataFrame, parameters: list,
                lat: str = "lat", lon: str = "lon", t: str = "t",
                names: dict | None = None, prepared: list | None = None) -> DataFrame:
    """Add one interpolated column per parameter to ``points`` (which has
    numeric ``lat``, ``lon`` and an instant ``t``, nulls allowed); one row
    out per row in. ``names`` maps parameters to output column names;
    ``prepared`` reuses cell tables from ``prepare``.

    The plan is a few wide selects around one left join per grid, so its
    size does not grow with the number of parameters."""
    names = names or {p: _safe(p) for p in parameters}
    grids = prepared or prepare(grid, defs, parameters)
    before, outside = list(points.columns), _elsewhere(points)
    out = points.select("*", *[c for g, (gdef, _, _) in enumerate(grids)
                               for c in _geometry(g, gdef, lat, lon, t, outside)])
    for g, (_, _, cell) in enumerate(grids):
        out = join_checked(out, cell, [f"_g{g}i", f"_g{g}j", f"_g{g}k"], "left")
    out = out.select("*", *[_bilinear(comp, dk, g).alias(f"_v{dk}_{comp}")
                            for g, (_, params, _) in enumerate(grids)
                            for p in params for comp in _components(p) for dk in (0, 1)])
    values = []
    for g, (_, params, _) in enumerate(grids):
        for p in params:
            parts = [_between_times(comp, g) for comp in _components(p)]
            if p in CIRCULAR:
                value = F.pmod(F.degrees(F.atan2(parts[0], parts[1])), F.lit(360.0))
            else:
                value = parts[0]
            values.append(F.when(F.col(f"_g{g}in"), value).alias(names[p]))
    ordered = [names[p] for p in parameters]
    out = out.select(*[F.col(c) for c in before], *values)
    return out.select(*before, *ordered)


def _bilinear(comp: str, dk: int, g: int) -> Column:
    """Bilinear value of one component at time ``k + dk``, skipping nodes
    whose weight is zero (a missing node with non-zero weight gives null).
    Written as one SQL expression, so building it is a single call."""
    a, b = f"_g{g}if", f"_g{g}jf"
    terms = []
    for di, dj in ((0, 0), (0, 1), (1, 0), (1, 1)):
        w = f"({a if di else f'(1 - {a})'}) * ({b if dj else f'(1 - {b})'})"
        terms.append(f"(CASE WHEN {w} = 0 THEN 0D ELSE {w} * `{comp}__{dk}{di}{dj}` END)")
    return F.expr(" + ".join(terms))


def _between_times(comp: str, g: int) -> Column:
    """``v0 + (v1 - v0) * c``; at ``c = 0`` the later time has no weight."""
    c, v0, v1 = f"_g{g}kf", f"`_v0_{comp}`", f"`_v1_{comp}`"
    return F.expr(f"CASE WHEN {c} = 0 THEN {v0} ELSE {v0} + ({v1} - {v0}) * {c} END")
