"""Planar and spherical geometry as Spark expressions.

Geometries are plain nested types: a point is ``struct<lon, lat>``, a line
``array<point>`` and a polygon ``array<array<point>>`` (outer ring, then holes).
All work runs through higher-order functions (``aggregate``, ``zip_with``,
``exists``) so it stays on the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmesh.functions import let

# Hexagonal grid: pointy-top hexagons with 200 m edges, projected with fixed
# metres-per-degree factors for a reference latitude of about -23.5.
HEX_EDGE_M = 200.0
METRES_PER_DEG_LON = 102087.0
METRES_PER_DEG_LAT = 110574.0
HEX_AXIS_OFFSET = 268435456
HEX_AXIS_SPAN = 1073741824
SQRT3_OVER_3 = 0.5773502691896258

EARTH_RADIUS_M = 6371008.8


def hex_cell_id(lon: Column, lat: Column) -> Column:
    """Integer id of the hexagon holding (lon, lat), by cube rounding of axial coordinates."""
    return let(F.struct(lon.alias("lon"), lat.alias("lat")), lambda p: _hex_id(p.lon, p.lat))


def _hex_id(lon: Column, lat: Column) -> Column:
    x = lon * F.lit(METRES_PER_DEG_LON)
    y = lat * F.lit(METRES_PER_DEG_LAT)
    q = (F.lit(SQRT3_OVER_3) * x - y / F.lit(3.0)) / F.lit(HEX_EDGE_M)
    r = y / F.lit(1.5 * HEX_EDGE_M)
    axial = F.struct(q.alias("q"), r.alias("r"))
    return let(axial, lambda a: _round_axial(a.q, a.r))


def _round_axial(q: Column, r: Column) -> Column:
    s = -q - r
    qi, ri, si = F.floor(q + 0.5), F.floor(r + 0.5), F.floor(s + 0.5)
    dq, dr, ds = F.abs(qi - q), F.abs(ri - r), F.abs(si - s)
    fix_q = (dq > dr) & (dq > ds)
    fix_r = ~fix_q & (dr > ds)
    qf = F.when(fix_q, -ri - si).otherwise(qi)
    rf = F.when(fix_r, -qi - si).otherwise(ri)
    return (qf + F.lit(HEX_AXIS_OFFSET)) * F.lit(HEX_AXIS_SPAN) + (rf + F.lit(HEX_AXIS_OFFSET))


def hex_cell(lon: Column, lat: Column) -> Column:
    """15-character lower-case hexadecimal cell id of (lon, lat); null if either is null."""
    return F.lower(F.lpad(F.hex(hex_cell_id(lon, lat)), 15, "0"))


def cell_to_long(cell: Column) -> Column:
    """Hexadecimal cell id read as a 64-bit integer."""
    return F.conv(cell, 16, 10).cast("bigint")


def cell_centre(cell: Column) -> Column:
    """Centre (lon, lat) of the hexagon with an integer id."""
    q = F.floor(cell / F.lit(HEX_AXIS_SPAN)) - HEX_AXIS_OFFSET
    r = cell % F.lit(HEX_AXIS_SPAN) - HEX_AXIS_OFFSET
    x, y = HEX_EDGE_M * math.sqrt(3) * (q + r / 2), HEX_EDGE_M * 1.5 * r
    return F.struct((x / METRES_PER_DEG_LON).alias("lon"), (y / METRES_PER_DEG_LAT).alias("lat"))


def make_point(lon: Column, lat: Column) -> Column:
    """Point struct; null when either coordinate is null."""
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat")))


def _segments(line: Column) -> Column:
    """Consecutive vertex pairs of a line as struct<a, b>."""
    n = F.size(line)
    head = F.slice(line, 1, F.greatest(n - 1, F.lit(0)))
    tail = F.slice(line, F.least(n, F.lit(2)), F.greatest(n - 1, F.lit(0)))
    return F.zip_with(head, tail, lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def ring_edges(ring: Column) -> Column:
    """Edges of a ring, closing it by joining the last vertex back to the first."""
    closed = F.concat(ring, F.slice(ring, 1, 1))
    return _segments(closed)


def line_centroid(line: Column) -> Column:
    """Length-weighted planar centroid of a polyline; a zero-length line gives its first vertex."""
    def seg_len(e):
        return F.sqrt((e.b.lon - e.a.lon) ** 2 + (e.b.lat - e.a.lat) ** 2)

    acc0 = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("x"), F.lit(0.0).alias("y"))
    tot = F.aggregate(
        _segments(line), acc0,
        lambda acc, e: F.struct(
            (acc.w + seg_len(e)).alias("w"),
            (acc.x + seg_len(e) * (e.a.lon + e.b.lon) / 2.0).alias("x"),
            (acc.y + seg_len(e) * (e.a.lat + e.b.lat) / 2.0).alias("y"),
        ),
    )
    def pick(t):
        first = F.element_at(t.line, 1)
        return F.when(F.size(t.line) == 0, F.lit(None)).when(
            t.tot.w > 0, F.struct((t.tot.x / t.tot.w).alias("lon"), (t.tot.y / t.tot.w).alias("lat"))
        ).otherwise(F.struct(first.lon.alias("lon"), first.lat.alias("lat")))

    return let(F.struct(line.alias("line"), tot.alias("tot")), pick)


def _ring_moments(ring: Column) -> Column:
    """Signed shoelace area and first moments of a ring: struct<a, mx, my>."""
    acc0 = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def step(acc, e):
        cross = e.a.lon * e.b.lat - e.b.lon * e.a.lat
        return F.struct(
            (acc.a + cross / 2.0).alias("a"),
            (acc.mx + (e.a.lon + e.b.lon) * cross / 6.0).alias("mx"),
            (acc.my + (e.a.lat + e.b.lat) * cross / 6.0).alias("my"),
        )

    return F.aggregate(ring_edges(ring), acc0, step)


def polygon_centroid(poly: Column) -> Column:
    """Area-weighted planar centroid: outer ring positive, holes subtracted, any orientation.

    A polygon of zero area gives the mean of its outer-ring vertices.
    """
    moments = F.transform(poly, lambda ring, i: F.struct(
        F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("role"), _ring_moments(ring).alias("m")))
    acc0 = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def add(acc, r):
        sign = r.role * F.signum(r.m.a)
        return F.struct(
            (acc.a + sign * r.m.a).alias("a"),
            (acc.mx + sign * r.m.mx).alias("mx"),
            (acc.my + sign * r.m.my).alias("my"),
        )

    tot = F.aggregate(moments, acc0, add)

    def pick(t):
        outer = F.element_at(t.poly, 1)
        n = F.size(outer).cast("double")
        mean_lon = F.aggregate(outer, F.lit(0.0), lambda acc, p: acc + p.lon) / n
        mean_lat = F.aggregate(outer, F.lit(0.0), lambda acc, p: acc + p.lat) / n
        return F.when(
            t.tot.a != 0, F.struct((t.tot.mx / t.tot.a).alias("lon"), (t.tot.my / t.tot.a).alias("lat"))
        ).otherwise(F.struct(mean_lon.alias("lon"), mean_lat.alias("lat")))

    return let(F.struct(poly.alias("poly"), tot.alias("tot")), pick)


def _on_edge(px: Column, py: Column, e) -> Column:
    cross = (e.b.lon - e.a.lon) * (py - e.a.lat) - (e.b.lat - e.a.lat) * (px - e.a.lon)
    return (
        (cross == 0)
        & (px >= F.least(e.a.lon, e.b.lon)) & (px <= F.greatest(e.a.lon, e.b.lon))
        & (py >= F.least(e.a.lat, e.b.lat)) & (py <= F.greatest(e.a.lat, e.b.lat))
    )


def _crosses(px: Column, py: Column, e) -> Column:
    straddles = (e.a.lat > py) != (e.b.lat > py)
    x_at = (e.b.lon - e.a.lon) * (py - e.a.lat) / (e.b.lat - e.a.lat) + e.a.lon
    return straddles & (px < x_at)


def ring_on_boundary(ring: Column, px: Column, py: Column) -> Column:
    return F.exists(ring_edges(ring), lambda e: _on_edge(px, py, e))


def ring_contains(ring: Column, px: Column, py: Column) -> Column:
    """Even-odd ray-casting test (boundary handling is left to ``ring_on_boundary``)."""
    hits = F.aggregate(ring_edges(ring), F.lit(0),
                       lambda acc, e: acc + F.when(_crosses(px, py, e), 1).otherwise(0))
    return hits % 2 == 1


def polygon_strictly_contains(poly: Column, px: Column, py: Column) -> Column:
    """Inside the outer ring and off its boundary, and neither inside nor on any hole."""
    outer = F.element_at(poly, 1)
    holes = F.slice(poly, 2, F.greatest(F.size(poly) - 1, F.lit(0)))
    return (
        ring_contains(outer, px, py)
        & ~ring_on_boundary(outer, px, py)
        & ~F.exists(holes, lambda h: ring_contains(h, px, py) | ring_on_boundary(h, px, py))
    )


def edges_strictly_contain(rings: Column, px: Column, py: Column) -> Column:
    """``polygon_strictly_contains`` for rings given as lists of edges; edges above or below the point may be missing."""
    on_border = lambda ring: F.exists(ring, lambda e: _on_edge(px, py, e))
    inside = lambda ring: F.aggregate(ring, F.lit(0), lambda n, e: n + F.when(_crosses(px, py, e), 1).otherwise(0)) % 2 == 1
    holes = F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(0)))
    outer = F.element_at(rings, 1)
    return inside(outer) & ~on_border(outer) & ~F.exists(holes, lambda ring: inside(ring) | on_border(ring))


def line_bbox(line: Column) -> Column:
    """struct<min_lon, max_lon, min_lat, max_lat> of a vertex list."""
    lons = F.transform(line, lambda p: p.lon)
    lats = F.transform(line, lambda p: p.lat)
    return F.struct(
        F.array_min(lons).alias("min_lon"), F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"), F.array_max(lats).alias("max_lat"),
    )


def line_touches_box(line: Column, min_lon: float, min_lat: float, max_lon: float, max_lat: float) -> Column:
    """Planar test: some vertex inside the box (edges included) or some segment crossing it."""
    def inside(p):
        return (p.lon >= min_lon) & (p.lon <= max_lon) & (p.lat >= min_lat) & (p.lat <= max_lat)

    corners = [(min_lon, min_lat), (max_lon, min_lat), (max_lon, max_lat), (min_lon, max_lat)]
    box_edges = list(zip(corners, corners[1:] + corners[:1]))

    def orient(ax, ay, bx, by, cx, cy):
        return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))

    def seg_hits_box(e):
        ax, ay, bx, by = e.a.lon, e.a.lat, e.b.lon, e.b.lat
        tests = []
        for (cx, cy), (dx, dy) in box_edges:
            cx, cy, dx, dy = F.lit(cx), F.lit(cy), F.lit(dx), F.lit(dy)
            o1, o2 = orient(ax, ay, bx, by, cx, cy), orient(ax, ay, bx, by, dx, dy)
            o3, o4 = orient(cx, cy, dx, dy, ax, ay), orient(cx, cy, dx, dy, bx, by)
            tests.append((o1 * o2 <= 0) & (o3 * o4 <= 0))
        out = tests[0]
        for t in tests[1:]:
            out = out | t
        return out

    return F.exists(line, inside) | F.exists(_segments(line), seg_hits_box)


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2 - lon1)
    h = F.sin(dphi / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dlmb / 2) ** 2
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(h)))


def point_segment_distance_m(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Distance from a point to the nearest point of a segment, in metres on the sphere.

    The nearest point is found in a local equirectangular frame at the query
    point, then measured with the haversine formula.
    """
    k = F.cos(F.radians(py))
    ux, uy = (ax - px) * k, ay - py
    vx, vy = (bx - ax) * k, by - ay
    len2 = vx * vx + vy * vy
    t = F.when(len2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), -(ux * vx + uy * vy) / len2))).otherwise(0.0)
    qx = ax + t * (bx - ax)
    qy = ay + t * (by - ay)
    return haversine_m(px, py, qx, qy)


def certified_radius_m(lat: Column, tile_deg: float) -> Column:
    """Radius within which a 3x3 block of ``tile_deg`` tiles around a point sees every segment."""
    worst_lat = F.least(F.abs(lat) + F.lit(tile_deg), F.lit(89.999))
    return F.lit(math.radians(tile_deg) * EARTH_RADIUS_M) * F.cos(F.radians(worst_lat))
