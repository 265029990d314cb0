import math
import random

from pyspark.sql import functions as F

from riskmesh.functions import geo
from riskmesh.operators import mesh


def hex_id_py(lon, lat):
    x, y = lon * 102087.0, lat * 110574.0
    q = (0.5773502691896258 * x - y / 3.0) / 200.0
    r = y / 300.0
    s = -q - r
    qi, ri, si = math.floor(q + 0.5), math.floor(r + 0.5), math.floor(s + 0.5)
    dq, dr, ds = abs(qi - q), abs(ri - r), abs(si - s)
    if dq > dr and dq > ds:
        qi = -ri - si
    elif dr > ds:
        ri = -qi - si
    return (qi + 268435456) * 1073741824 + (ri + 268435456)


def test_hex_cell_matches_formula(spark):
    rnd = random.Random(7)
    pts = [(rnd.uniform(-48, -45), rnd.uniform(-25, -22)) for _ in range(500)] + [(-46.7, -23.6), (0.0, 0.0)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    rows = df.select("lon", "lat", geo.hex_cell(F.col("lon"), F.col("lat")).alias("c"),
                     geo.cell_to_long(geo.hex_cell(F.col("lon"), F.col("lat"))).alias("n")).collect()
    for r in rows:
        expect = hex_id_py(r.lon, r.lat)
        assert r.n == expect
        assert r.c == format(expect, "x").rjust(15, "0")
        assert len(r.c) == 15


def test_cell_to_long_reads_hex(spark):
    df = spark.createDataFrame([("89a81001d83ffff",)], "c string")
    assert df.select(geo.cell_to_long(F.col("c"))).first()[0] == 619949736212037631


def test_line_centroid(spark):
    df = spark.createDataFrame([([(0.0, 0.0), (2.0, 0.0), (2.0, 2.0)],), ([(1.0, 1.0), (1.0, 1.0)],)],
                               "g array<struct<lon:double,lat:double>>")
    out = [tuple(r[0]) for r in df.select(geo.line_centroid(F.col("g"))).collect()]
    assert out == [(1.5, 0.5), (1.0, 1.0)]


def test_polygon_centroid_with_hole(spark):
    outer = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]
    hole = [(0.0, 0.0), (0.0, 2.0), (2.0, 2.0), (2.0, 0.0), (0.0, 0.0)]
    df = spark.createDataFrame([([outer, hole],), ([[(1.0, 1.0), (2.0, 2.0), (3.0, 3.0)]],)],
                               "g array<array<struct<lon:double,lat:double>>>")
    out = [tuple(r[0]) for r in df.select(geo.polygon_centroid(F.col("g"))).collect()]
    # 16 area at (2,2) minus 4 at (1,1): (32 - 4) / 12
    assert abs(out[0][0] - 28 / 12) < 1e-12 and abs(out[0][1] - 28 / 12) < 1e-12
    assert out[1] == (2.0, 2.0)


def _contains_py(poly, x, y):
    def inside(ring):
        c = False
        n = len(ring)
        for i in range(n):
            (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
            if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
                c = not c
        return c

    def on_edge(ring):
        n = len(ring)
        for i in range(n):
            (ax, ay), (bx, by) = ring[i], ring[(i + 1) % n]
            cross = (bx - ax) * (y - ay) - (by - ay) * (x - ax)
            if cross == 0 and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return True
        return False

    outer, holes = poly[0], poly[1:]
    return inside(outer) and not on_edge(outer) and not any(inside(h) or on_edge(h) for h in holes)


def test_point_in_polygon_equals_brute_force(spark):
    rnd = random.Random(3)
    polys = []
    for k in range(12):
        x0, y0 = rnd.uniform(-46.8, -46.5), rnd.uniform(-23.7, -23.4)
        w, h = rnd.uniform(0.01, 0.06), rnd.uniform(0.01, 0.06)
        ring = [(x0, y0), (x0 + w, y0), (x0 + w, y0 + h), (x0, y0 + h)]
        rings = [ring]
        if k % 3 == 0:
            rings.append([(x0 + w / 4, y0 + h / 4), (x0 + w / 2, y0 + h / 4), (x0 + w / 2, y0 + h / 2),
                          (x0 + w / 4, y0 + h / 2)])
        polys.append((7000 + k, f"C{k}", None if k == 5 else f"B{k}", rings))
    points = [(f"p{i}", rnd.uniform(-46.85, -46.4), rnd.uniform(-23.75, -23.3)) for i in range(400)]
    # points exactly on a vertex, an edge and inside a hole
    x0, y0 = polys[0][3][0][0]
    points += [("edge", x0, y0 + 0.001), ("vertex", x0, y0)]
    hx, hy = polys[0][3][1][0]
    points += [("hole", hx + 1e-4, hy + 1e-4)]
    pdf = spark.createDataFrame(polys, "hood_id bigint, NM_MUN string, NM_BAIRRO string, "
                                       "geom array<array<struct<lon:double,lat:double>>>")
    tdf = spark.createDataFrame(points, "H3_INDEX string, LON double, LAT double")
    got = {(r.H3_INDEX, r.hood_id) for r in mesh.point_in_polygon(tdf, pdf).collect()}
    expect = set()
    for pid, x, y in points:
        hits = [hid for hid, _, _, rings in polys if _contains_py(rings, x, y)]
        expect |= {(pid, h) for h in hits} if hits else {(pid, None)}
    assert got == expect
    assert ("edge", None) in got and ("vertex", None) in got and ("hole", None) in got


def _dist_py(px, py, ax, ay, bx, by):
    k = math.cos(math.radians(py))
    ux, uy, vx, vy = (ax - px) * k, ay - py, (bx - ax) * k, by - ay
    l2 = vx * vx + vy * vy
    t = min(1.0, max(0.0, -(ux * vx + uy * vy) / l2)) if l2 > 0 else 0.0
    qx, qy = ax + t * (bx - ax), ay + t * (by - ay)
    p1, p2 = math.radians(py), math.radians(qy)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(qx - px) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1.0, math.sqrt(h)))


def test_line_touches_box(spark):
    box = (-53.1, -25.3, -44.1, -19.7)
    lines = [([(-60.0, -22.0), (-40.0, -22.0)],), ([(-60.0, -30.0), (-59.0, -30.0)],), ([(-50.0, -22.0)],)]
    df = spark.createDataFrame(lines, "g array<struct<lon:double,lat:double>>")
    assert [r[0] for r in df.select(geo.line_touches_box(F.col("g"), *box)).collect()] == [True, False, True]
