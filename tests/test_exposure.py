import datetime as dt
import math
import random

from pyspark.sql import functions as F

from riskmesh.functions import geo
from riskmesh.operators import exposure
from riskmesh.plans.jobs import SEVERITY_COLUMNS, check_contract_of

POINT = "struct<lon:double,lat:double>"
X, Y = 102087.0, 110574.0


def weights(spark):
    """What an offence of each kind weighs, as the severity rule has it."""
    return {"ROUBO DE CARGA": 5.0, "FURTO DE CELULAR": 2.0, "LATROCINIO": 10.0, "OUTROS": 1.0}


def made_up_incidents(spark, places, rng):
    kinds = weights(spark)
    rows = [(x, y, rng.choice(list(kinds))) for x, y in places]
    return spark.createDataFrame(rows, "LONGITUDE double, LATITUDE double, RUBRICA string"), [(x, y, kinds[k]) for x, y, k in rows]


def test_neighbours_are_the_cells_around(spark):
    centre = spark.range(1).select(geo.hex_cell_id(F.lit(-46.6), F.lit(-23.5)).alias("c"))
    cell, middle = centre.select("c", geo.cell_centre(F.col("c")).alias("m")).first()
    around = spark.createDataFrame([(cell + step, ring) for step, ring in exposure.neighbour_steps(2)], "c long, ring int")
    found = around.select("ring", "c", geo.cell_centre(F.col("c")).alias("m")).withColumn("back", geo.hex_cell_id(F.col("m.lon"), F.col("m.lat"))).collect()
    assert len(found) == 18 and all(r.back == r.c for r in found)
    for r in found:
        away = math.hypot((r.m.lon - middle.lon) * X, (r.m.lat - middle.lat) * Y) / (200 * math.sqrt(3))
        assert abs(away - 1) < 1e-6 if r.ring == 1 else 1.7 < away < 2.01


def test_cell_severity_by_hand(spark):
    base = spark.range(1).select(geo.hex_cell_id(F.lit(-46.6), F.lit(-23.5))).first()[0]
    hexed = lambda c: f"{c:015x}"
    far, next_to, second = base + 5, base + 1, base + 2
    # Made-up incidents: (cell, year, period, label).
    rows = [(hexed(base), 2024, "NOITE", 10.0), (hexed(base), 2024, "NOITE", 2.0), (hexed(next_to), 2024, "NOITE", 4.0), (hexed(second), 2024, "NOITE", 8.0),
            (hexed(next_to), 2023, "NOITE", 100.0), (hexed(next_to), 2024, "MANHA", 50.0), (hexed(far), 2024, "NOITE", 1.0), (hexed(far), None, "NOITE", 1.0)]
    enriched = spark.createDataFrame(rows, "H3_INDEX string, ANO_OCORRENCIA int, SAZON_PERIODO string, LABEL_PESO_RISCO double")
    names = spark.createDataFrame([(hexed(base), "CITY", "HOOD")], "H3_INDEX string, CIDADE string, BAIRRO string")
    m = spark.range(1).select(geo.cell_centre(F.lit(base)).alias("m")).first().m
    square = [[(m.lon + dx, m.lat + dy) for dx, dy in ((-1e-4, -1e-4), (1e-4, -1e-4), (1e-4, 1e-4), (-1e-4, 1e-4))]]
    sectors = spark.createDataFrame([("s", 300, 2.0, square)], f"id_setor string, pessoas long, area double, geometria array<array<{POINT}>>")
    table = exposure.cell_severity(enriched, names, sectors)
    got = {(r.H3_INDEX, r.ANO_REF, r.PERIODO_DIA): r for r in table.collect()}
    assert len(got) == 6
    r = got[hexed(base), 2024, "NOITE"]
    # Half of the next cell and a quarter of the one after it.
    assert (r.NM_MUN, r.NM_BAIRRO, r.TOTAL_CRIMES, r.INDICE_GRAVIDADE, r.CONTAGIO_PONDERADO, r.DENSIDADE, r.PRESSAO_RISCO_LOCAL) == ("CITY", "HOOD", 2, 12.0, 4.0, 150.0, 16 / 150)
    assert got[hexed(next_to), 2024, "NOITE"].CONTAGIO_PONDERADO == 10.0 and got[hexed(next_to), 2023, "NOITE"].CONTAGIO_PONDERADO == 0.0
    assert got[hexed(far), 2024, "NOITE"].PRESSAO_RISCO_LOCAL is None
    assert not [v for v in check_contract_of(table, SEVERITY_COLUMNS).collect()]


def distance(x, y, line):
    def to(a, b):
        (ax, ay), (bx, by) = ((p[0] * X, p[1] * Y) for p in (a, b))
        d2 = (bx - ax) ** 2 + (by - ay) ** 2
        t = min(1, max(0, ((x * X - ax) * (bx - ax) + (y * Y - ay) * (by - ay)) / d2)) if d2 else 0
        return math.hypot(ax + t * (bx - ax) - x * X, ay + t * (by - ay) - y * Y)
    return min(to(a, b) for a, b in zip(line, line[1:] or line))


def test_road_risk_equals_brute_force(spark):
    rng = random.Random(5)
    near = lambda: (rng.uniform(-46.7, -46.6), rng.uniform(-23.6, -23.5))
    roads = [(k, "primary", [near() for _ in range(rng.choice([1, 2, 2, 9]))]) for k in range(40)]
    roads += [(100, "trunk", [(-46.65, -23.55), (-46.65, -23.5)]), (101, "trunk", [(-48.0, -23.0), (-45.0, -24.0)]), (102, "trunk", [(0.0, 0.0)] * 2)]
    places = [near() for _ in range(300)] * 2 + [(-46.65 + 200.0 / X - 1e-9, -23.52), (-46.65 + 201 / X, -23.52), (None, None), (-46.6, None)]
    incidents, plain = made_up_incidents(spark, places, rng)
    got = {r.feature_id: r for r in exposure.road_risk(spark.createDataFrame(roads, f"feature_id long, road_class string, geometry array<{POINT}>"), incidents).collect()}
    assert len(got) == len(roads)
    for key, _, line in roads:
        hits = [w for x, y, w in plain if y is not None and distance(x, y, line) <= 200]
        length = sum(math.hypot((b[0] - a[0]) * X, (b[1] - a[1]) * Y) for a, b in zip(line, line[1:])) / 1000
        r = got[key]
        assert (r.incidents, r.severity) == (len(hits), sum(hits)) and abs(r.length_km - length) < 1e-6
        assert r.severity_per_km is None if length == 0 else abs(r.severity_per_km - sum(hits) / length) < 1e-6


def test_tiles_wholly_within_reach_need_no_look_at_their_incidents(spark):
    rng = random.Random(3)
    line = [(-46.65, -23.55), (-46.645, -23.548), (-46.64, -23.553)]
    roads = spark.createDataFrame([(1, line)], f"feature_id long, geometry array<{POINT}>")
    tiles = {(r.tx, r.ty): r.whole for r in exposure.tiles_in_reach(exposure.planar_segments(roads, "feature_id"), "feature_id", 200.0, 50.0).collect()}
    assert sum(tiles.values()) > len(tiles) / 2
    for _ in range(5000):
        x, y = rng.uniform(-46.655, -46.635), rng.uniform(-23.558, -23.543)
        whole, near = tiles.get((math.floor(x * X / 50), math.floor(y * Y / 50))), distance(x, y, line) <= 200
        assert near if whole else whole is not None or not near


def inside(rings, x, y):
    """Even-odd rule; random points are never on a border."""
    odd = lambda ring: sum((a[1] > y) != (b[1] > y) and x < (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) + a[0] for a, b in zip(ring, ring[1:] + ring[:1])) % 2
    return odd(rings[0]) and not any(odd(hole) for hole in rings[1:])


def test_sector_rates_equal_brute_force(spark):
    rng = random.Random(8)
    def star(cx, cy, size):
        return [(cx + size * rng.uniform(0.4, 1) * math.cos(t), cy + size * rng.uniform(0.4, 1) * math.sin(t)) for t in [k * math.pi / 5 for k in range(10)]]
    shapes = []
    for k in range(30):
        cx, cy, size = rng.uniform(-46.7, -46.5), rng.uniform(-23.6, -23.4), rng.choice([0.002, 0.02, 0.06])
        shapes.append((f"{k:03}", rng.choice([None, 0, 500]), [star(cx, cy, size)] + ([star(cx, cy, size / 4)] if k % 2 else [])))
    shapes.append(("square", 1000, [[(0.0, 0.0), (0.03, 0.0), (0.03, 0.03), (0.0, 0.03)]]))
    places = [(rng.uniform(-46.75, -46.45), rng.uniform(-23.65, -23.35)) for _ in range(1500)] + [(None, None), (0.0, 0.015), (0.03, 0.01), (0.02, 0.03), (0.015, 0.015), (0.01, 0.01)]
    incidents, plain = made_up_incidents(spark, places, rng)
    got = {r.id_setor: r for r in exposure.sector_risk_rates(incidents, spark.createDataFrame(shapes, f"id_setor string, pessoas long, geometria array<array<{POINT}>>")).collect()}
    sums = {key: [0, 0.0] for key in [None, *[s[0] for s in shapes]]}
    for x, y, w in plain:
        # Points on the border of the square are outside.
        home = next((key for key, _, rings in shapes if x is not None and (inside(rings, x, y) if key != "square" else 0 < x < 0.03 and 0 < y < 0.03)), None)
        sums[home][0] += 1
        sums[home][1] += w
    assert {key: [r.incidents, r.severity] for key, r in got.items()} == sums and got["square"].incidents == 2
    assert all(r.severity_per_1000 == (1000 * r.severity / r.pessoas if r.pessoas else None) for r in got.values())


def test_points_meet_few_polygons_however_close_together_these_lie(spark):
    square = lambda x, y, a: [[(x, y), (x + a, y), (x + a, y + a), (x, y + a)]]
    # Side by side, and many on the same ground.
    shapes = [(f"a{i:02}{k:02}", square(i * 0.0005, k * 0.0005, 0.00048)) for i in range(20) for k in range(20)]
    shapes += [(f"b{i:03}", square(1.0, 1.0, 0.004 + i * 1e-6)) for i in range(300)]
    df = spark.createDataFrame(shapes, f"id string, shape array<array<{POINT}>>")
    tiles = exposure.shape_tiles(df, "id", "shape")
    beside = tiles.filter("id < 'b'").groupBy("level", "tx", "ty").count().agg({"count": "max"}).first()[0]
    assert beside <= 4
    middle = spark.createDataFrame([(1.002, 1.002), (0.00024, 0.00024), (0.00049, 0.0002)], "lon double, lat double")
    found = {(r.lon, r.lat): r.id for r in exposure.containing_shape(middle, df, "id", "shape").collect()}
    assert found == {(1.002, 1.002): "b000", (0.00024, 0.00024): "a0000"}
    covered = tiles.filter("id >= 'b' AND rings IS NULL").groupBy("level", "tx", "ty").count()
    assert covered.count() and covered.agg({"count": "max"}).first()[0] == 1
