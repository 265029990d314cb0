import math
import random

from pyspark.sql import functions as F

from riskmesh.functions import geo
from riskmesh.operators import incidents


def test_nearest_ranks_equal_sorted_values(spark):
    rng = random.Random(2)
    values = {"a": [rng.choice([0.0, 1.5, rng.uniform(0, 50)]) for _ in range(101)], "b": [7.25], "c": [0.004, 0.001, 0.003, 0.002] * 5, "d": [None]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    got = {r.k: (r.half, r.most) for r in incidents.nearest_ranks(df, "k", "v", {"half": 50, "most": 90}, 0.01).collect()}
    rank = lambda vs, percent: sorted(vs)[math.ceil(len(vs) * percent / 100) - 1]
    assert got == {k: (rank(vs, 50), rank(vs, 90)) for k, vs in values.items() if k != "d"}


def test_reports_with_gps_are_placed_by_address(spark):
    cell, other = spark.range(1).select(geo.hex_cell(F.lit(-46.6), F.lit(-23.5)), geo.hex_cell(F.lit(-46.7), F.lit(-23.5))).first()
    centre = spark.range(1).select(geo.cell_centre(geo.cell_to_long(F.lit(cell))).alias("c")).first().c
    # Made-up reports: (street, neighbourhood, latitude, longitude).
    reports = [("RUA AZUL", "CENTRO", "-23.5", "-46.6"), ("RUA AZUL", "CENTRO", "-23,5", "-46.7"), ("RUA SEM NOME", "CENTRO", "-23.5", "-46.6"),
               ("RUA SEM NOME", "LONGE", "-23.5", "-46.6"), ("RUA AZUL", "CENTRO", None, "-46.6"), ("RUA AZUL", "CENTRO", "0.0", "0.0")]
    rows = spark.createDataFrame([(str(i), "s", i, "CIDADE", *r) for i, r in enumerate(reports)],
                                 "workbook string, sheet string, row_no int, MUNICIPIO string, LOGRADOURO string, BAIRRO string, LATITUDE string, LONGITUDE string")
    keys = incidents.with_geocode_keys(rows).first()
    streets = spark.createDataFrame([(keys.city_key, keys.hood_key, keys.street_key, cell)], "city_key string, hood_key string, street_key string, cell string")
    prefixes = spark.createDataFrame([], "city_key string, prefix string, cell string")
    hoods = spark.createDataFrame([(keys.city_key, keys.hood_key, other)], "city_key string, hood_key string, cell string")
    got = {r.match_tier: r for r in incidents.geocode_accuracy(rows, streets, prefixes, hoods).collect()}
    off = lambda lon, lat: math.hypot((lon - centre.lon) * 102087, (lat - centre.lat) * 110574)
    near, far = off(-46.6, -23.5), off(-46.7, -23.5)
    exact = got["EXATO"]
    assert (exact.rows, exact.same_cell) == (2, 1) and near < 200 < far
    assert all(abs(a - b) < 1e-6 for a, b in zip((exact.mean_m, exact.median_m, exact.p90_m), ((near + far) / 2, near, far), strict=True))
    assert (got["BAIRRO"].rows, got["BAIRRO"].same_cell) == (1, 0) and got["BAIRRO"].median_m > 9000
    assert tuple(got["NENHUM"]) == ("NENHUM", 1, 0, None, None, None) and len(got) == 3
