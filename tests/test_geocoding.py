from pyspark.sql import functions as F

from riskmesh.operators import incidents, mesh

FACES = "CIDADE_RAW string, BAIRRO_RAW string, RUA string, H3_INDEX string"
ROWS = ("workbook string, sheet string, row_no int, NUM_BO string, MUNICIPIO string, BAIRRO string, "
        "LOGRADOURO string, DATAOCORRENCIA string, DATAREGISTRO string, HORAOCORRENCIA string, RUBRICA string, "
        "LATITUDE string, LONGITUDE string, DESCR_TIPOLOCAL string, PERIODO_NATIVO string")


def _faces(spark):
    # A made-up mesh: city X, two neighbourhoods; two streets share a 10-character prefix.
    return spark.createDataFrame([
        ("Cidade X", "Centro", "RUA SANTO AMARO NORTE", "c2"),
        ("Cidade X", "Centro", "RUA SANTO AMARO NORTE", "c1"),
        ("Cidade X", "Centro", "RUA SANTO AMARO SUL", "c3"),
        ("Cidade X", "Centro", "AV BRASIL", "c4"),
        ("Cidade X", "Vila", "RUA DAS FLORES", "c5"),
        ("Cidade X", "Vila", "RUA DOS IPES", "c6"),
        ("Cidade X", "Vila", "RUA DAS PEDRAS", "c6"),
    ], FACES)


def test_lookups(spark):
    streets = mesh.street_lookup(_faces(spark))
    got = {(r.city_key, r.hood_key, r.street_key): r.cell for r in streets.collect()}
    assert got[("CIDADE X", "CENTRO", "SANTO AMARO NORTE")] == "c1"
    prefixes = {(r.city_key, r.prefix): r.cell for r in mesh.prefix_lookup(streets).collect()}
    assert ("CIDADE X", "SANTOAMARO") not in prefixes
    assert prefixes[("CIDADE X", "BRASIL")] == "c4"
    hoods = {(r.city_key, r.hood_key): (r.cell, r.votes) for r in mesh.neighbourhood_lookup(streets).collect()}
    assert hoods[("CIDADE X", "VILA")] == ("c6", 2)
    assert hoods[("CIDADE X", "CENTRO")] == ("c1", 1)


def _report(i, city, hood, street, lat, lon):
    return ("ocorrencias_2024.xlsx", "S", i, f"AB{i}/2024", city, hood, street, "2024-01-02", None, "10:00",
            "Roubo", lat, lon, None, None)


def test_cascade_tiers_and_funnel(spark):
    streets = mesh.street_lookup(_faces(spark))
    rows = spark.createDataFrame([
        _report(1, "x", "y", "z", "-23,55", "-46.6"),                      # GPS (comma read as point)
        _report(2, "CIDADE X", "Centro", "Av. Brasil", "0.0", "0.0"),       # exact street
        _report(3, "cidade x", "Outro", "R. Brasil", "", None),             # prefix
        _report(4, "Cidade X", "Vila", "Rua Nova", "-23", "-46"),           # neighbourhood
        _report(5, "Cidade Y", "Vila", "Rua Nova", "-23.5", "abc"),         # nothing
    ], ROWS)
    geo = incidents.geocode(rows, streets, mesh.prefix_lookup(streets), mesh.neighbourhood_lookup(streets))
    tiers = {r.row_no: (r.match_tier, r.cell) for r in geo.collect()}
    assert tiers[2] == ("EXATO", "c4") and tiers[3] == ("PREFIXO", "c4") and tiers[4] == ("BAIRRO", "c6")
    assert tiers[1][0] == "GPS" and tiers[5] == (None, None)
    assert geo.count() == rows.count()
    f = incidents.geocode_funnel(geo).first()
    assert (f.raw, f.gps, f.exato, f.prefixo, f.bairro, f.rescued, f.kept) == (5, 1, 1, 1, 1, 3, 4)
    inc = incidents.trusted_incidents(geo, "made-up-pepper")
    assert inc.count() == f.kept
    q = {r.row_no: r.reason for r in incidents.unmatched_reports(geo).collect()}
    assert q == {5: "GPS_UNUSABLE"}
    gps_row = inc.filter(F.col("row_no") == 1).first()
    assert gps_row.LATITUDE == -23.55 and gps_row.LONGITUDE == -46.6
    assert inc.filter(F.col("row_no") == 2).first().LATITUDE is None


def test_empty_mesh_leaves_only_gps(spark):
    empty = spark.createDataFrame([], FACES)
    streets = mesh.street_lookup(empty)
    rows = spark.createDataFrame([_report(1, "a", "b", "c", "-23.5", "-46.5"),
                                  _report(2, "a", "b", "c", "", "")], ROWS)
    geo = incidents.geocode(rows, streets, mesh.prefix_lookup(streets), mesh.neighbourhood_lookup(streets))
    assert {r.row_no: r.match_tier for r in geo.collect()} == {1: "GPS", 2: None}


def test_report_hash_and_null_id(spark):
    streets = mesh.street_lookup(_faces(spark))
    r1 = _report(1, "x", "y", "z", "-23.5", "-46.6")
    r2 = ("ocorrencias_2024.xlsx", "S", 2, None) + r1[4:]
    r3 = ("ocorrencias_2024.xlsx", "S", 3, "ab1/2024") + r1[4:]
    rows = spark.createDataFrame([r1, r2, r3], ROWS)
    geo = incidents.geocode(rows, streets, mesh.prefix_lookup(streets), mesh.neighbourhood_lookup(streets))
    h = {r.row_no: r.NUM_BO for r in incidents.trusted_incidents(geo, "made-up-pepper").collect()}
    assert h[2] is None and h[1] == h[3] and len(h[1]) == 64


def test_funnel_needs_no_second_geocoding(spark):
    # Made-up rows: a year without any incident and a workbook without a year count too.
    geocoded = spark.createDataFrame([("o_2022.xlsx", "GPS"), ("o_2022.xlsx", None), ("o_2022.xlsx", "BAIRRO"), ("o_2023.xlsx", None), ("o.xlsx", "EXATO")],
                                     "workbook string, match_tier string")
    found = incidents.funnel_of_incidents(geocoded.select("workbook"), geocoded.filter("match_tier IS NOT NULL"))
    assert sorted(found.collect(), key=str) == sorted(incidents.geocode_funnel(geocoded).collect(), key=str)
    assert {(r.ANO_ARQUIVO, r.raw, r.gps, r.rescued, r.kept) for r in found.collect()} == {(2022, 3, 1, 1, 2), (2023, 1, 0, 0, 0), (None, 1, 0, 1, 1)}
