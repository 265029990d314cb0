"""Steps from street faces to named cells, over a hand-made mesh of three cells."""
import pytest

from riskmesh.operators import mesh

FACES = "face_id string, source_file string, CD_SETOR string, RUA string, LON double, LAT double, TOT_RES double"
PLACED = ("H3_INDEX string, face_id string, source_file string, LON double, LAT double, RUA string, TOT_RES double, "
          "CID_CENSO string, BAI_CENSO string, CENSO_POPULACAO double, CENSO_RENDA double")


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def placed(spark):
    return spark.createDataFrame([
        ("a", "f2", "x", 1.0, 1.5, "RUA B", 10.0, "ALFA", "CENTRO", 100.0, 1000.0),
        ("a", "f1", "y", 2.0, 2.5, "RUA A", 5.0, None, None, 100.0, None),
        ("a", "f1", "x", 3.0, 3.5, "RUA A", None, "ALFA", "NORTE", 400.0, 2000.0),
        ("b", "f3", "x", 4.0, 4.5, "Rua Á", None, "BETA", None, None, None),
        (None, "f0", "x", None, None, "RUA C", 7.0, "BETA", "SUL", 1.0, 1.0),
    ], PLACED)


@pytest.fixture
def naming(spark, placed):
    polygons = spark.createDataFrame([("a", 9, "Gama", "Leste"), ("a", 4, "Delta", "Oeste"), ("b", None, None, None)],
                                     "H3_INDEX string, hood_id int, NM_MUN string, NM_BAIRRO string")
    return mesh.cell_naming(mesh.cell_anchor(placed), polygons)


def test_faces_keep_their_row_without_census_and_repeat_with_two(spark):
    faces = spark.createDataFrame([("f1", "x", "s1", "R", 0.0, 0.0, 1.0), ("f2", "x", "s2", "R", 0.0, 0.0, 1.0), ("f3", "x", None, "R", 0.0, 0.0, 1.0)], FACES)
    sectors = spark.createDataFrame([("s1", "ALFA", "N", 5.0, 1.0), ("s1", "ALFA", "S", None, 1.0), ("s9", "BETA", "N", 5.0, 1.0)],
                                    "CD_SETOR string, CID_CENSO string, BAI_CENSO string, CENSO_POPULACAO double, CENSO_RENDA double")
    got = mesh.faces_with_census(faces, sectors).select("face_id", "BAI_CENSO", "has_census")
    assert tuples(got) == [("f1", "N", True), ("f1", "S", False), ("f2", None, False), ("f3", None, False)]


def test_anchor_is_the_first_face_of_a_cell(placed):
    assert tuples(mesh.cell_anchor(placed)) == [("a", "f1", 3.0, 3.5, "ALFA", "NORTE"), ("b", "f3", 4.0, 4.5, "BETA", None)]


def test_names_come_from_polygon_then_census_then_unknown(naming):
    assert tuples(mesh.cell_names(naming)) == [("a", "DELTA", "OESTE", 1), ("b", "BETA", "DESCONHECIDO", 0)]


def test_social_features_sum_residents_and_average_census_over_faces(placed):
    assert tuples(mesh.cell_social(placed)) == [("a", 15.0, 200.0, 1500.0), ("b", 0.0, 0.0, 0.0)]


def test_coverage_counts_and_shares(spark, placed, naming):
    census = spark.createDataFrame([(True,), (True,), (False,)], "has_census boolean")
    row = mesh.mesh_coverage(census, mesh.named_faces(placed, naming), mesh.cell_names(naming)).first()
    # Two cities, a neighbourhood in each; streets A and B in the first, A in the second.
    assert tuple(row) == (3, 2, 2, 2, 3, 2, 1, 66.67, 50.0)


def test_coverage_of_an_empty_mesh_is_zero(spark, placed, naming):
    none = spark.createDataFrame([], "has_census boolean")
    row = mesh.mesh_coverage(none, mesh.named_faces(placed, naming).limit(0), mesh.cell_names(naming).limit(0)).first()
    assert tuple(row) == (0,) * 7 + (0.0, 0.0)


def test_gazetteer_nests_sorted_and_flattens_back(spark):
    entries = spark.createDataFrame([("B", "N", "R1", "c3"), ("A", "S", "R2", "c2"), ("A", "S", "R2", "c1"), ("A", "S", "R1", "c9"), ("A", "N", "R7", "c5"), ("A", "S", "R2", "c1")],
                                    "CIDADE string, BAIRRO string, RUA string, H3_INDEX string")
    nested = mesh.nest_gazetteer(entries)
    city = nested.filter("CIDADE = 'A'").first()
    assert [(h.BAIRRO, [(s.RUA, s.H3_LIST) for s in h.LOGRADOUROS]) for h in city.BAIRROS] == [
        ("N", [("R7", ["c5"])]), ("S", [("R1", ["c9"]), ("R2", ["c1", "c2"])])]
    assert tuples(mesh.flatten_gazetteer(nested)) == [
        ("A", "N", "R7", ["c5"], "c5"), ("A", "S", "R1", ["c9"], "c9"), ("A", "S", "R2", ["c1", "c2"], "c1"), ("B", "N", "R1", ["c3"], "c3")]
