from riskmesh.plans.lake import Lake
from riskmesh.sources import workbooks

SCHEMA = "workbook string, sheet string, row_no int, cells array<string>"


def _cells(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_header_location_and_status(spark):
    wb = "ocorrencias_2024.xlsx"
    rows = [
        (wb, "CAPA", 0, ["NUM_BO", "x"]),
        (wb, "JAN", 0, ["NUM_BO", "Cidade", "LATITUDE"]),
        (wb, "JAN", 1, ["a", "b", "c"]),
        (wb, "JAN", 2, ["d", "e", "f"]),
        # title rows first; the header is found on row 2 through the latitude field
        (wb, "FEV", 0, ["Dados de ocorrencias"]),
        (wb, "FEV", 1, [None, None]),
        (wb, "FEV", 2, ["BO_NUMERO", "Coordenada_X", "Coordenada_Y"]),
        (wb, "FEV", 3, ["1", "-23.5", "-46.6"]),
        (wb, "RESUMO", 0, ["Total JAN", "100"]),
        (wb, "RESUMO", 1, ["Total FEV", "107"]),
    ]
    out = {(r.sheet): (r.status, r.header_row, r.data_rows)
           for r in workbooks.sheet_headers(_cells(spark, rows)).collect()}
    assert out == {"CAPA": ("SKIPPED", None, 0), "JAN": ("HEADER", 0, 2), "FEV": ("HEADER", 2, 1),
                   "RESUMO": ("NO_HEADER", None, 0)}


def test_mapping_last_free_match_wins_and_targets_used_once(spark):
    wb = "ocorrencias_2023.xlsx"
    header = ["BO_NUMERO", "Município", "Bairro", "Rua", "NUMERO_LOGRADOURO", "DT_OCORRENCIA", "Período",
              "Natureza apurada", "Coordenada_X", "Coordenada_Y", None, "DELEGACIA"]
    rows = [(wb, "S", 0, header), (wb, "S", 1, ["7", "SP", "B", "R1", "10", "2023-01-02", "x", "Furto",
                                                 "-23.5", "-46.6", "z"])]
    df = _cells(spark, rows)
    got = {r.position: r.canonical for r in workbooks.resolve_report_columns(df).collect()}
    assert got == {0: "NUM_BO", 1: "MUNICIPIO", 2: "BAIRRO", 3: "LOGRADOURO", 5: "DATAOCORRENCIA",
                   7: "RUBRICA", 8: "LATITUDE", 9: "LONGITUDE"}
    data = workbooks.report_rows(df).collect()
    assert len(data) == 1
    r = data[0]
    assert (r.NUM_BO, r.MUNICIPIO, r.LATITUDE, r.LONGITUDE, r.PERIODO_NATIVO, r.DESCR_TIPOLOCAL) == (
        "7", "SP", "-23.5", "-46.6", None, None)


def test_multi_target_header_takes_last_free(spark):
    # One header text that matches both the city and the neighbourhood patterns.
    wb = "ocorrencias_2025.xlsx"
    rows = [(wb, "S", 0, ["NM_MUN_BAIRRO", "BAIRRO", "LATITUDE"]), (wb, "S", 1, ["a", "b", "c"])]
    got = {r.position: r.canonical for r in workbooks.resolve_report_columns(_cells(spark, rows)).collect()}
    assert got == {0: "BAIRRO", 2: "LATITUDE"}


def test_short_rows_give_nulls(spark):
    wb = "ocorrencias_2022.xlsx"
    rows = [(wb, "S", 0, ["NUM_BO", "LATITUDE", "LONGITUDE"]), (wb, "S", 1, ["1"])]
    r = workbooks.report_rows(_cells(spark, rows)).first()
    assert (r.NUM_BO, r.LATITUDE, r.LONGITUDE) == ("1", None, None)


def test_report_rows_shuffle_no_report_row(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = Lake(spark, sf001).report_rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_repeated_header_row_repeats_no_data(spark):
    wb = "ocorrencias_2022.xlsx"
    header = (wb, "S", 0, ["NUM_BO", "LATITUDE"])
    rows = workbooks.report_rows(_cells(spark, [header, header, (wb, "S", 1, ["1", "-23.5"])])).collect()
    assert [(r.NUM_BO, r.LATITUDE) for r in rows] == [("1", "-23.5")]
