import datetime as dt

from pyspark.sql import functions as F

from riskmesh.functions import risk
from riskmesh.operators import features
from riskmesh.plans.lake import Lake


def test_offence_rules(spark):
    df = spark.createDataFrame([("ROUBO DE CARGA",), ("FURTO DE CELULAR",), ("LATROCINIO",), ("HOMICIDIO",),
                                ("FURTO ART 155",)], "RUBRICA string")
    out = [(r[0], r[1]) for r in df.select(risk.victim_profile(F.col("RUBRICA")),
                                           risk.severity_weight(F.col("RUBRICA"))).collect()]
    assert out == [("MOTORISTA", 5.0), ("PEDESTRE", 2.0), ("GERAL", 10.0), ("GERAL", 1.0), ("GERAL", 2.0)]


def test_prior_year_uses_exact_previous_year(spark):
    rows = [("w", "s", i, "c1", dt.date(y, 5, 1), "ROUBO", "10:00", "MANHA") for i, y in
            enumerate([2022, 2022, 2024])]
    rows += [("w", "s", 10, "c2", dt.date(2023, 1, 1), "FURTO", "x", "INCERTO"),
             ("w", "s", 11, "c2", dt.date(2024, 1, 1), "FURTO", "x", "INCERTO"),
             ("w", "s", 12, "c2", None, "FURTO", "x", "INCERTO")]
    df = spark.createDataFrame(rows, "workbook string, sheet string, row_no int, H3_INDEX string, "
                                     "DATAOCORRENCIA date, RUBRICA string, HORAOCORRENCIA string, "
                                     "SAZON_PERIODO string")
    enriched = features.enriched_incidents(df)
    lag = {r.row_no: (r.FS_VOL_CRIMES_ANO_ANT, r.FS_RISCO_MEDIO_ANO_ANT)
           for r in features.prior_year_features(enriched).collect()}
    assert lag[0] == (None, None) and lag[2] == (None, None)
    assert lag[11] == (1, 2.0) and lag[10] == (None, None) and lag[12] == (None, None)
    stats = {(r.H3_INDEX, r.ANO_OCORRENCIA): r.incidents for r in features.cell_year_stats(enriched).collect()}
    assert sum(stats.values()) == len(rows) and stats[("c2", None)] == 1


def test_hotspot_ranks(spark):
    rows = [("A", dt.date(2024, 1, 1), f"c{i}", float(w)) for i, w in enumerate([1, 5, 5, 2])]
    rows += [("A", dt.date(2024, 2, 1), "c0", 10.0), (None, dt.date(2024, 1, 1), "z", 1.0)]
    df = spark.createDataFrame(rows, "CIDADE string, DATAOCORRENCIA date, H3_INDEX string, LABEL_PESO_RISCO double")
    got = [(r.CIDADE, r.rank, r.H3_INDEX) for r in features.hotspot_cells(df, k=3).orderBy("CIDADE", "rank").collect()]
    assert got == [(None, 1, "z"), ("A", 1, "c0"), ("A", 2, "c1"), ("A", 3, "c2")]


def test_training_rows_stay_where_their_incidents_are(spark, sf001):
    plan = Lake(spark, sf001).training._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
