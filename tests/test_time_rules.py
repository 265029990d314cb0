import datetime as dt

from rule_values import one_col
from pyspark.sql import functions as F

from riskmesh.functions import temporal


def test_dates(spark):
    out = one_col(spark, ["2024-03-05 10:00:00", "05/03/2024", "5/3/2024", "31/02/2024", "abc", None],
                  temporal.parse_day)
    d = dt.date(2024, 3, 5)
    assert out == [d, d, d, None, None, None]


def test_registration_fallback(spark):
    df = spark.createDataFrame([("31/02/2024", "2024-03-01"), ("2024-01-02", "2024-03-01")], "o string, r string")
    out = [r[0] for r in df.select(temporal.parse_occurrence_date(F.col("o"), F.col("r"))).collect()]
    assert out == [dt.date(2024, 3, 1), dt.date(2024, 1, 2)]


def test_silver_period(spark):
    df = spark.createDataFrame([("20:00", "PELA MANHA"), (None, "A NOITE"), ("25:00", None), ("04:10", None),
                                ("13h", "x")], "h string, t string")
    out = [r[0] for r in df.select(temporal.day_period(temporal.first_hour(F.col("h")), F.col("t"))).collect()]
    assert out == ["MANHA", "NOITE", "INCERTO", "MADRUGADA", "TARDE"]


def test_gold_period(spark):
    df = spark.createDataFrame([("20:00", "MANHA"), ("930", "INCERTO"), ("1:30:00", "NOITE"), ("25:00", "TARDE"),
                                ("DESCONHECIDO", "NOITE")], "h string, p string")
    out = [r[0] for r in df.select(temporal.refine_period(temporal.padded_hour(F.col("h")), F.col("p"))).collect()]
    assert out == ["NOITE", "MANHA", "MADRUGADA", "TARDE", "NOITE"]


def test_calendar_features(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 4),), (dt.date(2024, 3, 9),), (None,)], "DATAOCORRENCIA date")
    rows = temporal.calendar_columns(df).collect()
    assert [(r.FEAT_DIA_SEMANA, r.FEAT_TIPO_DIA) for r in rows] == [(1, "DIA_UTIL"), (6, "FIM_DE_SEMANA"),
                                                                   (None, "DIA_UTIL")]


def test_calendar_dimension(spark):
    cal = temporal.calendar_dimension(spark)
    assert cal.count() == 4018
    row = cal.filter(F.col("DATA_BASE") == dt.date(2024, 3, 9)).first()
    assert (row.ANO, row.NOME_MES_PT, row.CAL_TIPO_DIA) == (2024, "Março", "FIM DE SEMANA")
