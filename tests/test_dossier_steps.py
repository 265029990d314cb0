"""Training rows, profiles, attributions and summaries over small hand-made tables."""
import datetime as dt

import pytest

from riskmesh.plans import jobs
from riskmesh.operators import  features, model

INCIDENT = ("workbook string, sheet string, row_no int, H3_INDEX string, DATAOCORRENCIA date, HORAOCORRENCIA string, "
            "SAZON_PERIODO string, RUBRICA string, BAIRRO string, LATITUDE double, LONGITUDE double")


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def training(spark):
    incidents = spark.createDataFrame([
        ("w", "s", 1, "a", dt.date(2023, 3, 4), "10:00", "MANHA", "ROUBO DE VEICULO", "Centro", 1.0, 2.0),
        ("w", "s", 2, "a", dt.date(2023, 3, 6), "10:00", "MANHA", "LATROCINIO", "Centro", 1.0, 2.0),
        ("w", "s", 3, "a", dt.date(2024, 3, 4), "20:00", "NOITE", "FURTO DE CELULAR", None, 1.5, 2.5),
        ("w", "s", 4, "z", dt.date(2024, 3, 4), "20:00", "NOITE", None, "Centro", 3.0, 4.0),
    ], INCIDENT)
    universe = spark.createDataFrame([("a", "ALFA", 10.0, 20.0, 30.0, 1, 2, 3)],
                                     "H3_INDEX string, CIDADE string, MICRO_POPULACAO_FACES double, CENSO_MEDIA_V0001 double, CENSO_MEDIA_V0002 double, "
                                     "MACRO_FINANCEIRO bigint, MACRO_LAZER_NOTURNO bigint, MACRO_VAREJO bigint")
    return features.training_table(incidents, universe)


def test_training_rows(training):
    got = {r.row_no: r for r in training.collect()}
    assert training.columns == features.TRAINING_COLUMNS and set(got) == {1, 2, 3, 4}
    # A cell outside the mesh has an unknown city, never null, and no features.
    assert (got[4].CIDADE, got[4].MACRO_VAREJO, got[4].FS_VOL_CRIMES_ANO_ANT) == ("DESCONHECIDO", None, None)
    assert (got[3].CIDADE, got[3].BAIRRO, got[3].MACRO_VAREJO) == ("ALFA", "DESCONHECIDO", 3)
    # The year before had a robbery (5) and a robbery with murder (10).
    assert (got[3].FS_VOL_CRIMES_ANO_ANT, got[3].FS_RISCO_MEDIO_ANO_ANT, got[1].FS_VOL_CRIMES_ANO_ANT) == (2, 7.5, None)
    assert [got[i].LABEL_PESO_RISCO for i in (1, 2, 3, 4)] == [5.0, 10.0, 2.0, 1.0]
    assert [got[i].FEAT_CONTEXTO_CRITICO for i in (1, 2, 3, 4)] == ["MANHA_MOTORISTA", "MANHA_GERAL", "NOITE_PEDESTRE", "NOITE_GERAL"]


def test_label_distribution(training):
    assert [tuple(r) for r in features.label_distribution(training).collect()] == [(1.0, 1), (2.0, 1), (5.0, 1), (10.0, 1)]


def test_weights_raise_rows_with_a_positive_label(spark):
    rows = spark.createDataFrame([(0.0,), (2.0,), (10.0,), (None,)], "LABEL_PESO_RISCO double")
    assert {(r.LABEL_PESO_RISCO, r.weight, r.weight_max) for r in model.sample_weights(rows).collect()} == {(0.0, 1.0, 10.0), (2.0, 10.0, 10.0), (10.0, 10.0, 10.0), (None, 1.0, 10.0)}
    assert [r.weight for r in model.sample_weights(rows.filter("LABEL_PESO_RISCO = 0")).collect()] == [1.0]


def test_missing_categories_become_unknown(spark):
    rows = spark.createDataFrame([("7.0",), ("nan",), ("",), (None,), ("None",), ("<NA>",), ("NOITE",), ("1.05",)], "SAZON_PERIODO string")
    assert [r[0] for r in model.sanitize_categoricals(rows).collect()] == ["7", *["DESCONHECIDO"] * 5, "NOITE", "1.05"]


def test_split_follows_dates_with_missing_ones_first(spark):
    days = [dt.date(2024, 1, d) for d in range(1, 20)]
    rows = spark.createDataFrame([(d, "a", "w", "s", i) for i, d in enumerate([*reversed(days), None])], "DATAOCORRENCIA date, H3_INDEX string, workbook string, sheet string, row_no int")
    got = sorted((r.position, r.DATAOCORRENCIA, r.split) for r in model.temporal_split(rows).collect())
    assert got == [(i + 1, d, "TRAIN" if i < 17 else "TEST") for i, d in enumerate([None, *days])]


def test_scores_are_stored_once(spark, sf001, monkeypatch):
    fitted = jobs.trained(spark, sf001)
    kept = []
    monkeypatch.setattr(fitted.lake, "materialize", lambda df: kept.append(df) or df)
    scored = jobs.scored_rows(fitted.lake, fitted.model, fitted.training, fitted.lake.cell_year_stats)
    assert len(kept) == 1 and scored.agg({"RISCO_PREDITO_IA": "max"}).first()[0] == 10.0
