import datetime as dt
import random

from pyspark.sql import functions as F

from riskmesh.operators import features, model


def made_up_training(spark, last_label=1.0):
    """Rows of 2021 to 2024 whose label follows the period; ``last_label`` replaces those of 2024."""
    rng = random.Random(4)
    columns = [c for c in features.TRAINING_COLUMNS if c not in ("LATITUDE", "LONGITUDE")]
    rows = []
    for i in range(1200):
        year, night = 2021 + i % 4, rng.random() < 0.5
        values = {"workbook": "w", "sheet": "s", "row_no": i, "H3_INDEX": f"c{i % 7}", "DATAOCORRENCIA": dt.date(year, rng.randrange(1, 13), 5) if i % 100 else None,
                  "SAZON_PERIODO": "NOITE" if night else "MANHA", "FEAT_DIA_SEMANA": i % 7 + 1, "FEAT_MES": i % 12 + 1, "LABEL_PESO_RISCO": last_label if year == 2024 else 5.0 if night else 1.0,
                  # Numbers that grow out of the range of earlier years.
                  "FS_VOL_CRIMES_ANO_ANT": 10 ** (year - 2020), "FS_RISCO_MEDIO_ANO_ANT": rng.random()}
        rows.append(tuple(values.get(c, "x" if c.startswith("FEAT") or c in ("CIDADE", "BAIRRO") else 1.0) for c in columns))
    types = {"row_no": "int", "DATAOCORRENCIA": "date", "FEAT_DIA_SEMANA": "int", "FEAT_MES": "int", "FS_VOL_CRIMES_ANO_ANT": "long"}
    numeric = ("MACRO_", "CENSO_", "MICRO_", "FS_", "LABEL_")
    return spark.createDataFrame(rows, ", ".join(f"{c} {types.get(c, 'double' if c.startswith(numeric) else 'string')}" for c in columns))


def test_years_are_predicted_from_earlier_ones_only(spark):
    training = made_up_training(spark)
    got = {r.ANO: r for r in model.backtest_by_year(training).collect()}
    n = {r[0]: r[1] for r in training.groupBy(F.year("DATAOCORRENCIA")).count().collect()}
    assert {y: (r.rows_train, r.rows_test) for y, r in got.items()} == {2022: (n[2021], n[2022]), 2023: (n[2021] + n[2022], n[2023]), 2024: (n[2021] + n[2022] + n[2023], n[2024])}
    assert got[2023].mae_model < 0.3 < 1.9 < got[2023].mae_mean
    later = {r.ANO: r for r in model.backtest_by_year(made_up_training(spark, last_label=10.0)).collect()}
    assert later[2022] == got[2022] and later[2023] == got[2023] and later[2024].mae_mean != got[2024].mae_mean


def test_drift_equals_brute_force(spark):
    training = made_up_training(spark).withColumns({
        "SAZON_PERIODO": F.when(F.col("row_no") % 9 > 0, F.col("SAZON_PERIODO")), "FEAT_MES": F.when(F.year("DATAOCORRENCIA") > 2022, F.col("FEAT_MES")),
        "MACRO_VAREJO": F.when(F.year("DATAOCORRENCIA") > 2022, F.rand(1)), "FS_RISCO_MEDIO_ANO_ANT": F.when(F.col("row_no") % 5 > 0, F.round("FS_RISCO_MEDIO_ANO_ANT", 1))}).checkpoint()
    rows = [r for r in training.collect() if r.DATAOCORRENCIA]
    got = {(r.ANO, r.feature): r for r in model.feature_drift(training).collect()}
    names = [*model.model_features(training.columns), "LABEL_PESO_RISCO"]
    assert set(got) == {(y, f) for y in (2022, 2023, 2024) for f in names}
    for (year, f), r in got.items():
        now, before = ([x[f] for x in rows if pick(x.DATAOCORRENCIA.year)] for pick in (lambda y: y == year, lambda y: y < year))
        assert abs(r.missing - now.count(None) / len(now)) < 1e-12 and abs(r.missing_before - before.count(None) / len(before)) < 1e-12
        if f in model.CATEGORICAL:
            drift = sum(abs(now.count(v) / len(now) - before.count(v) / len(before)) for v in {*now, *before}) / 2
        else:
            now, before = ([v for v in side if v is not None] for side in (now, before))
            share = lambda side, x: sum(v <= x for v in side) / len(side)
            drift = max(abs(share(now, x) - share(before, x)) for x in {*now, *before}) if now and before else None
        assert r.drift is None if drift is None else abs(r.drift - drift) < 1e-9, (year, f)
