import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from riskmesh.operators import model
from riskmesh.plans import jobs


def test_temporal_split_ten_rows(spark):
    rows = [("w", "s", i, f"c{i % 3}", dt.date(2024, 1, 1 + (9 - i) // 2) if i != 4 else None) for i in range(10)]
    df = spark.createDataFrame(rows, "workbook string, sheet string, row_no int, H3_INDEX string, "
                                     "DATAOCORRENCIA date").repartition(3)
    out = model.temporal_split(df).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, 11))
    assert [r.split for r in out].count("TRAIN") == 8
    keys = [((r.DATAOCORRENCIA is not None, r.DATAOCORRENCIA or dt.date.min), r.H3_INDEX, r.row_no) for r in out]
    assert keys == sorted(keys)
    assert out[0].DATAOCORRENCIA is None


def test_calibration_examples(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "raw_prediction double")
    assert [r[0] for r in model.calibrate(df).select("RISCO_PREDITO_IA").collect()] == [0.5, 5.25, 10.0]
    same = spark.createDataFrame([(12.0,), (12.0,)], "raw_prediction double")
    assert [r[0] for r in model.calibrate(same).select("RISCO_PREDITO_IA").collect()] == [10.0, 10.0]


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (5.0, 4.0)], "label double, prediction double")
    r = model.regression_metrics(df).first()
    sse = 0.25 + 0 + 1
    mean = 8 / 3
    sst = sum((y - mean) ** 2 for y in (1, 2, 5))
    assert (r.n, r.mae, r.r2) == (3, round(1.5 / 3, 4), round(1 - sse / sst, 4))
    flat = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "label double, prediction double")
    assert model.regression_metrics(flat).first().r2 == 1.0
    off = spark.createDataFrame([(2.0, 2.5), (2.0, 2.0)], "label double, prediction double")
    assert model.regression_metrics(off).first().r2 == 0.0


def test_sample_rows_is_reproducible_and_exact(spark):
    df = spark.range(1000).select(F.lit("w").alias("workbook"), F.lit("s").alias("sheet"),
                                  F.col("id").cast("int").alias("row_no"))
    a = {r.row_no for r in model.sample_rows(df, 100).collect()}
    b = {r.row_no for r in model.sample_rows(df.repartition(7), 100).collect()}
    assert a == b and len(a) == 100
    assert model.sample_rows(df, 5000).count() == 1000


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return jobs.trained(spark, sf001)


def test_model_beats_constant_and_reloads(spark, trained):
    test = model.score(trained.model, trained.test)
    mean = trained.weighted.agg(F.sum(F.col("weight") * F.col(model.LABEL)) / F.sum("weight")).first()[0]
    mae_model = test.agg(F.avg(F.abs(F.col(model.LABEL) - F.col("prediction")))).first()[0]
    mae_const = test.agg(F.avg(F.abs(F.col(model.LABEL) - F.lit(mean)))).first()[0]
    assert mae_model < mae_const
    assert test.filter(F.col("prediction") <= 0).count() == 0
    reloaded, meta = model.load_model(spark, trained.path)
    again = model.score(reloaded, trained.test).select("row_no", "sheet", "workbook", F.col("prediction").alias("p2"))
    joined = test.join(again, ["workbook", "sheet", "row_no"])
    assert joined.filter(F.col("prediction") != F.col("p2")).count() == 0
    assert meta["features"] == trained.meta["features"]


def test_attributions_add_up(spark, trained):
    shap = model.explain(trained.model, trained.meta, trained.test, ["workbook", "sheet", "row_no"])
    total = F.col("base")
    for f in trained.meta["features"]:
        total = total + F.col(f"SHAP_{f}")
    bad = shap.filter(F.abs(total - F.col("link_prediction")) > 1e-6 * F.greatest(F.lit(1.0),
                                                                                  F.abs("link_prediction")))
    assert bad.count() == 0
    assert shap.count() == trained.test.count()


def test_threshold_sample_equals_global_sort(spark):
    df = spark.range(20000).select(F.lit("w").alias("workbook"), (F.col("id") % 7).cast("string").alias("sheet"),
                                   F.col("id").cast("int").alias("row_no"))
    h = F.xxhash64(F.lit(model.SEED), F.col("workbook"), F.col("sheet"), F.col("row_no"))
    expect = {tuple(r) for r in df.withColumn("_h", h).orderBy("_h", *model.KEY).limit(500)
              .select(*model.KEY).collect()}
    got = {tuple(r) for r in model.sample_rows(df, 500).select(*model.KEY).collect()}
    assert got == expect


def test_cells_are_encoded_by_a_stored_table_of_smoothed_means(spark, tmp_path):
    cells = [f"c{i}" for i in range(300)]
    rows = [("w", "s", i, cells[i % 300], "NOITE" if i % 2 else "MANHA", float(1 + i % 5), 1.0) for i in range(900)]
    train = spark.createDataFrame(rows, "workbook string, sheet string, row_no int, H3_INDEX string, SAZON_PERIODO string, "
                                        "LABEL_PESO_RISCO double, weight double")
    fitted, meta = model.fit_tweedie(train)
    path = model.save_model(spark, fitted, meta, str(tmp_path / "model"))
    moved = str(tmp_path / "moved")
    shutil.copytree(path, moved)
    loaded, _ = model.load_model(spark, moved)
    new = spark.createDataFrame([("c7", "NOITE"), ("elsewhere", "NOITE"), (None, "NOITE")], "H3_INDEX string, SAZON_PERIODO string")
    scored = model.score(loaded, new, keep_design=True)
    got = {r.H3_INDEX: r["features"].toArray()[meta["owners"].index("H3_INDEX")] for r in scored.select("H3_INDEX", "features").collect()}
    labels = [r[5] for r in rows if r[3] == "c7"]
    assert got == pytest.approx({"c7": (sum(labels) + 10 * 3.0) / (len(labels) + 10), "elsewhere": 3.0, None: 3.0})
    # What is planned and sent to tasks doesn't hold the cells.
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert "c123" not in plan and moved in " ".join(s.getStatement() for s in loaded.stages if hasattr(s, "getStatement"))


def test_rows_alike_are_fitted_as_one_with_their_weights(spark):
    rows = [("w", "s", i, f"c{i % 3}", "NOITE" if i % 2 else "MANHA", float(1 + i % 5), 1.0 + i % 2) for i in range(3000)]
    train = spark.createDataFrame(rows, "workbook string, sheet string, row_no int, H3_INDEX string, SAZON_PERIODO string, "
                                        "LABEL_PESO_RISCO double, weight double")
    alike = model.rows_alike(train)
    assert (alike.count(), *alike.agg(F.sum("weight"), F.sum("rows")).first()) == (30, 4500.0, 3000)
    fitted, meta = model.fit_tweedie(train)
    # At the optimum of a log-linear fit the weighted residuals, divided by the mean to the power less one, add up to nothing.
    scored = model.score(fitted, train)
    power = model.TWEEDIE_POWER - 1
    residual, size = scored.agg(F.sum(F.expr(f"weight * (LABEL_PESO_RISCO - prediction) / power(prediction, {power})")), F.sum(F.expr(f"weight * LABEL_PESO_RISCO / power(prediction, {power})"))).first()
    assert abs(residual) < 1e-6 * size
    assert meta["means"][meta["owners"].index("SAZON_PERIODO")] == pytest.approx(0.5)
