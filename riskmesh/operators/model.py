"""Risk model: temporal split, weights, Tweedie GLM, scoring, attributions and metrics.

The model is MLlib's generalised linear regression with a Tweedie family
(variance power 1.6, log link). Low-cardinality categoricals are one-hot
encoded; the cell id is target-encoded on the training rows so the design
stays small however many cells exist. The encodings are a stored table that
rows are joined with, as there may be millions of cells. On the log scale the model is linear,
so per-feature SHAP values are exact: coefficient x (value - training mean),
summed over the design columns of each feature, computed as plain column
arithmetic on the JVM.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmesh.functions import text
from riskmesh.session import work_folder
from riskmesh.sources import lakeio

LABEL = "LABEL_PESO_RISCO"
FEATURE_PREFIXES = ("FEAT_", "MACRO_", "CENSO_", "MICRO_", "SAZON_", "FS_")
NUMERIC_PREFIXES = ("FS_", "MACRO_", "CENSO_", "MICRO_")
CATEGORICAL = ["H3_INDEX", "SAZON_PERIODO", "FEAT_DIA_SEMANA", "FEAT_MES", "FEAT_PERFIL_VITIMA",
               "FEAT_CONTEXTO_CRITICO", "FEAT_TIPO_DIA"]
TARGET_ENCODED = ["H3_INDEX"]
MISSING_TEXT = ["nan", "NaN", "None", "<NA>", ""]
TWEEDIE_POWER = 1.6
TRAIN_SHARE = 0.85
SEED = 42
KEY = ["workbook", "sheet", "row_no"]
META_DIR = "riskmesh_features"
ENCODINGS_DIR = "riskmesh_encodings"
# So many rows weigh as much in a category's encoding as the mean over all rows.
ENCODING_SMOOTHING = 10.0


def model_features(columns: list[str]) -> list[str]:
    """Feature columns by prefix, plus the cell id."""
    return [c for c in columns if c == "H3_INDEX" or c.startswith(FEATURE_PREFIXES)]


def sanitize_value(c: Column) -> Column:
    """Text form of a categorical value; every kind of missing value becomes the unknown sentinel."""
    s = c.cast("string")
    # Few values have such an end, and looking for a text is much cheaper than a pattern.
    s = F.when(s.contains(".0"), F.regexp_replace(s, r"\.0$", "")).otherwise(s)
    return F.when(c.isNull() | s.isin(MISSING_TEXT), F.lit(text.UNKNOWN)).otherwise(s)


def sanitize_categoricals(df: DataFrame, columns: list[str] = CATEGORICAL) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: sanitize_value(F.col(c)) for c in present})


# --- split and weights -----------------------------------------------------------

def temporal_split(training: DataFrame, share: float = TRAIN_SHARE) -> DataFrame:
    """Global order by (date nulls first, cell, row key); the first floor(share * n) rows train.

    The sort is a range-partitioned shuffle, so a hot date (null dates included)
    spreads over many tasks. Positions come from per-partition counts: each row
    gets its rank inside its sorted partition plus the rows of all earlier
    partitions. The sorted, numbered rows are checkpointed so both passes see
    the same partitioning.
    """
    order = [F.col("DATAOCORRENCIA").asc_nulls_first(), F.col("H3_INDEX").asc_nulls_first(),
             *[F.col(k).asc() for k in KEY]]
    numbered = lakeio.stored(training.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets[row["_part"]] = running
        running += row["_n"]
    n_train = int(share * running)
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]) if offsets \
        else F.create_map().cast("map<bigint,bigint>")
    local = F.col("_mid") - F.shiftleft(part, 33)
    position = (offset_map[part] + local + 1).cast("bigint")
    return numbered.withColumn("position", position).withColumn(
        "split", F.when(F.col("position") <= n_train, F.lit("TRAIN")).otherwise(F.lit("TEST"))
    ).drop("_mid")


def weight_max(train: DataFrame) -> float:
    """Largest training label; 1.0 when it is not positive or there are no rows."""
    m = train.agg(F.max(LABEL)).first()[0]
    return float(m) if m is not None and m > 0 else 1.0


def sample_weights(train: DataFrame) -> DataFrame:
    wmax = weight_max(train)
    return train.withColumns({
        "weight": F.when(F.col(LABEL) > 0, F.lit(wmax)).otherwise(F.lit(1.0)),
        "weight_max": F.lit(wmax),
    })


# --- model -----------------------------------------------------------------------

def _design(columns: list[str]):
    feats = model_features(columns)
    cats = [c for c in CATEGORICAL if c in feats]
    nums = [c for c in feats if c.startswith(NUMERIC_PREFIXES)]
    return feats, cats, nums


def _encoding_stage(column: str, folder: str, default: float) -> SQLTransformer:
    """Joins rows with the stored encodings of ``column``; values that have none get ``default``."""
    return SQLTransformer(statement=(
        f"SELECT t.*, coalesce(e.encoding, {default!r}D) AS `_t_{column}` FROM __THIS__ t "
        f"LEFT JOIN parquet.`{folder}/{column}` e ON t.`_c_{column}` = e.category"))


def _with_encodings(model: PipelineModel, meta: dict, folder: str) -> PipelineModel:
    """The same model, with its encodings read from ``folder``."""
    stages = [_encoding_stage(c, folder, meta["defaults"][c]) for c in meta["encoded"]]
    return PipelineModel(stages=[model.stages[0], *stages, *model.stages[1 + len(stages):]])


def _store_encodings(train: DataFrame, columns: list[str], folder: str) -> dict[str, float]:
    """Writes each category's mean label, drawn towards the mean of all rows, and returns that mean by column."""
    mean = train.agg(F.avg(LABEL)).first()[0] or 0.0
    for c in columns:
        n = F.count(LABEL)
        encoding = (F.coalesce(F.sum(LABEL), F.lit(0.0)) + F.lit(ENCODING_SMOOTHING * mean)) / (n + ENCODING_SMOOTHING)
        train.groupBy(F.col(f"_c_{c}").alias("category")).agg(encoding.alias("encoding")).write.parquet(f"{folder}/{c}")
    return {c: mean for c in columns}


def rows_alike(train_weighted: DataFrame) -> DataFrame:
    """One row for each set of equal features and label, with the sum of its weights and how many rows it stands for.

    A weighted fit over these is the fit over all rows. They are in order, as the sums of a fit, and so its last digits,
    depend on it.
    """
    by = [*model_features(train_weighted.columns), LABEL]
    return train_weighted.groupBy(*by).agg(F.sum("weight").alias("weight"), F.count("*").alias("rows")).sortWithinPartitions(*by, "weight")


def _fit_design(train: DataFrame, alike: DataFrame) -> tuple[PipelineModel, dict]:
    """Stages that turn rows into design vectors, and what they are made of; ``alike`` has each row of features once."""
    feats, cats, nums = _design(train.columns)
    onehot = [c for c in cats if c not in TARGET_ENCODED]
    encoded = [c for c in cats if c in TARGET_ENCODED]
    plain = lambda c: f"CAST(`{c}` AS STRING)"
    # As in sanitize_value.
    whole = lambda c: f"CASE WHEN contains({plain(c)}, '.0') THEN regexp_replace({plain(c)}, '\\\\.0$', '') ELSE {plain(c)} END"
    select = ", ".join(
        ["*"]
        + [f"CASE WHEN `{c}` IS NULL OR {whole(c)} IN ('nan','NaN','None','<NA>','') THEN '{text.UNKNOWN}' "
           f"ELSE {whole(c)} END AS `_c_{c}`" for c in cats]
        + [f"CAST(coalesce(`{c}`, 0) AS DOUBLE) AS `_n_{c}`" for c in nums]
    )
    clean = SQLTransformer(statement=f"SELECT {select} FROM __THIS__")
    folder = work_folder(train.sparkSession, "encodings")
    defaults = _store_encodings(clean.transform(train), encoded, folder)
    stages = [clean, *[_encoding_stage(c, folder, defaults[c]) for c in encoded]]
    if onehot:
        stages.append(StringIndexer(inputCols=[f"_c_{c}" for c in onehot], outputCols=[f"_i_{c}" for c in onehot],
                                    handleInvalid="keep", stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCols=[f"_i_{c}" for c in onehot], outputCols=[f"_o_{c}" for c in onehot],
                                    dropLast=True, handleInvalid="keep"))
    inputs = [f"_o_{c}" for c in onehot] + [f"_t_{c}" for c in encoded] + [f"_n_{c}" for c in nums]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    layout = {"features": feats, "onehot": onehot, "encoded": encoded, "numeric": nums,
              "encodings": folder, "defaults": defaults}
    return Pipeline(stages=stages).fit(alike), layout


def _design_owner(assembled: DataFrame, layout: dict) -> list[str]:
    """Original feature owning each design column, read from the assembled vector's attributes."""
    attrs = assembled.schema["features"].metadata["ml_attr"]["attrs"]
    by_idx = {a["idx"]: a.get("name", "") for group in attrs.values() for a in group}
    size = assembled.schema["features"].metadata["ml_attr"]["num_attrs"]
    prefixes = sorted(
        [(f"_o_{c}", c) for c in layout["onehot"]] + [(f"_t_{c}", c) for c in layout["encoded"]]
        + [(f"_n_{c}", c) for c in layout["numeric"]],
        key=lambda x: -len(x[0]))
    owners = []
    for i in range(size):
        name = by_idx.get(i, "")
        owners.append(next(c for p, c in prefixes if name == p or name.startswith(p + "_")))
    return owners


def fit_tweedie(train_weighted: DataFrame, reg_param: float = 1e-3) -> tuple[PipelineModel, dict]:
    """Fit on weighted training rows; returns the model and its explanation metadata."""
    alike = lakeio.stored(rows_alike(train_weighted))
    featurizer, layout = _fit_design(train_weighted, alike)
    # The solver passes over the design many times; build it once and cut its lineage.
    assembled = lakeio.stored(featurizer.transform(alike).select("features", LABEL, "weight", "rows"))
    glm = GeneralizedLinearRegression(
        family="tweedie", variancePower=TWEEDIE_POWER, linkPower=0.0, labelCol=LABEL, weightCol="weight",
        featuresCol="features", predictionCol="prediction", linkPredictionCol="link_prediction",
        regParam=reg_param, maxIter=50, tol=1e-6).fit(assembled)
    model = PipelineModel(stages=[*featurizer.stages, glm])
    means = assembled.agg(Summarizer.mean(F.col("features"), F.col("rows")).alias("m")).first()["m"]
    meta = {
        **layout,
        "owners": _design_owner(assembled, layout),
        "coefficients": [float(x) for x in glm.coefficients.toArray()],
        "intercept": float(glm.intercept),
        "means": [float(x) for x in means.toArray()],
    }
    return model, meta


def save_model(spark: SparkSession, model: PipelineModel, meta: dict, path: str) -> str:
    """Saves the model with its encodings, so that its folder holds all it needs."""
    # Read before writing: the model may have been loaded from the same folder.
    encodings = {c: spark.read.parquet(f"{meta['encodings']}/{c}").checkpoint() for c in meta["encoded"]}
    model.write().overwrite().save(path)
    for c, df in encodings.items():
        df.write.mode("overwrite").parquet(f"{path}/{ENCODINGS_DIR}/{c}")
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
        f"{path}/{META_DIR}")
    return path


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    meta = json.loads(spark.read.text(f"{path}/{META_DIR}").first()[0])
    meta["encodings"] = f"{path}/{ENCODINGS_DIR}"
    return _with_encodings(PipelineModel.load(path), meta, meta["encodings"]), meta


def score(model: PipelineModel, df: DataFrame, keep_design: bool = False) -> DataFrame:
    """Input columns plus ``prediction`` (label scale) and ``link_prediction`` (log scale)."""
    out = model.transform(df)
    scratch = [c for c in out.columns if c.startswith(("_c_", "_i_", "_o_", "_t_", "_n_"))]
    if not keep_design:
        scratch.append("features")
    return out.drop(*scratch)


def explain(model: PipelineModel, meta: dict, df: DataFrame, keep: list[str]) -> DataFrame:
    """Exact per-row SHAP values on the log scale: ``base`` plus ``SHAP_<feature>`` columns."""
    scored = score(model, df, keep_design=True)
    arr = vector_to_array(F.col("features"))
    coef, means, owners = meta["coefficients"], meta["means"], meta["owners"]
    base = meta["intercept"] + sum(c * m for c, m in zip(coef, means))
    shap = {}
    for f in meta["features"]:
        terms = [(arr[j] - F.lit(means[j])) * F.lit(coef[j]) for j, o in enumerate(owners) if o == f]
        total = F.lit(0.0)
        for t in terms:
            total = total + t
        shap[f] = total
    return scored.select(
        *keep, F.lit(base).alias("base"), *[shap[f].alias(f"SHAP_{f}") for f in meta["features"]],
        "link_prediction", "prediction")


def feature_importance(shap: DataFrame, features: list[str]) -> DataFrame:
    """Mean |SHAP| per feature, descending, ties by name."""
    stack = F.array(*[F.struct(F.lit(f).alias("feature"), F.abs(F.col(f"SHAP_{f}")).alias("v")) for f in features])
    return shap.select(F.inline(stack)).groupBy("feature").agg(F.avg("v").alias("impacto_medio")).orderBy(
        F.desc("impacto_medio"), F.asc("feature"))


def top_features(importance: DataFrame, k: int = 15) -> DataFrame:
    top = importance.orderBy(F.desc("impacto_medio"), F.asc("feature")).limit(k).collect()
    spark = importance.sparkSession
    rows = [(i + 1, r["feature"], float(r["impacto_medio"])) for i, r in enumerate(top)]
    return spark.createDataFrame(rows, "rank int, feature string, impacto_medio double")


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Unweighted hold-out MAE and R² (4 dp); R² is 1 or 0 when all labels are equal."""
    y, p = F.col(label), F.col(prediction)
    agg = pred.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.sum(y).alias("sy"), F.sum(y * y).alias("syy"),
    )
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    r2 = F.when(F.col("n") == 0, F.lit(None)).when(
        sst > 1e-12 * F.greatest(F.col("syy"), F.lit(1.0)), F.lit(1.0) - F.col("sse") / sst
    ).when(F.col("sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return agg.select("n", F.round("mae", 4).alias("mae"), F.round(r2, 4).alias("r2"))


def backtest_by_year(training: DataFrame) -> DataFrame:
    """How well a model fitted on all earlier rows predicts each occurrence year (ANO), next to their mean label.

    Returns rows_train, rows_test, mae_mean and mae_model for each year that has earlier rows; rows without a date
    take no part. Weights, category values and target means come from the earlier rows alone. A number beyond all
    earlier ones counts as the nearest of those, because a log-linear model would multiply the difference. Earlier
    rows with one label throughout predict that label.
    """
    numbers = _design(training.columns)[2]
    filled = lambda c: F.coalesce(F.col(c), F.lit(0))
    year, label = F.year("DATAOCORRENCIA"), F.col(LABEL)
    dated = lakeio.stored(training.filter("DATAOCORRENCIA IS NOT NULL").withColumn("_year", year))
    # One row a year.
    of_year = {r["_year"]: r for r in dated.groupBy("_year").agg(F.count("*").alias("n"), F.sum(LABEL).alias("total"), F.min(LABEL).alias("low"), F.max(LABEL).alias("high")).collect()}
    rows = []
    for tested in sorted(of_year)[1:]:
        before = [r for y, r in of_year.items() if y < tested]
        n = sum(r["n"] for r in before)
        mean = sum(r["total"] for r in before) / n
        test = dated.filter(F.col("_year") == tested)
        if min(r["low"] for r in before) == max(r["high"] for r in before):
            predicted = test.withColumn("prediction", F.lit(mean))
        else:
            earlier = dated.filter(F.col("_year") < tested)
            fitted, _ = fit_tweedie(sample_weights(earlier))
            seen = earlier.agg(*[f(filled(c)).alias(f"{f.__name__}_{c}") for c in numbers for f in (F.min, F.max)]).first()
            within = {c: F.greatest(F.lit(seen[f"min_{c}"]), F.least(F.lit(seen[f"max_{c}"]), filled(c))) for c in numbers}
            predicted = score(fitted, test.withColumns(within))
        mae = predicted.agg(F.avg(F.abs(label - mean)), F.avg(F.abs(label - F.col("prediction")))).first()
        rows.append((tested, n, of_year[tested]["n"], *mae))
    return training.sparkSession.createDataFrame(rows, "ANO int, rows_train bigint, rows_test bigint, mae_mean double, mae_model double")


def feature_drift(training: DataFrame) -> DataFrame:
    """How far each feature, and the label, of every occurrence year (ANO) is from that of all earlier rows.

    drift lies between 0 (same distribution) and 1: half the summed differences of the values' shares for
    categories, the largest difference of the cumulative shares for numbers, null if one side has only nulls.
    missing and missing_before are the shares of rows without a value. Rows without a date take no part.
    """
    _, categories, numbers = _design(training.columns)
    none = lambda kind: F.lit(None).cast(kind)
    known = lambda c: F.when(F.col(c) != text.UNKNOWN, F.col(c))
    cells = [F.struct(F.lit(c).alias("feature"), F.lit(True).alias("category"), known(c).alias("word"), none("double").alias("number")) for c in categories]
    cells += [F.struct(F.lit(c).alias("feature"), F.lit(False).alias("category"), none("string").alias("word"), F.col(c).cast("double").alias("number")) for c in [*numbers, LABEL]]
    value = ["feature", "category", "word", "number"]
    counts = (sanitize_categoricals(training.filter("DATAOCORRENCIA IS NOT NULL"), categories).select(F.year("DATAOCORRENCIA").alias("ANO"), F.inline(F.array(*cells)))
              .groupBy("ANO", *value).agg(F.count("*").alias("n")).checkpoint())
    years = sorted(r[0] for r in counts.select("ANO").distinct().collect())
    # From here on there is one row for each value and year, however many incidents have it.
    later = F.explode(F.filter(F.array(*[F.lit(y) for y in years]).cast("array<int>"), lambda y: y >= F.col("ANO")))
    here = F.col("year") == F.col("ANO")
    sides = (counts.withColumn("year", later).filter(F.col("year") > (years[0] if years else 0))
             .groupBy(F.col("year").alias("_year"), *value).agg(F.sum(F.when(here, F.col("n")).otherwise(0)).alias("now"), F.sum(F.when(here, 0).otherwise(F.col("n"))).alias("before"))
             .withColumnRenamed("_year", "ANO").checkpoint())
    by, empty = ["ANO", "feature"], F.col("word").isNull() & F.col("number").isNull()
    of = lambda c, rows: F.sum(F.when(rows, F.col(c)).otherwise(0))
    totals = sides.groupBy(*by).agg(*[of(c, r).alias(f"{name}_{c}") for c in ("now", "before") for name, r in (("all", F.lit(True)), ("empty", empty))])
    joined = sides.join(F.broadcast(totals), by)
    words = joined.filter("category").groupBy(*by).agg((F.sum(F.abs(F.col("now") / F.col("all_now") - F.col("before") / F.col("all_before"))) / 2).alias("drift"))
    upto = Window.partitionBy(*by).orderBy("number")
    reached = lambda c: F.sum(c).over(upto) / F.nullif(F.col(f"all_{c}") - F.col(f"empty_{c}"), F.lit(0))
    steps = joined.filter("NOT category AND number IS NOT NULL").select(*by, F.abs(reached("now") - reached("before")).alias("apart")).groupBy(*by).agg(F.max("apart").alias("drift"))
    return totals.join(words.union(steps), by, "left").select(
        *by, (F.col("empty_now") / F.col("all_now")).alias("missing"), (F.col("empty_before") / F.col("all_before")).alias("missing_before"), "drift")


def sample_rows(df: DataFrame, k: int, seed: int = SEED, key: list[str] = KEY) -> DataFrame:
    """Exactly min(k, n) rows, uniform and reproducible: the k smallest seeded hashes of the row key.

    The 64-bit hash is uniform, so a threshold placed for a little more than k
    expected rows keeps a candidate set of about k rows in one filtering pass
    (widened until it holds at least k); the exact k smallest are then taken
    from the candidates only. No task or driver ever sees more than a few times
    k rows, however large the table or its partition count.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    hashed = df.withColumn("_h", h)
    n = hashed.count()
    if n <= k:
        return hashed.drop("_h")
    frac = min(1.0, (k + 6 * k ** 0.5 + 100) / n)
    while True:
        bound = -(2 ** 63) + int(frac * (2 ** 64)) if frac < 1.0 else None
        cand = hashed if bound is None else hashed.filter(F.col("_h") < F.lit(bound))
        cand = lakeio.stored(cand)
        if bound is None or cand.count() >= k:
            break
        frac = min(1.0, frac * 2)
    return cand.orderBy("_h", *key).limit(k).drop("_h")


def calibrate(df: DataFrame, raw: str = "raw_prediction", out: str = "RISCO_PREDITO_IA",
              lo_target: float = 0.5, hi_target: float = 10.0, keep_unrounded: bool = False) -> DataFrame:
    """Min-max rescale onto [0.5, 10] over all rows, raw when all equal, clipped, rounded to 2 dp."""
    b = df.agg(F.min(raw).alias("lo"), F.max(raw).alias("hi")).first()
    lo, hi = b["lo"], b["hi"]
    p = F.col(raw)
    if lo is not None and hi is not None and hi > lo:
        r = F.lit(lo_target) + (p - F.lit(lo)) * F.lit(hi_target - lo_target) / F.lit(hi - lo)
    else:
        r = p
    clipped = F.least(F.greatest(r, F.lit(lo_target)), F.lit(hi_target))
    res = df.withColumn(out, F.round(clipped, 2))
    if keep_unrounded:
        res = res.withColumn("_risk_unrounded", clipped)
    return res
