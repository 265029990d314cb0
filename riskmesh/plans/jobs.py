"""Jobs over a folder of raw tables: each takes (spark, root) and returns a DataFrame.

Each job plans the part of the lake it needs (see ``Lake``). Jobs that publish
layers write them under a fresh folder inside the session's shared checkpoint
folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmesh.functions import geo, temporal
from riskmesh.operators import demography, dossier, exposure, features, incidents, mesh, model, registry
from riskmesh.plans.lake import Lake
from riskmesh.session import work_folder
from riskmesh.sources import lakeio, workbooks

def _keep(spark: SparkSession, df: DataFrame, name: str, audit: bool = False) -> DataFrame:
    """Materialise a result once, write it (JSON for audits, Parquet for tables) and return it."""
    df = lakeio.stored(df)
    target = work_folder(spark, name)
    if audit:
        lakeio.write_records_json(df, target)
    else:
        lakeio.write_layer(df, target)
    return df


SAMPLE_TRAINING = 3000
SAMPLE_DOSSIER = 35000
FORECAST_YEAR = 2026


# --- workbooks and parsing ---------------------------------------------------------

def locate_sheet_headers(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).sheet_headers.drop("header_cells")


def resolve_report_columns(spark: SparkSession, root: str) -> DataFrame:
    return workbooks.resolve_report_columns(Lake.open(spark, root).report_cells)


def report_rows(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).report_rows


def parse_report_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return incidents.parse_report_coordinates(Lake.open(spark, root).report_rows)


def parse_report_dates(spark: SparkSession, root: str) -> DataFrame:
    return incidents.parse_report_dates(Lake.open(spark, root).report_rows)


def day_period(spark: SparkSession, root: str) -> DataFrame:
    return incidents.day_period(Lake.open(spark, root).report_rows)


def clean_text_columns(spark: SparkSession, root: str) -> DataFrame:
    return incidents.clean_text_columns(Lake.open(spark, root).report_rows)


def normalize_places(spark: SparkSession, root: str) -> DataFrame:
    return incidents.normalize_places(Lake.open(spark, root).report_rows)


def normalize_streets(spark: SparkSession, root: str) -> DataFrame:
    return incidents.normalize_streets(Lake.open(spark, root).report_rows)


def pseudonymize_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw report and business ids with their keyed hashes and row counts."""
    from riskmesh.functions import risk, text
    lake = Lake.open(spark, root)
    reports = lake.report_rows.filter(F.col("NUM_BO").isNotNull()).select(
        text.clean_silver(F.col("NUM_BO")).alias("raw")).groupBy("raw").agg(F.count(F.lit(1)).alias("rows"))
    reports = reports.select(F.lit("REPORT").alias("kind"), "raw",
                             risk.report_hash(F.col("raw"), lake.pepper).alias("hash"), "rows")
    biz = lake.table("establishments").filter(F.col("cnpj").isNotNull()).groupBy(
        F.col("cnpj").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    biz = biz.select(F.lit("BUSINESS").alias("kind"), "raw",
                     risk.business_hash(F.col("raw"), lake.pepper, lake.salt).alias("hash"), "rows")
    return reports.unionByName(biz)


# --- mesh ------------------------------------------------------------------------

def census_sectors_clean(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).sectors


def street_faces_clean(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).faces


def clean_sector_codes(spark: SparkSession, root: str) -> DataFrame:
    from riskmesh.functions import text
    lake = Lake.open(spark, root)
    parts = []
    for source, name in (("street_faces", "street_faces"), ("census_rows", "census_rows")):
        parts.append(lake.table(name).filter(F.col("CD_SETOR").isNotNull()).groupBy(
            F.col("CD_SETOR").alias("raw")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(source).alias("source"), "raw", "rows"))
    both = parts[0].unionByName(parts[1])
    clean = text.clean_sector_code(F.col("raw"))
    return both.select("source", "raw", clean.alias("clean"), clean.rlike(r"^[0-9]{15}$").alias("valid"), "rows")


def normalize_labels(spark: SparkSession, root: str) -> DataFrame:
    from riskmesh.functions import text
    lake = Lake.open(spark, root)
    sources = [
        ("street_faces.RUA", lake.faces, "RUA"),
        ("census_rows.NM_MUN", lake.table("census_rows"), "NM_MUN"),
        ("census_rows.NM_BAIRRO", lake.table("census_rows"), "NM_BAIRRO"),
        ("neighbourhoods.NM_MUN", lake.table("neighbourhoods"), "NM_MUN"),
        ("neighbourhoods.NM_BAIRRO", lake.table("neighbourhoods"), "NM_BAIRRO"),
    ]
    out = None
    for name, df, c in sources:
        part = df.select(F.lit(name).alias("source"), F.col(c).alias("raw")).distinct()
        out = part if out is None else out.unionByName(part)
    return out.select("source", "raw", text.normalize_label(F.col("raw")).alias("label"))


def faces_with_census(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).faces_with_census


def cell_anchor(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).anchors


def point_in_polygon(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).pip


def cell_names(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).cell_names


def nest_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).gazetteer


def flatten_gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return mesh.flatten_gazetteer(Lake.open(spark, root).gazetteer)


def cell_social(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).cell_social


def business_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per (cell, division) counts; the wide INFRA_DIV_<nn> table is written beside them."""
    mix = Lake.open(spark, root).business_mix
    lakeio.write_layer(registry.business_mix_wide(mix), work_folder(spark, "business_mix_wide"))
    return mix


def mesh_coverage(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    cov = mesh.mesh_coverage(lake.faces_with_census, lake.faces_named, lake.cell_names)
    return _keep(spark, cov, "audit_mesh_coverage", audit=True)


def approx_mesh_coverage(spark: SparkSession, root: str, log_entries: int = 16) -> DataFrame:
    """Theta-sketch estimates of distinct cities, neighbourhoods, streets and cells in one pass.

    Counts below 2**log_entries are exact; beyond that the standard error is about 0.4 %.
    """
    def distinct(*cols: str) -> Column:
        named = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
        return F.round(F.theta_sketch_estimate(F.theta_sketch_agg(named, log_entries))).cast("bigint")
    return Lake.open(spark, root).faces_named.agg(
        distinct("CIDADE").alias("cities"), distinct("CIDADE", "BAIRRO").alias("neighbourhoods"),
        distinct("CIDADE", "BAIRRO", "RUA_LABEL").alias("streets"),
        F.coalesce(F.round(F.theta_sketch_estimate(F.theta_sketch_agg("H3_INDEX", log_entries))), F.lit(0)).cast("bigint").alias("cells"))


def street_lookup(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).street_lookup


def prefix_lookup(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).prefix_lookup


def neighbourhood_lookup(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).neighbourhood_lookup


def cell_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every face centroid, POI, registry point and usable report point on the grid, counted per source."""
    lake = Lake.open(spark, root)
    faces = lake.faces.select(geo.hex_cell(F.col("LON"), F.col("LAT")).alias("cell"), F.lit("faces").alias("src"))
    pois = lake.table("pois").filter(F.col("geom").isNotNull()).select(
        geo.hex_cell(F.col("geom.lon"), F.col("geom.lat")).alias("cell"), F.lit("pois").alias("src"))
    biz = lake.registry_rows.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        geo.hex_cell(F.col("lon"), F.col("lat")).alias("cell"), F.lit("businesses").alias("src"))
    reps = incidents.with_coordinates(lake.report_rows).filter("usable").select(
        F.col("gps_cell").alias("cell"), F.lit("reports").alias("src"))
    allp = faces.unionByName(pois).unionByName(biz).unionByName(reps).filter(F.col("cell").isNotNull())
    srcs = ["faces", "pois", "businesses", "reports"]
    wide = allp.groupBy("cell").pivot("src", srcs).count()
    return wide.select("cell", geo.cell_to_long(F.col("cell")).alias("cell_long"),
                       *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in srcs])


def build_mesh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the gazetteer, per-cell social and business-mix tables and the coverage audit; return the gazetteer."""
    lake = Lake.open(spark, root)
    out = out or work_folder(spark, "mesh")
    lakeio.write_layer(lake.gazetteer, f"{out}/gazetteer")
    lakeio.write_layer(lake.cell_social, f"{out}/cell_social")
    lakeio.write_layer(registry.business_mix_wide(lake.business_mix), f"{out}/business_mix")
    cov = mesh.mesh_coverage(lake.faces_with_census, lake.faces_named, lake.cell_names)
    lakeio.write_records_json(cov, f"{out}/audit_mesh_coverage")
    return spark.read.parquet(f"{out}/gazetteer")


# --- registry ----------------------------------------------------------------------

def active_businesses(spark: SparkSession, root: str) -> DataFrame:
    return registry.active_businesses(Lake.open(spark, root).table("establishments"))


def geocode_by_postcode(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return registry.geocode_by_postcode(lake.table("establishments"), lake.table("postcodes")).select(
        "cnpj", "cep", "lat", "lon")


def _registry_export(lake: Lake) -> DataFrame:
    return registry.pseudonymized_registry(lake.registry_rows, lake.pepper, lake.salt)


def registry_export_if_absent(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    lake = Lake.open(spark, root)
    target = target or work_folder(spark, "registry_export")
    exported, rows = lakeio.export_if_absent(_registry_export(lake), target)
    return spark.createDataFrame([(exported, rows)], "exported boolean, rows_in_target bigint")


def retype_registry(df: DataFrame) -> DataFrame:
    """Coordinates to double (comma read as point) and the start date to a date; rows missing a coordinate drop."""
    from riskmesh.functions import text
    out = df.withColumns({
        "lat": text.parse_decimal(F.col("lat").cast("string")),
        "lon": text.parse_decimal(F.col("lon").cast("string")),
        "data_inicio_atividade": F.try_to_date(F.col("data_inicio_atividade").cast("string"), "yyyy-MM-dd"),
    })
    return out.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def build_registry(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Export the pseudonymised registry only when the target is empty, then compact it into a new folder."""
    lake = Lake.open(spark, root)
    base = target or work_folder(spark, "registry")
    lakeio.export_if_absent(_registry_export(lake), f"{base}/export")
    return lakeio.compact_files(spark, f"{base}/export", f"{base}/compacted", retype=retype_registry)


# --- incidents ---------------------------------------------------------------------

def geocode_cascade(spark: SparkSession, root: str) -> DataFrame:
    return incidents.geocode_cascade(Lake.open(spark, root).geocoded)


def geocode_funnel(spark: SparkSession, root: str) -> DataFrame:
    return _keep(spark, Lake.open(spark, root).funnel, "audit_geocode_funnel", audit=True)


def geocode_accuracy(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return incidents.geocode_accuracy(lake.report_rows, *lake.lookups)


def funnel_totals(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    located = lake.incidents_checkpointed
    totals = incidents.funnel_totals(incidents.funnel_of_incidents(lake.report_rows, located), located)
    return _keep(spark, totals, "audit_funnel_totals", audit=True)


def period_counts(spark: SparkSession, root: str) -> DataFrame:
    return incidents.period_counts(Lake.open(spark, root).incidents)


def unmatched_reports(spark: SparkSession, root: str) -> DataFrame:
    return _keep(spark, incidents.unmatched_reports(Lake.open(spark, root).geocoded), "quarantine")


INCIDENT_COLUMNS = ["workbook", "sheet", "row_no", "ANO_ARQUIVO", "NUM_BO", "MUNICIPIO", "BAIRRO", "LOGRADOURO",
                    "DATAOCORRENCIA", "HORAOCORRENCIA", "RUBRICA", "LATITUDE", "LONGITUDE", "DESCR_TIPOLOCAL",
                    "H3_INDEX", "SAZON_PERIODO", "match_tier"]


def write_incidents(lake: Lake, store: str, years: list[int] | None = None) -> DataFrame:
    """Write incidents, unmatched reports and the funnel audit to stores partitioned by workbook year.

    With ``years``, only those years are geocoded and only their partitions are replaced, in all three;
    a chosen year without rows is overwritten with an empty partition so stale rows never survive.
    """
    spark = lake.spark
    year = workbooks.workbook_year(F.col("workbook"))
    geocoded = lake.geocoded if years is None else lake.geocoded.filter(year.isin(years))
    geocoded = lake.materialize(geocoded)
    inc = incidents.trusted_incidents(geocoded, lake.pepper)
    unmatched = incidents.unmatched_reports(geocoded).withColumn("ANO_ARQUIVO", year)
    layers = {"incidents": lake.materialize(inc), "quarantine": unmatched}
    for name, layer in layers.items():
        lakeio.write_layer(layer, f"{store}/{name}", partition_by=["ANO_ARQUIVO"])
        present = {r[0] for r in layer.select("ANO_ARQUIVO").distinct().collect()} if years else set()
        for y in sorted(set(years or []) - present):
            layer.limit(0).drop("ANO_ARQUIVO").write.mode("overwrite").parquet(f"{store}/{name}/ANO_ARQUIVO={y}")
    inc = layers["incidents"]
    periods = incidents.period_counts(inc).groupBy("ANO_ARQUIVO").agg(
        F.map_from_entries(F.collect_list(F.struct("SAZON_PERIODO", "rows"))).alias("periods"))
    funnel = incidents.geocode_funnel(geocoded)
    if years:
        chosen = spark.createDataFrame([(y,) for y in years], "ANO_ARQUIVO int")
        counts = [F.coalesce(c, F.lit(0)).alias(c) for c in funnel.columns if c != "ANO_ARQUIVO"]
        funnel = chosen.join(funnel, "ANO_ARQUIVO", "left").select("ANO_ARQUIVO", *counts)
    lakeio.write_records_json(funnel.join(periods, "ANO_ARQUIVO", "left"), f"{store}/audit_funnel", partition_by=["ANO_ARQUIVO"])
    stored = spark.read.parquet(f"{store}/incidents")
    lakeio.write_records_json(incidents.funnel_totals(spark.read.json(f"{store}/audit_funnel"), stored), f"{store}/audit_totals")
    return stored


def build_incidents(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    lake = Lake.open(spark, root)
    lake.pepper  # fail early on a missing secret
    store = store or work_folder(spark, "incident_store")
    return write_incidents(lake, store).select(*INCIDENT_COLUMNS)


def rerun_incident_year(spark: SparkSession, root: str, years: list[int] | None = None,
                        store: str | None = None) -> DataFrame:
    """Rerun chosen workbook years into an existing store; other years keep their rows."""
    lake = Lake.open(spark, root)
    if store is None:
        store = work_folder(spark, "incident_store")
        write_incidents(lake, store)
    if years is None:
        latest = lake.report_cells.select(F.max(workbooks.workbook_year(F.col("workbook")))).first()[0]
        years = [latest]
    out = write_incidents(lake, store, years)
    counted = out.groupBy("ANO_ARQUIVO").agg(F.count(F.lit(1)).alias("rows"))
    # A year whose partition is empty has no rows to count.
    audited = spark.read.json(f"{store}/audit_funnel").select(F.col("ANO_ARQUIVO").cast("int").alias("ANO_ARQUIVO")).distinct()
    return audited.join(counted, "ANO_ARQUIVO", "left").select("ANO_ARQUIVO", F.coalesce("rows", F.lit(0)).alias("rows"))


def approx_distinct_reports(spark: SparkSession, root: str) -> DataFrame:
    return incidents.approx_distinct_reports(Lake.open(spark, root).incidents)


def read_drifting_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Incident files under ``folder`` with drifting columns, read into the incident schema."""
    from pyspark.sql import types as T
    schema = T.StructType([
        T.StructField("H3_INDEX", T.StringType()), T.StructField("DATAOCORRENCIA", T.DateType()),
        T.StructField("RUBRICA", T.StringType()), T.StructField("SAZON_PERIODO", T.StringType()),
        T.StructField("DESCR_TIPOLOCAL", T.StringType()), T.StructField("ANO_ARQUIVO", T.IntegerType()),
    ])
    df, skipped = lakeio.read_drifting_layer(spark, folder, schema)
    lakeio.write_json(spark, {"folder": folder, "skipped_unreadable": skipped}, f"{folder}_audit")
    return df


# --- gold --------------------------------------------------------------------------

def refine_period(spark: SparkSession, root: str) -> DataFrame:
    return features.refine_period(Lake.open(spark, root).incidents).select(
        "workbook", "sheet", "row_no", "hour_int", "SAZON_PERIODO")


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return temporal.calendar_columns(Lake.open(spark, root).incidents).select(
        "workbook", "sheet", "row_no", "ANO_OCORRENCIA", "FEAT_MES", "FEAT_DIA_SEMANA", "FEAT_TIPO_DIA")


def offence_profile_weight(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).enriched.select(
        "workbook", "sheet", "row_no", "FEAT_PERFIL_VITIMA", "LABEL_PESO_RISCO", "FEAT_CONTEXTO_CRITICO")


def cell_year_stats(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).cell_year_stats


def prior_year_features(spark: SparkSession, root: str) -> DataFrame:
    return features.prior_year_features(Lake.open(spark, root).enriched)


def cell_period_severity(spark: SparkSession, root: str) -> DataFrame:
    return features.cell_period_severity(Lake.open(spark, root).enriched)


def cell_universe(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).cell_universe


def build_training_table(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the training table as zstd Parquet and its label counts as the audit; return the table."""
    lake = Lake.open(spark, root)
    out = out or work_folder(spark, "training")
    lakeio.write_layer(lake.training, f"{out}/abt")
    table = spark.read.parquet(f"{out}/abt")
    lakeio.write_records_json(features.label_distribution(table), f"{out}/audit_labels")
    return table


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    return features.label_distribution(Lake.open(spark, root).training)


def hotspot_cells(spark: SparkSession, root: str) -> DataFrame:
    return features.hotspot_cells(Lake.open(spark, root).training)


# --- model -------------------------------------------------------------------------

class Trained:
    """A fitted, saved model with the split it was fitted on."""

    def __init__(self, lake: Lake, folder: str):
        self.lake = lake
        spark = lake.spark
        self.training = lake.materialize(lake.training)
        self.split = model.temporal_split(self.training)
        train = self.split.filter(F.col("split") == "TRAIN")
        self.weighted = model.sample_weights(train)
        self.weight_max = model.weight_max(train)
        fitted, meta = model.fit_tweedie(self.weighted)
        self.path = model.save_model(spark, fitted, meta, f"{folder}/model")
        self.model, self.meta = model.load_model(spark, self.path)
        self.test = self.split.filter(F.col("split") == "TEST")


def trained(spark: SparkSession, root: str) -> Trained:
    """The model for the lake over ``root``, fitted once and reused by every scoring job."""
    lake = Lake.open(spark, root)
    if "model" not in lake.derived:
        lake.derived["model"] = Trained(lake, work_folder(spark, "model"))
    return lake.derived["model"]


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    return model.temporal_split(Lake.open(spark, root).training).select(
        "workbook", "sheet", "row_no", "position", "split")


def sanitize_categoricals(spark: SparkSession, root: str) -> DataFrame:
    return model.sanitize_categoricals(Lake.open(spark, root).training).select(
        "workbook", "sheet", "row_no", *model.CATEGORICAL)


def sample_weights(spark: SparkSession, root: str) -> DataFrame:
    split = model.temporal_split(Lake.open(spark, root).training)
    return model.sample_weights(split.filter(F.col("split") == "TRAIN")).select(
        "workbook", "sheet", "row_no", "weight", "weight_max")


def train_risk_model(spark: SparkSession, root: str) -> DataFrame:
    t = trained(spark, root)
    return model.score(t.model, t.test).select(
        "workbook", "sheet", "row_no", F.col(model.LABEL).alias("label"), "prediction")


def boosted_tweedie_model(spark: SparkSession, root: str, folder: str | None = None,
                          max_rounds: int = 2500) -> DataFrame:
    """Boost Tweedie trees on the same split, weights and design as the GLM; one row per round run."""
    from pyspark.ml import PipelineModel

    from riskmesh.operators import boosting
    t = trained(spark, root)
    featurizer = PipelineModel(stages=t.model.stages[:-1])
    train = lakeio.stored(boosting.design_vectors(featurizer, t.weighted, model.LABEL, "weight"))
    test = lakeio.stored(boosting.design_vectors(featurizer, t.test, model.LABEL))
    booster = boosting.TweedieBooster(spark, folder or work_folder(spark, "boosting"), max_rounds=max_rounds)
    model.save_model(spark, featurizer, t.meta, f"{booster.folder}/design")
    rounds = booster.fit(train, test)
    t.lake.derived["boosted"] = booster.folder
    return rounds


def explain_boosted_model(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Why the boosted model rates each training row as it does: exact Shapley values on the log scale.

    Reads the model that ``boosted_tweedie_model`` saved in ``folder``, by default that of this session over
    ``root``, which is fitted first if there is none.
    """
    from riskmesh.operators import boosting
    lake = Lake.open(spark, root)
    if folder is None and "boosted" not in lake.derived:
        boosted_tweedie_model(spark, root)
    folder = folder or lake.derived["boosted"]
    design, meta = model.load_model(spark, f"{folder}/design")
    rows = boosting.design_vectors(design, lake.training, model.LABEL)
    return boosting.TweedieBooster(spark, folder).explain(rows, meta["owners"], meta["features"])


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _keep(spark, model.regression_metrics(train_risk_model(spark, root)), "audit_training", audit=True)


def backtest_by_year(spark: SparkSession, root: str) -> DataFrame:
    return model.backtest_by_year(Lake.open(spark, root).training)


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    return model.feature_drift(Lake.open(spark, root).training)


def score_rows(spark: SparkSession, root: str) -> DataFrame:
    t = trained(spark, root)
    loaded, _ = model.load_model(spark, t.path)
    return model.score(loaded, t.training).drop("link_prediction")


def sample_rows(spark: SparkSession, root: str, k: int = SAMPLE_TRAINING) -> DataFrame:
    return model.sample_rows(Lake.open(spark, root).training, k).select("workbook", "sheet", "row_no")


def _test_explanations(t: Trained) -> DataFrame:
    """Attributions for the sampled test rows, computed once per fitted model."""
    if getattr(t, "_explained", None) is None:
        sample = model.sample_rows(t.test, SAMPLE_TRAINING)
        t._explained = model.explain(t.model, t.meta, sample, ["workbook", "sheet", "row_no", "CIDADE", "BAIRRO"]
                                     ).checkpoint(eager=True)
    return t._explained


def explain_rows(spark: SparkSession, root: str) -> DataFrame:
    return _test_explanations(trained(spark, root)).drop("prediction")


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    t = trained(spark, root)
    imp = model.feature_importance(_test_explanations(t), t.meta["features"])
    return _keep(spark, imp, "importances", audit=True)


def top_features(spark: SparkSession, root: str) -> DataFrame:
    return model.top_features(feature_importance(spark, root))


def train_and_report(spark: SparkSession, root: str) -> DataFrame:
    """Fit (or reuse) the model, write importances and metrics as JSON, print the top features."""
    t = trained(spark, root)
    folder = t.path.rsplit("/", 1)[0]
    imp = model.feature_importance(_test_explanations(t), t.meta["features"]).checkpoint(eager=True)
    lakeio.write_records_json(imp, f"{folder}/importances")
    m = model.regression_metrics(model.score(t.model, t.test).select(
        F.col(model.LABEL).alias("label"), "prediction")).first()
    counts = t.split.groupBy("split").count().collect()
    c = {r["split"]: r["count"] for r in counts}
    n_train, n_test = c.get("TRAIN", 0), c.get("TEST", 0)
    metrics = [("rows_total", float(n_train + n_test)), ("rows_train", float(n_train)),
               ("rows_test", float(n_test)), ("weight_max", float(t.weight_max)),
               ("mae", m["mae"]), ("r2", m["r2"])]
    lakeio.write_json(spark, {k: v for k, v in metrics}, f"{folder}/audit_training")
    for r in model.top_features(imp).collect():
        print(f"{r['rank']:>2}. {r['feature']}: {r['impacto_medio']:.6f}")
    return spark.createDataFrame(metrics, "metric string, value double")


# --- dossier and serving -----------------------------------------------------------

def cell_profile(spark: SparkSession, root: str) -> DataFrame:
    return dossier.cell_profile(Lake.open(spark, root).training)


def scenario_grid(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return dossier.scenario_grid(dossier.cell_profile(lake.training), lake.cell_year_stats)


def past_and_scenarios(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    scen = dossier.scenario_grid(dossier.cell_profile(lake.training), lake.cell_year_stats)
    return dossier.past_and_scenarios(lake.training, scen)


def _row_key(df: DataFrame) -> DataFrame:
    key = F.when(F.col("is_scenario"), F.concat_ws("|", "H3_INDEX", "SAZON_PERIODO", "FEAT_TIPO_DIA",
                                                   "FEAT_PERFIL_VITIMA")) \
        .otherwise(F.concat_ws("|", "workbook", "sheet", F.col("row_no").cast("string")))
    return df.withColumn("row_key", key)


def scored_rows(lake: Lake, fitted, training: DataFrame, stats: DataFrame) -> DataFrame:
    """Past rows and scenarios scored with a fitted model and calibrated together; scores are stored once, before they are calibrated."""
    scen = dossier.scenario_grid(dossier.cell_profile(training), stats)
    past = training.withColumn("is_scenario", F.lit(False))
    keyed = _row_key(past.unionByName(scen.withColumn("is_scenario", F.lit(True)), allowMissingColumns=True))
    shared = [c for c in training.columns if c in set(scen.columns)]
    rows = keyed.select(*shared, "is_scenario", "row_key")
    scored = model.score(fitted, rows).withColumnRenamed("prediction", "raw_prediction").drop("link_prediction")
    return model.calibrate(lake.materialize(scored), keep_unrounded=True)


def _dossier(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    if "dossier" not in lake.derived:
        t = trained(spark, root)
        lake.derived["dossier"] = scored_rows(lake, t.model, t.training, lake.cell_year_stats)
    return lake.derived["dossier"]


def calibrate_scores(spark: SparkSession, root: str) -> DataFrame:
    return _dossier(spark, root).select("H3_INDEX", "is_scenario", "raw_prediction", "RISCO_PREDITO_IA")


def _attribution(spark: SparkSession, root: str) -> DataFrame:
    t = trained(spark, root)
    sample = model.sample_rows(_dossier(spark, root), SAMPLE_DOSSIER, key=["row_key"])
    shap = model.explain(t.model, t.meta, sample, ["CIDADE", "BAIRRO"])
    return dossier.attribution_by_area(shap, t.meta["features"])


def attribution_by_area(spark: SparkSession, root: str) -> DataFrame:
    return _keep(spark, _attribution(spark, root), "attribution")


DOSSIER_COLUMNS = ["H3_INDEX", "CIDADE", "BAIRRO", "DATAOCORRENCIA", "SAZON_PERIODO", "FEAT_TIPO_DIA",
                   "FEAT_PERFIL_VITIMA", "FEAT_CONTEXTO_CRITICO", "LABEL_PESO_RISCO", "is_scenario",
                   "RISCO_PREDITO_IA"]


def dossier_table(d: DataFrame) -> DataFrame:
    """What is published: nothing in it leads back to the report that a row is from."""
    rest = [c for c in d.columns if c not in DOSSIER_COLUMNS and c not in ("raw_prediction", "_risk_unrounded", "row_key")]
    return d.select(*DOSSIER_COLUMNS, *rest)


def build_dossier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the dossier, the per-area attribution and the scoring audit; return the dossier."""
    out = out or work_folder(spark, "dossier")
    d = _dossier(spark, root)
    attr = _attribution(spark, root)
    lakeio.write_layer(dossier_table(d), f"{out}/dossier")
    lakeio.write_layer(attr, f"{out}/attribution")
    lakeio.write_records_json(dossier.score_summary(d, spark.read.parquet(f"{out}/attribution")),
                              f"{out}/audit_scoring")
    return spark.read.parquet(f"{out}/dossier")


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    summary = dossier.score_summary(_dossier(spark, root), _attribution(spark, root))
    return _keep(spark, summary, "audit_scoring", audit=True)


def serving_labels(spark: SparkSession, root: str) -> DataFrame:
    return dossier.serving_labels(_dossier(spark, root), FORECAST_YEAR).select(
        "H3_INDEX", "is_scenario", "STATUS_DADO", "SCORE_IMPACTO_PONDERADO", "IS_HIGH_SIGNAL", "NIVEL_ALERTA",
        "QUALIDADE_PREDICAO", "RUBRICA_CENARIO")


SERVING_DB = "riskmesh_serving"
VIEW_COLUMNS = ["DATA_FATO", "H3_INDEX", "CIDADE", "BAIRRO", "RISCO_PREDITO_IA", "LABEL_PESO_RISCO", "ANO",
                "NOME_MES_PT", "CAL_TIPO_DIA", "GEOMETRIA_PONTO", "STATUS_DADO", "SCORE_IMPACTO_PONDERADO",
                "IS_HIGH_SIGNAL", "NIVEL_ALERTA", "QUALIDADE_PREDICAO", "RUBRICA_CENARIO"]


def publish(spark: SparkSession, dossier_df: DataFrame, attribution: DataFrame, location: str,
            db: str = SERVING_DB, forecast_year: int = FORECAST_YEAR) -> DataFrame:
    """Truncate-and-load dossier and attribution, replace the calendar table and the serving view."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{location}'")
    dossier_df.write.mode("overwrite").saveAsTable(f"{db}.tb_dossie_eventos")
    attribution.write.mode("overwrite").saveAsTable(f"{db}.tb_dim_shap")
    temporal.calendar_dimension(spark).write.mode("overwrite").saveAsTable(f"{db}.tb_dim_calendario")
    d = spark.table(f"{db}.tb_dossie_eventos")
    a = spark.table(f"{db}.tb_dim_shap")
    c = spark.table(f"{db}.tb_dim_calendario")
    shap_cols = [x for x in a.columns if x.startswith("SHAP_")]
    rest = [x for x in d.columns if x not in ("DATAOCORRENCIA",) and x not in VIEW_COLUMNS]
    # A persistent view is stored as SQL text over the catalog tables.
    cols = ", ".join(f"`{x}`" for x in VIEW_COLUMNS + rest + shap_cols)
    spark.sql(f"CREATE OR REPLACE VIEW {db}.vw_dossie_master AS {_view_sql(db, forecast_year)}")
    return spark.sql(f"SELECT {cols} FROM {db}.vw_dossie_master")


def _view_sql(db: str, forecast_year: int) -> str:
    return f"""
SELECT d.* EXCEPT (DATAOCORRENCIA), d.DATAOCORRENCIA AS DATA_FATO, a.* EXCEPT (CIDADE, BAIRRO),
       c.ANO, c.NOME_MES_PT, c.CAL_TIPO_DIA,
       CASE WHEN d.LONGITUDE IS NOT NULL AND d.LATITUDE IS NOT NULL
            THEN named_struct('lon', d.LONGITUDE, 'lat', d.LATITUDE) END AS GEOMETRIA_PONTO,
       CASE WHEN year(d.DATAOCORRENCIA) >= {forecast_year} THEN 'PREVISÃO' ELSE 'HISTÓRICO REAL' END AS STATUS_DADO,
       round(d.RISCO_PREDITO_IA * d.RISCO_PREDITO_IA / 10.0, 2) AS SCORE_IMPACTO_PONDERADO,
       CASE WHEN d.RISCO_PREDITO_IA >= 5 THEN 1 ELSE 0 END AS IS_HIGH_SIGNAL,
       CASE WHEN d.RISCO_PREDITO_IA >= 7 THEN '1 - CRÍTICO' WHEN d.RISCO_PREDITO_IA >= 4 THEN '2 - ALTO'
            WHEN d.RISCO_PREDITO_IA >= 2 THEN '3 - MODERADO' ELSE '4 - BAIXO' END AS NIVEL_ALERTA,
       CASE WHEN year(d.DATAOCORRENCIA) >= {forecast_year} THEN 'N/A (Previsão)'
            WHEN abs(d.RISCO_PREDITO_IA - d.LABEL_PESO_RISCO) <= 1.5 THEN 'ALTA PRECISÃO'
            WHEN d.RISCO_PREDITO_IA - d.LABEL_PESO_RISCO > 1.5 THEN 'FALSO POSITIVO'
            ELSE 'FALSO NEGATIVO' END AS QUALIDADE_PREDICAO,
       upper(replace(d.FEAT_CONTEXTO_CRITICO, '_', ' ')) AS RUBRICA_CENARIO
FROM {db}.tb_dossie_eventos d
LEFT JOIN {db}.tb_dim_shap a ON d.CIDADE = a.CIDADE AND d.BAIRRO = a.BAIRRO
LEFT JOIN {db}.tb_dim_calendario c ON d.DATAOCORRENCIA = c.DATA_BASE
"""


def _published(spark: SparkSession, root: str) -> DataFrame:
    d = dossier_table(_dossier(spark, root))
    return publish(spark, d, _attribution(spark, root), work_folder(spark, "warehouse"))


def build_serving_view(spark: SparkSession, root: str) -> DataFrame:
    return _published(spark, root)


def publish_serving_tables(spark: SparkSession, root: str) -> DataFrame:
    _published(spark, root)
    objs = [("tb_dossie_eventos", "TABLE"), ("tb_dim_shap", "TABLE"), ("tb_dim_calendario", "TABLE"),
            ("vw_dossie_master", "VIEW")]
    rows = [(name, kind, spark.table(f"{SERVING_DB}.{name}").count()) for name, kind in objs]
    return spark.createDataFrame(rows, "object_name string, object_kind string, rows bigint")


# --- exposure: neighbouring cells, roads and sectors --------------------------------

def cell_contagion(spark: SparkSession, root: str) -> DataFrame:
    """The severity table that cells around weigh on; checked to have all its columns and no personal data."""
    lake = Lake.open(spark, root)
    table = exposure.cell_severity(lake.enriched, lake.cell_names, demography.state_sectors(lake.table("sector_shapes")))
    broken = check_contract_of(table, SEVERITY_COLUMNS).collect()
    if broken:
        raise ValueError(f"the severity table breaks its contract: {broken}")
    return table


def near_repeat(spark: SparkSession, root: str) -> DataFrame:
    return exposure.near_repeat(Lake.open(spark, root).incidents_checkpointed)


def road_risk(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return exposure.road_risk(demography.major_roads(lake.table("map_features")), lake.incidents_checkpointed)


LAKE_DB = "riskmesh_lake"


def register_table(spark: SparkSession, name: str, path: str) -> str:
    """Names a stored Parquet layer in the catalog; an earlier table of that name is forgotten, its files stay."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {LAKE_DB}")
    spark.sql(f"DROP TABLE IF EXISTS {LAKE_DB}.{name}")
    spark.sql(f"CREATE TABLE {LAKE_DB}.{name} USING parquet LOCATION '{path}'")
    if spark.sql(f"DESCRIBE {LAKE_DB}.{name}").filter("col_name = '# Partition Information'").count():
        spark.sql(f"MSCK REPAIR TABLE {LAKE_DB}.{name}")
    return f"{LAKE_DB}.{name}"


def sector_risk_of(spark: SparkSession, incidents: str, sectors: str) -> DataFrame:
    """Severity per 1,000 residents from two catalog tables, given by name and read anew each time."""
    for name in (incidents, sectors):
        spark.catalog.refreshTable(name)
    return exposure.sector_risk_rates(spark.table(incidents), demography.state_sectors(spark.table(sectors)))


def sector_risk_rates(spark: SparkSession, root: str) -> DataFrame:
    """Stores the incidents, names them and the sectors in the catalog, and relates both."""
    store = work_folder(spark, "incident_store")
    lakeio.write_layer(Lake.open(spark, root).incidents_checkpointed, store)
    return sector_risk_of(spark, register_table(spark, "incidents", store), register_table(spark, "sector_shapes", f"{root.rstrip('/')}/sector_shapes.parquet"))


# --- quality checks ----------------------------------------------------------------

PRIVACY_TERMS = ["NOME", "CPF", "RG", "VITIMA", "AUTOR", "TELEFONE", "ENDERECO", "LATITUDE", "LONGITUDE"]


def check_contract_of(df: DataFrame, required: list[str], terms: list[str] = PRIVACY_TERMS) -> DataFrame:
    """Violations of a table's column contract: missing required names, forbidden terms in names."""
    rows = [("MISSING", r, None) for r in required if r not in df.columns]
    rows += [("FORBIDDEN", c, t) for c in df.columns for t in terms if t in c.upper()]
    return df.sparkSession.createDataFrame(rows, "kind string, column_name string, term string")


# What a severity table must offer to the tools that read it.
SEVERITY_COLUMNS = ["H3_INDEX", "INDICE_GRAVIDADE", "ANO_REF", "CONTAGIO_PONDERADO", "PRESSAO_RISCO_LOCAL", "NM_MUN",
                    "PERIODO_DIA"]


def check_contract(spark: SparkSession, root: str) -> DataFrame:
    """How far the serving view is from a severity table without personal data."""
    return check_contract_of(build_serving_view(spark, root), SEVERITY_COLUMNS)


def check_invariants(spark: SparkSession, root: str) -> DataFrame:
    sev = features.cell_period_severity(Lake.open(spark, root).enriched)
    rules = {"NON_NEGATIVE": F.col("severity") >= 0, "AT_LEAST_COUNT": F.col("severity") >= F.col("incidents")}
    agg = sev.agg(F.count(F.lit(1)).alias("checked"),
                  *[F.count_if(~F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col("checked").alias("checked"), F.col(name).alias("violations"))
        for name in rules])))


def check_cell_ids(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    layers = [("build_incidents", lake.incidents), ("cell_names", lake.cell_names),
              ("cell_social", lake.cell_social), ("business_mix", lake.business_mix),
              ("cell_universe", lake.cell_universe), ("build_training_table", lake.training)]
    out = None
    for name, df in layers:
        c = F.col("H3_INDEX")
        part = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(c.isNull()).alias("nulls"),
                      F.count_if(c.isNotNull() & ~c.rlike(r"^[0-9a-f]{15}$")).alias("bad")).select(
            F.lit(name).alias("layer"), F.lit("H3_INDEX").alias("column_name"), "rows", "nulls", "bad")
        out = part if out is None else out.unionByName(part)
    return out


# --- demography, POIs and the map extract ------------------------------------------

def major_roads(spark: SparkSession, root: str) -> DataFrame:
    return demography.major_roads(Lake.open(spark, root).table("map_features"))


def sector_centroids(spark: SparkSession, root: str) -> DataFrame:
    return demography.sector_centroids(Lake.open(spark, root).table("sector_shapes"))


def sector_jobs(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return demography.sector_jobs(lake.table("sector_shapes"), lake.table("employment"))


def nearest_road_distance(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    pts = demography.sector_centroids(demography.state_sectors(lake.table("sector_shapes")))
    return demography.nearest_road_distance(pts.select("id_setor", "lon", "lat"),
                                            demography.major_roads(lake.table("map_features")))


def build_demography(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    lake = Lake.open(spark, root)
    out = out or work_folder(spark, "demography")
    lakeio.write_layer(demography.build_demography(lake.table("sector_shapes"), lake.table("employment"),
                                                   lake.table("map_features")), out)
    return spark.read.parquet(out)


def build_poi_mesh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    lake = Lake.open(spark, root)
    out = out or work_folder(spark, "poi_mesh")
    lakeio.write_layer(demography.build_poi_mesh(lake.table("pois")), out)
    return spark.read.parquet(out)


def clip_map_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    lake = Lake.open(spark, root)
    out = out or work_folder(spark, "map_clip")
    nodes, ways = demography.clip_map_extract(lake.table("map_nodes"), lake.table("map_ways"))
    lakeio.write_layer(nodes, f"{out}/nodes")
    lakeio.write_layer(ways, f"{out}/ways")
    return demography.clipped_elements(spark.read.parquet(f"{out}/nodes"), spark.read.parquet(f"{out}/ways"))


def profile_layer(spark: SparkSession, root: str) -> DataFrame:
    return demography.profile_layer(Lake.open(spark, root).table("map_features"))


def calendar_dimension(spark: SparkSession, start=dt.date(2020, 1, 1), end=dt.date(2030, 12, 31)) -> DataFrame:
    return temporal.calendar_dimension(spark, start, end)


# Reference SQL (DuckDB) for clean_sector_codes.
CLEAN_SECTOR_CODES_SQL = """
WITH raw AS (
  SELECT 'street_faces' AS source, CD_SETOR AS raw, count(*) AS rows
  FROM street_faces WHERE CD_SETOR IS NOT NULL GROUP BY CD_SETOR
  UNION ALL
  SELECT 'census_rows' AS source, CD_SETOR AS raw, count(*) AS rows
  FROM census_rows WHERE CD_SETOR IS NOT NULL GROUP BY CD_SETOR),
c AS (SELECT source, raw, rows,
             substr(regexp_replace(regexp_replace(raw, '\\.0$', ''), '[^0-9]', '', 'g'), 1, 15) AS clean
      FROM raw)
SELECT source, raw, clean, regexp_full_match(clean, '[0-9]{15}') AS valid, rows FROM c
"""
