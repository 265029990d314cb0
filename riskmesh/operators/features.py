"""Gold layer: incident features, prior-year cell statistics and the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmesh.functions import risk, temporal, text

KEY = ["workbook", "sheet", "row_no"]


def refine_period(incidents: DataFrame) -> DataFrame:
    """Add hour_int (digit-padded hour) and let a valid hour override the silver period."""
    hour = temporal.padded_hour(F.col("HORAOCORRENCIA"))
    return incidents.withColumn("hour_int", hour).withColumn(
        "SAZON_PERIODO", temporal.refine_period(F.col("hour_int"), F.col("SAZON_PERIODO")))


def offence_features(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "FEAT_PERFIL_VITIMA": risk.victim_profile(F.col("RUBRICA")),
        "LABEL_PESO_RISCO": risk.severity_weight(F.col("RUBRICA")),
    }).withColumn("FEAT_CONTEXTO_CRITICO", risk.feature_cross(F.col("SAZON_PERIODO"), F.col("FEAT_PERFIL_VITIMA")))


def enriched_incidents(incidents: DataFrame) -> DataFrame:
    """Incidents with refined period, calendar columns, victim profile, label and context."""
    return offence_features(temporal.calendar_columns(refine_period(incidents)))


def cell_year_stats(enriched: DataFrame) -> DataFrame:
    """Per (cell, occurrence year): incident count and mean severity label (null year is its own group)."""
    return enriched.groupBy("H3_INDEX", "ANO_OCORRENCIA").agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("LABEL_PESO_RISCO").alias("mean_label"))


def with_prior_year(enriched: DataFrame, stats: DataFrame) -> DataFrame:
    """Attach the cell's statistics for exactly the previous year (a join, so gap years give null)."""
    prev = stats.filter(F.col("ANO_OCORRENCIA").isNotNull()).select(
        "H3_INDEX", (F.col("ANO_OCORRENCIA") + 1).alias("ANO_OCORRENCIA"),
        F.col("incidents").alias("FS_VOL_CRIMES_ANO_ANT"),
        F.col("mean_label").alias("FS_RISCO_MEDIO_ANO_ANT"),
    )
    return enriched.join(prev, ["H3_INDEX", "ANO_OCORRENCIA"], "left")


def prior_year_features(enriched: DataFrame) -> DataFrame:
    return with_prior_year(enriched, cell_year_stats(enriched)).select(
        *KEY, "H3_INDEX", "ANO_OCORRENCIA", "FS_VOL_CRIMES_ANO_ANT", "FS_RISCO_MEDIO_ANO_ANT")


def cell_period_severity(enriched: DataFrame) -> DataFrame:
    """Per (cell, year, period): incidents and severity, plus the cell's previous-year statistics."""
    stats = cell_year_stats(enriched)
    cur = enriched.filter(F.col("ANO_OCORRENCIA").isNotNull()).groupBy(
        "H3_INDEX", "ANO_OCORRENCIA", "SAZON_PERIODO"
    ).agg(F.count(F.lit(1)).alias("incidents"), F.sum("LABEL_PESO_RISCO").alias("severity"))
    prev = stats.filter(F.col("ANO_OCORRENCIA").isNotNull()).select(
        "H3_INDEX", (F.col("ANO_OCORRENCIA") + 1).alias("ANO_OCORRENCIA"),
        F.col("incidents").alias("prev_incidents"), F.col("mean_label").alias("prev_mean_label"))
    return cur.join(prev, ["H3_INDEX", "ANO_OCORRENCIA"], "left").select(
        "H3_INDEX", "ANO_OCORRENCIA", "SAZON_PERIODO", "incidents", "severity",
        (F.col("severity") / F.col("incidents")).alias("mean_severity"),
        "prev_incidents", "prev_mean_label",
    )


TRAINING_COLUMNS = [
    "workbook", "sheet", "row_no", "H3_INDEX", "DATAOCORRENCIA", "CIDADE", "BAIRRO", "SAZON_PERIODO",
    "FEAT_DIA_SEMANA", "FEAT_MES", "FEAT_TIPO_DIA", "FEAT_PERFIL_VITIMA", "FEAT_CONTEXTO_CRITICO",
    "LABEL_PESO_RISCO", "FS_VOL_CRIMES_ANO_ANT", "FS_RISCO_MEDIO_ANO_ANT", "MICRO_POPULACAO_FACES",
    "CENSO_MEDIA_V0001", "CENSO_MEDIA_V0002", "MACRO_FINANCEIRO", "MACRO_LAZER_NOTURNO", "MACRO_VAREJO",
    "LATITUDE", "LONGITUDE",
]


def training_table(incidents: DataFrame, universe: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """One row per trusted incident with calendar, period, offence, prior-year and cell features.

    Prior-year features come from ``stats``, by default those of the incidents themselves. Cell ids are
    never cleaned; names are gold-cleaned, so those of cells outside the mesh are unknown, not null.
    """
    enriched = enriched_incidents(incidents)
    lagged = with_prior_year(enriched, cell_year_stats(enriched) if stats is None else stats)
    joined = lagged.join(universe, "H3_INDEX", "left")
    return joined.select(
        *[
            text.clean_gold(F.col(c)).alias(c) if c in ("CIDADE", "BAIRRO") else F.col(c)
            for c in TRAINING_COLUMNS
        ]
    )


def label_distribution(training: DataFrame) -> DataFrame:
    return training.groupBy("LABEL_PESO_RISCO").agg(F.count(F.lit(1)).alias("rows")).orderBy("LABEL_PESO_RISCO")


def hotspot_cells(training: DataFrame, k: int = 10) -> DataFrame:
    """Per (city, year): the k cells with the highest summed severity (then incidents, then cell id).

    Severity is first summed per (city, year, cell), so the ranking window only
    sees one row per cell; a city with one third of all incidents still has just
    one row per cell there.
    """
    per_cell = training.filter(F.col("DATAOCORRENCIA").isNotNull()).groupBy(
        "CIDADE", F.year("DATAOCORRENCIA").alias("ANO"), "H3_INDEX"
    ).agg(F.sum("LABEL_PESO_RISCO").alias("severity"), F.count(F.lit(1)).alias("incidents"))
    w = Window.partitionBy("CIDADE", "ANO").orderBy(
        F.desc("severity"), F.desc("incidents"), F.asc("H3_INDEX"))
    return per_cell.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "CIDADE", "ANO", F.col("rank").cast("int").alias("rank"), "H3_INDEX", "severity", "incidents")
