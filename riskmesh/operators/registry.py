"""Business registry: active establishments, postcode geocoding and per-cell business mix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmesh.functions import geo, risk

STATE = "SP"
ACTIVE_STATUS = "02"
STATUS_CHANGED_SINCE = dt.date(2022, 1, 1)


def active_businesses(establishments: DataFrame, state: str = STATE) -> DataFrame:
    """Establishments of the state (exact text) that are active or changed status since 2022, with an activity code."""
    cond = (
        (F.col("sigla_uf") == state)
        & F.col("cnae_fiscal_principal").isNotNull()
        & ((F.col("situacao_cadastral") == ACTIVE_STATUS)
           | (F.col("data_situacao_cadastral") >= F.lit(STATUS_CHANGED_SINCE)))
    )
    return establishments.filter(F.coalesce(cond, F.lit(False)))


def geocode_by_postcode(establishments: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Inner join on the exact postcode text; postcodes without a centroid drop their rows.

    Postcodes are unique, so the join never multiplies rows; a hot postcode only
    repeats its point, and the postcode table is small enough to broadcast.
    """
    pc = postcodes.filter(F.col("centroide").isNotNull()).select(
        "cep", F.col("centroide.lat").cast("double").alias("lat"), F.col("centroide.lon").cast("double").alias("lon"))
    return establishments.join(pc, "cep", "inner")


def registry_rows(establishments: DataFrame, postcodes: DataFrame) -> DataFrame:
    """Active, geocoded establishments with the columns the registry export carries (raw id kept)."""
    geo_rows = geocode_by_postcode(active_businesses(establishments), postcodes)
    return geo_rows.select(
        "cnpj", "cnae_fiscal_principal",
        F.col("data_inicio_atividade").cast("date").alias("data_inicio_atividade"),
        F.col("data_situacao_cadastral").cast("date").alias("data_situacao_cadastral"),
        "situacao_cadastral", "identificador_matriz_filial", "cep", "lat", "lon",
    )


def pseudonymized_registry(rows: DataFrame, pepper: str, salt: str) -> DataFrame:
    """Registry export: the raw id replaced by its keyed hash."""
    return rows.select(
        risk.business_hash(F.col("cnpj"), pepper, salt).alias("id_protegido"),
        *[c for c in rows.columns if c != "cnpj"],
    )


def business_mix_long(registry: DataFrame, names: DataFrame) -> DataFrame:
    """Per (cell, activity division): business count, with the cell's mesh names."""
    counts = registry.filter(F.col("lat").isNotNull()).select(
        geo.hex_cell(F.col("lon"), F.col("lat")).alias("H3_INDEX"),
        F.substring("cnae_fiscal_principal", 1, 2).alias("division"),
    ).groupBy("H3_INDEX", "division").agg(F.count(F.lit(1)).alias("count"))
    return counts.join(names.select("H3_INDEX", "CIDADE", "BAIRRO"), "H3_INDEX", "left")


def business_mix_wide(mix: DataFrame) -> DataFrame:
    """One INFRA_DIV_<nn> column per division present, 0 where absent.

    The division list is at most the hundred two-digit codes, so collecting it
    to name the pivot columns is bounded.
    """
    divisions = sorted(r[0] for r in mix.select("division").distinct().collect() if r[0] is not None)
    wide = mix.groupBy("H3_INDEX", "CIDADE", "BAIRRO").pivot("division", divisions).agg(F.sum("count"))
    return wide.select(
        "H3_INDEX", "CIDADE", "BAIRRO",
        *[F.coalesce(F.col(f"`{d}`"), F.lit(0)).cast("bigint").alias(f"INFRA_DIV_{d}") for d in divisions],
    )


def cell_macros(mix: DataFrame) -> DataFrame:
    """Per cell: macro business sums over the divisions of each macro (absent divisions count 0)."""
    return mix.groupBy("H3_INDEX").agg(*[
        F.coalesce(F.sum(F.when(F.col("division").isin(divs), F.col("count"))), F.lit(0)).cast("bigint").alias(macro)
        for macro, divs in risk.MACRO_DIVISIONS.items()
    ])


def cell_universe(mix: DataFrame, social: DataFrame, names: DataFrame) -> DataFrame:
    """Full outer join of business macros and social features per cell; numeric nulls become 0.

    The city name comes from the mesh naming of the cell, null outside the mesh.
    """
    macros = cell_macros(mix)
    both = macros.join(social, "H3_INDEX", "full")
    return both.join(names.select("H3_INDEX", "CIDADE"), "H3_INDEX", "left").select(
        "H3_INDEX", "CIDADE",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
          for c in ("MICRO_POPULACAO_FACES", "CENSO_MEDIA_V0001", "CENSO_MEDIA_V0002")],
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in risk.MACRO_DIVISIONS],
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating what
# active_businesses and geocode_by_postcode return; tests compare the jobs with it.
ACTIVE_BUSINESSES_SQL = """
SELECT cnpj, cnae_fiscal_principal, situacao_cadastral, identificador_matriz_filial, cep, sigla_uf,
       data_inicio_atividade, data_situacao_cadastral
FROM establishments
WHERE sigla_uf = 'SP' AND cnae_fiscal_principal IS NOT NULL
  AND (situacao_cadastral = '02' OR data_situacao_cadastral >= DATE '2022-01-01')
"""

GEOCODE_BY_POSTCODE_SQL = """
SELECT e.cnpj, e.cep, CAST(p.centroide.lat AS DOUBLE) AS lat, CAST(p.centroide.lon AS DOUBLE) AS lon
FROM establishments e JOIN postcodes p ON e.cep = p.cep
WHERE p.centroide IS NOT NULL
"""
