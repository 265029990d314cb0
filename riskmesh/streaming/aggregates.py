"""Continuously maintained aggregates over the ingested incident store.

Both read the store's files as a stream and keep a stateful aggregation with no
watermark: late reports can reach any occurrence year, so no group is ever
closed. Groups are bounded by cells x years (or workbook years), so the state
stays small however many rows flow through; each micro-batch rewrites the
result table from the complete state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskmesh.operators import features
from riskmesh.sources import workbooks

INCIDENT_SCHEMA = (
    "workbook string, sheet string, row_no int, NUM_BO string, MUNICIPIO string, BAIRRO string, "
    "LOGRADOURO string, DATAOCORRENCIA date, HORAOCORRENCIA string, RUBRICA string, LATITUDE double, "
    "LONGITUDE double, DESCR_TIPOLOCAL string, H3_INDEX string, SAZON_PERIODO string, match_tier string"
)
QUARANTINE_SCHEMA = (
    "workbook string, sheet string, row_no int, reason string, MUNICIPIO string, BAIRRO string, LOGRADOURO string"
)


def _files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def _overwrite(target: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)
    return sink


def _start(agg: DataFrame, target: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = agg.writeStream.outputMode("complete").foreachBatch(_overwrite(target)).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def cell_year_stats_stream(spark: SparkSession, store: str, target: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Per (cell, occurrence year): incidents and mean severity label."""
    enriched = features.enriched_incidents(_files(spark, store, INCIDENT_SCHEMA))
    agg = enriched.groupBy("H3_INDEX", "ANO_OCORRENCIA").agg(
        F.count(F.lit(1)).alias("incidents"), F.avg("LABEL_PESO_RISCO").alias("mean_label"))
    return _start(agg, target, checkpoint, available_now)


def geocode_funnel_stream(spark: SparkSession, store: str, quarantine: str, target: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Per workbook year: raw, GPS, per-tier rescued and kept rows."""
    located = _files(spark, store, INCIDENT_SCHEMA).select("workbook", "match_tier")
    unplaced = _files(spark, quarantine, QUARANTINE_SCHEMA).select(
        "workbook", F.lit(None).cast("string").alias("match_tier"))
    tier = F.col("match_tier")
    agg = located.unionByName(unplaced).groupBy(
        workbooks.workbook_year(F.col("workbook")).alias("ANO_ARQUIVO")
    ).agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(tier == "GPS").alias("gps"),
        F.count_if(tier == "EXATO").alias("exato"),
        F.count_if(tier == "PREFIXO").alias("prefixo"),
        F.count_if(tier == "BAIRRO").alias("bairro"),
    )
    return _start(agg, target, checkpoint, available_now)
