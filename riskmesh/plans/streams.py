"""Stream jobs over a folder of landed tables: ingestion and the aggregates kept current from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmesh.plans.lake import Lake
from riskmesh.session import work_folder
from riskmesh.streaming import aggregates
from riskmesh.streaming.ingest import IncidentIngest, report_cell_stream

INGEST_COLUMNS = ["workbook", "sheet", "row_no", "ANO_ARQUIVO", "H3_INDEX", "DATAOCORRENCIA", "SAZON_PERIODO",
                  "match_tier"]


def ingest(spark: SparkSession, root: str, out: str, glob: str = "report_cells*.parquet",
           max_files_per_trigger: int | None = None, landing: str | None = None) -> IncidentIngest:
    """Run the ingestion stream until it has caught up with the files landed so far.

    The mesh tables come from ``root``; workbook rows land in ``landing``
    (``root`` itself when not given).
    """
    lake = Lake.open(spark, root)
    job = IncidentIngest(spark, out, *lake.lookups, lake.pepper)
    job.start(report_cell_stream(spark, landing or root, glob, max_files_per_trigger)).awaitTermination()
    return job


def stream_incident_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    job = ingest(spark, root, out or work_folder(spark, "stream_ingest"))
    return spark.read.parquet(job.store).select(*INGEST_COLUMNS)


def stream_cell_year_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or work_folder(spark, "stream_stats")
    job = ingest(spark, root, out)
    target = f"{out}/cell_year_stats"
    aggregates.cell_year_stats_stream(spark, job.store, target, f"{out}/_checkpoint_stats").awaitTermination()
    return spark.read.parquet(target)


def stream_geocode_funnel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or work_folder(spark, "stream_funnel")
    job = ingest(spark, root, out)
    target = f"{out}/geocode_funnel"
    aggregates.geocode_funnel_stream(spark, job.store, job.quarantine, target,
                                     f"{out}/_checkpoint_funnel").awaitTermination()
    rescued = F.col("exato") + F.col("prefixo") + F.col("bairro")
    return spark.read.parquet(target).select(
        "ANO_ARQUIVO", "raw", "gps", "exato", "prefixo", "bairro", rescued.alias("rescued"),
        (F.col("gps") + rescued).alias("kept"))
