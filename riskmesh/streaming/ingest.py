"""Streaming ingestion of workbook rows into the trusted incident store.

Rows land as Parquet files of ``workbook, sheet, row_no, cells``. Each
micro-batch is staged under a folder named by its batch id (so a replayed batch
overwrites itself), then only the sheets it touched are re-examined: a sheet's
rows are released once its header is decided, which needs every row before the
header to have arrived. Released rows that were not written by an earlier batch
are geocoded against the gazetteer lookups (fixed for the run) and appended to
the store, partitioned by workbook year and batch id. A restart resumes from the
stream checkpoint; a batch that failed half-way is replayed onto its own
partitions, so no row is lost or written twice, whatever order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskmesh.operators import incidents
from riskmesh.sources import lakeio, workbooks

KEY = ["workbook", "sheet", "row_no"]
CELLS_SCHEMA = "workbook string, sheet string, row_no int, cells array<string>"


class IncidentIngest:
    """State and outputs of one ingestion stream rooted at ``out``."""

    def __init__(self, spark: SparkSession, out: str, streets: DataFrame, prefixes: DataFrame,
                 hoods: DataFrame, pepper: str):
        self.spark = spark
        self.out = out.rstrip("/")
        self.stage = f"{self.out}/stage"
        self.store = f"{self.out}/incidents"
        self.quarantine = f"{self.out}/quarantine"
        self.checkpoint = f"{self.out}/_checkpoint"
        self.lookups = (streets, prefixes, hoods)
        self.pepper = pepper

    def _written_keys(self, batch_id: int) -> DataFrame | None:
        parts = []
        for path in (self.store, self.quarantine):
            if lakeio.list_data_files(self.spark, path):
                parts.append(self.spark.read.parquet(path).filter(F.col("batch_id") < batch_id).select(*KEY))
        if not parts:
            return None
        return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = self.spark
        batch.write.mode("overwrite").parquet(f"{self.stage}/batch_id={batch_id}")
        # One row a sheet: rows stay where they are, as all those of a long sheet would meet in one task.
        touched = lakeio.small_side(batch.select("workbook", "sheet").distinct().checkpoint())
        staged = spark.read.parquet(self.stage).filter(F.col("batch_id") <= batch_id).drop("batch_id")
        cells = staged.join(touched, ["workbook", "sheet"], "left_semi")
        headers = workbooks.sheet_headers(cells, require_complete=True)
        rows = workbooks.report_rows(cells, lakeio.small_side(workbooks.sheet_mappings(headers).checkpoint()))
        done = self._written_keys(batch_id)
        if done is not None:
            rows = rows.join(done, KEY, "left_anti")
        geocoded = incidents.geocode(rows, *self.lookups).checkpoint()
        tagged = F.lit(batch_id).alias("batch_id")
        located = incidents.trusted_incidents(geocoded, self.pepper).select("*", tagged)
        lakeio.write_layer(located, self.store, partition_by=["ANO_ARQUIVO", "batch_id"])
        unplaced = incidents.unmatched_reports(geocoded).withColumn(
            "ANO_ARQUIVO", workbooks.workbook_year(F.col("workbook"))).select("*", tagged)
        lakeio.write_layer(unplaced, self.quarantine, partition_by=["ANO_ARQUIVO", "batch_id"])

    def start(self, source: DataFrame, available_now: bool = True) -> StreamingQuery:
        w = source.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
        return w.start()


def report_cell_stream(spark: SparkSession, folder: str, glob: str = "report_cells*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Workbook rows landing in ``folder`` as Parquet files, or as folders of such files, whose names fit ``glob``."""
    r = spark.readStream.schema(CELLS_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(f"{folder.rstrip('/')}/{glob}")
