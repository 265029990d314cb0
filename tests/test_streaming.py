import os

from pyspark.sql import functions as F

from riskmesh.plans import jobs, streams
from riskmesh.streaming import ingest
from riskmesh.streaming.ingest import CELLS_SCHEMA, report_cell_stream


def test_tables_of_several_files_are_streamed_like_single_files(spark, tmp_path):
    rows = [("ocorrencias_2024.xlsx", "S1", i, [str(i)]) for i in range(6)]
    made = spark.createDataFrame(rows, CELLS_SCHEMA)
    made.filter("row_no < 4").repartition(2).write.parquet(str(tmp_path / "report_cells.parquet"))
    made.filter("row_no >= 4").coalesce(1).write.parquet(str(tmp_path / "tmp"))
    single = next((tmp_path / "tmp").glob("*.parquet"))
    single.rename(tmp_path / "report_cells_late.parquet")
    read = report_cell_stream(spark, str(tmp_path)).writeStream.option("checkpointLocation", str(tmp_path / "seen"))
    read.trigger(availableNow=True).format("parquet").start(str(tmp_path / "out")).awaitTermination()
    assert sorted(r.row_no for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [0, 1, 2, 3, 4, 5]


def test_ingest_survives_restart_and_out_of_order_rows(spark, sf001, tmp_path):
    cells = spark.read.parquet(os.path.join(sf001, "report_cells.parquet"))
    landing = str(tmp_path / "landing")
    out = str(tmp_path / "out")
    # Land the rows in four files, header rows last, so data rows arrive before their headers.
    bucket = F.when(F.col("row_no") <= 2, F.lit(3)).otherwise(F.abs(F.hash("workbook", "sheet", "row_no")) % 3)
    parts = [cells.filter(bucket == b) for b in range(4)]
    for i in (0, 1):
        parts[i].coalesce(1).write.parquet(f"{landing}/tmp{i}")
        src = [f for f in os.listdir(f"{landing}/tmp{i}") if f.endswith(".parquet")][0]
        os.rename(f"{landing}/tmp{i}/{src}", f"{landing}/report_cells_{i}.parquet")
    first = streams.ingest(spark, sf001, out, max_files_per_trigger=1, landing=landing)
    written = [f for _, _, fs in os.walk(first.store) for f in fs if f.endswith(".parquet")]
    assert written == []  # no header has arrived yet, so nothing can be released
    for i in (2, 3):
        parts[i].coalesce(1).write.parquet(f"{landing}/tmp{i}")
        src = [f for f in os.listdir(f"{landing}/tmp{i}") if f.endswith(".parquet")][0]
        os.rename(f"{landing}/tmp{i}/{src}", f"{landing}/report_cells_{i}.parquet")
    # A restart over the same output folder resumes from the stream checkpoint.
    again = streams.ingest(spark, sf001, out, max_files_per_trigger=1, landing=landing)
    got = spark.read.parquet(again.store).select(*streams.INGEST_COLUMNS)
    expect = jobs.build_incidents(spark, sf001).select(*streams.INGEST_COLUMNS)
    assert got.count() == expect.count()
    assert got.exceptAll(expect).count() == 0 and expect.exceptAll(got).count() == 0


def test_rows_of_a_long_sheet_do_not_meet_in_one_task(spark, tmp_path, monkeypatch):
    # Made-up sheet and empty lookups.
    rows = [("o_2024.xlsx", "S", 0, ["NUM_BO", "LATITUDE", "LONGITUDE"])] + [("o_2024.xlsx", "S", i, [str(i), "-23.5", "-46.6"]) for i in range(1, 9)]
    lookups = [spark.createDataFrame([], ", ".join(f"{c} string" for c in (*keys, "cell")))
               for keys in (("city_key", "hood_key", "street_key"), ("city_key", "prefix"), ("city_key", "hood_key"))]
    plans, geocode = [], ingest.incidents.geocode

    def spy(df, *tables):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return geocode(df, *tables)

    monkeypatch.setattr(ingest.incidents, "geocode", spy)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        job = ingest.IncidentIngest(spark, str(tmp_path / "out"), *lookups, "made-up pepper")
        job.process(spark.createDataFrame(rows, CELLS_SCHEMA), 0)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert spark.read.parquet(job.store).count() == 8
    assert "BroadcastHashJoin" in plans[0] and "hashpartitioning" not in plans[0]
