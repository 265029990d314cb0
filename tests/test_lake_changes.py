"""What happens when inputs change, years are rerun or files are damaged."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from riskmesh.plans import jobs
from riskmesh.plans.lake import Lake
from riskmesh.sources import lakeio

POINT = "struct<lon:double,lat:double>"


@pytest.fixture
def raw(sf001, tmp_path):
    for name in ("report_cells", "street_faces", "census_rows", "neighbourhoods"):
        shutil.copyfile(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_appended_rows_are_seen_in_the_same_session(spark, raw, tmp_path):
    before = jobs.report_rows(spark, raw).count()
    more = tmp_path / "more"
    spark.read.parquet(f"{raw}/report_cells.parquet").withColumn("workbook", F.regexp_replace("workbook", "20", "30")).coalesce(1).write.parquet(str(more))
    both = spark.read.parquet(f"{raw}/report_cells.parquet", str(more)).coalesce(1).toArrow()
    import pyarrow.parquet as pq
    pq.write_table(both, f"{raw}/report_cells.parquet")
    assert before > 0 and jobs.report_rows(spark, raw).count() == 2 * before


def test_rerun_replaces_only_the_chosen_years(spark, raw, tmp_path):
    store = str(tmp_path / "store")
    jobs.build_incidents(spark, raw, store)
    count = lambda name: {r[0]: r[1] for r in spark.read.parquet(f"{store}/{name}").groupBy("ANO_ARQUIVO").count().collect()}
    files = lambda name, year: sorted(os.listdir(f"{store}/{name}/ANO_ARQUIVO={year}"))
    before, kept = (count("incidents"), count("quarantine")), {n: files(n, 2023) for n in ("incidents", "quarantine", "audit_funnel")}
    got = {r.ANO_ARQUIVO: r.rows for r in jobs.rerun_incident_year(spark, raw, [2024, 2031], store).collect()}
    assert got == {**before[0], 2031: 0}
    assert (count("incidents"), count("quarantine")) == before
    assert {n: files(n, 2023) for n in kept} == kept
    assert files("incidents", 2024) and spark.read.json(f"{store}/audit_funnel").filter("ANO_ARQUIVO = 2031").first().raw == 0


def test_catalog_tables_are_read_anew(spark, tmp_path):
    square = lambda x: [[(x, 0.0), (x + 1, 0.0), (x + 1, 1.0), (x, 1.0)]]
    sector = lambda i: (str(i), "35", 100, square(float(i)))
    shapes, incidents = str(tmp_path / "shapes"), str(tmp_path / "incidents")
    sectors = lambda *ids: spark.createDataFrame([sector(i) for i in ids], f"id_setor string, id_uf string, pessoas long, geometria array<array<{POINT}>>").write.mode("append").parquet(shapes)
    happened = lambda x: spark.createDataFrame([(x, 0.5, "FURTO", 2024)], "LONGITUDE double, LATITUDE double, RUBRICA string, ANO_ARQUIVO int").write.mode("append").partitionBy("ANO_ARQUIVO").parquet(incidents)
    sectors(1), happened(1.5)
    names = jobs.register_table(spark, "test_incidents", incidents), jobs.register_table(spark, "test_shapes", shapes)
    rates = lambda: {r.id_setor: (r.incidents, r.severity_per_1000) for r in jobs.sector_risk_of(spark, *names).collect()}
    assert rates() == {"1": (1, 20.0), None: (0, None)}
    happened(1.2), happened(2.5)
    assert rates() == {"1": (2, 40.0), None: (1, None)}
    sectors(2)
    assert rates() == {"1": (2, 40.0), "2": (1, 20.0), None: (0, None)}


def test_compaction_makes_files_alike(spark, tmp_path):
    source, target = str(tmp_path / "small"), str(tmp_path / "large")
    # Made-up files, one of them ten times as large as the others.
    for k in range(30):
        spark.range(k * 10_000, k * 10_000 + (10_000 if k == 7 else 1_000)).selectExpr("id", "uuid() AS text").coalesce(1).write.mode("append").parquet(source)
    before = sorted(os.listdir(source))
    total = sum(os.path.getsize(f"{source}/{f}") for f in before)
    merged = lakeio.compact_files(spark, source, target, file_bytes=total // 4 + 1)
    sizes = [os.path.getsize(f"{target}/{f}") for f in os.listdir(target) if f.startswith("part-")]
    assert len(sizes) == 4 and max(sizes) < 1.2 * min(sizes) and sorted(os.listdir(source)) == before
    assert merged.exceptAll(spark.read.parquet(source)).isEmpty() and merged.count() == 39_000


def test_files_with_damaged_pages_are_listed_and_left_out(spark, tmp_path):
    folder = str(tmp_path / "layer")
    for k in range(2):
        spark.range(k * 50_000, (k + 1) * 50_000).selectExpr("id", "uuid() AS text").coalesce(1).write.option("compression", "gzip").parquet(f"{folder}/{k}")
    damaged = next(f"{folder}/1/{f}" for f in os.listdir(f"{folder}/1") if f.startswith("part-"))
    with open(damaged, "r+b") as f:
        f.seek(os.path.getsize(damaged) // 2)
        # Deliberately corrupted for the test.
        f.write(b"\xff" * 5000)
    os.remove(f"{folder}/1/.{os.path.basename(damaged)}.crc")
    rows, skipped = lakeio.read_drifting_layer(spark, folder, spark.read.parquet(f"{folder}/0").schema)
    assert rows.count() == 50_000 and [os.path.basename(f) for f in skipped] == [os.path.basename(damaged)]


def test_published_dossier_has_no_report_key(spark):
    row = spark.createDataFrame([("ocorrencias_2025.xlsx|A|10",)], "row_key string")
    scored = row.withColumns({c: F.lit(None).cast("string") for c in [*jobs.DOSSIER_COLUMNS, "raw_prediction", "_risk_unrounded"]})
    assert jobs.dossier_table(scored).columns == jobs.DOSSIER_COLUMNS


def test_approximate_coverage_is_exact_for_small_counts(spark, sf001):
    got, faces = jobs.approx_mesh_coverage(spark, sf001).first(), Lake.open(spark, sf001).faces_named
    assert got.cities == faces.select("CIDADE").distinct().count()
    assert got.streets == faces.select("CIDADE", "BAIRRO", "RUA_LABEL").distinct().count()
    assert got.cells == faces.filter("H3_INDEX IS NOT NULL").select("H3_INDEX").distinct().count()


def test_stored_layers_are_read_by_column(spark, sf001):
    layer = Lake(spark, sf001).materialize(spark.range(10).selectExpr("id", "repeat('x', 1000) AS other"))
    plan = layer.select("id")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint>" in plan and layer.count() == 10
