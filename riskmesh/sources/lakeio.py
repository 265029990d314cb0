"""Lake sources and sinks: layer writes, drifting-schema reads, export-if-absent, compaction."""

from __future__ import annotations

import hashlib
import json
from urllib.parse import unquote, urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskmesh.session import work_folder

# A hundred files of 4 MB make one.
COMPACT_BYTES = 400_000_000

# Largest lookup (rows) that is broadcast to every task; a lookup row is a few short
# strings, so this bound keeps a broadcast well under 100 MB. Bigger lookups shuffle.
BROADCAST_MAX_ROWS = 500_000


def small_side(df: DataFrame) -> DataFrame:
    """Broadcast a materialised lookup when its counted size is under the bound, else leave it to the planner."""
    return F.broadcast(df) if df.count() <= BROADCAST_MAX_ROWS else df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_data_files(spark: SparkSession, folder: str) -> list[str]:
    """Data files under a folder, recursively (names starting with '_' or '.' are metadata)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith(("_", ".")):
            out.append(st.getPath().toString())
    return sorted(out)


def input_version(spark: SparkSession, folder: str) -> str:
    """A digest of the paths, sizes and times of all data files under a folder."""
    fs, p = _fs(spark, folder)
    it, files = fs.listFiles(p, True), []
    while it.hasNext():
        st = it.next()
        if not st.getPath().getName().startswith(("_", ".")):
            files.append(f"{st.getPath()} {st.getLen()} {st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()


def write_layer(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> str:
    """zstd Parquet; with partitions, an overwrite replaces only the partitions present in ``df``."""
    w = df.write.mode(mode).option("compression", "zstd")
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.parquet(path)
    return path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back: its lineage ends there.

    Later steps read only the columns they need, which a checkpoint of whole rows doesn't allow.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write_layer(df, work_folder(df.sparkSession, "stored")))


def write_json(spark: SparkSession, record: dict, path: str) -> str:
    """A small audit record as one JSON document."""
    spark.createDataFrame([(json.dumps(record, default=str, ensure_ascii=False),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(path)
    return path


def write_records_json(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """A small table of audit records; with partitions, only those present in ``df`` are replaced."""
    w = df.coalesce(1).write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.json(path)
    return path


def damaged_files(df: DataFrame, rows: DataFrame) -> list[str]:
    """Files of which fewer rows can be read than their footers promise.

    ``rows`` is the same scan with unreadable pages ignored. Without columns a scan only reads footers.
    """
    promised = df.groupBy("_metadata.file_path").agg(F.count("*").alias("promised"))
    whole = F.xxhash64(*[F.col(c) for c in df.columns])
    read = rows.select(F.col("_metadata.file_path").alias("file_path"), whole.alias("row")).groupBy("file_path").agg(
        F.count("*").alias("read"), F.bit_xor("row").alias("digest"))
    # Asking for the digest makes Spark read the pages; it would count from the footers alone.
    short = promised.join(read, "file_path", "left").filter("promised > 0 AND (promised > coalesce(read, 0) OR digest IS NULL)")
    return [r.file_path for r in short.select("file_path").collect()]


def read_drifting_layer(spark: SparkSession, folder: str, schema: T.StructType) -> tuple[DataFrame, list[str]]:
    """Union every readable Parquet file under ``folder``, aligned by column name.

    Files are grouped by their own schema; each group is read in one scan and
    cast to ``schema`` (columns a file lacks are null). Files with an unreadable
    footer or damaged pages are left out whole and returned in the second
    element; any other error, such as a store that doesn't answer, is raised.
    """
    groups: dict[str, list[str]] = {}
    skipped = []
    for f in list_data_files(spark, folder):
        try:
            sch = spark.read.parquet(f).schema
        except (PySparkException, Py4JJavaError) as e:
            if "FOOTER" not in str(e) and "not a Parquet file" not in str(e):
                raise
            skipped.append(f)
            continue
        groups.setdefault(sch.json(), []).append(f)
    parts = []
    for sch_json, files in groups.items():
        reader = spark.read.schema(T.StructType.fromJson(json.loads(sch_json)))
        damaged = {unquote(urlparse(f).path) for f in damaged_files(
            reader.parquet(*files), spark.read.schema(reader.parquet(*files).schema).option("ignoreCorruptFiles", "true").parquet(*files))}
        skipped += [f for f in files if unquote(urlparse(f).path) in damaged]
        files = [f for f in files if unquote(urlparse(f).path) not in damaged]
        if not files:
            continue
        df = reader.parquet(*files)
        cols = []
        for field in schema.fields:
            if field.name in df.columns:
                cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name)
                            if df.schema[field.name].dataType != field.dataType else F.col(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        parts.append(df.select(*cols))
    if not parts:
        return spark.createDataFrame([], schema), skipped
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, skipped


def export_if_absent(df: DataFrame, target: str) -> tuple[bool, int]:
    """Write ``df`` to ``target`` only if it holds no data files; never overwrites an export."""
    spark = df.sparkSession
    existing = list_data_files(spark, target)
    if existing:
        return False, spark.read.parquet(target).count()
    df.write.mode("overwrite").option("compression", "zstd").parquet(target)
    return True, spark.read.parquet(target).count()


def compact_files(spark: SparkSession, source: str, target: str, file_bytes: int = COMPACT_BYTES,
                  retype=None) -> DataFrame:
    """Merge many small files into few zstd files of about ``file_bytes`` in a new folder; inputs stay.

    Rows are dealt evenly, so files are alike however sizes differ, and every core reads.
    """
    files = list_data_files(spark, source)
    fs, p = _fs(spark, source)
    n_out = max(1, -(-fs.getContentSummary(p).getLength() // file_bytes)) if files else 1
    df = spark.read.option("mergeSchema", "true").parquet(*files) if files else None
    if df is None:
        raise ValueError(f"no input files under {source}")
    if retype is not None:
        df = retype(df)
    df.repartition(n_out).write.mode("errorifexists").option("compression", "zstd").parquet(target)
    return spark.read.parquet(target)
