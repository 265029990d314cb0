"""CSV files of unknown encoding and delimiter, each read as its own content demands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DELIMITERS = [",", ";", "\t", "|"]


def file_formats(spark: SparkSession, folder: str) -> DataFrame:
    """How each CSV file under ``folder`` is written: file, header, encoding, delimiter and multiline.

    Every line counts, so a file may be plain ASCII up to its last one. A file with a line that is no valid
    UTF-8 is Latin-1. The delimiter is the one that the header has most of, and then the file. Lines with an
    odd number of quotes mean line breaks inside values; files without any can be read in parts.
    """
    line = F.col("value")
    # Lines come as the bytes of the file, in order within each part of it.
    lines = spark.read.option("recursiveFileLookup", "true").text(folder, lineSep="\n").select(
        line, F.col("_metadata.file_path").alias("file"), (F.col("_metadata.file_block_start") == 0).alias("head"), F.monotonically_increasing_id().alias("at"))
    count = lambda text, sign: F.length(text) - F.length(F.replace(text, F.lit(sign), F.lit("")))
    # Each byte of a Latin-1 line counts for itself; what's counted here is ASCII in both encodings.
    found = lines.groupBy("file").agg(
        F.min_by(line, F.when(F.col("head"), F.col("at"))).alias("header"),
        F.every(F.is_valid_utf8(line)).alias("utf8"),
        F.some(count(line, '"') % 2 == 1).alias("multiline"),
        *[F.sum(count(line, d)).alias(f"n{i}") for i, d in enumerate(DELIMITERS)])
    ranked = F.array(*[F.struct(count(F.col("header"), d).alias("header"), F.col(f"n{i}").alias("all"), F.lit(-i).alias("order"), F.lit(d).alias("delimiter"))
                       for i, d in enumerate(DELIMITERS)])
    encoding = F.when(F.col("utf8"), "UTF-8").otherwise("ISO-8859-1")
    header = F.when(F.col("utf8"), F.col("header")).otherwise(F.decode(F.col("header").cast("binary"), "ISO-8859-1")).alias("header")
    return found.select("file", header, encoding.alias("encoding"), F.array_max(ranked)["delimiter"].alias("delimiter"), "multiline")


def header_names(header: str, delimiter: str) -> list[str]:
    """The column names of a header line in upper case, without quotes, outer space and a byte order mark."""
    return [name.strip().strip('"').strip().upper() for name in header.removeprefix("﻿").split(delimiter)]


def read_sniffed_csv(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """All rows of the CSV files under ``folder`` as text, with the named columns.

    Encoding and delimiter are found for each file (see ``file_formats``). Columns are matched by name, whatever
    their case, order and outer space; one that a file lacks is null there, as are empty values. Values are
    otherwise kept as they are, with space, delimiters, doubled quotes and line breaks inside quotes. Files of
    one format are read together. Only one row for each file comes to the driver.
    """
    groups: dict[tuple, list[str]] = {}
    for f in file_formats(spark, folder).collect():
        groups.setdefault((f.encoding, f.delimiter, f.multiline, f.header.endswith("\r"), tuple(header_names(f.header, f.delimiter))), []).append(f.file)
    out = spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
    for (encoding, delimiter, multiline, returns, names), files in groups.items():
        rows = (spark.read.schema(", ".join(f"c{i} string" for i in range(len(names))))
                .csv(files, sep=delimiter, encoding=encoding, header=True, quote='"', escape='"', multiLine=multiline, lineSep="\n",
                     ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))
        if returns:
            # Lines end in two characters, of which the parser leaves one in the last value.
            last = f"c{len(names) - 1}"
            rows = rows.withColumn(last, F.regexp_replace(last, r"\r\z", ""))
        value = lambda c: F.nullif(F.col(f"c{names.index(c.upper())}"), F.lit("")) if c.upper() in names else F.lit(None).cast("string")
        out = out.union(rows.select(*[value(c).alias(c) for c in columns]))
    return out
