"""Police-report workbooks landed as one row per spreadsheet row.

Input columns: ``workbook``, ``sheet``, ``row_no`` (0-based) and ``cells``
(array of strings, left to right). Sheets differ in header wording, order and
position, so each sheet's header is found first and then mapped onto canonical
field names. Only a per-sheet summary is aggregated (one small row per sheet,
holding at most the first 21 rows' flags); the data rows are never shuffled,
they meet the summary through a broadcast-sized join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Canonical incident fields and the header patterns (regex search, case ignored)
# that map a header cell onto each, in precedence order.
HEADER_PATTERNS = [
    ("NUM_BO", [r"NUM.*BO", r"BO_NUMERO"]),
    ("MUNICIPIO", [r"MUNIC.PIO", r"CIDADE", r"NM_MUN", r"NOME_MUNICIPIO$"]),
    ("BAIRRO", [r"BAIRRO", r"NM_BAIRRO"]),
    ("LOGRADOURO", [r"LOGRADOURO", r"RUA", r"DESCR_LOG", r"ENDERECO"]),
    ("DATAOCORRENCIA", [r"DATA_OCORRENCIA_BO", r"DT_OCORR", r"DATA_OCORRENCIA"]),
    ("DATAREGISTRO", [r"DATA_REGISTRO", r"DT_REGISTRO"]),
    ("HORAOCORRENCIA", [r"HORA_OCORRENCIA_BO", r"HR_OCORR", r"HORA_OCORRENCIA"]),
    ("RUBRICA", [r"RUBRICA", r"NATUREZA", r"DESCR_RUBRICA"]),
    ("LATITUDE", [r"LATITUDE", r"COORDENADA_X", r"LATITUD"]),
    ("LONGITUDE", [r"LONGITUDE", r"COORDENADA_Y", r"LONGITUD"]),
    ("DESCR_TIPOLOCAL", [r"TIPOLOCAL", r"LOCAL_OCORR", r"DESCR_TIPOLOCAL"]),
    ("PERIODO_NATIVO", [r"DESC_PERIODO", r"PERIODO", r"DS_PERIODO", r"DESC_PERIODO_OCORRENCIA"]),
]
CANONICAL_FIELDS = [name for name, _ in HEADER_PATTERNS]

# Sheets whose upper-cased name contains any of these carry no incident rows.
SKIPPED_SHEET_TERMS = ["CAPA", "DICIONARIO", "LEGENDA", "CAMPOS", "SPDADOS"]

# Rows after the first that are searched for a header holding the latitude field.
HEADER_SEARCH_ROWS = 20

STATUS_SKIPPED = "SKIPPED"
STATUS_HEADER = "HEADER"
STATUS_NO_HEADER = "NO_HEADER"


def header_key(cell: Column) -> Column:
    """Upper-case a header cell and keep only letters, digits and underscores."""
    return F.regexp_replace(F.upper(cell), r"[^\p{L}\p{N}_]", "")


def _target_matches(key: Column, patterns: list[str]) -> Column:
    return F.coalesce(key.rlike("(?i)(" + "|".join(patterns) + ")"), F.lit(False))


def header_candidates(cell: Column) -> Column:
    """Canonical fields whose patterns match a header cell, in precedence order."""
    key = header_key(cell)
    return F.array_compact(F.array(*[
        F.when(_target_matches(key, pats), F.lit(name)) for name, pats in HEADER_PATTERNS
    ]))


def maps_any(cells: Column) -> Column:
    return F.exists(cells, lambda c: F.size(header_candidates(c)) > 0)


def maps_latitude(cells: Column) -> Column:
    pats = dict(HEADER_PATTERNS)["LATITUDE"]
    return F.exists(cells, lambda c: _target_matches(header_key(c), pats))


def assign_fields(cells: Column) -> Column:
    """Canonical field per header position (null when unmapped).

    Positions go left to right; a field already given to an earlier position is
    no longer free; among the free fields matching a position, the last one in
    precedence order wins.
    """
    per_cell = F.transform(cells, header_candidates)
    empty = F.array().cast("array<string>")

    def step(acc, cands):
        free = F.filter(cands, lambda t: ~F.coalesce(F.array_contains(acc, t), F.lit(False)))
        return F.concat(acc, F.array(F.get(free, F.size(free) - 1)))

    return F.aggregate(per_cell, empty, step)


def skipped_sheet(sheet: Column) -> Column:
    up = F.upper(sheet)
    out = F.lit(False)
    for term in SKIPPED_SHEET_TERMS:
        out = out | up.contains(term)
    return out


def sheet_headers(report_cells: DataFrame, require_complete: bool = False) -> DataFrame:
    """One row per (workbook, sheet): status, header_row, data_rows and header_cells.

    The header is row 0 when any of its cells maps to a canonical field; else the
    first of rows 1..20 whose cells map the latitude field; else none. With
    ``require_complete`` (rows arriving over time) a header only counts once
    every row before it is present, so later arrivals cannot change it.
    """
    early = F.col("row_no") <= HEADER_SEARCH_ROWS
    flags = report_cells.select(
        "workbook", "sheet", "row_no",
        F.when(early, F.struct(
            F.col("row_no").alias("row_no"),
            F.when(F.col("row_no") == 0, maps_any(F.col("cells"))).otherwise(F.lit(False)).alias("any_field"),
            F.when(F.col("row_no") >= 1, maps_latitude(F.col("cells"))).otherwise(F.lit(False)).alias("lat_field"),
            F.col("cells").alias("cells"),
        )).alias("flag"),
    )
    per_sheet = flags.groupBy("workbook", "sheet").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.collect_list("flag").alias("flags"),
    )
    row0 = F.exists("flags", lambda f: (f.row_no == 0) & f.any_field)
    lat_rows = F.filter("flags", lambda f: f.lat_field)
    first_lat = F.array_min(F.transform(lat_rows, lambda f: f.row_no))
    header_row = F.when(row0, F.lit(0)).otherwise(first_lat)
    if require_complete:
        seen_before = F.size(F.filter("flags", lambda f: f.row_no < header_row))
        header_row = F.when(seen_before == header_row, header_row)
    status = (
        F.when(skipped_sheet(F.col("sheet")), F.lit(STATUS_SKIPPED))
        .when(header_row.isNotNull(), F.lit(STATUS_HEADER))
        .otherwise(F.lit(STATUS_NO_HEADER))
    )
    out = per_sheet.select(
        "workbook", "sheet", "n_rows", "flags", status.alias("status"),
        F.when(status == STATUS_HEADER, header_row).cast("int").alias("header_row"),
    )
    before = F.size(F.filter("flags", lambda f: f.row_no <= F.col("header_row")))
    # Of header rows that share a number, the first by its cells counts.
    headers = F.filter("flags", lambda f: (f.row_no == F.col("header_row")) & (f.any_field | f.lat_field))
    return out.select(
        "workbook", "sheet", "status", "header_row",
        F.when(F.col("status") == STATUS_HEADER, F.col("n_rows") - before)
        .otherwise(F.lit(0)).cast("bigint").alias("data_rows"),
        F.array_min(F.transform(headers, lambda f: f.cells)).alias("header_cells"),
    )


def locate_sheet_headers(report_cells: DataFrame) -> DataFrame:
    return sheet_headers(report_cells).drop("header_cells")


def sheet_mappings(headers: DataFrame) -> DataFrame:
    """Per usable sheet of ``sheet_headers``: header_row and the field assigned to each header position."""
    return headers.filter(F.col("status") == STATUS_HEADER).select(
        "workbook", "sheet", "header_row", "header_cells", assign_fields(F.col("header_cells")).alias("fields"))


def resolve_report_columns(report_cells: DataFrame) -> DataFrame:
    """One row per mapped header position: position, header text and canonical field."""
    m = sheet_mappings(sheet_headers(report_cells))
    return m.select(
        "workbook", "sheet",
        F.posexplode(F.arrays_zip(F.col("header_cells").alias("text"), F.col("fields").alias("field"))),
    ).filter(F.col("col.field").isNotNull()).select(
        "workbook", "sheet", F.col("pos").cast("int").alias("position"),
        F.col("col.text").alias("header_text"), F.col("col.field").alias("canonical"),
    )


def report_rows(report_cells: DataFrame, mappings: DataFrame | None = None) -> DataFrame:
    """Data rows of every usable sheet projected onto the canonical string fields.

    Values are copied untouched; unmapped fields and cells beyond a row's end are null.
    """
    if mappings is None:
        mappings = sheet_mappings(sheet_headers(report_cells))
    positions = mappings.select(
        "workbook", "sheet", "header_row",
        *[(F.array_position("fields", name) - 1).alias(f"_pos_{name}") for name in CANONICAL_FIELDS],
    )
    data = report_cells.join(positions, ["workbook", "sheet"], "inner").filter(
        F.col("row_no") > F.col("header_row")
    )
    fields = [
        F.when(F.col(f"_pos_{name}") >= 0, F.get(F.col("cells"), F.col(f"_pos_{name}"))).alias(name)
        for name in CANONICAL_FIELDS
    ]
    return data.select("workbook", "sheet", F.col("row_no").cast("int").alias("row_no"), *fields)


def workbook_year(workbook: Column) -> Column:
    """Four-digit year in the workbook file name."""
    return F.regexp_substr(workbook, F.lit(r"[0-9]{4}")).cast("int")


def _any_pattern_sql() -> str:
    return "|".join(p for _, pats in HEADER_PATTERNS for p in pats)


# Reference SQL (DuckDB) for locate_sheet_headers, built from the same pattern lists.
LOCATE_SHEET_HEADERS_SQL = f"""
WITH flags AS (
  SELECT workbook, sheet, row_no,
         row_no = 0 AND coalesce(list_bool_or(list_transform(cells, lambda c: coalesce(regexp_matches(
             regexp_replace(upper(c), '[^\\p{{L}}\\p{{N}}_]', '', 'g'), '(?i)({_any_pattern_sql()})'), false))), false)
           AS any_field,
         row_no BETWEEN 1 AND {HEADER_SEARCH_ROWS} AND coalesce(list_bool_or(list_transform(cells, lambda c: coalesce(
             regexp_matches(regexp_replace(upper(c), '[^\\p{{L}}\\p{{N}}_]', '', 'g'),
                            '(?i)({"|".join(dict(HEADER_PATTERNS)["LATITUDE"])})'), false))), false) AS lat_field
  FROM report_cells),
s AS (
  SELECT workbook, sheet, CASE WHEN bool_or(any_field) THEN 0 ELSE min(CASE WHEN lat_field THEN row_no END) END AS hr
  FROM flags GROUP BY workbook, sheet),
t AS (
  SELECT s.workbook, s.sheet, s.hr,
         CASE WHEN regexp_matches(upper(s.sheet), '{"|".join(SKIPPED_SHEET_TERMS)}') THEN 'SKIPPED'
              WHEN s.hr IS NOT NULL THEN 'HEADER' ELSE 'NO_HEADER' END AS status
  FROM s)
SELECT t.workbook, t.sheet, t.status, CASE WHEN t.status = 'HEADER' THEN t.hr END::INTEGER AS header_row,
       CASE WHEN t.status = 'HEADER' THEN count(*) FILTER (WHERE r.row_no > t.hr) ELSE 0 END::BIGINT AS data_rows
FROM t JOIN report_cells r ON r.workbook = t.workbook AND r.sheet = t.sheet
GROUP BY t.workbook, t.sheet, t.status, t.hr
"""
