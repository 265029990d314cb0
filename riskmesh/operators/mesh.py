"""Street/cell mesh: census sectors, street faces, cell naming and the gazetteer.

The mesh turns census rows, street faces and neighbourhood polygons into
per-cell names, a per-cell social table and the city → neighbourhood → street
→ cells gazetteer used to geocode reports without coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmesh.functions import geo, text

# Tile edge (degrees) for the polygon equi-join; it bounds the polygon fan-out.
PIP_TILE_DEG = 0.01


def _col_or_null(df: DataFrame, name: str):
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def census_sectors(census_rows: DataFrame) -> DataFrame:
    """Census rows with a valid 15-digit sector code, city, neighbourhood and two variables.

    The neighbourhood is the first of NM_BAIRRO, NM_SUBDIST, NM_DISTR that is
    not blank, as given. Exact repeat rows are kept.
    """
    df = census_rows.toDF(*[c.strip().upper() for c in census_rows.columns])
    hood = F.coalesce(*[text.blank_to_null(_col_or_null(df, c)) for c in ("NM_BAIRRO", "NM_SUBDIST", "NM_DISTR")],
                      F.lit(text.UNKNOWN))
    out = df.select(
        text.clean_sector_code(F.col("CD_SETOR")).alias("CD_SETOR"),
        F.coalesce(_col_or_null(df, "NM_MUN"), F.lit(text.UNKNOWN)).alias("CID_CENSO"),
        hood.alias("BAI_CENSO"),
        text.parse_decimal(_col_or_null(df, "V0001")).alias("CENSO_POPULACAO"),
        text.parse_decimal(_col_or_null(df, "V0002")).alias("CENSO_RENDA"),
    )
    return out.filter(F.length("CD_SETOR") == 15)


def street_faces_clean(street_faces: DataFrame) -> DataFrame:
    """Faces with cleaned sector code, street label, length-weighted centroid and residents."""
    centroid = geo.line_centroid(F.col("geom"))
    return street_faces.select(
        "face_id", "source_file",
        text.clean_sector_code(F.col("CD_SETOR")).alias("CD_SETOR"),
        F.trim(F.concat_ws(" ", F.coalesce("NM_TIP_LOG", F.lit("")), F.coalesce("NM_LOG", F.lit("")))).alias("RUA"),
        centroid.lon.alias("LON"), centroid.lat.alias("LAT"),
        text.parse_number(F.col("TOT_RES")).alias("TOT_RES"),
    )


def faces_with_census(faces: DataFrame, sectors: DataFrame) -> DataFrame:
    """Left join of cleaned faces to census sectors on the cleaned code; repeats multiply."""
    return faces.join(sectors, "CD_SETOR", "left").select(
        "face_id", "source_file", "CD_SETOR", "RUA", "LON", "LAT", "TOT_RES",
        "CID_CENSO", "BAI_CENSO", "CENSO_POPULACAO", "CENSO_RENDA",
        F.col("CENSO_POPULACAO").isNotNull().alias("has_census"),
    )


def place_in_cells(df: DataFrame, lon: str = "LON", lat: str = "LAT", out: str = "H3_INDEX") -> DataFrame:
    return df.withColumn(out, geo.hex_cell(F.col(lon), F.col(lat)))


def cell_anchor(faces_in_cells: DataFrame) -> DataFrame:
    """One representative face per cell: smallest face_id, source_file, then census names (nulls last)."""
    order = F.struct(
        F.col("face_id"), F.col("source_file"),
        F.col("CID_CENSO").isNull(), F.col("CID_CENSO"),
        F.col("BAI_CENSO").isNull(), F.col("BAI_CENSO"),
    )
    pick = F.struct("face_id", "LON", "LAT", "CID_CENSO", "BAI_CENSO")
    return faces_in_cells.filter(F.col("H3_INDEX").isNotNull()).groupBy("H3_INDEX").agg(
        F.min_by(pick, order).alias("a")
    ).select("H3_INDEX", "a.face_id", "a.LON", "a.LAT", "a.CID_CENSO", "a.BAI_CENSO")


def _tile(c, size: float):
    return F.floor(c / F.lit(size))


def point_in_polygon(points: DataFrame, polygons: DataFrame, key: str = "H3_INDEX",
                     lon: str = "LON", lat: str = "LAT", tile_deg: float = PIP_TILE_DEG) -> DataFrame:
    """Every polygon strictly containing each point (holes excluded); unmatched points keep one null row.

    Polygons are exploded onto the tiles their outer-ring envelope covers, each
    point falls in exactly one tile, and the exact ray-casting test runs only on
    the pairs sharing a tile, so the join is an equi-join without duplicates.
    """
    bbox = geo.line_bbox(F.element_at("geom", 1))
    poly_tiles = polygons.select(
        "hood_id", "NM_MUN", "NM_BAIRRO", "geom", bbox.alias("bb")
    ).select(
        "hood_id", "NM_MUN", "NM_BAIRRO", "geom",
        F.explode(F.sequence(_tile(F.col("bb.min_lon"), tile_deg), _tile(F.col("bb.max_lon"), tile_deg))).alias("tx"),
        F.col("bb"),
    ).select(
        "hood_id", "NM_MUN", "NM_BAIRRO", "geom", "tx",
        F.explode(F.sequence(_tile(F.col("bb.min_lat"), tile_deg), _tile(F.col("bb.max_lat"), tile_deg))).alias("ty"),
    )
    pts = points.select(key, lon, lat).withColumns({
        "tx": _tile(F.col(lon), tile_deg), "ty": _tile(F.col(lat), tile_deg),
    })
    matches = pts.join(poly_tiles, ["tx", "ty"], "inner").filter(
        geo.polygon_strictly_contains(F.col("geom"), F.col(lon), F.col(lat))
    ).select(key, "hood_id", "NM_MUN", "NM_BAIRRO")
    return points.select(key).join(matches, key, "left")


def cell_naming(anchors: DataFrame, pip: DataFrame) -> DataFrame:
    """Per cell: raw city/neighbourhood (polygon, else census, else unknown), their labels and the match flag."""
    chosen = pip.filter(F.col("hood_id").isNotNull()).groupBy("H3_INDEX").agg(
        F.min_by(F.struct("NM_MUN", "NM_BAIRRO"), F.col("hood_id")).alias("p")
    ).select("H3_INDEX", F.col("p.NM_MUN").alias("P_MUN"), F.col("p.NM_BAIRRO").alias("P_BAIRRO"))
    named = anchors.join(chosen, "H3_INDEX", "left").select(
        "H3_INDEX",
        F.coalesce("P_MUN", "CID_CENSO", F.lit(text.UNKNOWN)).alias("CIDADE_RAW"),
        F.coalesce("P_BAIRRO", "BAI_CENSO", F.lit(text.UNKNOWN)).alias("BAIRRO_RAW"),
        F.when(F.col("P_BAIRRO").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("MATCH_POLIGONAL"),
    )
    return named.select(
        "H3_INDEX", "CIDADE_RAW", "BAIRRO_RAW",
        text.normalize_label(F.col("CIDADE_RAW")).alias("CIDADE"),
        text.normalize_label(F.col("BAIRRO_RAW")).alias("BAIRRO"),
        "MATCH_POLIGONAL",
    )


def cell_names(naming: DataFrame) -> DataFrame:
    return naming.select("H3_INDEX", "CIDADE", "BAIRRO", "MATCH_POLIGONAL")


def named_faces(faces_in_cells: DataFrame, naming: DataFrame) -> DataFrame:
    """Faces with their cell's raw and normalised names and the normalised street label."""
    return faces_in_cells.filter(F.col("H3_INDEX").isNotNull()).join(
        naming.select("H3_INDEX", "CIDADE_RAW", "BAIRRO_RAW", "CIDADE", "BAIRRO"), "H3_INDEX", "left"
    ).withColumn("RUA_LABEL", text.normalize_label(F.col("RUA")))


def gazetteer_entries(faces_named: DataFrame) -> DataFrame:
    """Distinct (city, neighbourhood, street, cell) entries of the gazetteer."""
    return faces_named.select(
        "CIDADE", "BAIRRO", F.col("RUA_LABEL").alias("RUA"), "H3_INDEX"
    ).distinct()


def nest_gazetteer(entries: DataFrame) -> DataFrame:
    """City → neighbourhoods → streets → sorted distinct cells, each level sorted ascending."""
    streets = entries.groupBy("CIDADE", "BAIRRO", "RUA").agg(
        F.sort_array(F.collect_set("H3_INDEX")).alias("H3_LIST"))
    hoods = streets.groupBy("CIDADE", "BAIRRO").agg(
        F.sort_array(F.collect_list(F.struct("RUA", "H3_LIST"))).alias("LOGRADOUROS"))
    return hoods.groupBy("CIDADE").agg(
        F.sort_array(F.collect_list(F.struct("BAIRRO", "LOGRADOUROS"))).alias("BAIRROS"))


def flatten_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """One row per (city, neighbourhood, street) with its cell list and head (smallest) cell."""
    hoods = gazetteer.select("CIDADE", F.inline_outer("BAIRROS"))
    streets = hoods.select("CIDADE", "BAIRRO", F.inline_outer("LOGRADOUROS"))
    return streets.select(
        "CIDADE", "BAIRRO", "RUA", "H3_LIST", F.get(F.col("H3_LIST"), 0).alias("head_cell"))


def cell_social(faces_in_cells: DataFrame) -> DataFrame:
    """Per cell: residents summed over faces, census means over faces (not sectors); 0 when absent."""
    return faces_in_cells.filter(F.col("H3_INDEX").isNotNull()).groupBy("H3_INDEX").agg(
        F.coalesce(F.sum("TOT_RES"), F.lit(0.0)).alias("MICRO_POPULACAO_FACES"),
        F.coalesce(F.avg("CENSO_POPULACAO"), F.lit(0.0)).alias("CENSO_MEDIA_V0001"),
        F.coalesce(F.avg("CENSO_RENDA"), F.lit(0.0)).alias("CENSO_MEDIA_V0002"),
    )


def one_row_join(*frames: DataFrame) -> DataFrame:
    """Put several one-row aggregates side by side (equi-join on a constant key)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("_one", F.lit(1)), "_one")
    return out.drop("_one")


def _pct(num, den):
    return F.when(den > 0, F.round(F.lit(100.0) * num / den, 2)).otherwise(F.lit(0.0))


def mesh_coverage(fwc: DataFrame, faces_named: DataFrame, names: DataFrame) -> DataFrame:
    """One audit row: face and census counts, distinct places, cells, polygon matches, rates."""
    faces = fwc.agg(
        F.count(F.lit(1)).alias("faces_total"),
        F.count_if("has_census").alias("faces_with_census"),
    )
    places = faces_named.agg(
        F.count_distinct("CIDADE").alias("cities"),
        F.count_distinct("CIDADE", "BAIRRO").alias("neighbourhoods"),
        F.count_distinct("CIDADE", "BAIRRO", "RUA_LABEL").alias("streets"),
    )
    cells = names.agg(
        F.count(F.lit(1)).alias("cells"),
        F.coalesce(F.sum("MATCH_POLIGONAL"), F.lit(0)).cast("bigint").alias("polygon_matches"),
        F.count_if(F.col("BAIRRO") != text.UNKNOWN).alias("named_cells"),
    )
    row = one_row_join(faces, places, cells)
    return row.select(
        "faces_total", "faces_with_census", "cities", "neighbourhoods", "streets", "cells", "polygon_matches",
        _pct(F.col("faces_with_census"), F.col("faces_total")).alias("pct_census"),
        _pct(F.col("named_cells"), F.col("cells")).alias("pct_named"),
    )


# --- geocoding lookups -----------------------------------------------------------

def street_lookup(faces_named: DataFrame) -> DataFrame:
    """Exact lookup: one cell (the smallest) per place-normalised city, neighbourhood and street."""
    return faces_named.select(
        text.normalize_place(F.col("CIDADE_RAW")).alias("city_key"),
        text.normalize_place(F.col("BAIRRO_RAW")).alias("hood_key"),
        text.normalize_street(F.col("RUA")).alias("street_key"),
        "H3_INDEX",
    ).groupBy("city_key", "hood_key", "street_key").agg(F.min("H3_INDEX").alias("cell"))


def prefix_lookup(streets: DataFrame) -> DataFrame:
    """(city, 10-character street prefix) → cell, only when every street of the group agrees."""
    return streets.withColumn("prefix", text.street_prefix(F.col("street_key"))).groupBy(
        "city_key", "prefix"
    ).agg(F.min("cell").alias("cell"), F.max("cell").alias("_max")).filter(
        F.col("cell") == F.col("_max")
    ).select("city_key", "prefix", "cell")


def neighbourhood_lookup(streets: DataFrame) -> DataFrame:
    """(city, neighbourhood) → the cell most streets point at; ties go to the smallest cell."""
    votes = streets.groupBy("city_key", "hood_key", "cell").agg(F.count(F.lit(1)).alias("votes"))
    return votes.groupBy("city_key", "hood_key").agg(
        F.min_by(F.struct("cell", "votes"), F.struct(-F.col("votes"), F.col("cell"))).alias("w")
    ).select("city_key", "hood_key", "w.cell", "w.votes")


# Reference SQL (DuckDB) for census_sectors_clean.
CENSUS_SECTORS_SQL = """
WITH c AS (
  SELECT substr(regexp_replace(regexp_replace(CD_SETOR, '\\.0$', ''), '[^0-9]', '', 'g'), 1, 15) AS CD_SETOR,
         coalesce(NM_MUN, 'DESCONHECIDO') AS CID_CENSO,
         coalesce(CASE WHEN trim(NM_BAIRRO) <> '' THEN NM_BAIRRO END,
                  CASE WHEN trim(NM_SUBDIST) <> '' THEN NM_SUBDIST END,
                  CASE WHEN trim(NM_DISTR) <> '' THEN NM_DISTR END, 'DESCONHECIDO') AS BAI_CENSO,
         TRY_CAST(regexp_replace(V0001, '^([^,]*),', '\\1.') AS DOUBLE) AS CENSO_POPULACAO,
         TRY_CAST(regexp_replace(V0002, '^([^,]*),', '\\1.') AS DOUBLE) AS CENSO_RENDA
  FROM census_rows)
SELECT * FROM c WHERE length(CD_SETOR) = 15
"""
