"""Report rows → located, pseudonymised incidents, with the geocoding funnel.

Geocoding is a cascade of left joins against three small lookups derived from
the mesh (exact street, unambiguous street prefix, neighbourhood mode). The
lookups are sized by the mesh, not by the reports, so adaptive execution
broadcasts them and the report rows are never shuffled for the cascade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmesh.functions import geo, temporal, text
from riskmesh.functions.risk import report_hash
from riskmesh.sources.workbooks import CANONICAL_FIELDS, workbook_year

KEY = ["workbook", "sheet", "row_no"]
TIERS = ["GPS", "EXATO", "PREFIXO", "BAIRRO"]
MIN_USABLE_LATITUDE = -10.0


def parse_coordinate(c):
    """First comma read as a point, then the first signed decimal number in the text."""
    s = F.regexp_replace(c, r"^([^,]*),", "$1.")
    return F.regexp_substr(s, F.lit(r"-?[0-9]+\.[0-9]+")).try_cast("double")


def with_coordinates(rows: DataFrame) -> DataFrame:
    """Add lat, lon, usable and the GPS cell (coordinates are parsed before any cleaning)."""
    lat = parse_coordinate(F.col("LATITUDE"))
    lon = parse_coordinate(F.col("LONGITUDE"))
    df = rows.withColumns({"lat": lat, "lon": lon})
    usable = F.coalesce(F.col("lat").isNotNull() & F.col("lon").isNotNull()
                        & (F.col("lat") < MIN_USABLE_LATITUDE), F.lit(False))
    return df.withColumns({
        "usable": usable,
        "gps_cell": F.when(usable, geo.hex_cell(F.col("lon"), F.col("lat"))),
    })


def parse_report_coordinates(rows: DataFrame) -> DataFrame:
    return with_coordinates(rows).select(*KEY, "lat", "lon", "usable", F.col("gps_cell").alias("cell"))


def parse_report_dates(rows: DataFrame) -> DataFrame:
    occ = temporal.parse_day(F.col("DATAOCORRENCIA"))
    reg = temporal.parse_day(F.col("DATAREGISTRO"))
    return rows.select(
        *KEY,
        F.coalesce(occ, reg).alias("occurrence_date"),
        F.when(occ.isNotNull(), F.lit("OCORRENCIA")).when(reg.isNotNull(), F.lit("REGISTRO"))
        .otherwise(F.lit("NONE")).alias("source"),
    )


def day_period(rows: DataFrame) -> DataFrame:
    hour = temporal.first_hour(F.col("HORAOCORRENCIA"))
    return rows.select(*KEY, hour.alias("hour"),
                       temporal.day_period(hour, F.col("PERIODO_NATIVO")).alias("period"))


def clean_text_columns(rows: DataFrame) -> DataFrame:
    """One row per report row and canonical field: raw, silver-cleaned and gold-cleaned text."""
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw")) for f in CANONICAL_FIELDS])
    return rows.select(*KEY, F.inline(pairs)).select(
        *KEY, "field", "raw",
        text.clean_silver(F.col("raw")).alias("silver"),
        text.clean_gold(F.col("raw")).alias("gold"),
    )


def with_geocode_keys(rows: DataFrame) -> DataFrame:
    """Join keys: place rule on silver-cleaned city and neighbourhood, street rule on the street."""
    return rows.withColumns({
        "city_key": text.place_of_clean(text.clean_silver(F.col("MUNICIPIO"))),
        "hood_key": text.place_of_clean(text.clean_silver(F.col("BAIRRO"))),
        "street_key": text.street_of_place(text.place_of_clean(text.clean_silver(F.col("LOGRADOURO")))),
    }).withColumn("prefix", text.street_prefix(F.col("street_key")))


def geocode(rows: DataFrame, streets: DataFrame, prefixes: DataFrame, hoods: DataFrame) -> DataFrame:
    """GPS, else exact street, else street prefix, else neighbourhood; first hit wins, row count unchanged."""
    df = with_geocode_keys(with_coordinates(rows))
    df = df.join(streets.select("city_key", "hood_key", "street_key", F.col("cell").alias("_c_exact")),
                 ["city_key", "hood_key", "street_key"], "left")
    df = df.join(prefixes.select("city_key", "prefix", F.col("cell").alias("_c_prefix")),
                 ["city_key", "prefix"], "left")
    df = df.join(hoods.select("city_key", "hood_key", F.col("cell").alias("_c_hood")),
                 ["city_key", "hood_key"], "left")
    tier = (
        F.when(F.col("gps_cell").isNotNull(), F.lit("GPS"))
        .when(F.col("_c_exact").isNotNull(), F.lit("EXATO"))
        .when(F.col("_c_prefix").isNotNull(), F.lit("PREFIXO"))
        .when(F.col("_c_hood").isNotNull(), F.lit("BAIRRO"))
    )
    cell = F.coalesce("gps_cell", "_c_exact", "_c_prefix", "_c_hood")
    return df.withColumns({"match_tier": tier, "cell": cell}).drop("_c_exact", "_c_prefix", "_c_hood")


def geocode_cascade(geocoded: DataFrame) -> DataFrame:
    return geocoded.select(*KEY, "city_key", "hood_key", "street_key", "match_tier", "cell")


def nearest_ranks(df: DataFrame, by: str, value: str, percents: dict[str, int], step: float) -> DataFrame:
    """(``by``, a column for each name in ``percents``): the least value that so many percent of rows don't exceed.

    Values are counted in bins of ``step`` first, so only the rows of the bins that hold an answer are put in order.
    """
    binned = df.filter(F.col(value).isNotNull()).select(by, F.col(value).alias("_value"), F.floor(F.col(value) / step).alias("_bin"))
    bins = binned.groupBy(by, "_bin").agg(F.count("*").alias("_n"))
    upto, total = F.sum("_n").over(Window.partitionBy(by).orderBy("_bin")), F.sum("_n").over(Window.partitionBy(by))
    ranks = F.array(*[F.struct(F.lit(name).alias("_name"), F.ceil(F.col("_all") * percent / 100).alias("_rank")) for name, percent in percents.items()])
    hit = (bins.withColumns({"_upto": upto, "_all": total}).select(by, "_bin", "_n", "_upto", F.inline(ranks))
           .filter((F.col("_rank") <= F.col("_upto")) & (F.col("_rank") > F.col("_upto") - F.col("_n")))
           .select(by, "_bin", "_name", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank")))
    # One row for each name and value of ``by``.
    values = binned.join(F.broadcast(hit), [by, "_bin"]).groupBy(by, "_name", "_rank", "_value").agg(F.count("*").alias("_n"))
    found = values.withColumn("_upto", F.sum("_n").over(Window.partitionBy(by, "_name").orderBy("_value"))).filter("_upto >= _rank")
    return found.groupBy(by).agg(*[F.min(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in percents])


def geocode_accuracy(rows: DataFrame, streets: DataFrame, prefixes: DataFrame, hoods: DataFrame) -> DataFrame:
    """How far from their GPS point reports are placed by their address alone, for each tier that places them.

    The error is the planar distance in metres to the centre of the cell. Reports that no tier finds a cell for are
    counted as NENHUM, without errors; those without usable coordinates take no part.
    """
    hidden = F.lit(None).cast("string")
    known = with_coordinates(rows).filter("usable").select(
        "MUNICIPIO", "BAIRRO", "LOGRADOURO", F.col("lon").alias("true_lon"), F.col("lat").alias("true_lat"), F.col("gps_cell").alias("true_cell"),
        hidden.alias("LONGITUDE"), hidden.alias("LATITUDE"))
    centre = geo.cell_centre(geo.cell_to_long(F.col("cell")))
    error = F.hypot((F.col("true_lon") - centre.lon) * geo.METRES_PER_DEG_LON, (F.col("true_lat") - centre.lat) * geo.METRES_PER_DEG_LAT)
    placed = geocode(known, streets, prefixes, hoods).select(
        F.coalesce("match_tier", F.lit("NENHUM")).alias("match_tier"), F.coalesce(F.col("cell") == F.col("true_cell"), F.lit(False)).alias("same"), error.alias("error")).checkpoint()
    counts = placed.groupBy("match_tier").agg(F.count("*").alias("rows"), F.count_if("same").alias("same_cell"), F.avg("error").alias("mean_m"))
    return counts.join(nearest_ranks(placed, "match_tier", "error", {"median_m": 50, "p90_m": 90}, 0.01), "match_tier", "left")


def trusted_incidents(geocoded: DataFrame, pepper: str) -> DataFrame:
    """Located rows, silver-cleaned text, typed date and coordinates, period and hashed report id."""
    gps = F.col("match_tier") == "GPS"
    located = geocoded.filter(F.col("cell").isNotNull()).select(
        *KEY, "match_tier", "cell", "lat", "lon", F.col("NUM_BO").isNull().alias("_no_id"),
        *[text.clean_silver(F.col(f)).alias(f) for f in CANONICAL_FIELDS],
    )
    hour = temporal.first_hour(F.col("HORAOCORRENCIA"))
    return located.select(
        *KEY,
        workbook_year(F.col("workbook")).alias("ANO_ARQUIVO"),
        F.when(~F.col("_no_id"), report_hash(F.col("NUM_BO"), pepper)).alias("NUM_BO"),
        "MUNICIPIO", "BAIRRO", "LOGRADOURO",
        temporal.parse_occurrence_date(F.col("DATAOCORRENCIA"), F.col("DATAREGISTRO")).alias("DATAOCORRENCIA"),
        "HORAOCORRENCIA",
        text.place_of_clean(F.col("RUBRICA")).alias("RUBRICA"),
        F.when(gps, F.col("lat")).alias("LATITUDE"),
        F.when(gps, F.col("lon")).alias("LONGITUDE"),
        "DESCR_TIPOLOCAL",
        F.col("cell").alias("H3_INDEX"),
        temporal.day_period(hour, F.col("PERIODO_NATIVO")).alias("SAZON_PERIODO"),
        "match_tier",
    )


def unmatched_reports(geocoded: DataFrame) -> DataFrame:
    """Rows no tier could place, with why their coordinates failed; raw place text carried."""
    missing = text.blank_to_null(F.col("LATITUDE")).isNull() | text.blank_to_null(F.col("LONGITUDE")).isNull()
    return geocoded.filter(F.col("match_tier").isNull()).select(
        *KEY,
        F.when(missing, F.lit("GPS_MISSING")).otherwise(F.lit("GPS_UNUSABLE")).alias("reason"),
        "MUNICIPIO", "BAIRRO", "LOGRADOURO",
    )


def geocode_funnel(geocoded: DataFrame) -> DataFrame:
    """Per workbook year: raw rows, GPS rows, rows rescued by each tier, rows kept."""
    return _funnel(geocoded.select("workbook", "match_tier", F.lit(True).alias("_raw")))


def funnel_of_incidents(rows: DataFrame, incidents: DataFrame) -> DataFrame:
    """``geocode_funnel`` from report rows and the incidents made of them, so that rows aren't geocoded again."""
    raw = rows.select("workbook", F.lit(None).cast("string").alias("match_tier"), F.lit(True).alias("_raw"))
    return _funnel(raw.union(incidents.select("workbook", "match_tier", F.lit(False))))


def _funnel(marked: DataFrame) -> DataFrame:
    tier = F.col("match_tier")
    agg = marked.groupBy(workbook_year(F.col("workbook")).alias("ANO_ARQUIVO")).agg(
        F.count_if("_raw").alias("raw"),
        F.count_if(tier == "GPS").alias("gps"),
        F.count_if(tier == "EXATO").alias("exato"),
        F.count_if(tier == "PREFIXO").alias("prefixo"),
        F.count_if(tier == "BAIRRO").alias("bairro"),
    )
    rescued = F.col("exato") + F.col("prefixo") + F.col("bairro")
    return agg.select("ANO_ARQUIVO", "raw", "gps", "exato", "prefixo", "bairro",
                      rescued.alias("rescued"), (F.col("gps") + rescued).alias("kept"))


def period_counts(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("ANO_ARQUIVO", "SAZON_PERIODO").agg(F.count(F.lit(1)).alias("rows"))


def funnel_totals(funnel: DataFrame, incidents: DataFrame) -> DataFrame:
    """Funnel and period counts summed over years, with the kept share of raw rows (1 dp)."""
    f = funnel.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                     for c in ("raw", "gps", "rescued", "kept")])
    p = incidents.agg(*[F.count_if(F.col("SAZON_PERIODO") == name).alias(name.lower())
                        for name in temporal.PERIODS + [temporal.UNCERTAIN]])
    out = f.withColumn("_one", F.lit(1)).join(p.withColumn("_one", F.lit(1)), "_one")
    return out.select(
        "raw", "gps", "rescued", "kept",
        F.when(F.col("raw") > 0, F.round(F.lit(100.0) * F.col("kept") / F.col("raw"), 1))
        .otherwise(F.lit(0.0)).alias("pct_kept"),
        "madrugada", "manha", "tarde", "noite", "incerto",
    )


def normalize_places(rows: DataFrame) -> DataFrame:
    """Distinct raw city and neighbourhood spellings with their join key and row count."""
    pairs = F.array(F.struct(F.lit("MUNICIPIO").alias("field"), F.col("MUNICIPIO").alias("raw")),
                    F.struct(F.lit("BAIRRO").alias("field"), F.col("BAIRRO").alias("raw")))
    counted = rows.select(F.inline(pairs)).groupBy("field", "raw").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("field", "raw", text.normalize_place(F.col("raw")).alias("normalized"), "rows")


def normalize_streets(rows: DataFrame) -> DataFrame:
    """Distinct raw street texts with their street key, prefix key and row count."""
    counted = rows.groupBy(F.col("LOGRADOURO").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    street = text.normalize_street(F.col("raw"))
    return counted.select("raw", street.alias("street"), text.street_prefix(street).alias("prefix"), "rows")


def approx_distinct_reports(incidents: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per workbook year: exact rows and a HyperLogLog++ estimate of distinct report ids."""
    return incidents.groupBy("ANO_ARQUIVO").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("NUM_BO", rsd).alias("distinct_reports"),
    )
