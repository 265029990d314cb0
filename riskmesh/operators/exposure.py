"""Where incidents weigh on their surroundings: neighbouring cells, roads near by and census sectors.

Incidents are summed by place before they meet anything else, so a place with a third of all incidents is
one row. Shapes are indexed on square tiles, which turns every spatial join into an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmesh.functions import geo, let, risk, text

# Severity counts half in the next ring of cells, a quarter in the one after that.
RINGS, DECAY = 2, 0.5
ROAD_REACH_M = 200.0
ROAD_TILE_M = 50.0
# Polygons count as this wide at least, which is about a metre.
SMALLEST_SHAPE_DEG = 1e-5


# --- neighbouring cells ------------------------------------------------------------

def neighbour_steps(rings: int) -> list[tuple[int, int]]:
    """(what to add to a cell's integer id, ring) for each cell at most ``rings`` away, itself left out."""
    steps = []
    for q in range(-rings, rings + 1):
        for r in range(-rings, rings + 1):
            ring = max(abs(q), abs(r), abs(q + r))
            if 0 < ring <= rings:
                steps.append((q * geo.HEX_AXIS_SPAN + r, ring))
    return steps


def spread_to_neighbours(values: DataFrame, by: list[str], value: str, out: str, rings: int = RINGS, decay: float = DECAY) -> DataFrame:
    """(cell_long, ``by``..., ``out``): what each cell gets of its neighbours' ``value``, ``decay`` times less a ring.

    ``values`` has one row for each cell_long and ``by``. Cells that only receive are included.
    """
    steps = F.array(*[F.struct(F.lit(step).cast("long").alias("step"), F.lit(decay ** ring).alias("share")) for step, ring in neighbour_steps(rings)])
    sent = values.select("cell_long", *by, F.col(value).alias("_value"), F.inline(steps))
    return sent.groupBy((F.col("cell_long") + F.col("step")).alias("cell_long"), *by).agg(F.sum(F.col("_value") * F.col("share")).alias(out))


def cell_severity(enriched: DataFrame, names: DataFrame, sectors: DataFrame) -> DataFrame:
    """Severity, contagion and local pressure of each cell, year and period with incidents.

    ``enriched`` are incidents with their label, ``names`` the cells' places, ``sectors`` census sectors with
    geometry. CONTAGIO_PONDERADO is the severity of the cells around, in the same year and period, weighted by
    distance. DENSIDADE is people per km² of the sector at the cell's centre, and PRESSAO_RISCO_LOCAL severity
    and contagion for each of them, null where nobody lives. Incidents without a date have no year and are left out.
    """
    by = ["ANO_REF", "PERIODO_DIA"]
    own = (enriched.filter("ANO_OCORRENCIA IS NOT NULL AND H3_INDEX IS NOT NULL")
           .groupBy(geo.cell_to_long(F.col("H3_INDEX")).alias("cell_long"), F.col("ANO_OCORRENCIA").alias("ANO_REF"), F.col("SAZON_PERIODO").alias("PERIODO_DIA"))
           .agg(F.first("H3_INDEX").alias("H3_INDEX"), F.count("*").alias("TOTAL_CRIMES"), F.sum("LABEL_PESO_RISCO").alias("INDICE_GRAVIDADE"))).checkpoint()
    near = spread_to_neighbours(own, by, "INDICE_GRAVIDADE", "CONTAGIO_PONDERADO")
    centre = geo.cell_centre(F.col("cell_long"))
    centres = own.select("H3_INDEX", "cell_long").distinct().select("H3_INDEX", centre.lon.alias("lon"), centre.lat.alias("lat"))
    lived = sectors.select("id_setor", F.when(F.col("area") > 0, F.col("pessoas") / F.col("area")).alias("DENSIDADE"))
    density = containing_shape(centres, sectors, "id_setor", "geometria").join(lived, "id_setor").select("H3_INDEX", "DENSIDADE")
    places = names.select("H3_INDEX", F.col("CIDADE").alias("NM_MUN"), F.col("BAIRRO").alias("NM_BAIRRO"))
    unknown = lambda c: F.coalesce(F.col(c), F.lit(text.UNKNOWN)).alias(c)
    contagion = F.coalesce("CONTAGIO_PONDERADO", F.lit(0.0))
    return own.join(near, ["cell_long", *by], "left").join(places, "H3_INDEX", "left").join(density, "H3_INDEX", "left").select(
        "H3_INDEX", *by, unknown("NM_MUN"), unknown("NM_BAIRRO"), "TOTAL_CRIMES", "INDICE_GRAVIDADE", contagion.alias("CONTAGIO_PONDERADO"), "DENSIDADE",
        F.when(F.col("DENSIDADE") > 0, (F.col("INDICE_GRAVIDADE") + contagion) / F.col("DENSIDADE")).alias("PRESSAO_RISCO_LOCAL"))


# --- incidents that follow each other ------------------------------------------------

def incidents_by_day(incidents: DataFrame) -> DataFrame:
    """(cell_long, day, n): different incidents of each cell and day; rows of one report there are one incident."""
    reports = incidents.filter("DATAOCORRENCIA IS NOT NULL AND H3_INDEX IS NOT NULL").groupBy("H3_INDEX", "DATAOCORRENCIA", "NUM_BO").agg(F.count("*").alias("rows"))
    n = F.when(F.col("NUM_BO").isNull(), F.col("rows")).otherwise(1)
    return reports.groupBy(geo.cell_to_long(F.col("H3_INDEX")).alias("cell_long"), F.unix_date("DATAOCORRENCIA").alias("day")).agg(F.sum(n).alias("n"))


def near_repeat(incidents: DataFrame, rings: int = 3, weeks: int = 13) -> DataFrame:
    """How many pairs of incidents lie so many cells (steps) and whole weeks apart, and how many chance would give.

    One row for each steps up to ``rings`` and each of the first ``weeks`` weeks. expected assumes that place and
    time have nothing to do with each other; ratio is null if it is 0. Rows without a date take no part.

    Incidents are summed by cell and day first, so the work depends on cells and days, not on how many incidents a
    cell has. Each pair of cells is looked at from one side only.
    """
    span = 7 * weeks
    by_day = incidents_by_day(incidents).checkpoint()
    within = lambda n: n * (n - 1) / 2
    steps = [(0, 0), *[s for s in neighbour_steps(rings) if s[0] > 0]]
    to = lambda shifts: F.inline(F.array(*[F.struct(F.lit(step).cast("long").alias("step"), F.lit(ring).alias("steps"), F.lit(shift).cast("long").alias("shift"))
                                           for step, ring in steps for shift in shifts if step or shift >= 0]))

    # Days are kept in blocks as long as the longest time between a pair, which then lies in one block or the next.
    blocks = by_day.groupBy("cell_long", F.floor(F.col("day") / span).alias("block")).agg(F.collect_list(F.struct("day", "n")).alias("days"))
    sent = blocks.select("cell_long", "block", F.col("days").alias("own"), to((-1, 0, 1))).select(
        (F.col("cell_long") + F.col("step")).alias("cell_long"), (F.col("block") + F.col("shift")).alias("block"), "steps", ((F.col("step") == 0) & (F.col("shift") == 0)).alias("same"), "own")
    met = sent.join(blocks, ["cell_long", "block"]).select("steps", "same", "days", F.explode("own").alias("a")).select("steps", "same", "a", F.explode("days").alias("b"))
    n = F.when(~F.col("same") | (F.col("a.day") < F.col("b.day")), F.col("a.n") * F.col("b.n")).when(F.col("a.day") == F.col("b.day"), within(F.col("a.n"))).otherwise(0)
    apart = F.abs(F.col("a.day") - F.col("b.day"))
    pairs = met.filter(apart < span).groupBy("steps", F.floor(apart / 7).cast("int").alias("weeks")).agg(F.sum(n.cast("long")).alias("pairs"))

    cells = by_day.groupBy("cell_long").agg(F.sum("n").alias("n"))
    beside = cells.select(F.col("n").alias("m"), "cell_long", to((0,))).select("m", "steps", (F.col("cell_long") + F.col("step")).alias("cell_long")).join(cells, "cell_long")
    by_steps = beside.groupBy("steps").agg(F.sum(F.when(F.col("steps") == 0, within(F.col("n"))).otherwise(F.col("n") * F.col("m")).cast("double")).alias("of_steps"))
    days = by_day.groupBy("day").agg(F.sum("n").alias("n"))
    later = days.select(F.col("n").alias("m"), "day", F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("apart")).select("m", "apart", (F.col("day") + F.col("apart")).alias("day")).join(days, "day")
    by_weeks = later.groupBy(F.floor(F.col("apart") / 7).cast("int").alias("weeks")).agg(
        F.sum(F.when(F.col("apart") == 0, within(F.col("n"))).otherwise(F.col("n") * F.col("m")).cast("double")).alias("of_weeks"))

    total = days.agg(F.sum("n")).first()[0] or 0
    rows = incidents.sparkSession.range((rings + 1) * weeks).select(F.floor(F.col("id") / weeks).cast("int").alias("steps"), (F.col("id") % weeks).cast("int").alias("weeks"))
    expected = F.coalesce(F.col("of_steps") * F.col("of_weeks") / F.lit(max(1.0, total * (total - 1) / 2)), F.lit(0.0))
    return (rows.join(pairs, ["steps", "weeks"], "left").join(by_steps, "steps", "left").join(by_weeks, "weeks", "left")
            .select("steps", "weeks", F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"), expected.alias("expected"))
            .withColumn("ratio", F.when(F.col("expected") > 0, F.col("pairs") / F.col("expected"))))


# --- roads near by -----------------------------------------------------------------

def incident_places(incidents: DataFrame) -> DataFrame:
    """(lon, lat, incidents, severity) of each place with incidents; null coordinates are one place."""
    return incidents.groupBy(F.col("LONGITUDE").alias("lon"), F.col("LATITUDE").alias("lat")).agg(
        F.count("*").alias("incidents"), F.sum(risk.severity_weight(F.col("RUBRICA"))).alias("severity"))


def planar_segments(lines: DataFrame, key: str, geometry: str = "geometry") -> DataFrame:
    """(key, ax, ay, bx, by) in metres for each segment; a line of one vertex is a segment of length 0."""
    metres = F.transform(geometry, lambda p: F.struct((p.lon * geo.METRES_PER_DEG_LON).alias("x"), (p.lat * geo.METRES_PER_DEG_LAT).alias("y")))
    pair = lambda a, b: F.struct(a.x.alias("ax"), a.y.alias("ay"), b.x.alias("bx"), b.y.alias("by"))
    segments = let(metres, lambda m: F.transform(F.sequence(F.lit(0), F.greatest(F.size(m) - 2, F.lit(0))), lambda i: pair(F.get(m, i), F.get(m, F.least(i + 1, F.size(m) - 1)))))
    return lines.filter(F.size(geometry) > 0).select(key, F.inline(segments))


def segment_tiles(segments: DataFrame, reach: float, size: float) -> DataFrame:
    """``segments`` with each tile (tx, ty) that may hold points within ``reach``.

    A long diagonal takes the tiles along its way, not those of its whole box.
    """
    tile = lambda v: F.floor(v / F.lit(size))
    low, high = F.least("ax", "bx"), F.greatest("ax", "bx")
    columns = segments.withColumn("tx", F.explode(F.sequence(tile(low - reach), tile(high + reach))))
    # The part of the segment whose points can be within reach of the column of tiles.
    west = F.greatest(low, F.col("tx") * size - reach)
    east = F.least(high, (F.col("tx") + 1) * size + reach)
    at = lambda x: F.when(F.col("bx") == F.col("ax"), F.lit(None)).otherwise(F.col("ay") + (x - F.col("ax")) * (F.col("by") - F.col("ay")) / (F.col("bx") - F.col("ax")))
    return (columns.withColumns({"_a": F.coalesce(at(west), F.col("ay")), "_b": F.coalesce(at(east), F.col("by"))})
            # A millimetre more, for rounding.
            .withColumn("ty", F.explode(F.sequence(tile(F.least("_a", "_b") - reach - 0.001), tile(F.greatest("_a", "_b") + reach + 0.001)))).drop("_a", "_b"))


def segment_distance(x: Column, y: Column, s: Column) -> Column:
    """Planar distance from a point to the nearest point of a segment."""
    dx, dy = s.bx - s.ax, s.by - s.ay
    length2 = dx * dx + dy * dy
    t = F.when(length2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), ((x - s.ax) * dx + (y - s.ay) * dy) / length2))).otherwise(0.0)
    return F.hypot(s.ax + t * dx - x, s.ay + t * dy - y)


def tiles_in_reach(segments: DataFrame, key: str, reach: float, size: float) -> DataFrame:
    """(tx, ty, ``key``, whole, segments): the tiles with points within ``reach`` of a line, and whether all their points are.

    A line has one row a tile, so a point meets it once however many of its segments are near.
    """
    corner = size * 0.5 ** 0.5
    segment = F.struct("ax", "ay", "bx", "by")
    middle = segment_distance((F.col("tx") + 0.5) * size, (F.col("ty") + 0.5) * size, segment)
    near = segment_tiles(segments, reach, size).withColumn("_middle", middle).filter(F.col("_middle") <= reach + corner + 0.001)
    # A millimetre each way, for rounding.
    return near.groupBy("tx", "ty", key).agg((F.min("_middle") <= reach - corner - 0.001).alias("whole"), F.collect_list(segment).alias("segments"))


def road_risk(roads: DataFrame, incidents: DataFrame, reach: float = ROAD_REACH_M, size: float = ROAD_TILE_M) -> DataFrame:
    """Incidents and severity within ``reach`` metres of each road (feature_id, road_class, geometry), in all and a kilometre.

    An incident counts once for each road it is near to. Roads without incidents have zeros; a road of one
    vertex has length 0 and no severity a kilometre.

    Incidents are summed by tile. A tile that lies within reach as a whole counts by its sum, so only incidents in
    tiles at the edge of a road's reach are looked at one by one.
    """
    segments = planar_segments(roads, "feature_id")
    near = tiles_in_reach(segments, "feature_id", reach, size).checkpoint()
    x, y = F.col("lon") * geo.METRES_PER_DEG_LON, F.col("lat") * geo.METRES_PER_DEG_LAT
    places = incident_places(incidents).filter("lon IS NOT NULL AND lat IS NOT NULL").select(
        x.alias("x"), y.alias("y"), "incidents", "severity", F.floor(x / size).alias("tx"), F.floor(y / size).alias("ty"))
    places = places.checkpoint()
    sums = [F.sum("incidents").alias("incidents"), F.sum("severity").alias("severity")]
    inside = places.groupBy("tx", "ty").agg(*sums).join(near.filter("whole").select("tx", "ty", "feature_id"), ["tx", "ty"])
    edge = places.join(near.filter("NOT whole"), ["tx", "ty"]).filter(F.exists("segments", lambda s: segment_distance(F.col("x"), F.col("y"), s) <= reach))
    hits = inside.select("feature_id", "incidents", "severity").union(edge.select("feature_id", "incidents", "severity")).groupBy("feature_id").agg(*sums)
    length = segments.groupBy("feature_id").agg((F.sum(F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"))) / 1000).alias("length_km"))
    severity = F.coalesce("severity", F.lit(0.0))
    return roads.select("feature_id", "road_class").join(length, "feature_id", "left").join(hits, "feature_id", "left").select(
        "feature_id", "road_class", F.coalesce("length_km", F.lit(0.0)).alias("length_km"), F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
        severity.alias("severity"), F.when(F.col("length_km") > 0, severity / F.col("length_km")).alias("severity_per_km"))


# --- census sectors ----------------------------------------------------------------

def shape_tiles(shapes: DataFrame, key: str, geometry: str) -> DataFrame:
    """The tiles (level, tx, ty) of each polygon: (key, rings), rings null for a tile that lies inside as a whole.

    Tiles of a level are 2^level degrees wide. Each polygon has the level at which it is four to eight tiles across, so
    small ones that lie close together share few tiles, and large ones don't have many. A tile at a border holds, for
    each ring, the edges at its height, which is all that a ray from a point in it can cross. Left out are tiles
    outside, and polygons whose key is larger than that of one which covers the whole tile.
    """
    tile = lambda v: F.floor(v / F.pow(F.lit(2.0), F.col("level")))
    span = lambda a, b, t: (tile(F.least(a, b)) <= t) & (tile(F.greatest(a, b)) >= t)
    box = geo.line_bbox(F.element_at(geometry, 1))
    across = F.greatest(F.col("box.max_lon") - F.col("box.min_lon"), F.col("box.max_lat") - F.col("box.min_lat"), F.lit(SMALLEST_SHAPE_DEG))
    rows = shapes.filter(F.size(geometry) > 0).select(key, F.col(geometry).alias("shape"), box.alias("box")).withColumn(
        "level", (F.ceil(F.log2(across)) - 3).cast("int")).withColumn(
        "ty", F.explode(F.sequence(tile(F.col("box.min_lat")), tile(F.col("box.max_lat")))))
    at_height = F.transform("shape", lambda ring: F.filter(geo.ring_edges(ring), lambda e: span(e.a.lat, e.b.lat, F.col("ty"))))
    tiles = rows.withColumn("rings", at_height).withColumn("tx", F.explode(F.sequence(tile(F.col("box.min_lon")), tile(F.col("box.max_lon")))))
    crossed = F.exists("rings", lambda ring: F.exists(ring, lambda e: span(e.a.lon, e.b.lon, F.col("tx"))))
    middle = lambda t: (F.col(t) + 0.5) * F.pow(F.lit(2.0), F.col("level"))
    inside = geo.edges_strictly_contain(F.col("rings"), middle("tx"), middle("ty"))
    tiles = tiles.withColumn("crossed", crossed).filter(F.col("crossed") | inside).select(
        key, "level", "tx", "ty", F.when(F.col("crossed"), F.col("rings")).alias("rings"))
    covering = F.min(F.when(F.col("rings").isNull(), F.col(key))).over(Window.partitionBy("level", "tx", "ty"))
    first = F.col("_covering").isNull() | (F.col(key) < F.col("_covering")) | (F.col("rings").isNull() & (F.col(key) == F.col("_covering")))
    return tiles.withColumn("_covering", covering).filter(first).drop("_covering")


def containing_shape(points: DataFrame, shapes: DataFrame, key: str, geometry: str) -> DataFrame:
    """``points`` (lon, lat, ...) that lie strictly inside a polygon, with the smallest ``key`` of those.

    Rows must differ. Only points in border tiles are tested against edges.
    """
    tiles = shape_tiles(shapes, key, geometry).checkpoint()
    # One row for each size of polygons.
    levels = [r[0] for r in tiles.select("level").distinct().collect()]
    tile = lambda c: F.floor(F.col(c) / F.pow(F.lit(2.0), F.col("level")))
    found = points.withColumn("level", F.explode(F.array(*[F.lit(n) for n in levels]).cast("array<int>"))).withColumns({"tx": tile("lon"), "ty": tile("lat")})
    found = found.join(tiles, ["level", "tx", "ty"]).filter(F.col("rings").isNull() | geo.edges_strictly_contain(F.col("rings"), F.col("lon"), F.col("lat")))
    return found.groupBy(*points.columns).agg(F.min(key).alias(key))


def sector_risk_rates(incidents: DataFrame, sectors: DataFrame) -> DataFrame:
    """Incidents and severity in each sector (id_setor, pessoas, geometria), in all and per 1,000 residents.

    One more row, without id_setor, has the incidents in no sector or without coordinates, so all rows together
    have all incidents. An incident in several sectors belongs to the smallest id.
    """
    places = incident_places(incidents).checkpoint()
    sums = [F.sum("incidents").alias("incidents"), F.sum("severity").alias("severity")]
    located = containing_shape(places.filter("lon IS NOT NULL AND lat IS NOT NULL"), sectors, "id_setor", "geometria").groupBy("id_setor").agg(*sums).checkpoint()
    total = places.withColumn("sign", F.lit(1)).select("sign", "incidents", "severity").union(located.select(F.lit(-1), "incidents", "severity"))
    rest = total.agg(F.sum(F.col("sign") * F.col("incidents")).alias("incidents"), F.sum(F.col("sign") * F.col("severity")).alias("severity"))
    rows = sectors.select("id_setor", "pessoas").join(located, "id_setor", "left").unionByName(rest, allowMissingColumns=True)
    severity = F.coalesce("severity", F.lit(0.0))
    return rows.select("id_setor", "pessoas", F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"), severity.alias("severity"),
                       F.when(F.col("pessoas") > 0, 1000 * severity / F.col("pessoas")).alias("severity_per_1000"))
