"""Tile footprints, coarse-tile cover and point-to-tile assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geo import (
    latlon_to_sinusoidal, sinusoidal_tile_hv, tile_name, utm_to_latlon, utm_zone,
)

WKT_POINT = r"(-?[0-9.eE+-]+)\s+(-?[0-9.eE+-]+)"


def footprints(tiles: DataFrame, buffer: float = 0.0) -> DataFrame:
    """CRS, box, buffered box, centre and geographic corner ring (NW, NE, SE, SW, NW) per tile."""
    zone = utm_zone(F.col("epsg"))
    x = tiles.select(
        "tile", F.concat(F.lit("EPSG:"), F.col("epsg").cast("string")).alias("crs"),
        "xmin", "ymin", "xmax", "ymax",
        (F.col("xmin") - buffer).alias("bxmin"), (F.col("ymin") - buffer).alias("bymin"),
        (F.col("xmax") + buffer).alias("bxmax"), (F.col("ymax") + buffer).alias("bymax"),
        ((F.col("xmin") + F.col("xmax")) / 2).alias("cx"), ((F.col("ymin") + F.col("ymax")) / 2).alias("cy"),
        zone.alias("zone"),
    )
    lat, lon = utm_to_latlon(F.col("cx"), F.col("cy"), F.col("zone"))
    x = x.select("*", lat.alias("lat"), lon.alias("lon"))
    corners = [("xmin", "ymax"), ("xmax", "ymax"), ("xmax", "ymin"), ("xmin", "ymin")]
    ring = []
    for i, (cx, cy) in enumerate(corners):
        la, lo = utm_to_latlon(F.col(cx), F.col(cy), F.col("zone"))
        x = x.select("*", lo.alias(f"_rx{i}"), la.alias(f"_ry{i}"))
        ring.append(F.struct(F.col(f"_rx{i}").alias("x"), F.col(f"_ry{i}").alias("y")))
    ring.append(ring[0])
    return x.select("tile", "crs", "xmin", "ymin", "xmax", "ymax", "bxmin", "bymin", "bxmax", "bymax",
                    "cx", "cy", "lat", "lon", F.array(*ring).alias("ring"))


def assign_points(points: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Adds sinusoidal x, y, tile h, v, tile name and ``valid`` (|lat| <= 90, |lon| <= 180)."""
    valid = F.col(lat).isNotNull() & F.col(lon).isNotNull() & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    x, y = latlon_to_sinusoidal(F.col(lat), F.col(lon))
    p = points.select("*", valid.alias("valid")).select("*", F.when(F.col("valid"), x).alias("x"),
                                                        F.when(F.col("valid"), y).alias("y"))
    h, v = sinusoidal_tile_hv(F.col("x"), F.col("y"))
    p = p.select("*", h.alias("h"), v.alias("v"))
    return p.withColumn("tile_name", F.when(F.col("valid"), tile_name(F.col("h"), F.col("v"))))


def cover(tiles: DataFrame) -> DataFrame:
    """Coarse tiles reached by the four corners of each fine tile's footprint, with corner counts."""
    fp = footprints(tiles)
    corners = fp.select("tile", F.explode(F.slice("ring", 1, 4)).alias("p")) \
        .select("tile", F.col("p.x").alias("lon"), F.col("p.y").alias("lat")).distinct()
    a = assign_points(corners).filter("valid")
    return a.groupBy("tile", F.col("tile_name").alias("coarse_tile")).agg(
        F.count(F.lit(1)).cast("int").alias("n_corners"))


def source_tiles(tiles: DataFrame, margin: float = 5000.0) -> DataFrame:
    """Every coarse tile that a cell of each fine tile can lie in.

    These are the tiles that the sinusoidal box around the four corners reaches.
    Straight tile edges bend by less than 2 km there, which ``margin`` covers.
    """
    corners = footprints(tiles).select("tile", F.explode(F.slice("ring", 1, 4)).alias("p")) \
        .select("tile", F.col("p.x").alias("lon"), F.col("p.y").alias("lat"))
    box = assign_points(corners).filter("valid").groupBy("tile").agg(
        (F.min("x") - margin).alias("x0"), (F.max("x") + margin).alias("x1"),
        (F.min("y") - margin).alias("y0"), (F.max("y") + margin).alias("y1"))
    left, upper = sinusoidal_tile_hv(F.col("x0"), F.col("y1"))
    right, lower = sinusoidal_tile_hv(F.col("x1"), F.col("y0"))
    reached = box.select("tile", upper.alias("upper"), lower.alias("lower"), F.explode(F.sequence(left, right)).alias("h"))
    reached = reached.select("tile", "h", F.explode(F.sequence("upper", "lower")).alias("v"))
    return reached.select("tile", tile_name(F.col("h"), F.col("v")).alias("coarse_tile"))


def scene_polygons(requests: DataFrame) -> DataFrame:
    """(request_id, vertex, lon, lat) of each request's scene boundary polygon.

    Requests whose metadata or polygon does not parse give no vertices.
    """
    wkt = F.get_json_object("metadata", "$.StandardMetadata.SceneBoundaryLatLonWKT")
    body = F.regexp_extract(wkt, r"^\s*POLYGON\s*\(\(\s*([^()]*)\)\)\s*$", 1)
    r = requests.dropDuplicates(["request_id"]).select("request_id", body.alias("body")).filter(F.col("body") != "")
    pts = r.select("request_id", F.posexplode(F.split("body", r"\s*,\s*")).alias("vertex", "pt"))
    lon = F.regexp_extract("pt", r"^\s*" + WKT_POINT + r"\s*$", 1)
    lat = F.regexp_extract("pt", r"^\s*" + WKT_POINT + r"\s*$", 2)
    pts = pts.select("request_id", "vertex", lon.try_cast("double").alias("lon"),
                     lat.try_cast("double").alias("lat"))
    bad = pts.filter(F.col("lon").isNull() | F.col("lat").isNull()).select("request_id").distinct()
    return pts.join(bad, "request_id", "left_anti")


def _edges(ring: str) -> str:
    return f"transform(sequence(1, size({ring}) - 1), i -> named_struct('a', {ring}[i - 1], 'b', {ring}[i]))"


def _orient(p: str, q: str, r: str) -> str:
    return f"(({q}.x - {p}.x) * ({r}.y - {p}.y) - ({q}.y - {p}.y) * ({r}.x - {p}.x))"


_SEGMENTS_MEET = (
    "({d1} * {d2} <= 0 AND {d3} * {d4} <= 0 AND "
    "least(e.a.x, e.b.x) <= greatest(f.a.x, f.b.x) AND least(f.a.x, f.b.x) <= greatest(e.a.x, e.b.x) AND "
    "least(e.a.y, e.b.y) <= greatest(f.a.y, f.b.y) AND least(f.a.y, f.b.y) <= greatest(e.a.y, e.b.y))"
).format(d1=_orient("f.a", "f.b", "e.a"), d2=_orient("f.a", "f.b", "e.b"),
         d3=_orient("e.a", "e.b", "f.a"), d4=_orient("e.a", "e.b", "f.b"))


def _inside(point: str, ring: str) -> str:
    """Crossing-number test of a point against a closed ring."""
    crossing = (f"((g.a.y > {point}.y) != (g.b.y > {point}.y)) AND "
                f"({point}.x < (g.b.x - g.a.x) * ({point}.y - g.a.y) / (g.b.y - g.a.y) + g.a.x)")
    return f"(size(filter({_edges(ring)}, g -> {crossing})) % 2 = 1)"


def polygons_intersect(ring_a: str, ring_b: str):
    """Closed planar polygons share a point: edges meet, or one holds a vertex of the other."""
    meet = f"exists({_edges(ring_a)}, e -> exists({_edges(ring_b)}, f -> {_SEGMENTS_MEET}))"
    return F.expr(f"{meet} OR {_inside(f'{ring_a}[0]', ring_b)} OR {_inside(f'{ring_b}[0]', ring_a)}")


def _buckets(ring: str):
    xs = f"transform({ring}, p -> p.x)"
    ys = f"transform({ring}, p -> p.y)"
    return F.expr(f"flatten(transform(sequence(cast(floor(array_min({xs})) as int), "
                  f"cast(floor(array_max({xs})) as int)), bx -> transform(sequence(cast(floor(array_min({ys})) as int), "
                  f"cast(floor(array_max({ys})) as int)), by -> named_struct('bx', bx, 'by', by))))")


def intersecting(vertices: DataFrame, footprint_rows: DataFrame) -> DataFrame:
    """(request_id, tile) pairs whose polygons intersect, planar in degrees.

    Candidates meet through an equi-join on 1-degree buckets of their bounding
    boxes (no cross join); exact edge and containment tests run on candidates only.
    """
    polys = vertices.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("vertex", F.col("lon").alias("x"), F.col("lat").alias("y"))))
        .alias("v")).select("request_id", F.expr("transform(v, p -> named_struct('x', p.x, 'y', p.y))").alias("pa"))
    polys = polys.filter(F.size("pa") >= 2)
    a = polys.select("request_id", "pa", F.explode(_buckets("pa")).alias("bk"))
    b = footprint_rows.select("tile", F.col("ring").alias("pb")).select("tile", "pb", F.explode(_buckets("pb")).alias("bk"))
    cand = a.join(b, "bk").select("request_id", "tile", "pa", "pb").dropDuplicates(["request_id", "tile"])
    return cand.filter(polygons_intersect("pa", "pb")).select("request_id", "tile")
