"""Declared schemas of the stored input tables.

Tables are always read with these schemas so that a drifting file cannot change
column types under a job.  Timestamps are UTC wall-clock values without a zone.
"""

from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, DateType, DoubleType, IntegerType,
    LongType, StringType, StructField, StructType, TimestampNTZType,
)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


LAYER = _s(("name", StringType()), ("fill", IntegerType()), ("scale", DoubleType()),
           ("dn", ArrayType(IntegerType())))

FINE_CHUNKS = _s(
    ("chunk_id", LongType()), ("granule", StringType()), ("sensor", StringType()),
    ("tile", StringType()), ("band", StringType()), ("time", TimestampNTZType()),
    ("row0", IntegerType()), ("col0", IntegerType()), ("width", IntegerType()),
    ("fill", IntegerType()), ("scale", DoubleType()), ("dn", ArrayType(IntegerType())),
    ("received_at", TimestampNTZType()),
)

COARSE_GRANULES = _s(
    ("chunk_id", LongType()), ("granule", StringType()), ("product", StringType()),
    ("tile", StringType()), ("date", DateType()), ("grid", StringType()),
    ("row0", IntegerType()), ("col0", IntegerType()), ("width", IntegerType()),
    ("layers", ArrayType(LAYER)), ("received_at", TimestampNTZType()),
)

AEROSOL_SAMPLES = _s(
    ("sample_id", LongType()), ("tile", StringType()), ("row", IntegerType()),
    ("col", IntegerType()), ("time", TimestampNTZType()), ("aot", DoubleType()),
)

UTM_TILES = _s(
    ("tile", StringType()), ("epsg", IntegerType()), ("xmin", DoubleType()),
    ("ymin", DoubleType()), ("xmax", DoubleType()), ("ymax", DoubleType()),
    ("is_land", BooleanType()),
)

RUN_REQUESTS = _s(
    ("request_id", LongType()), ("tile", StringType()), ("orbit", IntegerType()),
    ("scene", IntegerType()), ("build", StringType()), ("counter", IntegerType()),
    ("overpass_time", TimestampNTZType()), ("prior_granule", StringType()),
    ("submitted_at", TimestampNTZType()), ("metadata", StringType()),
)

SEARCH_FEEDS = _s(
    ("feed_id", LongType()), ("tile", StringType()), ("sensor", StringType()),
    ("start_date", DateType()), ("end_date", DateType()),
    ("queried_at", TimestampNTZType()), ("body", StringType()),
)

DIR_LISTINGS = _s(
    ("listing_id", LongType()), ("url", StringType()),
    ("fetched_at", TimestampNTZType()), ("html", StringType()),
)

MANIFESTS = _s(("path", StringType()), ("xml", StringType()))

ARCHIVE_FILES = _s(
    ("file_id", LongType()), ("path", StringType()), ("length", LongType()),
    ("modified_at", TimestampNTZType()), ("content", BinaryType()),
)

DIFFUSE_LUT = _s(("sza_bin", IntegerType()), ("aot_bin", IntegerType()), ("fraction", DoubleType()))

FUSION_STATES = _s(
    ("state_id", LongType()), ("tile", StringType()), ("date", DateType()), ("variable", StringType()),
    ("kind", StringType()), ("row", IntegerType()), ("col", IntegerType()), ("mean", DoubleType()), ("sd", DoubleType()),
)

TABLES = {
    "fine_chunks": FINE_CHUNKS,
    "coarse_granules": COARSE_GRANULES,
    "aerosol_samples": AEROSOL_SAMPLES,
    "utm_tiles": UTM_TILES,
    "run_requests": RUN_REQUESTS,
    "search_feeds": SEARCH_FEEDS,
    "dir_listings": DIR_LISTINGS,
    "manifests": MANIFESTS,
    "archive_files": ARCHIVE_FILES,
    "fusion_states": FUSION_STATES,
    "diffuse_lut": DIFFUSE_LUT,
}
