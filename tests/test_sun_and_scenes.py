import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tessera.functions.solar import with_sun, zenith_under_sun
from tessera.operators.regrid import to_fine_grid
from tessera.operators.tiles import scene_polygons
from tessera.plans.coarse import PREDICTORS, RESPONSES, spectral_coefficients
from tessera.sources.tables import read_or_empty
from tessera.streaming.fusion_stream import STATE_SCHEMA


@pytest.mark.parametrize("moment, declination, minutes", [  # solstices and the extremes of the equation of time
    (dt.datetime(2024, 6, 20, 20, 51), 23.44, -1.7),
    (dt.datetime(2024, 12, 21, 9, 20), -23.44, 1.9),
    (dt.datetime(2024, 11, 3, 12, 0), -15.2, 16.4),
    (dt.datetime(2024, 2, 11, 12, 0), -14.1, -14.2),
])
def test_sun_position(spark, moment, declination, minutes):
    seconds = moment.replace(tzinfo=dt.timezone.utc).timestamp()
    noon = 12 * 60 - minutes  # of a sundial at longitude 0
    row = with_sun(spark.createDataFrame([(seconds,)], "s double"), "s").select(
        F.degrees("declination").alias("d"), "noon_shift",
        zenith_under_sun(F.lit(seconds - seconds % 86400 + noon * 60), F.lit(declination), F.lit(0.0)).alias("z")).first()
    # values of a mean year; the leap-year cycle moves them by up to half a day's change
    assert row.d == pytest.approx(declination, abs=0.16)
    assert row.noon_shift == pytest.approx(minutes, abs=0.25)
    assert row.z == pytest.approx(0, abs=0.15)


def test_fine_grid_ends_with_the_tile(spark):
    rows = spark.createDataFrame([(3657, 1), (3659, 1), (1, 3659)], "row int, col int")
    assert [tuple(r) for r in to_fine_grid(rows).collect()] == [(1567, 0)]


def test_repeated_requests_give_one_polygon(spark):
    metadata = json.dumps({"StandardMetadata": {"SceneBoundaryLatLonWKT": "POLYGON ((1 2, 3 4, 5 6, 1 2))"}})
    rows = spark.createDataFrame([(1, metadata), (1, metadata), (2, metadata)], "request_id long, metadata string")
    assert scene_polygons(rows).groupBy("request_id").count().orderBy("request_id").collect() == [(1, 4), (2, 4)]


def test_regression_keeps_scenes_without_a_complete_cell(spark):
    day, bands = dt.date(2024, 2, 1), [*PREDICTORS.values(), *RESPONSES.values()]
    rows = []
    for k in range(12):  # responses are 0.1 + 2 red - nir + 0.5 swir1
        x = [0.1 + 0.01 * k, 0.3 + 0.02 * (k * k % 7), 0.2 + 0.03 * (k * 5 % 11)]
        y = 0.1 + 2 * x[0] - x[1] + 0.5 * x[2]
        rows += [("full", day, "1km", k, 0, b, v) for b, v in zip(bands, [*x, y, y, y])]
    rows.append(("part", day, "1km", 0, 0, bands[0], 0.5))
    found = spectral_coefficients(spark.createDataFrame(
        rows, "tile string, date date, grid string, row int, col int, band string, value double")).collect()
    assert sorted((r.tile, r.n) for r in found) == [("full", 12)] * 3 + [("part", 0)] * 3
    for r in found:
        expected = [0.1, 2, -1, 0.5] if r.tile == "full" else [None] * 4
        assert [r.c0, r.c1, r.c2, r.c3] == (pytest.approx(expected) if r.n else expected)


def test_saved_state_is_read_by_uri(spark, tmp_path):
    uri = f"file://{tmp_path}/state"
    assert read_or_empty(spark, uri, STATE_SCHEMA).count() == 0
    row = ("99ZZZ", "NDVI", dt.date(2024, 2, 1), "field", 1, 2, 0.5, 0.1)
    spark.createDataFrame([row], STATE_SCHEMA).write.partitionBy("tile", "date").parquet(uri)
    assert [tuple(r) for r in read_or_empty(spark, uri, STATE_SCHEMA).select(
        "tile", "variable", "date", "kind", "row", "col", "mean", "sd").collect()] == [row]
