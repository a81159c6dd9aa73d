"""Values of the steps that feed every product, worked out by hand or by plain numpy."""
import datetime as dt

import numpy as np
import pytest

from tessera.operators import atmosphere, grids, regrid
from tessera.plans import products
from tessera.sources.tables import Tables

DAY = dt.date(2024, 2, 1)
CELLS = "tile string, date date, variable string, row int, col int, value double"


def test_mosaic_takes_the_first_valid_source(spark):
    rows = [("T", DAY, "NDVI", 0, 0, "h09v05", 0.9), ("T", DAY, "NDVI", 0, 0, "h08v05", 0.8), ("T", DAY, "NDVI", 0, 1, "h08v05", None),
            ("T", DAY, "NDVI", 0, 1, "h09v04", 0.4), ("T", DAY, "NDVI", 0, 2, "h08v05", None)]
    found = regrid.mosaic(spark.createDataFrame(rows, CELLS.replace("value", "source_tile string, value"))).collect()
    assert {r.col: (r.value, r.source_tile) for r in found} == {0: (0.8, "h08v05"), 1: (0.4, "h09v04"), 2: (None, None)}


def test_calendar_has_every_day(spark):
    later = DAY + dt.timedelta(days=2)
    rows = spark.createDataFrame([("T", DAY, "NDVI", 0, 0, 0.1), ("T", later, "NDVI", 0, 0, 0.3), ("T", later, "NDVI", 5, 5, 0.5)], CELLS)
    found = {(r.row, r.date.day): r.value for r in regrid.densify(rows).collect()}
    assert found == {(0, 1): 0.1, (0, 2): None, (0, 3): 0.3, (5, 1): None, (5, 2): None, (5, 3): 0.5}


def test_average_is_weighted_by_overlap(spark):
    rows = spark.createDataFrame([("T", 0, 0, 1.0), ("T", 0, 1, 2.0), ("T", 0, 2, 4.0), ("T", 1, 0, None)], "tile string, row int, col int, value double")
    found = {(r.row, r.col): (r.value, r.n_valid) for r in regrid.overlap_average(rows, 30.0, 70.0, ["tile"]).collect()}
    assert found == {(0, 0): (pytest.approx((30 + 60 + 40) / 70), 3), (0, 1): (4.0, 1)}


@pytest.mark.parametrize("side, changes", [(6, True), (5, False)])
def test_calibration_applies_the_fitted_line(spark, side, changes):
    cells = [(r, c, 0.2 + 0.01 * r + 0.03 * (c * c % 5)) for r in range(side) for c in range(side)]
    fine = spark.createDataFrame([("T", DAY, "NDVI", 7 * r + k, 7 * c, x + (k - 1) * 0.02) for r, c, x in cells for k in range(3)], CELLS)
    coarse = spark.createDataFrame([("T", DAY, "NDVI", r, c, 0.1 + 2 * x) for r, c, x in cells], CELLS)
    found = {(r.row, r.col): r for r in products.calibrated(fine, coarse).collect()}
    assert len(found) == 3 * side * side
    for r, c, x in cells:
        got, before = found[7 * r, 7 * c], x - 0.02
        assert got.value == pytest.approx(0.1 + 2 * before if changes else before) and got.n_pairs == side * side


def test_calibration_moves_no_cells_to_their_scene(spark):
    rows = spark.createDataFrame([("T", DAY, "NDVI", 0, 0, 0.2)], CELLS)
    plan = products.calibrated(rows, rows)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_variance_of_consecutive_days(spark, monkeypatch):
    values = [0.3, 0.35, 0.31, None, 0.4, 0.38, 0.42, 0.41]  # on the eight days up to the target
    day = lambda k: DAY + dt.timedelta(days=k)
    rows = [("T", day(k), v, r, 0, x) for k, x in enumerate(values) for v, r, x in (
        ("NDVI", 0, x), ("NDVI", 1, x if x else 0.33), ("albedo", 0, x if x else 0.33))]
    monkeypatch.setattr(products, "nrt_mosaic", lambda _: spark.createDataFrame(rows, CELLS))
    found = {(r.variable, r.row): (r.n_obs, r.variance) for r in products.variances(
        Tables(spark, ""), spark.createDataFrame([("T", day(7))], "tile string, target_date date")).collect()}
    spread = np.var(np.diff([x or 0.33 for x in values]), ddof=1)
    assert found["NDVI", 0] == (7, 1e-4)  # too few days
    assert found["NDVI", 1] == (8, pytest.approx(products.N_EFF["NDVI"] * spread))
    assert found["albedo", 0] == (8, pytest.approx(products.N_EFF["albedo"] * spread))


def test_aerosol_is_interpolated_to_the_overpass(spark):
    at = lambda d, h: dt.datetime(2024, 2, d, h)
    rows = [(1, "T", 0, 0, at(1, 6), 0.2), (1, "T", 0, 0, at(1, 6), 0.2), (2, "T", 0, 0, at(1, 12), 0.4), (3, "T", 0, 0, at(2, 6), None),
            (4, "T", 0, 0, at(2, 18), 0.5), (5, "T", 1, 0, at(1, 6), 0.7)]
    found = {(r.row, r.date.day): r.aot for r in atmosphere.aerosol_at_overpass(
        spark.createDataFrame(rows, "sample_id long, tile string, row int, col int, time timestamp_ntz, aot double")).collect()}
    assert found == {(0, 1): pytest.approx(0.2 + 0.2 * 4.5 / 6), (0, 2): pytest.approx(0.4 + 0.1 * 22.5 / 30), (1, 1): None}


def test_atmosphere_is_clipped_and_filled(spark):
    rows = [("T", DAY, 0, 0, 0.05, 30.0), ("T", DAY, 0, 1, 1.5, -1.0), ("T", DAY, 0, 2, None, 50.0), ("U", DAY, 0, 0, 0.5, 95.0)]
    found = {(r.tile, r.col): (r.aot, r.sza) for r in atmosphere.impute_scene(
        spark.createDataFrame(rows, "tile string, date date, row int, col int, aot double, sza double")).collect()}
    assert found == {("T", 0): (0.1, 30.0), ("T", 1): (0.97, 40.0), ("T", 2): (pytest.approx(0.535), 50.0), ("U", 0): (0.5, 45.0)}


def test_neighbourhoods_hold_each_fine_cell(spark):
    tiles = spark.createDataFrame([("T", 0.0, 0.0, 1000.0, 1500.0)], "tile string, xmin double, ymin double, xmax double, ymax double")
    found = [tuple(r) for r in grids.members(tiles, 70.0, 490.0).collect()]
    expected = {("T", R, C, r, c, (r // 7, c // 7) == (R, C)) for R in range(3) for C in range(2) for r in range(21) for c in range(14)
                if abs(r // 7 - R) <= 1 and abs(c // 7 - C) <= 1}
    assert len(found) == len(expected) and set(found) == expected
