import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import grids
from tessera.plans import fusion, jobs, products
from tessera.plans.fusion import filtered, stitched, window_groups
from tessera.sources.tables import Tables

# A made-up 1470 m x 1470 m tile: 21 fine cells of 70 m, 3 coarse cells of 490 m per side.
SMALL_TILE = [("99ZZZ", 32610, 100000.0, 200000.0, 101470.0, 201470.0, True)]
TILE_SCHEMA = "tile string, epsg int, xmin double, ymin double, xmax double, ymax double, is_land boolean"


def test_neighbors_and_degrees(spark):
    tiles = spark.createDataFrame(SMALL_TILE, TILE_SCHEMA)
    nb = grids.neighbors(tiles, 490.0).collect()
    deg = {r.cell_id: r.degree for r in nb}
    assert deg[0] == 3 and deg[4] == 8 and len(nb) == 4 * 3 + 4 * 5 + 8
    with_self = grids.neighbors(tiles, 490.0, include_self=True, column_major=True).collect()
    assert {r.degree for r in with_self if r.cell_id == 4} == {9}


def test_uniform_footprint_ratio_7_and_14(spark):
    tiles = spark.createDataFrame(SMALL_TILE, TILE_SCHEMA)
    f = grids.footprint(tiles, 490.0, 70.0, "uniform")
    per = f.groupBy("sensor_row", "sensor_col").agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("w")).collect()
    assert {r.n for r in per} == {49} and all(abs(r.w - 1) < 1e-12 for r in per)
    big = spark.createDataFrame([("99ZZY", 32610, 0.0, 0.0, 1960.0, 1960.0, True)], TILE_SCHEMA)
    per14 = grids.footprint(big, 980.0, 70.0, "uniform").groupBy("sensor_row", "sensor_col").count().collect()
    assert {r["count"] for r in per14} == {196}


def test_gaussian_footprint_normalised(spark):
    tiles = spark.createDataFrame(SMALL_TILE, TILE_SCHEMA)
    g = grids.footprint(tiles, 490.0, 70.0, "gaussian", 1.0)
    sums = g.groupBy("sensor_row", "sensor_col").agg(F.sum("weight").alias("w")).collect()
    assert all(abs(r.w - 1) < 1e-12 for r in sums)


def test_members_flag_own_children(spark):
    tiles = spark.createDataFrame(SMALL_TILE, TILE_SCHEMA)
    m = grids.members(tiles, 70.0, 490.0)
    centre = m.filter((F.col("coarse_row") == 1) & (F.col("coarse_col") == 1))
    assert centre.count() == 9 * 49 and centre.filter("own").count() == 49
    assert m.filter((F.col("coarse_row") == 0) & (F.col("coarse_col") == 0)).count() == 4 * 49


def test_halo_window_sizes(spark):
    rows = [(r, c) for r in range(21) for c in range(21)]
    df = spark.createDataFrame(rows, "row int, col int").select(
        "*", F.lit(70.0).alias("osize"), F.lit(490.0).alias("csize"), F.lit(3).alias("n_win"))
    h = grids.halo(df, "osize", 70.0, "csize", 100.0, "n_win")
    sizes = {(r.win_row, r.win_col): r["count"] for r in h.groupBy("win_row", "win_col").count().collect()}
    assert sizes[(1, 1)] == 11 * 11
    assert sizes[(0, 0)] == 9 * 9
    rows1 = h.filter((F.col("win_row") == 1) & (F.col("win_col") == 1)).agg(F.min("row"), F.max("row")).first()
    assert tuple(rows1) == (5, 15)


def test_stitch_owner_columns(spark):
    a = 7
    cols = [0, 7, 8, 14, 15]
    rows = []
    for c in cols:
        for K in range(3):
            if K * a - 1 <= c <= (K + 1) * a:
                rows.append(("99ZZZ", dt.date(2024, 2, 1), "", "NDVI", 0, K, 0, c, float(K), 0.1, 0.0, 0.0))
    df = spark.createDataFrame(rows, "tile string, target_date date, prior string, variable string, win_row int, win_col int, "
                                     "row int, col int, mean double, sd double, bias_mean double, bias_sd double")
    got = {r.col: r.win_col for r in stitched(df).collect()}
    assert [got[c] for c in cols] == [0, 0, 1, 1, 2]
    # without the owner's window its cells stay out, though others cover them
    got = {r.col: r.win_col for r in stitched(df.filter("win_col <> 1")).collect()}
    assert got == {0: 0, 7: 0, 15: 2}


def _days(n):
    return [dt.date(2024, 2, 1) + dt.timedelta(days=i) for i in range(n)]


def _window_obs():
    days = _days(5)
    rng = np.random.default_rng(1)
    rows = []
    for i, d in enumerate(days):
        if i in (1, 3):
            for r, c in [(0, 0), (1, 2), (2, 1)]:
                rows.append(("fine", d, r, c, 0.4 + rng.normal(0, 0.01), np.nan))
        rows.append(("coarse", d, 0, 0, 0.42 + rng.normal(0, 0.01), np.nan))
    return days, pd.DataFrame(rows, columns=["source", "date", "row", "col", "value", "sd"])


def test_jobs_with_different_priors_keep_apart(spark, monkeypatch):
    day = lambda n: dt.date(2024, 2, n)
    layer = "tile string, date date, variable string, row int, col int, value double"
    # an unobserved coarse cell, one that was observed on day 7 only, and one with observations every day
    mosaic = [("T", day(7), "NDVI", 8, 8, 0.6), *(("T", day(n), "NDVI", 2, 2, 0.5) for n in range(3, 11))]
    state = [(k, "T", day(n), "NDVI", kind, row, col, mean, sd) for k, (n, kind, row, col, mean, sd) in enumerate([
        (8, "field", 31, 31, 0.1, 0.1), (8, "field", 31, 31, 0.7, 0.001), (8, "field", 32, 32, None, None), (5, "field", 31, 31, 0.4, 0.002)])]
    t = Tables(spark, "").replacing(
        utm_tiles=spark.createDataFrame([("T", 0.0, 9800.0)], "tile string, xmin double, xmax double"), archive_files=None,
        fusion_states=spark.createDataFrame(
            state, "state_id long, tile string, date date, variable string, kind string, row int, col int, mean double, sd double"))
    t._shared["fine_series"] = spark.createDataFrame([], layer)
    windows = spark.createDataFrame([("T", "NDVI", k, k, 140, 490.0) for k in (2, 4, 8)],
                                    "tile string, variable string, win_row int, win_col int, n_fine int, csize double")
    monkeypatch.setattr(fusion, "seen_windows", lambda *_: windows)
    monkeypatch.setattr(products, "nrt_mosaic", lambda _: spark.createDataFrame(mosaic, layer))
    monkeypatch.setattr(products, "imagery_of", lambda tables, _: tables)
    priors = {1: day(8), 2: day(5), 3: day(8)}
    monkeypatch.setattr(jobs, "priors", lambda rows, _: spark.createDataFrame(
        [(k, "T", day(10), v) for k, v in priors.items()], "request_id long, tile string, target_date date, prior_date date").join(
            rows.select("request_id"), "request_id", "left_semi"))
    job = spark.createDataFrame([(k, "T", day(10), f"P{k}") for k in priors], "request_id long, tile string, target_date date, product_id string")

    def run(rows):
        groups = window_groups(t, rows)
        found = stitched(filtered(groups)).join(fusion.products_of(t, rows), ["tile", "target_date", "prior"]).collect()
        return {(r.product_id, r.row, r.col): (round(r["mean"], 9), round(r.sd, 9)) for r in found}

    both = run(job)
    assert len(both) == 3 * 3 * 49
    for k in priors:  # each as in a run of its own
        assert {key: v for key, v in both.items() if key[0] == f"P{k}"} == run(job.filter(f"request_id = {k}"))
    assert both["P1", 60, 60] == (0.3, pytest.approx((1e-4 + 2e-4) ** 0.5, abs=1e-6))
    assert both["P2", 60, 60][0] > 0.5  # only this job's days reach back to the observation
    assert both["P1", 31, 31] == (0.7, pytest.approx((1e-6 + 2e-4) ** 0.5, abs=1e-6)) and both["P2", 31, 31][0] == 0.4
    assert 0.3 < both["P1", 17, 17][0] < both["P2", 17, 17][0] < 0.5


def test_markov_covariance_makes_one_matrix_for_each_window_shape(spark, monkeypatch):
    rows = [("T", "NDVI", "window", i, 0, 3 * i, 3 * i + 2, 0, 1 + i // 3) for i in range(4)]
    windows = spark.createDataFrame(rows, "tile string, variable string, source string, win_row int, win_col int, r0 int, r1 int, c0 int, c1 int")
    monkeypatch.setattr(fusion, "daily_groups", lambda *_: windows)
    found = fusion.markov_covariance(spark, "", 2.0, 0.9).toPandas()
    assert len(found) == 3 * 36 + 81
    for _, _, _, i, _, r0, r1, c0, c1 in rows:
        cells = [(r, c) for r in range(r0, r1 + 1) for c in range(c0, c1 + 1)]
        near = np.array([[float(a != b and max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= 1) for b in cells] for a in cells])
        expected = np.linalg.inv((np.diag(near.sum(1)) - 0.9 * near) / 2.0)
        own = {(r.row_i, r.col_i, r.row_j, r.col_j): r.cov for r in found[found.win_row == i].itertuples()}
        assert len(own) == len(cells) ** 2
        assert all(abs(own[a + b] - expected[m, n]) < 1e-9 for m, a in enumerate(cells) for n, b in enumerate(cells))


def test_spatial_covariance_spreads_pairs_over_tasks(spark, monkeypatch):
    day = dt.date(2024, 2, 10)
    rows = [("T", day, "NDVI", source, i, 0, 1e-3, 3 * i, 3 * i + 1, 0, 1) for i in range(6) for source in ("window", "fine")]
    windows = spark.createDataFrame(rows, "tile string, target_date date, variable string, source string, win_row int, win_col int, "
                                          "p1 double, r0 int, r1 int, c0 int, c1 int")
    monkeypatch.setattr(fusion, "daily_groups", lambda *_: windows)
    monkeypatch.setattr(fusion, "PAIRS_PER_TASK", 12)
    found = fusion.spatial_covariance(spark, "")
    assert found.rdd.getNumPartitions() == 8  # 6 windows of 4 x 4 pairs
    cells = found.collect()
    assert len(cells) == len({tuple(r)[:9] for r in cells}) == 96
    assert all(r["cov"] == pytest.approx(1e-3) for r in cells if (r.row_i, r.col_i) == (r.row_j, r.col_j))


def test_more_windows_are_dealt_to_more_tasks(spark, monkeypatch):
    rows = [("T", dt.date(2024, 2, 10), "", "NDVI", i, 0, source) for i in range(30) for source in ("window", "fine", "coarse")]
    groups = spark.createDataFrame(rows, "tile string, target_date date, prior string, variable string, win_row int, win_col int, source string")
    monkeypatch.setattr(fusion, "GROUPS_PER_TASK", 2)
    dealt = fusion.by_window(groups)
    assert dealt.rdd.getNumPartitions() == 15 and dealt.count() == 90
