import datetime as dt

from pyspark.sql import functions as F

from tessera.operators.masks import mask_coarse, mask_fine
from tessera.schemas import COARSE_GRANULES, FINE_CHUNKS
from tessera.sources import decode
from tessera.sources.decode import coarse_cells, coarse_winners, fine_cells

T = dt.datetime(2024, 2, 5, 18, 30)
R = dt.datetime(2024, 2, 6, 1, 0)


def fine_row(cid, band, row0, col0, dn, width=None, fill=-9999, scale=1e-4):
    w = width if width is not None else (len(dn) if dn is not None else 3)
    return (cid, "HLS.S30.T10SWH.2024036T183000.v2.0", "S30", "10SWH", band, T, row0, col0, w, fill, scale, dn, R)


def test_fine_decode_quarantine_and_copies(spark):
    rows = [
        fine_row(1, "B04", 0, 0, [100, -9999, 300]),
        fine_row(1, "B04", 0, 0, [100, -9999, 300]),   # exact copy
        fine_row(2, "B04", 1, 0, None),                  # NULL counts
        fine_row(3, "B04", 2, 0, [1, 2], width=3),       # shorter than its width
    ]
    cells = fine_cells(spark.createDataFrame(rows, FINE_CHUNKS)).orderBy("row", "col").collect()
    assert [(c.row, c.col, c.dn) for c in cells] == [(0, 0, 100), (0, 1, -9999), (0, 2, 300)]
    assert cells[1].value is None and abs(cells[2].value - 0.03) < 1e-12
    assert all(c.date == dt.date(2024, 2, 5) for c in cells)


def test_fine_collision_smaller_chunk_wins(spark):
    rows = [fine_row(9, "B04", 0, 0, [5, 6]), fine_row(4, "B04", 0, 1, [7, 8])]
    cells = {(c.col): c.dn for c in fine_cells(spark.createDataFrame(rows, FINE_CHUNKS)).collect()}
    assert cells == {0: 5, 1: 7, 2: 8}


def test_fmask_bits(spark):
    fmask = [0, 16, 32, 1, 2, 4, 8, 255]
    rows = [fine_row(1, "B04", 0, 0, [1000] * 8), fine_row(2, "Fmask", 0, 0, fmask, fill=255, scale=1.0),
            fine_row(3, "B8A", 0, 8, [2000])]             # no Fmask cell under it
    got = {(r.band, r.col): r.masked for r in mask_fine(spark.createDataFrame(rows, FINE_CHUNKS)).collect()}
    assert [got[("B04", c)] for c in range(8)] == [False, False, False, True, True, True, True, True]
    assert got[("B8A", 8)] is True


def coarse_row(cid, granule, grid, row0, col0, layers, received=R, product="VNP09GA", tile="h08v05",
               date=dt.date(2024, 2, 5)):
    width = len(layers[0][3]) if layers and layers[0][3] is not None else 2
    return (cid, granule, product, tile, date, grid, row0, col0, width, layers, received)


def test_qf1_masks_own_and_child_cells(spark):
    g = "VNP09GA.A2024036.h08v05.002.2024037083000"
    qf = [0, 3, 16, 4, 8, 12]
    rows = [
        coarse_row(1, g, "1km", 10, 0, [("QF1", -1, 1.0, qf), ("SurfReflect_M5", -9999, 1e-4, [500] * 6)]),
        coarse_row(2, g, "500m", 21, 0, [("SurfReflect_I1", -9999, 1e-4, [700] * 12)]),
        coarse_row(3, g, "500m", 22, 0, [("SurfReflect_I1", -9999, 1e-4, [700] * 2)]),   # 1 km row 11: no flag
    ]
    m = {(r.grid, r.row, r.col): r.cloudy for r in mask_coarse(spark.createDataFrame(rows, COARSE_GRANULES)).collect()}
    assert [m[("1km", 10, c)] for c in range(6)] == [False, False, False, True, True, True]
    assert [m[("500m", 21, c)] for c in range(12)] == [False] * 6 + [True] * 6
    assert m[("500m", 22, 0)] is True


def test_first_arrived_granule_wins(spark):
    early = "VNP09GA.A2024036.h08v05.002.2024037083000"
    late = "VNP09GA.A2024036.h08v05.002.2024039083000"
    rows = [coarse_row(1, early, "500m", 0, 0, [("SurfReflect_I1", -9999, 1e-4, [1, 2])]),
            coarse_row(2, late, "500m", 0, 0, [("SurfReflect_I1", -9999, 1e-4, [3, 4])],
                       received=R + dt.timedelta(days=2)),
            coarse_row(3, early, "500m", 1, 0, [("SurfReflect_I1", -9999, 1e-4, None)])]
    df = spark.createDataFrame(rows, COARSE_GRANULES)
    w = coarse_winners(df).collect()
    assert len(w) == 1 and w[0].granule == early and w[0].n_superseded == 1
    cells = coarse_cells(df).collect()
    assert sorted(c.dn for c in cells) == [1, 2]
    assert {c.granule for c in cells} == {early}
    assert df.filter(F.col("chunk_id") == 3).count() == 1


def test_decoding_partitions_follow_the_decoded_values(spark, monkeypatch):
    rows = [fine_row(i, "B04", i, 0, [100] * 50) for i in range(200)]
    stored = spark.createDataFrame(rows, FINE_CHUNKS)
    tasks = lambda: decode.fine_segments(stored).select(F.spark_partition_id().alias("task")).distinct().count()
    few = tasks()
    monkeypatch.setattr(decode, "VALUES_PER_TASK", 250)
    assert few <= spark.sparkContext.defaultParallelism and tasks() > 20
