import datetime as dt
import tempfile

from tessera.plans.fusion import expired_snapshots, write_products

SCHEMA = ("product_id string, tile string, date date, row int, col int, ndvi float, ndvi_uq float, albedo float, "
          "albedo_uq float")


def _prod(pid, tile, day, value):
    return [(pid, tile, day, r, c, value, 0.01, None if c == 1 else value / 2, 0.02) for r in range(2) for c in range(2)]


def test_write_round_trip_and_replace_only(spark):
    out = tempfile.mkdtemp(prefix="tessera-products-")
    d1, d2 = dt.date(2024, 2, 1), dt.date(2024, 2, 4)
    a = spark.createDataFrame(_prod("FUSED_10SWH_20240201_0700_01", "10SWH", d1, 0.5), SCHEMA)
    b = spark.createDataFrame(_prod("FUSED_10SWH_20240204_0700_01", "10SWH", d2, 0.6), SCHEMA)
    summary = {(r.product_id, r.layer): (r.n_cells, r.n_valid) for r in write_products(a.unionByName(b), out).collect()}
    assert summary[("FUSED_10SWH_20240201_0700_01", "albedo")] == (4, 2)
    assert summary[("FUSED_10SWH_20240204_0700_01", "NDVI")] == (4, 4)
    back = spark.read.parquet(out).select(*a.columns)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, a.unionByName(b).collect()))
    a2 = spark.createDataFrame(_prod("FUSED_10SWH_20240201_0700_01", "10SWH", d1, 0.7), SCHEMA)
    write_products(a2, out)
    back = {(r.product_id, r.row, r.col): r.ndvi for r in spark.read.parquet(out).collect()}
    assert abs(back[("FUSED_10SWH_20240201_0700_01", 0, 0)] - 0.7) < 1e-6
    assert abs(back[("FUSED_10SWH_20240204_0700_01", 0, 0)] - 0.6) < 1e-6
    assert len(back) == 8


def test_expired_snapshots(spark):
    rows = [("10SWH", dt.date(2024, 2, d)) for d in (1, 4, 7)] + [("11SKT", dt.date(2024, 2, 2))]
    df = spark.createDataFrame(rows, "tile string, date date")
    got = sorted((r.tile, r.date.day) for r in expired_snapshots(df).collect())
    assert got == [("10SWH", 1), ("10SWH", 4)]
