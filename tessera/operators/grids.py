"""UTM tile grids, neighbourhoods, sensor footprints and fusion halo windows.

Grids are anchored at a tile's north-west corner (xmin, ymax) with
``trunc(extent / cell_size)`` cells per side; row 0 is northmost, col 0
westmost.  Generators build candidate index arrays per parent row and filter
them with higher-order functions, so each output row is produced in the task of
its parent and nothing is shuffled.  Grid rows are spread over tasks before
expanding columns, so a large tile is not generated by one task.
"""

from __future__ import annotations



from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def expansion_partitions(spark) -> int:
    """Tasks for generating grids: the session's shuffle width or its parallelism, whichever is larger."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def grid_dims(tiles: DataFrame, cell_size: float, prefix: str = "") -> DataFrame:
    return tiles.select(
        "*",
        F.floor((F.col("xmax") - F.col("xmin")) / cell_size).cast("int").alias(f"{prefix}n_cols"),
        F.floor((F.col("ymax") - F.col("ymin")) / cell_size).cast("int").alias(f"{prefix}n_rows"),
    )


def cells(tiles: DataFrame, cell_size: float) -> DataFrame:
    """Every cell (tile, row, col) with its lower-left corner x, y in UTM metres."""
    d = grid_dims(tiles, cell_size)
    rows = d.select("tile", "xmin", "ymax", "n_cols",
                    F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1)).alias("row"))
    # An explicit partition count: the rows are tiny before expansion, and an
    # adaptive coalesce would put a whole tile's expansion into a single task.
    rows = rows.repartition(expansion_partitions(tiles.sparkSession), "tile", "row")
    c = rows.select("tile", "xmin", "ymax", "row", F.explode(F.sequence(F.lit(0), F.col("n_cols") - 1)).alias("col"))
    return c.select("tile", "row", "col", (F.col("xmin") + cell_size * F.col("col")).alias("x"),
                    (F.col("ymax") - cell_size * (F.col("row") + 1)).alias("y"))


def neighbors(tiles: DataFrame, cell_size: float, include_self: bool = False,
              column_major: bool = False) -> DataFrame:
    """Eight-neighbour edges (optionally with self) with each cell's degree."""
    base = cells(tiles, cell_size).join(grid_dims(tiles, cell_size).select("tile", "n_rows", "n_cols"), "tile")
    offs = [(dr, dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1) if include_self or (dr, dc) != (0, 0)]
    cand = F.array(*[F.struct((F.col("row") + dr).alias("r"), (F.col("col") + dc).alias("c")) for dr, dc in offs])
    inside = F.filter(cand, lambda p: (p["r"] >= 0) & (p["r"] < F.col("n_rows")) & (p["c"] >= 0)
                      & (p["c"] < F.col("n_cols")))
    x = base.select("tile", "row", "col", "n_rows", "n_cols", inside.alias("nb"))
    x = x.select("tile", "row", "col", "n_rows", "n_cols", F.size("nb").alias("degree"), F.explode("nb").alias("p"))

    def cid(r, c):
        return (c.cast("long") * F.col("n_rows") + r) if column_major else (r.cast("long") * F.col("n_cols") + c)

    return x.select("tile", cid(F.col("row"), F.col("col")).alias("cell_id"),
                    cid(F.col("p.r"), F.col("p.c")).alias("neighbor_id"), F.col("degree").cast("int"))


def members(tiles: DataFrame, fine_size: float, coarse_size: float) -> DataFrame:
    """Fine cells of each coarse cell's 3 x 3 neighbourhood, flagging its own children.

    Built from the fine side: a fine cell belongs to its parent and the parent's neighbours, which are
    two short ranges of whole numbers.
    """
    a = int(round(coarse_size / fine_size))
    dims = grid_dims(tiles, coarse_size, "c_").select("tile", "c_n_rows", "c_n_cols")
    fine = grid_dims(tiles, fine_size).select("tile", "n_cols", F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1)).alias("fine_row"))
    fine = fine.join(F.broadcast(dims), "tile").repartition(expansion_partitions(tiles.sparkSession), "tile", "fine_row")
    around = lambda parent, n: F.explode(F.sequence(F.greatest(parent - 1, F.lit(0)), F.least(parent + 1, n - 1)))
    parent = lambda cell: F.floor(F.col(cell) / a).cast("int")
    fine = fine.filter(parent("fine_row") < F.col("c_n_rows")).withColumn("coarse_row", around(parent("fine_row"), F.col("c_n_rows")))
    last_parent = F.least(F.col("n_cols"), F.col("c_n_cols") * a) - 1
    x = fine.withColumn("coarse_col", F.explode(F.sequence(F.lit(0), F.col("c_n_cols") - 1)))
    first, last = F.greatest((F.col("coarse_col") - 1) * a, F.lit(0)), F.least((F.col("coarse_col") + 2) * a - 1, last_parent)
    x = x.withColumn("fine_col", F.explode(F.sequence(first, last)))
    own = (parent("fine_row") == F.col("coarse_row")) & (parent("fine_col") == F.col("coarse_col"))
    return x.select("tile", "coarse_row", "coarse_col", "fine_row", "fine_col", own.alias("own"))


def _candidate_range(sensor_idx, sensor_size, target_size, reach):
    """Target indices whose centres may lie within ``reach`` metres of a sensor cell centre."""
    centre = (sensor_idx + 0.5) * sensor_size
    lo = F.floor((centre - reach) / target_size - 0.5).cast("int") - 1
    hi = F.ceil((centre + reach) / target_size - 0.5).cast("int") + 1
    return F.sequence(lo, hi)


def footprint(tiles: DataFrame, sensor_size: float, target_size: float, kind: str = "uniform",
              cutoff: float = 1.0) -> DataFrame:
    """Weights from each sensor cell to target cells; each sensor cell's weights sum to 1.

    ``uniform``: targets whose centre offsets are at most half a sensor cell on
    both axes share equal weights.  ``gaussian``: exp(-d²/2) with d the centre
    distance in sensor cells, zero beyond ``cutoff``.
    """
    dims = grid_dims(grid_dims(tiles, target_size, "t_"), sensor_size, "s_").select(
        "tile", "t_n_rows", "t_n_cols")
    sc = cells(tiles, sensor_size).select("tile", F.col("row").alias("sensor_row"),
                                          F.col("col").alias("sensor_col")).join(dims, "tile")
    reach = sensor_size / 2 if kind == "uniform" else cutoff * sensor_size
    rows = _candidate_range(F.col("sensor_row"), sensor_size, target_size, reach)
    cols = _candidate_range(F.col("sensor_col"), sensor_size, target_size, reach)

    def off(idx, sidx):
        return (idx + 0.5) * target_size - (sidx + 0.5) * sensor_size

    rows = F.filter(rows, lambda r: (r >= 0) & (r < F.col("t_n_rows"))
                    & (F.abs(off(r, F.col("sensor_row"))) <= reach))
    cols = F.filter(cols, lambda c: (c >= 0) & (c < F.col("t_n_cols"))
                    & (F.abs(off(c, F.col("sensor_col"))) <= reach))
    x = sc.select("tile", "sensor_row", "sensor_col", rows.alias("rs"), cols.alias("cs"))
    if kind == "uniform":
        x = x.withColumn("n", F.size("rs") * F.size("cs")).filter(F.col("n") > 0)
        x = x.select("tile", "sensor_row", "sensor_col", "n", F.explode("rs").alias("row"), "cs")
        x = x.select("tile", "sensor_row", "sensor_col", "row", F.explode("cs").alias("col"),
                     (1.0 / F.col("n")).alias("weight"))
        return x
    # Candidates of one sensor cell come from one input row; the grid rows are
    # already hash-partitioned by (tile, row), so the per-cell normaliser is a
    # window over a prefix of that partitioning (a local sort, no exchange).
    x = x.select("tile", "sensor_row", "sensor_col", F.explode("rs").alias("row"), "cs")
    x = x.select("tile", "sensor_row", "sensor_col", "row", F.explode("cs").alias("col"))
    d2 = F.pow(off(F.col("row"), F.col("sensor_row")), 2) + F.pow(off(F.col("col"), F.col("sensor_col")), 2)
    x = x.withColumn("d2", d2).filter(F.col("d2") <= (cutoff * sensor_size) ** 2)
    x = x.withColumn("raw", F.exp(-F.col("d2") / (2 * sensor_size ** 2)))
    w = Window.partitionBy("tile", "sensor_row", "sensor_col")
    return x.select("tile", "sensor_row", "sensor_col", "row", "col",
                    (F.col("raw") / F.sum("raw").over(w)).alias("weight"))


def window_span(idx, size: float, fine: float, coarse: float, buffer: float):
    """Window indices (coarse cells) whose buffered box wholly contains cell ``idx`` of size ``size``.

    Window of coarse cell K spans [K·coarse - fine - buffer, (K+1)·coarse + fine + buffer].
    """
    lo = F.ceil((idx * size + size - fine - buffer) / coarse - 1).cast("int")
    hi = F.floor((idx * size + fine + buffer) / coarse).cast("int")
    return lo, hi


def halo(obs: DataFrame, size_col: str, fine: float, coarse_col: str, buffer: float,
         n_windows_col: str) -> DataFrame:
    """Assign each observation cell to every window that wholly contains it.

    ``obs`` has row, col and the columns named by ``size_col`` (cell size of the
    observation), ``coarse_col`` (window cell size) and ``n_windows_col`` (windows
    per side).  The range condition becomes explode of a short index range, so
    the windows become an ordinary group key.
    """
    size, coarse, nwin = F.col(size_col), F.col(coarse_col), F.col(n_windows_col)
    rlo, rhi = window_span(F.col("row"), size, fine, coarse, buffer)
    clo, chi = window_span(F.col("col"), size, fine, coarse, buffer)
    rlo, clo = F.greatest(rlo, F.lit(0)), F.greatest(clo, F.lit(0))
    rhi, chi = F.least(rhi, nwin - 1), F.least(chi, nwin - 1)
    x = obs.select("*", F.explode(F.sequence(rlo, F.greatest(rhi, rlo - 1))).alias("win_row"))
    return x.select("*", F.explode(F.sequence(clo, F.greatest(chi, clo - 1))).alias("win_col")) \
        .filter((F.col("win_row") <= rhi) & (F.col("win_col") <= chi))



