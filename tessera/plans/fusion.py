"""Moving-window fusion of coarse and fine inputs, stitching, states and products.

Windows are keyed by run, variable, win_row and win_col; a run is a tile, a target date and the date of
the prior state, so jobs that differ only in build or counter are computed once.  Observations
reach their windows through :func:`tessera.operators.grids.halo` (the range join
becomes explode + equality key), then one shuffle groups each window's rows and
a grouped pandas function runs the dense filter for that window.  Window groups
are bounded by the window size and the fusion days (at most 8), whatever the
tile's volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import kalman, regrid
from tessera.operators.grids import halo, window_span
from tessera.operators.tiles import source_tiles
from tessera.plans import jobs, products
from tessera.session import scratch_folder
from tessera.sources.tables import Tables, materialized, partitions_for

FINE = 70.0
BUFFER = 100.0
COARSE = {"NDVI": 490.0, "albedo": 980.0}
WINDOWS_PER_TASK = 1000  # of those that give a row for each two of their cells
PAIRS_PER_TASK = 20_000_000
GROUPS_PER_TASK = 200  # windows with all their observations, up to a few MB each over long spans
DEFAULT_CANDIDATES = [(1e-4, 200.0), (1e-3, 200.0), (1e-4, 100.0), (1e-3, 400.0)]

FILTER_SCHEMA = ("tile string, target_date date, prior string, variable string, win_row int, win_col int, row int, col int, "
                 "mean double, sd double, bias_mean double, bias_sd double")
SMOOTH_SCHEMA = ("tile string, target_date date, prior string, variable string, win_row int, win_col int, date date, row int, "
                 "col int, mean double, sd double, bias_mean double, bias_sd double")


def _coarse_size():
    return F.when(F.col("variable") == "NDVI", COARSE["NDVI"]).otherwise(COARSE["albedo"])


def window_observations(inputs: DataFrame, tiles: DataFrame, buffer: float = BUFFER) -> DataFrame:
    """Each fusion input row repeated for every window that wholly contains its cell."""
    dims = tiles.select("tile", F.floor((F.col("xmax") - F.col("xmin")) / FINE).cast("int").alias("n_fine"))
    x = inputs.withColumn("csize", _coarse_size()) \
        .withColumn("osize", F.when(F.col("source") == "fine", F.lit(FINE)).otherwise(F.col("csize")))
    x = x.join(F.broadcast(dims), "tile")
    x = x.withColumn("n_win", F.floor(F.col("n_fine") * FINE / F.col("csize")).cast("int"))
    return halo(x, "osize", FINE, "csize", buffer, "n_win")


def _window_bounds(idx, a_col, n_col, buffer: float):
    lo = F.ceil((idx * F.col("csize") - FINE - buffer) / FINE).cast("int")
    hi = (F.floor(((idx + 1) * F.col("csize") + FINE + buffer) / FINE) - 1).cast("int")
    return F.greatest(lo, F.lit(0)), F.least(hi, F.col(n_col) - 1)


def seen_windows(t: Tables, tile_rows: DataFrame, buffer: float = BUFFER) -> DataFrame:
    """The windows whose box holds a fine or coarse cell that was stored for these tiles on any date.

    They follow from the extents of the stored segments; no value is decoded.
    """
    tiles = materialized(t.utm_tiles.join(tile_rows, "tile", "left_semi"))
    # the first 70 m cell centred at or behind the edge of a native cell
    first = lambda native: F.ceil((native * regrid.NATIVE_FINE_SIZE - FINE / 2) / FINE).cast("int")
    fine = t.fine_chunks.join(F.broadcast(tiles.select("tile")), "tile", "left_semi").select("tile", "row0", "col0", "width").distinct()
    last = F.lit(regrid.FINE_CELLS - 1)
    fine = fine.select(
        "tile", first(F.col("row0")).alias("row"), first(F.col("row0") + 1).alias("next_row"), first(F.col("col0")).alias("col"),
        F.least(first(F.col("col0") + F.col("width")) - 1, last).alias("last_col")) \
        .filter((F.col("row") < F.col("next_row")) & (F.col("row") <= last) & (F.col("col") <= F.col("last_col"))).drop("next_row").distinct()
    kinds = F.explode(F.array(*(F.struct(F.lit(v).alias("variable"), F.lit(size).alias("csize")) for v, size in COARSE.items())))
    fine = fine.select("*", kinds.alias("kind")).select("*", "kind.*")
    dims = tiles.select("tile", F.floor((F.col("xmax") - F.col("xmin")) / FINE).cast("int").alias("n_fine"))
    fine = fine.join(F.broadcast(dims), "tile")
    n_win = F.floor(F.col("n_fine") * FINE / F.col("csize")).cast("int")
    span = lambda cell: window_span(F.col(cell), F.lit(FINE), FINE, F.col("csize"), buffer)
    for low, high, name in ((span("row")[0], span("row")[1], "win_row"), (span("col")[0], span("last_col")[1], "win_col")):
        low, high = F.greatest(low, F.lit(0)), F.least(high, n_win - 1)
        fine = fine.filter(low <= high).withColumn(name, F.explode(F.sequence(low, high)))
    keys = ["tile", "variable", "win_row", "win_col"]

    granules = t.coarse_granules.filter(F.col("product") == "VNP09GA")
    stored = granules.join(F.broadcast(source_tiles(tiles).select(F.col("coarse_tile").alias("tile")).distinct()), "tile", "left_semi") \
        .select("tile", "grid", "row0", "col0", "width").distinct()
    stored = stored.select(
        "tile", "grid", F.when(F.col("grid") == "500m", "NDVI").otherwise("albedo").alias("variable"), F.col("row0").alias("row"),
        F.explode(F.sequence("col0", F.col("col0") + F.col("width") - 1)).alias("col"), F.lit(None).cast("date").alias("date"),
        F.lit(None).cast("double").alias("value")).distinct()
    coarse = regrid.regrid_nearest(stored, tiles).select("tile", "variable", F.col("row").alias("win_row"), F.col("col").alias("win_col"))
    csize = F.when(F.col("variable") == "NDVI", COARSE["NDVI"]).otherwise(COARSE["albedo"])
    return fine.select(*keys).unionByName(coarse.select(*keys)).distinct().join(F.broadcast(dims), "tile").withColumn("csize", csize)


def window_groups(t: Tables, job_rows: DataFrame | None = None, buffer: float = BUFFER,
                  state: DataFrame | None = None, prior_rows: DataFrame | None = None) -> DataFrame:
    """Rows grouped later by window: observations plus window geometry, variance and fusion days.

    Every window of :func:`seen_windows` has a row of source ``window``, so that one without any valid
    observation is predicted too.

    ``state`` (tile, variable, date, kind, row, col, mean, sd; the stored fusion states
    unless given) seeds the windows with each job's prior; what it doesn't hold starts from the default prior.
    Priors are resolved from the archive unless ``prior_rows`` (request_id, tile, target_date,
    prior_date) gives them; then, without ``state``, :func:`with_priors` is to add the state.
    """
    j = job_rows if job_rows is not None else products.pending_jobs(t)
    if prior_rows is None:
        prior_rows = jobs.priors(j, t.archive_files)
        state = t.fusion_states if state is None else state
    rng = materialized(jobs.ranges(j, t.archive_files, prior_rows))
    runs = products.with_prior_key(rng).select(*kalman.RUN, "fusion_start").distinct()
    windows = runs.drop("fusion_start").join(materialized(seen_windows(t, rng.select("tile").distinct(), buffer)), "tile")
    t = products.imagery_of(t, rng)
    obs = window_observations(products.aligned_inputs(t, job_rows=j, ranges=rng), t.utm_tiles, buffer).select(
        *kalman.KEYS, "source", "date", "row", "col", "value", F.lit(None).cast("double").alias("sd"), "csize", "n_fine")
    obs = obs.unionByName(window_rows(windows))
    if state is not None:
        obs = obs.unionByName(_prior_rows(prior_rows, state, windows))
    var = products.variances(t, j).select("tile", "target_date", "variable", F.col("row").alias("win_row"),
                                         F.col("col").alias("win_col"), F.col("variance").alias("p1"))
    return with_geometry(obs, var, runs, buffer)


def window_rows(windows: DataFrame) -> DataFrame:
    """A row of source ``window`` for each window, so that unobserved ones are predicted too."""
    return windows.select(
        *kalman.KEYS, "csize", "n_fine", F.lit("window").alias("source"), F.lit(None).cast("date").alias("date"),
        F.col("win_row").alias("row"), F.col("win_col").alias("col"),
        *(F.lit(None).cast("double").alias(name) for name in ("value", "sd")))


def span_groups(t: Tables, ranges: DataFrame, windows: DataFrame, inputs: DataFrame, coarse_values: DataFrame,
                marks: DataFrame | None = None) -> DataFrame:
    """Rows of :func:`window_groups` for runs that belong to no job and start from the default prior.

    ``ranges`` has tile, target_date, prior_date (NULL), fusion_start and end_date; ``windows`` the windows' keys
    with csize and n_fine; variances follow ``coarse_values`` over each run's days.  ``marks`` are rows to add for each
    window, by default those of :func:`window_rows`.
    """
    days = products.job_days(t, ranges, ranges)
    var = products.variances(t, coarse_values=coarse_values, days=days.select("tile", "target_date", "date")).select(
        "tile", "target_date", "variable", F.col("row").alias("win_row"), F.col("col").alias("win_col"), F.col("variance").alias("p1"))
    obs = window_observations(inputs, t.utm_tiles).join(windows.select(*kalman.KEYS), kalman.KEYS, "left_semi").select(
        *kalman.KEYS, "source", "date", "row", "col", "value", F.lit(None).cast("double").alias("sd"), "csize", "n_fine")
    marks = window_rows(windows) if marks is None else marks.select(*obs.columns)
    return with_geometry(obs.unionByName(marks), var,
                         products.with_prior_key(ranges).select(*kalman.RUN, "fusion_start"))


def with_geometry(rows: DataFrame, variances: DataFrame, runs: DataFrame, buffer: float = BUFFER) -> DataFrame:
    """Window rows with what the filter needs to know of their window and run."""
    x = rows.join(variances, ["tile", "target_date", "variable", "win_row", "win_col"], "left").join(runs, kalman.RUN, "left")
    r0, r1 = _window_bounds(F.col("win_row"), None, "n_fine", buffer)
    c0, c1 = _window_bounds(F.col("win_col"), None, "n_fine", buffer)
    return x.select(
        *kalman.KEYS, "source", "date", "row", "col", "value", "sd",
        F.coalesce("p1", F.lit(products.DEFAULT_VARIANCE)).alias("p1"), "fusion_start",
        r0.alias("r0"), r1.alias("r1"), c0.alias("c0"), c1.alias("c1"),
        F.col("win_row").alias("R"), F.col("win_col").alias("C"),
        F.round(F.col("csize") / FINE).cast("int").alias("a"), F.lit(FINE).alias("cell"), "csize", "n_fine")


def _prior_rows(prior_rows: DataFrame, state: DataFrame, windows: DataFrame) -> DataFrame:
    """Prior means and SDs of each run's snapshot, attached to the windows that use them."""
    pri = products.with_prior_key(prior_rows.filter(F.col("prior_date").isNotNull())).select(*kalman.RUN, "prior_date").distinct()
    windows = windows.select(*kalman.KEYS, "csize", "n_fine").distinct()
    s = state.join(pri.select("tile", F.col("prior_date").alias("date")).distinct(), ["tile", "date"], "left_semi")
    if "state_id" in state.columns:  # of repeated cells the last stored counts
        s = s.groupBy("tile", "date", "variable", "kind", "row", "col").agg(
            F.max_by(F.struct("mean", "sd"), "state_id").alias("s")).select("*", "s.*")
    s = s.filter(F.col("mean").isNotNull() & F.col("sd").isNotNull()).withColumnRenamed("date", "prior_date")
    s = s.join(pri, ["tile", "prior_date"])
    # a field cell reaches the windows whose box holds it
    field = s.filter(F.col("kind") == "field").join(
        F.broadcast(windows.select("tile", "variable", "csize", "n_fine").distinct()), ["tile", "variable"]) \
        .withColumn("osize", F.lit(FINE)).withColumn("n_win", F.floor(F.col("n_fine") * FINE / F.col("csize")).cast("int"))
    field = halo(field, "osize", FINE, "csize", BUFFER, "n_win").join(windows.select(*kalman.KEYS), kalman.KEYS, "left_semi")
    bias = s.filter(F.col("kind") == "bias").withColumns({"win_row": F.col("row"), "win_col": F.col("col")}).join(windows, kalman.KEYS)
    found = [rows.select(*kalman.KEYS, F.lit(source).alias("source"), F.col("prior_date").alias("date"), "row", "col",
                         F.col("mean").alias("value"), "sd", "csize", "n_fine")
             for rows, source in ((field, "prior"), (bias, "prior_bias"))]
    return found[0].unionByName(found[1])


def by_window(groups: DataFrame) -> DataFrame:
    """Hash-partition window rows by window key with a partition count that follows the number of windows.

    The rows are small but the per-window algebra is heavy, so an adaptive
    coalesce (sized on bytes) would serialise the windows onto a few tasks.
    """
    # each window has a row that is no observation; counting those alone decodes no imagery
    windows = groups.filter(~F.col("source").isin("fine", "coarse", "standard", "prior", "prior_bias")).select(*kalman.KEYS).distinct()
    n = max(int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions")), partitions_for(windows, F.lit(1), GROUPS_PER_TASK))
    return groups.repartition(n, *kalman.KEYS)


def each_window(groups: DataFrame, fn, schema: str) -> DataFrame:
    """The rows that ``fn`` (see :func:`tessera.operators.kalman.in_arrow`) gives for each window."""
    types = groups.sparkSession.createDataFrame([], schema).toArrow().schema
    return by_window(groups).groupBy(*kalman.KEYS).applyInArrow(kalman.in_arrow(fn, types), schema)


def with_priors(groups: DataFrame, prior_rows: DataFrame, state: DataFrame) -> DataFrame:
    """Window groups plus the prior state rows of each run's windows (for chained runs)."""
    pri = _prior_rows(prior_rows, state, groups.filter(F.col("source") == "window"))
    geom = groups.filter(F.col("source") == "window").select(
        *kalman.KEYS, "p1", "fusion_start", "r0", "r1", "c0", "c1", "R", "C", "a", "cell").distinct()
    return groups.unionByName(pri.join(geom, kalman.KEYS).select(*groups.columns))


def predicted(groups: DataFrame) -> DataFrame:
    """The cells of windows without observations: means stay, variances grow by each day's innovation."""
    prior = lambda source, *names: groups.filter(F.col("source") == source).select(
        *kalman.KEYS, *(["row", "col"] if source == "prior" else []), F.col("value").alias(names[0]), F.col("sd").alias(names[1]))
    cells = groups.filter(F.col("source") == "window").select(
        *kalman.KEYS, "p1", (F.datediff("target_date", "fusion_start") + 1).alias("days"), "c0", "c1",
        F.explode(F.sequence("r0", "r1")).alias("row")).withColumn("col", F.explode(F.sequence("c0", "c1")))
    cells = cells.join(prior("prior", "m", "s"), [*kalman.KEYS, "row", "col"], "left").join(
        prior("prior_bias", "bm", "bs"), kalman.KEYS, "left")
    grown = lambda sd, start, daily: F.sqrt(F.pow(F.coalesce(sd, F.lit(start)), 2) + F.col("days") * daily)
    return cells.select(
        *kalman.KEYS, "row", "col", F.coalesce("m", F.lit(kalman.PRIOR_MEAN)).alias("mean"),
        grown("s", kalman.PRIOR_SD, F.col("p1") * (1 + kalman.NUGGET)).alias("sd"),
        F.coalesce("bm", F.lit(kalman.BIAS_PRIOR_MEAN)).alias("bias_mean"),
        grown("bs", kalman.BIAS_PRIOR_SD, F.lit(kalman.BIAS_VARIANCE)).alias("bias_sd"))


def filtered(groups: DataFrame) -> DataFrame:
    """Field and bias on the target day; only windows with observations go through the filter."""
    groups = materialized(groups)
    seen = groups.filter(F.col("source").isin("fine", "coarse")).select(*kalman.KEYS).distinct()
    observed = by_window(groups.join(seen, kalman.KEYS, "left_semi"))
    return observed.groupBy(*kalman.KEYS).applyInPandas(kalman.filter_group, FILTER_SCHEMA).unionByName(
        predicted(groups.join(seen, kalman.KEYS, "left_anti")))


def products_of(t: Tables, job_rows: DataFrame) -> DataFrame:
    """(run, product_id): the products that each run computes."""
    return products.with_prior_key(job_rows.select("request_id", "product_id").join(
        jobs.priors(job_rows, t.archive_files), "request_id")).select(*kalman.RUN, "product_id").distinct()


def one_job_a_day(job_rows: DataFrame) -> DataFrame:
    """For results by tile and day: the job of smallest request_id for each."""
    first = job_rows.groupBy("tile", "target_date").agg(F.min("request_id").alias("request_id")).select("request_id")
    return job_rows.join(first, "request_id", "left_semi")


def daily_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window groups of one pending job for each tile and target date."""
    t = Tables(spark, base_dir)
    return window_groups(t, one_job_a_day(products.pending_jobs(t)))


def owner(cell: str):
    """On one axis, the window that owns fine cell c: max(0, floor((c - 1) / a)) with ``a`` fine cells to a coarse one."""
    return F.greatest(F.floor((F.col(cell) - 1) / F.round(_coarse_size() / FINE)), F.lit(0)).cast("int")


def owned(cells: DataFrame) -> DataFrame:
    """The rows whose window owns their fine cell; no other window's value stands in for it."""
    return cells.filter((F.col("win_row") == owner("row")) & (F.col("win_col") == owner("col")))


def stitched(filt: DataFrame) -> DataFrame:
    """One value per fine cell, that of the window owning it."""
    return owned(filt).select(*kalman.RUN, "variable", "row", "col", "mean", "sd", "bias_mean", "bias_sd",
                              "win_row", "win_col")


# ------------------------------------------------------------------ queries

def halo_windows(spark: SparkSession, base_dir: str, buffer: float = BUFFER) -> DataFrame:
    """Every fusion observation assigned to each window whose buffered box wholly contains it."""
    t = Tables(spark, base_dir)
    j = products.pending_jobs(t)
    ranges = materialized(jobs.ranges(j, t.archive_files))
    w = window_observations(products.aligned_inputs(products.imagery_of(t, ranges), job_rows=j, ranges=ranges), t.utm_tiles, buffer)
    return w.join(products_of(t, j), kalman.RUN).select(
        "product_id", "tile", "target_date", "variable", "win_row", "win_col", "source", "date", "row", "col", "value")


def fuse_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field mean and SD on the target day per pending job, variable, window and cell."""
    t = Tables(spark, base_dir)
    j = products.pending_jobs(t)
    return filtered(window_groups(t, j)).join(products_of(t, j), kalman.RUN).select(
        "product_id", "tile", "target_date", "variable", "win_row", "win_col", "row", "col", "mean", "sd", "bias_mean", "bias_sd")


def fuse_smooth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Field mean and SD on every fusion day given all observations of the run."""
    g = daily_groups(spark, base_dir)
    return by_window(g).groupBy(*kalman.KEYS).applyInPandas(kalman.smooth_group, SMOOTH_SCHEMA).drop("prior")


def stitch_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fused values resolved to one value per fine cell by window ownership."""
    s = stitched(filtered(daily_groups(spark, base_dir)))
    return s.select("tile", "target_date", "variable", "row", "col", "mean", "sd", "bias_mean", "bias_sd")


def score_likelihood(spark: SparkSession, base_dir: str, candidates=None) -> DataFrame:
    """Negative log-likelihood of each window's observations per candidate (variance, length scale)."""
    cands = [tuple(map(float, c)) for c in (candidates or DEFAULT_CANDIDATES)]
    g = daily_groups(spark, base_dir)
    schema = ("tile string, target_date date, prior string, variable string, win_row int, win_col int, p1 double, p2 double, "
              "nll double")
    return each_window(g, kalman.likelihood_group(cands), schema).drop("prior")


def fit_covariance(spark: SparkSession, base_dir: str, sample_fraction: float | None = None,
                   seed: int = 7) -> DataFrame:
    """Maximum-likelihood variance and length scale per window.

    Every window is fitted; one without observations has NULL parameters and doesn't converge.  ``sample_fraction`` fits a seeded sample instead, as when
    estimating parameters for a region.
    """
    g = daily_groups(spark, base_dir)
    if sample_fraction is not None:
        keys = g.select(*kalman.KEYS).distinct().sample(fraction=sample_fraction, seed=seed)
        g = g.join(keys, kalman.KEYS, "left_semi")
    schema = ("tile string, target_date date, prior string, variable string, win_row int, win_col int, p1 double, p2 double, "
              "nll double, converged boolean, iterations int")
    return each_window(g, kalman.fit_group, schema).drop("prior").withColumns(
        {name: F.nanvl(name, F.lit(None).cast("double")) for name in ("p1", "p2", "nll")})


def posterior_ensembles(spark: SparkSession, base_dir: str, members: int = 10, seed: int = 42) -> DataFrame:
    """Spatially correlated members of the fused field on the target day, kept for each owned cell."""
    g = daily_groups(spark, base_dir)
    schema = ("tile string, target_date date, prior string, variable string, win_row int, win_col int, row int, col int, "
              "member int, value double")
    return owned(by_window(g).groupBy(*kalman.KEYS).applyInPandas(kalman.ensemble_group(members, seed), schema)).drop("prior")


def spatial_covariance(spark: SparkSession, base_dir: str, model: str = "matern") -> DataFrame:
    """Covariance of every ordered pair of fine cells of each window (Matérn 1.5 or squared exponential).

    Pairs are generated from each window's geometry (two explodes), not by a join.
    """
    g = materialized(daily_groups(spark, base_dir).filter(F.col("source") == "window").select(
        "tile", "target_date", "variable", "win_row", "win_col", "p1", "r0", "r1", "c0", "c1").distinct())
    # a few bytes for each window become many pairs
    n_cells = (F.col("r1") - F.col("r0") + 1) * (F.col("c1") - F.col("c0") + 1)
    g = g.repartition(partitions_for(g, n_cells * n_cells, PAIRS_PER_TASK), "tile", "target_date", "variable", "win_row", "win_col")
    cells = F.flatten(F.transform(F.sequence("r0", "r1"), lambda r: F.transform(
        F.sequence("c0", "c1"), lambda c: F.struct(r.alias("r"), c.alias("c")))))
    x = g.select("*", cells.alias("cells"))
    x = x.select("tile", "target_date", "variable", "win_row", "win_col", "p1", "cells",
                 F.explode("cells").alias("i"))
    x = x.select("tile", "target_date", "variable", "win_row", "win_col", "p1", "i", F.explode("cells").alias("j"))
    d = F.sqrt(F.pow((F.col("i.r") - F.col("j.r")) * FINE, 2) + F.pow((F.col("i.c") - F.col("j.c")) * FINE, 2))
    same = F.when((F.col("i.r") == F.col("j.r")) & (F.col("i.c") == F.col("j.c")), kalman.NUGGET).otherwise(0.0)
    if model == "matern":
        r = F.lit(3 ** 0.5) * d / kalman.LENGTH_SCALE
        corr = (1 + r) * F.exp(-r)
    else:
        corr = F.exp(-d * d / (2 * kalman.LENGTH_SCALE ** 2))
    return x.select("tile", "target_date", "variable", "win_row", "win_col",
                    F.col("i.r").alias("row_i"), F.col("i.c").alias("col_i"),
                    F.col("j.r").alias("row_j"), F.col("j.c").alias("col_j"),
                    (F.col("p1") * (corr + same)).alias("cov"))


def markov_covariance(spark: SparkSession, base_dir: str, p1: float = 1.0, p2: float = 0.9,
                      variable: str = "NDVI") -> DataFrame:
    """CAR precision over each window's eight-neighbour graph and the covariance it implies.

    The windows are those of one variable, as NDVI and albedo windows differ in size.
    """
    g = daily_groups(spark, base_dir).filter((F.col("variable") == variable) & (F.col("source") == "window")).select(
        "tile", "win_row", "win_col", "r0", "c0", (F.col("r1") - F.col("r0")).alias("high"), (F.col("c1") - F.col("c0")).alias("wide")).distinct()
    g = materialized(g)
    # windows of one shape share their matrices; only the few at a tile's edge have another
    shapes = g.select("high", "wide").distinct().select(
        "high", "wide", F.lit(0).alias("r0"), F.col("high").alias("r1"), F.lit(0).alias("c0"), F.col("wide").alias("c1"))
    pairs = shapes.groupBy("high", "wide").applyInPandas(
        kalman.markov_group(p1, p2), "high int, wide int, row_i int, col_i int, row_j int, col_j int, precision double, cov double")
    spread = g.repartition(partitions_for(g, F.lit(1), WINDOWS_PER_TASK), "tile", "win_row", "win_col")
    return spread.join(F.broadcast(pairs), ["high", "wide"]).select(
        "tile", "win_row", "win_col", *((F.col(start) + F.col(cell)).alias(cell) for start, cell in (
            ("r0", "row_i"), ("c0", "col_i"), ("r0", "row_j"), ("c0", "col_j"))), "precision", "cov")


def runnable_jobs(t: Tables, as_of=None) -> DataFrame:
    """Pending jobs on known land tiles with fine coverage whose coarse days have arrived."""
    p = jobs.pending(t.run_requests, t.archive_files)
    land = jobs.land_status(p, t.utm_tiles, t.fine_chunks).filter(F.col("status") == "ok").select("request_id")
    lat = jobs.latency(p, t.coarse_granules, t.utm_tiles, as_of).filter(F.col("status") == "ready") \
        .select("request_id")
    return p.join(land, "request_id", "left_semi").join(lat, "request_id", "left_semi")


def product_layers(stitched_rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Product rows of each run's products: NDVI and albedo means and SDs per 70 m cell."""
    layer = lambda variable, mean, sd: stitched_rows.filter(F.col("variable") == variable).select(
        *kalman.RUN, "row", "col", F.col("mean").alias(mean), F.col("sd").alias(sd))
    p = layer("NDVI", "ndvi", "ndvi_uq").join(layer("albedo", "albedo", "albedo_uq"), [*kalman.RUN, "row", "col"], "full")
    return p.join(ids, kalman.RUN).select(
        "product_id", "tile", F.col("target_date").alias("date"), "row", "col",
        *[F.col(c).cast("float").alias(c) for c in ("ndvi", "ndvi_uq", "albedo", "albedo_uq")])


def product_rows(t: Tables, as_of=None, state: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(product, stitched) for the runnable jobs."""
    j = t.shared("runnable_jobs", lambda: runnable_jobs(t, as_of))
    s = materialized(stitched(filtered(window_groups(t, j, state=state))))
    return product_layers(s, products_of(t, j)), s


def fused_product(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """70 m NDVI and albedo with 1-sigma uncertainty per runnable job, also where all days are cloudy."""
    return product_rows(Tables(spark, base_dir), as_of)[0]


def snapshot_rows(stitched_rows: DataFrame) -> DataFrame:
    """The eight state layers of a run: field mean/SD per fine cell, bias mean/SD per coarse cell.

    Of runs of one tile and day with different priors, the one that started from the latest is saved.
    """
    latest = stitched_rows.groupBy("tile", "target_date").agg(F.max("prior").alias("prior"))
    s = stitched_rows.join(latest, kalman.RUN, "left_semi")
    field = s.select("tile", "variable", F.col("target_date").alias("date"), F.lit("field").alias("kind"), "row", "col", "mean", "sd")
    bias = s.select("tile", "variable", F.col("target_date").alias("date"), F.lit("bias").alias("kind"),
                    F.col("win_row").alias("row"), F.col("win_col").alias("col"), F.col("bias_mean").alias("mean"),
                    F.col("bias_sd").alias("sd")).dropDuplicates(["tile", "variable", "date", "kind", "row", "col"])
    return field.unionByName(bias)


def state_snapshot(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Next fusion state of every runnable job: field and bias layers per variable."""
    return snapshot_rows(product_rows(Tables(spark, base_dir), as_of)[1])


PRODUCT_LAYERS = {"NDVI": "ndvi", "NDVI_UQ": "ndvi_uq", "albedo": "albedo", "albedo_UQ": "albedo_uq"}


def layer_summary(product: DataFrame) -> DataFrame:
    """Per product and layer, the cells stored and the non-NULL ones."""
    long = product.select("product_id", "tile", "date", F.inline(F.array(
        *[F.struct(F.lit(k).alias("layer"), F.col(v).alias("value")) for k, v in PRODUCT_LAYERS.items()])))
    return long.groupBy("product_id", "tile", "date", "layer").agg(
        F.count(F.lit(1)).alias("n_cells"), F.count("value").alias("n_valid"))


def write_products(product: DataFrame, path: str) -> DataFrame:
    """Store product layers under ``path`` by tile, date and product id; only rewritten products change.

    Uses dynamic partition overwrite, so writing a product again replaces that
    product's partition and leaves the others untouched.  Returns the summary.
    """
    spark = product.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (product.repartition("product_id").write.mode("overwrite")
         .partitionBy("tile", "date", "product_id").parquet(path))
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
    return layer_summary(spark.read.parquet(path).join(product.select("product_id").distinct(), "product_id",
                                                       "left_semi"))


def write_product(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Store each runnable job's product layers, by default in a new shared folder, and summarise what is stored."""
    return write_products(product_rows(Tables(spark, base_dir), as_of)[0], out_dir or scratch_folder(spark, "products"))


def write_state(snapshot: DataFrame, path: str) -> None:
    """Write state partitions per tile and date (dynamic overwrite makes reruns idempotent)."""
    spark = snapshot.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        snapshot.repartition("tile", "date").write.mode("overwrite").partitionBy("tile", "date").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def expired_snapshots(state: DataFrame, keep: int = 1) -> DataFrame:
    """Snapshots (tile, date) older than the newest ``keep`` per tile: the consumed priors to retire."""
    from pyspark.sql import Window
    d = state.select("tile", "date").distinct()
    return d.withColumn("rank", F.dense_rank().over(Window.partitionBy("tile").orderBy(F.col("date").desc()))) \
        .filter(F.col("rank") > keep).select("tile", "date")


# Instruments of the multi-sensor fusion: footprint, error variance, whether it carries a bias.
MULTI_SENSORS = {"fine": ("cell", 1e-6, False), "coarse": ("block", 1e-6, True), "standard": ("block", 1e-6, True)}


def fuse_multi_sensor(spark: SparkSession, base_dir: str, sensors: dict | None = None) -> DataFrame:
    """Fusion of fine, corrected-coarse and standard-coarse products, each coarse one with its own bias.

    The standard coarse product (already angle-corrected upstream) is a second
    coarse instrument next to the rolling-BRDF product; both observe the mean
    of their coarse cell's fine children plus their own random-walk bias.  Runs start from the
    default prior, as saved states hold the bias of one instrument only, and use the whole spin-up.
    """
    t = Tables(spark, base_dir)
    sens = sensors or MULTI_SENSORS
    j = one_job_a_day(products.pending_jobs(t))
    no_priors = j.select("request_id", "tile", "target_date", F.lit(None).cast("date").alias("prior_date"))
    g = window_groups(t, j, prior_rows=no_priors)
    std = products.standard_mosaic(t).select("tile", "date", "variable", "row", "col", "value") \
        .filter(F.col("value").isNotNull() & (F.col("value") != 0))
    days = products.job_days(t, j, jobs.ranges(j, t.archive_files, no_priors))
    extra = days.join(std, ["tile", "date"]).withColumn("source", F.lit("standard"))
    geo = g.filter(F.col("source") == "window").select(
        *kalman.KEYS, "p1", "fusion_start", "r0", "r1", "c0", "c1", "R", "C", "a", "cell", "csize", "n_fine")
    ex = extra.join(geo, [*kalman.RUN, "variable"]).filter(
        (F.col("row") == F.col("win_row")) & (F.col("col") == F.col("win_col"))).select(
        *kalman.KEYS, "source", "date", "row", "col", "value", F.lit(None).cast("double").alias("sd"), "p1", "fusion_start", "r0", "r1", "c0", "c1", "R", "C", "a", "cell",
        "csize", "n_fine")
    allrows = g.unionByName(ex)
    schema = ("tile string, target_date date, prior string, variable string, win_row int, win_col int, row int, col int, "
              "mean double, sd double")
    return by_window(allrows).groupBy(*kalman.KEYS).applyInPandas(kalman.multi_group(sens), schema).drop("prior")


def history_covariance(spark: SparkSession, base_dir: str, p1: float = 1e-3, p2: float = 0.1,
                       p3: float = 1e-10, model: str = "TS", buffer: float = BUFFER) -> DataFrame:
    """Covariance of fine-cell pairs of each NDVI window from the similarity of their NDVI histories.

    A cell's history is its fine NDVI on every scene date; the distance of two
    cells is the root mean square difference over dates both observed.
    ``TS``: p1 (exp(-d²/(2 p2²)) + p3 [i = j]).  ``Mixed``: 0.8 TS + 0.2 Matérn
    (ν = 1.5, length 150 m) of the cell distance.  Pairs come from an equi-join on
    the window key, so each group is bounded by the window size.
    """
    t = Tables(spark, base_dir)
    fine = products.fine_series(t.fine_chunks).filter((F.col("variable") == "NDVI") & F.col("value").isNotNull())
    hist = fine.groupBy("tile", "row", "col").agg(
        F.map_from_entries(F.collect_list(F.struct("date", "value"))).alias("h"))
    dims = t.utm_tiles.select("tile", F.floor((F.col("xmax") - F.col("xmin")) / FINE).cast("int").alias("n_fine"))
    x = hist.join(F.broadcast(dims), "tile").withColumn("osize", F.lit(FINE)).withColumn("csize", F.lit(COARSE["NDVI"])) \
        .withColumn("n_win", F.floor(F.col("n_fine") * FINE / F.col("csize")).cast("int"))
    w = halo(x, "osize", FINE, "csize", buffer, "n_win").select("tile", "win_row", "win_col", "row", "col", "h")
    a = w.select("tile", "win_row", "win_col", F.col("row").alias("row_i"), F.col("col").alias("col_i"),
                 F.col("h").alias("hi"))
    b = w.select("tile", "win_row", "win_col", F.col("row").alias("row_j"), F.col("col").alias("col_j"),
                 F.col("h").alias("hj"))
    pairs = a.join(b, ["tile", "win_row", "win_col"])
    common = F.array_intersect(F.map_keys("hi"), F.map_keys("hj"))
    ss = F.aggregate(common, F.lit(0.0), lambda acc, k: acc + F.pow(F.element_at("hi", k) - F.element_at("hj", k), 2))
    d = F.when(F.size(common) > 0, F.sqrt(ss / F.size(common)))
    same = F.when((F.col("row_i") == F.col("row_j")) & (F.col("col_i") == F.col("col_j")), p3).otherwise(0.0)
    ts = F.lit(p1) * (F.exp(-d * d / (2 * p2 * p2)) + same)
    if model == "Mixed":
        dist = F.sqrt(F.pow((F.col("row_i") - F.col("row_j")) * FINE, 2) + F.pow((F.col("col_i") - F.col("col_j")) * FINE, 2))
        r = F.lit(3 ** 0.5) * dist / 150.0
        cov = 0.8 * ts + 0.2 * F.lit(p1) * ((1 + r) * F.exp(-r) + same)
    else:
        cov = ts
    return pairs.select("tile", "win_row", "win_col", "row_i", "col_i", "row_j", "col_j",
                        F.size(common).alias("n_common"), d.alias("distance"), cov.alias("cov"))
