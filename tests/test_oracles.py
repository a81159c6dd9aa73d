import math
import os

import duckdb
import pytest

from tessera.plans import imagery, jobs
from tessera.plans.oracles import oracle_sql
from tessera.schemas import TABLES

QUERIES = {
    "upsert_catalog": imagery.upsert_catalog,
    "pending_work": jobs.pending_work,
    "coarse_raw_ndvi": imagery.coarse_raw_ndvi,
    "land_filter": jobs.land_filter,
    "granule_completeness": imagery.granule_completeness,
    "validate_chunks": imagery.validate_chunks,
}


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v + 0.0, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql(spark, data_root, folder, name):
    base = os.path.join(data_root, folder)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    expected = con.execute(oracle_sql()[name]).fetchall()
    df = QUERIES[name](spark, base)
    cols = [d[0] for d in con.execute(oracle_sql()[name]).description]
    got = [tuple(r) for r in df.select(*cols).collect()]
    assert _rows(got) == _rows(expected)
