import datetime as dt
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from tessera.plans import jobs
from tessera.schemas import ARCHIVE_FILES, MANIFESTS, RUN_REQUESTS
from tessera.sources import archive
from tessera.sources.archive import posix_cksum


def _feed(entries):
    return json.dumps({"feed": {"entry": entries}})


def _links(name):
    # Made-up archive addresses for the test.
    return [{"href": f"https://data.example.test/x/{name}", "rel": "data"},
            {"href": f"s3://bucket-example/x/{name}", "rel": "data"}]


def _manifest(size, kind, checksum):
    return (f'<?xml version="1.0"?><GranuleMetaDataFile><GranuleURMetaData><DataFiles><DataFileContainer>'
            f"<FileSize>{size}</FileSize><ChecksumType>{kind}</ChecksumType><Checksum>{checksum}</Checksum>"
            f"</DataFileContainer></DataFiles></GranuleURMetaData></GranuleMetaDataFile>")


def test_archive_audit_statuses(spark):
    body = b"made-up file body for the test"
    md5 = hashlib.md5(body).hexdigest()
    ck = posix_cksum(body)
    n = len(body)
    # Made-up manifests; g has an empty size and h is deliberately truncated.
    manifests = [("sources/a.h5.xml", _manifest(n, "MD5", md5.upper())), ("sources/b.h5.xml", _manifest(n, "CKSUM", ck)),
                 ("sources/c.h5.xml", _manifest(n, "MD5", md5)), ("sources/d.h5.xml", _manifest(n, "MD5", md5)),
                 ("sources/e.h5.xml", _manifest(n, "MD5", md5)), ("sources/f.h5.xml", _manifest(n, "CKSUM", ck + 1)),
                 ("sources/g.h5.xml", _manifest("", "MD5", md5)), ("sources/h.h5.xml", _manifest(n, "MD5", md5)[:60])]
    t0 = dt.datetime(2024, 3, 1)
    files = [(1, "sources/a.h5", n, t0, body), (2, "sources/b.h5", n, t0, body), (3, "sources/d.h5", n - 1, t0, body[:-1]),
             (4, "sources/e.h5", n + 1, t0, body + b"x"), (5, "sources/f.h5", n, t0, body),
             (6, "sources/g.h5", n, t0, body), (7, "sources/z.h5", n, t0, body)]
    out = {r.file_path: r.status for r in archive.audit(spark.createDataFrame(manifests, MANIFESTS),
                                                          spark.createDataFrame(files, ARCHIVE_FILES)).collect()}
    assert out == {"sources/a.h5": "ok", "sources/b.h5": "ok", "sources/c.h5": "missing", "sources/d.h5": "incomplete",
                   "sources/e.h5": "oversized", "sources/f.h5": "corrupt", "sources/g.h5": "bad_manifest",
                   "sources/h.h5": "bad_manifest"}


def _req(rid, tile, when, prior=None, counter=1):
    meta = json.dumps({"StandardMetadata": {"PGEName": "X", "ShortName": "Y"},
                       "ProductMetadata": {"AncillaryNWP": "a", "NWPSource": "b", "Keep": "c"}})
    return (rid, tile, 1, 1, "0700", counter, when, prior, when, meta)


def test_jobs_priors_and_ranges(spark):
    d = dt.datetime(2024, 2, 20, 14, 0)
    reqs = [_req(5, " 10swh", d), _req(3, "10SWH", d), _req(7, "10SWH", d, "FUSED_10SWH_20240216_0700_01", counter=2),
            _req(9, "10SWH", dt.datetime(2024, 2, 10, 1, 0))]
    kinds = ["", "_UQ", "_bias", "_bias_UQ"]
    paths = [f"state/10SWH/{v}{k}_2024-02-16_10SWH_{r}m.tif" for v, r in (("NDVI", 490), ("albedo", 980)) for k in kinds]
    paths += [f"state/10SWH/{v}{k}_2024-02-18_10SWH_{r}m.tif" for v, r in (("NDVI", 490), ("albedo", 980)) for k in kinds]
    paths += [f"state/10SWH/NDVI_2024-02-19_10SWH_490m.tif"]          # incomplete snapshot
    paths += [f"products/FUSED_10SWH_20240210_0700_01/FUSED_10SWH_20240210_0700_01_{x}.tif"
              for x in ("NDVI", "NDVI_UQ", "albedo", "albedo_UQ")]
    files = spark.createDataFrame([(i, p, 1, dt.datetime(2024, 3, 1), b"x") for i, p in enumerate(paths)],
                                  ARCHIVE_FILES)
    r = spark.createDataFrame(reqs, RUN_REQUESTS)
    j = jobs.jobs(r)
    assert sorted(x.request_id for x in j.collect()) == [3, 7, 9]
    pend = jobs.pending(r, files).collect()
    assert sorted(x.request_id for x in pend) == [3, 7]
    pri = {x.request_id: (x.source, x.prior_date) for x in jobs.priors(j, files).collect()}
    assert pri[7] == ("given", dt.date(2024, 2, 16))
    assert pri[3] == ("latest", dt.date(2024, 2, 18))
    assert pri[9] == ("default", None)
    rng = {x.request_id: x for x in jobs.ranges(j, files).collect()}
    assert rng[3].fusion_start == dt.date(2024, 2, 19) and rng[3].coarse_start == dt.date(2024, 2, 13)
    assert rng[7].fusion_start == dt.date(2024, 2, 17) and rng[7].prior_age_days == 4
    assert rng[9].fusion_start == dt.date(2024, 2, 3) and rng[9].raw_start == dt.date(2024, 1, 18)
    meta = {x.product_id: x for x in jobs.metadata_of(j).collect()}
    m = meta["FUSED_10SWH_20240220_0700_01"]
    assert m.standard["ShortName"] == "FUSED" and m.standard["AncillaryInputPointer"] == "HLS,VIIRS"
    assert m.product == {"Keep": "c"}


@pytest.mark.parametrize("age,status", [(4, "defer"), (5, "ready")])
def test_latency_rule(spark, age, status):
    from tessera.schemas import COARSE_GRANULES, UTM_TILES
    tiles = spark.createDataFrame([("10SWH", 32610, 209220.0, 4191330.0, 319020.0, 4301130.0, True)], UTM_TILES)
    target = dt.date(2024, 2, 20)
    as_of = dt.datetime(2024, 2, 20, 23, 0)
    missing = target - dt.timedelta(days=age)
    rows = []
    for k in range(8):
        day = target - dt.timedelta(days=k)
        if day != missing:
            rows.append((k, f"VNP09GA.A2024{day.timetuple().tm_yday:03d}.h08v05.002.x", "VNP09GA", "h08v05", day,
                         "1km", 0, 0, 1, [("QF1", -1, 1.0, [0])], dt.datetime(2024, 2, 20, 1, 0)))
    g = spark.createDataFrame(rows, COARSE_GRANULES)
    j = jobs.jobs(spark.createDataFrame([_req(1, "10SWH", dt.datetime(2024, 2, 20, 12, 0))], RUN_REQUESTS))
    out = jobs.latency(j, g, tiles, as_of).first()
    assert out.status == status and out.n_missing == 1 and out.n_skipped == (1 if age > 4 else 0)


def test_chain_priors_from_saved_and_earlier_jobs(spark):
    d = [dt.date(2024, 2, k) for k in (3, 6, 9, 9)]
    jobs_df = spark.createDataFrame([(1, "10SWH", d[0]), (2, "10SWH", d[1]), (3, "10SWH", d[2]), (4, "11SKT", d[3])],
                                    "request_id long, tile string, target_date date")
    saved = spark.createDataFrame([("10SWH", dt.date(2024, 2, 1)), ("10SWH", dt.date(2024, 2, 20))],
                                  "tile string, date date")
    planned = jobs_df.select("tile", F.col("target_date").alias("date"))
    got = {r.request_id: r.latest for r in jobs.latest_earlier(jobs_df, saved.unionByName(planned).distinct()).collect()}
    assert got == {1: dt.date(2024, 2, 1), 2: d[0], 3: d[1], 4: None}
