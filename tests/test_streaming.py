import os
import tempfile

import pytest
from tessera.sources.tables import read_table
from tessera.streaming import fusion_stream

KEY = ["tile", "grid", "row", "col", "band", "date"]


def _rows(df):
    out = {}
    for r in df.collect():
        out[tuple(r[k] for k in KEY)] = tuple(None if r[c] is None else round(r[c], 9)
                                              for c in ("wsa", "bsa", "nbar", "n_obs"))
    return out


def test_fusion_stream_takes_requests_stored_as_folders(spark, small_dir, tmp_path, monkeypatch):
    requests = read_table(spark, small_dir, "run_requests")
    requests.repartition(3).write.parquet(str(tmp_path / "run_requests.parquet"))
    taken = []
    monkeypatch.setattr(fusion_stream, "run_chained",
                        lambda t, batch, work_dir, as_of: taken.extend(r.request_id for r in batch.collect()))
    assert fusion_stream.stream_fusion(spark, str(tmp_path), str(tmp_path / "work")).count() == 0
    assert taken and sorted(taken) == sorted(r.request_id for r in requests.collect())
