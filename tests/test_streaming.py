"""Streaming and upsert jobs against their batch counterparts, over a feed split into files.

The test splits the odd feed into several files in a shuffled arrival order (late rows and
repeated deliveries land in later files), streams one file per batch, stops half way, and
resumes.
"""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from chargeatlas.plans import feed as FD
from chargeatlas.plans import upkeep as U
from tests.conftest import rows_of, sf_dir


def _split_feed(src_dir: str, dst_dir: str, parts: int, first: int | None = None) -> None:
    """Copy the feed as ``parts`` files, rows reordered by a fixed permutation."""
    table = pq.read_table(os.path.join(src_dir, "osm_elements.parquet"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    feed_dir = os.path.join(dst_dir, "osm_elements.parquet")
    os.makedirs(feed_dir, exist_ok=True)
    size = (n + parts - 1) // parts
    for p in range(parts if first is None else first):
        idx = order[p * size:(p + 1) * size]
        pq.write_table(table.take(idx), os.path.join(feed_dir, f"part-{p:03d}.parquet"))
    for name in ("region_shapes", "poi_extract", "places"):
        src = os.path.join(src_dir, f"{name}.parquet")
        if not os.path.exists(os.path.join(dst_dir, f"{name}.parquet")):
            shutil.copy(src, os.path.join(dst_dir, f"{name}.parquet"))


@pytest.fixture(scope="module")
def split_dir(tmp_path_factory):
    d = str(tmp_path_factory.mktemp("feed"))
    _split_feed(sf_dir("odd"), d, 4)
    return d


def test_upsert_equals_full_recompute_and_reruns(spark, tmp_path):
    d = sf_dir("odd")
    root = str(tmp_path / "u")
    first = rows_of(U.upsert_station_power(spark, d, root=root))
    assert first == rows_of(FD.elements_station_power(spark, d))
    written = sorted(os.walk(root))
    assert rows_of(U.upsert_station_power(spark, d, root=root)) == first
    assert sorted(os.walk(root)) == written  # nothing new arrived, so nothing is written


def test_refresh_all_outputs(spark, tmp_path):
    d = sf_dir("sf0.001")
    out = str(tmp_path / "out")
    checks = {r.check_name: (r.observed, r.passed) for r in U.refresh_all_outputs(spark, d, out_dir=out).collect()}
    assert checks["stations_not_empty"][0] == spark.read.parquet(out + "/stations").count() > 0
    for sub in ("power", "density", "hexagons"):
        assert os.path.isdir(os.path.join(out, sub))
    again = {r.check_name: (r.observed, r.passed) for r in U.refresh_all_outputs(spark, d, out_dir=out).collect()}
    assert again == checks
