"""Loading from real text files and the key-range bulk write."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from citypulse.operators import ingest, store
from citypulse.plans.loading import store_typed_pings
from citypulse.sources.files import read_lines
from citypulse.sources.tables import read_table


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def track_tree(spark, data_root):
    """The small line table written out as a tree of trajectory files."""
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "track_lines")
    root = tempfile.mkdtemp(prefix="citypulse-tracks-")
    files = {}
    for r in lines.orderBy("path", "line_no").collect():
        files.setdefault(r["path"], []).append(r["line"])
    for path, text_lines in files.items():
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", newline="") as fh:
            fh.write("\n".join(text_lines) + "\n")
    return lines, root


def test_files_load_like_the_line_table(spark, track_tree):
    lines, root = track_tree
    from_files = read_lines(spark, f"{root}/trajectories/*/Trajectory/*.csv")
    prefix = f"file:{root}/"
    relative = from_files.withColumn("path", F.expr(f"substring(path, {len(prefix) + 1})"))
    expected = lines.where(F.col("path").endswith(".csv"))
    _same(relative.select("path", "line_no", "line"), expected.select("path", "line_no", "line"))
    _same(ingest.load_track_lines(relative), ingest.load_track_lines(lines))


def test_typed_ping_table_rerun_changes_nothing(spark, track_tree):
    lines, _ = track_tree
    loaded = ingest.load_track_lines(lines)
    target = tempfile.mkdtemp(prefix="citypulse-typed-") + "/pings"
    store_typed_pings(loaded, target)
    first = spark.read.parquet(target).collect()
    store_typed_pings(loaded, target)
    again = spark.read.parquet(target)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first))
    assert {os.path.basename(p) for p in glob.glob(f"{target}/ping_date=*")}


def test_bulk_write_gives_sorted_disjoint_files(spark, data_root):
    cells = read_table(spark, os.path.join(data_root, "sf0.01"), "ping_cells")
    current = store.scan(cells).withColumnRenamed("data", "value")
    target = tempfile.mkdtemp(prefix="citypulse-bulk-") + "/store"
    store.write_sorted(current, target, partitions=6)
    ranges = []
    for path in sorted(glob.glob(f"{target}/*.parquet")):
        keys = pq.read_table(path, columns=["row_key"]).column("row_key").to_pylist()
        if keys:
            assert keys == sorted(keys)
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    _same(spark.read.parquet(target), current)
    with pytest.raises(Exception):
        store.write_sorted(current, target)
