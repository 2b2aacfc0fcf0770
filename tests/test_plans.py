"""Plans: manifests read no object bodies, and a resumed replay over archive
files does not open the objects it already sent."""

import os

from pyspark.sql import functions as F

import archive_builder as B
from logrewind.operators import replay as R
from logrewind.plans import archive_jobs as A
from logrewind.sinks.store import LOG_SCHEMA
from logrewind.sources.archive import BYTES_PER_TASK, scan_files


def _scans(df):
    """(node name, numFiles) of every scan in the executed plan, after running it."""
    df.collect()
    out, stack = [], [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if "Scan" in node.nodeName() and node.metrics().contains("numFiles"):
            out.append((node.nodeName(), node.metrics().apply("numFiles").value()))
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
    return out


def test_manifest_reads_no_content(spark, sf001):
    plan = A.archive_manifest(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("content" not in line.split("ReadSchema")[1] for line in schemas)


def test_resumed_replay_skips_sent_objects_unopened(spark, tmp_path):
    # A made-up archive: 2 partitions, 6 minutes, one 3-record batch each.
    root = str(tmp_path / "archive")
    minutes = [202402010000 + i for i in range(6)]
    keys = []
    for p in (0, 1):
        for i, m in enumerate(minutes):
            key = B.object_key("clicks", m, p, i * 3, 3, "gz")
            body = B.encode("gz", B.serialize([(f"k_{p}_{i}_{j}", b"v") for j in range(3)]))
            os.makedirs(os.path.join(root, os.path.dirname(key)), exist_ok=True)
            with open(os.path.join(root, key), "wb") as fh:
                fh.write(body)
            keys.append((p, m, key))
    rng = R.ReplayRange("clicks", "clicks-replay", "202402010000", "202402010005")
    sent_up_to = [k for p, m, k in keys if p == 0][3]
    log = spark.createDataFrame([(f"{rng.key_prefix}{rng.start}_{rng.end}_0", sent_up_to, 1, None)], LOG_SCHEMA)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pending = R.pending(scan_files(spark, root, "clicks", "minutely", rng.start, rng.end), log, rng)
        scans = _scans(pending)
        got = sorted(r.object_key for r in pending.select("object_key").collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    want = sorted(k for p, m, k in keys if p == 1 or (p == 0 and k > sent_up_to))
    assert got == want
    # One scan, opening only the pending objects.
    assert [n for _, n in scans] == [len(want)]


def test_small_files_share_scan_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    files = 3 * cores
    keys = [B.object_key("clicks", 202402010000, 0, i, 1, "none") for i in range(files)]
    for key in keys:
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(b"x")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1b")  # a task for each file, if nothing joins them
    try:
        small = scan_files(spark, str(tmp_path), "clicks")
        assert small.rdd.getNumPartitions() == cores
        assert sorted(r.object_key for r in small.collect()) == sorted(keys)
        # Next to a file that fills a task, none are joined.
        with open(tmp_path / keys[0], "wb") as file:
            file.truncate(BYTES_PER_TASK)
        assert scan_files(spark, str(tmp_path), "clicks").select("object_key").rdd.getNumPartitions() >= files
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
