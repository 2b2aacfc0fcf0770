"""Jobs called again with the same output folder continue where they stopped."""

from pathlib import Path

from pyspark.sql import functions as F

import archive_builder as B
from logrewind.plans import replay_jobs as P
from logrewind.sinks.store import LOG_SCHEMA
from logrewind.sources.archive import read_listing
from logrewind.streaming import jobs as S


def test_second_run_of_a_finished_range_sends_nothing(spark, sf001, tmp_path):
    planned = P.planned_messages(spark, sf001).count()
    first = P.resume_replay(spark, sf001, str(tmp_path / "out"))
    again = P.resume_replay(spark, sf001, str(tmp_path / "out"))
    assert (first.total, again.total) == (planned, 0)
    assert planned > 0


def test_replay_from_archive_files_equals_that_from_the_listing(spark, sf001, tmp_path):
    times = {"start": "202510312350", "end": "202510312359"}
    keys = F.col("object_key").startswith("topics/edge-events/minutely/2025/10/31/23/5") & ~F.col("object_key").endswith("/")
    for row in read_listing(spark, sf001).filter(keys).toLocalIterator():
        path = Path(tmp_path, "archive", row.object_key)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row.content)
    found = P.resume_replay(spark, sf001, str(tmp_path / "out"), archive_root=str(tmp_path / "archive"), **times)
    assert found.total == P.planned_messages(spark, sf001, **times).count() > 0


def test_archive_files_of_every_period_folder_are_sent(spark, tmp_path):
    # A made-up archive: the second minute lies in another period folder.
    keys = [B.object_key("clicks", 202402010000 + i, 0, i, 1) for i in range(3)]
    keys[1] = keys[1].replace("/minutely/", "/hourly/")
    objects = [(key, B.serialize([(f"k_{i}", b"v")])) for i, key in enumerate(keys)]
    for key, body in objects:
        path = tmp_path / "archive" / key
        path.parent.mkdir(parents=True)
        path.write_bytes(body)
    tables = str(tmp_path / "tables")
    B.listing(spark, objects).write.parquet(f"{tables}/archive_objects.parquet")
    spark.createDataFrame([], LOG_SCHEMA).write.parquet(f"{tables}/replay_checkpoints.parquet")
    job = {"source": "clicks", "target": "again", "start": "202402010000", "end": "202402010002", "prefix": "ro_"}
    sent = {}
    for route, root in (("table", None), ("files", str(tmp_path / "archive"))):
        P.resume_replay(spark, tables, str(tmp_path / route), archive_root=root, **job)
        rows = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / route / "messages"))
        sent[route] = sorted(r.object_key for r in rows.collect())
    assert sent["files"] == sent["table"] == sorted(keys)


def test_messages_go_to_the_given_sink(spark, sf001, tmp_path):
    class Counting:
        chunks: list[str] = []

        def write(self, msgs, run_id, chunk_id):
            self.chunks.append(chunk_id)
            return msgs.count()

    sink = Counting()
    found = P.resume_replay(spark, sf001, str(tmp_path), sink=sink)
    assert sink.chunks == [c.chunk_id for c in found.chunks]
    assert found.total > 0
    assert not (tmp_path / "messages").exists()


def test_restarted_stream_jobs_add_nothing(spark, sf001, tmp_path):
    for job in (S.replay_stream, S.stream_archive_counts, S.stream_keyed_publish, S.stream_checkpoint_compaction):
        out = str(tmp_path / job.__name__)
        first = job(spark, sf001, out_dir=out)
        rows = first.count()
        total = first.agg(F.sum("records")).first() if "records" in first.columns else None
        again = job(spark, sf001, out_dir=out)
        assert again.count() == rows > 0
        assert total is None or again.agg(F.sum("records")).first() == total
