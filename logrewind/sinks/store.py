"""The checkpoint store and message sinks.

``CheckpointStore`` is an append-only Parquet log of upserts on shared storage,
optionally layered over an existing log table. Appending a newer version and
reducing to the highest version on read acts as an upsert, and a write either
lands whole or not at all (Spark's job commit), so a crash never leaves half a
commit behind.

Sinks take message rows in send order. ``TableSink`` writes Parquet with the order
columns, one folder per run and chunk, overwriting that folder on a retry so a
rerun of a chunk never duplicates it. ``KafkaSink`` publishes with Spark's
Kafka writer on the explicit ``partition`` column, and ``TopicLog`` keeps
topics as files where there is no broker.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.checkpoints import LOG_COLUMNS
from ..operators.replay import with_seq
from ..sources.archive import read_optional

LOG_SCHEMA = "checkpoint_key string, object_key string, version bigint, written_at timestamp"


class CheckpointStore:
    """Replay progress: an upsert log at ``path`` on top of an optional ``base`` log."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.base = base.select(*LOG_COLUMNS) if base is not None else None
        self._top: int | None = None

    def own_log(self) -> DataFrame:
        """Only the rows this store appended."""
        return read_optional(self.spark, self.path, LOG_SCHEMA)

    def log(self) -> DataFrame:
        own = self.own_log()
        return own if self.base is None else self.base.unionByName(own)

    def append(self, rows: DataFrame) -> int:
        """Upsert ``(checkpoint_key, object_key)`` rows, at most one per key.

        The whole commit is one write, so all its rows take the next version
        after the log's highest; the latest value of a key is still its row of
        highest version. The rows land in one job (all or nothing). Returns
        the number of rows written.

        With a column ``step``, counted from 1, successive commits land together: a key may have
        a row per step, and later steps take higher versions.

        The log's highest version is read on the first commit and then
        continued from; keys of one checkpoint id are written by one run at a
        time, so each key's versions still only increase.
        """
        if self._top is None:
            self._top = self.log().agg(F.max("version")).first()[0] or 0
        top = self._top
        obs = Observation(f"commit_{uuid.uuid4().hex[:12]}")
        step = F.col("step") if "step" in rows.columns else F.lit(1)
        out = rows.select(
            "checkpoint_key",
            "object_key",
            (F.lit(top) + step).cast("bigint").alias("version"),
            F.current_timestamp().alias("written_at"),
        ).observe(obs, F.count(F.lit(1)).alias("rows"), F.max("version").alias("top"))
        out.coalesce(1).write.mode("append").parquet(self.path)
        self._top = obs.get.get("top") or top
        return int(obs.get.get("rows", 0))


class TableSink:
    """Parquet sink: ``<path>/<run>/chunk=<id>``, with the order columns.

    Messages arrive in send order within each task and are written as they come, so a
    hot partition spreads over many files; readers order by the order columns.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, msgs: DataFrame, run_id: str, chunk_id: str) -> int:
        """Write one chunk; return its message count (from Parquet footers)."""
        target = f"{self.path}/{run_id}/chunk={chunk_id}"
        msgs.write.mode("overwrite").parquet(target)
        return msgs.sparkSession.read.parquet(target).count()

    def read(self, spark: SparkSession, run_id: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{run_id}")


BROKER_COLUMNS = ("topic", "partition", "offset", "key", "value")


class KafkaSink:
    """Kafka sink: each message on its explicit partition, in order per partition.

    Ordered delivery into one Kafka partition needs one writer for it, so a
    partition's messages come from one task. Idempotent producing with
    ``acks=all`` keeps retries from reordering. Needs Spark's Kafka connector.
    """

    whole_partitions = True

    def __init__(self, bootstrap_servers: str, **options: str):
        self.servers = bootstrap_servers
        self.options = {"kafka.acks": "all", "kafka.enable.idempotence": "true", **options}

    def write(self, msgs: DataFrame, run_id: str, chunk_id: str) -> int:
        """Publish one chunk; return its message count, observed during the write."""
        obs = Observation(f"kafka_{run_id}_{chunk_id}")
        writer = msgs.observe(obs, F.count(F.lit(1)).alias("messages")).select("topic", "partition", "key", "value").write.format("kafka")
        writer.options(**{"kafka.bootstrap.servers": self.servers, **self.options}).save()
        return int(obs.get.get("messages", 0))

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """All messages of a topic as a consumer gets them, with their offsets."""
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", self.servers)
        return reader.option("subscribe", topic).option("startingOffsets", "earliest").load().select(*BROKER_COLUMNS)


class TopicLog:
    """Topics kept as files: each message with its partition and offset, as a broker has them.

    For replays where no broker can be reached. It has the methods of :class:`KafkaSink`.
    Offsets continue from the end of each partition.
    """

    SCHEMA = "topic string, partition int, offset bigint, key binary, value binary"

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        return read_optional(spark, f"{self.path}/log", self.SCHEMA).where(F.col("topic") == topic)

    def write(self, msgs: DataFrame, run_id: str, chunk_id: str) -> int:
        """Append one chunk; return its message count."""
        spark = msgs.sparkSession
        arrived = f"{self.path}/arrived/{run_id}/{chunk_id}"
        msgs.write.mode("overwrite").parquet(arrived)
        numbered = with_seq(spark.read.parquet(arrived), ("topic", "partition"))
        ends = read_optional(spark, f"{self.path}/log", self.SCHEMA).groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
        offset = (F.col("seq") + F.coalesce("end", F.lit(0))).alias("offset")
        rows = numbered.join(ends, ["topic", "partition"], "left").select("topic", "partition", offset, F.col("key").cast("binary"), "value")
        rows.write.mode("append").parquet(f"{self.path}/log")
        return spark.read.parquet(arrived).count()
