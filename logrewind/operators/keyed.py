"""Keyed messages: route by key suffix, validate, order and publish.

Routing is a JVM-side expression (:mod:`logrewind.functions.routing`). Send
order within a (topic, partition) is (batch_id, batch_pos). Send numbers come
from range-partitioned numbering and neighbours meet through a join on them,
never by gathering a whole partition, whose heaviest key may hold a large
share of all messages; retry detection works the same way within a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.routing import route_by_key, unroutable_reason
from .numbering import carry_from_run_start, number_rows


def route(keyed: DataFrame, n: int) -> DataFrame:
    return keyed.select("msg_id", "key", route_by_key(F.col("key"), n).alias("partition"))


def unroutable_keys(keyed: DataFrame) -> DataFrame:
    reason = unroutable_reason(F.col("key"))
    return keyed.select("msg_id", "key", reason.alias("reason")).where(F.col("reason").isNotNull())


def routed(keyed: DataFrame, layout: DataFrame) -> DataFrame:
    """Messages with ``topic`` and ``partition`` routed over the target topic's
    partition count. topic_layout has one row per topic, so it is broadcast."""
    n = F.broadcast(layout.select(F.col("topic").alias("target_topic"), F.col("partitions").alias("_n")))
    return keyed.join(n, "target_topic", "left").select(
        "*",
        F.col("target_topic").alias("topic"),
        route_by_key(F.col("key"), F.col("_n")).alias("partition"),
    ).drop("_n")


def with_send_seq(msgs: DataFrame) -> DataFrame:
    """Number each (topic, partition)'s messages from 0 by (batch_id, batch_pos).

    Range-partitioned numbering: a partition that receives a large share of
    all messages (a hot routing key) is spread over many tasks.
    """
    return number_rows(msgs, ["topic", "partition"], ["batch_id", "batch_pos", "msg_id"], "seq")


def publish_by_key(keyed: DataFrame, layout: DataFrame) -> DataFrame:
    """Messages with the partition their key routes to and their place in its send order.

    Only ids are sorted and numbered; keys and payloads join them by ``msg_id``, which is
    unique, and so move once.
    """
    places = with_send_seq(routed(keyed, layout).select("msg_id", "topic", "partition", "batch_id", "batch_pos"))
    return keyed.select("msg_id", "key", "value").join(places, "msg_id").select("msg_id", "topic", "partition", "seq", "key", "value")


def keyed_retry_duplicates(keyed: DataFrame) -> DataFrame:
    """Messages equal (topic, key, value; null equals null) to the previous
    message of their batch, with the first message of the run they repeat.

    Messages are numbered within their batch by range partitioning; each
    meets its predecessor through an equi-join on (batch, number), and the run's
    first message is carried forward with :func:`carry_from_run_start`, so a
    very large batch is never gathered in one task.
    """
    cols = ["msg_id", "batch_id", "batch_pos", "target_topic", "key", "value"]
    numbered = number_rows(keyed.select(*cols), ["batch_id"], ["batch_pos", "msg_id"], "_i")
    prev = numbered.select(
        F.col("batch_id").alias("_pb"),
        (F.col("_i") + 1).alias("_pi"),
        F.col("target_topic").alias("_pt"),
        F.col("key").alias("_pk"),
        F.col("value").alias("_pv"),
    )
    same = (
        F.col("_pi").isNotNull()
        & F.col("target_topic").eqNullSafe(F.col("_pt"))
        & F.col("key").eqNullSafe(F.col("_pk"))
        & F.col("value").eqNullSafe(F.col("_pv"))
    )
    flagged = numbered.join(
        prev, (F.col("batch_id") == F.col("_pb")) & (F.col("_i") == F.col("_pi")), "left"
    ).select("msg_id", "batch_id", "_i", (~same).alias("_start"))
    runs = carry_from_run_start(flagged, ["batch_id"], "_i", "_start", "msg_id", "original_id")
    return runs.where(~F.col("_start")).select("msg_id", "original_id", "batch_id")


def keyed_publish_order(keyed: DataFrame, layout: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, first and last sent, and how many were
    created before the message sent just before them.

    Each message meets its predecessor through an equi-join on (topic,
    partition, seq), so a hot partition is compared across many tasks.
    """
    grp = ["topic", "partition"]
    narrow = routed(keyed, layout).select(*grp, "batch_id", "batch_pos", "msg_id", "created_at")
    sent = with_send_seq(narrow)
    prev = sent.select(*grp, (F.col("seq") + 1).alias("seq"), F.col("created_at").alias("_prev"))
    order = F.struct("batch_id", "batch_pos", "msg_id")
    return (
        sent.join(prev, [*grp, "seq"], "left")
        .groupBy(*grp)
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min_by("msg_id", order).alias("first_msg"),
            F.max_by("msg_id", order).alias("last_msg"),
            F.sum(F.when(F.col("created_at") < F.col("_prev"), 1).otherwise(0)).cast("bigint").alias("out_of_time"),
        )
    )


def keyed_batch_counts(keyed: DataFrame, layout: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, null keys and the heaviest key's share.

    Counting per key first reduces a hot key map-side; the top key is then a
    ``min_by`` over (-count, key), also combinable.
    """
    msgs = routed(keyed, layout)
    grp = ["topic", "partition"]
    per_key = msgs.groupBy(*grp, "key").agg(F.count(F.lit(1)).alias("_n"))
    agg = per_key.groupBy(*grp).agg(
        F.sum("_n").alias("messages"),
        F.sum(F.when(F.col("key").isNull(), F.col("_n")).otherwise(0)).alias("null_keys"),
        F.min_by(
            F.struct("key", "_n"),
            F.when(F.col("key").isNotNull(), F.struct((-F.col("_n")).alias("c"), F.col("key").alias("k"))),
        ).alias("_top"),
    )
    return agg.select(
        *grp,
        F.col("messages").cast("bigint").alias("messages"),
        F.col("null_keys").cast("bigint").alias("null_keys"),
        F.col("_top.key").alias("top_key"),
        F.col("_top._n").cast("bigint").alias("top_key_messages"),
    )
