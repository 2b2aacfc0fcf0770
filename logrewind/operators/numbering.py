"""Row numbers within groups, without gathering a group into one task.

``row_number()`` over ``Window.partitionBy(group)`` sends every row of a group
to one task; a group holding a third of the data then runs on one core and
may not fit in its memory. Here the rows are range-partitioned on
``(group, order)`` instead, so a large group spans many tasks. Each task counts
its rows per group, a prefix sum over those counts (at most one row per task
and group) gives each task's starting number, and a row's number is that start
plus its place inside the task.

Range bounds come from a sample, so two evaluations of the same plan may
cut tasks differently. The placed rows are therefore checkpointed once, in the
session's checkpoint folder, and counts and numbers both read that copy; a
lost executor then cannot renumber anything either. The starting numbers are
written to files, so that Spark knows how many there are: few go to all tasks
and the rows stay where they are, while those of very many groups are joined
through a shuffle. Rows that compare equal
on ``(group, order)`` may be numbered in either order, so add tie-breaking
columns when that matters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored, work_dir


def number_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    name: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based place of each row in its group by ``order``.

    ``num_partitions`` sets the range partitions (default: the session's
    shuffle partitions).
    """
    group = list(group)
    order = list(order)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work_dir(df.sparkSession)
    placed = (
        df.repartitionByRange(n, *group, *order)
        .sortWithinPartitions(*group, *order)
        .select("*", F.spark_partition_id().alias("__nr_task"), F.monotonically_increasing_id().alias("__nr_mid"))
        .checkpoint(eager=True)
    )
    per_task = placed.groupBy(*group, "__nr_task").agg(
        F.count(F.lit(1)).alias("__nr_n"), F.min("__nr_mid").alias("__nr_first")
    )
    before = Window.partitionBy(*group).orderBy("__nr_task").rowsBetween(Window.unboundedPreceding, -1)
    keys = [f"__nr_g{i}" for i in range(len(group))]
    starts = per_task.select(
        *[F.col(c).alias(k) for c, k in zip(group, keys)],
        F.col("__nr_task").alias("__nr_t"),
        "__nr_first",
        F.coalesce(F.sum("__nr_n").over(before), F.lit(0)).alias("__nr_start"),
    )
    starts = stored(starts, "row-number-starts", plain=True)
    # Null group values must meet their own counts, so the join is null-safe.
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(group, keys)] + [F.col("__nr_task") == F.col("__nr_t")]
    return placed.join(starts, cond).select(
        *df.columns,
        (F.col("__nr_start") + F.col("__nr_mid") - F.col("__nr_first")).cast("bigint").alias(name),
    )


def carry_from_run_start(
    df: DataFrame,
    group: Sequence[str],
    position: str,
    is_start: str,
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: ``value`` of the nearest row at or before each row (by
    ``position``, numbered densely from 0 in its group) whose ``is_start`` is
    true; null before the first start.

    This is a fill-forward without a window. A row at position ``i`` that is
    the ``k``-th (from 0) row without a start has ``i - k`` starts at or before
    it, so its run began at start number ``i - k - 1``; numbering the starts
    and the other rows separately turns the lookup into an equi-join.
    """
    group = list(group)
    starts = number_rows(df.where(F.col(is_start)), group, [position], "__nr_start_no")
    others = number_rows(df.where(~F.col(is_start)), group, [position], "__nr_other_no")
    keys = [f"__nr_k{i}" for i in range(len(group))]
    lookup = starts.select(
        *[F.col(c).alias(k) for c, k in zip(group, keys)],
        F.col("__nr_start_no").alias("__nr_want"),
        F.col(value).alias("__nr_carried"),
    )
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(group, keys)] + [
        F.col("__nr_want") == F.col(position) - F.col("__nr_other_no") - 1
    ]
    filled = others.join(lookup, cond, "left").select(*df.columns, F.col("__nr_carried").alias(name))
    return starts.select(*df.columns, F.col(value).alias(name)).unionByName(filled)


def before_each_row(df: DataFrame, group: Sequence[str], order: Sequence[str], **totals: tuple[str, Column]) -> DataFrame:
    """Add running totals over the rows before each row of its group, by ``order``.

    Each total is ``name=("sum" or "max", column)``; before the first row a sum is 0 and a
    maximum null. Like :func:`number_rows`, this spreads a large group over many tasks: totals
    per task are added to those within a task. Rows that compare equal stay in one task, so end
    ``order`` with columns that tell rows apart.
    """
    spark = df.sparkSession
    group, order = list(group), list(order)
    work_dir(spark)
    placed = (
        df.select("*", *[column.alias(f"__br_{name}") for name, (_, column) in totals.items()])
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *group, *order)
        .sortWithinPartitions(*group, *order)
        .select("*", F.spark_partition_id().alias("__br_task"), F.monotonically_increasing_id().alias("__br_at"))
        .checkpoint(eager=True)
    )
    kinds = {"sum": F.sum, "max": F.max}
    per_task = placed.groupBy(*group, "__br_task").agg(*[kinds[kind](f"__br_{name}").alias(name) for name, (kind, _) in totals.items()])
    tasks_before = Window.partitionBy(*group).orderBy("__br_task").rowsBetween(Window.unboundedPreceding, -1)
    keys = [f"__br_g{i}" for i in range(len(group))]
    earlier = per_task.select(
        *[F.col(c).alias(k) for c, k in zip(group, keys)],
        F.col("__br_task").alias("__br_t"),
        *[kinds[kind](name).over(tasks_before).alias(f"__br_p_{name}") for name, (kind, _) in totals.items()],
    )
    rows_before = Window.partitionBy(*group, "__br_task").orderBy("__br_at").rowsBetween(Window.unboundedPreceding, -1)
    here = placed.select("*", *[kinds[kind](f"__br_{name}").over(rows_before).alias(f"__br_l_{name}") for name, (kind, _) in totals.items()])
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(group, keys)] + [F.col("__br_task") == F.col("__br_t")]

    def total(name: str, kind: str) -> Column:
        parts = F.col(f"__br_p_{name}"), F.col(f"__br_l_{name}")
        return F.greatest(*parts) if kind == "max" else F.coalesce(parts[0], F.lit(0)) + F.coalesce(parts[1], F.lit(0))

    return here.join(earlier, cond).select(*df.columns, *[total(name, kind).alias(name) for name, (kind, _) in totals.items()])
