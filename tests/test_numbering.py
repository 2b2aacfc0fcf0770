"""Row numbers within groups match row_number() without one task per group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from logrewind.operators.numbering import number_rows


def _expected(df, group, order):
    w = Window.partitionBy(*group).orderBy(*order)
    return df.select("*", (F.row_number().over(w) - 1).cast("bigint").alias("n"))


def test_matches_row_number_with_null_and_heavy_groups(spark):
    # One heavy group (g = 0 holds half the rows), a null group and unique ids.
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 2 == 0, F.lit(0)).when(F.col("id") % 11 == 0, F.lit(None)).otherwise(F.col("id") % 5).alias("g"),
        (F.col("id") * 7919 % 6007).alias("o"),
        "id",
    )
    got = number_rows(df, ["g"], ["o", "id"], "n", num_partitions=12)
    want = _expected(df, ["g"], ["o", "id"])
    assert got.count() == 6000
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_numbers_are_dense_per_group_with_repeated_rows(spark):
    rows = [(1, 5), (1, 5), (1, 5), (1, 3), (2, 9), (None, 1), (None, 1)]
    df = spark.createDataFrame(rows, "g int, o int")
    got = number_rows(df, ["g"], ["o"], "n", num_partitions=3)
    per = {
        (r.g, tuple(sorted(r.ns))): r.os
        for r in got.groupBy("g").agg(F.collect_list("n").alias("ns"), F.collect_list("o").alias("os")).collect()
    }
    assert {k[0]: k[1] for k in per} == {1: (0, 1, 2, 3), 2: (0,), None: (0, 1)}
    first = got.where((F.col("g") == 1) & (F.col("n") == 0)).first()
    assert first.o == 3


def test_empty_input(spark):
    df = spark.createDataFrame([], "g int, o int")
    assert number_rows(df, ["g"], ["o"]).count() == 0


def test_carry_from_run_start_matches_fill_forward(spark):
    import random

    from logrewind.operators.numbering import carry_from_run_start

    rnd = random.Random(5)
    rows, want = [], {}
    for g in (1, 2, None):
        last = None
        for i in range(1500 if g == 1 else 40):
            # Long runs in group 1 cross task boundaries; rows before the first start get null.
            start = i > 0 and rnd.random() < (0.002 if g == 1 else 0.3)
            value = 1000 * (g or 0) + i
            if start:
                last = value
            rows.append((g, i, start, value))
            want[(g, i)] = value if start else last
    df = spark.createDataFrame(rows, "g int, i long, s boolean, v long")
    got = carry_from_run_start(df, ["g"], "i", "s", "v", "carried").collect()
    assert len(got) == len(rows)
    assert {(r.g, r.i): r.carried for r in got} == want


def test_running_totals_before_each_row(spark):
    from pyspark.sql import functions as F

    from logrewind.operators.numbering import before_each_row

    rows = [(None if i % 3 == 0 else "ab"[i % 2], i * 7919 % 5000, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, at int, x int")
    found = before_each_row(df, ["g"], ["at", "x"], total=("sum", F.col("x")), top=("max", F.struct("x", "at"))).collect()
    assert len(found) == len(rows)
    seen = {}
    for r in sorted(found, key=lambda r: (str(r.g), r.at, r.x)):
        total, top = seen.get(r.g, (0, None))
        assert (r.total, r.top and tuple(r.top)) == (total, top)
        seen[r.g] = total + r.x, max(top or (-1, -1), (r.x, r.at))


def test_numbered_rows_are_shuffled_again_only_for_many_groups(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16k")
    try:
        for groups, joined in ((3, "BroadcastHashJoin"), (5000, "SortMergeJoin")):
            group = F.when(F.col("id") % 7 > 0, F.col("id") % groups)
            df = spark.range(20_000).select(group.alias("g"), (F.col("id") * 7919 % 6007).alias("o"), "id")
            got = number_rows(df, ["g"], ["o", "id"], "n")
            plan = got._jdf.queryExecution().executedPlan().toString()
            assert joined in plan and ("hashpartitioning" in plan) == (joined == "SortMergeJoin")
            assert got.exceptAll(_expected(df, ["g"], ["o", "id"])).count() == 0
            assert got.count() == 20_000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
