"""Joins to earlier versions, balances and runs over small made-up rows, and a repaired topic read back."""

import random

from pyspark.sql import functions as F

from tests.duck import data_dir, spark_rows
from tributary.operators import cdc as C
from tributary.operators.history import bad_runs, join_version_at
from tributary.plans import cdc
from tributary.sources.tables import LOG_SCHEMA


def test_versions_are_found_whatever_the_slices(spark):
    rng = random.Random(1)
    versions = [(rng.choice([1, 1, 2, None]), rng.choice([None, *range(100)]), i, rng.choice("xyz")) for i in range(60)]
    events = [(i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, *range(120)])) for i in range(300)]
    known = spark.createDataFrame(versions, "id long, at long, lsn long, name string")
    asked = spark.createDataFrame(events, "event long, user long, at long")

    def last(user, at):
        found = [(lsn, name) for key, t, lsn, name in versions if None not in (user, at, t) and key == user and t <= at]
        return max(found, default=None)

    for width in (1, 7, 1_000):
        found = join_version_at(asked, known, "user", "id", "at", ["lsn"], ["name"], width).collect()
        assert {r.event: r.version and tuple(r.version) for r in found} == {e: last(u, t) for e, u, t in events}
        assert len(found) == len(events)


def test_runs_are_joined_across_slices(spark):
    rng = random.Random(2)
    points = [(s, t, rng.random() < 0.7) for s in "ab" for t in range(200) if rng.random() < 0.8]
    want = set()
    for series in "ab":
        run = []
        for _, t, bad in [p for p in points if p[0] == series] + [(series, None, False)]:
            if bad:
                run.append(t)
            elif run:
                want.add((series, run[0], run[-1], len(run), t))
                run = []
    rows = spark.createDataFrame([*points, points[0]], "series string, t long, bad boolean").withColumn("ts", F.timestamp_seconds("t"))
    for seconds in (1, 9, 10_000):
        found = bad_runs(rows, "series", "ts", F.col("bad"), seconds)
        assert {(r[0], r[1], r[2], r[3], r[4]) for r in found.select(
            "series", *(F.unix_seconds(c).alias(c) for c in ("started_at", "last_bad_at")), "samples",
            F.unix_seconds("recovered_at")).collect()} == want


def test_repaired_topic_leads_to_the_source_table(spark, scratch):
    tables = data_dir("sf0.01")
    missed = cdc.repair_order_topic(spark, tables, f"{scratch}/topic")
    assert missed.count() == cdc.reconcile_orders(spark, tables).count() > 0
    log = spark.read.parquet(f"{tables}/change_log.parquet")
    longer = log.unionByName(spark.read.schema(LOG_SCHEMA).parquet(f"{scratch}/topic"))
    orders = longer.where(F.col("topic") == cdc.ORDERS_TOPIC)
    ends = orders.groupBy("partition").agg(F.count_distinct("offset").alias("n"), (F.max("offset") + 1).alias("end")).collect()
    assert all(r.n == r.end for r in ends)
    typed = C.typed_changes(C.classified(orders), C.ORDERS)
    assert typed.groupBy("id").agg(F.count_distinct("partition").alias("n")).where("n > 1").isEmpty()
    current = C.apply_changes(typed, list(C.ORDERS))
    source = spark.read.parquet(f"{tables}/db_orders.parquet").select(current.columns)
    assert sorted(spark_rows(current)[1], key=repr) == sorted(spark_rows(source)[1], key=repr)
    assert C.diff_snapshots(current, source, "id", list(C.ORDERS)).isEmpty()
