"""What of a metrics query reaches the Parquet scan.  The rows are made up for the test."""

import re

from pyspark.sql import functions as F

from tributary.operators import metrics


def test_time_range_reaches_the_scan_and_excludes_its_end(spark, scratch):
    rows = spark.range(4).select(F.lit("load").alias("name"), F.create_map(F.lit("host"), F.lit("a")).alias("labels"),
                                 F.timestamp_seconds(F.col("id") * 3600).alias("ts"), F.col("id").cast("double").alias("value"))
    rows.write.parquet(f"{scratch}/samples")
    last = metrics.last_not_null(spark.read.parquet(f"{scratch}/samples"), "1970-01-01T01:00:00", "1970-01-01T03:00:00")
    assert [r.value for r in last.collect()] == [2.0]
    plan = last._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(ts", plan) and "LessThan(ts" in plan
