"""The connector dashboard equals its panels computed one by one."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.duck import data_dir
from tributary.functions.time import utc_micros
from tributary.operators import metrics as X
from tributary.plans import metrics as P
from tributary.sources.tables import read_table


def panel_by_panel(spark, tables_dir):
    """Each panel filtered, scaled and stepped on its own, then all rates."""
    samples = X.label_samples(read_table(spark, tables_dir, "metric_samples"), {})
    parts = []
    for title, names in P.PANELS.items():
        s = samples.where(F.col("name").isin(names))
        if title == "cpu and gc":
            s = s.withColumn("value", F.when(F.col("name") == "jvm_cpu_usage", F.col("value") * 100.0)
                             .otherwise(F.col("value")))
        pts = X.sample_range(s, P.RANGE_START, P.RANGE_END, P.STEP_SECONDS)
        parts.append(pts.select(F.lit(title).alias("panel"), "name", "labels", "step_start", "value"))
    every = [n for ns in P.PANELS.values() for n in ns]
    rates = (X.counter_rate(samples.where(F.col("name").isin(every))).where(F.col("rate").isNotNull())
             .withColumn("step_start", X.floor_ts(F.col("ts"), P.STEP_SECONDS, utc_micros(P.RANGE_START)))
             .groupBy("name", X.series_id().alias("_sid"), "step_start")
             .agg(F.first("labels").alias("labels"), F.max_by("rate", "ts").alias("value"))
             .select(F.lit("counter rates").alias("panel"), "name", "labels", "step_start", "value"))
    return reduce(DataFrame.unionByName, parts).unionByName(rates)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dashboard_equals_panels_one_by_one(spark, scale):
    tables = data_dir(scale)
    got = P.connect_dashboard(spark, tables).withColumn("labels", F.to_json("labels"))
    want = panel_by_panel(spark, tables).withColumn("labels", F.to_json("labels"))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_every_panel_has_rows(spark):
    panels = {r[0] for r in P.connect_dashboard(spark, data_dir("sf0.1")).select("panel").distinct().collect()}
    assert panels - {"counter rates"} == {
        "connector and task counts", "connected and record errors", "start-up successes and failures",
        "write and poll rate", "event totals", "lag", "queue size", "errors and filtered events", "memory by area",
        "cpu and gc", "rebalances"}
    scored = P.metric_anomalies(spark, data_dir("sf0.1")).select("name").distinct().collect()
    assert any("error" in r[0].lower() for r in scored)
