"""Metric and monitoring jobs over ``metric_samples`` and ``change_log``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.time import utc_micros
from tributary.operators import cdc as C
from tributary.operators import metrics as X
from tributary.operators.evaluation import spread
from tributary.operators.history import bad_runs
from tributary.sources.tables import read_table

RANGE_START = "2025-02-03T00:00:00"
RANGE_END = "2025-03-06T00:00:00"
STEP_SECONDS = 300
NOW_MS = utc_micros(RANGE_END) // 1000
SCHEMA, TABLES = "public", ["users", "orders"]

# Dashboard panels: panel title -> metric names it plots.
PANELS = {
    "connector and task counts": ["connect_worker_connector_count", "connect_worker_task_count"],
    "connected and record errors": ["cdc_connected", "task_record_errors_total"],
    "start-up successes and failures": ["worker_startup_success_total", "worker_startup_failure_total"],
    "write and poll rate": ["source_task_poll_rate", "source_task_write_rate"],
    "event totals": ["cdc_events_seen_total", "cdc_create_events_total"],
    "lag": ["cdc_ms_behind_source", "cdc_ms_since_last_event"],
    "queue size": ["cdc_queue_remaining", "cdc_queue_bytes"],
    "errors and filtered events": ["cdc_errors_total", "cdc_filtered_total"],
    "memory by area": ["jvm_memory_bytes_used", "jvm_memory_bytes_max"],
    "cpu and gc": ["jvm_cpu_usage", "jvm_gc_seconds_total"],
    "rebalances": ["worker_rebalancing"],
}
# Series whose unusual values deserve attention.
WATCHED = ["cdc_ms_behind_source", "cdc_ms_since_last_event", "cdc_queue_remaining", "cdc_queue_bytes",
           "cdc_errors_total", "task_record_errors_total"]

# Values that mean an outage: a connector without its database, a worker that rebalances.
BAD_VALUES = {"cdc_connected": 0, "worker_rebalancing": 1}


def _samples(spark, d):
    return read_table(spark, d, "metric_samples")


def _classified(spark, d):
    return C.classified(spread(read_table(spark, d, "change_log")))


def select_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.select_series(_samples(spark, tables_dir), "cdc_ms_behind_source", job="connect")


def label_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.label_samples(_samples(spark, tables_dir), {"env": "prod"})


def last_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.last_not_null(_samples(spark, tables_dir), RANGE_START, RANGE_END)


def counter_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.counter_rate(_samples(spark, tables_dir), 300)


def sample_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.sample_range(_samples(spark, tables_dir), RANGE_START, RANGE_END, STEP_SECONDS)


def scale_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    cpu = _samples(spark, tables_dir).where(F.col("name") == "jvm_cpu_usage")
    return X.scale_series(cpu, 100.0)


def series_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.series_inventory(_samples(spark, tables_dir))


def double_scraped_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.double_scraped(_samples(spark, tables_dir))


def memory_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.memory_by_area(_samples(spark, tables_dir), RANGE_START, STEP_SECONDS)


def metric_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag, queue and error samples scored against their series' median and spread."""
    return X.anomalies(_samples(spark, tables_dir), WATCHED)


def connector_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Times at which a connector was disconnected or a worker was rebalancing, with length and recovery."""
    name = F.lower("name")
    samples = (read_table(spark, tables_dir, "metric_samples").where(name.isin(*BAD_VALUES) & F.col("value").isNotNull())
               .select(F.struct(name.alias("name"), F.array_sort(F.map_entries("labels")).alias("labels")).alias("series"), "ts", "value"))
    bad = reduce(Column.__or__, ((F.col("series.name") == n) & (F.col("value") == v) for n, v in BAD_VALUES.items()))
    return bad_runs(samples, "series", "ts", bad).select(
        "series.name", F.map_from_entries("series.labels").alias("labels"), "started_at", "last_bad_at", "samples", "recovered_at")


def connect_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All panels in one long table: panel, series, step and value.

    Each panel's metrics become 5-minute points (latest sample per step);
    the CPU panel shows usage in percent and counters are shown as rates.
    """
    # Some exporters spell names and labels in upper case.
    samples = X.label_samples(_samples(spark, tables_dir), {})
    names = sorted({n for ns in PANELS.values() for n in ns})
    # One aggregation gives every series its points; a 30-row panel table then
    # places each series in the panels that show it.
    pts = X.sample_range(samples.where(F.col("name").isin(names)), RANGE_START, RANGE_END, STEP_SECONDS)
    panel_of = F.broadcast(spark.createDataFrame(
        [(title, n) for title, ns in PANELS.items() for n in ns], "panel string, name string"))
    cpu = (F.col("panel") == "cpu and gc") & (F.col("name") == "jvm_cpu_usage")
    shown = (pts.join(panel_of, "name")
             .withColumn("value", F.when(cpu, F.col("value") * 100.0).otherwise(F.col("value"))))
    rates = X.counter_rate(samples.where(F.col("name").isin(names)))
    rates = (rates.where(F.col("rate").isNotNull())
             .withColumn("step_start", X.floor_ts(F.col("ts"), STEP_SECONDS, utc_micros(RANGE_START)))
             .groupBy("name", X.series_id().alias("_sid"), "step_start")
             .agg(F.first("labels").alias("labels"), F.max_by("rate", "ts").alias("value"))
             .select(F.lit("counter rates").alias("panel"), "name", "labels", "step_start", "value"))
    return shown.select("panel", "name", "labels", "step_start", "value").unionByName(rates)


def change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.change_counts(_classified(spark, tables_dir), SCHEMA, TABLES)


def throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.throughput(read_table(spark, tables_dir, "change_log").select("topic", "timestamp"), SCHEMA, TABLES)


def change_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.change_lag(_classified(spark, tables_dir), NOW_MS)


def change_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.lag_quantiles(_classified(spark, tables_dir))


def error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.error_counts(_classified(spark, tables_dir), SCHEMA, TABLES)


# ---------------------------------------------------------------- reference SQL

_SID = "name, list_sort(map_entries(labels))"
_IN_RANGE = (f"ts >= TIMESTAMPTZ '{RANGE_START.replace('T', ' ')}+00' "
             f"AND ts < TIMESTAMPTZ '{RANGE_END.replace('T', ' ')}+00'")

SELECTED_SERIES_SQL = """
SELECT * FROM metric_samples WHERE name = 'cdc_ms_behind_source' AND labels['job'] = 'connect'
"""

SCALED_CPU_SQL = """
SELECT name, labels, ts, value * 100 AS value FROM metric_samples WHERE name = 'jvm_cpu_usage'
"""

LAST_VALUES_SQL = f"""
SELECT name, labels, ts, value FROM (
  SELECT *, row_number() OVER (PARTITION BY {_SID} ORDER BY ts DESC, value DESC) AS rn
  FROM metric_samples WHERE value IS NOT NULL AND {_IN_RANGE})
WHERE rn = 1
"""

STEP_POINTS_SQL = f"""
SELECT name, labels, step_start, value FROM (
  SELECT *, time_bucket(INTERVAL '{STEP_SECONDS} seconds', ts,
                        TIMESTAMPTZ '{RANGE_START.replace('T', ' ')}+00') AS step_start,
         row_number() OVER (PARTITION BY {_SID}, step_start ORDER BY ts DESC, value DESC) AS rn
  FROM metric_samples WHERE value IS NOT NULL AND {_IN_RANGE})
WHERE rn = 1
"""

SERIES_INVENTORY_SQL = f"""
SELECT any_value(name) AS name, any_value(labels) AS labels, count(*) AS samples,
       count(*) FILTER (WHERE value IS NULL) AS nulls, count(DISTINCT ts) AS distinct_ts,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM metric_samples GROUP BY {_SID}
"""

HOURLY_THROUGHPUT_SQL = """
SELECT time_bucket(INTERVAL '1 hour', timestamp) AS bucket_start, count(*) / 3600.0 AS read_rate,
       count(*) FILTER (WHERE split_part(topic, '.', 2) = 'public'
                        AND split_part(topic, '.', 3) IN ('users', 'orders')) / 3600.0 AS written_rate
FROM change_log GROUP BY 1
"""

_ROW_KINDS_SQL = "('CREATE', 'UPDATE', 'DELETE', 'READ')"
_INCLUDED_SQL = "(split_part(topic, '.', 2) = 'public' AND split_part(topic, '.', 3) IN ('users', 'orders'))"

COUNTER_RATES_SQL = f"""
WITH c AS (
  SELECT name, any_value(labels) AS labels, list_sort(map_entries(labels)) AS sid, ts, max(value) AS value
  FROM metric_samples WHERE suffix(name, '_total') AND value IS NOT NULL
  GROUP BY name, list_sort(map_entries(labels)), ts),
s AS (
  SELECT *, CASE WHEN lag(value) OVER w IS NULL THEN 0
                 WHEN value >= lag(value) OVER w THEN value - lag(value) OVER w
                 ELSE value END AS step
  FROM c WINDOW w AS (PARTITION BY name, sid ORDER BY ts))
SELECT name, labels, ts,
       CASE WHEN count(*) OVER r >= 2
            THEN (sum(step) OVER r - first(step) OVER r) / ((epoch_us(ts) - epoch_us(first(ts) OVER r)) / 1e6)
       END AS rate
FROM s WINDOW r AS (PARTITION BY name, sid ORDER BY ts
                    RANGE BETWEEN INTERVAL 299999999 MICROSECONDS PRECEDING AND CURRENT ROW)
"""

DOUBLE_SCRAPED_SQL = """
WITH s AS (
  SELECT name, map_from_entries(list_filter(map_entries(labels), lambda e: e.key <> 'job')) AS rest,
         labels['job'] AS job
  FROM metric_samples)
SELECT any_value(name) AS name, any_value(rest) AS labels,
       list_sort(list(DISTINCT job) FILTER (WHERE job IS NOT NULL)) AS jobs
FROM s GROUP BY name, list_sort(map_entries(rest)) HAVING count(DISTINCT job) >= 2
"""

MEMORY_BY_AREA_SQL = f"""
WITH p AS (
  SELECT labels['area'] AS area, value,
         time_bucket(INTERVAL '{STEP_SECONDS} seconds', ts,
                     TIMESTAMPTZ '{RANGE_START.replace('T', ' ')}+00') AS step_start,
         row_number() OVER (PARTITION BY {_SID}, step_start ORDER BY ts DESC, value DESC) AS rn
  FROM metric_samples
  WHERE name = 'jvm_memory_bytes_used' AND value IS NOT NULL AND labels['job'] = 'connect')
SELECT area, step_start, sum(value) AS used, count(*) AS series FROM p WHERE rn = 1 GROUP BY area, step_start
"""


def _change_sql(body: str) -> str:
    from tributary.plans.cdc import _CHANGES_SQL
    return f"WITH {_CHANGES_SQL}\n{body}"


HOURLY_CHANGE_COUNTS_SQL = _change_sql(f"""
SELECT bucket_start, events, creates, updates, deletes, reads,
       (sum(events) OVER (ORDER BY bucket_start))::BIGINT AS running_events
FROM (
  SELECT time_bucket(INTERVAL '1 hour', timestamp) AS bucket_start, count(*) AS events,
         count(*) FILTER (WHERE kind = 'CREATE') AS creates, count(*) FILTER (WHERE kind = 'UPDATE') AS updates,
         count(*) FILTER (WHERE kind = 'DELETE') AS deletes, count(*) FILTER (WHERE kind = 'READ') AS reads
  FROM ch WHERE {_INCLUDED_SQL} AND kind IN {_ROW_KINDS_SQL} GROUP BY 1)
""")

CAPTURE_LAG_SQL = _change_sql(f"""
SELECT topic, max(CASE WHEN rn = 1 THEN ts_ms - source_ts_ms END) AS ms_behind_source,
       {NOW_MS} - max(ts_ms) AS ms_since_last_event
FROM (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY lsn DESC, "offset" DESC) AS rn
      FROM ch WHERE kind IN {_ROW_KINDS_SQL} AND lsn IS NOT NULL AND source_ts_ms IS NOT NULL
        AND ts_ms IS NOT NULL)
GROUP BY topic
""")

HOURLY_ERRORS_SQL = _change_sql(f"""
SELECT * FROM (
  SELECT time_bucket(INTERVAL '1 hour', timestamp) AS bucket_start,
         count(*) FILTER (WHERE kind = 'RAW') AS erroneous,
         count(*) FILTER (WHERE NOT {_INCLUDED_SQL} AND kind <> 'TOMBSTONE') AS filtered
  FROM ch GROUP BY 1)
WHERE erroneous > 0 OR filtered > 0
""")

HOURLY_TABLE_COUNTS_SQL = _change_sql(f"""
SELECT split_part(topic, '.', -1) AS table_name, time_bucket(INTERVAL '1 hour', timestamp) AS window_start,
       kind, count(*) AS count
FROM ch WHERE {_INCLUDED_SQL} AND kind IN {_ROW_KINDS_SQL} GROUP BY ALL
""")

CONNECTOR_INCIDENTS_SQL = """
WITH points AS (
    SELECT lower(name) AS name, labels, ts, bool_or(value = CASE lower(name) WHEN 'cdc_connected' THEN 0 ELSE 1 END) AS bad
    FROM metric_samples WHERE lower(name) IN ('cdc_connected', 'worker_rebalancing') AND value IS NOT NULL
    GROUP BY lower(name), labels, ts),
  marked AS (
    SELECT *, count(*) FILTER (NOT bad) OVER (PARTITION BY name, labels ORDER BY ts) AS goods,
           min(ts) FILTER (NOT bad) OVER (PARTITION BY name, labels ORDER BY ts
                                          ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_good
    FROM points)
SELECT name, labels, min(ts) AS started_at, max(ts) AS last_bad_at, count(*) AS samples, any_value(next_good) AS recovered_at
FROM marked WHERE bad GROUP BY name, labels, goods
"""
