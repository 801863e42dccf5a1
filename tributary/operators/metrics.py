"""Connector metrics: series selection, normalisation and the dashboard's panel queries,
plus the same figures computed directly from the change log.

A series is a metric name plus its whole labels map.  Map columns cannot key
a window, so a series is identified by the name and the sorted map entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.time import floor_ts, utc_micros
from tributary.operators.cdc import ROW_KINDS, is_included, table_name


def series_id() -> Column:
    return F.struct(F.col("name"), F.array_sort(F.map_entries(F.col("labels"))).alias("entries"))


def select_series(samples: DataFrame, name: str, **labels: str) -> DataFrame:
    """Samples of metric ``name`` whose labels equal the given values, exactly."""
    cond = F.col("name") == name
    for k, v in labels.items():
        cond = cond & F.coalesce(F.try_element_at(F.col("labels"), F.lit(k)) == v, F.lit(False))
    return samples.where(cond)


def scale_series(samples: DataFrame, factor: float) -> DataFrame:
    return samples.withColumn("value", F.col("value") * F.lit(factor))


def label_samples(samples: DataFrame, static: dict[str, str]) -> DataFrame:
    """Lower-case metric and label names and add static labels not already present.

    When two label keys fold to the same name, the key already in lower case
    keeps its value, else the binary-smaller original key.
    """
    entries = F.transform(F.map_entries(F.col("labels")), lambda e: F.struct(
        F.lower(e["key"]).alias("lk"), (e["key"] != F.lower(e["key"])).alias("upper"),
        e["key"].alias("key"), e["value"].alias("value")))
    ordered = F.array_sort(entries)
    kept = F.filter(F.col("_ord"), lambda e, i: (i == 0) | (e["lk"] != F.element_at(F.col("_ord"), i)["lk"]))
    folded = F.map_from_entries(F.transform(kept, lambda e: F.struct(e["lk"], e["value"])))
    out = samples.withColumn("_ord", ordered).withColumn("labels", folded).drop("_ord")
    for k, v in static.items():
        m = F.col("labels")
        out = out.withColumn("labels", F.when(F.map_contains_key(m, k), m)
                             .otherwise(F.map_concat(m, F.create_map(F.lit(k), F.lit(v)))))
    return out.withColumn("name", F.lower(F.col("name")))


def _in_range(start: str, end: str) -> Column:
    # Compared with constants of its own type, the column's range reaches the scan.
    first, after = (F.timestamp_micros(F.lit(utc_micros(t))) for t in (start, end))
    return (F.col("ts") >= first) & (F.col("ts") < after)


def _latest(series_cols: list[str]) -> list[Column]:
    return [F.max_by(F.struct("ts", "value"), F.struct("ts", "value")).alias("_last"),
            *[F.first(c).alias(c) for c in series_cols]]


def last_not_null(samples: DataFrame, start: str, end: str) -> DataFrame:
    """Latest non-null value per series in [start, end); ties on ts take the largest value."""
    s = samples.where(_in_range(start, end) & F.col("value").isNotNull()).withColumn("_sid", series_id())
    last = s.groupBy("_sid").agg(*_latest(["name", "labels"]))
    return last.select("name", "labels", F.col("_last.ts").alias("ts"), F.col("_last.value").alias("value"))


def sample_range(samples: DataFrame, start: str, end: str, step_seconds: int) -> DataFrame:
    """One point per series and step: the latest non-null sample in the step."""
    origin = utc_micros(start)
    s = (samples.where(_in_range(start, end) & F.col("value").isNotNull())
         .withColumn("_sid", series_id())
         .withColumn("step_start", floor_ts(F.col("ts"), step_seconds, origin)))
    pts = s.groupBy("_sid", "step_start").agg(*_latest(["name", "labels"]))
    return pts.select("name", "labels", "step_start", F.col("_last.value").alias("value"))


def counter_rate(samples: DataFrame, range_seconds: int = 300, bucket_seconds: int = 3600) -> DataFrame:
    """Per-second increase of each counter series over a trailing range, resets allowed.

    At each sample t: the samples in (t - range, t] in time order; a drop
    counts as the new value; the step into the first sample is not counted;
    rate = increase / (t - first ts).  Null with fewer than two samples.

    A long series is cut into time buckets so no task holds a whole series;
    each bucket also receives the last ``range`` of the bucket before it as
    context rows, which serve as look-back only.
    """
    rng = range_seconds * 1_000_000
    bucket = bucket_seconds * 1_000_000
    c = (samples.where(F.col("name").endswith("_total") & F.col("value").isNotNull())
         .withColumn("_sid", series_id())
         .groupBy("_sid", "ts").agg(F.max("value").alias("value"), F.first("name").alias("name"),
                                    F.first("labels").alias("labels"))
         .withColumn("_us", F.unix_micros(F.col("ts")))
         .withColumn("_b", F.floor(F.col("_us") / F.lit(bucket)).cast("long")))
    # A sample in the last `range` of a bucket is also context for the next bucket.
    spill = F.when(F.col("_us") >= (F.col("_b") + 1) * F.lit(bucket) - F.lit(rng),
                   F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    rows = (c.withColumn("_ctx", F.explode(spill))
            .withColumn("_b", F.col("_b") + F.col("_ctx").cast("long")))
    order = Window.partitionBy("_sid", "_b").orderBy("_us")
    rows = rows.withColumn("_prev", F.lag("value").over(order))
    step = (F.when(F.col("_prev").isNull(), F.lit(0.0))
            .when(F.col("value") >= F.col("_prev"), F.col("value") - F.col("_prev"))
            .otherwise(F.col("value")))
    rows = rows.withColumn("_step", step)
    frame = order.rangeBetween(-rng + 1, 0)
    rows = (rows.withColumn("_n", F.count(F.lit(1)).over(frame))
            .withColumn("_inc", F.sum("_step").over(frame) - F.first("_step").over(frame))
            .withColumn("_t0", F.first("_us").over(frame)))
    rate = F.when(F.col("_n") >= 2, F.col("_inc") / ((F.col("_us") - F.col("_t0")) / F.lit(1e6)))
    return rows.where(~F.col("_ctx")).select("name", "labels", "ts", rate.alias("rate"))


def series_inventory(samples: DataFrame) -> DataFrame:
    s = samples.withColumn("_sid", series_id())
    inv = s.groupBy("_sid").agg(F.first("name").alias("name"), F.first("labels").alias("labels"),
                                F.count(F.lit(1)).alias("samples"),
                                F.count_if(F.col("value").isNull()).alias("nulls"),
                                F.count_distinct("ts").alias("distinct_ts"),
                                F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return inv.drop("_sid")


def double_scraped(samples: DataFrame, job_key: str = "job") -> DataFrame:
    """Series collected by two or more jobs: same name and labels apart from the job."""
    s = (samples.select("name", "labels").withColumn("_rest", F.map_filter("labels", lambda k, v: k != job_key))
         .withColumn("_gid", F.struct(F.col("name"), F.array_sort(F.map_entries("_rest"))))
         .withColumn("_job", F.try_element_at(F.col("labels"), F.lit(job_key))))
    g = s.groupBy("_gid").agg(F.first("name").alias("name"), F.first("_rest").alias("labels"),
                              F.sort_array(F.collect_set("_job")).alias("jobs"))
    return g.where(F.size("jobs") >= 2).drop("_gid")


def memory_by_area(samples: DataFrame, start: str, step_seconds: int) -> DataFrame:
    """JVM memory used per area label and step, summed over the series of job connect."""
    s = (select_series(samples, "jvm_memory_bytes_used", job="connect").where(F.col("value").isNotNull())
         .withColumn("_sid", series_id())
         .withColumn("step_start", floor_ts(F.col("ts"), step_seconds, utc_micros(start))))
    per = s.groupBy("_sid", "step_start").agg(*_latest(["labels"]))
    per = per.withColumn("area", F.try_element_at(F.col("labels"), F.lit("area")))
    return per.groupBy("area", "step_start").agg(F.sum("_last.value").alias("used"),
                                                 F.count(F.lit(1)).alias("series"))


def anomalies(samples: DataFrame, names: list[str], threshold: float = 6.0) -> DataFrame:
    """Samples far from their series' typical level: robust z-score over median and MAD.

    The baseline is learned per series with approximate percentiles, so the
    work per series is a partial aggregate, never the series' whole history
    in one task.
    """
    s = samples.where(F.lower("name").isin(names) & F.col("value").isNotNull()).withColumn("_sid", series_id())
    med = s.groupBy("_sid").agg(F.percentile_approx("value", 0.5, 10000).alias("median"))
    dev = s.join(med, "_sid").withColumn("_absdev", F.abs(F.col("value") - F.col("median")))
    mad = dev.groupBy("_sid").agg(F.percentile_approx("_absdev", 0.5, 10000).alias("mad"))
    out = dev.join(mad, "_sid")
    scale = F.greatest(F.col("mad") * F.lit(1.4826), F.lit(1e-9))
    out = out.withColumn("score", (F.col("value") - F.col("median")) / scale)
    return out.select("name", "labels", "ts", "value", "median", "mad", "score",
                      (F.abs(F.col("score")) > F.lit(threshold)).alias("anomalous"))


# ---------------------------------------------------------------- change-log figures

def hour_bucket() -> Column:
    return floor_ts(F.col("timestamp"), 3600).alias("bucket_start")


def change_counts(classified: DataFrame, schema: str, tables: list[str]) -> DataFrame:
    """Row changes per hour and operation, with a running total over the hours."""
    rows = classified.where(is_included(schema, tables) & F.col("kind").isin(*ROW_KINDS))
    per = rows.groupBy(hour_bucket()).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("kind") == "CREATE").alias("creates"),
        F.count_if(F.col("kind") == "UPDATE").alias("updates"),
        F.count_if(F.col("kind") == "DELETE").alias("deletes"),
        F.count_if(F.col("kind") == "READ").alias("reads"))
    # One row per hour: the running total orders a small aggregated table.
    running = Window.orderBy("bucket_start").rowsBetween(Window.unboundedPreceding, 0)
    return per.withColumn("running_events", F.sum("events").over(running))


def throughput(log: DataFrame, schema: str, tables: list[str]) -> DataFrame:
    """Records per second per hour, as read and as written after table filtering."""
    per = log.groupBy(hour_bucket()).agg(F.count(F.lit(1)).alias("_read"),
                                         F.count_if(is_included(schema, tables)).alias("_written"))
    return per.select("bucket_start", (F.col("_read") / F.lit(3600.0)).alias("read_rate"),
                      (F.col("_written") / F.lit(3600.0)).alias("written_rate"))


def _timed(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind").isin(*ROW_KINDS) &
                            F.col("source_ts_ms").isNotNull() & F.col("ts_ms").isNotNull())


def change_lag(classified: DataFrame, now_ms: int) -> DataFrame:
    """Per topic: capture delay of the latest change (by lsn, then offset) and time since the last event."""
    t = _timed(classified).where(F.col("lsn").isNotNull())
    per = t.groupBy("topic").agg(
        F.max_by(F.col("ts_ms") - F.col("source_ts_ms"), F.struct("lsn", "offset")).alias("ms_behind_source"),
        (F.lit(now_ms) - F.max("ts_ms")).alias("ms_since_last_event"))
    return per


def lag_quantiles(classified: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of the capture delay per topic (rank error about 1/accuracy)."""
    t = _timed(classified).withColumn("_lag", F.col("ts_ms") - F.col("source_ts_ms"))
    q = t.groupBy("topic").agg(F.count(F.lit(1)).alias("n"),
                               F.percentile_approx("_lag", [0.5, 0.95, 0.99], accuracy).alias("_q"))
    return q.select("topic", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"))


def error_counts(classified: DataFrame, schema: str, tables: list[str]) -> DataFrame:
    """Per hour: RAW records and records of excluded tables (tombstones in neither)."""
    not_tomb = F.col("kind") != "TOMBSTONE"
    per = classified.groupBy(hour_bucket()).agg(
        F.count_if(F.col("kind") == "RAW").alias("erroneous"),
        F.count_if(~is_included(schema, tables) & not_tomb).alias("filtered"))
    return per.where((F.col("erroneous") > 0) | (F.col("filtered") > 0))


def window_counts(classified: DataFrame, schema: str, tables: list[str]) -> DataFrame:
    """Row changes per table, UTC hour and kind (the batch form of the streaming counts)."""
    rows = classified.where(is_included(schema, tables) & F.col("kind").isin(*ROW_KINDS))
    return rows.groupBy(table_name().alias("table_name"), hour_bucket().alias("window_start"), "kind") \
               .agg(F.count(F.lit(1)).alias("count"))
