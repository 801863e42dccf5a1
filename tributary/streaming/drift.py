"""Drift between a table rebuilt from change events and the source's periodic dumps, found as either arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import cdc as C
from tributary.sources.tables import LOG_SCHEMA
from tributary.streaming.common import AddOnlyTable, run_available, write_batch

FIELDS = ", ".join(f"{name} {kind}" for name, kind in C.ORDERS.items())
CHANGE_SCHEMA = f"id bigint, source_ts_ms bigint, lsn bigint, offset bigint, op string, {FIELDS}"
DUMP_SCHEMA = f"taken_at timestamp, id bigint, {FIELDS}"
DRIFT_SCHEMA = f"taken_at timestamp, id bigint, op string, before struct<{FIELDS.replace(' ', ':').replace(',:', ',')}>, " \
               f"after struct<{FIELDS.replace(' ', ':').replace(',:', ',')}>"


class DriftMonitor:
    """Compares each dump with the table as the changes up to its time leave it.

    A batch may bring changes, rows of dumps or both, in any order.  It compares again only the dumps that
    it concerns: those with new rows and those taken after one of its changes.  Their drift is written anew
    and replaces what earlier batches found, so a dump is reported at once, a late change or the rest of a
    dump corrects it, and the result does not depend on batches and restarts.
    """

    def __init__(self, spark: SparkSession, work_dir: str, topic: str, compact_every: int = 16):
        self.spark, self.work_dir, self.topic = spark, work_dir, topic
        self.changes = AddOnlyTable(spark, f"{work_dir}/changes", CHANGE_SCHEMA, DataFrame.distinct, compact_every)
        self.dumps = AddOnlyTable(spark, f"{work_dir}/dumps", DUMP_SCHEMA, DataFrame.distinct, compact_every)
        self.times = AddOnlyTable(spark, f"{work_dir}/times", "taken_at timestamp", DataFrame.distinct, compact_every)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        log = batch.where(F.col("record").isNotNull()).select("record.*").where(F.col("topic") == self.topic)
        changes = C.typed_changes(C.classified(log), C.ORDERS).where("source_ts_ms is not null")
        self.changes.add(changes.select("id", "source_ts_ms", "lsn", "offset", "op", *C.ORDERS), batch_id)
        dumps = batch.where(F.col("dump").isNotNull()).select("dump.*")
        self.dumps.add(dumps, batch_id)
        self.times.add(dumps.select("taken_at").distinct(), batch_id)
        first = self.spark.read.schema(CHANGE_SCHEMA).parquet(f"{self.work_dir}/changes/batch={batch_id}").agg(
            F.min("source_ts_ms")).first()[0]
        new = dumps.select("taken_at").distinct()
        if first is not None:
            new = new.unionByName(self.times.current(batch_id).where(F.col("taken_at") >= F.timestamp_millis(F.lit(first))))
        # One row for each dump concerned.
        new = new.distinct().coalesce(1)
        write_batch(new, f"{self.work_dir}/compared", batch_id)
        concerned = self.spark.read.schema("taken_at timestamp").parquet(f"{self.work_dir}/compared/batch={batch_id}")
        write_batch(self.compare(F.broadcast(concerned), batch_id), f"{self.work_dir}/drift", batch_id)
        batch.unpersist()

    def compare(self, times: DataFrame, batch_id: int) -> DataFrame:
        """The drift of the dumps taken at ``times``, over all rows of the batches up to ``batch_id``."""
        key, fields = F.struct("taken_at", "id").alias("key"), list(C.ORDERS)
        last = F.max_by(F.struct("op", *fields), F.struct("lsn", "offset")).alias("last")
        upto = F.col("source_ts_ms") <= F.unix_millis("taken_at")
        old = (self.changes.rows(batch_id).join(times, upto).groupBy("taken_at", "id").agg(last)
               .where("last.op <> 'd'").select(key, *[F.col(f"last.{f}").alias(f) for f in fields]))
        new = self.dumps.current(batch_id).join(times, "taken_at").select(key, *fields)
        return C.diff_snapshots(old, new, "key", fields).select("key.*", "op", "before", "after")

    def drift(self) -> DataFrame:
        """The newest comparison of every dump."""
        compared = self.spark.read.schema("taken_at timestamp, batch long").parquet(f"{self.work_dir}/compared")
        newest = compared.groupBy("taken_at").agg(F.max("batch").alias("batch"))
        found = self.spark.read.schema(f"{DRIFT_SCHEMA}, batch long").parquet(f"{self.work_dir}/drift")
        return found.join(F.broadcast(newest), ["taken_at", "batch"]).drop("batch")


def watch_orders(log: DataFrame, dumps: DataFrame, topic: str, work_dir: str) -> DataFrame:
    """Read both streams until no more is available and return the drift found so far."""
    record, dump = F.struct(*LOG_SCHEMA.fieldNames()), F.struct("taken_at", "id", *C.ORDERS)
    both = log.select(record.alias("record")).unionByName(dumps.select(dump.alias("dump")), allowMissingColumns=True)
    monitor = DriftMonitor(log.sparkSession, work_dir, topic)
    run_available(both.writeStream.foreachBatch(monitor.handle).option("checkpointLocation", f"{work_dir}/checkpoint"))
    return monitor.drift()
