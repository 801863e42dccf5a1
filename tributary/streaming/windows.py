"""Counts of change events per hour, emitted as the hours close, from a log whose files come in any order.

The ranges of offsets read so far tell how far each partition is complete.  An
hour closes when every partition is complete up to a record that is ``wait_hours``
younger than its end.  Records later than that are still counted: their hour
gets a further row with what came after it closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators import cdc as C
from tributary.operators.metrics import window_counts
from tributary.streaming.common import AddOnlyTable, read_batches, run_available, write_batch

WINDOW = ["table_name", "window_start", "kind"]
COUNT_SCHEMA = "table_name string, window_start timestamp, kind string, count bigint"
RANGE_SCHEMA = "topic string, partition int, first bigint, next bigint, micros bigint"
HOUR_MICROS = 3_600_000_000
# Offsets are joined into ranges in blocks of this length, so one partition of the log spreads over many tasks.
BLOCK = 1 << 16


def add_up(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*WINDOW).agg(F.sum("count").alias("count"))


def offset_ranges(records: DataFrame) -> DataFrame:
    """Unbroken ranges ``first`` <= offset < ``next`` of each partition with the time of their youngest record."""
    block = F.floor(F.col("offset") / BLOCK)
    rank = F.dense_rank().over(Window.partitionBy("topic", "partition", "_block").orderBy("offset"))
    return (records.select("topic", "partition", "offset", "timestamp", block.alias("_block"))
            .withColumn("_run", F.col("offset") - rank).groupBy("topic", "partition", "_block", "_run")
            .agg(F.min("offset").alias("first"), (F.max("offset") + 1).alias("next"), F.max(F.unix_micros("timestamp")).alias("micros"))
            .drop("_block", "_run"))


def join_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible."""
    ordered = Window.partitionBy("topic", "partition").orderBy("first", "next")
    reached = F.max("next").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    return (ranges.withColumn("_gap", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
            .withColumn("_run", F.sum("_gap").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .groupBy("topic", "partition", "_run")
            .agg(F.min("first").alias("first"), F.max("next").alias("next"), F.max("micros").alias("micros")).drop("_run"))


class ClosingWindows:
    """Hourly counts of the included tables' changes, kept in ``work_dir``.

    ``partitions`` lists topic, partition and first_offset of the log: a partition of which nothing has been
    read yet holds every window open.
    """

    def __init__(self, spark: SparkSession, partitions: DataFrame, schema: str, tables: list[str], work_dir: str,
                 wait_hours: int = 2):
        self.spark, self.schema, self.tables, self.wait_hours = spark, schema, tables, wait_hours
        self.partitions = C.include_tables(partitions, schema, tables)
        self.counts = AddOnlyTable(spark, f"{work_dir}/counts", COUNT_SCHEMA, add_up)
        self.ranges = AddOnlyTable(spark, f"{work_dir}/ranges", RANGE_SCHEMA, join_ranges)
        self.closed_dir = f"{work_dir}/closed"
        self.checkpoint = f"{work_dir}/checkpoint"
        write_batch(spark.createDataFrame([], COUNT_SCHEMA), self.closed_dir, -1)

    def run(self, log: DataFrame) -> None:
        """Count everything available now and emit the windows that it closes."""
        run_available(log.writeStream.foreachBatch(self._count).option("checkpointLocation", self.checkpoint))

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.add(window_counts(C.classified(batch), self.schema, self.tables), batch_id)
        self.ranges.add(join_ranges(offset_ranges(C.include_tables(batch, self.schema, self.tables))), batch_id)
        complete = self._complete_until(batch_id)
        waiting = self._waiting(batch_id)
        end = F.unix_micros("window_start") + HOUR_MICROS * (1 + self.wait_hours)
        write_batch(waiting.where(F.lit(False) if complete is None else end <= complete), self.closed_dir, batch_id)

    def _complete_until(self, batch_id: int) -> int | None:
        """The time that every partition has reached without a gap, in microseconds."""
        read = self.ranges.current(batch_id)
        reached = F.max(F.when((F.col("first") <= F.col("first_offset")) & (F.col("next") > F.col("first_offset")), F.col("micros")))
        per_partition = (self.partitions.join(read, ["topic", "partition"], "left").groupBy("topic", "partition")
                         .agg(reached.alias("micros")))
        return per_partition.agg(F.when(F.count("micros") == F.count(F.lit(1)), F.min("micros"))).first()[0]

    def _waiting(self, batch_id: int | None) -> DataFrame:
        """What is counted up to a batch (the newest if none is given) and was not emitted before it."""
        emitted = read_batches(self.spark, self.closed_dir, COUNT_SCHEMA, None if batch_id is None else batch_id - 1)
        minus = emitted.withColumn("count", -F.col("count"))
        return add_up(self.counts.current(batch_id).unionByName(minus)).where(F.col("count") != 0)

    def closed(self) -> DataFrame:
        """Emitted rows: one for each closed window, and further ones for records that came after it closed."""
        return read_batches(self.spark, self.closed_dir, COUNT_SCHEMA)

    def totals(self) -> DataFrame:
        """Every window once: the closed ones, and the open ones as they stand."""
        return add_up(self.closed().unionByName(self._waiting(None)))
