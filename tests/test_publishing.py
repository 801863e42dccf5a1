"""Publishing to topics and reading from positions.  The rows are made up for the tests."""

from pyspark.sql import functions as F

from tributary.sources import log as L


def test_second_publish_continues_the_offsets(spark, scratch):
    rows = spark.range(50).select(F.col("id").alias("n"), F.concat(F.lit("user"), F.col("id") % 7).alias("who"))
    first = L.publish(rows.where("n < 20"), "greetings", ["n"], 3, ["n"], key="who")
    L.write_topic(first, f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log")
    second = L.publish(rows.where("n >= 20"), "greetings", ["n"], 3, ["n"], key="who", existing=log)
    L.write_topic(second, f"{scratch}/log")
    stats = L.partition_stats(spark.read.parquet(f"{scratch}/log")).collect()
    assert sum(r.records for r in stats) == 50
    assert all(r.first_offset == 0 and r.last_offset == r.records - 1 for r in stats)


def test_reading_from_positions_does_not_shuffle_the_log(spark, scratch):
    L.write_topic(L.publish(spark.range(30), "t", ["id"], 2, ["id"]), f"{scratch}/log")
    log = spark.read.parquet(f"{scratch}/log")
    positions = spark.createDataFrame([("t", 0, 5)], "topic string, partition int, next_offset long")
    later = L.read_after(log, positions)
    assert later.count() == log.where("partition <> 0 or offset >= 5").count()
    assert "hashpartitioning" not in later._jdf.queryExecution().executedPlan().toString()


class Recorder:
    """Stands for a DataFrame and its writer, and notes the calls."""

    columns = ["topic", "partition", "offset", "key", "value", "timestamp"]

    def __init__(self, streaming):
        self.isStreaming, self.calls = streaming, []
        self.write = self.writeStream = self

    def __getattr__(self, name):
        return lambda *args: self.calls.append((name, *args)) or self


def test_kafka_sink_options():
    batch = L.kafka_sink(Recorder(False), "broker:9092").calls
    assert batch == [("select", "topic", "partition", "key", "value"), ("format", "kafka"),
                     ("option", "kafka.bootstrap.servers", "broker:9092")]
    assert ("option", "checkpointLocation", "/c") in L.kafka_sink(Recorder(True), "broker:9092", "/c").calls
