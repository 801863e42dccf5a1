"""Streaming change capture: classified change stream and incremental table merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import cdc as C
from tributary.operators.evaluation import spread
from tributary.streaming.common import version_path

CHANGE_COLUMNS = ["topic", "partition", "offset", "op", "kind", "before", "after", "lsn", "ts_ms"]


def change_stream(log: DataFrame, schema: str, tables: list[str], work_dir: str):
    """Classified changes of the included tables into a parquet table (exactly once).

    The file sink records each committed batch in its own log, so a restart
    resumes from the checkpoint without losing or repeating records.
    """
    out_dir = f"{work_dir}/changes"
    ch = C.include_tables(C.classified(log), schema, tables).select(*CHANGE_COLUMNS)
    writer = (ch.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", f"{work_dir}/checkpoint").outputMode("append"))
    return writer, out_dir


MERGE_TABLES = {"users": C.USERS, "orders": C.ORDERS}


def merge_stream(log: DataFrame, topics: dict[str, str], work_dir: str, buckets: int = 64):
    """Upsert each batch of change events into stored users and orders tables.

    State per table holds, for every key, the last change by (lsn, offset),
    deletes included, so a late or replayed older event can never revive or
    overwrite a row.  State is bucketed by key; a batch rewrites only the
    buckets it touches, as a new version, and a small manifest per batch
    names the version of every bucket.  Replaying a batch rewrites the same
    versions from the same inputs.
    """
    spark = log.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = C.classified(spread(batch)).persist()
        for table, topic in topics.items():
            fields = MERGE_TABLES[table]
            state_dir = f"{work_dir}/{table}"
            typed = C.typed_changes(classified.where(F.col("topic") == topic), fields)
            changes = typed.select("id", "op", "lsn", "offset", *fields) \
                           .withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int"))
            # The merge reads the batch's changes for the touched buckets, the
            # new state and the manifest; they are parsed once for all three.
            changes = changes.persist()
            merge_batch(spark, changes, state_dir, batch_id, list(fields))
            changes.unpersist()
        classified.unpersist()

    writer = log.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work_dir}/checkpoint")
    return writer


def _manifest(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame | None:
    if batch_id == 0:
        return None
    return spark.read.schema("bucket int, version long").parquet(version_path(f"{state_dir}/manifest",
                                                                             batch_id - 1))


def merge_batch(spark: SparkSession, changes: DataFrame, state_dir: str, batch_id: int,
                fields: list[str]) -> None:
    """Merge one batch of typed changes into the bucketed state of one table."""
    cols = ["id", "op", "lsn", "offset", *fields]
    touched = changes.select("bucket").distinct()
    prev_manifest = _manifest(spark, state_dir, batch_id)
    candidates = changes.select(*cols, "bucket")
    if prev_manifest is not None:
        # The previous manifest names the one folder holding each bucket's current rows; it
        # and the touched buckets have at most `buckets` rows, so the folders of the touched
        # buckets are named directly and nothing else of the state is listed or read.
        live = (prev_manifest.join(F.broadcast(touched), "bucket")
                .select(F.concat(F.lit(f"{state_dir}/data/version="), F.col("version").cast("string"),
                                 F.lit("/bucket="), F.col("bucket").cast("string")).alias("p"))
                .collect())
        if live:
            prior = (spark.read.schema(_state_schema(fields)).option("basePath", f"{state_dir}/data")
                     .parquet(*[r["p"] for r in live]))
            candidates = prior.select(*cols, "bucket").unionByName(candidates)
    # Shuffling on the bucket alone also clusters (bucket, id) for the
    # aggregation, and puts each bucket into one task: one file per bucket.
    last = (candidates.repartition("bucket").groupBy("bucket", "id")
            .agg(F.max_by(F.struct(*cols), F.struct("lsn", "offset")).alias("r"))
            .select("bucket", "r.*"))
    # Each batch writes its own version folder, so a replay replaces only its own output.
    (last.select(*cols, "bucket").write.mode("overwrite").partitionBy("bucket")
     .parquet(f"{state_dir}/data/version={batch_id}"))
    fresh = touched.withColumn("version", F.lit(batch_id).cast("long"))
    if prev_manifest is not None:
        manifest = prev_manifest.join(touched, "bucket", "left_anti").unionByName(fresh)
    else:
        manifest = fresh
    manifest.coalesce(1).write.mode("overwrite").parquet(version_path(f"{state_dir}/manifest", batch_id))


_FIELD_TYPES = {**C.USERS, **C.ORDERS}


def _state_schema(fields: list[str]) -> str:
    return ", ".join(["id bigint", "op string", "lsn bigint", "offset bigint",
                      *[f"`{f}` {t}" for f, t in _types(fields).items()], "bucket int", "version long"])


def _types(fields: list[str]) -> dict[str, str]:
    return {f: _FIELD_TYPES[f] for f in fields}


def current_table(spark: SparkSession, state_dir: str, fields: list[str]) -> DataFrame:
    """Rows of the stored table after the newest batch: live keys whose last change is not a delete.

    Only the bucket folders named by the newest manifest (at most one per bucket) are read.
    """
    manifests = spark.read.parquet(f"{state_dir}/manifest")
    newest = manifests.agg(F.max("v")).first()[0]
    live = (manifests.where(F.col("v") == newest)
            .select(F.concat(F.lit(f"{state_dir}/data/version="), F.col("version").cast("string"),
                             F.lit("/bucket="), F.col("bucket").cast("string")).alias("p"))
            .collect())
    if not live:
        return spark.createDataFrame([], _state_schema(fields)).select("id", *fields)
    data = (spark.read.schema(_state_schema(fields)).option("basePath", f"{state_dir}/data")
            .parquet(*[r["p"] for r in live]))
    return data.where(F.col("op") != "d").select("id", *fields)
