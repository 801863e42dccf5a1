"""Change data capture: envelopes to typed changes, current tables, history and diffs.

Change events arrive as log records whose value is a JSON envelope
``{"schema": .., "payload": {"before", "after", "source": {.., "lsn", "ts_ms"},
"op", "ts_ms"}}``.  Row images stay JSON text until a table schema is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.json import is_strict_json_object
from tributary.functions.text import decode_utf8
from tributary.functions.time import ntz_from_micros, ntz_micros
from tributary.operators.evaluation import evaluate_once
from tributary.operators.offsets import dense_offsets
from tributary.session import new_run_dir, reliable

ENVELOPE = T.StructType([T.StructField("payload", T.StructType([
    T.StructField("before", T.StringType()),
    T.StructField("after", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("source", T.StructType([
        T.StructField("lsn", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("schema", T.StringType()),
        T.StructField("table", T.StringType()),
    ])),
    T.StructField("ts_ms", T.LongType()),
]))])

KINDS = {"c": "CREATE", "u": "UPDATE", "d": "DELETE", "r": "READ"}
ROW_KINDS = list(KINDS.values())

# Table shapes: field name -> Spark type; times are epoch microseconds on the wire.
USERS = {"name": "string", "email": "string", "created_at": "timestamp_ntz"}
# Longest text that the source's columns take, in code points.
MAX_NAME = 100
ORDERS = {"user_id": "bigint", "product_name": "string", "quantity": "int", "order_date": "timestamp_ntz"}


def unwrap_changes(log: DataFrame) -> DataFrame:
    """Add record_key, op, before, after, lsn, source_ts_ms and ts_ms from each envelope.

    Only a strict JSON object with an object under ``payload`` yields
    values; anything else (null value, bad JSON, non-object, missing or null
    payload) gives nulls.
    """
    text = decode_utf8(F.col("value"))
    ok = is_strict_json_object(F.col("_vt"))
    env = F.when(ok, F.from_json(F.col("_vt"), ENVELOPE)["payload"])
    p = F.col("_p")
    # Later steps filter on op and kind; the envelope is still parsed once.
    parsed = evaluate_once(log.withColumn("_vt", text), _p=env)
    return (parsed
            .withColumn("record_key", decode_utf8(F.col("key"), empty_as_null=True))
            .withColumn("op", p["op"]).withColumn("before", p["before"]).withColumn("after", p["after"])
            .withColumn("lsn", p["source"]["lsn"]).withColumn("source_ts_ms", p["source"]["ts_ms"])
            .withColumn("ts_ms", p["ts_ms"])
            .withColumn("_payload_ok", p.isNotNull())
            .drop("_p"))


def topic_part(n: int) -> Column:
    """Dot-separated part ``n`` of the topic; null if it has fewer."""
    return F.try_element_at(F.split(F.col("topic"), r"\."), F.lit(n))


def table_name() -> Column:
    """Last dot-separated part of the topic."""
    return F.element_at(F.split(F.col("topic"), r"\."), -1)


def is_included(schema: str, tables: list[str]) -> Column:
    """Topic ``prefix.schema.table`` names one of ``tables`` in ``schema``, exactly."""
    return F.coalesce((topic_part(2) == schema) & topic_part(3).isin(list(tables)), F.lit(False))


def include_tables(changes: DataFrame, schema: str, tables: list[str]) -> DataFrame:
    return changes.where(is_included(schema, tables))


def classify_changes(unwrapped: DataFrame) -> DataFrame:
    """Add kind and the images to show; ``raw`` is the value text of RAW records."""
    # ``op`` is null unless the payload is valid, and the kind refers to it
    # once: a filter on ``kind`` that Catalyst pushes below the projection
    # then carries one copy of the envelope parse, not one per branch.
    by_op = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    kind = (F.when(F.col("value").isNull(), F.lit("TOMBSTONE"))
            .otherwise(F.coalesce(F.try_element_at(by_op, F.col("op")), F.lit("RAW"))))
    return (unwrapped.withColumn("kind", kind)
            .withColumn("shown_before", F.when(F.col("kind").isin("UPDATE", "DELETE"), F.col("before")))
            .withColumn("shown_after", F.when(F.col("kind").isin("CREATE", "UPDATE", "READ"), F.col("after")))
            .withColumn("raw", F.when(F.col("kind") == "RAW", F.col("_vt"))))


def classified(log: DataFrame) -> DataFrame:
    return classify_changes(unwrap_changes(log))


def _image_schema(fields: dict[str, str]) -> str:
    wire = {"timestamp_ntz": "bigint"}
    return ", ".join(["id bigint"] + [f"`{k}` {wire.get(t, t)}" for k, t in fields.items()])


def typed_changes(changes: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Row changes (CREATE, UPDATE, DELETE, READ) with the image parsed into typed columns.

    The image is ``after``, or ``before`` for a delete; the id falls back to
    the other image.  Timestamps arrive as epoch microseconds and become
    TIMESTAMP_NTZ.  Absent or null fields give null.
    """
    schema = _image_schema(fields)
    rows = changes.where(F.col("kind").isin(*ROW_KINDS))
    image = F.when(F.col("op") == "d", F.col("before")).otherwise(F.col("after"))
    other = F.when(F.col("op") == "d", F.col("after")).otherwise(F.col("before"))
    parsed = rows.withColumn("_img", F.from_json(image, schema)) \
                 .withColumn("_oth", F.from_json(other, schema))
    cols = [F.coalesce(F.col("_img.id"), F.col("_oth.id")).alias("id")]
    for k, t in fields.items():
        v = F.col(f"_img.`{k}`")
        cols.append((ntz_from_micros(v) if t == "timestamp_ntz" else v).alias(k))
    keep = [c for c in rows.columns if c not in ("id", *fields)]
    return parsed.select(*keep, *cols)


def apply_changes(typed: DataFrame, fields: list[str], key: str = "id", base: DataFrame | None = None) -> DataFrame:
    """Current rows: the last change per key by (lsn, offset) wins, null lsn first; deletes remove.

    With ``base``, an earlier state of the table, its rows stay unless a change has their key.

    A replay carries its original lsn, so it cannot overtake a later
    change; applying the same events twice gives the same table.  Map-side
    partial aggregation keeps one candidate per key and task before the shuffle.
    """
    last = (typed.groupBy(key)
            .agg(F.max_by(F.struct("op", *fields), F.struct("lsn", "offset")).alias("r")))
    if base is not None:
        kept = base.select(F.col(key).alias("_base"), F.struct(F.lit("r").alias("op"), *fields).alias("_row"))
        last = (last.join(kept, F.col(key) == F.col("_base"), "full_outer")
                .select(F.coalesce(key, "_base").alias(key), F.coalesce("r", "_row").alias("r")))
    return last.where(F.col("r.op") != "d").select(key, *[F.col(f"r.`{k}`").alias(k) for k in fields])


# A foreign key that very many rows share spreads over this many tasks.
KEY_PARTS = 16


def _parted(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> tuple[DataFrame, DataFrame, Column]:
    """Both sides of a foreign-key join and its condition; the parent's keys, and nothing else of it, go to every part."""
    rows = child.withColumn("_part", F.pmod(F.xxhash64(*child.columns), F.lit(KEY_PARTS)))
    keys = parent.select(F.col(pk).alias("_pk"), F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))).alias("_pk_part"))
    return rows, keys, (F.col(fk) == F.col("_pk")) & (F.col("_part") == F.col("_pk_part"))


def find_orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key."""
    rows, keys, same = _parted(child.where(F.col(fk).isNotNull()), parent, fk, pk)
    return rows.join(keys, same, "left_anti").drop("_part")


def diff_snapshots(old: DataFrame, new: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Changes turning ``old`` into ``new``: c, d, or u when any field differs (null equals null)."""
    o = old.select(F.col(key).alias("_k"), F.struct(*fields).alias("before"))
    n = new.select(F.col(key).alias("_k2"), F.struct(*fields).alias("after"))
    j = o.join(n, o["_k"] == n["_k2"], "full_outer")
    op = (F.when(F.col("_k").isNull(), F.lit("c")).when(F.col("_k2").isNull(), F.lit("d"))
          .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("u")))
    return (j.withColumn("op", op).where(F.col("op").isNotNull())
            .select(F.coalesce(F.col("_k"), F.col("_k2")).alias(key), "op", "before", "after"))


def apply_diff(old: DataFrame, diff: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Apply c/u/d changes from :func:`diff_snapshots` to ``old`` (the inverse check)."""
    kept = old.join(diff.select(key), key, "left_anti")
    added = diff.where(F.col("op") != "d").select(key, *[F.col(f"after.{f}").alias(f) for f in fields])
    return kept.select(key, *fields).unionByName(added)


def check_constraints(df: DataFrame, table: str, key: str, max_lengths: dict[str, int]) -> DataFrame:
    """One row per violation: null_key, duplicate_key, or too_long_<field> (code points)."""
    null_keys = df.where(F.col(key).isNull()).select(F.lit(table).alias("table_name"),
                                                     F.col(key).alias("id"), F.lit("null_key").alias("problem"))
    dups = (df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), F.col(key).alias("id"),
                    F.lit("duplicate_key").alias("problem")))
    longs = [df.where(F.char_length(c) > n).select(F.lit(table).alias("table_name"), F.col(key).alias("id"),
                                                   F.lit(f"too_long_{c}").alias("problem"))
             for c, n in max_lengths.items()]
    out = null_keys.unionByName(dups)
    for part in longs:
        out = out.unionByName(part)
    return out


def fill_defaults(rows: DataFrame, id_start: Column, now: str, order_by: list[str],
                  key: str = "id", time_column: str = "created_at") -> DataFrame:
    """Give inserted rows serial ids from ``id_start`` in ``order_by`` order and ``now`` where they have no time.

    Numbering uses range slices with per-slice starts, never one global window.
    """
    numbered = dense_offsets(rows.withColumn("_all", F.lit(0)), "_all", order_by, out_col="_k")
    return default_time(numbered.withColumn(key, id_start + F.col("_k")).drop("_all", "_k"), now, time_column)


def default_time(rows: DataFrame, now: str, time_column: str) -> DataFrame:
    """``now`` in ``time_column`` where it is null or the rows lack the column."""
    default = F.lit(now).cast("timestamp_ntz")
    return rows.withColumn(time_column, F.coalesce(time_column, default) if time_column in rows.columns else default)


def load_orders(inserts: DataFrame, users: DataFrame, now: str, order_by: list[str], out_dir: str | None = None) -> DataFrame:
    """Load orders without ids into an empty table, under the rules of the shop's database.

    ``problem`` names why an insert is rejected: ``unknown_user`` (a user id that ``users`` lacks), else
    ``too_long_product_name``.  Accepted orders get ids 1, 2, 3 ... in ``order_by`` order.  A missing
    order date becomes ``now``.  ``out_dir`` (a fresh folder if none is given) gets the tables ``orders`` and
    ``rejected_orders``.
    """
    rows, keys, same = _parted(inserts, users.select("id").distinct(), "user_id", "id")
    problem = (F.when(F.col("user_id").isNotNull() & F.col("_pk").isNull(), F.lit("unknown_user"))
               .when(F.char_length("product_name") > MAX_NAME, F.lit("too_long_product_name")))
    checked = reliable(rows.join(keys, same, "left").select(*inserts.columns, problem.alias("problem")))
    accepted = fill_defaults(checked.where(F.col("problem").isNull()), F.lit(1).cast("bigint"), now, order_by, time_column="order_date")
    rejected = default_time(checked.where(F.col("problem").isNotNull()), now, "order_date")
    out_dir = out_dir or new_run_dir(inserts.sparkSession, "load_orders")
    accepted.select("id", *ORDERS).write.parquet(f"{out_dir}/orders")
    rejected.write.parquet(f"{out_dir}/rejected_orders")
    return accepted.unionByName(rejected, allowMissingColumns=True)


def history(typed: DataFrame, fields: dict[str, str], key: str = "id") -> DataFrame:
    """Versions per key with validity intervals.

    Changes are ordered per key by (lsn, offset); a change repeating an
    earlier lsn of the key is a replay and ignored.  Each create, read or
    update starts a version; a delete only ends the current one.
    """
    # Every window here is partitioned by the key alone and ordered the same
    # way, so the changes are shuffled and sorted once.  In that order the
    # changes of one lsn are adjacent: a replay follows a change of its lsn.
    w = Window.partitionBy(key).orderBy(F.col("lsn").asc_nulls_first(), "offset")
    uniq = (typed.withColumn("_prev_lsn", F.lag("lsn").over(w))
            .where(F.col("lsn").isNull() | ~F.col("_prev_lsn").eqNullSafe(F.col("lsn")))
            .drop("_prev_lsn"))
    seq = uniq.withColumn("_next_ms", F.lead("source_ts_ms").over(w))
    versions = seq.where(F.col("op") != "d")
    vw = w
    return versions.select(
        key, F.row_number().over(vw).cast("int").alias("version"), *fields,
        F.timestamp_millis(F.col("source_ts_ms")).alias("valid_from"),
        F.timestamp_millis(F.col("_next_ms")).alias("valid_to"),
        F.col("_next_ms").isNull().alias("is_current"))


def snapshot_changes(table: DataFrame, topic: str, key: str, fields: list[str]) -> DataFrame:
    """Every row once as a snapshot read: op r, no before image, the row as after image."""
    after = F.struct(key, *fields)
    image_type = table.select(after.alias("a")).schema["a"].dataType
    return table.select(F.lit(topic).alias("topic"), F.col(key), F.lit("r").alias("op"),
                        F.lit(None).cast(image_type).alias("before"), after.alias("after"))


def encode_changes(changes: DataFrame, topic: str, db_schema: str, table: str, key: str,
                   fields: dict[str, str]) -> DataFrame:
    """Keyed JSON envelopes ``{schema, payload}`` of snapshot changes, as a connector writes them.

    Timestamps become epoch microseconds; nulls are written as null.
    """
    wire = []
    for k, t in fields.items():
        c = F.col(k)
        wire.append((ntz_micros(c) if t == "timestamp_ntz" else c).alias(k))
    after = F.struct(F.col(key).alias(key), *wire)
    envelope = F.struct(
        F.struct(F.lit("struct").alias("type"), F.lit(False).alias("optional"),
                 F.lit(f"{topic}.Envelope").alias("name")).alias("schema"),
        F.struct(F.lit(None).cast(after_type(changes, key, fields)).alias("before"),
                 after.alias("after"),
                 F.struct(F.lit(db_schema).alias("schema"), F.lit(table).alias("table"),
                          F.lit("true").alias("snapshot")).alias("source"),
                 F.lit("r").alias("op")).alias("payload"))
    key_json = F.struct(F.struct(F.lit("struct").alias("type"), F.lit(False).alias("optional")).alias("schema"),
                        F.struct(F.col(key).alias(key)).alias("payload"))
    opts = {"ignoreNullFields": "false"}
    return changes.select(F.col(key), F.lit(topic).alias("topic"),
                          F.to_json(key_json, opts).alias("key"), F.to_json(envelope, opts).alias("value"))


def change_records(changes: DataFrame, topic: str, db_schema: str, table: str, key: str, fields: dict[str, str]) -> DataFrame:
    """Changes with before and after images (as of :func:`diff_snapshots`) and ``lsn`` as keyed records of ``topic``.

    The images gain the key; times become epoch microseconds and nulls are written as null.
    """
    def image(side: str) -> Column:
        row = F.struct(F.col(key), *((ntz_micros(F.col(f"{side}.{f}")) if kind == "timestamp_ntz" else F.col(f"{side}.{f}")).alias(f)
                                     for f, kind in fields.items()))
        return F.when(F.col(side).isNotNull(), row).alias(side)

    def kind_of(name: str) -> Column:
        return F.struct(F.lit("struct").alias("type"), F.lit(False).alias("optional"), F.lit(name).alias("name")).alias("schema")

    now = F.unix_millis(F.current_timestamp())
    source = F.struct(F.lit(db_schema).alias("schema"), F.lit(table).alias("table"), "lsn", now.alias("ts_ms"))
    envelope = F.struct(kind_of(f"{topic}.Envelope"), F.struct(image("before"), image("after"), source.alias("source"), "op",
                                                                now.alias("ts_ms")).alias("payload"))
    nulls = {"ignoreNullFields": "false"}
    record_key = F.struct(kind_of(f"{topic}.Key"), F.struct(key).alias("payload"))
    return changes.select(key, F.encode(F.to_json(record_key, nulls), "UTF-8").alias("key"),
                          F.encode(F.to_json(envelope, nulls), "UTF-8").alias("value"))


def after_type(df: DataFrame, key: str, fields: dict[str, str]) -> T.DataType:
    wire = {"timestamp_ntz": T.LongType()}
    return T.StructType([T.StructField(key, df.schema[key].dataType)] +
                        [T.StructField(k, wire.get(t, df.schema[k].dataType)) for k, t in fields.items()])


def is_row_change() -> Column:
    return F.col("kind").isin(*ROW_KINDS)

