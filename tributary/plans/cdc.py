"""Change-capture jobs over ``change_log`` and the source dumps ``db_users`` / ``db_orders``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.render import change_entry
from tributary.functions.time import utc_micros
from tributary.operators import cdc as C
from tributary.operators.evaluation import spread
from tributary.operators.history import daily_balance, join_version_at
from tributary.session import new_run_dir
from tributary.sources.log import place_changes, write_log, write_topic
from tributary.sources.tables import LOG_SCHEMA, read_in_ranges, read_table, stored

SCHEMA = "public"
TABLES = ["users", "orders"]
USERS_TOPIC = "shopdb.public.users"
ORDERS_TOPIC = "shopdb.public.orders"
# Point in source time for the as-of rebuild of users.
USERS_AS_OF = "2025-02-18T00:00:00"
ORDERS_AS_OF = "2025-02-18T00:00:00"
LOG_KEY = ["topic", "partition", "offset"]


def _classified(spark, d) -> DataFrame:
    return C.classified(spread(read_table(spark, d, "change_log")))


def _typed(spark, d, topic, fields) -> DataFrame:
    ch = _classified(spark, d).where(F.col("topic") == topic)
    return C.typed_changes(ch, fields)


def _current_users(spark, d):
    return C.apply_changes(_typed(spark, d, USERS_TOPIC, C.USERS), list(C.USERS))


def _current_orders(spark, d):
    return C.apply_changes(_typed(spark, d, ORDERS_TOPIC, C.ORDERS), list(C.ORDERS))


def unwrap_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """op, images and source positions of each change record."""
    u = C.unwrap_changes(read_table(spark, tables_dir, "change_log"))
    return u.select(*LOG_KEY, "record_key", "op", "before", "after", "lsn", "source_ts_ms", "ts_ms")


def include_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of tables users and orders in schema public."""
    log = read_table(spark, tables_dir, "change_log").select(*LOG_KEY)
    return C.include_tables(log, SCHEMA, TABLES)


def classify_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind of each change record and the images to show."""
    return _classified(spark, tables_dir).select(
        *LOG_KEY, "op", "kind", F.col("shown_before").alias("before"),
        F.col("shown_after").alias("after"), "raw")


def render_changes(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Printable entry of each users and orders change record, also written as text to ``log_dir``."""
    ch = C.include_tables(_classified(spark, tables_dir), SCHEMA, TABLES)
    entries = ch.select(*LOG_KEY, change_entry(F.col("topic"), F.col("partition"), F.col("offset"),
                                               F.col("op"), F.col("kind"), F.col("shown_before"),
                                               F.col("shown_after"), F.col("raw")).alias("entry"))
    write_log(entries, log_dir or new_run_dir(spark, "render_changes"), "entry")
    return entries


def typed_user_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _typed(spark, tables_dir, USERS_TOPIC, C.USERS)
    return t.select("partition", "offset", "op", "lsn", "id", *C.USERS)


def typed_order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _typed(spark, tables_dir, ORDERS_TOPIC, C.ORDERS)
    return t.select("partition", "offset", "op", "lsn", "id", *C.ORDERS)


def cdc_current_users(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The users table as the change events leave it, stored in ``table_dir``."""
    return stored(_current_users(spark, tables_dir), "cdc_current_users", table_dir)


def cdc_current_orders(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The orders table as the change events leave it, stored in ``table_dir``."""
    return stored(_current_orders(spark, tables_dir), "cdc_current_orders", table_dir)


def find_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders whose user is not a current user."""
    o = _current_orders(spark, tables_dir).select("id", "user_id")
    return C.find_orphans(o, _current_users(spark, tables_dir), "user_id", "id")


def orders_with_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders with their current user's name and email."""
    o = _current_orders(spark, tables_dir)
    u = _current_users(spark, tables_dir).select(F.col("id").alias("_uid"), F.col("name").alias("user_name"),
                                                 F.col("email").alias("user_email"))
    return o.join(u, o["user_id"] == u["_uid"], "left").drop("_uid")


def order_changes_with_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order change with the name and email that its user had at the time of the change."""
    orders, users = _typed(spark, tables_dir, ORDERS_TOPIC, C.ORDERS), _typed(spark, tables_dir, USERS_TOPIC, C.USERS)
    found = join_version_at(orders, users, "user_id", "id", "source_ts_ms", ["lsn", "offset"], ["op", "name", "email"])
    known = F.coalesce(F.col("version.op") != "d", F.lit(False))
    return found.select("partition", "offset", "op", "id", "user_id", "product_name", "quantity",
                        F.when(known, F.col("version.name")).alias("user_name"),
                        F.when(known, F.col("version.email")).alias("user_email"), known.alias("user_known"))


def daily_orders_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and quantity standing at the end of each day, and the orders added and removed since the day before."""
    return daily_balance(_typed(spark, tables_dir, ORDERS_TOPIC, C.ORDERS), "id", "source_ts_ms", "quantity")


def seed_orders_replica(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """The newest orders dump with the changes made since, written to ``table_dir`` as a new replica."""
    dumps = read_table(spark, tables_dir, "order_dumps")
    taken_at = dumps.agg(F.max("taken_at")).first()[0]
    later = _typed(spark, tables_dir, ORDERS_TOPIC, C.ORDERS).where(
        F.col("id").isNotNull() & (F.timestamp_millis("source_ts_ms") > F.lit(taken_at)))
    replica = C.apply_changes(later, list(C.ORDERS), base=dumps.where(F.col("taken_at") == F.lit(taken_at)).distinct())
    return stored(replica, "seed_orders_replica", table_dir)


def repair_order_topic(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Append the order changes that the log missed to the orders topic in ``topic_dir``, and return them.

    Replicas built from the longer log equal the source table.
    """
    log = read_table(spark, tables_dir, "change_log")
    changes = _typed(spark, tables_dir, ORDERS_TOPIC, C.ORDERS)
    lsn = C.unwrap_changes(log).agg((F.coalesce(F.max("lsn"), F.lit(0)) + 1).alias("lsn")).scalar()
    missed = reconcile_orders(spark, tables_dir).withColumn("lsn", lsn)
    records = place_changes(C.change_records(missed, ORDERS_TOPIC, SCHEMA, "orders", "id", C.ORDERS), changes, log, ORDERS_TOPIC, "id")
    path = topic_dir or f"{new_run_dir(spark, 'repair_order_topic')}/topic"
    write_topic(records, path)
    sent = C.unwrap_changes(spark.read.schema(LOG_SCHEMA).parquet(path))
    return sent.select(F.get_json_object("record_key", "$.payload.id").cast("long").alias("id"), "topic", "partition", "offset",
                       "op", "lsn", F.col("record_key").alias("key"), F.col("value").cast("string").alias("value"))


def orders_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order count, quantity and latest order date per user, aggregated before the user lookup."""
    o = _current_orders(spark, tables_dir).where(F.col("user_id").isNotNull())
    per = o.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"),
                                   F.sum("quantity").cast("long").alias("quantity"),
                                   F.max("order_date").alias("last_order_date"))
    u = _current_users(spark, tables_dir).select(F.col("id").alias("_uid"), F.lit(True).alias("_has"))
    j = per.join(u, per["user_id"] == u["_uid"], "left")
    return j.select("user_id", "orders", "quantity", "last_order_date",
                    F.coalesce(F.col("_has"), F.lit(False)).alias("has_user"))


def reconcile_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that turn the rebuilt users table into the source dump."""
    new = read_table(spark, tables_dir, "db_users")
    return C.diff_snapshots(_current_users(spark, tables_dir), new, "id", list(C.USERS))


def reconcile_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that turn the rebuilt orders table into the source dump."""
    new = read_table(spark, tables_dir, "db_orders")
    return C.diff_snapshots(_current_orders(spark, tables_dir), new, "id", list(C.ORDERS))


def snapshot_users(spark: SparkSession, tables_dir: str, ranges: int = 8) -> DataFrame:
    """Every source user once as a snapshot-read change; the table is read in parallel ranges of id."""
    return C.snapshot_changes(read_in_ranges(read_table(spark, tables_dir, "db_users"), "id", ranges), USERS_TOPIC, "id", list(C.USERS))


def encode_order_changes(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Source orders as keyed snapshot envelopes, written to the orders topic in ``topic_dir``."""
    encoded = C.encode_changes(read_table(spark, tables_dir, "db_orders"), ORDERS_TOPIC, SCHEMA, "orders", "id", C.ORDERS)
    records = encoded.select("topic", *(F.encode(c, "UTF-8").alias(c) for c in ("key", "value")))
    write_topic(records, topic_dir or new_run_dir(spark, "encode_order_changes"))
    return encoded


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and length violations of both source dumps."""
    u = C.check_constraints(read_table(spark, tables_dir, "db_users"), "users", "id",
                            {"name": 100, "email": 100})
    o = C.check_constraints(read_table(spark, tables_dir, "db_orders"), "orders", "id",
                            {"product_name": 100})
    return u.unionByName(o)


def users_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every user with its validity interval."""
    return C.history(_typed(spark, tables_dir, USERS_TOPIC, C.USERS), list(C.USERS))


def users_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users as they stood at a point in source time."""
    cut = utc_micros(USERS_AS_OF) // 1000
    t = _typed(spark, tables_dir, USERS_TOPIC, C.USERS).where(F.col("source_ts_ms") <= F.lit(cut))
    return C.apply_changes(t, list(C.USERS))


def orders_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every order with its validity interval."""
    return C.history(_typed(spark, tables_dir, ORDERS_TOPIC, C.ORDERS), list(C.ORDERS))


def orders_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders as they stood at a point in source time."""
    cut = utc_micros(ORDERS_AS_OF) // 1000
    t = _typed(spark, tables_dir, ORDERS_TOPIC, C.ORDERS).where(F.col("source_ts_ms") <= F.lit(cut))
    return C.apply_changes(t, list(C.ORDERS))


# ---------------------------------------------------------------- reference SQL

_CHANGES_SQL = """
  t0 AS (SELECT *, try(decode(value)) AS vt FROM change_log),
  t1 AS (SELECT *, CASE WHEN coalesce(json_valid(vt), false) AND json_type(vt) = 'OBJECT'
                        AND json_type(vt, '$.payload') = 'OBJECT' THEN vt END AS s FROM t0),
  ch AS (
    SELECT topic, partition, "offset", key, value, vt, timestamp,
           json_extract_string(s, '$.payload.op') AS op,
           CASE WHEN json_type(s, '$.payload.before') <> 'NULL'
                THEN json_extract(s, '$.payload.before')::VARCHAR END AS before,
           CASE WHEN json_type(s, '$.payload.after') <> 'NULL'
                THEN json_extract(s, '$.payload.after')::VARCHAR END AS after,
           TRY_CAST(json_extract(s, '$.payload.source.lsn') AS BIGINT) AS lsn,
           TRY_CAST(json_extract(s, '$.payload.source.ts_ms') AS BIGINT) AS source_ts_ms,
           TRY_CAST(json_extract(s, '$.payload.ts_ms') AS BIGINT) AS ts_ms,
           s IS NOT NULL AS payload_ok,
           CASE WHEN value IS NULL THEN 'TOMBSTONE'
                WHEN s IS NOT NULL AND json_extract_string(s, '$.payload.op') = 'c' THEN 'CREATE'
                WHEN s IS NOT NULL AND json_extract_string(s, '$.payload.op') = 'u' THEN 'UPDATE'
                WHEN s IS NOT NULL AND json_extract_string(s, '$.payload.op') = 'd' THEN 'DELETE'
                WHEN s IS NOT NULL AND json_extract_string(s, '$.payload.op') = 'r' THEN 'READ'
                ELSE 'RAW' END AS kind
    FROM t1)"""

_TYPED_USERS_SQL = """
  tu AS (
    SELECT partition, "offset", op, lsn, source_ts_ms,
           coalesce(TRY_CAST(json_extract(CASE WHEN op = 'd' THEN before ELSE after END, '$.id') AS BIGINT),
                    TRY_CAST(json_extract(CASE WHEN op = 'd' THEN after ELSE before END, '$.id') AS BIGINT)) AS id,
           json_extract_string(CASE WHEN op = 'd' THEN before ELSE after END, '$.name') AS name,
           json_extract_string(CASE WHEN op = 'd' THEN before ELSE after END, '$.email') AS email,
           make_timestamp(TRY_CAST(json_extract(CASE WHEN op = 'd' THEN before ELSE after END,
                                                '$.created_at') AS BIGINT)) AS created_at
    FROM ch WHERE topic = 'shopdb.public.users' AND kind IN ('CREATE', 'UPDATE', 'DELETE', 'READ'))"""

_TYPED_ORDERS_SQL = """
  tord AS (
    SELECT partition, "offset", op, lsn, source_ts_ms,
           coalesce(TRY_CAST(json_extract(CASE WHEN op = 'd' THEN before ELSE after END, '$.id') AS BIGINT),
                    TRY_CAST(json_extract(CASE WHEN op = 'd' THEN after ELSE before END, '$.id') AS BIGINT)) AS id,
           TRY_CAST(json_extract(CASE WHEN op = 'd' THEN before ELSE after END, '$.user_id') AS BIGINT) AS user_id,
           json_extract_string(CASE WHEN op = 'd' THEN before ELSE after END, '$.product_name') AS product_name,
           TRY_CAST(json_extract(CASE WHEN op = 'd' THEN before ELSE after END, '$.quantity') AS INTEGER) AS quantity,
           make_timestamp(TRY_CAST(json_extract(CASE WHEN op = 'd' THEN before ELSE after END,
                                                '$.order_date') AS BIGINT)) AS order_date
    FROM ch WHERE topic = 'shopdb.public.orders' AND kind IN ('CREATE', 'UPDATE', 'DELETE', 'READ'))"""

_CURRENT_SQL = """
  cu AS (SELECT id, name, email, created_at FROM (
           SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC NULLS LAST, "offset" DESC) AS rn
           FROM tu) WHERE rn = 1 AND op <> 'd'),
  co AS (SELECT id, user_id, product_name, quantity, order_date FROM (
           SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC NULLS LAST, "offset" DESC) AS rn
           FROM tord) WHERE rn = 1 AND op <> 'd')"""

_ALL = f"{_CHANGES_SQL}, {_TYPED_USERS_SQL}, {_TYPED_ORDERS_SQL}, {_CURRENT_SQL}"

UNWRAPPED_CHANGES_SQL = f"""
WITH {_CHANGES_SQL}
SELECT topic, partition, "offset",
       CASE WHEN octet_length(key) = 0 THEN NULL ELSE try(decode(key)) END AS record_key,
       op, before, after, lsn, source_ts_ms, ts_ms
FROM ch
"""

INCLUDED_RECORDS_SQL = """
SELECT topic, partition, "offset" FROM change_log
WHERE split_part(topic, '.', 2) = 'public' AND split_part(topic, '.', 3) IN ('users', 'orders')
"""

CLASSIFIED_CHANGES_SQL = f"""
WITH {_CHANGES_SQL}
SELECT topic, partition, "offset", op, kind,
       CASE WHEN kind IN ('UPDATE', 'DELETE') THEN before END AS before,
       CASE WHEN kind IN ('CREATE', 'UPDATE', 'READ') THEN after END AS after,
       CASE WHEN kind = 'RAW' THEN vt END AS raw
FROM ch
"""

TYPED_USER_CHANGES_SQL = f"""
WITH {_CHANGES_SQL}, {_TYPED_USERS_SQL}
SELECT partition, "offset", op, lsn, id, name, email, created_at FROM tu
"""

TYPED_ORDER_CHANGES_SQL = f"""
WITH {_CHANGES_SQL}, {_TYPED_ORDERS_SQL}
SELECT partition, "offset", op, lsn, id, user_id, product_name, quantity, order_date FROM tord
"""

CURRENT_USERS_SQL = f"WITH {_ALL} SELECT * FROM cu"
CURRENT_ORDERS_SQL = f"WITH {_ALL} SELECT * FROM co"

ORPHAN_ORDERS_SQL = f"""
WITH {_ALL}
SELECT id, user_id FROM co WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM cu)
"""

ORDERS_WITH_USERS_SQL = f"""
WITH {_ALL}
SELECT co.*, cu.name AS user_name, cu.email AS user_email FROM co LEFT JOIN cu ON co.user_id = cu.id
"""

ORDERS_PER_USER_SQL = f"""
WITH {_ALL}
SELECT user_id, count(*) AS orders, sum(quantity)::BIGINT AS quantity, max(order_date) AS last_order_date,
       user_id IN (SELECT id FROM cu) AS has_user
FROM co WHERE user_id IS NOT NULL GROUP BY user_id
"""

USERS_DIFF_SQL = f"""
WITH {_ALL}
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       CASE WHEN o.id IS NOT NULL THEN {{'name': o.name, 'email': o.email, 'created_at': o.created_at}} END
         AS before,
       CASE WHEN n.id IS NOT NULL THEN {{'name': n.name, 'email': n.email, 'created_at': n.created_at}} END
         AS after
FROM cu o FULL OUTER JOIN db_users n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.name IS DISTINCT FROM n.name OR o.email IS DISTINCT FROM n.email
   OR o.created_at IS DISTINCT FROM n.created_at
"""

ORDERS_DIFF_SQL = f"""
WITH {_ALL}
SELECT coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       CASE WHEN o.id IS NOT NULL THEN {{'user_id': o.user_id, 'product_name': o.product_name,
                                         'quantity': o.quantity, 'order_date': o.order_date}} END AS before,
       CASE WHEN n.id IS NOT NULL THEN {{'user_id': n.user_id, 'product_name': n.product_name,
                                         'quantity': n.quantity, 'order_date': n.order_date}} END AS after
FROM co o FULL OUTER JOIN db_orders n ON o.id = n.id
WHERE o.id IS NULL OR n.id IS NULL OR o.user_id IS DISTINCT FROM n.user_id
   OR o.product_name IS DISTINCT FROM n.product_name OR o.quantity IS DISTINCT FROM n.quantity
   OR o.order_date IS DISTINCT FROM n.order_date
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'users' AS table_name, id, 'null_key' AS problem FROM db_users WHERE id IS NULL
UNION ALL SELECT 'users', id, 'duplicate_key' FROM db_users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'users', id, 'too_long_name' FROM db_users WHERE length(name) > 100
UNION ALL SELECT 'users', id, 'too_long_email' FROM db_users WHERE length(email) > 100
UNION ALL SELECT 'orders', id, 'null_key' FROM db_orders WHERE id IS NULL
UNION ALL SELECT 'orders', id, 'duplicate_key' FROM db_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'orders', id, 'too_long_product_name' FROM db_orders WHERE length(product_name) > 100
"""

USERS_AS_OF_SQL = f"""
WITH {_CHANGES_SQL}, {_TYPED_USERS_SQL}
SELECT id, name, email, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC NULLS LAST, "offset" DESC) AS rn
  FROM tu WHERE source_ts_ms <= epoch_ms(TIMESTAMP '{USERS_AS_OF.replace("T", " ")}'))
WHERE rn = 1 AND op <> 'd'
"""

USERS_HISTORY_SQL = f"""
WITH {_CHANGES_SQL}, {_TYPED_USERS_SQL},
  uniq AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY id, lsn ORDER BY "offset") AS rn FROM tu)
           WHERE rn = 1 OR lsn IS NULL),
  nxt AS (SELECT *, lead(source_ts_ms) OVER (PARTITION BY id ORDER BY lsn NULLS FIRST, "offset") AS next_ms
          FROM uniq)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY lsn NULLS FIRST, "offset"))::INTEGER AS version,
       name, email, created_at, make_timestamptz(source_ts_ms * 1000) AS valid_from,
       make_timestamptz(next_ms * 1000) AS valid_to, next_ms IS NULL AS is_current
FROM nxt WHERE op <> 'd'
"""

INCLUDED_CHANGES_SQL = f"""
WITH {_CHANGES_SQL}
SELECT topic, partition, "offset", op, kind, before, after, lsn, ts_ms FROM ch
WHERE split_part(topic, '.', 2) = 'public' AND split_part(topic, '.', 3) IN ('users', 'orders')
"""

ORDERS_HISTORY_SQL = f"""
WITH {_CHANGES_SQL}, {_TYPED_ORDERS_SQL},
  uniq AS (SELECT * FROM (
             SELECT *, row_number() OVER (PARTITION BY id, lsn ORDER BY "offset") AS rn FROM tord)
           WHERE rn = 1 OR lsn IS NULL),
  nxt AS (SELECT *, lead(source_ts_ms) OVER (PARTITION BY id ORDER BY lsn NULLS FIRST, "offset") AS next_ms
          FROM uniq)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY lsn NULLS FIRST, "offset"))::INTEGER AS version,
       user_id, product_name, quantity, order_date, make_timestamptz(source_ts_ms * 1000) AS valid_from,
       make_timestamptz(next_ms * 1000) AS valid_to, next_ms IS NULL AS is_current
FROM nxt WHERE op <> 'd'
"""

ORDERS_AS_OF_SQL = f"""
WITH {_CHANGES_SQL}, {_TYPED_ORDERS_SQL}
SELECT id, user_id, product_name, quantity, order_date FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC NULLS LAST, "offset" DESC) AS rn
  FROM tord WHERE source_ts_ms <= epoch_ms(TIMESTAMP '{ORDERS_AS_OF.replace("T", " ")}'))
WHERE rn = 1 AND op <> 'd'
"""

ORDER_CHANGES_WITH_USERS_SQL = f"""
WITH {_CHANGES_SQL}, {_TYPED_USERS_SQL}, {_TYPED_ORDERS_SQL},
  found AS (
    SELECT o.partition, o."offset", u.op, u.name, u.email,
           row_number() OVER (PARTITION BY o.partition, o."offset" ORDER BY u.lsn DESC NULLS LAST, u."offset" DESC) AS rn
    FROM tord o JOIN tu u ON u.id = o.user_id AND u.source_ts_ms <= o.source_ts_ms)
SELECT o.partition, o."offset", o.op, o.id, o.user_id, o.product_name, o.quantity, f.name AS user_name, f.email AS user_email,
       f.op IS NOT NULL AS user_known
FROM tord o LEFT JOIN found f ON f.partition = o.partition AND f."offset" = o."offset" AND f.rn = 1 AND f.op <> 'd'
"""

DAILY_ORDERS_SQL = f"""
WITH {_CHANGES_SQL}, {_TYPED_ORDERS_SQL},
  timed AS (SELECT *, make_timestamp(source_ts_ms * 1000)::DATE AS day FROM tord WHERE source_ts_ms IS NOT NULL),
  days AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM (SELECT DISTINCT day FROM timed)),
  standing AS (
    SELECT * FROM (
      SELECT d.day, t.id, t.op, t.quantity,
             row_number() OVER (PARTITION BY d.day, t.id ORDER BY t.lsn DESC NULLS LAST, t."offset" DESC) AS rn
      FROM days d JOIN timed t ON t.day <= d.day)
    WHERE rn = 1 AND op <> 'd')
SELECT d.day, (SELECT count(*) FROM standing s WHERE s.day = d.day) AS orders,
       (SELECT sum(quantity)::BIGINT FROM standing s WHERE s.day = d.day) AS quantity,
       (SELECT count(*) FROM standing s ANTI JOIN standing p ON p.id = s.id AND p.day = d.before WHERE s.day = d.day) AS added,
       (SELECT count(*) FROM standing p ANTI JOIN standing s ON p.id = s.id AND s.day = d.day WHERE p.day = d.before) AS removed
FROM days d
"""

ORDERS_REPLICA_SQL = f"""
WITH {_CHANGES_SQL}, {_TYPED_ORDERS_SQL},
  newest AS (SELECT max(taken_at) AS t FROM order_dumps),
  later AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC NULLS LAST, "offset" DESC) AS rn
                   FROM tord, newest WHERE id IS NOT NULL AND source_ts_ms > epoch_ms(t)) WHERE rn = 1)
SELECT DISTINCT id, user_id, product_name, quantity, order_date FROM order_dumps, newest
WHERE taken_at = t AND id NOT IN (SELECT id FROM later)
UNION ALL SELECT id, user_id, product_name, quantity, order_date FROM later WHERE op <> 'd'
"""

DUMPS_DRIFT_SQL = f"""
WITH {_CHANGES_SQL}, {_TYPED_ORDERS_SQL},
  times AS (SELECT DISTINCT taken_at FROM order_dumps),
  o AS (SELECT * FROM (
          SELECT t.taken_at, c.*, row_number() OVER (PARTITION BY t.taken_at, id ORDER BY lsn DESC NULLS LAST, "offset" DESC) AS rn
          FROM times t JOIN tord c ON c.source_ts_ms <= epoch_ms(t.taken_at)) WHERE rn = 1 AND op <> 'd'),
  n AS (SELECT DISTINCT * FROM order_dumps)
SELECT coalesce(o.taken_at, n.taken_at) AS taken_at, coalesce(o.id, n.id) AS id,
       CASE WHEN o.id IS NULL THEN 'c' WHEN n.id IS NULL THEN 'd' ELSE 'u' END AS op,
       CASE WHEN o.id IS NOT NULL THEN {{'user_id': o.user_id, 'product_name': o.product_name,
                                         'quantity': o.quantity, 'order_date': o.order_date}} END AS before,
       CASE WHEN n.id IS NOT NULL THEN {{'user_id': n.user_id, 'product_name': n.product_name,
                                         'quantity': n.quantity, 'order_date': n.order_date}} END AS after
FROM o FULL OUTER JOIN n ON o.id = n.id AND o.taken_at = n.taken_at
WHERE o.id IS NULL OR n.id IS NULL OR o.user_id IS DISTINCT FROM n.user_id
   OR o.product_name IS DISTINCT FROM n.product_name OR o.quantity IS DISTINCT FROM n.quantity
   OR o.order_date IS DISTINCT FROM n.order_date
"""
