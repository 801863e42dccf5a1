"""Edge cases of the operators on small rows built by the tests.

The rows were written for these tests.
"""

import datetime as dt
import json

from pyspark.sql import functions as F

from tributary.operators import cdc as C
from tributary.operators import messages as Msg
from tributary.operators import metrics as X
from tributary.operators import moderation as M

NOW = "2025-03-06T00:00:00.000000"


def words_df(spark, words):
    return spark.createDataFrame([(i, w) for i, w in enumerate(words)], "seq long, word string")


def masked(spark, text, words, inline=True):
    msgs = spark.createDataFrame([(10_000, text)], "seq long, text string")
    limit = {} if inline else {"max_words": -1}
    d = M.banned_dictionary(words_df(spark, words), **limit)
    assert d.inline == inline
    return M.censor(msgs, d).first()["text"]


CENSOR_CASES = [
    ("Сорняк сорняки", ["сорняк"], "Сорняк ******и"),
    ("abc", ["ab", "bc"], "**c"),
    ("abcd", ["ab", "abc"], "***d"),
    ("aaa", ["aa"], "**a"),
    ("a.c abc", ["a.c"], "*** abc"),
    ("x😀y", ["😀"], "x*y"),
    ("в саду крапива, кот", ["крапива", "полынь"], "в саду *******, кот"),
    ("hello", [], "hello"),
    ("hello", ["", None], "hello"),
]


def test_censor_inline_and_join_paths_agree(spark):
    for text, words, want in CENSOR_CASES:
        assert masked(spark, text, words, inline=True) == want, (text, words)
        assert masked(spark, text, words, inline=False) == want, (text, words)


def test_censor_keeps_length_and_null(spark):
    msgs = spark.createDataFrame([(1, None), (2, "déjà vu déjà")], "seq long, text string")
    d = M.banned_dictionary(words_df(spark, ["déjà", "vu"]))
    rows = {r.seq: r.text for r in M.censor(msgs, d).collect()}
    assert rows[1] is None
    assert rows[2] == "**** ** ****"


def test_star_words_can_match_after_masking(spark):
    # "b*" only exists once "ab" has been masked; both paths must see it.
    for inline in (True, False):
        assert masked(spark, "abb", ["ab", "b*"], inline=inline) == masked(spark, "abb", ["ab", "b*"], True)


def chat_rows(spark, rows):
    return spark.createDataFrame(rows, "seq long, sender string, receiver string, text string")


def block_rows(spark, rows):
    return spark.createDataFrame(rows, "seq long, user string, blocked_user string")


def test_blocking_is_directional_exact_and_asof(spark):
    chat = chat_rows(spark, [(1, "bob", "alice", "hi"), (3, "bob", "alice", "hi again"),
                             (4, "alice", "bob", "x"), (5, "Bob", "alice", "y"), (6, None, "alice", "z")])
    blocks = block_rows(spark, [(2, "alice", "bob"), (7, "alice", "bob")])
    kept = {r.seq for r in M.drop_blocked(chat, blocks).collect()}
    assert kept == {4, 5, 6}
    stopped = [r.seq for r in M.blocked_messages(chat, blocks).collect()]
    assert sorted(stopped) == [1, 3]
    asof = {r.seq for r in M.drop_blocked(chat, blocks, asof=True).collect()}
    assert asof == {1, 4, 5, 6}


def test_validation_counts_white_space_as_content(spark):
    chat = chat_rows(spark, [(1, "a", "b", ""), (2, "a", "b", None), (3, "a", "b", " "), (4, None, "", "t")])
    rows = {r.seq: (r.accepted, r.failed) for r in M.validate_chat(chat).collect()}
    assert rows == {1: (False, ["text"]), 2: (False, ["text"]), 3: (True, []),
                    4: (False, ["sender", "receiver"])}


def log_rows(spark, values, topic="notes.v1"):
    rows = [(topic, 0, i, None, v if v is None or isinstance(v, (bytes, bytearray)) else v.encode(),
             dt.datetime(2025, 2, 3, 0, 0, i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, "
                                       "timestamp timestamp")


def test_decode_errors_and_values(spark):
    values = ['{"id":1,"text":"a"}', '{"id":1,"text":null,"timestamp":null}',
              '{"id":"x","text":"a","timestamp":"t"}', '{"id":1,"text":"a","timestamp":"t', '[1]',
              "{'id':1,'text':'a','timestamp':'t'}", '{"id":1,"text":"a","timestamp":"t"} x', b"\xff", None,
              '{"id":2,"id":3,"text":7,"timestamp":"","extra":1}', '{"id":1.0,"text":"a","timestamp":"t"}',
              '{"id":1,"text":true,"timestamp":"t"}', '{"id":1,"text":"a","timestamp":5}']
    rows = {r.offset: r for r in Msg.decode_messages(log_rows(spark, values), NOW).collect()}
    errors = [rows[i].error for i in range(len(values))]
    assert errors == ["missing_key", None, "wrong_type", "bad_json", "not_object", "bad_json", "bad_json",
                      "bad_utf8", "null_value", None, "wrong_type", "wrong_type", "wrong_type"]
    assert (rows[1].id, rows[1].text, rows[1].timestamp) == (1, None, NOW)
    assert (rows[9].id, rows[9].text, rows[9].timestamp) == (3, "7", NOW)


def test_numbers_as_text_keep_their_spelling(spark):
    spellings = ["1.50", "1e3", "-0", "1E+2", "123456789012345678901234567890.10"]
    values = [f'{{"a":[1,"2\\\\"],"text":"x 3","id":4, "text" : {n} ,"timestamp":"5, \\"6"}}' for n in spellings]
    long_text = "7 words, " * 20_000
    values += [f'{{"text":1.0,"id":1,"timestamp":"","more":"{long_text}"}}', '{"id":1,"te\\u0078t":2.50,"timestamp":null}',
               '{"id":1,"text":1.50,"text":"1.5","timestamp":null}']
    rows = sorted(Msg.decode_messages(log_rows(spark, values), NOW).collect(), key=lambda r: r.offset)
    assert [r.text for r in rows] == [*spellings, "1.0", "2.50", "1.5"]
    assert {r.timestamp for r in rows[:5]} == {'5, "6'}


def test_encode_then_decode_round_trips(spark):
    values = ['{"id":5,"text":"привет \\"q\\" \\\\ \\n","timestamp":"2025-02-03T00:00:00"}',
              '{"id":null,"text":null,"timestamp":"x"}']
    good = Msg.valid_messages(log_rows(spark, values), NOW).select(
        "topic", "partition", "offset", "timestamp", "id", "text", F.col("timestamp_text").alias("ts_text"))
    enc = Msg.encode_messages(good.withColumnRenamed("timestamp", "log_ts").withColumnRenamed("ts_text",
                                                                                            "timestamp"))
    for r in enc.collect():
        assert json.loads(r.json) == {"id": r.id, "text": r.text, "timestamp": r.timestamp}
        assert list(json.loads(r.json)) == ["id", "text", "timestamp"]


def change(op, before, after, lsn, ts=0, table="users"):
    env = {"schema": {}, "payload": {"op": op, "before": before, "after": after,
                                     "source": {"lsn": lsn, "ts_ms": ts, "table": table}, "ts_ms": ts + 5}}
    return json.dumps(env)


def test_apply_changes_edge_cases(spark):
    u1 = {"id": 1, "name": "a", "email": "e", "created_at": 0}
    values = [change("c", None, u1, 1), change("u", None, {**u1, "name": "b"}, 2),          # updated row
              change("c", None, {**u1, "id": 2}, 3), change("d", {"id": 2}, None, 4), None,  # deleted
              change("c", None, {**u1, "id": 3}, 5), change("d", {"id": 3}, None, 6),
              change("c", None, {**u1, "id": 3, "name": "again"}, 7),                       # re-created
              change("c", None, {**u1, "id": 2}, 3),                                         # replay after delete
              '{"payload": null}', "[1]", change("t", None, None, 8)]
    log = log_rows(spark, values, "shopdb.public.users")
    cl = C.classified(log)
    kinds = [r.kind for r in cl.orderBy("offset").collect()]
    assert kinds[4] == "TOMBSTONE" and kinds[9:] == ["RAW", "RAW", "RAW"]
    cur = {r.id: r.name for r in C.apply_changes(C.typed_changes(cl, C.USERS), list(C.USERS)).collect()}
    assert cur == {1: "b", 3: "again"}


def test_diff_then_apply_gives_new(spark):
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id long, name string")
    new = spark.createDataFrame([(1, "a"), (2, "B"), (3, None), (4, "d")], "id long, name string")
    diff = C.diff_snapshots(old, new, "id", ["name"])
    assert {(r.id, r.op) for r in diff.collect()} == {(2, "u"), (4, "c")}
    back = C.apply_diff(old, diff, "id", ["name"])
    assert sorted(back.collect()) == sorted(new.collect())


def test_orphans_null_key_passes(spark):
    orders = spark.createDataFrame([(1, None), (2, 99), (3, 1)], "id long, user_id long")
    users = spark.createDataFrame([(1,)], "id long")
    assert [r.id for r in C.find_orphans(orders, users, "user_id", "id").collect()] == [2]


def samples(spark, rows):
    return spark.createDataFrame(
        [("c_total", {"job": "x"}, dt.datetime(2025, 2, 3, 0, 0, 0) + dt.timedelta(seconds=s), v)
         for s, v in rows], "name string, labels map<string,string>, ts timestamp, value double")


def test_counter_rate_with_reset_and_range(spark):
    rates = {r.ts: r.rate for r in X.counter_rate(samples(spark, [(0, 10.0), (15, 40.0), (30, 5.0),
                                                                  (45, 20.0), (310, 50.0)])).collect()}
    t0 = dt.datetime(2025, 2, 3)
    assert rates[t0] is None
    assert abs(rates[t0 + dt.timedelta(seconds=45)] - (30 + 5 + 15) / 45) < 1e-9
    assert abs(rates[t0 + dt.timedelta(seconds=310)] - (5 + 15 + 30) / 295) < 1e-9


def test_counter_rate_across_bucket_edges(spark):
    # Samples every 15 s for 3 hours: buckets of one hour must not change any rate.
    rows = [(s, float(s // 15 % 50)) for s in range(0, 3 * 3600, 15)]
    a = {r.ts: r.rate for r in X.counter_rate(samples(spark, rows), 300, 3600).collect()}
    b = {r.ts: r.rate for r in X.counter_rate(samples(spark, rows), 300, 10 ** 6).collect()}
    assert a.keys() == b.keys()
    assert all((a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-9 for k in a)


def test_last_not_null_skips_trailing_null(spark):
    df = samples(spark, [(0, 1.0), (15, None)])
    r = X.last_not_null(df, "2025-02-01T00:00:00", "2025-03-01T00:00:00").first()
    assert r.value == 1.0


def test_label_samples_folds_keys(spark):
    df = spark.createDataFrame([("Up", {"Job": "a", "job": "b", "Zone": "z"}, dt.datetime(2025, 2, 3), 1.0),
                                ("up", {"B": "1", "b": "2", "env": "dev"}, dt.datetime(2025, 2, 3), 1.0)],
                               "name string, labels map<string,string>, ts timestamp, value double")
    rows = X.label_samples(df, {"env": "prod"}).collect()
    assert rows[0].name == "up" and rows[0].labels == {"job": "b", "zone": "z", "env": "prod"}
    assert rows[1].labels == {"b": "2", "env": "dev"}



def test_republished_offsets_are_dense_on_the_largest_tables(spark):
    # Tens of thousands of de-duplicated messages reach the range exchange in
    # shuffle order, so its sampled bounds differ from run to run.
    from tests.duck import data_dir
    from tributary.plans.messages import republish_messages
    out = republish_messages(spark, data_dir("sf0.1"))
    stats = out.groupBy("partition").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("offset").alias("d"),
        F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
    assert len(stats) == 3
    for s in stats:
        assert s["n"] == s["d"] and s["lo"] == 0 and s["hi"] == s["n"] - 1


def test_join_path_masks_whole_tables_like_the_inline_path(spark):
    from tests.duck import data_dir
    from tributary.sources.tables import read_table
    for scale in ("sf0.01", "odd"):
        chat = read_table(spark, data_dir(scale), "chat_messages").select("seq", "text")
        words = read_table(spark, data_dir(scale), "word_events")
        for asof in (False, True):
            inline = M.censor(chat, M.banned_dictionary(words), asof=asof)
            joined = M.censor(chat, M.banned_dictionary(words, max_words=-1), asof=asof)
            assert inline.count() == joined.count() == chat.count()
            assert inline.exceptAll(joined).count() == 0, (scale, asof)


def test_unblocked_and_blocked_messages_split_the_input(spark):
    from tests.duck import data_dir
    from tributary.sources.tables import read_table
    for scale in ("sf0.001", "odd"):
        chat = read_table(spark, data_dir(scale), "chat_messages").select("seq", "sender", "receiver", "text")
        blocks = read_table(spark, data_dir(scale), "block_events")
        for asof in (False, True):
            kept = M.drop_blocked(chat, blocks, asof=asof).select("seq")
            stopped = M.blocked_messages(chat, blocks, asof=asof).select("seq")
            assert kept.join(stopped, "seq").count() == 0
            both = kept.unionByName(stopped)
            assert both.count() == chat.count()
            assert both.exceptAll(chat.select("seq")).count() == 0


def test_masking_keeps_the_length_of_every_text(spark):
    from tests.duck import data_dir
    from tributary.sources.tables import read_table
    for scale in ("sf0.01", "odd"):
        chat = read_table(spark, data_dir(scale), "chat_messages").select("seq", "text")
        words = read_table(spark, data_dir(scale), "word_events")
        out = M.censor(chat.withColumnRenamed("text", "original").withColumn("text", F.col("original")),
                       M.banned_dictionary(words))
        assert out.where(~F.char_length("text").eqNullSafe(F.char_length("original"))).count() == 0


def test_reconciliation_diff_turns_the_rebuilt_table_into_the_dump(spark):
    from tests.duck import data_dir
    from tributary.plans import cdc as P
    from tributary.sources.tables import read_table
    for scale in ("sf0.001", "odd"):
        rebuilt = P.cdc_current_users(spark, data_dir(scale))
        dump = read_table(spark, data_dir(scale), "db_users").select("id", *C.USERS)
        diff = P.reconcile_users(spark, data_dir(scale))
        back = C.apply_diff(rebuilt, diff, "id", list(C.USERS))
        assert back.count() == dump.count()
        assert back.exceptAll(dump).count() == 0 and dump.exceptAll(back).count() == 0


def test_loading_orders_applies_the_rules_of_the_table(spark, scratch):
    date = dt.datetime(2025, 1, 1)
    rows = [(1, 7, "pen", 1, date), (2, 8, "p" * 101, 1, None), (3, None, "é" * 100, None, None), (4, 7, "p" * 101, 2, date),
            (5, 7, None, 3, None)]
    inserts = spark.createDataFrame(rows, "old_id long, user_id long, product_name string, quantity int, order_date timestamp_ntz")
    users = spark.createDataFrame([(7,), (7,), (9,), (None,)], "id long")
    got = {r.old_id: r for r in C.load_orders(inserts, users, "2025-03-06 00:00:00", ["old_id"], f"{scratch}/shop").collect()}
    assert [got[i].id for i in range(1, 6)] == [1, None, 2, None, 3]
    assert [got[i].problem for i in range(1, 6)] == [None, "unknown_user", None, "too_long_product_name", None]
    now = dt.datetime(2025, 3, 6)
    assert [got[i].order_date for i in range(1, 6)] == [date, now, now, date, now]
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/shop/orders").collect()) == [1, 2, 3]
    assert sorted(r.old_id for r in spark.read.parquet(f"{scratch}/shop/rejected_orders").collect()) == [2, 4]


def test_a_table_is_read_in_ranges_that_cover_every_row_once(spark, scratch):
    from tributary.sources.tables import key_ranges, read_in_ranges
    spark.range(1000).selectExpr("if(id % 100 = 0, null, id * id) as id").write.parquet(f"{scratch}/t")
    table = spark.read.parquet(f"{scratch}/t")
    sizes = [table.where(c).count() for c in key_ranges(table, "id", 4)]
    assert len(sizes) == 4 and sum(sizes) == 1000 and min(sizes) > 200
    parts = read_in_ranges(table, "id", 4)
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 4 and "GreaterThanOrEqual(id" in plan
    assert parts.exceptAll(table).count() == 0 and parts.count() == 1000
    assert key_ranges(table.where("false"), "id", 4) == ["true"] == key_ranges(table, "id", 1)
