"""Streaming jobs fed in several files with a stop and restart midway equal their batch forms."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.duck import data_dir, spark_rows
from tributary.plans import cdc, moderation, streams

PARTS = 4


def split_table(src_dir, dst_dir, name, key, parts, bounds):
    """Write ``name`` as files cut at ``bounds`` of ``key``; only parts in ``parts`` are written."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    for k in parts:
        lo, hi = bounds[k], bounds[k + 1]
        mask = pc.and_(pc.greater_equal(table[key], lo), pc.less(table[key], hi))
        path = os.path.join(dst_dir, f"{name}-{k}.parquet")
        pq.write_table(table.filter(mask), path)
        # The file source takes files oldest first: give each part a distinct, rising time.
        stamp = 1_700_000_000 + 10 * k
        os.utime(path, (stamp, stamp))


def seq_bounds(src_dir):
    seqs = pq.read_table(os.path.join(src_dir, "chat_messages.parquet"))["seq"].to_pylist()
    seqs.sort()
    cuts = [seqs[len(seqs) * i // PARTS] for i in range(1, PARTS)]
    return [-(2 ** 62)] + cuts + [2 ** 62]


def same_rows(a, b):
    return sorted(spark_rows(a)[1], key=repr) == sorted(spark_rows(b)[1], key=repr)


def test_moderation_stream_survives_restart(spark, scratch):
    src = data_dir("sf0.01")
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    bounds = seq_bounds(src)
    work = os.path.join(scratch, "work")
    for phase in ([0, 1], [2, 3]):
        for name in ("chat_messages", "block_events", "word_events"):
            split_table(src, data, name, "seq", phase, bounds)
        got = streams.moderate_chat_stream(spark, data, work_dir=work, max_files=1)
    want = moderation.moderate_chat_asof(spark, src)
    assert got.count() == want.count()
    assert same_rows(got, want)
    filtered = streams.stream_block_filter(spark, data, work_dir=os.path.join(scratch, "w2"), max_files=1)
    assert same_rows(filtered, spark.read.parquet(os.path.join(src, "chat_messages.parquet"))
                     .select("seq", "sender", "receiver", "text")
                     .join(moderation.blocked_messages(spark, src).select("seq"), "seq", "left_anti")
                     .unionByName(asof_only_blocked(spark, src)))


def test_moderation_stream_with_rule_snapshots_equals_batch(spark, scratch):
    src = data_dir("sf0.01")
    bounds = seq_bounds(src)
    want = moderation.moderate_chat_asof(spark, src)
    for every in (1, 2):
        data = os.path.join(scratch, f"data-{every}")
        os.makedirs(data)
        work = os.path.join(scratch, f"work-{every}")
        for phase in ([0, 1], [2, 3]):
            for name in ("chat_messages", "block_events", "word_events"):
                split_table(src, data, name, "seq", phase, bounds)
            got = streams.moderate_chat_stream(spark, data, work_dir=work, max_files=1, compact_every=every)
        assert os.path.isdir(os.path.join(work, "rules", "blocks-snapshots"))
        assert got.count() == want.count()
        assert same_rows(got, want)


def asof_only_blocked(spark, src):
    """Messages blocked only by a block that came after them: delivered by the as-of filter."""
    from tributary.operators import moderation as M
    chat = spark.read.parquet(os.path.join(src, "chat_messages.parquet")).select("seq", "sender", "receiver",
                                                                                 "text")
    blocks = spark.read.parquet(os.path.join(src, "block_events.parquet"))
    every = M.blocked_messages(chat, blocks)
    return every.join(M.blocked_messages(chat, blocks, asof=True).select("seq"), "seq", "left_anti")


def test_rule_tables_and_merge_survive_restart(spark, scratch):
    src = data_dir("sf0.01")
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    bounds = seq_bounds(src)
    offsets = [-1, 400, 1500, 2600, 10 ** 9]
    for phase in ([0, 1], [2, 3]):
        for name in ("block_events", "word_events"):
            split_table(src, data, name, "seq", phase, bounds)
        split_table(src, data, "change_log", "offset", phase, offsets)
        blocks = streams.blocklist_table_stream(spark, data, os.path.join(scratch, "b"), 1)
        words = streams.banned_words_stream(spark, data, os.path.join(scratch, "w"), 1)
        # The same tables with a snapshot after every batch.
        blocks_snap = streams.blocklist_table_stream(spark, data, os.path.join(scratch, "bs"), 1, 1)
        words_snap = streams.banned_words_stream(spark, data, os.path.join(scratch, "ws"), 1, 1)
        users = streams.cdc_incremental_merge(spark, data, os.path.join(scratch, "m"), 1)
        changes = streams.cdc_change_stream(spark, data, os.path.join(scratch, "c"), 1)
    assert same_rows(blocks, moderation.build_blocklists(spark, src))
    assert same_rows(words, moderation.build_banned_words(spark, src))
    assert same_rows(blocks_snap, moderation.build_blocklists(spark, src))
    assert same_rows(words_snap, moderation.build_banned_words(spark, src))
    assert same_rows(users, cdc.cdc_current_users(spark, src))
    assert same_rows(streams.merged_orders(spark, os.path.join(scratch, "m")), cdc.cdc_current_orders(spark, src))
    batch = cdc.classify_changes(spark, src).where("split(topic, '[.]')[2] in ('users', 'orders')")
    assert changes.count() == batch.count()


def test_replayed_merge_batch_changes_nothing(spark, scratch):
    src = data_dir("sf0.001")
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    split_table(src, data, "change_log", "offset", [0, 1], [-1, 200, 10 ** 9])
    work = os.path.join(scratch, "m")
    first = streams.cdc_incremental_merge(spark, data, work, 1)
    rows = spark_rows(first)[1]
    # The same events arrive again as a new file: last lsn per key keeps the table unchanged.
    replay = os.path.join(scratch, "replay")
    os.makedirs(replay)
    split_table(src, replay, "change_log", "offset", [0], [-1, 10 ** 9])
    table = pq.read_table(os.path.join(replay, "change_log-0.parquet"))
    pq.write_table(table, os.path.join(data, "change_log-9.parquet"))
    os.utime(os.path.join(data, "change_log-9.parquet"), (1_700_000_100, 1_700_000_100))
    again = streams.cdc_incremental_merge(spark, data, work, 1)
    assert sorted(spark_rows(again)[1], key=repr) == sorted(rows, key=repr)


@pytest.mark.parametrize("first", ["change_log", "order_dumps"])
def test_drift_does_not_depend_on_the_order_of_arrival(spark, scratch, first):
    src, data, work = data_dir("sf0.01"), os.path.join(scratch, "data"), os.path.join(scratch, "work")
    os.makedirs(data)

    def deliver(name):
        if name == "change_log":
            cut_by(src, data, name, ["topic", "partition"], "reverse")
        else:  # every dump in two pieces
            split_table(src, data, name, "id", [0, 1], [-(2 ** 62), 300, 2 ** 62])

    deliver(first)
    streams.reconcile_orders_stream(spark, data, work)
    deliver({"change_log": "order_dumps", "order_dumps": "change_log"}[first])
    got = streams.reconcile_orders_stream(spark, data, work, 2)
    assert got.count() > 0 and same_rows(got, streams.reconcile_orders_stream(spark, src))


def test_positions_show_what_is_unread(spark, scratch):
    src, data, work = data_dir("sf0.001"), os.path.join(scratch, "data"), os.path.join(scratch, "work")
    os.makedirs(data)
    split_table(src, data, "msg_log", "offset", [0], [-1, 20, 10 ** 9])
    assert {r.lag for r in streams.message_positions(spark, src).collect()} == {0}
    from tributary.sources.log import consumer_lag
    from tributary.streaming.messages import newest_positions
    streams.ingest_message_log(spark, data, work)
    behind = consumer_lag(spark.read.parquet(os.path.join(src, "msg_log.parquet")), newest_positions(spark, f"{work}/positions"))
    assert all(r.committed == min(20, r.end_offset) for r in behind.collect())


def cut_by(src_dir, dst_dir, name, keys, order=None):
    """Write ``name`` as one file for each combination of ``keys``; returns the number of files."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    groups = sorted({tuple(r[k] for k in keys) for r in table.select(keys).to_pylist()}, reverse=bool(order))
    for i, group in enumerate(groups):
        mask = None
        for key, value in zip(keys, group, strict=True):
            hit = pc.equal(table[key], value)
            mask = hit if mask is None else pc.and_(mask, hit)
        path = os.path.join(dst_dir, f"{name}-{i}.parquet")
        pq.write_table(table.filter(mask), path)
        os.utime(path, (1_700_000_000 + 10 * i,) * 2)
    return len(groups)


@pytest.mark.parametrize("order", [None, "reverse"])
def test_streams_lose_nothing_when_each_partition_is_a_file(spark, scratch, order):
    src, data = data_dir("sf0.01"), os.path.join(scratch, "data")
    os.makedirs(data)
    assert cut_by(src, data, "msg_log", ["topic", "partition"], order) > 1
    cut_by(src, data, "change_log", ["topic"], order)
    got = streams.ingest_message_log(spark, data, os.path.join(scratch, "i"), 1)
    assert same_rows(got, streams.ingest_message_log(spark, src))
    assert same_rows(streams.change_counts_stream(spark, data, os.path.join(scratch, "c"), 1),
                     streams.change_counts_stream(spark, src))
    kept = streams.dedupe_message_retries_stream(spark, data, os.path.join(scratch, "d"), 1)
    message = ["topic", "id", "text", "timestamp"]
    every = got.select(*message).distinct()
    assert every.exceptAll(kept.select(*message).distinct()).count() == 0


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [2, 0, 3, 1]])
def test_each_window_is_emitted_once_and_not_too_early(spark, scratch, order):
    src, data, work = data_dir("sf0.01"), os.path.join(scratch, "data"), os.path.join(scratch, "work")
    os.makedirs(data)
    want = streams.change_counts_stream(spark, src)
    window = ["table_name", "window_start", "kind"]
    emitted = []
    for place, part in enumerate(order):
        # Four pieces of each partition: by offset, with the smaller topic cut at the same shares.
        bounds = {"users": [-1, 125, 250, 375, 10 ** 9], "orders": [-1, 700, 1400, 2100, 10 ** 9], "audit_log": [-1, 0, 1, 2, 10 ** 9]}
        table = pq.read_table(os.path.join(src, "change_log.parquet"))
        mask = None
        for name, cuts in bounds.items():
            hit = pc.and_(pc.equal(table["topic"], f"shopdb.public.{name}"),
                          pc.and_(pc.greater_equal(table["offset"], cuts[part]), pc.less(table["offset"], cuts[part + 1])))
            mask = hit if mask is None else pc.or_(mask, hit)
        path = os.path.join(data, f"change_log-{place}.parquet")
        pq.write_table(table.filter(mask), path)
        os.utime(path, (1_700_000_000 + 10 * place,) * 2)
        got = streams.change_counts_stream(spark, data, work, 1)
        closed = spark.read.parquet(os.path.join(work, "closed")).drop("batch")
        assert closed.count() == closed.select(*window).distinct().count()
        # What has been emitted is final.
        assert closed.exceptAll(want).count() == 0
        emitted.append(closed.count())
    assert same_rows(got, want) and 0 < emitted[-1] < want.count()
    assert order[0] == 0 or emitted[0] == 0


def test_moderation_does_not_depend_on_files(spark, scratch):
    src = data_dir("sf0.01")
    want = moderation.moderate_chat_asof(spark, src)
    bounds = seq_bounds(src)
    whole = [-(2 ** 62), 2 ** 62]
    for case, (chat, rules) in {"rules": ([0], range(PARTS)), "chat": (range(PARTS), [0])}.items():
        data = os.path.join(scratch, case)
        os.makedirs(data)
        split_table(src, data, "chat_messages", "seq", chat, bounds if len(chat) > 1 else whole)
        for name in ("block_events", "word_events"):
            split_table(src, data, name, "seq", rules, bounds if len(rules) > 1 else whole)
        assert same_rows(streams.moderate_chat_stream(spark, data, max_files=1), want)


def test_chat_ahead_of_its_rules_waits_for_them(spark, scratch):
    src = data_dir("sf0.01")
    want = moderation.moderate_chat_asof(spark, src)
    seqs = sorted(pq.read_table(os.path.join(src, "chat_messages.parquet"))["seq"].to_pylist())
    eighth, half = seqs[len(seqs) // 8], seqs[len(seqs) // 2]
    data, work = os.path.join(scratch, "data"), os.path.join(scratch, "work")
    os.makedirs(data)
    cuts = {"chat_messages": half, "block_events": eighth, "word_events": eighth}
    for part in (0, 1):
        for name, cut in cuts.items():
            split_table(src, data, name, "seq", [part], [-(2 ** 62), cut, 2 ** 62])
        got = streams.moderate_chat_stream(spark, data, work)
        # What has been delivered is final, also while the rules are behind.
        delivered = spark.read.parquet(os.path.join(work, "delivered")).drop("batch")
        assert 0 < delivered.count() < got.count() and delivered.exceptAll(want).count() == 0
    assert same_rows(got, want)
