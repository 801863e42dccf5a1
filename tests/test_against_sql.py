"""Every job with a SQL statement of its result is compared with DuckDB over the same tables."""

import pytest

from tests.duck import compare, data_dir
from tributary.plans import cdc, chat, messages, metrics, moderation, streams

CASES = [
    (moderation.moderate_chat, moderation.MODERATED_MESSAGES_SQL),
    (moderation.moderate_chat_asof, moderation.MODERATED_MESSAGES_ASOF_SQL),
    (moderation.recheck_delivered_messages, moderation.RECHECKED_MESSAGES_SQL),
    (moderation.validate_chat, moderation.CHAT_VALIDATION_SQL),
    (moderation.drop_blocked, moderation.UNBLOCKED_MESSAGES_SQL),
    (moderation.blocked_messages, moderation.BLOCKED_MESSAGES_SQL),
    (moderation.censor_messages, moderation.CENSORED_MESSAGES_SQL),
    (moderation.build_blocklists, moderation.BLOCKLISTS_SQL),
    (moderation.build_banned_words, moderation.BANNED_WORDS_SQL),
    (moderation.render_moderation_log, moderation.MODERATION_LOG_SQL),
    (messages.valid_message_log, messages.VALID_MESSAGES_SQL),
    (messages.decode_messages, messages.DECODED_MESSAGES_SQL),
    (messages.quarantine_message_log, messages.QUARANTINED_RECORDS_SQL),
    (messages.dedupe_message_retries, messages.UNIQUE_MESSAGES_SQL),
    (messages.render_messages, messages.RENDERED_MESSAGES_SQL),
    (messages.default_timestamps, messages.FILLED_TIMESTAMPS_SQL),
    (messages.decode_utf8, messages.UTF8_TEXT_SQL),
    (messages.read_topics, messages.CHOSEN_TOPICS_SQL),
    (messages.describe_topics, messages.TOPIC_PARTITIONS_SQL),
    (messages.partition_skew, messages.PARTITION_SPREAD_SQL),
    (messages.batch_summary, messages.BATCH_POSITIONS_SQL),
    (messages.retry_copies, messages.REPEATED_VALUES_SQL),
    (cdc.unwrap_changes, cdc.UNWRAPPED_CHANGES_SQL),
    (cdc.include_tables, cdc.INCLUDED_RECORDS_SQL),
    (cdc.classify_changes, cdc.CLASSIFIED_CHANGES_SQL),
    (cdc.typed_user_changes, cdc.TYPED_USER_CHANGES_SQL),
    (cdc.typed_order_changes, cdc.TYPED_ORDER_CHANGES_SQL),
    (cdc.cdc_current_users, cdc.CURRENT_USERS_SQL),
    (cdc.cdc_current_orders, cdc.CURRENT_ORDERS_SQL),
    (cdc.find_orphans, cdc.ORPHAN_ORDERS_SQL),
    (cdc.orders_with_users, cdc.ORDERS_WITH_USERS_SQL),
    (cdc.orders_per_user, cdc.ORDERS_PER_USER_SQL),
    (cdc.order_changes_with_users, cdc.ORDER_CHANGES_WITH_USERS_SQL),
    (cdc.daily_orders_balance, cdc.DAILY_ORDERS_SQL),
    (metrics.connector_incidents, metrics.CONNECTOR_INCIDENTS_SQL),
    (cdc.seed_orders_replica, cdc.ORDERS_REPLICA_SQL),
    (streams.reconcile_orders_stream, cdc.DUMPS_DRIFT_SQL),
    (cdc.reconcile_users, cdc.USERS_DIFF_SQL),
    (cdc.reconcile_orders, cdc.ORDERS_DIFF_SQL),
    (cdc.check_constraints, cdc.CONSTRAINT_VIOLATIONS_SQL),
    (cdc.users_history, cdc.USERS_HISTORY_SQL),
    (cdc.users_as_of, cdc.USERS_AS_OF_SQL),
    (cdc.orders_history, cdc.ORDERS_HISTORY_SQL),
    (cdc.orders_as_of, cdc.ORDERS_AS_OF_SQL),
    (moderation.moderation_outcomes, moderation.MODERATION_OUTCOMES_SQL),
    (metrics.select_series, metrics.SELECTED_SERIES_SQL),
    (metrics.scale_series, metrics.SCALED_CPU_SQL),
    (metrics.last_not_null, metrics.LAST_VALUES_SQL),
    (metrics.sample_range, metrics.STEP_POINTS_SQL),
    (metrics.series_inventory, metrics.SERIES_INVENTORY_SQL),
    (metrics.throughput, metrics.HOURLY_THROUGHPUT_SQL),
    (metrics.counter_rate, metrics.COUNTER_RATES_SQL),
    (metrics.double_scraped_series, metrics.DOUBLE_SCRAPED_SQL),
    (metrics.memory_by_area, metrics.MEMORY_BY_AREA_SQL),
    (metrics.change_counts, metrics.HOURLY_CHANGE_COUNTS_SQL),
    (metrics.change_lag, metrics.CAPTURE_LAG_SQL),
    (metrics.error_counts, metrics.HOURLY_ERRORS_SQL),
    (chat.moderation_daily_stats, chat.DAILY_MODERATION_SQL),
    (chat.most_blocked_senders, chat.MOST_BLOCKED_SQL),
    (chat.blocked_pairs_report, chat.BLOCKED_PAIRS_SQL),
    (chat.banned_word_hits, chat.WORD_HITS_SQL),
    (chat.conversation_volume, chat.CONVERSATION_VOLUME_SQL),
    (chat.heavy_hitter_senders, chat.HEAVY_HITTERS_SQL),
    (chat.chat_retries, chat.RETRIED_MESSAGES_SQL),
    (streams.moderate_chat_stream, moderation.MODERATED_MESSAGES_ASOF_SQL),
    (streams.stream_block_filter, moderation.UNBLOCKED_ASOF_SQL),
    (streams.moderation_audit_stream, moderation.MODERATION_LOG_ASOF_SQL),
    (streams.blocklist_table_stream, moderation.BLOCKLISTS_SQL),
    (streams.banned_words_stream, moderation.BANNED_WORDS_SQL),
    (streams.cdc_change_stream, cdc.INCLUDED_CHANGES_SQL),
    (streams.cdc_incremental_merge, cdc.CURRENT_USERS_SQL),
    (streams.change_counts_stream, metrics.HOURLY_TABLE_COUNTS_SQL),
    (streams.ingest_message_log, messages.VALID_MESSAGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}"
                                                  for j, _ in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    tables = data_dir(scale)
    report = compare(job(spark, tables), sql, tables)
    assert report is None, report
