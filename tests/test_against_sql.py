"""Every job that has DuckDB SQL stating its result gives the same rows as that SQL."""

from __future__ import annotations

import pytest

from quoteflow.plans import (
    audit,
    clean,
    compaction,
    history_fields,
    market,
    monitoring,
    prices,
    publish,
    recovery,
    refresh,
    relational,
    topic,
)
from quoteflow.plans.streams import run_load_relational_stream, run_topic_stream_source
from tests.compare import assert_same_rows

CASES = [
    (clean.run_clean_quotes, clean.CLEAN_QUOTES_SQL),
    (clean.run_upsert_wide_store, clean.UPSERT_WIDE_STORE_SQL),
    (clean.run_wide_column_sink, clean.UPSERT_WIDE_STORE_SQL),
    (clean.run_wide_store_reconcile, clean.WIDE_STORE_RECONCILE_SQL),
    (clean.run_incremental_clean_quotes, clean.INCREMENTAL_CLEAN_QUOTES_SQL),
    (topic.run_payload_text, topic.PAYLOAD_TEXT_SQL),
    (topic.run_topic_replay, topic.PAYLOAD_TEXT_SQL),
    (topic.run_decode_json, topic.DECODE_JSON_SQL),
    (topic.run_typed_wide, topic.TYPED_WIDE_SQL),
    (topic.run_key_filter, topic.KEY_FILTER_SQL),
    (topic.run_message_field_drift, topic.MESSAGE_FIELD_DRIFT_SQL),
    (topic.run_replay_counts, topic.REPLAY_COUNTS_SQL),
    (topic.run_conflicting_duplicates, topic.CONFLICTING_DUPLICATES_SQL),
    (topic.run_late_arrivals, topic.LATE_ARRIVALS_SQL),
    (relational.run_validate_strict, relational.VALIDATE_STRICT_SQL),
    (relational.run_typed_relational, relational.LOAD_RELATIONAL_SQL),
    (relational.run_load_relational, relational.LOAD_RELATIONAL_SQL),
    (relational.run_quarantine_messages, relational.QUARANTINE_MESSAGES_SQL),
    (relational.run_relational_replay_duplicates, relational.RELATIONAL_REPLAY_DUPLICATES_SQL),
    (relational.run_jdbc_append_sink, relational.LOAD_RELATIONAL_SQL),
    (history_fields.run_date_padded, history_fields.DATE_PADDED_SQL),
    (history_fields.run_date_flexible, history_fields.DATE_FLEXIBLE_SQL),
    (history_fields.run_double_lenient, history_fields.DOUBLE_LENIENT_SQL),
    (history_fields.run_long_lenient, history_fields.LONG_LENIENT_SQL),
    (history_fields.run_double_strict, history_fields.DOUBLE_STRICT_SQL),
    (history_fields.run_change_magnitude, history_fields.CHANGE_MAGNITUDE_SQL),
    (history_fields.run_change_parts, history_fields.CHANGE_PARTS_SQL),
    (history_fields.run_encode_json, history_fields.ENCODE_JSON_SQL),
    (history_fields.run_keyed_message, history_fields.KEYED_MESSAGE_SQL),
    (refresh.run_fetch_pages, refresh.FETCH_PAGES_SQL),
    (refresh.run_paged_source, refresh.PAGED_SOURCE_SQL),
    (refresh.run_page_filter, refresh.PAGE_FILTER_SQL),
    (refresh.run_page_rows, refresh.PAGE_ROWS_SQL),
    (refresh.run_tag_symbol, refresh.TAG_SYMBOL_SQL),
    (refresh.run_page_prefix, refresh.PAGE_PREFIX_SQL),
    (refresh.run_union_pages, refresh.UNION_PAGES_SQL),
    (refresh.run_page_new_fields, refresh.PAGE_NEW_FIELDS_SQL),
    (refresh.run_union_history, refresh.UNION_HISTORY_SQL),
    (refresh.run_dedup_keep_first, refresh.DEDUP_KEEP_FIRST_SQL),
    (refresh.run_refresh_history, refresh.REFRESH_HISTORY_SQL),
    (refresh.run_fetch_failures, refresh.FETCH_FAILURES_SQL),
    (refresh.run_history_revisions, refresh.HISTORY_REVISIONS_SQL),
    (refresh.run_date_text_variants, refresh.DATE_TEXT_VARIANTS_SQL),
    (publish.run_publish_history, publish.PUBLISH_HISTORY_SQL),
    (publish.run_topic_sink, publish.PUBLISH_HISTORY_SQL),
    (run_topic_stream_source, topic.TOPIC_MESSAGES_SQL),
    (monitoring.run_symbol_freshness, monitoring.SYMBOL_FRESHNESS_SQL),
    (monitoring.run_unpublished_history, monitoring.UNPUBLISHED_HISTORY_SQL),
    (monitoring.run_symbol_history_gaps, monitoring.SYMBOL_HISTORY_GAPS_SQL),
    (market.run_market_summary, market.MARKET_SUMMARY_SQL),
    (market.run_price_bars, market.PRICE_BARS_SQL),
    (prices.run_restate_adjusted_prices, prices.RESTATE_ADJUSTED_PRICES_SQL),
    (recovery.run_recover_history, recovery.RECOVER_HISTORY_SQL),
    (audit.run_audit_quotes, audit.AUDIT_QUOTES_SQL),
    (compaction.run_compact_topic, compaction.COMPACT_TOPIC_SQL),
    (run_load_relational_stream, relational.LOAD_RELATIONAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_small_tables(spark, small_tables, small_duck, job, sql):
    assert_same_rows(job(spark, small_tables), small_duck, sql)


ODD = [c for c in CASES if c[0] in {
    clean.run_clean_quotes,
    clean.run_upsert_wide_store,
    clean.run_wide_store_reconcile,
    relational.run_validate_strict,
    relational.run_load_relational,
    topic.run_decode_json,
    topic.run_late_arrivals,
    topic.run_replay_counts,
    refresh.run_refresh_history,
    refresh.run_fetch_failures,
    refresh.run_union_pages,
    refresh.run_paged_source,
    refresh.run_history_revisions,
    monitoring.run_symbol_freshness,
    monitoring.run_unpublished_history,
    monitoring.run_symbol_history_gaps,
    market.run_market_summary,
    market.run_price_bars,
    prices.run_restate_adjusted_prices,
    recovery.run_recover_history,
    audit.run_audit_quotes,
    compaction.run_compact_topic,
}]


@pytest.mark.parametrize("job,sql", ODD, ids=[c[0].__name__.removeprefix("run_") for c in ODD])
def test_odd_tables(spark, odd_tables, odd_duck, job, sql):
    """Tables with nulls, repeated rows and repeated keys."""
    assert_same_rows(job(spark, odd_tables), odd_duck, sql)


MEDIUM = [c for c in CASES if c[0] in {
    clean.run_clean_quotes,
    relational.run_load_relational,
    refresh.run_refresh_history,
}]


@pytest.mark.parametrize("job,sql", MEDIUM, ids=[c[0].__name__.removeprefix("run_") for c in MEDIUM])
def test_medium_tables(spark, data_root, job, sql):
    from tests.compare import duck_connection

    tables = f"{data_root}/sf0.01"
    assert_same_rows(job(spark, tables), duck_connection(tables), sql)
