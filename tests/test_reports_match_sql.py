"""Every report with a SQL statement of its rules returns exactly that SQL's rows.

The SQL runs in DuckDB over the same stored tables; it restates the rules
independently of the Spark code.  Both the small scale and the copy with
nulls, repeated rows and repeated keys are checked.
"""

from __future__ import annotations

import pytest

from pigeon.plans import (
    landed,
    landed_sql,
    lookups,
    lookups_sql,
    messages,
    messages_sql,
    senders,
    senders_sql,
    staff,
    topics,
    words,
    words_sql,
)
from tests.conftest import duck, normalised, rows_of

CASES = [
    (words.batch_word_count, words_sql.BATCH_WORD_COUNT),
    (words.hourly_word_trend, words_sql.HOURLY_WORD_TREND),
    (words.top_words_per_bucket, words_sql.TOP_WORDS_PER_BUCKET),
    (words.top_spam_words, words_sql.TOP_SPAM_WORDS),
    (words.word_spam_log_odds, words_sql.WORD_SPAM_LOG_ODDS),
    (words.word_burst_detection, words_sql.WORD_BURST_DETECTION),
    (words.word_first_seen, words_sql.WORD_FIRST_SEEN),
    (words.word_count_relisting, words_sql.WORD_COUNT_RELISTING),
    (words.spam_filter_rules, words_sql.SPAM_FILTER_RULES),
    (messages.messages_per_bucket, messages_sql.MESSAGES_PER_BUCKET),
    (messages.country_flows, messages_sql.COUNTRY_FLOWS),
    (messages.spam_share_by_country, messages_sql.SPAM_SHARE_BY_COUNTRY),
    (messages.country_map_points, messages_sql.COUNTRY_MAP_POINTS),
    (messages.busiest_bucket_per_country, messages_sql.BUSIEST_BUCKET_PER_COUNTRY),
    (messages.content_length_stats, messages_sql.CONTENT_LENGTH_STATS),
    (messages.unmatched_country_codes, messages_sql.UNMATCHED_COUNTRY_CODES),
    (messages.repeated_content_campaigns, messages_sql.REPEATED_CONTENT_CAMPAIGNS),
    (messages.spam_flag_at_send_time, messages_sql.SPAM_FLAG_AT_SEND_TIME),
    (senders.sender_activity, senders_sql.SENDER_ACTIVITY),
    (senders.top_senders_per_country, senders_sql.TOP_SENDERS_PER_COUNTRY),
    (senders.bulk_sender_buckets, senders_sql.BULK_SENDER_BUCKETS),
    (senders.sender_recipient_pairs, senders_sql.SENDER_RECIPIENT_PAIRS),
    (senders.reply_pairs, senders_sql.REPLY_PAIRS),
    (senders.recipient_spam_exposure, senders_sql.RECIPIENT_SPAM_EXPOSURE),
    (senders.spam_list_coverage, senders_sql.SPAM_LIST_COVERAGE),
    (senders.spam_match_rule_diff, senders_sql.SPAM_MATCH_RULE_DIFF),
    (senders.phone_spelling_variants, senders_sql.PHONE_SPELLING_VARIANTS),
    (senders.phone_number_quality, senders_sql.PHONE_NUMBER_QUALITY),
    (senders.impossible_travel, senders_sql.IMPOSSIBLE_TRAVEL),
    (landed.bad_row_quarantine, landed_sql.BAD_ROW_QUARANTINE),
    (landed.file_ingest_summary, landed_sql.FILE_INGEST_SUMMARY),
    (landed.content_quality_by_file, landed_sql.CONTENT_QUALITY_BY_FILE),
    (landed.duplicate_deliveries, landed_sql.DUPLICATE_DELIVERIES),
    (landed.message_dedup, landed_sql.MESSAGE_DEDUP),
    (landed.late_arrivals, landed_sql.LATE_ARRIVALS),
    (landed.producer_delivery_audit, landed_sql.PRODUCER_DELIVERY_AUDIT),
    (lookups.spam_list_load, lookups_sql.SPAM_LIST_LOAD),
    (lookups.country_lookup_load, lookups_sql.COUNTRY_LOOKUP_LOAD),
    (staff.salary_threshold_filter, lookups_sql.SALARY_THRESHOLD_FILTER),
    (staff.salary_avg_max, lookups_sql.SALARY_AVG_MAX),
    (staff.employees_departments_left_join, lookups_sql.EMPLOYEES_DEPARTMENTS_LEFT_JOIN),
    (staff.department_salary_summary, lookups_sql.DEPARTMENT_SALARY_SUMMARY),
    (staff.employees_without_department, lookups_sql.EMPLOYEES_WITHOUT_DEPARTMENT),
    (topics.topic_partition_summary, lookups_sql.TOPIC_PARTITION_SUMMARY),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_report_matches_sql(spark, small_dir, odd_dir, which, query, sql):
    folder = small_dir if which == "small" else odd_dir
    got = rows_of(query(spark, folder))
    want = normalised(duck(folder, sql))
    assert got == want
