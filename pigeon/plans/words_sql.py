"""DuckDB SQL stating what the word reports return (see sql_common)."""

from pigeon.plans.sql_common import LISTINGS, MESSAGES, ROWS, WORD_RE, WORDS, lower_full

BATCH_WORD_COUNT = f"""{ROWS}, {WORDS}
SELECT word, spam, to_timestamp(bucket_s) AS sms_timestamp, CAST(frequency AS INTEGER) AS frequency FROM wc"""

HOURLY_WORD_TREND = f"""{ROWS}, {WORDS}
SELECT word, spam, to_timestamp(bucket_s - (((bucket_s % 3600) + 3600) % 3600)) AS hour_start,
       sum(frequency) AS frequency
FROM wc GROUP BY ALL"""

TOP_WORDS_PER_BUCKET = f"""{ROWS}, {WORDS}
SELECT spam, to_timestamp(bucket_s) AS sms_timestamp, word_rank, word, CAST(frequency AS INTEGER) AS frequency
FROM (SELECT *, row_number() OVER (PARTITION BY spam, bucket_s ORDER BY frequency DESC, word) AS word_rank FROM wc)
WHERE word_rank <= 10"""

TOP_SPAM_WORDS = f"""{ROWS}, {WORDS},
t AS (SELECT spam, word, sum(frequency) AS total FROM wc GROUP BY ALL)
SELECT spam, word_rank, word, total, total / sum(total) OVER (PARTITION BY spam) AS share
FROM (SELECT *, row_number() OVER (PARTITION BY spam ORDER BY total DESC, word) AS word_rank FROM t)
QUALIFY word_rank <= 20"""

WORD_SPAM_LOG_ODDS = f"""{ROWS}, {WORDS},
t AS (
  SELECT word, sum(CASE WHEN spam THEN frequency ELSE 0 END) AS spam_count,
         sum(CASE WHEN NOT spam THEN frequency ELSE 0 END) AS ham_count
  FROM wc GROUP BY word
),
g AS (SELECT sum(spam_count) AS S, sum(ham_count) AS H, count(*) AS V FROM t)
SELECT word, spam_count, ham_count,
       ln((spam_count + 1) / (S + V)) - ln((ham_count + 1) / (H + V)) AS log_odds
FROM t, g WHERE spam_count + ham_count >= 5"""

WORD_BURST_DETECTION = f"""{ROWS}, {WORDS},
c AS (
  SELECT word, bucket_s, sum(frequency) AS frequency,
         sum(CASE WHEN spam THEN frequency ELSE 0 END) AS spam_part
  FROM wc GROUP BY word, bucket_s
),
b AS (SELECT count(DISTINCT bucket_s) AS B FROM wc),
m AS (SELECT c.*, sum(frequency) OVER (PARTITION BY word) / b.B AS mean FROM c, b)
SELECT word, to_timestamp(bucket_s) AS sms_timestamp, frequency, frequency / mean AS ratio,
       spam_part / frequency AS spam_share
FROM m WHERE frequency >= 20 AND frequency >= 5 * mean"""

WORD_FIRST_SEEN = f"""{ROWS}, {WORDS}
SELECT word, to_timestamp(min(bucket_s)) AS first_bucket, to_timestamp(max(bucket_s)) AS last_bucket,
       count(DISTINCT bucket_s) AS buckets, sum(frequency) AS frequency,
       sum(CASE WHEN spam THEN frequency ELSE 0 END) AS spam_frequency
FROM wc GROUP BY word"""

WORD_COUNT_RELISTING = f"""{ROWS}, {LISTINGS},
new AS (
  SELECT listed_norm FROM listings GROUP BY ALL
  HAVING min(listed_at) > TIMESTAMPTZ '2026-05-15 00:00:00+00'
)
SELECT word, to_timestamp(bucket_s) AS sms_timestamp, count(*) AS moved
FROM (SELECT unnest(regexp_extract_all({lower_full('content')}, {WORD_RE})) AS word, bucket_s
      FROM r SEMI JOIN new ON sender_norm = listed_norm WHERE content IS NOT NULL)
GROUP BY ALL"""


# Every set of up to three words is counted in every message, then rated.
SPAM_FILTER_RULES = f"""{MESSAGES},
held AS (
  SELECT row_number() OVER () AS id, is_spam,
         list_distinct(coalesce(regexp_extract_all({lower_full('content')}, {WORD_RE}), [])) AS words
  FROM m
),
total AS (SELECT count_if(is_spam) AS spam FROM held),
one AS (SELECT id, is_spam, unnest(words) AS w FROM held),
usual AS (SELECT w FROM one, total GROUP BY w, spam HAVING count_if(is_spam) >= 0.01 * spam),
word AS (SELECT * FROM one SEMI JOIN usual USING (w)),
sets AS (
  SELECT [w] AS words, is_spam FROM word
  UNION ALL SELECT [a.w, b.w], a.is_spam FROM word a JOIN word b ON a.id = b.id AND a.w < b.w
  UNION ALL SELECT [a.w, b.w, c.w], a.is_spam FROM word a JOIN word b ON a.id = b.id AND a.w < b.w
            JOIN word c ON b.id = c.id AND b.w < c.w
),
rated AS (
  SELECT words, count(*) AS messages, count_if(is_spam) AS spam_messages,
         count_if(is_spam) / any_value(spam) AS spam_share, count_if(is_spam) / count(*) AS precision
  FROM sets, total GROUP BY words
),
telling AS (SELECT * FROM rated WHERE spam_share >= 0.01 AND precision >= 0.75)
SELECT array_to_string(words, ' ') AS words, messages, spam_messages, spam_share, precision FROM telling g
WHERE NOT EXISTS (SELECT 1 FROM telling s WHERE len(s.words) < len(g.words) AND list_has_all(g.words, s.words))"""
