"""DuckDB SQL stating what the sender and contact reports return."""

from pigeon.plans.sql_common import LOOKUP, MESSAGES, digits

SENDER_ACTIVITY = f"""{MESSAGES}
SELECT sender_norm, count(*) AS messages,
       count(DISTINCT CASE WHEN recipient_norm <> '' THEN recipient_norm END) AS recipients,
       to_timestamp(min(secs)) AS first_sms, to_timestamp(max(secs)) AS last_sms,
       count(DISTINCT country) AS countries, bool_or(is_spam) AS is_spam
FROM m WHERE sender_norm <> '' GROUP BY sender_norm"""

TOP_SENDERS_PER_COUNTRY = f"""{MESSAGES},
per AS (SELECT country, sender_norm, count(*) AS messages FROM m
        WHERE country IS NOT NULL AND sender_norm <> '' GROUP BY ALL)
SELECT country, CAST(sender_rank AS INTEGER) AS sender_rank, sender_norm, messages FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY messages DESC, sender_norm) AS sender_rank FROM per)
WHERE sender_rank <= 5"""

BULK_SENDER_BUCKETS = f"""{MESSAGES}
SELECT sender_norm, to_timestamp(bucket_s) AS bucket, count(*) AS messages,
       count(DISTINCT CASE WHEN recipient_norm <> '' THEN recipient_norm END) AS recipients,
       bool_or(is_spam) AS is_spam
FROM m WHERE sender_norm <> '' GROUP BY sender_norm, bucket_s HAVING count(*) >= 20"""

SENDER_RECIPIENT_PAIRS = f"""{MESSAGES}
SELECT sender_norm, recipient_norm, count(*) AS messages,
       to_timestamp(min(secs)) AS first_sms, to_timestamp(max(secs)) AS last_sms
FROM m WHERE sender_norm <> '' AND recipient_norm <> '' GROUP BY ALL"""

REPLY_PAIRS = f"""{MESSAGES},
p AS (SELECT sender_norm AS s, recipient_norm AS r, count(*) AS n FROM m
      WHERE sender_norm <> '' AND recipient_norm <> '' GROUP BY ALL)
SELECT a.s AS number_a, a.r AS number_b, a.n AS a_to_b, b.n AS b_to_a
FROM p a JOIN p b ON a.s = b.r AND a.r = b.s WHERE a.s < a.r"""

RECIPIENT_SPAM_EXPOSURE = f"""{MESSAGES}
SELECT recipient_norm, count_if(is_spam) AS spam_messages,
       count(DISTINCT CASE WHEN is_spam THEN sender_norm END) AS spam_senders,
       count(*) AS all_messages, to_timestamp(min(CASE WHEN is_spam THEN secs END)) AS first_spam
FROM m WHERE recipient_norm <> '' GROUP BY recipient_norm HAVING count_if(is_spam) > 0"""

SPAM_LIST_COVERAGE = f"""{MESSAGES}
SELECT spam.spam_norm, count(m.sender_norm) AS messages,
       count(DISTINCT CASE WHEN m.recipient_norm <> '' THEN m.recipient_norm END) AS recipients,
       to_timestamp(min(m.secs)) AS first_sms, to_timestamp(max(m.secs)) AS last_sms
FROM spam LEFT JOIN m ON m.sender_norm = spam.spam_norm GROUP BY spam.spam_norm"""

SPAM_MATCH_RULE_DIFF = f"""{MESSAGES}
SELECT sender IN (SELECT spamPhoneNo FROM spam_numbers) AS raw_match, is_spam AS digits_match,
       count(*) AS messages, count(DISTINCT sender) AS senders
FROM m GROUP BY ALL"""

_VALUES = """v AS (
  SELECT 'sender' AS role, sender AS value FROM sms_raw
  UNION ALL SELECT 'recipient', recipient FROM sms_raw
)"""

PHONE_SPELLING_VARIANTS = f"""WITH {_VALUES},
d AS (SELECT value, {digits('value')} AS number_norm FROM v WHERE value IS NOT NULL)
SELECT number_norm, count(DISTINCT value) AS spellings, count(*) AS occurrences
FROM d WHERE number_norm <> '' GROUP BY number_norm HAVING count(DISTINCT value) >= 2"""

PHONE_NUMBER_QUALITY = f"""WITH {_VALUES}
SELECT role, CASE
    WHEN value IS NULL THEN 'null'
    WHEN NOT regexp_matches(value, '\\p{{Nd}}') THEN 'no_digits'
    WHEN regexp_matches(regexp_replace(value, '[0-9]', '', 'g'), '\\p{{Nd}}') THEN 'non_ascii_digits'
    WHEN regexp_matches(value, '[^0-9+\\- ()]') THEN 'other_characters'
    ELSE 'ok' END AS issue,
  count(*) AS value_count
FROM v GROUP BY ALL"""

IMPOSSIBLE_TRAVEL = f"""{MESSAGES}, {LOOKUP},
seen AS (
  SELECT DISTINCT sender_norm, secs, country, latitude, longitude FROM m JOIN lookup USING (country)
  WHERE sender_norm <> '' AND latitude IS NOT NULL AND longitude IS NOT NULL
),
pairs AS (
  SELECT *, lag(secs) OVER w AS from_secs, lag(country) OVER w AS from_country,
         lag(latitude) OVER w AS from_lat, lag(longitude) OVER w AS from_lon
  FROM seen WINDOW w AS (PARTITION BY sender_norm ORDER BY secs, country)
),
far AS (
  SELECT *, 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(latitude - from_lat) / 2), 2) + cos(radians(latitude))
         * cos(radians(from_lat)) * pow(sin(radians(longitude - from_lon) / 2), 2)))) AS distance_km
  FROM pairs WHERE from_secs IS NOT NULL
)
SELECT sender_norm, to_timestamp(from_secs) AS from_timestamp, from_country,
       to_timestamp(secs) AS to_timestamp, country AS to_country, distance_km
FROM far WHERE distance_km > 500 AND distance_km > 1000 * (secs - from_secs) / 3600"""
