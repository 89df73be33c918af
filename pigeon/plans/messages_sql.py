"""DuckDB SQL stating what the message volume reports return."""

from pigeon.plans.sql_common import LISTINGS, LOOKUP, MESSAGES, ROWS, WORD_RE, lower_full

MESSAGES_PER_BUCKET = f"""{MESSAGES}
SELECT to_timestamp(bucket_s) AS bucket, is_spam, count(*) AS messages, count(DISTINCT sender_norm) AS senders
FROM m GROUP BY ALL"""

SPAM_SHARE_BY_COUNTRY = f"""{MESSAGES}, {LOOKUP},
per AS (SELECT country, count(*) AS messages, count_if(is_spam) AS spam_messages FROM m GROUP BY country)
SELECT per.country, lookup.name AS country_name, messages, spam_messages, spam_messages / messages AS spam_share
FROM per LEFT JOIN lookup ON per.country = lookup.country"""

COUNTRY_MAP_POINTS = f"""{MESSAGES}, {LOOKUP},
per AS (SELECT country, count(*) AS messages, count_if(is_spam) AS spam_messages FROM m GROUP BY country)
SELECT per.country, name, latitude, longitude, messages, spam_messages
FROM per JOIN lookup ON per.country = lookup.country
WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

BUSIEST_BUCKET_PER_COUNTRY = f"""{MESSAGES},
per AS (SELECT country, bucket_s, count(*) AS messages FROM m GROUP BY ALL)
SELECT country, to_timestamp(bucket_s) AS bucket, messages, total_messages FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY messages DESC, bucket_s) AS rk,
         sum(messages) OVER (PARTITION BY country) AS total_messages
  FROM per) WHERE rk = 1"""

CONTENT_LENGTH_STATS = f"""{MESSAGES}
SELECT is_spam, count(*) AS messages, avg(length(content)) AS avg_length,
       CAST(min(length(content)) AS INTEGER) AS min_length, CAST(max(length(content)) AS INTEGER) AS max_length,
       sum(coalesce(len(regexp_extract_all({lower_full('content')}, {WORD_RE})), 0)) AS words
FROM m GROUP BY is_spam"""

UNMATCHED_COUNTRY_CODES = f"""{ROWS}
SELECT country, count(*) AS messages, count(DISTINCT CASE WHEN sender_norm <> '' THEN sender_norm END) AS senders
FROM r WHERE country IS NULL OR country NOT IN (SELECT country FROM countries)
GROUP BY country"""

REPEATED_CONTENT_CAMPAIGNS = f"""{MESSAGES},
f AS (
  SELECT *, regexp_replace(regexp_replace({lower_full('content')}, '[\\t\\n\\x0B\\f\\r \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ' ', 'g'), '^ | $', '', 'g') AS text_form
  FROM m WHERE content IS NOT NULL
)
SELECT text_form, count(DISTINCT CASE WHEN sender_norm <> '' THEN sender_norm END) AS senders,
       count(*) AS messages,
       count(DISTINCT CASE WHEN sender_norm <> '' AND is_spam THEN sender_norm END) AS listed_senders,
       to_timestamp(min(secs)) AS first_sms
FROM f WHERE text_form <> '' GROUP BY text_form
HAVING count(DISTINCT CASE WHEN sender_norm <> '' THEN sender_norm END) >= 3"""

SPAM_FLAG_AT_SEND_TIME = f"""{MESSAGES}, {LISTINGS}
SELECT source_file, record_no, sender_norm, to_timestamp(secs) AS sms_timestamp,
       max(listed_at) AS listed_at, max(listed_at) IS NOT NULL AS is_spam
FROM m LEFT JOIN listings ON listed_norm = sender_norm AND listed_at <= to_timestamp(secs)
GROUP BY source_file, record_no, sender_norm, secs"""


COUNTRY_FLOWS = f"""{MESSAGES},
k AS (
  SELECT sender_norm, recipient_norm, is_spam,
         CASE WHEN country IN (SELECT country FROM countries) THEN country END AS known
  FROM m
),
homes AS (
  SELECT sender_norm AS number, known AS to_country
  FROM k WHERE sender_norm <> '' AND known IS NOT NULL GROUP BY sender_norm, known
  QUALIFY row_number() OVER (PARTITION BY sender_norm ORDER BY count(*) DESC, known) = 1
)
SELECT known AS from_country, to_country, count(*) AS messages, count_if(is_spam) AS spam_messages
FROM k LEFT JOIN homes ON recipient_norm = number GROUP BY ALL"""
