"""DuckDB SQL stating what the landed-file reports return."""

from pigeon.plans.sql_common import VALID_TS

_REASON = f"""CASE WHEN sender IS NULL THEN 'null_sender'
       WHEN recipient IS NULL THEN 'null_recipient'
       WHEN NOT coalesce({VALID_TS}, false) THEN 'bad_timestamp' END"""

BAD_ROW_QUARANTINE = f"""SELECT source_file, landed_at, record_no, sender, recipient, timestamp, reason, count(*) AS copies
FROM (SELECT *, {_REASON} AS reason FROM sms_raw) WHERE reason IS NOT NULL GROUP BY ALL"""

FILE_INGEST_SUMMARY = f"""WITH t AS (SELECT *, {_REASON} AS reason, TRY_CAST(timestamp AS BIGINT) AS secs FROM sms_raw),
a AS (
  SELECT source_file, landed_at, count(*) AS listed_rows, count(DISTINCT record_no) AS records,
         count(DISTINCT CASE WHEN reason IS NOT NULL THEN record_no END) AS bad_records,
         min(CASE WHEN reason IS NULL THEN secs END) AS f, max(CASE WHEN reason IS NULL THEN secs END) AS l
  FROM t GROUP BY ALL
)
SELECT source_file, landed_at, listed_rows, records, bad_records, to_timestamp(f) AS first_sms,
       to_timestamp(l) AS last_sms,
       CAST(floor((epoch_us(landed_at) - l * 1000000) / 1000000.0) AS BIGINT) AS landing_delay_seconds
FROM a"""

CONTENT_QUALITY_BY_FILE = """SELECT source_file, landed_at,
  count_if(contains(content, '�')) AS replacement_chars,
  count_if(regexp_matches(content, '&(?:[A-Za-z]+|#[0-9]+);')) AS html_entities,
  count_if(regexp_matches(content, '[\\r\\n]')) AS line_breaks,
  count_if(NOT regexp_matches(content, '[\\p{L}\\p{M}\\p{N}]')) AS no_words,
  count_if(length(content) > 160) AS over_160,
  count_if(content IS NULL) AS null_content
FROM sms_raw GROUP BY ALL"""

DUPLICATE_DELIVERIES = """SELECT source_file, count(DISTINCT landed_at) AS deliveries, count(*) AS listed_rows,
       count(DISTINCT (landed_at, record_no)) AS records, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at
FROM sms_raw GROUP BY source_file
HAVING count(DISTINCT landed_at) > 1 OR count(*) > count(DISTINCT (landed_at, record_no))"""

MESSAGE_DEDUP = """SELECT source_file, record_no, landed_at, content, country, recipient, sender, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, record_no ORDER BY landed_at) AS rn FROM sms_raw)
WHERE rn = 1"""

LATE_ARRIVALS = f"""WITH r AS (
  SELECT DISTINCT source_file, landed_at, record_no, TRY_CAST(timestamp AS BIGINT) AS secs
  FROM sms_raw WHERE sender IS NOT NULL AND recipient IS NOT NULL AND {VALID_TS}
),
s AS (
  SELECT *, max(secs) OVER (ORDER BY landed_at, source_file, record_no
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM r
)
SELECT source_file, landed_at, record_no, to_timestamp(secs) AS sms_timestamp, to_timestamp(seen) AS max_seen,
       seen - secs AS behind_seconds
FROM s WHERE seen - secs > 600"""

PRODUCER_DELIVERY_AUDIT = f"""WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, record_no ORDER BY landed_at) AS rn FROM sms_raw
),
l AS (
  SELECT source_file, count(*) AS landed,
         count(*) FILTER (WHERE (sender IS NOT NULL AND recipient IS NOT NULL AND {VALID_TS}) IS NOT TRUE) AS bad
  FROM r WHERE rn = 1 GROUP BY source_file
),
m AS (SELECT source_file, min(producer) AS producer, max(records) AS stated, true AS listed
      FROM file_manifest GROUP BY source_file)
SELECT producer, count(listed) AS files_listed, count(*) FILTER (WHERE listed AND landed IS NULL) AS files_missing,
       count(*) FILTER (WHERE listed IS NULL) AS files_unlisted, coalesce(sum(landed), 0)::BIGINT AS records_landed,
       coalesce(sum(greatest(stated - coalesce(landed, 0), 0)) FILTER (WHERE stated IS NOT NULL), 0)::BIGINT AS records_missing,
       coalesce(sum(bad), 0)::BIGINT AS bad_records
FROM m FULL JOIN l ON m.source_file IS NOT DISTINCT FROM l.source_file GROUP BY producer"""
