"""Shared pieces of the DuckDB SQL that states what the reports return.

The SQL is a test oracle: it restates each report's rules independently of
the Spark code, over the same tables registered as views.
"""


def digits(x: str) -> str:
    """SQL: the decimal digits of x (any script, Basic Multilingual Plane)."""
    return f"regexp_replace({x}, '[\\P{{Nd}}\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')"


def lower_full(x: str) -> str:
    """SQL: lower-casing by Unicode full case mapping for the cases where
    DuckDB's simple mapping differs (dotted capital I, word-final sigma)."""
    return (
        f"lower(regexp_replace(replace({x}, 'İ', 'i̇'), "
        "'(\\p{L}\\p{M}*)Σ([^\\p{L}\\p{M}]|$)', '\\1ς\\2', 'g'))"
    )


WORD_RE = "'[\\p{L}\\p{M}\\p{N}]+(?:''[\\p{L}\\p{M}\\p{N}]+)*'"

VALID_TS = (
    "regexp_full_match(timestamp, '[+-]?[0-9]+') "
    "AND TRY_CAST(timestamp AS BIGINT) BETWEEN -62135596800 AND 253402300799"
)
GOOD = f"sender IS NOT NULL AND recipient IS NOT NULL AND {VALID_TS}"

SPAM = f"""spam AS (
  SELECT DISTINCT {digits('spamPhoneNo')} AS spam_norm FROM spam_numbers
  WHERE {digits('spamPhoneNo')} <> ''
)"""

LISTINGS = f"""listings AS (
  SELECT {digits('spamPhoneNo')} AS listed_norm, listed_at FROM spam_listings
  WHERE {digits('spamPhoneNo')} <> ''
)"""

LOOKUP = """lookup AS (
  SELECT country, b.name AS name, b.latitude AS latitude, b.longitude AS longitude, lookup_rows FROM (
    SELECT country,
           arg_min({'name': name, 'latitude': latitude, 'longitude': longitude},
                   (name, latitude IS NULL, latitude, longitude IS NULL, longitude)) AS b,
           count(*) AS lookup_rows
    FROM countries GROUP BY country)
)"""


def _normalised(source: str) -> str:
    return f"""SELECT s.*, {digits('sender')} AS sender_norm, {digits('recipient')} AS recipient_norm,
         TRY_CAST(timestamp AS BIGINT) AS secs
  FROM {source} s WHERE {GOOD}"""


# Valid landed rows, repeats included, with the spam flag.
ROWS = f"""WITH {SPAM},
good AS ({_normalised('sms_raw')}),
r AS (
  SELECT g.*, sp.spam_norm IS NOT NULL AS is_spam,
         g.secs - (((g.secs % 300) + 300) % 300) AS bucket_s
  FROM good g LEFT JOIN spam sp ON g.sender_norm = sp.spam_norm
)"""

# Deduplicated valid messages (first delivery of each record), spam-flagged.
MESSAGES = f"""WITH {SPAM},
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file, record_no ORDER BY landed_at) AS rn
    FROM sms_raw) WHERE rn = 1
),
good AS ({_normalised('firsts')}),
m AS (
  SELECT g.*, sp.spam_norm IS NOT NULL AS is_spam,
         g.secs - (((g.secs % 300) + 300) % 300) AS bucket_s
  FROM good g LEFT JOIN spam sp ON g.sender_norm = sp.spam_norm
)"""

WORDS = f"""occ AS (
  SELECT unnest(regexp_extract_all({lower_full('content')}, {WORD_RE})) AS word,
         is_spam AS spam, bucket_s
  FROM r WHERE content IS NOT NULL
),
wc AS (
  SELECT word, spam, bucket_s, count(*) AS frequency FROM occ GROUP BY ALL
)"""
