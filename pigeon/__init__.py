"""pigeon: Spark jobs for text-message (SMS) records.

The package turns landed message files and message topics into an enriched,
flat message table and into word-count time series, and answers the
operational questions around them (volume, spam, senders, data quality).

Layout
------
functions/  Column -> Column building blocks (phone digits, send time, words).
sources/    Readers for the tables, landed CSV folders and message topics.
sinks/      Writers for CSV folders, partitioned tables and topics.
payloads/   The protobuf wire format and the per-record CSV envelopes.
operators/  DataFrame -> DataFrame steps (validation, enrichment, counting,
            graph algorithms, sketches, the spam classifier).
plans/      Ready-made queries: each takes (spark, folder) and returns a
            DataFrame over the tables stored in that folder.
streaming/  Structured Streaming jobs that share the batch operators.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
