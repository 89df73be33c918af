"""Structured Streaming jobs.

Every job is a function that builds a streaming DataFrame with the same
operators the batch reports use, and starts it against a sink with a
checkpoint folder.  Sources are any streaming DataFrame with the topic
columns (a Kafka subscription in production) or a landing folder of CSV
files.  ``interval=None`` runs what is available and stops, which is how
tests and backfills drive them.
"""
