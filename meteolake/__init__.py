"""meteolake: a weather-observation lake on Spark.

Raw JSON observations arrive on a message topic, from HTTP polls and as landed
documents.  The library parses and flattens them in batch or with Structured
Streaming, gates batches on null and range rules, keeps history as partitioned
Parquet (Silver), deduplicates it into hourly and daily statistics (Gold) and
serves reports, audits and climate analytics over it.  Every step is a
DataFrame function built from Spark built-ins so Catalyst plans it.
"""

__version__ = "0.1.0"
