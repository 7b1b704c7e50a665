"""shoptrail: clickstream activity ETL for many online shops, built on Spark DataFrames.

The tracker's event log names products differently per shop ("payload dialects").
shoptrail routes every event to its shop's dialect with a rule table, reads product
codes and names from the JSON payload, converts times to a local zone, expands
multi-product events into line items, resolves identity, enriches from the product
catalogue and deduplicates into one activity table, which it can write to a database,
Parquet or CSV.

Sub-packages:

* ``functions``  column expressions (JSON fields, list tokenising, time, text)
* ``operators``  DataFrame -> DataFrame steps (routing, explode, identity, joins, dedupe)
* ``sources``    readers and writers (Parquet log, JDBC catalogue, sinks)
* ``plans``      whole queries: line items, activity, reports, loads, the batch job
* ``streaming``  Structured Streaming versions of line items and activity
"""

__version__ = "0.1.0"
