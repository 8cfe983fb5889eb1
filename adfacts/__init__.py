"""Consolidated paid-media facts on Spark.

Reads the daily advertising reports of four platforms, conforms them to one
schema with tolerant casts, attaches LinkedIn creatives, and publishes one
day-partitioned table of impressions, clicks, spend and conversions through
daily loads, reprocessing of named days and full rebuilds. Around that core
sit audits of the raw data, analytics over the published table, and
streaming ingestion.
"""

__version__ = "0.1.0"
