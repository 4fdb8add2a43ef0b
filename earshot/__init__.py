"""Listening-history analytics on Spark.

Validates streaming-history uploads, imports them into a play store without
duplicates (in batch or as a stream) and computes totals, rankings, calendar
rollups, time-of-day profiles, multi-year trends, year-in-review records and
dashboard reports for every listener in one job.
"""

__version__ = "0.1.0"
