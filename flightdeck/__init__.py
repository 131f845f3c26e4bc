"""Flight operations analytics on Spark.

Batch reports, dashboard queries, live stream KPIs and delay models over
flight on-time records, written as DataFrame, Structured Streaming and
MLlib jobs.
"""

__version__ = "0.1.0"
