"""Decode, enrich and analyse the event streams of a balance-assessment app on Spark.

Every operator is a DataFrame-to-DataFrame function built from Spark built-ins, so the same
code serves batch tables and Structured Streaming. Importing the package starts nothing.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
