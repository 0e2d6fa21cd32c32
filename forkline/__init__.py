"""forkline: an incremental warehouse for a food-delivery order system, built on Spark.

The library loads relational snapshots, outbox events and document change feeds into staging,
builds a star schema with versioned dimensions and point-in-time joins, and maintains a daily
restaurant settlement report in exact decimal arithmetic, in batch or with Structured Streaming.
"""

__all__ = ["session", "schemas"]
