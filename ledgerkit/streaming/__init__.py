"""Structured Streaming versions of the warehouse's batch jobs.

Chain data can be reloaded or arrive days late and must never be dropped, so the feeds use no
watermark. State is stored in partitioned tables, and each micro-batch reads only the partitions it
affects. Every feed is idempotent: replaying a batch produces the same table.
"""
