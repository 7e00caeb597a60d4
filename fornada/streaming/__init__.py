"""Incremental table updates from incoming files with Structured Streaming.

Sales can arrive months late and must not be dropped, so no watermark could safely evict data from
Spark's state store. These queries are therefore stateless: each micro-batch is reduced to partial
aggregates, which are appended to the published table and merged on read. A batch never updates
existing rows, and shuffles only those that match its keys. Each batch uses the same skew-safe
plans as the full load.
"""
