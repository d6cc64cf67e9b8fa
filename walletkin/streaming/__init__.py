"""Structured Streaming jobs that incrementally update stored tables.

Arbitrarily late data must be counted, so no job sets a watermark. Without one, Spark's state store
could never evict state. The jobs persist their state in tables instead, partitioned by day where
possible, so that each micro-batch reads only the affected partitions.
"""
