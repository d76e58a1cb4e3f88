"""Structured Streaming jobs that incrementally update lake tables.

Most of them accept arbitrarily late readings, so no watermark could ever expire their state. They
keep state in day-partitioned tables instead of the state store, and each micro-batch rewrites only
the affected partitions.
"""
