"""keyledger: keyed, audited upsert pipelines on Spark.

Raw JSON change events are parsed strictly, given a time slot and a
content-derived identity, reduced to the latest value per identity, merged
into a current table with change detection and versioning, and recorded in an
append-only history with a revision log.  The same DataFrame operators serve
batch jobs and Structured Streaming.
"""

__all__ = ["schemas", "session"]
