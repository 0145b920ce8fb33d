"""Structured Streaming versions of the subject split and the running reports.

The log arrives as Parquet files in a landing folder. Row-level jobs (subject
split, customer enrichment, late-row flags, quarantine, de-duplication) write
through the exactly-once file sink, partitioned by ``bdp_day``. Running
aggregates keep their state in Spark's state store and are merged into
day- or bucket-partitioned tables by an idempotent upsert in ``foreachBatch``.
Every query has its own checkpoint folder, so a restart resumes without losing
or doubling rows.
"""
