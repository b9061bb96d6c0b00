"""Chip test yield analytics on Apache Spark.

Raw test events are validated, rejected rows are quarantined, valid rows are
enriched and stored as partitioned Parquet, and a family of yield, quality and
measurement reports runs over the curated rows, in batch and as streams.
Every step is a DataFrame function, so the same code runs on a laptop and on
a large cluster.

Subpackages: functions (column builders), operators (validation,
enrichment, quantiles, partitioning), sources (readers, parsers, sinks),
plans (reports, curation, summary table, daily run, estimates, jobs) and
streaming (continuous curation, aggregates, alerts, dedup).
"""
