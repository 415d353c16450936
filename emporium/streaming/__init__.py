"""Structured Streaming jobs: incremental versions of the order fact, daily
revenue, traffic counters, the funnel, sessionization and event ingest."""
