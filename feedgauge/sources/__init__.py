"""Data sources and sinks: logs, result tables, files and the outbox."""
