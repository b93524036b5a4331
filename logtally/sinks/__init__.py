"""Sinks: text records, idempotent counter tables and per-batch callbacks."""
