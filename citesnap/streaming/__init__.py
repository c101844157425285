"""Structured Streaming jobs over landed feed files: exactly-once landing, live KPIs, incremental daily runs."""
