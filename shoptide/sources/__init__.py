"""Data sources and sinks: files, topics, changelogs, tables and HTTP endpoints."""
