"""Batch jobs: ingest, curation, exports, the dashboard refresh and the health check."""
