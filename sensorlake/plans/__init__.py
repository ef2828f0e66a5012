"""End-to-end jobs: transform, ingest, store and report."""
